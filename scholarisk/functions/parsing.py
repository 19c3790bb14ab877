"""Column expressions that turn raw sheet text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarisk.config import SUBJECTS

# Day-first and ISO layouts accepted for day headers of attendance sheets.
DAY_LABEL_FORMATS = ("dd-MM-yyyy", "d/M/yyyy", "yyyy-MM-dd")
# Layouts accepted for birth dates, tried in this order.
BIRTH_DATE_FORMATS = ("dd-MM-yyyy", "dd/MM/yyyy", "d/M/yyyy", "yyyy-MM-dd")
# Layouts accepted for fee due and payment dates.
FEE_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")

# A plain decimal number as typed into a score cell: digits with an optional
# fraction and sign.  Anything else (AB, -, blank) is not a score.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Invisible characters that sheets carry inside labels: variation selector 16,
# zero-width space, non-joiner and joiner, and the byte-order mark.
INVISIBLE_CHARS = "\ufe0f\u200b\u200c\u200d\ufeff"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed from both ends of sheet text: space, tab, line breaks,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def strip_ws(c: Column | str) -> Column:
    """Remove white space at both ends (built-in trim, no regular expression)."""
    return F.trim(as_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result as null."""
    t = strip_ws(c)
    return F.when(t == "", None).otherwise(t)


def _fits_layout(t: Column, fmt: str) -> Column:
    """A cheap test that ``t`` can have layout ``fmt``, checked before parsing.

    A fixed-width layout needs the same length and separators at the same
    places; a layout with one-letter fields needs its separator and none of
    the other.  A failed parse is far costlier than these checks.
    """
    separators = {ch for ch in fmt if not ch.isalpha()}
    fixed = all(fmt.count(ch * 2) * 2 == fmt.count(ch) for ch in "dM")
    if fixed:
        cond = F.length(t) == len(fmt)
        for i, ch in enumerate(fmt):
            if not ch.isalpha():
                cond = cond & (F.substring(t, i + 1, 1) == ch)
        return cond
    cond = F.lit(True)
    for sep in "-/.":
        cond = cond & (t.contains(sep) if sep in separators else ~t.contains(sep))
    return cond


def parse_date(c: Column | str, formats: Iterable[str]) -> Column:
    """The first layout in ``formats`` that reads the trimmed text as a real date."""
    t = strip_ws(c)
    return F.coalesce(*[F.when(_fits_layout(t, fmt), F.try_to_date(t, fmt))
                        for fmt in formats])


def canonical_subject(c: Column | str) -> Column:
    """Subject name matched without case or surrounding space to the known subjects.

    An unknown subject keeps its trimmed text.
    """
    t = strip_ws(c)
    key = F.lower(t)
    expr = None
    for subject in SUBJECTS:
        cond = key == subject.lower()
        expr = F.when(cond, F.lit(subject)) if expr is None else expr.when(cond, F.lit(subject))
    return expr.otherwise(t)


def presence_flag(c: Column | str) -> Column:
    """1 when an attendance status reads P or 1 (any case, any padding), else 0."""
    t = F.upper(strip_ws(c))
    return F.when(t.isin("P", "1"), F.lit(1)).otherwise(F.lit(0))


def decimal_or_null(c: Column | str) -> Column:
    """A score cell as a double, or null when it is not a plain decimal number."""
    t = strip_ws(c)
    return F.when(t.rlike(_DECIMAL_PATTERN), t.cast("double"))


def email_domain(c: Column | str) -> Column:
    """The part after the first '@' up to the next '@'; null without an '@'."""
    col = as_col(c)
    return F.when(col.contains("@"), F.split(col, "@").getItem(1))


def usable_address(c: Column | str) -> Column:
    """True when an address is present and contains '@'."""
    col = as_col(c)
    return F.coalesce(col.contains("@"), F.lit(False))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
