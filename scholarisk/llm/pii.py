"""Find personal data in texts, also when it is disguised, at offsets of the original text.

E-mail addresses, IP addresses, card numbers and phone numbers are first found as
written.  Then a transducer rewrites disguises (look-alike and invisible
characters, spelled digits, "name at host dot com") and remembers which source
characters every output character stands for.  What is found in the rewritten text
is mapped back, so all spans refer to the original text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other alphabets that look like the Latin letter beside them.
LOOKALIKES = str.maketrans(
    "АВЕЅЗІЈКМНОРСТУХԌԚԜаеорсухіјѕһӏүԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυχ",
    "ABES3IJKMHOPCTYXGQWaeopcyxijshlydqwABEZHIKMNOPTYXaikvopux")
INVISIBLE = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = {word: str(value) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for value, word in enumerate(words.split())}
# Letters that match these words when case is ignored, beyond their upper and lower case.
SAME_LETTERS = str.maketrans("ſıİ", "sii")
ARTICLES = ("one", "un", "uno")
# Endings that mark "name at host dot ending" as an address: any two letters, and the usual longer ones.
ENDINGS = ("[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|pro|mobi|jobs|coop|aero|museum|travel|asia|cat|app|dev|xyz|online|site|shop"
           "|store|tech|cloud|email|mail|blog|news|live|life|world|agency|digital|media|group|company|solutions|services|consulting"
           "|academy|school|university|health|care|bank|law|berlin|hamburg|koeln|bayern|wien|swiss|paris|london|amsterdam|madrid|nyc"
           "|example|test|invalid")
# Words before "at" or after it that make it a plain preposition: "look at the dot", "visit us at example.com".
NO_NAMES = frozenset(
    "look looks looked looking see find found visit visits read reads available is are was were be been us me him her them it you more "
    "here there online published hosted located listed posted registered site website page pages blog store shop stay arrive arrived meet "
    "met starts started ends point pointed points stare staring stared aim aimed and or not only out up down back now today free".split())
NO_HOSTS = "the|a|an|this|that|these|those|each|every|my|your|his|her|our|their|its"

# What asks for an address before "name at example.com" or an unusual ending; else "at" is a plain preposition.
_ASKED = re.compile(r"\b(?:e-?mails?|mail|write|contact|reach|ask|send|address|kontakt|schreib\w*|correo|courriel|escrib\w*|contacte[rz]?)\b"
                    r"[^.!?\n]{0,30}\Z", re.IGNORECASE)

_WORD = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_AT, _DOT = r"(?<!\s)\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*", r"(?<!\s)\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*"
_WORD_AT = rf"\s+at\s+(?!(?:{NO_HOSTS})\s)(?=[\w-]+(?:(?:\s+dot\s+|\.)[\w-]+)*?(?:(?P<usual>\s+dot\s+(?:{ENDINGS})\b)|\.[a-z]{{2}}|\s+dot\s+[a-z]{{3}}))"
_DISGUISE = re.compile(
    rf"(?P<digits>\b(?:{_WORD})(?:[ ,-]+(?:{_WORD}))*\b)"
    rf"|(?P<at>{_AT})|(?P<word_at>(?<=\w){_WORD_AT})"
    r"|(?P<joined_at>(?<=[a-z0-9])_at_(?=[a-z0-9-]+_dot_)|(?<=\w)[ \t]+@[ \t]+(?=[a-z0-9-]+(?:\.[a-z0-9-]+)*\.[a-z]{2}))"
    rf"|(?P<dot>{_DOT}|(?<=\w)\s+dot\s+(?=\w)|(?<=[a-z0-9])_dot_(?=[a-z0-9]))"
    r"|(?P<character>[^\x00-\u036f])|(?P<soft>\u00ad)", re.IGNORECASE)
_LAST_WORD = re.compile(r"\w+\Z")
_DIGIT_WORD = re.compile(_WORD, re.IGNORECASE)
_DIGITS = "".join(c for c in map(chr, range(0x80, 0x20000)) if c.isdecimal())
_ODD_CHARACTER = re.compile(f"[\u00ad\u0370-\u052f\u2000-\u206f\u2460-\u24ff\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff{_DIGITS}]")
_PLAIN_AT = re.compile(r"(?:at\s+|@[ \t]+)[\w-]++\.\w")
_COUNTED = re.compile(rf"(?:{_WORD})(?:\.(?:{_WORD})){{3}}", re.IGNORECASE)  # "one.two.three.four" is no address
# What a short run of digit words stands beside when it is a part of a number.
_BEFORE_DIGITS = re.compile(rf"(?:[0-9+][ ().,-]*|\b(?:{_WORD})\.|\bdot[\s\])}}>]+)\Z", re.IGNORECASE)
_AFTER_DIGITS = re.compile(r"[ (),-]*[0-9]|\.[0-9]|\.(?:" + _WORD + r")\b|[\s\[({<]+dot\b", re.IGNORECASE)
_SPELLED = re.compile(rf"[0-9+][ ().,-]*+(?:{_WORD})\b|\b(?:{_WORD})(?:(?:[ ,-]+(?:{_WORD})){{6}}\b|\.(?:{_WORD})\.|[ (),.-]+[0-9])")
_BRACKETS = re.compile(r"[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]", re.IGNORECASE)

Span = tuple[int, int]


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            out.append((start, host.end()))
            free = host.end()
        at = text.find("@", max(at + 1, free))
    return out


def find_plain(text: str) -> dict[str, list[Span]]:
    """Spans by kind as they are written, from the left, without overlaps within a kind."""
    out = {"email": _emails(text), "ip": [], "card": [], "phone": []}
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            out["ip"].append(m.span())
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            out["card"].append(m.span())
    if "+" in text:
        out["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def _may_be_disguised(text: str) -> bool:
    if not text.isascii() and _ODD_CHARACTER.search(text):
        return True
    low = text.lower()
    return "dot" in low or any(form.search(low) for form in (_BRACKETS, _PLAIN_AT, _SPELLED))


def _plain_character(character: str) -> str:
    if character in INVISIBLE:
        return ""
    plain = str(unicodedata.decimal(character, "")) or unicodedata.normalize("NFKC", character).translate(LOOKALIKES)
    return plain if plain.isascii() and len(plain) == 1 else character


def _are_digits(text: str, start: int, end: int) -> bool:
    """Whether digit words are meant as digits: many in a row, or beside digits, a plus or dots.

    A lone "one" or "un" between a number and other words is an article.
    """
    if _AFTER_DIGITS.match(text, end) or len(_DIGIT_WORD.findall(text, start, end)) >= 7:
        return True
    before = _BEFORE_DIGITS.search(text, max(start - 8, 0), start)
    return bool(before) and not (before[0][0].isdigit() and before[0][-1] == " " and text[start:end].lower() in ARTICLES)


def _follows_name(text: str, at: int, usual: bool) -> bool:
    """Whether the word before "at" is a name in an address: a spelled usual ending or a request for the address says so."""
    name = _LAST_WORD.search(text, max(at - 20, 0), at)
    return name[0].lower() not in NO_NAMES and (usual or bool(_ASKED.search(text, max(at - 60, 0), name.start())))


def rewrite(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and the source start and end of each of its characters."""
    out, starts, ends, at = [], [], [], 0

    def emit(piece: str, start: int, end: int) -> None:
        out.append(piece)
        starts.extend([start] * len(piece))
        ends.extend([end] * len(piece))

    def copy(start: int, end: int) -> None:
        out.append(text[start:end])
        starts.extend(range(start, end))
        ends.extend(range(start + 1, end + 1))

    for m in _DISGUISE.finditer(text):
        if m.lastgroup == "digits" and not _are_digits(text, *m.span()):
            continue
        if m["word_at"] and not _follows_name(text, m.start(), bool(m["usual"])):
            continue
        copy(at, m.start())
        at = m.end()
        if m.lastgroup == "digits":
            words = list(_DIGIT_WORD.finditer(text, m.start(), m.end()))
            if len(words) >= 9 and not text[:m.start()].endswith("+"):
                emit("+", words[0].start(), words[0].start())
            for word in words:
                emit(DIGIT_WORDS[word[0].translate(SAME_LETTERS).lower()], *word.span())
        elif m["dot"]:
            emit(".", *m.span())
        elif m["at"] or m["word_at"] or m["joined_at"]:
            emit("@", *m.span())
        else:
            emit(_plain_character(m[0]), *m.span())
    copy(at, len(text))
    return "".join(out), starts, ends


def find_disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Source spans found in the rewritten text that reach beyond the plain spans of their kind.

    A partly disguised identifier may also have a plain span, which covers only a part of it.
    """
    if not _may_be_disguised(text):
        return {}
    clear, starts, ends = rewrite(text)
    if clear == text:
        return {}
    out = {}
    for kind, spans in find_plain(clear).items():
        taken = [False] * (len(text) + 1) if plain[kind] and spans else None
        for a, b in plain[kind] if taken else ():
            taken[a:b] = [True] * (b - a)
        found = [(starts[a], ends[b - 1]) for a, b in spans]
        if kind == "ip":
            found = [(a, b) for a, b in found if not _COUNTED.fullmatch(text, a, b)]
        out[kind] = [(a, b) for a, b in found if not (taken and all(taken[a:b]))]
    return out


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans.get(kind, ())))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id``, the counts ``n_email, n_ip, n_card, n_phone`` of spans as
    written, ``base_spans`` with those, and ``spans`` with those and the disguised
    ones, which may overlap them.  Spans are listed as ``kind:start:end`` in code points, end exclusive, by
    kind and start.  Null and empty texts have none.  Repeated rows each get their
    row; other columns are ignored.
    """
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, every = [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                plain = find_plain(text)
                hidden = find_disguised(text, plain)
                counts.append([len(plain[k]) for k in KINDS])
                base.append(_listed(plain))
                every.append(_listed({k: plain[k] + hidden[k] for k in KINDS}) if hidden else base[-1])
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(base, pa.string()), pa.array(every, pa.string())], names)

    schema = "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_spans string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def mask_text(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    if not text:
        return text
    plain = find_plain(text)
    hidden = find_disguised(text, plain)
    spans = sorted((a, -b, kind) for found in (plain, hidden) for kind, each in found.items() for a, b in each)
    out, at = [], 0
    for start, negative_end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, -negative_end)
    return "".join(out) + text[at:] if spans else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and, if present, ``n_chars`` counted anew."""
    schema, names = docs.schema, docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            masked = pa.array([mask_text(v.as_py()) for v in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, "text", masked)

    masked = docs.mapInArrow(run, schema)
    if "n_chars" in names:
        kind = schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(kind))
    return masked.select(*names)
