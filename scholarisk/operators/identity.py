"""Who is who: students enrolled twice, and students of one household."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarisk.functions.parsing import strip_ws
from scholarisk.operators.components import connected_components

MOST_EDITS = 2
LEAST_LENGTH = 8  # shorter names must be equal
PHONE_DIGITS = 10


def comparable_name(name: Column) -> Column:
    """Lower case, trimmed, each run of white space as one space."""
    return F.regexp_replace(F.lower(strip_ws(name)), r"[\s\x0B]+", " ")


def _shortened(name: Column, times: int) -> Column:
    """The name and all that is left of it after dropping up to ``times`` characters."""
    found = F.array(name)
    for _ in range(times):
        shorter = F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1))))
        found = F.array_distinct(F.concat(found, F.flatten(shorter)))
    return found


def similar_names(names: DataFrame) -> DataFrame:
    """``name_a < name_b, edits`` for all pairs of ``names(name)`` that are a few edits apart.

    Two names within two edits share what is left after dropping two characters of
    each, so names meet on that and are then compared.  Wherever the misspelling is,
    it is found, and names that have only a common part never meet.  The shortened
    names are over a hundred times as many as the names, which Spark cannot foresee, so
    the join is kept from sending them whole to the driver and every executor.
    """
    left = names.where(F.length("name") >= LEAST_LENGTH).select("name", F.explode(_shortened(F.col("name"), MOST_EDITS)).alias("_rest")).select(
        "name", F.xxhash64("_rest").alias("_rest"))
    met = left.select(F.col("name").alias("name_a"), "_rest").join(left.select(F.col("name").alias("name_b"), "_rest").hint("merge"), "_rest").where(
        "name_a < name_b").select("name_a", "name_b").distinct()
    return met.withColumn("edits", F.levenshtein("name_a", "name_b", MOST_EDITS)).where("edits >= 0")


def double_students(roster: DataFrame) -> DataFrame:
    """Pairs of students whose names are at most two edits apart and whose birth dates do not differ.

    An unknown birth date fits any other.  Students with known dates are joined on the
    date as well, so a common name costs only the pairs that it really has.
    """
    students = roster.select("roll_no", "name", "dob", comparable_name(F.col("name")).alias("_key")).where("_key <> ''")
    names = students.select(F.col("_key").alias("name")).distinct()
    pairs = similar_names(names)
    pairs = pairs.unionByName(pairs.select(F.col("name_b").alias("name_a"), F.col("name_a").alias("name_b"), "edits")).unionByName(
        names.select(F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(0).alias("edits")))
    one = students.join(pairs, F.col("_key") == F.col("name_a")).select("roll_no", "name", "dob", "name_b", "edits")
    other = students.select(F.col("roll_no").alias("other_roll_no"), F.col("name").alias("other_name"), F.col("dob").alias("_dob"), "_key")
    same_name = F.col("name_b") == F.col("_key")
    found = one.join(other, same_name & (F.col("dob") == F.col("_dob"))).unionByName(
        one.where("dob is null").join(other, same_name)).unionByName(
        one.where("dob is not null").join(other.where("_dob is null"), same_name))
    return found.where("roll_no < other_roll_no").select("roll_no", "other_roll_no", "name", "other_name", "edits")


def contacts(rows: DataFrame) -> DataFrame:
    """``roll_no, contact``: the usable parent addresses and phone numbers of roster rows."""
    address = F.lower(strip_ws("parent_email"))
    digits = F.regexp_replace("contact_no", "[^0-9]", "")
    each = F.array(F.when(address.contains("@"), F.concat(F.lit("@"), address)),
                   F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("+"), F.right(digits, F.lit(PHONE_DIGITS)))))
    return rows.select("roll_no", F.explode(each).alias("contact")).where("contact is not null")


def households(rows: DataFrame) -> DataFrame:
    """Students linked by shared contacts, directly or through others; the smallest roll number names the household.

    Each student is linked to the smallest one of a contact, not to all others, so a
    contact that many share costs one link for each.
    """
    reached = contacts(rows)
    first = reached.groupBy("contact").agg(F.min("roll_no").alias("b"))
    links = reached.join(first, "contact").select(F.col("roll_no").alias("a"), "b")
    linked = connected_components(links)
    members = rows.select("roll_no").distinct().join(linked, F.col("roll_no") == F.col("node"), "left").select(
        "roll_no", F.coalesce("component", "roll_no").alias("household_id"))
    sizes = members.groupBy(F.col("household_id").alias("_household")).agg(F.count(F.lit(1)).alias("students"))
    return members.join(sizes, F.col("household_id") == F.col("_household")).select("roll_no", "household_id", "students")
