"""People who were entered twice: staff records with the same position and
names at most one edit apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import read_table


def plain_name(name: Column) -> Column:
    """A name in lower case with single spaces and none at its ends."""
    return F.lower(F.btrim(F.regexp_replace(name, " +", " "), F.lit(" ")))


def without_one_letter(name: Column) -> Column:
    """The name and all that is left of it after taking out one character.
    Two names at most one edit apart have one of these in common."""
    rest = lambda i: F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, F.length(name)))
    return F.array_distinct(F.concat(F.array(name), F.transform(F.sequence(F.lit(1), F.length(name)), rest)))


def double_entries(staff: DataFrame) -> DataFrame:
    """Pairs of records (``user_id_a`` below ``user_id_b``) with the same
    ``position_id`` and names that are equal (``edits`` 0) or become so by
    inserting, deleting or replacing one character (1).  Case and extra
    spaces don't count; records without a name are left out.

    Similar names are searched among the distinct names of a position, so
    that a common name is compared once however many people have it.  Every
    name is there once per letter, which the planner doesn't count in its
    estimate of their size, so no side of a join is broadcast."""
    people = staff.select("user_id", "name", "position_id").distinct().withColumn("plain", plain_name(F.col("name"))).where("plain != ''")
    names = people.select("position_id", "plain").distinct()
    keyed = names.withColumn("key", F.explode(without_one_letter(F.col("plain")))).withColumn("key", F.xxhash64("key"))
    other = keyed.select(F.col("position_id").alias("position"), F.col("plain").alias("other"), F.col("key").alias("same"))
    close = F.levenshtein("plain", "other", 1) == 1
    near = keyed.join(other.hint("merge"), (F.col("key") == F.col("same")) & (F.col("position_id") == F.col("position")) & (F.col("plain") < F.col("other")))
    near = near.where(close).select("position_id", "plain", "other").distinct().withColumn("edits", F.lit(1))
    alike = near.unionByName(names.select("position_id", "plain", F.col("plain").alias("other"), F.lit(0).alias("edits")))
    left = people.select("position_id", "plain", F.struct("user_id", "name").alias("left"))
    right = people.select("position_id", F.col("plain").alias("other"), F.struct("user_id", "name").alias("right"))
    both = left.join(alike.hint("merge"), ["position_id", "plain"]).join(right.hint("merge"), ["position_id", "other"])
    # Equal names pair every record with itself and both ways round; names that differ pair up once.
    both = both.where("edits = 1 AND left.user_id != right.user_id OR left.user_id < right.user_id")
    a, b = F.least("left", "right"), F.greatest("left", "right")
    return both.select(a.alias("a"), b.alias("b"), "edits").select(
        F.col("a.user_id").alias("user_id_a"), F.col("b.user_id").alias("user_id_b"), F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "edits"
    )


def staff_double_entries(spark: SparkSession, folder: str) -> DataFrame:
    return double_entries(read_table(spark, folder, "staff"))


DOUBLE_ENTRIES_SQL = """
WITH people AS (
  SELECT DISTINCT user_id, name, position_id, lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS plain FROM staff
)
SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, a.name AS name_a, b.name AS name_b,
       CAST(a.plain != b.plain AS INTEGER) AS edits
FROM people a JOIN people b ON a.position_id = b.position_id AND a.user_id < b.user_id
WHERE a.plain != '' AND b.plain != '' AND abs(length(a.plain) - length(b.plain)) <= 1
  AND (a.plain = b.plain OR levenshtein(a.plain, b.plain) = 1)
"""
