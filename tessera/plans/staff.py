"""Staff and review-score jobs: best scores per user, salary statistics and
a keyword search over job titles.

The high-scorer job reduces the score table to one row per user before the
join.  Where many jobs join the same users, best scores and names can be
stored in buckets once, and every later join leaves the rows where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import group_average
from tessera.operators.filters import filter_keywords
from tessera.operators.joins import join_preaggregated, join_sort_merge, join_using
from tessera.operators.shaping import constant_columns, derive_column
from tessera.session import shuffle_partitions, work_path
from tessera.sources.buckets import read_bucketed, write_bucketed
from tessera.sources.files import read_table

DEFAULT_THRESHOLD = 9.0
SALTS = 16
DEFAULT_KEYWORDS = ("data", "engineer")


def user_names(staff: DataFrame) -> DataFrame:
    """One name per user id.  Staff rows sharing a user id are copies of
    each other, so a key-only distinct (a hash aggregate) suffices."""
    return staff.select("user_id", "name").distinct()


def high_scorers(scores: DataFrame, staff: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Users whose best score reaches ``threshold``, with that score and
    their name; users without a staff row drop out.  Scores are reduced to
    one row per user and filtered before the join."""
    reached = lambda best: best >= F.lit(threshold)
    return join_preaggregated(scores, user_names(staff), "user_id", "score", having=reached).select("user_id", "score", "name")


def high_scorers_join_first(scores: DataFrame, staff: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The same result, joining every score first and reducing per user
    afterwards (the whole named record with the best score).  Each user's
    scores are spread over ``SALTS`` join keys and reduced in two steps, so
    the busiest user does not fill one task.  Every name is there once per
    join key, which the planner doesn't count in its estimate of their size,
    so they are kept from being broadcast."""
    salted = scores.where(F.col("score").isNotNull()).withColumn("salt", F.pmod(F.hash("score"), F.lit(SALTS)))
    names = user_names(staff).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    record = F.struct("score", "name")
    some = join_using(salted, names.hint("merge"), ["user_id", "salt"]).groupBy("user_id", "salt").agg(F.max_by(record, "score").alias("b"))
    best = some.groupBy("user_id").agg(F.max_by("b", "b.score").alias("b"))
    return best.select("user_id", "b.score", "b.name").where(F.col("score") >= F.lit(threshold))


def store_best_scores(scores: DataFrame, path: str, buckets: int) -> None:
    """Keep each user's best known score in a bucketed table, for jobs that
    join it with other tables about users.  One row per user, however many
    scores the busiest has."""
    best = scores.groupBy("user_id").agg(F.max("score").alias("score")).where(F.col("score").isNotNull())
    write_bucketed(best, path, "user_id", buckets)


def store_user_names(staff: DataFrame, path: str, buckets: int) -> None:
    """Keep the name of each user in a bucketed table."""
    write_bucketed(user_names(staff), path, "user_id", buckets)


def stored_high_scorers(
    spark: SparkSession, scores_path: str, names_path: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """The high scorers from the tables of :func:`store_best_scores` and
    :func:`store_user_names`.  Each task joins one bucket of either table;
    nothing is shuffled or broadcast at any size."""
    best = read_bucketed(spark, scores_path).where(F.col("score") >= F.lit(threshold))
    return join_sort_merge(best, read_bucketed(spark, names_path), "user_id").select("user_id", "score", "name")


def department_average_salary(staff: DataFrame) -> DataFrame:
    """Mean salary per department (null is a department of its own)."""
    return group_average(staff, "department", "salary")


def salary_doubled(staff: DataFrame) -> DataFrame:
    """Staff rows plus ``salary_doubled``, twice the salary as a double."""
    return derive_column(staff, "salary_doubled", "salary", 2.0)


def position_search(staff: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Positions whose title contains any keyword, ignoring case."""
    return filter_keywords(staff, "position", keywords).select("position_id", "position")


def run_high_scorers(spark: SparkSession, scores_path: str, users_path: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Entry point: score table, user table and threshold."""
    return high_scorers(spark.read.parquet(scores_path), spark.read.parquet(users_path), threshold)


def run_position_search(spark: SparkSession, path: str, keywords: Sequence[str]) -> DataFrame:
    """Entry point: staff table and keyword list."""
    return position_search(spark.read.parquet(path), keywords)


def staff_high_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return high_scorers(read_table(spark, folder, "user_scores"), read_table(spark, folder, "staff"))


def staff_high_scorers_join_first(spark: SparkSession, folder: str) -> DataFrame:
    return high_scorers_join_first(read_table(spark, folder, "user_scores"), read_table(spark, folder, "staff"))


def staff_stored_high_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Store both tables in buckets, then join them where they lie."""
    base, buckets = work_path(spark, "buckets", uuid.uuid4().hex), shuffle_partitions(spark)
    store_best_scores(read_table(spark, folder, "user_scores"), f"{base}/best_scores", buckets)
    store_user_names(read_table(spark, folder, "staff"), f"{base}/names", buckets)
    return stored_high_scorers(spark, f"{base}/best_scores", f"{base}/names")


def widen_and_join(
    left: DataFrame, right: DataFrame, key: str, value: str, n: int = 10, widen_first: bool = False
) -> DataFrame:
    """Join two keyed value tables on ``key`` and append ``col_1 .. col_n``
    filled with ``n/a``.  The two values are suffixed ``_left`` and
    ``_right``.  Widening before or after the join gives the same rows;
    widening after keeps the shuffled rows narrow."""
    l = left.select(key, F.col(value).alias(f"{value}_left"))
    r = right.select(key, F.col(value).alias(f"{value}_right"))
    if widen_first:
        l = constant_columns(l, n)
        return l.join(r, key, "inner").select(key, f"{value}_left", f"{value}_right", *[f"col_{i}" for i in range(1, n + 1)])
    return constant_columns(l.join(r, key, "inner"), n)


def salary_and_best_score(spark: SparkSession, folder: str, widen_first: bool = False) -> DataFrame:
    """Each staff member's salary next to their best review score, widened
    with ten filled columns: two keyed tables joined on user id."""
    salaries = read_table(spark, folder, "staff").select("user_id", F.col("salary").cast("double").alias("value")).dropDuplicates(["user_id"])
    scores = read_table(spark, folder, "user_scores").groupBy("user_id").agg(F.max("score").alias("value"))
    return widen_and_join(salaries, scores, "user_id", "value", 10, widen_first)


def staff_salary_and_best_score_widened_first(spark: SparkSession, folder: str) -> DataFrame:
    return salary_and_best_score(spark, folder, widen_first=True)


def staff_salary_and_best_score(spark: SparkSession, folder: str) -> DataFrame:
    return salary_and_best_score(spark, folder, widen_first=False)


def staff_department_average_salary(spark: SparkSession, folder: str) -> DataFrame:
    return department_average_salary(read_table(spark, folder, "staff"))


def staff_salary_doubled(spark: SparkSession, folder: str) -> DataFrame:
    return salary_doubled(read_table(spark, folder, "staff"))


def staff_position_search(spark: SparkSession, folder: str) -> DataFrame:
    return position_search(read_table(spark, folder, "staff"))


# SQL (DuckDB dialect) over views ``user_scores`` and ``staff``.

HIGH_SCORERS_SQL = """
SELECT b.user_id, b.score, n.name
FROM (SELECT user_id, max(score) AS score FROM user_scores GROUP BY user_id HAVING max(score) >= 9.0) b
JOIN (SELECT DISTINCT user_id, name FROM staff) n ON b.user_id = n.user_id
"""

SALARY_AND_BEST_SCORE_SQL = """
SELECT s.user_id, s.value AS value_left, b.value AS value_right,
       'n/a' AS col_1, 'n/a' AS col_2, 'n/a' AS col_3, 'n/a' AS col_4, 'n/a' AS col_5,
       'n/a' AS col_6, 'n/a' AS col_7, 'n/a' AS col_8, 'n/a' AS col_9, 'n/a' AS col_10
FROM (SELECT DISTINCT user_id, CAST(salary AS DOUBLE) AS value FROM staff) s
JOIN (SELECT user_id, max(score) AS value FROM user_scores GROUP BY user_id) b ON s.user_id = b.user_id
"""

DEPARTMENT_AVERAGE_SALARY_SQL = "SELECT department, avg(salary) AS avg_per_department FROM staff GROUP BY department"

SALARY_DOUBLED_SQL = "SELECT *, CAST(salary AS DOUBLE) * 2 AS salary_doubled FROM staff"

POSITION_SEARCH_SQL = """
SELECT position_id, position FROM staff
WHERE contains(lower(position), 'data') OR contains(lower(position), 'engineer')
"""
