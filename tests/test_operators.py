"""Operators on small tables built in the test."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute  # registers pa.compute
import pytest
from pyspark.sql import functions as F

from tessera.operators import aggregates, checks, cleaning, extend, joins, layout, ranking, shaping
from tests.conftest import rows_of


@pytest.fixture()
def people(spark):
    rows = [
        (1, "it", 100, "Data Engineer"),
        (2, "it", 300, "data analyst"),
        (2, "it", 300, "data analyst"),
        (3, "hr", None, None),
        (4, None, 50, "Engineer II"),
        (5, " hr", 70, "Recruiter"),
    ]
    return spark.createDataFrame(rows, "id long, dept string, salary int, title string")


def test_shaping(spark, people):
    assert shaping.select_columns(people, ["id"]).columns == ["id"]
    with pytest.raises(ValueError):
        shaping.select_columns(people, [])
    assert shaping.rename_columns(people, {"dept": "department"}).columns[1] == "department"
    text = spark.createDataFrame([("7.5",), ("x",), (None,)], "s string")
    assert [r.d for r in shaping.derive_column(text, "d", "s", 2).collect()] == [15.0, None, None]
    wide = shaping.constant_columns(people, 3)
    assert wide.columns[-3:] == ["col_1", "col_2", "col_3"] and wide.first().col_3 == "n/a"
    typed = shaping.conform_schema(text, "s double")
    assert [r.s for r in typed.collect()] == [7.5, None, None]
    pairs = spark.createDataFrame([(1, (1, "a"))], "k int, _2 struct<id:int,v:string>")
    assert shaping.reshape_struct(pairs, "_2", ["id"]).schema["_2"].dataType.fieldNames() == ["v"]


def test_cleaning(people):
    assert cleaning.drop_missing(people, ["dept", "title"]).count() == 4
    filled = cleaning.fill_constants(people, {"salary": -1, "title": "n/a"})
    assert [r.salary for r in filled.where("id = 3").collect()] == [-1]
    assert dict(filled.dtypes)["salary"] == "int"
    f2 = cleaning.fill_from_column(people, "title", "dept")
    assert f2.where("id = 3").first().title == "hr"


def test_checks(spark, people):
    with pytest.raises(checks.MissingColumnsError) as err:
        checks.require_columns(people, ["id", "nope", "other"])
    assert "nope" in str(err.value) and "other" in str(err.value)
    with pytest.raises(checks.EmptyInputError):
        checks.require_rows(people.where("false"))
    out = checks.checked_pipeline(people, [(lambda d: d.where("salary > 60"), ["salary"])], check_empty=True)
    assert out.count() == 4


def test_joins_agree_across_strategies(spark, people):
    lookup = spark.createDataFrame([("it", "tech"), ("hr", "people")], "dept string, area string")
    cond = people.dept == lookup.dept
    a = joins.join_lookup(people, lookup, cond).select("id", "area")
    b = joins.join_sort_merge(people, lookup, cond).select("id", "area")
    c = joins.join_lookup(people, lookup, "dept").select("id", "area")
    assert rows_of(a.collect()) == rows_of(b.collect()) == rows_of(c.collect())
    assert "BroadcastHashJoin" in a._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in b._jdf.queryExecution().executedPlan().toString()


def test_join_shapes(spark, people):
    dup = spark.createDataFrame([(2,), (2,), (9,)], "id long")
    assert joins.join_using(people, dup, "id").count() == 4  # 2 x 2 repeated keys
    semi = joins.join_semi(people, dup, "id")
    assert semi.columns == people.columns and semi.count() == 2
    pairs = joins.join_pairs(people, dup, "id", how="right_outer")
    got = sorted(((r._1.id if r._1 else -1), r._2.id) for r in pairs.collect())
    assert got == [(-1, 9)] + [(2, 2)] * 4
    comp = joins.join_composite(people, people.select("id", "dept", F.lit(1).alias("x")), ["id", "dept"])
    assert comp.where(F.col("dept").isNull()).count() == 1  # null keys match each other
    res = joins.join_residual(people.alias("a"), dup.alias("b"), F.col("a.id") == F.col("b.id"), F.col("a.salary") > 100)
    assert res.count() == 4


def test_preaggregated_join_matches_join_first(spark):
    scores = spark.createDataFrame([(1, 9.5), (1, 3.0), (2, 8.0), (3, None), (1, 9.5)], "user_id long, score double")
    users = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "user_id long, name string")
    pre = joins.join_preaggregated(scores, users, "user_id", "score", having=lambda v: v >= 9.0)
    assert [(r.user_id, r.score, r.name) for r in pre.collect()] == [(1, 9.5, "a")]


def test_aggregates(spark, people):
    assert aggregates.count_rows(people).first()[0] == 6
    assert aggregates.distinct_rows(people).count() == 5
    assert aggregates.distinct_values(people, "dept").count() == 4
    assert aggregates.count_distinct(people, "dept").first()[0] == 3
    avg = {r.dept: r.avg_per_dept for r in aggregates.group_average(people, "dept", "salary").collect()}
    assert avg["it"] == pytest.approx(700 / 3) and avg["hr"] is None
    assert {r.dept: r["count"] for r in aggregates.count_by_key(people.select(F.col("salary").alias("dept")), "dept").collect()}[-1] == 1
    s = aggregates.numeric_summary(people, "salary").first()
    assert (s.avg_salary, s.min_salary, s.max_salary, s.sum_salary) == (164, 50, 300, 820)
    neg = spark.createDataFrame([(-7,), (2,)], "v long")
    assert aggregates.integer_mean(neg, "v").first()[0] == -2  # truncation toward zero
    assert aggregates.global_sum(spark.range(1, 100001), "id").first()[0] == 5000050000
    assert people.agg(aggregates.mean_null_as_zero("salary")).first()[0] == pytest.approx(820 / 6)
    assert [r.dept for r in aggregates.group_max_having(people, "dept", "salary", 200).collect()] == ["it"]
    best = aggregates.group_argmax(people, ["dept"], "salary", "id").where("dept = 'it'").first()
    assert best.id == 2 and best.title == "data analyst"
    out = aggregates.parse_outcome_counts(people, F.col("salary") > 60).first()
    assert (out.accepted, out.rejected) == (4, 2)
    words = spark.createDataFrame([("a",), ("b",), ("a",)], "w string")
    assert {r.w: r.total for r in aggregates.group_sum(words, "w", F.lit(1)).collect()} == {"a": 2, "b": 1}
    custom = aggregates.custom_aggregate(people, ["dept"], {"lo": F.min, "hi": F.max}, "salary")
    assert {r.dept: (r.lo, r.hi) for r in custom.collect()}["it"] == (100, 300)
    vol = spark.createDataFrame([("r", 0.1), ("r", 0.2), ("s", 1.0)], "region string, v double")
    m = {r.region: r for r in aggregates.group_sum_count_mean(vol, "region", "v").collect()}
    assert m["r"]["sum"] == 0.3 and m["r"]["count"] == 2


def test_exact_sum_is_partition_independent(spark):
    df = spark.createDataFrame([(float(f"{i}.{i % 100:02d}"),) for i in range(2000)], "v double")
    a = df.repartition(1).agg(aggregates.exact_sum("v")).first()[0]
    b = df.repartition(7).agg(aggregates.exact_sum("v")).first()[0]
    assert a == b


def test_approximate_aggregates(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("k"), F.col("id").alias("v"))
    est = aggregates.approx_distinct(df, "k", "n").first()[0]
    assert abs(est - 5000) <= 0.05 * 5000
    p = aggregates.approx_percentiles(df, "v", {"p50": 0.5, "p99": 0.99}).first()
    assert abs(p.p50 - 10000) <= 200 and abs(p.p99 - 19800) <= 200


def test_ranking(spark):
    rows = [("a", 2020, 5.0, 1), ("a", 2020, 3.0, 2), ("a", 2020, 3.0, 3), ("a", 2021, 1.0, 4), ("b", 2020, 9.0, 5)]
    df = spark.createDataFrame(rows, "t string, y int, v double, id int")
    r = ranking.window_rank(df, ["t", "y"], [F.col("v")])
    assert sorted((x.id, x.rank) for x in r.collect()) == [(1, 3), (2, 1), (3, 1), (4, 1), (5, 1)]
    d = ranking.window_dense_rank(df, ["t", "y"], [F.col("v")])
    assert {x.id: x.rank for x in d.collect()}[1] == 2
    n = ranking.window_row_number(df, ["t", "y"], [F.col("v"), F.col("id")])
    assert {x.id: x.row_number for x in n.collect()}[3] == 2
    last = ranking.window_last_value(df, ["t", "y"], [F.col("v").desc(), F.col("id").desc()], "id", "last_id")
    assert {x.id: x.last_id for x in last.collect()}[1] == 2
    first = ranking.first_per_group(df, ["t", "y"], [F.col("v"), F.col("id")])
    assert sorted(x.id for x in first.collect()) == [2, 4, 5]
    ties = ranking.top_per_group_ties(df.withColumn("neg", -F.col("v")), ["t", "y"], "neg")
    assert sorted(x.id for x in ties.collect()) == [2, 3, 4, 5]
    top = ranking.top_k(df, [F.col("v").desc(), F.col("id")], 2)
    assert [(x.id, x.rank) for x in top.collect()] == [(5, 1), (1, 2)]
    mf = ranking.most_frequent(df, F.col("y"), "year", "rows")
    assert tuple(mf.first()) == (2020, 4)
    g = ranking.attach_global_avg(df, "v", "avg_v")
    assert g.first().avg_v == pytest.approx(21.0 / 5)
    assert ranking.attach_global_max(df, "v", "mx").first().mx == 9.0
    assert [x.v for x in ranking.sort_descending(df, "v").collect()] == [9.0, 5.0, 3.0, 3.0, 1.0]
    assert [x.id for x in ranking.preview_rows(df, 2, [F.col("id")]).collect()] == [1, 2]
    w = ranking.attach_counts(df, "id", ["t", "y"], ["t"])
    assert {x.id: (x.cnt_fine, x.cnt_coarse) for x in w.collect()}[1] == (3, 4)
    assert w.count() == df.count() and w.columns == df.columns + ["cnt_fine", "cnt_coarse"]
    assert [x.id for x in ranking.rows_matching_argmax(df, df, [F.col("v").desc()], "t").collect()] == [5]
    assert sorted(x.id for x in ranking.rows_matching_argmax(df, df, [F.col("v")], "t").collect()) == [1, 2, 3, 4]


def test_extend(spark):
    df = spark.createDataFrame([("3_9",), ("12_144",), ("x",), (None,), ("4_1a",)], "number string")
    fn = extend.arrow_udf(extend.square_from_token, "int")
    got = [r[0] for r in df.select(fn("number")).collect()]
    assert got == [9, 144, None, None, None]
    nums = spark.createDataFrame([(1,), (3,), (0,)], "n int")
    out = extend.expand_rows(nums.withColumn("sq", F.col("n") * F.col("n")), "sq", "k").where(F.col("k") % 3 == 0)
    assert sorted((r.n, r.k) for r in out.collect()) == [(3, 3), (3, 6)]
    mapped = extend.map_records(nums, {"double": F.col("n") * 2})
    assert mapped.columns == ["double"]

    def add_one(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.compute.add(b.column(0), pa.scalar(1, pa.int32()))], names=["n"])

    assert sorted(r.n for r in extend.map_partitions(nums, add_one, "n int").collect()) == [1, 2, 4]


def test_layout_preserves_rows(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    spread = layout.rebalance(df, 4)
    assert spread.rdd.getNumPartitions() == 4
    prof = layout.partition_profile(spread, "spread").collect()
    assert sum(r.rows for r in prof) == 1000
    keyed = layout.partition_by_key(df, 5, "k")
    placed = keyed.select("k", F.spark_partition_id().alias("p")).distinct()
    assert placed.groupBy("k").count().where("count > 1").count() == 0
    assert layout.shrink_partitions(spread, 2).rdd.getNumPartitions() == 2
    assert layout.shrink_partitions(spread, 10).rdd.getNumPartitions() == 4
    sums = layout.partition_sums(spark.range(1, 9, numPartitions=4), "id").collect()
    assert sorted(r["sum"] for r in sums) == [3, 7, 11, 15]


def test_repeat_rows_numbers_every_copy(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 1), ("d", 5), ("e", None)], "k string, n bigint")
    out = extend.repeat_rows(df, "n", chunk=2).collect()
    got = sorted((r.k, r.copy) for r in out)
    assert got == [("a", 0), ("a", 1), ("a", 2), ("c", 0)] + [("d", i) for i in range(5)]
    assert extend.repeat_rows(df, "n").count() == 9
