"""Daily stock quotes: yearly lows, close ranks and year-end closes within
each ticker-year, and monthly close ranges.

Windows run per (ticker, calendar year) over distinct quotes (copies of a
quote collapsed and counted first, see :func:`distinct_quotes`), so a
window group holds at most a year of trading days; the results are written
back out once per copy.  The yearly low is
an aggregate (``min_by``) rather than a window, so only one candidate per
group and input partition is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import group_argmin
from tessera.operators.extend import repeat_rows
from tessera.operators.ranking import window_dense_rank, window_last_value
from tessera.sources.files import read_table

QUOTE_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "adj_close", "volume")


def _known_closes(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("close").isNotNull()).withColumn("year", F.year("date"))


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """One row per distinct quote with a known close, its calendar ``year``
    and ``__copies``, the number of rows it stands for.

    Rows equal in ticker and date are copies, so this leaves one row per
    trading day.  The copies collapse in a map-side combined aggregation, so
    a window over the result holds at most a year of days per task however
    many copies a quote has."""
    known = _known_closes(quotes)
    return known.groupBy(*known.columns).agg(F.count(F.lit(1)).alias("__copies"))


def _every_copy(per_quote: DataFrame, columns: list[str]) -> DataFrame:
    """Each distinct quote written out once per copy with ``columns``
    (see :func:`repeat_rows`), in the input's column order plus ``year``."""
    quote_columns = [c for c in per_quote.columns if c != "__copies" and c not in columns]
    return repeat_rows(per_quote, "__copies", "__copy").select(*quote_columns, *columns)


def close_rank_by_year(quotes: DataFrame, ascending: bool = True) -> DataFrame:
    """Each quote with a known close, its calendar year and the rank of its
    close within ticker and year (1 = lowest by default), gaps after ties:
    1 plus the number of quote rows, copies included, with a lower close.

    Ranked over :func:`distinct_quotes`: the rows up to and including a
    close, minus those sharing it, weighted by their copies."""
    order = F.col("close").asc() if ascending else F.col("close").desc()
    upto = Window.partitionBy("ticker", "year").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    peers = Window.partitionBy("ticker", "year", "close")
    rank = F.sum("__copies").over(upto) - F.sum("__copies").over(peers) + F.lit(1)
    ranked = distinct_quotes(quotes).withColumn("rank", rank.cast("int"))
    return _every_copy(ranked, ["rank"])


def close_row_number_by_year(quotes: DataFrame) -> DataFrame:
    """Each quote with a known close, numbered 1, 2, ... within its ticker
    and calendar year by close, lowest first, the earlier date first among
    equal closes.  Repeated quotes get consecutive numbers.

    Copies are collapsed and counted first; a running sum of copies over
    the distinct quotes of a ticker-year gives each quote its last number,
    and :func:`repeat_rows` writes the copies back out, each with its own
    number, without gathering them in one task."""
    distinct = distinct_quotes(quotes)
    quote_columns = [c for c in distinct.columns if c != "__copies"]
    order = [F.col("close").asc(), F.col("date").asc()] + [F.col(c).asc() for c in quote_columns if c not in ("close", "date")]
    upto = Window.partitionBy("ticker", "year").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = distinct.withColumn("__last", F.sum("__copies").over(upto))
    copies = repeat_rows(ended, "__copies", "__copy")
    number = F.col("__last") - F.col("__copies") + F.lit(1) + F.col("__copy")
    return copies.select(*quote_columns, number.cast("int").alias("row_number"))


def close_dense_rank_by_year(quotes: DataFrame) -> DataFrame:
    """Each quote with a known close and the dense rank of its close within
    its ticker and calendar year, highest first; equal closes share a rank
    and the next close takes the next rank."""
    ranked = window_dense_rank(distinct_quotes(quotes), ["ticker", "year"], [F.col("close").desc()], "dense_rank")
    return _every_copy(ranked, ["dense_rank"])


def year_end_close(quotes: DataFrame) -> DataFrame:
    """Each quote with a known close, the last known close of its ticker in
    that calendar year (the last value of a frame running from the quote's
    date to the end of the year), and the return from the quote's close to
    it (null when the close is 0)."""
    last = window_last_value(
        distinct_quotes(quotes), ["ticker", "year"], [F.col("date").asc()], "close", "year_end_close"
    )
    ended = _every_copy(last, ["year_end_close"])
    return ended.withColumn(
        "return_to_year_end",
        F.when(F.col("close") != 0, F.col("year_end_close") / F.col("close") - F.lit(1.0)),
    )


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Each quote with a known close, its calendar year, the close of the
    same ticker's previous trading day with a known close, and the return
    from it (null for a ticker's first quote or a previous close of 0).

    The look-back runs over distinct quotes per ticker, one row per trading
    day however many copies a quote has, and is written out once per copy."""
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    stepped = distinct_quotes(quotes).withColumn("previous_close", previous)
    daily = F.when(F.col("previous_close") != 0, F.col("close") / F.col("previous_close") - F.lit(1.0))
    return _every_copy(stepped, ["previous_close"]).withColumn("daily_return", daily)


def drawdowns(quotes: DataFrame) -> DataFrame:
    """Per ticker, the deepest fall of the close from an earlier high.

    ``drawdown`` is the fall as a share of the high (-0.25 is a quarter).
    ``peak_date`` is when that high was first reached, ``trough_date`` when
    the close was lowest against it (the earliest such day) and
    ``recovery_date`` when a later close made it good, if one did.  A ticker
    that never fell has 0 and no dates.  Quotes without a date or a finite
    close above 0 are left out.  All windows share one shuffle of distinct
    closes, one row per trading day of a ticker."""
    closes = quotes.where("close > 0 AND close < double('infinity') AND date IS NOT NULL").select("ticker", "date", "close").distinct()
    whole = Window.partitionBy("ticker")
    upto = whole.orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    high = F.max(F.struct("close", (-F.unix_date("date")).alias("day"))).over(upto)
    fall = F.struct(
        (F.col("close") / F.col("high.close") - 1).alias("drawdown"),
        F.col("date").alias("trough_date"),
        F.col("high.close").alias("high"),
        F.date_from_unix_date(-F.col("high.day")).alias("peak_date"),
    )
    worst = closes.withColumn("high", high).withColumn("worst", F.min(fall).over(whole))
    recovered = (F.col("date") > F.col("worst.trough_date")) & (F.col("close") >= F.col("worst.high"))
    found = worst.groupBy("ticker").agg(F.min("worst").alias("worst"), F.min(F.when(recovered, F.col("date"))).alias("recovery_date"))
    fell = lambda c: F.when(F.col("worst.drawdown") < 0, F.col(c))
    return found.select(
        "ticker",
        "worst.drawdown",
        fell("worst.peak_date").alias("peak_date"),
        fell("worst.trough_date").alias("trough_date"),
        fell("recovery_date").alias("recovery_date"),
    )


def yearly_low(quotes: DataFrame) -> DataFrame:
    """Per ticker and calendar year, the quote with the lowest close (the
    earliest date among equal closes), ordered by close descending."""
    known = quotes.where(F.col("close").isNotNull()).withColumn("__year", F.year("date"))
    lows = group_argmin(
        known, ["ticker", "__year"], [F.col("close"), F.col("date")], columns=list(QUOTE_COLUMNS)
    )
    return (
        lows.select(*QUOTE_COLUMNS)
        .withColumn("rank", F.lit(1))
        .orderBy(F.col("close").desc(), F.col("ticker").asc(), F.col("date").asc())
    )


def monthly_close_range(quotes: DataFrame) -> DataFrame:
    """Per ticker and calendar month: lowest and highest close, each with
    the earliest date it occurred on; quotes without a close are left out."""
    known = quotes.where(F.col("close").isNotNull()).withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )
    return known.groupBy("ticker", "year", "month").agg(
        F.min("close").alias("low_close"),
        F.min_by("date", F.struct(F.col("close"), F.col("date"))).alias("low_date"),
        F.max("close").alias("high_close"),
        F.min_by("date", F.struct(-F.col("close"), F.col("date"))).alias("high_date"),
    )


def stock_monthly_close_range(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_close_range(read_table(spark, folder, "stock_prices"))


def stock_yearly_low(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_low(read_table(spark, folder, "stock_prices"))


def stock_close_row_number(spark: SparkSession, folder: str) -> DataFrame:
    return close_row_number_by_year(read_table(spark, folder, "stock_prices"))


def stock_close_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    return close_dense_rank_by_year(read_table(spark, folder, "stock_prices"))


def stock_year_end_close(spark: SparkSession, folder: str) -> DataFrame:
    return year_end_close(read_table(spark, folder, "stock_prices"))


def stock_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    return drawdowns(read_table(spark, folder, "stock_prices"))


def stock_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return daily_returns(read_table(spark, folder, "stock_prices"))


def stock_close_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return close_rank_by_year(read_table(spark, folder, "stock_prices"))


# SQL (DuckDB dialect) over a view ``stock_prices``.

YEARLY_LOW_SQL = """
SELECT ticker, date, open, high, low, close, adj_close, volume, 1 AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, year(date) ORDER BY close, date) AS rn
  FROM stock_prices WHERE close IS NOT NULL
) WHERE rn = 1 ORDER BY close DESC, ticker, date
"""

STOCK_CLOSE_RANK_BY_YEAR_SQL = """
SELECT *, CAST(year(date) AS INTEGER) AS year,
       CAST(rank() OVER (PARTITION BY ticker, year(date) ORDER BY close) AS INTEGER) AS rank
FROM stock_prices WHERE close IS NOT NULL
"""

MONTHLY_CLOSE_RANGE_SQL = """
SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       min(close) AS low_close, arg_min(date, (close, date)) AS low_date,
       max(close) AS high_close, arg_min(date, (-close, date)) AS high_date
FROM stock_prices WHERE close IS NOT NULL GROUP BY 1, 2, 3
"""

CLOSE_ROW_NUMBER_SQL = """
SELECT *, CAST(year(date) AS INTEGER) AS year,
       CAST(row_number() OVER (PARTITION BY ticker, year(date) ORDER BY close, date) AS INTEGER) AS row_number
FROM stock_prices WHERE close IS NOT NULL
"""

CLOSE_DENSE_RANK_SQL = """
SELECT *, CAST(year(date) AS INTEGER) AS year,
       CAST(dense_rank() OVER (PARTITION BY ticker, year(date) ORDER BY close DESC) AS INTEGER) AS dense_rank
FROM stock_prices WHERE close IS NOT NULL
"""

YEAR_END_CLOSE_SQL = """
WITH q AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year,
         last_value(close) OVER (PARTITION BY ticker, year(date) ORDER BY date
                                 RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS year_end_close
  FROM stock_prices WHERE close IS NOT NULL
)
SELECT *, CASE WHEN close <> 0 THEN year_end_close / close - 1.0 END AS return_to_year_end FROM q
"""

DAILY_RETURNS_SQL = """
WITH d AS (SELECT DISTINCT ticker, date, close FROM stock_prices WHERE close IS NOT NULL),
p AS (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous_close FROM d)
SELECT s.*, CAST(year(s.date) AS INTEGER) AS year, p.previous_close,
       CASE WHEN p.previous_close <> 0 THEN s.close / p.previous_close - 1.0 END AS daily_return
FROM stock_prices s JOIN p ON s.ticker = p.ticker AND s.date = p.date AND s.close = p.close
"""

DRAWDOWNS_SQL = """
WITH closes AS (
  SELECT DISTINCT ticker, date, close FROM stock_prices WHERE close > 0 AND isfinite(close) AND date IS NOT NULL
),
highs AS (
  SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date RANGE UNBOUNDED PRECEDING) AS high FROM closes
),
worst AS (
  SELECT * FROM highs QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY close / high - 1, date) = 1
)
SELECT w.ticker, w.close / w.high - 1 AS drawdown,
       CASE WHEN w.close < w.high THEN (SELECT min(c.date) FROM closes c WHERE c.ticker IS NOT DISTINCT FROM w.ticker AND c.close = w.high) END AS peak_date,
       CASE WHEN w.close < w.high THEN w.date END AS trough_date,
       CASE WHEN w.close < w.high THEN (SELECT min(c.date) FROM closes c
         WHERE c.ticker IS NOT DISTINCT FROM w.ticker AND c.date > w.date AND c.close >= w.high) END AS recovery_date
FROM worst w
"""
