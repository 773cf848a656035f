"""How closely the daily returns of stocks move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.sources.files import read_table

BLOCK_TICKERS = 128


def close_returns(quotes: DataFrame) -> DataFrame:
    """``ticker``, ``date`` and ``change``, the return on the ticker's
    latest earlier close.  Only closes that are numbers above 0 count, and
    copies of a quote count once."""
    known = quotes.where((F.col("close") > 0) & (F.col("close") < float("inf")))  # NaN is above infinity
    closes = known.select("ticker", "date", "close").distinct()
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))  # one row per trading day
    return closes.select("ticker", "date", (F.col("close") / before - 1).alias("change")).where("change IS NOT NULL")


def _correlate(rows: pd.DataFrame, min_days: int) -> pd.DataFrame:
    """All pairs between the tickers of two blocks, as matrix products."""
    table = rows.drop_duplicates(["ticker", "date"]).pivot(index="date", columns="ticker", values="change")
    known = table.notna().to_numpy(float)
    changes = table.fillna(0.0).to_numpy()
    days = known.T @ known
    own, squares = changes.T @ known, (changes**2).T @ known
    with np.errstate(invalid="ignore", divide="ignore"):
        spread = squares - own**2 / days
        together = changes.T @ changes - own * own.T / days
        found = np.clip(together / np.sqrt(spread * spread.T), -1, 1)
    flat = (spread <= 1e-13 * squares) | (spread <= 1e-13 * squares).T
    names = table.columns.to_numpy()
    block = rows.drop_duplicates("ticker").set_index("ticker")["block"].loc[names].to_numpy()
    crossing = (block[:, None] != block) | (len(set(block)) == 1)
    a, b = np.nonzero((days >= min_days) & crossing & (np.arange(len(names))[:, None] < np.arange(len(names))))
    correlation = np.where(flat[a, b], None, found[a, b])
    return pd.DataFrame(
        {"ticker_a": names[a], "ticker_b": names[b], "common_days": days[a, b].astype("int64"), "correlation": pd.array(correlation, "Float64")}
    )


def return_correlations(quotes: DataFrame, min_days: int = 60, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """The Pearson correlation of the daily returns of every two tickers
    with at least ``min_days`` common days; null if a ticker did not move.

    Tickers are dealt into blocks, and each two blocks are correlated in one
    task by matrix products, so that no row is made per pair and day."""
    returns = close_returns(quotes)
    blocks = -(-quotes.select("ticker").distinct().count() // block_tickers) or 1
    dealt = returns.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    paired = dealt.withColumn("other", other).groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    schema = "ticker_a string, ticker_b string, common_days long, correlation double"
    return paired.applyInPandas(lambda rows: _correlate(rows, min_days), schema)


def stock_return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return return_correlations(read_table(spark, folder, "stock_prices"))


RETURN_CORRELATIONS_SQL = """
WITH closes AS (
  SELECT DISTINCT ticker, date, close FROM stock_prices WHERE close > 0 AND isfinite(close)
),
returns AS (
  SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS change FROM closes
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common_days,
       CASE WHEN max(abs(a.change)) > 0 AND max(abs(b.change)) > 0 THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND a.ticker < b.ticker
WHERE a.change IS NOT NULL AND b.change IS NOT NULL
GROUP BY ALL HAVING count(*) >= 60
"""
