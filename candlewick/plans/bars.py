"""Jobs over the bar store: cleaning, resampling, coverage and time features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.calendar import calendar_columns, close_of_day, is_market_open, last_market_open
from candlewick.operators import align, horizon, quality, resample, scaling, select
from candlewick.session import new_run_dir
from candlewick.sources.bars import scan_bars, scan_bars_with_arrival
from candlewick.sources.tables import read_table

DEFAULT_ALIGN = ["ZYXT", "NQZI", "VLTZ"]


def scanned_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bars of the store, rows with an unparseable time dropped."""
    return scan_bars(read_table(spark, folder, "bars"))


def resampled_bars(spark: SparkSession, folder: str, interval: str = "30T") -> DataFrame:
    return resample.resample_mean(scanned_bars(spark, folder), interval)


def clean_bars(spark: SparkSession, folder: str, interval: str = "30T") -> DataFrame:
    """Resampled bars without missing or non-finite fields."""
    return quality.drop_incomplete(resampled_bars(spark, folder, interval))


def scan_bars_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The store's delivered bar lines as one long typed table."""
    return scanned_bars(spark, folder)


def quarantine_bad_bars(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the rows failing validation to a quarantine table, with the first failing reason, and return them."""
    _, bad = quality.split_quarantine(read_table(spark, folder, "bars"))
    path = quarantine_path or new_run_dir(spark, "quarantine")
    bad.write.mode("append").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def resample_mean(spark: SparkSession, folder: str, interval: str = "30T") -> DataFrame:
    return resampled_bars(spark, folder, interval)


def drop_incomplete(spark: SparkSession, folder: str, interval: str = "30T") -> DataFrame:
    return clean_bars(spark, folder, interval)


def filter_year(spark: SparkSession, folder: str, cutoff: int = 2000) -> DataFrame:
    return select.filter_year(clean_bars(spark, folder), cutoff)


def clip_range(
    spark: SparkSession, folder: str,
    start: dt.datetime | None = None, end: dt.datetime | None = None,
) -> DataFrame:
    return select.clip_range(clean_bars(spark, folder), start, end)


def dedupe_bars(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_bars(scanned_bars(spark, folder))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return select.series_coverage(scanned_bars(spark, folder))


def stale_symbols(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    return select.stale_symbols(scanned_bars(spark, folder), as_of)


def tail_bars(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return select.tail_bars(scan_bars_with_arrival(read_table(spark, folder, "bars")), n)


def select_universe(spark: SparkSession, folder: str) -> DataFrame:
    return select.select_universe(read_table(spark, folder, "model_registry"), scanned_bars(spark, folder))


def align_inner(spark: SparkSession, folder: str, symbols: list[str] | None = None, interval: str = "30T") -> DataFrame:
    return align.align_inner(clean_bars(spark, folder, interval), symbols or DEFAULT_ALIGN)


def align_outer_ffill(spark: SparkSession, folder: str, symbols: list[str] | None = None) -> DataFrame:
    return align.align_outer_ffill(clean_bars(spark, folder), symbols or DEFAULT_ALIGN)


def pivot_panel(spark: SparkSession, folder: str, symbols: list[str] | None = None) -> DataFrame:
    symbols = symbols or DEFAULT_ALIGN
    return align.pivot_panel(align.align_inner(clean_bars(spark, folder), symbols), symbols)


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    return horizon.forward_fill(resampled_bars(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    bars = clean_bars(spark, folder)
    return bars.select("symbol", "ts", *[c.alias(n) for n, c in calendar_columns(F.col("ts")).items()])


def market_session(spark: SparkSession, folder: str) -> DataFrame:
    moments = scanned_bars(spark, folder).select("ts").distinct()
    ts = F.col("ts")
    return moments.select(
        "ts",
        is_market_open(ts).alias("is_open"),
        last_market_open(ts).alias("last_open"),
        close_of_day(ts).alias("close_today"),
    )


def lag_features(spark: SparkSession, folder: str, interval: str = "30T", ks: tuple[int, ...] = (1, 2, 3, 4, 8)) -> DataFrame:
    return horizon.lag_features(clean_bars(spark, folder, interval), interval, ks)


def bar_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return horizon.bar_ratio(clean_bars(spark, folder))


def zscore(spark: SparkSession, folder: str) -> DataFrame:
    return scaling.zscore(clean_bars(spark, folder))


def forward_max_return(spark: SparkSession, folder: str, h: int = 48, interval: str = "30T") -> DataFrame:
    """For each series and half hour, the best return within the next ``h`` bars."""
    return horizon.forward_max_return(clean_bars(spark, folder, interval), h)


def forward_drawdown(spark: SparkSession, folder: str, h: int = 48) -> DataFrame:
    return horizon.forward_drawdown(clean_bars(spark, folder), h)


def forward_return(spark: SparkSession, folder: str, h: int = 48) -> DataFrame:
    return horizon.forward_return(clean_bars(spark, folder), h)
