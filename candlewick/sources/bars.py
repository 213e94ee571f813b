"""Scans of per-symbol bar files into the long typed bar table.

Delivered bars arrive as headed CSV files named ``<SYMBOL>.csv`` (one file
per symbol and feed).  The symbol lives only in the file name, and the time
is text that must be parsed strictly; rows whose time does not parse are
dropped and every other value passes through as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.timeparse import parse_bar_time
from candlewick.schema import BAR_FILE_EPOCH_SCHEMA, BAR_FILE_SCHEMA


def symbol_from_path(path: Column) -> Column:
    """Base name of a file path without its extension (``feed/ZYXT.csv`` -> ``ZYXT``)."""
    base = F.substring_index(path, "/", -1)
    stem = F.left(base, F.length(base) - F.length(F.substring_index(base, ".", -1)) - 1)
    return F.when(base.contains("."), stem).otherwise(base)


def symbol_from_written_path(path: Column) -> Column:
    """Symbol of a file written by :func:`write_bar_files` or of a vendor file.

    Files written by Spark sit in ``symbol=<SYMBOL>/`` folders; other files
    carry the symbol in their own name.
    """
    folder = F.regexp_extract(path, r"symbol=([^/]+)/[^/]*$", 1)
    return F.when(folder != "", folder).otherwise(symbol_from_path(path))


def scan_bars(delivered: DataFrame) -> DataFrame:
    """Type delivered bar lines ``(source, ts text, open..volume)``.

    The symbol comes from ``source``; rows whose time is not exactly
    ``yyyy-MM-dd HH:mm:ss`` (or not a real calendar time) are dropped.
    """
    ts = parse_bar_time(F.col("ts"))
    return (
        delivered.select(
            symbol_from_path(F.col("source")).alias("symbol"),
            ts.alias("ts"),
            "open", "high", "low", "close", "volume",
        )
        .where(F.col("ts").isNotNull())
    )


def scan_bars_with_arrival(delivered: DataFrame) -> DataFrame:
    """Like :func:`scan_bars`, keeping ``received_at`` for arrival order."""
    ts = parse_bar_time(F.col("ts"))
    return (
        delivered.select(
            symbol_from_path(F.col("source")).alias("symbol"),
            ts.alias("ts"),
            "open", "high", "low", "close", "volume", "received_at",
        )
        .where(F.col("ts").isNotNull())
    )


def read_bar_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Read headed bar CSV files under ``path`` with a declared schema."""
    raw = (
        spark.read.schema(BAR_FILE_SCHEMA)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .csv(path)
    )
    return raw.select(
        symbol_from_written_path(F.col("_metadata.file_path")).alias("symbol"),
        parse_bar_time(F.col("timestamp")).alias("ts"),
        "open", "high", "low", "close", "volume",
    ).where(F.col("ts").isNotNull())


def read_bar_files_epoch(
    spark: SparkSession, path: str, glob: str = "*.csv"
) -> DataFrame:
    """Read headed bar CSV files whose time is epoch seconds of the naive clock."""
    raw = (
        spark.read.schema(BAR_FILE_EPOCH_SCHEMA)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .csv(path)
    )
    ts = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.col("timestamp").cast("decimal(20,6)")
    )
    return raw.select(
        symbol_from_written_path(F.col("_metadata.file_path")).alias("symbol"),
        ts.alias("ts"),
        "open", "high", "low", "close", "volume",
    ).where(F.col("ts").isNotNull())


def write_bar_files(bars: DataFrame, path: str, epoch: bool = False) -> None:
    """Write one headed CSV file per symbol, oldest first, under ``path/<SYMBOL>/``.

    With ``epoch`` the time is written as seconds since 1970-01-01 of the
    naive clock.  Each symbol's folder holds a single ``part`` file because
    its rows are range-clustered by symbol before the write.
    """
    if epoch:
        ts_col = (
            F.unix_date(F.to_date("ts")).cast("bigint") * 86400
            + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
        )
    else:
        ts_col = F.date_format("ts", "yyyy-MM-dd HH:mm:ss")
    out = bars.select(
        "symbol", ts_col.alias("timestamp"), "open", "high", "low", "close", "volume",
        F.col("ts").alias("_order"),
    )
    (
        out.repartition("symbol")
        .sortWithinPartitions("symbol", "_order")
        .drop("_order")
        .write.mode("overwrite")
        .partitionBy("symbol")
        .option("header", True)
        .csv(path)
    )

