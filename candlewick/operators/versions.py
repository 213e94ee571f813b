"""One bar store that every updater extends: numbered versions over parts that never change.

A part holds the rows of one update.  A version lists, for each symbol, the
parts that its series consists of.  So an update writes only its own rows, and
replaces whole series only where rows have to go.  Readers take the newest
version that was written to its end; an update that breaks off stays invisible,
and earlier versions stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.store import apply_quote_updates
from candlewick.schema import BAR_COLUMNS
from candlewick.session import stored
from candlewick.sources.quotes import parse_quote_payloads
from candlewick.streaming import state

PART_SCHEMA = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double, origin string, part string"
LIST_SCHEMA = "symbol string, part string"
GAP_SCHEMA = "symbol string, fetch_id bigint, run_at timestamp_ntz"
OUTCOME_SCHEMA = (
    "fetch_id bigint, symbol string, status string, prior_last_ts timestamp_ntz, rows_appended bigint, new_last_ts timestamp_ntz"
)


def version_paths(spark: SparkSession, root: str, complete: bool = True) -> dict[int, str]:
    """Folders of the versions under ``root`` by number, on any store that Spark can write."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/versions/version=*" + "/_SUCCESS" * complete)
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern) or ()
    folders = [status.getPath().getParent() if complete else status.getPath() for status in found]
    return {int(folder.getName().removeprefix("version=")): folder.toString() for folder in folders}


def series_parts(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The parts of each symbol's series in a version, by default the newest complete one; none without versions."""
    paths = version_paths(spark, root)
    if not paths:
        return spark.createDataFrame([], LIST_SCHEMA)
    return spark.read.schema(LIST_SCHEMA).parquet(paths[max(paths) if version is None else version])


def read_series(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """All series of a version, with the ``origin`` of each row; by default of the newest complete one."""
    if not version_paths(spark, root):
        return spark.createDataFrame([], PART_SCHEMA).drop("part")
    rows = spark.read.schema(PART_SCHEMA).parquet(f"{root}/parts")
    return rows.join(series_parts(spark, root, version), ["symbol", "part"], "left_semi").select(*BAR_COLUMNS, "origin")


def publish(rows: DataFrame, root: str, replaced: DataFrame | None = None) -> int:
    """Write ``rows`` (bars with their origin) as a part and a new version that includes it; returns its number.

    The series of the symbols in ``replaced`` consist of new rows only; all
    others are extended.
    """
    spark, part = rows.sparkSession, uuid.uuid4().hex
    path = f"{root}/parts/part={part}"
    rows = rows.select(*BAR_COLUMNS, "origin")
    rows.repartitionByRange("symbol", "ts").sortWithinPartitions("symbol", "ts").write.parquet(path)
    kept = series_parts(spark, root)
    if replaced is not None:
        kept = kept.join(replaced.select("symbol").distinct(), "symbol", "left_anti")
    new = spark.read.schema(rows.schema).parquet(path).select("symbol").distinct().withColumn("part", F.lit(part))
    number = max(version_paths(spark, root, complete=False), default=0) + 1
    kept.unionByName(new).write.parquet(f"{root}/versions/version={number}")
    return number


def extend_with_backfill(spark: SparkSession, root: str, backfill: DataFrame) -> int | None:
    """Replace the last bars that ``backfill`` has at the same time, and add its later ones.

    Returns the number of the new version, or none if nothing changes.
    """
    series = read_series(spark, root)
    last = series.groupBy("symbol").agg(F.max("ts").alias("last"))
    rows = backfill.join(last, "symbol", "left").where("last is null or ts >= last").withColumn("origin", F.lit("backfill"))
    rows = stored(rows, "backfill-rows")
    fields = [*BAR_COLUMNS, "origin"]
    ends = rows.where("ts = last").select("symbol", "ts").distinct()
    at_end = series.join(ends, ["symbol", "ts"], "left_semi").select(fields)
    same = rows.where("ts = last").select(fields)
    changed = at_end.exceptAll(same).unionByName(same.exceptAll(at_end)).select("symbol").distinct()
    changed = stored(changed, "backfill-replaced")
    whole = series.join(changed, "symbol", "left_semi").join(ends, ["symbol", "ts"], "left_anti").select(fields)
    replacing = rows.where("ts = last").join(changed, "symbol", "left_semi").select(fields)
    new = stored(whole.unionByName(replacing).unionByName(rows.where("last is null or ts > last").select(fields)), "backfilled")
    return None if new.isEmpty() else publish(new, root, changed)


def extend_with_quotes(spark: SparkSession, root: str, payloads: DataFrame) -> DataFrame:
    """Apply quote responses in order to the store, once each, and return the outcomes of all responses so far.

    Strictly newer bars are added if a response overlaps the end of its series.
    Otherwise the gap is logged under ``root``/gaps with its run time.
    """
    outcomes = state.read_all(spark, f"{root}/outcomes", OUTCOME_SCHEMA)
    payloads = payloads.join(outcomes.select("fetch_id"), "fetch_id", "left_anti")
    if not payloads.isEmpty():
        last = read_series(spark, root).groupBy("symbol").agg(F.max("ts").alias("stored_last"))
        lines = parse_quote_payloads(payloads)
        judged, _ = apply_quote_updates(None, payloads, lines, last)
        judged = stored(judged, "quote-outcomes")
        added = lines.join(judged.where("status = 'appended'").select("fetch_id", "prior_last_ts"), "fetch_id")
        added = added.where("prior_last_ts is null or ts > prior_last_ts").select(*BAR_COLUMNS, F.lit("quotes").alias("origin"))
        added = stored(added, "quote-bars")
        if not added.isEmpty():
            publish(added, root)
        runs = state.written_batches(spark, f"{root}/outcomes")
        run = runs[-1] + 1 if runs else 0
        gaps = judged.where("status = 'gap'").select("symbol", "fetch_id", F.localtimestamp().alias("run_at"))
        state.write_batch(gaps, f"{root}/gaps", run)
        state.write_batch(judged, f"{root}/outcomes", run)
    return state.read_all(spark, f"{root}/outcomes", OUTCOME_SCHEMA)
