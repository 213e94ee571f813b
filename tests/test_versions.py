"""The versioned bar store: what every updater may change, and what readers see."""

import datetime as dt

from candlewick.operators import versions

BARS = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 2, 10, minute)


def bars(spark, rows, origin=None):
    made = spark.createDataFrame([(symbol, at(minute), *[value] * 5) for symbol, minute, value in rows], BARS)
    return made.selectExpr("*", f"'{origin}' as origin") if origin else made


def series(spark, root, version=None):
    return sorted((row.symbol, row.ts.minute, row.close, row.origin) for row in versions.read_series(spark, root, version).collect())


def response(spark, fetches):
    """Made-up responses of the quote service."""
    rows = []
    for fetch, symbol, lines in fetches:
        body = "timestamp,open,high,low,close,volume\n" + "\n".join(f"2024-01-02 10:{minute:02}:00,{v},{v},{v},{v},{v}" for minute, v in lines)
        rows.append((fetch, symbol, at(59), body))
    return spark.createDataFrame(rows, "fetch_id long, symbol string, fetched_at timestamp_ntz, body string")


def test_updaters_extend_one_store(spark, tmp_path):
    root = str(tmp_path / "store")
    assert series(spark, root) == []
    first = versions.publish(bars(spark, [("A", 1, 1.0), ("A", 2, 2.0), ("A", 2, 2.0), ("B", 5, 5.0)], "store"), root)
    before = series(spark, root)

    backfill = bars(spark, [("A", 1, 9.0), ("A", 2, 2.5), ("A", 3, 3.0), ("C", 7, 7.0)])
    assert versions.extend_with_backfill(spark, root, backfill) == first + 1
    spliced = [("A", 1, 1.0, "store"), ("A", 2, 2.5, "backfill"), ("A", 3, 3.0, "backfill"), ("B", 5, 5.0, "store"), ("C", 7, 7.0, "backfill")]
    assert series(spark, root) == spliced and series(spark, root, first) == before
    assert versions.extend_with_backfill(spark, root, backfill) is None

    fetches = response(spark, [(1, "A", [(4, 4.0), (3, 3.0)]), (2, "B", [(9, 9.0)]), (3, "D", [(1, 1.0)])])
    for _ in range(2):
        outcomes = {row.fetch_id: row.status for row in versions.extend_with_quotes(spark, root, fetches).collect()}
        assert outcomes == {1: "appended", 2: "gap", 3: "appended"}
        assert series(spark, root) == sorted([*spliced, ("A", 4, 4.0, "quotes"), ("D", 1, 1.0, "quotes")])
        assert [row.symbol for row in spark.read.parquet(f"{root}/gaps").collect()] == ["B"]


def test_broken_update_stays_invisible(spark, tmp_path):
    """A part without a version, and a version that was not written to its end."""
    root = tmp_path / "store"
    versions.publish(bars(spark, [("A", 1, 1.0)], "store"), str(root))
    bars(spark, [("A", 2, 2.0)], "store").write.parquet(str(root / "parts" / "part=broken"))
    (root / "versions" / "version=2").mkdir()
    assert series(spark, str(root)) == [("A", 1, 1.0, "store")]
    assert versions.publish(bars(spark, [("A", 3, 3.0)], "store"), str(root)) == 3
    assert series(spark, str(root)) == [("A", 1, 1.0, "store"), ("A", 3, 3.0, "store")]
