"""Worked examples and properties on small rows built here (all values are made up)."""

import datetime as dt

import pytest
from candlewick.operators import evaluation, horizon, labels, sequences, signals, trials
from candlewick.sources import pages

T0 = dt.datetime(2024, 1, 2, 9, 30)


def bars_of(spark, closes, symbol="AAA"):
    rows = [(symbol, T0 + dt.timedelta(minutes=30 * i), c, c, c, c, 1.0) for i, c in enumerate(closes)]
    return spark.createDataFrame(
        rows, "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double"
    )


CLOSES = [100.0, 103.0, 101.0, 98.0, 104.0, 104.0]


def test_forward_max_and_drawdown(spark):
    mx = [round(r["max_return"], 4) for r in horizon.forward_max_return(bars_of(spark, CLOSES), 3).orderBy("ts").collect()]
    dd = [round(r["max_drawdown"], 4) for r in horizon.forward_drawdown(bars_of(spark, CLOSES), 3).orderBy("ts").collect()]
    assert mx == [3.0, 0.0, 2.9703, 6.1224]
    assert dd == [0.0, -4.8544, -2.9703, 0.0]


def test_threshold_labels_example(spark):
    out = labels.threshold_labels(bars_of(spark, CLOSES), 2, 0.02, 0.02).orderBy("ts").collect()
    assert [r["label"] for r in out] == ["none", "short", "long", "long"]


def test_exact_threshold_does_not_clear(spark):
    out = labels.threshold_labels(bars_of(spark, [100.0, 102.0]), 1, 0.02, None).collect()
    assert out[0]["label"] == "none"


def test_sequence_windows_example(spark):
    out = sequences.sequence_windows(bars_of(spark, CLOSES), 3, 2).orderBy("ts").collect()
    assert [r["closes"] for r in out] == [[103.0, 101.0, 98.0], [98.0, 104.0, 104.0]]


def test_chrono_split_example(spark):
    out = sequences.chrono_split(bars_of(spark, [float(i) for i in range(10)])).orderBy("ts").collect()
    assert [r["split"] for r in out] == ["training"] * 7 + ["validation"] * 2 + ["test"]


def test_drop_consecutive_example(spark):
    lab = bars_of(spark, [1.0] * 6)
    flags = ["long", "long", "none", "long", "long", "long"]
    rows = [(r["symbol"], r["ts"], flags[i]) for i, r in enumerate(lab.orderBy("ts").collect())]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, label string")
    kept = labels.drop_consecutive_signals(df).orderBy("ts").collect()
    assert [rows.index((r["symbol"], r["ts"], r["label"])) for r in kept] == [0, 2, 3]


def test_shuffle_batches_properties(spark):
    ex = bars_of(spark, [float(i) for i in range(100)]).select("symbol", "ts")
    a = {(r["symbol"], r["ts"]): (r["batch"], r["pos"]) for r in sequences.shuffle_batches(ex, 32, 7, bucket_bits=3).collect()}
    b = {(r["symbol"], r["ts"]): (r["batch"], r["pos"]) for r in sequences.shuffle_batches(ex.repartition(5), 32, 7, bucket_bits=3).collect()}
    assert a == b and len(a) == 100
    assert sorted(a.values()) == [(i // 32, i % 32) for i in range(100)]


def test_balance_classes_exact_and_stable(spark):
    rows = [("AAA", T0 + dt.timedelta(minutes=i), "none" if i % 4 else "long") for i in range(40)]
    rows += [("BBB", T0 + dt.timedelta(minutes=i), "none") for i in range(5)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, label string")
    out = sequences.balance_classes(df, 3).collect()
    assert sum(r["label"] == "long" for r in out) == 10 and sum(r["label"] == "none" for r in out) == 10
    assert {r["symbol"] for r in out} == {"AAA"}
    again = sequences.balance_classes(df.repartition(3), 3).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def _layout(spark, sell):
    reg = spark.createDataFrame(
        [(1, 8, 8, 0.02, sell, "30T", 1, 1, ["AAA"], ["AAA"], 0.5, "m", dt.datetime(2024, 1, 1))],
        "model_id int, foresight int, hindsight int, buy_threshold double, sell_threshold double, "
        "hindsight_interval string, n_tickers int, n_target_tickers int, targets array<string>, "
        "inputs array<string>, validation_accuracy double, model_path string, registered_at timestamp_ntz",
    )
    return reg


def test_recommend_examples(spark):
    reg = _layout(spark, 0.02)
    log = spark.createDataFrame(
        [(1, 1, T0, [0.6, 0.1, 0.3], T0), (2, 1, T0, [0.4, 0.2, 0.4], T0)],
        "pred_id bigint, model_id int, ts timestamp_ntz, scores array<double>, logged_at timestamp_ntz",
    )
    out = {r["pred_id"]: r for r in signals.recommend(signals.prediction_rows(log, reg)).collect()}
    assert (out[1]["symbol"], out[1]["side"]) == ("AAA", "long")
    assert (out[2]["symbol"], out[2]["side"]) == (None, "none")


def test_argmax_nan_wins(spark):
    log = spark.createDataFrame(
        [(1, 1, T0, [0.1, float("nan"), 0.9, float("nan")], T0), (2, 1, T0, [0.5, 0.5], T0)],
        "pred_id bigint, model_id int, ts timestamp_ntz, scores array<double>, logged_at timestamp_ntz",
    )
    out = {r["pred_id"]: r["pos"] for r in signals.argmax_scores(log).collect()}
    assert out == {1: 1, 2: 0}


def test_cooldown_example(spark):
    rows = [(1, i, 100 + i, T0 + dt.timedelta(minutes=i), "AAA", "long" if i in (0, 1, 2, 3, 4, 7) else "none", 8, "30T")
            for i in range(9)]
    df = spark.createDataFrame(rows, "model_id int, row bigint, pred_id bigint, ts timestamp_ntz, symbol string, "
                                     "side string, foresight int, hindsight_interval string")
    got = sorted(r["row"] for r in signals.signal_cooldown(df).collect())
    assert got == [0, 3, 7]


def test_top_signals_example(spark):
    bars_pos = [10, 11, 30, 50, 51]
    scores = [0.9, 0.8, 0.7, 0.6, 0.5]
    named = spark.createDataFrame(
        [(i, 0, 1, T0 + dt.timedelta(minutes=30 * b), "AAA", "long", s) for i, (b, s) in enumerate(zip(bars_pos, scores))]
        + [(100 + b, 1, 1, T0 + dt.timedelta(minutes=30 * b), None, "none", 0.0) for b in range(60)],
        "pred_id bigint, pos int, model_id int, ts timestamp_ntz, symbol string, side string, score double",
    )
    got = [r["pred_id"] for r in signals.top_signals(named).orderBy("rank").collect()]
    assert got == [1, 2]


def test_signal_profit_example(spark):
    series = spark.createDataFrame(
        [("AAA", "30T", 1, T0, 100.0), ("AAA", "30T", 3, T0 + dt.timedelta(hours=1), 102.0)],
        "symbol string, interval string, rn int, ts timestamp_ntz, close double",
    )
    sig = spark.createDataFrame([(1, 1, T0, "AAA", "long", 2, "30T")],
                                "pred_id bigint, model_id int, ts timestamp_ntz, symbol string, side string, "
                                "foresight int, hindsight_interval string")
    out = signals.price_signals(sig, series).collect()
    assert round(out[0]["profit"], 4) == 3.9388


def test_auc_example(spark):
    rows = [(1, "none" if lab else "long", 0.0, None, s, 1) for lab, s in zip([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])]
    att = spark.createDataFrame(rows, "model_id int, label string, long_score double, short_score double, "
                                      "none_score double, sides int")
    counts = evaluation.class_score_counts(att, spark.createDataFrame([(1,)], "model_id int"))
    curve = evaluation.roc_curve(counts)
    assert evaluation.roc_auc(counts).collect()[0]["auc"] == 0.75


def test_parse_hyperparams_values(spark):
    # Made-up log rows; the last text is deliberately not a dictionary.
    log = spark.createDataFrame(
        [(1, "0", None, "{'a': 1, 'b': True, 'c': None, 'd': 'x', 'e': 1e-05}", 1.0, None, 1.0, T0),
         (1, "1", None, "not a dict", 1.0, None, 1.0, T0 + dt.timedelta(seconds=1))],
        "study_id bigint, trial string, fold int, params string, loss double, accuracy double, "
        "seconds double, logged_at timestamp_ntz",
    )
    got = {r["name"]: r["value"] for r in trials.parse_hyperparams(log).collect()}
    assert got == {"a": "1", "b": "true", "c": None, "d": "x", "e": "1e-05"}


def test_extract_symbols_rules(spark):
    # Made-up listing pages.
    html0 = "<a href='/symbol/abc'>x</a><a href=\"/symbols/zzz\">y</a><a>none</a><a href=\"https://h/symbol/Def?t=1\">z</a>"
    html1 = "<a href=\"/symbol/ABC\">x</a><a href=\"/symbol/ghi/symbol/jkl\">w</a>"
    df = spark.createDataFrame([(2, "u", html1), (1, "u", html0)], "page_id bigint, url string, html string")
    got = {r["symbol"]: (r["rank"], r["first_page_id"], r["pages"]) for r in pages.extract_symbols(df).collect()}
    assert got == {"ABC": (1, 1, 2), "DEF?T=1": (2, 1, 1), "GHI": (3, 2, 1)}


def _quote_lines(spark, fetch_times):
    t = [T0 + dt.timedelta(minutes=30 * i) for i in range(8)]
    fetches = spark.createDataFrame([(f, "AAA", t[0] + dt.timedelta(seconds=f)) for f in fetch_times],
                                    "fetch_id bigint, symbol string, fetched_at timestamp_ntz")
    lines = spark.createDataFrame(
        [(f, i, "AAA", t[k], 1.0, 1.0, 1.0, 1.0, 1.0) for f, ks in fetch_times.items() for i, k in enumerate(ks, 1)],
        "fetch_id bigint, line int, symbol string, ts timestamp_ntz, open double, high double, low double, "
        "close double, volume double",
    )
    return fetches, lines


@pytest.mark.parametrize("k,n,expected", [(5, 3, [0, 1, 2]), (3, 7, [0, 0, 0, 1, 1, 2, 2])])
def test_fold_blocks(spark, k, n, expected):
    out = sequences.assign_folds(bars_of(spark, [1.0] * n), k).orderBy("ts").collect()
    assert [r["fold"] for r in out] == expected
