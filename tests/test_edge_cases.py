"""Hand-worked cases for the column functions and operators, on rows built here."""
import pytest
from pyspark.sql import functions as F

from riskframe.functions.dates import months_diff_30day, months_diff_calendar, parse_date, parse_datetime
from riskframe.functions.periods import cover_date_period, period_gap
from riskframe.functions.text import geo_prefix, word_tokens, zero_pad_id, composite_key
from riskframe.operators.cleaning import downcast_plan, row_null_count, snapshot_deltas
from riskframe.operators.dedupe import dedupe_max_score, keep_extreme
from riskframe.operators.encoding import apply_level_codes, fit_rare_levels, fit_sorted_codes
from riskframe.operators.evaluation import auc_table, roc_curve, temporal_split_flags, threshold_metrics
from riskframe.operators.history import claim_recency, history_summary, lag_columns
from riskframe.operators.profiling import describe_columns, spread
from riskframe.operators.windows import group_fill, rolling


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_zero_pad_and_key(spark):
    got = one(spark, zero_pad_id("d"), [("1234",), ("123456789",), (None,), ("-12",)], "d string")
    assert got == ["00001234", "123456789", None, "-0000012"]
    assert one(spark, composite_key("t", "d"), [("1", "07"), (None, "1"), ("6", None)], "t string, d string") == ["1-07", None, None]


def test_geo_prefix(spark):
    assert one(spark, geo_prefix("u"), [(150101,), (40101,), (100000,), (None,)], "u int") == ["1501", "0401", None, None]


def test_tokens(spark):
    # Made-up vehicle description with brackets, a hyphen, a slash and a one-letter word.
    assert one(spark, word_tokens("t"), [("TR (Pick-Up)/SOAT a",)], "t string") == [["tr", "pickup", "soat"]]


def test_cover_dates(spark):
    got = one(spark, cover_date_period("t"), [("15-MAR-17",), ("01-JAN-99",), ("01-ENE-17",), ("31/12/2016",), ("",), (None,)], "t string")
    assert got == [201703, 209901, None, None, None, None]


def test_period_gap(spark):
    rows = [(201801, 201801), (201801, 201802), (201712, 201803), (201803, 201601), (None, 201801)]
    assert one(spark, period_gap("a", "b"), rows, "a int, b int") == [0, 0, 2, 25, None]
    assert one(spark, period_gap("b", "a"), rows, "a int, b int") == [0, 0, 2, 25, None]


def test_month_differences(spark):
    rows = [("2018-01-31 00:00:00", "31/1/2018", "1/3/2018")]
    df = spark.createDataFrame(rows, "ts string, a string, b string").select(
        F.col("ts").cast("timestamp_ntz").alias("ts"), parse_date("a").alias("a"), parse_date("b").alias("b"))
    r = df.select(months_diff_30day(F.col("a").cast("timestamp_ntz"), "b").alias("m30"),
                  months_diff_calendar("a", "b").alias("mcal")).first()
    assert (r["m30"], r["mcal"]) == (0, 2)


def test_parsers(spark):
    texts = [("1/2/2018",), ("31/02/2018",), (" 1/2/2018",), ("2018-02-01",), ("201802",), ("N/D",)]
    assert [str(x) if x else None for x in one(spark, parse_date("t"), texts, "t string")] == ["2018-02-01", None, None, None, None, None]
    ts = [str(x) if x else None for x in one(spark, parse_datetime("t"), texts, "t string")]
    assert ts == ["2018-02-01 00:00:00", None, None, "2018-02-01 00:00:00", "2018-02-01 00:00:00", None]


def test_deltas_and_null_count(spark):
    df = spark.createDataFrame([(10.0, None, 15.0, 4.0)], "s_0 double, s_6 double, s_12 double, s_24 double")
    r = snapshot_deltas(df.withColumn("n", row_null_count(["s_0", "s_6", "s_12", "s_24"])), ["s"]).first()
    assert (r["s_d6"], r["s_d12"], r["s_d24"], r["n"]) == (-10.0, 5.0, -6.0, 1)


def test_history_summary_and_recency(spark):
    df = spark.createDataFrame([("c", "p", 201701 + i, n, 0.0) for i, n in enumerate([0, 2, 0, 0])],
                               "cuc string, placa string, periodo int, nro_siniestros int, mto_siniestro double")
    lags = lag_columns(["cuc", "placa"], ["periodo"], ["nro_siniestros", "mto_siniestro"], 7, 1)
    out = df.select("*", *lags).select("periodo", *history_summary("nro_siniestros", "mto_siniestro"),
                                       claim_recency("nro_siniestros").alias("rec")).orderBy("periodo").collect()
    first, last = out[0], out[-1]
    assert (first["nro_renovaciones"], first["nro_siniestros_total"], first["nro_siniestros_promedio"], first["rec"]) == (0, 0, None, 0)
    assert (last["nro_renovaciones"], last["nro_siniestros_total"], last["rec"]) == (3, 2, 2)
    assert last["nro_siniestros_promedio"] == pytest.approx(2 / 3)


def test_downcast_bounds(spark):
    df = spark.createDataFrame([(i, i) for i in range(128)], "a long, b long").withColumn(
        "a", F.when(F.col("a") < 127, F.col("a")))
    got = {r["column_name"]: r["new_type"] for r in downcast_plan(df).collect()}
    assert got == {"a": "tinyint", "b": "smallint"}
    f = spark.createDataFrame([(0.5, 0.1)], "x double, y double")
    assert {r["column_name"]: r["new_type"] for r in downcast_plan(f).collect()} == {"x": "float", "y": "double"}


def _series(spark, vals):
    return spark.createDataFrame([("g", "k", i, v) for i, v in enumerate(vals)], "cuc string, placa string, periodo int, x double")


def test_rolling_and_expanding(spark):
    df = _series(spark, [1.0, 2.0, None, 4.0, 5.0])
    s = rolling(df, ["cuc", "placa"], ["periodo"], ["x"], "sum", 3, 2, "_s").orderBy("periodo").collect()
    m = rolling(df, ["cuc", "placa"], ["periodo"], ["x"], "mean", 3, 2, "_m").orderBy("periodo").collect()
    e = rolling(df, ["cuc", "placa"], ["periodo"], ["x"], "sum", 0, 3, "_e").orderBy("periodo").collect()
    assert [r["x_s"] for r in s] == [None, 3.0, 3.0, 6.0, 9.0]
    assert [r["x_m"] for r in m] == [None, 1.5, 1.5, 3.0, 4.5]
    assert [r["x_e"] for r in e] == [None, None, None, 7.0, 12.0]
    with pytest.raises(ValueError):
        rolling(df, ["cuc"], ["periodo"], ["x"], "median", 3, 1, "_q")


def test_group_fill_stays_in_group(spark):
    rows = [("A", i, v) for i, v in enumerate([None, 1.0, None, 3.0, None])] + [("B", i, None) for i in range(2)]
    df = spark.createDataFrame(rows, "id string, p int, x double")
    out = group_fill(df, "id", [("p", "asc_nulls_first")], ["x"]).orderBy("id", "p").collect()
    assert [r["x"] for r in out] == [1.0, 1.0, 3.0, 3.0, 3.0, None, None]


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "v double")
    r = describe_columns(df).first()
    assert (r["q25"], r["q50"], r["q75"], r["n_null"], r["n_distinct"]) == (1.75, 3.0, 5.5, 1, 4)
    assert r["std"] == pytest.approx(4.0311, abs=1e-4)


def test_describe_odd_columns(spark):
    import numpy as np
    import pandas as pd
    nan = float("nan")
    rows = [
        (1.0, None, 5, -3.5), (nan, None, 5, -3.5), (2.0, None, None, 1e12), (2.0, None, None, -3.5),
        (None, None, None, 0.0), (7.25, None, None, 1e-9),
    ]
    df = spark.createDataFrame(rows, "a double, all_null double, one int, wide double").repartition(3)
    got = {r["column_name"]: r for r in describe_columns(df).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "all_null", "one", "wide"]).astype(float)
    for c in pdf.columns:
        s = pdf[c].dropna()
        r = got[c]
        assert (r["n_null"], r["count"], r["n_distinct"]) == (len(pdf) - len(s), len(s), s.nunique())
        if s.empty:
            assert all(r[k] is None for k in ("mean", "std", "min", "max", "q25", "q50", "q75"))
            continue
        assert (r["min"], r["max"]) == (s.min(), s.max())
        assert r["mean"] == pytest.approx(s.mean(), rel=1e-12)
        assert r["std"] == (pytest.approx(s.std(), rel=1e-9) if len(s) > 1 else None)
        for q, k in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert r[k] == pytest.approx(float(np.quantile(s, q)), rel=1e-12)
    assert got["one"]["data_type"] == "int" and got["one"]["q50"] == 5.0


def test_spread_only_widens_narrow_input(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    assert sorted(r[0] for r in spread(narrow).collect()) == list(range(100))
    wide = spark.range(100).repartition(cores + 3)
    assert spread(wide) is wide


def test_max_score_keeps_first_row(spark):
    df = spark.createDataFrame([("X", 0.2, "a", 1), ("X", 0.9, "b", 2)], "k string, s double, t string, o int")
    r = dedupe_max_score(df, "k", "s", ["o"]).collect()
    assert [(x["k"], x["s"], x["t"]) for x in r] == [("X", 0.9, "a")]


def test_latest_wins_null_loses(spark):
    df = spark.createDataFrame([("k", None, 1.0), ("k", 2, 0.0), ("k", 2, 5.0)], "key string, t int, v double")
    r = keep_extreme(df, ["key"], ["t", "v"], largest=True, count_col="n").first()
    assert (r["t"], r["v"], r["n"]) == (2, 5.0, 3)


def test_sorted_codes(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "c string")
    assert sorted((r["value"], r["code"]) for r in fit_sorted_codes(df, ["c"]).collect()) == [("a", 0), ("b", 1)]


def test_rare_levels(spark):
    df = spark.createDataFrame([("x",)] * 99 + [("y",)] * 100, "c string")
    got = {(r["level"], r["n_rows"]) for r in fit_rare_levels(df, ["c"], 100).collect()}
    assert got == {("otro", 99), ("y", 100)}


def test_temporal_split_anchor(spark):
    df = spark.createDataFrame([(p,) for p in (201401, 201706, 201707, 201708, 201709, 201812)], "perini int")
    out = {r["perini"]: r for r in temporal_split_flags(df, "perini").collect()}
    assert out[201706]["in_train"] and not out[201707]["in_train"]
    assert out[201707]["in_test1"] and out[201708]["in_test1"] and out[201709]["in_test2"]
    assert out[201812]["in_recent"] and not out[201812]["in_test_all"]


def test_threshold_and_auc(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)], "g string, y int, s double")
    t = {r["threshold"]: r for r in threshold_metrics(df, ["g"], "y", "s", [0.35, 0.9]).collect()}
    assert (t[0.35]["n_predicted"], t[0.35]["recall"], t[0.35]["accuracy"]) == (3, 1.0, 0.75)
    assert t[0.35]["precision"] == pytest.approx(2 / 3)
    assert (t[0.9]["n_predicted"], t[0.9]["recall"], t[0.9]["accuracy"], t[0.9]["precision"]) == (0, 0.0, 0.5, 0.0)
    a = auc_table(df, ["g"], "y", "s").first()
    assert (a["auc"], a["gini"]) == (0.75, 0.5)
    roc = roc_curve(df, ["g"], "y", "s").collect()
    assert len(roc) == 5 and {(r["fpr"], r["tpr"]) for r in roc if r["threshold"] is None} == {(0.0, 0.0)}


def test_wide_rows_pass_the_dictionary_joins_as_one_value(spark):
    rows = spark.createDataFrame([("a", None, 1), ("b", "x", 2), ("z", "x", 3)], "k string, m string, n int").select(
        "*", *[(F.col("n") + i).alias(f"w{i}") for i in range(50)])
    dictionary = spark.createDataFrame(
        [("k", "a", 0), ("k", "b", 1), ("k", "otro", 2), ("m", "nan", 0)], "column_name string, level string, code int")
    out = apply_level_codes(rows, dictionary, ["k", "m"])
    assert out.columns == rows.columns + ["k_code", "m_code"]
    assert [tuple(r) for r in out.orderBy("n").select("k", "m", "w49", "k_code", "m_code").collect()] == [
        ("a", None, 50, 0, 0), ("b", "x", 51, 1, None), ("z", "x", 52, 2, None)]
    node, joins = out._jdf.queryExecution().optimizedPlan(), []
    while node.children().size():
        if node.nodeName() == "Join":
            joins.append(node.output().size())
        node = node.children().apply(0)
    assert len(joins) == 2 and max(joins) < 10


def test_codes_are_the_same_looked_up_or_joined(spark):
    df = spark.createDataFrame([("a", "x"), (None, "y"), ("new", None), ("otro", "x")], "p string, q string")
    dictionary = spark.createDataFrame(
        [("p", "a", 0, 1), ("p", "nan", 1, 1), ("p", "otro", 2, 1), ("q", "x", 0, 1), ("r", "x", 5, 1)], "column_name string, level string, code int, n_rows int")
    expected = [("a", "x", 0, 0), ("new", None, 2, None), ("otro", "x", 2, 0), (None, "y", 1, None)]
    for limit, joins in ((500, 0), (2, 1), (0, 2)):
        coded = apply_level_codes(df, dictionary, ["p", "q"], lookup_levels=limit)
        assert coded.columns == ["p", "q", "p_code", "q_code"]
        assert sorted(map(tuple, coded.collect()), key=str) == sorted(expected, key=str)
        assert coded._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == joins
