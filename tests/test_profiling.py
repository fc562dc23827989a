"""Profiles and approximate jobs against references computed here with DuckDB and pandas."""
import math

import numpy as np
import pyarrow as pa
import pytest

from riskframe.plans import evaluation, policy, profiling

from .compare import assert_same, duckdb_over
from .conftest import data_dir

DATA = data_dir("sf0.01")


@pytest.fixture(scope="module")
def con():
    return duckdb_over(DATA)


@pytest.fixture(scope="module")
def policies(con):
    return con.execute("SELECT * FROM policy_history").df()


def _string_cols(con):
    return [r[0] for r in con.execute("DESCRIBE policy_history").fetchall() if r[1] == "VARCHAR"]


def _numeric_cols(con):
    return [(r[0], r[1]) for r in con.execute("DESCRIBE policy_history").fetchall()
            if r[1] in ("BIGINT", "INTEGER", "DOUBLE", "SMALLINT", "TINYINT", "FLOAT")]


def test_top_values(spark, con):
    parts = [f"SELECT '{c}' AS column_name, {c} AS value FROM policy_history WHERE {c} IS NOT NULL" for c in _string_cols(con)]
    sql = f"""SELECT column_name, rank::INT AS rank, value, n FROM (
      SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank FROM (
        SELECT column_name, value, count(*) AS n FROM ({' UNION ALL '.join(parts)}) GROUP BY column_name, value))
      WHERE rank <= 6"""
    assert_same(profiling.top_values(spark, DATA), con.execute(sql).df())


def test_category_levels(spark, con):
    parts = [f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM policy_history WHERE {c} IS NOT NULL" for c in _string_cols(con)]
    sql = f"""SELECT column_name, value, n_levels::INT AS n_levels FROM (SELECT *, count(*) OVER (PARTITION BY column_name) AS n_levels
      FROM ({' UNION ALL '.join(parts)})) WHERE n_levels < 200"""
    assert_same(profiling.category_levels(spark, DATA), con.execute(sql).df())


def test_describe_columns(spark, con, policies):
    got = {r["column_name"]: r for r in profiling.describe_columns(spark, DATA).collect()}
    assert set(got) == {c for c, _ in _numeric_cols(con)}
    for c, _ in _numeric_cols(con):
        s = policies[c].astype(float)
        r = got[c]
        assert r["n_null"] == int(s.isna().sum()) and r["count"] == int(s.notna().sum())
        assert r["n_distinct"] == int(s.dropna().nunique())
        if s.notna().sum() == 0:
            continue
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert r[name] == pytest.approx(float(np.quantile(s.dropna(), q)), rel=1e-9, abs=1e-9)
        assert r["mean"] == pytest.approx(float(s.mean()), rel=1e-9)
        assert (r["min"], r["max"]) == (float(s.min()), float(s.max()))
        if s.notna().sum() > 1:
            assert r["std"] == pytest.approx(float(s.std()), rel=1e-9)


def test_approx_describe_within_bounds(spark, policies):
    for r in profiling.approx_describe_columns(spark, DATA).collect():
        s = policies[r["column_name"]].astype(float).dropna().sort_values().to_numpy()
        n = len(s)
        assert r["count"] == n
        if n == 0:
            continue
        exact = len(np.unique(s))
        assert abs(r["n_distinct"] - exact) <= 0.05 * exact
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = r[name]
            ranks = np.nonzero(s == v)[0]
            assert len(ranks) > 0
            target = q * (n - 1)
            assert min(abs(ranks - target)) <= 0.01 * n + 1


def test_approx_distinct_within_bounds(spark, policies):
    for r in profiling.approx_distinct_counts(spark, DATA).collect():
        exact = policies[r["column_name"]].dropna().nunique()
        if exact == 0:
            assert r["n_distinct_approx"] == 0
        else:
            assert abs(r["n_distinct_approx"] - exact) <= 0.05 * exact


def test_approx_auc_close_to_exact(spark):
    exact = {r["modelo"]: r for r in evaluation.auc_gini(spark, DATA).collect()}
    for r in evaluation.approx_auc(spark, DATA).collect():
        e = exact[r["modelo"]]
        assert (r["n_pos"], r["n_neg"]) == (e["n_pos"], e["n_neg"])
        assert abs(r["auc_approx"] - e["auc"]) <= 0.005


def test_table_shape(spark, con):
    got = {r["table_name"]: r for r in profiling.table_shape(spark, DATA).collect()}
    for t, r in got.items():
        cols = [x[0] for x in con.execute(f"DESCRIBE {t}").fetchall()]
        assert r["n_rows"] == con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        assert (r["n_columns"], list(r["column_names"])) == (len(cols), cols)


def test_column_roles(spark, con):
    got = {r["column_name"]: r["role"] for r in profiling.column_roles(spark, DATA).collect()}
    assert got["unnamed_0"] == "excluded" and got["giro"] == "ordinal" and got["sexo"] == "nominal"
    assert got["sumaseg"] == "numerical" and len(got) == len(con.execute("DESCRIBE policy_history").fetchall())


def test_downcast(spark, policies):
    got = {r["column_name"]: r for r in profiling.downcast_numeric(spark, DATA).collect()}
    for c, r in got.items():
        s = policies[c].dropna()
        if r["old_type"] in ("int", "bigint") and len(s):
            lo, hi = s.min(), s.max()
            want = "tinyint" if lo > -128 and hi < 127 else "smallint" if lo > -32768 and hi < 32767 else \
                "int" if lo > -2 ** 31 and hi < 2 ** 31 - 1 else "bigint"
            assert r["new_type"] == want
        if r["old_type"] == "double" and len(s):
            ok = bool((s.astype(np.float32).astype(np.float64) == s).all())
            assert r["new_type"] == ("float" if ok else "double")


def test_repeated_holdout_shares(spark):
    df = policy.repeated_holdout(spark, DATA).toPandas()
    n = df["unnamed_0"].nunique()
    wide = df.pivot(index="unnamed_0", columns="split", values="is_test")
    for k in range(1, 6):
        assert abs(wide[k].mean() - 0.25) <= 4 * math.sqrt(0.1875 / n)
    for a in range(1, 6):
        for b in range(a + 1, 6):
            assert abs((wide[a] & wide[b]).mean() - 1 / 16) <= 4 * math.sqrt(0.0586 / n)
