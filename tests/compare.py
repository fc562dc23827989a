"""Multiset comparison of a Spark result with a DuckDB result."""
import math
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def _cell(v):
    if v is None or v is pd.NaT:
        return "∅"
    if isinstance(v, float):
        return "∅" if math.isnan(v) else f"{v:.9g}"
    if hasattr(v, "isoformat"):
        s = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return s[:-9] if s.endswith(" 00:00:00") else s
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    try:
        if pd.isna(v):
            return "∅"
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        return _cell(v.tolist())
    return str(v)


def rows(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_cell(v.to_pydatetime() if hasattr(v, "to_pydatetime") else v) for v in rec))
    return sorted(out)


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    a = spark_df.toPandas()
    cols = list(a.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"oracle lacks {missing}"
    ra, rb = rows(a, cols), rows(duck_df, cols)
    assert len(ra) == len(rb), f"{len(ra)} rows vs {len(rb)}"
    bad = [(x, y) for x, y in zip(ra, rb) if x != y]
    assert not bad, f"first differences: {bad[:3]}"
