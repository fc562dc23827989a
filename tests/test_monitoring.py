"""Feature drift against plain counting, delivered files, and equal-sized groups."""
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators.drift import distribution_drift


def plain_drift(old, new, kind):
    """Null shares and drift of two lists of values."""
    share = lambda rows: sum(v is None for v in rows) / len(rows) if rows else None
    a, b = [v for v in old if v is not None], [v for v in new if v is not None]
    if not a or not b:
        return share(old), share(new), None
    if kind == "number":
        return share(old), share(new), max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)
    return share(old), share(new), sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in set(a + b)) / 2


def test_drift_equals_plain_counting(spark):
    rng = random.Random(1)
    value = lambda scale: None if rng.random() < 0.2 else round(rng.gauss(0, scale), 1)  # many ties
    rows = [(i % 3 == 0, i % 3 == 1, value(1), value(1 + i % 3), None, value(3) if i % 3 else None, rng.randrange(5)) for i in range(600)]
    df = spark.createDataFrame(rows, "old boolean, new boolean, same double, wider double, empty double, late double, code int")
    numbers = ["same", "wider", "empty", "late"]
    found = {r["feature"]: tuple(r)[2:] for r in distribution_drift(df, numbers, ["code"], F.col("old"), F.col("new")).collect()}
    for i, name in enumerate(numbers + ["code"], 2):
        expected = plain_drift([r[i] for r in rows if r[0]], [r[i] for r in rows if r[1]], "category" if name == "code" else "number")
        assert found[name] == pytest.approx(expected), name
    # Without rows in one group there is nothing to compare.
    for r in distribution_drift(df.where("old"), numbers, ["code"], F.col("old"), F.col("new")).collect():
        assert r["null_new"] is None and r["drift"] is None
    example = spark.createDataFrame([(i < 4, i >= 4, float(i % 4 + 1 + i // 4 * 2)) for i in range(8)], "old boolean, new boolean, x double")
    assert distribution_drift(example, ["x"], [], F.col("old"), F.col("new")).first()["drift"] == 0.5


def test_drift_of_many_features_reads_few_columns_at_once(spark, monkeypatch):
    monkeypatch.setattr("riskframe.operators.drift.FEATURES_AT_ONCE", 3)
    df = spark.range(40).select((F.col("id") < 20).alias("old"), (F.col("id") >= 20).alias("new"), *[
        (F.col("id") % 20 + F.when(F.col("id") >= 20, i).otherwise(0)).alias(f"x{i}") for i in range(7)], (F.col("id") % 2).alias("code"))
    found = {r["feature"]: (r["kind"], r["drift"]) for r in distribution_drift(df, [f"x{i}" for i in range(7)], ["code"], F.col("old"), F.col("new")).collect()}
    assert found == {f"x{i}": ("number", pytest.approx(i / 20)) for i in range(7)} | {"code": ("category", 0)}
