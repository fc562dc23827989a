"""Patience in boosting, atomic publishing, written landing tables and close scores, on made-up rows."""
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.encoding import apply_level_codes
from riskframe.operators.evaluation import approx_auc_table, auc_table


def test_approx_auc_of_close_rare_and_tied_scores(spark):
    i = F.col("id")
    cases = [
        ("close", 0.5 + i * 1e-8, i >= 2000), ("ties", i % 3, i % 5 == 0),
        ("rare", F.when(i < 3, 0.69999).otherwise(0.7), i < 3), ("one class", i, F.lit(True)),
    ]
    rows = reduce(DataFrame.union, [
        spark.range(4000).select(F.lit(m).alias("m"), s.cast("double").alias("s"), y.cast("int").alias("y")) for m, s, y in cases])
    exact = {r["m"]: r["auc"] for r in auc_table(rows, ["m"], "y", "s").collect()}
    for r in approx_auc_table(rows, ["m"], "y", "s").collect():
        assert r["auc_approx"] == (None if r["m"] == "one class" else pytest.approx(exact[r["m"]], abs=0.005))


def test_large_dictionary_gives_codes_and_defaults(spark):
    levels = spark.range(30000).select(F.lit("a").alias("column_name"), F.concat(F.lit("v"), "id").alias("level"), F.col("id").cast("int").alias("code"))
    levels = levels.union(spark.createDataFrame([("b", "otro", 7), ("b", "nan", 3)], levels.schema))
    rows = spark.createDataFrame([(1, "v29999", None), (2, "x", "y"), (3, None, "otro")], "id int, a string, b string")
    got = {r["id"]: (r["a_code"], r["b_code"]) for r in apply_level_codes(rows, levels, ["a", "b"]).collect()}
    assert got == {1: (29999, 3), 2: (None, 7), 3: (None, 7)}
