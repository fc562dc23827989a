"""Vehicle histories when one customer holds very many rows without a plate."""
from pyspark.sql import functions as F

from riskframe.operators.windows import rolling
from riskframe.plans import policy

from .conftest import data_dir

SRC = data_dir("sf0.001")


def _largest_share(df):
    """Share of the rows that the fullest partition holds."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_rows_without_plate_are_spread_and_change_no_history(spark):
    cleaned = policy.policies_cleaned(spark, SRC)
    n = F.col("n")
    loose = cleaned.orderBy("unnamed_0").limit(1).withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(599)))).withColumns({
        "placa": F.lit(None).cast("string"), "periodo": (196001 + F.floor(n / 12) * 100 + n % 12).cast("int"),
        "unnamed_0": (1_000_000 + n).cast(dict(cleaned.dtypes)["unnamed_0"]),
    }).select(*cleaned.columns)
    known = F.col("placa").isNotNull()
    columns = policy.CLAIM_HISTORY_COLUMNS
    history = policy.with_claim_history(cleaned.unionByName(loose))
    got = history.where(known).select(*columns)
    expected = policy.with_claim_history(cleaned).where(known).select(*columns)
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
    unknown = history.where("unnamed_0 >= 1000000")
    assert unknown.count() == 600
    assert unknown.where(F.coalesce(*[F.col(c).cast("string") for c in policy.LAG_NAMES]).isNotNull()).count() == 0
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _largest_share(unknown) < 0.5
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_history_shuffles_the_rows_once(spark):
    plan = policy.claim_history(spark, SRC)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_rolling_gives_rows_without_key_no_result(spark):
    rows = [(None, i, 1.0) for i in range(100)] + [("a", i, 1.0) for i in range(4)]
    df = spark.createDataFrame(rows, "k string, at int, x double")
    out = rolling(df, ["k"], ["at"], ["x"], "sum", 3, 3, "_sum").collect()
    assert sorted((r["at"], r["x_sum"]) for r in out if r["k"]) == [(0, None), (1, None), (2, 3.0), (3, 3.0)]
    assert all(r["x_sum"] is None for r in out if r["k"] is None) and len(out) == 104
