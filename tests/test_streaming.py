"""Streams restarted mid-way finish with the batch result, without loss or repeats."""
import os

import pytest
from pyspark.sql import functions as F

from riskframe.plans import bureau, policy
from riskframe.streaming import jobs
from riskframe.streaming import tables as st

from .compare import rows
from .conftest import data_dir

SRC = data_dir("sf0.01")


def _land(spark, folder, name, n_parts, first):
    """Write the table as ``n_parts`` files; only the first ``first`` of them for now."""
    t = spark.read.parquet(f"{SRC}/{name}.parquet")
    parts = t.withColumn("_part", F.pmod(F.xxhash64(*t.columns), F.lit(n_parts))).cache()
    def put(i):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
        f = [x for x in os.listdir(f"{folder}/tmp{i}") if x.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp{i}/{f}", f"{folder}/{name}-{i:03d}.parquet")
    for i in range(first):
        put(i)
    return t.schema, lambda: [put(i) for i in range(first, n_parts)]


def _same(a, b):
    assert rows(a.toPandas(), a.columns) == rows(b.toPandas(), a.columns)


def test_policy_cleaning_resumes(spark, scratch):
    schema, rest = _land(spark, f"{scratch}/in", "policy_history", 4, 2)
    src = lambda: st.file_stream(spark, f"{scratch}/in", "policy_history-*.parquet", schema, max_files=1)
    jobs.run_policy_cleaning(src(), f"{scratch}/out", f"{scratch}/ck")
    rest()
    jobs.run_policy_cleaning(src(), f"{scratch}/out", f"{scratch}/ck")
    _same(spark.read.parquet(f"{scratch}/out"), policy.policy_cleaning(spark, SRC))


def test_bureau_upsert_resumes(spark, scratch):
    schema, rest = _land(spark, f"{scratch}/in", "bureau_monthly", 3, 1)
    src = lambda: st.file_stream(spark, f"{scratch}/in", "bureau_monthly-*.parquet", schema, max_files=1)
    jobs.run_bureau_upsert(src(), f"{scratch}/panel", f"{scratch}/ck")
    rest()
    jobs.run_bureau_upsert(src(), f"{scratch}/panel", f"{scratch}/ck")
    got = jobs.current_panel(spark.read.parquet(f"{scratch}/panel"))
    _same(got, bureau.bureau_latest_report(spark, SRC))


def test_vehicle_state_resumes(spark, scratch):
    schema, rest = _land(spark, f"{scratch}/in", "policy_history", 3, 1)
    src = lambda: st.file_stream(spark, f"{scratch}/in", "policy_history-*.parquet", schema, max_files=1)
    jobs.run_vehicle_claims_state(src(), f"{scratch}/state", f"{scratch}/ck")
    rest()
    jobs.run_vehicle_claims_state(src(), f"{scratch}/state", f"{scratch}/ck")
    got = {(r["cuc"], r["placa"]): r[2:] for r in jobs.vehicle_states(spark.read.parquet(f"{scratch}/state")).collect()}
    periods = {}
    for r in sorted(policy.policy_cleaning(spark, SRC).collect(), key=lambda r: r["unnamed_0"]):
        if r["cuc"] is not None and r["placa"] is not None:
            periods.setdefault((r["cuc"], r["placa"]), {}).setdefault(r["periodo"], r)
    assert got.keys() == periods.keys()
    for vehicle, seen in periods.items():
        counts = [r["nro_siniestros"] for r in seen.values() if r["nro_siniestros"] is not None]
        amounts = [r["mto_siniestro"] for r in seen.values() if r["mto_siniestro"] is not None]
        last = max(seen)
        assert got[vehicle] == (last, len(seen), sum(counts), pytest.approx(sum(amounts)), seen[last]["nro_siniestros"])
