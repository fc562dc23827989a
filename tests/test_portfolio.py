"""Vehicle identity against union-find, and laws that tie portfolio jobs together."""
import pytest
from pyspark.sql import functions as F

from riskframe.plans import policy, portfolio

from .conftest import data_dir


def union_find(policies, registry):
    """Expected rows of the vehicle-identity job."""
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    def marks(plate, engine):
        found = [(kind, t.strip(" ").upper()) for kind, t in (("p", plate), ("e", engine)) if t is not None]
        return [m for m in found if m[1]]

    for _, plate, engine in [*policies, *[(None, *r) for r in registry]]:
        found = marks(plate, engine)
        if len(found) == 2:
            root[find(found[0])] = find(found[1])
    vehicles = {}
    for row, plate, engine in policies:
        found = marks(plate, engine)
        rows, plates = vehicles.setdefault(find(found[0]) if found else ("row", row), ([], set()))
        rows.append(row)
        plates |= {m for m in found if m[0] == "p"}
    return sorted((row, min(rows), len(rows), len(plates)) for rows, plates in vehicles.values() for row in rows)


def identified(spark, policies, registry):
    found = portfolio.identify_vehicles(
        spark.createDataFrame(policies, "unnamed_0 bigint, placa string, nro_motor string"),
        spark.createDataFrame(registry, "placa string, motor string"))
    return sorted(map(tuple, found.collect()))


def test_long_chains_and_a_shared_plate(spark):
    # Made-up rows: a chain of 400 links in mixed order, a plate that a third of the rows share, and odd rows.
    chain = [(i, f"P{(i * 7) % 400}", f"m{(i * 7) % 400} ") for i in range(400)]
    links = [(f" p{i + 1}", f"M{i}") for i in range(399)] * 2
    shared = [(1000 + i, "HOT-1", f"H{i}") for i in range(250)]
    odd = [(2000, None, None), (2001, " ", ""), (2002, "M5", None), (2003, None, "h7"), (2004, "LONE-1", None)]
    policies, registry = chain + shared + odd, links + [(None, None), ("", "X"), ("Y", None)]
    assert identified(spark, policies, registry) == union_find(policies, registry)


def test_no_rows(spark):
    assert identified(spark, [], []) == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_tables(spark, name):
    import os
    folder = data_dir(name)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    policies = list(map(tuple, spark.read.parquet(f"{folder}/policy_history.parquet").select("unnamed_0", "placa", "nro_motor").collect()))
    registry = list(map(tuple, spark.read.parquet(f"{folder}/vehicle_registry.parquet").select("placa", "motor").collect()))
    assert sorted(map(tuple, portfolio.vehicle_identity(spark, folder).collect())) == union_find(policies, registry)


def test_totals_agree_at_every_level(spark):
    levels = portfolio.portfolio_loss_experience(spark, data_dir("sf0.001")).groupBy("level").agg(
        F.sum("n_policies"), F.sum("n_claims"), F.round(F.sum("premium"), 2), F.round(F.sum("claim_amount"), 2)).collect()
    assert len(levels) == 3 and len({tuple(r)[1:] for r in levels}) == 1


def test_scored_plates_are_those_of_the_scoring_base(spark):
    folder = data_dir("sf0.01")
    covered = portfolio.renewal_coverage(spark, folder).where("status = 'scored'").select("placa").distinct().collect()
    assert set(covered) == set(policy.renewal_scoring_base(spark, folder).select("placa").collect())
