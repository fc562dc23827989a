"""Portfolio jobs: vehicle identity, loss experience and coverage of the renewal list."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import period_add, period_year
from ..operators.components import connected_groups
from ..sources.tables import read_table
from . import policy

SCORING_FLOOR_MONTHS = 12


def _mark(kind: str, text: str) -> Column:
    """A plate or engine number as compared, told apart by its kind; null if empty."""
    value = F.upper(F.trim(F.col(text)))
    return F.when(value != "", F.concat(F.lit(f"{kind}:"), value))


def identify_vehicles(policies: DataFrame, registry: DataFrame) -> DataFrame:
    """One vehicle for all records that share a plate or an engine number, directly or through others.

    ``policies``: ``unnamed_0``, ``placa``, ``nro_motor``; ``registry``: ``placa``, ``motor``. Case and outer
    spaces do not matter. Returns ``unnamed_0``, ``vehicle_id`` (the vehicle's smallest ``unnamed_0``),
    ``n_rows`` and ``n_plates`` (policy rows and different plates of the vehicle). A policy with neither
    plate nor engine number is a vehicle of its own.
    """
    marks = policies.select("unnamed_0", _mark("plate", "placa").alias("plate"), _mark("engine", "nro_motor").alias("engine"))
    registered = registry.select(_mark("plate", "placa").alias("plate"), _mark("engine", "motor").alias("engine"))
    links = marks.select("plate", "engine").unionAll(registered).select(
        F.coalesce("plate", "engine").alias("a"), F.coalesce("engine", "plate").alias("b"))
    groups = connected_groups(links.distinct())

    # Rows are summed up per plate or engine number first, so a plate on very many rows is one row here.
    node = F.coalesce("plate", "engine")
    totals = marks.where(node.isNotNull()).groupBy(node.alias("node")).agg(
        F.min("unnamed_0").alias("first"), F.count("*").alias("rows"), F.count_if(F.col("plate").isNotNull()).alias("plated"))
    grouped = totals.join(groups, "node")
    vehicles = grouped.groupBy("group").agg(
        F.min("first").alias("vehicle_id"), F.sum("rows").alias("n_rows"), F.count_if(F.col("plated") > 0).alias("n_plates"))
    known = grouped.select("node", "group").join(vehicles, "group").select("node", "vehicle_id", "n_rows", "n_plates")
    return marks.select("unnamed_0", node.alias("node")).join(known, "node", "left").select(
        "unnamed_0", F.coalesce("vehicle_id", "unnamed_0").alias("vehicle_id"),
        F.coalesce("n_rows", F.lit(1)).cast("bigint").alias("n_rows"), F.coalesce("n_plates", F.lit(0)).cast("bigint").alias("n_plates"))


def vehicle_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle of every policy row, whatever happened to its plate."""
    return identify_vehicles(read_table(spark, data_dir, "policy_history"), read_table(spark, data_dir, "vehicle_registry"))


def portfolio_loss_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium, claims and loss ratio by cover year, by plan class within it, and by sales channel within that."""
    rows = policy.one_row_per_period(policy.policies_cleaned(spark, data_dir)).select(
        period_year("perini").cast("int").alias("cover_year"), "claseplanveh", "canaldes", "prima_emitida", "nro_siniestros", "mto_siniestro")
    year, plan, channel = F.col("cover_year"), F.col("claseplanveh"), F.col("canaldes")
    # ``grouping`` tells a column left out of a level from a null in the data.
    totals = rows.groupingSets([[year], [year, plan], [year, plan, channel]], year, plan, channel).agg(
        (F.lit(3) - F.grouping("claseplanveh") - F.grouping("canaldes")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_policies"), F.sum("prima_emitida").alias("premium"),
        F.coalesce(F.sum("nro_siniestros"), F.lit(0)).cast("bigint").alias("n_claims"), F.sum("mto_siniestro").alias("claim_amount"))
    return totals.select(
        "level", "cover_year", "claseplanveh", "canaldes", "n_policies", "premium", "n_claims", "claim_amount",
        (F.col("n_claims") / F.col("n_policies")).alias("frequency"),
        F.when(F.col("n_claims") != 0, F.col("claim_amount") / F.col("n_claims")).alias("severity"),
        (F.col("claim_amount") / F.col("premium")).alias("loss_ratio"))


def renewal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each vehicle on the renewal list gets a score, or why it gets none."""
    renewals = read_table(spark, data_dir, "renewals").groupBy("id_asegurado", "placa").agg(F.count("*").alias("n_rows"))
    persons = read_table(spark, data_dir, "persons").where("id_persona IS NOT NULL").groupBy("id_persona").agg(F.min("cuc").alias("cuc"))
    periods = policy.one_row_per_period(policy.policies_cleaned(spark, data_dir))
    floor = periods.select(period_add(F.max("perini"), -SCORING_FLOOR_MONTHS)).scalar()
    latest = periods.where("cuc IS NOT NULL AND placa IS NOT NULL").groupBy("cuc", "placa").agg(F.max("periodo").alias("last_periodo"))
    status = (
        F.when(F.col("id_persona").isNull(), "unknown_person").when(F.col("placa").isNull(), "no_plate")
        .when(F.col("last_periodo").isNull(), "no_history").when(F.col("last_periodo") < floor, "expired").otherwise("scored"))
    return renewals.join(persons, F.col("id_asegurado") == F.col("id_persona"), "left").join(latest, ["cuc", "placa"], "left").select(
        "id_asegurado", "placa", "cuc", status.alias("status"), "last_periodo", "n_rows")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PORTFOLIO_LOSS_EXPERIENCE_SQL = f"""WITH p AS (SELECT (perini // 100)::INT AS cover_year, * FROM ({policy._PERIODS_SQL})),
g AS (SELECT (3 - grouping(claseplanveh) - grouping(canaldes))::INT AS level, cover_year, claseplanveh, canaldes,
    count(*) AS n_policies, sum(prima_emitida) AS premium, coalesce(sum(nro_siniestros), 0)::BIGINT AS n_claims,
    sum(mto_siniestro) AS claim_amount
  FROM p GROUP BY GROUPING SETS ((cover_year), (cover_year, claseplanveh), (cover_year, claseplanveh, canaldes)))
SELECT *, n_claims / n_policies AS frequency, CASE WHEN n_claims <> 0 THEN claim_amount / n_claims END AS severity,
  claim_amount / premium AS loss_ratio FROM g"""

RENEWAL_COVERAGE_SQL = f"""WITH h AS ({policy._PERIODS_SQL}),
f AS (SELECT max(perini // 100 * 12 + perini % 100) - 12 AS floor FROM h),
r AS (SELECT id_asegurado, placa, count(*) AS n_rows FROM renewals GROUP BY ALL),
l AS (SELECT cuc, placa, max(periodo)::INT AS last_periodo FROM h GROUP BY ALL)
SELECT r.id_asegurado, r.placa, p.cuc, n_rows, last_periodo,
  CASE WHEN p.id_persona IS NULL THEN 'unknown_person' WHEN r.placa IS NULL THEN 'no_plate' WHEN last_periodo IS NULL THEN 'no_history'
    WHEN last_periodo // 100 * 12 + last_periodo % 100 < floor THEN 'expired' ELSE 'scored' END AS status
FROM r LEFT JOIN persons p ON p.id_persona = r.id_asegurado LEFT JOIN l ON l.cuc = p.cuc AND l.placa = r.placa CROSS JOIN f"""
