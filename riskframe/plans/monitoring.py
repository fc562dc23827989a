"""Monitoring jobs: renewals kept and lost, churn scores against outcomes, values that cleaning discards."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import cover_date_period, period_add
from ..functions.scales import (
    CREDIT_RATINGS, DISTRICT_NSE_LEVELS, NSE_LEVELS, SEGMENT_LEVELS, SEX_LEVELS, age_from_birthdate, education_level, map_ordinal,
)
from ..functions.text import geo_prefix
from ..operators.cleaning import NO_CANCELLATION
from ..operators.evaluation import auc_table
from ..sources.tables import read_table
from . import policy

# Months between a churn snapshot and the renewals that are then in preparation.
LEAD_MONTHS = 2
# Values that mean 'none' or 'unknown', by column.
MEANT_AS_NULL = {"fecanul": NO_CANCELLATION, "nse_ubigeo": "P", "segmento_interno": "7.SIN SEGMENTO"}


def annual_covers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    """Annual covers of vehicles with a plate, and the latest month in which any cover starts.

    ``renewed``: some policy row of any length or premium continues the cover, that is, has the same
    customer and plate and starts in the month in which the cover ends.
    """
    periods = policy.one_row_per_period(policy.policies_cleaned(spark, data_dir))
    latest = periods.select(F.max("perini")).scalar()
    starts = read_table(spark, data_dir, "policy_history").select(
        F.col("cuc"), F.col("placa"), cover_date_period("fecinicert").alias("perfin"), F.lit(True).alias("_continued")).distinct()
    covers = periods.where("placa IS NOT NULL").select("cuc", "placa", "perfin", "peranu_pol", "peranu_cert", "canaldes", "prima_emitida")
    return covers.join(starts, ["cuc", "placa", "perfin"], "left").withColumn("renewed", F.coalesce("_continued", F.lit(False))).drop("_continued"), latest


def renewal_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covers that ended, by month and sales channel: renewed, cancelled early or lost, and the premium kept."""
    covers, latest = annual_covers(spark, data_dir)
    cancelled = F.coalesce(F.least("peranu_pol", "peranu_cert") < F.col("perfin"), F.lit(False))
    outcome = F.when(F.col("renewed"), "renewed").when(cancelled, "cancelled").otherwise("lost")
    kept = F.when(F.col("renewed"), F.col("prima_emitida")).otherwise(0.0)
    totals = covers.where(F.col("perfin") <= latest).withColumn("outcome", outcome).groupBy(F.col("perfin").alias("end_month"), "canaldes").agg(
        F.count("*").alias("n_covers"), *[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in ("renewed", "cancelled", "lost")],
        F.sum("prima_emitida").alias("premium_ended"), F.sum(kept).alias("premium_renewed"))
    return totals.select("end_month", "canaldes", "n_covers", "n_renewed", "n_cancelled", "n_lost",
                         (F.col("n_renewed") / F.col("n_covers")).alias("renewal_rate"), "premium_ended", "premium_renewed")


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each churn snapshot against the renewals of two months later."""
    churn = read_table(spark, data_dir, "churn_scores")
    snapshots = churn.select(F.col("periodo").alias("snapshot"), period_add("periodo", LEAD_MONTHS).alias("end_month")).distinct()
    scores = churn.where("p_auto IS NOT NULL").groupBy(F.col("periodo").alias("snapshot"), F.col("p_auto").alias("placa")).agg(F.max("prob").alias("score"))
    covers, latest = annual_covers(spark, data_dir)
    covers = covers.join(snapshots, F.col("perfin") == F.col("end_month")).where(
        F.coalesce(F.least("peranu_pol", "peranu_cert") >= F.col("snapshot"), F.lit(True)))
    known = F.col("end_month") <= latest
    rated = covers.join(scores, ["snapshot", "placa"], "left").select(
        "snapshot", "score", F.when(known, (~F.col("renewed")).cast("int")).alias("churned"))
    scored = F.col("score").isNotNull()
    totals = rated.groupBy("snapshot").agg(
        F.count("*").alias("n_covers"), F.count_if(scored).alias("n_scored"), F.avg("score").alias("mean_score"),
        F.count_if(scored & (F.col("churned") == 1)).alias("n_churned"))
    auc = auc_table(rated, ["snapshot"], "churned", "score").select("snapshot", "auc")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return snapshots.join(totals, "snapshot", "left").join(auc, "snapshot", "left").select(
        "snapshot", "end_month", zero("n_covers").alias("n_covers"), zero("n_scored").alias("n_scored"), "mean_score",
        F.when(known, zero("n_churned")).alias("n_churned"),
        F.when(known & (F.col("n_scored") > 0), F.col("n_churned") / F.col("n_scored")).alias("churn_rate"), "auc")


def _results() -> dict[str, Column]:
    """What cleaning makes of each column that it reads by a rule."""
    scales = {
        **{f"nse_interno{s}": NSE_LEVELS for s in ("", "_0", "_6", "_12", "_24")}, **{f"cal_gral_{k}": CREDIT_RATINGS for k in (0, 6, 12, 24)},
        "sexo": SEX_LEVELS, "segmento_interno": SEGMENT_LEVELS, "nse_ubigeo": DISTRICT_NSE_LEVELS,
    }
    return {
        **{c: cover_date_period(c) for c in ("fecinicert", "fecfincert", "fecanul", "fecanucert")},
        **{c: map_ordinal(c, levels) for c, levels in scales.items()},
        "grado_instruccion": education_level("grado_instruccion"), "fec_nacimiento": age_from_birthdate("fec_nacimiento", policy.AGE_AS_OF_YEAR),
        "ubigeo": geo_prefix("ubigeo"), "ubigeo_emp": geo_prefix("ubigeo_emp"),
    }


def discarded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that no cleaning rule understands, with their rows and months."""
    def lost(column: str, result: Column) -> Column:
        text = F.col(column).cast("string")
        wrong = result.isNull() & (text != F.lit(MEANT_AS_NULL[column])) if column in MEANT_AS_NULL else result.isNull()
        return F.struct(F.lit(column).alias("column_name"), F.when(wrong, text).alias("value"))

    found = F.filter(F.array(*[lost(c, r) for c, r in _results().items()]), lambda f: f["value"].isNotNull())
    rows = read_table(spark, data_dir, "policy_history").select("periodo", F.explode(found).alias("found"))
    return rows.groupBy("found.column_name", "found.value").agg(
        F.count("*").alias("n_rows"), F.min("periodo").alias("first_periodo"), F.max("periodo").alias("last_periodo"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COVERS_SQL = f"""h AS ({policy._PERIODS_SQL}), t AS (SELECT max(perini) AS latest FROM h),
c AS (SELECT h.*, EXISTS (FROM (SELECT cuc, placa, {policy._cover_period_sql('fecinicert')} AS start FROM policy_history) s
    WHERE s.cuc = h.cuc AND s.placa = h.placa AND s.start = h.perfin) AS renewed FROM h WHERE placa IS NOT NULL)"""

RENEWAL_RETENTION_SQL = f"""WITH {_COVERS_SQL},
o AS (SELECT *, NOT renewed AND coalesce(least(peranu_pol, peranu_cert) < perfin, false) AS cancelled FROM c, t WHERE perfin <= latest)
SELECT perfin AS end_month, canaldes, count(*) AS n_covers, count_if(renewed) AS n_renewed, count_if(cancelled) AS n_cancelled,
  count_if(NOT renewed AND NOT cancelled) AS n_lost, count_if(renewed) / count(*) AS renewal_rate, sum(prima_emitida) AS premium_ended,
  sum(CASE WHEN renewed THEN prima_emitida ELSE 0 END) AS premium_renewed FROM o GROUP BY ALL"""

CHURN_BACKTEST_SQL = f"""WITH {_COVERS_SQL},
s AS (SELECT DISTINCT periodo AS snapshot, ((periodo // 100 * 12 + periodo % 100 + 1) // 12 * 100 + (periodo % 100 + 1) % 12 + 1)::INT AS end_month
  FROM churn_scores),
r AS (SELECT snapshot, end_month, renewed, (SELECT max(prob) FROM churn_scores x WHERE x.periodo = snapshot AND x.p_auto = placa) AS score
  FROM s JOIN c ON perfin = end_month WHERE coalesce(peranu_pol >= snapshot, true) AND coalesce(peranu_cert >= snapshot, true)),
a AS (SELECT x.snapshot, avg(CASE WHEN x.score > y.score THEN 1 WHEN x.score = y.score THEN 0.5 ELSE 0 END) AS auc
  FROM r x JOIN r y ON x.snapshot = y.snapshot AND NOT x.renewed AND y.renewed AND x.score IS NOT NULL AND y.score IS NOT NULL GROUP BY ALL)
SELECT s.snapshot, s.end_month, count(r.snapshot) AS n_covers, count(score) AS n_scored, avg(score) AS mean_score,
  CASE WHEN s.end_month <= latest THEN count_if(score IS NOT NULL AND NOT renewed) END AS n_churned,
  CASE WHEN s.end_month <= latest AND count(score) > 0 THEN count_if(score IS NOT NULL AND NOT renewed) / count(score) END AS churn_rate,
  CASE WHEN s.end_month <= latest THEN any_value(auc) END AS auc
FROM s CROSS JOIN t LEFT JOIN r USING (snapshot) LEFT JOIN a USING (snapshot) GROUP BY s.snapshot, s.end_month, latest"""

_RESULTS_SQL = {
    **{c: policy._cover_period_sql(c) for c in ("fecinicert", "fecfincert", "fecanul", "fecanucert")},
    **{f"nse_interno{s}": policy._scale_sql(f"nse_interno{s}", NSE_LEVELS) for s in ("", "_0", "_6", "_12", "_24")},
    **{f"cal_gral_{k}": policy._scale_sql(f"cal_gral_{k}", CREDIT_RATINGS) for k in (0, 6, 12, 24)},
    "sexo": policy._scale_sql("sexo", SEX_LEVELS), "segmento_interno": policy._scale_sql("segmento_interno", SEGMENT_LEVELS),
    "nse_ubigeo": policy._scale_sql("nse_ubigeo", DISTRICT_NSE_LEVELS),
    "grado_instruccion": "nullif(substr(grado_instruccion, 1, 3) IN ('EDU', 'ILE', 'PRI', 'SEC', 'TEC', 'SUP'), false)",
    "fec_nacimiento": "TRY_CAST(right(fec_nacimiento, 4) AS DOUBLE)",
    "ubigeo": policy._geo_sql("ubigeo"), "ubigeo_emp": policy._geo_sql("ubigeo_emp"),
}

DISCARDED_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c}::VARCHAR AS value, count(*) AS n_rows, min(periodo) AS first_periodo, max(periodo) AS last_periodo
FROM policy_history WHERE {c} IS NOT NULL AND {r} IS NULL AND {c}::VARCHAR <> '{MEANT_AS_NULL.get(c, "(none)")}' GROUP BY ALL"""
    for c, r in _RESULTS_SQL.items())
