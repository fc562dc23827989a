"""Jobs over stored validation scores: cut-offs, threshold tables, ROC, AUC and reports."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.evaluation import (
    apply_threshold as cut, approx_auc_table, auc_table, rmse, roc_curve as roc_op,
    threshold_grid, threshold_metrics as threshold_op,
)
from ..sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_labels")


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """0/1 predictions at a cut-off; a missing score predicts 0."""
    s = _scores(spark, data_dir)
    return s.select("obs_id", "modelo", cut("probabilidad", threshold).alias("pred"))


def threshold_metrics(spark: SparkSession, data_dir: str, step: float = 0.05) -> DataFrame:
    """Predicted positives, recall, accuracy and precision per model over a cut-off grid."""
    s = _scores(spark, data_dir).where(F.col("observado").isNotNull())
    return threshold_op(s, ["modelo"], "observado", "probabilidad", threshold_grid(step))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each model's validation scores."""
    return roc_op(_scores(spark, data_dir), ["modelo"], "observado", "probabilidad")


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC and Gini of each model's validation scores."""
    return auc_table(_scores(spark, data_dir), ["modelo"], "observado", "probabilidad")


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per model from fine score cells, for very large score tables."""
    return approx_auc_table(_scores(spark, data_dir), ["modelo"], "observado", "probabilidad")


def holdout_evaluation_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """AUC, Gini, RMSE, precision and recall at 0.5 per model and holdout split."""
    s = _scores(spark, data_dir).where(F.col("observado").isNotNull() & F.col("probabilidad").isNotNull())
    keys = ["modelo", "particion"]
    auc = auc_table(s, keys, "observado", "probabilidad").select(*keys, "auc", "gini")
    pred = F.col("probabilidad") >= F.lit(threshold)
    pos = F.col("observado") == 1
    base = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(pos.cast("long")).alias("n_pos"),
        rmse("observado", "probabilidad").alias("rmse"),
        F.sum((pred & pos).cast("long")).alias("_tp"),
        F.sum(pred.cast("long")).alias("_pp"),
    )
    out = base.join(auc, keys, "left")
    ratio = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return out.select(
        *keys, "n_rows", F.col("n_pos").cast("bigint").alias("n_pos"), "auc", "gini", "rmse",
        ratio("_tp", "_pp").alias("precision_50"), ratio("_tp", "n_pos").alias("recall_50"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

APPLY_THRESHOLD_SQL = """SELECT obs_id, modelo, CASE WHEN probabilidad >= 0.5 THEN 1 ELSE 0 END AS pred FROM scored_labels"""

THRESHOLD_METRICS_SQL = """WITH s AS (SELECT * FROM scored_labels WHERE observado IS NOT NULL),
t AS (SELECT round(i * 0.05, 2)::DOUBLE AS threshold FROM range(20) r(i)),
c AS (SELECT modelo, threshold,
  count(*) FILTER (WHERE probabilidad >= threshold) AS n_predicted,
  count(*) FILTER (WHERE probabilidad >= threshold AND observado = 1) AS tp,
  count(*) FILTER (WHERE NOT coalesce(probabilidad >= threshold, false) AND observado = 0) AS tn,
  count(*) FILTER (WHERE observado = 1) AS pos, count(*) AS n
  FROM s, t GROUP BY modelo, threshold)
SELECT modelo, threshold, n_predicted::BIGINT AS n_predicted,
  CASE WHEN pos > 0 THEN tp / pos ELSE 0.0 END AS recall,
  CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy,
  CASE WHEN n_predicted > 0 THEN tp / n_predicted ELSE 0.0 END AS precision
FROM c"""

_CLEAN_SCORES = "SELECT * FROM scored_labels WHERE observado IS NOT NULL AND probabilidad IS NOT NULL"

ROC_CURVE_SQL = f"""WITH s AS ({_CLEAN_SCORES}),
tot AS (SELECT modelo, count(*) FILTER (WHERE observado = 1) AS p, count(*) FILTER (WHERE observado = 0) AS n FROM s GROUP BY 1),
pts AS (SELECT DISTINCT modelo, probabilidad AS threshold FROM s)
SELECT pts.modelo, pts.threshold,
  CASE WHEN tot.n > 0 THEN (SELECT count(*) FROM s WHERE s.modelo = pts.modelo AND s.observado = 0 AND s.probabilidad >= pts.threshold) / tot.n END AS fpr,
  CASE WHEN tot.p > 0 THEN (SELECT count(*) FROM s WHERE s.modelo = pts.modelo AND s.observado = 1 AND s.probabilidad >= pts.threshold) / tot.p END AS tpr
FROM pts JOIN tot USING (modelo)
UNION ALL SELECT modelo, NULL, CASE WHEN n > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 0.0 END FROM tot"""

_AUC_BY = """WITH s AS ({src}),
r AS (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY probabilidad) AS lo,
  count(*) OVER (PARTITION BY {keys}, probabilidad) AS ties FROM s),
g AS (SELECT {keys}, count(*) FILTER (WHERE observado = 1) AS n_pos, count(*) FILTER (WHERE observado = 0) AS n_neg,
  sum(CASE WHEN observado = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum FROM r GROUP BY {keys})
SELECT {keys}, CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc,
  n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg FROM g"""

AUC_GINI_SQL = f"""SELECT modelo, auc, 2 * auc - 1 AS gini, n_pos, n_neg FROM ({_AUC_BY.format(src=_CLEAN_SCORES, keys='modelo')})"""

HOLDOUT_EVALUATION_REPORT_SQL = f"""WITH a AS ({_AUC_BY.format(src=_CLEAN_SCORES, keys='modelo, particion')}),
b AS (SELECT modelo, particion, count(*) AS n_rows, sqrt(avg(power(observado - probabilidad, 2))) AS rmse,
  count(*) FILTER (WHERE probabilidad >= 0.5 AND observado = 1) AS tp, count(*) FILTER (WHERE probabilidad >= 0.5) AS pp
  FROM ({_CLEAN_SCORES}) GROUP BY ALL)
SELECT modelo, particion, n_rows::BIGINT AS n_rows, a.n_pos, a.auc, 2 * a.auc - 1 AS gini, rmse,
  CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision_50,
  CASE WHEN a.n_pos > 0 THEN tp / a.n_pos ELSE 0.0 END AS recall_50
FROM b JOIN a USING (modelo, particion)"""
