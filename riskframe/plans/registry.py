"""Vehicle-registry and churn-snapshot jobs."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.encoding import fit_sorted_codes, keep_top_values as keep_top_op
from ..session import new_work_dir
from ..sources.tables import read_table

REGISTRY_CATEGORIES = ["marca_revisada", "modelo", "clase", "color1"]


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted integer codes for brand, model, class and colour of the registry."""
    return fit_sorted_codes(read_table(spark, data_dir, "vehicle_registry"), REGISTRY_CATEGORIES)


def keep_top_values(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Brand and class with all but the six most common levels lumped into 'OTRO'."""
    r = read_table(spark, data_dir, "vehicle_registry").select("placa", "motor", "marca_revisada", "clase")
    out = keep_top_op(r, ["marca_revisada", "clase"], n=n, other="OTRO", keep_na=True, suffix="_top")
    return out.select("placa", "motor", F.col("marca_revisada_top").alias("marca_top"), F.col("clase_top"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LABEL_ENCODE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, v AS value, (dense_rank() OVER (ORDER BY v) - 1)::INT AS code
FROM (SELECT DISTINCT {c} AS v FROM vehicle_registry WHERE {c} IS NOT NULL)""" for c in REGISTRY_CATEGORIES)

KEEP_TOP_VALUES_SQL = """WITH m AS (SELECT marca_revisada AS v FROM vehicle_registry WHERE marca_revisada IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 6),
c AS (SELECT clase AS v FROM vehicle_registry WHERE clase IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 6)
SELECT placa, motor,
  CASE WHEN marca_revisada IS NULL THEN NULL WHEN marca_revisada IN (SELECT v FROM m) THEN marca_revisada ELSE 'OTRO' END AS marca_top,
  CASE WHEN clase IS NULL THEN NULL WHEN clase IN (SELECT v FROM c) THEN clase ELSE 'OTRO' END AS clase_top
FROM vehicle_registry"""

LATEST_CHURN_PER_PLATE_SQL = """WITH s AS (SELECT max(periodo) AS p FROM churn_scores WHERE periodo BETWEEN 201807 AND 201812)
SELECT p_auto, max(prob) AS prob, max(periodo)::INT AS periodo FROM churn_scores, s
WHERE periodo = s.p AND p_auto IS NOT NULL GROUP BY p_auto"""
