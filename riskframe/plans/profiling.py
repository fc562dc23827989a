"""Profiling jobs over the tables of the data set."""
from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import profiling as prof
from ..operators.cleaning import downcast_plan
from ..sources.tables import DATASET_TABLES, read_table

# Columns that never enter a model: identifiers, dates, premiums, claims and raw codes.
EXCLUDED_COLUMNS = [
    "unnamed_0", "id_poliza", "id_certific", "cuc", "placa", "nro_motor", "periodo", "fecinicert",
    "fecfincert", "fecanul", "fecanucert", "prima_emitida", "prima_contable", "nro_siniestros",
    "mto_siniestro", "fec_nacimiento", "ubigeo", "ubigeo_emp",
]
# Categorical columns whose levels are treated as ordered codes.
ORDINAL_COLUMNS = [
    "cono_agrup", "giro", "tipo_doc_emp", "tipo_empresa", "banco_princ_0", "entidad_princ_0",
    "estado_civil", "modular", "claseplanveh", "tipcandes", "canaldes",
]


def _policies(spark, data_dir):
    return read_table(spark, data_dir, "policy_history")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of every table of the data set."""
    parts = [prof.table_shape(read_table(spark, data_dir, t), t) for t in DATASET_TABLES]
    return reduce(DataFrame.unionByName, parts)


def top_values(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Six most frequent values of every text column of the policy table."""
    return prof.top_values(_policies(spark, data_dir), n=n)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact description of every numeric column of the policy table."""
    return prof.describe_columns(_policies(spark, data_dir))


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass description of numeric policy columns with sketch quantiles."""
    return prof.approx_describe_columns(_policies(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of every policy column."""
    return prof.approx_distinct_counts(_policies(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling role of every policy column."""
    return prof.column_roles(_policies(spark, data_dir), EXCLUDED_COLUMNS, ORDINAL_COLUMNS)


def category_levels(spark: SparkSession, data_dir: str, max_levels: int = 200) -> DataFrame:
    """Distinct levels of the low-cardinality text columns of the policy table."""
    return prof.category_levels(_policies(spark, data_dir), max_levels=max_levels)


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest storage type of every numeric policy column."""
    return downcast_plan(_policies(spark, data_dir))
