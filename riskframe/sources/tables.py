"""Tables of a data set, stored as ``<folder>/<name>.parquet``."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables of the motor-insurance data set, in their usual order.
DATASET_TABLES = [
    "policy_history", "vehicle_registry", "renewals", "persons",
    "churn_scores", "bureau_monthly", "scored_labels", "landed_files",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_ALIAS_PREFIX = "riskframe.table."


def set_table_names(spark: SparkSession, names: dict[str, str]) -> None:
    """Read the logical tables from data sets with other names (e.g. a monthly extract)."""
    for logical, actual in names.items():
        spark.conf.set(_ALIAS_PREFIX + logical, actual)


def table_names(spark: SparkSession) -> dict[str, str]:
    """The data-set names in use for the logical tables that were renamed."""
    out = {}
    for t in DATASET_TABLES:
        v = spark.conf.get(_ALIAS_PREFIX + t, None)
        if v and v != t:
            out[t] = v
    return out


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data set (under its data-set name, when renamed)."""
    actual = spark.conf.get(_ALIAS_PREFIX + name, None) or name
    return spark.read.parquet(table_path(data_dir, actual))
