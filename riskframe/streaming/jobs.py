"""The streaming jobs. Each ``start_*``/``run_*`` takes a streaming source, a sink and a
checkpoint; each registered job of ``(spark, data_dir)`` streams a table of the data
folder through it into a fresh work folder and returns the final table."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_policies
from ..plans.bureau import BUREAU_COLUMNS, REPORT_ORDER, latest_reports
from ..plans.policy import POLICY_CLEANING_COLUMNS
from ..plans.registry import churn_per_plate
from ..session import new_work_dir
from ..sources import landed
from ..sources.tables import table_path
from . import tables as st


def _stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    return st.table_stream(spark, data_dir, name, schema, max_files)


# ---------------------------------------------------------------- policy cleaning

def run_policy_cleaning(source: DataFrame, sink: str, checkpoint: str) -> None:
    """Append cleaned annual policies to the Parquet table at ``sink`` (exactly once)."""
    cleaned = clean_policies(source).select(*POLICY_CLEANING_COLUMNS)
    st.run_available(cleaned.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def stream_policy_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned policies appended as extracts arrive; the final table equals the batch job."""
    work = new_work_dir(spark, "stream-policy-cleaning")
    run_policy_cleaning(_stream_table(spark, data_dir, "policy_history"), f"{work}/cleaned", f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/cleaned")


# ---------------------------------------------------------------- vehicle claims state

def _vehicle_periods(policies: DataFrame) -> DataFrame:
    """Per vehicle and period the row with the lowest ``unnamed_0``."""
    rows = clean_policies(policies).where(F.col("cuc").isNotNull() & F.col("placa").isNotNull())
    return rows.groupBy("cuc", "placa", "periodo").agg(F.min(F.struct("unnamed_0", "nro_siniestros", "mto_siniestro")).alias("row"))


def run_vehicle_claims_state(source: DataFrame, table: str, checkpoint: str) -> None:
    """Append each micro-batch's vehicle periods to ``table``; see :func:`vehicle_states`."""
    st.append_batches(source, _vehicle_periods, table, checkpoint)


def vehicle_states(periods: DataFrame) -> DataFrame:
    """One up-to-date claims row per vehicle from the periods appended so far.

    A period that came in several batches counts once, with its lowest-id row, so late rows
    change the totals but never the latest period.
    """
    once = periods.groupBy("cuc", "placa", "periodo").agg(F.min("row").alias("row"))
    return once.groupBy("cuc", "placa").agg(
        F.max("periodo").cast("int").alias("last_periodo"),
        F.count(F.lit(1)).alias("n_periods"),
        F.coalesce(F.sum("row.nro_siniestros"), F.lit(0)).cast("bigint").alias("nro_siniestros_total"),
        F.coalesce(F.sum("row.mto_siniestro"), F.lit(0.0)).alias("mto_siniestro_total"),
        F.max_by("row.nro_siniestros", "periodo").cast("int").alias("last_nro_siniestros"),
    )


def stream_vehicle_claims_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's claims state maintained as policy rows stream in."""
    work = new_work_dir(spark, "stream-vehicle-state")
    run_vehicle_claims_state(_stream_table(spark, data_dir, "policy_history"), f"{work}/periods", f"{work}/_checkpoint")
    return vehicle_states(spark.read.parquet(f"{work}/periods"))


# ---------------------------------------------------------------- churn snapshots

def _plate_scores(churn: DataFrame) -> DataFrame:
    """Highest score per month and plate. Rows without a plate stay: they too show that a month has arrived."""
    return churn.groupBy("periodo", "p_auto").agg(F.max("prob").alias("prob"))


def run_churn_latest(source: DataFrame, table: str, checkpoint: str) -> None:
    """Append each micro-batch's plate scores to ``table``; ``churn_per_plate`` of it gives the current scores."""
    st.append_batches(source, _plate_scores, table, checkpoint)


def stream_churn_latest(spark: SparkSession, data_dir: str, as_of: int = 201812) -> DataFrame:
    """One current churn score per plate as monthly snapshots arrive."""
    work = new_work_dir(spark, "stream-churn")
    run_churn_latest(_stream_table(spark, data_dir, "churn_scores"), f"{work}/scores", f"{work}/_checkpoint")
    return churn_per_plate(spark.read.parquet(f"{work}/scores"), as_of)


# ---------------------------------------------------------------- bureau panel

def run_bureau_upsert(source: DataFrame, table: str, checkpoint: str) -> None:
    """Append each micro-batch's latest reports to ``table``; see :func:`current_panel`."""
    st.append_batches(source, latest_reports, table, checkpoint)


def current_panel(reports: DataFrame) -> DataFrame:
    """Per person and month the latest-loaded report of all batches, and the number of versions received."""
    merged = reports.groupBy("id_unico", "periodo").agg(
        F.max(F.struct(*REPORT_ORDER)).alias("r"), F.sum("n_versions").alias("n_versions"))
    return merged.select("id_unico", "periodo", "n_versions", "r.*").select(*BUREAU_COLUMNS)


def stream_bureau_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bureau panel with later corrections merged in as reports load."""
    work = new_work_dir(spark, "stream-bureau")
    run_bureau_upsert(_stream_table(spark, data_dir, "bureau_monthly"), f"{work}/reports", f"{work}/_checkpoint")
    return current_panel(spark.read.parquet(f"{work}/reports"))


# ---------------------------------------------------------------- landed files

def run_landed_file_ingest(source: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Ingest each landed file once, oldest first: lines, processed paths and quarantined files per batch.

    Paths already seen are dropped by a streaming de-duplication on ``path`` (state: one
    entry per file); each batch writes its own folders, so a replay rewrites them.
    """
    once = source.dropDuplicates(["path"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        split = landed.split_files(batch.orderBy("modified", "path")).persist()
        landed.landed_lines(split).write.mode("overwrite").parquet(f"{out_dir}/lines/batch={batch_id}")
        split.select("path", "modified", "status", "header").write.mode("overwrite").parquet(
            f"{out_dir}/processed/batch={batch_id}")
        landed.quarantine(split).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        split.unpersist()

    st.run_available(once.writeStream.foreachBatch(sink), checkpoint)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    processed = spark.read.parquet(f"{out_dir}/processed")
    cols = landed.merged_header(processed)
    lines = spark.read.option("mergeSchema", "true").parquet(f"{out_dir}/lines")
    return lines.select("source_path", *[F.col(c) if c in lines.columns else F.lit(None).cast("string").alias(c) for c in cols])


def stream_landed_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed extract ingested once as files appear, in order of arrival."""
    work = new_work_dir(spark, "stream-landing")
    run_landed_file_ingest(_stream_table(spark, data_dir, "landed_files"), work, f"{work}/_checkpoint")
    return read_ingested(spark, work)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Final tables of the streams, stated over the whole input tables.

def _sql():
    from ..plans import bureau, policy, registry
    vehicle = f"""WITH p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY cuc, placa, periodo
  ORDER BY unnamed_0) AS rn FROM ({policy.POLICY_CLEANING_SQL})) WHERE rn = 1 AND cuc IS NOT NULL AND placa IS NOT NULL)
SELECT cuc, placa, max(periodo)::INT AS last_periodo, count(*)::BIGINT AS n_periods,
  coalesce(sum(nro_siniestros), 0)::BIGINT AS nro_siniestros_total, coalesce(sum(mto_siniestro), 0.0) AS mto_siniestro_total,
  arg_max_null(nro_siniestros, periodo)::INT AS last_nro_siniestros
FROM p GROUP BY cuc, placa"""
    return {
        "stream_policy_cleaning": policy.POLICY_CLEANING_SQL,
        "stream_vehicle_claims_state": vehicle,
        "stream_churn_latest": registry.LATEST_CHURN_PER_PLATE_SQL,
        "stream_bureau_upsert": bureau.BUREAU_LATEST_REPORT_SQL,
    }


STREAM_SQL = _sql()
