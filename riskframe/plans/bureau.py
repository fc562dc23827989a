"""Credit-bureau panel jobs: document keys, report dates, corrections and gap filling."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_to_period as date_to_period_fn, months_diff_30day as m30, \
    months_diff_calendar as mcal, parse_date as parse_date_fn, parse_datetime as parse_datetime_fn
from ..functions.periods import period_add, period_gap as period_gap_fn
from ..functions.text import composite_key as composite_key_fn, zero_pad_id as zero_pad_fn
from ..operators.dedupe import keep_extreme
from ..operators.windows import group_fill as group_fill_op
from ..session import new_work_dir
from ..sources.tables import read_table

ROW_ID = ["id_unico", "periodo", "fecha_carga"]
PANEL_MEASURES = ["saldo_sbs", "linea_tcmax", "ingreso", "num_ent_sbs", "cal_gral"]
BUREAU_COLUMNS = [
    "id_unico", "periodo", "fecha_carga", "n_versions", "tipo_documento", "documento", "fecha_reporte",
    "saldo_sbs", "linea_tcmax", "ingreso", "num_ent_sbs", "cal_gral",
]


def _bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bureau_monthly")


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer key ``type-number`` of every bureau row, as stored."""
    b = _bureau(spark, data_dir)
    return b.select(*ROW_ID, composite_key_fn("tipo_documento", "documento").alias("cuc_built"))


def zero_pad_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document numbers with their leading zeros restored (width 8)."""
    b = _bureau(spark, data_dir)
    return b.select(*ROW_ID, "documento", zero_pad_fn("documento").alias("documento_pad"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dates read strictly as day/month/year."""
    b = _bureau(spark, data_dir)
    return b.select(*ROW_ID, parse_date_fn("fecha_reporte").alias("fecha"))


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dates in any known layout, as midnight timestamps without zone."""
    b = _bureau(spark, data_dir)
    return b.select(*ROW_ID, parse_datetime_fn("fecha_reporte").alias("fecha_ts"))


def date_to_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dates as ``yyyyMM`` periods."""
    b = _bureau(spark, data_dir)
    return b.select(*ROW_ID, date_to_period_fn(parse_date_fn("fecha_reporte")).alias("report_period"))


def period_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months strictly between each bureau month and its report month."""
    b = _bureau(spark, data_dir).select(*ROW_ID, date_to_period_fn(parse_date_fn("fecha_reporte")).alias("report_period"))
    return b.select(*ROW_ID, "report_period", period_gap_fn("periodo", "report_period").alias("gap"))


def months_diff_30day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delay of each report in 30-day months."""
    b = _bureau(spark, data_dir)
    return b.select(*ROW_ID, m30("fecha_carga", parse_date_fn("fecha_reporte")).alias("months_30"))


def months_diff_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delay of each report in calendar months."""
    b = _bureau(spark, data_dir)
    return b.select(*ROW_ID, mcal("fecha_carga", parse_date_fn("fecha_reporte")).alias("months_cal"))


def bureau_policy_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau rows linked to insured customers through the rebuilt, zero-padded key.

    Policy rows are first counted per customer key (a partial aggregate, so a customer
    holding a large share of the policies is one row), then left-joined.
    """
    b = _bureau(spark, data_dir).select(
        *ROW_ID, composite_key_fn("tipo_documento", zero_pad_fn("documento")).alias("cuc_built")
    )
    counts = read_table(spark, data_dir, "policy_history").where(F.col("cuc").isNotNull()).groupBy(
        F.col("cuc").alias("cuc_built")
    ).agg(F.count(F.lit(1)).alias("n_policy_rows"))
    out = b.join(counts, "cuc_built", "left")
    return out.select(
        *ROW_ID, "cuc_built",
        F.col("n_policy_rows").isNotNull().alias("in_policies"),
        F.coalesce(F.col("n_policy_rows"), F.lit(0)).cast("bigint").alias("n_policy_rows"),
    )


# Columns that decide, in this order, which version of a report is the latest.
REPORT_ORDER = ["fecha_carga", "saldo_sbs", "linea_tcmax", "ingreso", "num_ent_sbs", "tipo_documento", "documento",
                "fecha_reporte", "cal_gral"]


def latest_reports(bureau: DataFrame) -> DataFrame:
    """Per ``(id_unico, periodo)`` the most recently loaded report and the version count.

    Latest ``fecha_carga`` wins (null loses), then the largest ``saldo_sbs``,
    ``linea_tcmax``, ``ingreso``, ``num_ent_sbs`` (nulls smallest), then the remaining
    columns. An aggregate of a struct: partial per task, so corrections of one key
    collapse before the shuffle. The same rule merges batches in the stream version.
    """
    b = bureau.where(F.col("id_unico").isNotNull() & F.col("periodo").isNotNull())
    cols = ["id_unico", "periodo"] + REPORT_ORDER
    return keep_extreme(b.select(*cols), ["id_unico", "periodo"], REPORT_ORDER, largest=True, count_col="n_versions").select(
        *BUREAU_COLUMNS
    )


def bureau_latest_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Corrected monthly bureau panel: the latest loaded report per person and month.

    The panel is written to ``out_path`` (by default a new folder in the shared work folder),
    replacing an earlier one there; the same input gives the same rows.
    """
    out_path = out_path or new_work_dir(spark, "bureau-latest")
    latest_reports(_bureau(spark, data_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def group_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of each person's panel filled from the next report, else the previous one."""
    b = _bureau(spark, data_dir).select("id_unico", "periodo", "fecha_carga", *PANEL_MEASURES)
    order = [("periodo", "asc_nulls_first"), ("fecha_carga", "asc_nulls_first")] + [
        (c, "asc_nulls_first") for c in PANEL_MEASURES
    ]
    return group_fill_op(b, "id_unico", order, PANEL_MEASURES)


SNAPSHOT_MONTHS = (0, 6, 12, 24)


def snapshots_back(policies: DataFrame, reports: DataFrame) -> DataFrame:
    """Each policy's bureau reports of its own month and of 6, 12 and 24 months before.

    ``policies``: ``unnamed_0``, ``cuc``, ``periodo``; ``reports``: ``cuc``, ``periodo``, ``fecha_carga`` and the
    panel measures. Of several reports for a month the latest loaded counts, then the one with the largest
    measures, in their order, null lowest. A report is sent to the four months that may ask for it, and the
    best ones are chosen on the way there, so reports and policies are each shuffled once.
    """
    version = F.struct("fecha_carga", *PANEL_MEASURES)
    asked = F.explode(F.array(*[
        F.struct(period_add("periodo", k).alias("periodo"), F.lit(k).alias("back")) for k in SNAPSHOT_MONTHS]))
    sent = reports.where("cuc IS NOT NULL AND periodo IS NOT NULL").select("cuc", asked.alias("to"), version.alias("report"))
    found = sent.groupBy("cuc", F.col("to.periodo").alias("periodo")).agg(
        *[F.max(F.when(F.col("to.back") == k, F.col("report"))).alias(f"report_{k}") for k in SNAPSHOT_MONTHS])
    n_found = sum((F.col(f"report_{k}").isNotNull().cast("int") for k in SNAPSHOT_MONTHS), F.lit(0))
    return policies.select("unnamed_0", "cuc", "periodo").join(found, ["cuc", "periodo"], "left").select(
        "unnamed_0", "cuc", "periodo", n_found.alias("n_found"),
        *[F.col(f"report_{k}.{m}").alias(f"{m}_{k}") for m in PANEL_MEASURES for k in SNAPSHOT_MONTHS])


def bureau_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-bureau snapshots of every policy, rebuilt from the monthly panel."""
    reports = _bureau(spark, data_dir).withColumn("cuc", composite_key_fn("tipo_documento", zero_pad_fn("documento")))
    return snapshots_back(read_table(spark, data_dir, "policy_history"), reports)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states the result of the job of the same name over views named after
# the tables; tests compare the job with it.

_REPORT_DATE_SQL = """CASE WHEN regexp_full_match(fecha_reporte, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  THEN TRY_CAST(printf('%04d-%02d-%02d', split_part(fecha_reporte, '/', 3)::INT,
       split_part(fecha_reporte, '/', 2)::INT, split_part(fecha_reporte, '/', 1)::INT) AS DATE) END"""

COMPOSITE_KEY_SQL = """SELECT id_unico, periodo, fecha_carga, tipo_documento || '-' || documento AS cuc_built
FROM bureau_monthly"""

_PAD_SQL = """CASE WHEN length(documento) >= 8 THEN documento
  WHEN left(documento, 1) IN ('+', '-') THEN left(documento, 1) || lpad(substr(documento, 2), 7, '0')
  ELSE lpad(documento, 8, '0') END"""

ZERO_PAD_ID_SQL = f"""SELECT id_unico, periodo, fecha_carga, documento, {_PAD_SQL} AS documento_pad
FROM bureau_monthly"""

PARSE_DATE_SQL = f"""SELECT id_unico, periodo, fecha_carga, {_REPORT_DATE_SQL} AS fecha FROM bureau_monthly"""

DATE_TO_PERIOD_SQL = f"""SELECT id_unico, periodo, fecha_carga,
  (year(d) * 100 + month(d))::INT AS report_period
FROM (SELECT *, {_REPORT_DATE_SQL} AS d FROM bureau_monthly)"""

PERIOD_GAP_SQL = f"""SELECT id_unico, periodo, fecha_carga, report_period,
  CASE WHEN periodo IS NOT NULL AND report_period IS NOT NULL THEN
    greatest(abs((periodo // 100) * 12 + periodo % 100 - ((report_period // 100) * 12 + report_period % 100)) - 1, 0)::INT
  END AS gap
FROM ({DATE_TO_PERIOD_SQL})"""

MONTHS_DIFF_30DAY_SQL = f"""SELECT id_unico, periodo, fecha_carga,
  floor(floor(abs(epoch(fecha_carga) - epoch(d::TIMESTAMP)) / 86400) / 30)::INT AS months_30
FROM (SELECT *, {_REPORT_DATE_SQL} AS d FROM bureau_monthly)"""

MONTHS_DIFF_CALENDAR_SQL = f"""SELECT id_unico, periodo, fecha_carga,
  abs(12 * (year(fecha_carga) - year(d)) + (month(fecha_carga) - month(d)))::INT AS months_cal
FROM (SELECT *, {_REPORT_DATE_SQL} AS d FROM bureau_monthly)"""

PARSE_DATETIME_SQL = """SELECT id_unico, periodo, fecha_carga,
  CAST(COALESCE(
    CASE WHEN regexp_full_match(fecha_reporte, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN TRY_CAST(printf('%04d-%02d-%02d', split_part(fecha_reporte, '/', 3)::INT,
           split_part(fecha_reporte, '/', 2)::INT, split_part(fecha_reporte, '/', 1)::INT) AS DATE) END,
    CASE WHEN regexp_full_match(fecha_reporte, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN TRY_CAST(printf('%04d-%02d-%02d', split_part(fecha_reporte, '-', 1)::INT,
           split_part(fecha_reporte, '-', 2)::INT, split_part(fecha_reporte, '-', 3)::INT) AS DATE) END,
    CASE WHEN regexp_full_match(fecha_reporte, '[0-9]{6}')
      THEN TRY_CAST(printf('%04d-%02d-01', substr(fecha_reporte, 1, 4)::INT, substr(fecha_reporte, 5, 2)::INT) AS DATE) END
  ) AS TIMESTAMP) AS fecha_ts
FROM bureau_monthly"""

BUREAU_POLICY_LINK_SQL = f"""WITH b AS (SELECT id_unico, periodo, fecha_carga, tipo_documento || '-' || ({_PAD_SQL}) AS cuc_built
  FROM bureau_monthly),
c AS (SELECT cuc, count(*) AS n FROM policy_history WHERE cuc IS NOT NULL GROUP BY cuc)
SELECT b.id_unico, b.periodo, b.fecha_carga, b.cuc_built, c.n IS NOT NULL AS in_policies,
  coalesce(c.n, 0)::BIGINT AS n_policy_rows
FROM b LEFT JOIN c ON b.cuc_built = c.cuc"""

BUREAU_LATEST_REPORT_SQL = """SELECT id_unico, periodo, fecha_carga, n_versions, tipo_documento, documento, fecha_reporte,
  saldo_sbs, linea_tcmax, ingreso, num_ent_sbs, cal_gral
FROM (SELECT *, count(*) OVER (PARTITION BY id_unico, periodo) AS n_versions,
  row_number() OVER (PARTITION BY id_unico, periodo ORDER BY fecha_carga DESC NULLS LAST,
    saldo_sbs DESC NULLS LAST, linea_tcmax DESC NULLS LAST, ingreso DESC NULLS LAST,
    num_ent_sbs DESC NULLS LAST, tipo_documento DESC NULLS LAST, documento DESC NULLS LAST,
    fecha_reporte DESC NULLS LAST, cal_gral DESC NULLS LAST) AS rn
  FROM bureau_monthly WHERE id_unico IS NOT NULL AND periodo IS NOT NULL)
WHERE rn = 1"""

_FILL_ORDER = ("periodo ASC NULLS FIRST, fecha_carga ASC NULLS FIRST, saldo_sbs ASC NULLS FIRST, "
               "linea_tcmax ASC NULLS FIRST, ingreso ASC NULLS FIRST, num_ent_sbs ASC NULLS FIRST, cal_gral ASC NULLS FIRST")

GROUP_FILL_SQL = "SELECT id_unico, periodo, fecha_carga, " + ", ".join(
    f"""CASE WHEN id_unico IS NULL THEN {c} ELSE coalesce({c},
      first_value({c} IGNORE NULLS) OVER (PARTITION BY id_unico ORDER BY {_FILL_ORDER}
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
      last_value({c} IGNORE NULLS) OVER (PARTITION BY id_unico ORDER BY {_FILL_ORDER}
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS {c}"""
    for c in PANEL_MEASURES
) + " FROM bureau_monthly"

BUREAU_SNAPSHOT_REFRESH_SQL = f"""WITH b AS (SELECT k.cuc_built AS cuc, m.* FROM ({BUREAU_POLICY_LINK_SQL}) k
    JOIN bureau_monthly m USING (id_unico, periodo, fecha_carga)),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cuc, periodo ORDER BY fecha_carga DESC,
    {", ".join(f"{m} DESC NULLS LAST" for m in PANEL_MEASURES)}) AS rn FROM b) WHERE rn = 1),
p AS (SELECT unnamed_0, cuc, periodo, periodo // 100 * 12 + periodo % 100 - 1 AS months FROM policy_history)
SELECT p.unnamed_0, p.cuc, p.periodo,
  ({" + ".join(f"(v{k}.cuc IS NOT NULL)::INT" for k in SNAPSHOT_MONTHS)})::INT AS n_found,
  {", ".join(f"v{k}.{m} AS {m}_{k}" for m in PANEL_MEASURES for k in SNAPSHOT_MONTHS)}
FROM p {" ".join(f"LEFT JOIN v v{k} ON v{k}.cuc = p.cuc AND v{k}.periodo = (months - {k}) // 12 * 100 + (months - {k}) % 12 + 1" for k in SNAPSHOT_MONTHS)}"""
