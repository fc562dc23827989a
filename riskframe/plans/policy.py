"""Policy-history jobs: cleaning, enrichment, claims history, features and splits."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.periods import period_add, period_month, period_year
from ..functions.scales import (
    CREDIT_RATINGS, DISTRICT_NSE_LEVELS, NSE_LEVELS, SEGMENT_LEVELS, SEX_LEVELS,
    age_from_birthdate, education_level, map_ordinal,
)
from ..functions.text import geo_prefix
from ..operators.cleaning import clean_policies, replace_values as replace_values_op
from ..operators.dedupe import keep_first_ranked
from ..operators.encoding import apply_level_codes, fit_rare_levels, frequent_token_counts
from ..operators.evaluation import repeated_holdout as repeated_holdout_op, temporal_split_flags
from ..operators.history import claim_recency, claim_targets, history_summary, lag_columns
from ..operators.joins import fallback_key_join, resolve_ids
from ..operators.windows import rolling
from ..session import new_work_dir
from ..sources.tables import read_table

VEHICLE_KEYS = ["cuc", "placa"]
# Period of a row without plate or customer, null for all others.
UNKNOWN_PERIOD = "_unknown_period"
CLAIM_COUNT, CLAIM_AMOUNT = "nro_siniestros", "mto_siniestro"
N_LAGS = 7

POLICY_CLEANING_COLUMNS = [
    "unnamed_0", "cuc", "placa", "periodo", "perini", "perfin", "peranu_pol", "peranu_cert", "duracion",
    "prima_emitida", "nro_siniestros", "mto_siniestro", "mto_siniestro_pagado",
]
LAG_NAMES = [f"{m}_{k}" for m in (CLAIM_COUNT, CLAIM_AMOUNT) for k in range(1, N_LAGS + 1)]
SUMMARY_NAMES = [
    "nro_renovaciones", "nro_siniestros_total", "nro_siniestros_promedio", "mto_siniestro_total",
    "mto_siniestro_promedio", "recencia",
]
CLAIM_HISTORY_COLUMNS = (
    ["unnamed_0", "cuc", "placa", "periodo", CLAIM_COUNT, CLAIM_AMOUNT] + LAG_NAMES
    + ["flag_renovacion", "target1", "target2", "target3"] + SUMMARY_NAMES
)
RENEWAL_BASE_COLUMNS = (
    ["placa", "cuc", "id_asegurado", "periodo", CLAIM_COUNT, CLAIM_AMOUNT] + LAG_NAMES
    + ["flag_renovacion", "nro_renovaciones", "nro_siniestros_total", "mto_siniestro_total",
       "nro_siniestros_promedio", "mto_siniestro_promedio", "recencia"]
)

# Registry attributes attached to each policy.
REGISTRY_ATTRIBUTES = [
    "marca_revisada", "modelo", "clase", "color1", "longitud", "ancho", "altura",
    "valor_auto_nuevo", "anho_fab", "puertas", "asientos",
]
# Categorical columns encoded with rare-level dictionaries.
RARE_LEVEL_COLUMNS = [
    "cono_agrup", "giro", "tipo_doc_emp", "tipo_empresa", "banco_princ_0", "entidad_princ_0",
    "estado_civil", "modular", "claseplanveh", "tipcandes", "canaldes", "dep_per", "dep_emp",
]
# Free-text columns turned into token counts.
TEXT_COLUMNS = ["descrip", "revisdes", "combo_productos"]
# Sales-channel recoding applied by the replace_values job.
CHANNEL_MAPPING = {"BANCA SEGUROS": "BANCASEGUROS", "TELEVENTAS": "REMOTO", "WEB": "REMOTO"}
# Age is measured against this year.
AGE_AS_OF_YEAR = 2018


# ---------------------------------------------------------------- building blocks

def policies_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_policies(read_table(spark, data_dir, "policy_history"))


def _vehicle_periods(cleaned: DataFrame) -> DataFrame:
    """:func:`one_row_per_period` with the column that spreads rows of unknown vehicles.

    The rows are hash-partitioned by vehicle once; the deduplication and every later
    window on the vehicle reuse that partitioning, so the wide rows are shuffled once.
    Rows without a plate or customer are no vehicle's history. They are dealt out by
    period, since one customer (a leasing firm, say) may hold very many of them.
    """
    unknown = F.col("cuc").isNull() | F.col("placa").isNull()
    dealt = cleaned.withColumn(UNKNOWN_PERIOD, F.when(unknown, F.col("periodo"))).repartition(*VEHICLE_KEYS, UNKNOWN_PERIOD)
    return keep_first_ranked(dealt, [*VEHICLE_KEYS, UNKNOWN_PERIOD, "periodo"], ["unnamed_0"])


def one_row_per_period(cleaned: DataFrame) -> DataFrame:
    """One row per ``(cuc, placa, periodo)``, null plates equal, lowest ``unnamed_0`` kept."""
    return _vehicle_periods(cleaned).drop(UNKNOWN_PERIOD)


def with_claim_history(cleaned: DataFrame, first_lag: int = 1) -> DataFrame:
    """One row per vehicle and period with lags of claim count and amount, summary, recency and targets.

    ``first_lag=1``: ``_k`` is ``k`` rows earlier (training view). ``first_lag=0``: ``_k`` is
    ``k - 1`` rows earlier, so the current period counts as history (scoring view).
    """
    periods = _vehicle_periods(cleaned)
    lags = lag_columns(VEHICLE_KEYS, ["periodo"], [CLAIM_COUNT, CLAIM_AMOUNT], N_LAGS, first_lag, spread_by=[UNKNOWN_PERIOD])
    drop = {UNKNOWN_PERIOD} | set(LAG_NAMES) | {"flag_renovacion", "target1", "target2", "target3"} | set(SUMMARY_NAMES)
    base = periods.select(*[c for c in periods.columns if c not in drop], *lags)
    flag_src = F.col(f"{CLAIM_COUNT}_1") if first_lag == 1 else F.col(CLAIM_COUNT)
    masked_flag = F.when(F.col("placa").isNotNull() & flag_src.isNotNull(), 1).otherwise(0)
    return base.select(
        "*",
        masked_flag.alias("flag_renovacion"),
        *claim_targets(CLAIM_COUNT, CLAIM_AMOUNT),
        *history_summary(CLAIM_COUNT, CLAIM_AMOUNT, N_LAGS),
        claim_recency(CLAIM_COUNT, N_LAGS).alias("recencia"),
    )


def claim_history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned columns plus the claims history, one row per vehicle and period."""
    return with_claim_history(policies_cleaned(spark, data_dir))


def renewal_pairs(renewals: DataFrame, persons: DataFrame) -> DataFrame:
    """``(cuc, placa, id_asegurado)``: renewal vehicles with their customer key.

    One row per ``(cuc, placa)`` with the smallest person id; nulls never match.
    """
    r = resolve_ids(renewals.where(F.col("id_asegurado").isNotNull()), persons.where(F.col("id_persona").isNotNull()))
    r = r.where(F.col("cuc").isNotNull() & F.col("placa").isNotNull())
    return r.groupBy("cuc", "placa").agg(F.min("id_asegurado").alias("id_asegurado"))


def due_for_renewal(policies: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of vehicles on the renewal list; whole vehicles, so that their histories stay complete."""
    return policies.join(pairs.select("cuc", "placa"), ["cuc", "placa"], "left_semi").select(*policies.columns)


def scoring_rows(history_shifted: DataFrame, pairs: DataFrame, floor_months: int = 12,
                 anchor: DataFrame | None = None) -> DataFrame:
    """Latest shifted-history row of every renewal vehicle since the scoring floor.

    The floor is ``max(perini) - floor_months`` of ``anchor`` (default: the history
    itself). It is applied after the lags, so earlier periods still feed the history.
    One row per plate: the latest period, ties to the smallest customer key.
    """
    anchor = anchor if anchor is not None else history_shifted
    floor = anchor.select(period_add(F.max("perini"), -floor_months)).scalar()
    rows = history_shifted.where(F.col("periodo") >= floor).join(pairs, ["cuc", "placa"], "inner")
    w = Window.partitionBy("placa").orderBy(F.col("periodo").desc(), F.col("cuc").asc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def ordinal_columns() -> list:
    """Ordinal scales, age and district prefixes as named columns."""
    cols = [map_ordinal("nse_interno", NSE_LEVELS).alias("nse_interno")]
    cols += [map_ordinal(f"nse_interno_{k}", NSE_LEVELS).alias(f"nse_interno_{k}") for k in (0, 6, 12, 24)]
    cols += [map_ordinal(f"cal_gral_{k}", CREDIT_RATINGS).alias(f"cal_gral_{k}") for k in (0, 6, 12, 24)]
    cols += [
        map_ordinal("sexo", SEX_LEVELS).alias("sexo"),
        map_ordinal("segmento_interno", SEGMENT_LEVELS).alias("segmento_interno"),
        map_ordinal("nse_ubigeo", DISTRICT_NSE_LEVELS).alias("nse_ubigeo"),
        education_level("grado_instruccion").alias("grado_instruccion"),
        age_from_birthdate("fec_nacimiento", AGE_AS_OF_YEAR).alias("edad"),
        geo_prefix("ubigeo").alias("dep_per"),
        geo_prefix("ubigeo_emp").alias("dep_emp"),
    ]
    return cols


ORDINAL_NAMES = [
    "nse_interno", "nse_interno_0", "nse_interno_6", "nse_interno_12", "nse_interno_24",
    "cal_gral_0", "cal_gral_6", "cal_gral_12", "cal_gral_24", "sexo", "segmento_interno",
    "nse_ubigeo", "grado_instruccion", "edad", "dep_per", "dep_emp",
]


def with_ordinal_features(df: DataFrame) -> DataFrame:
    """Replace the scale texts by their codes and add ``edad``, ``dep_per``, ``dep_emp``."""
    keep = [c for c in df.columns if c not in ORDINAL_NAMES]
    return df.select(*keep, *ordinal_columns())


# ---------------------------------------------------------------- registered jobs

def policy_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual policies with premium above 200, with cover periods, duration and claim amounts."""
    return policies_cleaned(spark, data_dir).select(*POLICY_CLEANING_COLUMNS)


def vehicle_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry attributes by plate, or engine number when the plate is missing.

    One row per customer, plate and period (lowest ``unnamed_0``), with ``n_matches``,
    doors and seats as numbers and the new-vehicle value minus the sum insured.
    """
    periods = one_row_per_period(policies_cleaned(spark, data_dir))
    return enrich_with_registry(periods, read_table(spark, data_dir, "vehicle_registry")).select(
        "unnamed_0", "cuc", "placa", "periodo", "n_matches", *REGISTRY_ATTRIBUTES, "auto_diff"
    )


def enrich_with_registry(df: DataFrame, registry: DataFrame) -> DataFrame:
    reg = registry.select(
        "placa", "motor", *[c for c in REGISTRY_ATTRIBUTES if c not in ("puertas", "asientos")],
        F.col("puertas").try_cast("double").alias("puertas"),
        F.col("asientos").try_cast("double").alias("asientos"),
    )
    out = fallback_key_join(df, reg, "placa", "nro_motor", "placa", "motor", REGISTRY_ATTRIBUTES)
    return out.withColumn("auto_diff", F.col("valor_auto_nuevo") - F.col("sumaseg"))


def claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims history of every insured vehicle and period: lags, totals, recency, targets."""
    return claim_history_frame(spark, data_dir).select(*CLAIM_HISTORY_COLUMNS)


def renewal_scoring_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest history row of each vehicle due for renewal, history shifted to include it."""
    cleaned = policies_cleaned(spark, data_dir)
    pairs = renewal_pairs(read_table(spark, data_dir, "renewals"), read_table(spark, data_dir, "persons"))
    shifted = with_claim_history(due_for_renewal(cleaned, pairs), first_lag=0)
    return scoring_rows(shifted, pairs, anchor=one_row_per_period(cleaned)).select(*RENEWAL_BASE_COLUMNS)


def period_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month of every policy period."""
    p = read_table(spark, data_dir, "policy_history")
    return p.select("unnamed_0", period_year("periodo").alias("anio"), period_month("periodo").alias("mes"))


def ordinal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed ordinal scales, age and district prefixes of every policy row."""
    p = read_table(spark, data_dir, "policy_history")
    return p.select("unnamed_0", *ordinal_columns())


def replace_values(spark: SparkSession, data_dir: str, mapping: dict | None = None) -> DataFrame:
    """Sales channels recoded with a mapping; unmapped values pass through."""
    p = read_table(spark, data_dir, "policy_history").select("unnamed_0", "canaldes")
    return replace_values_op(p, {"canaldes": mapping or CHANNEL_MAPPING})


def _vehicle_window_job(spark, data_dir, how, window, min_periods, suffix, columns):
    p = read_table(spark, data_dir, "policy_history").select("unnamed_0", "cuc", "placa", "periodo", *columns)
    out = rolling(p, VEHICLE_KEYS, ["periodo", "unnamed_0"], columns, how, window, min_periods, suffix)
    return out.select("unnamed_0", *[f"{c}{suffix}" for c in columns])


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row rolling sums of premium and reserve along each vehicle's history."""
    return _vehicle_window_job(spark, data_dir, "sum", 3, 3, "_sum3", ["prima_emitida", "mto_reserva"])


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row rolling means of premium and reserve along each vehicle's history."""
    return _vehicle_window_job(spark, data_dir, "mean", 3, 3, "_mean3", ["prima_emitida", "mto_reserva"])


def expanding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of premium and reserve from each vehicle's first row."""
    return _vehicle_window_job(spark, data_dir, "sum", 0, 3, "_cumsum", ["prima_emitida", "mto_reserva"])


def expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running means of premium and reserve from each vehicle's first row."""
    return _vehicle_window_job(spark, data_dir, "mean", 0, 3, "_cummean", ["prima_emitida", "mto_reserva"])


def trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean premium over each vehicle's last six rows (at least one value)."""
    return _vehicle_window_job(spark, data_dir, "mean", 6, 1, "_mean6", ["prima_emitida"])


def text_token_counts(spark: SparkSession, data_dir: str, min_rows: int = 1000) -> DataFrame:
    """Per policy row, counts of each text column's frequent word tokens."""
    p = read_table(spark, data_dir, "policy_history").select("unnamed_0", *TEXT_COLUMNS)
    return frequent_token_counts(p, "unnamed_0", TEXT_COLUMNS, min_rows)


def encoded_base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-history rows with the district prefixes used by the dictionaries."""
    h = claim_history_frame(spark, data_dir)
    return h.select("*", geo_prefix("ubigeo").alias("dep_per"), geo_prefix("ubigeo_emp").alias("dep_emp"))


def rare_level_dictionary(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Categorical dictionaries of the training base: rare levels collapse to 'otro'."""
    return fit_rare_levels(encoded_base_rows(spark, data_dir), RARE_LEVEL_COLUMNS, min_count)


def apply_dictionary(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Training-base rows with every categorical column replaced by its level code."""
    rows = encoded_base_rows(spark, data_dir)
    path = new_work_dir(spark, "dictionary")
    fit_rare_levels(rows, RARE_LEVEL_COLUMNS, min_count).write.parquet(path)
    dictionary = spark.read.parquet(path)
    coded = apply_level_codes(rows.select("unnamed_0", *RARE_LEVEL_COLUMNS), dictionary, RARE_LEVEL_COLUMNS)
    return coded.select("unnamed_0", *[f"{c}_code" for c in RARE_LEVEL_COLUMNS])


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training window and three two-month test windows after the training cut-off."""
    h = claim_history_frame(spark, data_dir).select("unnamed_0", "perini")
    return temporal_split_flags(h, "perini").select(
        "unnamed_0", "perini", "in_train", "in_test1", "in_test2", "in_test3", "in_test_all", "in_recent"
    )


def repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five independent 75/25 holdouts of the training rows."""
    h = claim_history_frame(spark, data_dir).select("unnamed_0", "perini")
    train = temporal_split_flags(h, "perini").where("in_train")
    return repeated_holdout_op(train, "unnamed_0", 5, 0.25)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states the result of the job of the same name over views named after
# the tables; tests compare the job with it.

def _cover_period_sql(c: str) -> str:
    months = " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(
        ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"], 1))
    mon = f"(CASE substr({c}, 4, 3) {months} END)"
    return (f"(CASE WHEN {mon} IS NOT NULL AND regexp_full_match(substr({c}, 8, 2), '[0-9]{{2}}') "
            f"THEN ((2000 + substr({c}, 8, 2)::INT) * 100 + {mon})::INT END)")


def _idx(c: str) -> str:
    return f"(({c}) // 100 * 12 + ({c}) % 100)"


_CLEANED_WIDE_SQL = f"""SELECT * EXCLUDE (mto_siniestro, mto_reserva, dur_raw),
  (CASE WHEN peranu_pol IS NOT NULL AND peranu_cert IS NOT NULL THEN dur_raw ELSE 12 END)::INT AS duracion,
  coalesce(mto_reserva, 0.0) AS mto_siniestro, mto_siniestro AS mto_siniestro_pagado
FROM (SELECT *, {_idx('least(peranu_pol, peranu_cert)')} - {_idx('perini')} AS dur_raw FROM (
  SELECT *, {_cover_period_sql('fecinicert')} AS perini, {_cover_period_sql('fecfincert')} AS perfin,
    {_cover_period_sql("CASE WHEN fecanul <> '15-JUL-01' THEN fecanul END")} AS peranu_pol,
    {_cover_period_sql('fecanucert')} AS peranu_cert
  FROM policy_history))
WHERE perfin - perini = 100 AND prima_emitida > 200"""

POLICY_CLEANING_SQL = f"SELECT {', '.join(POLICY_CLEANING_COLUMNS)} FROM ({_CLEANED_WIDE_SQL})"

_PERIODS_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cuc, placa, periodo ORDER BY unnamed_0) AS rn
  FROM ({_CLEANED_WIDE_SQL})) WHERE rn = 1"""


def _history_sql(first_lag: int) -> str:
    lags = []
    for m in ("nro_siniestros", "mto_siniestro"):
        for k in range(1, 8):
            off = k - 1 + first_lag
            src = m if off == 0 else f"lag({m}, {off}) OVER w"
            lags.append(f"CASE WHEN placa IS NOT NULL THEN {src} END AS {m}_{k}")
    cnt = [f"nro_siniestros_{k}" for k in range(1, 8)]
    amt = [f"mto_siniestro_{k}" for k in range(1, 8)]
    ren = " + ".join(f"({c} IS NOT NULL)::INT" for c in cnt)
    ntot = " + ".join(f"coalesce({c}, 0)::BIGINT" for c in cnt)
    atot = " + ".join(f"coalesce({c}, 0.0)" for c in amt)
    rec = "CASE " + " ".join(
        "WHEN " + " AND ".join([f"nro_siniestros_{k} >= 1"] + [f"nro_siniestros_{j} = 0" for j in range(1, k)])
        + f" THEN {k}" for k in range(1, 8)) + " ELSE 0 END"
    flag = "nro_siniestros_1" if first_lag == 1 else "nro_siniestros"
    return f"""SELECT *,
  CASE WHEN placa IS NOT NULL AND {flag} IS NOT NULL THEN 1 ELSE 0 END AS flag_renovacion,
  CASE WHEN mto_siniestro > 4000 THEN 1 ELSE 0 END AS target1,
  CASE WHEN nro_siniestros > 0 THEN 1 ELSE 0 END AS target2,
  mto_siniestro AS target3,
  ({ren})::INT AS nro_renovaciones,
  ({ntot})::BIGINT AS nro_siniestros_total,
  CASE WHEN ({ren}) > 0 THEN ({ntot}) / ({ren}) END AS nro_siniestros_promedio,
  ({atot}) AS mto_siniestro_total,
  CASE WHEN ({ren}) > 0 THEN ({atot}) / ({ren}) END AS mto_siniestro_promedio,
  ({rec})::INT AS recencia
FROM (SELECT *, {", ".join(lags)} FROM ({_PERIODS_SQL}) WINDOW w AS (PARTITION BY cuc, placa ORDER BY periodo))"""


CLAIM_HISTORY_SQL = f"SELECT {', '.join(CLAIM_HISTORY_COLUMNS)} FROM ({_history_sql(1)})"

RENEWAL_SCORING_BASE_SQL = f"""WITH h AS ({_history_sql(0)}),
pairs AS (SELECT p.cuc, r.placa, min(r.id_asegurado) AS id_asegurado
  FROM renewals r JOIN persons p ON r.id_asegurado = p.id_persona
  WHERE p.cuc IS NOT NULL AND r.placa IS NOT NULL GROUP BY p.cuc, r.placa),
floor AS (SELECT ((max(perini) // 100 * 12 + max(perini) % 100 - 12 - 1) // 12 * 100
  + (max(perini) // 100 * 12 + max(perini) % 100 - 12 - 1) % 12 + 1) AS f FROM h),
k AS (SELECT h.*, pairs.id_asegurado, row_number() OVER (PARTITION BY h.placa ORDER BY h.periodo DESC, h.cuc) AS rn
  FROM h JOIN pairs ON h.cuc = pairs.cuc AND h.placa = pairs.placa, floor WHERE h.periodo >= floor.f)
SELECT {', '.join(RENEWAL_BASE_COLUMNS)} FROM k WHERE rn = 1"""

PERIOD_PARTS_SQL = "SELECT unnamed_0, (periodo // 100)::INT AS anio, (periodo % 100)::INT AS mes FROM policy_history"


def _scale_sql(c: str, levels) -> str:
    pairs = levels.items() if isinstance(levels, dict) else ((v, i) for i, v in enumerate(levels))
    return f"(CASE {c} " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in pairs) + " END)::INT"


def _geo_sql(c: str) -> str:
    return (f"CASE WHEN {c} > 100000 THEN substr({c}::BIGINT::VARCHAR, 1, 4) "
            f"WHEN {c} < 100000 THEN '0' || substr({c}::BIGINT::VARCHAR, 1, 3) END")


ORDINAL_FEATURES_SQL = "SELECT unnamed_0, " + ", ".join(
    [f"{_scale_sql('nse_interno', NSE_LEVELS)} AS nse_interno"]
    + [f"{_scale_sql(f'nse_interno_{k}', NSE_LEVELS)} AS nse_interno_{k}" for k in (0, 6, 12, 24)]
    + [f"{_scale_sql(f'cal_gral_{k}', CREDIT_RATINGS)} AS cal_gral_{k}" for k in (0, 6, 12, 24)]
    + [
        f"{_scale_sql('sexo', SEX_LEVELS)} AS sexo",
        f"{_scale_sql('segmento_interno', SEGMENT_LEVELS)} AS segmento_interno",
        f"{_scale_sql('nse_ubigeo', DISTRICT_NSE_LEVELS)} AS nse_ubigeo",
        "((CASE substr(grado_instruccion, 1, 3) WHEN 'EDU' THEN 0 WHEN 'ILE' THEN 0 WHEN 'PRI' THEN 0 "
        "WHEN 'SEC' THEN 2 WHEN 'TEC' THEN 4 WHEN 'SUP' THEN 6 END) + (right(grado_instruccion, 3) = 'ETA')::INT)::INT "
        "AS grado_instruccion",
        "2018.0 - TRY_CAST(right(fec_nacimiento, 4) AS DOUBLE) AS edad",
        f"{_geo_sql('ubigeo')} AS dep_per",
        f"{_geo_sql('ubigeo_emp')} AS dep_emp",
    ]
) + " FROM policy_history"

REPLACE_VALUES_SQL = """SELECT unnamed_0, CASE canaldes WHEN 'BANCA SEGUROS' THEN 'BANCASEGUROS'
  WHEN 'TELEVENTAS' THEN 'REMOTO' WHEN 'WEB' THEN 'REMOTO' ELSE canaldes END AS canaldes FROM policy_history"""


def _window_sql(how: str, frame: str, min_periods: int, suffix: str, cols) -> str:
    fn = {"sum": "sum", "mean": "avg"}[how]
    exprs = [
        f"CASE WHEN cuc IS NOT NULL AND placa IS NOT NULL AND count({c}) OVER f >= {min_periods} "
        f"THEN {fn}({c}) OVER f END AS {c}{suffix}" for c in cols
    ]
    return (f"SELECT unnamed_0, {', '.join(exprs)} FROM policy_history "
            f"WINDOW f AS (PARTITION BY cuc, placa ORDER BY periodo, unnamed_0 ROWS BETWEEN {frame} AND CURRENT ROW)")


ROLLING_SUM_SQL = _window_sql("sum", "2 PRECEDING", 3, "_sum3", ["prima_emitida", "mto_reserva"])
ROLLING_MEAN_SQL = _window_sql("mean", "2 PRECEDING", 3, "_mean3", ["prima_emitida", "mto_reserva"])
EXPANDING_SUM_SQL = _window_sql("sum", "UNBOUNDED PRECEDING", 3, "_cumsum", ["prima_emitida", "mto_reserva"])
EXPANDING_MEAN_SQL = _window_sql("mean", "UNBOUNDED PRECEDING", 3, "_cummean", ["prima_emitida", "mto_reserva"])
TRAILING_MEAN_SQL = _window_sql("mean", "5 PRECEDING", 1, "_mean6", ["prima_emitida"])

TEXT_TOKEN_COUNTS_SQL = """WITH t AS (
  SELECT unnamed_0, 'descrip' AS text_column, descrip AS txt FROM policy_history WHERE descrip IS NOT NULL
  UNION ALL SELECT unnamed_0, 'revisdes', revisdes FROM policy_history WHERE revisdes IS NOT NULL
  UNION ALL SELECT unnamed_0, 'combo_productos', combo_productos FROM policy_history WHERE combo_productos IS NOT NULL),
tok AS (SELECT unnamed_0, text_column,
  unnest(regexp_extract_all(lower(translate(txt, '/()-', ' ')), '[\\p{L}\\p{N}_]{2,}')) AS token FROM t),
c AS (SELECT unnamed_0, text_column, token, count(*)::INT AS n FROM tok GROUP BY ALL),
v AS (SELECT text_column, token FROM c GROUP BY ALL HAVING count(*) >= 1000)
SELECT c.* FROM c JOIN v USING (text_column, token)"""

_ENCODED_ROWS_SQL = f"""SELECT *, {_geo_sql('ubigeo')} AS dep_per, {_geo_sql('ubigeo_emp')} AS dep_emp
FROM ({_history_sql(1)})"""

RARE_LEVEL_DICTIONARY_SQL = f"""WITH r AS ({_ENCODED_ROWS_SQL}),
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, coalesce({c}::VARCHAR, 'nan') AS v FROM r" for c in RARE_LEVEL_COLUMNS)}),
c AS (SELECT column_name, v, count(*) AS n FROM l GROUP BY ALL),
k AS (SELECT column_name, CASE WHEN n >= 100 THEN v ELSE 'otro' END AS level, sum(n)::BIGINT AS n_rows FROM c GROUP BY ALL)
SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS code, n_rows FROM k"""

APPLY_DICTIONARY_SQL = f"""WITH r AS ({_ENCODED_ROWS_SQL}), d AS ({RARE_LEVEL_DICTIONARY_SQL})
SELECT unnamed_0, {', '.join(
    f"coalesce((SELECT code FROM d WHERE d.column_name = '{c}' AND d.level = coalesce(r.{c}::VARCHAR, 'nan')), "
    f"(SELECT code FROM d WHERE d.column_name = '{c}' AND d.level = 'otro')) AS {c}_code" for c in RARE_LEVEL_COLUMNS)}
FROM r"""

TEMPORAL_SPLIT_SQL = f"""WITH h AS ({_history_sql(1)}), m AS (SELECT max({_idx('perini')}) AS mx FROM h),
x AS (SELECT unnamed_0, perini, {_idx('perini')} AS i, mx, mx - 18 AS cut FROM h, m)
SELECT unnamed_0, perini,
  coalesce(perini >= 201401 AND i <= cut, false) AS in_train,
  coalesce(i BETWEEN cut + 1 AND cut + 2, false) AS in_test1,
  coalesce(i BETWEEN cut + 3 AND cut + 4, false) AS in_test2,
  coalesce(i BETWEEN cut + 5 AND cut + 6, false) AS in_test3,
  coalesce(i BETWEEN cut + 1 AND cut + 6, false) AS in_test_all,
  coalesce(i BETWEEN cut + 1 AND mx, false) AS in_recent
FROM x"""

VEHICLE_ENRICHMENT_SQL = f"""WITH p AS ({_PERIODS_SQL}),
reg AS (SELECT placa, motor, marca_revisada, modelo, clase, color1, longitud, ancho, altura, valor_auto_nuevo,
  anho_fab, TRY_CAST(puertas AS DOUBLE) AS puertas, TRY_CAST(asientos AS DOUBLE) AS asientos FROM vehicle_registry),
keys AS (SELECT 'K|' || placa AS jk, * EXCLUDE (placa, motor) FROM reg WHERE placa IS NOT NULL
  UNION ALL SELECT 'F|' || motor AS jk, * EXCLUDE (placa, motor) FROM reg WHERE motor IS NOT NULL),
lk AS (SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY jk) AS n_matches,
  row_number() OVER (PARTITION BY jk ORDER BY marca_revisada NULLS FIRST, modelo NULLS FIRST, clase NULLS FIRST,
    color1 NULLS FIRST, longitud NULLS FIRST, ancho NULLS FIRST, altura NULLS FIRST, valor_auto_nuevo NULLS FIRST,
    anho_fab NULLS FIRST, puertas NULLS FIRST, asientos NULLS FIRST) AS rn FROM keys) WHERE rn = 1)
SELECT p.unnamed_0, p.cuc, p.placa, p.periodo, coalesce(lk.n_matches, 0)::INT AS n_matches,
  lk.marca_revisada, lk.modelo, lk.clase, lk.color1, lk.longitud, lk.ancho, lk.altura, lk.valor_auto_nuevo,
  lk.anho_fab, lk.puertas, lk.asientos, lk.valor_auto_nuevo - p.sumaseg AS auto_diff
FROM p LEFT JOIN lk ON lk.jk = CASE WHEN p.placa IS NOT NULL THEN 'K|' || p.placa ELSE 'F|' || p.nro_motor END"""
