"""Source-level jobs: each takes (spark, base_dir) where `base_dir` holds the
landed tables, and returns a DataFrame. These expose single steps of the
normalisation (cleaning, lookups, parsing, ids, per-shape mapping) over
whole tables, so each step can be checked and reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.functions.classify import relational_status, relational_supplier_type
from tendermart.functions.columns import (
    child_prefix,
    clean_text,
    fold_accents,
    normalise_name,
    parse_amount,
    parse_iso_time,
    parse_listing_time,
    parse_relational_time,
    stable_id,
    variant_amount,
)
from tendermart.model import LOOKUP_KEYS
from tendermart.operators import relational as rel
from tendermart.operators.listing import listing_rows_parsed
from tendermart.operators.ocds import ReleaseSource, normalise_releases
from tendermart.sources.listings import extract_listing_rows
from tendermart.sources.releases import latest_per_record, parse_records
from tendermart.sources.tables import read_table, relational_tables


def utc(spark: SparkSession) -> None:
    """Times are instants read and shown in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# --- relational ----------------------------------------------------------------------------


def clean_award_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Award lines as text: every value trimmed, blank as null, file order kept."""
    cols = ("nro_sicop", "linea", "prod_id", "cedula", "institucion", "cedula_proveedor", "nombre_proveedor",
            "fecha_adjud_firme", "monto_adju_linea_crc", "monto_adju_linea", "moneda_adjudicada", "fecha_rev",
            "period")
    df = read_table(spark, base_dir, "award_lines")
    present = set(df.columns)
    return df.select(F.col("row_pos"), *[
        clean_text(c).alias(c) if c in present else F.lit(None).cast("string").alias(c) for c in cols])


# Reference SQL of `clean_award_lines` (DuckDB dialect): outer white space
# trimmed, blank as null.
CLEAN_AWARD_LINES_SQL = r"""
SELECT row_pos,
       nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS nro_sicop,
       nullif(regexp_replace(linea, '^\s+|\s+$', '', 'g'), '') AS linea,
       nullif(regexp_replace(prod_id, '^\s+|\s+$', '', 'g'), '') AS prod_id,
       nullif(regexp_replace(cedula, '^\s+|\s+$', '', 'g'), '') AS cedula,
       nullif(regexp_replace(institucion, '^\s+|\s+$', '', 'g'), '') AS institucion,
       nullif(regexp_replace(cedula_proveedor, '^\s+|\s+$', '', 'g'), '') AS cedula_proveedor,
       nullif(regexp_replace(nombre_proveedor, '^\s+|\s+$', '', 'g'), '') AS nombre_proveedor,
       nullif(regexp_replace(fecha_adjud_firme, '^\s+|\s+$', '', 'g'), '') AS fecha_adjud_firme,
       nullif(regexp_replace(monto_adju_linea_crc, '^\s+|\s+$', '', 'g'), '') AS monto_adju_linea_crc,
       nullif(regexp_replace(monto_adju_linea, '^\s+|\s+$', '', 'g'), '') AS monto_adju_linea,
       nullif(regexp_replace(moneda_adjudicada, '^\s+|\s+$', '', 'g'), '') AS moneda_adjudicada,
       nullif(regexp_replace(fecha_rev, '^\s+|\s+$', '', 'g'), '') AS fecha_rev,
       period
FROM award_lines
"""


def dedupe_lookup_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winning landing position of each key of each lookup dataset."""
    lk = rel.dedupe_lookups(relational_tables(spark, base_dir))
    out = None
    for ds, key in LOOKUP_KEYS.items():
        part = lk[ds].select(F.lit(ds).alias("dataset"), F.col(key).alias("lookup_key"), "row_pos")
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL of `dedupe_lookup_last` (DuckDB dialect).
DEDUPE_LOOKUP_LAST_SQL = r"""
WITH n AS (SELECT nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS k, period, row_pos FROM notices),
     i AS (SELECT nullif(regexp_replace(cedula, '^\s+|\s+$', '', 'g'), '') AS k, row_pos FROM institutions),
     s AS (SELECT nullif(regexp_replace(cedula_proveedor, '^\s+|\s+$', '', 'g'), '') AS k, row_pos FROM supplier_registry)
SELECT 'notices' AS dataset, k AS lookup_key, arg_max(row_pos, (period, row_pos)) AS row_pos
FROM n WHERE k IS NOT NULL GROUP BY k
UNION ALL
SELECT 'institutions', k, max(row_pos) FROM i WHERE k IS NOT NULL GROUP BY k
UNION ALL
SELECT 'supplier_registry', k, max(row_pos) FROM s WHERE k IS NOT NULL GROUP BY k
"""


def prune_unreferenced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup rows an award line (or a kept notice) refers to."""
    kept = rel.prune_unreferenced(relational_tables(spark, base_dir))
    out = None
    for ds in ("notices", "supplier_registry", "institutions"):
        part = kept[ds].select(F.lit(ds).alias("dataset"), "row_pos")
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL of `prune_unreferenced` (DuckDB dialect).
PRUNE_UNREFERENCED_SQL = r"""
WITH l AS (SELECT nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS nro_sicop, nullif(regexp_replace(cedula, '^\s+|\s+$', '', 'g'), '') AS cedula,
                  nullif(regexp_replace(cedula_proveedor, '^\s+|\s+$', '', 'g'), '') AS cedula_proveedor FROM award_lines),
     n AS (SELECT row_pos, nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS nro_sicop, nullif(regexp_replace(cedula_institucion, '^\s+|\s+$', '', 'g'), '') AS cedula_institucion
           FROM notices),
     kept_n AS (SELECT * FROM n WHERE nro_sicop IN (SELECT nro_sicop FROM l WHERE nro_sicop IS NOT NULL))
SELECT 'notices' AS dataset, row_pos FROM kept_n
UNION ALL
SELECT 'supplier_registry', row_pos FROM supplier_registry
WHERE nullif(regexp_replace(cedula_proveedor, '^\s+|\s+$', '', 'g'), '') IN (SELECT cedula_proveedor FROM l WHERE cedula_proveedor IS NOT NULL)
UNION ALL
SELECT 'institutions', row_pos FROM institutions
WHERE nullif(regexp_replace(cedula, '^\s+|\s+$', '', 'g'), '') IN (SELECT cedula FROM l WHERE cedula IS NOT NULL
                        UNION SELECT cedula_institucion FROM kept_n WHERE cedula_institucion IS NOT NULL)
"""


def enrich_award_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each award line with the landing positions of its lookups."""
    e = rel.enrich_lines(relational_tables(spark, base_dir))
    return e.select("row_pos", F.col("n_row_pos").alias("notice_row_pos"),
                    F.col("s_row_pos").alias("supplier_row_pos"), "institution_key",
                    F.col("i_row_pos").alias("institution_row_pos"))


# Reference SQL of `enrich_award_lines` (DuckDB dialect).
ENRICH_AWARD_LINES_SQL = r"""
WITH l AS (
  SELECT row_pos, nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS nro_sicop, nullif(regexp_replace(cedula, '^\s+|\s+$', '', 'g'), '') AS cedula,
         nullif(regexp_replace(cedula_proveedor, '^\s+|\s+$', '', 'g'), '') AS cedula_proveedor
  FROM award_lines
), n AS (
  SELECT k, arg_max(row_pos, (period, row_pos)) AS row_pos, arg_max(ced, (period, row_pos)) AS ced
  FROM (SELECT nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS k, nullif(regexp_replace(cedula_institucion, '^\s+|\s+$', '', 'g'), '') AS ced, period, row_pos FROM notices)
  WHERE k IS NOT NULL GROUP BY k
), s AS (
  SELECT k, max(row_pos) AS row_pos
  FROM (SELECT nullif(regexp_replace(cedula_proveedor, '^\s+|\s+$', '', 'g'), '') AS k, row_pos FROM supplier_registry) WHERE k IS NOT NULL GROUP BY k
), i AS (
  SELECT k, max(row_pos) AS row_pos
  FROM (SELECT nullif(regexp_replace(cedula, '^\s+|\s+$', '', 'g'), '') AS k, row_pos FROM institutions) WHERE k IS NOT NULL GROUP BY k
), e AS (
  SELECT l.*, n.row_pos AS notice_row_pos, s.row_pos AS supplier_row_pos,
         coalesce(l.cedula, n.ced) AS institution_key
  FROM l LEFT JOIN n ON n.k = l.nro_sicop LEFT JOIN s ON s.k = l.cedula_proveedor
)
SELECT e.row_pos, e.notice_row_pos, e.supplier_row_pos, e.institution_key, i.row_pos AS institution_row_pos
FROM e LEFT JOIN i ON i.k = e.institution_key
"""


def group_award_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per process key: line count, first landing position, lookup matches."""
    return rel.grouped_lines(relational_tables(spark, base_dir))


# Reference SQL of `group_award_lines` (DuckDB dialect): lookups through
# the first line of each process.
GROUP_AWARD_LINES_SQL = r"""
WITH l AS (
  SELECT row_pos, nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS nro_sicop, nullif(regexp_replace(cedula, '^\s+|\s+$', '', 'g'), '') AS cedula,
         nullif(regexp_replace(cedula_proveedor, '^\s+|\s+$', '', 'g'), '') AS cedula_proveedor
  FROM award_lines
), n AS (
  SELECT k, arg_max(row_pos, (period, row_pos)) AS row_pos, arg_max(ced, (period, row_pos)) AS ced
  FROM (SELECT nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS k, nullif(regexp_replace(cedula_institucion, '^\s+|\s+$', '', 'g'), '') AS ced, period, row_pos FROM notices)
  WHERE k IS NOT NULL GROUP BY k
), s AS (
  SELECT k, max(row_pos) AS row_pos
  FROM (SELECT nullif(regexp_replace(cedula_proveedor, '^\s+|\s+$', '', 'g'), '') AS k, row_pos FROM supplier_registry) WHERE k IS NOT NULL GROUP BY k
), i AS (
  SELECT k, max(row_pos) AS row_pos
  FROM (SELECT nullif(regexp_replace(cedula, '^\s+|\s+$', '', 'g'), '') AS k, row_pos FROM institutions) WHERE k IS NOT NULL GROUP BY k
), e AS (
  SELECT l.*, n.row_pos AS notice_row_pos, s.row_pos AS supplier_row_pos,
         coalesce(l.cedula, n.ced) AS institution_key
  FROM l LEFT JOIN n ON n.k = l.nro_sicop LEFT JOIN s ON s.k = l.cedula_proveedor
), f AS (
  SELECT e.*, i.row_pos AS institution_row_pos FROM e LEFT JOIN i ON i.k = e.institution_key
)
SELECT nro_sicop, count(*) AS line_count, min(row_pos) AS first_row_pos,
       arg_min(notice_row_pos IS NOT NULL, row_pos) AS has_notice,
       arg_min(institution_row_pos IS NOT NULL, row_pos) AS has_institution
FROM f WHERE nro_sicop IS NOT NULL GROUP BY nro_sicop
"""


def latest_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per process key, the latest parseable revision time of its lines."""
    utc(spark)
    lines = relational_tables(spark, base_dir)["award_lines"].where(F.col("nro_sicop").isNotNull())
    return lines.groupBy("nro_sicop").agg(F.max(parse_relational_time("fecha_rev")).alias("last_modified_at"))


# Reference SQL of `latest_revision` (DuckDB dialect): the four relational
# formats, fractions cut to six digits.
LATEST_REVISION_SQL = r"""
WITH t AS (
  SELECT nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS k, nullif(regexp_replace(fecha_rev, '^\s+|\s+$', '', 'g'), '') AS v FROM award_lines
), p AS (
  SELECT k, CASE
    WHEN regexp_full_match(v, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d+')
      THEN try_strptime(regexp_replace(v, '(\.\d{1,6})\d*$', '\1'), '%Y-%m-%d %H:%M:%S.%f')
    WHEN regexp_full_match(v, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
      THEN try_strptime(v, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(v, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(v, '%Y-%m-%d')
    WHEN regexp_full_match(v, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(v, '%d/%m/%Y')
  END AS ts FROM t WHERE k IS NOT NULL
)
SELECT k AS nro_sicop, max(ts) AS last_modified_at FROM p GROUP BY k
"""


def _one_batch(spark: SparkSession, base_dir: str):
    utc(spark)
    return rel.normalise_relational(relational_tables(spark, base_dir), per_period=False)


def relational_processes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Process headers of all award lines taken as one batch."""
    p = _one_batch(spark, base_dir).processes
    return p.select("process_id", "source_record_id", "process_number", "title", "buyer_tax_id", "buyer_name",
                    "source_status", "estimated_amount", "currency_code")


def relational_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One item per (process key, line, product); the first line wins."""
    utc(spark)
    lines = rel.prepare_lines(relational_tables(spark, base_dir), per_period=False)
    return lines.groupBy("item_id").agg(F.min_by(F.struct(
        "nro_sicop", "linea", "prod_id", "descr_bien_servicio",
        F.coalesce("objeto_gasto", "n_clas_obj").alias("category_source")), "row_pos").alias("f")).select(
        "item_id", "f.nro_sicop", F.col("f.linea").alias("line_number"), F.col("f.prod_id").alias("source_item_id"),
        F.col("f.descr_bien_servicio").alias("item_description"), "f.category_source")


# Reference SQL of `relational_items` (DuckDB dialect).
RELATIONAL_ITEMS_SQL = r"""
WITH l AS (
  SELECT row_pos, period, nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS nro_sicop, nullif(regexp_replace(linea, '^\s+|\s+$', '', 'g'), '') AS linea, nullif(regexp_replace(prod_id, '^\s+|\s+$', '', 'g'), '') AS prod_id,
         nullif(regexp_replace(descr_bien_servicio, '^\s+|\s+$', '', 'g'), '') AS descr, nullif(regexp_replace(objeto_gasto, '^\s+|\s+$', '', 'g'), '') AS objeto_gasto
  FROM award_lines
), n AS (
  SELECT k, arg_max(clas, (period, row_pos)) AS clas_obj
  FROM (SELECT nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS k, nullif(regexp_replace(clas_obj, '^\s+|\s+$', '', 'g'), '') AS clas, period, row_pos FROM notices)
  WHERE k IS NOT NULL GROUP BY k
), x AS (
  SELECT l.*, coalesce(l.objeto_gasto, n.clas_obj) AS category_source
  FROM l LEFT JOIN n ON n.k = l.nro_sicop WHERE l.nro_sicop IS NOT NULL
), first_line AS (
  SELECT nro_sicop, linea, prod_id, arg_min(descr, row_pos) AS item_description,
         arg_min(category_source, row_pos) AS category_source
  FROM x GROUP BY nro_sicop, linea, prod_id
)
SELECT 'CR-ADJ-ITEM-' || upper(substr(sha256('CR|' || nro_sicop || '|' || coalesce(linea, '') || '|'
                                             || coalesce(prod_id, '')), 1, 12)) AS item_id,
       nro_sicop, linea AS line_number, prod_id AS source_item_id, item_description, category_source
FROM first_line
"""


def relational_awards(spark: SparkSession, base_dir: str) -> DataFrame:
    """One award per award id; a repeated id keeps the last line."""
    a = _one_batch(spark, base_dir).awards
    return a.select("award_id", F.get("item_ids", 0).alias("item_id"),
                    F.get("suppliers", 0)["supplier_tax_id"].alias("supplier_tax_id"), "award_date",
                    "awarded_amount", "currency_code")


def award_amount_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount and currency each award line stores."""
    t = relational_tables(spark, base_dir)
    n = rel.dedupe_lookups(t)["notices"].select(F.col("nro_sicop").alias("n_nro_sicop"),
                                                  F.col("tipo_moneda").alias("n_tipo_moneda"))
    lines = t["award_lines"].join(n, F.col("nro_sicop") == F.col("n_nro_sicop"), "left")
    return rel.award_amount_currency(lines).select(
        "row_pos", F.col("awarded_amount").alias("amount"), F.col("award_currency").alias("currency_code"))


# Reference SQL of `award_amount_currency` (DuckDB dialect).
AWARD_AMOUNT_CURRENCY_SQL = r"""
WITH l AS (
  SELECT row_pos, nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS k, replace(nullif(regexp_replace(monto_adju_linea_crc, '^\s+|\s+$', '', 'g'), ''), ',', '') AS crc,
         replace(nullif(regexp_replace(monto_adju_linea, '^\s+|\s+$', '', 'g'), ''), ',', '') AS orig, nullif(regexp_replace(moneda_adjudicada, '^\s+|\s+$', '', 'g'), '') AS moneda
  FROM award_lines
), n AS (
  SELECT k, arg_max(mon, (period, row_pos)) AS tipo_moneda
  FROM (SELECT nullif(regexp_replace(nro_sicop, '^\s+|\s+$', '', 'g'), '') AS k, nullif(regexp_replace(tipo_moneda, '^\s+|\s+$', '', 'g'), '') AS mon, period, row_pos FROM notices)
  WHERE k IS NOT NULL GROUP BY k
)
SELECT l.row_pos,
       CASE WHEN l.crc IS NOT NULL
            THEN CASE WHEN regexp_full_match(l.crc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                      THEN TRY_CAST(l.crc AS DECIMAL(38, 6)) END
            ELSE CASE WHEN regexp_full_match(l.orig, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                      THEN TRY_CAST(l.orig AS DECIMAL(38, 6)) END END AS amount,
       CASE WHEN l.crc IS NOT NULL THEN 'CRC' ELSE coalesce(l.moneda, n.tipo_moneda) END AS currency_code
FROM l LEFT JOIN n ON n.k = l.k
"""


def relational_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of each notice from its free-text status."""
    n = relational_tables(spark, base_dir)["notices"]
    return n.select("row_pos", relational_status("cartel_stat", True).alias("process_status"))


# Reference SQL of `relational_status` (DuckDB dialect).
RELATIONAL_STATUS_SQL = """
SELECT row_pos, CASE
    WHEN lower(cartel_stat) LIKE '%desierto%' OR lower(cartel_stat) LIKE '%infructuoso%' THEN 'DESERTED'
    WHEN lower(cartel_stat) LIKE '%cancel%' OR lower(cartel_stat) LIKE '%anulad%' THEN 'CANCELLED'
    WHEN lower(cartel_stat) LIKE '%suspend%' THEN 'SUSPENDED'
    ELSE 'AWARDED' END AS process_status
FROM notices
"""


def relational_supplier_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier type of each award line from registry and offer types."""
    t = relational_tables(spark, base_dir)
    s = rel.dedupe_lookups(t)["supplier_registry"].select(
        F.col("cedula_proveedor").alias("s_ced"), F.col("tipo_proveedor").alias("s_tipo"))
    lines = t["award_lines"].join(s, F.col("cedula_proveedor") == F.col("s_ced"), "left")
    return lines.select("row_pos", relational_supplier_type("s_tipo", "tipo_oferta").alias("supplier_type"))


# Reference SQL of `relational_supplier_type` (DuckDB dialect).
RELATIONAL_SUPPLIER_TYPE_SQL = r"""
WITH r AS (
  SELECT k, arg_max(tipo, row_pos) AS tipo
  FROM (SELECT nullif(regexp_replace(cedula_proveedor, '^\s+|\s+$', '', 'g'), '') AS k, tipo_proveedor AS tipo, row_pos FROM supplier_registry)
  WHERE k IS NOT NULL GROUP BY k
), t AS (
  SELECT l.row_pos,
         strip_accents(lower(concat_ws(' ', r.tipo, l.tipo_oferta))) AS txt
  FROM award_lines l LEFT JOIN r ON r.k = nullif(regexp_replace(l.cedula_proveedor, '^\s+|\s+$', '', 'g'), '')
)
SELECT row_pos, CASE
    WHEN txt LIKE '%consorcio%' THEN 'CONSORTIUM'
    WHEN txt LIKE '%fisic%' THEN 'PERSON'
    WHEN txt LIKE '%juridic%' OR txt LIKE '%sociedad%' THEN 'COMPANY'
    WHEN txt LIKE '%extranj%' THEN 'FOREIGN_SUPPLIER'
    ELSE 'UNKNOWN' END AS supplier_type
FROM t
"""


def parse_relational_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every relational date text with its parsed UTC instant."""
    utc(spark)

    def stack(df: DataFrame, ds: str, cols: tuple[str, ...]) -> DataFrame:
        present = set(df.columns)
        parts = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in cols if c in present]
        return df.select(F.lit(ds).alias("dataset"), "row_pos", F.explode(F.array(*parts)).alias("x")).select(
            "dataset", "row_pos", "x.column_name", "x.raw_text")

    lines = read_table(spark, base_dir, "award_lines")
    notices = read_table(spark, base_dir, "notices")
    u = stack(lines, "award_lines", ("fecha_adjud_firme", "fecha_rev")).unionByName(
        stack(notices, "notices", ("fecha_publicacion", "fechah_apertura")))
    return u.dropDuplicates(["dataset", "row_pos", "column_name"]).select(
        "dataset", "row_pos", "column_name", "raw_text", parse_relational_time("raw_text").alias("parsed"))


# Reference SQL of `parse_relational_times` (DuckDB dialect): white space
# trimmed and collapsed, then the four formats in order.
PARSE_RELATIONAL_TIMES_SQL = r"""
WITH raw AS (
  SELECT 'award_lines' AS dataset, row_pos, 'fecha_adjud_firme' AS column_name, fecha_adjud_firme AS raw_text
  FROM award_lines
  UNION ALL SELECT 'award_lines', row_pos, 'fecha_rev', fecha_rev FROM award_lines
  UNION ALL SELECT 'notices', row_pos, 'fecha_publicacion', fecha_publicacion FROM notices
  UNION ALL SELECT 'notices', row_pos, 'fechah_apertura', fechah_apertura FROM notices
), one AS (
  SELECT dataset, row_pos, column_name, any_value(raw_text) AS raw_text
  FROM raw GROUP BY dataset, row_pos, column_name
), t AS (
  SELECT *, nullif(regexp_replace(trim(regexp_replace(raw_text, '\s+', ' ', 'g')), '^\s+|\s+$', '', 'g'), '') AS v
  FROM one
)
SELECT dataset, row_pos, column_name, raw_text, CASE
    WHEN regexp_full_match(v, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d+')
      THEN try_strptime(regexp_replace(v, '(\.\d{1,6})\d*$', '\1'), '%Y-%m-%d %H:%M:%S.%f')
    WHEN regexp_full_match(v, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
      THEN try_strptime(v, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(v, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(v, '%Y-%m-%d')
    WHEN regexp_full_match(v, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(v, '%d/%m/%Y')
  END AS parsed
FROM t
"""


def parse_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text amount with its exact decimal value."""
    lines = read_table(spark, base_dir, "award_lines")
    notices = read_table(spark, base_dir, "notices")

    def stack(df, ds, cols):
        parts = [F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_text")) for c in cols]
        return df.select(F.lit(ds).alias("dataset"), "row_pos", F.explode(F.array(*parts)).alias("x")).select(
            "dataset", "row_pos", "x.field", "x.raw_text")

    relational = stack(lines, "award_lines", ("monto_adju_linea_crc", "monto_adju_linea")).unionByName(
        stack(notices, "notices", ("monto_est",))).dropDuplicates(["dataset", "row_pos", "field"])
    relational = relational.select("*", parse_amount("raw_text").alias("amount"))
    parsed = parse_records(read_table(spark, base_dir, "release_records")).where(F.col("is_object"))
    v = F.col("release.tender.value.amount")
    ocds = parsed.select(
        F.lit("release_records").alias("dataset"), "row_pos", F.lit("tender.value.amount").alias("field"),
        F.try_variant_get(v, "$", "string").alias("raw_text"), variant_amount(v).alias("amount"))
    return relational.unionByName(ocds)


def normalise_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw buyer and supplier names with their normalised form."""
    lines = read_table(spark, base_dir, "award_lines")
    reg = read_table(spark, base_dir, "supplier_registry")
    inst = read_table(spark, base_dir, "institutions")
    names = (lines.select(F.col("institucion").alias("raw_name"))
             .union(lines.select("nombre_proveedor"))
             .union(reg.select("nombre_proveedor"))
             .union(inst.select("nombre_institucion"))
             .where(F.col("raw_name").isNotNull()).distinct())
    return names.select("raw_name", normalise_name("raw_name").alias("name_normalised"))


def fold_accents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw supplier names with their accent-folded search form."""
    lines = read_table(spark, base_dir, "award_lines")
    reg = read_table(spark, base_dir, "supplier_registry")
    names = lines.select(F.col("nombre_proveedor").alias("raw_name")).union(
        reg.select("nombre_proveedor")).distinct()
    return names.select("raw_name", fold_accents("raw_name").alias("folded"))


def stable_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stable ids of relational processes, items and awards and OCDS
    processes, by natural key."""
    cat = read_table(spark, base_dir, "source_catalog")
    rows = {r["shape"]: r for r in cat.orderBy("sort_order").collect()[::-1]}
    r_src, o_src = rows["relational"], rows["ocds"]
    lines = relational_tables(spark, base_dir)["award_lines"].where(F.col("nro_sicop").isNotNull())
    cc = F.lit(r_src["country_code"])
    pre = r_src["id_prefix"]
    def j(*cs: str):
        return F.array_join(F.array(*[F.col(c) for c in cs]), "|", "")

    parts = [
        lines.select(F.lit("process").alias("kind"), F.col("nro_sicop").alias("natural_key"),
                     stable_id(pre, cc, "nro_sicop").alias("stable_id")),
        lines.select(F.lit("item").alias("kind"), j("nro_sicop", "linea", "prod_id").alias("natural_key"),
                     stable_id(child_prefix(pre, "ITEM"), cc, "nro_sicop", "linea", "prod_id").alias("stable_id")),
        lines.select(F.lit("award").alias("kind"),
                     j("nro_sicop", "linea", "prod_id", "cedula_proveedor").alias("natural_key"),
                     stable_id(child_prefix(pre, "AWARD"), cc, "nro_sicop", "linea", "prod_id",
                               "cedula_proveedor").alias("stable_id")),
    ]
    recs = parse_records(read_table(spark, base_dir, "release_records")).where(F.col("error").isNull())
    parts.append(recs.select(F.lit("process").alias("kind"), F.col("record_id").alias("natural_key"),
                             stable_id(o_src["id_prefix"], F.lit(o_src["country_code"]), "record_id")
                             .alias("stable_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["kind", "natural_key"])


# --- OCDS --------------------------------------------------------------------------------------


def _ocds_src(spark: SparkSession, base_dir: str, source_key: str = "gt_releases") -> ReleaseSource:
    row = read_table(spark, base_dir, "source_catalog").where(F.col("source_key") == source_key).first()
    return ReleaseSource.from_row(row) if row else ReleaseSource()


def _latest_canonical(spark: SparkSession, base_dir: str):
    utc(spark)
    parsed = latest_per_record(parse_records(read_table(spark, base_dir, "release_records")))
    return parsed, normalise_releases(parsed, _ocds_src(spark, base_dir))


def parse_release_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each records-array element: object or not, compiled or not, its id and
    its error kind."""
    p = parse_records(read_table(spark, base_dir, "release_records"))
    return p.select("row_pos", "period", "is_object", "is_compiled", "record_id", "error")


# Reference SQL of `parse_release_records` (DuckDB dialect). The release is
# the compiled release when the record wraps one, else the record itself.
PARSE_RELEASE_RECORDS_SQL = """
WITH j AS (
  SELECT row_pos, period, record,
         coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object
  FROM release_records
), r AS (
  SELECT *, is_object AND coalesce(json_type(record, '$.compiledRelease') = 'OBJECT', false) AS is_compiled
  FROM j
), k AS (
  SELECT *, CASE WHEN is_object THEN coalesce(
           nullif(json_extract_string(record, '$.ocid'), ''),
           nullif(json_extract_string(record, CASE WHEN is_compiled THEN '$.compiledRelease.ocid' ELSE '$.ocid' END), ''),
           nullif(json_extract_string(record, CASE WHEN is_compiled THEN '$.compiledRelease.id' ELSE '$.id' END), ''))
         END AS record_id
  FROM r
)
SELECT row_pos, period, is_object, is_compiled, record_id,
       CASE WHEN NOT is_object THEN 'NOT_OBJECT' WHEN record_id IS NULL THEN 'MISSING_ID' END AS error
FROM k
"""


def ocds_processes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Process header of the latest version of each record."""
    _, c = _latest_canonical(spark, base_dir)
    return c.processes.select("process_id", "source_record_id", "process_number", "title", "description",
                              "procurement_method", "publication_date", "closing_date", "estimated_amount",
                              "currency_code")


# Reference SQL of `ocds_processes` (DuckDB dialect); blank text counts as
# absent when choosing between fields.
OCDS_PROCESSES_SQL = r"""
WITH j AS (
  SELECT row_pos, period, record,
         coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object
  FROM release_records
), r AS (
  SELECT *, CASE WHEN is_object AND coalesce(json_type(record, '$.compiledRelease') = 'OBJECT', false)
                 THEN json_extract(record, '$.compiledRelease') ELSE json(record) END AS c
  FROM j WHERE is_object
), k AS (
  SELECT *, coalesce(nullif(json_extract_string(record, '$.ocid'), ''), nullif(c ->> '$.ocid', ''),
                     nullif(c ->> '$.id', '')) AS record_id
  FROM r
), latest AS (
  SELECT record_id, arg_max(c, (period, row_pos)) AS c FROM k WHERE record_id IS NOT NULL GROUP BY record_id
), f AS (
  SELECT record_id, c -> '$.tender' AS t, c -> '$.awards[0]' AS fa FROM latest
), g AS (
  SELECT record_id, t, fa,
         regexp_replace(coalesce(nullif(t ->> '$.datePublished', ''), nullif(t ->> '$.tenderPeriod.startDate', '')),
                        '^\s+|\s+$', '', 'g') AS pub,
         regexp_replace(t ->> '$.tenderPeriod.endDate', '^\s+|\s+$', '', 'g') AS clo,
         t -> '$.value.amount' AS v
  FROM f
)
SELECT 'GT-OC-' || upper(substr(sha256('GT|' || record_id), 1, 12)) AS process_id,
       record_id AS source_record_id,
       coalesce(nullif(t ->> '$.id', ''), record_id) AS process_number,
       coalesce(nullif(t ->> '$.title', ''), nullif(fa ->> '$.title', '')) AS title,
       coalesce(nullif(t ->> '$.description', ''), nullif(t ->> '$.title', '')) AS description,
       coalesce(nullif(t ->> '$.procurementMethodDetails', ''), nullif(t ->> '$.procurementMethod', ''))
         AS procurement_method,
       CASE WHEN regexp_full_match(pub, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}:?\d{2})?)?')
            THEN TRY_CAST(regexp_replace(pub, 'z$', 'Z') AS TIMESTAMPTZ) END AS publication_date,
       CASE WHEN regexp_full_match(clo, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}:?\d{2})?)?')
            THEN TRY_CAST(regexp_replace(clo, 'z$', 'Z') AS TIMESTAMPTZ) END AS closing_date,
       CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(v::VARCHAR AS DECIMAL(38, 6))
            WHEN json_type(v) = 'VARCHAR'
                 AND regexp_full_match(regexp_replace(v ->> '$', '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_replace(v ->> '$', '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6)) END
         AS estimated_amount,
       t ->> '$.value.currency' AS currency_code
FROM g
"""


def ocds_awards(spark: SparkSession, base_dir: str) -> DataFrame:
    """One award per awards element, or per contract without awards."""
    _, c = _latest_canonical(spark, base_dir)
    return c.awards.select("award_id", "process_id", "source_award_id", "award_date", "awarded_amount",
                           "currency_code")


# Reference SQL of `ocds_awards` (DuckDB dialect): one row per element of
# the awards, else the contracts, of the latest row of each record; a
# repeated award id keeps its last element.
OCDS_AWARDS_SQL = r"""
WITH j AS (
  SELECT row_pos, period, record,
         coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object
  FROM release_records
), r AS (
  SELECT *, CASE WHEN is_object AND coalesce(json_type(record, '$.compiledRelease') = 'OBJECT', false)
                 THEN json_extract(record, '$.compiledRelease') ELSE json(record) END AS c
  FROM j WHERE is_object
), k AS (
  SELECT *, coalesce(nullif(json_extract_string(record, '$.ocid'), ''), nullif(c ->> '$.ocid', ''),
                     nullif(c ->> '$.id', '')) AS record_id
  FROM r
), latest AS (
  SELECT record_id, arg_max(c, (period, row_pos)) AS c FROM k WHERE record_id IS NOT NULL GROUP BY record_id
), sec AS (
  SELECT record_id,
         CASE WHEN coalesce(json_type(c -> '$.awards') = 'ARRAY' AND json_array_length(c -> '$.awards') > 0, false)
              THEN c -> '$.awards' ELSE c -> '$.contracts' END AS s
  FROM latest
), sn AS (
  SELECT record_id, s, unnest(range(json_array_length(s)::BIGINT)) AS pos
  FROM sec WHERE coalesce(json_type(s) = 'ARRAY', false)
), x AS (
  SELECT record_id, pos, s -> ('$[' || pos || ']') AS a FROM sn
), y AS (
  SELECT *, coalesce(nullif(a ->> '$.id', ''), nullif(a ->> '$.awardID', '')) AS sid,
         regexp_replace(coalesce(nullif(a ->> '$.date', ''), nullif(a ->> '$.dateSigned', '')),
                        '^\s+|\s+$', '', 'g') AS d,
         a -> '$.value.amount' AS v
  FROM x
), z AS (
  SELECT *, 'GT-OC-AWARD-' || upper(substr(sha256('GT|' || record_id || '|' || coalesce(sid, pos::VARCHAR)), 1, 12))
              AS award_id
  FROM y
), w AS (
  SELECT *, row_number() OVER (PARTITION BY record_id, award_id ORDER BY pos DESC) AS last FROM z
)
SELECT award_id, 'GT-OC-' || upper(substr(sha256('GT|' || record_id), 1, 12)) AS process_id,
       sid AS source_award_id,
       CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}:?\d{2})?)?')
            THEN TRY_CAST(regexp_replace(d, 'z$', 'Z') AS TIMESTAMPTZ) END AS award_date,
       CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(v::VARCHAR AS DECIMAL(38, 6))
            WHEN json_type(v) = 'VARCHAR'
                 AND regexp_full_match(regexp_replace(v ->> '$', '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_replace(v ->> '$', '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6)) END AS awarded_amount,
       a ->> '$.value.currency' AS currency_code
FROM w WHERE last = 1
"""


def ocds_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct items of each record, the first occurrence winning."""
    _, c = _latest_canonical(spark, base_dir)
    return c.items.select("item_id", "process_id", "source_item_id", "item_description", "category_source")


# Reference SQL of `ocds_items` (DuckDB dialect): tender items, then each
# award's, then each contract's; the first occurrence of an item id wins.
OCDS_ITEMS_SQL = r"""
WITH j AS (
  SELECT row_pos, period, record,
         coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object
  FROM release_records
), r AS (
  SELECT *, CASE WHEN is_object AND coalesce(json_type(record, '$.compiledRelease') = 'OBJECT', false)
                 THEN json_extract(record, '$.compiledRelease') ELSE json(record) END AS c
  FROM j WHERE is_object
), k AS (
  SELECT *, coalesce(nullif(json_extract_string(record, '$.ocid'), ''), nullif(c ->> '$.ocid', ''),
                     nullif(c ->> '$.id', '')) AS record_id
  FROM r
), latest AS (
  SELECT record_id, arg_max(c, (period, row_pos)) AS c FROM k WHERE record_id IS NOT NULL GROUP BY record_id
), owners AS (
  SELECT record_id, 0 AS sec, 0 AS owner, c -> '$.tender.items' AS items FROM latest
  UNION ALL
  SELECT record_id, 1, o, c -> ('$.awards[' || o || '].items') FROM (
    SELECT record_id, c, unnest(range(json_array_length(c -> '$.awards')::BIGINT)) AS o
    FROM latest WHERE coalesce(json_type(c -> '$.awards') = 'ARRAY', false))
  UNION ALL
  SELECT record_id, 2, o, c -> ('$.contracts[' || o || '].items') FROM (
    SELECT record_id, c, unnest(range(json_array_length(c -> '$.contracts')::BIGINT)) AS o
    FROM latest WHERE coalesce(json_type(c -> '$.contracts') = 'ARRAY', false))
), el AS (
  SELECT record_id, sec, owner, items, unnest(range(json_array_length(items)::BIGINT)) AS pos
  FROM owners WHERE coalesce(json_type(items) = 'ARRAY', false)
), x AS (
  SELECT record_id, sec, owner, pos, items -> ('$[' || pos || ']') AS it FROM el
), y AS (
  SELECT *, 'GT-OC-ITEM-' || upper(substr(sha256('GT|' || record_id || '|' || coalesce(
           nullif(it ->> '$.id', ''), nullif(it ->> '$.description', ''), pos::VARCHAR)), 1, 12)) AS item_id
  FROM x
), z AS (
  SELECT *, row_number() OVER (PARTITION BY record_id, item_id ORDER BY sec, owner, pos) AS first FROM y
)
SELECT item_id, 'GT-OC-' || upper(substr(sha256('GT|' || record_id), 1, 12)) AS process_id,
       it ->> '$.id' AS source_item_id, it ->> '$.description' AS item_description,
       it ->> '$.classification.id' AS category_source
FROM z WHERE first = 1
"""


def ocds_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered distinct buyers of each record."""
    _, c = _latest_canonical(spark, base_dir)
    return c.buyers.select("process_id", F.col("buyer_pos").cast("int").alias("position"), "buyer_id_source",
                           "buyer_name", "buyer_tax_id")


# Reference SQL of `ocds_buyers` (DuckDB dialect); blank ids and names count
# as absent.
OCDS_BUYERS_SQL = """
WITH j AS (
  SELECT row_pos, period, record,
         coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object
  FROM release_records
), r AS (
  SELECT *, CASE WHEN is_object AND coalesce(json_type(record, '$.compiledRelease') = 'OBJECT', false)
                 THEN json_extract(record, '$.compiledRelease') ELSE json(record) END AS c
  FROM j WHERE is_object
), k AS (
  SELECT *, coalesce(nullif(json_extract_string(record, '$.ocid'), ''), nullif(c ->> '$.ocid', ''),
                     nullif(c ->> '$.id', '')) AS record_id
  FROM r
), latest AS (
  SELECT record_id, arg_max(c, (period, row_pos)) AS c FROM k WHERE record_id IS NOT NULL GROUP BY record_id
), ps AS (
  SELECT record_id, c -> '$.parties' AS parties FROM latest
  WHERE coalesce(json_type(c -> '$.parties') = 'ARRAY', false)
), pn AS (
  SELECT record_id, parties, unnest(range(json_array_length(parties)::BIGINT)) AS pi FROM ps
), e AS (
  SELECT record_id, 0 AS i, c -> '$.buyer' AS b FROM latest
  UNION ALL SELECT record_id, 1, c -> '$.tender.procuringEntity' FROM latest
  UNION ALL
  SELECT record_id, 2 + pi, parties -> ('$[' || pi || ']') FROM pn
  WHERE coalesce(json_type(parties -> ('$[' || pi || '].roles')) = 'ARRAY', false)
    AND list_has_any(json_extract_string(lower((parties -> ('$[' || pi || '].roles'))::VARCHAR), '$[*]'),
                     ['buyer', 'procuringentity'])
), o AS (
  SELECT record_id, i, nullif(b ->> '$.id', '') AS id, nullif(b ->> '$.name', '') AS name,
         nullif(b ->> '$.identifier.id', '') AS ident
  FROM e WHERE coalesce(json_type(b) = 'OBJECT', false)
), d AS (
  SELECT *, row_number() OVER (PARTITION BY record_id, id, name ORDER BY i) AS first FROM o
)
SELECT 'GT-OC-' || upper(substr(sha256('GT|' || record_id), 1, 12)) AS process_id,
       (row_number() OVER (PARTITION BY record_id ORDER BY i) - 1)::INTEGER AS position,
       id AS buyer_id_source, name AS buyer_name,
       coalesce(ident, regexp_extract(id, '([^-]*)$', 1)) AS buyer_tax_id
FROM d WHERE first = 1
"""


def ocds_award_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Award to item links of awards whose items carry an id."""
    _, c = _latest_canonical(spark, base_dir)
    return c.award_items().select("award_id", "item_id").distinct()


# Reference SQL of `ocds_award_items` (DuckDB dialect).
OCDS_AWARD_ITEMS_SQL = r"""
WITH j AS (
  SELECT row_pos, period, record,
         coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object
  FROM release_records
), r AS (
  SELECT *, CASE WHEN is_object AND coalesce(json_type(record, '$.compiledRelease') = 'OBJECT', false)
                 THEN json_extract(record, '$.compiledRelease') ELSE json(record) END AS c
  FROM j WHERE is_object
), k AS (
  SELECT *, coalesce(nullif(json_extract_string(record, '$.ocid'), ''), nullif(c ->> '$.ocid', ''),
                     nullif(c ->> '$.id', '')) AS record_id
  FROM r
), latest AS (
  SELECT record_id, arg_max(c, (period, row_pos)) AS c FROM k WHERE record_id IS NOT NULL GROUP BY record_id
), sec AS (
  SELECT record_id,
         CASE WHEN coalesce(json_type(c -> '$.awards') = 'ARRAY' AND json_array_length(c -> '$.awards') > 0, false)
              THEN c -> '$.awards' ELSE c -> '$.contracts' END AS s
  FROM latest
), sn AS (
  SELECT record_id, s, unnest(range(json_array_length(s)::BIGINT)) AS pos
  FROM sec WHERE coalesce(json_type(s) = 'ARRAY', false)
), x AS (
  SELECT record_id, pos, s -> ('$[' || pos || ']') AS a FROM sn
), y AS (
  SELECT record_id, a, 'GT-OC-AWARD-' || upper(substr(sha256('GT|' || record_id || '|' || coalesce(
           nullif(a ->> '$.id', ''), nullif(a ->> '$.awardID', ''), pos::VARCHAR)), 1, 12)) AS award_id
  FROM x WHERE coalesce(json_type(a -> '$.items') = 'ARRAY', false)
), it AS (
  SELECT record_id, award_id, a, unnest(range(json_array_length(a -> '$.items')::BIGINT)) AS ip FROM y
), ids AS (
  SELECT record_id, award_id, nullif(a ->> ('$.items[' || ip || '].id'), '') AS item_key FROM it
)
SELECT DISTINCT award_id, 'GT-OC-ITEM-' || upper(substr(sha256('GT|' || record_id || '|' || item_key), 1, 12))
         AS item_id
FROM ids WHERE item_key IS NOT NULL
"""


def ocds_contract_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suppliers of each award, contract suppliers added (records with awards)."""
    parsed, c = _latest_canonical(spark, base_dir)
    with_awards = parsed.where(F.size(F.coalesce(F.col("release.awards"), F.array())) > 0).select(
        F.col("record_id").alias("_rid"))
    s = c.award_suppliers()
    procs = c.processes.select("process_id", F.col("source_record_id").alias("_rid"))
    s = s.join(procs.join(with_awards, "_rid", "left_semi"), "process_id", "left_semi")
    return s.select("award_id", "supplier_id_source", "supplier_name", "supplier_tax_id").distinct()


# Reference SQL of `ocds_contract_suppliers` (DuckDB dialect): each award's
# own suppliers plus those of the contracts naming it by awardID.
OCDS_CONTRACT_SUPPLIERS_SQL = r"""
WITH j AS (
  SELECT row_pos, period, record,
         coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object
  FROM release_records
), r AS (
  SELECT *, CASE WHEN is_object AND coalesce(json_type(record, '$.compiledRelease') = 'OBJECT', false)
                 THEN json_extract(record, '$.compiledRelease') ELSE json(record) END AS c
  FROM j WHERE is_object
), k AS (
  SELECT *, coalesce(nullif(json_extract_string(record, '$.ocid'), ''), nullif(c ->> '$.ocid', ''),
                     nullif(c ->> '$.id', '')) AS record_id
  FROM r
), latest AS (
  SELECT record_id, arg_max(c, (period, row_pos)) AS c FROM k WHERE record_id IS NOT NULL GROUP BY record_id
), aw AS (
  SELECT record_id, c, unnest(range(json_array_length(c -> '$.awards')::BIGINT)) AS pos
  FROM latest WHERE coalesce(json_type(c -> '$.awards') = 'ARRAY' AND json_array_length(c -> '$.awards') > 0, false)
), a AS (
  SELECT record_id, c, pos, c -> ('$.awards[' || pos || ']') AS e,
         coalesce(nullif(c ->> ('$.awards[' || pos || '].id'), ''),
                  nullif(c ->> ('$.awards[' || pos || '].awardID'), '')) AS sid
  FROM aw
), ids AS (
  SELECT record_id, c, e, sid,
         'GT-OC-AWARD-' || upper(substr(sha256('GT|' || record_id || '|' || coalesce(sid, pos::VARCHAR)), 1, 12))
           AS award_id
  FROM a
), ct AS (
  SELECT record_id, c -> ('$.contracts[' || cp || ']') AS k
  FROM (SELECT record_id, c, unnest(range(json_array_length(c -> '$.contracts')::BIGINT)) AS cp
        FROM latest WHERE coalesce(json_type(c -> '$.contracts') = 'ARRAY', false))
), lists AS (
  SELECT award_id, e -> '$.suppliers' AS sups FROM ids
  UNION ALL
  SELECT DISTINCT ids.award_id, ct.k -> '$.suppliers'
  FROM ids JOIN ct ON ct.record_id = ids.record_id AND ids.sid IS NOT NULL AND ct.k ->> '$.awardID' = ids.sid
), sn AS (
  SELECT award_id, sups, unnest(range(json_array_length(sups)::BIGINT)) AS si
  FROM lists WHERE coalesce(json_type(sups) = 'ARRAY', false)
), sup AS (
  SELECT award_id, sups ->> ('$[' || si || '].id') AS sid, sups ->> ('$[' || si || '].name') AS sname,
         sups ->> ('$[' || si || '].identifier.id') AS ident
  FROM sn
)
SELECT DISTINCT award_id, sid AS supplier_id_source, sname AS supplier_name,
       coalesce(nullif(ident, ''), regexp_extract(nullif(sid, ''), '([^-]*)$', 1)) AS supplier_tax_id
FROM sup
"""


def ocds_supplier_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legal-type class of every award supplier."""
    _, c = _latest_canonical(spark, base_dir)
    return c.award_suppliers().select("award_id", "supplier_id_source", "supplier_type")


def ocds_all_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct suppliers over all awards and contracts of each record."""
    parsed, _ = _latest_canonical(spark, base_dir)
    src = _ocds_src(spark, base_dir)
    c = F.col("release")
    secs = F.concat(F.coalesce(c["awards"], F.array()), F.coalesce(c["contracts"], F.array()))
    sups = F.flatten(F.transform(secs, lambda s: F.coalesce(s["suppliers"], F.array())))
    df = parsed.select(stable_id(src.id_prefix, F.lit(src.country_code), "record_id").alias("process_id"),
                       F.posexplode(sups).alias("pos", "s"))
    from tendermart.functions.classify import party_tax_id
    df = df.select("process_id", "pos", F.col("s.id").alias("supplier_id_source"),
                   F.col("s.name").alias("supplier_name"),
                   party_tax_id(F.col("s.identifier.id"), F.col("s.id")).alias("supplier_tax_id"))
    return df.dropDuplicates(["process_id", "supplier_id_source", "supplier_tax_id", "supplier_name"]).drop("pos")


# Reference SQL of `ocds_all_suppliers` (DuckDB dialect): a supplier's tax
# id is its own identifier.id, else the text after the last hyphen of its id.
OCDS_ALL_SUPPLIERS_SQL = r"""
WITH j AS (
  SELECT row_pos, period, record,
         coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object
  FROM release_records
), r AS (
  SELECT *, CASE WHEN is_object AND coalesce(json_type(record, '$.compiledRelease') = 'OBJECT', false)
                 THEN json_extract(record, '$.compiledRelease') ELSE json(record) END AS c
  FROM j WHERE is_object
), k AS (
  SELECT *, coalesce(nullif(json_extract_string(record, '$.ocid'), ''), nullif(c ->> '$.ocid', ''),
                     nullif(c ->> '$.id', '')) AS record_id
  FROM r
), latest AS (
  SELECT record_id, arg_max(c, (period, row_pos)) AS c FROM k WHERE record_id IS NOT NULL GROUP BY record_id
), secs AS (
  SELECT record_id, c -> '$.awards' AS s FROM latest WHERE coalesce(json_type(c -> '$.awards') = 'ARRAY', false)
  UNION ALL
  SELECT record_id, c -> '$.contracts' FROM latest WHERE coalesce(json_type(c -> '$.contracts') = 'ARRAY', false)
), el AS (
  SELECT record_id, s, unnest(range(json_array_length(s)::BIGINT)) AS i FROM secs
), sl AS (
  SELECT record_id, s -> ('$[' || i || '].suppliers') AS sups FROM el
), sn AS (
  SELECT record_id, sups, unnest(range(json_array_length(sups)::BIGINT)) AS si
  FROM sl WHERE coalesce(json_type(sups) = 'ARRAY', false)
), sup AS (
  SELECT record_id, sups ->> ('$[' || si || '].id') AS sid, sups ->> ('$[' || si || '].name') AS sname,
         sups ->> ('$[' || si || '].identifier.id') AS ident
  FROM sn
)
SELECT DISTINCT 'GT-OC-' || upper(substr(sha256('GT|' || record_id), 1, 12)) AS process_id,
       sid AS supplier_id_source, sname AS supplier_name,
       coalesce(nullif(ident, ''), regexp_extract(nullif(sid, ''), '([^-]*)$', 1)) AS supplier_tax_id
FROM sup
"""


def ocds_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Process status and source status of each record."""
    _, c = _latest_canonical(spark, base_dir)
    return c.processes.select("process_id", "process_status", "source_status")


# Reference SQL of `ocds_status` (DuckDB dialect): the latest usable row
# per record id, then its first contract, first award and tender.
OCDS_STATUS_SQL = """
WITH j AS (
  SELECT row_pos, period, record,
         coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object
  FROM release_records
), r AS (
  SELECT *, CASE WHEN is_object AND coalesce(json_type(record, '$.compiledRelease') = 'OBJECT', false)
                 THEN json_extract(record, '$.compiledRelease') ELSE json(record) END AS c
  FROM j WHERE is_object
), k AS (
  SELECT *, coalesce(nullif(json_extract_string(record, '$.ocid'), ''), nullif(c ->> '$.ocid', ''),
                     nullif(c ->> '$.id', '')) AS record_id
  FROM r
), latest AS (
  SELECT record_id, arg_max(c, (period, row_pos)) AS c FROM k WHERE record_id IS NOT NULL GROUP BY record_id
), s AS (
  SELECT record_id, c -> '$.contracts[0]' AS k0, c -> '$.awards[0]' AS a0, c -> '$.tender' AS t FROM latest
), f AS (
  SELECT record_id,
         coalesce(json_type(k0) = 'OBJECT' AND k0::VARCHAR <> '{}', false) AS has_contract,
         coalesce(json_type(a0) = 'OBJECT' AND a0::VARCHAR <> '{}', false) AS has_award,
         k0 ->> '$.status' AS ks, a0 ->> '$.status' AS aws, t ->> '$.status' AS ts,
         coalesce(k0 ->> '$.statusDetails', a0 ->> '$.statusDetails', t ->> '$.statusDetails',
                  k0 ->> '$.status', a0 ->> '$.status', t ->> '$.status') AS source_status
  FROM s
)
SELECT 'GT-OC-' || upper(substr(sha256('GT|' || record_id), 1, 12)) AS process_id,
       CASE WHEN has_contract THEN CASE WHEN lower(ks) IN ('complete', 'terminated') THEN 'COMPLETED'
                                        WHEN lower(ks) = 'cancelled' THEN 'CANCELLED' ELSE 'CONTRACTED' END
            WHEN has_award THEN CASE WHEN aws = 'cancelled' THEN 'CANCELLED' ELSE 'AWARDED' END
            WHEN lower(ts) = 'active' THEN 'OPEN'
            WHEN lower(ts) = 'planned' THEN 'PLANNED'
            WHEN lower(ts) = 'complete' THEN 'COMPLETED'
            WHEN lower(ts) IN ('cancelled', 'withdrawn') THEN 'CANCELLED'
            WHEN lower(ts) = 'unsuccessful' THEN 'DESERTED'
            ELSE 'PUBLISHED' END AS process_status,
       source_status
FROM f
"""


def party_tax_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax id of every party of every record."""
    parsed, _ = _latest_canonical(spark, base_dir)
    src = _ocds_src(spark, base_dir)
    from tendermart.functions.classify import party_tax_id
    df = parsed.select(stable_id(src.id_prefix, F.lit(src.country_code), "record_id").alias("process_id"),
                       F.posexplode(F.coalesce(F.col("release.parties"), F.array())).alias("position", "p"))
    return df.select("process_id", F.col("position").cast("int"), F.col("p.id").alias("party_id"),
                     party_tax_id(F.col("p.identifier.id"), F.col("p.id")).alias("tax_id"))


# Reference SQL of `party_tax_ids` (DuckDB dialect).
PARTY_TAX_IDS_SQL = """
WITH j AS (
  SELECT row_pos, period, record,
         coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object
  FROM release_records
), r AS (
  SELECT *, CASE WHEN is_object AND coalesce(json_type(record, '$.compiledRelease') = 'OBJECT', false)
                 THEN json_extract(record, '$.compiledRelease') ELSE json(record) END AS c
  FROM j WHERE is_object
), k AS (
  SELECT *, coalesce(nullif(json_extract_string(record, '$.ocid'), ''), nullif(c ->> '$.ocid', ''),
                     nullif(c ->> '$.id', '')) AS record_id
  FROM r
), latest AS (
  SELECT record_id, arg_max(c, (period, row_pos)) AS c FROM k WHERE record_id IS NOT NULL GROUP BY record_id
), p AS (
  SELECT record_id, c -> '$.parties' AS parties FROM latest
  WHERE coalesce(json_type(c -> '$.parties') = 'ARRAY', false)
), n AS (
  SELECT record_id, parties, unnest(range(json_array_length(parties)::BIGINT)) AS pos FROM p
), e AS (
  SELECT record_id, pos, parties -> ('$[' || pos || ']') AS party FROM n
)
SELECT 'GT-OC-' || upper(substr(sha256('GT|' || record_id), 1, 12)) AS process_id,
       pos::INTEGER AS position, party ->> '$.id' AS party_id,
       CASE WHEN party ->> '$.identifier.id' IS NOT NULL THEN party ->> '$.identifier.id'
            WHEN party ->> '$.id' IS NULL THEN NULL
            ELSE regexp_extract(party ->> '$.id', '([^-]*)$', 1) END AS tax_id
FROM e
"""


def parse_iso_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every OCDS tender and release date text with its UTC instant."""
    utc(spark)
    p = parse_records(read_table(spark, base_dir, "release_records")).where(F.col("is_object"))
    c = F.col("release")
    fields = [("tender.datePublished", c["tender"]["datePublished"]),
              ("tender.tenderPeriod.startDate", c["tender"]["tenderPeriod"]["startDate"]),
              ("tender.tenderPeriod.endDate", c["tender"]["tenderPeriod"]["endDate"]),
              ("date", c["date"])]
    df = p.select("row_pos", F.explode(F.array(*[F.struct(F.lit(n).alias("field"), v.alias("raw_text"))
                                                 for n, v in fields])).alias("x"))
    return df.select("row_pos", "x.field", "x.raw_text", parse_iso_time("x.raw_text").alias("parsed"))


# Reference SQL of `parse_iso_times` (DuckDB dialect): the ISO 8601 shape is
# checked, then the text is cast to an instant (no zone read as UTC).
PARSE_ISO_TIMES_SQL = r"""
WITH j AS (
  SELECT row_pos, record, coalesce(json_valid(record) AND json_type(record) = 'OBJECT', false) AS is_object
  FROM release_records
), r AS (
  SELECT row_pos, CASE WHEN coalesce(json_type(record, '$.compiledRelease') = 'OBJECT', false)
                       THEN json_extract(record, '$.compiledRelease') ELSE json(record) END AS c
  FROM j WHERE is_object
), f AS (
  SELECT row_pos, 'tender.datePublished' AS field, c ->> '$.tender.datePublished' AS raw_text FROM r
  UNION ALL SELECT row_pos, 'tender.tenderPeriod.startDate', c ->> '$.tender.tenderPeriod.startDate' FROM r
  UNION ALL SELECT row_pos, 'tender.tenderPeriod.endDate', c ->> '$.tender.tenderPeriod.endDate' FROM r
  UNION ALL SELECT row_pos, 'date', c ->> '$.date' FROM r
), t AS (
  SELECT *, regexp_replace(raw_text, '^\s+|\s+$', '', 'g') AS v FROM f
)
SELECT row_pos, field, raw_text,
       CASE WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}:?\d{2})?)?')
            THEN TRY_CAST(regexp_replace(v, 'z$', 'Z') AS TIMESTAMPTZ) END AS parsed
FROM t
"""


def payload_hashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """SHA-256 of each valid JSON record in canonical form: keys sorted at
    every level, compact separators, raw UTF-8, numbers as written."""
    from tendermart.functions.payloads import canonical_json
    r = read_table(spark, base_dir, "release_records").select("row_pos", canonical_json("record").alias("c"))
    return r.where(F.col("c").isNotNull()).select("row_pos", F.sha2("c", 256).alias("payload_hash"))


# --- listings --------------------------------------------------------------------------------


def _listing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_listing_rows(read_table(spark, base_dir, "listing_pages"))


def extract_listing_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result rows of every saved listing page."""
    return _listing_rows(spark, base_dir)


def parse_listing_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled fields of every listing row."""
    p = listing_rows_parsed(_listing_rows(spark, base_dir))
    return p.select("page_id", "row_index", "procedure_type", "procedure_number", "status", "reference_code",
                    "publication_text", "closing_text", "update_text", "buyer")


def split_listing_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category list and description of every listing row."""
    p = listing_rows_parsed(_listing_rows(spark, base_dir))
    return p.select("page_id", "row_index", "categories", "description")


def listing_record_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural key of every listing row."""
    p = listing_rows_parsed(_listing_rows(spark, base_dir))
    return p.select("page_id", "row_index", "record_key")


def mapped_status_job(spark: SparkSession, base_dir: str, source_key: str = "ni_listing") -> DataFrame:
    """Catalogue status of every listing row through the source's map."""
    from tendermart.functions.classify import mapped_status
    from tendermart.plans.inputs import status_map_literal
    from tendermart.sources.tables import source_row
    status_map = status_map_literal(source_row(spark, base_dir, source_key)["status_map"])
    p = listing_rows_parsed(_listing_rows(spark, base_dir))
    return p.select("page_id", "row_index", F.col("status").alias("source_status"),
                    mapped_status(F.col("status"), status_map).alias("process_status"))


def parse_listing_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publication, closing and update texts of listing rows as UTC instants."""
    utc(spark)
    p = listing_rows_parsed(_listing_rows(spark, base_dir))
    df = p.select("page_id", "row_index", F.explode(F.array(
        F.struct(F.lit("publication").alias("field"), F.col("publication_text").alias("raw_text")),
        F.struct(F.lit("closing").alias("field"), F.col("closing_text").alias("raw_text")),
        F.struct(F.lit("update").alias("field"), F.col("update_text").alias("raw_text")),
    )).alias("x"))
    return df.select("page_id", "row_index", "x.field", "x.raw_text", parse_listing_time("x.raw_text").alias("parsed"))



# --- periods -----------------------------------------------------------------------------------


def expand_periods(spark: SparkSession, base_dir: str, text: str = "201901-202412",
                   source_key: str = "cr_awards") -> DataFrame:
    """Months of a period expression for a catalogue source, with URLs."""
    from tendermart.functions.periods import expand_periods as expand
    return expand(spark, read_table(spark, base_dir, "source_catalog"), source_key, text)


# Reference SQL of `expand_periods` for its defaults, 201901-202412 of
# cr_awards (DuckDB dialect).
EXPAND_PERIODS_SQL = """
SELECT strftime(m, '%Y%m') AS period,
       replace(replace(replace(c.url_template, '{period}', strftime(m, '%Y%m')),
                       '{year}', strftime(m, '%Y')), '{month}', CAST(month(m) AS VARCHAR)) AS source_url
FROM source_catalog c, range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
WHERE c.source_key = 'cr_awards'
"""
