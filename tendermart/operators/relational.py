"""Relational award files to canonical processes.

The relational source ships four related files per monthly package: award
lines (the fact), tender notices, the buyer institution registry and the
supplier registry. A process is the set of award lines sharing a process
key (`nro_sicop`); its header comes from its first line in file order, the
matching notice and the institution, with fallbacks between them.

Plan shape at scale: the three lookups are deduplicated to the last row per
key (a window-free `max_by` aggregate, partial-aggregated map-side), the
supplier lookup is joined on the supplier key, the notice lookup on the
process key, and the institution registry on the buyer's id; Spark
broadcasts a lookup that is small enough. All per-process aggregates then group
by (process key, period), which the notice join's hash partitioning on the
process key already satisfies, so the header, items and awards add no
further shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.classify import relational_status, relational_supplier_type
from tendermart.functions.columns import (
    child_prefix,
    parse_amount,
    parse_relational_time,
    stable_id,
)
from tendermart.model import LOCAL_CURRENCY
from tendermart.operators.common import Canonical, Keep, not_kept, ord_key


@dataclass(frozen=True)
class RelationalSource:
    """What a relational source contributes to ids and lineage."""

    source_key: str = "cr_awards"
    country_code: str = "CR"
    source_system: str = "compras-cr"
    id_prefix: str = "CR-ADJ-"
    url_template: str | None = None
    connector_version: str = "relational-1"

    @classmethod
    def from_row(cls, row) -> "RelationalSource":
        return cls(row["source_key"], row["country_code"], row["source_system"], row["id_prefix"],
                   row["url_template"])


# --- lookups -----------------------------------------------------------------


def last_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep the last row per non-null key by `order` (later rows win, as a
    dict built in file order would). Implemented as one `max_by` aggregate,
    which Spark combines map-side before the shuffle."""
    cols = [c for c in df.columns if c != key]
    ordkey = F.struct(*[F.col(c) for c in order])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), ordkey).alias("_r"))
        .select(key, "_r.*")
    )


def dedupe_lookups(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Last notice per process key (by period, then row_pos); last
    institution and last registry supplier per tax id (by row_pos)."""
    return {
        "notices": last_per_key(tables["notices"], "nro_sicop", ["period", "row_pos"]),
        "institutions": last_per_key(tables["institutions"], "cedula", ["row_pos"]),
        "supplier_registry": last_per_key(tables["supplier_registry"], "cedula_proveedor", ["row_pos"]),
    }


def prune_unreferenced(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Keep notices and registry suppliers that some award line refers to,
    and institutions referred to by a line or by a kept notice. Semi-joins
    only: no lookup row is repeated or widened."""
    lines = tables["award_lines"]
    notices = tables["notices"].join(
        lines.select("nro_sicop").where(F.col("nro_sicop").isNotNull()).distinct(), "nro_sicop", "left_semi")
    suppliers = tables["supplier_registry"].join(
        lines.select("cedula_proveedor").where(F.col("cedula_proveedor").isNotNull()).distinct(),
        "cedula_proveedor", "left_semi")
    buyer_keys = (
        lines.select(F.col("cedula").alias("k"))
        .union(notices.select(F.col("cedula_institucion").alias("k")))
        .where(F.col("k").isNotNull())
        .distinct()
    )
    institutions = tables["institutions"].join(buyer_keys, F.col("cedula") == F.col("k"), "left_semi")
    return {"award_lines": lines, "notices": notices, "supplier_registry": suppliers,
            "institutions": institutions}


def _prefixed(lookup: DataFrame, prefix: str) -> DataFrame:
    return lookup.select([F.col(c).alias(f"{prefix}_{c}") for c in lookup.columns])


def _with_suppliers(lines: DataFrame, registry: DataFrame) -> DataFrame:
    return lines.join(_prefixed(registry, "s"), F.col("cedula_proveedor") == F.col("s_cedula_proveedor"), "left")


def _with_notices(rows: DataFrame, notices: DataFrame) -> DataFrame:
    return rows.join(_prefixed(notices, "n"), F.col("nro_sicop") == F.col("n_nro_sicop"), "left")


def _with_institutions(rows: DataFrame, institutions: DataFrame) -> DataFrame:
    keyed = rows.withColumn("institution_key", F.coalesce(F.col("cedula"), F.col("n_cedula_institucion")))
    return keyed.join(_prefixed(institutions, "i"), F.col("institution_key") == F.col("i_cedula"), "left")


def enrich_lines(tables: dict[str, DataFrame], lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every award line (repeats kept) with its notice, registry supplier and
    institution; the institution key falls back to the notice's buyer id.
    Lookup columns are prefixed n_, s_ and i_."""
    lk = lookups or dedupe_lookups(tables)
    lines = _with_notices(_with_suppliers(tables["award_lines"], lk["supplier_registry"]), lk["notices"])
    return _with_institutions(lines, lk["institutions"])


# --- award amount ----------------------------------------------------------------


def award_amount_currency(lines: DataFrame) -> DataFrame:
    """Adds `awarded_amount` and `award_currency`: the local-currency amount
    labelled with the local currency whenever that cell is non-empty (even if
    it does not parse), else the original amount with the line's currency,
    else the notice's. Expects enriched lines."""
    local = F.col("monto_adju_linea_crc").isNotNull()
    return lines.withColumn(
        "awarded_amount",
        F.when(local, parse_amount("monto_adju_linea_crc")).otherwise(parse_amount("monto_adju_linea")),
    ).withColumn(
        "award_currency",
        F.when(local, F.lit(LOCAL_CURRENCY)).otherwise(F.coalesce("moneda_adjudicada", "n_tipo_moneda")),
    )


# --- canonical records -------------------------------------------------------------


def prepare_lines(
    tables: dict[str, DataFrame],
    src: RelationalSource = RelationalSource(),
    per_period: bool = True,
    lookups: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Keyed award lines with their supplier, amount, currency, parsed times
    and stable ids: everything per line that the canonical frames need. Of the notice a
    line gets only what items and awards take from it; the header reads the rest once per process."""
    lookups = lookups or dedupe_lookups(tables)
    notices = lookups["notices"].select("nro_sicop", "tipo_moneda", "clas_obj",
                                        parse_relational_time("fecha_publicacion").alias("published"))
    suppliers = lookups["supplier_registry"].select("cedula_proveedor", "nombre_proveedor", "tipo_proveedor")
    keyed = tables["award_lines"].where(F.col("nro_sicop").isNotNull())
    lines = award_amount_currency(_with_notices(_with_suppliers(keyed, suppliers), notices))
    run = F.col("period") if per_period else F.lit("*")
    lines = lines.withColumn("run_period", run)
    key = F.col("nro_sicop")
    item_prefix = child_prefix(src.id_prefix, "ITEM")
    award_prefix = child_prefix(src.id_prefix, "AWARD")
    return (
        lines.withColumn("process_id", stable_id(src.id_prefix, F.lit(src.country_code), key))
        .withColumn("item_id", stable_id(item_prefix, F.lit(src.country_code), key, "linea", "prod_id"))
        .withColumn("award_id", stable_id(award_prefix, F.lit(src.country_code), key, "linea", "prod_id",
                                          "cedula_proveedor"))
        .withColumn("rev_ts", parse_relational_time("fecha_rev"))
        .withColumnRenamed("n_published", "publication_date")
        .drop("monto_adju_linea_crc", "monto_adju_linea", "n_tipo_moneda", "n_nro_sicop", "s_cedula_proveedor")
    )


def normalise_relational(
    tables: dict[str, DataFrame],
    src: RelationalSource = RelationalSource(),
    per_period: bool = True,
    lookups: dict[str, DataFrame] | None = None,
    lines: DataFrame | None = None,
    keep: Keep = not_kept,
) -> Canonical:
    """Relational datasets to canonical candidates.

    With `per_period` each package month is its own load run, so a process
    key seen in two months yields one candidate per month (the later one
    wins in the mart). Without it, all lines form one batch. `lines` may be
    given already prepared (and written) by `prepare_lines`.
    """
    lookups = lookups or dedupe_lookups(tables)
    if lines is None:
        lines = prepare_lines(tables, src, per_period, lookups)
    group = ["nro_sicop", "run_period"]
    header_fields = [
        "row_pos", "period", "numero_procedimiento", "descr_procedimiento", "tipo_procedimiento", "cedula",
        "institucion", "moneda_adjudicada", "fecha_rev", "process_id", "publication_date",
    ]
    head = lines.groupBy(*group).agg(
        F.min_by(F.struct(*header_fields), "row_pos").alias("fl"),
        F.max("rev_ts").alias("source_last_modified_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.max("period").alias("max_period"),
    ).select(*group, "fl.*", "source_last_modified_at", "line_count", "max_period")
    head = _with_institutions(_with_notices(head, lookups["notices"]), lookups["institutions"])
    fl = F.col

    url = (
        F.lit(None).cast("string")
        if not src.url_template
        else F.regexp_replace(
            F.regexp_replace(
                F.regexp_replace(F.lit(src.url_template), r"\{period\}", fl("period")),
                r"\{year\}", F.substring(fl("period"), 1, 4)),
            r"\{month\}", F.substring(fl("period"), 5, 2).cast("int").cast("string"))
    )
    processes = keep("processes", head.select(
        F.lit(src.source_key).alias("source_key"),
        F.lit(src.country_code).alias("country_code"),
        F.lit(src.source_system).alias("source_system"),
        (F.col("run_period") if per_period else F.col("max_period")).alias("period"),
        ord_key(fl("row_pos")).alias("_ord"),
        F.concat_ws("#", F.lit(src.source_key), F.col("run_period"), F.col("nro_sicop")).alias("cand_id"),
        fl("process_id"),
        F.col("nro_sicop").alias("source_record_id"),
        F.coalesce(fl("numero_procedimiento"), fl("n_nro_procedimiento")).alias("process_number"),
        F.coalesce(fl("n_cartel_nm"), fl("descr_procedimiento")).alias("title"),
        F.coalesce(fl("descr_procedimiento"), fl("n_cartel_nm")).alias("description"),
        F.coalesce(fl("tipo_procedimiento"), fl("n_tipo_procedimiento")).alias("procurement_method"),
        relational_status(fl("n_cartel_stat"), True).alias("process_status"),
        fl("n_cartel_stat").alias("source_status"),
        fl("publication_date"),
        parse_relational_time(fl("n_fechah_apertura")).alias("closing_date"),
        parse_amount(fl("n_monto_est")).alias("estimated_amount"),
        fl("n_tipo_moneda").alias("currency_code"),
        F.coalesce(fl("institucion"), fl("i_nombre_institucion")).alias("buyer_name"),
        F.coalesce(fl("cedula"), fl("n_cedula_institucion")).alias("buyer_id_source"),
        F.coalesce(fl("cedula"), fl("n_cedula_institucion")).alias("buyer_tax_id"),
        url.alias("source_url"),
        F.lit(src.connector_version).alias("connector_version"),
        F.col("source_last_modified_at"),
        F.lit(True).alias("has_awards"),
        F.struct(
            F.coalesce(fl("numero_procedimiento"), fl("n_nro_procedimiento")).alias("process_number"),
            fl("n_cartel_nm").alias("title"),
            fl("institucion").alias("buyer_name"),
            F.coalesce(fl("cedula"), fl("n_cedula_institucion")).alias("buyer_tax_id"),
            fl("n_fecha_publicacion").alias("publication_date"),
            fl("n_fechah_apertura").alias("closing_date"),
            fl("moneda_adjudicada").alias("currency_code"),
            fl("fecha_rev").alias("source_last_modified_at"),
            F.coalesce(fl("tipo_procedimiento"), fl("n_tipo_procedimiento")).alias("procurement_method"),
            fl("n_cartel_stat").alias("process_status"),
            fl("n_monto_est").alias("estimated_amount"),
        ).alias("raw"),
        F.struct(
            F.col("line_count"),
            fl("n_row_pos").isNotNull().alias("has_notice"),
            fl("i_row_pos").isNotNull().alias("has_institution"),
        ).alias("stats"),
    ))

    cand = F.concat_ws("#", F.lit(src.source_key), F.col("run_period"), F.col("nro_sicop"))
    # Nearly every line has an item and an award of its own, so rows go to their group first: summing up
    # before the shuffle would sort them all twice.
    items = (
        lines.repartition(*group, "item_id").groupBy(*group, "item_id")
        .agg(F.min_by(F.struct("row_pos", "process_id", "prod_id", "linea", "descr_bien_servicio",
                               F.coalesce("objeto_gasto", "n_clas_obj").alias("category")), "row_pos").alias("f"))
        .select(
            cand.alias("cand_id"),
            F.col("run_period").alias("period"),
            F.lit(0).cast("long").alias("_cord"),
            F.col("f.process_id").alias("process_id"),
            F.col("f.row_pos").alias("item_pos"),
            F.col("item_id"),
            F.col("f.prod_id").alias("source_item_id"),
            F.col("f.linea").alias("line_number"),
            F.col("f.descr_bien_servicio").alias("item_description"),
            F.col("f.category").alias("category_source"),
            F.lit(None).cast("string").alias("category_normalised"),
        )
    )
    award_rows = lines.repartition(*group, "award_id").groupBy(*group, "award_id").agg(
        F.max_by(
            F.struct(
                "row_pos", "process_id", "item_id", "fecha_adjud_firme", "awarded_amount", "award_currency",
                "publication_date", "nombre_proveedor", "s_nombre_proveedor", "cedula_proveedor",
                "s_tipo_proveedor", "tipo_oferta",
            ),
            "row_pos",
        ).alias("l")
    )
    def l(c: str) -> Column:
        return F.col(f"l.{c}")

    awards = award_rows.select(
        cand.alias("cand_id"),
        F.col("run_period").alias("period"),
        F.lit(0).cast("long").alias("_cord"),
        l("process_id").alias("process_id"),
        l("row_pos").alias("award_pos"),
        F.col("award_id"),
        F.lit(None).cast("string").alias("source_award_id"),
        parse_relational_time(l("fecha_adjud_firme")).alias("award_date"),
        l("awarded_amount").alias("awarded_amount"),
        l("award_currency").alias("currency_code"),
        l("publication_date").alias("publication_date"),
        F.array(l("item_id")).alias("item_ids"),
        F.array(
            F.struct(
                F.coalesce(l("nombre_proveedor"), l("s_nombre_proveedor")).alias("supplier_name"),
                l("cedula_proveedor").alias("supplier_id_source"),
                l("cedula_proveedor").alias("supplier_tax_id"),
                relational_supplier_type(l("s_tipo_proveedor"), l("tipo_oferta")).alias("supplier_type"),
            )
        ).alias("suppliers"),
    )
    buyers = processes.select(
        "cand_id", "period", F.col("_ord.a").alias("_cord"), "process_id", F.lit(0).alias("buyer_pos"), "buyer_name", "buyer_id_source", "buyer_tax_id",
    )
    return Canonical(processes=processes, items=items, awards=awards, buyers=buyers).tagged(
        src.source_key, src.country_code, src.source_system)


def grouped_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per process key: the number of lines (repeats included), the
    first landing position and whether the notice and institution lookups
    matched."""
    lines = enrich_lines(tables).where(F.col("nro_sicop").isNotNull())
    return lines.groupBy("nro_sicop").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("row_pos").alias("first_row_pos"),
        F.min_by(F.struct(F.col("n_row_pos").isNotNull().alias("n"), F.col("i_row_pos").isNotNull().alias("i")),
                 "row_pos").alias("m"),
    ).select("nro_sicop", "line_count", "first_row_pos", F.col("m.n").alias("has_notice"),
             F.col("m.i").alias("has_institution"))


def relational_payloads(tables: dict[str, DataFrame], per_period: bool = True) -> DataFrame:
    """The raw payload of each relational candidate: all of its lines in
    landing order with the notice and institution, as compact JSON with
    sorted keys. Built per process key, so the nested array is bounded by
    the lines of one process."""
    lk = dedupe_lookups(tables)
    lines = tables["award_lines"].where(F.col("nro_sicop").isNotNull())
    run = F.col("period") if per_period else F.lit("*")
    line_cols = [c for c in lines.columns if c not in ("row_pos", "period")]
    grouped = lines.withColumn("run_period", run).groupBy("nro_sicop", "run_period").agg(
        F.sort_array(F.collect_list(F.struct("row_pos", F.struct(*line_cols).alias("line")))).alias("ls"),
        F.min_by(F.col("cedula"), "row_pos").alias("fl_cedula"),
    )
    n = lk["notices"]
    n = n.select(F.col("nro_sicop").alias("nk"), F.struct(*[c for c in n.columns if c not in ("row_pos", "period")]).alias("notice"),
                 F.col("cedula_institucion").alias("n_ced"))
    i = lk["institutions"]
    i = i.select(F.col("cedula").alias("ik"), F.struct(*[c for c in i.columns if c != "row_pos"]).alias("institution"))
    out = grouped.join(n, F.col("nro_sicop") == F.col("nk"), "left")
    out = out.join(i, F.coalesce("fl_cedula", "n_ced") == F.col("ik"), "left")
    payload = F.struct(
        F.transform("ls", lambda x: x["line"]).alias("award_lines"),
        F.col("notice"),
        F.col("institution"),
    )
    return out.select(
        "nro_sicop", "run_period",
        F.to_json(F.parse_json(F.to_json(payload, {"ignoreNullFields": "false"}))).alias("raw_payload"),
    )
