"""Listing result rows to canonical processes.

The detail cell of a listing row is labelled free text:
"Estado: … Código SIGAF: … Publicación: dd/mm/yyyy Cierre: … Última
Actualización: … <buyer> - <categories> <description>". Every field is cut
out with Spark regular expressions, so after the HTML step this is a plain
projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.classify import mapped_status
from tendermart.functions.columns import child_prefix, clean_text, parse_listing_time, stable_id
from tendermart.operators.common import Canonical, Keep, not_kept


@dataclass(frozen=True)
class ListingSource:
    source_key: str = "ni_listing"
    country_code: str = "NI"
    source_system: str = "listado-ni"
    id_prefix: str = "NI-LV-"
    url_template: str | None = None
    connector_version: str = "listing-1"

    @classmethod
    def from_row(cls, row) -> "ListingSource":
        return cls(row["source_key"], row["country_code"], row["source_system"], row["id_prefix"],
                   row["url_template"])


# Labels of the detail cell, in order and without their accents.
_LABELS = ("Estado", "Codigo SIGAF", "Publicacion", "Cierre", "Ultima Actualizacion")
_ANY_LABEL = r"(Estado|C[oó]digo SIGAF|Publicaci[oó]n|Cierre|[UÚ]ltima Actualizaci[oó]n):"
_DAY = r"^\s*(\d\d/\d\d/\d{4})"
_MOMENT = r"^\s*(\d\d/\d\d/\d{4}(?:\s+\d\d?(?::\d\d){2}\s*[AP]M)?)"
# Where a category's code, eight digits in brackets, has just ended.
_AFTER_CODE = r"(?<=\(\d{8}\))"
_CODE_CHARS = 10


def _labelled(rows: DataFrame) -> DataFrame:
    """Adds the text after each label of the detail cell as `_<label>`, up to the next label; the
    last keeps all that follows."""
    cut = rows.select("*", F.split("detail_text", _ANY_LABEL, len(_LABELS) + 1).alias("_pieces"),
                      F.regexp_extract_all("detail_text", F.lit(_ANY_LABEL), 1).alias("_names"))
    names = F.transform(F.slice("_names", 1, len(_LABELS)), lambda name: F.translate(name, "óÚ", "oU"))
    named = cut.withColumn("_names", names)
    places = named.select("*", *[F.array_position("_names", label).cast("int").alias(f"_{label}") for label in _LABELS])
    return places.withColumns({f"_{label}": F.when(F.col(f"_{label}") > 0, F.get("_pieces", F.col(f"_{label}")))
                               for label in _LABELS}).drop("_pieces", "_names")


def parse_listing_fields(rows: DataFrame) -> DataFrame:
    """Adds procedure_type, procedure_number, status, reference_code,
    publication_text, closing_text, update_text, buyer and block to listing
    rows (heading_text, detail_text).

    What several fields need is a column of its own first, so that each pattern runs once per row."""
    heading, last_word = F.col("heading_text"), F.col("_last_word")
    numbered = last_word.rlike(r"^\d+/\d{4}$") & (F.length(last_word) < F.length(heading))
    before = F.regexp_replace(F.left(heading, F.length(heading) - F.length(last_word)), r"\s+$", "")
    status, code, published, closing, updated = (F.col(f"_{label}") for label in _LABELS)

    def leading(text: Column, pattern: str) -> Column:
        return clean_text(F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")))

    found = _labelled(rows).select(
        "*", F.element_at(F.split(heading, r"\s+"), -1).alias("_last_word"), clean_text(code).alias("_code"),
        leading(updated, _MOMENT).alias("_update_text"))
    found = found.withColumn("_rest", F.when(F.col("_update_text").isNotNull(), clean_text(F.regexp_replace(updated, _MOMENT, ""))))
    found = found.withColumn("_parts", F.split("_rest", " - ", 2))
    rest, parts = F.col("_rest"), F.col("_parts")
    return found.select(
        *rows.columns,
        F.when(numbered, before).otherwise(F.nullif(heading, F.lit(""))).alias("procedure_type"),
        F.when(numbered, last_word).alias("procedure_number"),
        clean_text(status).alias("status"),
        F.when(F.col("_code") != "#", F.col("_code")).alias("reference_code"),
        leading(published, _DAY).alias("publication_text"),
        leading(closing, _MOMENT).alias("closing_text"),
        F.col("_update_text").alias("update_text"),
        F.when(rest.isNotNull(), clean_text(F.get(parts, 0))).alias("buyer"),
        F.when(rest.isNotNull(), F.coalesce(clean_text(F.get(parts, 1)), F.lit(""))).alias("block"),
    )


def _lstrip_comma(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)^,+\s*", "")


def split_categories(block: Column) -> tuple[Column, Column]:
    """(categories, description) of a category block. Each '(8 digits)' ends
    one category, code included; commas never split. Categories are joined
    by '; '. The description is what follows the last code, or the whole
    block when there is none."""
    pieces = F.split(block, _AFTER_CODE)
    coded = F.slice(pieces, 1, F.size(pieces) - 1)
    categories = F.transform(coded, lambda piece: F.concat(
        _lstrip_comma(F.left(piece, F.length(piece) - _CODE_CHARS)), F.lit(" "), F.right(piece, F.lit(_CODE_CHARS))))
    has = F.size(coded) > 0
    description = F.when(has, F.nullif(_lstrip_comma(F.element_at(pieces, -1)), F.lit(""))).otherwise(clean_text(block))
    return F.when(has, F.array_join(categories, "; ")), description


def listing_record_key(type_: Column, number: Column, buyer: Column, code: Column) -> Column:
    """The reference code, else type, number and the buyer's first 30
    characters joined by '-', outer hyphens removed."""
    joined = F.array_join(F.array(type_, number, F.substring(buyer, 1, 30)), "-", "")
    return F.coalesce(code, F.nullif(F.regexp_replace(joined, r"^-+|-+$", ""), F.lit("")))


def listing_rows_parsed(rows: DataFrame) -> DataFrame:
    """Listing rows with every parsed field, categories, description and key."""
    p = parse_listing_fields(rows)
    cats, desc = split_categories(F.col("block"))
    return p.withColumn("categories", cats).withColumn("description", desc).withColumn(
        "record_key",
        listing_record_key(F.col("procedure_type"), F.col("procedure_number"), F.col("buyer"),
                           F.col("reference_code")))


def normalise_listing(rows: DataFrame, pages: DataFrame, src: ListingSource, status_map: Column,
                      run_period: Column | str, keep: Keep = not_kept) -> Canonical:
    """Parsed listing rows (see `listing_rows_parsed`) with their page's fetched_at to canonical
    candidates: one process per row with one summary item and no awards. `status_map`
    is the source's array<struct<source_text, status>> as a column."""
    p = rows.join(pages.select("page_id", "fetched_at"), "page_id")
    cc = F.lit(src.country_code)
    key = F.col("record_key")
    period = F.lit(run_period) if isinstance(run_period, str) else run_period
    base = p.select(
        "*",
        period.alias("period"),
        stable_id(src.id_prefix, cc, key).alias("process_id"),
        F.concat_ws("#", F.lit(src.source_key), F.col("page_id").cast("string"),
                    F.col("row_index").cast("string")).alias("cand_id"),
    )
    # A process seen on several pages is one candidate: its latest row.
    seen = F.struct("fetched_at", "page_id", "row_index")
    latest = base.groupBy("process_id").agg(F.max_by("cand_id", seen).alias("cand_id")).select("cand_id")
    base = base.join(latest, "cand_id", "left_semi")
    processes = keep("processes", base.select(
        F.lit(src.source_key).alias("source_key"),
        cc.alias("country_code"),
        F.lit(src.source_system).alias("source_system"),
        F.col("period"),
        F.struct(F.unix_micros("fetched_at").alias("a"), F.col("page_id").cast("long").alias("b"),
                 F.col("row_index").cast("long").alias("c")).alias("_ord"),
        F.col("cand_id"),
        F.col("process_id"),
        key.alias("source_record_id"),
        F.col("procedure_number").alias("process_number"),
        F.col("description").alias("title"),
        F.col("description").alias("description"),
        F.col("procedure_type").alias("procurement_method"),
        mapped_status(F.col("status"), status_map).alias("process_status"),
        F.col("status").alias("source_status"),
        parse_listing_time("publication_text").alias("publication_date"),
        parse_listing_time("closing_text").alias("closing_date"),
        F.lit(None).cast("decimal(38,6)").alias("estimated_amount"),
        F.lit(None).cast("string").alias("currency_code"),
        F.col("buyer").alias("buyer_name"),
        F.lit(None).cast("string").alias("buyer_id_source"),
        F.lit(None).cast("string").alias("buyer_tax_id"),
        F.lit(src.url_template).cast("string").alias("source_url"),
        F.lit(src.connector_version).alias("connector_version"),
        parse_listing_time("update_text").alias("source_last_modified_at"),
        F.lit(True).alias("has_awards"),
        F.struct(
            F.col("procedure_number").alias("process_number"),
            F.col("description").alias("title"),
            F.col("buyer").alias("buyer_name"),
            F.lit(None).cast("string").alias("buyer_tax_id"),
            F.col("publication_text").alias("publication_date"),
            F.col("closing_text").alias("closing_date"),
            F.lit(None).cast("string").alias("currency_code"),
            F.col("update_text").alias("source_last_modified_at"),
            F.col("procedure_type").alias("procurement_method"),
            F.col("status").alias("process_status"),
            F.lit(None).cast("string").alias("estimated_amount"),
        ).alias("raw"),
        F.col("fetched_at"),
        F.col("page_id"),
        F.col("row_index"),
    ))
    items = base.select(
        "cand_id", "period", F.lit(0).cast("long").alias("_cord"), "process_id", F.lit(0).cast("long").alias("item_pos"),
        stable_id(child_prefix(src.id_prefix, "ITEM"), cc, key, F.lit("summary")).alias("item_id"),
        F.lit(None).cast("string").alias("source_item_id"),
        F.lit(None).cast("string").alias("line_number"),
        F.col("description").alias("item_description"),
        F.col("categories").alias("category_source"),
        F.lit(None).cast("string").alias("category_normalised"),
    )
    awards = base.select("cand_id", "period", "process_id").where(F.lit(False)).select(
        "cand_id", "period", F.lit(0).cast("long").alias("_cord"), "process_id", F.lit(0).cast("long").alias("award_pos"),
        F.lit(None).cast("string").alias("award_id"), F.lit(None).cast("string").alias("source_award_id"),
        F.lit(None).cast("timestamp").alias("award_date"), F.lit(None).cast("decimal(38,6)").alias("awarded_amount"),
        F.lit(None).cast("string").alias("currency_code"), F.lit(None).cast("timestamp").alias("publication_date"),
        F.array().cast("array<string>").alias("item_ids"),
        F.array().cast("array<struct<supplier_name:string,supplier_id_source:string,supplier_tax_id:string,"
                       "supplier_type:string>>").alias("suppliers"),
    )
    buyers = processes.select("cand_id", "period", F.lit(0).cast("long").alias("_cord"), "process_id", F.lit(0).alias("buyer_pos"), "buyer_name",
                              "buyer_id_source", "buyer_tax_id")
    return Canonical(processes=processes, items=items, awards=awards, buyers=buyers).tagged(
        src.source_key, src.country_code, src.source_system)
