"""Keyword and lookup rules that map source text to catalogue values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendermart.functions.columns import clean_text, col_, strip_accents


def relational_status(source_status: Column | str, has_award: Column | bool = True) -> Column:
    """Process status from a notice's free-text status.

    Substring rules on the lower-case text, first match wins:
    'desierto'/'infructuoso' DESERTED, 'cancel'/'anulad' CANCELLED,
    'suspend' SUSPENDED; otherwise AWARDED when the process has an award,
    else PUBLISHED.
    """
    t = F.coalesce(F.lower(col_(source_status)), F.lit(""))
    award = F.lit(has_award) if isinstance(has_award, bool) else has_award
    return (
        F.when(t.contains("desierto") | t.contains("infructuoso"), F.lit("DESERTED"))
        .when(t.contains("cancel") | t.contains("anulad"), F.lit("CANCELLED"))
        .when(t.contains("suspend"), F.lit("SUSPENDED"))
        .when(award, F.lit("AWARDED"))
        .otherwise(F.lit("PUBLISHED"))
    )


def relational_supplier_type(registry_type: Column | str, offer_type: Column | str) -> Column:
    """Supplier type from the registry type and the offer type, joined by a
    space, lower-cased and without accents."""
    t = F.lower(
        strip_accents(
            F.concat_ws(" ", F.coalesce(col_(registry_type), F.lit("")), F.coalesce(col_(offer_type), F.lit("")))
        )
    )
    return (
        F.when(t.contains("consorcio"), F.lit("CONSORTIUM"))
        .when(t.contains("fisic"), F.lit("PERSON"))
        .when(t.contains("juridic") | t.contains("sociedad"), F.lit("COMPANY"))
        .when(t.contains("extranj"), F.lit("FOREIGN_SUPPLIER"))
        .otherwise(F.lit("UNKNOWN"))
    )


def ocds_supplier_type(legal_type: Column | str) -> Column:
    """Supplier type from a party's legal entity type description."""
    t = F.coalesce(F.lower(col_(legal_type)), F.lit(""))
    return (
        F.when(t == "individual", F.lit("PERSON"))
        .when(t.contains("jur") | t.contains("sociedad") | t.contains("empresa"), F.lit("COMPANY"))
        .otherwise(F.lit("UNKNOWN"))
    )


def ocds_status(first_contract_present: Column, contract_status: Column, first_award_present: Column,
                award_status: Column, tender_status: Column) -> Column:
    """Process status from the first contract, else the first award, else the
    tender status."""
    cs = F.lower(contract_status)
    ts = F.lower(tender_status)
    return (
        F.when(first_contract_present,
               F.when(cs.isin("complete", "terminated"), F.lit("COMPLETED"))
               .when(cs == "cancelled", F.lit("CANCELLED"))
               .otherwise(F.lit("CONTRACTED")))
        .when(first_award_present,
              F.when(award_status == "cancelled", F.lit("CANCELLED")).otherwise(F.lit("AWARDED")))
        .when(ts == "active", F.lit("OPEN"))
        .when(ts == "planned", F.lit("PLANNED"))
        .when(ts == "complete", F.lit("COMPLETED"))
        .when(ts.isin("cancelled", "withdrawn"), F.lit("CANCELLED"))
        .when(ts == "unsuccessful", F.lit("DESERTED"))
        .otherwise(F.lit("PUBLISHED"))
    )


def mapped_status(source_status: Column | str, status_map: Column | str) -> Column:
    """Look up trimmed lower-case status text in a configured status map, an
    array<struct<source_text, status>>; unknown or null text gives null."""
    key = F.lower(clean_text(source_status))
    matches = F.filter(col_(status_map), lambda e: F.lower(clean_text(e["source_text"])) == key)
    return F.when(key.isNotNull(), F.try_element_at(matches, F.lit(-1))["status"])


def party_tax_id(identifier_id: Column | str, party_id: Column | str) -> Column:
    """identifier.id when present, else the text after the last hyphen of the
    party id (the whole id when it has none)."""
    pid = F.nullif(col_(party_id), F.lit(""))
    return F.coalesce(F.nullif(col_(identifier_id), F.lit("")), F.substring_index(pid, "-", -1))
