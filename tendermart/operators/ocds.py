"""OCDS release records to canonical processes.

Everything here is a projection of one record row: items, awards,
suppliers and buyers are assembled with array higher-order functions
(`transform`, `filter`, `flatten`), so normalising releases needs no
shuffle at all. Arrays are bounded by the size of one record.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.classify import ocds_status, ocds_supplier_type, party_tax_id
from tendermart.functions.columns import child_prefix, parse_iso_time, stable_id, variant_amount
from tendermart.operators.common import Canonical, Keep, not_kept, ord_key


@dataclass(frozen=True)
class ReleaseSource:
    source_key: str = "gt_releases"
    country_code: str = "GT"
    source_system: str = "ocds-gt"
    id_prefix: str = "GT-OC-"
    url_template: str | None = None
    connector_version: str = "ocds-1"

    @classmethod
    def from_row(cls, row) -> "ReleaseSource":
        return cls(row["source_key"], row["country_code"], row["source_system"], row["id_prefix"],
                   row["url_template"])


def _ns(**fields: Column) -> Column:
    """A struct with explicit field names (aliases are not kept inside
    lambda functions, named_struct is)."""
    args = []
    for k, v in fields.items():
        args += [F.lit(k), v]
    return F.named_struct(*args)


def _nz(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _arr(c: Column) -> Column:
    return F.coalesce(c, F.array())


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` worked out once per row. Spark evaluates an expression anew at every place
    where it stands, so one inside a lambda function would run for each element."""
    return F.get(F.transform(F.array(value), use), 0)


def _first_of_key(elements: Column, key: Callable[[Column], Column]) -> Column:
    """The elements of an array without those whose key an earlier one has."""
    return _once(elements, lambda all_: _once(F.transform(all_, key), lambda keys: F.filter(
        all_, lambda e, i: F.array_position(keys, key(e)) == i + 1)))


def _present(s: Column) -> Column:
    """A section element that is a non-empty object."""
    fields = ["id", "awardID", "title", "status", "statusDetails", "date", "dateSigned", "value", "suppliers",
              "items"]
    return F.greatest(*[s[f].isNotNull().cast("int") for f in fields]) == 1


def _party_ref(p: Column) -> Column:
    return _ns(name=_nz(p["name"]), id=_nz(p["id"]), tax_id=party_tax_id(p["identifier"]["id"], p["id"]))


def buyers_array(release: Column) -> Column:
    """Ordered distinct buyers: the buyer, the procuring entity, then parties
    whose roles include buyer or procuringEntity (any case); distinct on
    (id, name), the first kept."""
    parties = F.filter(
        _arr(release["parties"]),
        lambda p: F.exists(_arr(p["roles"]), lambda r: F.lower(r).isin("buyer", "procuringentity")),
    )
    cands = F.concat(
        F.array(release["buyer"], release["tender"]["procuringEntity"]),
        parties,
    )
    cands = F.transform(F.filter(cands, lambda p: p.isNotNull()), _party_ref)
    return _first_of_key(cands, lambda p: F.struct(p["id"], p["name"]))


def _supplier(s: Column, parties: Column) -> Column:
    party = F.get(F.filter(parties, lambda p: p["id"].eqNullSafe(s["id"])), 0)
    legal_type = party["details"]["legalEntityTypeDetail"]["description"]
    return _ns(
        supplier_name=s["name"],
        supplier_id_source=s["id"],
        supplier_tax_id=party_tax_id(s["identifier"]["id"], s["id"]),
        supplier_type=_once(legal_type, ocds_supplier_type),
    )


def normalise_releases(parsed: DataFrame, src: ReleaseSource = ReleaseSource(), keep: Keep = not_kept) -> Canonical:
    """Usable parsed records (see `sources.releases.parse_records`) to
    canonical candidates, one per record row.

    Sections are exploded to rows early (a Generate, no shuffle) so that the
    per-award and per-item work is made of plain column expressions that
    whole-stage code generation compiles; only small lambdas remain.
    """
    ok = parsed.where(F.col("error").isNull())
    c = F.col("release")
    t = c["tender"]
    rid = F.col("record_id")
    cc = F.lit(src.country_code)
    item_prefix = child_prefix(src.id_prefix, "ITEM")
    award_prefix = child_prefix(src.id_prefix, "AWARD")
    awards_in = _arr(c["awards"])
    contracts_in = _arr(c["contracts"])
    fa = F.get(awards_in, 0)
    fc = F.get(contracts_in, 0)

    def sid_of(a: Column) -> Column:
        return F.coalesce(_nz(a["id"]), _nz(a["awardID"]))

    def award_key(a: Column, i: Column) -> Column:
        return stable_id(award_prefix, cc, rid, F.coalesce(sid_of(a), i.cast("string")))

    base = ok.select(
        "row_pos", "period", "record_id",
        F.col("r.releases").alias("releases"),
        stable_id(src.id_prefix, cc, rid).alias("process_id"),
        F.concat_ws("#", F.lit(src.source_key), F.col("period"), F.col("row_pos").cast("string")).alias("cand_id"),
        c.alias("release"),
        F.when(F.size(awards_in) > 0, awards_in).otherwise(contracts_in).alias("_section"),
        buyers_array(c).alias("_buyers"),
    )
    base = base.withColumn("_award_ids", F.transform("_section", award_key))
    pub_text = F.coalesce(_nz(t["datePublished"]), _nz(t["tenderPeriod"]["startDate"]))
    fb = F.get(F.col("_buyers"), 0)
    releases = _arr(F.col("releases"))
    url = F.when(F.size(releases) > 0, F.element_at(releases, -1)["url"])
    if src.url_template:
        tmpl = (F.regexp_replace(F.regexp_replace(F.regexp_replace(
            F.lit(src.url_template), r"\{period\}", F.col("period")),
            r"\{year\}", F.substring(F.col("period"), 1, 4)),
            r"\{month\}", F.substring(F.col("period"), 5, 2).cast("int").cast("string")))
        url = F.coalesce(url, tmpl)
    processes = keep("processes", base.select(
        F.lit(src.source_key).alias("source_key"),
        cc.alias("country_code"),
        F.lit(src.source_system).alias("source_system"),
        F.col("period"),
        ord_key(F.col("row_pos")).alias("_ord"),
        F.col("cand_id"),
        F.col("process_id"),
        rid.alias("source_record_id"),
        F.coalesce(_nz(t["id"]), rid).alias("process_number"),
        F.coalesce(_nz(t["title"]), _nz(fa["title"])).alias("title"),
        F.coalesce(_nz(t["description"]), _nz(t["title"])).alias("description"),
        F.coalesce(_nz(t["procurementMethodDetails"]), _nz(t["procurementMethod"])).alias("procurement_method"),
        ocds_status(F.coalesce(_present(fc), F.lit(False)), fc["status"],
                    F.coalesce(_present(fa), F.lit(False)), fa["status"], t["status"]).alias("process_status"),
        F.coalesce(_nz(fc["statusDetails"]), _nz(fa["statusDetails"]), _nz(t["statusDetails"]),
                   _nz(fc["status"]), _nz(fa["status"]), _nz(t["status"])).alias("source_status"),
        parse_iso_time(pub_text).alias("publication_date"),
        parse_iso_time(t["tenderPeriod"]["endDate"]).alias("closing_date"),
        variant_amount(t["value"]["amount"]).alias("estimated_amount"),
        t["value"]["currency"].alias("currency_code"),
        fb["name"].alias("buyer_name"),
        fb["id"].alias("buyer_id_source"),
        fb["tax_id"].alias("buyer_tax_id"),
        url.alias("source_url"),
        F.lit(src.connector_version).alias("connector_version"),
        parse_iso_time(F.coalesce(_nz(c["publishedDate"]), _nz(c["date"]))).alias("source_last_modified_at"),
        F.lit(True).alias("has_awards"),
        F.struct(*[F.lit(None).cast("string").alias(f) for f in (
            "process_number", "title", "buyer_name", "buyer_tax_id", "publication_date", "closing_date",
            "currency_code", "source_last_modified_at", "procurement_method", "process_status",
            "estimated_amount")]).alias("raw"),
    ))

    # Items: tender items, then each award's, then each contract's; the key
    # part is the id, else the description, else the position in its list.
    def tagged(items: Column, sec: int, owner: Column | None = None) -> Column:
        return F.transform(_arr(items), lambda x, i: _ns(
            sec=F.lit(sec), owner=(owner if owner is not None else F.lit(0)), pos=i, x=x))

    all_items = F.concat(
        tagged(t["items"], 0),
        F.flatten(F.transform(awards_in, lambda a, j: tagged(a["items"], 1, j))),
        F.flatten(F.transform(contracts_in, lambda a, j: tagged(a["items"], 2, j))),
    )
    item_rows = base.select("cand_id", "period", "row_pos", "process_id", "record_id", F.posexplode(all_items).alias("seq", "e"))
    x = F.col("e.x")
    item_rows = item_rows.select(
        "cand_id", "period", F.col("row_pos").alias("_cord"), "process_id", "seq",
        stable_id(item_prefix, cc, rid, F.coalesce(_nz(x["id"]), _nz(x["description"]),
                                                   F.col("e.pos").cast("string"))).alias("item_id"),
        x["id"].alias("source_item_id"),
        x["description"].alias("item_description"),
        x["classification"]["id"].alias("category_source"),
    )
    # First occurrence per item id within the record. Rows of one record are
    # contiguous and come from one input row, so this is a per-record window
    # over a bounded set; partitioning by the candidate keeps it distributed.
    from pyspark.sql.window import Window
    w = Window.partitionBy("cand_id", "item_id").orderBy("seq")
    items = item_rows.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(
        "cand_id", "period", "_cord", "process_id", F.col("seq").alias("item_pos"), "item_id", "source_item_id",
        F.lit(None).cast("string").alias("line_number"), "item_description", "category_source",
        F.lit(None).cast("string").alias("category_normalised"),
    )

    # Awards: one row per section element; a repeated award id keeps the last
    # element, and its suppliers and item links are the union of the copies
    # plus the suppliers of contracts naming it by awardID.
    parties = _arr(c["parties"])
    sup_lists = F.transform("_section", lambda a: F.transform(_arr(a["suppliers"]), lambda s: _supplier(s, parties)))
    item_lists = F.transform("_section", lambda a: F.transform(
        F.filter(_arr(a["items"]), lambda x: _nz(x["id"]).isNotNull()),
        lambda x: stable_id(item_prefix, cc, rid, x["id"])))
    contract_sups = F.transform(contracts_in, lambda ct: _ns(
        award_ref=ct["awardID"],
        suppliers=F.transform(_arr(ct["suppliers"]), lambda s: _supplier(s, parties))))
    arows = base.select(
        "cand_id", "period", F.col("row_pos").alias("_cord"), "process_id", "record_id", "_award_ids",
        parse_iso_time(pub_text).alias("publication_date"),
        sup_lists.alias("_sups"), item_lists.alias("_its"), contract_sups.alias("_csups"),
        F.posexplode("_section").alias("award_pos", "a"),
    )
    a = F.col("a")
    sid = sid_of(a)
    my_id = F.element_at("_award_ids", F.col("award_pos") + 1)
    arows = arows.withColumn("award_id", my_id).withColumn("source_award_id", sid).where(
        F.size("_award_ids") - F.array_position(F.reverse("_award_ids"), F.col("award_id")) == F.col("award_pos"))
    copies = F.filter(F.sequence(F.lit(0), F.size("_award_ids") - 1),
                      lambda j: F.element_at("_award_ids", j + 1) == F.col("award_id"))
    own = F.flatten(F.transform(copies, lambda j: F.element_at("_sups", j + 1)))
    from_contracts = F.flatten(F.transform(
        F.filter("_csups", lambda ct: F.col("source_award_id").isNotNull()
                 & (ct["award_ref"] == F.col("source_award_id"))),
        lambda ct: ct["suppliers"]))
    awards = arows.select(
        "cand_id", "period", "_cord", "process_id", F.col("award_pos").cast("long").alias("award_pos"), "award_id",
        "source_award_id",
        parse_iso_time(F.coalesce(_nz(a["date"]), _nz(a["dateSigned"]))).alias("award_date"),
        variant_amount(a["value"]["amount"]).alias("awarded_amount"),
        a["value"]["currency"].alias("currency_code"),
        "publication_date",
        F.array_distinct(F.flatten(F.transform(copies, lambda j: F.element_at("_its", j + 1)))).alias("item_ids"),
        _first_of_key(F.concat(own, from_contracts), lambda s: F.struct(
            s["supplier_id_source"], s["supplier_tax_id"], s["supplier_name"])).alias("suppliers"),
    )
    buyers_df = base.select("cand_id", "period", F.col("row_pos").alias("_cord"), "process_id",
                            F.posexplode("_buyers").alias("buyer_pos", "b")).select(
        "cand_id", "period", "_cord", "process_id", "buyer_pos", F.col("b.name").alias("buyer_name"),
        F.col("b.id").alias("buyer_id_source"), F.col("b.tax_id").alias("buyer_tax_id"),
    )
    return Canonical(processes=processes, items=items, awards=awards, buyers=buyers_df).tagged(
        src.source_key, src.country_code, src.source_system)
