"""Mart-level jobs and reports: each takes (spark, base_dir) and reads the mart
built from the landed tables in `base_dir` (see `plans.warehouse.mart_for`),
or the load ledger tables.

Money rules: an amount lives once, on its award; totals never mix
currencies; estimated amounts are not spend. When a report credits an award
to each of its parties, the per-party rows must not be added across
parties.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tendermart.functions.columns import clean_text
from tendermart.model import DATA_QUALITY_STATUSES, NORMALISATION_STATUSES, PROCESS_STATUSES, SUPPLIER_TYPES
from tendermart.operators.common import dense_rank_desc
from tendermart.operators.entities import trigram_similarity_join, trigram_tokens
from tendermart.plans.jobs import utc
from tendermart.plans.warehouse import MartTables, mart_for
from tendermart.sources.tables import read_table


def _monthly_mart(spark: SparkSession, base_dir: str) -> MartTables:
    """The mart loaded month by month, for reports on the runs themselves."""
    return mart_for(spark, base_dir, monthly=True)


def _mart(spark: SparkSession, base_dir: str) -> MartTables:
    utc(spark)
    return mart_for(spark, base_dir)


# --- coverage ------------------------------------------------------------------------------


def coverage_process_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and source system: processes, publication date range and
    quality counts."""
    p = _mart(spark, base_dir).processes
    return p.groupBy("country_code", "source_system").agg(
        F.count(F.lit(1)).alias("process_count"),
        F.to_date(F.min("publication_date")).alias("first_publication_date"),
        F.to_date(F.max("publication_date")).alias("last_publication_date"),
        F.count_if(F.col("data_quality_status") == "COMPLETE").alias("complete_count"),
        F.count_if(F.col("data_quality_status") == "PARTIAL").alias("partial_count"),
        F.count_if(F.col("publication_date").isNull()).alias("undated_count"),
    )


def _party_counts(m: MartTables) -> DataFrame:
    """Distinct buyers and suppliers per (country, source system), counted
    through the bridges. Each side is aggregated on its own before the two
    are joined, so no bridge fan-out multiplies the other."""
    procs = m.processes.select("process_id", "country_code", "source_system")
    buyers = m.process_buyers.join(procs, "process_id").groupBy("country_code", "source_system").agg(
        F.count_distinct("buyer_id").alias("buyer_count"))
    award_proc = m.awards.select("award_id", "process_id").join(procs, "process_id")
    suppliers = m.award_suppliers.join(award_proc, "award_id").groupBy("country_code", "source_system").agg(
        F.count_distinct("supplier_id").alias("supplier_count"))
    keys = procs.select("country_code", "source_system").distinct()
    return keys.join(buyers, ["country_code", "source_system"], "left").join(
        suppliers, ["country_code", "source_system"], "left").select(
        "country_code", "source_system", F.coalesce("buyer_count", F.lit(0)).alias("buyer_count"),
        F.coalesce("supplier_count", F.lit(0)).alias("supplier_count"))


def coverage_party_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct buyers and suppliers reachable from each source."""
    return _party_counts(_mart(spark, base_dir))


def coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ACTIVE coverage row per configured source: process and party
    counts, publication range, quality split and last successful load. A
    source without processes gets zeros. This is the headline report."""
    m = _mart(spark, base_dir)
    cat = read_table(spark, base_dir, "source_catalog").select(
        "source_key", "country_code", "source_system", "display_name", "sort_order")
    stats = coverage_process_stats(spark, base_dir)
    parties = _party_counts(m)
    runs = read_table(spark, base_dir, "run_history").where(F.col("status") == "SUCCESS").groupBy(
        F.col("source").alias("source_key")).agg(F.max("finished_at").alias("last_success_at"))
    out = cat.join(stats, ["country_code", "source_system"], "left").join(
        parties, ["country_code", "source_system"], "left").join(runs, "source_key", "left")
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select(
        "source_key", "country_code", "source_system", "display_name", F.lit("ACTIVE").alias("status"),
        z("process_count"), z("buyer_count"), z("supplier_count"),
        "first_publication_date", "last_publication_date",
        z("complete_count"), z("partial_count"), z("undated_count"),
        "last_success_at", "sort_order",
    )


def coverage_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published coverage row of each configured source."""
    return coverage_summary(spark, base_dir).select(
        "source_key", "status", "process_count", "buyer_count", "supplier_count", "first_publication_date",
        "last_publication_date", "last_success_at")


def country_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """ACTIVE for a catalogued country with a configured source, else PLANNED."""
    countries = read_table(spark, base_dir, "country_catalog")
    n = read_table(spark, base_dir, "source_catalog").groupBy("country_code").agg(
        F.count(F.lit(1)).alias("source_count"))
    return countries.join(n, "country_code", "left").select(
        "country_code", "display_name", "sort_order",
        F.when(F.coalesce("source_count", F.lit(0)) > 0, F.lit("ACTIVE")).otherwise(F.lit("PLANNED")).alias("status"),
        F.coalesce("source_count", F.lit(0)).cast("long").alias("source_count"))


# --- spend ---------------------------------------------------------------------------------


# Reference SQL of `country_coverage` (DuckDB dialect).
COUNTRY_COVERAGE_SQL = """
SELECT c.country_code, c.display_name, c.sort_order,
       CASE WHEN count(s.source_key) > 0 THEN 'ACTIVE' ELSE 'PLANNED' END AS status,
       count(s.source_key)::BIGINT AS source_count
FROM country_catalog c
LEFT JOIN source_catalog s ON s.country_code = c.country_code
GROUP BY c.country_code, c.display_name, c.sort_order
"""


def _awards_with_money(m: MartTables) -> DataFrame:
    return m.awards.where(F.col("awarded_amount").isNotNull() & clean_text("currency_code").isNotNull())


def monthly_awarded_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Awarded amount and award count per country, currency and award month."""
    a = _awards_with_money(_mart(spark, base_dir)).where(F.col("award_date").isNotNull())
    return a.groupBy(
        "country_code", F.upper("currency_code").alias("currency_code"),
        F.date_format("award_date", "yyyy-MM").alias("month"),
    ).agg(F.sum("awarded_amount").cast("decimal(38,6)").alias("total_awarded"),
          F.count_distinct("award_id").alias("award_count"))


def _party_awards(m: MartTables) -> DataFrame:
    """(party_kind, entity_key, award_id, currency, amount): each award once per
    party, however many bridge rows repeat it."""
    a = _awards_with_money(m).select("award_id", "process_id", "currency_code", "awarded_amount")
    buyers = a.join(m.process_buyers, "process_id").select(
        F.lit("BUYER").alias("party_kind"), F.col("buyer_key").alias("entity_key"), "award_id", "currency_code", "awarded_amount")
    suppliers = a.join(m.award_suppliers, "award_id").select(
        F.lit("SUPPLIER").alias("party_kind"), F.col("supplier_key").alias("entity_key"), "award_id", "currency_code", "awarded_amount")
    return buyers.unionByName(suppliers).dropDuplicates(["party_kind", "entity_key", "award_id"])


def spend_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Awarded spend and dense rank per party within one currency, whose code
    is taken as the sources write it."""
    pa = _party_awards(_mart(spark, base_dir))
    tot = pa.groupBy("party_kind", "entity_key", "currency_code").agg(
        F.sum("awarded_amount").cast("decimal(38,6)").alias("total_awarded"),
        F.count(F.lit(1)).alias("award_count"))
    # Ties share a rank (dense), so the entity key only orders the output.
    return dense_rank_desc(tot, ["party_kind", "currency_code"], "total_awarded").select(
        "party_kind", "entity_key", "currency_code", "total_awarded", "award_count", "rank")


def supplier_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per buyer and currency: total awarded and the share of its top supplier."""
    m = _mart(spark, base_dir)
    a = _awards_with_money(m).select("award_id", "process_id", "currency_code", "awarded_amount")
    ba = a.join(m.process_buyers, "process_id").select(
        "buyer_key", "award_id", "currency_code", "awarded_amount").dropDuplicates(["buyer_key", "award_id"])
    totals = ba.groupBy("buyer_key", "currency_code").agg(F.sum("awarded_amount").alias("total"))
    sup = ba.join(m.award_suppliers, "award_id").dropDuplicates(
        ["buyer_key", "award_id", "supplier_key"]).groupBy("buyer_key", "currency_code", "supplier_key").agg(
        F.sum("awarded_amount").alias("s"))
    # The top supplier as a combinable aggregate (partial before the
    # shuffle), so a buyer with very many suppliers is not sorted in one
    # task; ties on value go to the smaller supplier key.
    top = sup.groupBy("buyer_key", "currency_code").agg(
        F.min_by("supplier_key", F.struct((-F.col("s")).alias("v"), F.col("supplier_key").alias("k"))).alias(
            "supplier_key"),
        F.max("s").alias("s"))
    return totals.join(top.select("buyer_key", "currency_code", F.col("supplier_key").alias("top_supplier_key"),
                                  "s"), ["buyer_key", "currency_code"], "left").select(
        "buyer_key", "currency_code", F.col("total").cast("decimal(38,6)").alias("total"), "top_supplier_key",
        F.when(F.col("total") != 0, F.col("s").cast("double") / F.col("total").cast("double")).alias("top_share"))


def award_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from a process's publication to each of its awards, per country,
    buyer and award year: how many awards carry both dates, how many are
    dated before their publication (a data-quality error, left out of the
    figures), and the mean and approximate median lead time of the rest.

    Slow awarding and awards that precede their own call are standard
    warning signs in procurement monitoring. Every figure is a combinable
    aggregate, so a buyer holding a large share of the awards is reduced
    partially on each executor before the shuffle."""
    m = _mart(spark, base_dir)
    a = m.awards.select("award_id", "process_id", "award_date")
    p = m.processes.select("process_id", "country_code", "publication_date")
    days = (F.unix_micros("award_date") - F.unix_micros("publication_date")) / F.lit(86400e6)
    dated = a.join(p, "process_id").where(F.col("award_date").isNotNull() & F.col("publication_date").isNotNull())
    dated = dated.select("award_id", "process_id", "country_code", "award_date", days.alias("days"))
    per_buyer = dated.join(m.process_buyers.select("process_id", "buyer_key"), "process_id").dropDuplicates(
        ["award_id", "buyer_key"])
    ok = F.when(F.col("days") >= 0, F.col("days"))
    return per_buyer.groupBy("country_code", "buyer_key", F.year("award_date").alias("award_year")).agg(
        F.count(F.lit(1)).alias("awards_dated"),
        F.count_if(F.col("days") < 0).alias("before_publication"),
        F.avg(ok).alias("mean_days"),
        F.percentile_approx(ok, 0.5, 10000).alias("median_days"),
    )


# --- mart views and maintenance --------------------------------------------------------------


def query_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registers the eight read-only views of the mart for ad hoc SQL and
    returns the process view."""
    m = _mart(spark, base_dir)
    hidden = {"source_record_id", "connector_version", "raw", "raw_payload", "raw_payload_hash",
              "normalisation_status", "cand_id", "_ord", "has_awards", "stats", "fetched_at", "page_id",
              "row_index", "source_key"}
    v_process = m.processes.select(*[c for c in m.processes.columns if c not in hidden])
    v_process.createOrReplaceTempView("v_process")
    m.buyers.select(F.col("entity_id").alias("buyer_id"), "country_code", "source_system",
                    F.col("tax_id").alias("buyer_tax_id"), "name_normalised").createOrReplaceTempView("v_buyers")
    m.suppliers.select(F.col("entity_id").alias("supplier_id"), "country_code", "source_system",
                       F.col("tax_id").alias("supplier_tax_id"), "name_normalised",
                       "supplier_type").createOrReplaceTempView("v_suppliers")
    m.process_buyers.drop("buyer_key").createOrReplaceTempView("v_process_buyers")
    m.items.select("item_id", "process_id", "source_item_id", "line_number", "item_description",
                   "category_source", "category_normalised").createOrReplaceTempView("v_items")
    m.awards.select("award_id", "process_id", "source_award_id", "award_date", "awarded_amount",
                    "currency_code").createOrReplaceTempView("v_awards")
    m.award_items.createOrReplaceTempView("v_award_items")
    m.award_suppliers.drop("supplier_key").createOrReplaceTempView("v_award_suppliers")
    return spark.table("v_process")


def split_mart_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item, award and award-item children of the canonical processes."""
    c = _mart(spark, base_dir).canon
    items = c.items.groupBy("item_id").agg(F.max_by("process_id", F.struct("period", "_cord", "item_pos"))
                                           .alias("process_id")).select(
        "process_id", F.lit("ITEM").alias("child_kind"), F.col("item_id").alias("child_id"))
    awards = c.awards.where(F.col("award_id").isNotNull()).groupBy("award_id").agg(
        F.max_by("process_id", F.struct("period", "_cord", "award_pos")).alias("process_id")).select(
        "process_id", F.lit("AWARD").alias("child_kind"), F.col("award_id").alias("child_id"))
    links = c.award_items().groupBy("award_id", "item_id").agg(
        F.max_by("process_id", F.struct("period", "_cord")).alias("process_id")).select(
        "process_id", F.lit("AWARD_ITEM").alias("child_kind"),
        F.concat_ws("|", "award_id", "item_id").alias("child_id"))
    return items.unionByName(awards).unionByName(links)


def upsert_processes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mart processes after applying every run in order (last write wins)."""
    p = _monthly_mart(spark, base_dir).processes
    return p.select("process_id", F.col("period").alias("source_period"), "process_status", "title",
                    "estimated_amount", "data_quality_status")


def replace_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child row counts per process after child replacement."""
    m = _monthly_mart(spark, base_dir)
    procs = m.processes.select("process_id")
    award_proc = m.awards.select("award_id", "process_id")
    counts = [
        ("ITEM", m.items.groupBy("process_id").count()),
        ("AWARD", m.awards.groupBy("process_id").count()),
        ("PROCESS_BUYER", m.process_buyers.groupBy("process_id").count()),
        ("AWARD_ITEM", m.award_items.join(award_proc, "award_id").groupBy("process_id").count()),
        ("AWARD_SUPPLIER", m.award_suppliers.join(award_proc, "award_id").groupBy("process_id").count()),
    ]
    out = None
    for kind, c in counts:
        part = procs.join(c, "process_id", "left").select(
            "process_id", F.lit(kind).alias("child_kind"),
            F.coalesce("count", F.lit(0)).cast("long").alias("child_count"))
        out = part if out is None else out.unionByName(part)
    return out


def distinct_bridges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct resolved bridge pairs."""
    m = _mart(spark, base_dir)
    return m.process_buyers.select(F.lit("PROCESS_BUYER").alias("bridge"), F.col("process_id").alias("left_id"),
                                   F.col("buyer_id").cast("string").alias("right_id")).unionByName(
        m.award_items.select(F.lit("AWARD_ITEM").alias("bridge"), F.col("award_id").alias("left_id"),
                             F.col("item_id").alias("right_id"))).unionByName(
        m.award_suppliers.select(F.lit("AWARD_SUPPLIER").alias("bridge"), F.col("award_id").alias("left_id"),
                                 F.col("supplier_id").cast("string").alias("right_id"))).distinct()


def mart_constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constraint violations of the loaded mart; a clean mart gives no row.
    Amounts need no check: their columns are exact decimals by type."""
    m = _mart(spark, base_dir)

    def rows(found, table, rule, key):
        return found.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key.alias("key_value"),
                            F.col("count").alias("violation_count"))

    def key_checks(table, *keys):
        """Repeated keys, and the number of rows whose key is null in part."""
        df, missing = getattr(m, table), F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
        repeated = df.where(~missing).groupBy(*keys).count().where("count > 1")
        return [rows(repeated, table, "PRIMARY_KEY", F.concat_ws("|", *keys)),
                rows(df.where(missing).groupBy().count().where("count > 0"), table, "NOT_NULL",
                     F.lit(None).cast("string"))]

    def orphan(df, table, col, parent, pcol, rule):
        return df.where(F.col(col).isNotNull()).join(
            parent.select(F.col(pcol).alias(col)), col, "left_anti").groupBy(col).count().select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(col).cast("string").alias("key_value"),
            F.col("count").alias("violation_count"))

    def outside(df, table, col, allowed, rule):
        return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*allowed)).groupBy(col).count().select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(col).alias("key_value"),
            F.col("count").alias("violation_count"))

    checks = [
        *key_checks("processes", "process_id"), *key_checks("items", "item_id"), *key_checks("awards", "award_id"),
        *key_checks("buyers", "entity_id"), *key_checks("suppliers", "entity_id"),
        *key_checks("process_buyers", "process_id", "buyer_id"), *key_checks("award_items", "award_id", "item_id"),
        *key_checks("award_suppliers", "award_id", "supplier_id"),
        orphan(m.items, "items", "process_id", m.processes, "process_id", "FOREIGN_KEY_PROCESS"),
        orphan(m.awards, "awards", "process_id", m.processes, "process_id", "FOREIGN_KEY_PROCESS"),
        orphan(m.process_buyers, "process_buyers", "process_id", m.processes, "process_id", "FOREIGN_KEY_PROCESS"),
        orphan(m.process_buyers, "process_buyers", "buyer_id", m.buyers, "entity_id", "FOREIGN_KEY_BUYER"),
        orphan(m.award_items, "award_items", "award_id", m.awards, "award_id", "FOREIGN_KEY_AWARD"),
        orphan(m.award_items, "award_items", "item_id", m.items, "item_id", "FOREIGN_KEY_ITEM"),
        orphan(m.award_suppliers, "award_suppliers", "award_id", m.awards, "award_id", "FOREIGN_KEY_AWARD"),
        orphan(m.award_suppliers, "award_suppliers", "supplier_id", m.suppliers, "entity_id",
               "FOREIGN_KEY_SUPPLIER"),
        outside(m.processes, "processes", "process_status", PROCESS_STATUSES, "CATALOGUE_PROCESS_STATUS"),
        outside(m.processes, "processes", "data_quality_status", DATA_QUALITY_STATUSES, "CATALOGUE_QUALITY"),
        outside(m.processes, "processes", "normalisation_status", NORMALISATION_STATUSES,
                "CATALOGUE_NORMALISATION"),
        outside(m.suppliers, "suppliers", "supplier_type", SUPPLIER_TYPES, "CATALOGUE_SUPPLIER_TYPE"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# --- validation views -----------------------------------------------------------------------


_ISSUE_COLS = ["process_id", "award_id", "issue_code", "severity", "field_name"]


def _issues(spark, base_dir, codes: tuple[str, ...]) -> DataFrame:
    return _mart(spark, base_dir).issues.where(F.col("issue_code").isin(*codes))


def check_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warnings for blank required process fields."""
    from tendermart.operators.quality import REQUIRED_FIELDS
    return _issues(spark, base_dir, tuple(c for _, c in REQUIRED_FIELDS)).select(*_ISSUE_COLS)


def check_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors for negative estimated or awarded amounts."""
    return _issues(spark, base_dir, ("NEGATIVE_ESTIMATED_AMOUNT", "NEGATIVE_AWARDED_AMOUNT")).select(*_ISSUE_COLS)


def check_date_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors for closing or award dates before publication."""
    return _issues(spark, base_dir, ("CLOSING_BEFORE_PUBLICATION", "AWARD_BEFORE_PUBLICATION")).select(
        *_ISSUE_COLS)


def check_unparseable_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors for source dates that did not parse."""
    return _issues(spark, base_dir, ("UNPARSEABLE_DATE",)).select(*_ISSUE_COLS)


def check_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown currency warnings and amount-without-currency errors."""
    return _issues(spark, base_dir, ("INVALID_CURRENCY_CODE", "MISSING_CURRENCY_WITH_AMOUNT")).select(
        *_ISSUE_COLS)


def check_catalogues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors for statuses and supplier types outside their catalogues."""
    return _issues(spark, base_dir, ("INVALID_PROCESS_STATUS", "INVALID_SUPPLIER_TYPE")).select(*_ISSUE_COLS)


def check_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """An error on every copy of a process id repeated within one run."""
    m = _monthly_mart(spark, base_dir)
    w = Window.partitionBy("source_key", "period", "process_id")
    occ = m.canon.processes.select("cand_id", F.count(F.lit(1)).over(w).alias("occurrences"))
    return m.issues.where(F.col("issue_code") == "DUPLICATE_PROCESS_ID_IN_RUN").join(occ, "cand_id").select(
        *_ISSUE_COLS, "occurrences")


def quality_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality and normalisation status of every canonical candidate."""
    c = _mart(spark, base_dir).candidates
    return c.select("process_id", "data_quality_status", "normalisation_status", "missing_fields")


def raw_value_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source text behind each normalised field of each process."""
    from tendermart.model import LINEAGE_FIELDS
    p = _mart(spark, base_dir).processes
    return p.select("process_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field_name"), clean_text(F.col(f"raw.{f}")).alias("raw_value"))
        for f in LINEAGE_FIELDS])).alias("x")).select("process_id", "x.field_name", "x.raw_value")


def validation_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every issue of every run with run id, values and a payload."""
    m = _monthly_mart(spark, base_dir)
    runs = m.canon.processes.select("cand_id", "process_number", "source_key", "period")
    ids = run_ids(spark, base_dir)
    return m.issues.join(runs, "cand_id").join(ids, ["source_key", "period"], "left").select(
        "run_id", "process_id", "award_id", "issue_code", "severity", "field_name", "raw_value",
        "normalised_value")


def run_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run id of each (source, period) load, continuing the ledger."""
    from tendermart.plans.landing import landed_runs
    return landed_runs(spark, base_dir).select("source_key", "period", "run_id")


# --- entities --------------------------------------------------------------------------------


def buyer_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per buyer mention of each canonical process."""
    bm = _mart(spark, base_dir).buyer_mentions
    return bm.select("process_id", F.col("buyer_pos").cast("int").alias("position"),
                     F.col("tax_id").alias("buyer_tax_id"), F.col("source_id").alias("buyer_id_source"),
                     F.col("name_normalised").alias("buyer_name"))


def supplier_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (award, supplier) mention."""
    sm = _mart(spark, base_dir).supplier_mentions
    return sm.select("process_id", "award_id", F.col("supplier_pos").cast("int").alias("position"),
                     F.col("tax_id").alias("supplier_tax_id"), F.col("source_id").alias("supplier_id_source"),
                     F.col("name_normalised").alias("supplier_name"), "supplier_type")


def lookup_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mention matched against the existing registry only."""
    from tendermart.operators.entities import registry_from_known
    m = _mart(spark, base_dir)
    known = read_table(spark, base_dir, "known_entities")
    out = None
    for kind, men, pos in (("buyer", m.buyer_mentions, "buyer_pos"), ("supplier", m.supplier_mentions,
                                                                      "supplier_pos")):
        reg = registry_from_known(known, kind).groupBy("tier", "key").agg(
            F.max_by("entity_id", "rank").alias("matched"))
        part = men.select("process_id", F.col(pos).cast("int").alias("mention_position"),
                          F.col("tier").alias("probe_tier"), F.col("probe_key")).join(
            reg.withColumnRenamed("tier", "probe_tier").withColumnRenamed("key", "probe_key"),
            ["probe_tier", "probe_key"], "left").select("process_id", "mention_position", "probe_tier",
                                                        F.col("matched").alias("entity_id"))
        out = part if out is None else out.unionByName(part)
    return out


def resolve_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every buyer mention with its entity's natural key."""
    bm = _mart(spark, base_dir).buyer_mentions
    return bm.select("process_id", F.col("buyer_pos").cast("int").alias("position"), "entity_key", "created")


def resolve_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every supplier mention with its entity's natural key and type."""
    m = _mart(spark, base_dir)
    types = m.suppliers.select("entity_key", F.col("supplier_type").alias("entity_type"))
    return m.supplier_mentions.join(types, "entity_key", "left").select(
        "award_id", F.col("supplier_pos").cast("int").alias("position"), "entity_key", "created",
        F.col("entity_type").alias("supplier_type"))


def backfill_entity_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities touched by mentions, their null names filled from the first
    named mention."""
    from tendermart.operators.entities import backfill_names
    m = _mart(spark, base_dir)
    known = read_table(spark, base_dir, "known_entities")
    buyers = backfill_names(m.buyer_mentions, known, "buyer", m.buyer_entities).withColumn("side", F.lit(0))
    suppliers = backfill_names(m.supplier_mentions, known, "supplier", m.supplier_entities).withColumn("side", F.lit(1))
    # A new party that both buys and supplies has one key on both sides.
    named = F.when(F.col("name_normalised").isNotNull(), F.col("side"))
    return buyers.unionByName(suppliers).groupBy("entity_key").agg(
        F.min_by("name_normalised", named).alias("name_normalised"))


def fuzzy_entity_search(spark: SparkSession, base_dir: str, queries: DataFrame | None = None,
                        kind: str | None = None, threshold: float = 0.3, k: int = 5) -> DataFrame:
    """Candidate entities for typed names by trigram similarity (case and
    accents ignored); never merges anything. Pairs are found by an exact
    prefix-filtered trigram join (see `trigram_similarity_join`). By
    default the query names are the registry's own names (a duplicate
    review of the registry)."""
    known = read_table(spark, base_dir, "known_entities")
    if kind:
        known = known.where(F.col("entity_kind") == kind)
    ents = known.where(F.col("name_normalised").isNotNull()).select(
        "entity_id", trigram_tokens(F.col("name_normalised")).alias("g"))
    if queries is None:
        queries = known.select(F.col("name_normalised").alias("query_name")).where(
            F.col("query_name").isNotNull()).distinct()
    q = queries.where(F.col("query_name").isNotNull()).select("query_name").distinct().select(
        "query_name", trigram_tokens(F.col("query_name")).alias("g"))
    scored = trigram_similarity_join(q, ents, threshold)
    w = Window.partitionBy("query_name").orderBy(F.desc("score"), "entity_id")
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


# --- loads -----------------------------------------------------------------------------------


def listing_processes(spark: SparkSession, base_dir: str, source_key: str = "ni_listing") -> DataFrame:
    """One process per listing key with its summary item."""
    m = _mart(spark, base_dir)
    p = m.processes.where(F.col("source_key") == source_key)
    items = m.items.select("process_id", "item_id")
    return p.join(items, "process_id", "left").select(
        "process_id", "item_id", "title", "procurement_method", "buyer_name", "process_status",
        "estimated_amount")


def normalise_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical processes of every configured source, one schema."""
    p = _mart(spark, base_dir).processes
    return p.select("process_id", "country_code", "source_system", "source_record_id", "process_status")


# --- ledger ----------------------------------------------------------------------------------


def latest_flag(h: DataFrame) -> Column:
    w = Window.partitionBy("source", "period").orderBy(F.desc("started_at"), F.desc("run_id"))
    return F.row_number().over(w) == 1


def run_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of each load run."""
    h = read_table(spark, base_dir, "run_history")
    return h.select(
        "run_id", "source", "period", "status",
        (F.unix_seconds("finished_at") - F.unix_seconds("started_at")).alias("duration_seconds"),
        "error_message", latest_flag(h).alias("is_latest"))


# Reference SQL of `run_ledger` over the landed tables (DuckDB dialect).
RUN_LEDGER_SQL = """
SELECT run_id, source, period, status,
       date_diff('second', started_at, finished_at)::BIGINT AS duration_seconds,
       error_message,
       row_number() OVER (PARTITION BY source, period ORDER BY started_at DESC, run_id DESC) = 1 AS is_latest
FROM run_history
"""


def run_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful runs with their row counts; a run without counts is kept."""
    h = read_table(spark, base_dir, "run_history").where(F.col("status") == "SUCCESS")
    c = read_table(spark, base_dir, "run_row_counts")
    return h.join(c, "run_id", "left").select("run_id", "source", "period", F.col("finished_at").alias("loaded_at"),
                                             "table_name", "row_count")


# Reference SQL of `run_coverage` (DuckDB dialect).
RUN_COVERAGE_SQL = """
SELECT h.run_id, h.source, h.period, h.finished_at AS loaded_at, c.table_name, c.row_count
FROM run_history h
LEFT JOIN run_row_counts c ON c.run_id = h.run_id
WHERE h.status = 'SUCCESS'
"""


def period_load_status(spark: SparkSession, base_dir: str, first: str = "201901", last: str = "202412") -> DataFrame:
    """Per source and month: NEVER_LOADED, LOADED_EMPTY or LOADED, from the
    latest successful run (reruns are never summed)."""
    from tendermart.functions.periods import month_list
    grid = read_table(spark, base_dir, "source_catalog").select(
        "source_key", F.explode(month_list(first, last)).alias("period"))
    h = read_table(spark, base_dir, "run_history").where(F.col("status") == "SUCCESS")
    w = Window.partitionBy("source", "period").orderBy(F.desc("started_at"), F.desc("run_id"))
    latest = h.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        F.col("source").alias("source_key"), "period", "run_id")
    c = read_table(spark, base_dir, "run_row_counts").where(
        (F.col("layer_name") == "mart") & (F.col("table_name") == "processes")).groupBy("run_id").agg(
        F.sum("row_count").alias("mart_rows"))
    out = grid.join(latest, ["source_key", "period"], "left").join(c, "run_id", "left")
    return out.select(
        "source_key", "period",
        F.when(F.col("run_id").isNull(), F.lit("NEVER_LOADED"))
        .when(F.coalesce("mart_rows", F.lit(0)) == 0, F.lit("LOADED_EMPTY")).otherwise(F.lit("LOADED")).alias("state"),
        F.when(F.col("run_id").isNotNull(), F.coalesce("mart_rows", F.lit(0))).cast("long").alias("mart_rows"))


# Reference SQL of `period_load_status` for 201901..202412 (DuckDB dialect).
PERIOD_LOAD_STATUS_SQL = """
WITH months AS (
  SELECT strftime(m, '%Y%m') AS period
  FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
), latest AS (
  SELECT source, period, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY source, period ORDER BY started_at DESC, run_id DESC) AS r
    FROM run_history WHERE status = 'SUCCESS') WHERE r = 1
), mart AS (
  SELECT run_id, sum(row_count) AS n FROM run_row_counts
  WHERE layer_name = 'mart' AND table_name = 'processes' GROUP BY run_id
)
SELECT s.source_key, m.period,
       CASE WHEN l.run_id IS NULL THEN 'NEVER_LOADED'
            WHEN coalesce(mart.n, 0) = 0 THEN 'LOADED_EMPTY' ELSE 'LOADED' END AS state,
       CASE WHEN l.run_id IS NULL THEN NULL ELSE coalesce(mart.n, 0) END::BIGINT AS mart_rows
FROM source_catalog s, months m
LEFT JOIN latest l ON l.source = s.source_key AND l.period = m.period
LEFT JOIN mart ON mart.run_id = l.run_id
"""


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Award lines and records landed in a package later than their own month."""
    utc(spark)
    from tendermart.functions.columns import parse_iso_time, parse_relational_time
    from tendermart.sources.releases import parse_records

    def lag(df: DataFrame, ds: str, ts: Column) -> DataFrame:
        # The event month is computed once per row and then only read.
        ev = df.select("row_pos", "period", F.date_format(ts, "yyyyMM").alias("event_month")).where(
            F.col("event_month").isNotNull())
        months = ((F.substring("period", 1, 4).cast("int") - F.substring("event_month", 1, 4).cast("int")) * 12
                  + F.substring("period", 5, 2).cast("int") - F.substring("event_month", 5, 2).cast("int"))
        return ev.select(F.lit(ds).alias("dataset"), "row_pos", "period", "event_month",
                         months.cast("int").alias("lag_months")).where(F.col("lag_months") > 0)

    # Copies of a line share its row_pos; they are collapsed after the
    # filter, so only late lines are shuffled.
    lines = read_table(spark, base_dir, "award_lines")
    a = lag(lines, "award_lines", parse_relational_time("fecha_adjud_firme")).dropDuplicates(["row_pos"])
    recs = parse_records(read_table(spark, base_dir, "release_records")).where(F.col("is_object"))
    r = lag(recs, "release_records", parse_iso_time(F.col("release.date")))
    return a.unionByName(r)


def approx_distinct_suppliers(spark: SparkSession, base_dir: str, lg_size: int = 14) -> DataFrame:
    """Approximate distinct supplier tax ids per buyer and award year, from
    HyperLogLog sketches of at most 2^`lg_size` registers (a relative standard
    error of 0.8 % by default). A sketch keeps a few hundred values as they are, so
    small groups are exact. Partial sketches merge, so a hot buyer's rows are
    never gathered in one task."""
    utc(spark)
    from tendermart.functions.columns import parse_relational_time
    lines = read_table(spark, base_dir, "award_lines").where(clean_text("nro_sicop").isNotNull()).select(
        clean_text("cedula").alias("buyer_tax_id"), F.year(parse_relational_time("fecha_adjud_firme")).alias("award_year"),
        clean_text("cedula_proveedor").alias("supplier"))
    known = lines.where(F.col("buyer_tax_id").isNotNull() & F.col("supplier").isNotNull())
    return known.groupBy("buyer_tax_id", "award_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("supplier", lg_size)).alias("approx_suppliers"))


def schema_drift_audit(spark: SparkSession, base_dir: str, expected: dict | None = None) -> DataFrame:
    """Missing tables, missing columns and unexpected columns of the landed
    relational datasets against their expected headers."""
    from tendermart.model import RELATIONAL_DATASETS
    exp = expected or RELATIONAL_DATASETS
    rows = []
    for ds, cols in exp.items():
        rows += [(ds, c.strip()) for c in cols]
    expected_df = spark.createDataFrame(rows, "dataset string, column_name string").distinct()
    actual_rows = []
    present = []
    import os
    for ds in exp:
        path = os.path.join(base_dir, f"{ds}.parquet")
        try:
            cols = spark.read.parquet(path).columns
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        present.append(ds)
        actual_rows += [(ds, c.strip()) for c in cols if c not in ("period", "row_pos")]
    actual = spark.createDataFrame(actual_rows, "dataset string, column_name string").distinct()
    missing_tables = [(ds, None, "MISSING_TABLE") for ds in exp if ds not in present]
    mt = spark.createDataFrame(missing_tables, "dataset string, column_name string, kind string")
    mc = expected_df.where(F.col("dataset").isin(*present) if present else F.lit(False)).join(
        actual, ["dataset", "column_name"], "left_anti").withColumn("kind", F.lit("MISSING_COLUMN"))
    uc = actual.join(expected_df, ["dataset", "column_name"], "left_anti").withColumn(
        "kind", F.lit("UNEXPECTED_COLUMN"))
    return mt.unionByName(mc).unionByName(uc)

