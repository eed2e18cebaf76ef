"""What a person should look at: amounts that are probably mistyped, and failed tenders with their next attempt.

Each job takes (spark, base_dir), like those of `plans.reports`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendermart.functions.columns import child_prefix, clean_text, stable_id
from tendermart.model import RELATIONAL_DATASETS
from tendermart.operators import relational as rel
from tendermart.operators.medians import exact_medians
from tendermart.operators.similar_titles import similar_titles
from tendermart.plans.analysis import words_of
from tendermart.plans.jobs import utc
from tendermart.plans.warehouse import mart_for
from tendermart.sources.tables import clean_dataset, read_table, relational_tables
from tendermart.storage import Workspace

FAILED = ("DESERTED", "CANCELLED")


def suspect_amounts(spark: SparkSession, base_dir: str, factor: int = 100, min_awards: int = 10) -> DataFrame:
    """Awards of the relational source whose amount is at least `factor` times the median of their product and
    currency, or at most that part of it, where the product has at least `min_awards` awards. Nothing is corrected.

    Amounts are compared exactly, so one that is just `factor` times the median is found."""
    utc(spark)
    tables = relational_tables(spark, base_dir)
    received = read_table(spark, base_dir, "award_lines").withColumns({
        "raw_local": F.col("monto_adju_linea_crc"), "raw_original": F.col("monto_adju_linea")})
    lines = clean_dataset(received, RELATIONAL_DATASETS["award_lines"], keep=("row_pos", "raw_local", "raw_original")).where(
        "nro_sicop IS NOT NULL")
    notices = rel.dedupe_lookups(tables)["notices"].select(
        F.col("nro_sicop").alias("n_nro_sicop"), F.col("tipo_moneda").alias("n_tipo_moneda"))
    lines = rel.award_amount_currency(lines.join(notices, F.col("nro_sicop") == F.col("n_nro_sicop"), "left"))
    source = rel.RelationalSource()
    award_id = stable_id(child_prefix(source.id_prefix, "AWARD"), F.lit(source.country_code), "nro_sicop", "linea", "prod_id", "cedula_proveedor")
    raw = F.when(F.col("monto_adju_linea_crc").isNotNull(), F.col("raw_local")).otherwise(F.col("raw_original"))
    workspace = Workspace(spark, "suspect-amounts")
    group = ["product_id", "currency_code"]
    # As in the mart, the last line of an award counts.
    awards = workspace.write("awards", lines.groupBy(award_id.alias("award_id")).agg(F.max_by(F.struct(
        F.col("prod_id").alias("product_id"), F.upper(clean_text("award_currency")).alias("currency_code"), "awarded_amount",
        raw.alias("raw_amount")), "row_pos").alias("last")).select("award_id", "last.*").where(
        "awarded_amount > 0 AND product_id IS NOT NULL AND currency_code IS NOT NULL"))
    medians = workspace.write("medians", exact_medians(awards, group, "awarded_amount", workspace).where(F.col("size") >= min_awards))
    amount, low, high = F.col("awarded_amount"), F.col("low"), F.col("high")
    # Twice the amount against low + high, in steps that stay within 38 digits; a product that doesn't is above all amounts.
    times = lambda value: F.try_multiply(value, F.lit(factor))
    above = (amount - times(low)) >= (times(high) - amount)
    below = (times(amount) - low) <= (high - times(amount))
    return awards.join(medians, group).where(F.coalesce(above, F.lit(False)) | F.coalesce(below, F.lit(False))).select(
        "award_id", *group, "awarded_amount", "raw_amount", F.col("median").alias("median_amount"),
        (amount.cast("double") / F.col("median")).alias("ratio"), F.col("size").alias("peer_count"))


def retendered_processes(spark: SparkSession, base_dir: str, max_days: int = 180, similarity: float = 0.6) -> DataFrame:
    """Every deserted or cancelled process with its retry: the buyer's next process with a similar title, if it
    was published within `max_days`.

    Per title that failed, the processes with similar titles are put in order within each day, and then only the
    first of each day, so the most frequent title costs a task no more than a day's processes."""
    utc(spark)
    mart = mart_for(spark, base_dir)
    workspace = Workspace(spark, "retendered")
    buyers = mart.buyer_mentions.groupBy("process_id").agg(
        F.min_by(F.coalesce("source_id", "name_normalised"), "buyer_pos").alias("buyer"))
    title = F.array_join(F.array_sort(F.array_distinct(words_of(F.col("title")))), " ")
    processes = workspace.write("processes", mart.processes.where("publication_date IS NOT NULL").select(
        "process_id", "country_code", "process_status", "publication_date", title.alias("title")).where("title <> ''").join(
        buyers.where("buyer IS NOT NULL"), "process_id").withColumn("failed", F.coalesce(F.col("process_status").isin(*FAILED), F.lit(False))))
    group = ["country_code", "buyer"]
    titles = processes.groupBy(*group, "title").agg(F.bool_or("failed").alias("asked"))
    pairs = workspace.write("pairs", similar_titles(titles, group, similarity, workspace))
    asked, day = [*group, "asked_title"], F.to_date("publication_date").alias("day")
    attempt = F.struct("publication_date", "process_id", "process_status")
    events = workspace.write("events", processes.join(pairs, [*group, "title"]).select(
        *asked, day, attempt.alias("attempt"), (F.col("failed") & (F.col("title") == F.col("asked_title"))).alias("failed")))
    later_that_day = Window.partitionBy(*asked, "day").orderBy(F.desc(F.unix_micros("attempt.publication_date"))).rangeBetween(
        Window.unboundedPreceding, -1)
    next_day = Window.partitionBy(*asked).orderBy("day")
    days = events.groupBy(*asked, "day").agg(F.min("attempt").alias("first")).withColumn("next", F.lead("first").over(next_day))
    failed = events.withColumn("same_day", F.min("attempt").over(later_that_day)).where("failed").join(
        days.drop("first"), [*asked, "day"])
    found = F.coalesce("same_day", "next")
    gap = F.date_diff(F.to_date(found["publication_date"]), F.col("day"))
    return failed.withColumn("retry", F.when(gap <= max_days, found)).select(
        F.col("attempt.process_id").alias("process_id"), "country_code", F.col("attempt.process_status").alias("process_status"),
        F.col("attempt.publication_date").alias("publication_date"), F.col("retry.process_id").alias("retry_process_id"),
        F.col("retry.process_status").alias("retry_status"), F.date_diff(F.to_date("retry.publication_date"), F.col("day")).alias("days_to_retry"))
