"""OCDS release records: parse each element of a package's `records` array.

Records arrive as JSON text, one element per row. They are parsed with a
declared schema (never inferred); money amounts are read as `variant` so
that numbers and numeric text both survive exactly. A record either wraps
a `compiledRelease` or is itself a release; `release` below is whichever
applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTY = ("struct<id: string, name: string, identifier: struct<id: string>, roles: array<string>, "
          "details: struct<legalEntityTypeDetail: struct<description: string>>>")
_ITEM = "struct<id: string, description: string, classification: struct<id: string>>"
_MONEY = "struct<amount: variant, currency: string>"
_SECTION = (f"struct<id: string, awardID: string, title: string, status: string, statusDetails: string, "
            f"date: string, dateSigned: string, value: {_MONEY}, suppliers: array<{_PARTY}>, "
            f"items: array<{_ITEM}>>")
_TENDER = (f"struct<id: string, title: string, description: string, status: string, statusDetails: string, "
           f"procurementMethod: string, procurementMethodDetails: string, datePublished: string, "
           f"tenderPeriod: struct<startDate: string, endDate: string>, value: {_MONEY}, "
           f"procuringEntity: {_PARTY}, items: array<{_ITEM}>>")
_RELEASE_FIELDS = (f"ocid: string, id: string, date: string, publishedDate: string, buyer: {_PARTY}, "
                   f"parties: array<{_PARTY}>, tender: {_TENDER}, awards: array<{_SECTION}>, "
                   f"contracts: array<{_SECTION}>")
RELEASE_SCHEMA = f"struct<{_RELEASE_FIELDS}>"
RECORD_SCHEMA = (f"struct<{_RELEASE_FIELDS}, releases: array<struct<url: string>>, "
                 f"compiledRelease: {RELEASE_SCHEMA}>")

_RELEASE_NAMES = ("ocid", "id", "date", "publishedDate", "buyer", "parties", "tender", "awards", "contracts")


def _nz(c):
    return F.nullif(c, F.lit(""))


def parse_records(df: DataFrame) -> DataFrame:
    """Adds `is_object`, `is_compiled`, `r` (the parsed record), `release`
    (the compiled release, else the record), `record_id` and `error`
    (NOT_OBJECT, MISSING_ID or null) to rows of (row_pos, period, record)."""
    is_object = F.coalesce(
        F.col("record").rlike(r"^\s*\{") & F.try_parse_json(F.col("record")).isNotNull(), F.lit(False)
    )
    parsed = df.withColumn("is_object", is_object).withColumn(
        "r", F.when(F.col("is_object"), F.from_json("record", RECORD_SCHEMA))
    )
    own = F.struct(*[F.col("r")[n].alias(n) for n in _RELEASE_NAMES])
    release = F.when(F.col("r.compiledRelease").isNotNull(), F.col("r.compiledRelease")).otherwise(own)
    parsed = parsed.withColumn("is_compiled", F.col("is_object") & F.col("r.compiledRelease").isNotNull())
    parsed = parsed.withColumn("release", release)
    rid = F.coalesce(_nz(F.col("r.ocid")), _nz(F.col("release.ocid")), _nz(F.col("release.id")))
    parsed = parsed.withColumn("record_id", F.when(F.col("is_object"), rid))
    err = (F.when(~F.col("is_object"), F.lit("NOT_OBJECT"))
           .when(F.col("record_id").isNull(), F.lit("MISSING_ID")))
    return parsed.withColumn("error", err)


def usable_releases(parsed: DataFrame) -> DataFrame:
    """Usable records with only what normalising them reads: neither the JSON text nor the parts
    of the parsed record that `release` repeats."""
    return parsed.where(F.col("error").isNull()).select(
        "row_pos", "period", "record_id", "error", F.struct("r.releases").alias("r"), "release")


def latest_per_record(parsed: DataFrame) -> DataFrame:
    """Usable records only, the latest row (period, then row_pos) per record
    id: a record republished in a later package replaces the earlier one."""
    ok = parsed.where(F.col("error").isNull())
    latest = ok.groupBy("record_id").agg(F.max(F.struct("period", "row_pos")).alias("_k"))
    return ok.join(latest, (ok["record_id"] == latest["record_id"])
                   & (ok["period"] == latest["_k.period"]) & (ok["row_pos"] == latest["_k.row_pos"]),
                   "left_semi")
