"""SimHash fingerprints of documents, and a search for all within a few bits.

Every word of a text votes with its hash on 64 signed bits; longer words, which
are rarer, weigh more. Texts that share most of their words get fingerprints that
differ in few bits. The search keeps the fingerprints in several tables, each with
other blocks of bits moved to the front as its key: two fingerprints that differ
in at most `distance` bits agree on the key of at least one table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# A word weighs its length in code points, up to this.
MAX_WEIGHT = 12
# Bits that may differ in a search, and blocks that a key joins.
MAX_DISTANCE = 3
KEY_BLOCKS = 3


def text_key(text: Column | str) -> Column:
    """Names a text in the table of fingerprints; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("length"))


def fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """(key, fingerprint) for each distinct text; see `text_key`.

    The words of a text vote in the task that reads it, so one row of sums per
    text is shuffled. Copies of a text vote for the same outcome together. A null
    or empty text and one of white space alone have fingerprint 0.
    """
    word = F.explode(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"))
    votes = (texts.select(text_key(text).alias("key"), word.alias("word"))
             .select("key", F.xxhash64("word").alias("hash"),
                     F.least(F.length("word"), F.lit(MAX_WEIGHT)).cast("long").alias("weight")))
    sums = votes.groupBy("key").agg(
        F.sum("weight").alias("total"),
        *(F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(F.lit(1).cast("long")) * F.col("weight")).alias(f"v{bit}")
          for bit in range(BITS)))
    fingerprint = F.lit(0).cast("long")
    for bit in range(BITS):
        mask = (1 << bit) - (1 << BITS if bit == BITS - 1 else 0)
        fingerprint = fingerprint.bitwiseOR(F.when(F.col(f"v{bit}") * 2 > F.col("total"), F.lit(mask)).otherwise(F.lit(0)))
    return sums.select("key", fingerprint.alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal bits, from 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_hex(fingerprint: Column | str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def _table_keys(fingerprint: Column, distance: int) -> Column:
    """One key per table: its number and the blocks that it has in front."""
    blocks = distance + KEY_BLOCKS
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, front in enumerate(combinations(range(blocks), KEY_BLOCKS)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in front)
        mask -= 1 << BITS if mask >> (BITS - 1) else 0
        keys.append(F.struct(F.lit(number).alias("number"), fingerprint.bitwiseAND(F.lit(mask)).alias("front")))
    return F.array(*keys)


def within_distance(queries: DataFrame, indexed: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(fingerprint, found): for each distinct fingerprint of `queries` all distinct
    ones of `indexed` at most `distance` bits away, itself included if indexed."""
    value = F.col("fingerprint")
    asked = queries.select("fingerprint").distinct().select("fingerprint", F.explode(_table_keys(value, distance)).alias("key"))
    held = indexed.select("fingerprint").distinct().select(value.alias("found"), F.explode(_table_keys(value, distance)).alias("key"))
    return (asked.join(held, "key").where(F.bit_count(value.bitwiseXOR(F.col("found"))) <= distance)
            .select("fingerprint", "found").distinct())


def compare_versions(documents: DataFrame, versions: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited versions, with their likeness.

    `documents` has text; `versions` has a row for each document: doc_id, n_chars,
    edited (its edited text), and text_key and next_key, which name its own text and
    that of the document to compare it with.
    """
    own = fingerprints(documents)
    edited = fingerprints(versions, "edited")
    rows = versions.select("doc_id", "n_chars", F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
                           "text_key", "next_key", text_key("edited").alias("edited_key"))
    for name, table in (("text", own), ("next", own), ("edited", edited)):
        rows = rows.join(table.select(F.col("key").alias(f"{name}_key"), F.col("fingerprint").alias(f"{name}_print")),
                         f"{name}_key")
    return rows.select("doc_id", "n_chars", "edited_sha256", as_hex("text_print").alias("fingerprint"),
                       as_hex("edited_print").alias("edited_fingerprint"),
                       likeness("text_print", "edited_print").alias("near_edited"),
                       likeness("text_print", "next_print").alias("near_next"))
