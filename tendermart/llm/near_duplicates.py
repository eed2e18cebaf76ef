"""Near-duplicate documents by SimHash, found with pigeonring filtering.

A 64-bit fingerprint is cut into a ring of segments, one more than the number of
bits that may differ. If two fingerprints differ in at most `distance` bits, then
some segment starts a chain in which the first l segments differ in at most
l * distance / segments bits, for every l. The first two links of the chain give
the shuffle key: one segment equal, the next within one bit. The longer chains
prune what shares a key, and only the rest is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.llm.batches import in_small_batches
from tendermart.llm.components import connected_components
from tendermart.sources.tables import table_path
from tendermart.storage import Workspace

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Rows of one key that are compared as plain pairs; a longer run is searched from point to point.
SHORT_RUN = 8


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of the word shingles; 0 for a text without words."""
    tokens = (text or "").encode("utf-8").lower().split()  # both are ASCII-only on bytes
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    first, last = (ends - lengths).tolist(), ends[min(words, len(tokens)) - 1:].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(first, last)),
                         np.uint64, len(last))
    votes = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(df: DataFrame, text: str = "text", out: str = "fingerprint",
                     words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `out`: the fingerprint's 64 bits as a long."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return in_small_batches(df).withColumn(out, fingerprint(F.col(text)))


def _widths(distance: int) -> list[int]:
    segments = distance + 1
    return [BITS // segments + (i < BITS % segments) for i in range(segments)]


def _turned(value, bits: int):
    """The ring read from bit `bits` on."""
    return F.shiftrightunsigned(value, bits).bitwiseOR(F.shiftleft(value, BITS - bits)) if bits else value


def _chains(distance: int) -> list[list[tuple[np.uint64, int]]]:
    """For each start, the mask and the bit budget of the first 1, 2, ... segments."""
    widths = _widths(distance)
    chains = []
    for start in range(len(widths)):
        ring = np.cumsum(widths[start:] + widths[:start])
        chains.append([(np.uint64((1 << int(bits)) - 1), (i + 1) * distance // len(widths))
                       for i, bits in enumerate(ring)])
    return chains


def _near(differences: np.ndarray, chain: list[tuple[np.uint64, int]]) -> np.ndarray:
    found = np.ones(len(differences), bool)
    for mask, budget in chain:
        found &= np.bitwise_count(differences & mask) <= budget
    return found


def fingerprint_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b) links that connect all distinct `fingerprint`s at most `distance`
    bits apart. Every such pair is joined by a path of links; a large group gets
    about one link for each member and key, not one for each pair."""
    widths = _widths(distance)
    value = F.col("fingerprint")
    keyed = []
    for start, width in enumerate(widths):
        after = widths[(start + 1) % len(widths)]
        turned = _turned(value, sum(widths[:start]))
        key = turned.bitwiseAND((1 << (width + after)) - 1).bitwiseOR(F.lit(start << 56))
        flips = [0, *(1 << (width + bit) for bit in range(after))]
        keyed += [F.struct(key.bitwiseXOR(F.lit(flip)).alias("key"), turned.alias("turned")) for flip in flips]
    rows = fingerprints.select(value, F.explode(F.array(*keyed)).alias("k")).select("k.key", "k.turned", "fingerprint")
    chains = _chains(distance)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            last = int(np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1]))  # this run may go on
            held = rows.iloc[last:]
            yield _links(rows.iloc[:last], chains)
        if held is not None:
            yield _links(held, chains)

    return rows.repartition("key").sortWithinPartitions("key").mapInPandas(link, "a long, b long").distinct()


def _links(rows: pd.DataFrame, chains: list[list[tuple[np.uint64, int]]]) -> pd.DataFrame:
    """Links among rows sorted by key."""
    key, name = rows["key"].to_numpy(), rows["fingerprint"].to_numpy()
    value = rows["turned"].to_numpy().view(np.uint64)
    bounds = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True]) if len(key) else np.zeros(1, int)
    sizes = np.diff(bounds)
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    found = []
    for gap in range(1, SHORT_RUN):
        at = np.flatnonzero((key[gap:] == key[:-gap]) & short[gap:])
        for start, chain in enumerate(chains):
            own = at[key[at] >> 56 == start]
            own = own[_near(value[own] ^ value[own + gap], chain)]
            found.append((name[own], name[own + gap]))
    for run in np.flatnonzero(sizes > SHORT_RUN):
        first = bounds[run]
        chain = chains[key[first] >> 56]
        left, reached = np.arange(first, bounds[run + 1]), []
        while len(left):  # each point is compared with those not reached yet
            if not reached:
                reached, left = [left[0]], left[1:]
            at = reached.pop()
            near = _near(value[left] ^ value[at], chain)
            found.append((np.full(near.sum(), name[at]), name[left[near]]))
            reached += left[near].tolist()
            left = left[~near]
    a, b = map(np.concatenate, zip(*found))
    return pd.DataFrame({"a": a, "b": b})


def near_duplicate_groups(docs: DataFrame, workspace: Workspace, distance: int = MAX_DISTANCE,
                          words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `docs` (doc_id, text).

    Documents link if their fingerprints differ in at most `distance` bits, and
    `component_id` is the smallest doc_id that a document reaches over links.
    Null and empty texts have fingerprint 0 and link like any other; rows with a
    null doc_id take part but name no group.
    """
    prints = workspace.write("fingerprints", with_fingerprint(docs.select("doc_id", "text"), words=words).drop("text"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    groups = connected_components(fingerprint_links(distinct, distance), workspace)
    member = (distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component")))
    named = member.groupBy("component").agg(F.min("lowest").alias("component_id"))
    member = workspace.write("members", member.join(named, "component").select("fingerprint", "component_id"))
    return prints.join(member, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, workspace: Workspace, distance: int = MAX_DISTANCE,
                         words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each group the document with
    the smallest doc_id stays, once. Rows with a null doc_id stay."""
    groups = near_duplicate_groups(docs, workspace, distance, words)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = workspace.write("repeated", repeated)
    kept = docs.join(copies, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    groups = near_duplicate_groups(docs, Workspace(spark, "near-duplicates"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
