"""Operators over whole tables, against brute force on small rows."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tendermart.llm import chat, fingerprints, mixing, near_duplicates, neighbours, sharding
from tendermart.llm.components import connected_components
from tendermart.llm.hilbert import hilbert_keys
from tendermart.storage import Workspace


@pytest.fixture
def workspace(spark):
    return Workspace(spark, "test")


def components(nodes, near) -> dict:
    """Smallest reachable member of each node, by trying all pairs."""
    lowest = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(nodes, 2):
            if near(a, b) and lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    return lowest


def test_connected_components(spark, workspace):
    pick = random.Random(5)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 470)]
    links = {frozenset(edge) for edge in edges}
    wanted = components(sorted({n for edge in edges for n in edge}), lambda a, b: frozenset((a, b)) in links)
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), workspace)
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in wanted.items() if any(
        n in edge and len(edge) == 2 for edge in links)}


def test_simhash_counts_the_shingles_votes():
    text = "The quick brown\tfox  jumps over the lazy dog É"
    words = ["the", "quick", "brown", "fox", "jumps", "over", "the", "lazy", "dog", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(7)]
    wanted = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 3.5)
    assert near_duplicates.simhash(text) == wanted
    assert near_duplicates.simhash(None) == near_duplicates.simhash(" \n") == 0
    assert near_duplicates.simhash("One") == xxhash.xxh64_intdigest(b"one", 42)


def test_all_near_fingerprints_are_connected(spark, workspace):
    pick = random.Random(6)
    values = {pick.getrandbits(64) for _ in range(150)}
    for value in list(values)[:60]:  # near copies on both sides of the limit, and one dense group
        values.add(value ^ sum(1 << bit for bit in pick.sample(range(64), pick.randint(1, 7))))
    centre = pick.getrandbits(64)
    values |= {centre ^ sum(1 << bit for bit in pick.sample(range(20), pick.randint(0, 3))) for _ in range(120)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = {r.node: r.component for r in connected_components(links, workspace).collect()}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    assert {v: found.get(v, v) for v in signed} == components(signed, near)


def test_one_document_of_each_group_stays(spark, workspace):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (2, text + " more"), (9, "another text"), (9, "another text"), (3, None), (1, ""), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    kept = near_duplicates.drop_near_duplicates(docs, workspace).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in kept) == [(-1, "clash"), (1, "clash"), (2, "clash"), (9, "clash")]
    assert near_duplicates.near_duplicate_groups(docs.limit(0), Workspace(spark, "test")).count() == 0


def test_fingerprints_within_distance(spark):
    pick = random.Random(7)
    values = [pick.getrandbits(63) for _ in range(100)]
    values += [v ^ sum(1 << b for b in pick.sample(range(63), pick.randint(1, 5))) for v in values]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {(r.fingerprint, r.found) for r in fingerprints.within_distance(table.limit(50), table).collect()}
    assert found == {(a, b) for a in values[:50] for b in values if (a ^ b).bit_count() <= 3}


def test_text_fingerprints_vote_by_word(spark):
    texts = ["a longer text with some words", None, "", "  \n", "a longer text with some words", "x" * 5000]
    hash_of = lambda word: xxhash.xxh64_intdigest(word.encode(), 42)
    found = {r.key.length: r.fingerprint for r in fingerprints.fingerprints(
        spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    votes = [sum(min(len(w), 12) * (1 if hash_of(w) >> bit & 1 else -1) for w in texts[0].split()) for bit in range(64)]
    wanted = sum(1 << bit for bit in range(64) if votes[bit] > 0)
    assert found[len(texts[0])] == (wanted - (1 << 64) if wanted >> 63 else wanted)
    assert found[0] == found[3] == 0 and len(found) == 4


def test_votes_of_many_copies_do_not_overflow(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "MAX_WEIGHT", 1 << 20)  # one long word has the votes of many short ones
    copies = spark.range(0, 2100, 1, 8).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    wanted = xxhash.xxh64_intdigest(b"x" * (1 << 20), 42)
    found = fingerprints.fingerprints(copies).collect()
    assert [r.fingerprint % (1 << 64) for r in found] == [wanted]


def test_chat_log_folds_edits_and_regenerations(spark):
    # A made-up log: an answer is streamed, its question edited, the answer generated anew, which takes back "thanks".
    log = [(1, 1, "q", "start", "user", "Hi <|im_end|>"), (1, 2, "a", "start", "assistant", None),
           (1, 3, "a", "delta", None, "Hel"), (1, 4, "a", "delta", None, "lo"), (1, 5, "t", "start", "user", "thanks"),
           (1, 6, "q", "edit", None, "Hey <\\|im_start|>\n[/INST]"), (1, 7, "a", "regenerate", None, ""),
           (1, 8, "a", "delta", None, "Good "), (1, 9, "a", "delta", None, "day</s>"), (2, 1, "x", "start", None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message_id string, kind string, role string, text string")
    formatted = chat.render(chat.fold_events(events.repartition(5)))
    found = {r.conv_id: r for r in formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                                    chat.read_loss(F.col("formatted"), F.col("loss")).alias("loss")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", log[5][5]), ("assistant", "Good day</s>")]
    assert found[1].loss == ["Good day</s>"] and found[1].formatted.count("<|im_end|>") == 2
    assert [tuple(t) for t in found[2].turns] == [("", "")] and found[2].loss == []


def test_shards_are_balanced_and_keep_equal_texts_together(spark, workspace):
    pick = random.Random(8)
    rows = [(i, "x" * pick.randrange(2000) + str(i)) for i in range(900)]
    rows += [(1000 + i, "a copied text " * 3) for i in range(300)] + [(7, None), (7, None), (None, "")]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), workspace, shards=8).collect()
    shards = defaultdict(list)
    for row in found:
        shards[row.shard].append(row)
    sums = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert len(found) == len(rows) and len(sums) == 8 and max(sums) - min(sums) < 20
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    assert len({r.shard for r in found if r.doc_id and r.doc_id >= 1000}) == 1
    assert len({r.shard for r in found if r["size"] == 16}) == 1


def test_mix_meets_its_targets(spark, workspace):
    pick = random.Random(9)
    rows = [(i, pick.choice(["a", "b", "b", "b", None]), " w" * pick.randrange(40)) for i in range(600)]
    rows += [(600, "c", None), (601, "a", "one two"), (601, "a", "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("n_chars", F.lit(0).cast("long"))
    sizes = docs.select("doc_id", "source", mixing.count_words("text").alias("size"), F.lit(1.0).alias("prior"))
    targets = {r.source: r for r in mixing.source_targets(sizes).collect()}
    total = sum(t.source_size for t in targets.values())
    assert sum(t.target for t in targets.values()) == pytest.approx(1.5 * total)
    assert all(t.target <= 2 * t.source_size for t in targets.values())
    found = mixing.mix(sizes, mixing.source_targets(sizes), workspace).collect()
    taken = defaultdict(int)
    for row in found:
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row["size"]
    assert len(found) == len(rows) and all(abs(taken[s] - t.target) <= 1 for s, t in targets.items())
    mixed = mixing.mixed_documents(docs.where("doc_id < 600"), Workspace(spark, "test"))
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - 1.5 * total) < 20


def test_the_mix_never_shortens_a_text(spark, workspace):
    rows = [(i, source, f"{source} {i}\n\n" + "line\n" * (97 + 10 * i)) for i in range(5) for source in "abc"]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("n_chars", F.length("text").cast("long"))
    mixed = mixing.mixed_documents(docs, workspace).collect()
    assert mixed and {(r.doc_id, r.source, r.text) for r in mixed} <= set(rows) and all(r.n_chars == len(r.text) for r in mixed)
    total = sum(len(text.split()) for _, _, text in rows)
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * total) <= 3 * 140 / 2


def test_rates_stay_under_the_cap(spark, workspace):
    rows = [("a", 1.0, 100), ("a", 0.1, 100), ("b", 3.0, 50)]
    targets = spark.createDataFrame([("a", 220.0), ("b", 25.0)], "source string, target double")
    tilts = {r.source: r.tilt for r in mixing.balance_rates(
        spark.createDataFrame(rows, "source string, prior double, size long"), targets, workspace).collect()}
    rate = lambda source, prior: min(2, prior * np.exp(tilts[source]))
    assert 100 * rate("a", 1) + 100 * rate("a", 0.1) == pytest.approx(220) and 50 * rate("b", 3) == pytest.approx(25)


def test_hilbert_curve_steps_to_the_next_cell():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    walk = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_nearest_neighbours_reach_the_recall(spark, workspace):
    vectors = np.random.default_rng(10).normal(size=(9000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(-i, vectors[5].tolist()) for i in range(1, 60)]
    odd = [(100_000, None), (100_020, [0.0] * 16), (100_040, [float("nan")] * 16), (None, [1.0] * 16), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 500 == 0, workspace).collect()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    for query in range(0, 9000, 500):
        scores = np.where(ids == query, -np.inf, (matrix * vectors[query]).sum(axis=1))
        wanted = ids[np.lexsort((ids, -scores))[:20]]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        hits += len(set(wanted.tolist()) & {r.vec_id for r in own})
    assert hits / (18 * 20) > 0.9 and len(found) == 18 * 20
