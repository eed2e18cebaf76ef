"""The prefix-filtered trigram join against brute-force scoring of every
pair, and the trigram rule on small hand-made names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tendermart.operators.entities import trigram_similarity_join, trigram_tokens
from tendermart.plans.reports import fuzzy_entity_search
from tendermart.sources.tables import read_table
from tests.conftest import data_dir


def test_trigrams_fold_case_and_accents(spark):
    df = spark.createDataFrame([("José  PÉREZ-s.a.",), ("ab",), (None,)], "name string")
    got = [sorted(r[0]) for r in df.select(trigram_tokens(F.col("name"))).collect()]
    assert got[0] == sorted({"  j", " jo", "jos", "ose", "se ", "  p", " pe", "per", "ere", "rez", "ez ",
                             "  s", " s ", "  a", " a "})
    assert got[1] == sorted({"  a", " ab", "ab "})
    assert got[2] == []


def _brute_force(queries, entities, threshold):
    out = {}
    for qn, qg in queries:
        for eid, eg in entities:
            a, b = set(qg), set(eg)
            union = len(a | b)
            if union and len(a & b) / union >= threshold:
                out[(qn, eid)] = len(a & b) / union
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_prefix_join_equals_all_pairs(spark, folder, threshold):
    known = read_table(spark, data_dir(folder), "known_entities").where(F.col("name_normalised").isNotNull())
    ents = known.select("entity_id", trigram_tokens(F.col("name_normalised")).alias("g"))
    # Typed names: the registry's names plus variants with a changed word.
    queries = known.select(F.col("name_normalised").alias("query_name")).unionByName(
        known.select(F.concat(F.col("name_normalised"), F.lit(" norte")).alias("query_name"))).distinct().select(
        "query_name", trigram_tokens(F.col("query_name")).alias("g"))
    got = {(r.query_name, r.entity_id): r.score for r in trigram_similarity_join(queries, ents, threshold).collect()}
    want = _brute_force([tuple(r) for r in queries.collect()], [tuple(r) for r in ents.collect()], threshold)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_search_keeps_k_best_with_ties_on_entity_id(spark):
    base = data_dir("sf0.001")
    rows = fuzzy_entity_search(spark, base, k=3).collect()
    by_query = {}
    for r in rows:
        by_query.setdefault(r.query_name, []).append(r)
    for hits in by_query.values():
        hits.sort(key=lambda r: r.rank)
        assert [r.rank for r in hits] == list(range(1, len(hits) + 1))
        assert len(hits) <= 3
        keys = [(-r.score, r.entity_id) for r in hits]
        assert keys == sorted(keys)
