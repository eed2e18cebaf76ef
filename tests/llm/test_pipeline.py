"""The corpus pipeline over a small table."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages_keep_clean_documents(spark, tmp_path):
    pick = random.Random(12)
    words = {"en": "the of and house river walks with green morning under stone quickly", "de": "der die und haus fluss geht mit grün morgen unter stein schnell"}
    text = lambda lang: " ".join(pick.choices(words[lang].split(), k=120)).capitalize() + ".\n"
    rows = [(i, text(lang), lang, pick.choice(["web", "books", None])) for i, lang in enumerate(["en", "de"] * 150)]
    rows += [(1000 + i, rows[0][1], "en", "web") for i in range(5)] + [(2000, None, "en", "web"), (2001, "", None, "web")]
    # An address made up for the test.
    rows.append((2002, text("en") + "Write to jane@example.org.", "en", "books"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in found}
    assert all(r.round_trip and r.n_tokens * 4 == len(r.token_ids) > 0 for r in found)
    assert not ids & {*range(1000, 1005), 2000, 2001} and len(ids) > 150
    # Half as much again as the documents that stay.
    assert 1.3 < len(found) / 301 < 1.7
