"""Repeated lines and phrases, against reference SQL and counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tendermart.llm import  repeated_lines
from tendermart.storage import Workspace
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repeated_lines_equal_the_reference_sql(spark, folder):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir(folder)}/documents.parquet'")
        wanted = Counter(db.execute(repeated_lines.REPEATED_LINES_SQL).fetchall())
    found = repeated_lines.repeated_lines_report(spark, data_dir(folder))
    assert Counter(map(tuple, found.collect())) == wanted and found.where("n_dropped > 0").count() > 5


def test_repeated_lines_of_odd_rows(spark):
    drop = lambda docs: repeated_lines.drop_repeated_lines(docs, Workspace(spark, "test"))
    menu, own = "Home | Products | About us", "A line that only one document has"
    rows = [(1, f"{menu}\n{own} 1\n\n"), (2, f" {menu.upper()}\t\n{menu}"), (3, f"{menu}\r\nshort\nshort"), (3, f"{own} 3\n{menu}"),
            (4, "short"), (5, "short\n"), (6, None), (7, ""), (None, menu), (None, menu), (8, "\n".join(f"{own} {i}" for i in range(30_000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n_lines": F.lit("mine"), "owner": F.lit(5)})
    found = {(r.document.doc_id, r.document.text): (r.text, r.n_lines, r.n_dropped) for r in drop(docs).collect()}
    assert all(text == (before or "") or doc in (None, 1, 2) for (doc, before), (text, *_) in found.items())
    assert found[rows[0]] == (f"{own} 1\n\n", 4, 1) and found[rows[1]] == ("", 2, 2) and found[None, menu] == ("", 1, 1)
    assert found[6, None] == found[7, ""] == ("", 1, 0) and found[rows[-1]][1:] == (30_000, 0) and len(found) == len(rows) - 1
    kept = drop(docs)
    assert {r.document.n_lines for r in kept.collect()} == {"mine"} and kept.count() == len(rows)
    assert drop(docs.limit(0)).isEmpty()


def best_phrases(rows, least: int, top: int) -> set[tuple]:
    """The phrases of each language, by counting all of up to five words."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = set()
    for lang, seen in counts.items():
        phrases = {phrase: n for phrase, n in seen.items() if n >= least and len(phrase) > 1}
        inner = {p[i:i + n] for p in phrases for n in range(2, len(p)) for i in range(len(p) - n + 1) if phrases[p] >= seen[p[i:i + n]]}
        scored = []
        for phrase in phrases.keys() - inner:
            score, cut = min((1000 * seen[phrase] * sizes[lang] // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -seen[phrase], " ".join(phrase).encode(), seen[phrase[:cut]], seen[phrase[cut:]]))
        found |= {(lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)}
    return found
