"""Tokens, languages, personal data and main texts, against plain Python and held-out rows."""

from __future__ import annotations

import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from tendermart.llm import bpe, language, main_text, personal_data
from tendermart.storage import Workspace

from tests.conftest import data_dir


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb") as file:
        return bpe.BytePairCodec(file.read())


def test_tokens_equal_the_tiktoken_library(codec):
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    pick = random.Random(3)
    alphabets = ["ab", "aaaa", "  \n\t", "\x1c\x85  ", "éüñ漢字", "0123", "!?.", "the ing", "​\U0001f600"]
    texts = ["", " ", "a" * 3000, "=" * 2500, "it's we'll", "the" * 900, " " * 5000 + "x"]
    texts += ["".join(pick.choice(pick.choice(alphabets)) for _ in range(pick.choice([5, 60, 500]))) for _ in range(400)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == other.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_packed_tokens_decode_to_the_text(spark):
    rows = [(1, None), (2, ""), (3, "Ein Satz.\n\n Noch einer"), (3, "Ein Satz.\n\n Noch einer"), (None, "漢字" * 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("decoded", F.lit("clash"))
    found = bpe.decode(bpe.encode(docs)).collect()
    assert sorted(bytes(r.decoded).decode() for r in found) == sorted(text or "" for _, text in rows)
    assert bpe.decode(bpe.encode(docs.limit(0))).count() == 0


def test_language_of_held_out_documents(spark):
    found = language.language_report(spark, data_dir("sf0.01"))
    known = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 !? 5", "de"), (4, "the house and the tree " * 30, "en"),
            (5, "das Haus und der Baum " * 30, "de"), (6, "the tree and the house " * 20, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    found = {r.doc_id: r for r in language.with_language(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["und", "und", "und", "en", "de", "en"]
    assert found[1].score == 0 and found[6].score > 0.5
    assert {r.doc_id for r in language.keep_identified(docs, model).collect()} == {4, 5, 6}
    nothing = language.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.with_language(docs, nothing).collect()} == {"und"}


def test_one_wrong_bit_does_not_change_the_language():
    import numpy as np
    counts = {name: np.bincount([i, 9], minlength=language.BUCKETS) for i, name in enumerate("abcde")}
    codewords = language.LanguageModel.from_counts(counts).codewords
    distances = [(a != b).sum() for i, a in enumerate(codewords) for b in codewords[:i]]
    assert codewords.shape == (5, 15) and min(distances) == 8


# The strict rules as plain patterns; the texts below are made up.
RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PERSONAL = [
    "a@b.c_d@e.fg x@y.zz.", "1.2.3.4.5.6.7.8 300.1.1.1 1234.5.6.7", "+1 (974) 555-3436-", None, "", "..a@b..c.d@e.f",
    "4111 1111 1111 1111, 4111-1111-1111-1112 5", "9" * 30 + " " + "1 2" * 9, "é漢\U0001f600 a.b@c-d.ee\n+49 30 1234567",
    "+1 4111 1111 1111 1111", "a@b.c@d.e@f.g", "1.2.3.4@a.b", "9 " * 20_000, "a." * 20_000 + "@" + "a." * 20_000 + "b",
]


def strict_spans(text: str) -> list[tuple]:
    found = []
    for number, (kind, pattern) in enumerate(RULES.items()):
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in match[0] if d.isdigit()]
            doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((match.start(), number, match.end()))
    return sorted(found)


def test_strict_spans_follow_their_rules(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string").withColumn("spans", F.lit(1))
    for row in personal_data.with_candidates(docs).collect():
        assert [(s.start, s.kind, s.end) for s in row.spans if not s.loose] == strict_spans(row.text or "")


def test_masking_replaces_personal_data_only(spark, tmp_path):
    rows = [(1, "Mail me@site.org or +1 (974) 555-3436 now", 0), (2, "Version 2.0 of 1999", 0), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = {r.doc_id: r for r in personal_data.mask_personal_data(docs, Workspace(spark, "test")).collect()}
    assert found[1].text == "Mail <EMAIL> or <PHONE> now" and found[1].n_chars == len(found[1].text)
    assert found[2].text == rows[1][1] and found[3].text is None


# A made-up page with everything that surrounds an article.
PAGE = """<html><head><title>T</title><script>if (a</p>b) x("<p>no</p>")</script></head><body>
<header><a href=/>Site name of this page</a></header><nav><ul><li><a>Home</a><li><a>News</a></ul></nav>
<div class="cookie-notice">We use cookies, do you agree to all of them on this site?</div>
<div class="content"><h1>Title</h1><p>First &amp; <b>second</b>
 line of the&nbsp;text goes on and on.</p><div class="ad">Buy this now, it is cheap and good</div>
<p>Then the story goes on with more words.<p>End.</div>
<aside>Other stories that you may like to read today</aside>
<section id="comments"><p>I do not like this at all, says a reader.</p></section>
<form>Subscribe to our letter <input></form><footer>&copy; All rights are ours and ours alone</footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_it(spark):
    wanted = "Title\nFirst & second line of the text goes on and on.\nThen the story goes on with more words.\nEnd."
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "plain words"), (5, "<p>open <b>tag")],
                                  "page_id long, html string").withColumn("text", F.lit("clash"))
    found = {r.page_id: r.text for r in main_text.with_main_text(pages, main_text.learn_weights(pages)).collect()}
    assert found == {1: wanted, 2: "", 3: "", 4: "plain words", 5: "open tag"}


@pytest.mark.parametrize("around", [
    '<body class="has-sidebar">%s</body>', '<body class="single comments-open">%s</body>', '<body class="search">%s</body>',
    '<body><div class="content no-ads">%s</div></body>', '<body><div id="widget"><article>%s</article></div></body>',
    '<body><form class="search"><main class="ad">%s</main></form></body>',
    '<body><article><header class="entry-header">%s</header></article></body>'])
def test_names_of_what_holds_the_article_do_not_hide_it(around):
    # A made-up page; its comment is an article of its own.
    comments = '<div id="comments" class="comments-area"><article class="comment-body">I like this text a lot</article></div>'
    page = around % ("<h1>The title</h1><p>The story has a few words.</p>" + comments)
    assert main_text.main_text(page, {}) == "The title\nThe story has a few words."


def test_long_asides_do_not_split_an_article():
    # A made-up page: a lead, a contents list, the story, a form and a closing line in another element.
    lead, story, end = "lead " * 39 + "lead", "story " * 99 + "story", "That was all of it for today."
    contents = "<nav><ul>" + "<li><a>one two three</a></li>" * 20 + "</ul></nav>"
    form = "<form>" + "<p><label>your name here</label><input></p>" * 40 + "</form>"
    page = f"<body><div class='post'><p>{lead}</p>{contents}<p>{story}</p>{form}<section><p>{end}</p></section></div></body>"
    assert main_text.main_text(page, {}) == f"{lead}\n{story}\n{end}"


def test_main_text_of_marked_articles(spark):
    found = main_text.main_text_report(spark, data_dir("sf0.01"))
    pages = spark.read.parquet(data_dir("sf0.01") + "/pages.parquet")
    tags = re.compile(r"<[^>]*>")
    import html
    for row in found.join(pages.select("page_id", "html"), "page_id").collect():
        article = re.search(r"<article>(.*?)</article>", row.html, re.S)[1]
        blocks = (" ".join(html.unescape(tags.sub("", part)).split()) for part in re.split(r"</?(?:p|h1)>", article))
        assert row.text == "\n".join(filter(None, blocks))


def test_pages_without_head_and_body_tags_keep_their_text():
    words = "A page may leave out the end of its head and the start of its body. " * 5
    for html in (f"<head><title>T</title><p>{words}</p>", f"<head><meta charset=utf-8><title>T</title>{words}<br>", f"<title>T</title><p>{words}"):
        blocks = main_text.PageTokens().read(html)
        assert [block.text for block in blocks if block.text] == [" ".join(words.split())]


def test_loose_spans_that_overlap_strict_ones_go(spark):
    pick = random.Random(13)
    def spans(loose: bool) -> list[tuple]:
        starts = [pick.randrange(3000) for _ in range(pick.choice([1, 5, 150]))]
        return [(start, pick.randrange(4), start + pick.randrange(1, 25), loose, [1, 0], 1) for start in starts]
    rows = [(i, spans(False), spans(True)) for i in range(40)]
    df = spark.createDataFrame(rows, f"i long, strict array<{personal_data.SPAN}>, loose array<{personal_data.SPAN}>")
    found = df.select("i", personal_data._loose_apart(F.col("strict"), F.col("loose")).alias("apart")).collect()
    for (_, strict, loose), row in zip(rows, sorted(found)):
        assert sorted(map(tuple, row.apart)) == sorted(x for x in loose if not any(s[0] < x[2] and x[0] < s[2] for s in strict))
