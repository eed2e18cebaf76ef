"""Column functions and jobs checked row by row against plain Python
versions of the same rules, over the landed test tables (odd rows
included)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tendermart.functions.columns import parse_amount, parse_relational_time
from tendermart.functions.periods import PeriodError, parse_period_expression
from tendermart.plans import jobs
from tendermart.sources.tables import read_table
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _py_relational_time(text):
    if text is None:
        return None
    t = " ".join(text.split())
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d+))?", t)
    try:
        if m:
            frac = int((m.group(7) or "0")[:6].ljust(6, "0"))
            return dt.datetime(*map(int, m.groups()[:6]), frac)
        m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", t)
        if m:
            return dt.datetime(*map(int, m.groups()))
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t)
        if m:
            d, mo, y = map(int, m.groups())
            return dt.datetime(y, mo, d)
    except ValueError:
        return None
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_relational_times_match_python_rules(spark, folder):
    rows = jobs.parse_relational_times(spark, data_dir(folder)).collect()
    assert rows
    for r in rows:
        want = _py_relational_time(r.raw_text)
        got = r.parsed.replace(tzinfo=None) if r.parsed is not None else None
        if got is not None and r.parsed.tzinfo is None:
            got = r.parsed
        assert got == want, (r.raw_text, r.parsed)


def test_relational_times_are_read_without_a_pattern(spark):
    texts = ["2024-02-29 1:2:3.1234567", "2023-02-29", " 9/1/2024 ", "2024-1-9", "2024-01-09T00:00:00", "2024-01", "2024-01-09 24:0:0"]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select("t", parse_relational_time("t").alias("time"))
    assert {r.t: r.time and r.time.isoformat() for r in rows.withColumn("time", F.to_timestamp_ntz("time")).collect()} == {
        **dict.fromkeys(texts), "2024-02-29 1:2:3.1234567": "2024-02-29T01:02:03.123456",
        " 9/1/2024 ": "2024-01-09T00:00:00", "2024-1-9": "2024-01-09T00:00:00"}
    # A pattern makes Spark build a Java formatter's result for each text, which takes most of the time.
    assert "yyyy" not in rows._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("folder", FOLDERS)
def test_stable_ids_are_prefixed_sha256(spark, folder):
    base = data_dir(folder)
    cat = {r.shape: r for r in read_table(spark, base, "source_catalog").orderBy(F.desc("sort_order")).collect()}
    rel, ocds = cat["relational"], cat["ocds"]
    rows = jobs.stable_ids(spark, base).collect()
    assert rows
    seen = {}
    for r in rows:
        if r.stable_id.startswith(ocds.id_prefix) and r.kind == "process" and not r.stable_id.startswith(
                rel.id_prefix):
            prefix, country = ocds.id_prefix, ocds.country_code
        elif r.kind == "process":
            prefix, country = rel.id_prefix, rel.country_code
        else:
            prefix = rel.id_prefix.rstrip("-") + ("-ITEM-" if r.kind == "item" else "-AWARD-")
            country = rel.country_code
        digest = hashlib.sha256(f"{country}|{r.natural_key}".encode()).hexdigest()[:12].upper()
        assert r.stable_id == prefix + digest
        assert seen.setdefault((r.kind, r.natural_key), r.stable_id) == r.stable_id


def _canonical_json(text):
    class Raw(str):
        pass

    def dump(v):
        if isinstance(v, dict):
            return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + dump(v[k]) for k in sorted(v)) + "}"
        if isinstance(v, list):
            return "[" + ",".join(dump(x) for x in v) + "]"
        if isinstance(v, Raw):
            return str(v)
        return json.dumps(v, ensure_ascii=False)

    return dump(json.loads(text, parse_float=Raw, parse_int=Raw))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_payload_hashes_match_canonical_json(spark, folder):
    base = data_dir(folder)
    got = {r.row_pos: r.payload_hash for r in jobs.payload_hashes(spark, base).collect()}
    want = {}
    for r in read_table(spark, base, "release_records").collect():
        try:
            canon = _canonical_json(r.record)
        except ValueError:
            continue
        want[r.row_pos] = hashlib.sha256(canon.encode("utf-8")).hexdigest()
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_names_are_nfc_with_white_space_collapsed(spark, folder):
    rows = jobs.normalise_names_job(spark, data_dir(folder)).collect()
    assert rows
    for r in rows:
        want = " ".join(unicodedata.normalize("NFC", r.raw_name).split()) or None
        assert r.name_normalised == want, r.raw_name


@pytest.mark.parametrize("text,first,last", [("201901", "201901", "201901"), (" 201911 - 202002 ", "201911", "202002")])
def test_period_expressions(text, first, last):
    assert parse_period_expression(text) == (first, last)


@pytest.mark.parametrize("text", ["2019-01", "201913", "000001", "202002-201901", "", "20190"])
def test_bad_period_expressions_are_errors(text):
    with pytest.raises(PeriodError):
        parse_period_expression(text)


def test_current_sources_take_one_month():
    with pytest.raises(PeriodError):
        parse_period_expression("201901-201902", allow_range=False)


def test_expand_periods_renders_urls(spark):
    rows = jobs.expand_periods(spark, data_dir("sf0.001"), "201911-202002", "cr_awards").collect()
    assert [r.period for r in rows] == ["201911", "201912", "202001", "202002"]
    assert rows[2].source_url.endswith("/2020/1/202001.zip")


def test_amounts_parse_exactly(spark):
    rows = jobs.parse_amounts(spark, data_dir("odd")).collect()
    for r in rows:
        text = None if r.raw_text is None else r.raw_text.strip()
        if text is not None and r.dataset != "release_records":
            text = text.replace(",", "")
        ok = text is not None and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text)
        want = Decimal(text).quantize(Decimal("0.000001")) if ok and len(text.split(".")[-1]) <= 6 or (
            ok and "." not in text) else None
        if ok and want is None:
            continue
        assert r.amount == want, (r.dataset, r.raw_text, r.amount)


def test_amounts_that_are_no_numbers_are_null(spark):
    texts = [("1,234.5",), ("12x",), ("",), (None,), ("1e3",), ("-.5",), ("9" * 40,)]
    found = spark.createDataFrame(texts, "t string").select(parse_amount("t").alias("a")).collect()
    assert [None if r.a is None else float(r.a) for r in found] == [1234.5, None, None, None, None, -0.5, None]
