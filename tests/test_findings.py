"""Suspect amounts, retries of failed tenders and source profiles, recomputed in plain Python."""

from __future__ import annotations

import hashlib
import json
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tendermart.operators.similar_titles import similar_titles
from tendermart.plans import findings, profiles
from tendermart.plans.jobs import relational_awards
from tendermart.plans.warehouse import mart_for
from tendermart.storage import Workspace
from tests.conftest import data_dir
from tests.test_analysis import FOLDERS, found, landed, words


def alike(a: set[str], b: set[str]) -> float:
    return len(a & b) / len(a | b)


@FOLDERS
@pytest.mark.parametrize("factor,peers", [(100, 10), (3, 2)])
def test_suspect_amounts(spark, folder, factor, peers):
    lines = {}
    columns = ("row_pos", "nro_sicop", "linea", "prod_id", "cedula_proveedor", "monto_adju_linea_crc", "monto_adju_linea")
    for _, *key, local, original in sorted(landed(folder, "award_lines", *columns), key=lambda row: row[0]):
        key = [(part or "").strip() for part in key]
        text = "|".join(["CR", *key])
        award = "CR-ADJ-AWARD-" + hashlib.sha256(text.encode()).hexdigest()[:12].upper()
        lines[award] = (key[2], local if (local or "").strip() else original)
    groups = defaultdict(list)
    for a in relational_awards(spark, data_dir(folder)).collect():
        product, raw = lines[a.award_id]
        if a.awarded_amount and a.awarded_amount > 0 and (a.currency_code or "").strip() and product:
            groups[product, a.currency_code.strip().upper()].append((a.awarded_amount, a.award_id, raw))
    wanted = Counter()
    for (product, currency), awards in groups.items():
        middle, double = (statistics.median(kind(amount) for amount, _, _ in awards) for kind in (Decimal, float))
        for amount, award, raw in awards if len(awards) >= peers else []:
            if amount >= factor * middle or factor * amount <= middle:
                wanted[award, product, currency, amount, raw, round(double, 9), round(float(amount) / double, 9), len(awards)] += 1
    assert found(findings.suspect_amounts(spark, data_dir(folder), factor, peers)) == wanted and wanted


@FOLDERS
@pytest.mark.parametrize("days,similarity", [(180, 0.6), (700, 0.3)])
def test_retendered_processes(spark, folder, days, similarity):
    mart = mart_for(spark, data_dir(folder))
    buyers = {}
    for m in sorted(mart.buyer_mentions.collect(), key=lambda m: m.buyer_pos):
        buyers.setdefault(m.process_id, m.source_id or m.name_normalised)
    rows = [(p.publication_date, p.process_id, p.process_status, (p.country_code, buyers[p.process_id]), set(words(p.title)))
            for p in mart.processes.collect() if p.publication_date and buyers.get(p.process_id) and words(p.title)]
    wanted = Counter()
    for at, process, status, buyer, title in rows:
        if status in ("DESERTED", "CANCELLED"):
            later = [r for r in rows if r[3] == buyer and r[0] > at and (r[0].date() - at.date()).days <= days and alike(title, r[4]) >= similarity]
            retry = min(later, key=lambda r: r[:2], default=None)
            wanted[process, buyer[0], status, at, *((retry[1], retry[2], (retry[0].date() - at.date()).days) if retry else (None,) * 3)] += 1
    got = found(findings.retendered_processes(spark, data_dir(folder), days, similarity))
    assert got == wanted and wanted
    assert days == 180 or any(row[4] for row in got)


def test_similar_titles(spark):
    titles = ["a b c", "a b", "a b c d e", "c", "x y", "a b d e", "b", "d e a"]
    rows = [(buyer, title, title != "c") for buyer in ("one", "two") for title in titles]
    df = spark.createDataFrame(rows, "buyer string, title string, asked boolean")
    for least in (0.2, 0.5, 0.6, 1.0):
        wanted = Counter((buyer, a, b) for buyer in ("one", "two") for a in titles for b in titles
                         if a != "c" and alike(set(a.split()), set(b.split())) >= least)
        assert found(similar_titles(df, ["buyer"], least, Workspace(spark, "test"))) == wanted


def walk(path: str, value, seen: dict) -> None:
    if path:
        seen[path].append(value)
    if isinstance(value, dict):
        for name, inside in value.items():
            walk(f"{path}.{name}" if path else name, inside, seen)
    if isinstance(value, list):
        for inside in value:
            walk(path + "[]", inside, seen)


KINDS = {bool: "boolean", list: "list", dict: "object", str: "text", Decimal: "number"}


@FOLDERS
def test_profile_sources(spark, folder):
    wanted = {}
    for table in ("award_lines", "notices", "institutions", "supplier_registry"):
        fields = [c for c in spark.read.parquet(f"{data_dir(folder)}/{table}.parquet").columns if c not in ("period", "row_pos")]
        for name, values in zip(fields, zip(*landed(folder, table, *fields))):
            wanted[table, name] = list(values)
    paths = defaultdict(list)
    for record, in landed(folder, "release_records", "record"):
        value = json.loads(record, parse_int=Decimal, parse_float=Decimal) if record else None
        if isinstance(value, dict):
            walk("", value, paths)
    wanted |= {("release_records", path): values for path, values in paths.items()}
    got = {(r.dataset, r.field): tuple(r)[2:] for r in profiles.profile_sources(spark, data_dir(folder)).collect()}
    assert got.keys() == wanted.keys()
    for field, values in wanted.items():
        filled = [v for v in values if v is not None and not (isinstance(v, str) and not v.strip())]
        plain = {(type(v), v) for v in filled if not isinstance(v, dict | list)}
        longest = max((len(v) for v in filled if isinstance(v, str)), default=None)
        assert got[field] == (sorted({KINDS[type(v)] for v in filled}), len(values), len(filled), len(plain), longest), field


def test_fields_of_odd_records():
    record = '{"a": [[1, 1.0, 10e-1, "1", true], {}], "b": {"c": " ", "": null}, "d": "\\ud800", "e": 123456789012345678901234567890123}'
    seen = Counter(profiles.json_fields(record))
    assert seen["a[][]", "number", "1e0", None] == 3 and seen["a[][]", "text", "1", 1] == 1 and seen["a[]", "object", None, None] == 1
    assert seen["b.c", None, None, None] == 1 and seen["b.", None, None, None] == 1 and seen["d", "text", "\ud800", 1] == 1
    assert not [*profiles.json_fields("[1]"), *profiles.json_fields("{"), *profiles.json_fields(None), *profiles.json_fields('{"a": NaN}')]
