"""Mart reports recomputed in plain Python from the written mart tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from tendermart.plans import reports
from tendermart.plans.warehouse import mart_for
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _money_awards(m):
    return [a for a in m.awards.collect()
            if a.awarded_amount is not None and a.currency_code is not None and a.currency_code.strip()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_awarded_spend(spark, folder):
    base = data_dir(folder)
    m = mart_for(spark, base)
    total, ids = defaultdict(Decimal), defaultdict(set)
    for a in _money_awards(m):
        if a.award_date is None:
            continue
        k = (a.country_code, a.currency_code.upper(), a.award_date.strftime("%Y-%m"))
        total[k] += a.awarded_amount
        ids[k].add(a.award_id)
    got = {(r.country_code, r.currency_code, r.month): (r.total_awarded, r.award_count)
           for r in reports.monthly_awarded_spend(spark, base).collect()}
    assert got == {k: (total[k], len(ids[k])) for k in total}


@pytest.mark.parametrize("folder", FOLDERS)
def test_supplier_concentration(spark, folder):
    base = data_dir(folder)
    m = mart_for(spark, base)
    bkey = {r.entity_id: r.entity_key for r in m.buyers.collect()}
    skey = {r.entity_id: r.entity_key for r in m.suppliers.collect()}
    buyers_of = defaultdict(set)
    for r in m.process_buyers.collect():
        buyers_of[r.process_id].add(bkey[r.buyer_id])
    sups_of = defaultdict(set)
    for r in m.award_suppliers.collect():
        sups_of[r.award_id].add(skey[r.supplier_id])
    awards = {a.award_id: a for a in _money_awards(m)}
    total, per_sup = defaultdict(Decimal), defaultdict(Decimal)
    for aid, a in awards.items():
        for b in buyers_of.get(a.process_id, ()):
            total[(b, a.currency_code)] += a.awarded_amount
            for s in sups_of.get(aid, ()):
                per_sup[(b, a.currency_code, s)] += a.awarded_amount
    want = {}
    for (b, cur), t in total.items():
        cands = [(-v, s) for (bb, cc, s), v in per_sup.items() if (bb, cc) == (b, cur)]
        top = min(cands) if cands else None
        share = None if top is None or t == 0 else float(-top[0] / t)
        want[(b, cur)] = (t, top[1] if top else None, share)
    got = {(r.buyer_key, r.currency_code): (r.total, r.top_supplier_key, r.top_share)
           for r in reports.supplier_concentration(spark, base).collect()}
    assert got.keys() == want.keys()
    for k, (t, s, share) in want.items():
        assert got[k][:2] == (t, s), k
        assert (got[k][2] is None) == (share is None) and (share is None or abs(got[k][2] - share) < 1e-12), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_coverage_process_stats(spark, folder):
    base = data_dir(folder)
    m = mart_for(spark, base)
    groups = defaultdict(list)
    for p in m.processes.collect():
        groups[(p.country_code, p.source_system)].append(p)
    want = {}
    for k, ps in groups.items():
        dates = [p.publication_date for p in ps if p.publication_date is not None]
        want[k] = (len(ps), min(dates).date() if dates else None, max(dates).date() if dates else None,
                   sum(p.data_quality_status == "COMPLETE" for p in ps),
                   sum(p.data_quality_status == "PARTIAL" for p in ps), len(ps) - len(dates))
    got = {(r.country_code, r.source_system): (r.process_count, r.first_publication_date, r.last_publication_date,
                                               r.complete_count, r.partial_count, r.undated_count)
           for r in reports.coverage_process_stats(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_spend_ranking_totals(spark, folder):
    base = data_dir(folder)
    m = mart_for(spark, base)
    bkey = {r.entity_id: r.entity_key for r in m.buyers.collect()}
    skey = {r.entity_id: r.entity_key for r in m.suppliers.collect()}
    parties = defaultdict(set)
    awards = {a.award_id: a for a in _money_awards(m)}
    by_process = defaultdict(list)
    for a in awards.values():
        by_process[a.process_id].append(a.award_id)
    for r in m.process_buyers.collect():
        for aid in by_process.get(r.process_id, ()):
            parties[aid].add(("BUYER", bkey[r.buyer_id]))
    for r in m.award_suppliers.collect():
        if r.award_id in awards:
            parties[r.award_id].add(("SUPPLIER", skey[r.supplier_id]))
    total, count = defaultdict(Decimal), defaultdict(int)
    for aid, ps in parties.items():
        for kind, key in ps:
            k = (kind, key, awards[aid].currency_code)
            total[k] += awards[aid].awarded_amount
            count[k] += 1
    got = {(r.party_kind, r.entity_key, r.currency_code): (r.total_awarded, r.award_count)
           for r in reports.spend_ranking(spark, base).collect()}
    assert got == {k: (total[k], count[k]) for k in total}


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_keeps_the_latest_candidate_and_its_children(spark, folder):
    base = data_dir(folder)
    m = mart_for(spark, base, monthly=True)
    best = {}
    for c in m.candidates.select("process_id", "cand_id", "period", "_ord", "process_status", "title",
                                 "estimated_amount", "data_quality_status").collect():
        k = (c.period, tuple(c._ord))
        if c.process_id not in best or best[c.process_id][0] < k:
            best[c.process_id] = (k, c)
    got = {r.process_id: tuple(r) for r in reports.upsert_processes(spark, base).collect()}
    want = {pid: (pid, c.period, c.process_status, c.title, c.estimated_amount, c.data_quality_status)
            for pid, (_, c) in best.items()}
    assert got == want
    winners = {c.cand_id for _, c in best.values()}
    items = defaultdict(set)
    for i in m.canon.items.select("cand_id", "process_id", "item_id").collect():
        if i.cand_id in winners:
            items[i.process_id].add(i.item_id)
    counts = {(r.process_id, r.child_kind): r.child_count for r in reports.replace_children(spark, base).collect()}
    for pid in best:
        assert counts[(pid, "ITEM")] == len(items.get(pid, ())), pid


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_suppliers_within_bounds(spark, folder):
    from tendermart.functions.columns import parse_relational_time
    from tendermart.sources.tables import read_table
    from pyspark.sql import functions as F

    base = data_dir(folder)
    lines = read_table(spark, base, "award_lines").select(
        "nro_sicop", "cedula", "cedula_proveedor", F.year(parse_relational_time("fecha_adjud_firme")).alias("y"))
    exact = defaultdict(set)
    for r in lines.collect():
        k, b, s = (x.strip() if x else None for x in (r.nro_sicop, r.cedula, r.cedula_proveedor))
        if k and b and s:
            exact[(b, r.y)].add(s)
    got = {(r.buyer_tax_id, r.award_year): r.approx_suppliers
           for r in reports.approx_distinct_suppliers(spark, base).collect()}
    assert got.keys() == exact.keys()
    for k, sups in exact.items():
        if len(sups) < 100:
            assert got[k] == len(sups), k
        else:
            assert abs(got[k] - len(sups)) <= 0.05 * len(sups), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_coverage_party_counts(spark, folder):
    base = data_dir(folder)
    m = mart_for(spark, base)
    src = {p.process_id: (p.country_code, p.source_system) for p in m.processes.collect()}
    award_src = {a.award_id: src[a.process_id] for a in m.awards.collect() if a.process_id in src}
    buyers, suppliers = defaultdict(set), defaultdict(set)
    for r in m.process_buyers.collect():
        if r.process_id in src:
            buyers[src[r.process_id]].add(r.buyer_id)
    for r in m.award_suppliers.collect():
        if r.award_id in award_src:
            suppliers[award_src[r.award_id]].add(r.supplier_id)
    want = {k: (len(buyers[k]), len(suppliers[k])) for k in set(src.values())}
    got = {(r.country_code, r.source_system): (r.buyer_count, r.supplier_count)
           for r in reports.coverage_party_counts(spark, base).collect()}
    assert got == want
