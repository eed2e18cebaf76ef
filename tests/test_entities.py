"""Tiered entity resolution recomputed in plain Python from the mentions and
the registered entities, for buyers and suppliers."""

from __future__ import annotations

import pytest

from tendermart.plans.warehouse import mart_for
from tendermart.sources.tables import read_table
from tests.conftest import data_dir


def _clean(v):
    return v.strip() or None if isinstance(v, str) else v


def _known_registry(known_rows, kind):
    best = {}
    for e in known_rows:
        if e.entity_kind != kind:
            continue
        tax, src, name = _clean(e.tax_id), _clean(e.source_id), _clean(e.name_normalised)
        keys = [("tax", f"{e.country_code}|{tax}" if tax else None),
                ("source", f"{e.country_code}|{e.source_system}|{src}" if src else None),
                ("name", f"{e.country_code}|{name}" if name else None)]
        rank = (e.created_run, e.created_pos)
        for k in keys:
            if k[1] is not None and (k not in best or best[k][0] < rank):
                best[k] = (rank, str(e.entity_id))
    return {k: v[1] for k, v in best.items()}


def _resolve(mentions, registry):
    mentions = sorted(mentions, key=lambda m: tuple(m.ord))
    first = {}
    for m in mentions:
        first.setdefault((m.tier, m.probe_key), m)
    remaining = [m for k, m in first.items() if k not in registry]
    remaining.sort(key=lambda m: tuple(m.ord))
    creators = [m for m in remaining if m.tier == "tax"]
    src_block = {}
    for m in creators:
        if m.source_key_ is not None:
            src_block.setdefault(m.source_key_, tuple(m.ord))
    srcs = [m for m in remaining if m.tier == "source"
            and not (m.probe_key in src_block and src_block[m.probe_key] < tuple(m.ord))]
    name_block = {}
    for m in sorted(creators + srcs, key=lambda m: tuple(m.ord)):
        if m.name_key is not None:
            name_block.setdefault(m.name_key, tuple(m.ord))
    names = [m for m in remaining if m.tier == "name"
             and not (m.probe_key in name_block and name_block[m.probe_key] < tuple(m.ord))]
    new = {}
    for m in sorted(creators + srcs + names, key=lambda m: tuple(m.ord)):
        key = f"{m.tier}:{m.probe_key}"
        for k in (("tax", m.tax_key), ("source", m.source_key_), ("name", m.name_key)):
            if k[1] is not None:
                new[k] = key
    merged = dict(registry)
    merged.update(new)
    return {id(m): (merged.get((m.tier, m.probe_key)), (m.tier, m.probe_key) in new) for m in mentions}, mentions


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("kind", ["buyer", "supplier"])
def test_resolution_matches_python(spark, folder, kind):
    base = data_dir(folder)
    m = mart_for(spark, base)
    men = (m.buyer_mentions if kind == "buyer" else m.supplier_mentions).collect()
    registry = _known_registry(read_table(spark, base, "known_entities").collect(), kind)
    want, ordered = _resolve(men, registry)
    for row in ordered:
        key, created = want[id(row)]
        assert (row.entity_key, bool(row.created)) == (key, created), row
