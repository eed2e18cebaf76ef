"""Listing extraction and field parsing on a small hand-made page (made up
for the test: invented buyers, numbers and codes), with the odd shapes the
saved pages show: a heading without number, '#' as no reference code,
labels and link text without accents, a page with no result row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tendermart.operators.listing import listing_rows_parsed
from tendermart.sources.listings import extract_listing_rows
from tendermart.sources.tables import read_table
from tests.conftest import data_dir

PAGE = """<html><body><table>
<tr><th>Procedimiento</th><th>Detalle</th><th></th></tr>
<tr class="fila">
  <td>Concurso</td>
  <td><span>Estado: Publicado Código SIGAF: # Publicación: 17/10/2020 Cierre: 06/11/2020 3:28:00 PM
  Última Actualización: 08/11/2020 Alcaldía de Prueba Uno
 -  Construcción en sitio</span></td>
  <td><a href="/procesos/detalle?id=1">Más Datos</a></td>
</tr>
<tr class="fila">
  <td>LICITACION PUBLICA <b>182/2020</b></td>
  <td><span>Estado: VIGENTE  Codigo SIGAF: 2020-00000182 Publicacion: 19/10/2020 Cierre: 08/11/2020 10:49:00 AM
  Ultima Actualizacion: 13/11/2020 Alcaldía de Prueba Dos
 - mobiliario (86606529), seguridad (90972807) Ingeniería con instalación</span></td>
  <td><a href="/procesos/detalle?id=2">Mas Datos</a></td>
</tr>
</table></body></html>"""

EMPTY_PAGE = "<html><body><table><tr><th>Procedimiento</th></tr></table></body></html>"


def _pages(spark):
    fetched = dt.datetime(2024, 12, 1)
    return spark.createDataFrame(
        [(1, "https://listing.test/a", fetched, PAGE), (2, "https://listing.test/b", fetched, EMPTY_PAGE)],
        "page_id long, url string, fetched_at timestamp, html string")


def test_rows_are_anchored_on_the_detail_link(spark):
    rows = extract_listing_rows(_pages(spark)).orderBy("page_id", "row_index").collect()
    assert [(r.page_id, r.row_index) for r in rows] == [(1, 1), (1, 2)]
    assert rows[1].heading_text.split() == ["LICITACION", "PUBLICA", "182/2020"]


def test_fields_are_parsed_from_cell_text(spark):
    rows = listing_rows_parsed(extract_listing_rows(_pages(spark))).orderBy("row_index").collect()
    first, second = rows
    assert (first.procedure_type, first.procedure_number) == ("Concurso", None)
    assert (first.status, first.reference_code) == ("Publicado", None)
    assert first.publication_text == "17/10/2020"
    assert first.closing_text == "06/11/2020 3:28:00 PM"
    assert first.update_text == "08/11/2020"
    assert first.buyer == "Alcaldía de Prueba Uno"
    assert (first.categories, first.description) == (None, "Construcción en sitio")
    assert (second.procedure_type, second.procedure_number) == ("LICITACION PUBLICA", "182/2020")
    assert (second.status, second.reference_code) == ("VIGENTE", "2020-00000182")
    assert second.closing_text == "08/11/2020 10:49:00 AM"
    assert second.buyer == "Alcaldía de Prueba Dos"
    assert second.categories == "mobiliario (86606529); seguridad (90972807)"
    assert second.description == "Ingeniería con instalación"


def _regex_rows(html):
    """Result rows found by plain pattern matching: each table row holding a
    'Más Datos' link, its first two cells with tags removed."""
    import html as html_lib
    import re

    out = []
    for row in re.findall(r"<tr\b.*?</tr>", html or "", flags=re.S | re.I):
        if not re.search(r"<a\b[^>]*>\s*M[aá]s Datos\s*</a>", row, flags=re.I):
            continue
        cells = re.findall(r"<td\b[^>]*>(.*?)</td>", row, flags=re.S | re.I)
        if len(cells) < 2:
            continue
        text = [" ".join(html_lib.unescape(re.sub(r"<[^>]+>", " ", c)).split()) for c in cells[:2]]
        out.append(tuple(text))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extraction_matches_pattern_matching_on_saved_pages(spark, folder):
    pages = read_table(spark, data_dir(folder), "listing_pages")
    got = {}
    for r in extract_listing_rows(pages).collect():
        got[(r.page_id, r.row_index)] = (" ".join(r.heading_text.split()), " ".join(r.detail_text.split()))
    want = {}
    for p in pages.select("page_id", "html").collect():
        for i, row in enumerate(_regex_rows(p.html), start=1):
            want[(p.page_id, i)] = row
    assert got == want


_LABELS = r"(?:Estado|C[oó]digo SIGAF|Publicaci[oó]n|Cierre|[UÚ]ltima Actualizaci[oó]n):"
_WHEN = r"\d{1,2}/\d{1,2}/\d{4}(?: \d{1,2}:\d{2}(?::\d{2})? ?[AaPp]\.? ?[Mm]\.?)?"


def _py_fields(heading, detail):
    """The listing field rules written directly in Python."""
    import re

    head = " ".join(heading.split())
    m = re.search(r"^(.*?)\s*(\d+/\d{4})$", head)
    ptype, number = (m.group(1).strip() or None, m.group(2)) if m else (head or None, None)
    text = " ".join(detail.split())

    def between(start, stop):
        m = re.search(start + r"\s*(.*?)\s*(?=" + stop + r")", text)
        return m.group(1).strip() if m else None

    status = between(r"Estado:", r"C[oó]digo SIGAF:")
    ref = between(r"C[oó]digo SIGAF:", r"Publicaci[oó]n:")
    ref = None if ref in (None, "", "#") else ref

    def when(label):
        m = re.search(label + r"\s*(" + _WHEN + ")", text)
        return m.group(1).strip() if m else None

    upd = re.search(r"[UÚ]ltima Actualizaci[oó]n:\s*" + _WHEN + r"\s*(.*?)(?: - |$)", text)
    return (ptype, number, status or None, ref, when(r"Publicaci[oó]n:"), when(r"Cierre:"),
            when(r"[UÚ]ltima Actualizaci[oó]n:"), upd.group(1).strip() if upd else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fields_match_python_rules_on_saved_pages(spark, folder):
    rows = extract_listing_rows(read_table(spark, data_dir(folder), "listing_pages"))
    parsed = listing_rows_parsed(rows).collect()
    assert parsed
    for r in parsed:
        got = (r.procedure_type, r.procedure_number, r.status, r.reference_code, r.publication_text,
               r.closing_text, r.update_text, r.buyer)
        assert got == _py_fields(r.heading_text, r.detail_text), (r.heading_text, r.detail_text)


def _py_categories(detail, buyer_end_text):
    import re

    text = " ".join(detail.split())
    idx = text.find(" - ", text.find(buyer_end_text) if buyer_end_text else 0)
    if idx < 0:
        return None, None
    block = text[idx + 3:]
    parts = re.findall(r".*?\(\d{8}\)", block)
    if not parts:
        return None, block.strip() or None
    cats = [p.strip().lstrip(",").strip() for p in parts]
    rest = block[sum(len(p) for p in parts):].strip()
    return "; ".join(cats), rest or None


def _py_record_key(r):
    if r.reference_code:
        return r.reference_code
    parts = [r.procedure_type or "", r.procedure_number or "", (r.buyer or "")[:30]]
    return "-".join(parts).strip("-") or None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_categories_and_keys_match_python_rules(spark, folder):
    rows = extract_listing_rows(read_table(spark, data_dir(folder), "listing_pages"))
    for r in listing_rows_parsed(rows).collect():
        anchor = None
        if r.update_text:
            anchor = r.update_text
        assert (r.categories, r.description) == _py_categories(r.detail_text, anchor), r.detail_text
        assert r.record_key == _py_record_key(r), r


def _py_listing_time(text):
    import re

    if text is None:
        return None
    t = " ".join(text.split())
    try:
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t)
        if m:
            d, mo, y = map(int, m.groups())
            return dt.datetime(y, mo, d)
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)", t)
        if m:
            d, mo, y, h, mi, s = map(int, m.groups()[:6])
            if not 1 <= h <= 12:
                return None
            h = h % 12 + (12 if m.group(7) == "PM" else 0)
            return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_times_match_python_rules(spark, folder):
    from tendermart.plans.jobs import parse_listing_times

    rows = parse_listing_times(spark, data_dir(folder)).collect()
    assert rows
    for r in rows:
        got = r.parsed.replace(tzinfo=None) if r.parsed is not None else None
        assert got == _py_listing_time(r.raw_text), (r.raw_text, r.parsed)


def test_mapped_status_uses_the_source_map(spark):
    from tendermart.plans.jobs import mapped_status_job

    base = data_dir("sf0.01")
    cat = read_table(spark, base, "source_catalog").where("source_key = 'ni_listing'").first()
    table = {}
    for e in cat.status_map or []:
        table[" ".join((e.source_text or "").split()).lower()] = e.status
    for r in mapped_status_job(spark, base).collect():
        key = r.source_status.strip().lower() if r.source_status and r.source_status.strip() else None
        assert r.process_status == (table.get(key) if key is not None else None), r


def test_labels_are_searched_once_per_listing_row(spark):
    rows = spark.range(3).select(F.col("id").alias("page_id"), F.lit(1).alias("row_index"), F.col("id").cast("string").alias("heading_text"),
                                 F.concat(F.lit("Estado: "), F.col("id").cast("string")).alias("detail_text"))
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = listing_rows_parsed(rows)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("digo SIGAF|") == 2  # one search for the labels, one for the texts between them
