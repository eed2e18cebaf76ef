"""Saved HTML listing pages to result rows.

A listing page shows one table row per procurement process: a heading cell
(procedure type and number), a detail cell (labelled free text) and a
"Más Datos" link to the detail page. Extraction walks each page's element
tree with the standard-library HTML parser inside `mapInPandas`, so pages
are spread over tasks and only two text cells per row leave Python; all
field parsing then happens in Spark expressions (`operators.listing`).
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark import cloudpickle

# Python helpers of this module run inside executor tasks; ship them with
# the task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = "page_id long, row_index int, heading_text string, detail_text string"

# Link text that marks a result row: "Más Datos", with or without accent.
_LINK_TEXT = re.compile("M[aá]s Datos")


class _TableRow:
    """An open or finished table row: the text nodes of each of its cells."""

    def __init__(self) -> None:
        self.cells: list[list[str]] = []
        self.in_cell = False


class _ResultReader(HTMLParser):
    """Keeps the table rows that are open while it reads, and notes for each
    result link which rows surround it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_TableRow | None] = []  # None marks the start of a table
        self.found: list[list[_TableRow]] = []
        self._link: list[str] | None = None

    def _leave_row(self) -> None:
        if self.open and self.open[-1] is not None:
            self.open.pop()

    def _leave_link(self) -> None:
        if self._link is not None and _LINK_TEXT.search(" ".join("".join(self._link).split())):
            self.found.append([row for row in reversed(self.open) if row is not None])
        self._link = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.open.append(None)
        elif tag == "tr":
            self._leave_row()
            self.open.append(_TableRow())
        elif tag == "td" and self.open and self.open[-1] is not None:
            self.open[-1].cells.append([])
            self.open[-1].in_cell = True
        elif tag == "a":
            self._leave_link()
            self._link = []

    def handle_endtag(self, tag):
        if tag == "a":
            self._leave_link()
        elif tag == "td" and self.open and self.open[-1] is not None:
            self.open[-1].in_cell = False
        elif tag == "tr":
            self._leave_row()
        elif tag == "table" and None in self.open:
            self._leave_row()
            self.open.pop()

    def handle_data(self, data):
        if self._link is not None:
            self._link.append(data)
        for row in self.open:
            if row is not None and row.in_cell and data.strip():
                row.cells[-1].append(data.strip())


def page_rows(html: str | None) -> list[tuple[str, str]]:
    """(heading text, detail text) of each result row of one page, in link
    order. The whole text of a result link contains the link label; its row is
    the innermost one around it that has two cells of its own."""
    reader = _ResultReader()
    reader.feed(html or "")
    reader.close()
    rows = (next((row for row in around if len(row.cells) > 1), None) for around in reader.found)
    return [(" ".join(row.cells[0]), " ".join(row.cells[1])) for row in rows if row is not None]


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        recs = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for i, (head, detail) in enumerate(page_rows(html), start=1):
                recs.append((page_id, i, head, detail))
        yield pd.DataFrame.from_records(recs, columns=["page_id", "row_index", "heading_text", "detail_text"])


def extract_listing_rows(pages: DataFrame) -> DataFrame:
    """Result rows of saved listing pages: (page_id, row_index, heading_text,
    detail_text). Pages without result rows give nothing."""
    return pages.select("page_id", "html").mapInPandas(_extract, ROW_SCHEMA)
