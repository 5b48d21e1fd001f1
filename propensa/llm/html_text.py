"""HTML-to-text extraction that renders pages like a text-mode browser."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.frames import clean_text_col
from propensa.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
    parse_page,
)

# Wider cells are not truncated, but other cells in the column are only padded to this width.
MAX_COLUMN_WIDTH = 60
MAX_SPAN = 100

_SPACES = re.compile(r"[ \t\n\f]+")


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace each page's HTML with its ``title`` and visible ``text``.

    Blocks start on a new line, and paragraphs, headings, lists and tables are separated by a blank
    line. List items get a bullet or number, table cells are aligned in columns, and preformatted
    text keeps its whitespace. Navigation and footers are visible, so they are kept. Scripts,
    comments and content hidden by an attribute or inline style are dropped. Stylesheets are not
    applied.

    Null or empty HTML produces two empty strings. Malformed markup is repaired, and pages are
    never truncated, regardless of length or depth. All rows are preserved, including duplicates.
    Other columns are kept, but existing ``title`` and ``text`` columns are overwritten. Empty input
    produces empty output.
    """
    page = F.arrow_udf(_render_pages, "title string, text string")(
        clean_text_col(html_col)
    )
    extracted = pages.withColumns({"title": page["title"], "text": page["text"]})
    return (
        extracted if html_col.lower() in ("title", "text") else extracted.drop(html_col)
    )


def render_page(html: str) -> tuple[str, str]:
    """Return the title and visible text of a page."""
    root, title = parse_page(html)
    return title, "\n".join(_render_lines(root.children))


def _render_pages(pages: pa.Array) -> pa.Array:
    result_type = pa.struct({"title": pa.string(), "text": pa.string()})
    return pa.array([render_page(html.as_py()) for html in pages], result_type)


def _render_lines(
    nodes: list[Element | str], verbatim: bool = False, in_item: bool = False
) -> list[str]:
    builder = _LineBuilder(verbatim, in_item)
    builder.add_all(nodes)
    builder.end_line()
    return builder.lines


class _LineBuilder:
    """Accumulates inline text into lines, collapsing consecutive gaps into one blank line."""

    def __init__(self, verbatim: bool, in_item: bool) -> None:
        self.lines: list[str] = []
        self._verbatim, self._in_item = verbatim, in_item
        self._inline: list[str] = []
        self._wants_gap = False
        self._next_number: int | None = None

    def add_all(self, nodes: list[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._inline.append(node)
            elif node.tag == "br" and self._verbatim:
                self._inline.append("\n")
            elif node.tag == "br":
                self._wants_gap = not self.end_line()
            elif _is_block(node):
                self._add_block(node)
            else:
                self.add_all(node.children)

    def end_line(self) -> bool:
        """Flush the current line and return whether it was non-blank."""
        text, self._inline = "".join(self._inline), []
        if not text.strip():
            return False
        text = text.strip("\n") if self._verbatim else _SPACES.sub(" ", text).strip(" ")
        self._add_lines(text.replace("\xa0", " ").split("\n"))
        return True

    def _add_block(self, block: Element) -> None:
        is_spaced = block.tag in SPACED_BLOCK_TAGS and not (
            self._in_item and block.tag in LIST_TAGS
        )
        self.end_line()
        self._wants_gap |= is_spaced
        if block.tag in ("pre", "textarea") or block.style.get(
            "white-space", ""
        ).startswith("pre"):
            self._add_lines(_render_lines(block.children, verbatim=True))
        elif block.tag == "table":
            self._add_lines(_table(block))
        elif block.tag == "li":
            self._add_lines(
                _render_lines(block.children, self._verbatim, True), self._marker(block)
            )
        elif block.tag in ("blockquote", "dd"):
            self._add_lines(_render_lines(block.children, self._verbatim), "  ")
        elif block.tag in LIST_TAGS:
            outer_number = self._next_number
            self._next_number = (
                _parse_int_attribute(block, "start", 1) if block.tag == "ol" else None
            )
            self.add_all(block.children)
            self._next_number = outer_number
        else:
            self.add_all(block.children)
        self.end_line()
        self._wants_gap |= is_spaced

    def _marker(self, item: Element) -> str:
        if self._next_number is None:
            return "* "
        number = _parse_int_attribute(item, "value", self._next_number)
        self._next_number = number + 1
        return f"{number}. "

    def _add_lines(self, lines: list[str], marker: str = "") -> None:
        """Append lines, prefixing the first with ``marker`` and indenting the rest to match."""
        for line in lines:
            if self._wants_gap and self.lines:
                self.lines.append("")
            self.lines.append((marker + line).rstrip())
            self._wants_gap, marker = False, " " * len(marker)


def _is_block(element: Element) -> bool:
    if display := element.style.get("display"):
        return not display.startswith(("inline", "contents"))
    return element.tag in BLOCK_TAGS or element.tag in ("option", "textarea")


def _table(table: Element) -> list[str]:
    """Render a table's caption and other non-cell content, followed by its aligned rows."""
    non_cell_nodes: list[Element | str] = []
    grid = _build_table_grid(
        [
            list(_iter_table_parts(row, CELL_TAGS, non_cell_nodes))
            for row in _iter_table_parts(table, {"tr"}, non_cell_nodes)
        ]
    )
    widths: dict[int, int] = {}
    for row in grid:
        for column, cell in enumerate(row):
            width = min(MAX_COLUMN_WIDTH, max(map(_display_width, cell), default=0))
            widths[column] = max(widths.get(column, 0), width)

    lines = _render_lines(non_cell_nodes)
    for row in grid:
        for line_cells in zip_longest(*row, fillvalue=""):
            visible_cells = (
                (text, widths[i])
                for i, text in enumerate(line_cells)
                if text or widths[i]
            )
            lines.append(
                "  ".join(
                    text + " " * (width - _display_width(text))
                    for text, width in visible_cells
                )
            )
    return lines


def _iter_table_parts(
    parent: Element, tags: set[str], non_cell_nodes: list[Element | str]
) -> Iterator[Element]:
    """Yield a table's rows or a row's cells, including those nested in row groups or forms."""
    for child in parent.children:
        if isinstance(child, Element) and child.tag in tags:
            yield child
        elif (
            isinstance(child, str)
            or child.tag in SPACED_BLOCK_TAGS
            or child.tag in ("caption", "br")
        ):
            non_cell_nodes.append(child)
        else:
            yield from _iter_table_parts(child, tags, non_cell_nodes)


def _build_table_grid(rows: list[list[Element]]) -> list[list[list[str]]]:
    """Return the rendered lines by row and column, leaving slots covered by a span empty."""
    grid, occupied_until = [], {}
    for row_index, cells in enumerate(rows):
        row: list[list[str]] = []
        for cell in cells:
            while occupied_until.get(len(row), 0) > row_index:
                row.append([])
            colspan = min(max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_SPAN)
            for column in range(len(row), len(row) + colspan):
                occupied_until[column] = row_index + min(
                    _parse_int_attribute(cell, "rowspan", 1), MAX_SPAN
                )
            row += [_render_lines(cell.children), *[[]] * (colspan - 1)]
        grid.append(row)
    return grid


def _display_width(text: str) -> int:
    """Return the width in terminal columns: two per wide character, zero per combining character."""
    if text.isascii():
        return len(text)
    base_characters = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in base_characters
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
