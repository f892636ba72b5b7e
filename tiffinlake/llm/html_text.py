"""Extract visible text from HTML, preserving paragraph breaks, list markers and table alignment."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tiffinlake.llm.batches import configure_workers
from tiffinlake.llm.html_tree import (
    BLOCK_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    PREFORMATTED_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse_html,
)

LINE_BREAKING_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"optgroup", "option", "textarea"}
BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "flow-root", "grid", "list-item", "table", "table-row"}
)
INDENTS = {"blockquote": "  ", "dd": "  "}
BULLET = "- "

# Content nested deeper than this is not indented further.
MAX_INDENT_LEVELS = 16

# Tables exceeding these limits are treated as layout tables, and their cells are stacked vertically.
MAX_COLUMNS = 64
MAX_CELL_WIDTH = 120
COLUMN_GAP = 2

COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def with_page_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add an `output` column with the visible text of the `html` column, preserving layout and boilerplate.

    Scripts, styles, the title, comments, and content hidden by an attribute or inline style are excluded. No shuffle
    is needed, so streaming DataFrames are supported.

    Each input row produces one output row, including duplicates. Null HTML returns null, and HTML with no visible
    text returns an empty string. Pages of any length or depth are rendered in full, and malformed HTML never raises.
    Other columns pass through unchanged, but an existing `output` column is overwritten. Empty input returns an
    empty result.
    """
    configure_workers(pages.sparkSession)
    render_udf = arrow_udf(_render_pages, "string")
    return pages.withColumn(output, render_udf(col(html).cast("string")))


def render_html(html: str) -> str:
    """Return the visible text of a single HTML page."""
    return "\n".join(_render_lines(parse_html(html)))


def _render_pages(pages: pa.Array) -> pa.Array:
    raw = pages.cast(pa.binary()).to_pylist()
    return pa.array(
        [
            None if page is None else render_html(page.decode(errors="replace"))
            for page in raw
        ],
        pa.string(),
    )


class _TextBuilder:
    """Accumulates output lines, deferring spaces, blank lines and list markers until text follows them."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.margins: list[str] = []
        self.lists: list[Iterator[str]] = []
        self.preformatted = False
        self._line: list[str] = []
        self._space_due = self._blank_due = False

    def write(self, text: str) -> None:
        if self.preformatted:
            self.write_lines(text.split("\n"))
            return
        text = COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space_due |= text.startswith(" ")
        self._put(text.strip(" "))
        self._space_due |= text.endswith(" ")

    def write_lines(self, lines: list[str]) -> None:
        for index, line in enumerate(lines):
            if index:
                self.break_line()
            self._put(line)

    def break_line(self) -> None:
        if self._line or self.lines:
            self.lines.append("".join(self._line).rstrip(" "))
        self._line = []

    def separate(self, blank_line: bool) -> None:
        if self._line:
            self.break_line()
        self._blank_due |= blank_line

    def _put(self, text: str) -> None:
        if not text:
            return
        if not self._line:
            if self._blank_due and self.lines and self.lines[-1]:
                self.lines.append("")
            self._line = self.margins[-MAX_INDENT_LEVELS:]
            self.margins[-MAX_INDENT_LEVELS:] = [
                " " * len(margin) for margin in self._line
            ]
        elif self._space_due:
            self._line.append(" ")
        self._line.append(text)
        self._space_due = self._blank_due = False


def _render_lines(root: Element) -> list[str]:
    """Render an element's content as lines, using an explicit stack to avoid Python's recursion limit."""
    builder = _TextBuilder()
    stack = [iter(root.children)]
    while stack:
        node = next(stack[-1], None)
        if node is None:
            stack.pop()
        elif isinstance(node, str):
            builder.write(node)
        elif node.tag == "br":
            builder.break_line()
        else:
            stack.append(
                _render_element(node, builder)
                if node.tag in LINE_BREAKING_TAGS or node.style
                else iter(node.children)
            )
    builder.separate(blank_line=False)
    while builder.lines and not builder.lines[-1]:
        builder.lines.pop()
    return builder.lines


def _render_element(element: Element, builder: _TextBuilder) -> Iterator[Element | str]:
    """Apply the element's formatting to `builder`, yield its content, then restore the previous formatting."""
    tag = element.tag
    display = element.style.get("display", "")
    is_block = display in BLOCK_DISPLAYS or (
        tag in LINE_BREAKING_TAGS and not display.startswith("inline")
    )
    needs_blank_line = tag in PARAGRAPH_TAGS and not (
        tag in LIST_TAGS and builder.lists
    )
    margin = INDENTS.get(tag)
    if tag == "li" and is_block:
        margin = next(builder.lists[-1], BULLET) if builder.lists else BULLET

    was_preformatted = builder.preformatted
    default_white_space = (
        "pre" if was_preformatted or tag in PREFORMATTED_TAGS else "normal"
    )
    builder.preformatted = element.style.get(
        "white-space", default_white_space
    ).startswith("pre")
    if is_block:
        builder.separate(needs_blank_line)
    if margin:
        builder.margins.append(margin)
    if tag in LIST_TAGS:
        builder.lists.append(
            _ordered_list_markers(element) if tag == "ol" else iter(())
        )

    yield from _render_table(element, builder) if tag == "table" else element.children

    if tag in LIST_TAGS:
        builder.lists.pop()
    if margin:
        builder.margins.pop()
    if is_block:
        builder.separate(needs_blank_line)
    builder.preformatted = was_preformatted


def _ordered_list_markers(ordered_list: Element) -> Iterator[str]:
    items = _find_children(ordered_list, {"li"})
    step = -1 if "reversed" in ordered_list.attributes else 1
    number = _get_int_attribute(ordered_list, "start", len(items) if step < 0 else 1)
    for item in items:
        number = _get_int_attribute(item, "value", number)
        yield f"{number}. "
        number += step


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]


def _render_table(table: Element, builder: _TextBuilder) -> Iterator[Element | str]:
    """Yield the caption and other non-row content, then render the rows as a grid, or stacked for layout tables."""
    rows = []
    for child in table.children:
        if isinstance(child, Element) and (
            child.tag == "tr" or child.tag in ROW_GROUP_TAGS
        ):
            rows += [child] if child.tag == "tr" else _find_children(child, {"tr"})
        else:
            yield child
    builder.separate(blank_line=False)
    grid = (
        None
        if table.holds_table or table.attributes.get("role") == "presentation"
        else _build_grid(rows)
    )
    if grid is None:
        yield from rows
    else:
        builder.write_lines(list(_format_grid(grid)))


def _build_grid(rows: list[Element]) -> list[list[_Cell]] | None:
    """Assign cells to columns, honoring colspan and rowspan. Return None if the table exceeds the width limits."""
    grid, occupied_until = [], {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell in _find_children(row, {"td", "th"}):
            while occupied_until.get(column, 0) > row_index:
                column += 1
            end, lines = column + max(
                1, _get_int_attribute(cell, "colspan", 1)
            ), _render_lines(cell)
            if end > MAX_COLUMNS or any(len(line) > MAX_CELL_WIDTH for line in lines):
                return None
            occupied_until |= dict.fromkeys(
                range(column, end),
                row_index + (_get_int_attribute(cell, "rowspan", 1) or len(rows)),
            )
            cells.append(_Cell(column, end, [line for line in lines if line]))
            column = end
        grid.append(cells)
    return grid


def _format_grid(grid: list[list[_Cell]]) -> Iterator[str]:
    offsets = [0] * (MAX_COLUMNS + 1)
    for cell in sorted(
        (cell for cells in grid for cell in cells if cell.lines),
        key=lambda cell: cell.end_column,
    ):
        end_offset = (
            offsets[cell.first_column]
            + max(map(_display_width, cell.lines))
            + COLUMN_GAP
        )
        if end_offset > offsets[cell.end_column]:
            offsets[cell.end_column :] = [end_offset] * (len(offsets) - cell.end_column)
    for cells in grid:
        for line_index in range(max((len(cell.lines) for cell in cells), default=0)):
            line = ""
            for cell in cells:
                if line_index < len(cell.lines):
                    line += (
                        " " * (offsets[cell.first_column] - _display_width(line))
                        + cell.lines[line_index]
                    )
            yield line


def _display_width(text: str) -> int:
    """Return the width of `text` in monospace columns."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "FW" else 1 for char in base_chars
    )


def _find_children(element: Element, tags: set[str]) -> list[Element]:
    return [
        child
        for child in element.children
        if isinstance(child, Element) and child.tag in tags
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
