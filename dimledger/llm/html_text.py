"""Extract all visible text from web pages, preserving the rendered layout.

Blocks start on a new line. Paragraphs, headings, lists and tables are surrounded by blank lines. List
items get a marker and a hanging indent, and table cells are padded into columns. Navigation and other
visible boilerplate are retained.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.functions.columns import columns
from dimledger.llm.documents import map_texts
from dimledger.llm.html_markers import list_marker
from dimledger.llm.html_style import Styles
from dimledger.llm.html_tree import (
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    HtmlTree,
)

# Cap column offsets so that one oversized cell cannot inflate the padding of every row.
MAX_TABLE_WIDTH = 200

_MARGIN_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLUMN_GAP = 2
_MAX_COLSPAN = 1000
_MAX_ROWSPAN = 65534
# The Unicode categories of combining marks and of format characters such as the soft hyphen.
_ZERO_WIDTH = frozenset({"Mn", "Me", "Cf"})
_COLLAPSIBLE = re.compile(r"[\t\n\f ]{2,}|[\t\n\f]")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, carry: Sequence[str] = ("page_id",)) -> DataFrame:
    """Return the `carry` columns plus the `title` and visible `text` extracted from `html`, without a shuffle.

    The title is null if missing, and null or empty HTML yields empty text. Malformed markup never raises
    an error. Duplicate rows and null IDs are preserved, other columns are ignored, and empty input
    produces an empty result.
    """

    def render_chunk(html_chunk: pa.Array) -> list[pa.Array]:
        return [
            pa.array(values, pa.string())
            for values in zip(*map(render, html_chunk.to_pylist()), strict=True)
        ]

    html_df = pages.select(*columns(carry), F.coalesce("html", F.lit("")).alias("text"))
    return map_texts(html_df, render_chunk, "title string, text string")


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    tree = HtmlTree(html)
    lines = _render_lines(tree.root.children, _Context(Styles(tree.sheets)))
    return tree.title and _COLLAPSIBLE.sub(" ", tree.title).strip(), "\n".join(lines)


class _Context(NamedTuple):
    """Rendering state inherited from an element's ancestors."""

    styles: Styles
    visible: bool = True
    white_space: str = "normal"
    in_list: bool = False

    def under(self, style: dict[str, str]) -> "_Context":
        context = self
        if style.get("visibility") in ("collapse", "hidden", "visible"):
            context = context._replace(visible=style["visibility"] == "visible")
        if style.get("white-space", "inherit") != "inherit":
            context = context._replace(white_space=style["white-space"])
        return context


class _TextFlow:
    """A line buffer that collapses spaces and blank lines by deferring them until more text is added."""

    def __init__(self) -> None:
        self._lines: list[list[str]] = [[]]
        self._owed_breaks = 0
        self._owes_space = False

    def set_off(self, n_breaks: int) -> None:
        self._owed_breaks = max(self._owed_breaks, n_breaks)

    def add_words(self, text: str) -> None:
        text = _COLLAPSIBLE.sub(" ", text)
        self._owes_space |= text.startswith(" ")
        if words := text.strip(" "):
            self.add_lines([words])
            self._owes_space = text.endswith(" ")

    def add_lines(self, lines: Sequence[str]) -> None:
        """Append lines verbatim, with the first continuing the current line."""
        if not lines:
            return
        while any(self._lines[max(len(self._lines) - self._owed_breaks, 0) :]):
            self._lines.append([])
        if lines[0]:
            self._lines[-1].append(
                " " + lines[0] if self._owes_space and self._lines[-1] else lines[0]
            )
        self._lines.extend([line] if line else [] for line in lines[1:])
        self._owed_breaks, self._owes_space = 0, False

    def lines(self) -> list[str]:
        text = "\n".join("".join(line).rstrip(" ") for line in self._lines).strip("\n")
        return text.split("\n") if text else []


def _render_lines(nodes: Sequence[Element | str], context: _Context) -> list[str]:
    flow = _TextFlow()
    for node in nodes:
        _place(node, flow, context)
    return flow.lines()


def _render_text(text: str, flow: _TextFlow, context: _Context) -> None:
    if not context.visible:
        flow.add_words(" ")
    elif context.white_space in ("break-spaces", "pre", "pre-wrap"):
        flow.add_lines(text.split("\n"))
    else:
        first_line, *remaining_lines = (
            text.split("\n") if context.white_space == "pre-line" else [text]
        )
        flow.add_words(first_line)
        for line in remaining_lines:
            flow.add_lines(["", ""])
            flow.add_words(line)


def _place(
    node: Element | str, flow: _TextFlow, context: _Context, marker: str = "- "
) -> None:
    if isinstance(node, str):
        _render_text(node, flow, context)
        return
    style = context.styles.of(node)
    display = style.get("display", "inline")
    if display == "none":
        return
    context = context.under(style)
    is_inline = display.startswith(("inline", "contents")) and node.tag != "table"
    has_margin = node.tag in _MARGIN_TAGS and not (
        node.tag in LISTS and context.in_list
    )
    n_breaks = 0 if is_inline else 1 + has_margin

    flow.set_off(n_breaks)
    if node.tag == "br":
        flow.add_lines(["", ""])
    elif node.tag == "table":
        flow.add_lines(_render_table(node, context))
    elif not is_inline and (node.tag == "li" or node.tag in _INDENTS):
        prefix = _INDENTS.get(node.tag, marker)
        lines = _render_lines(node.children, context)
        flow.add_lines(
            [
                line and (" " * len(prefix) if i else prefix) + line
                for i, line in enumerate(lines)
            ]
        )
    elif node.tag in LISTS:
        for child, item_marker in _iter_children_with_markers(node, context.styles):
            _place(child, flow, context._replace(in_list=True), item_marker)
            flow.add_words(" ")
    else:
        is_collapsed = node.tag == "details" and "open" not in node.attributes
        for child in node.children:
            if not is_collapsed or _get_tag(child) == "summary":
                _place(child, flow, context)
    flow.set_off(n_breaks)


def _iter_children_with_markers(
    list_node: Element, styles: Styles
) -> Iterator[tuple[Element | str, str]]:
    """Yield each child of a list with the marker to use if it is a list item."""
    child_styles = [
        styles.of(child) if _get_tag(child) == "li" else {"display": "none"}
        for child in list_node.children
    ]
    item_mask = [style["display"] != "none" for style in child_styles]
    inherited = styles.of(list_node).get("list-style", "")
    step = -1 if "reversed" in list_node.attributes else 1
    number = (
        _parse_int_attribute(list_node, "start", sum(item_mask) if step < 0 else 1)
        - step
    )
    for child, style, is_item in zip(
        list_node.children, child_styles, item_mask, strict=True
    ):
        number = (
            _parse_int_attribute(child, "value", number + step) if is_item else number
        )
        yield child, list_marker(
            style.get("list-style", inherited), number, is_ordered=list_node.tag == "ol"
        )


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]
    align: str | None


def _render_table(table: Element, context: _Context) -> list[str]:
    """Render the caption and any other content outside cells, followed by the rows in aligned columns."""
    extra_nodes: list[Element | str] = []
    rows: list[list[_Cell]] = []
    # Track rowspans per row group: map each cell's start column to its exclusive (end row, end column).
    spans_by_group: dict[Element, dict[int, tuple[int, int]]] = {}
    for row_index, (row, _, row_context) in enumerate(
        _iter_table_parts(table, {"tr"}, context, extra_nodes)
    ):
        column, cells, spans = 0, [], spans_by_group.setdefault(row.parent, {})
        for cell, style, cell_context in _iter_table_parts(
            row, CELLS, row_context, extra_nodes
        ):
            while column in spans and spans[column][0] > row_index:
                column = spans[column][1]
            end = column + min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
            )
            spans[column] = (
                row_index + (_parse_int_attribute(cell, "rowspan", 1) or _MAX_ROWSPAN),
                end,
            )
            cells.append(
                _Cell(
                    column,
                    end,
                    _render_lines(cell.children, cell_context),
                    style.get("text-align"),
                )
            )
            column = end
        rows.append(cells)
    offsets = _compute_column_offsets([cell for cells in rows for cell in cells])
    return [
        *_render_lines(extra_nodes, context),
        *(line for cells in rows for line in _render_row(cells, offsets)),
    ]


def _iter_table_parts(
    parent: Element,
    tags: set[str] | frozenset[str],
    context: _Context,
    extra_nodes: list[Element | str],
) -> Iterator[tuple[Element, dict[str, str], _Context]]:
    """Yield displayed rows or cells with their style and context. Append other children to `extra_nodes`."""
    for child in sorted(
        parent.children,
        key=lambda child: {"thead": -1, "tfoot": 1}.get(_get_tag(child), 0),
    ):
        if _get_tag(child) not in tags and _get_tag(child) not in ROW_GROUPS:
            extra_nodes.append(child)
        elif (style := context.styles.of(child)).get("display") == "none":
            continue
        elif child.tag in tags:
            yield child, style, context.under(style)
        else:
            yield from _iter_table_parts(child, tags, context.under(style), extra_nodes)


def _compute_column_offsets(cells: Sequence[_Cell]) -> dict[int, int]:
    """Return the smallest offset for each column boundary that fits all preceding cells, up to MAX_TABLE_WIDTH."""
    cells_by_end: dict[int, list[_Cell]] = {
        edge: [] for cell in cells for edge in (cell.first_column, cell.end_column)
    }
    for cell in cells:
        if cell.lines:
            cells_by_end[cell.end_column].append(cell)
    offsets, position = {}, 0
    for edge in sorted(cells_by_end):
        min_offsets = (
            offsets[cell.first_column]
            + max(map(_display_width, cell.lines))
            + _COLUMN_GAP
            for cell in cells_by_end[edge]
        )
        position = offsets[edge] = min(max([position, *min_offsets]), MAX_TABLE_WIDTH)
    return offsets


def _render_row(cells: Sequence[_Cell], offsets: dict[int, int]) -> list[str]:
    height = max((len(cell.lines) for cell in cells), default=0)
    line_parts = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in cells:
        left = offsets[cell.first_column]
        for i, line in enumerate(cell.lines):
            free_width = max(
                offsets[cell.end_column] - _COLUMN_GAP - left - _display_width(line), 0
            )
            target_offset = left + {"right": free_width, "center": free_width // 2}.get(
                cell.align, 0
            )
            padding = max(
                target_offset - line_widths[i], _COLUMN_GAP if line_widths[i] else 0
            )
            line_parts[i].append(" " * padding + line)
            line_widths[i] += padding + _display_width(line)
    return ["".join(line) for line in line_parts]


def _display_width(text: str) -> int:
    """Return the monospace width, counting wide East Asian characters as two and zero-width ones as zero."""
    if text.isascii():
        return len(text)
    spacing_chars = (
        char for char in text if unicodedata.category(char) not in _ZERO_WIDTH
    )
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF") for char in spacing_chars
    )


def _get_tag(node: Element | str) -> str | None:
    return None if isinstance(node, str) else node.tag


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
