"""Parse possibly malformed HTML into a tree of the elements and text that a browser would display."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Element categories, as defined by the HTML standard's parsing rules and default style sheet.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p plaintext pre table xmp".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav search section summary".split()
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
FOREIGN_TAGS = ("math", "svg")
SCOPE_TAGS = ("caption", "table", "td", "template", "th")

# Maps each start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
IMPLIED_END_TAGS = {
    "a": (("a",), (*SCOPE_TAGS, "div", "li", "p")),
    "button": (("button",), SCOPE_TAGS),
    "dd": (("dd", "dt"), (*SCOPE_TAGS, "dl")),
    "dt": (("dd", "dt"), (*SCOPE_TAGS, "dl")),
    "li": (("li",), (*SCOPE_TAGS, *LIST_TAGS)),
    "optgroup": (("optgroup",), ("select",)),
    "option": (("option",), ("datalist", "select")),
    "rp": (("rp", "rt"), ("ruby",)),
    "rt": (("rp", "rt"), ("ruby",)),
}

# These tags do not affect layout. Ignoring <head> is safe because its valid children are never displayed.
IGNORED_TAGS = frozenset({"body", "colgroup", "head", "html"})

MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)"
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element. `children` contains only the elements and text nodes that are displayed."""

    tag: str
    attributes: dict[str, str]
    style: dict[str, str]
    children: list[Element | str] = field(default_factory=list)
    visible: bool = True
    holds_table: bool = False
    ended: bool = False


def parse_html(html: str) -> Element:
    """Parse `html` into a tree of its displayed content and return the root element."""
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    builder, position = _TreeBuilder(), 0
    while match := MARKUP_PATTERN.search(html, position):
        builder.text(_unescape(html[position : match.start()]))
        position = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in IGNORED_TAGS:
            continue
        if match["end"]:
            builder.end(tag)
        elif builder.start(tag, match["attributes"]):
            position += tag in PREFORMATTED_TAGS and html.startswith("\n", position)
            if tag in RAW_TEXT_TAGS:
                raw_text = html[
                    position : RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                ]
                builder.text(_unescape(raw_text) if tag == "textarea" else raw_text)
                position += len(raw_text)
    builder.text(_unescape(html[position:]))
    return builder.root


def _unescape(text: str) -> str:
    """Decode character references, truncating long numeric ones to avoid Python's integer conversion digit limit."""
    return unescape(NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Builds the tree by maintaining the stack of open elements and inferring omitted tags."""

    def __init__(self) -> None:
        self.root = Element("body", {}, {})
        self._open = [self.root]
        # Index the depths of open elements, by tag and for all block elements, to avoid scanning the stack.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

    def text(self, text: str) -> None:
        current = self._open[-1]
        if (
            text
            and current.visible
            and not (current.tag in TABLE_STRUCTURE_TAGS and text.isspace())
        ):
            self._attach(text)

    def start(self, tag: str, attribute_text: str = "") -> bool:
        """Handle a start tag, and return whether it leaves an element open."""
        if tag in TABLE_PART_TAGS:
            if not self._make_room_in_table(tag):
                return False
        elif tag in IMPLIED_END_TAGS:
            self._close_within(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close_within(("p",), SCOPE_TAGS)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._close_from(len(self._open) - 1)
            elif tag == "table":
                if self._open[-1].tag in TABLE_STRUCTURE_TAGS:
                    self.end("table")
                self._open[self._innermost(("table",))].holds_table = True

        element = self._create(tag, attribute_text)
        is_self_closing = attribute_text.endswith("/") and (
            tag in FOREIGN_TAGS or self._innermost(FOREIGN_TAGS)
        )
        if tag in VOID_TAGS or is_self_closing:
            return False
        self._depths[tag].append(len(self._open))
        if tag in BLOCK_TAGS:
            self._block_depths.append(len(self._open))
        self._open.append(element)
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br")
        elif tag == "template":
            self._close_within((tag,), ())
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close_within((tag,), ("table", "template"))
        elif tag in BLOCK_TAGS or tag in HIDDEN_TAGS or tag == "button":
            if (
                not self._close_within(
                    HEADING_TAGS if tag in HEADING_TAGS else (tag,), SCOPE_TAGS
                )
                and tag == "p"
            ):
                self._create("p", "")
        elif depth := self._innermost((tag,)):
            # If an inline element contains an open block, defer closing it until that block closes.
            self._open[depth].ended = True
            if depth > self._block_depths[-1]:
                self._close_from(depth)

    def _create(self, tag: str, attribute_text: str) -> Element:
        """Create an element and attach it to the tree only if it is displayed."""
        matches = ATTRIBUTE_PATTERN.findall(attribute_text.lower())
        attributes = {
            name: double or single or unquoted
            for name, double, single, unquoted in reversed(matches)
        }
        style = (
            dict(CSS_DECLARATION_PATTERN.findall(attributes["style"]))
            if "style" in attributes
            else {}
        )
        visibility = style.get("visibility")
        visible = visibility == "visible" or (
            self._open[-1].visible and visibility not in ("collapse", "hidden")
        )
        element = Element(tag, attributes, style, visible=visible)
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        if not (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or is_closed_dialog
            or style.get("display") == "none"
        ):
            self._attach(element, in_table=tag in TABLE_PART_TAGS)
        return element

    def _attach(self, node: Element | str, in_table: bool = False) -> None:
        if in_table or self._open[-1].tag not in TABLE_STRUCTURE_TAGS:
            self._open[-1].children.append(node)
        else:
            # Content between cells is attached to the table itself and rendered above its rows.
            self._open[self._innermost(("table",))].children.append(node)

    def _make_room_in_table(self, tag: str) -> bool:
        """Close the cells and rows that `tag` implicitly ends, and open a row if a cell needs one.

        Return False outside a table, where the tag is ignored.
        """
        table_depth = self._innermost(("table",))
        if table_depth <= self._innermost(("template",)):
            return False
        parent_tags = (
            TABLE_STRUCTURE_TAGS
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS if tag == "tr" else ()
        )
        self._close_from(max(table_depth, self._innermost(parent_tags)) + 1)
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self.start("tr")
        return True

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_within(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if in_scope := depth > 0 and depth >= self._innermost(scope_tags):
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1].ended:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in BLOCK_TAGS:
                self._block_depths.pop()
