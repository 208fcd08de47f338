"""A lenient HTML tree builder that infers omitted tags.

The sets of element names follow the WHATWG HTML standard.
"""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

# Deeper elements become siblings, as in browsers. No text is lost, and the work per tag stays bounded.
MAX_DEPTH = 128

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
).union(HEADINGS, LISTS)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELLS | {"button", "caption", "object"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE | BLOCKS),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, _SCOPE),
    "optgroup": ({"optgroup"}, _SCOPE),
    "table": ({"table"}, _SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
}

# Each alternative also terminates at the end of input, so malformed markup is never scanned twice.
_MARKUP = re.compile(
    r"""<(?: (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<rest>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !-- (?: -?> | .*?(?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose children are elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    parent: "Element | None" = field(default=None, repr=False)
    depth: int = 0

    def add(self, tag: str, attributes: dict[str, str] | None = None) -> "Element":
        """Append a new child element and return it."""
        child = Element(tag, attributes or {}, [], self, self.depth + 1)
        self.children.append(child)
        return child

    def ancestors(self) -> Iterator["Element"]:
        """Yield this element's ancestors, innermost first."""
        element = self
        while element := element.parent:
            yield element


class HtmlTree:
    """A parsed page with its body as `root`, its `title`, and its style `sheets` as `(media, css)` pairs."""

    def __init__(self, html: str) -> None:
        self.root = Element("html").add("body")
        self.title: str | None = None
        self.sheets: list[tuple[str, str]] = []
        self._open = [self.root]
        html = (
            html.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        pos = 0
        top_level = {
            "html": self.root.parent,
            "head": Element("head"),
            "body": self.root,
        }
        while markup := _MARKUP.search(html, pos):
            self._add_text(_decode_char_refs(html[pos : markup.start()]))
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in top_level:
                top_level[tag].attributes = (
                    _parse_attributes(markup["rest"]) | top_level[tag].attributes
                )
            if not tag or tag in top_level:
                continue
            if markup["closing"]:
                self._end(tag)
                continue
            self._start(tag, markup["rest"])
            if tag in _RAW_TEXT_TAGS and self._open[-1].tag == tag:
                end = _RAW_TEXT_END[tag].search(html, pos).start()
                self._add_raw_text(
                    _decode_char_refs(html[pos:end])
                    if tag in ("textarea", "title")
                    else html[pos:end]
                )
                pos = end
        self._add_text(_decode_char_refs(html[pos:]))

    def _add_raw_text(self, text: str) -> None:
        element = self._open[-1]
        if (
            element.tag == "title"
            and self.title is None
            and not self._find({"svg", "template"}, ())
        ):
            self.title = text
        elif element.tag == "style" and not self._find({"template"}, ()):
            self.sheets.append((element.attributes.get("media", ""), text))
        self._add_text(text)

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.tag in ("listing", "pre", "textarea") and not parent.children:
            text = text.removeprefix("\n")
        if text:
            parent.children.append(text)

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _TABLE_PARTS and not self._enter_table(tag):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if (
            tag in _VOID_TAGS
            or raw_attrs.endswith("/")
            and (tag in ("math", "svg") or self._find({"math", "svg"}, ()))
        ):
            self._open[-1].add(tag, _parse_attributes(raw_attrs))
        else:
            self._push(tag, _parse_attributes(raw_attrs))

    def _enter_table(self, tag: str) -> bool:
        """Pop the stack to a table part's parent and insert an implied row if needed. Return False outside a table."""
        parents = {
            "table",
            *(ROW_GROUPS if tag in CELLS or tag == "tr" else ()),
            *(["tr"] if tag in CELLS else ()),
        }
        depth = self._find(parents, _TABLE_SCOPE)
        if depth:
            del self._open[depth + 1 :]
            if tag in CELLS and self._open[-1].tag != "tr":
                self._push("tr")
        return bool(depth)

    def _end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._find({"p"}, _SCOPE):
            self._open[-1].add(tag)
        elif tag in _TABLE_PARTS or tag in _SCOPE:
            self._close({tag}, () if tag == "template" else _TABLE_SCOPE)
        elif tag in BLOCKS:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                _IMPLIED_END_TAGS["li"][1] if tag == "li" else _SCOPE,
            )
        elif depth := self._find({tag}, _SCOPE):
            # Closing an inline element leaves any block elements inside it open.
            self._open[depth:] = [
                element for element in self._open[depth:] if element.tag in BLOCKS
            ]

    def _push(self, tag: str, attributes: dict[str, str] | None = None) -> None:
        if self._open[-1].depth == MAX_DEPTH:
            self._open.pop()
        self._open.append(self._open[-1].add(tag, attributes))

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the stack depth of the innermost open element in `tags`, or 0 if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in boundary_tags:
                break
        return 0

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        if depth := self._find(tags, boundary_tags):
            del self._open[depth:]


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse the attributes of a start tag, keeping the first value for duplicate names."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def _decode_char_refs(text: str) -> str:
    """Decode character references. Overlong numeric references are truncated first because `int` rejects them."""
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
