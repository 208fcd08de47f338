"""Compute element styles for a wide screen from browser defaults and the page's CSS rules in cascade order.

Supports type, class, ID and attribute selectors with child and descendant combinators. Rules that use
pseudo-classes or sibling combinators, or that target print or narrow screens, are skipped.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from dimledger.llm.html_tree import BLOCKS, Element

_HIDDEN_TAGS = frozenset(
    "audio canvas datalist desc iframe metadata noembed noframes noscript rp script style template title video".split()
)
_DEFAULT_STYLES = {
    **{tag: {"display": "block"} for tag in (*BLOCKS, "caption", "option")},
    **{
        tag: {"display": "block", "white-space": "pre"}
        for tag in ("listing", "pre", "textarea", "xmp")
    },
}
# Maps the `type` attribute of a list or list item to its CSS list style.
_LIST_TYPES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align|list-style)(?:(?<=list-style)-type)?"
    r"\s*+:\s*+([a-z-]+)\s*+(!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_WIDE_SCREEN = re.compile(
    r"(?:\s|only|all|screen|and|\(\s*+min-width[^()]*+\))*+", re.IGNORECASE
)
_SIMPLE_SELECTOR = re.compile(r"\*|[.#]?[\w-]++|\[[\w-]++(?:=[\w-]*+)?\]")
_COMPOUND_SELECTOR = re.compile(rf"\s*+(>?)\s*+((?:{_SIMPLE_SELECTOR.pattern})++)\s*+")
_SELECTOR = re.compile(f"(?:{_COMPOUND_SELECTOR.pattern})+")


class _CompoundSelector(NamedTuple):
    """The simple selectors that one element must match, and whether a child combinator precedes them."""

    traits: frozenset[str]
    is_child: bool


class _Rule(NamedTuple):
    """A CSS rule. Rules sort in cascade order: by selector specificity, then by source order."""

    specificity: tuple[int, int, int]
    number: int
    steps: Sequence[_CompoundSelector]
    declarations: Sequence[tuple[str, str, str]]


class Styles:
    """Resolves element styles from a page's style sheets, given as `(media, css)` pairs."""

    def __init__(self, sheets: Iterable[tuple[str, str]]) -> None:
        # Index each rule by one simple selector of its target element, so few rules are tested per element.
        self._rules: dict[str, list[_Rule]] = {}
        self._traits: dict[Element, set[str]] = {}
        parsed_rules = (
            rule
            for media, sheet in sheets
            if _is_for_screen(media)
            for rule in _parse_rules(sheet)
        )
        for source_order, (compounds, declarations) in enumerate(parsed_rules):
            index_key = max(
                compounds[-1].traits, key=lambda selector: _specificity([selector])
            )
            specificity = _specificity(
                [selector for compound in compounds for selector in compound.traits]
            )
            self._rules.setdefault(index_key, []).append(
                _Rule(specificity, source_order, compounds, declarations)
            )

    def of(self, element: Element) -> dict[str, str]:
        """Return the element's own `display`, `visibility`, `white-space`, `text-align` and `list-style`, if set."""
        if element.tag in _HIDDEN_TAGS:
            return {"display": "none"}
        attributes = element.attributes
        style = dict(_DEFAULT_STYLES.get(element.tag, ()))
        if "align" in attributes:
            style["text-align"] = attributes["align"].lower()
        if element.tag in ("li", "ol") and attributes.get("type") in _LIST_TYPES:
            style["list-style"] = _LIST_TYPES[attributes["type"]]
        if (
            "hidden" in attributes
            or element.tag == "dialog"
            and "open" not in attributes
        ):
            style["display"] = "none"
        if self._rules or "style" in attributes:
            candidates = (
                rule
                for selector in self._traits_of(element)
                for rule in self._rules.get(selector, ())
            )
            matching_rules = sorted(
                rule for rule in candidates if self._selects(rule.steps, element)
            )
            declarations = [
                declaration
                for rule in matching_rules
                for declaration in rule.declarations
            ]
            declarations += _DECLARATION.findall(attributes.get("style", "").lower())
            style.update((name, value) for name, value, _ in declarations)
            style.update(
                (name, value) for name, value, important in declarations if important
            )
        return style

    def _selects(
        self, compounds: Sequence[_CompoundSelector], element: Element
    ) -> bool:
        """Match a selector right to left, tracking all candidates, innermost first, to avoid backtracking."""
        candidates = [element]
        for compound in reversed(compounds):
            matches = [
                node
                for node in candidates
                if node and compound.traits <= self._traits_of(node)
            ]
            if not matches:
                return False
            candidates = (
                [node.parent for node in matches]
                if compound.is_child
                else matches[0].ancestors()
            )
        return True

    def _traits_of(self, element: Element) -> set[str]:
        """Return the simple selectors that match an element, caching the result."""
        if element not in self._traits:
            attributes = element.attributes
            self._traits[element] = {
                *("*", element.tag, f"#{attributes.get('id', '')}"),
                *(f".{name}" for name in attributes.get("class", "").split()),
                *(
                    selector
                    for name, value in attributes.items()
                    for selector in (f"[{name}]", f"[{name}={value}]")
                ),
            }
        return self._traits[element]


def _is_for_screen(media: str) -> bool:
    return any(map(_WIDE_SCREEN.fullmatch, media.split(",")))


def _parse_rules(
    sheet: str,
) -> Iterator[tuple[list[_CompoundSelector], list[tuple[str, str, str]]]]:
    """Yield the compound selectors and declarations for each selector that affects text layout."""
    # Stack of open blocks: each one's prelude, and whether all its enclosing blocks apply to the screen.
    blocks: list[tuple[str, bool]] = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", sheet)):
        if brace == "{":
            parent, applies = blocks[-1] if blocks else ("", True)
            blocks.append(
                (
                    text.rpartition(";")[2].strip(),
                    applies and _is_for_screen(parent.removeprefix("@media")),
                )
            )
        elif blocks:
            selectors, applies = blocks.pop()
            if applies and (declarations := _DECLARATION.findall(text.lower())):
                for selector in filter(
                    _SELECTOR.fullmatch, re.sub("[\"']", "", selectors).split(",")
                ):
                    yield [
                        _step(*groups)
                        for groups in _COMPOUND_SELECTOR.findall(selector)
                    ], declarations


def _step(combinator: str, compound: str) -> _CompoundSelector:
    selectors = (
        token.lower() if token[0].isalpha() else token
        for token in _SIMPLE_SELECTOR.findall(compound)
    )
    return _CompoundSelector(frozenset(selectors), combinator == ">")


def _specificity(selectors: Sequence[str]) -> tuple[int, int, int]:
    """Return CSS specificity as counts of ID selectors, class and attribute selectors, and type selectors."""
    prefixes = [selector[0] for selector in selectors]
    return (
        prefixes.count("#"),
        prefixes.count(".") + prefixes.count("["),
        sum(map(str.isalpha, prefixes)),
    )
