"""Formatting of HTML list item markers: bullets, numbers and letters."""

from string import ascii_lowercase

_BULLETS = frozenset({"circle", "disc", "square"})
# Roman numerals in descending order of value. The largest representable number is 3999.
_ROMAN = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
_MAX_ROMAN = 3999


def list_marker(list_style: str, number: int, is_ordered: bool) -> str:
    """Return the list item marker for a CSS `list-style-type`, including the trailing space.

    Unknown styles default to a number in ordered lists and a dash otherwise. Numbers that the
    style cannot represent fall back to decimal.
    """
    if list_style == "none":
        return ""
    case, _, system = list_style.partition("-")
    if system in ("alpha", "latin") and number > 0:
        label = _to_alphabetic(number)
    elif system == "roman" and 0 < number <= _MAX_ROMAN:
        label = _to_roman(number)
    elif (
        case in ("decimal", "lower", "upper")
        or is_ordered
        and list_style not in _BULLETS
    ):
        label = str(number)
    else:
        return "- "
    return f"{label.upper() if case == 'upper' else label}. "


def _to_alphabetic(number: int) -> str:
    letters = ""
    while number:
        number, letter_index = divmod(number - 1, len(ascii_lowercase))
        letters = ascii_lowercase[letter_index] + letters
    return letters


def _to_roman(number: int) -> str:
    numerals = ""
    for numeral, value in _ROMAN.items():
        count, number = divmod(number, value)
        numerals += numeral * count
    return numerals
