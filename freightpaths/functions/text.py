"""SQL expressions for parsing manually entered text. Malformed input yields null instead of an error."""

from __future__ import annotations

from freightpaths.functions.expressions import literal

# All Unicode whitespace characters; the highest code point is the ideographic space, U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: str) -> str:
    """Strip leading and trailing whitespace, including the tabs and non-breaking spaces that ``trim`` leaves."""
    return f"btrim({text}, {literal(_WHITE_SPACE)})"


def parse_int(text: str) -> str:
    """Parse text as an int, allowing a sign and surrounding spaces."""
    return _parse_number(text, "[0-9]+", "int")


def parse_rounded_number(text: str, precision: int) -> str:
    """Parse text as a decimal, rounded half up to a whole number of at most ``precision`` digits."""
    return _parse_number(
        text, "([0-9]+([.][0-9]*)?|[.][0-9]+)", f"decimal({precision}, 0)"
    )


def _parse_number(text: str, pattern: str, sql_type: str) -> str:
    anchored_pattern = literal(rf"\A *[+-]?{pattern} *\z")
    return f"IF({text} RLIKE {anchored_pattern}, try_cast({text} AS {sql_type}), NULL)"
