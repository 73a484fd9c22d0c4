"""Column functions that turn raw listing text into typed catalog values.

Every function takes and returns a ``Column`` built only from Spark's own
expressions, so it runs inside whole-stage code generation and gives the same
answer whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EN_DASH = "–"

# Unicode White_Space: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, the spaces
# U+2000 to U+200A, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_SPACE = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# ``\z`` is the very end of the text; Java's ``$`` would also match before a
# final line terminator.
_INT_TEXT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*\z"
_DECIMAL_TEXT = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*\z"
_MILLIONS_TEXT = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?\z"

_RANGE = r"\(([0-9]{4})" + EN_DASH + r"([0-9]{4})\)"
_SINGLE = r"\(([0-9]{4})\)"
_OPEN = r"\(([0-9]{4})" + EN_DASH + r"\s*\)"
_ANNOTATED = r"\(([0-9]{4})\s[^)]*\)"

# A JSON array whose items are strings or null, with JSON white space.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_ITEM = "(?:" + _JSON_STRING + "|null)"
_JSON_STRING_ARRAY = (
    r"^[ \t\n\r]*\[[ \t\n\r]*(?:" + _JSON_ITEM + r"(?:[ \t\n\r]*,[ \t\n\r]*" + _JSON_ITEM + r")*+)?"
    r"[ \t\n\r]*\][ \t\n\r]*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract(c: Column, pattern: str, group: int = 1) -> Column:
    """Group of the first match, or NULL when the pattern does not match."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Delete every line feed, then trim leading and trailing U+0020 spaces.

    Words on adjacent lines join with no space. Tabs, carriage returns and
    no-break spaces are kept.
    """
    return F.trim(F.translate(_col(c), "\n", ""))


def strip_space(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), "^" + UNICODE_SPACE + "+|" + UNICODE_SPACE + "+\\z", "")


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or holds only Unicode white space."""
    c = _col(c)
    return c.isNull() | c.rlike("^" + UNICODE_SPACE + "*\\z")


def to_int(c: Column | str) -> Column:
    """Integer value of text, NULL when it does not convert.

    After trimming white space the text must be an optional sign and digits,
    optionally followed by a point and more digits; the fraction is cut off
    (truncation toward zero). Separators, units, letters, blanks and values
    outside 32-bit range give NULL, in ANSI mode or not.
    """
    return _extract(_col(c), _INT_TEXT).try_cast("int")


def to_double(c: Column | str) -> Column:
    """Double value of plain decimal text, NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast("double"))


def parse_millions(c: Column | str) -> Column:
    """Amount in millions to currency units: ``'$75.47M'`` gives 75470000.0.

    Every ``$``, capital ``M`` and white space character is deleted. What is
    left must be a plain decimal number; it is scaled by one million by moving
    the decimal point six places, so the product is exact before the single
    rounding to double. Anything else gives NULL.
    """
    bare = F.regexp_replace(_col(c), "[$M]|" + UNICODE_SPACE, "")
    ok = bare.rlike(_MILLIONS_TEXT)
    sign = F.regexp_extract(bare, _MILLIONS_TEXT, 1)
    whole = F.regexp_extract(bare, _MILLIONS_TEXT, 2)
    frac = F.regexp_extract(bare, _MILLIONS_TEXT, 3)
    padded = F.rpad(frac, F.greatest(F.length(frac), F.lit(6)), "0")
    rest = F.substring(padded, 7, 1 << 30)
    shifted = F.concat(
        sign,
        whole,
        F.substring(padded, 1, 6),
        F.when(F.length(rest) > 0, F.concat(F.lit("."), rest)).otherwise(F.lit("")),
    )
    return F.when(ok, shifted.try_cast("double"))


def year_span(c: Column | str) -> tuple[Column, Column]:
    """First and last year of a year text, as two INT columns.

    A closed range ``(YYYY–YYYY)`` anywhere in the text wins and sets both
    ends, unchecked. Otherwise both ends take the year of the first match of,
    by priority, ``(YYYY)``, ``(YYYY– )`` and ``(YYYY text)``. The dash is
    U+2013; an ASCII hyphen never counts. Nothing matching gives NULLs.
    """
    c = _col(c)
    single = F.coalesce(_extract(c, _SINGLE), _extract(c, _OPEN), _extract(c, _ANNOTATED))
    year_from = F.coalesce(_extract(c, _RANGE, 1), single).cast("int")
    year_to = F.coalesce(_extract(c, _RANGE, 2), single).cast("int")
    return year_from, year_to


def labelled_segment(c: Column | str, labels: tuple[str, ...]) -> Column:
    """Text after the leftmost label that is followed by a non-pipe character.

    The segment runs to the next ``|`` or the end and keeps its padding.
    Labels are case-sensitive; no such label gives NULL.
    """
    alternatives = "|".join(_quote_regex(label) for label in labels)
    return _extract(_col(c), "(?:" + alternatives + ")([^|]+)")


def directors_segment(c: Column | str) -> Column:
    """Segment after ``Director:`` or ``Directors:``."""
    return labelled_segment(c, ("Directors:", "Director:"))


def stars_segment(c: Column | str) -> Column:
    """Segment after ``Star:`` or ``Stars:``."""
    return labelled_segment(c, ("Stars:", "Star:"))


def distinct_items(c: Column | str) -> Column:
    """Split on every comma and keep the first of repeated items.

    Items are not trimmed and empty items are kept. A NULL or empty text
    gives NULL, never an empty list.
    """
    return F.array_distinct(F.split(F.nullif(_col(c), F.lit("")), ",", -1))


def list_to_json(c: Column | str) -> Column:
    """Encode a list of strings as compact JSON text, non-ASCII unescaped."""
    c = _col(c)
    return F.when(c.isNotNull(), F.to_json(c))


def parse_credits(c: Column | str) -> tuple[Column, Column]:
    """Directors list and stars list of one credits text.

    A missing role gives NULL. Names keep their padding.
    """
    c = _col(c)
    return distinct_items(directors_segment(c)), distinct_items(stars_segment(c))


def trim_items(c: Column | str) -> Column:
    """Strip Unicode white space from each list item and drop empty items."""
    stripped = F.transform(_col(c), lambda item: strip_space(item))
    return F.filter(stripped, lambda item: item.isNull() | (item != ""))


def decode_json_list(c: Column | str) -> Column:
    """List of strings from JSON list text.

    Text that is a JSON array of strings gives that list, JSON nulls kept as
    NULL items. NULL, or text that is not such an array, gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_JSON_STRING_ARRAY), F.from_json(c, "array<string>"))


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in text)


def like_pattern(term: str) -> str:
    """LIKE pattern that keeps ``%`` and ``_`` as wildcards and a backslash literal."""
    return term.replace("\\", "\\\\")
