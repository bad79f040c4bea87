"""Text rules of the original JVM jobs, as Spark column expressions.

``String.trim`` removes every character at or below U+0020, ``String.split`` drops trailing empty
pieces, and lengths there count UTF-16 units; Spark's own ``trim``, ``split`` and ``length`` differ,
so these helpers restate the JVM rules with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 (controls and space): the JVM trim set and piece separators.
LOW_CHARS = "\\x00-\\x20"
INT64_TEXT = "\\A-?[0-9]+\\z"       # base-10 integer text, optional leading '-', nothing else
DIGITS_TEXT = "\\A[0-9]+\\z"        # ASCII digits only
TAG_SPAN = "<[^>]+>"                # what the tag strippers remove


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_trim(c) -> Column:
    """Remove characters at or below U+0020 from both ends."""
    return F.regexp_replace(col(c), "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def has_visible(c) -> Column:
    """True when the text has some character above U+0020 (U+3000 counts as visible)."""
    return col(c).rlike("[^\\x00-\\x20]")


def jvm_split(c, sep_regex: str) -> Column:
    """``String.split(sep)``: split on a regex and drop trailing empty pieces.

    An empty string gives one empty piece; a string made only of separators gives none.
    """
    c = col(c)
    stripped = F.regexp_replace(c, f"(?:{sep_regex})+\\z", "")
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep_regex, -1)))


def low_char_pieces(c) -> Column:
    """Split on runs of characters at or below U+0020, dropping empty pieces."""
    return F.filter(F.split(col(c), "[\\x00-\\x20]+", -1), lambda x: x != "")


def nonempty_split(c, sep_regex: str) -> Column:
    """Split on a regex and drop every empty piece."""
    return F.filter(F.split(col(c), sep_regex, -1), lambda x: x != "")


def is_int64_text(c) -> Column:
    """True for base-10 text that fits a signed 64-bit integer (no spaces, signs other than '-')."""
    c = col(c)
    return c.rlike(INT64_TEXT) & c.try_cast("bigint").isNotNull()


def is_int32_digits(c) -> Column:
    """True for ASCII digit text whose value fits a signed 32-bit integer."""
    c = col(c)
    return c.rlike(DIGITS_TEXT) & c.try_cast("int").isNotNull()


def utf16_length(c) -> Column:
    """Length in UTF-16 code units, as ``String.length()`` counts it."""
    return (F.octet_length(F.encode(col(c), "UTF-16BE")) / 2).cast("int")


def strip_blocks_and_tags(c) -> Column:
    """Remove script blocks, then style blocks, then every tag, ignoring case; then JVM-trim.

    A block runs from ``<script...>`` to the nearest ``</script>``; an unclosed block keeps its
    text and loses only its tags. Entities such as ``&amp;`` stay as written.
    """
    out = F.regexp_replace(col(c), "(?is)<script[^>]*>.*?</script>", "")
    out = F.regexp_replace(out, "(?is)<style[^>]*>.*?</style>", "")
    out = F.regexp_replace(out, TAG_SPAN, "")
    return jvm_trim(out)


def has_han(c, first: str = "\\u4e00", last: str = "\\u9fbf") -> Column:
    """True when the text holds a character of the given script range (CJK by default)."""
    return col(c).rlike(f"[{first}-{last}]")
