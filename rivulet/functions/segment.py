"""Dictionary segmentation: cut text into the longest dictionary word at each position.

Text is split on runs of characters at or below U+0020; each piece is cut left to right into the
longest dictionary word starting there, else a single code point. The whole rule compiles to one regular
expression built from a trie of the words, so segmentation runs inside the JVM with no Python and
no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.columns import with_columns_once
from rivulet.functions.text import col, jvm_trim
from rivulet.functions.timefmt import floor_to_seconds


def dictionary_words(dict_df: DataFrame, word: str = "word") -> DataFrame:
    """Distinct dictionary words: JVM-trimmed, empty ones dropped, case kept."""
    w = jvm_trim(F.col(word))
    return dict_df.select(w.alias("word")).filter(F.col("word") != "").distinct()


def _escape(ch: str) -> str:
    if ch.isascii() and ch.isalnum():
        return ch
    if not ch.isascii() and ch.isalpha():
        return ch
    return "\\x{%X}" % ord(ch)


def _class_char(ch: str) -> str:
    return "\\x{%X}" % ord(ch)


# Wide trie nodes are split into a balanced tree of character-range lookaheads: Java tries
# alternatives one by one, so a node with hundreds of children would cost hundreds of
# comparisons per text position; a range check is constant time, so dispatch takes ~log2(n).
_FANOUT = 8


def trie_pattern(words) -> str:
    """A regex alternation that, at a position, matches the longest word starting there.

    Words are laid out as a trie: each node tries its children before ending, so the first
    successful path is the longest word that is a prefix of the remaining text.
    """
    root: dict = {}
    end = object()
    for w in words:
        node = root
        for ch in w:
            node = node.setdefault(ch, {})
        node[end] = True

    def children(items) -> str:
        if len(items) <= _FANOUT:
            return "|".join(_escape(ch) + emit(child) for ch, child in items)
        mid = len(items) // 2
        halves = []
        for part in (items[:mid], items[mid:]):
            lo, hi = part[0][0], part[-1][0]
            guard = f"[{_class_char(lo)}-{_class_char(hi)}]" if lo != hi else f"[{_class_char(lo)}]"
            halves.append(f"(?={guard})(?:{children(part)})")
        return "|".join(halves)

    def emit(node: dict) -> str:
        items = sorted(((k, v) for k, v in node.items() if k is not end), key=lambda kv: kv[0])
        if not items:
            return ""
        alts = [children(items)]
        if end in node:
            alts.append("")
        if len(alts) == 1 and len(items) == 1:
            return alts[0]
        return "(?:" + "|".join(alts) + ")"

    return emit(root)


@dataclass(frozen=True)
class Segmenter:
    """Longest-match segmentation over one dictionary, compiled to a regular expression.

    ``tokens`` gives every token; ``dictionary_tokens`` only those that are dictionary words.
    """

    pattern: str
    words: int

    @staticmethod
    def from_words(words) -> "Segmenter":
        usable = sorted({w for w in words if w and not any(ord(c) <= 0x20 for c in w)})
        body = trie_pattern(usable)
        group = f"({body})" if body else "(?!)"
        return Segmenter(pattern=f"(?s){group}|[^\\x00-\\x20]", words=len(usable))

    def tokens(self, text) -> Column:
        return F.regexp_extract_all(col(text), F.lit(self.pattern), 0)

    def dictionary_tokens(self, text) -> Column:
        return F.filter(F.regexp_extract_all(col(text), F.lit(self.pattern), 1), lambda t: t != "")


def segmenter_for(dict_df: DataFrame) -> Segmenter:
    """A segmenter over the distinct words of a dictionary table, which is a small lookup."""
    return Segmenter.from_words([r.word for r in dictionary_words(dict_df).collect()])


def add_tokens(df: DataFrame, text: str, out: str, dict_df: DataFrame, dictionary_only: bool = False) -> DataFrame:
    """Add array column ``out`` with the tokens of ``text``, or only those in the dictionary."""
    seg = segmenter_for(dict_df)
    return with_columns_once(df, {out: seg.dictionary_tokens(text) if dictionary_only else seg.tokens(text)})


def versioned_tokens(text: str, reload: str, dict_df: DataFrame, reload_seconds: int, span: tuple) -> Column:
    """Dictionary words in ``text``, using only words that were there at the row's ``reload`` time.

    Reloads happen at multiples of ``reload_seconds``, and ``span`` is the (earliest, latest) one of
    the rows. Each reload that found new words starts a dictionary version with a pattern of its
    own, and a CASE on ``reload`` picks the version.
    """
    before = floor_to_seconds("added_at", reload_seconds)
    first = F.when(before == F.col("added_at"), before).otherwise(before + F.make_dt_interval(secs=F.lit(reload_seconds)))
    rows = (dict_df.select(jvm_trim(F.col("word")).alias("word"), first.alias("first")).filter(F.col("word") != "")
            .groupBy("word").agg(F.min("first").alias("first")).collect())  # the dictionary is a small lookup
    low, high = span
    if low is None:
        low = high = max((r["first"] for r in rows), default=None)

    def found(at):
        return Segmenter.from_words([r.word for r in rows if r["first"] <= at]).dictionary_tokens(text)

    later = sorted({r["first"] for r in rows if low < r["first"] <= high}, reverse=True)
    if not later:
        return found(low)
    picked = F.when(F.col(reload) >= F.lit(later[0]), found(later[0]))
    for at in later[1:]:
        picked = picked.when(F.col(reload) >= F.lit(at), found(at))
    return picked.otherwise(found(low))
