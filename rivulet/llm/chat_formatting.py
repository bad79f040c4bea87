"""Format conversations for training with a chat template, and read them back.

A template writes each turn between control strings and marks what the assistant says. Control
strings inside texts are escaped, so a text can't pretend to be a turn, and reading the output gives
back every text as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.arrow_rows import in_batches, rows_of
from rivulet.llm.chat_templates import Escaping, Piece, compiled

# "<|" opens all control strings of this template; the others belong to other common chat formats.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for message in messages %}"
    "{{ '<|turn|>' + (message.role | escape) + '<|says|>' }}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}"
    "<|end|>\n"
    "{% endfor %}")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>\n", re.DOTALL)
PART_CHARS = 1 << 20
_FORMATTED = "conv_id long, part long, formatted string, learned array<struct<start:long,end:long>>"
_DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def formatted_parts(pieces: Iterator[Piece], part_chars: int = PART_CHARS) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Output pieces joined to parts of about ``part_chars``, cut between turns, with their marked spans."""
    texts: list[str] = []
    spans: list[tuple[int, int]] = []
    size = 0
    for piece in pieces:
        if piece is None:
            if size >= part_chars:
                yield "".join(texts), spans
                texts, spans, size = [], [], 0
            continue
        text, marked = piece
        if marked and text:
            spans.append((size, size + len(text)))
        texts.append(text)
        size += len(text)
    if size:
        yield "".join(texts), spans


@lru_cache(maxsize=8)
def _template(source: str, controls: tuple[str, ...]) -> Callable[[Iterator[dict]], Iterator[Piece]]:
    return compiled(source, Escaping(controls))


def format_conversations(conversations: DataFrame, template: str = TEMPLATE,
                         controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """The formatted text of every conversation, with the spans that a model has to learn.

    ``conversations`` needs ``conv_id, turn, role, text``; other columns are dropped. The result has
    ``conv_id, part, formatted, learned``. A conversation is one row, or several of about a million
    characters, numbered from 0 and cut between turns. ``learned`` holds the start and end (exclusive)
    of marked text in ``formatted``. Turns go by number, nulls first, ties by role and text. Repeated
    rows are turns of their own, null roles and texts are empty, and rows with a null id form one
    conversation. A template that can't be compiled raises an error at once.

    One task formats a conversation, since its turns follow each other, but it reads them one by
    one: memory holds a part, not the conversation.
    """
    _template(template, controls)
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("learned", _SPANS)])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            for conv_id, turns in groupby(rows_of(batches), itemgetter(0)):
                messages = ({"role": role, "text": text} for _, role, text in turns)
                for part, (text, spans) in enumerate(formatted_parts(_template(template, controls)(messages))):
                    yield conv_id, part, text, [{"start": s, "end": e} for s, e in spans]
        return in_batches(parts(), schema, lambda row: len(row[2]))

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, _FORMATTED)


def read_turns(formatted: str, escaping: Escaping) -> list[tuple[str, str]]:
    """(role, text) of every turn in text written by the default template."""
    return [(escaping.restore(role), escaping.restore(text)) for role, text in _TURN.findall(formatted)]


def formatted_digests(formatted: DataFrame, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """What can be read back from ``format_conversations`` with the default template, per conversation.

    ``turns_sha256`` is the digest of role, line feed, text and line feed of every turn, ``loss_sha256``
    that of all learned text, unescaped; ``loss_chars`` and ``formatted_chars`` count code points. Use it
    on the result as it comes, whose parts of a conversation follow each other.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        escaping = Escaping(controls)

        def digests() -> Iterator[tuple]:
            for conv_id, parts in groupby(rows_of(batches), itemgetter(0)):
                turns, learned = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = chars = 0
                for _, text, spans in parts:
                    chars += len(text)
                    for role, said in read_turns(text, escaping):
                        turns.update(f"{role}\n{said}\n".encode())
                        n_turns += 1
                    for span in spans:
                        said = escaping.restore(text[span["start"]:span["end"]])
                        learned.update(said.encode())
                        loss_chars += len(said)
                yield conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars
        return in_batches(digests(), schema)

    return formatted.select("conv_id", "formatted", "learned").mapInArrow(digest, _DIGESTS)
