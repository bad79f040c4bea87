"""Draw the documents that resemble a target corpus, by hashed word runs.

Every run of one to three words falls into one of 10,000 buckets by its CRC. Buckets that are more
common in the target than in the documents add to a document's weight, others take from it. Seeded
noise on top of the weights makes the highest scores a sample without replacement whose odds follow
the weights.

Texts are not cut into strings to be hashed. An Aho-Corasick automaton holds the common words, each
bounded by delimiters and with the CRC and length of the word as its payload. One scan emits the
payloads, and the CRC of a run is composed from those of adjacent words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import read_table, stored

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
# A word is in the automaton if it makes up at least this share of all words, so at most so many are.
DICTIONARY_SHARE = 1 / 250_000
DICTIONARY_BYTES = 40
SLICE_BYTES = 1 << 20
_SPACE = 32
# Words are runs of digits, letters and bytes of non-ASCII characters; A-Z count as a-z.
_FOLD = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else _SPACE
              for b in range(256))


def _linear_tables() -> list[np.ndarray]:
    """Tables that turn the CRC of A into its part in the CRC of A + B, given the length of B.

    The part is linear in the bits of the CRC, so four lookups by byte give it. Table d serves the
    d-th digit of the length to base 64.
    """
    bytes_of = [np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)]
    zero = zlib.crc32(b"\0")
    step = np.array([[zlib.crc32(b"\0", int(v)) ^ zero for v in row] for row in bytes_of], np.uint32)
    tables = []
    for _ in range(5):
        table = [np.array(bytes_of, np.uint32)]
        for _ in range(64):
            table.append(_looked_up(step.reshape(1, 4, 256), table[-1], 0))
        tables.append(np.array(table[:64]))
        step = table[64]
    return tables


def _looked_up(table: np.ndarray, crcs: np.ndarray, digit: np.ndarray | int) -> np.ndarray:
    out = table[digit, 0, crcs & 255]
    for i in (1, 2, 3):
        out = out ^ table[digit, i, (crcs >> np.uint32(8 * i)) & 255]
    return out


_LINEAR = _linear_tables()


def before(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What texts with these CRCs add to the CRC of a longer text that goes on for ``lengths`` bytes."""
    for table in _LINEAR:
        crcs = _looked_up(table, crcs, lengths & 63)
        lengths = lengths >> 6
        if not lengths.any():
            break
    return crcs


def _pieces(texts: pa.Array) -> Iterator[tuple[int, bytes, int]]:
    """(index of the text, folded piece, leading words that belong to the piece before).

    Texts of over a megabyte are cut at delimiters. A later piece repeats the last words of the one
    before it, so that no run across the cut is lost.
    """
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        folded, carried, at = (text or b"").translate(_FOLD), b"", 0
        while at >= 0:
            end = folded.find(b" ", at + SLICE_BYTES)
            piece = carried + b" " + (folded[at:end] if end >= 0 else folded[at:])
            yield i, piece, len(carried.split())
            carried = b" ".join(piece.rsplit(None, LONGEST_RUN - 1)[1 - LONGEST_RUN:])
            at = end


def _slices(texts: pa.Array) -> Iterator[list[tuple[int, bytes, int]]]:
    """Pieces of about a megabyte together."""
    held, size = [], 0
    for piece in _pieces(texts):
        held.append(piece)
        size += len(piece[1])
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


class Dictionary:
    """The automaton over delimiter-bounded words, with the payloads of its words."""

    def __init__(self, words: tuple[bytes, ...]):
        self.automaton = ahocorasick.Automaton()
        for i, word in enumerate(words):
            self.automaton.add_word(f" {word.decode('latin-1')} ", i)
        self.automaton.make_automaton()
        self.crcs = np.array([zlib.crc32(w) for w in words], np.uint32)
        self.lengths = np.array([len(w) for w in words], np.int64)

    def payloads(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, CRC and length of every word of a folded text that starts and ends with a space."""
        inside = np.frombuffer(text, np.uint8) != _SPACE
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        crcs, lengths = np.zeros(len(starts), np.uint32), ends - starts
        known = np.zeros(len(starts), bool)
        if len(self.crcs):
            hits = np.fromiter(chain.from_iterable(self.automaton.iter(text.decode("latin-1"))), np.int64).reshape(-1, 2)
            at = np.searchsorted(ends, hits[:, 0])
            crcs[at], lengths[at], known[at] = self.crcs[hits[:, 1]], self.lengths[hits[:, 1]], True
        rare = np.flatnonzero(~known)
        crcs[rare] = [zlib.crc32(text[s:e]) for s, e in zip(starts[rare].tolist(), ends[rare].tolist())]
        return starts, crcs, lengths

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per slice: the bucket of every feature, its text, and the text of every word."""
        for pieces in _slices(texts):
            joined = b" " + b" ".join(p for _, p, _ in pieces) + b" "
            starts, crcs, lengths = self.payloads(joined)
            borders = np.cumsum([1] + [len(p) + 1 for _, p, _ in pieces])
            piece = np.searchsorted(borders, starts, side="right") - 1
            text = np.array([i for i, _, _ in pieces])[piece]
            nth = np.arange(len(starts)) - np.searchsorted(piece, piece)
            new = nth >= np.array([k for _, _, k in pieces])[piece]
            # The CRC of a space and the word after it joins a run to its next word.
            spaced = before(np.full(len(crcs), zlib.crc32(b" "), np.uint32), lengths) ^ crcs
            runs, found, owners = crcs, [crcs[new]], [text[new]]
            for more in range(1, LONGEST_RUN):
                runs = before(runs[:-1], lengths[more:] + 1) ^ spaced[more:]
                whole = (nth[more:] >= more) & new[more:]
                found.append(runs[whole])
                owners.append(text[more:][whole])
            yield np.concatenate(found) % BUCKETS, np.concatenate(owners), text[new]


@lru_cache(maxsize=1)
def dictionary(words: tuple[bytes, ...]) -> Dictionary:
    """The compiled dictionary, kept by a worker for its next tasks."""
    return Dictionary(words)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        out = pa.record_batch({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})
        seen.clear()
        return out

    for batch in batches:
        for text in batch["text"].cast(pa.large_binary()).to_pylist():
            seen.update((text or b"").translate(_FOLD).split())
            if len(seen) > 500_000:
                yield counted()
    yield counted()


def common_words(texts: DataFrame) -> tuple[bytes, ...]:
    """The words that make up at least ``DICTIONARY_SHARE`` of all words in the column ``text``.

    Others, and very long ones, are hashed where they occur; which words are listed changes only the speed.
    """
    counts = stored(texts.select("text").mapInArrow(_word_counts, "word binary, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where((F.col("n") >= DICTIONARY_SHARE * total) & (F.length("word") <= DICTIONARY_BYTES))
    return tuple(sorted(bytes(r.word) for r in common.select("word").collect()))


def bucket_counts(texts: DataFrame, words: tuple[bytes, ...]) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _, _ in dictionary(words).features(batch["text"]):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS)
    out[[r.bucket for r in rows]] = [r.n for r in rows]
    return out


def bucket_gains(ours: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds: thousandths of the log of the smoothed frequency ratio, rounded down."""
    ratio = (target + 1) * (ours.sum() + BUCKETS) / ((ours + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighing(words: tuple[bytes, ...], gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weight = np.zeros((3, batch.num_rows), np.int64)
            for buckets, owners, word_owners in dictionary(words).features(batch["text"]):
                n_words += np.bincount(word_owners, minlength=batch.num_rows)
                n_features += np.bincount(owners, minlength=batch.num_rows)
                weight += np.bincount(owners, gains[buckets], batch.num_rows).astype(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"].cast(pa.int64()), "n_words": n_words,
                                   "n_features": n_features, "weight": weight})
    return weigh


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` with its weight, its noisy score and, if drawn, its rank.

    ``docs`` needs ``doc_id`` (an integer) and ``text``, ``target`` needs ``text``; other columns are
    dropped. The result has ``doc_id, n_words, n_features, weight, score, rank``. Of the documents
    with at least 20 words, ``percent`` of a hundred are drawn, rounded down: those with the highest
    scores, ties to the smaller id. A null text has no words. Rows with a null id share one noise
    value and come first among ties. Repeated rows are documents of their own.
    """
    words = common_words(docs.select("text").unionByName(target.select("text")))
    gains = bucket_gains(bucket_counts(docs, words), bucket_counts(target, words))
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weighing(words, gains), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scored")

    entitled = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(entitled).count() * percent // 100
    order = [F.desc("entitled"), F.desc("score"), F.asc("doc_id")]
    # Ranges of the order are stored with their number, so that counts and ranks see the same ranges.
    ranges = stored(scored.withColumn("entitled", entitled).repartitionByRange(*order)
                    .withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"))
    starts = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("start"))
    place = F.col("start") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(F.broadcast(starts), "range").withColumn("place", place).select(  # one row per range
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with their likeness to the texts of ``benchmark``, and a draw of the likest."""
    sample = importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return sample.select("doc_id", "n_features", "weight", "score", "rank")
