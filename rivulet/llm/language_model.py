"""Katz back-off language model: word pairs with Good-Turing discounts, and single words behind them.

A pair seen r times in training has its count discounted; what that frees in a context goes to the
words not seen there, in proportion to their single-word probability, so that every context adds up
to one. Training and scoring run over chunks of the corpus, about two million words each. A chunk
sends each distinct word or pair once to the table part that owns it, with its count, and gets the
corpus-wide count back. So nothing larger than a chunk or a part is ever in one task, and frequent
words cost no more than rare ones. Parts are keyed by the pair's first word; the pairs of very
frequent first words are dealt over several parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import read_table, stored
from rivulet.llm.word_hashes import mix, word_hashes

CHUNK_WORDS = 2_000_000
DISCOUNTED = 5
# Pairs of a first word above this count are dealt over several parts.
FREQUENT = 1_000_000
END = np.uint64(0x0E0D0E0D0E0D0E0D)
_ROWS = "chunk long, part int, a binary, b binary, c binary, d binary"


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an integer array: first all low bytes, then the next ones, and so on."""
    values = np.ascontiguousarray(values).astype(np.int64, copy=False) if values.dtype != np.uint64 else values
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).ravel()


def _table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
    columns = list(zip(*[(*r, *[None] * (6 - len(r))) for r in rows], strict=True)) or [()] * 6
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["chunk", "part", "a", "b", "c", "d"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of documents (row, held out, text): vocabulary, words as its indexes, sizes, and rows."""
    task, number = TaskContext.get().partitionId(), 0
    words, sizes, rows, held = [], [], [], []

    def chunk() -> pa.RecordBatch:
        vocabulary, codes = np.unique(np.concatenate(words), return_inverse=True)
        signed = np.concatenate(sizes) * np.where(np.concatenate(held), -1, 1)  # held-out texts have negative sizes
        out = _table([((task << 24) + number, -1, _pack(vocabulary), _pack(codes), _pack(signed), _pack(np.concatenate(rows)))])
        for part in (words, sizes, rows, held):
            part.clear()
        return out.to_batches()[0]

    total = 0
    for batch in batches:
        ids, out = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, hashes, offsets in word_hashes(batch.column(2)):
            words.append(np.insert(hashes, offsets[1:], END))
            sizes.append(np.diff(offsets) + 1)
            rows.append(ids[first:first + len(offsets) - 1])
            held.append(out[first:first + len(offsets) - 1])
            total += len(words[-1])
            if total >= CHUNK_WORDS:
                yield chunk()
                number, total = number + 1, 0
    if words:
        yield chunk()


def _bounds(sorted_hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where each of 2^bits parts begins and ends among hashes sorted by their top bits."""
    return np.append(np.searchsorted(sorted_hashes >> np.uint64(64 - bits), np.arange(1 << bits, dtype=np.uint64)), len(sorted_hashes))


def _slices(bits: int, bounds: np.ndarray, chunk: int, *columns: np.ndarray) -> list[tuple]:
    return [(chunk, i, *[_pack(c[bounds[i]:bounds[i + 1]]) for c in columns])
            for i in range(1 << bits) if bounds[i + 1] > bounds[i]]


def _counts_of_counts(totals: np.ndarray) -> np.ndarray:
    """[distinct, sum, seen once, ..., seen DISCOUNTED + 1 times] of the counts above 0."""
    totals = totals[totals > 0]
    return np.concatenate(([len(totals), totals.sum()], np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]))


def good_turing(seen: list[int]) -> np.ndarray:
    """Discount factors for counts 0 to ``DISCOUNTED``, from how many items were seen 1, 2, ... times.

    Katz's form, which leaves larger counts as they are. If the numbers are too few for it, half an
    occurrence is taken off each count instead.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = np.array(seen[:DISCOUNTED + 1], float)
    if n.min() > 0 and (DISCOUNTED + 1) * n[-1] < n[0]:
        common = (DISCOUNTED + 1) * n[-1] / n[0]
        factors = ((r + 1) * n[1:] / n[:-1] / r - common) / (1 - common)
        if ((factors > 0) & (factors < 1)).all():
            return np.append(0.0, factors)
    return np.append(0.0, (r - 0.5) / r)


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


@dataclass(frozen=True)
class _Words:
    """Totals of the training words; a word not among them shares the probability left over."""

    distinct: int
    total: int
    factors: np.ndarray
    unknown: float

    @staticmethod
    def of(stats: np.ndarray) -> _Words:
        distinct, total, seen = int(stats[0]), int(stats[1]), [int(x) for x in stats[2:]]
        factors = good_turing(seen)
        freed = sum(r * (1 - factors[r]) * seen[r - 1] for r in range(1, DISCOUNTED + 1))
        return _Words(distinct, total, factors, (freed + 1) / (total + 1))

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, _discounted(counts, self.factors) / (self.total + 1), self.unknown)


class _Chunk:
    """A chunk put together again with the corpus-wide counts of its words."""

    def __init__(self, rows: pa.Table, bits: int):
        parts = sorted(rows.to_pylist(), key=lambda r: r["part"])
        own = parts[0]
        self.number = own["chunk"]
        self.vocabulary, self.codes = _unpack(own["a"], np.uint64), _unpack(own["b"])
        signed, self.rows = _unpack(own["c"]), _unpack(own["d"])
        self.sizes, self.held = np.abs(signed), signed < 0
        self.training = np.repeat(~self.held, self.sizes)
        self.replies = [r for r in parts if r["part"] >= 1 << 20]
        counts = [_unpack(r["a"]) for r in parts if 0 <= r["part"] < 1 << 20]
        self.counts = np.concatenate(counts) if counts else np.zeros(len(self.vocabulary), np.int64)
        self.bits = bits

    def pairs(self, frequent: int) -> None:
        """Distinct pairs, in order of the part that owns them."""
        end = np.searchsorted(self.vocabulary, END)
        before = np.append(end, self.codes[:-1])  # each document ends in END, so each begins behind one
        pair, self.pair_of = np.unique(before * len(self.vocabulary) + self.codes, return_inverse=True)
        self.first, self.second = np.divmod(pair, len(self.vocabulary))
        context, word = self.vocabulary[self.first], mix(self.vocabulary[self.second])
        deals = (1 + self.counts[self.first] // frequent).astype(np.uint64)
        owner = mix(context + (word >> np.uint64(32)) % deals) >> np.uint64(64 - self.bits)
        self.order = np.argsort(owner.astype(np.uint16), kind="stable")
        self.bounds = np.append(np.searchsorted(owner[self.order], np.arange(1 << self.bits, dtype=np.uint64)), len(owner))
        self.context, self.word, self.dealt = context, word, deals > 1


def _exchange_words(bits: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = _Chunk(pa.Table.from_batches([batch.slice(i, 1)]), bits)
                counts = np.bincount(chunk.codes[chunk.training], minlength=len(chunk.vocabulary))
                yield from _table(_slices(bits, _bounds(chunk.vocabulary, bits), chunk.number, chunk.vocabulary, counts)).to_batches()

    def add(part: pa.Table) -> pa.Table:
        words = [_unpack(x.as_py(), np.uint64) for x in part["a"]]
        _, where = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(where, np.concatenate([_unpack(x.as_py()) for x in part["b"]])).astype(np.int64)
        ends = np.cumsum([0, *map(len, words)])
        number = part["part"][0].as_py()
        rows = [(c.as_py(), number, _pack(totals[where[a:b]])) for c, a, b in zip(part["chunk"], ends, ends[1:], strict=False)]
        return _table([*rows, (None, number, _pack(_counts_of_counts(totals)))])
    return send, add


def _exchange_pairs(bits: int, words: _Words, frequent: int):
    def send(rows: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, bits)
        chunk.pairs(frequent)
        counts = np.bincount(chunk.pair_of[chunk.training], minlength=len(chunk.first))
        o = chunk.order
        # 40 bits tell the words behind one first word apart; the last bit says that other parts have some of them.
        word = chunk.word >> np.uint64(24) << np.uint64(24) | chunk.dealt.astype(np.uint64)
        return _table(_slices(bits, chunk.bounds, chunk.number, chunk.context[o], word[o],
                              counts[o], chunk.counts[chunk.second[o]]))

    def add(part: pa.Table) -> pa.Table:
        contexts = [_unpack(x.as_py(), np.uint64) for x in part["a"]]
        context, word = np.concatenate(contexts), np.concatenate([_unpack(x.as_py(), np.uint64) for x in part["b"]])
        _, at, where = np.unique(mix(context) + word, return_index=True, return_inverse=True)
        totals = np.bincount(where, np.concatenate([_unpack(x.as_py()) for x in part["c"]])).astype(np.int64)
        single = np.concatenate([_unpack(x.as_py()) for x in part["d"]])[at]
        # Per first word: pairs seen 1, 2, ... times, occurrences of all others, and how probable
        # the words seen behind it are by themselves.
        known, group = np.unique(context[at], return_inverse=True)
        tally = [np.bincount(group, totals == r, len(known)) for r in range(1, DISCOUNTED + 1)]
        tally += [np.bincount(group, np.where(totals > DISCOUNTED, totals, 0), len(known)),
                  np.bincount(group, np.where(totals > 0, words.probability(single), 0), len(known))]
        tally = np.column_stack(tally)
        number, ends, rows = part["part"][0].as_py(), np.cumsum([0, *map(len, contexts)]), []
        for c, a, b in zip(part["chunk"], ends, ends[1:], strict=False):
            found = totals[where[a:b]]
            unseen = np.unique(context[a:b][found == 0])
            rows.append((c.as_py(), (1 << 20) + number, _pack(found), _pack(unseen),
                         _pack(tally[np.searchsorted(known, unseen)].T.ravel().view(np.int64))))
        # However few pairs of a dealt first word are here, its whole tally needs them.
        dealt = np.bincount(group, word[at] & np.uint64(1), len(known)) > 0
        return _table([*rows, (None, number, _pack(_counts_of_counts(totals)), _pack(known[dealt]),
                               _pack(tally[dealt].T.ravel().view(np.int64)))])
    return send, add


def _scorer(bits: int, words: _Words, factors: np.ndarray, frequent: int, dealt: dict[int, np.ndarray]):
    columns = DISCOUNTED + 2

    def score(rows: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, bits)
        chunk.pairs(frequent)
        totals = np.empty(len(chunk.first), np.int64)
        totals[chunk.order] = np.concatenate([_unpack(r["a"]) for r in chunk.replies])
        around = chunk.counts[chunk.first]
        single = words.probability(chunk.counts[chunk.second])
        # Back-off weight of each first word that has a pair not seen in training.
        context = np.concatenate([_unpack(r["b"], np.uint64) for r in chunk.replies])
        tally = np.concatenate([_unpack(r["c"]).view(np.float64).reshape(columns, -1).T for r in chunk.replies])
        context, at = np.unique(context, return_index=True)
        tally = tally[at]
        for i in np.flatnonzero(np.isin(context, np.fromiter(dealt, np.uint64, len(dealt)))):
            tally[i] = dealt[int(context[i])]
        missing = np.flatnonzero(totals == 0)
        t = tally[np.searchsorted(context, chunk.context[missing])]
        used = t[:, :DISCOUNTED] @ (np.arange(1, DISCOUNTED + 1) * factors[1:]) + t[:, DISCOUNTED]
        # One more occurrence than counted keeps something for unseen words in every context.
        probability = _discounted(totals, factors) / (around + 1)
        probability[missing] = (1 - used / (around[missing] + 1)) / (1 - t[:, -1]) * single[missing]
        edges = np.append(0, np.cumsum(chunk.sizes))

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, edges[:-1])
        counts = chunk.counts[chunk.codes]
        base = np.log10((chunk.counts + 1) / (words.total + words.distinct + 1))
        return pa.table({"_row": chunk.rows, "n_tokens": chunk.sizes, "n_known": per_text((counts > 0).astype(np.int64)),
                         "base_score": per_text(base[chunk.codes]), "score": per_text(np.log10(probability)[chunk.pair_of])})
    return score


def _stats(table: DataFrame) -> list:
    """The summary rows of a count table: one per part."""
    return table.where("chunk is null").select("a", "b", "c").collect()


def katz_scores(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Score every text of ``docs`` (``row``, ``held_out``, ``text``) by a model of the others.

    ``row`` is a whole number for each row; rows with ``held_out`` are scored but not learned
    from. Words are lower-cased in A-Z, and each text is followed by an end token. Null texts are
    empty: an end token alone. Returns ``row``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one single words) and ``score``
    (log10 probability by this model). All words never seen in training count as one.
    The pairs of first words seen ``frequent`` times or more are dealt over several tasks; scores don't depend on it.
    """
    chunks = stored(docs.select("row", "held_out", "text").mapInArrow(_chunks, _ROWS), "lm-chunks")
    bits = min(12, max(4, math.ceil(math.log2(chunks.count() + 1))))
    send, add = _exchange_words(bits)
    singles = stored(chunks.mapInArrow(send, _ROWS).groupBy("part").applyInArrow(add, _ROWS), "lm-words")
    words = _Words.of(sum((_unpack(r["a"]) for r in _stats(singles)), np.zeros(DISCOUNTED + 3, np.int64)))

    known = chunks.unionByName(singles.where("chunk is not null"))
    send, add = _exchange_pairs(bits, words, frequent)
    pairs = stored(known.groupBy("chunk").applyInArrow(send, _ROWS).groupBy("part").applyInArrow(add, _ROWS), "lm-pairs")
    seen, dealt = np.zeros(DISCOUNTED + 3, np.int64), {}
    for r in _stats(pairs):  # the tallies of dealt first words, at most two for every ``frequent`` words of the corpus
        seen += _unpack(r["a"])
        tally = _unpack(r["c"]).view(np.float64).reshape(DISCOUNTED + 2, -1).T
        for context, t in zip(_unpack(r["b"], np.uint64).tolist(), tally, strict=True):
            dealt[context] = dealt.get(context, 0) + t
    scores = known.unionByName(pairs.where("chunk is not null")).groupBy("chunk").applyInArrow(
        _scorer(bits, words, good_turing(seen[2:].tolist()), frequent, dealt),
        "_row long, n_tokens long, n_known long, base_score double, score double")
    return scores.select(F.col("_row").alias("row"), "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a seventh of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every row of ``documents``, learned from those not held out."""
    unnamed = F.lit(-2**63)  # stands for a null id
    docs = read_table(spark, folder, "documents").select(F.coalesce("doc_id", unnamed).alias("row"), held_out().alias("held_out"), "text")
    return katz_scores(docs).select(F.when(F.col("row") != unnamed, F.col("row")).alias("doc_id"), "*").withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
