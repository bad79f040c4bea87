"""Groups of near-duplicate documents: all links of a Jaccard join on five-word shingles.

Documents with equal shingle sets form a class and are compared once. Two sets with a similarity of
0.8 or more share one of their rarest fifth of shingles, so only those are indexed, and classes
that meet in an inverted list are candidates.

Candidates are searched twice. First by short parity bitmaps, whose distance never exceeds that of the sets
they stand for: that tells apart nearly all classes that merely share a phrase. Classes that may still be joined
by some chain of pairs form a group, and only for those the shingle sets are gathered. Each group is searched by
T-occurrence: the query's short inverted lists are merged by counting, and its long lists are only
probed, by binary search, for sets that can still reach the overlap they need (DivideSkip).

A search returns no more links than it takes to join the sets. Large groups are cut into pieces, and every two
pieces are searched in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.arrow_rows import rows_of
from rivulet.llm.tables import read_table, stored
from rivulet.llm.word_hashes import mix, shingle_hashes, word_hashes

# Similarity 0.8 as a fraction, so that all limits are exact.
PART, WHOLE = 4, 5
# What one side of a search holds at most, about: bitmaps of so many sets, or sets with so many shingles in all.
SETS_PER_SEARCH = 4_000
SHINGLES_PER_SEARCH = 2_000_000
# Shingle frequencies are estimated by this many counters (4 MB at each executor).
_COUNTER_BITS = 22
_SLICE_BITS = 16


def _counters(values: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How many of all ``hashes`` fall to each counter, in steps of a twelfth of a doubling: a table of fixed size.

    It only steers which shingles are indexed and which sets are fetched, never the result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _COUNTER_BITS, np.int64)
        waiting, n = [], 0
        for batch in batches:
            for h in hashes(batch):
                waiting.append(h)
                n += len(h)
                if n >= 1 << 20:
                    np.add.at(total, (np.concatenate(waiting) >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64), 1)
                    waiting, n = [], 0
        if waiting:
            np.add.at(total, (np.concatenate(waiting) >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64), 1)
        parts = np.minimum(total, 65535).astype(np.uint16).reshape(-1, 1 << _SLICE_BITS)
        for i in np.flatnonzero(parts.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([parts[i].tobytes()], pa.binary())], ["part", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.uint16).astype(np.int64) for c in part["counts"])
        levels = np.minimum(12 * np.log2(total + 1), 255).astype(np.uint8)
        return pa.table({"part": part["part"][:1], "levels": pa.array([levels.tobytes()], pa.binary())})

    rows = values.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, levels binary").collect()
    out = np.zeros((1 << (_COUNTER_BITS - _SLICE_BITS), 1 << _SLICE_BITS), np.uint8)
    for r in rows:  # 64 rows of 64 kB at most
        out[r["part"]] = np.frombuffer(r["levels"], np.uint8)
    return out.ravel()


def _text_shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The shingles of each text in column ``text``, in order."""
    for _, words, offsets in word_hashes(batch.column(batch.schema.get_field_index("text"))):
        for i in range(len(offsets) - 1):
            yield shingle_hashes(words[offsets[i]:offsets[i + 1]])


def _set_id(shingles: np.ndarray) -> int:
    """A number for a shingle set; equal sets have equal numbers."""
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5555)).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of ``shingles`` falls to each bit, in 64-bit words.

    There are at least twice as many bits as shingles, a power of two. Each shingle that only one of
    two sets has changes one bit, so bitmaps differ in at most as many bits as the sets in shingles.
    """
    size = max(512, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _sketches(docs: DataFrame, frequency: np.ndarray) -> DataFrame:
    """Per document: number of shingles, class id, the rarest shingles, by which it is indexed, and its bitmap."""
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, keys, bits = [], [], [], []
            for s in _text_shingles(batch):
                n = len(s)
                sizes.append(n)
                classes.append(_set_id(s))
                rare = shared.value[(s >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
                order = (rare << np.uint64(56)) | (s >> np.uint64(8))
                prefix = n - (PART * n + WHOLE - 1) // WHOLE + 1 if n else 0
                keys.append(s[np.argsort(order)[:prefix]].view(np.int64))
                bits.append(parity_bits(s).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "class", "keys", "bits"])
    return docs.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, class long, keys array<long>, bits binary")


def _shingle_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(``class``, ``shingles``) of all ``classes``, recomputed from the texts."""
    wanted = _counters(classes.select("class"), lambda b: iter([mix(b.column(0).to_numpy().view(np.uint64))]))
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for s in _text_shingles(batch):
                number = _set_id(s)
                if shared.value[int(mix(np.array([number], np.int64).view(np.uint64))[0]) >> (64 - _COUNTER_BITS)]:
                    found[number] = s.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["class", "shingles"])
    return docs.select("text").mapInArrow(sets, "class long, shingles binary").join(classes, "class", "left_semi").dropDuplicates(["class"])


class InvertedLists:
    """Shingle sets by shingle: for each value, the list of sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets], np.int64)
        values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(values, kind="stable")  # keeps the owners of a value sorted
        self.values, self.owners = values[order], owners[order]

    def similar(self, query: int, among: np.ndarray) -> np.ndarray:
        """Which of the sets ``among`` (a mask) have a similarity of at least 0.8 with the set ``query``.

        T-occurrence search by DivideSkip: short lists are merged by counting, long lists are only probed by
        binary search for sets that can still reach the overlap they need.
        """
        own = self.sets[query]
        # Overlap o is enough if 5 o >= 4 (|q| + |s| - o).
        needed = -(-PART * (len(own) + self.sizes) // (PART + WHOLE))
        possible = among & (needed <= np.minimum(len(own), self.sizes))
        if not possible.any():
            return possible
        low, high = np.searchsorted(self.values, own, "left"), np.searchsorted(self.values, own, "right")
        by_length = np.argsort(high - low, kind="stable")
        least = int(needed[possible].min())
        n_long = min(int(least / (1 + 0.5 * np.log2(1 + (high - low).max()))), least - 1)
        short, long = by_length[:len(own) - n_long], by_length[len(own) - n_long:]
        counts = np.bincount(np.concatenate([self.owners[low[i]:high[i]] for i in short]), minlength=len(self.sets))
        alive = np.flatnonzero(possible & (counts >= needed - n_long))
        for i in long:
            part = self.owners[low[i]:high[i]]
            at = np.minimum(np.searchsorted(part, alive), len(part) - 1)
            counts[alive] += part[at] == alive
        found = np.zeros(len(self.sets), bool)
        found[alive[counts[alive] >= needed[alive]]] = True
        return found


class Bitmaps:
    """Parity bitmaps of sets, which rule out most pairs that aren't similar."""

    def __init__(self, sizes: np.ndarray, bitmaps: list[np.ndarray]):
        self.sizes = sizes
        self.words = np.array([len(b) for b in bitmaps])
        self.rows = np.arange(len(bitmaps))
        self.full, self.halves = {}, {}
        for words in np.unique(self.words).tolist():
            members = self.words == words
            self.rows[members] = np.arange(members.sum())
            table = np.stack([b for b in bitmaps if len(b) == words])
            self.full[words] = table
            self.halves[words // 2] = table[:, :words // 2] ^ table[:, words // 2:]

    def similar(self, query: int, among: np.ndarray) -> np.ndarray:
        """Which of the sets ``among``, all at least as large as the set ``query``, may have a similarity of at least 0.8.

        Sizes in question differ by less than a factor of two, so bitmaps are equally long or twice as long.
        """
        words, found = self.words[query], np.zeros(len(among), bool)
        among = among & (PART * self.sizes <= WHOLE * self.sizes[query])
        for length, tables in ((words, self.full), (2 * words, self.halves)):
            rows = np.flatnonzero(among & (self.words == length))
            if len(rows):
                apart = np.bitwise_count(tables[words][self.rows[rows]] ^ self.full[words][self.rows[query]]).sum(axis=1, dtype=np.int64)
                found[rows] = (PART + WHOLE) * apart <= (WHOLE - PART) * (self.sizes[query] + self.sizes[rows])
        return found


def spanning_links(sizes: np.ndarray, side: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all sets which chains of similar pairs join; sets are sorted by size.

    If there are two sides, only pairs across them count. Sets that are joined already aren't compared again,
    so a group of copies takes one search.
    """
    links, component, place = [], np.arange(len(sizes)), np.arange(len(sizes))
    across = side.min() != side.max()
    for query in range(len(sizes) - 1):
        among = (place > query) & (component != component[query])
        if across:
            among &= side != side[query]
        if among.any():
            for other in np.flatnonzero(similar(query, among)).tolist():
                if component[other] != component[query]:
                    component[component == component[other]] = component[query]
                    links.append((query, other))
    return links


def _searched(members: DataFrame, value: str, per_task: int, index: Callable[[np.ndarray, list[np.ndarray]], object]) -> DataFrame:
    """Spanning links (``a``, ``b``) among the classes of each group.

    ``members`` has ``group, class, n`` and the binary ``value``. A group whose ``weight`` exceeds ``per_task`` is cut into
    pieces, and every two pieces meet in one search. Pairs stay inside the search; only links leave it.
    """
    load = members.groupBy("group").agg(F.ceil(F.sum("weight") / per_task).cast("int").alias("pieces"), F.count("*").alias("_size"))
    cut = members.join(load.where("_size > 1"), "group").withColumn("piece", F.pmod(F.xxhash64("class"), F.col("pieces")).cast("int"))
    met = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    rows = cut.select("group", "class", "n", value, "piece", met.alias("_other")).select(
        F.xxhash64("group", F.least("piece", "_other"), F.greatest("piece", "_other")).alias("search"), "n", "class", "piece", value)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in groupby(rows_of(batches), itemgetter(0)):
            _, sizes, classes, sides, values = zip(*found)
            if len(classes) > 1:
                n = np.array(sizes, np.int64)
                links = spanning_links(n, np.array(sides), index(n, [np.frombuffer(v, np.uint64) for v in values]).similar)
                if links:
                    a, b = zip(*links)
                    yield pa.record_batch({"a": pa.array([classes[i] for i in a], pa.int64()), "b": pa.array([classes[i] for i in b], pa.int64())})
    return rows.repartition("search").sortWithinPartitions("search", "n", "class").mapInArrow(search, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(``class``, ``component``) of all classes in ``links`` (``a``, ``b``); the smallest class names a component.

    Names pass along links and jump to the name of their name, so even long chains take few rounds.
    """
    ends = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    edges = stored(links.select(ends.alias("e")).select("e.*").distinct(), "component-links")
    roots = stored(edges.groupBy("x").agg(F.least("x", F.min("y")).alias("root")), "component-roots")
    while True:
        near = edges.join(roots.select(F.col("x").alias("y"), F.col("root").alias("next")), "y").groupBy("x").agg(F.min("next").alias("next"))
        jump = roots.select(F.col("x").alias("root"), F.col("root").alias("further"))
        best = stored(roots.join(near, "x").select("x", F.least("root", "next").alias("root"), F.col("root").alias("old")).join(jump, "root").select(
            "x", F.least("root", "further").alias("root"), "old"), "component-roots")
        roots = best.select("x", "root")
        if best.where("root <> old").isEmpty():
            return roots.toDF("class", "component")


def _components(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """(``class``, ``component``) of every class that has a near duplicate."""
    classes = sketches.where("n_shingles > 0").groupBy("class").agg(F.first("n_shingles").alias("n"), F.first("keys").alias("keys"))
    postings = classes.select(F.explode("keys").alias("key"), "class", "n")
    # Lists with the same members are one group.
    of_list = Window.partitionBy("key")
    listed = postings.select("class", "n", F.count("*").over(of_list).alias("c"),
                             F.sum(F.shiftright(F.xxhash64("class"), 20)).over(of_list).alias("list")).where("c > 1")
    members = stored(listed.select(F.xxhash64("list", "c").alias("group"), "class", "n").distinct(), "list-members")
    bitmaps = sketches.select("class", "bits").join(members.select("class"), "class", "left_semi").dropDuplicates(["class"])
    rough = connected(_searched(members.withColumn("weight", F.lit(1)).join(bitmaps, "class"), "bits", SETS_PER_SEARCH, Bitmaps))

    sets = _shingle_sets(docs, rough.select("class")).join(rough.withColumnRenamed("component", "group"), "class")
    n = (F.octet_length("shingles") / 8).cast("long")
    return connected(_searched(sets.withColumn("n", n).withColumn("weight", n), "shingles", SHINGLES_PER_SEARCH, lambda _, s: InvertedLists(s)))


def _grouped(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``text_key``, ``n_shingles``, ``component``) for every row; ``component`` is a class number.

    Texts without words share a class, though they form no group.
    """
    docs = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    frequency = _counters(docs.select("text"), _text_shingles)
    sketches = stored(_sketches(docs, frequency), "shingle-sketches")
    labels = _components(docs, sketches)
    return sketches.drop("keys", "bits").join(labels, "class", "left").withColumn("component", F.coalesce("component", "class"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``text_key``, ``n_shingles``, ``component_id``) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document itself included.
    A text with fewer than five words is one shingle; null texts and texts without words have none
    and link with nothing. Repeated rows are copies of each other. ``text_key`` is a hash of the text.
    """
    rows = _grouped(docs)
    first = rows.groupBy("component").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "component").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``; other rows are unchanged.

    A repeated row stays once. Documents without words are in no group and stay. Ids may be null or
    belong to several texts: groups are told apart by their texts, and null comes after all ids.
    """
    rows = _grouped(docs)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key"))
    kept = rows.where("n_shingles > 0").groupBy("component").agg(F.min(row).alias("row")).select("row._kept_id", "row._kept_key").unionByName(
        rows.where("n_shingles = 0").select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key")))
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    keyed = docs.withColumn("_key", key)
    stay = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_key") == F.col("_kept_key")), "left_semi")
    return stay.dropDuplicates(["doc_id", "_key"]).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of every row of ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
