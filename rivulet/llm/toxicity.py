"""Toxicity scores: boosted trees over a few dense measures of a text, calibrated to probabilities.

The lexicon isn't given: it is learned as word beginnings that labelled toxic texts hold far more
often than others, so it follows every language and inflection in the labels. Digits and signs that
stand for letters (1d10t) are read as those letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.tables import read_table, stored
from rivulet.llm.word_hashes import SLICE_BYTES, mix, powers

THRESHOLD = 0.3
# The classifier learns from at most this many labelled documents, chosen by hash.
SAMPLE_DOCS = 20_000
MEASURES = ("lexicon_rate", "lexicon_hits", "second_person_near", "second_person_rate", "capitals",
            "punctuation", "exclamations", "obfuscated_rate", "length")
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "ur", "u", "du", "dich", "dir", "dein", "ihr", "euch", "tu", "te", "toi",
                 "ton", "vous", "votre", "usted", "ustedes", "vosotros", "tú", "ti")
NEAR_WORDS = 5
_PREFIXES = (4, 5, 6, 7)
# Characters that stand for letters inside obfuscated words.
_LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


def _byte_table() -> np.ndarray:
    """A value per byte: the letter's for letters and lookalikes, 0 for what separates words."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[:128] = np.where([chr(i).isalpha() for i in range(128)], values[:128], 0)
    values[65:91] = values[97:123]
    for sign, letter in _LOOKALIKES.items():
        values[ord(sign)] = values[ord(letter)]
    return values


_TABLE = _byte_table()
_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 97) & (_BYTES < 123)) | ((_BYTES >= 65) & (_BYTES < 91)) | (_BYTES >= 128)
_UPPER = (_BYTES >= 65) & (_BYTES < 91)
_MARK = np.isin(_BYTES, [ord(c) for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"])


@dataclass
class _Slice:
    """Words of some texts: begin and end byte, running hash sums, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray
    words: np.ndarray

    def hashes(self, length: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the words with at least ``length`` bytes and hashes of those bytes."""
        at = np.arange(len(self.begin)) if length is None else np.flatnonzero(self.end - self.begin >= length)
        begin = self.begin[at]
        end = self.end[at] if length is None else begin + length
        return at, mix((self.sums[end] - self.sums[begin]) * self.inverse[begin] + np.uint64(length or 0))


def _slices(texts: pa.Array) -> Iterator[_Slice]:
    """The words of all ``texts``, about a megabyte of whole texts at a time."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part, starts = data[offsets[first]:offsets[last]], offsets[first:last] - offsets[first]
        n = len(part)
        up, inverse = powers(n)
        values = _TABLE[part]
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = values != 0
        border = np.zeros(n + 1, dtype=bool)
        border[starts] = True
        begin = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * up[:n], out=sums[1:])
        yield _Slice(part, np.append(starts, n), begin, end, sums, inverse, np.searchsorted(begin, np.append(starts, n)))
        first = last


def _found(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if len(sorted_set) == 0:
        return np.zeros(len(values), bool)
    return sorted_set[np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)] == values


def _pronouns() -> np.ndarray:
    return np.sort(np.concatenate([s.hashes(None)[1] for s in _slices(pa.array(SECOND_PERSON))]))


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[edges])


def _measures(texts: pa.Array, lexicon: np.ndarray, pronouns: np.ndarray) -> np.ndarray:
    """One row of ``MEASURES`` per text."""
    rows = [np.empty((0, len(MEASURES)), np.float32)]
    for s in _slices(texts):
        n = len(s.begin)
        hit = np.zeros(n, bool)
        for length in _PREFIXES:
            at, h = s.hashes(length)
            hit[at[_found(h, lexicon)]] = True
        person = _found(s.hashes(None)[1], pronouns)
        # A hit is near a pronoun if one lies within five words in the same text.
        text_of = np.repeat(np.arange(len(s.words) - 1), np.diff(s.words))
        near = np.zeros(n, bool)
        where, persons = np.flatnonzero(hit), np.flatnonzero(person)
        if len(where) and len(persons):
            for side in (0, 1):
                other = persons[np.clip(np.searchsorted(persons, where) - side, 0, len(persons) - 1)]
                near[where] |= (np.abs(other - where) <= NEAR_WORDS) & (text_of[other] == text_of[where])
        letters = np.concatenate(([0], np.cumsum(_LETTER[s.data])))
        mixed = letters[s.end] - letters[s.begin]
        obfuscated = (mixed > 0) & (mixed < s.end - s.begin)
        words = np.maximum(np.diff(s.words), 1)
        size = np.maximum(np.diff(s.starts), 1)
        hits = _per_text(hit, s.words)
        rows.append(np.column_stack([
            hits / words, np.log1p(hits), _per_text(near, s.words) / np.maximum(hits, 1), _per_text(person, s.words) / words,
            _per_text(_UPPER[s.data], s.starts) / np.maximum(np.diff(letters[s.starts]), 1),
            _per_text(_MARK[s.data], s.starts) / size, _per_text(s.data == ord("!"), s.starts) / words,
            _per_text(obfuscated, s.words) / words, np.log1p(words)]).astype(np.float32))
    return np.concatenate(rows)


def _with_measures(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``docs`` plus the measures of ``text`` in ``_measures``; all other columns pass through."""
    at, pronouns = docs.columns.index("text"), _pronouns()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _measures(batch.column(at), lexicon, pronouns)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, values.size + 1, len(MEASURES)), pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "_measures"])
    return docs.mapInArrow(measure, T.StructType([*docs.schema.fields, T.StructField("_measures", T.ArrayType(T.FloatType()))]))


def _beginnings(sample: DataFrame, among: np.ndarray | None = None) -> DataFrame:
    """(``hash``, ``toxic``, ``clean``): in how many texts of each kind a word beginning occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, done = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64), 0
            for s in _slices(batch.column(0)):
                text_of = np.repeat(np.arange(len(s.words) - 1), np.diff(s.words)) + done
                done += len(s.words) - 1
                found, owners = [], []
                for length in _PREFIXES:
                    at, h = s.hashes(length)
                    keep = slice(None) if among is None else _found(h, among)
                    found.append(h[keep])
                    owners.append(text_of[at][keep])
                h, t = np.concatenate(found), np.concatenate(owners)
                order = np.lexsort((t, h))
                h, t = h[order], t[order]
                once = np.append(True, (h[1:] != h[:-1]) | (t[1:] != t[:-1]))[:len(h)]
                t = t[once]
                h, where = np.unique(h[once], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h.view(np.int64)), pa.array(np.bincount(where, toxic[t], len(h)).astype(np.int64)),
                     pa.array(np.bincount(where, 1 - toxic[t], len(h)).astype(np.int64))], ["hash", "toxic", "clean"])
    return (sample.select("text", "toxic").mapInArrow(count, "hash long, toxic long, clean long")
            .groupBy("hash").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _lexicon(sample: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """Hashes of the word beginnings that mark toxic texts.

    At least three quarters of the texts with such a beginning are toxic, and that many would come
    up by chance with a probability under 1 % over all beginnings tried (Chernoff's bound).
    """
    tried = _beginnings(sample.where("toxic = 1")).where("toxic >= 3").select("hash").toPandas()["hash"].to_numpy(np.int64)
    if len(tried) == 0:
        return np.empty(0, np.uint64)
    counts = _beginnings(sample, np.sort(tried.view(np.uint64))).toPandas()
    n, base = counts.toxic + counts.clean, toxic / (toxic + clean)
    share = counts.toxic / n
    other = np.where(share < 1, (1 - share) * np.log(np.maximum(1 - share, 1e-12) / (1 - base)), 0)
    surprise = n * (share * np.log(np.maximum(share, 1e-12) / base) + other)
    chosen = counts.hash[(share >= 0.75) & (surprise > np.log(len(tried) / 0.01))]
    return np.sort(chosen.to_numpy(np.int64).view(np.uint64))


@dataclass
class ToxicityModel:
    """A lexicon, boosted trees and their calibration; without trees, one share for all texts."""

    lexicon: np.ndarray
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` plus ``score``, the probability that ``text`` is toxic. Null counts as empty."""
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.share))
        raw = _raw_scores(_with_measures(docs, self.lexicon), self.trees)
        scored = self.calibration.setPredictionCol("_score").transform(raw)
        return scored.select(*[F.col(c) for c in docs.columns], F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _vectors(df: DataFrame) -> DataFrame:
    df = df.select("*", *[F.col("_measures")[i].cast("double").alias(f"_m{i}") for i in range(len(MEASURES))])
    return VectorAssembler(inputCols=[f"_m{i}" for i in range(len(MEASURES))], outputCol="_vector").transform(df)


def _raw_scores(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(_vectors(df)).withColumn("_raw", vector_to_array("_probability")[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    At most ``sample_docs`` labelled documents are used, chosen by a hash of the id. Labels that
    are neither 0 nor 1 are left out. With fewer than two texts of either kind there is nothing to
    tell apart, and the model gives every text the share of toxic ones.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = stored(sample.dropDuplicates(["doc_id"]), "toxicity-sample")
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if min(toxic, clean) < 2:
        return ToxicityModel(np.empty(0, np.uint64), toxic / max(toxic + clean, 1))
    lexicon = _lexicon(sample, toxic, clean)
    rows = _vectors(stored(_with_measures(sample, lexicon).select("doc_id", "toxic", "_measures"), "toxicity-measures"))
    trees = (GBTClassifier(featuresCol="_vector", labelCol="toxic", predictionCol="_predicted",
                           maxIter=15, maxDepth=3, stepSize=0.3, seed=1)
             .setProbabilityCol("_probability").setRawPredictionCol("_margin").fit(rows))
    raw = _raw_scores(rows.drop("_vector", *[f"_m{i}" for i in range(len(MEASURES))]), trees)
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="toxic").fit(raw)
    return ToxicityModel(lexicon, toxic / (toxic + clean), trees, calibration)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged."""
    model = train_toxicity(docs, labels.where(~held_out()))
    scored = model.score(docs.withColumnsRenamed({c: f"_d{i}" for i, c in enumerate(docs.columns) if c != "text"}))
    return scored.where(F.col("score") < threshold).select(
        *[F.col("text" if c == "text" else f"_d{i}").alias(c) for i, c in enumerate(docs.columns)])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every row of ``documents``, learned from the labels not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score",
                                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
