"""The draw of target-like documents, against plain Python that hashes every word run as a string."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from rivulet.llm import importance

from tests.conftest import data_dir

WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")
SCHEMA = "doc_id long, text string"


def features(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(folded)
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000
                        for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def drawn_plainly(docs, target, percent):
    docs = [(i, *features(t)) for i, t in docs]
    ours, theirs = Counter(b for d in docs for b in d[2]), Counter(b for t in target for b in features(t)[1])
    s, t = sum(ours.values()), sum(theirs.values())
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * (s + 10_000) / ((ours[b] + 1) * (t + 10_000))))
            for b in range(10_000)]
    rows = []
    for doc_id, n, found in docs:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append([doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    entitled = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for rank, row in enumerate(entitled[:len(entitled) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=repr)


def drawn(docs, target, percent=5):
    return sorted(map(tuple, importance.importance_sample(docs, target, percent).collect()), key=repr)


def test_equals_plain_python_on_the_corpus(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    target = spark.read.parquet(f"{data_dir('sf0.001')}/benchmark.parquet").select("text")
    expected = drawn_plainly([tuple(r) for r in docs.collect()], [r.text for r in target.collect()], 5)
    assert drawn(docs, target) == expected
    assert sum(r[5] is not None for r in expected) >= 5


def test_odd_rows(spark):
    """Null and empty texts, a null id, repeated rows, equal scores and columns named like the results."""
    long = "The Größe of 12 x-rays, " * 9
    rows = [(1, None), (2, ""), (3, " .,"), (4, long), (4, long), (None, long + "é"), (5, "A" * 70 + " b"), (-7, long.upper())]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS weight", "2 AS `range`", "3 AS n_words")
    target = spark.createDataFrame([("of 12 x rays",), (None,)], "text string")
    assert drawn(docs, target, 50) == drawn_plainly(rows, ["of 12 x rays", None], 50)


@pytest.mark.parametrize("texts", [[], ["some words"]])
def test_empty_tables(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], SCHEMA)
    result = importance.importance_sample(docs, spark.createDataFrame([], "text string"))
    assert [(r.n_features, r.rank) for r in result.collect()] == [(3, None)] * len(texts)


@pytest.mark.parametrize("size", [1, 7, 40, 1 << 20])
def test_long_texts_are_cut_without_losing_runs(monkeypatch, size):
    monkeypatch.setattr(importance, "SLICE_BYTES", size)
    texts = ["one two three  four five, one two " * 5, "", "word", "x" * 90 + " one  " + "y" * 50, None]
    compiled = importance.Dictionary((b"one", b"two", b"five", b"word"))
    found = [[] for _ in texts]
    for buckets, owners, _ in compiled.features(pa.array(texts)):
        for bucket, owner in zip(buckets.tolist(), owners.tolist()):
            found[owner].append(bucket)
    assert [sorted(f) for f in found] == [sorted(features(t)[1]) for t in texts]
