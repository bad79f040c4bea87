"""Token counts through a cache of texts that were counted before.

The cache is a Parquet table of (content digest, tokenizer digest, count). Texts are looked up by
digest; each distinct text that is missing is encoded once, and its count joins the cache.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import beside_others, read_table
from rivulet.llm.word_hashes import located_words
from rivulet.session import checkpoint_root

LIMIT = 2048
CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"
# Words whose counts a worker remembers (16 bytes each); beyond that it starts afresh.
REMEMBERED_WORDS = 2_000_000
_WORDS_AT_ONCE = 2_000


class WordTokens:
    """Token counts of words, each encoded once and then remembered by its hash."""

    def __init__(self, definition: str):
        # Spark runs a worker on every core, so the library's own threads would only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def _encoded(self, words: list[str]) -> list[int]:
        return [len(e) for i in range(0, len(words), _WORDS_AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(words[i:i + _WORDS_AT_ONCE], add_special_tokens=False)]

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        totals = np.zeros(len(texts), np.int64)
        for words in located_words(texts):
            distinct, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            at = np.searchsorted(self.hashes, distinct)
            known = np.append(self.hashes, np.uint64(0))[at] == distinct
            known &= at < len(self.hashes)
            counts = np.append(self.counts, 0)[at]
            new = np.flatnonzero(~known)
            if len(new):
                data = words.data.tobytes()
                begin, end = words.begin[example[new]].tolist(), words.end[example[new]].tolist()
                counts[new] = self._encoded([data[b:e].decode() for b, e in zip(begin, end)])
                if len(self.hashes) + len(new) > REMEMBERED_WORDS:
                    self._forget()
                    at = np.zeros_like(at)
                self.hashes = np.insert(self.hashes, at[new], distinct[new])
                self.counts = np.insert(self.counts, at[new], counts[new])
            sums = np.concatenate(([0], np.cumsum(counts[which])))[words.offsets]
            totals[words.first:words.first + len(sums) - 1] = np.diff(sums)
        return totals


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> WordTokens:
    """The counter that a worker keeps for its next tasks."""
    return WordTokens(definition)


def _encoder(definition: str):
    """A function over Arrow batches (content, text) that counts each text's tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"content": batch.column(0), "n_tokens": _word_tokens(definition).of_texts(batch.column(1))})
    return count


def _cached(spark: SparkSession, path: str) -> DataFrame:
    """The cache at ``path``; empty if there is none yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def _counted(docs: DataFrame, tokenizer: str, cache: str | None) -> DataFrame:
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    path = cache or f"{checkpoint_root(spark)}/token-counts-{uuid.uuid4().hex}"
    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.btrim(F.regexp_replace(text, "[ \\t-\\r]+", " ")), 256))
    keyed = docs.withColumn("_content", content)

    known = _cached(spark, path).where(F.col("tokenizer") == version)
    missing = (keyed.select(F.col("_content").alias("content"), text.alias("text"))
               .join(known.select("content"), "content", "left_anti")
               .groupBy("content").agg(F.first("text").alias("text")))
    counted = missing.mapInArrow(_encoder(definition), "content binary, n_tokens long")
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(path)

    # Runs that fill a cache at the same time may add a text twice, with equal counts.
    known = _cached(spark, path).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    kept = [c for c in docs.columns if c != "text"]
    return (keyed.select(*kept, F.octet_length(text).cast("long").alias("n_bytes"), F.col("_content").alias("content"))
            .join(known, "content").select(*kept, "n_bytes", "n_tokens"))


def token_counts(docs: DataFrame, tokenizer: str, cache: str | None = None) -> DataFrame:
    """``docs`` without ``text``, with ``n_bytes`` and ``n_tokens`` of the whole text.

    ``tokenizer`` is the path of a definition for the ``tokenizers`` library that drops white
    space, so that the words of a text can be encoded one by one. No begin, end or padding tokens
    are added and nothing is truncated. Texts that differ only in how much white space lies
    between words share a cache entry. ``cache`` is the folder of the table, which grows by the
    texts that it lacks; without it the call keeps a cache of its own in the shared folder. A null
    text counts as empty.
    """
    return beside_others(docs, ["text"], ["n_bytes", "n_tokens"], lambda d: _counted(d, tokenizer, cache))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every row of ``documents``, and whether it exceeds 2048 tokens.

    The tokenizer's file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts(docs, tokenizer).withColumn("over_limit", F.col("n_tokens") > LIMIT)
