"""Corpus operators against plain-Python versions, on small made-up rows with odd ones among them."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm.decontamination import benchmark_overlaps, without_benchmark
from rivulet.llm.html_extraction import extract_articles
from rivulet.llm.language_model import document_scores, katz_scores
from rivulet.llm.mixing import frame_schedule, in_mixture_order, mixed, target_shares
from rivulet.llm.near_duplicates import near_duplicate_groups, parity_bits, without_near_duplicates
from rivulet.llm.personal_data import personal_data_report, personal_spans
from rivulet.llm.quality import quality_filter
from rivulet.llm.sharding import balanced_shards
from rivulet.llm.token_counts import token_counts
from rivulet.llm.toxicity import train_toxicity, without_toxic

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ba", "ko", "ti", "ré", "um"]) for _ in range(r.randint(1, 4))) for _ in range(n))


def odd_texts():
    base = prose(1, 120).split()
    near = [*base[:60], "changed", *base[61:]]
    return [None, "", " \n\t", "one", prose(2, 4), " ".join(base), " ".join(near), " ".join(base), "Y Z\n" * 3000, prose(3, 20000),
            "mail a.b@c-d.org, +1 (269) 555-3296 or 16.195.23.156; 4111 1111 1111 1111", "éé@x.y 1.2.3.4.5 999.1.1.1", prose(4, 80)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i else None, None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, prose(9, 30), None, "s1", 1)], SCHEMA)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = docs.where("doc_id is not null").distinct().collect()
    sets = {}
    for r in rows:
        w = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect() if r.doc_id is not None}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = [r.doc_id for r in without_near_duplicates(docs.withColumn("n", F.lit(1))).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(i for i, g in group.items() if i == g) and None in kept
    assert near_duplicate_groups(empty).count() == 0


def test_unrelated_texts_stay_whatever_their_ids(spark):
    texts = [prose(60 + i, 40) for i in range(4)]
    ids = [None, None, 7, 7, None, 9, 7, 7]
    rows = [(i, t, "en", "s", 1) for i, t in zip(ids, [*texts, texts[0], texts[2], "", " "], strict=True)]
    kept = [(r.doc_id, r.text) for r in without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(kept, key=str) == sorted([*zip(ids, texts, strict=False), (7, ""), (7, " ")], key=str)


def test_bitmaps_are_never_further_apart_than_their_sets():
    r = np.random.default_rng(5)
    for n in (1, 5, 255, 256, 257, 3000):
        a = r.integers(0, 1 << 63, n, dtype=np.uint64)
        for changed in (0, n // 10, n):
            b = np.concatenate([a[changed:], r.integers(0, 1 << 63, changed + n // 9, dtype=np.uint64)])
            x, y = sorted((parity_bits(a), parity_bits(b)), key=len)
            while len(y) > len(x):
                y = y[:len(y) // 2] ^ y[len(y) // 2:]
            assert np.bitwise_count((x ^ y).view(np.uint64)).sum() <= len(np.setxor1d(a, b))


def test_near_copies_in_chains_and_crowds(spark):
    """Bitmaps of both sizes meet here: 255 to 262 shingles need 512 or 1024 bits."""
    base = prose(31, 262).split()
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1:262 - i % 5]]) for i in range(0, 250, 5)]
    texts += [" ".join([*base[:130], *prose(32 + i, 130).split()]) for i in range(5)]
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(texts)]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == dict(enumerate(group)) and len(set(group)) == 6


def test_quality_measures(docs, empty):
    for r in quality_filter(docs).collect():
        if r.doc_id == 8:
            assert (r.n_words, r.n_dup_lines, r.n_repeat_words, r.kept) == (6000, 2999, 6000, False)
        if r.doc_id in (0, 1, 2):
            assert (r.n_words, r.base_failed, r.kept) == (0, True, False)
    assert quality_filter(empty).count() == 0


def test_personal_data(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in personal_data_report(spark, scratch_dir).collect()}
    spans = "email:5:16,phone:18:35,ip:39:52,card:54:73"
    assert found[10].spans == spans and found[10].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (found[11].n_ip, found[11].n_email, found[0].spans) == (1, 0, "")


def test_voted_personal_data(spark, scratch_dir):
    """Looser candidates need evidence. All people, numbers and keys here are made up for the test."""
    r = random.Random(8)
    personal, other = [], []
    for i in range(30):
        key = "".join(r.choice("0123456789abcdef") for _ in range(40))
        number, name = f"{r.randint(210, 989)}-{r.randint(210, 989)}-{r.randint(1000, 9999)}", f"{r.choice(['Anna', 'Peter'])} Tamiko{'abcdefghij'[i % 10]}"
        personal += [("secret", 'token = "', key), ("phone", "please call ", number), ("id", "my ssn ", f"{r.randint(100, 600)}-45-6{i:03d}"),
                     ("email", "mail ", f"user{i} (at) tamiko (dot) org"), ("name", "my name is ", name)]
        other += [("commit ", key), ("order no ", number), ("part no ", f"000-45-6{i:03d}"), ("the path ", f"some/folder/with-words/file{i}"),
                  ("a book by ", name)]
    texts = [f"{prose(i, 5)}\n{before}{value}, {prose(i, 3)}" for i, (_, before, value) in enumerate([*personal, *[(None, *o) for o in other]])]
    spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "")], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {x.doc_id: x.spans for x in personal_data_report(spark, scratch_dir).collect()}
    expected = {-1: "", -2: ""}
    for i, text in enumerate(texts):
        kind, _, value = personal[i] if i < len(personal) else (None, None, None)
        expected[i] = f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" if kind else ""
    assert {i: (s, expected[i], texts[i]) for i, s in found.items() if s != expected[i]} == {}


def test_no_personal_data_in_empty_table(empty):
    assert personal_spans(empty).count() == 0


def test_substituted_benchmark_passages_are_found(spark, docs, empty):
    item = prose(20, 40).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (None, "x " * 20)], "item_id long, text string")
    more = spark.createDataFrame([(50, f"{prose(21, 30)} {' '.join(changed)} {prose(22, 30)}", "en", "s", 1)], SCHEMA)
    every = docs.unionByName(more)
    assert [(r.doc_id, r.item_id) for r in benchmark_overlaps(every, bench).collect()] == [(50, 1)]
    assert without_benchmark(every, bench).count() == docs.count()
    assert benchmark_overlaps(empty, bench).count() == 0 == benchmark_overlaps(docs, bench.limit(0)).count()


def test_no_accepted_substitution_is_missed(spark):
    """Passages of one item with random words replaced, against the rule itself; also short items and odd columns."""
    r = np.random.default_rng(3)
    items = {1: prose(40, 30), 2: prose(41, 9), 3: prose(42, 6), 4: prose(43, 4)}
    rows, expected = [], set()
    for n in range(400):
        item = 1 + n % 4
        words = items[item].split()
        start = int(r.integers(0, max(1, len(words) - 13)))
        passage = words[start:start + 13]
        for i in r.choice(len(passage), int(r.integers(0, min(6, len(passage)))), replace=False):
            passage[i] = f"x{i}"
        same = [a == b for a, b in zip(passage, words[start:start + 13], strict=True)]
        if sum(same) >= {1: 9.75, 2: 6.75, 3: 6, 4: 99}[item]:
            expected.add((n, item))
        rows.append((n, " ".join(["before", *passage, "after"]), "en", "s", 1))
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'mine' AS seed", "'mine' AS item_words", "0 AS item_id")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = benchmark_overlaps(docs, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert {r.seed for r in found.collect()} == {"mine"} and len({i for _, i in expected}) == 3


def test_every_prefix_of_the_mixture_keeps_the_weights(spark, docs, empty):
    sources = spark.createDataFrame([(i, "abc"[min(i % 7, 2)]) for i in range(900)], "doc_id long, source string")
    shares = target_shares(sources, {"a": 5, "b": 3, "c": 2})
    weight = {r.source: r.slots / r.frame for r in shares.collect()}
    served = collections.Counter()
    for r in frame_schedule(shares).orderBy("slot").collect():
        served[r.source] += 1
        assert all(abs(served[s] - weight[s] * (r.slot + 1)) < 1 for s in weight)
    placed = mixed(docs.withColumn("slot", F.lit("mine"))).collect()
    assert len(placed) == docs.count() == len({(r.mix_slot, r.mix_place) for r in placed}) and placed[0].slot == "mine"
    assert mixed(empty).count() == 0


def test_shards_are_even_and_gapless(docs, empty):
    rows = balanced_shards(docs.withColumn("size", F.lit("mine")), 4).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert balanced_shards(empty).count() == 0


def test_copies_share_a_shard(spark):
    """Of many groups of copies, only those on the cuts between the four shards and the one of over half a shard are split."""
    groups = [n for n in range(400) for _ in range(2 + n % 4)] + [999] * 500
    rows = [(i, f"text {n}", "en", "s", 1) for i, n in enumerate([*groups, *range(2000, 3000)])]
    shards = collections.defaultdict(set)
    for r in balanced_shards(spark.createDataFrame(rows, SCHEMA), 4).collect():
        shards[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 4


def test_shard_prefixes_keep_the_weights(spark, empty):
    """Source a has nine tenths of the documents, but half the weight: b lasts for a fifth of each shard."""
    rows = [(i, prose(i, 8), "en", "b" if i % 10 == 0 else "a", 1) for i in range(8000)]
    ordered = in_mixture_order(spark.createDataFrame(rows, SCHEMA), {"a": 1, "b": 1})
    shards = collections.defaultdict(dict)
    for r in balanced_shards(ordered, 4, order="mix_position").collect():
        shards[r.shard][r.slot] = (r.mix_position, r.source)
    assert [sorted(s) for _, s in sorted(shards.items())] == [list(range(2000))] * 4
    for s in shards.values():
        placed = [s[i] for i in range(2000)]
        assert placed == sorted(placed)
        assert all(abs(sum(source == "b" for _, source in placed[:n]) / n - 0.5) < 0.15 for n in (150, 200, 250, 300))
    assert balanced_shards(in_mixture_order(empty), order="mix_position").count() == 0


def test_token_counts_equal_the_library(docs, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    more = docs.sparkSession.createDataFrame([(99, "it's <|endoftext|>a b  10x\x1cÉ é <|startoftext|>", None, None, None)], SCHEMA)
    for _ in range(2):  # the second time, every text is in the cache
        rows = token_counts(docs.unionByName(more).withColumn("x", F.col("text")), path, f"{scratch_dir}/cache").collect()
        assert len(rows) == docs.count() + 1
        assert all(r.n_tokens == len(tokenizer.encode(r.x or "", add_special_tokens=False).ids) for r in rows)
    assert docs.sparkSession.read.parquet(f"{scratch_dir}/cache").groupBy("content").count().where("count > 1").count() == 0


def test_articles_without_their_surroundings(spark):
    page = ("<html><head><title>t</title><script>'<p>no</p>'</script></head><body><nav><p>menu</nav><div class='cookie-notice'>ok?</div>"
            "<article><h1>Head &amp; tail</h1><p>First <b>bo</b>ld<br>line<p>Second &lt;{}<form>send</form></article>"
            "<div id=comments><p>me too</p></div><footer>f</footer>")
    rows = [(i, "http://h.example.org/", page.format(i)) for i in range(3)] + [(7, None, None), (8, "odd", "plain < text")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("article", F.lit(1))
    texts = {r.page_id: r.text for r in extract_articles(df).collect()}
    assert texts == {**{i: f"Head & tail\nFirst bold line\nSecond <{i}" for i in range(3)}, 7: "", 8: "plain < text"}


def test_articles_keep_a_short_heading(spark):
    rows = [(i, "http://h.example.org/", f"<body><article><h1>Title {i}</h1><div><p>{prose(i, 200)}</p></div></article>") for i in range(4)]
    texts = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"Title {i}\n{prose(i, 200)}" for i in range(4)}


def test_template_text_goes_and_named_articles_stay(spark):
    """The notice has no name, but is on every page; the article's element and a heading have names of surroundings."""
    page = ("<body><div class='content with-sidebar'><h1>Title {0}</h1><div><p>Follow us for more</p></div><p>{1}</p>"
            "<h2 id='related-work'>Related work {0}</h2><p>{2}</p><div class='ad'>Buy {0}</div></div>")
    rows = [(i, "http://h.example.org/", page.format(i, prose(i, 50), prose(100 + i, 50))) for i in range(4)]
    texts = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"Title {i}\n{prose(i, 50)}\nRelated work {i}\n{prose(100 + i, 50)}" for i in range(4)}


def test_shared_headings_names_of_paragraphs_and_unnamed_comments(spark):
    """"Conclusion" is on every page but in the article, "share-price" isn't a button, and comments lie in a plain section."""
    page = ("<body><article><h1>Title {0}</h1><p>{1}</p><p class='share-price'>Price {0}</p><h2>Conclusion</h2><p>{2}</p></article>"
            "<section><h3>Comments</h3><div><p>I liked part {0}</p></div></section>")
    rows = [(i, "http://h.example.org/", page.format(i, prose(i, 50), prose(100 + i, 50))) for i in range(5)]
    texts = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"Title {i}\n{prose(i, 50)}\nPrice {i}\nConclusion\n{prose(100 + i, 50)}" for i in range(5)}


def test_pages_and_counts_of_odd_tables(spark, scratch_dir):
    """Empty tables, repeated rows and a very long page."""
    pages = "page_id long, url string, html string"
    assert extract_articles(spark.createDataFrame([], pages)).count() == 0
    long = "<p>" + "word &amp; " * 200_000
    found = extract_articles(spark.createDataFrame([(1, "http://a.b/", long), (2, None, "<p>x"), (2, None, "<p>x")], pages)).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(1, ("word & " * 200_000).strip()), (2, "x"), (2, "x")]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_counts(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0


def test_word_model_takes_any_id(spark, scratch_dir):
    texts = [(-5, "a b"), (None, "a b"), (2**62 + 1, "a b"), (7, "a b"), (7, "a b")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = document_scores(spark, scratch_dir).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in found) == sorted((str(i), 3) for i, _ in texts)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in found)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/empty/documents.parquet")
    assert document_scores(spark, f"{scratch_dir}/empty").count() == 0


def test_word_model_adds_up(spark, docs):
    """Behind a known word, the probabilities of all words and of an unknown one sum to one."""
    training = docs.where("doc_id in (4, 5, 6, 12)").select(F.col("doc_id").alias("row"), F.lit(False).alias("held_out"), F.lower("text").alias("text"))
    words = sorted({w for r in training.collect() for w in r.text.split()})
    first = words[len(words) // 2]
    asked = [(1000 + i, True, f"{first} {w}") for i, w in enumerate([*words, "neverseen"])]
    asked += [(5000 + i, True, w) for i, w in enumerate([first, *words, "neverseen"])]
    scores = {r.row: r for r in katz_scores(training.unionByName(spark.createDataFrame(asked, training.schema))).collect()}
    assert all(r.score < 0 for r in scores.values()) and scores[1000].train_tokens == scores[5000].train_tokens
    # Every text begins behind an end: the words that can follow it, an end included, sum to one.
    assert scores[1000 + len(words)].n_known == 2


def test_word_model_adds_up_behind_a_very_frequent_word(spark):
    """"the" is nearly always followed by "same"; its few other pairs lie in other parts.

    Every word begins and ends more than five texts, so those probabilities are plain shares, and the
    score of a text of two words gives the probability of its second behind its first.
    """
    rare, never = [f"rare{i}" for i in range(8)], [f"never{i}" for i in range(4)]
    texts = ["the same " * 700, *[f"the {w}" for w in rare], *[w for w in ["same", *rare, *never] for _ in range(10)]]
    words = collections.Counter(w for t in texts for w in t.split())
    last = collections.Counter(t.split()[-1] for t in texts)
    asked = ["the", *[f"the {w}" for w in ["the", "same", *rare, *never, "unknown"]]]
    rows = [(i, i >= len(texts), t) for i, t in enumerate([*texts, *asked])]
    scores = {r.row - len(texts): 10 ** r.score for r in katz_scores(
        spark.createDataFrame(rows, "row long, held_out boolean, text string"), frequent=640).collect()}
    begin = 9 / (len(texts) + 1)
    end = {w: last[w] / (words[w] + 1) for w in words} | {"unknown": len(texts) / (sum(words.values()) + len(texts) + 1)}
    end["the"] = scores[0] / begin
    behind = [end["the"], *[scores[i] / begin / end[t.split()[1]] for i, t in enumerate(asked) if " " in t]]
    assert sum(behind) == pytest.approx(1)


def test_toxic_texts_are_told_apart(spark, empty):
    rows = [(i, prose(i, 40) + (" grumwort zankling" if i % 4 == 0 else ""), "en", "s", 1) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*rows, (900, None, None, None, None)], SCHEMA).withColumn("score", F.lit("mine"))
    kept = {r.doc_id for r in without_toxic(docs, labels).collect()}
    assert kept == {i for i in range(400) if i % 4} | {900}
    assert train_toxicity(empty, labels).share == 0


def test_pipeline_keeps_clean_documents(spark, scratch_dir):
    rows = [(i, prose(i, 60), "en", f"s{i % 2}", 1) for i in range(30)]
    spark.createDataFrame([*rows, (30, rows[3][1], "en", "s1", 1)], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(5, rows[4][1])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()) == [i for i in range(30) if i != 4]
