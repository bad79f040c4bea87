"""Main text of web pages, told from the template that pages of one host share.

The tokens of a page are its tags and its blocks of text, each at its place among the open elements.
Tokens that occur equally often on every page of a host form an equivalence class. A class that has
tags and recurs on enough pages comes from the host's template, and so do its texts: they are removed,
and what fills the slots between them, which differs from page to page, is the article.

Surroundings that differ too, such as adverts and comments, are known by their element or, as a hint,
by its class, id and role. An element that holds most of a page's text is never dropped for its name.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import beside_others, read_table, stored

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)>?", re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements without an end tag, elements whose content isn't markup, and elements that break a line.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
BLOCKS = frozenset("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td
    tfoot th thead tr ul""".split())
# Elements, and words in class, id and role names, that hold no article text.
BESIDE = frozenset("head nav footer aside button select dialog".split())
BESIDE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer form login masthead menu modal nav
    navbar navigation newsletter notice notices pager pagination popup promo promotion recommended related reply search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
_WHOLE = frozenset("html body main article".split())
# The ids of these name their topic.
_TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# These hold text themselves; their names say nothing about it.
_TEXTS = _HEADINGS | {"p", "blockquote", "pre"}
# A template's class recurs on so many pages, and on this share of its host's.
LEAST_PAGES = 3
LEAST_SHARE = 0.05


def _walk(page: str) -> Iterator[tuple[tuple[str, ...], list[tuple[str, tuple[int, ...]]]]]:
    """Walk a page: (path of open tags, []) for each opened tag, (path, pieces) for each block of text.

    A piece is a text and the numbers of the elements around it whose names hint at surroundings.
    Menus and the like are left out. Missing end tags are put up with: a new paragraph or list item
    ends the last one, and an end tag closes what is open inside its element.
    """
    stack: list[str] = []
    hidden = 0  # depth at which text beside the article began, or 0
    named: list[tuple[int, int]] = []  # depth and number of open elements with such names
    number = 0
    parts: list[tuple[str, tuple[int, ...]]] = []
    at = 0
    path: tuple[str, ...] = ()

    def add(text: str) -> None:
        parts.append((text, tuple(n for _, n in named)))

    while at < len(page):
        mark = page.find("<", at)
        if mark < 0:
            mark = len(page)
        if mark > at and not hidden:
            add(page[at:mark])
        if mark == len(page):
            break
        token = _TOKEN.match(page, mark)
        if token is None:
            if not hidden:
                add("<")
            at = mark + 1
            continue
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if name in RAW and not token[1]:
            end = re.compile(rf"</{re.escape(name)}[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br" and not hidden:
            add(" ")
        if name in BLOCKS:
            if parts:
                yield path, parts
                parts = []
        if token[1]:
            names = [s.partition(".")[0] for s in stack]
            if name in names:
                while stack.pop().partition(".")[0] != name:
                    pass
        elif name not in VOID:
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") or (name in BLOCKS and "p" in stack):
                closed = name if name != "p" and name in stack else "p"
                inner = len(stack) - 1
                while inner >= 0 and stack[inner].partition(".")[0] not in BLOCKS:
                    inner -= 1
                if inner >= 0 and stack[inner].partition(".")[0] == closed:
                    del stack[inner:]
            names = [(m[1].lower(), re.findall(r"[a-z]+", (m[2] or m[3] or m[4] or "").lower())) for m in _NAMES.finditer(token[3])]
            words = sorted({w for _, ws in names for w in ws})
            titled = name in _TITLED or "section" in words
            hints = {w for kind, ws in names for w in ws if not (titled and kind == "id")}
            beside = name in BESIDE or (name == "header" and not any(s.startswith(("article", "main")) for s in stack))
            while named and named[-1][0] > len(stack):
                named.pop()
            stack.append(".".join([name, *words]))
            if name == "form" or (name not in _WHOLE | _TEXTS and not BESIDE_NAMES.isdisjoint(hints)):
                number += 1
                named.append((len(stack), number))
            if beside and not hidden:
                hidden = len(stack)
        if hidden and len(stack) < hidden:
            hidden = 0
        while named and named[-1][0] > len(stack):
            named.pop()
        path = tuple(s for s in stack if s.partition(".")[0] in BLOCKS)
        if not token[1] and not hidden and name in BLOCKS:
            yield path, []
    if parts:
        yield path, parts


def _blocks(page: str) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """(path of open tags, None) for each opened tag, (path, text) for each block of text that isn't beside the article."""
    found = list(_walk(page))
    held, total = Counter(), 0
    for _, parts in found:
        for text, around in parts:
            words = len(text.split())
            total += words
            for n in around:
                held[n] += words
    for path, parts in found:
        if not parts:
            yield path, None
        elif text := " ".join(html.unescape("".join(t for t, around in parts if all(2 * held[n] > total for n in around))).split()):
            yield path, text


def _text_token(path: tuple[str, ...], text: str) -> int:
    """A number for a block of text at its place; names are left out, as they can differ by page."""
    place = "/".join(s.partition(".")[0] for s in path)
    return int.from_bytes(hashlib.blake2b(f"{place}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and token: whether it is a tag, how often it occurs, its words, and the words of the page.

    Token 0 is the page itself.
    """
    names = ["host", "page", "token", "tag", "times", "words", "page_words"]
    for batch in batches:
        rows: list[tuple] = []
        for host, key, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            times, words = Counter({(0, 1): 1}), {}
            for path, text in _blocks(page):
                token = (_text_token(path, text), 0) if text else (_text_token((), "/".join(path)), 1)
                times[token] += 1
                words[token] = len(text.split()) if text else 0
            total = sum(n * times[t] for t, n in words.items())
            rows += [(host, key, *t, n, n * words.get(t, 0), total) for t, n in times.items()]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def template_texts(pages: DataFrame) -> DataFrame:
    """(``host``, ``texts``): the tokens of all texts that belong to the template of a host.

    ``pages`` has ``_host`` and ``_page`` (numbers for both) and ``_html``. Occurrence vectors are
    compared by the sum of a hash of (page, times), which needs no page order and adds up before any
    shuffle. Tokens on at least half of a host's pages count as one class, so that a page that lacks
    some of them doesn't matter. A class that holds most of the text of its pages isn't a template:
    those pages are copies of each other.
    """
    tokens = pages.select("_host", "_page", "_html").mapInArrow(
        _tokens, "host long, page long, token long, tag long, times long, words long, page_words long")
    vectors = stored(tokens.groupBy("host", "token", "tag").agg(
        F.sum(F.shiftright(F.xxhash64("page", "times"), 16)).alias("vector"), F.count("*").alias("pages"),
        F.sum("words").alias("words"), F.sum("page_words").alias("page_words")).where(F.col("pages") >= LEAST_PAGES), "page-tokens")
    hosts = vectors.where("token = 0 and tag = 1").select("host", F.col("pages").alias("all_pages"))
    vectors = vectors.join(hosts, "host").where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
    common = 2 * F.col("pages") >= F.col("all_pages")
    members = Window.partitionBy("host", F.when(~common, F.struct("vector", "pages")))
    classes = vectors.select("host", "token", "tag", F.max("tag").over(members).alias("tags"),
                             F.sum("words").over(members).alias("held"), F.max("page_words").over(members).alias("total"))
    return classes.where("tag = 0 and tags = 1 and 2 * held <= total").groupBy("host").agg(F.collect_list("token").alias("texts"))


def _slots(blocks: list[tuple[tuple[str, ...], str]], template: set[int]) -> list[str]:
    """The texts between those of the template.

    A heading that pages share, such as "Conclusion", stays if it stands between slots of one element. One that
    announces surroundings, such as "Comments", goes with what follows it in its element, unless that is most of the page.
    """
    fixed = [_text_token(path, text) in template for path, text in blocks]
    sizes = [len(text.split()) for _, text in blocks]
    around = [path[:-1] for path, _ in blocks]
    heading = [bool(path) and path[-1].partition(".")[0] in _HEADINGS for path, _ in blocks]
    kept = [not f for f in fixed]
    for i, (_, text) in enumerate(blocks):
        if not (fixed[i] and heading[i]):
            continue
        if not BESIDE_NAMES.isdisjoint(re.findall("[a-z]+", text.lower())):
            end = i + 1
            while end < len(blocks) and around[end][:len(around[i])] == around[i] and not (heading[end] and around[end] == around[i]):
                end += 1
            if 2 * sum(sizes[i:end]) < sum(sizes):
                kept[i:end] = [False] * (end - i)
        elif 0 < i < len(blocks) - 1 and not fixed[i - 1] and not fixed[i + 1] and around[i - 1] == around[i] == around[i + 1]:
            kept[i] = True
    return [text for (_, text), keep in zip(blocks, kept, strict=True) if keep]


def _articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last two columns (page, texts of its template) by the page's main text."""
    for batch in batches:
        texts = []
        for page, template in zip(batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
            blocks = [(path, text) for path, text in _blocks(page) if text]
            # A page that fills no slot keeps its text.
            texts.append("\n".join(template and _slots(blocks, set(template)) or [text for _, text in blocks]))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], [*batch.schema.names[:-2], "text"])


def _extracted(pages: DataFrame) -> DataFrame:
    host = F.xxhash64(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)))
    page = F.coalesce("html", F.lit(""))
    # Stored, so that Spark knows its size and sends it to the pages, not the pages to it, while it is small.
    templates = stored(template_texts(pages.select(
        host.alias("_host"), F.xxhash64("url", page).alias("_page"), page.alias("_html"))), "template-texts")
    kept = [c for c in pages.columns if c not in ("html", "text")]
    joined = pages.withColumn("_host", host).join(templates.withColumnRenamed("host", "_of"), F.col("_host") == F.col("_of"), "left")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*kept).schema)
    return joined.select(*kept, page.alias("_html"), F.col("texts").alias("_texts")).mapInArrow(_articles, f"{fields}, text string")


def extract_articles(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``url`` and ``html``) with ``text``, the page's main text, in place of ``html``.

    Blocks follow page order, one a line. A page without any, or with a null ``html``, gets an
    empty text. Pages with a null or odd ``url`` count as one host.
    """
    return beside_others(pages, ["url", "html"], ["text"], _extracted)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages`` and its length in code points."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_articles(pages).withColumn("n_chars", F.length("text").cast("long"))
