"""Personal data in texts: exact patterns, plus looser candidates judged by voting labelers.

Four kinds are found by fixed patterns and always reported: e-mail addresses, IP addresses,
payment card numbers and international phone numbers. Looser candidates are ambiguous: e-mail
addresses written with (at) and (dot), phone numbers without a country code, identity numbers, keys and
passwords, and people's names. Regex, gazetteer and context labelers vote on every candidate. For each
kind, expectation-maximisation estimates how reliable the labelers are over the corpus, and the
posteriors train the classifier that decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import with_columns_once
from rivulet.llm.spans import with_matches
from rivulet.llm.tables import read_table, stored
from rivulet.llm.weak_votes import fit_votes

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and lookbehinds keep the search linear in the length of the text. They
# match the same spans: a match can only begin where a run of its first characters begins, or
# right behind the last match.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])[0-9](?:[ -]?+[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Common given names in English, German, French and Spanish.
GIVEN_NAMES = (
    "Alejandro", "Alexander", "Alice", "Andrea", "Andreas", "Andrew", "Anna", "Anne", "Antonio", "Barbara",
    "Carlos", "Carmen", "Caroline", "Catherine", "Charles", "Christian", "Claire", "Claudia", "Daniel", "David",
    "Elena", "Elizabeth", "Emily", "Emma", "Fernando", "Francisco", "Georg", "George", "Hans", "Heinrich",
    "Helen", "Isabel", "Jacques", "James", "Javier", "Jean", "Jennifer", "Jessica", "Johann", "John", "José",
    "Joseph", "Juan", "Julia", "Julie", "Karen", "Karl", "Klaus", "Laura", "Linda", "Lisa", "Louis", "Lucía",
    "Luis", "Manuel", "Marco", "Margaret", "Maria", "Marie", "María", "Mark", "Martin", "Mary", "Michael",
    "Michel", "Miguel", "Monika", "Nathalie", "Nicole", "Olivia", "Pablo", "Patricia", "Paul", "Pedro", "Peter",
    "Philippe", "Pierre", "Richard", "Robert", "Sabine", "Sandra", "Sarah", "Sophie", "Stefan", "Steven", "Susan",
    "Thomas", "Ursula", "William", "Wolfgang")
# How the keys of well-known services begin.
KEY_BEGINNINGS = ("AIza", "AKIA", "eyJ", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-")
# Endings of mail domains that aren't those of countries (two letters).
MAIL_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "biz")
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    # At least 16 characters with a letter and a digit among them.
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+={0,2}+",
    "name": r"(?<!\p{L})(?=\p{Lu}\p{Ll}++ \p{Lu}\p{Ll})(?:" + "|".join(GIVEN_NAMES) + r") \p{Lu}[\p{L}'-]++",
}
# What stands right before personal data of a kind, and before what only looks like it.
_CONTACT = r"\b(mail|phone|tel|call|fax|mobile|contact|reach|telefon|courriel|correo)"
_NUMBERED = r"\b(version|isbn|issn|order|invoice|page|part|model|item|no|nr|fig|section)[ .:#]*$"
BEFORE = {
    "email": (_CONTACT, _NUMBERED),
    "phone": (_CONTACT, _NUMBERED),
    "id": (r"\b(ssn|social|security|identity|tax|passport)", _NUMBERED),
    "secret": (r"(token|secret|passwd|password|pwd|api.?key|access.?key|private.?key|auth|bearer|credentials?)[^a-z]*$",
               r"(commit|sha|md5|checksum|digest|hash|revision|etag|uuid|file|path|version|id)[^a-z]*$"),
    "name": (r"(name is|i am|i'm|regards|sincerely|dear|contact|call|mail|ich heiße|herr|frau|je m'appelle|me llamo)[^a-z]*$",
             r"\b(by|saint|st|president|king|queen|pope)[^a-z]*$"),
}
LABELERS = ("vote_shape", "vote_gazetteer", "vote_context", "vote_variety")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    def weighed(c: Column, i: Column) -> Column:
        d = c.cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)
    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda c: c != "")
    return F.aggregate(F.transform(digits, weighed), F.lit(0), lambda s, d: s + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, "\\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
            F.split(value, "\\."), lambda p: F.coalesce(F.right(p, F.lit(3)).try_cast("int"), F.lit(0)) <= 255)
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _spans(df: DataFrame) -> DataFrame:
    """Add ``base`` (valid spans of the fixed patterns) and ``candidates`` (all, with votes)."""
    digit = F.col("_text").rlike("[0-9][ .()-]*[0-9]")
    df = with_columns_once(df, {"_digits": digit, "_at": F.contains("_text", F.lit("@"))})
    searched = {
        "email": F.contains("_text", F.lit("(at)")) | F.contains("_text", F.lit("[at]")),
        "phone": F.col("_digits"), "id": F.col("_digits"),
        "secret": F.col("_text").rlike("(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16}"), "name": F.lit(True)}
    df = with_matches(df, "_text", {
        "email": (_EMAIL, F.col("_at")), "ip": (_IP, F.col("_digits")), "card": (_CARD, F.col("_digits")),
        "phone": (_PHONE, F.col("_digits") & F.contains("_text", F.lit("+"))),
        **{f"loose_{k}": (p, searched[k]) for k, p in _LOOSE.items()}})

    def named(column: str, rank: int, kind: str) -> Column:
        hits = F.filter(column, lambda s: _valid(kind, s["value"])) if column == kind else F.col(column)
        return F.transform(hits, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), s["value"].alias("value"),
            # Up to 24 characters before the span, for the context labeler.
            F.lower(F.substring(F.col("_text"), F.greatest(s["start"] - 23, F.lit(1)),
                                F.least(s["start"], F.lit(24)))).alias("before")))

    df = with_columns_once(df, {
        "base": F.array_sort(F.concat(*[named(k, i, k) for i, k in enumerate(KINDS)])),
        "loose": F.concat(*[named(f"loose_{k}", (*KINDS, "id", "secret", "name").index(k), k) for k in _LOOSE])})
    # A candidate that overlaps a fixed span is that span again, unless it is longer and holds all of it.
    return df.withColumn("loose", F.filter("loose", lambda s: ~F.exists("base", lambda b: (
        (b["start"] < s["end"]) & (s["start"] < b["end"])
        & ~((s["start"] <= b["start"]) & (b["end"] <= s["end"]) & (b["end"] - b["start"] < s["end"] - s["start"]))))))


def _votes(span: Column) -> dict[str, Column]:
    """Votes of the labelers on one candidate: 1 personal, -1 not, 0 abstains."""
    value, kind, before = span["value"], span["kind"], span["before"]

    def by_kind(votes: dict[str, Column]) -> Column:
        return F.coalesce(*[F.when(kind == k, v) for k, v in votes.items()], F.lit(0))

    def either(yes: Column, no: Column) -> Column:
        return F.when(no, -1).when(yes, 1).otherwise(0)

    ending = F.lower(F.regexp_extract(value, "([A-Za-z]+)$", 1))
    beginning = F.exists(F.array(*map(F.lit, KEY_BEGINNINGS)), lambda b: F.startswith(value, b))
    return {
        "vote_shape": by_kind({
            "email": either(value.rlike("[\\[(]dot[\\])]"), value.rlike("^[0-9]+ ?[\\[(]at")),
            "phone": either(value.rlike("^\\("), value.rlike("^[01]|^\\(?[0-9]{3}\\)?[ .-][01]")),
            "id": either(F.lit(True), value.rlike("^(000|666|9)|-00-|-0000$")),
            "secret": either(value.rlike("^([0-9a-f]{32,}|[0-9A-F]{32,})$|[a-z][0-9]+[A-Z]|[A-Z][0-9]+[a-z]"),
                             value.rlike("[a-z]{4}[_/-]+[a-z]{4}") | (F.length(value) > 512)),
            "name": either(F.lit(False), value.rlike(" (Street|Road|Avenue|University|College|School|Airport|River|County|Prize)$"))}),
        "vote_gazetteer": by_kind({
            "email": either(ending.isin(*MAIL_ENDINGS) | (F.length(ending) == 2), ~ending.isin(*MAIL_ENDINGS) & (F.length(ending) != 2)),
            "secret": either(beginning, F.lit(False))}),
        "vote_context": by_kind({k: either(before.rlike(yes), before.rlike(no)) for k, (yes, no) in BEFORE.items()}),
        "vote_variety": by_kind({
            "phone": either(F.lit(False), value.rlike("([0-9])(?:[ .()-]*\\1){6}")),
            "secret": either(F.size(F.array_distinct(F.split(F.left(value, F.lit(512)), ""))) >= 12,
                             F.size(F.array_distinct(F.split(F.left(value, F.lit(512)), ""))) < 8)}),
    }


def _features(span: Column) -> Column:
    """What the classifier looks at: a few categories, so its table has a fixed size."""
    value = span["value"]
    return F.array(
        F.lit(""), *[F.concat(F.lit(f"{v}="), F.col(v).cast("string")) for v in LABELERS],
        F.concat(F.lit("length="), F.least(F.floor(F.length(value) / 8), F.lit(8)).cast("string")),
        F.concat(F.lit("before="), F.when(span["before"].rlike("[:=][ \"']*$"), "colon").when(
            span["before"].rlike("[a-z] $"), "word").otherwise("other")))


def _classifier(judged: DataFrame) -> Column:
    """Log odds that a candidate is personal data, from its ``features``; trained on the posteriors in ``p``."""
    rows = (judged.select(F.col("span.kind").alias("kind"), "p", F.explode("features").alias("feature"))
            .groupBy("kind", "feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
            .collect())  # one row per category
    counts = {(r["kind"], r["feature"]): (r["yes"] + 1, r["no"] + 1) for r in rows}
    odds = F.lit(None).cast("double")
    for kind in _LOOSE:
        yes, no = counts.get((kind, ""), (1.0, 1.0))
        total = F.lit(math.log(yes / no))
        for (_, feature), (a, b) in sorted(x for x in counts.items() if x[0][0] == kind and x[0][1]):
            total = total + F.when(F.array_contains("features", feature), math.log(a / yes) - math.log(b / no)).otherwise(0.0)
        odds = F.coalesce(odds, F.when(F.col("span.kind") == kind, total))
    return odds


def personal_spans(docs: DataFrame) -> DataFrame:
    """One row per document with its personal-data spans: ``doc_id``, ``base`` and ``added``.

    ``base`` holds the spans of the fixed patterns and ``added`` the accepted candidates, both as
    (start, end, kind) structs in order of start, in code points. Of ``docs``, only ``doc_id`` and ``text``
    are read. A null text has no spans; repeated rows are searched each. Labelers and classifier are
    fitted on all candidates.
    """
    found = _spans(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")))
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "base", "loose"), "spans")

    spans = found.select("row", F.explode("loose").alias("span"))
    spans = spans.select("*", *[v.cast("int").alias(k) for k, v in _votes(F.col("span")).items()])
    spans = stored(spans.withColumn("features", _features(F.col("span"))), "span-votes")
    votes = [F.col(v) for v in LABELERS]
    models = {k: fit_votes(spans.where(F.col("span.kind") == k), list(LABELERS), prior=0.4) for k in _LOOSE}
    judged = spans.withColumn("p", F.coalesce(*[
        F.when(F.col("span.kind") == k, model.posterior(votes)) for k, model in models.items()]))
    accepted = (spans.where(_classifier(judged) > 0).groupBy("row")
                .agg(F.array_sort(F.collect_list("span")).alias("added")))

    def short(spans_: Column) -> Column:
        return F.transform(spans_, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "kind")]))
    return found.join(accepted, "row", "left").select(
        "doc_id", short(F.col("base")).alias("base"),
        F.coalesce(short(F.col("added")), F.filter(short(F.col("base")), lambda s: F.lit(False))).alias("added"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind, a digest of the fixed spans and all spans, for every row of ``documents``."""
    spans = personal_spans(read_table(spark, folder, "documents"))

    def listed(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return spans.select(
        "doc_id",
        *[number(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
