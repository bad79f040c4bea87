"""Weak supervision: combine rules that vote or abstain, without labelled rows.

Each rule votes 1 (yes), -1 (no) or 0 (abstains). Expectation-maximisation estimates, from
nothing but how the rules agree, how often a rule that votes is right about yes rows and how
often about no rows; the posterior weighs every vote by these two accuracies. Rows with equal
votes count together, so the estimate works on one row per distinct combination of votes,
however large the corpus is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class VoteModel:
    """Share of yes rows and, per rule, its accuracy on yes rows and on no rows."""

    prior: float
    right_yes: tuple[float, ...]
    right_no: tuple[float, ...]

    def posterior(self, votes: list[Column]) -> Column:
        """Probability of yes given the votes."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for vote, yes, no in zip(votes, self.right_yes, self.right_no, strict=True):
            odds = odds + F.when(vote > 0, math.log(yes / (1 - no))).when(
                vote < 0, math.log((1 - yes) / no)).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _within(low: float, value: Column, high: float) -> Column:
    return F.least(F.lit(high), F.greatest(F.lit(low), value))


def fit_votes(rows: DataFrame, rules: list[str], prior: float = 0.8, right_yes: float = 0.9,
              right_no: float = 0.6, rounds: int = 30) -> VoteModel:
    """Estimate a ``VoteModel`` from the vote columns ``rules`` of ``rows``.

    The three shares start the estimate and weigh as much as ten rows, so a rule that never votes
    keeps them, and an empty table gives them back. A rule stays at least half right about yes
    rows, which fixes which of the two classes is yes.
    """
    combinations = (
        rows.groupBy(F.array(*[F.col(r).cast("double") for r in rules]).alias("votes"))
        .agg(F.count("*").cast("double").alias("n"))
        .agg(F.collect_list(F.struct("votes", "n")).alias("seen")))

    def expected(model: Column) -> Column:
        weights = F.zip_with(model["yes"], model["no"], lambda y, n: F.struct(
            F.log(y / (1 - n)).alias("up"), F.log((1 - y) / n).alias("down")))

        def one(row: Column) -> Column:
            odds = F.log(model["prior"] / (1 - model["prior"])) + _total(F.zip_with(
                row["votes"], weights,
                lambda v, w: F.when(v > 0, w["up"]).when(v < 0, w["down"]).otherwise(0.0)))
            return F.struct(row["votes"].alias("votes"), row["n"].alias("n"),
                            (1 / (1 + F.exp(-odds))).alias("p"))
        return F.transform("seen", one)

    def improved(seen: Column) -> Column:
        def share(j: int, sign: int, mass, start: float, low: float) -> Column:
            right = _total(F.transform(seen, lambda r: F.when(r["votes"][j] == sign, mass(r)).otherwise(0.0)))
            cast = _total(F.transform(seen, lambda r: F.when(r["votes"][j] != 0, mass(r)).otherwise(0.0)))
            return _within(low, (right + 10 * start) / (cast + 10), 0.995)
        yes = _total(F.transform(seen, lambda r: r["n"] * r["p"]))
        n = _total(F.transform(seen, lambda r: r["n"]))
        every = range(len(rules))
        return F.struct(
            _within(0.001, (yes + 10 * prior) / (n + 10), 0.999).alias("prior"),
            F.array(*[share(j, 1, lambda r: r["n"] * r["p"], right_yes, 0.5) for j in every]).alias("yes"),
            F.array(*[share(j, -1, lambda r: r["n"] * (1 - r["p"]), right_no, 0.005) for j in every]).alias("no"))

    start = F.struct(F.lit(float(prior)).alias("prior"),
                     F.array(*[F.lit(float(right_yes))] * len(rules)).alias("yes"),
                     F.array(*[F.lit(float(right_no))] * len(rules)).alias("no"))
    fitted = F.aggregate(
        F.sequence(F.lit(1), F.lit(rounds)), start,
        # The one-element array gives the expected rows a name, so they are computed once a round.
        lambda model, _: F.transform(F.array(expected(model)), improved)[0])
    model = combinations.select(fitted.alias("model")).first()["model"]
    return VoteModel(model["prior"], tuple(model["yes"]), tuple(model["no"]))
