"""Document quality by pairwise ranking (Bradley-Terry).

Every pair of a good and a bad document is a preference. The model gives each text a score
``w . x`` of its features and learns ``w`` by logistic loss on the feature differences of the
pairs. The boundary is a quantile of the training scores, at the share of bad documents, and
becomes 0.5 on the reported scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.features import occurrences, words
from clubhouse.llm.tables import let
from clubhouse.operators.ordered import row_positions
from clubhouse.sources.tables import settled

_MARKS = ["!", "|", "*", "#", "$", "%", "&"]


def text_features(text: Column) -> Column:
    """An array of doubles that describes a whole text; all zero without words."""
    whole = F.coalesce(text, F.lit(""))

    def of(found: Column) -> Column:
        n = F.greatest(F.size(found), F.lit(1)).cast("double")
        shares = [F.least(occurrences(text, mark) / n, F.lit(1.0)) for mark in _MARKS]
        return F.array(
            F.log1p(F.size(found).cast("double")),
            F.least(F.length(whole) / n, F.lit(20.0)),
            F.size(F.array_distinct(found)) / n,
            *shares,
        )

    return let(words(text), of)


@dataclass(frozen=True)
class RankingModel:
    """``weights`` for the features; ``boundary`` is the score between bad and good texts."""

    weights: tuple[float, ...]
    boundary: float

    def score(self, text: Column) -> Column:
        """Between 0 and 1, higher for better texts; 0.5 at the boundary."""
        if not self.weights:
            return F.lit(0.5)
        weights = F.array(*map(F.lit, self.weights))
        products = F.zip_with(text_features(text), weights, lambda x, w: x * w)
        total = F.aggregate(products, F.lit(-self.boundary), lambda s, x: s + x)
        return 1 / (1 + F.exp(-F.greatest(F.least(total, F.lit(30.0)), F.lit(-30.0))))


def _score(weights: np.ndarray) -> Column:
    products = F.zip_with("x", F.array(*map(F.lit, map(float, weights))), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda s, x: s + x)


def _moments(facts: DataFrame, weights: np.ndarray, middle: float) -> dict[bool, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of good and of bad texts, by steps of the score: their number, sum of features and sum of products of features.

    Steps are a 32nd wide around ``middle`` and widen far from it, so there are a few hundred whatever
    the number of texts. Tasks add up their own texts; only these sums reach the driver.
    """
    size = len(weights)
    first, second = np.triu_indices(size)

    def added(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = pd.DataFrame()
        for frame in frames:
            x = frame.iloc[:, 1:].to_numpy()
            step = np.round(np.arcsinh(x @ weights - middle) * 32)
            terms = pd.DataFrame(np.hstack([np.ones((len(x), 1)), x, x[:, first] * x[:, second]]))
            sums = pd.concat([sums, terms.groupby([frame["good"].to_numpy(), step]).sum()])
            sums = sums.groupby(level=[0, 1]).sum()
        if len(sums):
            keys = sums.index.to_frame(index=False, name=["good", "step"])
            yield keys.assign(sums=list(sums.to_numpy()))

    columns = [F.col("x")[i].alias(f"x{i}") for i in range(size)]
    rows = facts.select("good", *columns).mapInPandas(added, "good boolean, step double, sums array<double>").toPandas()
    found = {}
    for good, own in rows.groupby("good"):
        total = pd.DataFrame(np.stack(own["sums"])).groupby(own["step"].to_numpy()).sum().to_numpy()
        products = np.zeros((len(total), size, size))
        products[:, first, second] = products[:, second, first] = total[:, size + 1 :]
        found[bool(good)] = total[:, 0], total[:, 1 : size + 1], products
    return found


def _newton_step(better: tuple, worse: tuple, weights: np.ndarray, penalty: float) -> np.ndarray:
    """One step on the logistic loss of all pairs, from the moments of both kinds of texts."""
    (n, x, xx), (m, y, yy) = better, worse
    gap = (x @ weights / n)[:, None] - (y @ weights / m)[None, :]
    wrong = 1 / (1 + np.exp(np.clip(gap, -30, 30)))
    unsure = wrong * (1 - wrong)
    pairs = n.sum() * m.sum()
    slope = (x.T @ (wrong @ m) - y.T @ (wrong.T @ n)) / pairs - penalty * weights
    mixed = x.T @ unsure @ y
    curve = np.tensordot(unsure @ m, xx, 1) + np.tensordot(unsure.T @ n, yy, 1) - mixed - mixed.T
    return np.linalg.solve(curve / pairs + penalty * np.eye(len(weights)), slope)


def learn_ranking(docs: DataFrame, labels: DataFrame, penalty: float = 1e-3) -> RankingModel:
    """Learn from every document with a ``quality`` label and from all pairs of a good and a bad one.

    Only features and labels are joined, not the texts. Each step of the fit is one aggregation.
    Without documents of both kinds every text scores 0.5.
    """
    marks = labels.select(F.col("doc_id").alias("_id"), (F.col("quality").cast("int") == 1).alias("good")).dropna()
    facts = settled(docs.select(F.col("doc_id").alias("_id"), text_features(F.col("text")).alias("x")).join(marks, "_id"), "ranking")
    size = len(_MARKS) + 3
    whole = _moments(facts, np.zeros(size), 0.0)
    if len(whole) < 2:
        return RankingModel((), 0.0)
    number = sum(n.sum() for n, _, _ in whole.values())
    mean = sum(x.sum(axis=0) for _, x, _ in whole.values()) / number
    squares = sum(np.diagonal(xx.sum(axis=0)) for _, _, xx in whole.values()) / number
    spread = np.maximum(np.sqrt(np.maximum(squares - mean**2, 0)), 1e-3)
    weights, found = np.zeros(size), whole
    for _ in range(25):
        scaled = {good: (n, x / spread, xx / np.outer(spread, spread)) for good, (n, x, xx) in found.items()}
        change = _newton_step(scaled[True], scaled[False], weights, penalty)
        weights = weights + change
        if np.abs(change).max() < 0.01 * max(1.0, np.abs(weights).max()):
            break
        found = _moments(facts, weights / spread, float(mean @ (weights / spread)))
    weights = weights / spread
    bad = int(whole[False][0].sum())
    placed = row_positions(facts.select("_id", _score(weights).alias("score")), ["score", "_id"])
    boundary = placed.where(F.col("position").isin(bad, bad + 1)).agg(F.avg("score")).first()[0]
    return RankingModel(tuple(map(float, weights)), boundary)


def rank(docs: DataFrame, model: RankingModel, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` (1 at a score of 0.5 or more) for every row of ``docs``.

    Null texts score as empty ones; further columns are ignored.
    """
    scored = docs.select(F.col(id_column).alias("doc_id"), model.score(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_better(docs: DataFrame, model: RankingModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more."""
    return docs.where(model.score(F.col(text)) >= 0.5)
