"""Toxicity by a classifier chain of linear models.

The marks of labelled documents are learned one after another. Each model sees the text and
the probabilities of all earlier marks. For training these come from models that did not see
the document (out-of-fold), so that later models learn how far to trust them.

A text's terms are its runs of five characters without white space, its runs of six with it, and for
each run whether it occurs once, twice and so on: in some languages a single word of an insulting
family is harmless and several are not. The shorter runs need no words, so texts without spaces
are read as well; the longer ones tell where words begin and end. Every labelled text is learned
from twice, as it is and without its white space. Each model weighs only the terms that tell most
about its mark.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TERMS = 1 << 19
_LETTERS = 5


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well spread hashes of unsigned 64-bit numbers."""
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return numbers ^ (numbers >> np.uint64(29))


def _runs(text: str, length: int) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    runs = np.full(max(len(points) - length + 1, 0), length, np.uint64)
    for at in range(length if len(runs) else 0):
        runs = runs * np.uint64(1_000_003) + points[at : at + len(runs)]
    return runs


def text_terms(text: str | None) -> np.ndarray:
    """Hashes of a text's runs of characters, each with the numbers 1, 2, 3 and so on, as often as it occurs."""
    words = (text or "").lower().split()
    runs = np.sort(np.concatenate([_runs("".join(words), _LETTERS), _runs(f" {' '.join(words)} ", _LETTERS + 1)]))
    places = np.arange(len(runs))
    first = np.maximum.accumulate(np.where(np.append(True, runs[1:] != runs[:-1])[: len(runs)], places, 0))
    return (_mixed(runs + (places - first).astype(np.uint64) * np.uint64(0x5851F42D4C957F2D)) % np.uint64(_TERMS)).astype(np.int32)


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression on a set of terms and the probabilities of earlier marks."""

    terms: np.ndarray
    earlier: np.ndarray
    intercept: float

    def probability(self, terms: np.ndarray, starts: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """For rows whose terms begin at ``starts`` of the joined list ``terms``."""
        sums = np.concatenate([[0.0], np.cumsum(self.terms[terms])])
        total = sums[np.append(starts[1:], len(terms))] - sums[starts] + earlier @ self.earlier + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _joined(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(row) for row in rows], np.int64)
    return (np.concatenate(rows) if rows else np.zeros(0, np.int32)), np.cumsum(lengths) - lengths


def fit(rows: list[np.ndarray], earlier: np.ndarray, marks: np.ndarray, steps: int = 3000, batch: int = 64) -> LinearModel:
    """Logistic loss by AdaGrad over seeded batches: rare terms take larger steps than common ones."""
    weights, others = np.zeros(_TERMS), np.zeros(earlier.shape[1] + 1)
    spread, others_spread = np.full(_TERMS, 1e-6), np.full(len(others), 1e-6)
    draw = np.random.default_rng(17)
    dense = np.column_stack([earlier, np.ones(len(rows))])
    for _ in range(-(-steps * batch // len(rows))):
        for picked in np.array_split(draw.permutation(len(rows)), -(-len(rows) // batch)):
            terms, starts = _joined([rows[i] for i in picked])
            model = LinearModel(weights, others[:-1], others[-1])
            wrong = (model.probability(terms, starts, earlier[picked]) - marks[picked]) / len(picked)
            touched, place = np.unique(terms, return_inverse=True)
            slope = np.bincount(place, np.repeat(wrong, np.diff(np.append(starts, len(terms)))), len(touched))
            spread[touched] += slope**2
            weights[touched] -= 0.1 * slope / np.sqrt(spread[touched])
            slope = dense[picked].T @ wrong
            others_spread += slope**2
            others -= 0.1 * slope / np.sqrt(others_spread)
    return LinearModel(weights.astype(np.float32), others[:-1], float(others[-1]))


def telling_terms(held: np.ndarray, marked: np.ndarray, texts: int, marks: int, most: int) -> np.ndarray:
    """Whether each term is one of the ``most`` that depend most on the mark, by the log-likelihood ratio.

    ``held`` and ``marked`` count the texts and the marked texts with each term, ``texts`` and
    ``marks`` all of them. Terms that depend on the mark no more than the best of as many
    random ones would are left out.
    """
    gain = np.zeros(len(held))
    for found, total in ((marked, marks), (held - marked, texts - marks)):
        for seen, expected in ((found, held * total / max(texts, 1)), (total - found, (texts - held) * total / max(texts, 1))):
            gain += seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    chosen = np.zeros(len(held), bool)
    chosen[np.argsort(-gain, kind="stable")[:most]] = True
    return chosen & (gain > np.log(max(np.count_nonzero(held), 2)))


def _readings(text: str | None) -> list[np.ndarray]:
    """The terms of a labelled text as it is and without its white space."""
    return [text_terms(text), text_terms("".join((text or "").split()))]


def _choose_terms(texts: DataFrame, names: list[str], most: int) -> list[np.ndarray]:
    """The telling terms of each mark, counted over ``texts`` (``text`` and the marks ``names``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((_TERMS + 1, 1 + len(names)), np.int32)  # the last row counts the texts
        for batch in batches:
            for text, *marks in batch[["text", *names]].itertuples(index=False):
                for terms in _readings(text):
                    counts[np.append(np.unique(terms), _TERMS)] += np.array([1, *marks], np.int32)
        found = np.flatnonzero(counts[:, 0])
        yield pd.DataFrame(np.column_stack([found, counts[found]]), columns=["term", "held", *names])

    counted = texts.mapInPandas(count, ", ".join(f"{name} int" for name in ("term", "held", *names)))
    # One row per term at most, so the sums that come to the driver are bounded by the number of hashes.
    sums = counted.groupBy("term").agg(*[F.sum(name).cast("int").alias(name) for name in ("held", *names)]).toArrow()
    table = np.zeros((_TERMS + 1, 1 + len(names)))
    table[sums["term"].to_numpy()] = np.column_stack([sums[name].to_numpy() for name in ("held", *names)])
    whole = table[-1]
    return [np.flatnonzero(telling_terms(table[:-1, 0], table[:-1, i], whole[0], whole[i], most)) for i in range(1, len(whole))]


@dataclass(frozen=True)
class Chain:
    """A model for each mark, in order; each reads the probabilities of those before it. Without models all are 0."""

    marks: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def probabilities(self, rows: list[np.ndarray]) -> np.ndarray:
        terms, starts = _joined(rows)
        found = np.zeros((len(rows), 0))
        for model in self.models:
            found = np.column_stack([found, model.probability(terms, starts, found)])
        return found if self.models else np.zeros((len(rows), len(self.marks)))


def learn_chain(
    docs: DataFrame, labels: DataFrame, marks: Mapping[str, Column], most_labelled: int = 20_000, most_terms: int = 800, folds: int = 3
) -> Chain:
    """Learn ``marks`` (name to a 0/1 column of ``labels``) in order.

    Uses at most ``most_labelled`` labelled documents, picked by a hash of the id; that bounded
    pick is broadcast. Each model weighs at most ``most_terms`` terms, and only these come to the
    driver. Labels that are null in any mark are left out. Without any labelled document every
    probability is 0.
    """
    values = [value.cast("int").alias(f"mark{i}") for i, value in enumerate(marks.values())]
    names = [f"mark{i}" for i in range(len(values))]
    picked = labels.select(F.col("doc_id").alias("_id"), *values).dropna().orderBy(F.xxhash64("_id"), *names).limit(most_labelled)
    texts = docs.select(F.col("doc_id").alias("_id"), "text").join(F.broadcast(picked), "_id")
    chosen = _choose_terms(texts, names, most_terms)
    telling = np.zeros(_TERMS, bool)
    telling[np.concatenate(chosen)] = True

    @F.pandas_udf("array<array<int>>")
    def readings(column: pd.Series) -> pd.Series:
        return pd.Series([[terms[telling[terms]] for terms in _readings(text)] for text in column])

    table = texts.select("_id", *names, readings("text").alias("readings")).toArrow()
    table = table.sort_by([(name, "ascending") for name in ("_id", *names)])
    if not table.num_rows:
        return Chain(tuple(marks), ())
    rows = [np.array(terms.as_py(), np.int32) for both in table["readings"] for terms in both]
    fold = np.repeat(np.arange(len(table)) % folds, 2)
    earlier = np.zeros((len(rows), 0))
    models = []
    for name, own in zip(names, chosen):
        mark, weighed = np.repeat(table[name].to_numpy().astype(float), 2), np.isin(np.arange(_TERMS), own)
        known = [terms[weighed[terms]] for terms in rows]
        models.append(fit(known, earlier, mark))
        unseen = np.zeros(len(rows))
        for held in range(min(folds, len(table)) if len(models) < len(names) and len(table) > 1 else 0):
            inside, outside = np.flatnonzero(fold == held), np.flatnonzero(fold != held)
            model = fit([known[i] for i in outside], earlier[outside], mark[outside])
            unseen[inside] = model.probability(*_joined([known[i] for i in inside]), earlier[inside])
        earlier = np.column_stack([earlier, unseen])
    return Chain(tuple(marks), tuple(models))


def predict_marks(docs: DataFrame, chain: Chain, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``doc_id`` and a ``<mark>_probability`` for each mark of the chain, for every row of ``docs``.

    Null and empty texts are judged by the models' intercepts; further columns are ignored.
    """
    names = [f"{mark}_probability" for mark in chain.marks]
    # Terms without weight are left out text by text, so that a batch of long texts stays small.
    weighed = np.any([model.terms != 0 for model in chain.models], axis=0) if chain.models else np.zeros(_TERMS, bool)

    def weighed_terms(text: str | None) -> np.ndarray:
        terms = text_terms(text)
        return terms[weighed[terms]]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(chain.probabilities([weighed_terms(t) for t in batch["text"]]), columns=names)
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    table = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return table.mapInPandas(score, ", ".join(["doc_id long", *(f"`{name}` double" for name in names)]))
