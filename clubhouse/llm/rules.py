"""Quality rules: a fixed base rule and a decision list learned from labelled documents.

Sequential covering learns one rule after another. A rule is a conjunction of thresholds on
text ratios; it grows on two thirds of the labelled rows until it covers no good document,
loses trailing conditions that don't pay on the other third, and is taken if it stays precise
there. Rows that it covers leave the training set. The list becomes one ordered ``when``
expression over counts that Spark computes natively.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.features import labelled_texts, text_counts
from clubhouse.llm.tables import let

RATIOS = ["n_words", "word_length", "symbols_per_word", "repeated_lines_per_word", "repeated_words_share", "exclamations_per_word"]


@dataclass(frozen=True)
class Condition:
    """``ratio`` is at least (``above``) or at most ``threshold``."""

    ratio: str
    above: bool
    threshold: float

    def holds(self, values):
        """For an array or a Spark column of the ratio's values."""
        return values >= self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


def ratios(counts: Column) -> dict[str, Column]:
    """The ratios that conditions test, from a struct of text counts."""
    per_word = lambda name: counts[name] / F.greatest(counts["n_words"], F.lit(1))
    return {
        "n_words": counts["n_words"].cast("double"),
        "word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "repeated_lines_per_word": per_word("n_dup_lines"),
        "repeated_words_share": per_word("n_repeat_words"),
        "exclamations_per_word": per_word("n_exclamations"),
    }


def _covers(rule: Rule, table: np.ndarray) -> np.ndarray:
    covered = np.ones(len(table), bool)
    for condition in rule:
        covered &= condition.holds(table[:, RATIOS.index(condition.ratio)])
    return covered


def _grow(table: np.ndarray, bad: np.ndarray, most_conditions: int) -> Rule:
    """Add the condition with the best information gain until only bad rows are covered."""
    rule: Rule = ()
    covered = np.ones(len(table), bool)
    while len(rule) < most_conditions and not bad[covered].all():
        rows, marks = table[covered], bad[covered]
        before = np.log2(marks.mean())
        best, found = 1e-9, None
        for k, name in enumerate(RATIOS):
            order = np.argsort(rows[:, k], kind="stable")
            values, sums = rows[order, k], np.cumsum(marks[order])
            ends = np.flatnonzero(np.diff(values))
            for above in (False, True):
                hit = sums[-1] - sums[ends] if above else sums[ends]
                size = len(rows) - ends - 1 if above else ends + 1
                gain = np.where(hit > 0, hit * (np.log2(np.maximum(hit, 1) / size) - before), 0)
                if len(gain) and gain.max() > best:
                    best, at = gain.max(), ends[gain.argmax()]
                    found = Condition(name, above, float((values[at] + values[at + 1]) / 2))
        if not found:
            break
        rule = (*rule, found)
        covered = _covers(rule, table)
    return rule


def _prune(rule: Rule, table: np.ndarray, bad: np.ndarray) -> Rule:
    """The beginning of the rule that separates held-back rows best; the shorter one of equals."""

    def worth(part: Rule) -> float:
        hit = bad[_covers(part, table)]
        return (2 * hit.sum() - len(hit)) / max(1, len(hit))

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=())


def learn_rules(
    docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, precision: float = 0.95, most_conditions: int = 4,
    most_rules: int = 12,
) -> list[Rule]:
    """An ordered list of rules that reject documents like those labelled ``quality`` 0.

    Learns from at most ``most_labelled`` documents that pass the base rule. ``precision`` is
    the least share of bad documents among the held-back ones that a rule covers. Without
    labelled documents of both kinds the list is empty.
    """
    facts = let(text_counts(F.col("text")), lambda counts: F.struct(base_failed(counts), *ratios(counts).values()))
    found = labelled_texts(docs, labels, "quality", most_labelled).select(facts, "label").collect()
    rows = [(*values, label) for (failed, *values), label in found if not failed]
    if not rows:
        return []
    rows = np.array(sorted(rows), float)
    table, bad = rows[:, :-1], rows[:, -1] == 0
    held = np.arange(len(rows)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < most_rules and bad[~held].any() and not bad.all():
        rule = _prune(_grow(table[~held], bad[~held], most_conditions), table[held], bad[held])
        covered = _covers(rule, table)
        hit = bad[covered & held]
        if not rule or not len(hit) or hit.mean() < precision:
            break
        rules.append(rule)
        table, bad, held = table[~covered], bad[~covered], held[~covered]
    return rules


def base_failed(counts: Column) -> Column:
    """Under 20 words, or over 30 percent of the words in repeated passages."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def passes(counts: Column, rules: list[Rule]) -> Column:
    """False where the base rule or, in order, a learned rule rejects the text, else true."""
    value = ratios(counts)
    verdict = F.when(base_failed(counts), F.lit(False))
    for rule in rules:
        rejects = F.lit(True)
        for condition in rule:
            rejects = rejects & condition.holds(value[condition.ratio])
        verdict = verdict.when(rejects, F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge(docs: DataFrame, rules: list[Rule], text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: the id, the text counts, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the base rule. Repeated rows are judged alike;
    further columns of ``docs`` are ignored.
    """
    counted = docs.select(F.col(id_column).alias("doc_id"), text_counts(F.col(text)).alias("counts"))
    counts = F.col("counts")
    return counted.select("doc_id", "counts.*", base_failed(counts).alias("base_failed"), passes(counts, rules).alias("kept"))


def keep_passing(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the base rule and the learned rules."""
    return docs.where(let(text_counts(F.col(text)), lambda counts: passes(counts, rules)))
