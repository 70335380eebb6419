"""Hard negatives for contrastive training, found through angles to reference directions.

An anchor's positives are the vectors of its label that score highest with it; its hard negatives
are vectors of other labels that score nearly as high. Scores are inner products of whole numbers.

Every row keeps its angles to a few reference directions. From an anchor's angle and a row's
angle to the same direction follows an interval for the angle between the two, so one for their
cosine and, times both norms, one for their score. Rows are laid out by direction and angle and
cut into blocks, and blocks into windows of neighbours; only windows whose interval overlaps the
scores that an anchor asks for are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.sources.tables import settled

_WINDOW_ROWS = 256
_ANCHORS_AT_ONCE = 512
_COLUMNS = ["vec_id", "label", "vector", "norm", "angles"]
_NONE = -(1 << 62)


def _matrix(rows: pa.Array, width: int, kind: type) -> np.ndarray:
    """Lists as rows of one matrix; shorter ones go on with zeros."""
    table = np.zeros((len(rows), width), kind)
    table[np.arange(width) < pc.list_value_length(rows).to_numpy(zero_copy_only=False)[:, None]] = pc.list_flatten(rows).to_numpy()
    return table


def _directions(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class Rows:
    """Vectors of whole numbers with their norms and their angles to the reference directions."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norm: np.ndarray
    angles: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, width: int) -> Rows:
        references = len(batch["angles"][0])
        ids, labels, norm = (batch[name].to_numpy() for name in ("vec_id", "label", "norm"))
        return cls(ids, labels, _matrix(batch["vector"], width, np.int64), norm, _matrix(batch["angles"], references, float))

    def pick(self, order: np.ndarray) -> Rows:
        return Rows(self.ids[order], self.labels[order], self.vectors[order], self.norm[order], self.angles[order])


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; floating point is used only where it is exact."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2**53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


class Block:
    """Rows in windows of neighbours, searched for the best partners of anchors."""

    def __init__(self, rows: Rows):
        windows = np.arange(len(rows.ids)) // _WINDOW_ROWS
        laid_out = rows.pick(np.lexsort((rows.angles.min(axis=1), rows.angles.argmin(axis=1))))
        # By id within a window, so that a row's place there decides between equal scores.
        self.rows = laid_out.pick(np.lexsort((laid_out.ids, windows)))
        self.cuts = np.arange(0, len(windows), _WINDOW_ROWS)
        self.least_norm, self.most_norm = (end.reduceat(self.rows.norm, self.cuts) for end in (np.minimum, np.maximum))
        self.least_angle, self.most_angle = (end.reduceat(self.rows.angles, self.cuts) for end in (np.minimum, np.maximum))

    def bounds(self, anchors: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score of each anchor with any row of each window, with room for rounding."""
        own, norm = anchors.angles[:, None, :], anchors.norm[:, None]
        nearest = np.maximum(np.maximum(own - self.most_angle, self.least_angle - own), 0).max(axis=2)
        farthest = np.minimum(np.minimum(own + self.most_angle, 2 * np.pi - own - self.least_angle), np.pi).min(axis=2)
        high, low, room = np.cos(nearest), np.cos(farthest), 1e-6 * norm * self.most_norm + 1
        lower = norm * np.where(low > 0, self.least_norm, self.most_norm) * low - room
        return lower, norm * np.where(high > 0, self.most_norm, self.least_norm) * high + room

    def best(self, anchors: Rows, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each anchor's ``k`` best rows with a score from ``low`` to ``high``.

        An anchor may ask for several ranges, the columns of ``low`` and ``high``. Only rows with
        its label count, or only others. Places that stay empty have the score ``_NONE``.
        """
        ids, scores = np.zeros((*low.shape, k), np.int64), np.full((*low.shape, k), _NONE)
        least = low.copy()
        lower, upper = self.bounds(anchors)
        for window, cut in enumerate(self.cuts):
            part = slice(cut, cut + _WINDOW_ROWS)
            overlaps = (upper[:, window, None] >= least) & (lower[:, window, None] <= high)
            asking = np.flatnonzero(overlaps.any(axis=1))
            found = exact_scores(anchors.vectors[asking], self.rows.vectors[part])
            able = (anchors.labels[asking, None] == self.rows.labels[part]) == same_label
            able &= anchors.ids[asking, None] != self.rows.ids[part]
            places = np.arange(found.shape[1])
            for wish in range(low.shape[1]):
                fits = able & (found >= least[asking, wish, None]) & (found <= high[asking, wish, None])
                mine = np.flatnonzero(fits.any(axis=1))
                at, fits, new = asking[mine], fits[mine], found[mine]
                # One number orders by score, then by place and so by id.
                order = np.where(fits, new * len(places) - places, _NONE)
                picked = np.argpartition(order, -k, axis=1)[:, -k:] if len(places) > k else np.broadcast_to(places, order.shape)
                new = np.where(np.take_along_axis(fits, picked, 1), np.take_along_axis(new, picked, 1), _NONE)
                new, names = np.hstack([scores[at, wish], new]), np.hstack([ids[at, wish], self.rows.ids[part][picked]])
                first = np.lexsort((names, -new), axis=1)[:, :k]
                ids[at, wish], scores[at, wish] = np.take_along_axis(names, first, 1), np.take_along_axis(new, first, 1)
                least[at, wish] = np.maximum(least[at, wish], scores[at, wish, -1])
        return ids, scores


def _laid_out(vectors: DataFrame, scale: int, references: int, block_rows: int) -> tuple[DataFrame, int, int]:
    """Usable rows with their angles and the number of their block, written once.

    Also returns the number of blocks and the vectors' width. ``references`` rows, picked by a
    hash, serve as reference directions.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where("vec_id is not null and label is not null").where(finite)
    whole = whole.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))
    size = whole.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(references).select("vector").toArrow()["vector"].combine_chunks()
    directions = _directions(_matrix(chosen, width, float)) if len(chosen) else np.zeros((1, width))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["vector"], width, float)
            angles = np.arccos(np.clip(_directions(values) @ directions.T, -1, 1))
            cuts = pa.array(np.arange(len(values) + 1) * len(directions), pa.int32())
            columns = [*batch.columns, pa.array(np.linalg.norm(values, axis=1)), pa.ListArray.from_arrays(cuts, pa.array(angles.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, _COLUMNS)

    measured = whole.distinct().mapInArrow(measure, "vec_id long, label long, vector array<long>, norm double, angles array<double>")
    blocks, nearest = -(-size["rows"] // block_rows) or 1, F.array_min("angles")
    dealt = measured.repartitionByRange(blocks, F.array_position("angles", nearest), nearest, "vec_id")
    return settled(dealt.withColumn("block", F.spark_partition_id()), "angles"), blocks, width


def _visits(rows: DataFrame, anchors: DataFrame, blocks: int) -> DataFrame:
    """``anchors`` once for every block that may hold a score they ask for."""
    angles = rows.select("block", "norm", F.posexplode("angles").alias("at", "angle")).groupBy("block", "at")
    ends = angles.agg(F.max("norm").alias("norm"), F.min("angle").alias("low"), F.max("angle").alias("high")).groupBy("block")
    ends = ends.agg(F.max("norm").alias("most_norm"), F.sort_array(F.collect_list(F.struct("at", "low", "high"))).alias("ends"))
    apart = F.zip_with("ends", "angles", lambda end, own: F.greatest(own - end["high"], end["low"] - own, F.lit(0.0)))
    highest = F.greatest(F.cos(F.array_max(apart)), F.lit(0.0)) * F.col("norm") * F.col("most_norm") * (1 + 1e-6) + 1
    sent = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(ends, "block")
    return sent.where(highest >= F.array_min("low")).drop("most_norm", "ends")


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, width: int, k: int, same_label: bool) -> DataFrame:
    """``anchor_id``, ``wish``, ``vec_id``, ``score``: the ``k`` best rows in every block for each range of scores.

    ``anchors`` are rows with the ends of these ranges, ``low`` and ``high``. A task keeps one
    block and lets the anchors pass by, so their number is not bounded by its memory.
    """
    columns, nothing = ["block", *_COLUMNS], F.lit(None).cast("array<long>")
    both = rows.select(*columns, nothing.alias("low"), nothing.alias("high"))
    both = both.unionByName(_visits(rows, anchors, blocks).select(*columns, "low", "high")).withColumn("asks", F.col("low").isNotNull())
    both = both.repartition(blocks, "block").sortWithinPartitions("block", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        number, block = None, None
        for batch in batches:
            kinds = batch["block"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1), len(kinds)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                if kinds[start] // 2 != number:
                    number, block, held = kinds[start] // 2, None, []
                if kinds[start] % 2 == 0:
                    held.append(part.select(_COLUMNS))
                    continue
                if block is None:
                    block = Block(Rows.read(pa.concat_batches(held), width))
                for first in range(0, len(part), _ANCHORS_AT_ONCE):
                    yield answer(block, part.slice(first, _ANCHORS_AT_ONCE))

    def answer(block: Block, part: pa.RecordBatch) -> pa.RecordBatch:
        own, wishes = Rows.read(part, width), len(part["low"][0])
        ids, scores = block.best(own, _matrix(part["low"], wishes, np.int64), _matrix(part["high"], wishes, np.int64), k, same_label)
        anchor, wish, place = np.nonzero(scores > _NONE)
        found = own.ids[anchor], wish.astype(np.int32), ids[anchor, wish, place], scores[anchor, wish, place]
        return pa.RecordBatch.from_arrays([pa.array(values) for values in found], ["anchor_id", "wish", "vec_id", "score"])

    return both.mapInArrow(run, "anchor_id long, wish int, vec_id long, score long")


def _ranked(*group: str) -> Column:
    return F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id"))


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256,
    references: int = 16, block_rows: int = 8192, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """The hardest ``negatives`` of every anchor for each of its ``positives``.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. Components count as ``floor(scale * x)``.
    ``is_anchor`` is a condition on ``vec_id``. Positives are an anchor's highest scoring other
    rows of its label; negatives have another label and a score from ``least`` to ``most``
    percent of the positive's, highest first. Smaller ids win ties.

    Rows without an id or a label take no part, nor do null vectors and those that hold a null
    or non-finite component; rows that repeat id, label and vector count once. Of vectors of
    unequal length the shorter one counts as going on with zeros. An anchor without a positive or
    a fitting negative gives no row. Scores must stay below 2**53.
    """
    held = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows, blocks, width = _laid_out(held, scale, references, block_rows)
    anchors = rows.where(is_anchor).drop("block")

    open_range = anchors.withColumn("low", F.array(F.lit(_NONE + 1))).withColumn("high", F.array(F.lit(-_NONE)))
    found = _search(rows, open_range, blocks, width, positives, same_label=True)
    best = found.withColumn("wish", _ranked("anchor_id") - 1).where(F.col("wish") < positives)
    best = settled(best.select("anchor_id", "wish", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Whole numbers within the two shares of the positive's score; missing positives ask for nothing.
    scores = F.transform(F.sort_array(F.collect_list(F.struct("wish", "positive_score"))), lambda pair: pair["positive_score"])
    missing = lambda value: F.array_repeat(F.lit(value).cast("long"), F.lit(positives) - F.size("scores"))
    floor = lambda value: (value - F.pmod(value, F.lit(100))) / 100
    asked = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(scores.alias("scores")).select(
        "vec_id",
        F.concat(F.transform("scores", lambda score: (-floor(-least * score)).cast("long")), missing(1)).alias("low"),
        F.concat(F.transform("scores", lambda score: floor(most * score).cast("long")), missing(0)).alias("high"),
    )
    near = _search(rows, anchors.join(asked, "vec_id"), blocks, width, negatives, same_label=False)
    near = near.withColumn("rank", _ranked("anchor_id", "wish")).where(F.col("rank") <= negatives)
    return near.join(best, ["anchor_id", "wish"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
