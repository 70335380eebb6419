"""Exact top-k by inner product, reading sorted lists without random access.

Every block of candidates keeps one list per dimension, sorted by value. Queries read all lists
from their better end, to ever greater depth and many queries at a time. What has been read of
a candidate gives a lower and an upper bound of its score; a query stops when few candidates
can still be among its best k, and only their scores are worked out in full. Blocks of queries
meet blocks of candidates in separate tasks, and the best k of all blocks are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.sources.tables import settled

SCALE = 1024
_QUERIES_AT_ONCE = 128


class SortedLists:
    """One block of candidates with a sorted list of values per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.exact = vectors.astype(float)
        self.lists = np.sort(self.exact, axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score of every candidate once the lists are read to ``depth``.

        A positive weight reads its list from the top, a negative one from the bottom. What has
        been read is known; the rest lies between the last value read and the list's far end.
        """
        least, most = self.lists[0], self.lists[-1]
        falling, rising = self.lists[-depth], self.lists[depth - 1]
        read_high, read_low = self.exact >= falling, self.exact <= rising
        high, low = np.maximum(queries, 0), np.minimum(queries, 0)
        lower = high @ np.where(read_high, self.exact, least).T + low @ np.where(read_low, self.exact, most).T
        upper = high @ np.maximum(self.exact, falling).T + low @ np.minimum(self.exact, rising).T
        return lower, upper

    def best(self, own: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per query its id in ``own``, and the ids and scores of the ``k`` best others, ties by id."""
        size = len(self.ids)
        open_queries, unread = np.arange(len(own)), size // 4
        while len(open_queries):
            lower, upper = self.bounds(queries[open_queries].astype(float), size - unread)
            others = self.ids != own[open_queries, None]
            lower[~others] = -np.inf
            bar = np.partition(lower, -k, axis=1)[:, -k, None] if size > k else np.full((len(lower), 1), -np.inf)
            # Rounding may move a bound in the last digits: leave room for that.
            room = np.where(np.isfinite(bar), 1e-6 * np.abs(bar) + 1, 0)
            able = (upper >= bar - room) & others
            done = (able.sum(axis=1) <= max(4 * k, size // 32)) | (unread == 0)
            for at in np.flatnonzero(done):
                query, left = open_queries[at], np.flatnonzero(able[at])
                scores = self.vectors[left] @ queries[query]
                order = np.lexsort((self.ids[left], -scores))[:k]
                yield own[query], self.ids[left][order], scores[order]
            open_queries, unread = open_queries[~done], unread // 4


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones go on with zeros."""
    lengths = np.fromiter((len(v) for v in vectors), np.int64, len(vectors))
    values = pa.compute.list_flatten(vectors).to_numpy()
    table = np.zeros((len(vectors), width), np.int64)
    table[np.arange(width) < lengths[:, None]] = values
    return table


def top_k(vectors: DataFrame, is_query: str, k: int = 10, id_column: str = "vec_id", vector: str = "embedding", block_rows: int = 8192, block_queries: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` of each query's ``k`` best vectors.

    Components count as ``floor(1024 * x)``. ``is_query`` is a condition on the id; every other
    row is a candidate for every query. Rows without an id, null vectors and vectors that hold
    null or non-finite components take no part; rows that repeat an id and vector count once.
    Of vectors of unequal length the shorter one counts as going on with zeros.
    """
    held = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where("vec_id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = held.where(finite).select("vec_id", F.transform("vector", lambda x: F.floor(x * SCALE).cast("long")).alias("vector")).distinct()
    whole = settled(whole, "top-k-vectors")
    asked = F.expr(is_query)
    counts = whole.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(asked, 1)).alias("queries"), F.max(F.size("vector")).alias("width")).first()
    row_blocks, query_blocks = -(-counts["rows"] // block_rows) or 1, -(-counts["queries"] // block_queries) or 1
    width = max(counts["width"] or 0, 1)

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Rows in their own block, once for every block of the other side."""
        each = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(other, each)

    candidates = dealt(whole, "row_block", row_blocks, "query_block", query_blocks)
    queries = dealt(whole.where(asked), "query_block", query_blocks, "row_block", row_blocks)

    def search(rows: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if rows.num_rows and asking.num_rows:
            lists = SortedLists(rows["vec_id"].to_numpy(), _matrix(rows["vector"], width))
            own, wanted = asking["vec_id"].to_numpy(), _matrix(asking["vector"], width)
            for start in range(0, len(own), _QUERIES_AT_ONCE):
                part = slice(start, start + _QUERIES_AT_ONCE)
                found.extend(lists.best(own[part], wanted[part], k))
        gather = lambda parts: np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
        return pa.table({
            "query_id": gather([np.full(len(ids), own) for own, ids, _ in found]),
            "vec_id": gather([ids for _, ids, _ in found]),
            "score": gather([scores for _, _, scores in found]),
        })

    keys = ["row_block", "query_block"]
    best = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
