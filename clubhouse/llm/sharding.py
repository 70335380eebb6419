"""Shards of nearly equal bytes that never split a group of equal texts.

Groups are ordered by their size in bytes, largest first, and cut into contiguous shards. For
each shard a binary search finds the smallest capacity with which a greedy pass can still
place all remaining groups in the remaining shards; the shard then ends where that capacity is
full. A group larger than an even share fills its shard alone, and the search for the others
starts afresh. In this order the groups are described by how many there are of each size, so
the search needs that short table only, and the cuts are exact.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.tables import numbered
from clubhouse.sources.tables import settled

ROW_OVERHEAD = 16
_GROUP = ["text_hash", "text_crc32", "size"]


class SizeRuns:
    """Group sizes in descending order, as (size, number of groups) runs."""

    def __init__(self, runs: list[tuple[int, int]]):
        self.sizes = [size for size, _ in runs]
        self.starts = [0, *accumulate(size * groups for size, groups in runs)]
        self.total = self.starts.pop()

    def reach(self, start: int, capacity: int) -> int:
        """The end of a shard that begins at byte ``start`` and takes whole groups up to ``capacity``."""
        if start + capacity >= self.total:
            return self.total
        run = bisect_right(self.starts, start + capacity) - 1
        return max(start, self.starts[run] + (start + capacity - self.starts[run]) // self.sizes[run] * self.sizes[run])

    def fits(self, start: int, capacity: int, shards: int) -> bool:
        for _ in range(shards):
            if start == self.total:
                break
            end = self.reach(start, capacity)
            if end == start:
                return False
            start = end
        return start == self.total

    def cuts(self, shards: int) -> list[tuple[int, int]]:
        """Where each shard but the first begins: (size of the run, groups of the run before it)."""
        found, start = [], 0
        for left in range(shards, 1, -1):
            low, high = 0, self.total - start
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if self.fits(start, middle, left) else (middle, high)
            start = self.reach(start, high)
            if start == self.total:
                break
            run = bisect_right(self.starts, start) - 1
            found.append((self.sizes[run], (start - self.starts[run]) // self.sizes[run]))
        return found


def shard_by_bytes(docs: DataFrame, shards: int = 40, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16; ``slot`` numbers a shard's rows from 0 without
    gaps. Equal texts share a shard; a null text counts as an empty one. With fewer groups than
    shards the last shards stay empty. Repeated rows are placed like any other.

    The driver receives one row per distinct group size: at most the square root of twice the
    total bytes, and in practice no more than the longest text has bytes.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(whole) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.xxhash64(whole).alias("text_hash"),
    )
    rows = settled(rows, "shard-rows")
    groups = settled(rows.groupBy(*_GROUP).agg((F.count(F.lit(1)) * F.col("size")).alias("bytes")), "shard-groups")
    runs = groups.groupBy("bytes").count().collect()
    cuts = SizeRuns(sorted(((r["bytes"], r["count"]) for r in runs), reverse=True)).cuts(shards)

    # Only sizes that a cut falls into need their groups numbered.
    within = sorted({size for size, before in cuts if before})
    split = F.col("bytes").isin(within) if within else F.lit(False)
    placed = groups.where(~split).withColumn("place", F.lit(0).cast("long")).unionByName(
        numbered(groups.where(split), ["bytes"], ["text_hash", "text_crc32", "size"], "place")
    )
    shard = F.lit(0)
    for size, before in cuts:
        passed = (F.col("bytes") < size) | ((F.col("bytes") == size) & (F.col("place") >= before))
        shard = shard + passed.cast("int")
    chosen = rows.join(placed.select(*_GROUP, shard.alias("shard")), _GROUP)
    chosen = settled(chosen.select("doc_id", "size", "text_crc32", "shard"), "shard-choice")
    return numbered(chosen, ["shard"], ["doc_id", "size", "text_crc32"], "slot")
