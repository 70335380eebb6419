"""Pack tokenised documents into training windows by the sum-of-squares rule.

Documents arrive one after another. What is left of one after its full windows goes where it
keeps the squared numbers of partly filled windows, summed over all fill levels, smallest: this
keeps windows of every level at hand, so that later documents find a fitting gap. Every task
packs its own documents; the windows still open at its end are filled up from each other by
cutting documents, and one at most is left with padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clubhouse.llm.tokens import ByteTokenizer, read_ranks

END_OF_TEXT = 0
_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# A piece is (doc_id, first token's place in the document, token ids, tokens of the document).
Piece = tuple[int | None, int, np.ndarray, int]


class WindowPacker:
    """Open windows by fill level; ``add`` and ``close`` give the windows that are complete."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity = capacity
        self.most_open = most_open
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]

    def _place(self, piece: Piece) -> list[list[Piece]]:
        size = len(piece[2])
        # Change of the sum of squares if the window leaves its level and reaches a higher one;
        # level 0 stands for a new window, and full ones don't count.
        before, after = self.counts[: self.capacity - size + 1], self.counts[size:]
        change = 2 * (after - before)
        change[0] = 2 * after[0] - 1
        change[-1] = -2 * before[-1] - 1
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(change[::-1].argmin())
        window = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + size == self.capacity:
            return [window]
        self.windows[level + size].append(window)
        self.counts[level + size] += 1
        return []

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        total, full = len(ids), len(ids) // self.capacity * self.capacity
        for start in range(0, full, self.capacity):
            yield [(doc_id, start, ids[start : start + self.capacity], total)]
        if full < total:
            yield from self._place((doc_id, full, ids[full:], total))
        if self.counts.sum() > self.most_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with what the emptiest hold, cutting where needed."""
        left = [window for level in self.windows for window in level]
        self.windows = [[] for _ in range(self.capacity + 1)]
        self.counts[:] = 0
        first = 0
        while first < len(left):
            window = left.pop()
            gap = self.capacity - sum(len(piece[2]) for piece in window)
            while gap and first < len(left):
                doc_id, start, ids, total = left[first].pop()
                cut = max(0, len(ids) - gap)
                window.append((doc_id, start + cut, ids[cut:], total))
                gap -= len(ids) - cut
                if cut:
                    left[first].append((doc_id, start, ids[:cut], total))
                first += not left[first]
            yield window


def _rows(windows: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    pieces = [(piece, first_id + i, k) for i, window in enumerate(windows) for k, piece in enumerate(window)]
    lengths = np.array([len(piece[2]) for piece, _, _ in pieces], np.int64)
    starts = np.array([k == 0 for _, _, k in pieces], bool)
    ends = np.cumsum(lengths) - lengths
    columns = [
        pa.array([piece[0] for piece, _, _ in pieces], pa.int64()),
        pa.array([piece[1] for piece, _, _ in pieces], pa.int64()),
        pa.array(lengths),
        pa.array([piece[2].tobytes() for piece, _, _ in pieces], pa.binary()),
        pa.array([piece[3] for piece, _, _ in pieces], pa.int64()),
        pa.array([sequence for _, sequence, _ in pieces], pa.int64()),
        pa.array(ends - ends[starts][np.cumsum(starts) - 1] if len(pieces) else lengths),
    ]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _SCHEMA.split(", ")])


def pack(
    docs: DataFrame, ranks_file: str, capacity: int = 1024, most_open: int = 4096, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """One row per piece of a document: its token ids and its place in a window.

    Columns: ``doc_id``, ``start`` and ``length`` in the document's tokens, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    window. Every document ends with token 0, so a null or empty text is that token alone.
    Windows hold ``capacity`` tokens; the last one of a task can hold fewer and is padded when
    it is read. ``sequence_id`` is unique, with gaps between tasks. Rows that repeat an id are
    packed one by one.

    A task keeps at most ``most_open`` partly filled windows in memory. Once there are more, it fills
    them up from each other, as it does at its end, and goes on with none.

    ``ranks_file`` holds the byte-level vocabulary: a token in base64 and its id per line. It is
    about a megabyte long, read here and sent along with the task.
    """
    ranks = read_ranks(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(ranks)
        packer = WindowPacker(capacity, most_open)
        next_id = TaskContext.get().partitionId() << 40
        ready: list[list[Piece]] = []

        def windows() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, text in zip(batch[0], batch[1]):
                    ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(END_OF_TEXT)).astype("<u4", copy=False)
                    yield from packer.add(doc_id.as_py(), ids)

        for window in chain(windows(), packer.close()):
            ready.append(window)
            if len(ready) == 1000:
                yield _rows(ready, next_id)
                next_id += len(ready)
                ready = []
        yield _rows(ready, next_id)

    return docs.selectExpr(f"cast(`{id_column}` as long) as doc_id", f"`{text}` as text").mapInArrow(run, _SCHEMA)
