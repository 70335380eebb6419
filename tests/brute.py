"""Row-at-a-time implementations over Python rows, for tests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def rows(folder: str, table: str, distinct: bool = True) -> list[dict]:
    data = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    if not distinct:
        return data
    seen, out = set(), []
    for r in data:
        key = tuple(r.items())
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def ids(folder: str, table: str, column: str = "id") -> set:
    return {r[column] for r in rows(folder, table) if r[column] is not None}


def apply_inserts(batch: list[dict], checks) -> dict:
    """Insert rows one at a time in id order; ``checks(row, state)`` returns a reason or None
    and may record the accepted row in ``state``. Returns id -> reason."""
    state: dict = {}
    out = {}
    for row in sorted(batch, key=lambda r: r["id"]):
        out[row["id"]] = checks(row, state)
    return out
