"""Near-duplicate documents by SimHash fingerprints and sharded BK-trees.

Each text gets a 64-bit fingerprint of its word shingles. Two texts are near duplicates when
their fingerprints differ in at most ``max_bits`` bits, and groups are the connected
components of these links.

Candidates: cut the 64 bits into ``max_bits + 2`` blocks. Up to ``max_bits`` differing bits
touch at most that many blocks, so linked fingerprints agree on two blocks at least. Every
pair of blocks therefore deals the distinct fingerprints into small groups without losing a
link. A group's fingerprints form a BK-tree, whose children are keyed by their Hamming
distance to the parent; a search follows only edges within the radius. A group beyond
``shard_size`` is cut into shards: every shard's tree is sent to the tasks that hold the other
shards of that group, so no task ever holds more than two shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.sources.tables import settled

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 21
_UNIT = ["blocks", "value", "tree", "visitor"]


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of ``text``: a bit is set if over half the shingles set it.

    Words are runs without ASCII white space, A-Z in lower case. A text shorter than a
    shingle is one shingle; a text without words (or null) gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _SHINGLES_AT_ONCE):
        part = words[start : min(start + _SHINGLES_AT_ONCE, count) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), _HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed long with the same 64 bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


class TreeForest:
    """One BK-tree for each group of fingerprints, held in arrays and walked level by level."""

    def __init__(self, prints: np.ndarray, group: np.ndarray, members: np.ndarray, groups: int):
        """``members``: positions of the fingerprints to insert; each group has one at least."""
        self.prints = prints
        self.roots = np.full(groups, -1)
        of_members = group[members]
        _, first = np.unique(of_members, return_index=True)
        self.roots[of_members[first]] = members[first]
        rest = np.delete(members, first)
        at = self.roots[group[rest]]
        edges, children = [], []
        while len(rest):
            edge = at * 65 + np.bitwise_count(prints[rest] ^ prints[at])
            new, first, back = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(new)
            children.append(rest[first])
            at = np.delete(rest[first][back], first)
            rest = np.delete(rest, first)
        edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(edges)
        self.edges = edges[order]
        self.children = np.concatenate(children)[order] if children else np.zeros(0, np.int64)

    def within(self, queries: np.ndarray, roots: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, node) position pairs at most ``radius`` bits apart, level by level."""
        nodes = roots
        while len(queries):
            far = np.bitwise_count(self.prints[queries] ^ self.prints[nodes]).astype(np.int64)
            near = (far <= radius) & (queries != nodes)
            yield queries[near], nodes[near]
            low = np.searchsorted(self.edges, nodes * 65 + np.maximum(far - radius, 0))
            width = np.searchsorted(self.edges, nodes * 65 + np.minimum(far + radius, 64), "right") - low
            starts = np.repeat(low - np.cumsum(width) + width, width)
            nodes = self.children[starts + np.arange(len(starts))]
            queries = np.repeat(queries, width)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of every pair (a, b); a label is its component's first position."""
    while len(a):
        left, right = labels[a], labels[b]
        apart = left != right
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(further := labels[labels], labels):
            labels[:] = further


def link_units(unit: np.ndarray, prints: np.ndarray, in_tree: np.ndarray, visits: np.ndarray, radius: int) -> np.ndarray:
    """For each row the position of the first row of its unit that links reach from it.

    ``unit`` numbers the rows' units from 0 in order; rows marked ``in_tree`` build the unit's
    tree, rows marked ``visits`` are looked up in it.
    """
    labels = np.arange(len(unit))
    sizes = np.bincount(unit)
    forest = TreeForest(prints, unit, np.flatnonzero(in_tree), len(sizes))
    queries = np.flatnonzero(visits & (sizes[unit] > 1) & (forest.roots[unit] >= 0))
    slices = np.cumsum(sizes[unit[queries]]) // _PAIRS_AT_ONCE
    for part in np.split(queries, np.flatnonzero(np.diff(slices)) + 1) if len(queries) else []:
        for a, b in forest.within(part, forest.roots[unit[part]], radius):
            _merge(labels, a, b)
    return labels


def _links(max_bits: int):
    """Arrow batches of sorted units in, one link (fingerprint, smaller one) per linked row out."""

    def linked(table: pa.Table) -> pa.RecordBatch:
        columns = {c: table[c].to_numpy() for c in (*_UNIT, "print", "in_tree")}
        starts = np.ones(table.num_rows, bool)
        starts[1:] = np.any([columns[c][1:] != columns[c][:-1] for c in _UNIT], axis=0)
        in_tree = columns["in_tree"].astype(bool)
        visits = ~in_tree | (columns["tree"] == columns["visitor"])
        prints = columns["print"]
        labels = link_units(np.cumsum(starts) - 1, prints.view(np.uint64), in_tree, visits, max_bits)
        found = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(prints[found]), pa.array(prints[labels[found]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the last unit may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            last = np.all([held[c].to_numpy() == held[c][-1].as_py() for c in _UNIT], axis=0)
            cut = len(last) - int(last.sum())
            if cut:
                yield linked(held.slice(0, cut))
                held = held.slice(cut)
        if held:
            yield linked(held)

    return run


def print_links(prints: DataFrame, max_bits: int, shard_size: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints up to ``max_bits`` apart.

    ``prints``: one column ``print`` without repeats. Not every close pair comes out, but
    every pair is connected by the links: a unit of n fingerprints gives n - 1 links at most.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]
    dealt = prints.select(
        "print",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("print").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(masks)])
        ).alias("key"),
    ).select("print", "key.*")
    large = settled(
        dealt.groupBy("blocks", "value").count().where(F.col("count") > shard_size)
        .select("blocks", "value", F.ceil(F.col("count") / shard_size).cast("long").alias("shards")),
        "simhash-large-groups",
    )
    shards = F.coalesce("shards", F.lit(1))
    own, other = F.col("own"), F.col("other")
    units = (
        dealt.join(large, ["blocks", "value"], "left")
        .withColumn("own", F.pmod(F.xxhash64("print"), shards))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)))
        .select(
            "blocks", "value", F.least(own, other).alias("tree"), F.greatest(own, other).alias("visitor"),
            "print", (own <= other).cast("int").alias("in_tree"),
        )
    )
    ordered = units.repartition(*_UNIT).sortWithinPartitions(*_UNIT, "print")
    return ordered.mapInArrow(_links(max_bits), "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``node``, ``root``: the smallest node reachable, for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: hang all larger neighbours of a node on its
    smallest one, then all smaller neighbours. Links only ever point to smaller nodes, their
    number doesn't grow, and the rounds grow with the logarithm of the longest chain.
    """

    def hung(edges: DataFrame) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(smallest, "a")

    def state(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    edge = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = settled(links.where("a != b").select(*edge).distinct(), "components")
    before = state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hung(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        kept = F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
        smaller = hung(larger).select(kept.alias("edge")).select("edge.*").where("a != b").distinct()
        edges = settled(smaller, "components")
        now = state(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", shingle_words: int = 3, max_bits: int = 3,
    shard_size: int = 4096,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint``, ``component_id``, ``group_print``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` the smallest id that links
    reach, the row's own included; ``group_print`` the smallest fingerprint (as a signed long)
    of the group. Texts without words have fingerprint zero and are linked like any other.
    Rows with a null id link groups as others do; a group with no id at all has a null
    ``component_id``. Repeated rows come back repeated; an empty table gives an empty one.
    """
    prints = settled(
        docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("print")), "simhash"
    )
    return prints.join(print_groups(prints, max_bits, shard_size), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "group_print"
    )


def print_groups(prints: DataFrame, max_bits: int, shard_size: int) -> DataFrame:
    """``print``, ``component_id``, ``group_print`` of every distinct ``print`` of rows (``doc_id``, ``print``)."""
    classes = settled(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    roots = connected(print_links(classes.select("print"), max_bits, shard_size))
    # A root links to no smaller print, so it stands in ``roots`` only as a root.
    linked = roots.union(roots.select("root", "root").distinct()).toDF("print", "root").join(classes, "print")
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = classes.join(linked.select("print", "root").join(least, "root"), "print", "left").select(
        "print",
        F.coalesce("component_id", "first_id").alias("component_id"),
        F.coalesce("root", "print").alias("group_print"),
    )
    return settled(groups, "simhash-groups")


def keep_one_of_each_group(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", shingle_words: int = 3, max_bits: int = 3,
    shard_size: int = 4096,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Of rows that repeat an id inside a group one stays, as does one row of a group whose ids
    are all null. Columns stay as they are.
    """
    # Written with its fingerprint, as that is the costly part; the row numbers hold from then on.
    marked = settled(docs.withColumns({"_row": F.monotonically_increasing_id(), "_print": fingerprint(F.col(text), shingle_words)}), "simhash-texts")
    prints = marked.select("_row", F.col(id_column).alias("doc_id"), F.col("_print").alias("print"))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    grouped = prints.join(print_groups(prints, max_bits, shard_size), "print")
    firsts = grouped.groupBy("group_print").agg(F.min(place)["_row"].alias("_row"))
    return marked.join(firsts.select("_row"), "_row", "left_semi").select(*docs.columns)
