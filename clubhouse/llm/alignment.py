"""Align the tokens of two vocabularies over the same texts.

A document's tokens by either vocabulary cover the same bytes. Where a token of both ends at the
same byte, the two are linked, and such ends cut the tokens into groups that cover the same
bytes. How often an id of one vocabulary is linked with an id of the other, over the whole
corpus, tells which tokens stand for each other.

The work is done on Arrow columns inside Spark tasks: token lists are flattened, their ends are
running sums of token lengths within each document, and the ends of both sides meet in a hash
join. Every task counts its own pairs of ids; Spark adds these counts up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.llm.tokens import ByteTokenizer, read_ranks
from clubhouse.sources.tables import settled

# Texts are tokenised in parts of about this many characters, which bounds a task's memory.
_CHARACTERS_AT_ONCE = 500_000
_LINKED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"
_SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


@dataclass(frozen=True)
class Tokens:
    """Token ids of several documents, one list each, and the bytes of every id of the vocabulary."""

    ids: pa.ListArray
    vocabulary: pa.BinaryArray

    def joined(self) -> pa.Array:
        """Each document's token bytes in one piece."""
        return pc.binary_join(pa.ListArray.from_arrays(self.ids.offsets, self.vocabulary.take(self.ids.values)), b"")

    def ends(self) -> pa.Table:
        """``key`` (document and the byte at which a token ends), ``id`` and ``at`` of all tokens."""
        flat, document = pc.list_flatten(self.ids), pc.list_parent_indices(self.ids)
        reached = pc.cumulative_sum(pc.binary_length(self.vocabulary.take(flat)).cast(pa.int64()))
        starts = self.ids.offsets.slice(0, len(self.ids))
        before = pa.concat_arrays([pa.array([0], pa.int64()), reached]).take(starts)
        end = pc.subtract(reached, before.take(document))
        key = pc.add(pc.shift_left(document.cast(pa.int64()), pa.scalar(32, pa.int64())), end)
        return pa.table({"key": key, "id": flat.cast(pa.int64()), "at": pa.array(np.arange(len(flat)))})

    def named(self, last: pa.Array) -> pa.Array:
        """The ids as decimals in groups, each ending with the token at a place in ``last``, comma-joined."""
        names = pa.array(np.arange(len(self.vocabulary))).cast(pa.string()).take(self.ids.values)
        cuts = pa.concat_arrays([pa.array([0], pa.int32()), pc.add(last, 1).cast(pa.int32())])
        return pc.binary_join(pa.ListArray.from_arrays(cuts, names), ",")


def _lists(rows: list) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate([np.asarray(row, np.int32) for row in rows]) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))


def link(a: Tokens, b: Tokens) -> tuple[pa.Table, pa.Array]:
    """The links between both sides, in order, with their ``document``; and each document's groups as text."""
    met = a.ends().join(b.ends(), "key", right_suffix="_b", join_type="inner", use_threads=False).sort_by("at").combine_chunks()
    columns = {name: met[name].combine_chunks() if met.num_rows else pa.array([], pa.int64()) for name in ("key", "id", "id_b", "at", "at_b")}
    groups = pc.binary_join_element_wise(a.named(columns["at"]), b.named(columns["at_b"]), "|")
    document = pc.shift_right(columns["key"], pa.scalar(32, pa.int64()))
    cuts = pa.array(np.searchsorted(document.to_numpy(), np.arange(len(a.ids) + 1)), pa.int32())
    texts = pc.binary_join(pa.ListArray.from_arrays(cuts, groups), ";")
    return pa.table({"document": document, "a": columns["id"], "b": columns["id_b"]}), texts


class Aligner:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, ranks: dict[bytes, int], piece_model: bytes):
        self.byte_tokenizer = ByteTokenizer(ranks)
        self.piece_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        by_id = {place: token for token, place in ranks.items()}
        self.byte_vocabulary = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())
        self.piece_vocabulary = pa.array([self._piece_bytes(i) for i in range(self.piece_tokenizer.get_piece_size())], pa.binary())

    def _piece_bytes(self, place: int) -> bytes:
        piece = self.piece_tokenizer.id_to_piece(place)
        if self.piece_tokenizer.is_byte(place):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def rows(self, ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
        """One row per text: sizes, a checksum of its groups, and its linked pairs with how often each occurs."""
        filled = [text or "" for text in texts]
        a = Tokens(_lists([self.byte_tokenizer.encode(" " + text) if text else [] for text in filled]), self.byte_vocabulary)
        b = Tokens(_lists(self.piece_tokenizer.encode(filled, num_threads=1)), self.piece_vocabulary)
        given = pa.array([(" " + text).encode() if text else b"" for text in filled], pa.binary())
        whole = pc.and_(pc.equal(a.joined(), given), pc.equal(b.joined(), given)).to_pylist()
        if not all(whole):
            a, b = (Tokens(_lists([row if ok else [] for row, ok in zip(side.ids.to_pylist(), whole)]), side.vocabulary) for side in (a, b))
        links, groups = link(a, b)
        pair = pc.add(pc.multiply(links["a"], len(self.piece_vocabulary)), links["b"])
        counted = pa.table({"document": links["document"], "pair": pair}).group_by(["document", "pair"], use_threads=False)
        counted = counted.aggregate([([], "count_all")]).sort_by("document").combine_chunks()
        column = lambda name: counted[name].combine_chunks() if counted.num_rows else pa.array([], pa.int64())
        cuts = pa.array(np.searchsorted(column("document").to_numpy(), np.arange(len(texts) + 1)), pa.int32())
        n_links = np.bincount(links["document"].to_numpy(), minlength=len(texts))
        columns = [
            pa.array(ids, pa.int64()),
            pc.list_value_length(a.ids).cast(pa.int64()),
            pc.list_value_length(b.ids).cast(pa.int64()),
            pa.array(n_links, pa.int64()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups.to_pylist()], pa.string()),
            pa.ListArray.from_arrays(cuts, column("pair")),
            pa.ListArray.from_arrays(cuts, column("count_all")),
        ]
        return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _LINKED.split(", ")])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str | None]]]:
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch[0], batch[1]):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            held += len(texts[-1] or "") + 1
            if held >= _CHARACTERS_AT_ONCE:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def link_documents(docs: DataFrame, ranks_file: str, piece_file: str, text: str = "text", id_column: str = "doc_id") -> tuple[DataFrame, int]:
    """Every document's links, written once, and the number of ids on the second side.

    ``pairs`` holds a document's linked pairs of ids as ``first id * that number + second id``,
    ``times`` how often it links each. Both vocabularies are a few megabytes at most; they are
    read here and sent along with the tasks.
    """
    ranks = read_ranks(ranks_file)
    with open(piece_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, model)
        for ids, texts in _parts(batches):
            yield aligner.rows(ids, texts)

    linked = docs.selectExpr(f"cast(`{id_column}` as long) as doc_id", f"`{text}` as text").mapInArrow(run, _LINKED)
    return settled(linked, "token-links"), sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()


def pair_counts(linked: DataFrame, second_ids: int) -> DataFrame:
    """``a``, ``b``, ``count`` of every linked pair of ids, and whether it is one of ``b``'s most frequent.

    Of two tokens that end together, one's bytes end with the other's. So a token has no more
    partners than bytes on either side, and the result has at most as many rows as both
    vocabularies have bytes: under a million for usual ones, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = pa.table({"pair": pc.list_flatten(batch["pairs"]), "count": pc.list_flatten(batch["times"])})
            held = pa.concat_tables([total, part]) if total is not None else part
            total = held.group_by("pair", use_threads=False).aggregate([("count", "sum")]).rename_columns(["pair", "count"])
        if total is not None:
            yield from total.to_batches()

    counts = linked.select("pairs", "times").mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    counts = counts.select(F.expr(f"pair div {second_ids}").alias("a"), (F.col("pair") % second_ids).alias("b"), "count")
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def align(docs: DataFrame, ranks_file: str, piece_file: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document that tells how its tokens by two vocabularies align.

    ``n_a`` and ``n_b`` count its tokens on either side, ``n_groups`` its groups and ``n_links``
    its links. ``n_best`` counts the links whose pair of ids is, over the whole corpus, the most
    frequent one of its second id; ``count_sum`` adds up how frequent the pairs of all links
    are. ``groups_sha256`` is a checksum of the grouped ids.

    Both sides read the text with a space in front. A null or empty text has no tokens, nor has
    one that a vocabulary does not give back byte for byte: its numbers are 0 and its checksum is
    empty. Rows that repeat an id each give a row and count each.
    """
    linked, second_ids = link_documents(docs, ranks_file, piece_file, text, id_column)
    # Comes to the driver and goes to every task: bounded by the vocabularies, see pair_counts.
    counts = pair_counts(linked, second_ids).select((F.col("a") * second_ids + F.col("b")).alias("pair"), "count", "best").toArrow()
    shared = linked.sparkSession.sparkContext.broadcast(counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.sort_by("pair").combine_chunks()
        pairs, count, best = (known[name].to_numpy() for name in known.column_names)
        for batch in batches:
            place = np.searchsorted(pairs, pc.list_flatten(batch["pairs"]).to_numpy())
            times = pc.list_flatten(batch["times"]).to_numpy()
            found = pa.table({
                "document": pc.list_parent_indices(batch["pairs"]).cast(pa.int64()),
                "best": pa.array(times * best[place], pa.int64()),
                "sum": pa.array(times * count[place], pa.int64()),
            }).group_by("document", use_threads=False).aggregate([("best", "sum"), ("sum", "sum")])
            sums = {name: np.zeros(batch.num_rows, np.int64) for name in ("best_sum", "sum_sum")}
            for name, values in sums.items():
                values[found["document"].to_numpy()] = found[name].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_a"], batch["n_b"], batch["n_groups"], batch["n_groups"], pa.array(sums["best_sum"]), pa.array(sums["sum_sum"]), batch["groups_sha256"]],
                [field.split()[0] for field in _SCORED.split(", ")],
            )

    return linked.mapInArrow(score, _SCORED)
