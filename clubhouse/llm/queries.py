"""The corpus operators over a folder with the tables documents, labels, pages and embeddings."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.llm import alignment, html_text, mixing, negatives, packing, personal, ranking, rules, sharding, simhash, topk, toxicity, warc
from clubhouse.llm.tables import read_table


# An insult overlooked costs more than a second look at a clean text.
TOXIC_FROM = 0.3

# Target weights of the mix: languages within every domain, and sources within every language.
LANGUAGE_WEIGHTS = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}
SOURCE_WEIGHTS = {f"src{i}": 1.0 for i in range(20)}


def held_out() -> Column:
    """A third of the ids that no model learns from, so that they can measure it."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def mix_levels() -> dict[str, Column]:
    """Domains, languages and sources of documents.

    The corpus names no domains: sources are grouped into four families by a stable hash.
    """
    return {
        "domain": F.concat(F.lit("family"), F.pmod(F.crc32(F.col("source").cast("binary")), F.lit(4))),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }


def mix_weights() -> dict[tuple[str, ...], float]:
    """Target weights for the tree of ``mix_levels``; a domain weighs as much as its sources together."""
    weights: dict[tuple[str, ...], float] = {}
    for source, weight in SOURCE_WEIGHTS.items():
        domain = f"family{zlib.crc32(source.encode()) % 4}"
        weights[domain,] = weights.get((domain,), 0.0) + weight
        for lang, share in LANGUAGE_WEIGHTS.items():
            weights[domain, lang] = share
            weights[domain, lang, source] = weight
    return weights


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).drop("group_print")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(read_table(spark, folder, "pages"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix that is as large as the corpus, once per epoch that takes them."""
    docs = read_table(spark, folder, "documents")
    levels = mix_levels()
    mixed = mixing.mix(docs, levels, mix_weights())
    return mixed.select("doc_id", *(level.alias(name) for name, level in levels.items()), F.col("mix_epoch").alias("epoch"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the base rule and the learned rules keep it."""
    docs = read_table(spark, folder, "documents")
    return rules.judge(docs, rules.learn_rules(docs, read_table(spark, folder, "labels")))


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best other vectors for every vector whose id is divisible by 100."""
    return topk.top_k(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned without the held-out third of the ids."""
    docs = read_table(spark, folder, "documents")
    model = ranking.learn_ranking(docs, read_table(spark, folder, "labels").where(~held_out()))
    return ranking.rank(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def toxicity_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic; ``toxic`` marks those from 0.3 on.

    The labels hold two marks; the chain learns low quality first and toxicity with its help.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    chain = toxicity.learn_chain(docs, labels, {"low_quality": 1 - F.col("quality"), "toxic": F.col("toxic")})
    scored = toxicity.predict_marks(docs, chain)
    return scored.select("doc_id", (F.col("toxic_probability") >= TOXIC_FROM).alias("toxic"), "toxic_probability", "low_quality_probability")


def minimax_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts stay together."""
    placed = sharding.shard_by_bytes(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def window_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in windows of 1024, each with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def warc_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back through their index."""
    return warc.archive_and_read(read_table(spark, folder, "pages")).drop("payload")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts and a checksum of what patterns find, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = personal.find_personal_data(docs, personal.learn_tagger(personal.sample_texts(docs)))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))
    plain = F.filter("spans", lambda span: span["plain"])
    kinds = F.transform(plain, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined("spans").alias("spans"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """The hardest negatives for every vector whose id is divisible by 50.

    Where an id is divisible by 7 the label is moved on by one first: these stand for labels that are wrong.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(read_table(spark, folder, "embeddings").withColumn("label", moved), "vec_id % 50 = 0")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens by a byte-level and a piece vocabulary align."""
    ranks, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return alignment.align(read_table(spark, folder, "documents"), ranks, pieces)
