"""From raw documents to packed training windows.

Five stages, each over everything that the one before kept: the quality classifier and the
quality rules drop bad documents, near-duplicate groups are cut to one document, sources are
mixed to their target weights, and the rest is packed. Every stage's result is written as
Parquet before the next one reads it, so a lost executor costs one stage's open tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clubhouse.llm import mixing, packing, ranking, rules, simhash
from clubhouse.llm.queries import mix_levels, mix_weights
from clubhouse.llm.tables import read_table
from clubhouse.sources.tables import settled


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the ranking model, learned from the labelled ones, scores as good."""
    model = ranking.learn_ranking(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return ranking.keep_better(docs, model)


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the base rule and the rules learned from the labelled ones."""
    learned = rules.learn_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return rules.keep_passing(docs, learned)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their weights; scarce ones give their documents in several epochs."""
    return mixing.mix(docs, mix_levels(), mix_weights()).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into windows of 1024."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
