"""From raw documents to sharded training data, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which
``run`` writes as Parquet and reads back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airq.llm.common import read_table, written
from airq.llm.decontamination import drop_contaminated
from airq.llm.mixing import mix_documents
from airq.llm.near_duplicates import keep_one_of_each_class
from airq.llm.quality import drop_poor_documents
from airq.llm.sharding import even_tree, place

SHARDS = 24


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or don't look like their language."""
    return drop_poor_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_class(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target share of words."""
    return mix_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return place(docs, even_tree(SHARDS))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
