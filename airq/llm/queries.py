"""Jobs that apply the corpus operators to whole tables of a folder.

Each takes (spark, tables_dir) and returns a DataFrame with one row per
document, page or conversation unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm import (
    chat, decontamination, mixing, near_duplicates, prefix_trie, quality, repeated_passages, secret_scan, sharding,
    similar_lines, token_counts, url_filter,
)
from airq.llm.common import read_table

SHARDS = 24
CONTEXT_TOKENS = 1024
URL_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
# Site names whose hosts are blocked unless a rule says otherwise.
BLOCKED_SITES = ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances from the language and verdict of every document."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard, slot and the shard after growing by one, for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return sharding.shard_documents(docs, sharding.even_tree(SHARDS), sharding.even_tree(SHARDS + 1))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page, by rule or by the blocklist of hosts."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.listed_hosts(pages, BLOCKED_SITES))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones already have, and a digest of what is left."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    lengths = F.zip_with("starts", "ends", lambda start, end: (end - start).cast("bigint"))
    return cut.select(
        "doc_id", "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda sum_, n: sum_ + n).alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it occurs."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return decontamination.find_benchmark_items(docs, items)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of secrets in every document."""
    model = secret_scan.fit_markov(secret_scan.labelled_tokens(spark, read_table(spark, tables_dir, "benchmark")))
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"), model)

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secret_scan.describe_spans(F.col("base_spans")), 256).alias("base_sha256"),
        secret_scan.describe_spans(F.array_sort(F.concat("base_spans", "random_spans"))).alias("spans"),
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document has, how many repeat, their links to like lines and the document's class."""
    return similar_lines.documents_by_lines(read_table(spark, tables_dir, "documents"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    plan = mixing.mix_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe what reads back from the formatted text and its loss mask."""
    formatted = chat.format_conversations(turns).select(
        "conv_id", "accepted",
        chat.formatted_text(F.col("segments")).alias("formatted"),
        chat.loss_text(F.col("segments")).alias("loss"),
    )
    read = formatted.withColumn("turns", chat.read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        "accepted",
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training context.

    The tokenizer is a byte-level BPE of 50,000 pieces unless another file is
    given; the environment variable TOKENIZER_DIR names its folder.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the conversations' prefix trie, with a digest of the conversations that end there."""
    trie = prefix_trie.build_prefix_trie(turns, conversations)
    full = trie.nodes.join(prefix_trie.ends_digest(trie.ends), "node", "left")
    none = F.lit(hashlib.sha256().hexdigest())
    return full.select(
        "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_words").alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
