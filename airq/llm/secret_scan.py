"""Finding credentials in texts, by pattern and by how random a token looks.

Besides three fixed patterns, long tokens are scored by two character Markov
models, one of random strings and one of ordinary identifiers.  The score is
the mean log-likelihood ratio of the token's character transitions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm.common import WORD, dense_array, written


class Pattern(NamedTuple):
    """A kind of secret: matches of ``regex`` whose ``group`` has ``least`` characters or more."""

    kind: str
    regex: str
    group: int
    least: int


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        8,
    ),
    # Both match whole runs, so the least length can stand in the pattern.
    Pattern("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Pattern("hex", r"[0-9a-f]{32,}", 0, 32),
)
TOKEN = Pattern("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)

ALPHABET = 128  # ASCII codes
MIN_SCORE = 0.5  # mean log-likelihood ratio per transition from which a token counts as random

SPAN = "array<struct<start:int,rank:int,kind:string,end:int,found:string>>"


def find_spans(text: Column, pattern: Pattern, rank: int) -> Column:
    """Leftmost non-overlapping matches in order, with code-point offsets (end exclusive)."""
    regex = F.lit(pattern.regex)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    checked = F.regexp_extract_all(text, regex, F.lit(pattern.group))
    # The texts between matches give the offsets: one more than there are matches.
    pieces = F.arrays_zip(F.split(text, pattern.regex, -1).alias("gap"), found.alias("found"), checked.alias("checked"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["gap"])
        end = begin + F.coalesce(F.char_length(piece["found"]), F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), F.lit(pattern.kind).alias("kind"),
            end.alias("end"), piece["found"].alias("found"),
        )
        keep = F.char_length(piece["checked"]) >= pattern.least
        spans = F.when(keep, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(SPAN).alias("spans"))

    # Most texts have no match, and one search tells.
    return F.when(text.rlike(pattern.regex), F.aggregate(pieces, start, step, lambda s: s["spans"])).otherwise(
        F.array().cast(SPAN)
    )


def _transitions(token: Column) -> Column:
    """Codes of adjacent character pairs; characters beyond ASCII share the last code."""
    codes = F.transform(F.split(token, ""), lambda c: F.least(F.ascii(c), F.lit(ALPHABET - 1)))
    pairs = F.zip_with(F.slice(codes, 2, F.greatest(F.size(codes), F.lit(1))), codes, lambda b, a: a * ALPHABET + b)
    return F.filter(pairs, lambda p: p.isNotNull())


def fit_markov(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratios of all character transitions, by first and second code.

    ``samples`` has token and is_random.  Null tokens and tokens of one
    character teach nothing; a transition never seen has the smoothed ratio.
    """
    pairs = samples.where("is_random IS NOT NULL").select("is_random", F.explode(_transitions(F.col("token"))).alias("index"))
    counts = written(
        pairs.groupBy("index").agg(
            F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary")
        ),
        "markov-counts",
    )
    first = F.floor(F.col("index") / ALPHABET).alias("first")
    totals = counts.groupBy(first).agg(F.sum("random").alias("all_random"), F.sum("ordinary").alias("all_ordinary"))

    def log_share(count: str, total: str) -> Column:
        part = F.coalesce(count, F.lit(0)) + smoothing
        return F.log(part / (F.coalesce(total, F.lit(0)) + smoothing * ALPHABET))

    cells = counts.sparkSession.range(ALPHABET * ALPHABET).withColumnRenamed("id", "index")
    ratios = (
        cells.join(counts, "index", "left")
        .withColumn("first", F.floor(F.col("index") / ALPHABET))
        .join(totals, "first", "left")
        .select("index", (log_share("random", "all_random") - log_share("ordinary", "all_ordinary")).alias("value"))
    )
    ratios = ratios.withColumn("value", F.round("value", 4))
    return list(dense_array(ratios, ALPHABET * ALPHABET, F.lit(0.0)).first()["values"])


def randomness(token: Column, model: Sequence[float]) -> Column:
    """Mean log-likelihood ratio of a token's transitions; above 0 looks random."""
    # Spark folds this into one array literal, which a lambda function may use.
    ratios = F.from_json(F.lit(json.dumps(list(model))), "array<double>")
    pairs = _transitions(token)
    total = F.aggregate(pairs, F.lit(0.0), lambda sum_, p: sum_ + F.get(ratios, p))
    return F.when(F.size(pairs) > 0, total / F.size(pairs)).otherwise(F.lit(0.0))


def labelled_tokens(spark: SparkSession, ordinary_texts: DataFrame, random_tokens: int = 4000) -> DataFrame:
    """Samples for :func:`fit_markov`: words of ``ordinary_texts`` against digests of numbers.

    The digests are written in hexadecimal and in base 64, half each.  Pass a
    bounded table of texts; all of its words are used.
    """
    words = ordinary_texts.select(
        F.explode(F.regexp_extract_all(F.col("text"), F.lit(WORD), F.lit(0))).alias("token"), F.lit(False).alias("is_random")
    )
    digest = F.sha2(F.col("id").cast("string"), 256)
    encoded = F.when(F.col("id") % 2 == 0, digest).otherwise(F.base64(F.unhex(digest)))
    return words.union(spark.range(random_tokens).select(encoded.alias("token"), F.lit(True).alias("is_random")))


def scan_secrets(docs: DataFrame, model: Sequence[float], patterns: Sequence[Pattern] = PATTERNS) -> DataFrame:
    """Spans of secrets in every document: doc_id, base_spans and random_spans.

    ``base_spans`` are the matches of ``patterns`` by start, then in the order
    of the patterns.  ``random_spans`` are long tokens that look random and
    overlap none of those.  A null text is empty; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    based = docs.select(
        "doc_id",
        F.array_sort(F.concat(*[find_spans(text, p, i) for i, p in enumerate(patterns)])).alias("base_spans"),
        find_spans(text, TOKEN, len(patterns)).alias("tokens"),
    )

    def is_new(span: Column) -> Column:
        return ~F.exists("base_spans", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    looks_random = F.filter("tokens", lambda t: is_new(t) & (randomness(t["found"], model) >= MIN_SCORE))
    return based.select("doc_id", "base_spans", looks_random.alias("random_spans"))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
