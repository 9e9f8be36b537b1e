"""Judging URLs by host and path rules and by an exact blocklist held in Bloom filters.

The blocklist is a cascade.  The first filter holds the listed hosts; the next
holds the hosts of the corpus that the first takes for listed by mistake; the
next holds the listed hosts that the second takes for mistakes, and so on until
no mistake is left.  Over the hosts it was built from, the cascade answers
exactly, and a lookup needs no join: the filters are a few small arrays.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.llm.common import dense_array, written


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def label(self) -> str:
        return self.host + self.path


class Level(NamedTuple):
    """One Bloom filter: a one-row table of its 64-bit words, and its shape."""

    words: DataFrame
    bits: int
    hashes: int


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of label and verdict; null if none does."""
    longest_first = sorted(rules, key=lambda r: len(r.label), reverse=True)
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.label).alias("label"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*fits)


def _positions(key: Column, number: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(number), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def _fit_level(keys: DataFrame, count: int, number: int, mistakes: float) -> Level:
    """A filter over ``keys`` that takes about a share ``mistakes`` of other keys for its own."""
    hashes = max(1, round(-math.log2(mistakes)))
    words = max(1, math.ceil(count * hashes / math.log(2) / 64))
    spots = keys.select(F.explode(F.array(*_positions(F.col("key"), number, words * 64, hashes))).alias("bit"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("bit", F.lit(64)).cast("int"))
    filled = (
        spots.select(F.floor(F.col("bit") / 64).cast("bigint").alias("index"), bit.alias("mask"))
        .groupBy("index")
        .agg(F.bit_or("mask").alias("value"))
    )
    return Level(written(dense_array(filled, words, F.lit(0).cast("bigint")), "bloom"), words * 64, hashes)


def _holds(key: Column, number: int, level: Level) -> Column:
    words = level.words.scalar()
    held = F.lit(True)
    for bit in _positions(key, number, level.bits, level.hashes):
        word = F.get(words, F.floor(bit / 64).cast("int"))
        held = held & (F.getbit(word, F.pmod(bit, F.lit(64)).cast("int")) == 1)
    return held


def fit_cascade(universe: DataFrame, first: float = 0.01, later: float = 0.1) -> list[Level]:
    """Filters that tell the listed keys of ``universe`` from all its others.

    ``universe`` has a row per key: key and listed (boolean).  ``first`` and
    ``later`` are the shares of mistakes of the first filter and of the others.
    The filters grow with the listed keys and with the first one's mistakes.
    A null key is never listed.
    """
    keys = written(universe.where("key IS NOT NULL").select("key", "listed"), "cascade-keys")
    levels: list[Level] = []
    inside = True
    while True:
        count = keys.where(F.col("listed") == inside).count()
        if not count:
            return levels
        number = len(levels)
        level = _fit_level(keys.where(F.col("listed") == inside), count, number, later if levels else first)
        levels.append(level)
        # The keys inside go on with those outside that this filter takes for its own.
        keys = written(keys.where((F.col("listed") == inside) | _holds(F.col("key"), number, level)), "cascade-keys")
        inside = not inside


def is_listed(key: Column, levels: Sequence[Level]) -> Column:
    """Whether the cascade holds ``key``; exact for the keys it was fitted on."""
    answer = F.lit(False)
    for number in reversed(range(len(levels))):
        answer = _holds(key, number, levels[number]) & ~answer
    return F.coalesce(answer, F.lit(False))


def listed_hosts(pages: DataFrame, blocked_names: Sequence[str]) -> DataFrame:
    """Every host of ``pages`` once, and whether one of its dot-separated labels is a blocked name."""
    hosts = pages.select(url_host(F.col("url")).alias("key")).distinct()
    names = F.array(*[F.lit(n) for n in blocked_names])
    return hosts.withColumn("listed", F.arrays_overlap(F.split("key", r"\."), names))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], universe: DataFrame) -> DataFrame:
    """A verdict for every page: that of the longest rule that fits, else block if its host is listed.

    ``pages`` has page_id and url; other columns are ignored and repeated rows
    stay.  A url that is null or has no ``://`` has an empty host and path,
    which no rule fits.  ``universe`` lists all hosts, see :func:`fit_cascade`.
    """
    levels = fit_cascade(universe)
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("match", match_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "listed", is_listed(F.col("host"), levels)
    )
    return judged.select(
        "page_id", "host", "path", F.col("match.label").alias("rule"),
        F.coalesce("match.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
        "listed",
    )
