"""Quality rules: repetition and length checks, then divergence from language references.

Each text is reduced to two histograms, of character classes and of its
language's most common words.  They are compared with the reference of that
language by Jensen-Shannon distance.  A language without a list of common words
is judged by its character classes only, and a text of no known language by how
much of it is neither letters nor blanks.  The references come from the corpus: its
texts are dealt into strata by a hash, and the reference is the median stratum,
so a large group of copies, which lies in one stratum, can't bend it.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.common import WORD, free_name, row_key, written

# The most common words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "en": "the of and to in a is that for it as was with be by on not he this are".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au plus pas".split(),
}
CLASSES = ("lower", "upper", "accented", "digit", "space", "newline", "punctuation", "symbol", "other")
PUNCTUATION = set(".,;:!?'\"()-")
SYMBOLS = "#*$%&|<>"
STRATA = 32
# A language whose texts lie in fewer strata has no reference of its own.
MIN_STRATA = 8
# Characters from this code on count as "other".
LAST_CODE = 0x250


class Limits(NamedTuple):
    """When a text fails.  A histogram of fewer characters or words than the guards is not compared."""

    min_words: int = 50
    max_repeated: float = 0.5
    min_chars: int = 300
    max_class_distance: float = 0.28
    min_common_words: int = 100
    max_word_distance: float = 0.3


def _class_of(code: int) -> str:
    char = chr(code)
    if char == "\n":
        return "newline"
    if char == " " or 9 <= code <= 13:
        return "space"
    if char in PUNCTUATION:
        return "punctuation"
    if char.isdigit():
        return "digit"
    if char.isalpha():
        return "accented" if code > 127 else "lower" if char.islower() else "upper"
    return "symbol" if unicodedata.category(char)[0] in "PS" else "other"


# Classes told apart where no language is known: letters of any script and blanks count as one.
_ANY_LANGUAGE = np.array([0 if c in ("lower", "upper", "accented", "space", "other") else i for i, c in enumerate(CLASSES)])
_CLASS_OF_CODE = np.array([CLASSES.index(_class_of(c)) for c in range(LAST_CODE)] + [CLASSES.index("other")])
_FORMS = {
    lang: [(form, i) for i, w in enumerate(words) for form in (w, w.capitalize(), w + ".", w + ",")]
    for lang, words in COMMON_WORDS.items()
}
_LISTED = max(map(len, COMMON_WORDS.values()))
_WORD = re.compile(WORD)
# White space to str.split() but not between words here; characters from LAST_CODE on may be, too.
_OTHER_SPACES = [0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, LAST_CODE]


def repeated_words(words: Sequence[str]) -> int:
    """How many words lie in a three-word window that occurs twice or more."""
    if len(set(zip(words, words[1:], words[2:]))) >= len(words) - 2:
        return 0
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return len(lines) - len(set(lines))


def profile(text: str | None, lang: str | None) -> tuple:
    """Counts and histograms of one text; a null text is empty.

    Where ``lang`` is missing, the language whose common words cover most of the
    text is taken, and none if no such word occurs.  Without a list of common
    words for the language their histogram is empty.
    """
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    by_code = np.bincount(np.minimum(codes, LAST_CODE), minlength=LAST_CODE + 1)
    classes = np.bincount(_CLASS_OF_CODE, weights=by_code, minlength=len(CLASSES)).astype(int)
    words = _WORD.findall(text) if by_code[_OTHER_SPACES].any() else text.split()
    counts = Counter(words)
    best, language = [0] * _LISTED, lang or None
    for candidate in [c for c in _FORMS if not lang or c == lang]:
        hits = [0] * len(COMMON_WORDS[candidate])
        for form, i in _FORMS[candidate]:
            hits[i] += counts.get(form, 0)
        if sum(hits) > sum(best):
            best, language = hits, candidate
    others = len(words) - sum(best) if language in _FORMS else 0
    return (
        language, len(words), len(text) - int(by_code[9:14].sum() + by_code[32]), int(sum(by_code[ord(c)] for c in SYMBOLS)),
        repeated_lines(text), repeated_words(words), classes.tolist(), [*best, others],
    )


_PROFILE = (
    "language string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, classes array<bigint>, common array<bigint>"
)


def profile_documents(docs: DataFrame) -> DataFrame:
    """:func:`profile` of every document, with its stratum."""
    rows = docs.select("doc_id", F.pmod(F.xxhash64("text"), F.lit(STRATA)).alias("stratum"), "text", "lang")
    names = [part.split()[0] for part in _PROFILE.split(", ")]

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([profile(t, g) for t, g in zip(batch["text"], batch["lang"])], columns=names)
            yield pd.concat([batch[["doc_id", "stratum"]].reset_index(drop=True), found], axis=1)

    key = dict(docs.dtypes)["doc_id"]
    return rows.mapInPandas(profiles, f"doc_id {key}, stratum bigint, {_PROFILE}")


def of_any_language(classes: np.ndarray) -> np.ndarray:
    """Character classes with letters and blanks added up, which all languages have in like shares."""
    together = np.zeros(classes.shape)
    np.add.at(together.T, _ANY_LANGUAGE, classes.T)
    return together


def language_references(profiles: DataFrame) -> dict[str, dict[str, list[float]]]:
    """For each language, the median shares of both histograms over the strata.

    The entry "" is for texts of no language or of one with too few texts.
    """
    sizes = {"classes": len(CLASSES), "common": 1 + _LISTED}
    sums = [F.sum(F.get(name, F.lit(i))).alias(f"{name}{i}") for name, size in sizes.items() for i in range(size)]
    # At most STRATA rows for each language.
    rows = profiles.groupBy(F.coalesce("language", F.lit("")).alias("language"), "stratum").agg(*sums).toPandas().fillna(0)
    references: dict[str, dict[str, list[float]]] = {}
    everything = rows.groupby("stratum").sum(numeric_only=True)
    classes = of_any_language(everything[[f"classes{i}" for i in range(len(CLASSES))]].to_numpy(float))
    shares = np.median(classes / np.maximum(classes.sum(axis=1, keepdims=True), 1), axis=0) if len(classes) else classes.sum(axis=0)
    references[""] = {"classes": (shares / max(shares.sum(), 1e-12)).tolist()}
    for language, strata in rows.groupby("language"):
        if not language or len(strata) < MIN_STRATA:
            continue
        references[language] = {}
        for name, size in sizes.items():
            counts = strata[[f"{name}{i}" for i in range(size)]].to_numpy(float)
            shares = np.median(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), axis=0)
            references[language][name] = (shares / max(shares.sum(), 1e-12)).tolist()
    return references


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of each row of counts from reference shares.

    A row without any count has distance 0.
    """
    total = counts.sum(axis=1, keepdims=True)
    p, q = counts / np.maximum(total, 1), np.broadcast_to(reference, counts.shape)

    def divergence(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * np.log2(np.where(a > 0, 2 * a / np.maximum(a + b, 1e-300), 1))).sum(axis=1)

    return np.where(total[:, 0] > 0, np.sqrt(np.maximum(divergence(p, q) + divergence(q, p), 0) / 2), 0.0)


def judge_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Counts, distances and verdict for every document.

    ``base_failed`` marks texts that are too short or repeat themselves;
    ``kept`` is false for those and for texts whose character classes or common
    words are too far from their language.  Without a known language, or with
    too few texts of it, letters and blanks are set against other characters as
    in the whole corpus.  Every input row has a row; null
    and empty texts have no words and fail.  Columns other than doc_id, text
    and lang are ignored.
    """
    profiles = written(profile_documents(docs), "quality-profiles")
    references = language_references(profiles)

    def distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(class_distance=0.0, word_distance=0.0)
            known = batch["language"].isin([language for language in references if language])
            if not known.all():
                counts = of_any_language(np.stack(batch.loc[~known, "classes"].to_numpy()))
                batch.loc[~known, "class_distance"] = js_distance(counts, np.array(references[""]["classes"]))
            for language, rows in batch[known].groupby("language"):
                for name, column in (("classes", "class_distance"), ("common", "word_distance")):
                    counts = np.stack(rows[name].to_numpy())
                    batch.loc[rows.index, column] = js_distance(counts, np.array(references[language][name]))
            yield batch.drop(columns=["classes", "common"])

    kept_columns = [f"{n} {t}" for n, t in profiles.dtypes if n not in ("classes", "common")]
    schema = ", ".join([*kept_columns, "class_distance double", "word_distance double"])
    far_classes = (F.col("class_distance") > limits.max_class_distance) & (F.col("word_chars") >= limits.min_chars)
    far_words = (F.col("word_distance") > limits.max_word_distance) & (F.col("n_words") >= limits.min_common_words)
    return (
        profiles.mapInPandas(distances, schema)
        .withColumn(
            "base_failed",
            (F.col("n_words") < limits.min_words)
            | (100 * F.col("n_repeat_words") > 100 * limits.max_repeated * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & ~(far_classes | far_words))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "language", "class_distance", "word_distance",
        )
    )


def drop_poor_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all columns.

    Documents with a null or empty text go.  Repeated rows stay or go together.
    """
    key = free_name("_key", docs)
    judged = judge_quality(docs.select(F.xxhash64(row_key(), "lang").alias("doc_id"), "text", "lang"), limits)
    kept = judged.where("kept").select(F.col("doc_id").alias(key))
    return docs.join(kept, F.xxhash64(row_key(), "lang") == F.col(key), "left_semi")
