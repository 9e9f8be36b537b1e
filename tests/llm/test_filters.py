"""Quality rules, benchmark search, URL filter, secret scan: small rows with known answers."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from airq.llm.decontamination import common_words, drop_contaminated, find_benchmark_items
from airq.llm.quality import COMMON_WORDS, drop_poor_documents, js_distance, judge_quality, profile, repeated_words
from airq.llm.secret_scan import describe_spans, fit_markov, labelled_tokens, randomness, scan_secrets
from airq.llm.url_filter import Rule, fit_cascade, is_listed, judge_urls
from llm.rows import SCHEMA, documents, prose


def test_repeated_words_counts_all_windows():
    assert repeated_words("a b c x a b c".split()) == 6
    assert repeated_words("a a a a".split()) == 4
    assert repeated_words("a b".split()) == 0


def test_profile_counts():
    _, n_words, chars, symbols, lines, repeated, _, _ = profile("a #b\na #b\n\n a\u00a0c", "en")
    assert (n_words, chars, symbols, lines, repeated) == (5, 9, 2, 1, 0)


def test_distance_bounds():
    counts = np.array([[2, 2, 0], [0, 0, 9], [0, 0, 0]])
    assert js_distance(counts, np.array([0.5, 0.5, 0.0])).tolist() == [0, 1, 0]


def test_quality_keeps_prose_and_drops_the_rest(spark):
    def text(seed):
        return " ".join(w for pair in zip(prose(seed, 80), COMMON_WORDS["en"] * 4) for w in pair)

    rows = [(i, text(i)) for i in range(40)]
    rows += [(50, "too short"), (51, " ".join(["same words again"] * 40)), (52, None), (53, ""), (54, "0#9|" * 900 + " 1" * 150), (None, text(60))]
    docs = documents(spark, rows)
    judged = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge_quality(docs).collect()}
    assert {i for i, (_, kept) in judged.items() if not kept} == {50, 51, 52, 53, 54}
    assert {i for i, (failed, _) in judged.items() if failed} >= {50, 51, 52, 53}
    left = drop_poor_documents(docs)
    assert left.columns == docs.columns and left.count() == 41
    assert judge_quality(documents(spark, [])).count() == 0


def test_languages_without_a_word_list_are_judged_by_their_own_texts(spark):
    # Made-up words in Cyrillic letters.
    russian = [" ".join(prose(i, 120)).translate({97 + c: 0x430 + c for c in range(26)}) for i in range(40)]
    german = [" ".join(w for pair in zip(prose(50 + i, 80), COMMON_WORDS["de"] * 4) for w in pair) for i in range(10)]
    rows = [*enumerate(russian + german), (60, russian[0] + " x"), (61, "0#9|" * 900 + " 1 2 3 4 5 6 7 8 9" * 20)]
    lang = F.when(F.col("doc_id") < 40, "ru").when(F.col("doc_id") != 60, "de")
    judged = judge_quality(documents(spark, rows).withColumn("lang", lang)).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == {61}
    assert {r["doc_id"]: r["language"] for r in judged} == {i: "ru" if i < 40 else None if i == 60 else "de" for i, _ in rows}


def test_longest_common_subsequence():
    assert common_words(np.array([1, 2, 3, 4]), np.array([9, 1, 3, 3, 2, 4])) == 3
    assert common_words(np.array([1, 1]), np.array([1])) == 1


def test_benchmark_items_are_found_also_when_reworded(spark):
    items = [(i, " ".join(prose(100 + i, 30))) for i in range(5)] + [(9, None), (10, "")]
    reworded = prose(101, 30)
    reworded[4:20:4] = ["other"] * 4
    rows = [(i, " ".join(prose(i, 200))) for i in range(20)]
    rows += [
        (20, " ".join([*prose(20, 90), *prose(100, 30), *prose(21, 90)])),
        (21, " ".join([*prose(22, 50), *reworded]).upper()),
        (22, " ".join([*prose(23, 50), *prose(102, 30)[:6]])),  # a short quote
        (None, " ".join(prose(103, 30))), (23, None), (24, ""),
    ]
    docs, benchmark = documents(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(20, 0), (21, 1), (None, 3)}
    assert drop_contaminated(docs, benchmark).count() == len(rows) - 3
    assert find_benchmark_items(docs, benchmark.where("item_id > 8")).count() == 0


def test_long_benchmark_items_are_found(spark):
    long, other = prose(201, 300), prose(202, 60)
    reworded = [w if i % 2 == 0 or i > 51 else "other" for i, w in enumerate(other)]
    items = [(0, " ".join(long)), (1, " ".join(other)), *[(2 + i, " ".join(prose(300 + i, 30))) for i in range(5)]]
    rows = [(i, " ".join(prose(i, 200))) for i in range(80)]
    rows += [(80, " ".join([*prose(80, 75), *long, *prose(81, 90)])), (81, " ".join([*prose(82, 55), *reworded])), (82, " ".join(long[:60]))]
    found = find_benchmark_items(documents(spark, rows), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(80, 0), (81, 1)}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(3000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    levels = fit_cascade(universe, first=0.3, later=0.3)
    assert len(levels) > 2
    assert universe.where(is_listed(F.col("key"), levels) != F.col("listed")).count() == 0


def test_url_rules_and_list(spark):
    urls = [
        "http://A.example.net/en/x?q", "http://example.net", "https://shop.bad.org/fr/1", "https://shop.bad.org/de/1",
        "http://notexample.com/", "no url", None, "x://bad.org#/fr/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("allow", "org", "/fr/")]
    hosts = ["a.example.net", "example.net", "shop.bad.org", "notexample.com", "", "bad.org"]
    universe = spark.createDataFrame([(h, "bad" in h) for h in hosts], "key string, listed boolean")
    found = [(r["rule"], r["verdict"]) for r in judge_urls(pages, rules, universe).orderBy("page_id").collect()]
    assert found == [
        ("example.net/en/", "allow"), (None, "allow"), ("org/fr/", "allow"), (None, "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "block"),
    ]


@pytest.fixture(scope="module")
def markov(spark):
    texts = spark.createDataFrame([(" ".join(prose(1, 50) + ["customer_account_identifier", "internationalization"] * 20),)], "text string")
    return fit_markov(labelled_tokens(spark, texts))


def test_secret_spans_match_plain_regular_expressions(spark, markov):
    # All credentials here are made up for the test.
    texts = [
        "x password: hunter2222 and TOKEN='abc' api_key=" + "Z9" * 8, "é AKIA" + "Q7" * 6 + " " + "0a" * 20 + " AKIA12",
        "\U0001f600 secret = passwd=abcdefgh1", None, "", "token: token: abcdefgh",
    ]
    patterns = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32),
    }
    found = scan_secrets(documents(spark, list(enumerate(texts))), markov).select("doc_id", describe_spans(F.col("base_spans")))
    for doc_id, spans in found.collect():
        expected = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (regex, group, least)) in enumerate(patterns.items())
            for m in re.finditer(regex, texts[doc_id] or "") if len(m.group(group)) >= least
        ]
        assert spans == ",".join(s for *_, s in sorted(expected))


def test_markov_model_tells_random_strings_apart(spark, markov):
    held_out = spark.range(9000, 9400).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("token"))
    assert held_out.where(randomness(F.col("token"), markov) > 0).count() >= 380
    names = spark.createDataFrame([("customer_identifier",), ("international_account",)], "token string")
    assert names.where(randomness(F.col("token"), markov) > 0).count() == 0


def test_symbols_are_no_text_in_any_language(spark):
    rows = [(i, " ".join(prose(i, 80)), "en", "src", "x") for i in range(60)]
    # Made up: symbols alone, and letters of a script that few texts have.
    symbols = " ".join("#%&|*<>=+"[i % 7 :] + str(i) + "$" * (i % 5) for i in range(120))
    script = " ".join("".join(chr(0x4E00 + (i * j) % 900) for j in range(1, 8)) for i in range(1, 90))
    rows += [(100 + i, symbols + f" {i}", lang, "src", "x") for i, lang in enumerate([None, "xx", "en"])]
    rows += [(200 + i, script + f" {i}", lang, "src", "x") for i, lang in enumerate([None, "zh"])]
    judged = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: judged[i] for i in (100, 101, 102)} == dict.fromkeys((100, 101, 102), (False, False))
    assert all(kept for i, (_, kept) in judged.items() if i not in (100, 101, 102))
