"""Near duplicates, repeated passages and similar lines, against brute force on small rows."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airq.llm import graph, repeated_passages, similar_lines
from airq.llm.common import BATCH_BYTES
from airq.llm.graph import connected_components
from airq.llm.near_duplicates import aligned_similarity, keep_one_of_each_class, near_duplicate_classes
from airq.llm.repeated_passages import remove_repeated_passages
from airq.llm.similar_lines import (
    COMMON, RARITY_BITS, SIMILARITY, documents_by_lines, drop_repeated_lines, like_lines, meeting_keys, ordered_sets,
    repeated_lines,
)
from airq.llm.suffix_array import suffix_array
from airq.llm.words import Words, hash_words, mix
from llm.rows import documents, prose


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(1)
    for _ in range(3000):
        symbols = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 16))]
        expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
        assert suffix_array(np.array(symbols, int)).tolist() == expected


def _without_repeats(rows, length=50):
    """What is left of each text, by looking up every string of ``length`` bytes."""
    first = {}
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    for doc_id, data in texts:
        for at in range(len(data) - length + 1):
            first[data[at : at + length]] = min(doc_id, first.get(data[at : at + length], float("inf")))
    kept = []
    for doc_id, data in texts:
        gone = {
            i for at in range(len(data) - length + 1) if first[data[at : at + length]] < doc_id for i in range(at, at + length)
        }
        kept.append(bytes(c for i, c in enumerate(data) if i not in gone))
    return kept


def test_passages_by_brute_force(spark):
    shared = " ".join(prose(1, 40))
    rows = [(i, " ".join([*prose(10 + i, 20), shared[i : 200 + 3 * i], *prose(50 + i, 20)])) for i in range(12)]
    rows += [(3, rows[3][1]), (20, "ab" * 90), (21, "ab" * 60), (22, None), (23, ""), (None, shared), (24, "é" * 60), (25, "xé" + "é" * 50)]
    # Chunks of about one document make them meet across tasks.
    found = remove_repeated_passages(documents(spark, rows), chunk_bytes=600).collect()
    key = lambda x: (str(x[0]), x[1])
    expected = sorted(((i, kept) for (i, _), kept in zip(rows, _without_repeats(rows))), key=key)
    assert sorted(((r["doc_id"], bytes(r["kept"])) for r in found), key=key) == expected
    assert all(r["n_bytes"] == len(r["kept"]) + sum(r["ends"]) - sum(r["starts"]) for r in found)


def test_a_phrase_of_most_documents_is_spread_over_buckets(spark):
    phrase = " ".join(prose(7, 5))
    rows = [(i, " ".join([*prose(100 + i, 9), phrase, *prose(100 + i // 2 * 1000, 9)])) for i in range(40)]
    found = remove_repeated_passages(documents(spark, rows), chunk_bytes=300, common=3).collect()
    assert [bytes(r["kept"]) for r in sorted(found)] == _without_repeats(rows)


def test_text_sorted_at_a_time_does_not_grow_with_the_bucket(monkeypatch):
    # Every piece has a 32-byte phrase of its pair's, and other text around it.
    texts = [" ".join([*prose(i, 3), *prose(10_000 + i // 2, 5), *prose(20_000 + i, 3)]).encode() for i in range(2000)]
    keys, firsts = np.arange(2000, dtype=np.uint32) // 2, np.arange(2000)
    group = pd.DataFrame({
        "chunk": [1], "bucket": [0], "text": [repeated_passages._squeeze(b"".join(texts))],
        "sizes": [repeated_passages._squeeze(np.array([len(t) for t in texts]))],
        "keys": [repeated_passages._squeeze(keys)], "firsts": [repeated_passages._squeeze(firsts)],
    })
    compare, sizes = repeated_passages._earlier_strings, []
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", 5000)
    monkeypatch.setattr(repeated_passages, "_earlier_strings", lambda t, f: sizes.append(sum(map(len, t))) or compare(t, f))
    repeated_passages._compare_pieces(group)
    assert sum(sizes) == sum(map(len, texts)) and max(sizes) < 6000


def test_lines_by_brute_force(spark):
    rng = random.Random(5)
    words = prose(3, 30)
    lines = [" ".join(rng.sample(words, rng.randint(1, 12))) for _ in range(60)]
    for line in lines[:30]:  # and near copies of them
        parts = line.split()
        parts[rng.randrange(len(parts))] = rng.choice(words)
        lines.append("\t".join(parts))
    rows = [(i, "\n".join([*rng.choices(lines, k=6), "", " "])) for i in range(30)] + [(40, None), (41, ""), (None, lines[0])]

    seen, expected = [], {}
    for doc_id, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        for number, line in enumerate((text or "").split("\n")):
            own = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            if own:
                expected[doc_id, number] = any(len(own & s) >= 0.8 * len(own | s) for s in seen)
                seen.append(own)
    docs = documents(spark, rows)
    assert {(r["doc_id"], r["line"]): r["repeated"] for r in repeated_lines(docs).collect()} == expected
    assert any(expected.values()) and not all(expected.values())

    left = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    for doc_id, text in rows:
        kept = [line for i, line in enumerate((text or "").split("\n")) if not expected.get((doc_id, i))]
        assert (left[doc_id] or "") == "\n".join(kept)


def test_every_link_between_lines_counts(spark):
    # Each line but the last is one word away from the first, and so two from each other: all of them are alike.
    base = prose(4, 20)
    lines = [" ".join(base), *[" ".join([*base[:i], "other" + str(i), *base[i + 1 :]]) for i in range(5)], " ".join(prose(5, 20))]
    rows = [*enumerate(lines), (7, lines[0]), (8, None), (9, f"{lines[6]}\n{lines[1]}"), (10, f"{lines[2]}\n{lines[6]}")]
    found = {r["doc_id"]: (r["n_lines"], r["n_repeated"], r["n_links"], r["class_id"]) for r in documents_by_lines(documents(spark, rows)).collect()}
    assert found == {
        0: (1, 0, 5, 0), **{i: (1, 1, 5, 0) for i in range(1, 6)}, 6: (1, 0, 0, 6),
        7: (1, 1, 5, 0), 8: (0, 0, 0, 8), 9: (2, 2, 5, 9), 10: (2, 2, 5, 9),
    }


@pytest.mark.parametrize("broadcast_bytes", [0, similar_lines.BROADCAST_BYTES])
def test_lines_meet_under_some_keys_at_a_time(spark, monkeypatch, broadcast_bytes):
    base = prose(6, 30)
    sets = [{*base[:i], f"other{i}", *base[i + 1 :]} for i in range(12)] + [set(prose(7 + i, 8)) for i in range(5)]
    expected = sum(len(x & y) >= 0.8 * len(x | y) for x, y in itertools.combinations(sets, 2))
    write, met = similar_lines.written, []

    def keep(df, name):
        table = write(df, name)
        met.extend([table.count()] if name == "met-lines" else [])
        return table

    monkeypatch.setattr(similar_lines, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(similar_lines, "written", keep)
    links = similar_lines.like_lines(documents(spark, [(i, " ".join(sorted(s))) for i, s in enumerate(sets)])).links
    assert links.count() == links.distinct().count() == expected > 0
    assert len(met) == similar_lines.KEY_PARTS and sum(n > 0 for n in met) > 1


def test_tasks_take_few_texts_at_a_time(spark, monkeypatch):
    write, batches = similar_lines.written, {}

    def keep(df, name):
        sizes = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text")).mapInPandas(
            lambda found: (pd.DataFrame({"size": [batch["text"].str.len().sum()]}) for batch in found), "size bigint"
        )
        batches[name] = sizes.agg(F.max("size")).first()[0]
        return write(df, name)

    monkeypatch.setattr(similar_lines, "written", keep)
    before = spark.conf.get(BATCH_BYTES, None)
    like_lines(documents(spark, [(1, "one two"), (2, "three")]))
    assert max(batches[name] for name in ("lines", "line-sets", "matched-lines")) <= 5 << 20
    assert spark.conf.get(BATCH_BYTES, None) == before


def test_hashing_words_takes_little_memory():
    texts = [" ".join(prose(3, 500))] * 2000
    tracemalloc.start()
    try:
        found = sum(len(words.hashes) for _, words in hash_words(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 500 * 2000 and peak < 32 << 20


def test_large_ids_next_to_a_null_one(spark):
    docs = documents(spark, [(2**60 + 1, "one two"), (None, "three four"), (2**60 + 2, "one two")]).coalesce(1)
    assert {(r["doc_id"], r["repeated"]) for r in repeated_lines(docs).collect()} == {(2**60 + 1, False), (None, False), (2**60 + 2, True)}


def test_lines_meet_under_pairs_of_common_words():
    rng = np.random.default_rng(4)
    words = mix(np.arange(1, 4001, dtype=np.uint64))
    base = [rng.choice(words, size, replace=False) for size in (4, 9, 40, 120, 125, 150) for _ in range(30)]
    edited = [np.concatenate([line[: -(len(line) // 10) or None], rng.choice(words, len(line) // 10)]) for line in base]
    lines = [*base, *edited, *[line[:-1] for line in base]]
    texts = Words(np.concatenate(lines), np.cumsum([0, *map(len, lines)]))
    common = np.full(1 << RARITY_BITS, COMMON, np.uint8)
    keys = meeting_keys(ordered_sets(texts, common), SIMILARITY)
    under = [set(keys.hashes[a:b].tolist()) for a, b in zip(keys.starts, keys.starts[1:])]
    sets = [set(line.tolist()) for line in lines]
    alike = met = 0
    for i, j in itertools.combinations(range(len(lines)), 2):
        if len(sets[i] & sets[j]) >= SIMILARITY * len(sets[i] | sets[j]):
            alike += 1
            assert under[i] & under[j]
        elif len(sets[i]) <= 40 and len(sets[j]) <= 40:
            met += bool(under[i] & under[j])
    assert alike > 300 and met < 60  # lines that share one common word by chance stay apart


def test_components_of_links_that_tasks_see_in_parts(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    random.Random(3).shuffle(chain)
    found = connected_components(spark.createDataFrame(chain, "a bigint, b bigint").repartition(7))
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(1, 61)] + [(i, 100) for i in range(101, 130)]


@pytest.mark.parametrize("links_at_a_time", [10, 1000])
def test_few_links_are_connected_in_one_pass(spark, monkeypatch, links_at_a_time):
    chain = [(i, i + 1) for i in range(60)]
    random.Random(3).shuffle(chain)
    write, tables = graph.written, []
    monkeypatch.setattr(graph, "LINKS_AT_A_TIME", links_at_a_time)
    monkeypatch.setattr(graph, "written", lambda df, name: tables.append(name) or write(df, name))
    found = connected_components(spark.createDataFrame(chain, "a bigint, b bigint").repartition(7))
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(1, 61)]
    assert (len(tables) == 1) == (links_at_a_time == 1000)


def test_near_duplicates(spark):
    base, other = prose(1, 120), prose(2, 120)
    changed = [*base[:60], "changed", *base[61:]]
    moved = [*base[60:], *base[:60]]
    texts = [base, changed, base, moved, other, base[:40]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)] + [(6, None), (7, ""), (8, "one two"), (9, "one two"), (9, "one two")]
    docs = documents(spark, rows)
    classes = sorted(near_duplicate_classes(docs).collect())
    assert [tuple(r) for r in classes] == [(0, 0), (1, 0), (2, 0), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 8), (9, 8)]
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 6, 7, 8]


def test_edited_copies_meet_their_original_whatever_its_id(spark):
    # Each copy is close enough to the original only; two copies are too far apart.
    original, rows = prose(1, 100), []
    for i in range(30):
        copy = list(original)
        if i != 17:
            copy[8 + i], copy[50 + i] = prose(100 + i, 2)
        rows.append((i, " ".join(copy)))
    rows += [(40 + i, " ".join([*original[:50], *prose(200 + i, 50)])) for i in range(5)]  # only half of it
    classes = dict(near_duplicate_classes(documents(spark, rows)).collect())
    assert classes == {i: 0 if i < 30 else i for i, _ in rows}


def test_classes_join_what_all_pairs_would(spark):
    rng = random.Random(8)
    texts = []
    for group in range(12):
        original = prose(1000 + group, 120)
        for _ in range(12):
            copy = list(original)
            for at in rng.sample(range(len(copy)), rng.choice([1, 2, 3])):
                copy[at] = "edited" + str(rng.random())
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    windows = [[tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)] for t in texts]
    # Edits replace single words, so shared shingles keep their order and a set tells how many there are.
    sets = [set(w) for w in windows]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(spark, list(enumerate(texts)))).collect()}
    joined = sum(classes[i] == classes[j] for i, j in pairs)
    assert len(pairs) > 100 and joined >= 0.9 * len(pairs)
    unlike = [(i, j) for i in range(len(texts)) for j in range(i) if not sets[i] & sets[j]]
    assert all(classes[i] != classes[j] for i, j in unlike)


def test_alignment_counts_shared_items_in_order():
    a = np.arange(100, dtype=np.uint32)
    assert aligned_similarity(a, a) == 1
    assert aligned_similarity(a, np.delete(a, [5, 50])) == pytest.approx(0.98)
    assert aligned_similarity(a, a[::-1].copy()) == 0


@pytest.mark.parametrize("job", [near_duplicate_classes, repeated_lines, remove_repeated_passages, keep_one_of_each_class])
def test_empty_tables(spark, job):
    assert job(documents(spark, [])).collect() == []
