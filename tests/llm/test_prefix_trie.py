"""The prefix trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from airq.llm.prefix_trie import build_prefix_trie
from airq.llm.queries import trie_nodes

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth int"
NONE = hashlib.sha256().hexdigest()


def rows_of(talks):
    return [(c, i, role, text, "x", 1) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]


def plain(talks):
    """The rows of ``trie_nodes`` by brute force."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[n] for n in below)
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(3)
    # Made-up turns from a few texts, so that many conversations share a start.
    texts = ["one two", "three", "", "a b c d"]
    talks = {c: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.randrange(5))] for c in range(150)}
    talks |= {c: [("u", "one two"), ("a", "three")] for c in range(200, 260)}
    talks[300] = [("u", "one two")] * 500
    turns = spark.createDataFrame(rows_of(talks), SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in talks] + [(None,), (5,)], "conv_id bigint")
    found = [tuple(r) for r in trie_nodes(turns.repartition(5), everyone).collect()]
    assert sorted(found, key=repr) == sorted(plain(talks), key=repr)


def test_nulls_ties_and_empty_tables(spark):
    # Made-up turns: a null turn comes first, null texts are empty, and one row is repeated.
    rows = [(1, 0, "a", "later", "", 0), (1, None, None, None, "", 0), (2, 1, "", "", "", 0), (2, 2, "a", "later", "", 0), (None, 1, "a", "b", "", 0)]
    rows += [(3, 1, "u", "same", "", 0)] * 2
    nodes = build_prefix_trie(spark.createDataFrame(rows, SCHEMA)).nodes
    found = {(r["node"]["depth"], r["conv_id"]): (r["n_convs"], r["n_leaves"], r["saved_words"]) for r in nodes.collect()}
    assert found == {(0, 1): (3, 2, 1), (1, 1): (2, 1, 1), (2, 1): (2, 1, 1), (1, 3): (1, 1, 0), (2, 3): (1, 1, 0)}
    empty = spark.createDataFrame([], SCHEMA)
    assert trie_nodes(empty, empty.select("conv_id")).count() == 0
    alone = trie_nodes(empty, spark.createDataFrame([(7,), (8,)], "conv_id bigint")).collect()
    assert [tuple(r)[:7] for r in alone] == [(7, 0, None, 2, 0, 1, 0)] and alone[0]["ends_sha256"] == hashlib.sha256(b"7,8").hexdigest()
