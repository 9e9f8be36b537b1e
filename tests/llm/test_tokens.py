"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from airq.llm.queries import document_tokens
from airq.llm.token_counts import PreTokens, count_tokens, parts
from llm.rows import documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(texts):
    return [len(e) for e in Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(spark):
    texts = [
        None, "", " ", "\n\n  two  words \t", "it's 12345 déjà-vu, 漢字かな交じり 🙂🙂", "  " * 40 + "x", "a<|endoftext|> b<|endoftext|>",
        "<|endoftext|>", "<|endoftext", "same text", "same text", "a\u0301\u0085b\x00 \u2009c\u3000 \U00010d70x!\U00010d70 ٣٤ ª²¼", " ".join(prose(1, 200_000)), "ab" * 5000, "x y z\r\n\x1c",
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "repeated id")]
    # Columns named like those used inside the operator.
    docs = documents(spark, rows).withColumnRenamed("extra", "block").withColumnRenamed("source", "pre_token")
    found = count_tokens(docs, FILE).collect()
    wanted = [(i, len((t or "").encode()), n) for (i, t), n in zip(rows, expected([t for _, t in rows]))]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))
    assert count_tokens(docs.limit(0), FILE).count() == 0
    assert count_tokens(documents(spark, [(1, None), (2, "")]), FILE).selectExpr("sum(n_tokens)").first()[0] == 0


def test_long_texts_are_cut_only_where_a_pre_token_starts():
    text = " ".join(["word", "7", "x ", "\n", "it's", "éa"] * 50)
    cut = list(parts(text, 11))
    assert len(cut) > 10 and "".join(cut) == text
    pre_tokenizer = Tokenizer.from_file(FILE).pre_tokenizer

    def pieces(t):
        return [p for p, _ in pre_tokenizer.pre_tokenize_str(t)]

    assert [p for part in cut for p in pieces(part)] == pieces(text)


def test_every_document_of_the_table_is_counted(spark, small_dir):
    found = {r["doc_id"]: r for r in document_tokens(spark, small_dir).collect()}
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(rows)
    for row, n in zip(rows, expected([r["text"] for r in rows])):
        got = found[row["doc_id"]]
        assert (got["n_tokens"], got["over_limit"]) == (n, n > 1024)


def test_the_pattern_cuts_settled_characters_as_the_library_does():
    definition = open(FILE, encoding="utf-8").read()
    tokens = PreTokens(definition)
    settled = [*range(32, 127), 9, 10, 13, *range(0xA0, 0x530), *range(0x2010, 0x2028), *range(0x3040, 0x3100), *range(0x4E00, 0x9FEB)]
    text = "".join(f"a{chr(c)}1{chr(c)}! {chr(c)}{chr(c)}" for c in settled)
    assert tokens.cut(text) == [text[a:b] for _, (a, b) in tokens.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
    with pytest.raises(ValueError):
        PreTokens(definition.replace('"add_prefix_space":false', '"add_prefix_space":true'))
