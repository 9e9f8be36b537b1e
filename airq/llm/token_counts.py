"""Token counts of documents, from the pieces of each distinct pre-token.

A tokenizer cuts a text into pre-tokens (words with their blank, numbers, runs
of punctuation) and each of these into pieces, whatever stands around it.  So
the pieces of a pre-token are counted once for the corpus, and a document's
count is a sum over its pre-token frequencies.  No token ids are made.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airq.llm.common import written

BLOCK_PRE_TOKENS = 1 << 18  # distinct pre-tokens that the documents of one block share
PART_CHARS = 1 << 20
# A blank between two word characters always starts a pre-token, so a long text may be cut there.
_CUT = re.compile(r"(?<=\w)(?= \w)")
# The pattern by which byte-level BPE cuts texts into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters outside these ranges may be letters or blanks in one version of Unicode and not in another.
_UNSETTLED = re.compile("[^\t\n\r -~\xa0-\u052f\u2010-\u2027\u3040-\u30ff\u4e00-\u9fea]")


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters that have the same pre-tokens as the whole."""
    at = 0
    while len(text) - at > size:
        cut = _CUT.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


class PreTokens:
    """Cuts texts into pre-tokens and counts the pieces of one, as the tokenizer of ``definition`` does."""

    def __init__(self, definition: str):
        cutter = json.loads(definition)["pre_tokenizer"] or {}
        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder().values()
        plain = not any(t.lstrip or t.rstrip or t.single_word for t in added) and self.tokenizer.normalizer is None
        if cutter.get("type") != "ByteLevel" or cutter["add_prefix_space"] or not cutter["use_regex"] or not plain:
            raise ValueError("not a byte-level BPE that takes texts and added tokens as they stand")
        longest_first = sorted((t.content for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, longest_first))) if longest_first else None

    def cut(self, text: str) -> list[str]:
        if _UNSETTLED.search(text):
            return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return PRE_TOKEN.findall(text)

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """How often each pre-token occurs, and how many added tokens stand in the text."""
        between = self.added.split(text) if self.added else [text]
        found: Counter = Counter()
        for part in (p for stretch in between for p in parts(stretch)):
            found.update(self.cut(part))
        return found, len(between) - 1

    def pieces(self, pre_token: str) -> int:
        in_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str(pre_token)
        return sum(len(self.tokenizer.model.tokenize(p)) for p, _ in in_bytes)


def pack(positions: list[int], times: list[int]) -> bytes:
    """Positions and how often each occurs, as steps in ascending order with like bytes side by side.

    That makes them compress well: most bytes are zero.
    """
    pairs = np.array([positions, times], np.uint32).T
    pairs = pairs[np.argsort(pairs[:, 0])]
    pairs[1:, 0] = np.diff(pairs[:, 0])
    return np.ascontiguousarray(pairs).view(np.uint8).reshape(len(pairs), 8).T.tobytes()


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The positions and times in ``packed``."""
    pairs = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint32)
    return np.cumsum(pairs[:, 0], dtype=np.int64), pairs[:, 1].astype(np.int64)


def _frequencies(docs: DataFrame, definition: str) -> DataFrame:
    """Pre-token frequencies by document, and the pre-tokens of each block of documents.

    A document's row has its pre-tokens as positions in its block's list.  A row
    with a ``pre_token`` is one entry of that list.
    """
    key = dict(docs.dtypes)["doc_id"]
    columns = ["block", "doc_id", "n_bytes", "n_added", "frequencies", "position", "pre_token"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = PreTokens(definition)
        block, listed = TaskContext.get().partitionId() << 32, {}

        def entries() -> pd.DataFrame:
            return pd.DataFrame({**dict.fromkeys(columns), "block": block, "position": range(len(listed)), "pre_token": list(listed)})

        for batch in batches:
            rows = []
            for text in batch["text"]:
                found, added = tokens.frequencies(text or "")
                rows.append((added, pack([listed.setdefault(p, len(listed)) for p in found], list(found.values()))))
            counted = pd.DataFrame(rows, columns=["n_added", "frequencies"], index=batch.index)
            yield batch[["doc_id", "n_bytes"]].join(counted).assign(block=block, position=None, pre_token=None)[columns]
            if len(listed) >= BLOCK_PRE_TOKENS:
                yield entries()
                block, listed = block + 1, {}
        if listed:
            yield entries()

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return docs.select("doc_id", "text", n_bytes).mapInPandas(
        count,
        f"block bigint, doc_id {key}, n_bytes bigint, n_added bigint, frequencies binary, position int, pre_token string",
    )


def _piece_counts(listed: DataFrame, definition: str) -> DataFrame:
    """How many pieces each listed pre-token has, as packed positions and counts by block.

    Equal pre-tokens of all blocks follow each other, so each is cut into pieces once.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, last, n_pieces = PreTokens(definition), None, 0
        for batch in batches:
            counts = []
            for pre_token in batch["pre_token"]:
                if pre_token != last:
                    last, n_pieces = pre_token, tokens.pieces(pre_token)
                counts.append(n_pieces)
            blocks = batch.assign(n_pieces=counts).groupby("block")
            packed = [(block, pack(rows["position"].tolist(), rows["n_pieces"].tolist())) for block, rows in blocks]
            yield pd.DataFrame(packed, columns=["of", "counts"])

    together = listed.repartition("pre_token").sortWithinPartitions("pre_token")
    return together.mapInPandas(count, "of bigint, counts binary")


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row, as the tokenizer in ``tokenizer_file`` counts them.

    The file defines a byte-level BPE for the ``tokenizers`` library.  Nothing is
    put around a text, and the string of an added token inside one counts as
    that token, as by the library's default.  A null or empty text has no
    tokens, repeated rows and null ids are counted like others, and other
    columns are ignored.  Texts are handled in parts of about a megabyte, but
    a stretch without a blank between word characters is one part.

    Documents are grouped in blocks as they are read, and a block lists each of
    its pre-tokens once.  So even the most common word is a few rows in the
    shuffle, not one for each document.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    PreTokens(definition)  # an unsuitable tokenizer fails here, not in a task
    found = written(_frequencies(docs, definition), "pre-tokens")
    counts = _piece_counts(found.where("pre_token is not null").select("block", "position", "pre_token"), definition)

    def add_up(documents: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack(packed) for packed in block["counts"]]
        n_pieces = np.zeros(sum(len(positions) for positions, _ in parts), np.int64)
        for positions, n in parts:
            n_pieces[positions] = n
        sums = [int(n_pieces[positions] @ times) for positions, times in map(unpack, documents["frequencies"])]
        return documents[["doc_id", "n_bytes"]].assign(n_tokens=documents["n_added"] + np.array(sums, np.int64))

    texts = found.where("pre_token is null").select("block", "doc_id", "n_bytes", "n_added", "frequencies")
    key = dict(docs.dtypes)["doc_id"]
    return texts.groupBy("block").cogroup(counts.groupBy("of")).applyInPandas(
        add_up, f"doc_id {key}, n_bytes bigint, n_tokens bigint"
    )
