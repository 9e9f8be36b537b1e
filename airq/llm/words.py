"""Hashing the words of many texts at once, with NumPy, inside a task."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

BLOCK_BYTES = 1 << 18  # hashing takes some 60 times as much memory

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BYTE_VALUES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Word hashes of some texts, one after the other; text i has those from starts[i] to starts[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, base, np.uint64))


def _piece(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of UTF-8 bytes."""
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    begin, end = edges[::2], edges[1::2]
    size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    # A word's hash is a difference of prefix sums, freed of its place in the bytes.
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * _powers(_INVERSE, size)[begin]), begin


def _pieces(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`_piece` over parts of a long text, cut at white space, so that memory stays small."""
    at = 0
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        hashes, begin = _piece(data[at:end])
        yield hashes, begin + at
        at = end


def hash_words(texts: Sequence[str | None], table: bytes | None = None) -> Iterator[tuple[int, Words]]:
    """Word hashes of ``texts`` in blocks of about ``BLOCK_BYTES``; each with the index of its first text.

    ``table`` maps the bytes of the texts first, as in ``bytes.translate``.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace").translate(table)
        held.append(data)
        size += len(data) + 1
        if size >= BLOCK_BYTES or i == len(texts) - 1:
            ends = np.cumsum([len(d) + 1 for d in held])
            parts = list(_pieces(np.frombuffer(b"\n".join(held) + b"\n", np.uint8)))
            hashes, begin = (np.concatenate(x) for x in zip(*parts))
            yield first, Words(hashes, np.concatenate([[0], np.searchsorted(begin, ends)]))
            first, held, size = i + 1, [], 0
