"""Words and word shingles of many texts at once, as 64-bit hashes.

Texts are laid end to end as code points and cut into words with array
operations, so no Python object is made per word.  A word's hash is a
polynomial over its code points modulo 2**64, read off one running sum, and is
the same in every process.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np

#: Code points handled at once; longer texts are cut between words and put together again.
BLOCK = 1 << 18
SHINGLE = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_BREAK = re.compile(r"[\W_]")


@cache
def _char_class() -> np.ndarray:
    """Per code point: 0 white space, 1 letter or digit, 2 any other sign."""
    kinds = (1 if c.isalnum() else 0 if c.isspace() else 2 for c in map(chr, range(0x110000)))
    return np.fromiter(kinds, np.uint8, 0x110000)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def blocks(texts: list[str], size: int = BLOCK) -> Iterator[tuple[list[int], list[str]]]:
    """``(text numbers, pieces)`` of about ``size`` characters; a long text is cut between words."""
    numbers, pieces, held = [], [], 0
    for i, text in enumerate(texts):
        at = 0
        while True:
            cut = _BREAK.search(text, at + size) if len(text) - at > size else None
            end = cut.start() if cut else len(text)
            numbers.append(i)
            pieces.append(text[at:end])
            held += end - at + 1
            if held >= size:
                yield numbers, pieces
                numbers, pieces, held = [], [], 0
            if not cut:
                break
            at = end
    if pieces:
        yield numbers, pieces


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each slice ``values[start:end]`` that depends only on what it holds."""
    up, down = _powers(1 << len(values).bit_length())
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=running[1:])
    return mix((running[ends] - running[starts]) * down[starts])


def word_hashes(texts: list[str | None], lower: bool = True, signs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)``: text ``i`` has the words ``hashes[offsets[i]:offsets[i + 1]]``.

    A word is a run of letters and digits.  With ``signs``, runs of other
    visible signs are words too.  Null counts as an empty text.
    """
    texts = [(t.lower() if lower else t) if t else "" for t in texts]
    found, counts = [np.empty(0, np.uint64)], np.zeros(len(texts) + 1, np.int64)
    for numbers, pieces in blocks(texts):
        points = code_points("\n".join(pieces) + "\n")
        kind = _char_class()[points]
        if not signs:
            kind[kind == 2] = 0
        turn = np.flatnonzero(np.diff(kind, prepend=np.uint8(0)))
        starts = turn[kind[turn] > 0]
        ends = turn[np.searchsorted(turn, starts) + 1]
        found.append(sequence_hashes(points, starts, ends))
        bounds = np.cumsum([len(p) + 1 for p in pieces])
        held = np.diff(np.searchsorted(starts, bounds), prepend=0)
        np.add.at(counts, np.asarray(numbers) + 1, held)
    return np.concatenate(found), np.cumsum(counts)


def shingles(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)`` of every run of ``size`` words of a text, repeats included.

    A text of fewer words, but at least one, has a single shingle of them all.
    """
    n, lengths = len(words), np.diff(offsets)
    ends, starts = np.repeat(offsets[1:], lengths), np.repeat(offsets[:-1], lengths)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        inside = at[:max(0, n - j)] + j < ends[:max(0, n - j)]
        total[:max(0, n - j)] += np.where(inside, words[j:] * np.uint64(pow(_BASE, j + 1, 1 << 64)), np.uint64(0))
    whole = (at + size <= ends) | ((at == starts) & (ends - starts < size))
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    return mix(total[whole]), np.concatenate([[0], np.cumsum(counts)])
