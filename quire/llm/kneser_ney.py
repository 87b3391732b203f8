"""Interpolated modified Kneser-Ney models over shared n-grams, in sorted hash arrays.

Several models (one per language, or a target and a background) are fitted
together: they share one vocabulary and one key array per order, with a column
of probabilities for each model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quire.llm.words import mix

_FOLD = 0xD6E8FEB86659FD93
#: Token that fills the context before the first token of a text.
START = np.uint64(0)


def fold(mixed: np.ndarray, order: int) -> np.ndarray:
    """What the token ``order - 1`` places back adds to the key of the n-gram ending at each position."""
    added = np.zeros(len(mixed), np.uint64)
    np.multiply(mixed[:len(mixed) - order + 1], np.uint64(pow(_FOLD, order, 1 << 64)), out=added[order - 1:])
    return added


def padded(tokens: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens with ``order - 1`` start marks before each text, and the positions of the real ones."""
    lengths = np.diff(offsets)
    shift = np.repeat(np.arange(1, len(lengths) + 1) * (order - 1), lengths)
    places = np.arange(len(tokens)) + shift
    out = np.full(len(tokens) + len(lengths) * (order - 1), START, np.uint64)
    out[places] = tokens
    return out, places


def count(tokens: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams ``[n, order]`` that end at a token of the texts, and their counts."""
    line, places = padded(tokens, offsets, order)
    mixed = mix(line)
    keys = sum(fold(mixed, k) for k in range(1, order + 1))
    _, first, counts = np.unique(keys[places], return_index=True, return_counts=True)
    return np.stack([line[places[first] - i] for i in range(order - 1, -1, -1)], axis=1), counts


def _sums(groups: np.ndarray, n: int, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(groups, column, n) for column in values.T], axis=1)


def discounts(seen: list[int]) -> np.ndarray:
    """Discounts for counts of zero, one, two, and three or more, from how many n-grams have a count of 1, 2, 3 and 4."""
    n = [max(1, x) for x in seen]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, *(i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3))], [0, .1, .1, .1], [0, .95, 1.9, 2.9])


class SortedHashes:
    """Values by 64-bit hash: a sorted array, and where in it each leading bit pattern begins."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.values = np.concatenate([values, np.zeros_like(values[:1])])
        self._divide()

    def _divide(self) -> None:
        bits = len(self.keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        leading = np.arange(1 << bits, dtype=np.uint64) << self.shift
        self.begin = np.searchsorted(self.keys[:-1], leading).astype(np.int32)

    def __getstate__(self) -> tuple[np.ndarray, np.ndarray]:
        return self.keys, self.values

    def __setstate__(self, state: tuple[np.ndarray, np.ndarray]) -> None:
        self.keys, self.values = state
        self._divide()

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each wanted hash, and whether it is there at all."""
        at = self.begin[wanted >> self.shift]
        found = self.keys[at]
        behind = np.flatnonzero(found < wanted)
        while len(behind):
            at[behind] += 1
            found[behind] = self.keys[at[behind]]
            behind = behind[found[behind] < wanted[behind]]
        return at, found == wanted


@dataclass
class KneserNey:
    """Per order: log probabilities of n-grams, and log back-off weights of contexts."""

    grams: list[SortedHashes]
    contexts: list[SortedHashes]
    unseen: np.ndarray

    @property
    def order(self) -> int:
        return len(self.grams)

    def score(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural log probability of every token under every model, ``[tokens, models]``."""
        line, places = padded(tokens, offsets, self.order)
        mixed = mix(line)
        keys = [np.zeros(len(line), np.uint64)]
        for k in range(1, self.order + 1):
            keys.append(keys[-1] + fold(mixed, k))
        out, left = np.zeros((len(places), len(self.unseen)), np.float32), None
        for k in range(self.order, 0, -1):
            values = self.grams[k - 1].values
            at, hit = self.grams[k - 1].find(keys[k][places if left is None else places[left]])
            if left is None:
                out = values[at]
                left = np.flatnonzero(~hit)
                out[left] = 0
            else:
                out[left[hit]] += values[at[hit]]
                left = left[~hit]
            if k > 1 and len(left):
                at, hit = self.contexts[k - 1].find(keys[k - 1][places[left] - 1])
                out[left[hit]] += self.contexts[k - 1].values[at[hit]]
        out[left] += self.unseen
        return out


def fit(grams: np.ndarray, counts: np.ndarray, vocabulary: int) -> KneserNey:
    """Fit the models on distinct n-grams ``[n, order]`` and their counts ``[n, models]``.

    Lower orders count the distinct left neighbours of an n-gram in place of
    its occurrences.  ``vocabulary`` is the number of possible tokens over
    which the last level spreads its weight evenly.
    """
    n, order = grams.shape
    mixed = mix(grams)
    keys, above = np.zeros((order, n), np.uint64), np.zeros((order, n), np.uint64)
    for k in range(order):
        power = np.uint64(pow(_FOLD, k + 1, 1 << 64))
        keys[k] = (keys[k - 1] if k else 0) + mixed[:, order - 1 - k] * power
        if k + 1 < order:
            above[k + 1] = above[k] + mixed[:, order - 2 - k] * power
    levels, rows, adjusted = [], np.arange(n), counts.astype(np.float64)
    for k in range(order, 0, -1):
        known, first, place = np.unique(keys[k - 1][rows], return_index=True, return_inverse=True)
        adjusted = _sums(place, len(known), adjusted)
        rows = rows[first]
        levels.append((known, rows, adjusted))
        adjusted = (adjusted > 0).astype(np.float64)
    probs, tables, weights = np.full((1, counts.shape[1]), 1 / vocabulary), [], []
    for k, (known, rows, held) in enumerate(reversed(levels), 1):
        context, place = np.unique(above[k - 1][rows], return_inverse=True)
        cut = np.stack([discounts([int(np.count_nonzero(c == i)) for i in (1, 2, 3, 4)])[np.minimum(c, 3).astype(int)] for c in held.T], axis=1)
        total, freed = _sums(place, len(context), held), _sums(place, len(context), cut)
        gamma = np.where(total > 0, freed / np.maximum(total, 1), 1)
        lower = probs[np.searchsorted(tables[-1][0], keys[k - 2][rows])] if k > 1 else probs
        own = (held - cut) / np.maximum(total[place], 1)
        probs = own + gamma[place] * lower
        tables.append((known, probs))
        weights.append(SortedHashes(context, np.log(gamma).astype(np.float32)))
    unseen = weights[0].values[0] - np.log(vocabulary)
    return KneserNey([SortedHashes(a, np.log(b).astype(np.float32)) for a, b in tables], weights,
                     unseen.astype(np.float32))
