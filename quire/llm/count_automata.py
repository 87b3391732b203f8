"""Acyclic automata that map phrases to counts, in flat arrays.

Every path has ``DEPTH`` arcs, each labelled with a word; a shorter phrase ends
in arcs without a word.  Arcs are kept level by level in the order of their
states and words, so a sorted list of phrases is turned into an automaton in one
sweep, and a level is searched at once.  The weight of an arc is the number of
occurrences that run through it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Most words of a phrase.
DEPTH = 4


@dataclass
class Automaton:
    """``words`` in byte order; per level the arcs' ``labels`` (0: no word, else the word's number + 1) and source ``states``."""

    words: pa.Array
    labels: list[np.ndarray]
    states: list[np.ndarray]
    counts: np.ndarray

    def weights(self) -> list[np.ndarray]:
        """Occurrences through every arc, level by level."""
        out = [self.counts]
        for states in reversed(self.states[1:]):
            out.append(np.add.reduceat(out[-1], np.flatnonzero(np.diff(states, prepend=-1))))
        return out[::-1]

    def paths(self) -> np.ndarray:
        """One row of labels per complete path, in order."""
        rows, at = np.empty((len(self.counts), DEPTH), np.int64), np.arange(len(self.counts))
        for level in reversed(range(DEPTH)):
            rows[:, level] = self.labels[level][at]
            at = self.states[level][at]
        return rows

    def phrases(self, level: int, arcs: np.ndarray) -> pa.Array:
        """The words on the way to some arcs of a level, joined by spaces."""
        parts = []
        for up in reversed(range(level + 1)):
            parts.append(self.words.take(pa.array(self.labels[up][arcs] - 1)))
            arcs = self.states[up][arcs]
        return pc.binary_join_element_wise(*parts[::-1], " ")

    def to_bytes(self) -> bytes:
        """Labels, arcs per state and counts, each in the narrowest type, compressed."""
        fans = [np.bincount(states) for states in self.states[1:]]
        arrays = [a.astype(np.min_scalar_type(int(a.max(initial=0)))) for a in (*self.labels, *fans, self.counts)]
        lists = [pa.ListArray.from_arrays(np.array([0, len(a)], np.int32), a) for a in arrays]
        batch, sink = pa.record_batch(lists, names=[str(i) for i in range(len(lists))]), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(batch)
        return sink.getvalue().to_pybytes()


def from_bytes(words: pa.Array, data: bytes) -> Automaton:
    batch = pa.ipc.open_stream(pa.py_buffer(data)).read_next_batch()
    arrays = [column.flatten().to_numpy().astype(np.int64) for column in batch.columns]
    labels, fans, counts = arrays[:DEPTH], arrays[DEPTH:-1], arrays[-1]
    states = [np.zeros(len(labels[0]), np.int64), *(np.repeat(np.arange(len(fan)), fan) for fan in fans)]
    return Automaton(words, labels, states, counts)


def build(words: pa.Array, rows: np.ndarray, counts: np.ndarray | None = None) -> Automaton:
    """The automaton of phrases given as rows of labels, in any order; equal ones are added up."""
    size = len(words) + 1
    first, second = rows[:, 0] * size + rows[:, 1], rows[:, 2] * size + rows[:, 3]
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.ones(len(order), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(order))
    counts = ends - starts if counts is None else np.add.reduceat(counts[order], starts) if len(starts) else counts
    first, second = first[starts], second[starts]
    columns = (first // size, first % size, second // size, second % size)
    labels, states = [], []
    fresh, source = np.zeros(len(starts), bool), np.zeros(len(starts), np.int64)
    fresh[:1] = True
    for column in columns:
        fresh[1:] |= column[1:] != column[:-1]
        labels.append(column[fresh])
        states.append(source[fresh])
        source = np.cumsum(fresh) - 1
    return Automaton(words, labels, states, counts)


def sorted_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order, and the label of each given one."""
    coded = words.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order) + 1, np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    return coded.dictionary.take(pa.array(order)), rank[coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)]


def union(parts: list[Automaton]) -> Automaton:
    """One automaton with the summed counts of several."""
    words, labels = sorted_words(pa.concat_arrays([p.words for p in parts]))
    rows, at = [], 0
    for part in parts:
        rows.append(np.concatenate([[0], labels[at:at + len(part.words)]])[part.paths()])
        at += len(part.words)
    return build(words, np.concatenate(rows), np.concatenate([p.counts for p in parts]))


def compose(phrases: Automaton, counts: Automaton) -> np.ndarray:
    """The count that ``counts`` gives to each path of ``phrases``, 0 where it has none.

    Both are followed together, one level after the other: a pair of states goes
    on where both have an arc with the same word.
    """
    known = pc.index_in(phrases.words, value_set=counts.words).fill_null(-2).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    label_of, size = np.concatenate([[0], known]), len(counts.words) + 1
    reached = np.zeros(1, np.int64)
    for level in range(DEPTH):
        label, state = label_of[phrases.labels[level]], reached[phrases.states[level]]
        arcs, wanted = counts.states[level] * size + counts.labels[level], state * size + label
        at = np.minimum(np.searchsorted(arcs, wanted), max(0, len(arcs) - 1))
        found = (label >= 0) & (state >= 0) & (arcs[at] == wanted) if len(arcs) else np.zeros(len(wanted), bool)
        reached = np.where(found, at, -1)
    return np.where(reached >= 0, counts.counts[reached], 0) if len(counts.counts) else np.zeros(len(reached), np.int64)
