"""Byte-pair encoding and decoding of whole texts, merged by recursive DuckDB queries in each task.

Texts are cut into words by array operations, and each distinct word is merged
once: its bytes become rows of token positions, which are joined with the merge
table, and the leftmost pair of lowest rank is contracted until no pair of the
word can merge.  Decoding cuts ids where a token starts with a space and puts
each distinct run together by an ordered aggregation.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterable
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from quire.llm.columns import with_columns
from quire.llm.words import code_points, mix

#: Words a worker remembers, characters or ids handled at once, and bytes from which a word is long.
REMEMBERED, GROUP, LONG = 1_000_000, 1 << 19, 300

_MERGE = """
WITH RECURSIVE step AS (
  SELECT word, list(token ORDER BY pos) AS tokens, false AS done FROM start GROUP BY word
  UNION ALL
  SELECT word, CASE WHEN best IS NULL THEN tokens
                    ELSE tokens[:place - 1] || [(best >> 32)::INT] || tokens[place + 2:] END, best IS NULL
  FROM (SELECT word, tokens, best, (best & 4294967295)::INT AS place
        FROM (SELECT * FROM step WHERE NOT done)
        LEFT JOIN (SELECT word, min((merged::BIGINT << 32) | pos) AS best
                   FROM (SELECT word, unnest(tokens[:-2]) AS l, unnest(tokens[2:]) AS r,
                                generate_subscripts(tokens[2:], 1) AS pos
                         FROM step WHERE NOT done)
                   JOIN merges USING (l, r) GROUP BY word) USING (word)))
SELECT word, tokens FROM step WHERE done ORDER BY word
"""

# In a long word, all pairs of the lowest rank are contracted at once, from the left and without
# overlap, unless the new token could form a pair of a still lower rank.
_MERGE_LONG = """
WITH RECURSIVE step AS (
  SELECT word, pos, token, false AS done FROM start
  UNION ALL
  SELECT word, pos, CASE WHEN hit THEN merged ELSE token END, best IS NULL FROM (
    SELECT *, lag(hit, 1, false) OVER (PARTITION BY word ORDER BY pos) AS gone FROM (
      SELECT *, coalesce(merged = best AND (pos = first OR alone AND
                 row_number() OVER (PARTITION BY word, merged = best, i - j ORDER BY pos) % 2 = 1), false) AS hit
      FROM (SELECT *, min(CASE WHEN merged = best THEN pos END) OVER (PARTITION BY word) AS first,
                   row_number() OVER (PARTITION BY word, merged = best ORDER BY pos) AS j
            FROM (SELECT p.*, merged, alone, min(merged) OVER (PARTITION BY word) AS best
                  FROM (SELECT word, pos, token, lead(token) OVER o AS next, row_number() OVER o AS i
                        FROM step WHERE NOT done WINDOW o AS (PARTITION BY word ORDER BY pos)) p
                  LEFT JOIN merges ON l = token AND r = next))))
  WHERE NOT gone)
SELECT word, list(token ORDER BY pos) AS tokens FROM step WHERE done GROUP BY word ORDER BY word
"""

_DECODE = """
SELECT run, string_agg(piece, '' ORDER BY pos) AS text FROM ids JOIN pieces USING (id) GROUP BY run ORDER BY run
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _kinds() -> np.ndarray:
    """Per code point: 0 white space, 1 letter, 2 number, 3 any other sign."""
    kinds, every = np.full(0x110000, 3, np.uint8), "".join(map(chr, range(0x110000)))
    for kind, pattern in enumerate((r"\p{White_Space}+", r"\p{L}+", r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    return kinds


def word_starts(points: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where the words to merge begin in texts laid end to end, which begin at ``begins``.

    A word is a run of letters, numbers or other signs with the one space before
    it, a contraction such as ``'s`` or ``'ll``, or white space; the last white
    character before a visible one stands apart from those before it.
    """
    kind, first = _kinds()[points], np.zeros(len(points) + 1, bool)
    first[begins] = first[-1] = True
    seen, white = kind > 0, kind == 0
    starts = first[:-1].copy()
    starts[1:] |= np.where(seen[1:], np.where(seen[:-1], kind[1:] != kind[:-1], points[:-1] != 32), seen[:-1])
    starts[:-1] |= white[:-1] & seen[1:] & ~first[1:-1]
    if len(quotes := np.flatnonzero((points == 39) & starts[:len(points)])):
        ahead = np.zeros((len(quotes), 2), np.uint32)
        for j in (1, 2):
            there = quotes + j < len(points)
            at = quotes[there] + j
            inside = ~first[at] & (True if j == 1 else ~first[at - 1])
            ahead[there, j - 1] = np.where(inside, points[at], 0)
        one = np.isin(ahead[:, 0], [ord(c) for c in "stmd"])
        two = np.isin(ahead[:, 0].astype(np.int64) << 32 | ahead[:, 1], [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
        starts = np.append(starts, True)
        starts[quotes[one | two] + 1] = False
        starts[quotes[one] + 2] = starts[quotes[two] + 3] = True
        starts = starts[:-1]
    return np.flatnonzero(starts)


def _spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all elements of the slices that begin at ``begins``."""
    return np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _hashes(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each of the sequences laid end to end.

    Every value is mixed with its place before they are added, so that unlike a
    polynomial it has no words that are known to collide.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    places = mix(np.arange(1, sizes.max() + 1, dtype=np.uint64))[np.arange(len(values)) - np.repeat(starts, sizes)]
    return mix(np.add.reduceat(mix(places + values.astype(np.uint64)), starts) + sizes.astype(np.uint64))


class _Memory:
    """What ``work`` made of every sequence seen, by the sequence's hash; forgets all when it grows too large."""

    def __init__(self, work: Callable, kind: type) -> None:
        self.work, self.kind = work, kind
        self.clear()

    def clear(self) -> None:
        self.hashes, self.begins, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.values = np.empty(0, self.kind)

    def __call__(self, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Results of the sequences that begin at ``starts``, laid end to end, and their sizes."""
        ends = np.append(starts[1:], len(values))
        wanted = _hashes(values, starts, ends - starts)
        distinct, first, place = np.unique(wanted, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self.clear()
        at = np.searchsorted(self.hashes, distinct)
        new = (np.append(self.hashes, np.uint64(0))[at] != distinct) | (at == len(self.hashes))
        if new.any():
            begins, sizes = starts[first[new]], (ends - starts)[first[new]]
            made, lengths = self.work(values[_spread(begins, sizes)], sizes)
            self.begins = np.insert(self.begins, at[new], len(self.values) + np.cumsum(lengths) - lengths)
            self.sizes = np.insert(self.sizes, at[new], lengths)
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.values = np.concatenate([self.values, made])
            at = np.searchsorted(self.hashes, distinct)
        at = at[place]
        return self.values[_spread(self.begins[at], self.sizes[at])], self.sizes[at]


class Coder:
    """Encodes and decodes with one set of ranks; holds its tables in an own in-memory database."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        crossed = {part for left, right, rank in pairs for part in (left, right) if part > rank}
        left, right, merged = (pa.array(c, pa.int32()) for c in zip(*pairs, strict=True)) if pairs else [pa.array([], pa.int32())] * 3
        self.db = duckdb.connect(config={"threads": 1})
        self._table("merges", l=left, r=right, merged=merged, alone=pa.array([p[2] not in crossed for p in pairs], pa.bool_()))
        self._table("pieces", id=pa.array(ranks.values(), pa.int32()), piece=[t.decode("latin-1") for t in ranks])
        self.opens = np.zeros(max(ranks.values()) + 1, bool)
        self.opens[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.words, self.runs = _Memory(self._merge, np.int32), _Memory(self._join, np.uint8)

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _query(self, name: str, query: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        found = self.db.sql(query).to_arrow_table()
        self.db.unregister(name)
        return found

    def _merge(self, points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as code points; a word that is a token needs no merging."""
        width = 1 + (points > 0x7F) + (points > 0x7FF).astype(np.int64) + (points > 0xFFFF)
        raw = points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        sizes = np.add.reduceat(width, np.cumsum(sizes) - sizes)
        ends = np.cumsum(sizes)
        whole = np.array([self.ranks.get(raw[a:b], -1) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)])
        found, lengths = [whole[whole >= 0]], (whole >= 0).astype(np.int64)
        order = [np.flatnonzero(whole >= 0)]
        for query, own in ((_MERGE, (whole < 0) & (sizes < LONG)), (_MERGE_LONG, (whole < 0) & (sizes >= LONG))):
            if own.any():
                size = sizes[own]
                word = np.repeat(np.arange(len(size), dtype=np.int32), size)
                at = _spread((ends - sizes)[own], size)
                pos = (at - np.repeat((ends - sizes)[own], size)).astype(np.int32)
                tokens = self._query("start", query, word=word, pos=pos, token=self.bytes[np.frombuffer(raw, np.uint8)[at]])
                tokens = tokens.column("tokens").combine_chunks()
                lengths[own] = tokens.value_lengths().to_numpy()
                found.append(tokens.flatten().to_numpy())
                order.append(np.flatnonzero(own))
        order = np.concatenate(order)
        begins = np.empty(len(sizes), np.int64)
        begins[order] = np.cumsum(lengths[order]) - lengths[order]
        return np.concatenate(found)[_spread(begins, lengths)].astype(np.int32), lengths

    def _join(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of runs of ids."""
        run = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        found = self._query("ids", _DECODE, run=run, pos=np.arange(len(ids)), id=ids).column("text").to_pylist()
        return np.frombuffer("".join(found).encode("latin-1"), np.uint8), np.array([len(t) for t in found])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; null counts as an empty text."""
        return _apply(texts, "", lambda group: code_points("".join(group)), word_starts, self.words)

    def decode(self, packed: list[bytes | None]) -> list[bytes]:
        """The bytes of every list of packed ids."""
        def run_starts(ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
            starts = self.opens[ids]
            starts[begins] = True
            return np.flatnonzero(starts)
        return _apply(packed, b"", lambda group: np.frombuffer(b"".join(group), "<i4"), run_starts, self.runs)


def _apply(values: list, empty: str | bytes, flatten: Callable, cut: Callable, memory: _Memory) -> list[bytes]:
    """Flatten, cut and translate values group by group, and pack what each value gives."""
    out: list[bytes] = []
    for group in _groups([v or empty for v in values]):
        flat = flatten(group)
        sizes = np.array([len(v) for v in group]) // (4 if empty == b"" else 1)
        if not len(flat):
            out += [b""] * len(group)
            continue
        bounds = np.cumsum([0, *sizes])
        starts = cut(flat, bounds[:-1][sizes > 0])
        made, lengths = memory(flat, starts)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, bounds)] * made.itemsize
        made = made.tobytes()
        out += [made[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
    return out


def _groups(values: list) -> Iterable[list]:
    """Lists of values that together hold about ``GROUP`` characters or bytes."""
    group, size = [], 0
    for value in values:
        group.append(value)
        size += len(value)
        if size >= GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group


_coders: dict[str, Coder] = {}


def _coder(ranks: dict[bytes, int]) -> Coder:
    """The coder of this Python worker, kept between tasks with what it remembers."""
    name = hashlib.sha1(repr(list(ranks.items())).encode()).hexdigest()
    if name not in _coders:
        _coders.clear()
        _coders[name] = Coder(ranks)
    return _coders[name]


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers.

    A null text gets the ids of an empty one: none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(texts: list[str | None]):
        packed = _coder(shared.value).encode(texts)
        return [len(p) // 4 for p in packed], packed

    return with_columns(docs, (text,), StructType([StructField("n_tokens", LongType()), StructField("ids", BinaryType())]),
                        compute, drop)


def decode(rows: DataFrame, ranks: dict[bytes, int], ids: str = "ids", drop: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``decoded``, the bytes that packed ``ids`` stand for."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks)
    return with_columns(rows, (ids,), StructType([StructField("decoded", BinaryType())]),
                        lambda packed: (_coder(shared.value).decode(packed),), drop)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """What ``encode`` and then ``decode`` add, with one Python worker and one set of tables for a task."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(texts: list[str | None]):
        packed = _coder(shared.value).encode(texts)
        return [len(p) // 4 for p in packed], packed, _coder(shared.value).decode(packed)

    fields = [StructField("n_tokens", LongType()), StructField("ids", BinaryType()), StructField("decoded", BinaryType())]
    return with_columns(docs, (text,), StructType(fields), compute, drop)
