"""Phrases whose words stand together more often than their parts would suggest.

Every block of text becomes one automaton of phrase counts per language, cut into
ranges of the phrases' first words.  The automata of a range are united and
their counts summed, wherever the text lay.  Phrases frequent enough are then
composed with the counts of their parts to be scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.count_automata import DEPTH, Automaton, build, compose, from_bytes, sorted_words, union
from quire.session import stored

#: Least occurrences of a phrase, and how many phrases are returned per language.
LEAST, TOP = 30, 2000
#: A phrase is dropped for a longer one that has at least this share (percent) of its occurrences.
COVERED = 80
#: Bytes of text that become one automaton; occurrences in a range of first words; requests that are looked up together.
BLOCK, RANGE, LOOKUPS = 8 << 20, 1_000_000, 500_000
#: Words by which the ranges are laid out, so many at most for each range and in all.
PER_RANGE, MARKS = 16, 1 << 18
_KINDS = np.full(256, 2, np.uint8)
_KINDS[list(b" \t")] = 0
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of about ``BLOCK`` bytes; one long text may take a block of its own."""
    for batch in batches:
        rows = max(1, batch.num_rows * BLOCK // max(BLOCK, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in order, the text number of each, and whether it follows the word before it within a piece."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    bounds = offsets - offsets[0]
    kind = _KINDS[data]
    inside = kind == 2
    turns = np.zeros(len(data) + 1, bool)
    turns[0] = turns[-1] = True
    turns[1:-1] = inside[1:] != inside[:-1]
    turns[bounds] = True
    turns = np.flatnonzero(turns)
    word = inside[turns[:-1]] if len(data) else np.zeros(0, bool)
    starts, ends = turns[:-1][word], turns[1:][word]
    breaks = np.flatnonzero(kind == 1)
    pieces = np.searchsorted(breaks, starts)
    owner = np.searchsorted(bounds, starts, "right") - 1
    follows = np.zeros(len(starts), bool)
    follows[1:] = (pieces[1:] == pieces[:-1]) & (owner[1:] == owner[:-1])
    ends_at = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends_at.astype(np.int64)), pa.py_buffer(_LOWER[data[inside]]))
    return words, owner, follows


def _per_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """``(lang, words, labels, follows)`` for every language of a block; the words are those of the whole block."""
    words, owner, follows = split_words(batch.column("text"))
    langs = pc.fill_null(batch.column("lang"), "und").dictionary_encode()
    spoken = langs.indices.to_numpy(zero_copy_only=False)[owner]
    known, labels = sorted_words(words)
    for i, lang in enumerate(langs.dictionary.to_pylist()):
        mine = spoken == i
        if mine.any():
            yield lang, known, labels[mine], follows[mine]


def word_counts(documents: DataFrame) -> DataFrame:
    """``(lang, word, n)`` over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for lang, words, labels, _ in _per_language(block):
                n = np.bincount(labels, minlength=len(words) + 1)[1:]
                seen = np.flatnonzero(n)
                yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), words.take(pa.array(seen)).cast(pa.string()), pa.array(n[seen])],
                                      names=["lang", "word", "n"])

    return documents.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _marks(words: DataFrame) -> dict[str, tuple[int, list[str], np.ndarray]]:
    """Per language: how many ranges its phrases take, and marking words with their weights.

    Common words mark with all their occurrences, and a few of the others, picked
    by hash, stand for the rest.  They only lay out the ranges and change no count.
    """
    totals = {r.lang: r.n for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    wanted = min(MARKS, PER_RANGE * (len(totals) + sum(totals.values()) // RANGE))
    share = max(1, sum(totals.values()) // max(1, wanted))
    draw = F.pmod(F.xxhash64("lang", "word"), F.lit(share))
    rows = words.filter(draw < F.col("n")).select("lang", "word", F.greatest("n", F.lit(share)).alias("n")).collect()
    marks: dict[str, list] = {lang: [] for lang in totals}
    for row in rows:
        marks[row.lang].append((row.word, row.n))
    return {lang: (1 + totals[lang] // RANGE, [w for w, _ in sorted(found)], np.array([n for _, n in sorted(found)], np.int64))
            for lang, found in marks.items()}


def _ranges(phrases: Automaton, ranges: int, marks: list[str], weights: np.ndarray) -> np.ndarray:
    """The range of every path, by its first two words; it never falls from one path to the next."""
    words = phrases.words.cast(pa.large_binary())
    known = pa.concat_arrays([words, pa.array([m.encode() for m in marks], pa.large_binary())])
    order = np.empty(len(known), np.int64)
    order[pc.array_sort_indices(known).to_numpy()] = np.arange(len(known))
    below = np.searchsorted(order[len(words):], order[:len(words)])
    summed = np.concatenate([[0], np.cumsum(weights)])
    place = pc.index_in(words, value_set=known[len(words):]).to_numpy(zero_copy_only=False)
    marked = ~np.isnan(place.astype(np.float64))
    before, own = summed[below].astype(np.float64), np.zeros(len(words))
    at = place[marked].astype(np.int64)
    before[marked], own[marked] = summed[at], weights[at]
    total = max(1.0, float(summed[-1]))
    before, own = np.concatenate([[0], before]) / total, np.concatenate([[0], own]) / total
    first, second = phrases.labels[0][phrases.states[1]], phrases.labels[1]
    dealt = np.minimum((before[first] + own[first] * before[second]) * ranges, ranges - 1).astype(np.int64)
    return dealt[phrases.states[2]][phrases.states[3]]


def _texts_to_automata(documents: DataFrame, layout: dict) -> DataFrame:
    """``(lang, part, words, arcs)``: the phrase counts of every block of text, cut into ranges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for lang, words, labels, follows in _per_language(block):
                rows = np.zeros((len(labels), DEPTH), np.int64)
                rows[:, 0], on = labels, np.ones(len(labels), bool)
                for k in range(1, DEPTH):
                    on = on[:-1] & follows[k:]
                    rows[:len(on), k] = np.where(on, labels[k:], 0)
                whole = build(words, rows)
                paths, dealt = whole.paths(), _ranges(whole, *layout[lang])
                cuts = np.flatnonzero(np.diff(dealt, prepend=-1, append=dealt[-1] + 1))
                for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                    used, inner = np.unique(paths[start:end], return_inverse=True)
                    inner = inner.reshape(-1, DEPTH) + (used[0] != 0)
                    own = words.take(pa.array(used[used > 0] - 1)).cast(pa.string())
                    part = build(own, inner, whole.counts[start:end])
                    yield pa.record_batch([pa.array([lang]), pa.array([int(dealt[start])], pa.int32()), pa.array([own.to_pylist()]),
                                           pa.array([part.to_bytes()], pa.binary())], names=["lang", "part", "words", "arcs"])

    return documents.mapInArrow(run, "lang string, part int, words array<string>, arcs binary")


def _frequent(table: pa.Table) -> pa.Table:
    """``(lang, phrase, size, n)``: phrases of two words and more that a range holds often enough."""
    parts = [from_bytes(words.values, arcs.as_py()) for words, arcs in zip(table.column("words"), table.column("arcs"), strict=True)]
    summed = union(parts)
    phrases, sizes, counts = [pa.array([], pa.string())], [], []
    for level, weights in enumerate(summed.weights()[1:], 1):
        arcs = np.flatnonzero((weights >= LEAST) & (summed.labels[level] > 0))
        phrases.append(summed.phrases(level, arcs))
        sizes.append(np.full(len(arcs), level + 1))
        counts.append(weights[arcs])
    phrase = pa.concat_arrays(phrases)
    return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(phrase), pa.string()), "phrase": phrase,
                     "size": np.concatenate(sizes).astype(np.int32), "n": np.concatenate(counts)})


def _acceptor(phrases: pa.ChunkedArray, counts: np.ndarray) -> tuple[Automaton, np.ndarray]:
    """An automaton of phrases given as text, and the number of each one's path."""
    split = pc.split_pattern(phrases.combine_chunks(), " ")
    sizes = pc.list_value_length(split).to_numpy()
    words, labels = sorted_words(split.flatten())
    rows = np.zeros((len(sizes), DEPTH), np.int64)
    rows[np.arange(DEPTH) < sizes[:, None]] = labels
    path = np.unique(rows, axis=0, return_inverse=True)[1].ravel()
    return build(words, rows, counts), path


def _look_up(counted: pa.Table, asked: pa.Table) -> pa.Table:
    """The requests with the count of the part that each one asks for."""
    wanted, path = _acceptor(asked.column("part"), np.ones(len(asked), np.int64))
    found = compose(wanted, _acceptor(counted.column("part"), counted.column("n").to_numpy())[0])
    return asked.drop_columns(["slot"]).append_column("part_n", pa.array(found[path]))


def mine(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``TOP`` phrases of every language.

    Texts, with A to Z in lower case, are cut into pieces at ``.,;:!?`` and line
    ends, and pieces into words at spaces and tabs.  A phrase has two to four
    words of one piece and occurs ``a`` times, at least ``LEAST``.  Cut in two,
    its parts occur ``l`` and ``r`` times, which gives the score
    ``floor(2000000 a / (l + r))``; the cut with the lowest score counts, the first
    of equal ones.  ``n`` is the number of all words of the language.

    A phrase inside a longer one that has at least ``COVERED`` percent of its
    occurrences is dropped.  Equal scores are ordered by ``a``, then by phrase in
    byte order.  Rows without a language count as ``und``; null and empty texts
    add nothing, repeated rows count each time, and an empty table gives no rows.
    """
    docs = documents.select(F.col(f"`{text}`").alias("text"), F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"))
    words = stored(word_counts(docs), "word-counts")
    automata = _texts_to_automata(docs, _marks(words))
    longer = automata.groupBy("lang", "part").applyInArrow(_frequent, "lang string, phrase string, size int, n long")
    single = words.filter(F.col("n") >= LEAST).select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")
    counted = stored(longer.unionByName(single), "phrase-counts")

    phrase_words, size = F.split("phrase", " "), F.col("size")
    places = F.filter(F.flatten(F.transform(F.sequence(F.lit(0), size - 1), lambda s: F.transform(
        F.sequence(F.lit(1), size - s), lambda k: F.struct(s.alias("start"), k.alias("length"))))), lambda p: p["length"] < size)
    asked = counted.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(places).alias("at"))
    asked = asked.select("lang", "phrase", "size", "a", "at.start", "at.length",
                         F.array_join(F.slice(phrase_words, F.col("at.start") + 1, F.col("at.length")), " ").alias("part"))
    slots = 1 + counted.count() * DEPTH // LOOKUPS
    slot = F.pmod(F.xxhash64("lang", "part"), F.lit(slots)).alias("slot")
    known = counted.select("lang", F.col("phrase").alias("part"), "n")
    schema = "lang string, phrase string, size int, a long, start int, length int, part string, part_n long"
    parts = stored(known.select("*", slot).groupBy("lang", "slot").cogroup(asked.select("*", slot).groupBy("lang", "slot"))
                   .applyInArrow(lambda left, right: _look_up(left, right), schema), "phrase-parts")

    exact = lambda c: F.col(c).cast("decimal(20,0)")
    covered = parts.filter((F.col("length") > 1) & (exact("a") * 100 >= exact("part_n") * COVERED)).select("lang", F.col("part").alias("phrase")).distinct()
    cut = F.when(F.col("start") == 0, F.col("length")).when(F.col("start") + F.col("length") == size, F.col("start"))
    halves = parts.withColumn("cut", cut).filter("cut IS NOT NULL").groupBy("lang", "phrase", "a", "cut").agg(
        F.max(F.when(F.col("start") == 0, F.col("part_n"))).alias("l"), F.max(F.when(F.col("start") > 0, F.col("part_n"))).alias("r"))
    scored = halves.withColumn("score", F.expr(
        "CAST(CAST(a AS decimal(20,0)) * 2000000 div (CAST(l AS decimal(20,0)) + CAST(r AS decimal(20,0))) AS bigint)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    left = best.join(covered, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "best.*")
    ranked = left.withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)")).filter(F.col("rank") <= TOP)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
