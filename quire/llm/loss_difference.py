"""Score documents by cross-entropy difference between a target and a background model.

Both are bigram models over one vocabulary; runs of signs count as words.  Texts are divided in two by a hash,
and each half is scored with counts of the other half only, so a text never
raises its own score, nor do its exact copies.

Every n-gram of every text is counted.  Texts are coded a few megabytes at a
time: each part sends its distinct words and pairs, once, to the shards that
count them, and gets back their counts over all texts.  So a frequent pair costs
a row per part, however often it occurs, and no task holds a whole model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.columns import slices
from quire.llm.words import mix, word_hashes
from quire.session import stored

#: Characters of text whose n-grams one shard counts, on average.
SHARD_TEXT = 16 << 20
#: Weight, in words, of the shorter context's probability against the counts seen after a context.
PRIOR = 200.0
#: Stands for the border between two texts: it comes before the first word and after the last.
BORDER = np.uint64(0)
#: A row that holds the texts of a part, and not what it asks of one shard.
TEXTS = -1
ROWS = "part long, shard int, arrays array<binary>"
ARROW_ROWS = pa.schema([("part", pa.int64()), ("shard", pa.int32()), ("arrays", pa.list_(pa.binary()))])


def _pack(array: np.ndarray) -> bytes:
    """The array compressed; bytes of one rank stand together, as the high ones of small numbers are alike."""
    raw = np.ascontiguousarray(array).reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pairs(words: np.ndarray, sizes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs ``(a, b)`` of neighbours, and which of them ends at each word.

    Texts end with the border, which also comes before their first word.
    """
    ends = np.cumsum(sizes)
    before = np.roll(words, 1)
    before[ends - sizes] = words[ends - 1]
    pairs, at = np.unique(before.astype(np.int64) * n_words + words, return_inverse=True)
    return pairs // n_words, pairs % n_words, at


def _tally(items: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """How often each of ``n`` items occurs in each of the four groups of texts."""
    return np.bincount(items * 4 + groups, minlength=4 * n).reshape(n, 4)


def _coded(texts: DataFrame) -> DataFrame:
    """Parts of ``texts (digest, text, target)`` as numbers of their distinct words, with the words in each group of texts.

    Groups 2 and 3 are the halves of the target, 0 and 1 those of all other texts.
    """
    def code(batches):
        part = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            part += 1
            words, offsets = word_hashes(batch.column(1).to_pylist(), lower=False, signs=True)
            held = np.diff(offsets) > 0
            if held.any():
                sizes = np.diff(offsets)[held] + 1
                digests = batch.column(0).to_numpy()[held]
                group = 2 * batch.column(2).to_numpy()[held].astype(np.int64) + (digests & 1)
                known, numbers = np.unique(np.insert(words, offsets[1:][held], BORDER), return_inverse=True)
                arrays = [_pack(x) for x in (digests, sizes, group, numbers.astype(np.int32), np.diff(known, prepend=BORDER))]
                row = {"part": part, "shard": TEXTS, "arrays": arrays, "totals": np.bincount(group, sizes, 4).astype(int).tolist()}
                yield pa.RecordBatch.from_pylist([row], ARROW_ROWS.append(pa.field("totals", pa.list_(pa.int64()))))
    return texts.select("digest", "text", "target").mapInArrow(code, f"{ROWS}, totals array<long>")


class _Part:
    """The texts of a part, and their n-grams in the order in which shards are asked for them."""

    def __init__(self, arrays: list[bytes], shards: int):
        self.digests, self.sizes, self.group, self.numbers, steps = map(_unpack, arrays, ("i8", "i8", "i8", "i4", "u8"))
        known = np.cumsum(steps, dtype=np.uint64)
        self.n_words = len(known)
        self.a, self.b, self.at = _pairs(self.numbers, self.sizes, self.n_words)
        # 48 bits tell the n-grams of one shard apart, some million: one in a hundred million meets another.
        grams = np.concatenate([known, mix(mix(known[self.a]) + known[self.b])]) >> np.uint64(max(0, 16 - shards.bit_length()))
        self.order = np.argsort(grams)
        self.grams = grams[self.order]

    def questions(self, shards: int):
        """``(shard, arrays)``: the n-grams that fall to each shard, as steps from one to the next, and their counts here."""
        each = np.repeat(self.group, self.sizes)
        counts = np.concatenate([_tally(self.numbers, each, self.n_words), _tally(self.at, each, len(self.a))])[self.order].astype(np.uint32)
        width = (1 << min(64, 48 + shards.bit_length())) // shards + 1
        shard = (self.grams // np.uint64(width)).astype(np.int32)
        for own in np.split(np.arange(len(shard)), np.flatnonzero(np.diff(shard)) + 1):
            first = int(shard[own[0]])
            yield first, [_pack(np.diff(self.grams[own], prepend=np.uint64(first * width))), _pack(counts[own].T)]


def _asked(coded: DataFrame, shards: int) -> DataFrame:
    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = _Part(row["arrays"], shards).questions(shards)
                yield pa.RecordBatch.from_pylist([{"part": row["part"], "shard": shard, "arrays": arrays} for shard, arrays in found], ARROW_ROWS)
    return coded.select("part", "arrays").mapInArrow(ask, ROWS)


def _count(shard: pa.Table) -> pa.Table:
    """For each part, the counts over all texts of the n-grams that it sent to this shard."""
    sent = shard.column("arrays").to_pylist()
    grams = [np.cumsum(_unpack(steps, "u8"), dtype=np.uint64) for steps, _ in sent]
    _, at = np.unique(np.concatenate(grams), return_inverse=True)
    counts = np.concatenate([_unpack(own, "u4").reshape(4, -1) for _, own in sent], axis=1)
    # Sums stay exact in doubles up to 2**53 occurrences.
    sums = np.stack([np.bincount(at, own) for own in counts]).astype(np.int64)
    ends = np.cumsum([len(g) for g in grams])
    answers = [[_pack(sums[:, at[end - len(own):end]])] for own, end in zip(grams, ends, strict=True)]
    return pa.table([shard.column("part"), shard.column("shard"), pa.array(answers, pa.list_(pa.binary()))], names=["part", "shard", "arrays"])


def losses(words: np.ndarray, pairs: np.ndarray, a: np.ndarray, b: np.ndarray, totals: np.ndarray, half: int, prior: float) -> np.ndarray:
    """Loss of each pair under the target and the background model for texts of ``half``.

    Both models are matched: the counts of the larger one are scaled down to the
    total of the smaller, and both fall back on the words' shares of the whole
    background.  Without texts to count from, losses are not a number.
    """
    share = (words[:, 0] + words[:, 1]) / (totals[0] + totals[1])
    sides = (3 - half, 1 - half)
    size = min(totals[s] for s in sides)
    if not size:
        return np.full((2, len(a)), np.nan)
    found = []
    for side in sides:
        scale = size / totals[side]
        single = (words[:, side] * scale + prior * share) / (size + prior)
        found.append(-np.log((pairs[:, side] * scale + prior * single[b]) / (words[a, side] * scale + prior)))
    return np.stack(found)


def _scorer(totals: np.ndarray, shards: int, prior: float):
    def measure(part: pa.Table) -> pa.Table:
        rows = sorted(zip(part.column("shard").to_pylist(), part.column("arrays").to_pylist(), strict=True), key=lambda r: r[0])
        own = _Part(rows[0][1], shards)
        counts = np.empty((len(own.order), 4), np.int64)
        counts[own.order] = np.concatenate([_unpack(found[0], "i8").reshape(4, -1) for _, found in rows[1:]], axis=1).T
        # The background is all texts, the target among them.
        counts[:, :2] += counts[:, 2:]
        both = np.stack([losses(counts[:own.n_words], counts[own.n_words:], own.a, own.b, totals, half, prior) for half in (0, 1)])
        each = both[np.repeat(own.group & 1, own.sizes), :, own.at]
        means = np.add.reduceat(each, np.cumsum(own.sizes) - own.sizes) / own.sizes[:, None]
        return pa.table([pa.array(x, from_pandas=True) for x in (own.digests, own.sizes - 1, means[:, 0], means[:, 1])],
                        names=["_digest", "n_tokens", "target_loss", "background_loss"])
    return measure


def score(docs: DataFrame, target: Column, text: str = "text", drop: tuple[str, ...] = (), prior: float = PRIOR) -> DataFrame:
    """``docs``, which are the background, with ``n_tokens``, their losses per token and ``score``, background less target.

    ``target`` is true for those of ``docs`` that are the target as well.  A higher score means text more like the target.  Equal texts score the same.
    A null text or one without words has no losses and no score.  Texts of a half
    whose other half holds no word of the target have nothing to be
    compared with, and no score either.  Columns of ``docs`` named like new ones are
    replaced.
    """
    new = ("_digest", "n_tokens", "target_loss", "background_loss", "score")
    digest = F.xxhash64(F.col(text))
    texts = docs.select(digest.alias("digest"), F.col(text).alias("text"), F.coalesce(target, F.lit(False)).cast("int").alias("target"))
    shards = 1 + (docs.agg(F.sum(F.length(text))).first()[0] or 0) // SHARD_TEXT
    coded = stored(_coded(texts), "coded-texts")
    sums = np.array([n or 0 for n in coded.agg(*(F.sum(F.col("totals")[i]) for i in range(4))).first()])
    sums[:2] += sums[2:]
    counted = _asked(coded, shards).groupBy("shard").applyInArrow(_count, ROWS)
    measured = coded.drop("totals").unionAll(counted).groupBy("part").applyInArrow(
        _scorer(sums, shards, prior), "_digest long, n_tokens long, target_loss double, background_loss double")
    means = measured.groupBy("_digest").agg(*(F.max(c).alias(c) for c in new[1:4]))
    kept = docs.withColumn("_digest", digest).drop(*(c for c in new[1:] if c != text), *drop)
    return (kept.join(means, "_digest", "left").drop("_digest").withColumn("n_tokens", F.coalesce("n_tokens", F.lit(0)))
            .withColumn("score", F.col("background_loss") - F.col("target_loss")))
