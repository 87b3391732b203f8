"""Near-duplicate texts by BagMinHash signatures, banding, and exact overlap of shingle multisets.

Texts with the same multiset of word shingles are one class from the start.  Of
each such class, one signature estimates the weighted Jaccard similarity with
others.  Texts that agree in a band of it, directly or through others, form a
cluster, which is cut into tiles.  Every pair of tiles is compared within a task:
by signature bits first, and exactly where these are close, so that no link
between different texts is lost and only links that connect are put out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.columns import slices
from quire.llm.words import mix, shingles, word_hashes
from quire.operators.graph import component_labels
from quire.session import stored

SIMILARITY = 0.8
#: Registers of a signature, bands taken from it, and registers in a band.
REGISTERS, BANDS, ROWS = 256, 40, 7
#: Of 256 bits, one per register, so many may differ between texts that are worth an exact comparison.
MOST_BITS = 48
#: Up to so many candidate texts, their ids are broadcast (at most 32 MB); beyond, texts are joined by a shuffle.
BROADCAST_TEXTS = 2_000_000
#: Texts of one cluster that are compared in one task with as many others.
TILE = 1024
#: Characters handled at once.
GROUP = 1 << 19

_BAND_REGISTERS = np.stack([np.random.default_rng(band).permutation(REGISTERS)[:ROWS] for band in range(BANDS)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _exponential(seeds: np.ndarray) -> np.ndarray:
    return -np.log(((mix(seeds) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)


def bag_min_hash(elements: np.ndarray, weights: np.ndarray, bag: np.ndarray, bags: int) -> np.ndarray:
    """Signatures ``[bags, REGISTERS]`` of weighted sets; two agree in a register as often as they overlap.

    Every element has a Poisson process over time and weight levels, the same in
    all bags.  A register keeps the first point that falls on it at a level
    below the element's weight.  Levels are halved until a point's level is
    known, and a part of them that lies above the weight is never followed; nor
    is a process that has come later than all registers of its bag.
    """
    lows, highs = [0], [1]
    while highs[-1] < (weights.max() if len(weights) else 0):
        lows.append(highs[-1])
        highs.append(2 * highs[-1])
    parts = [(np.flatnonzero(weights > low), low, high) for low, high in zip(lows, highs, strict=True)]
    at = np.concatenate([p[0] for p in parts])
    low = np.concatenate([np.full(len(p[0]), p[1], np.int64) for p in parts])
    high = np.concatenate([np.full(len(p[0]), p[2], np.int64) for p in parts])
    seed = mix(elements[at] + low.astype(np.uint64) * _STEP)
    time = _exponential(seed) / (high - low)
    first = np.full(bags * REGISTERS, np.inf)
    while len(at):
        single = high - low == 1
        if single.any():
            # Few processes left: take more points of each at once.
            ahead = 1 if single.sum() > 20_000 else 16
            ticks = seed[single][:, None] + _STEP * np.arange(1, ahead + 1, dtype=np.uint64)
            gaps = _exponential(ticks)
            # Gaps are added one after another, so that times are the same to the last bit however many are taken at once.
            points = np.cumsum(np.concatenate([time[single][:, None], gaps], axis=1), axis=1)
            draws = mix(np.concatenate([seed[single][:, None], ticks[:, :-1]], axis=1) ^ np.uint64(0xA5A5A5A5))
            places = bag[at[single]][:, None] * REGISTERS + (draws % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(first, places.ravel(), points[:, :-1].ravel())
            time[single], seed[single] = points[:, -1], ticks[:, -1]
        if not single.all():
            wide = ~single
            upper = (mix(seed[wide] ^ np.uint64(0x5A5A5A5A)) & np.uint64(1)).astype(bool)
            middle, stays = (low[wide] + high[wide]) // 2, seed[wide]
            halves = []
            for side, bounds in ((False, (low[wide], middle)), (True, (middle, high[wide]))):
                own = mix(stays ^ np.uint64(0xC3C3C3C3 + side))
                later = time[wide] + _exponential(own) / (bounds[1] - bounds[0])
                halves.append((at[wide], *bounds, own, np.where(upper == side, time[wide], later)))
            columns = [np.concatenate([old[single], a, b]) for old, a, b in zip((at, low, high, seed, time), *halves, strict=True)]
            at, low, high, seed, time = columns
        last = first.reshape(bags, REGISTERS).max(axis=1)
        live = (time < last[bag[at]]) & (low < weights[at])
        at, low, high, seed, time = at[live], low[live], high[live], seed[live], time[live]
    return first.reshape(bags, REGISTERS)


def _bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text, their counts, and the text each belongs to."""
    hashes, offsets = shingles(*word_hashes(texts))
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(hashes)])
    return hashes[new], np.diff(np.append(new, len(hashes))), text[new]


def _signed(batches):
    """``(doc_id, one, two, bands, bits)``: a digest of the shingle multiset, band keys and signature bits."""
    for batch in slices(batches):
        keys, texts = batch.column(0), batch.column(1).to_pylist()
        begin = 0
        while begin < len(texts):
            end, size = begin, 0
            while end < len(texts) and size < GROUP:
                size += len(texts[end] or "")
                end += 1
            elements, weights, text = _bags(texts[begin:end])
            n = end - begin
            digest = np.zeros((2, n), np.uint64)
            for i in (0, 1):
                np.add.at(digest[i], text, mix(mix(elements + np.uint64(i)) + weights.astype(np.uint64)))
            signature = mix(bag_min_hash(elements, weights, text, n).view(np.uint64))
            bands = np.zeros((n, BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands + signature[:, _BAND_REGISTERS[:, row]])
            bits = np.packbits((signature & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            some = np.zeros(n, bool)
            some[text] = True
            keep = pa.array(some)
            arrays = [keys.slice(begin, n), *(pa.array(d.view(np.int64)) for d in digest),
                      pa.array(list(bands.view(np.int64))), pa.array(list(bits))]
            yield pa.RecordBatch.from_arrays([a.filter(keep) for a in arrays], names=["doc_id", "one", "two", "bands", "bits"])
            begin = end


def _occurrences(batches):
    """``(node, held)``: every shingle occurrence of a text as a sorted hash of its own."""
    for batch in slices(batches):
        texts, out = batch.column(1).to_pylist(), []
        for text in texts:
            elements, weights, _ = _bags([text])
            at = np.repeat(np.arange(len(elements)), weights)
            turn = np.arange(len(at)) - np.repeat(np.cumsum(weights) - weights, weights)
            out.append(np.sort(mix(elements[at] + turn.astype(np.uint64) * _STEP)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["node", "held"])


def _compare(table: pa.Table) -> pa.Table:
    """Links ``(src, dst)`` that connect all similar texts within a pair of tiles.

    Pairs whose signature bits are far apart, or which links connect already,
    are not compared exactly.
    """
    side, nodes, held = table.column("side").to_numpy(), table.column("node").to_numpy(), table.column("held").to_pylist()
    bits = np.array(table.column("bits").to_pylist(), np.int64).view(np.uint64)
    one = table.column("a")[0] == table.column("b")[0]
    rows, columns = np.flatnonzero(side == 0), np.arange(len(nodes)) if one else np.flatnonzero(side == 1)
    label, links = np.arange(len(nodes)), []
    for row in rows:
        differ = np.bitwise_count(bits[row] ^ bits[columns]).sum(axis=1)
        near = np.argsort(differ, kind="stable")[:np.count_nonzero(differ <= MOST_BITS)]
        others = columns[near]
        while len(others := others[label[others] != label[row]]):
            other, others = others[0], others[1:]
            if _alike(held[row], held[other]):
                links.append((nodes[row], nodes[other]))
                label[label == label[other]] = label[row]
    src, dst = zip(*links, strict=True) if links else ([], [])
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def _alike(a: bytes, b: bytes) -> bool:
    """Whether two multisets of shingles overlap enough."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    both = np.sort(np.frombuffer(a + b, np.uint64))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common >= SIMILARITY * (len(both) - common)


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, class_id)``: the smallest id among the near duplicates a document is connected with.

    Links join texts whose multisets of five-word shingles have a weighted
    Jaccard similarity of at least 0.8, so repeated rows and exact copies share
    a class.  A null or empty text, or one without any word, is a class of its
    own.  Rows whose id is null are in no class: their ``class_id`` is null.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(docs.filter("doc_id IS NOT NULL").mapInArrow(
        _signed, "doc_id long, one long, two long, bands array<long>, bits array<long>"), "signatures")
    firsts = signed.groupBy("one", "two").agg(F.min("doc_id").alias("node"))
    nodes = signed.join(firsts.select("node").distinct(), signed["doc_id"] == F.col("node"), "left_semi")
    banded = nodes.select(F.posexplode("bands").alias("band", "value"), F.col("doc_id").alias("node"))
    banded = banded.select(F.xxhash64("band", "value").alias("band"), "node")
    heads = banded.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("_last")).filter("head < _last")
    shared = banded.join(heads.select("band", "head"), "band").filter("node > head")
    clusters = stored(component_labels(shared.select(F.col("node").alias("src"), F.col("head").alias("dst"))), "clusters")
    labels = component_labels(_links(clusters, nodes, docs))
    named = firsts.join(labels, "node", "left").select("one", "two", F.coalesce("component", "node").alias("class_id"))
    grouped = signed.select("doc_id", "one", "two").join(named, ["one", "two"]).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return docs.select("doc_id").join(grouped, "doc_id", "left").select(
        F.col("doc_id").alias(key), F.coalesce("class_id", "doc_id").alias("class_id"))


def _links(clusters: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links among the texts of each of ``clusters (node, component)``, from their whole texts."""
    wanted = clusters.select(F.col("node").alias("doc_id"))
    if clusters.count() <= BROADCAST_TEXTS:
        wanted = F.broadcast(wanted)
    held = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_occurrences, "node long, held binary").dropDuplicates(["node"])
    bits = nodes.select(F.col("doc_id").alias("node"), "bits").dropDuplicates(["node"])
    tiles = clusters.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    placed = clusters.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
    cells = placed.select("node", "component", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"),
                          (F.col("tile") > F.col("other")).cast("int").alias("side"))
    full = cells.join(held.join(bits, "node"), "node")
    return full.groupBy("component", "a", "b").applyInArrow(_compare, "src long, dst long")
