"""Find test items inside documents: MinHash containment search by item size, then exact shingle containment.

Items are put in classes by their number of word shingles.  A document is cut
into windows twice as long as a class allows, each overlapping the next by half,
so that an item inside it lies whole in some window however long the document
is.  A window and an item of its class that share any of their minimum hashes
are candidates; a candidate counts only if the whole document holds enough of
the item's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quire.llm.columns import slices
from quire.llm.words import SHINGLE, mix, shingles, word_hashes

CONTAINMENT = 0.8
#: Minimum hashes of each window; at the least similar window a miss has a chance of about one in a million.
HASHES = 64
#: Item characters searched for at once; more items mean more passes over the documents.
BLOCK_CHARS = 20_000_000
#: Characters of documents handled at once.
GROUP = 1 << 19

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


class ItemIndex:
    """Minimum hashes of a block of items, by size class."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        hashes, offsets = shingles(*word_hashes(texts))
        own = [np.unique(hashes[a:b]) if t and b > a else hashes[:0] for t, a, b in zip(texts, offsets, offsets[1:])]
        words = np.diff(word_hashes(texts)[1])
        known = [i for i, n in enumerate(words) if n >= SHINGLE]
        self.ids, self.shingles = [ids[i] for i in known], [own[i] for i in known]
        size = np.array([len(s) for s in self.shingles], np.int64)
        span = 8 << np.ceil(np.log2(np.maximum(size, 8) / 8)).astype(int)
        self.classes = {}
        for width in np.unique(span):
            items = np.flatnonzero(span == width)
            lowest = np.array([[(self.shingles[i] * f).min() for i in items] for f in _FACTORS])
            order = lowest.argsort(axis=1)
            self.classes[int(width)] = np.take_along_axis(lowest, order, 1), items[order]

    def find(self, texts: list[str | None]) -> list[tuple[int, int, float]]:
        """``(text number, item number, containment)`` of every item that a text contains."""
        hashes, offsets = shingles(*word_hashes(texts))
        if not len(hashes) or not self.ids:
            return []
        pairs: set[tuple[int, int]] = set()
        for width, (lowest, items) in self.classes.items():
            blocks = -(-np.diff(offsets) // width)
            text = np.repeat(np.arange(len(blocks)), blocks)
            starts = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * width
            joined = np.flatnonzero(text[:-1] == text[1:])
            for factor, wanted, who in zip(_FACTORS, lowest, items, strict=True):
                least = np.minimum.reduceat(hashes * factor, starts)
                window = least.copy()
                window[joined] = np.minimum(least[joined], least[joined + 1])
                at = np.searchsorted(wanted, window)
                for w in np.flatnonzero(wanted[np.minimum(at, len(wanted) - 1)] == window):
                    for i in range(at[w], np.searchsorted(wanted, window[w], "right")):
                        pairs.add((int(text[w]), int(who[i])))
        found, held = [], {}
        for t, i in sorted(pairs):
            if t not in held:
                held = {t: np.unique(hashes[offsets[t]:offsets[t + 1]])}
            share = np.isin(self.shingles[i], held[t], assume_unique=True).mean()
            if share >= CONTAINMENT:
                found.append((t, i, float(share)))
        return found


def item_indexes(items: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[ItemIndex]:
    """Indexes that together hold every item of at least five words, each of a bounded size.

    Shorter items say too little to be found in a document, and are left out.
    """
    total = items.agg(F.sum(F.length(text))).first()[0] or 0
    parts = -(-total // BLOCK_CHARS)
    part = F.pmod(F.xxhash64(key, text), F.lit(max(1, parts)))
    for i in range(parts):
        rows = items.filter(part == i).select(key, text).toArrow()
        yield ItemIndex(rows.column(0).to_pylist(), rows.column(1).to_pylist())


def _groups(texts: list[str | None]) -> Iterator[range]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= GROUP or i == len(texts) - 1:
            yield range(first, i + 1)
            first, size = i + 1, 0


def find_items(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id",
               text: str = "text") -> DataFrame:
    """``(doc_id, item_id, containment)`` for every document that holds at least 0.8 of an item's shingles.

    Null and empty texts hold nothing.  Repeated documents and items each give a row.
    """
    schema = StructType([docs.schema[doc_key], items.schema[item_key], StructField("containment", DoubleType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items, item_key, text):
        found = found.unionByName(_find(docs.select(doc_key, text), index, schema))
    return found


def _find(docs: DataFrame, index: ItemIndex, schema: StructType) -> DataFrame:
    shared, names = docs.sparkSession.sparkContext.broadcast(index), schema.names

    def run(batches):
        for batch in slices(batches):
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for group in _groups(texts):
                hits = shared.value.find([texts[i] for i in group])
                if hits:
                    text, item, share = zip(*hits, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [keys.take(pa.array([group.start + t for t in text])),
                         pa.array([shared.value.ids[i] for i in item]), pa.array(share)], names=names)

    return docs.mapInArrow(run, schema)


def without_items(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain none of the items, with their columns unchanged."""
    for index in item_indexes(items):
        docs = _clean(docs, index, text)
    return docs


def _clean(docs: DataFrame, index: ItemIndex, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches):
        for batch in slices(batches):
            texts = batch.column(text).to_pylist()
            kept = np.ones(len(texts), bool)
            for group in _groups(texts):
                kept[[group.start + t for t, _, _ in shared.value.find([texts[i] for i in group])]] = False
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
