"""Language identification by interpolated Kneser-Ney character models.

One model per language, over letters and single spaces, is fitted on a bounded
sample of labelled texts; a text gets the language with the lowest cross-entropy
per character.  All labelled texts that no model has seen set the cross-entropy
from which a text counts as written in none of the languages.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from quire.llm import kneser_ney
from quire.llm.columns import slices, with_columns
from quire.llm.sampling import ranked_per_group
from quire.llm.words import blocks, code_points
from quire.session import stored

UNKNOWN = "und"
ORDER = 4
#: The sample: texts per language, and the longest text that is taken.
SAMPLE_TEXTS, SAMPLE_CHARS = 1000, 20_000
#: Share of a language's texts that set its limit; the rest may be mislabelled or garbled.
TYPICAL = 0.95
FIELDS = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                     StructField("rejected", BooleanType())])


@dataclass
class LanguageModel:
    names: list[str]
    characters: kneser_ney.KneserNey | None
    spread: np.ndarray
    limits: np.ndarray

    def losses(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Summed cross-entropy per text and language, and the characters counted."""
        total, size = np.zeros((len(texts), len(self.names))), np.zeros(len(texts), np.int64)
        for numbers, pieces in blocks([t if t and any(map(str.isalpha, t)) else "" for t in texts]):
            tokens, offsets = letters(pieces)
            if not len(tokens):
                continue
            length = np.diff(offsets)
            own = length > 0
            sums = np.add.reduceat(self.characters.score(tokens, offsets), offsets[:-1][own], dtype=np.float64)
            np.subtract.at(total, np.asarray(numbers)[own], sums)
            np.add.at(size, numbers, length)
        return total, size

    def __call__(self, texts: list[str | None]) -> tuple:
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        total, size = self.losses(texts)
        best = total.argmin(axis=1)
        share = 1 / np.exp(total.min(axis=1, keepdims=True) - total).sum(axis=1)
        loss = total[np.arange(len(texts)), best] / np.maximum(size, 1)
        odd = loss - self.spread[best] / np.sqrt(np.maximum(size, 1)) > self.limits[best]
        return ([self.names[b] if n else UNKNOWN for b, n in zip(best, size)], np.where(size > 0, share, 0.0),
                odd | (size == 0))


@cache
def _is_letter() -> np.ndarray:
    kinds = (c.isalpha() or unicodedata.category(c)[0] == "M" for c in map(chr, range(0x110000)))
    return np.fromiter(kinds, bool, 0x110000)


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with one space (32) after each run of them, and where each text's begin."""
    texts = [t.lower() for t in texts]
    points = code_points(" ".join(texts) + " ")
    letter = _is_letter()[points]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.where(letter, points, 32)[kept].astype(np.uint64), np.concatenate([[0], np.cumsum(kept)])[bounds]


def learn(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Fit the models on ``sample_texts`` texts of each language, of at most ``sample_chars`` characters.

    The texts are picked by a hash of their key.  A fifth of them is held back,
    and sets the limits of rejection with all texts that were not picked.  Rows
    whose text or language is null teach nothing.  Without any labelled row the
    model knows no language, and names every text ``und``.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("string").alias("key"), F.col(lang).alias("group"), F.col(text).alias("text"))
    sample = ranked_per_group(rows, sample_texts, sample_chars).select(
        F.col("group").alias("lang"), "text", F.coalesce(F.col("rank") % 5 == 0, F.lit(True)).alias("held"))
    kinds = [f"c{i} long" for i in range(ORDER)]
    counted = sample.filter(~F.col("held")).mapInArrow(_count, ", ".join(["lang string", *kinds, "n long"]))
    table = counted.groupBy("lang", *(k.split()[0] for k in kinds)).agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return LanguageModel([], None, np.empty(0), np.empty(0))
    grams = np.stack([table.column(i + 1).to_numpy() for i in range(ORDER)], axis=1).astype(np.uint64)
    names, column = np.unique(table.column("lang").to_numpy(), return_inverse=True)
    distinct, row = np.unique(grams, axis=0, return_inverse=True)
    counts = np.zeros((len(distinct), len(names)))
    np.add.at(counts, (row, column), table.column("n").to_numpy())
    model = LanguageModel(names.tolist(), kneser_ney.fit(distinct, counts, len(np.unique(grams[:, -1])) + 1000),
                          np.zeros(len(names)), np.full(len(names), np.inf))
    return _calibrated(model, sample.filter("held"))


def _count(batches):
    """Character n-grams of each batch with their counts."""
    for batch in batches:
        langs, texts = np.array(batch.column("lang").to_pylist(), object), batch.column("text").to_pylist()
        for lang in set(langs):
            tokens, offsets = letters([t for t, own in zip(texts, langs == lang) if own])
            distinct, counts = kneser_ney.count(tokens, offsets, ORDER)
            columns = [pa.array(c.astype(np.int64)) for c in distinct.T]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts)), *columns, pa.array(counts)],
                                             names=["lang", *(f"c{i}" for i in range(ORDER)), "n"])


def _calibrated(model: LanguageModel, held: DataFrame) -> LanguageModel:
    """Set each language's limit above the cross-entropy of nearly all of its own unseen texts.

    Short texts stray further from the mean, so a share that shrinks with the
    root of the length is taken off a text's cross-entropy first.
    """
    shared = held.sparkSession.sparkContext.broadcast(model)
    fields = "lang string, size long, loss double"

    def measure(batches):
        for batch in slices(batches):
            total, size = shared.value.losses(batch.column("text").to_pylist())
            own = [shared.value.names.index(x) if x in shared.value.names else 0 for x in batch.column("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(size), pa.array(total[np.arange(len(own)), own])],
                                             names=["lang", "size", "loss"])

    seen = stored(held.select("lang", "text").mapInArrow(measure, fields).filter("size > 0").withColumn("loss", F.expr("loss / size")), "losses")
    middle = seen.groupBy("lang").agg(F.percentile_approx("loss", 0.5).alias("middle"))
    spread = seen.join(F.broadcast(middle), "lang").groupBy("lang").agg(
        (5 * (F.percentile_approx(F.expr("abs(loss - middle) * sqrt(size)"), 0.5) + 0.5)).alias("spread"))
    limits = seen.join(F.broadcast(spread), "lang").groupBy("lang", "spread").agg(
        (F.percentile_approx(F.expr("loss - spread / sqrt(size)"), TYPICAL) + 0.5).alias("limit"))
    for row in limits.collect():
        if row["lang"] in model.names:
            i = model.names.index(row["lang"])
            model.spread[i], model.limits[i] = row["spread"], row["limit"]
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share of the likelihood of all languages) and ``rejected``.

    Of equally likely languages the first by name is given.
    A null text or one without a letter gets ``und``, score 0, and is rejected.
    Other texts always get a learned language; ``rejected`` marks those that
    are too unlikely in all of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_columns(docs, (text,), FIELDS, lambda texts: shared.value(texts), drop)
