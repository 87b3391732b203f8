"""Topics of the article corpus, fitted on the cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.matching import portions
from quire.operators.search import WordIndex
from quire.session import stored

TOPICS, PASSES, NAMING_WORDS = 10, 40, 10
#: Words that topics are made of: the most widespread ones among those in at least two and at most half of all articles.
VOCABULARY, WIDESPREAD = 20_000, 0.5
#: Each pass moves the topics by ``(OFFSET + pass) ** -DECAY`` of the way to what the articles say.
OFFSET, DECAY = 1.0, 0.51
#: Articles that are worth a task, and word counts that it works on at once.
ARTICLES, ENTRIES = 500, 50_000
#: The mixture of an article is settled if no share moves by more, while topics are fitted and for the result, or after so many rounds.
ROUGHLY, FINELY, ROUNDS = 1e-3, 1e-5, 100
TINY = np.float32(1e-30)


def article_vectors(index: WordIndex, vocabulary: int = VOCABULARY) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, at, n)`` with every article's word counts ``n``, and the ``(word, at)`` they stand for."""
    most = index.documents.agg((F.count("*") * WIDESPREAD).alias("most")).scalar()
    picked = index.words.filter((F.col("df") >= 2) & (F.col("df") <= most)).orderBy(F.desc("df"), "token").limit(vocabulary)
    words = stored(picked.select(F.col("token").alias("word"), (F.expr("row_number() OVER (ORDER BY df DESC, token)") - 1).alias("at")), "topic-words")
    counts = index.postings.join(words, index.postings.token == words.word).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("at", "n"))).alias("entries"))
    return counts.select("doc_id", F.col("entries.at").alias("at"), F.col("entries.n").cast("array<float>").alias("n")), words


def article_topics(index: WordIndex, topics: int = TOPICS, passes: int = PASSES, seed: int = 1, vocabulary: int = VOCABULARY) -> DataFrame:
    """``(doc_id, topic, share, words)``: how much of each article belongs to each topic.

    A topic is a distribution over words, named by its ``NAMING_WORDS`` most
    likely ones; an article mixes topics, and its shares sum to 1 (latent
    Dirichlet allocation, fitted by variational Bayes).  Every pass reads all
    articles, so the same corpus gives the same topics, up to the order in which
    tasks are added up.  Articles without a word of the vocabulary have no rows.
    The model held by the driver has ``topics`` times ``vocabulary`` numbers.
    """
    vectors, words = article_vectors(index, vocabulary)
    context = vectors.sparkSession.sparkContext
    # Small in bytes but slow to work on: as many parts as the cluster has use for.
    parts = min(3 * context.defaultParallelism, 1 + index.documents.count() // ARTICLES)
    vectors = stored(vectors.repartition(parts, "doc_id").sortWithinPartitions("doc_id"), "topic-vectors")
    if vectors.isEmpty():
        return vectors.select("doc_id", F.lit(0).alias("topic"), F.lit(0.0).alias("share"), F.lit("").alias("words"))
    weights = np.random.default_rng(seed).gamma(100, 0.01, (words.count(), topics))
    sums = [F.sum(F.col("sums")[k]).alias(f"t{k}") for k in range(topics)]
    for step in range(1, passes + 1):
        shared = context.broadcast(_likely(weights))
        found = vectors.mapInArrow(_word_sums(shared), "at int, sums array<float>").groupBy("at").agg(*sums).toArrow()
        fresh = np.full_like(weights, 1 / topics)
        fresh[found["at"].to_numpy()] += np.stack([found[f"t{k}"].to_numpy() for k in range(topics)], axis=1)
        weights += (OFFSET + step) ** -DECAY * (fresh - weights)
        shared.unpersist()
    best = np.argsort(-weights / weights.sum(axis=0), axis=0, kind="stable")[:NAMING_WORDS]
    places = [(k, place, int(at)) for place, row in enumerate(best) for k, at in enumerate(row)]
    named = vectors.sparkSession.createDataFrame(places, "topic int, place int, at int").join(words, "at")
    named = named.groupBy("topic").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("words"))
    mixed = vectors.mapInArrow(_article_shares(context.broadcast(_likely(weights))), "doc_id long, shares array<double>")
    shares = mixed.select("doc_id", F.posexplode("shares").alias("topic", "share"))
    return shares.join(F.broadcast(named), "topic").select("doc_id", "topic", "share", "words")


def _likely(weights: np.ndarray) -> np.ndarray:
    """How strongly each word speaks for each topic."""
    return (_exp_digamma(weights) / _exp_digamma(weights.sum(axis=0))).astype(np.float32)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """``exp(digamma(x))`` for positive ``x``: six steps up, then the asymptotic series."""
    below = sum(1 / (x + i) for i in range(6))
    y = 1 / (x + 6) ** 2
    return (x + 6) * np.exp(-0.5 / (x + 6) - y * (1 / 12 - y * (1 / 120 - y / 252)) - below)


def _mixtures(likely: np.ndarray, n: np.ndarray, settled: float) -> tuple[np.ndarray, np.ndarray]:
    """Topic weights ``[articles, topics]``, and how much of every word count ``n [articles, words]`` falls to each topic."""
    topics, totals = likely.shape[2], n.sum(axis=1)
    weights = np.repeat((totals / topics + 1 / topics)[:, None], topics, axis=1).astype(np.float64)
    moving, own, counts = np.arange(len(n)), likely, n
    for _ in range(ROUNDS):
        theta = _exp_digamma(weights[moving]).astype(np.float32)
        per_word = counts / (np.matmul(own, theta[:, :, None])[:, :, 0] + TINY)
        new = theta * np.matmul(per_word[:, None, :], own)[:, 0] + 1 / topics
        still = np.abs(new - weights[moving]).max(axis=1) > settled * totals[moving]
        weights[moving] = new
        if not still.any():
            break
        if still.mean() < 0.8:
            moving, own, counts = moving[still], own[still], counts[still]
    held = _exp_digamma(weights).astype(np.float32)[:, None, :] * likely
    return weights, held * (n / (held.sum(axis=2) + TINY))[:, :, None]


def _articles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, words and counts of some articles of about the same size at a time; shorter ones are filled up with counts of zero."""
    for batch in batches:
        lengths = batch["at"].value_lengths().to_numpy()
        order = np.argsort(lengths, kind="stable")
        for part in portions(lengths[order], ENTRIES):
            some, sizes = batch.take(pa.array(order[part])), lengths[order[part]]
            filled = np.arange(sizes.max()) < sizes[:, None]
            at, n = np.zeros(filled.shape, np.int32), np.zeros(filled.shape, np.float32)
            at[filled], n[filled] = some["at"].flatten().to_numpy(), some["n"].flatten().to_numpy()
            yield some["doc_id"], at, n


def _word_sums(shared):
    def run(batches):
        sums = np.zeros(shared.value.shape)
        for _, at, n in _articles(batches):
            _, held = _mixtures(shared.value[at], n, ROUGHLY)
            for k in range(sums.shape[1]):
                sums[:, k] += np.bincount(at.ravel(), held[:, :, k].ravel(), len(sums))
        at = np.flatnonzero(sums.any(axis=1))
        flat = pa.array(sums[at].astype(np.float32).ravel())
        offsets = pa.array(np.arange(len(at) + 1, dtype=np.int32) * sums.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.ListArray.from_arrays(offsets, flat)], names=["at", "sums"])
    return run


def _article_shares(shared):
    def run(batches):
        for ids, at, n in _articles(batches):
            weights, _ = _mixtures(shared.value[at], n, FINELY)
            shares = weights / weights.sum(axis=1, keepdims=True)
            offsets = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * shares.shape[1])
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, pa.array(shares.ravel()))], names=["doc_id", "shares"])
    return run
