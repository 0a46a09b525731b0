"""Word2Vec for vocabularies that should not lie on one machine.

MLlib's Word2Vec keeps every term and its path in a tree on Spark's driver and sends them to
all tasks.  Here messages are dealt out by their content into parts of bounded size.  Each
task learns skip-gram vectors of the terms of its part, with negative sampling in place of
the tree, and a term's vectors from all parts are averaged, as MLlib does with several
partitions.  Start values come from a hash of the term, so they are the same in every part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .features import BIGRAMS, WORDS, message_terms

PART_ROWS = 50_000     # messages that one task learns from
BATCH = 2048            # pairs of neighbours between two updates of the vectors
NOISE, DRAWN = 5, 16   # weight of the terms drawn as noise for each pair, and how many a batch shares
RATE = 0.05

TERMS = {WORDS: "filtered", BIGRAMS: "ngrams"}


def _terms(messages: DataFrame) -> DataFrame:
    """kind, term: every use of a term."""
    words, bigrams = [messages.select(F.lit(kind).alias("kind"), F.explode(c).alias("term"))
                      for kind, c in TERMS.items()]
    return words.union(bigrams)


def term_counts(messages: DataFrame, min_count: int = 0) -> DataFrame:
    """kind, term, uses of the terms that occur at least `min_count` times."""
    return (_terms(messages).groupBy("kind", "term").agg(F.count(F.lit(1)).alias("uses"))
            .where(F.col("uses") >= min_count))


def largest_vocabulary(df: DataFrame, min_count: int = 0) -> int:
    """About how many distinct words or bigrams `sentences` has, whichever are more; exact for a `min_count` above 1."""
    terms = message_terms(df)
    if min_count > 1:
        sizes = term_counts(terms, min_count).groupBy("kind").count()
    else:   # estimated, as that needs no shuffle of the terms
        sizes = _terms(terms).groupBy("kind").agg(F.approx_count_distinct("term").alias("count"))
    return max((r["count"] for r in sizes.collect()), default=0)


def _frequent_only(messages: DataFrame, min_count: int) -> DataFrame:
    """`messages` (filtered, ngrams, deal) without the terms that occur fewer than `min_count` times."""
    messages = stored(messages.withColumn("at", F.monotonically_increasing_id()), "message-terms")
    frequent = term_counts(messages, min_count).drop("uses")
    terms = [messages.select("deal", "at", F.lit(kind).alias("kind"), F.posexplode(c).alias("place", "term"))
             for kind, c in TERMS.items()]

    def left(kind: str):
        found = F.collect_list(F.when(F.col("kind") == kind, F.struct("place", "term")))
        return F.array_sort(found)["term"].alias(TERMS[kind])

    return (terms[0].union(terms[1]).join(frequent, ["kind", "term"])
            .groupBy("deal", "at").agg(*[left(kind) for kind in TERMS]).drop("at"))


def _start(terms: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Small numbers around 0 from a hash of each term."""
    keys = pd.util.hash_array(terms, categorize=False)[:, None] + np.arange(1, size + 1, dtype=np.uint64) * np.uint64(seed)
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((keys >> np.uint64(11)) / 2.0 ** 53 - 0.5) / size


def _neighbours(message: np.ndarray, window: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Places of terms and of their neighbours, at most a random part of the window away, in random order."""
    reach = rng.integers(1, window + 1, len(message))
    centres, others = [], []
    for k in range(1, window + 1):
        same = message[:-k] == message[k:]
        ahead, behind = np.flatnonzero(same & (reach[:-k] >= k)), np.flatnonzero(same & (reach[k:] >= k))
        centres += [ahead, behind + k]
        others += [ahead + k, behind]
    order = rng.permutation(sum(map(len, centres)))
    return np.concatenate(centres)[order], np.concatenate(others)[order]


def _move(vectors: np.ndarray, squares: np.ndarray, at: np.ndarray, slopes: np.ndarray) -> None:
    """Add the slopes of each term to its vector, in steps that shrink as the term is seen more often."""
    rows, place = np.unique(at, return_inverse=True)
    total = np.stack([np.bincount(place, s) for s in slopes.T], axis=1)
    squares[rows] += total ** 2
    vectors[rows] += RATE * total / np.sqrt(squares[rows] + 1e-8)


def learn(messages: pa.ListArray, size: int, window: int, seed: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of the messages, how often each occurs, and their vectors."""
    coded = messages.flatten().dictionary_encode()
    ids, terms = coded.indices.to_numpy(), coded.dictionary
    uses = np.bincount(ids, minlength=len(terms))
    vectors = _start(np.array(terms.to_pylist(), dtype=object), size, seed)
    if not len(ids):
        return terms, uses, vectors
    contexts, squares, context_squares = (np.zeros_like(vectors) for _ in range(3))
    rng = np.random.default_rng(seed)
    message = np.repeat(np.arange(len(messages)), pc.list_value_length(messages).to_numpy())
    centres, others = _neighbours(message, window, rng)
    odds = np.cumsum(uses ** 0.75)
    for i in range(0, len(centres), BATCH):
        term, near = ids[others[i:i + BATCH]], ids[centres[i:i + BATCH]]
        noise = np.searchsorted(odds, rng.random(DRAWN) * odds[-1])
        v, c, n = vectors[term], contexts[near], contexts[noise]
        missed = 1 / (1 + np.exp((v * c).sum(axis=1, keepdims=True)))
        mistaken = NOISE / DRAWN / (1 + np.exp(-v @ n.T))
        _move(vectors, squares, term, missed * c - mistaken @ n)
        _move(contexts, context_squares, np.concatenate([near, noise]),
              np.concatenate([missed * v, -mistaken.T @ v]))
    return terms, uses, vectors


def skipgram_vectors(df: DataFrame, sizes: dict[str, int], min_count: int = 0, window: int = 5,
                     seed: int = 42) -> DataFrame:
    """kind, term, v of every word and bigram in `sentences` that occurs at least `min_count` times."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        for kind, column in TERMS.items() if part else ():
            terms, uses, vectors = learn(part[column].combine_chunks(), sizes[kind], window, seed)
            for i in range(0, len(terms), 10_000):
                some = vectors[i:i + 10_000].astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kind] * len(some)), terms[i:i + 10_000], pa.array(uses[i:i + 10_000]),
                     pa.array(list(some), pa.list_(pa.float32()))], ["kind", "term", "uses", "v"])

    parts = max(1, -(-df.count() // PART_ROWS))
    messages = message_terms(df.withColumn("deal", F.xxhash64(*df.columns))).select(*TERMS.values(), "deal")
    if min_count > 1:
        messages = _frequent_only(messages, min_count)
    learned = (messages.repartition(parts, "deal").sortWithinPartitions("deal").select(*TERMS.values())
               .mapInArrow(read, "kind string, term string, uses long, v array<float>"))
    means = [F.sum(F.get("v", F.lit(k)).cast("double") * F.col("uses")) / F.sum("uses") for k in range(max(sizes.values()))]
    # Rounded to floats, so that the order in which parts are added up doesn't show.
    mean = F.filter(F.array(*means), lambda x: x.isNotNull()).cast("array<float>").cast("array<double>")
    return learned.groupBy("kind", "term").agg(mean.alias("v"))
