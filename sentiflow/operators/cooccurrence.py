"""Embeddings from co-occurrence counts, for vocabularies that no single machine can hold.

Terms that have the same neighbours get the same vector.  The matrix of counts (terms by
neighbours), scaled by how many neighbours both sides have, is factorised by subspace
iteration: each round multiplies it with a narrow matrix, by joining the messages' terms with
its rows and adding up those of neighbours, and makes the columns orthonormal.  Only a matrix as small as the vectors are long reaches the
driver.  Start values come from a hash of the terms, so the vectors depend neither on the
order of the rows nor on the number of tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .features import BIGRAMS, WORDS, VectorTable, message_terms

WINDOW = 5       # a term's neighbours are at most so many places away
ROUNDS = 3
FLAT = 1e-8      # directions with less than this share of the largest one's weight are left out


def neighbour_counts(messages: DataFrame, terms: str) -> DataFrame:
    """term, neighbour, n: how often two terms are at most `WINDOW` places apart.

    `messages` has the array column `terms` and `copies`, the number of equal messages.
    """
    length = F.size(terms)
    ahead = [F.arrays_zip(F.slice(terms, 1, F.greatest(length - k, F.lit(0))).alias("a"),
                          F.slice(terms, 1 + k, F.greatest(length - k, F.lit(0))).alias("b"))
             for k in range(1, WINDOW + 1)]
    pairs = (messages.select("copies", F.explode(F.flatten(F.array(*ahead))).alias("pair"))
             .groupBy(F.least("pair.a", "pair.b").alias("one"), F.greatest("pair.a", "pair.b").alias("two"))
             .agg(F.sum("copies").alias("n")))
    both = F.array(F.struct(F.col("one").alias("term"), F.col("two").alias("neighbour")),
                   F.struct(F.col("two").alias("term"), F.col("one").alias("neighbour")))
    # A term next to itself has itself as a neighbour twice: once from either place.
    return (pairs.select(F.explode(both).alias("at"), "n").groupBy("at.term", "at.neighbour")
            .agg(F.sum("n").cast("double").alias("n")))


def places(messages: DataFrame, terms: str) -> DataFrame:
    """message, place, term, copies, near: every term of every message, and how many neighbours it has there.

    `messages` has the array column `terms` and `copies`, the number of equal messages.
    """
    after = F.col("length") - 1 - F.col("place")
    return (messages.withColumn("message", F.monotonically_increasing_id())
            .select("message", "copies", F.size(terms).alias("length"), F.posexplode(terms).alias("place", "term"))
            .select("message", "place", "term", "copies",
                    (F.least("place", F.lit(WINDOW)) + F.least(after, F.lit(WINDOW))).alias("near")))


def _start(term: str, size: int) -> Column:
    """Numbers between -1 and 1 from a hash of the term."""
    return F.array(*[F.xxhash64(term, F.lit(k)) / F.lit(float(1 << 63)) for k in range(size)])


def _multiplied(found: DataFrame, narrow: DataFrame, size: int) -> DataFrame:
    """term, root, v: the scaled matrix of counts times `narrow` (term, root, v).

    The matrix is never built: a term's row times `narrow` is the sum of its neighbours' vectors
    over all places (`found`).  So what is shuffled grows with the text, not with its pairs.
    """
    scaled = narrow.select("term", "root", *[(F.col("v")[k] / F.col("root")).alias(f"v{k}") for k in range(size)])
    order = Window.partitionBy("message").orderBy("place")
    before, after = order.rangeBetween(-WINDOW, -1), order.rangeBetween(1, WINDOW)
    near = [sum(F.coalesce(F.sum(f"v{k}").over(side), F.lit(0.0)) for side in (before, after)).alias(f"v{k}")
            for k in range(size)]
    sums = [F.sum(F.col("copies") * F.col(f"v{k}")) / F.col("root") for k in range(size)]
    return (found.where("near > 0").drop("near").join(scaled, "term").select("term", "root", "copies", *near)
            .groupBy("term", "root").agg(F.array(*sums).alias("v")))


def _orthonormal(narrow: DataFrame, size: int) -> DataFrame:
    """`narrow` with orthonormal columns that span the same space (columns of zeros where it is smaller)."""
    cells = [F.sum(F.col("v")[i] * F.col("v")[j]) for i in range(size) for j in range(size)]
    gram = np.array([c or 0.0 for c in narrow.agg(*cells).first()]).reshape(size, size)
    weights, directions = np.linalg.eigh(gram)
    kept = weights > FLAT * max(weights.max(), 1e-300)
    root = np.where(kept, 1 / np.sqrt(np.where(kept, weights, 1.0)), 0.0)
    turn = (directions * root) @ directions.T   # the symmetric root: no sign is left to choose
    rows = [sum(F.col("v")[i] * float(turn[i, k]) for i in range(size)) for k in range(size)]
    return narrow.select("term", "root", F.array(*rows).alias("v"))


def embed(found: DataFrame, size: int) -> DataFrame:
    """term, v: a vector of `size` numbers for every term that has neighbours in `found` (see `places`).

    The vector is the mean of its neighbours' coordinates, so it tells which neighbours a
    term has rather than how many.  Totals are raised by their average: otherwise a few rare
    terms that only ever meet each other would take up all directions.
    """
    totals = stored(found.where("near > 0").groupBy("term")
                    .agg(F.sum(F.col("copies") * F.col("near")).cast("double").alias("total")), "term-totals")
    average, n_terms = totals.agg(F.coalesce(F.avg("total"), F.lit(1.0)), F.count(F.lit(1))).first()
    narrow = totals.select("term", F.sqrt(F.col("total") + average).alias("root"), _start("term", size).alias("v"))
    for _ in range(ROUNDS):
        narrow = _orthonormal(stored(_multiplied(found, narrow, size), "vectors"), size)
    scale = F.lit((average * n_terms) ** 0.5) / F.col("root")
    return _multiplied(found, narrow, size).select("term", F.transform("v", lambda x: x * scale).alias("v"))


def cooccurrence_vectors(df: DataFrame, word_size: int = 3, bigram_size: int = 6) -> DataFrame:
    """kind, term, occurrences, v of every word and bigram of the messages in `sentences`.

    Terms without neighbours have zeros.  Null and empty messages have no terms.
    """
    # Equal messages are counted once, however many there are.
    messages = stored(message_terms(df.groupBy("sentences").agg(F.count(F.lit(1)).alias("copies")))
                       .select("filtered", "ngrams", "copies"), "message-terms")
    tables = []
    for kind, terms, size in ((WORDS, "filtered", word_size), (BIGRAMS, "ngrams", bigram_size)):
        seen = (messages.select(F.explode(terms).alias("term"), "copies").groupBy("term")
                .agg(F.sum("copies").alias("occurrences")))
        vectors = embed(places(messages, terms), size)
        tables.append(seen.join(vectors, "term", "left").select(
            F.lit(kind).alias("kind"), "term", "occurrences",
            F.coalesce("v", F.array(*[F.lit(0.0)] * size)).alias("v")))
    return tables[0].union(tables[1])


def fit_vector_table(scalers, df: DataFrame, keep: list[str]) -> tuple[VectorTable, DataFrame]:
    """A feature model with these embeddings, and the features of `df`; `scalers` are the unfitted ones of both kinds."""
    vectors = stored(cooccurrence_vectors(df).select("kind", "term", "v"), "embeddings")
    return VectorTable.fit(vectors, scalers, df, keep)
