"""Quality scores learned from preferences: which of two documents is the better one.

A Bradley-Terry model gives every text a strength, a weighted sum of its features, such
that the better text of a pair wins with probability sigmoid(difference of strengths).
The weights minimise the logistic loss over feature differences of pairs of a good and a
poor labelled text.  All labelled texts are dealt out into blocks, and each block pairs all its
good texts with all its poor ones; every step of the fit is a sum over the blocks.  A text is accepted when its strength lies above the quantile of the
labelled strengths that matches the share of poor labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm import wordhash
from sentiflow.llm.stored import stored
from sentiflow.operators.joins import broadcast_if_small
from sentiflow.operators.ranking import rank_rows

BLOCK = 250             # texts of the more frequent label in a block
OPPONENTS = 20          # texts of the other label in a block, at least; rare ones are in several
ACCEPT = 0.7            # the score at which a text counts as good

LOWER = list(range(ord("a"), ord("z") + 1))
UPPER = list(range(ord("A"), ord("Z") + 1))
DIGITS = list(range(ord("0"), ord("9") + 1))
WHITE = list(wordhash.WHITE_SPACE)
PROSE_MARKS = list(b".,;:'\"-()?")
SYMBOLS = sorted(set(range(33, 127)) - set(LOWER + UPPER + DIGITS + PROSE_MARKS))


def text_features(text: bytes | None) -> np.ndarray:
    """Features of one whole text, each about 0 to 1; a null text counts as empty."""
    text = text or b""
    n = len(text) or 1
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = text.split(b"\n")
    n_words = len(words) or 1
    letters = counts[LOWER].sum() + counts[UPPER].sum() + counts[128:].sum() or 1
    distinct = len(set(words)) / n_words
    repeated = sum(a == b for a, b in zip(words, words[1:])) / n_words
    shares = np.array([counts[UPPER].sum() / letters, counts[DIGITS].sum() / n,
                       counts[SYMBOLS].sum() / n, counts[ord("|")] / n, counts[WHITE].sum() / n,
                       counts[PROSE_MARKS].sum() / n, repeated, 1 - len(set(lines)) / len(lines)])
    length = np.log1p(len(words)) / 10
    # Share of distinct words falls with length by itself (Heaps' law), so it is taken as a power.
    spread = np.log(max(distinct, 1e-6)) / np.log(n_words + 1)
    return np.concatenate([shares, np.sqrt(shares), [
        length, length ** 2, spread, distinct, min(n / n_words, 50) / 50,
        float(not words), float(len(words) < 5), float(len(words) < 20)]])


@dataclass
class QualityModel:
    """Standardised features, their weights, and the strength above which a text is good."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; `ACCEPT` at the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.strengths(features) - self.threshold, -30, 30)
                               - np.log(ACCEPT / (1 - ACCEPT))))


Measure = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _without_pairs() -> QualityModel:
    n = len(text_features(None))
    return QualityModel(np.zeros(n), np.ones(n), np.zeros(n), 0.0)


def _moments(features: np.ndarray, good: np.ndarray, own: np.ndarray) -> np.ndarray:
    x = features[own]
    return np.stack([np.full(x.shape[1], len(x)), x.sum(axis=0), (x ** 2).sum(axis=0)])


def _slopes(model: QualityModel) -> Measure:
    """Sums over all pairs of a block: their number, the slope of the loss and its curvature."""
    def measure(features: np.ndarray, good: np.ndarray, own: np.ndarray) -> np.ndarray:
        x = (features - model.mean) / model.scale
        better, worse = x[good], x[~good]
        margin = (better @ model.weights)[:, None] - worse @ model.weights
        lose = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
        doubt = lose * (1 - lose)
        across = better.T @ doubt @ worse
        bend = (better.T * doubt.sum(axis=1)) @ better + (worse.T * doubt.sum(axis=0)) @ worse - across - across.T
        slope = lose.sum(axis=1) @ better - lose.sum(axis=0) @ worse
        return np.vstack([np.full(len(slope), lose.size), slope, bend])
    return measure


def _fit_weights(total: Callable[[Measure], np.ndarray], ridge: float = 1e-3) -> QualityModel:
    """Fit the weights by Newton steps; `total` sums a measure over all blocks.

    Labels of one kind only give no pairs: every text then has the same score.
    """
    n, sums, squares = total(_moments)
    mean = sums / n
    model = QualityModel(mean, np.sqrt(np.maximum(squares / n - mean ** 2, 0)) + 1e-6, np.zeros(len(mean)), 0.0)
    for _ in range(25):
        pairs, slope, *bend = total(_slopes(model))
        if not pairs[0]:
            break
        step = np.linalg.solve(np.array(bend) / pairs[0] + ridge * np.eye(len(mean)),
                               slope / pairs[0] - ridge * model.weights)
        model.weights = model.weights + step * min(1, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return model


def fit_pairs(features: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit on the features of a few labelled texts, as one block."""
    if not len(features):
        return _without_pairs()
    model = _fit_weights(lambda measure: measure(features, good, np.ones(len(good), bool)))
    model.threshold = float(np.quantile(model.strengths(features), (~good).mean()))
    return model


def _featurise(docs: DataFrame) -> DataFrame:
    """doc_id, features of all texts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "features"])
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(read, "doc_id long, features array<double>"))


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, features, quality of the labelled texts.

    Features are taken where the texts are, so that only these, a tenth of the size, are shuffled.
    """
    marked = (labels.where("quality in (0, 1)")
              .select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).distinct())
    return _featurise(docs).join(broadcast_if_small(marked), "doc_id")


def _blocks(rows: DataFrame, good: int, poor: int) -> DataFrame:
    """The labelled rows in blocks: good, own (false for further copies of a rare label's texts), features."""
    blocks = -(-max(good, poor) // BLOCK)
    copies = min(blocks, max(1, -(-OPPONENTS * blocks // max(1, min(good, poor)))))
    copied = F.when(F.col("quality") == int(good <= poor), F.lit(copies)).otherwise(F.lit(1))
    # Copies go to blocks at equal distances, so no block gets a text twice.
    block = F.pmod(F.xxhash64("doc_id") % blocks + F.col("copy") * (blocks // copies), F.lit(blocks))
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(0), copied - 1))).groupBy(block.alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("quality", "copy", "features"))).alias("texts"))
            .select(F.transform("texts", lambda t: t["quality"] == 1).alias("good"),
                    F.transform("texts", lambda t: t["copy"] == 0).alias("own"),
                    F.flatten("texts.features").alias("features")))


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """features, good, own of each block."""
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("features", "good", "own"))):
            features, good, own = (cell.values.to_numpy(zero_copy_only=False) for cell in row)
            yield [features.reshape(len(good), -1), good, own]


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all of `labels` (doc_id, quality 0 or 1)."""
    rows = stored(labelled_features(docs, labels), "labelled-features")
    kinds = {r.quality: r["count"] for r in rows.groupBy("quality").count().collect()}
    good, poor = kinds.get(1, 0), kinds.get(0, 0)
    if not good + poor:
        return _without_pairs()
    blocks = stored(_blocks(rows, good, poor), "labelled-blocks")

    def total(measure: Measure) -> np.ndarray:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = sum(measure(*block) for block in _arrays(batches))
            if np.ndim(sums):
                yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.float64()))], ["sums"])
        found = blocks.mapInArrow(read, "sums array<double>").collect()
        return np.sum([r.sums for r in found], axis=0).reshape(-1, len(text_features(None)))

    model = _fit_weights(total)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, _, own in _arrays(batches):
            yield pa.RecordBatch.from_arrays([pa.array(model.strengths(features[own]))], ["strength"])

    # The quantile between the two strengths that as many texts lie below as are labelled poor.
    place = (good + poor - 1) * poor / (good + poor) + 1
    ranked = rank_rows(blocks.mapInArrow(strengths, "strength double"), [F.col("strength")])
    near = {r.rank: r.strength for r in ranked.where(F.col("rank").isin(int(place), int(place) + 1)).collect()}
    low = near[int(place)]
    model.threshold = low + place % 1 * (near.get(int(place) + 1, low) - low)
    return model


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, predicted): scores of all texts, null and empty ones included."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores = model.scores(np.array([text_features(t) for t in texts])) if texts else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores),
                 pa.array((scores >= ACCEPT).astype(np.int32))], ["doc_id", "score", "predicted"])
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(score, "doc_id long, score double, predicted int"))
