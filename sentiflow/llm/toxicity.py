"""Toxicity scores from a lexicon that also catches misspelled terms, read in context.

The lexicon holds whole words and stems (a stem matches every word that begins with it).
Its terms are kept in a trie.  A word is looked up by walking the trie together with the
Levenshtein automaton of the word, which follows only those branches that can still end
within one edit.  Each match is read in its context: a term in quotation marks or next to
a reporting word is being quoted, a term near "you" is aimed at somebody.

The lexicon is learned from labelled documents, on top of a few seed words, and so are the
weights of plain and quoted matches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.stored import stored
from sentiflow.operators.joins import broadcast_if_small

REJECT = 0.5
SEED_WORDS = ("idiot", "idiotic", "moron", "stupid", "scum", "loser", "pathetic", "worthless",
              "disgusting", "imbecile", "dumb")
REPORTING = {"said", "says", "called", "calling", "quote", "quoted", "wrote", "word", "term", "slur"}
ADDRESSING = {"you", "your", "you're", "u", "ur"}
# Words one edit away from a seed word that no clean document needs to show.
ORDINARY = frozenset("idiom boron moro lose loses closer loner laser lover lower poser "
                     "sum scam scud cum dump numb dub dum".split())
QUOTES = "\"'“”‘’«»„`"
MARKS = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])) + QUOTES
WINDOW = 4              # words on each side that make up a match's context
STEM_LENGTHS = range(3, 9)
LEAST_TEXTS = 4         # toxic documents that a learned term must occur in
PURITY = 0.8            # share of a term's documents that must be toxic
SURPRISE = 14           # a term passes by chance once in about e^14 trials
VARIETY = 0.2           # least contexts per toxic document; passages copied around have few
MAX_LABELLED = 50_000   # labelled texts that the weights are fitted on, chosen by a hash
# Weights (bias, plain matches, quoted matches) before any label is seen.
PRIOR = np.array([-2.5, 5.0, 1.0])


class Automaton:
    """Levenshtein automaton of a word: which strings lie within `edits` edits of it.

    A state is a tuple of (characters of the word used, edits made) pairs.
    """

    def __init__(self, word: str, edits: int):
        self.word, self.edits = word, edits

    def start(self) -> tuple[tuple[int, int], ...]:
        return self._skipping({0: 0})

    def _skipping(self, state: dict[int, int]) -> tuple[tuple[int, int], ...]:
        """Add what is reached by leaving out characters of the word."""
        for at in sorted(state):
            used, made = at, state[at]
            while made < self.edits and used < len(self.word):
                used, made = used + 1, made + 1
                if state.get(used, self.edits + 1) > made:
                    state[used] = made
        return tuple(sorted(state.items()))

    def step(self, state: tuple[tuple[int, int], ...], char: str) -> tuple[tuple[int, int], ...]:
        after: dict[int, int] = {}
        for used, made in state:
            moves = [(used, made + 1)]
            if used < len(self.word):
                moves.append((used + 1, made + (self.word[used] != char)))
            for place, cost in moves:
                if cost <= self.edits and after.get(place, self.edits + 1) > cost:
                    after[place] = cost
        return self._skipping(after)

    def distance(self, state: tuple[tuple[int, int], ...]) -> int | None:
        """Edits made when the word ends in `state`, None if it can't."""
        return dict(state).get(len(self.word))


@dataclass
class Lexicon:
    """Whole words and stems in a trie, with the beginnings and ends that a match must have.

    `ordinary` words are one edit away from a term, but words of their own.
    """
    words: set[str]
    stems: set[str]
    ordinary: set[str] | frozenset[str] = ORDINARY
    trie: dict = field(default_factory=dict)

    def __post_init__(self):
        for term in self.words:
            node = self.trie
            for char in term:
                node = node.setdefault(char, {})
            node[""] = {}
        # One edit leaves the first or the last half of a term as it is.
        self.starts = {(len(w), w[:len(w) // 2]) for w in self.words}
        self.ends = {(len(w), w[len(w) - len(w) // 2:]) for w in self.words}
        self.stem_lengths = sorted({len(s) for s in self.stems})

    def match(self, word: str) -> float:
        """1 for a term or a word with a listed stem, 0.8 for a misspelled term, else 0."""
        if word in self.words or any(word[:n] in self.stems for n in self.stem_lengths):
            return 1.0
        return 0.8 if word not in self.ordinary and self.misspelled(word) else 0.0

    def misspelled(self, word: str) -> bool:
        """Whether a term is at most one edit away."""
        if not any((n, word[:n // 2]) in self.starts or (n, word[len(word) - n // 2:]) in self.ends
                   for n in range(max(1, len(word) - 1), len(word) + 2)):
            return False
        automaton = Automaton(word, 1)
        branches = [(self.trie, automaton.start())]
        while branches:
            node, state = branches.pop()
            if "" in node and automaton.distance(state) is not None:
                return True
            for char, below in node.items():
                if char and (after := automaton.step(state, char)):
                    branches.append((below, after))
        return False


def bare_words(text: str | None) -> set[str]:
    """Distinct lower-case words of a text without the marks around them."""
    return {w.strip(MARKS) for w in set((text or "").lower().split())} - {""}


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, toxic, clean): documents of each kind that hold a word, from `docs` (text, toxic).

    Counts are added up within each task before they are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update(bare_words(text))
            words = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([counts[1][t] for t in words], pa.int64()),
                 pa.array([counts[0][t] for t in words], pa.int64())], ["word", "toxic", "clean"])

    return (docs.mapInArrow(count, "word string, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def with_stems(words: DataFrame) -> DataFrame:
    """The rows of `words` by term: each word, and each beginning of it that may be a stem, marked "-"."""
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("-"))) for n in STEM_LENGTHS]
    others = [c for c in words.columns if c != "word"]
    return words.select(F.explode(F.array("word", *stems)).alias("term"), *others).where("term is not null")


def contexts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(term, contexts): different words that stand before each term in the toxic rows of `docs`.

    Only the given words (word), and the stems that they begin with, are looked at.  Copies of
    one text give a term one context, however many there are.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set()
            for text in batch.column("text").to_pylist():
                tokens = [w.strip(MARKS) for w in (text or "").lower().split()]
                pairs.update(zip(tokens, ["", *tokens]))
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.string()),
                                              pa.array([p[1] for p in pairs], pa.string())],
                                             ["word", "before"])

    pairs = (docs.where("toxic = 1").mapInArrow(find, "word string, before string")
             .join(broadcast_if_small(words), "word", "left_semi").distinct())
    return with_stems(pairs).groupBy("term").agg(F.count_distinct("before").alias("contexts"))


def with_ordinary(lexicon: Lexicon, counts: DataFrame) -> Lexicon:
    """The lexicon with those words near its terms that `counts` (word, toxic, clean) show in clean texts.

    As for terms, a word that toxic texts have nearly alone still counts as toxic.
    """
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([lexicon.misspelled(w) for w in batch.column("word").to_pylist()], pa.bool_()))

    found = (counts.where((F.col("clean") > 0) & (F.col("toxic") < PURITY * (F.col("toxic") + F.col("clean"))))
             .select("word").mapInArrow(near, "word string").collect())
    return Lexicon(lexicon.words, lexicon.stems, ORDINARY | {r.word for r in found})


def learn_lexicon(docs: DataFrame) -> Lexicon:
    """Terms that mark the toxic rows of `docs` (text, toxic) beyond chance.

    A term must occur in toxic texts nearly alone, and in so many different contexts that
    chance doesn't explain it, given how many terms are tried.  Of a stem and a longer form
    that occurs nearly as often, the longer one is kept.
    """
    kinds = {r.toxic: r["count"] for r in docs.groupBy("toxic").count().collect()}
    counts = stored(word_counts(docs), "words")
    if not (kinds.get(1) and kinds.get(0)):
        return with_ordinary(Lexicon(set(SEED_WORDS), set()), counts)
    terms = with_stems(counts).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    needed = max(LEAST_TEXTS, float(SURPRISE / np.log((kinds[0] + kinds[1]) / kinds[1])))
    likely = stored(terms.where((F.col("toxic") >= needed)
                                & (F.col("toxic") >= PURITY * (F.col("toxic") + F.col("clean")))), "terms")
    # Contexts are looked up for the words of these terms alone.
    words = stored(with_stems(counts.where("toxic > 0").select("word", F.col("word").alias("of")))
                   .join(likely, "term", "left_semi").select(F.col("of").alias("word")).distinct(), "term-words")
    found = (likely.join(contexts(docs, words), "term")
             .where((F.col("contexts") >= needed)
                    & (F.col("contexts") >= VARIETY * F.least("toxic", F.lit(1000)))))
    best = {r.term: r.toxic for r in found.select("term", "toxic").collect()}
    longest = Counter()
    for term, n in best.items():
        bare = term.rstrip("-")
        for k in range(1, len(bare) + (term == bare)):
            longest[bare[:k]] = max(longest[bare[:k]], n)
    kept = {t[:-1] for t, n in best.items() if t[-1] == "-" and longest[t[:-1]] < 0.9 * n}
    kept = {s for s in kept if not any(s[:k] in kept for k in range(1, len(s)))}
    words = {t for t in best if t[-1] != "-" and not any(t[:k] in kept for k in range(1, len(t)))}
    return with_ordinary(Lexicon(set(SEED_WORDS) | words, kept), counts)


def match_features(text: str | None, lexicon: Lexicon, known: dict[str, float]) -> tuple[float, float]:
    """Weight of plain and of quoted matches in one whole text, on a log scale.

    `known` keeps the result for words seen before.
    """
    tokens = (text or "").lower().split()
    hits = {}
    for token in set(tokens):
        if (weight := known.get(token)) is None:
            weight = known[token] = lexicon.match(token.strip(MARKS))
        if weight:
            hits[token] = weight
    plain = quoted = 0.0
    if hits:
        for at, token in enumerate(tokens):
            if token in hits:
                near = tokens[max(0, at - WINDOW):at + WINDOW + 1]
                aimed = 1.25 if ADDRESSING.intersection(near) else 1.0
                if ((token[0] in QUOTES and token.rstrip(".,;:!?")[-1:] in QUOTES)
                        or REPORTING.intersection(w.strip(MARKS) for w in near)):
                    quoted += hits[token]
                else:
                    plain += aimed * hits[token]
    return float(np.log1p(plain)), float(np.log1p(quoted))


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + features @ self.weights[1:], -30, 30)))


def _features(texts: list[str | None], lexicon: Lexicon, known: dict[str, float]) -> np.ndarray:
    if len(known) > 2_000_000:
        known.clear()
    return np.array([match_features(t, lexicon, known) for t in texts]).reshape(-1, 2)


def fit_weights(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Logistic regression that stays near `PRIOR` where the labels say nothing."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - ridge * (weights - PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(3), slope)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn lexicon and weights from `labels` (doc_id, toxic 0 or 1); without any, use the priors."""
    marked = (labels.where("toxic in (0, 1)")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int")).distinct())
    learning = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                      .join(broadcast_if_small(marked), "doc_id"), "labelled")
    lexicon = learn_lexicon(learning.select("text", "toxic"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            found = _features(batch.column("text").to_pylist(), lexicon, known)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(found[:, 0]), pa.array(found[:, 1])],
                ["doc_id", "toxic", "plain", "quoted"])

    # Ids are chosen first, so that texts are read where they are.
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = learning.select("doc_id").orderBy(*order).limit(MAX_LABELLED).distinct()
    rows = (learning.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text", "toxic")
            .mapInArrow(read, "doc_id long, toxic int, plain double, quoted double")
            .orderBy(*order, "toxic", "plain", "quoted").limit(MAX_LABELLED).collect())
    found = np.array([(r.toxic, r.plain, r.quoted) for r in rows]).reshape(-1, 3)
    return ToxicityModel(lexicon, fit_weights(found[:, 1:], found[:, 0]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of all texts, 0 to 1; null and empty texts have no match and score low."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            found = _features(batch.column("text").to_pylist(), model.lexicon, known)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(found))],
                                             ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Those rows of `docs`, with all columns, whose text scores below `REJECT`."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            found = _features(batch.column("text").to_pylist(), model.lexicon, known)
            yield batch.filter(pa.array(model.scores(found) < REJECT))
    return docs.mapInArrow(keep, docs.schema)
