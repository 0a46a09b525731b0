"""The text-feature model: nine scaled embedding features per message.

Stages (all MLlib, JVM-side): tokens (`\\w+(-\\w+)?`, lower-cased) -> stop words
removed -> bigrams of the unfiltered tokens -> 3-d Word2Vec of the filtered
tokens and 6-d Word2Vec of the bigrams (each message is the mean of its
token vectors, unknown tokens adding zero) -> one min-max scaler per
embedding -> concatenation, word part first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (MinMaxScaler, MinMaxScalerModel, NGram, RegexTokenizer, StopWordsRemover,
                                VectorAssembler, Word2Vec)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN
from ..session import list_names, stored
from .partitioning import spread

TEXT = "sentences"
FEATURES = "vectors"

# Tasks that each learn embeddings from a part of the text, averaged after every iteration.
# One task gives equal vectors in every run; several don't, but are needed for large corpora.
EMBEDDING_PARTITIONS = 1


def feature_pipeline(seed: int = 42, word_size: int = 3, bigram_size: int = 6,
                     min_count: int = 0, num_partitions: int = EMBEDDING_PARTITIONS, max_iter: int = 1,
                     window_size: int = 5, text_col: str = TEXT,
                     features_col: str = FEATURES) -> Pipeline:
    """The unfitted feature model; defaults: vector sizes 3 and 6, every token kept
    (minimum count 0), window 5, one iteration, trained in `EMBEDDING_PARTITIONS` tasks."""
    tokenizer = RegexTokenizer(inputCol=text_col, outputCol="words", pattern=TOKEN_PATTERN,
                               gaps=False, toLowercase=True)
    remover = StopWordsRemover(inputCol="words", outputCol="filtered",
                               stopWords=list(ENGLISH_STOP_WORDS), caseSensitive=False)
    ngrams = NGram(n=2, inputCol="words", outputCol="ngrams")
    word_vectors = Word2Vec(inputCol="filtered", outputCol="vfiltered", vectorSize=word_size,
                            minCount=min_count, seed=seed, numPartitions=num_partitions,
                            maxIter=max_iter, windowSize=window_size)
    bigram_vectors = Word2Vec(inputCol="ngrams", outputCol="vngrams", vectorSize=bigram_size,
                              minCount=min_count, seed=seed, numPartitions=num_partitions,
                              maxIter=max_iter, windowSize=window_size)
    word_scaler = MinMaxScaler(inputCol="vfiltered", outputCol="vnormfiltered")
    bigram_scaler = MinMaxScaler(inputCol="vngrams", outputCol="vnormngrams")
    assembler = VectorAssembler(inputCols=["vnormfiltered", "vnormngrams"], outputCol=features_col)
    return Pipeline(stages=[tokenizer, remover, ngrams, word_vectors, bigram_vectors,
                            word_scaler, bigram_scaler, assembler])


def _fit_together(estimators, df: DataFrame) -> list:
    """Fit independent estimators on the same data from parallel threads."""
    with ThreadPoolExecutor(max_workers=len(estimators)) as pool:
        return list(pool.map(inheritable_thread_target(lambda e: e.fit(df)), estimators))


def fit_feature_model(pipeline: Pipeline, df: DataFrame) -> PipelineModel:
    """Fit the feature pipeline with less work than `pipeline.fit(df)`.

    The token stages run once on persisted rows instead of once per later
    stage, the two embeddings are fitted together, and so are the two scalers.
    Rows are dealt out and ordered by their content, so the model doesn't depend
    on how the input was partitioned.
    """
    (tokenizer, remover, ngrams, word_vectors, bigram_vectors,
     word_scaler, bigram_scaler, assembler) = pipeline.getStages()
    prepared = ngrams.transform(remover.transform(tokenizer.transform(df)))
    prepared = (prepared.repartition(word_vectors.getNumPartitions(), F.xxhash64(*df.columns))
                .sortWithinPartitions(*df.columns).select("ngrams", "filtered"))
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        words_model, grams_model = _fit_together([word_vectors, bigram_vectors], prepared)
        vectors = grams_model.transform(words_model.transform(spread(prepared))).select("vfiltered", "vngrams")
        vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            word_scale, gram_scale = _fit_together([word_scaler, bigram_scaler], vectors)
        finally:
            vectors.unpersist()
    finally:
        prepared.unpersist()
    return PipelineModel(stages=[tokenizer, remover, ngrams, words_model, grams_model,
                                 word_scale, gram_scale, assembler])


def with_text(df: DataFrame, text_col: str = TEXT) -> DataFrame:
    """NULL text is treated as empty text (the tokenizer rejects NULL)."""
    return df.withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))


# Largest vocabulary (terms of one embedding) whose vectors are broadcast to
# every task by MLlib's own transform; above it, message vectors are built by
# a distributed join of tokens with the vector table instead.
BROADCAST_VOCABULARY_LIMIT = 2_000_000

WORDS, BIGRAMS = "word", "bigram"   # kinds of terms


def _mean_vector(kind: str, size: int, terms: str) -> Column:
    """Sums of the known terms' vectors divided by the number of all terms."""
    share = F.when(F.size(terms) > 0, F.lit(1.0) / F.size(terms)).otherwise(F.lit(0.0))
    return array_to_vector(F.array(*[F.coalesce(f"_{kind}{k}", F.lit(0.0)) * share for k in range(size)]))


def message_terms(df: DataFrame) -> DataFrame:
    """`df` with the terms of each message that embeddings are learned of: filtered, ngrams."""
    tokenizer, remover, ngrams = feature_pipeline().getStages()[:3]
    return ngrams.transform(remover.transform(tokenizer.transform(with_text(df))))


@dataclass
class VectorTable:
    """The feature model with its embeddings as a table: kind, term, v.

    It takes the place of the fitted pipeline where a vocabulary is too large for one machine:
    messages' terms are joined with the table instead of looked up in every task.
    """

    vectors: DataFrame
    word_scale: MinMaxScalerModel
    gram_scale: MinMaxScalerModel

    @classmethod
    def of(cls, model: PipelineModel) -> VectorTable:
        """A fitted pipeline in this form."""
        tables = [m.getVectors().select(F.lit(kind).alias("kind"), F.col("word").alias("term"),
                                        vector_to_array("vector").alias("v"))
                  for kind, m in zip((WORDS, BIGRAMS), embedding_stages(model))]
        return cls(tables[0].union(tables[1]), *model.stages[5:7])

    @classmethod
    def fit(cls, vectors: DataFrame, scalers, df: DataFrame, keep: list[str]) -> tuple[VectorTable, DataFrame]:
        """These vectors with both scalers fitted on the messages of `df`, and the `features` of those."""
        means = stored(mean_vectors(df, vectors, keep), "message-vectors")
        table = cls(vectors, *[scaler.fit(means) for scaler in scalers])
        return table, table._scaled(means, keep)

    @classmethod
    def load(cls, path: str) -> VectorTable:
        """What `save` wrote, or a stored pipeline, whose vectors stay in its files."""
        spark = SparkSession.active()
        stages = sorted(list_names(spark, f"{path}/stages"), key=lambda name: int(name.split("_")[0]))
        if not stages:
            return cls(spark.read.parquet(f"{path}/vectors"), *[MinMaxScalerModel.load(f"{path}/{name}")
                                                                for name in ("word_scale", "gram_scale")])
        tables = [spark.read.parquet(f"{path}/stages/{stage}/data").select(
            F.lit(kind).alias("kind"), F.col("word").alias("term"), F.col("vector").cast("array<double>").alias("v"))
            for kind, stage in zip((WORDS, BIGRAMS), stages[3:5])]
        return cls(tables[0].union(tables[1]), *[MinMaxScalerModel.load(f"{path}/stages/{s}") for s in stages[5:7]])

    def save(self, path: str) -> None:
        self.vectors.write.parquet(f"{path}/vectors")
        self.word_scale.save(f"{path}/word_scale")
        self.gram_scale.save(f"{path}/gram_scale")

    def features(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """keep..., vectors: the same features as the pipeline gives."""
        sizes = [len(s.originalMin) for s in (self.word_scale, self.gram_scale)]
        return self._scaled(mean_vectors(df, self.vectors, keep, *sizes), keep)

    def _scaled(self, means: DataFrame, keep: list[str]) -> DataFrame:
        scaled = self.gram_scale.transform(self.word_scale.transform(means))
        return feature_pipeline().getStages()[-1].transform(scaled).select(*keep, FEATURES)


def mean_vectors(df: DataFrame, vectors: DataFrame, keep: list[str], word_size: int = 3,
                 bigram_size: int = 6) -> DataFrame:
    """keep..., vfiltered, vngrams: the means of the vectors of each message's words and bigrams.

    Each message's terms are exploded with a message key and joined with the vectors (a
    shuffle join, which AQE splits when a term is very frequent).  Words and bigrams are joined
    apart: the few words are then often sent to all tasks, and a message's sums stay together.
    Vectors are single precision and added up in double precision, so their order hardly ever
    shows in the last digit.  The tokenised rows are stored so that all uses see the same
    message keys.
    """
    base = stored(message_terms(df).select(*keep, "filtered", "ngrams")
                  .withColumn("_msg", F.monotonically_increasing_id()), "message-terms")
    kinds = ((WORDS, "filtered", word_size), (BIGRAMS, "ngrams", bigram_size))

    def found(kind: str, terms: str) -> DataFrame:
        known = vectors.where(F.col("kind") == kind).select("term", "v")
        return (base.select("_msg", F.explode(terms).alias("term")).join(known, "term")
                .select("_msg", *[(F.col("v")[k] if kind == other else F.lit(None).cast("double")).alias(f"_{other}{k}")
                                  for other, _, size in kinds for k in range(size)]))

    sums = found(WORDS, "filtered").union(found(BIGRAMS, "ngrams")).groupBy("_msg").agg(
        *[F.sum(f"_{kind}{k}").alias(f"_{kind}{k}") for kind, _, size in kinds for k in range(size)])
    return base.join(sums, "_msg", "left").select(
        *keep, _mean_vector(WORDS, word_size, "filtered").alias("vfiltered"),
        _mean_vector(BIGRAMS, bigram_size, "ngrams").alias("vngrams"))


def featurize(model: PipelineModel | VectorTable, df: DataFrame, keep: list[str],
              broadcast_limit: int = BROADCAST_VOCABULARY_LIMIT) -> DataFrame:
    """Apply the fitted feature model: keep..., vectors.

    While both vocabularies are at most `broadcast_limit` terms, MLlib's
    transform runs (it broadcasts the vectors); larger vocabularies take the
    distributed path, which gives the same features.
    """
    if isinstance(model, VectorTable):
        return model.features(df, keep)
    if max(vocabulary_sizes(model)) <= broadcast_limit:
        return model.transform(with_text(df)).select(*keep, FEATURES)
    return VectorTable.of(model).features(df, keep)


def embedding_stages(model: PipelineModel):
    """The fitted (word, bigram) Word2Vec models of a feature model."""
    w2v = [s for s in model.stages if type(s).__name__ == "Word2VecModel"]
    return w2v[0], w2v[1]


def term_vectors(model: PipelineModel | VectorTable, kind: str) -> DataFrame:
    """Learned vectors of all words or bigrams: `kind`, vector (array<double>)."""
    table = model if isinstance(model, VectorTable) else VectorTable.of(model)
    return table.vectors.where(F.col("kind") == kind).select(F.col("term").alias(kind), F.col("v").alias("vector"))


_VOCABULARY_SIZES: dict[str, tuple[int, int]] = {}


def vocabulary_sizes(model: PipelineModel | VectorTable) -> tuple[int, int]:
    """Number of words and bigrams with a vector (counted once per fitted pipeline)."""
    if isinstance(model, VectorTable):
        return tuple(model.vectors.where(F.col("kind") == kind).count() for kind in (WORDS, BIGRAMS))
    if model.uid not in _VOCABULARY_SIZES:
        _VOCABULARY_SIZES[model.uid] = tuple(m.getVectors().count() for m in embedding_stages(model))
    return _VOCABULARY_SIZES[model.uid]


def as_array(col: str | Column) -> Column:
    return vector_to_array(F.col(col) if isinstance(col, str) else col)


def clip_negative(col: str) -> Column:
    """A vector with negative entries replaced by 0."""
    return array_to_vector(F.transform(vector_to_array(F.col(col)), lambda x: F.greatest(x, F.lit(0.0))))
