"""Whole jobs over the document tables of a data folder, each a function (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import (decontamination, fingerprints, lexical_search, licences, mixing, page_text,
                           quality, repeats, shingle_join, toxicity, url_templates)
from sentiflow.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A fixed fold of each document, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.page_texts(read_table(spark, data_dir, "pages"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return (mixing.mixed_documents(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "position"))


def group_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return shingle_join.similar_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)


def cut_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of the rest."""
    return repeats.repeat_counts(read_table(spark, data_dir, "documents"))


def compare_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents beside those of half-replaced texts and of the next document."""
    return fingerprints.compared_to_next(read_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one fold in four is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = quality.fit_quality(docs, labels.where(~held_out))
    return quality.quality_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def find_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    hits = decontamination.benchmark_hits(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return licences.licence_matches(read_table(spark, data_dir, "documents"), licences.known_licences(spark))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return (toxicity.toxicity_scores(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted")))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty best documents for each benchmark item."""
    return lexical_search.best_documents(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"))


# Rules of the page filter: host and start of the path.
ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its url."""
    return url_templates.judged_urls(read_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)
