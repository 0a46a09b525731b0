"""Training corpus from raw documents: each stage reads what the one before it has kept.

Toxic documents go, one document of each group of near copies stays, passages that earlier
documents hold are cut, documents with benchmark passages go, and the rest is mixed to
target weights by source.  Stages work on whole rows: columns beyond those of `documents`
pass through.  Null texts and null ids are kept as they are, an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import decontamination, mixing, repeats, shingle_join, toxicity
from sentiflow.llm.stored import stored
from sentiflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, doesn't reject."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group of similar ones; see `similar_documents`."""
    keyed = docs.select(F.struct("*").alias("row"), docs["doc_id"].cast("long").alias("id"),
                        F.sha2(docs["text"].cast("binary"), 256).alias("digest"))
    # Different texts may have one doc_id, so each is compared under a number, in the order of ids.
    texts = stored(keyed.dropDuplicates(["id", "digest"]).orderBy("id", "digest")
                   .withColumn("number", F.monotonically_increasing_id()), "numbered")
    compared = texts.where("id is not null").select(F.col("number").alias("doc_id"), F.col("row.text").alias("text"))
    copies = (shingle_join.similar_documents(compared).where("doc_id <> component_id")
              .select(F.col("doc_id").alias("number")))
    return texts.join(copies, "number", "left_anti").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing left go."""
    places, texts, spans = repeats.find_repeats(docs)
    spans = texts.select("text_no", "digest").join(spans, "text_no").dropDuplicates(["digest"]).drop("text_no")
    # Places and repeats come to the documents by their text, so these move once.
    found = places.groupBy("digest").agg(F.min("first_id").alias("first_id")).join(spans, "digest", "left")
    text = docs["text"].cast("binary")
    keyed = docs.select(F.struct("*").alias("row"), F.sha2(text, 256).alias("digest"),
                        F.coalesce(docs["doc_id"].cast("long"), F.lit(repeats.LAST_ID)).alias("id"))
    text = F.col("row.text").cast("binary")
    copy = (F.col("id") > F.col("first_id")) & (F.octet_length(text) >= repeats.LENGTH)
    joined = keyed.join(found, "digest", "left").where(~F.coalesce(copy, F.lit(False)))
    # A cut may split a character; what is left of it goes too.
    kept = joined.select("row", repeats.kept_text(text, "spans").alias("kept"))
    rest = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    left = kept.select("row", rest.alias("rest")).where("rest is null or rest <> ''")
    new = {"text": F.coalesce("rest", "row.text"),
           "n_chars": F.coalesce(F.length("rest").cast("long"), F.col("row.n_chars"))}
    return left.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes words from, in its order.

    `taken` is the number of these words, `position` the document's first slot in the mix.  Every
    row is mixed for itself, also those that share a doc_id or have none.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "rows")
    # Shuffled by content, so that the mix doesn't depend on how rows were numbered.
    digest = F.sha2(F.col("row.text").cast("binary"), 256)
    keyed = rows.select(F.struct(F.col("row.doc_id"), digest).alias("doc_id"), "row.source", "row.text", "number")
    taken = mixing.mixed_documents(keyed, keep=("number",)).where("taken > 0").select("number", "taken", "position")
    return rows.join(taken, "number").orderBy("position", "number").select("row.*", "taken", "position")


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_benchmark),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
