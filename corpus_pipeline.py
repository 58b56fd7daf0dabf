"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns the packed pieces. Stages are stored in
between, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm import common, mixing, packing, personal_data, quality_votes, shingle_join

#: Near duplicates share four fifths of their five-word shingles.
NEAR = shingle_join.Similarity(5, 80, 100)
#: Tokens of the target mixture for each token there is. Scarce forms are repeated, so that nearly all articles fit at half the mixture.
MIXED_SHARE = 1.5
MIXED_EPOCHS = 4


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed by their estimated accuracies, find good."""
    return quality_votes.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = shingle_join.near_duplicates(docs, NEAR)
    extra = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target mixture of forms, languages and sources, those of scarce ones repeated."""
    return mixing.mix(docs, mixing.corpus_levels(), mixing.CORPUS_WEIGHTS, total_share=MIXED_SHARE,
                      max_epochs=MIXED_EPOCHS).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces with their tokens and their places in training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = common.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
