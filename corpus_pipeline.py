"""Pipeline from raw documents to packed training sequences: language filter, exact and near dedup, mixing, packing.

Every stage is a function of ``(spark, docs, sf_dir)``. Its result is written as Parquet and read back as the next
stage's ``docs``, so losing an executor never recomputes an earlier stage. All stages but the last preserve the columns
of ``docs``, including any extra ones, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.exact_dedup import drop_exact_duplicates
from tallyloom.llm.language_id import (
    filter_by_language_score,
    train_language_identifier,
)
from tallyloom.llm.mixing import mix_documents
from tallyloom.llm.queries import MIX_CONFIG, pack_documents, read_table
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.sources.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no majority among the trained languages."""
    return filter_by_language_score(docs, train_language_identifier(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Fully identical rows are also reduced to one."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, plus all rows with a null id."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target size. A document appears once per epoch that samples it.

    Each source's last document is truncated to fit the budget, and ``n_chars`` is recomputed from the text.
    """
    mixed_df = mix_documents(docs, MIX_CONFIG)
    return (
        mixed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks into sequences. ``example_id`` distinguishes repeats of a document."""
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the ``sf_dir`` directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
