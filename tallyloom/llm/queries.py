"""Queries that run each corpus operator with its production settings on the tables in a data directory.

The directory contains these Parquet tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text).
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.clustering import cluster_vectors
from tallyloom.llm.embedding_dedup import find_near_duplicate_embeddings
from tallyloom.llm.exact_dedup import find_exact_duplicates
from tallyloom.llm.language_id import identify_languages, train_language_identifier
from tallyloom.llm.lexical_search import rank_documents
from tallyloom.llm.lm_scoring import score_by_cross_entropy
from tallyloom.llm.mixing import MixConfig, plan_mix
from tallyloom.llm.packing import (
    SequenceLimits,
    build_conversation_examples,
    build_document_examples,
    pack_examples,
)
from tallyloom.llm.pii import detect_pii
from tallyloom.llm.pii_labelers import BASE_PATTERNS
from tallyloom.llm.quality import score_quality, train_quality_model
from tallyloom.llm.secret_scan import scan_for_secrets, train_secret_forest
from tallyloom.llm.simhash import find_near_duplicates
from tallyloom.llm.training import in_fold
from tallyloom.llm.url_filter import (
    URL_LIST_SCHEMA,
    apply_url_list,
    classify_urls,
    learn_url_rules,
)
from tallyloom.operators.joins import lookup
from tallyloom.sources.local import local_table
from tallyloom.sources.scratch import materialize

MIX_CONFIG = MixConfig(weights=(3, 1, 2), total_share=1.5, max_epochs=2)
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=128, loss_tokens=2048)
# Assistant turns make up most of a conversation, so capping loss tokens balances the training signal per sequence.
CONVERSATION_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)
END_OF_DOCUMENT_ID = 1
MAX_PADDING_TOKENS = 8
MIN_QUALITY_SCORE = 0.3
URL_LIST = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of query ``name``, independently of Spark."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, which of its exact duplicates is retained and the number of copies."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, a digest of those spans, and all spans as a string."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    pii_df = detect_pii(read_table(spark, data_dir, "documents"))
    return pii_df.select(
        "doc_id",
        *map(count_spans, BASE_PATTERNS),
        digest,
        format_spans("spans").alias("spans"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the high-quality documents relative to the corpus; lower is more similar."""
    targets = (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id", "quality")
        .distinct()
    )
    docs = lookup(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        materialize(targets),
        ["doc_id"],
    )
    return score_by_cross_entropy(docs, is_target=F.col("quality") == 1)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its connected component of near-duplicates."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges (same label, cosine similarity >= 0.98) and its connected component."""
    return find_near_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences and return each segment with its token ``ids`` and their checksum."""
    segments = pack_examples(
        build_document_examples(docs),
        SEQUENCE_LIMITS,
        END_OF_DOCUMENT_ID,
        MAX_PADDING_TOKENS,
    )
    crc = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        crc,
        "doc_tokens",
        "sequence_id",
        "offset",
        "example_id",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in packed sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop(
        "example_id", "ids"
    )


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's position in packed sequences that also cap loss tokens (assistant turns only)."""
    examples = build_conversation_examples(read_table(spark, data_dir, "conversations"))
    segments = pack_examples(
        examples, CONVERSATION_LIMITS, END_OF_DOCUMENT_ID
    ).withColumnRenamed("doc_id", "conv_id")
    return segments.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "loss_mask")


def scanned_secrets(
    spark: SparkSession, data_dir: str, findings: DataFrame
) -> DataFrame:
    """Scan documents for credentials with a forest trained on labelled ``findings``, using ``source`` as the path."""
    return scan_for_secrets(
        read_table(spark, data_dir, "documents"),
        train_secret_forest(findings),
        F.col("source"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, n_folds=4)
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of 80% of them and flagging the rest as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, n_folds=5)
    scores = score_quality(
        docs,
        train_quality_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Pages matched by the URL list train the rules used for the rest."""
    pages = read_table(spark, data_dir, "pages")
    url_list = local_table(spark, URL_LIST, URL_LIST_SCHEMA)
    return classify_urls(
        pages, url_list, learn_url_rules(apply_url_list(pages, url_list))
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete 64-dimensional embedding to one of 40 clusters and report cluster inertia."""
    result = cluster_vectors(
        read_table(spark, data_dir, "embeddings"),
        n_clusters=40,
        dimension=64,
        rounds=5,
        seed=2,
    )
    members_with_stats = result.members.join(F.broadcast(result.clusters()), "cluster")
    metric_cols = (
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
        "n_compared",
    )
    return members_with_stats.select("vec_id", "cluster", *metric_cols)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        top_k=50,
    )
