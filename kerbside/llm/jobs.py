"""Jobs that run each operator on a folder with one ``<table>.parquet`` path per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import (
    contamination,
    fingerprints,
    languages,
    licences,
    near_duplicates,
    packing,
    quality,
    repeats,
    reputation,
    token_shards,
)
from kerbside.llm.shingles import NearCopyRule
from kerbside.llm.tokens import Vocabulary
from kerbside.llm.urls import ALLOW, BLOCK, UrlRule
from kerbside.workspace import resolve_output_folder

NEAR_DUPLICATE_RULE = NearCopyRule(shingle_words=3, percent=85)
MIN_QUALITY_SCORE = 0.3
INSTRUCTION_LIMITS = packing.SequenceLimits(tokens=4096, segments=16, loss_tokens=3072)
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# The quality model's only metadata feature in these jobs, so scores depend on the text alone.
SIZE_BUCKET_EXPR = "floor(log2(1 + coalesce(octet_length(text), 0)))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input folder."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item and locate the match."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination.find_contamination(docs, items)


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(docs, NEAR_DUPLICATE_RULE)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each text and report the removed ranges."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_chars = F.expr(
        "aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.start)"
    )
    return repeats.remove_repeats(docs).withColumn("removed_chars", removed_chars)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one third from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = languages.train_language_model(docs.filter(~held_out))
    predictions = languages.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its host's spam rate."""
    pages = read_table(spark, data_dir, "pages")
    is_bad = reputation.looks_like_spam(F.col("html")).alias("is_bad")
    return reputation.classify_urls(pages.select("page_id", "url", is_bad), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one fifth from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality.train_quality_model(docs, labels, metadata=[SIZE_BUCKET_EXPR])
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as packed token matrices, and return the stored rows."""
    docs = read_table(spark, data_dir, "documents")
    matrices = token_shards.pack_token_matrices(docs, Vocabulary.load(tokenizer_path))
    path = f"{resolve_output_folder(spark, output_dir)}/token_matrices"
    return token_shards.write_token_matrices(matrices, path)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, Vocabulary.load(tokenizer_path))


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack conversations into sequences balanced by loss tokens and return their positions."""
    turns = read_table(spark, data_dir, "conversations")
    return packing.pack_conversations(
        turns, Vocabulary.load(tokenizer_path), INSTRUCTION_LIMITS
    )


JOBS = {
    job.__name__: job
    for job in (
        document_licences,
        benchmark_contamination,
        close_copy_groups,
        texts_without_repeats,
        document_fingerprints,
        document_languages,
        page_verdicts,
        document_quality,
        token_matrices,
        packed_sequences,
        packed_conversations,
    )
}


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
