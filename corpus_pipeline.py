"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input directory. All stages but
the last preserve their input columns, including any extra ones. Every stage handles nulls,
duplicate rows and empty input; see the underlying operators for how these are treated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import contamination, languages, near_duplicates, packing, repeats
from kerbside.llm.jobs import read_table
from kerbside.llm.tokens import Vocabulary
from kerbside.workspace import new_scratch_path


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to a language in the input corpus."""
    model = languages.train_language_model(read_table(spark, sf_dir, "documents"))
    return languages.filter_by_language(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and passages, and drop documents left empty."""
    deduped = repeats.remove_repeats(docs, record_as=None).filter(F.col("text") != "")
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 1,024, returning one row per document chunk."""
    return packing.pack_documents(docs, Vocabulary.load())


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to a new directory named after it, under ``output_dir`` or, by
    default, the cluster's shared directory. The next stage reads it back, so losing an executor
    recomputes at most part of one stage.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
