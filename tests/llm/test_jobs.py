"""End-to-end tests of the jobs and pipeline on input directories. Injected texts are synthetic."""

import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from kerbside import cli
from kerbside.llm import jobs, sql
from kerbside.llm.bloom import BloomFilter
from kerbside.llm.languages import LanguageModel
from kerbside.llm.quality import QualityModel
from kerbside.llm.repeats import SegmentedText
from kerbside.llm.seeds import SeedIndex
from tests.llm.corpus import EDGE_CASE_ROWS, index_by_id, table, with_clashing_columns
from tests.llm.test_languages import generate_language_text
from tests.support import assert_rows_equal

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir: Path, docs, items=()) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = table(spark, enumerate(items), "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def read_stage_results(spark, output_dir: Path) -> list:
    return [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_affects_only_its_target_document(spark, ids_of, tmp_path):
    clean_texts = {n: generate_language_text(n % 2, 200, n) for n in range(40)}
    passage = " ".join(clean_texts[2].split()[70:125])
    item = generate_language_text(0, 30, "item")
    prefix = f"{generate_language_text(0, 80, 'opening')} before"
    suffix = f"after {generate_language_text(0, 80, 'ending')}"
    texts = clean_texts | {
        50: "12 + 34",
        52: f"{clean_texts[0]} sekale",
        54: f"{prefix} {passage} {suffix}",
        56: f"{generate_language_text(0, 100, 'host')} {item.upper()}",
    }
    rows = [(n, text, f"l{n % 2}", "web", len(text)) for n, text in texts.items()]
    data_dir = write_corpus(
        spark, tmp_path, table(spark, rows, DOCUMENTS_SCHEMA), [item]
    )
    chunks = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    stage_outputs = [
        index_by_id(df) for df in read_stage_results(spark, tmp_path / "out")[:-1]
    ]
    assert [texts.keys() - rows.keys() for rows in stage_outputs] == [
        {50},
        {50, 52},
        {50, 52},
        {50, 52, 56},
    ]
    expected = clean_texts | {54: f"{prefix} {suffix}"}
    assert_rows_equal(
        stage_outputs[-1].values(),
        [(n, t, f"l{n % 2}", "web", len(t)) for n, t in expected.items()],
    )
    token_counts = chunks.groupBy("doc_id").sum("length")
    assert_rows_equal(
        token_counts, [(n, len(ids_of(text))) for n, text in expected.items()]
    )


@pytest.mark.parametrize(
    "rows, survivors", [(EDGE_CASE_ROWS, 5), ([], 0)], ids=["odd rows", "no rows"]
)
def test_pipeline_preserves_input_schema(
    spark, tokenizer_dir, tmp_path, rows, survivors
):
    docs = table(
        spark,
        [(*row, "xx" if row[0] else None, None, None) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    docs = with_clashing_columns(docs)
    corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs), str(tmp_path / "out")
    )
    *filtered, chunks = read_stage_results(spark, tmp_path / "out")
    assert [stage.dtypes for stage in filtered] == [docs.dtypes] * 4
    assert filtered[-1].count() == chunks.filter("start = 0").count() == survivors


def test_near_duplicate_groups_match_reference_sql(spark, sample_data):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_data}/documents.parquet'"
    )
    expected = connection.execute(sql.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert_rows_equal(jobs.close_copy_groups(spark, sample_data), expected)


def test_language_accuracy_on_held_out_sample_documents(spark, sample_data):
    result = jobs.document_languages(spark, sample_data)
    result = result.join(
        jobs.read_table(spark, sample_data, "documents"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    correct = [row.lang_pred == row.lang for row in result if row.held_out]
    assert sum(correct) > 0.98 * len(correct)


def test_quality_accuracy_on_held_out_sample_documents(spark, sample_data):
    result = jobs.document_quality(spark, sample_data)
    result = result.join(
        jobs.read_table(spark, sample_data, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    correct = [row.predicted == row.quality for row in result if row.held_out]
    assert sum(correct) > 0.97 * len(correct)


@pytest.mark.parametrize("job", [jobs.document_languages, jobs.document_quality])
def test_no_leakage_from_held_out_labels_or_source_column(
    spark, sample_data, tmp_path, job
):
    expected = job(spark, sample_data).collect()
    is_held_out = F.col("doc_id").isin([row.doc_id for row in expected if row.held_out])
    for name, column, wrong_label in ("documents", "lang", "xx"), (
        "labels",
        "quality",
        0,
    ):
        df = jobs.read_table(spark, sample_data, name).withColumn(
            "source", F.lit("other")
        )
        corrupted = df.withColumn(
            column, F.when(is_held_out, wrong_label).otherwise(F.col(column))
        )
        corrupted.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_rows_equal(job(spark, str(tmp_path)), expected)


def test_sample_documents_are_packed_with_minimal_padding(
    spark, sample_data, tokenizer_dir
):
    sequences = (
        jobs.packed_sequences(spark, sample_data).groupBy("sequence_id").sum("length")
    )
    lengths = [length for _, length in sequences.collect()]
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


@pytest.mark.parametrize("name", jobs.JOBS)
def test_every_job_runs_from_the_command_line(
    spark, sample_data, tokenizer_dir, tmp_path, name
):
    parser = cli.build_jobs_parser(jobs.JOBS, "corpus", "")
    output_path = str(tmp_path / "result")
    cli.run(spark, parser.parse_args([name, sample_data, "--save-as", output_path]))
    assert not spark.read.parquet(output_path).isEmpty()


def test_task_dependencies_unpickle_without_package_installed():
    dependencies = [
        BloomFilter,
        LanguageModel,
        QualityModel,
        SeedIndex,
        SegmentedText,
        jobs.NEAR_DUPLICATE_RULE,
    ]
    worker_script = "import pickle, sys; sys.modules['kerbside'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(dependencies),
        check=True,
    )
