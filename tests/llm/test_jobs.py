"""Test every job on empty tables and on tables whose non-ID columns are null."""

import hashlib

import pytest
from pyspark.sql.functions import lit

from curbline import cli
from curbline.catalog import discover_jobs
from curbline.llm import jobs
from curbline.session import run_concurrently
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

JOBS = discover_jobs(jobs)
SHA1 = hashlib.sha1().hexdigest()
SHA256 = hashlib.sha256().hexdigest()

# Each job's expected output for the second of two rows that are null except for their IDs, 0 and 1.
EXPECTED_SECOND_ROW = {
    "benchmark_leaks": [],
    "toxicity_scores": [(1, False, pytest.approx(0.047, abs=0.001), 0, 0, 0, 0)],
    "repeated_passages": [(1, 0, 0, SHA256)],
    "url_verdicts": [(1, "", "", None, "allow")],
    "token_shards": [(1, 1, 1, 0x2144DF1C)],
    "near_duplicate_documents": [(1, "0" * 16, 0)],
    "page_archives": [(1, 0, SHA1, "response", None, "about:blank")],
    "document_languages": [(1, False, "und", 0)],
    "bpe_round_trip": [(1, 0, SHA256, SHA256, 0)],
    "near_duplicate_embeddings": [(1, 0, 1, True)],
}


def run_all_jobs(spark, sample_dir, data_dir, n_rows):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        id_field, *other_fields = jobs.read_corpus_table(spark, sample_dir, name).schema
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in other_fields
        }
        df = (
            spark.range(n_rows, numPartitions=1)
            .toDF(id_field.name)
            .withColumns(null_columns)
        )
        df = with_conflicting_columns(
            df, "held_out", "score", "host", "start", "payload", "node", "n"
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    results = run_concurrently(
        spark, lambda job: collect_sorted_rows(job(spark, str(data_dir))), JOBS.values()
    )
    return dict(zip(JOBS, results, strict=True))


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    assert run_all_jobs(spark, sample_dir, tmp_path, 0) == dict.fromkeys(JOBS, [])


def test_null_rows_return_expected_defaults(spark, sample_dir, tmp_path):
    results = run_all_jobs(spark, sample_dir, tmp_path, 2)
    assert {name: rows[1:] for name, rows in results.items()} == EXPECTED_SECOND_ROW


def test_cli_runs_job_with_options(spark, sample_dir, capsys):
    cli.main(
        ["url_verdicts", sample_dir, "--rules", '[["net", "/en/", "block"]]'], JOBS
    )
    assert "|net/en/|block" in capsys.readouterr().out
