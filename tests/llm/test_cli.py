"""Tests for the corpus job and pipeline CLIs."""

import pytest

import corpus_pipeline
from playmart.llm import cli, jobs
from tests.helpers import to_multiset


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_job_writes_full_result(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "overlaps")
    cli.main(
        ["benchmark_overlaps", "--data", sample_dir, "--output", output_path], spark
    )
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        jobs.benchmark_overlaps(spark, sample_dir)
    )


def test_pipeline_reports_missing_table(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["--data", str(tmp_path)], spark)
    assert "documents.parquet" in capsys.readouterr().err
