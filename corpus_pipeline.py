"""Corpus preparation pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the tables described
in ``playmart.llm.jobs``, and processes the full output of the previous stage. All stages but the
last preserve their input columns, and empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py --data DIR --output OUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.cli import build_job_parser, run_job, summary
from playmart.llm import bpe, decontamination, quality, simhash, substrings
from playmart.llm.jobs import CLEAN_GRADE, fit_quality_model, read_table
from playmart.scratch import materialize_and_release


def select_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier rates as well written and non-toxic.

    The model is trained on the labeled documents in ``sf_dir``, so ``docs`` may be an unlabeled
    batch. Null, empty and blank texts are dropped. Duplicate rows are either all kept or all
    dropped.
    """
    model = fit_quality_model(spark, sf_dir)
    return quality.select_by_grade(docs, model, min_grade=CLEAN_GRADE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash, keeping the row with the smallest id in each cluster.

    Exact duplicate rows form a cluster, as do all null and empty texts.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that also appear in a document with a smaller id.

    Documents that lose every word are dropped. Those that had no words, such as null texts, are kept.
    """
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    deduped_df = substrings.deduplicate_substrings(packed_df, min_words=50)
    retained_df = deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    return _refresh_char_counts(
        retained_df.select("others.*", "text").to(docs.schema.toNullable())
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that match benchmark items and drop documents that are mostly contaminated.

    Null and empty texts are kept, and duplicate rows are treated identically.
    """
    return _refresh_char_counts(
        decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning ``doc_id``, token ``ids``, ``n_tokens`` and decoded ``text``.

    A null text is treated as an empty string and produces no tokens.
    """
    encoded_df = bpe.encode(docs.select("doc_id", "text"), decoded=True)
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "text"
    )


STAGES = [
    ("quality_classifier", select_clean),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(docs, stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line, in the given session or a new one."""
    parser = argparse.ArgumentParser(
        description=summary(run), parents=[build_job_parser()]
    )
    run_job(run, parser, parser.parse_args(argv), spark)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, for rows with non-null text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


if __name__ == "__main__":
    main()
