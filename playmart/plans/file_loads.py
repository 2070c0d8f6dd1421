"""All-or-nothing staging per file: an invalid record rejects its file, but not the whole batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.scratch import materialize
from playmart.sources.formats import log_format
from playmart.sources.json_records import is_invalid_record, parse_records
from playmart.warehouse import Table


def load_clean_files(
    lines_df: DataFrame, staging_table: Table, load_id: str | None = None
) -> DataFrame:
    """Append log records to staging, skipping any file that contains an invalid record.

    Files are validated in one pass and the valid ones parsed again, to avoid caching records.

    Args:
        lines_df: ``file_path``, ``line_no`` and ``body`` of each line.

    Returns:
        Per file: ``n_records``, ``bad_records``, ``first_bad_line`` and ``rows_loaded``.
    """
    record_format = log_format(schema=staging_table.spec.schema)
    file_stats_df = materialize(
        parse_records(lines_df, record_format)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_invalid_record()).alias("bad_records"),
            F.min(F.when(is_invalid_record(), F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
    )
    rejected_files_df = file_stats_df.filter(F.col("bad_records") > 0).select(
        "file_path"
    )
    valid_lines_df = lookup_join(
        lines_df, rejected_files_df, ["file_path"], "left_anti"
    )
    staging_table.append(parse_records(valid_lines_df, record_format), load_id)
    report_df = (
        lines_df.select("file_path").distinct().join(file_stats_df, "file_path", "left")
    )
    return report_df.fillna(0, ["n_records", "bad_records"]).withColumn(
        "rows_loaded",
        F.when(F.col("bad_records") == 0, F.col("n_records")).otherwise(0),
    )
