"""Restores archived source data as the JSON directory trees that a load reads."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.scratch import create_scratch_folder
from playmart.sources.formats import default_log_paths

_FOLDERS_PER_LEVEL = 2


def land_json(bodies: DataFrame) -> str:
    """Write each ``body`` as one line of text in a new directory tree and return its root URI.

    Records are packed into large files because listing one file per record would be slow. Line
    breaks within a body are replaced with tabs, which JSON treats the same way.
    """
    root = create_scratch_folder(bodies.sparkSession, "landing").uri
    partition_id = F.pmod(F.xxhash64("file_path"), F.lit(_FOLDERS_PER_LEVEL**2))
    lines_df = bodies.select(
        F.floor(partition_id / _FOLDERS_PER_LEVEL).alias("shelf"),
        (partition_id % _FOLDERS_PER_LEVEL).alias("box"),
        F.replace(
            F.replace("body", F.lit("\n"), F.lit("\t")), F.lit("\r"), F.lit("\t")
        ),
    )
    lines_df.write.mode("append").partitionBy("shelf", "box").text(root)
    return root


def write_log_mapping(spark: SparkSession, paths: Sequence[str] | None = None) -> str:
    """Write a JSONPaths mapping file and return its URI. Defaults to the activity log paths."""
    mapping_path = create_scratch_folder(spark, "mapping") / "log_paths.json"
    mapping_path.write_text(json.dumps({"jsonpaths": paths or default_log_paths()}))
    return mapping_path.uri
