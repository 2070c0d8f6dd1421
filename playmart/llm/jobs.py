"""Predefined corpus jobs. Each reads full tables stored as ``<name>.parquet`` in a folder.

==============  =============================================================================
``documents``   ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
``labels``      ``doc_id``, and the ratings ``quality`` and ``toxic``, each 0 or 1
``benchmark``   ``item_id`` and ``text`` of test items to exclude from training data
``pages``       ``page_id``, ``url`` and ``html``
``embeddings``  ``vec_id``, ``embedding`` and ``label``
==============  =============================================================================

When an operator produces texts, ids or files, its job returns their digests so that two runs can
be compared without storing both outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    bpe,
    decontamination,
    embeddings,
    language,
    quality,
    sharding,
    simhash,
    substrings,
    token_records,
    warc,
)
from playmart.llm.columns import sort_key, to_utf8_bytes
from playmart.scratch import create_scratch_folder

CLEAN_GRADE = 2
N_SHARDS = 24
# Storage overhead of a document's id, in addition to its text.
ID_BYTES = 8
TOKEN_BYTES = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on two thirds of the documents and apply it to all of them.

    ``held_out`` marks the remaining third, which can be used to measure accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    predictions = language.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    )
    n_languages = F.size("lang_shares").alias("n_languages")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_languages)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words seen in an earlier document and hash the remaining words."""
    cleaned = substrings.deduplicate_substrings(
        _read_texts(spark, data_dir), min_words=50
    )
    normalised = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    digest = F.sha2(normalised, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the documents into 24 shards of equal byte size, ordered by text hash.

    Hash order mixes sources and keeps identical texts adjacent. A group of duplicates is split
    only if no adjacent boundary would keep the shards balanced. Null text is treated as empty.
    """
    text = to_utf8_bytes("text")
    size = F.length(text).cast("long") + ID_BYTES
    key = sort_key(F.xxhash64(text), F.col("doc_id"))
    return sharding.shard_by_bytes(
        _read_texts(spark, data_dir), N_SHARDS, key, size
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads and read back record metadata."""
    folder = create_scratch_folder(spark, "warc").uri
    warc.write_archives(
        read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0
    )
    records = warc.read_archives(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHashes of three-word shingles differ in at most three bits."""
    groups = simhash.find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token id records and read back their metadata and checksums."""
    folder = create_scratch_folder(spark, "tokens").uri
    token_records.write_records(_read_texts(spark, data_dir), folder, end_id=0)
    records = token_records.read_records(spark, folder)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the documents, then hash the token ids and the decoded text."""
    decoded = bpe.encode(_read_texts(spark, data_dir), packed=True, decoded=True)
    return decoded.select(
        "doc_id",
        (F.length("ids") / TOKEN_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word 10-grams, or entire shorter items, that documents share with the benchmark."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_overlaps(
        _read_texts(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all documents with a model fitted on the labels; ``keep`` flags likely clean ones."""
    model = fit_quality_model(spark, data_dir)
    return quality.grade_texts(
        _read_texts(spark, data_dir), model, min_grade=CLEAN_GRADE
    ).drop("text")


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.GradeModel:
    """Fit a grade model on the documents and labels in ``data_dir``."""
    return quality.fit_grade_model(
        _read_texts(spark, data_dir), read_graded_labels(spark, data_dir)
    )


def read_graded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels as a ``grade`` from 0 to 2: one point each for good quality and non-toxicity."""
    grade = F.col("quality").cast("int") + 1 - F.col("toxic").cast("int")
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label that are linked by a cosine similarity of at least 0.98."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embeddings.find_near_duplicate_vectors(vectors, threshold=0.98)
