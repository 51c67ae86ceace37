"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve the input columns, regardless of their names.
Every stage processes the full text, treats rows with null or duplicate ids as separate documents,
and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortmap.llm.decontamination import drop_contaminated
from effortmap.llm.language import fit_languages, identify_languages
from effortmap.llm.packing import pack_pieces
from effortmap.llm.repeats import remove_repeats
from effortmap.llm.simhash import drop_near_duplicates
from effortmap.llm.tables import read_table
from effortmap.llm.tokens import tokenize_to_pieces, resolve_tokenizer_path
from effortmap.sources.scratch import WorkingCopy


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an ambiguous language.

    Candidate languages come from the ``lang`` column. Documents with a null ``lang`` are still
    classified. If ``lang`` is null everywhere, no language can be identified and all are dropped.
    """
    identified = identify_languages(_nest_input_row(docs), fit_languages(docs))
    return identified.filter("NOT ambiguous").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each cluster.

    Documents are linked when their SimHashes (3-word shingles) are within Hamming distance 3.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of at least 400 bytes or 50 words, dropping documents left empty.

    ``n_chars`` is recomputed for modified texts. All others pass through, even if null or empty.
    """
    has_removals = F.size("removed") > 0
    kept_text = F.col("kept_text")
    updated_row = F.col("row").withField("text", kept_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length(kept_text))
    return (
        remove_repeats(_nest_input_row(docs), min_bytes=400, min_words=50)
        .filter(~has_removals | (kept_text != ""))
        .select(F.when(has_removals, updated_row).otherwise(F.col("row")).alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-gram with a benchmark item or contain a whole shorter item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and position in a 2,048-token sequence."""
    pieces = tokenize_to_pieces(docs, resolve_tokenizer_path(), capacity=2048)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), capacity=2048)


STAGES = [
    ("language_id", keep_clear_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    (_, first_stage), *remaining_stages = STAGES
    stage_output = WorkingCopy(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        with stage_output as docs:
            stage_output = WorkingCopy(stage(spark, docs, sf_dir))
    return stage_output.rows


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting all columns in ``row`` so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
