"""Queries that run the operators on a data directory's tables and return per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effortmap.llm.decontamination import find_contamination
from effortmap.llm.frames import spans_length, text_bytes
from effortmap.llm.language import fit_languages, identify_languages
from effortmap.llm.licence_texts import BASE_PHRASES
from effortmap.llm.licences import scan_licences
from effortmap.llm.likelihood import encode_corpus, fit_language_model, score_likelihood
from effortmap.llm.packing import pack_pieces
from effortmap.llm.quality import fit_quality, score_quality
from effortmap.llm.repeats import remove_repeats
from effortmap.llm.simhash import near_duplicate_groups
from effortmap.llm.tables import read_table
from effortmap.llm.tokens import tokenize_to_pieces, resolve_tokenizer_path

QUALITY_THRESHOLD = 0.7


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding a quarter of the labels out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a quarter of the documents out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = _to_sorted_csv(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        spans_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences that it names or quotes."""
    findings = F.col("findings")
    base_findings = F.col("base")
    base_names = [phrase.name for phrase in BASE_PHRASES]
    return (
        scan_licences(read_table(spark, data_dir, "documents"))
        .withColumn(
            "base", F.filter(findings, lambda finding: finding["name"].isin(base_names))
        )
        .select(
            "doc_id",
            "n_words",
            F.size(base_findings).cast("long").alias("n_base"),
            F.array_min(base_findings["start"]).alias("first_word"),
            F.array_max(base_findings["start"]).alias("last_word"),
            _to_sorted_csv(base_findings["label"]).alias("base_labels"),
            _to_sorted_csv(findings["label"]).alias("labels"),
            F.coalesce(F.array_max(findings["coverage"]), F.lit(0.0)).alias("score"),
        )
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    corpus = encode_corpus(docs, training=~held_out)
    model = fit_language_model(corpus)
    return score_likelihood(corpus, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the token pieces of all documents into 2,048-token sequences using best fit."""
    pieces = tokenize_to_pieces(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on the removal of all repeated 400-byte substrings."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        spans_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return a ``held_out`` flag: ``crc32(str(doc_id)) % of == fold``, or false for null ids."""
    doc_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % of
    return doc_fold.eqNullSafe(fold).alias("held_out")


def _to_sorted_csv(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
