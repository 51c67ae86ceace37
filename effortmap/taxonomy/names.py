"""Fuzzy-match recorded species names that are missing from the taxonomy to known species."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortmap.operators.joins import join_lookup

# Matches a name suffix that marks a hybrid or an uncertain identification.
_QUALIFIER_PATTERN = r" (×|x|cf\.|aff\.|agg\.|sp\.)( .*)?$"

_MATCH_TYPE_SQL = """CASE WHEN candidates = 0 THEN 'none' WHEN candidates > 1 THEN 'ambiguous'
    WHEN edits = 1 THEN 'misspelt' WHEN qualified THEN 'qualified' ELSE 'case_or_spacing' END"""


def match_names(clean_df: DataFrame, taxa: DataFrame) -> DataFrame:
    """Match each unknown name to a known species within edit distance 1, if the match is unique.

    Until corrected, each unknown name counts as a separate species in every report. Matching
    ignores case, whitespace differences and qualifiers, and prefers edit distance 0 over 1.
    """
    species_taxa = taxa.filter("taxon_rank = 'SPECIES'")
    targets = species_taxa.groupBy(_normalize_name("taxon_name").alias("target")).agg(
        F.expr("min(struct(accepted_key IS NOT NULL, taxon_key, taxon_name)) AS taxon")
    )
    unmatched_df = (
        clean_df.groupBy("species")
        .agg(F.expr("count(*) AS observations"))
        .join(species_taxa.selectExpr("taxon_name AS species"), "species", "anti")
        .withColumn(
            "name", F.regexp_replace(_normalize_name("species"), _QUALIFIER_PATTERN, "")
        )
        .withColumn("qualified", F.col("name") != _normalize_name("species"))
    )
    candidate_pairs = join_lookup(
        _explode_deletion_variants(unmatched_df, "name"),
        _explode_deletion_variants(targets, "target"),
        ["variant"],
        "left",
    )
    scored_pairs = candidate_pairs.withColumn(
        "edits", F.expr("nullif(levenshtein(name, target, 1), -1)")
    )
    one_edit_count_sql = "count(DISTINCT if(edits = 1, target, NULL))"
    return (
        scored_pairs.groupBy("species", "observations", "qualified")
        .agg(
            F.expr(f"if(min(edits) = 0, 1, {one_edit_count_sql}) AS candidates"),
            F.expr("min_by(taxon, edits) AS taxon"),
            F.expr("min(edits) AS edits"),
        )
        .selectExpr(
            "species",
            "observations",
            f"{_MATCH_TYPE_SQL} AS match_type",
            "if(candidates = 1, taxon.taxon_key, NULL) AS taxon_key",
            "if(candidates = 1, taxon.taxon_name, NULL) AS taxon_name",
        )
    )


def _normalize_name(column: str) -> Column:
    return F.expr(rf"trim(regexp_replace(lower({column}), r'[ \t\r\n]+', ' '))")


def _explode_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Explode each name into hashes of the name itself and its single-character deletions.

    Names within edit distance 1 share a variant, so using it as a join key avoids a cross join.
    """
    return df.selectExpr(
        "*", f"explode(sequence(0, length({column}))) AS cut"
    ).selectExpr(
        *df.columns,
        f"xxhash64(left({column}, cut) || substr({column}, cut + 2)) AS variant",
    )
