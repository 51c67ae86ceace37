"""Fuzzy-match species names transcribed from labels and notebooks to the taxonomic tree."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortmap.operators.dedup import top_n_per_key
from effortmap.operators.hierarchy import resolve_roots
from effortmap.operators.joins import join_lookup, salted_join
from effortmap.operators.lineage import checkpoint, materialize_with_metrics

# Ligatures and homoglyphs, which do not decompose into a Latin base letter plus an accent.
_LIGATURES = {"æ": "ae", "œ": "oe", "ß": "ss", "ﬁ": "fi", "ﬂ": "fl"}
_HOMOGLYPHS = {
    "ø": "o",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}
_ACCENT_TO_BASE = {
    letter: base
    for letter in map(chr, range(0xE0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}

# Matches a parenthesized author, a hybrid marker or an uncertainty qualifier.
_ANNOTATION_PATTERN = r"\([^()]*\)|\b(x|sp|spp|cf|aff|agg)\b"

_MATCH_TYPE_SQL = """CASE WHEN candidates IS NULL THEN 'none' WHEN candidates > 1 THEN 'ambiguous'
    WHEN species = taxon_name THEN 'exact' ELSE kind END"""


def match_typed_names(
    typed_df: DataFrame, taxa: DataFrame, max_deletions: int = 2
) -> DataFrame:
    """Return the ``entries`` count, ``match_type`` and matched taxon for each distinct spelling.

    A ``variant`` differs from a species name only in case, whitespace, accents, homoglyphs,
    annotations or a subspecies. A name may also have its genus ``abbreviated`` to an initial, or be
    a ``genus`` alone. A ``misspelt`` name equals a species name after up to ``slips`` deletions
    from each, which covers insertions, deletions, substitutions and transpositions. Candidates are
    ranked by ``slips``, then by edit distance; a tie is ``ambiguous`` and gets no taxon.
    ``accepted_key`` identifies the taxon at the end of the synonym chain.
    """
    spellings = checkpoint(
        typed_df.groupBy("species")
        .agg(F.expr("count(*) AS entries"))
        .withColumn("name", _normalize_name("species"))
    )
    reference_taxa = top_n_per_key(
        taxa.filter("taxon_rank IN ('SPECIES', 'GENUS')"),
        ["taxon_rank", "taxon_name"],
        ["accepted_key IS NOT NULL", "taxon_key"],
    ).withColumn("name", _normalize_name("taxon_name"))
    candidates = _find_candidate_taxa(
        spellings.select("name").distinct(), checkpoint(reference_taxa), max_deletions
    )
    rank_sql = "rank() OVER (PARTITION BY name ORDER BY slips, edits) AS place"
    best_matches = (
        candidates.selectExpr("*", rank_sql)
        .filter("place = 1")
        .groupBy("name")
        .agg(
            F.expr("count(DISTINCT taxon_key) AS candidates"),
            F.expr(
                "if(min(taxon_key) = max(taxon_key), min(taxon_key), NULL) AS taxon_key"
            ),
            F.expr("min(kind) AS kind"),
            F.expr("min(slips) AS slips"),
        )
    )
    accepted_keys = resolve_roots(taxa, "taxon_key", "accepted_key")
    resolved_df = taxa.join(accepted_keys, "taxon_key").select(
        "taxon_key", "taxon_name", "end"
    )
    matched_df = join_lookup(best_matches, resolved_df, ["taxon_key"], "left")
    return join_lookup(spellings, matched_df, ["name"], "left").selectExpr(
        "species",
        "entries",
        f"{_MATCH_TYPE_SQL} AS match_type",
        "slips",
        "taxon_key",
        "taxon_name",
        "end AS accepted_key",
    )


def _normalize_name(column: str) -> Column:
    """Normalize a name to lowercase ASCII letters and single spaces, removing annotations."""
    name = F.lower(column)
    for ligature, replacement in _LIGATURES.items():
        name = F.replace(name, F.lit(ligature), F.lit(replacement))
    char_map = _ACCENT_TO_BASE | _HOMOGLYPHS
    name = F.translate(name, "".join(char_map), "".join(char_map.values()))
    name = F.regexp_replace(
        F.regexp_replace(name, r"\p{M}", ""), _ANNOTATION_PATTERN, " "
    )
    return F.trim(F.regexp_replace(name, "[^a-z]+", " "))


def _find_candidate_taxa(
    names: DataFrame, reference_taxa: DataFrame, max_deletions: int
) -> DataFrame:
    """Find candidate taxa per normalized ``name``, fuzzy-matching only if exact lookup fails."""
    # A typo may have split a word, so try both the first two and the first three words.
    prefixes_sql = ", ".join(
        f"replace(substring_index(name, ' ', {num_words}), ' ')" for num_words in (2, 3)
    )
    match_keys = names.filter("name != ''").selectExpr(
        "name", f"explode(array_distinct(array({prefixes_sql}))) AS letters"
    )
    species, max_lengths = materialize_with_metrics(
        reference_taxa.filter("taxon_rank = 'SPECIES'").selectExpr(
            "taxon_key",
            "replace(name, ' ') AS letters",
            "left(name, 1) || substring_index(name, ' ', -1) AS abbreviation",
        ),
        letters="coalesce(max(length(letters)), 0)",
    )
    genera = reference_taxa.filter("taxon_rank = 'GENUS'").selectExpr(
        "taxon_key", "'genus'", "name"
    )
    lookup_df = species.selectExpr(
        "taxon_key",
        "stack(2, 'variant', letters, 'abbreviated', abbreviation) AS (kind, letters)",
    ).union(genera)
    exact_matches = checkpoint(join_lookup(match_keys, lookup_df, ["letters"]))

    unmatched_df = match_keys.join(exact_matches, "name", "anti")
    eligible_df = unmatched_df.filter(
        F.length("letters") <= max_lengths["letters"] + max_deletions
    )
    targets = _explode_deletion_variants(species, max_deletions).selectExpr(
        "taxon_key", "letters AS target", "rest"
    )
    fuzzy_matches = salted_join(
        _explode_deletion_variants(eligible_df, max_deletions), targets, ["rest"]
    ).selectExpr(
        "name",
        "taxon_key",
        "'misspelt' AS kind",
        "greatest(length(letters), length(target)) - length(rest) AS slips",
        "levenshtein(letters, target) AS edits",
    )
    genus_penalty_sql = "int(kind = 'genus') AS edits"
    return fuzzy_matches.union(
        exact_matches.selectExpr(
            "name", "taxon_key", "kind", "0 AS slips", genus_penalty_sql
        )
    )


def _explode_deletion_variants(df: DataFrame, max_deletions: int) -> DataFrame:
    """Explode ``letters`` into variants (``rest``) with up to ``max_deletions`` characters deleted.

    Similar strings share a variant, so using it as a join key avoids a cross join. Characters are
    deleted from right to left, and a ``cut`` of 0 deletes nothing.
    """
    variants = df.selectExpr("*", "letters AS rest", "length(letters) + 1 AS cut")
    for _ in range(max_deletions):
        variants = variants.withColumn(
            "cut", F.expr("explode(sequence(0, greatest(cut - 1, 0)))")
        )
        variants = variants.withColumn(
            "rest", F.expr("left(rest, cut - 1) || substr(rest, cut + 1)")
        )
    return variants.drop("cut").hint("merge")
