"""Impute the country from coordinates for records whose country code is missing or unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions import grid
from effortmap.functions.text import country_code
from effortmap.learning.evaluation import EvaluationResult
from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import checkpoint, spill

_TILE = ["tile_y", "tile_x"]

# A tile is 1/64 of a grid cell on each side, and a level merges 2^level tiles per side. Tile
# indices are offset to be positive, so that one square at the last level covers the whole globe.
_LEVELS = (0, 2, 4, 6, 8, 13)
_GRID_CELL_LEVEL = 6
_TILE_OFFSET = 4096


def impute_countries(
    clean: DataFrame, countries: DataFrame, first_test_year: int = 2025
) -> EvaluationResult:
    """Predict the most frequent country in the smallest enclosing square that has training rows.

    The model is trained on rows before ``first_test_year`` whose code is in ``countries``. The
    other rows are returned, labelled ``test`` if their country is known and ``missing`` otherwise.
    The baseline is the most frequent country per grid cell. Training and scoring both run on
    per-tile counts.
    """
    lookup = countries.selectExpr(
        "country_code AS code", "country_code AS known_country"
    )
    with_code = clean.filter(grid.has_valid_coordinates()).withColumn(
        "code", country_code()
    )
    rows = spill(
        join_lookup(with_code, lookup, ["code"], "left").selectExpr(
            "occurrence_id",
            f"""CASE WHEN known_country IS NULL THEN 'missing'
                     WHEN year < {first_test_year} THEN 'train' ELSE 'test' END AS role""",
            "known_country",
            f"{_tile_index_sql('latitude')} AS tile_y",
            f"{_tile_index_sql('longitude')} AS tile_x",
        )
    )
    tiles = checkpoint(rows.groupBy(*_TILE, "role", "known_country").count())
    target_tiles = tiles.filter("role != 'train'").select(*_TILE)
    tile_preds = checkpoint(
        _predict(target_tiles, _train(tiles.filter("role = 'train'")))
    )
    accuracy, baseline = (
        tiles.filter("role = 'test'")
        .join(tile_preds, _TILE, "left")
        .selectExpr(
            "sum(if(predicted_country = known_country, count, 0)) / sum(count)",
            "sum(if(cell_country = known_country, count, 0)) / sum(count)",
        )
        .first()
    )
    predictions = join_lookup(
        rows.filter("role != 'train'"), tile_preds, _TILE, "left"
    ).select("occurrence_id", "role", "known_country", "predicted_country")
    return EvaluationResult(predictions, "accuracy", accuracy, baseline)


def _tile_index_sql(coordinate: str) -> str:
    scaled = f"{coordinate} / {grid.CELL_DEGREES} * {2**_GRID_CELL_LEVEL}"
    return f"int(floor({scaled})) + {_TILE_OFFSET}"


def _explode_to_squares(tiles: DataFrame) -> DataFrame:
    """Explode each tile into one row per level, with its enclosing ``square`` at that level."""
    return tiles.withColumn("level", F.expr(f"explode(array{_LEVELS})")).withColumn(
        "square",
        F.expr("shiftleft(shiftright(tile_y, level), 16) + shiftright(tile_x, level)"),
    )


def _train(tiles: DataFrame) -> DataFrame:
    """Return the most frequent training country per square, breaking ties by the smallest code."""
    return (
        _explode_to_squares(tiles)
        .groupBy("level", "square", "known_country")
        .agg(F.expr("sum(count) AS votes"))
        .groupBy("level", "square")
        .agg(F.expr("min_by(known_country, struct(-votes, known_country)) AS winner"))
    )


def _predict(tiles: DataFrame, country_by_square: DataFrame) -> DataFrame:
    return (
        join_lookup(_explode_to_squares(tiles), country_by_square, ["level", "square"])
        .groupBy(*_TILE)
        .agg(
            F.expr("min_by(winner, level) AS predicted_country"),
            F.expr(
                f"min(if(level = {_GRID_CELL_LEVEL}, winner, NULL)) AS cell_country"
            ),
        )
    )
