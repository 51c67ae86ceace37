"""Test that trained models beat their baselines on held-out data, without data leakage."""

import math
from collections import defaultdict

import numpy as np
import pytest

from effortmap.learning import countries, effort, missing_species, queries, ranges
from effortmap.models.cleaning import read_clean_rows
from effortmap.sources.tables import read_table
from tests.comparison import collect_sorted_rows, run_sql_as_tuples
from tests.rows import box, clean, make_numbered_records, shape, table


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_expected_effort_covers_inhabited_cells(spark, data_dir, sample_dir):
    expected = run_sql_as_tuples(
        data_dir,
        """SELECT lat_bin, lon_bin, ((floor(lat_bin / 5) + floor(lon_bin / 5) + 100) % 5)::INT,
                  coalesce(observations, 0)
           FROM (SELECT DISTINCT floor(latitude)::INT AS lat_bin, floor(longitude)::INT AS lon_bin
                 FROM settlements
                 WHERE floor(latitude) BETWEEN -90 AND 89 AND floor(longitude) BETWEEN -180 AND 179)
           LEFT JOIN degree_cells USING (lat_bin, lon_bin)""",
        "degree_cells",
    )
    actual = collect_sorted_rows(queries.expected_effort_model(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(expected)
    for *_, observations, predicted, residual in actual:
        assert predicted + residual == pytest.approx(math.log1p(observations), abs=1e-9)
    if data_dir == sample_dir:
        *_, observations, _, residuals = np.transpose(actual)
        assert np.mean(residuals**2) <= 0.95 * np.var(np.log1p(observations))


def test_fold_counts_do_not_leak_into_own_predictions(spark, sample_dir):
    clean_df = read_clean_rows(spark, sample_dir)
    settlements_df = read_table(spark, sample_dir, "settlements")

    def predict_first_fold(df):
        predictions_df = effort.expected_effort(df, settlements_df).predictions
        return np.array(
            collect_sorted_rows(
                predictions_df.filter("fold = 0"), "lat_bin", "lon_bin", "predicted"
            )
        )

    other_folds_df = clean_df.filter("pmod((lat_bin + lon_bin) div 5, 5) != 0")
    assert predict_first_fold(other_folds_df) == pytest.approx(
        predict_first_fold(clean_df)
    )


def test_seasonal_clusters_are_compact_and_converged(spark, data_dir, sample_dir):
    share_exprs = ", ".join(f"avg((month = {month})::INT)" for month in range(1, 13))
    expected = run_sql_as_tuples(
        data_dir,
        f"""SELECT grid_cell, count(*), [{share_exprs}] FROM silver_build
            GROUP BY grid_cell HAVING count(*) > 27 ORDER BY grid_cell""",
        "silver_build",
    )
    actual = collect_sorted_rows(queries.seasonal_cell_clusters(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    profiles = np.array([row[2] for row in expected])
    clusters = np.array([row[2] for row in actual])
    centroids = {
        cluster: profiles[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    assigned_distances = [
        math.dist(profile, centroids[cluster])
        for profile, cluster in zip(profiles, clusters)
    ]
    assert [row[3] for row in actual] == pytest.approx(assigned_distances, abs=1e-9)
    if data_dir == sample_dir:
        nearest_distances = [
            min(math.dist(profile, centroid) for centroid in centroids.values())
            for profile in profiles
        ]
        assert set(centroids) == {0, 1, 2, 3}
        assert np.mean(np.isclose(assigned_distances, nearest_distances)) >= 0.95
        assert np.sum(np.square(assigned_distances)) <= 0.85 * np.sum(
            (profiles - profiles.mean(axis=0)) ** 2
        )


def test_forecast_predicts_unrecorded_species_and_beats_popularity_baseline(
    spark, data_dir, sample_dir
):
    train_species = defaultdict(set)
    test_species = defaultdict(set)
    cells_by_species = defaultdict(set)
    sightings_sql = "SELECT DISTINCT grid_cell, species, year > 2022 FROM silver_build"
    for cell, species, is_test in run_sql_as_tuples(
        data_dir, sightings_sql, "silver_build"
    ):
        (test_species if is_test else train_species)[cell].add(species)
        if not is_test:
            cells_by_species[species].add(cell)
    ranked_species = sorted(
        cells_by_species, key=lambda species: (-len(cells_by_species[species]), species)
    )
    baseline_predictions = {
        cell: [species for species in ranked_species if species not in names][:10]
        for cell, names in train_species.items()
        if len(names) >= 5
    }

    forecast = missing_species.forecast_species(read_clean_rows(spark, data_dir))
    actual = collect_sorted_rows(forecast.predictions)
    expected_ranks = [
        (cell, n + 1)
        for cell, names in baseline_predictions.items()
        for n in range(len(names))
    ]
    assert [row[:2] for row in actual] == sorted(expected_ranks)
    assert len({(row[0], row[2]) for row in actual}) == len(actual)
    for cell, _, species, found_later in actual:
        assert species in cells_by_species and species not in train_species[cell]
        assert found_later == (species in test_species[cell])
    if data_dir == sample_dir:
        baseline_hits = [
            name in test_species[cell]
            for cell, names in baseline_predictions.items()
            for name in names
        ]
        assert forecast.baseline == pytest.approx(np.mean(baseline_hits))
        assert forecast.score == pytest.approx(np.mean([row[3] for row in actual]))
        assert forecast.score >= 1.25 * forecast.baseline


def test_held_out_years_do_not_leak_into_forecast(spark, sample_dir):
    def collect_predictions(df):
        predictions_df = missing_species.forecast_species(df).predictions
        return collect_sorted_rows(predictions_df, "grid_cell", "position", "species")

    clean_df = read_clean_rows(spark, sample_dir)
    assert collect_predictions(clean_df) == collect_predictions(
        clean_df.filter("year <= 2022")
    )


def test_country_imputation_matches_or_beats_cell_mode_baseline(
    spark, data_dir, sample_dir
):
    imputed = countries.impute_countries(
        read_clean_rows(spark, data_dir), read_table(spark, data_dir, "countries")
    )
    [(invalid_count, conflict_count, accuracy, baseline)] = run_sql_as_tuples(
        data_dir,
        """WITH usable AS (
               SELECT s.* EXCLUDE (country_code), c.country_code AS known,
                      if(known IS NULL, 'missing', if(year < 2025, 'train', 'test')) AS part
               FROM silver_build AS s
               LEFT JOIN countries AS c ON c.country_code = upper(trim(s.country_code, ' '))
               WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
           ), votes AS (
               SELECT grid_cell, known AS vote FROM usable WHERE part = 'train' GROUP BY 1, 2
               QUALIFY row_number() OVER (PARTITION BY grid_cell ORDER BY count(*) DESC, known) = 1)
           SELECT count(*) FILTER (role IS DISTINCT FROM part
                      OR known_country IS DISTINCT FROM known
                      OR predicted_country IS NULL
                      OR predicted_country NOT IN (SELECT known FROM usable WHERE part = 'train')),
                  count(DISTINCT (latitude, longitude, predicted_country))
                      - count(DISTINCT (latitude, longitude)),
                  avg((predicted_country = known)::INT),
                  avg((coalesce(vote, '') = known)::INT)
           FROM (FROM usable WHERE part != 'train')
           LEFT JOIN votes USING (grid_cell) FULL JOIN found USING (occurrence_id)""",
        "silver_build",
        found=imputed.predictions,
    )
    assert (invalid_count, conflict_count) == (0, 0)
    assert (imputed.score, imputed.baseline) == pytest.approx((accuracy, baseline))
    if data_dir == sample_dir:
        assert accuracy >= baseline


def test_no_country_is_predicted_without_training_rows(spark):
    records = make_numbered_records(
        [{"country_code": "AA", "year": 2025}, {"country_code": "ZZ"}]
    )
    countries_df = table(spark, "countries", [("AA",)])
    imputed = countries.impute_countries(clean(spark, records), countries_df)
    assert collect_sorted_rows(imputed.predictions) == [
        ("0", "test", "AA", None),
        ("1", "missing", None, None),
    ]


def test_range_model_predicts_probability_for_every_species_and_land_cell(
    spark, data_dir, sample_dir
):
    model = ranges.presence_probabilities(
        read_clean_rows(spark, data_dir),
        read_table(spark, data_dir, "land_shapes"),
        read_table(spark, data_dir, "settlements"),
    )
    [(pair_count,)] = run_sql_as_tuples(
        data_dir,
        """SELECT count(DISTINCT species) * (SELECT count(*) FROM land_area_bias) FROM silver_build
           WHERE floor(latitude) BETWEEN -90 AND 89 AND floor(longitude) BETWEEN -180 AND 179""",
        "silver_build",
        "land_area_bias",
    )
    valid_count_expr = "count_if(presence_probability BETWEEN 0 AND 1)"
    assert collect_sorted_rows(model.predictions, "count(*)", valid_count_expr) == [
        (pair_count, pair_count)
    ]
    if data_dir == sample_dir:
        assert model.score <= 0.9 * model.baseline


def make_synthetic_ranges(spark, visit_count_fn):
    """Fit the range model on synthetic western, eastern and widespread species.

    Each grid cell gets ``visit_count_fn(y, x)`` records.
    """
    records = make_numbered_records(
        {"latitude": y + 1.0, "longitude": x + 1.0, "species": species}
        for y in range(0, 30, 5)
        for x in range(0, 80, 5)
        for visit in range(visit_count_fn(y, x))
        for species in [
            ["everywhere", "everywhere", "western" if x < 40 else "eastern"][visit % 3]
        ]
    )
    land_df = table(spark, "land_shapes", [shape(1, box(0, 0, 80, 30))])
    empty_settlements_df = table(spark, "settlements", [])
    return ranges.presence_probabilities(
        clean(spark, records), land_df, empty_settlements_df
    )


def test_range_model_predicts_presence_in_unsampled_cell_within_range(spark):
    predictions_df = make_synthetic_ranges(
        spark, lambda y, x: 0 if (y, x) == (15, 15) else 3
    ).predictions
    unsampled_df = predictions_df.filter("grid_cell = '15_15'")
    probabilities = dict(
        collect_sorted_rows(unsampled_df, "species", "presence_probability")
    )
    assert probabilities["western"] > 0.8 and probabilities["eastern"] < 0.2
    assert collect_sorted_rows(
        predictions_df.filter("observations > 0"), "min(presence_probability)"
    ) == [(1,)]


def test_range_model_recovers_true_range_under_sampling_bias(spark):
    # A single visit records only the widespread species, so a third of the western cells have no
    # record of the western species.
    model = make_synthetic_ranges(
        spark, lambda y, x: 90 if x >= 40 else 1 if (y - x) % 15 == 0 else 12
    )
    western_df = model.predictions.filter(
        "species = 'western' AND presence_probability > 0.5"
    )
    expected_cells = {f"{y}_{x}" for y in range(0, 30, 5) for x in range(0, 40, 5)}
    assert {
        cell for (cell,) in collect_sorted_rows(western_df, "grid_cell")
    } == expected_cells


def test_models_report_not_fitted_without_training_data(spark):
    holdout_only_model = make_synthetic_ranges(
        spark, lambda y, x: 3 * ((y + x) % 25 == 0)
    )
    settlements_df = table(spark, "settlements", [(1, "Town", None, 51.5, 11.5, 100)])
    assert not holdout_only_model.fitted
    assert not effort.expected_effort(
        clean(spark, make_numbered_records([{}])), settlements_df
    ).fitted
