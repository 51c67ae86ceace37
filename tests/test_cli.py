"""Test the CLI end to end, from an empty directory to exported reports."""

import csv
import re
from pathlib import Path

import pytest

from effortmap.catalog import get_all_queries
from effortmap.cli import main
from effortmap.session import YEARS_KEY
from effortmap.sources.pages import land_pages
from tests.rows import make_message, page, record, table, write_tables


@pytest.fixture
def data(spark, tmp_path):
    fields = {
        "species": "Avis nova",
        "decimalLatitude": 1,
        "decimalLongitude": 1,
        "year": 2020,
    }
    pages = [
        page(n, [{"occurrenceID": f"p{n}", "month": 1, **fields}]) for n in range(2)
    ]
    land_pages(table(spark, "harvest_pages", pages), f"{tmp_path}/pages")
    records = [record(1), record(2, year=2026)]
    feed = [make_message(1, 1, latitude=9.0)]
    return write_tables(tmp_path, occurrences=records, occurrence_feed=feed)


@pytest.fixture
def run(warehouse):
    def run_command(*args):
        return main([*args, "--warehouse", warehouse.root, "--name", warehouse.name])

    return run_command


def read_exported_counts(output_dir):
    lines_per_file = (
        part_file.read_text().splitlines() for part_file in output_dir.glob("*.csv")
    )
    rows = (row for lines in lines_per_file for row in csv.DictReader(lines))
    return {row["grid_cell"]: int(row["total_observations"]) for row in rows}


def test_list_prints_all_query_names(capsys):
    assert main(["list"]) == 0
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


def test_all_queries_are_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", guide, re.MULTILINE) == list(get_all_queries())


def test_query_prints_or_exports(data, tmp_path, capsys):
    assert main(["query", "continent_share", "--data", data]) == 0
    assert "Europe" in capsys.readouterr().out
    main(
        [
            "query",
            "zscore_report",
            "--data",
            data,
            "--output",
            f"{data}/out",
            "--format",
            "csv",
        ]
    )
    assert read_exported_counts(tmp_path / "out") == {"50_10": 2}


def test_warehouse_lifecycle(data, run, tmp_path):
    assert run("show", "bias_metrics") == 1
    assert run("seed", "--records", f"{data}/occurrences.parquet") == 0
    assert run("gate", "--threshold", "3") == 1
    assert run("load", "--pages", f"{data}/pages", "--total", "20") == 0
    assert run("gate", "--threshold", "3") == 0
    assert run("stream", "load_pages", "--landing", f"{data}/pages") == 0
    assert (
        run("refresh", "--pages", f"{data}/pages", "--threshold", "4", "--strict") == 0
    )
    assert run("build", "staging") == 0
    assert run("check") == 0
    assert (
        run("show", "bias_metrics", "--output", f"{data}/out", "--format", "csv") == 0
    )
    assert read_exported_counts(tmp_path / "out") == {"50_10": 2, "0_0": 2}

    assert (
        run("query", "zscore_report", "--output", f"{data}/asked", "--format", "csv")
        == 0
    )
    assert read_exported_counts(tmp_path / "asked") == {"50_10": 2, "0_0": 2}
    assert run("update", "--feed", f"{data}/occurrence_feed.parquet") == 0
    assert run("report") == 0
    assert (
        run("show", "zscore_report", "--output", f"{data}/report", "--format", "csv")
        == 0
    )
    assert read_exported_counts(tmp_path / "report") == {
        "50_10": 1,
        "5_10": 1,
        "0_0": 2,
    }


def test_current_tables_include_records_loaded_between_merges(
    spark, data, run, tmp_path, capsys
):
    fields = {
        "species": "x",
        "decimalLatitude": 1,
        "decimalLongitude": 1,
        "year": 2020,
        "month": 1,
    }
    high_offset_page = page(9, [{"key": "far", **fields}], page_offset=100_000)
    land_pages(table(spark, "harvest_pages", [high_offset_page]), f"{data}/far")
    feed_args = ["--feed", f"{data}/occurrence_feed.parquet", "--eligible-only"]
    run("seed", "--records", f"{data}/occurrences.parquet")
    run("merge", *feed_args)
    run("load", "--pages", f"{data}/far", "--id-field", "key")
    run("merge", *feed_args, "--output", f"{data}/out", "--format", "csv")
    assert read_exported_counts(tmp_path / "out") == {"50_10": 2, "0_0": 1}

    run("history", *feed_args)
    assert "|far" in capsys.readouterr().out
    run("history", "--as-of", "2001-01-01")
    assert "|far" not in capsys.readouterr().out


def test_merge_and_backfill(data, run, tmp_path, configure, caplog):
    run("seed", "--records", f"{data}/occurrences.parquet")
    feed_path = f"{data}/occurrence_feed.parquet"
    assert (
        run("merge", "--feed", feed_path, "--output", f"{data}/out", "--format", "csv")
        == 0
    )
    assert read_exported_counts(tmp_path / "out") == {"50_10": 1, "5_10": 1}
    configure(YEARS_KEY, "1900-2025")
    assert run("backfill") == 0
    assert run("backfill", "--conf", f"{YEARS_KEY}=1900-2026") == 0
    assert "rewrote the years [2026]" in caplog.text
