"""Test that all data quality checks count and store their violations before the run fails."""

import json
from collections import Counter

import pytest

from effortmap.quality import checks
from effortmap.quality.suite import WAREHOUSE_CHECKS
from tests.comparison import collect_sorted_rows
from tests.rows import make_dataframe


def test_warehouse_declares_37_checks():
    counts_by_type = Counter(check.name for check in set(WAREHOUSE_CHECKS))
    assert counts_by_type == {
        "not_null": 23,
        "unique": 9,
        "relationships": 3,
        "accepted_values": 2,
    }


def test_all_checks_are_evaluated_before_the_run_fails(spark, warehouse):
    keys = [None, None, "a", "a", "a", "b", "x", "x"]
    models = {
        "child": make_dataframe(spark, "id int, key string", enumerate(keys)),
        "parent": make_dataframe(spark, "key string", [("a",), ("a",), (None,)]),
    }
    check_suite = [
        checks.NotNull("child", "key"),
        checks.NotNull("child", "id"),
        checks.Unique("child", "key"),
        checks.AcceptedValues("child", "key", ("a", "b")),
        checks.Relationship("child", "key", "parent"),
    ]
    with pytest.raises(checks.ChecksFailed, match="child.key unique: 2") as exc_info:
        checks.run_checks(warehouse, check_suite, models)

    assert list(exc_info.value.failures.values()) == [2, 2, 1, 3]
    assert collect_sorted_rows(warehouse.read(checks.RESULTS_TABLE).drop("model")) == [
        ("id", "not_null", 0, True),
        ("key", "accepted_values", 1, False),
        ("key", "not_null", 2, False),
        ("key", "relationships", 3, False),
        ("key", "unique", 2, False),
    ]
    failed_ids_by_check = {}
    for name, row in collect_sorted_rows(
        warehouse.read(checks.VIOLATIONS_TABLE), "check_name", "row"
    ):
        failed_ids_by_check.setdefault(name, []).append(json.loads(row)["id"])
    assert failed_ids_by_check == {
        "not_null": [0, 1],
        "unique": [2, 3, 4, 6, 7],
        "accepted_values": [6, 7],
        "relationships": [5, 6, 7],
    }

    checks.run_checks(warehouse, [checks.Unique("child", "id")], models)
    assert warehouse.read(checks.VIOLATIONS_TABLE).isEmpty()
