"""The four data quality check types and the functions that run them."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.operators.joins import join_lookup
from effortmap.sources.tables import empty_table
from effortmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RESULTS_TABLE = "audit.check_results"
VIOLATIONS_TABLE = "audit.violating_rows"

_VIOLATIONS_SCHEMA = (
    "model string, column_name string, check_name string, value string, row string"
)

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A constraint on one column of a model."""

    model: str
    column: str
    name: ClassVar[str]

    @abstractmethod
    def violating_rows(self, models: Models) -> DataFrame:
        """Return the model's rows that violate the constraint."""


@dataclass(frozen=True)
class NotNull(Check):
    """Each row with a null in the column is a violation."""

    name = "not_null"

    def violating_rows(self, models: Models) -> DataFrame:
        return models[self.model].filter(f"{self.column} IS NULL")


@dataclass(frozen=True)
class ValueCheck(Check):
    """A constraint on the column's distinct non-null values."""

    @abstractmethod
    def bad_values(self, models: Models) -> DataFrame:
        """Return the values that violate the constraint, each with its ``violations`` count."""

    def violating_rows(self, models: Models) -> DataFrame:
        return join_lookup(
            models[self.model], self.bad_values(models), [self.column], "semi"
        )

    def _value_counts(self, models: Models) -> DataFrame:
        non_null_rows = models[self.model].filter(f"{self.column} IS NOT NULL")
        return non_null_rows.groupBy(self.column).agg(F.expr("count(*) AS row_count"))


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Each duplicated value counts as one violation."""

    name = "unique"

    def bad_values(self, models: Models) -> DataFrame:
        duplicates = self._value_counts(models).filter("row_count > 1")
        return duplicates.selectExpr(self.column, "1L AS violations")


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Each distinct value not in ``accepted`` counts as one violation."""

    accepted: tuple[str, ...]
    name = "accepted_values"

    def bad_values(self, models: Models) -> DataFrame:
        invalid = self._value_counts(models).filter(
            ~F.col(self.column).isin(*self.accepted)
        )
        return invalid.selectExpr(self.column, "1L AS violations")


@dataclass(frozen=True)
class Relationship(ValueCheck):
    """Each row whose foreign key is missing from the same column of ``parent`` is a violation."""

    parent: str
    name = "relationships"

    def bad_values(self, models: Models) -> DataFrame:
        orphans = self._value_counts(models).join(
            models[self.parent], self.column, "anti"
        )
        return orphans.selectExpr(self.column, "row_count AS violations")


class ChecksFailed(RuntimeError):
    """Raised when at least one data quality check finds violations."""

    def __init__(self, failures: Mapping[Check, int]):
        self.failures = dict(failures)
        messages = (
            f"{c.model}.{c.column} {c.name}: {count}" for c, count in failures.items()
        )
        super().__init__(f"{'; '.join(messages)} (see {VIOLATIONS_TABLE})")


def run_checks(
    warehouse: Warehouse, checks: Sequence[Check], models: Models, enforce: bool = True
) -> DataFrame:
    """Run all checks, writing one result row per check and any violating rows to audit tables.

    With ``enforce``, raise :class:`ChecksFailed` after writing both tables if any check failed.
    """
    violations = count_violations(checks, models)
    failures = {check: count for check, count in violations.items() if count}
    result_rows = [
        {**_check_labels(check), "violations": count, "passed": count == 0}
        for check, count in violations.items()
    ]
    results = warehouse.replace(
        RESULTS_TABLE,
        warehouse.spark.createDataFrame(pa.Table.from_pylist(result_rows)).coalesce(1),
    )
    empty_df = empty_table(warehouse.spark, _VIOLATIONS_SCHEMA)
    violation_dfs = [_get_violating_rows(check, models) for check in failures]
    warehouse.replace(
        VIOLATIONS_TABLE, reduce(DataFrame.unionByName, violation_dfs, empty_df)
    )
    log.info("%d of %d checks passed", len(violations) - len(failures), len(violations))
    if failures and enforce:
        raise ChecksFailed(failures)
    return results


def count_violations(checks: Sequence[Check], models: Models) -> dict[Check, int]:
    """Return the violation count for each check."""
    totals = dict(count_violations_by_index(checks, models).collect())
    return {check: totals.get(index, 0) for index, check in enumerate(checks)}


def count_violations_by_index(checks: Sequence[Check], models: Models) -> DataFrame:
    """Count violations per check index in a single query.

    A model's not-null checks share a scan with its first uniqueness check.
    """
    check_indices = {check: index for index, check in enumerate(checks)}
    count_dfs = []
    for model in dict.fromkeys(check.model for check in checks):
        model_checks = [check for check in check_indices if check.model == model]
        unique_check = next(
            (check for check in model_checks if isinstance(check, Unique)), None
        )
        count_exprs = {
            c: f"count_if({c.column} IS NULL)"
            for c in model_checks
            if isinstance(c, NotNull)
        }
        if unique_check:
            count_exprs[unique_check] = f"bigint(count({unique_check.column}) > 1)"
        if count_exprs:
            structs = (
                f"struct({check_indices[c]} AS n, {sql} AS violations)"
                for c, sql in count_exprs.items()
            )
            grouped = models[model].groupBy(
                *([unique_check.column] if unique_check else [])
            )
            count_dfs.append(
                grouped.agg(F.expr(f"array({', '.join(structs)}) AS found"))
                .filter("array_max(found.violations) > 0")
                .select(F.inline("found"))
            )
        count_dfs += [
            check.bad_values(models).selectExpr(
                f"{check_indices[check]} AS n", "violations"
            )
            for check in model_checks
            if check not in count_exprs
        ]
    return reduce(DataFrame.union, count_dfs).groupBy("n").sum("violations")


def _check_labels(check: Check) -> dict[str, str]:
    return {"model": check.model, "column_name": check.column, "check_name": check.name}


def _get_violating_rows(check: Check, models: Models) -> DataFrame:
    rows = check.violating_rows(models).selectExpr(
        f"CAST({check.column} AS STRING) AS value", "to_json(struct(*)) AS row"
    )
    return rows.withColumns(
        {name: F.lit(label) for name, label in _check_labels(check).items()}
    )
