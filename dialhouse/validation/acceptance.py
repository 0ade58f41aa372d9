"""Acceptance checks that a contact table must pass before sign-off."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialhouse.feeds import contacts
from dialhouse.feeds.contact_columns import JSON_COLUMNS, LEVEL_COLUMNS
from dialhouse.functions.logic import any_of, total
from dialhouse.functions.text import is_blank
from dialhouse.operators.schema import union_with_labels
from dialhouse.validation import content, reconcile
from dialhouse.validation.catalog import schema_differences
from dialhouse.warehouse.setup import catalog_columns
from dialhouse.warehouse.table import Table


@dataclass(frozen=True)
class _CheckContext:
    """Inputs shared by the checks. ``stored`` is the table's data as read through the catalog."""

    table: Table
    stored: DataFrame
    history: DataFrame | None
    run_time: datetime | None


@dataclass(frozen=True)
class Check:
    """A function that builds a check's full report, and a SQL expression for the finding count per report row."""

    report: Callable[[_CheckContext], DataFrame]
    findings: str
    needs_history: bool = False


CHECKS = {
    "check_schema_diff": Check(lambda ctx: _staging_schema_differences(ctx.table), "1"),
    "check_load_coverage": Check(
        lambda ctx: content.load_coverage(ctx.stored), "total_rows - distinct_contacts"
    ),
    "check_duplicate_keys": Check(
        lambda ctx: content.duplicate_keys(ctx.stored, contacts.ID), "1"
    ),
    "check_hierarchy_columns": Check(
        lambda ctx: content.hierarchy_mismatches(ctx.stored), "1"
    ),
    "check_hierarchy_population": Check(
        lambda ctx: content.hierarchy_population(ctx.stored),
        " + ".join(f"level_{n}_empty" for n in LEVEL_COLUMNS),
    ),
    "blank_string_report": Check(
        lambda ctx: content.blank_strings(ctx.stored, JSON_COLUMNS), "empty_value_count"
    ),
    "check_latest_status": Check(
        lambda ctx: reconcile.latest_status(ctx.history, ctx.stored),
        "if(validation_status = 'LATEST MATCHES', 0, contact_count)",
        needs_history=True,
    ),
    "check_full_reconcile": Check(
        lambda ctx: reconcile.full_reconciliation(ctx.history, ctx.stored),
        "if(validation_status = 'LATEST_MATCHES', 0, contact_count)",
        needs_history=True,
    ),
    "check_local_shift_summary": Check(
        lambda ctx: reconcile.local_shift_summary(
            reconcile.local_shift_pairs(ctx.history, ctx.stored, ctx.run_time)
        ),
        "if(validation_status = 'MATCH', 0, record_count)",
        needs_history=True,
    ),
}


def count_acceptance_failures(target: Table, *source_dfs: DataFrame) -> DataFrame:
    """Validate the current target against its source records and return the ``faults`` count per ``check_name``."""
    target_df = target.read()
    in_source = F.col("in_source")
    target_rows = F.col("target_rows")
    version_dfs = (
        contacts.flatten(source_df, [contacts.ID, contacts.UPDATED])
        for source_df in source_dfs
    )
    expected_df = contacts.get_latest_update_times(reduce(DataFrame.union, version_dfs))
    summary_df = reconcile.compare_update_times(expected_df, target_df).agg(
        F.count_if(target_rows > 1).alias("duplicate_contacts"),
        F.count_if(target_rows == 0).alias("missing_contacts"),
        F.count_if(~in_source).alias("extra_contacts"),
        total(target_rows - F.col("matching_rows"), where=in_source).alias(
            "timestamp_mismatches"
        ),
    )
    failures_by_check = {
        "schema_differences": _staging_schema_differences(target),
        "blank_levels": target_df.filter(any_of(map(is_blank, LEVEL_COLUMNS.values()))),
    }
    counts = {
        name: df.agg(F.count("*").alias("faults"))
        for name, df in failures_by_check.items()
    }
    return summary_df.unpivot([], summary_df.columns, "check_name", "faults").union(
        union_with_labels("check_name", counts)
    )


def run_checks(
    target: Table,
    history_df: DataFrame | None = None,
    run_time: datetime | None = None,
    checks: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Run the named ``CHECKS`` on a live contact table and return their full reports. No table is modified.

    Runs all checks by default, skipping those that need version history if ``history_df`` is not provided.
    """
    available_checks = [
        name
        for name, check in CHECKS.items()
        if history_df is not None or not check.needs_history
    ]
    for name in checks:
        if name not in available_checks:
            raise ValueError(
                f"{name} needs a history"
                if name in CHECKS
                else f"there is no check named {name}"
            )
    ctx = _CheckContext(target, _read_from_catalog(target), history_df, run_time)
    return {name: CHECKS[name].report(ctx) for name in checks or available_checks}


def count_findings(target: Table, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize each ``run_checks`` report with its finding count, pass/fail status and the target's row count."""
    counts = {
        name: report.agg(total(F.expr(CHECKS[name].findings)).alias("found"))
        for name, report in reports.items()
    }
    row_count = _read_from_catalog(target).select(F.count("*")).scalar()
    return (
        union_with_labels("check_name", counts)
        .selectExpr("check_name", "found AS finding_count", "found = 0 AS passed")
        .withColumn("target_rows", row_count)
    )


def _read_from_catalog(target: Table) -> DataFrame:
    return target.warehouse.spark.table(target.catalog_name)


def _staging_schema_differences(target: Table) -> DataFrame:
    return schema_differences(catalog_columns(target, target.staging), [target.name])
