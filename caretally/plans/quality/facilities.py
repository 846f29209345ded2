"""Reports on the mapping from facility names to units, for maintainers of the mapping rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, coalesce, isnotnull, size

from caretally.functions.units import (
    LEGACY_RULES,
    UnitRule,
    first_matching_unit,
    prefix_unit,
    rule_unit,
)
from caretally.operators.aggregates import pivot_counts_by_source, row_total
from caretally.sources.tables import SCHEMAS, read_table, read_tables

FACILITY_TABLES = tuple(
    table for table, columns in SCHEMAS.items() if "facility" in columns
)


def facility_unit_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every facility name in use with its unit under both rule sets, showing where indicators disagree."""
    tables = dict(zip(FACILITY_TABLES, read_tables(spark, input_dir, *FACILITY_TABLES)))
    unit_by_prefix = prefix_unit()
    unit_by_rules = rule_unit()
    return pivot_counts_by_source(tables, ["facility"]).select(
        "facility",
        unit_by_prefix.alias("prefix_unit"),
        unit_by_rules.alias("rule_unit"),
        (unit_by_prefix == unit_by_rules).alias("agree"),
        row_total(FACILITY_TABLES).alias("row_count"),
        size(array_remove(array(*FACILITY_TABLES), 0)).alias("table_count"),
    )


def legacy_facility_units(
    spark: SparkSession, input_dir: str, rules: Sequence[UnitRule] = LEGACY_RULES
) -> DataFrame:
    """Map pre-merger facility names in check-ups to their current unit, leaving other names unchanged."""
    current_unit = first_matching_unit("facility", rules)
    return read_table(spark, input_dir, "checkups").select(
        "seq",
        "facility",
        coalesce(current_unit, "facility").alias("unit"),
        current_unit.isNotNull().alias("renamed"),
    )


def legacy_names_in_use(
    spark: SparkSession, input_dir: str, rules: Sequence[UnitRule] = LEGACY_RULES
) -> DataFrame:
    """List the pre-merger facility names still used by any source system, with their current unit."""
    directory = facility_unit_directory(spark, input_dir)
    mapped = directory.select(
        "facility", first_matching_unit("facility", rules).alias("unit"), "row_count"
    )
    return mapped.where(isnotnull("unit"))
