"""Compute and apply changes between two snapshots that each have one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, isnull, struct, when

from caretally.operators.joins import join_null_safe

ADDED = "added"
DROPPED = "dropped"
CHANGED = "changed"


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that differ, with their ``change`` type and new values (old values for dropped keys)."""
    values = struct(*(name for name in new.columns if name not in keys))
    change_type = (
        when(isnull("_old"), ADDED).when(isnull("_new"), DROPPED).otherwise(CHANGED)
    )
    return (
        join_null_safe(
            old.select(*keys, values.alias("_old")),
            new.select(*keys, values.alias("_new")),
            keys,
            "full",
        )
        .where(~equal_null("_old", "_new"))
        .select(
            *keys,
            change_type.alias("change"),
            coalesce("_new", "_old").alias("_values")
        )
        .select(*keys, "change", "_values.*")
    )


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a change log to a snapshot, upserting added and changed rows and deleting dropped ones."""
    unchanged = join_null_safe(snapshot, changes.select(*keys), keys, "left_anti")
    return unchanged.unionByName(changes.where(col("change") != DROPPED).drop("change"))
