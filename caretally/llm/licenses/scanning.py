"""Assign a license to each file by joining on its ancestor folders, using only built-in functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    when,
)

from caretally.llm.joins import skew_join, materialize_with_broadcast_hint
from caretally.llm.licenses.matching import LicenseMatcher
from caretally.llm.licenses.notices import precedence, detect_declared_licenses
from caretally.llm.licenses.templates import TEMPLATES, UNKNOWN
from caretally.llm.tables import text_or_empty

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([._-](?!(py|js|ts|go|rs|c|h|java)\z)[^/]*)?\z"
)


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.55,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``cosine``, ``inherited_from`` and ``licenses`` for each file.

    ``files`` must have ``doc_id``, ``path`` and ``text``. A file gets the license of the template most similar to one
    of its passages, with a cosine of at least ``min_cosine``. A grant takes precedence over "all rights reserved",
    which is ignored in files that reference a license file; ties are broken by higher cosine, then by name. A notice
    that negates a license or names a different version yields ``unknown``, as does a license file that matches
    neither in full nor in its opening paragraphs. ``licenses`` lists every license found, including those of bundled
    components later in the file.

    A file that declares no license inherits from the license file, recognized or not, in its nearest ancestor folder.
    That file's path is ``inherited_from``. If there is none, the license is null. Paths are split on slashes, and
    repeated or leading slashes are ignored.

    Null text is treated as empty, and files without a path are excluded from inheritance in both directions. Texts
    are never truncated. Each input row produces one output row, including duplicates and rows with a null id; empty
    input produces empty output. Other columns are ignored.
    """
    path_segments = array_remove(split("path", "/"), "")
    files = files.select(
        struct("doc_id", "path").alias("file"),
        text_or_empty().alias("text"),
        coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)).alias(
            "is_license_file"
        ),
        array_join(
            F.slice(path_segments, 1, greatest(size(path_segments) - 1, lit(0))), "/"
        ).alias("folder"),
    )
    declared = materialize_with_broadcast_hint(
        detect_declared_licenses(files, LicenseMatcher(templates, min_cosine, files))
    )
    file_licenses = files.drop("text").join(declared, "file", "left")
    is_unrecognised = col("is_license_file") & isnull("license")
    unknown_defaults = {"license": lit(UNKNOWN), "licenses": lit([UNKNOWN])}
    file_licenses = file_licenses.withColumns(
        {
            name: when(is_unrecognised, value).otherwise(col(name))
            for name, value in unknown_defaults.items()
        }
    )

    resolved = skew_join(
        file_licenses,
        _resolve_folder_licenses(files, file_licenses),
        ["folder"],
        ["file"],
        "left",
    )
    inherits = isnull("license")
    license_columns = {
        name: when(inherits, col("source")[name]).otherwise(col(name))
        for name in declared.columns[1:]
    }
    resolved = resolved.withColumns(
        license_columns | {"inherited_from": when(inherits, col("source.path"))}
    )
    return resolved.select("file.*", "license", "cosine", "inherited_from", "licenses")


def _resolve_folder_licenses(files: DataFrame, file_licenses: DataFrame) -> DataFrame:
    """Return the license ``source`` for each folder that has one. Ancestors are expanded per folder, not per file."""
    rank = precedence(col("license"), col("cosine"), "file.path", "licenses")
    declared = (
        file_licenses.where("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.min(rank).alias("source"))
    )

    folders = (
        files.where(isnotnull("folder"))
        .groupBy("folder")
        .agg(count("*").alias("files"))
    )
    depth = explode(sequence(lit(0), size(split("folder", "/"))))
    ancestors = folders.withColumn("depth", depth).withColumn(
        "ancestor", expr("substring_index(folder, '/', depth)")
    )
    declared = declared.join(
        ancestors.groupBy("ancestor").agg(count("*").alias("uses")), "ancestor"
    )
    candidates = skew_join(ancestors, declared, ["ancestor"], ["folder"], "inner")
    return candidates.groupBy("folder").agg(
        max_by("source", "depth").alias("source"), F.max("files").alias("uses")
    )
