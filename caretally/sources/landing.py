"""Read downloaded files as a table of report files, from any file system that Spark can access.

The landing folder layout is ``<report>/<source>/<file>``. A file's modification time is its load time. All columns
except the content come from ``_metadata``, so filters on them prune the listing and excluded files are not opened.

Spark skips empty files and names that start with a dot or an underscore, which would hide precisely the failed
downloads. These files are found through Hadoop's own listing and read from copies with names that Spark accepts.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_replace,
    replace,
    shiftrightunsigned,
    split,
    substring_index,
    timestamp_millis,
    url_decode,
    when,
    xxhash64,
)

from caretally.filesystem import Folder, escape_glob
from caretally.operators.frames import literal_table
from caretally.runtime import new_scratch_path

# The column holding the URI of a file that should be read in byte ranges, and the minimum size of such a file.
SPLIT_URI = "split_uri"
SPLIT_FROM_BYTES = 16 << 20

_LEVELS = ("report", "source", "file_name")
_SCHEME_AND_HOST = r"\A[^/]*(?://[^/]*)?/"
_COPYING_THREADS = 32
# The text source would decompress files with these extensions.
_PACKED = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def read_landing_folder(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per landed file. Content is read only if a job selects it.

    ``loaded_at`` is the wall-clock time in the session time zone. ``file_id`` is a hash of the file's relative path and
    modification time, so it is stable across scans and changes when a file is downloaded again. ``split_uri``
    is null unless the file is large and Spark's text source can read it as is.
    """
    folder = Folder(spark, location)
    files = _scan_files(spark, folder)
    listing = literal_table(
        spark, zip(folder.names_at_depth(len(_LEVELS))), "name string"
    )
    if skipped := [
        row.name for row in listing.join(files, "name", "left_anti").collect()
    ]:
        files = files.unionByName(
            _copy_and_scan_files(spark, folder, skipped), allowMissingColumns=True
        )

    path_parts = [
        get(split("name", "/"), depth).alias(level)
        for depth, level in enumerate(_LEVELS)
    ]
    file_id = shiftrightunsigned(xxhash64(*path_parts, "modified"), 1).alias("file_id")
    loaded_at = col("modified").cast("timestamp_ntz").alias("loaded_at")
    return files.select(file_id, *path_parts, loaded_at, "content", SPLIT_URI)


def file_uri() -> Column:
    """Return the URI of a row's input file, normalised to match across data sources."""
    return replace(col("_metadata.file_path"), lit(":///"), lit(":/"))


def _scan_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the relative path (``name``), modification time and content of the files that Spark can read directly."""
    path = col("_metadata.file_path")
    modified = col("_metadata.file_modification_time").alias("modified")
    depth = (
        F.size(split(regexp_replace(path, _SCHEME_AND_HOST, ""), "/")) - folder.depth()
    )
    name = url_decode(
        replace(substring_index(path, "/", -len(_LEVELS)), lit("+"), lit("%2B"))
    )
    # Hadoop cannot derive a checksum file name from a file name that contains a colon.
    is_readable = ~substring_index(path, "/", -1).contains(":")
    files = spark.read.load(
        escape_glob(folder.root), "binaryFile", recursiveFileLookup=True
    )
    should_split = (col("_metadata.file_size") >= SPLIT_FROM_BYTES) & ~path.rlike(
        _PACKED
    )
    split_uri = when(should_split, file_uri()).alias(SPLIT_URI)
    return files.where((depth == len(_LEVELS)) & is_readable).select(
        name.alias("name"), modified, "content", split_uri
    )


def _copy_and_scan_files(
    spark: SparkSession, folder: Folder, names: list[str]
) -> DataFrame:
    """Read the files that ``_scan_files`` skips, first streaming the non-empty ones to shared scratch space."""
    staging_folder = Folder(spark, new_scratch_path(spark))

    def stage_file(index: int, name: str) -> tuple[str, str, int] | None:
        if not folder.is_file(name):
            return None
        size, modified = folder.length_and_time(name)
        if size:
            folder.copy(name, staging_folder, str(index))
        return str(index), name, modified

    with ThreadPoolExecutor(_COPYING_THREADS) as pool:
        staged = filter(None, pool.map(stage_file, range(len(names)), names))
        files = literal_table(
            spark, staged, "file_name string, name string, modified long"
        )
    content = lit(b"")
    if staging_folder.exists(""):
        content_df = spark.read.load(
            escape_glob(staging_folder.root), "binaryFile"
        ).select("_metadata.file_name", "content")
        files = files.join(content_df, "file_name", "left")
        content = coalesce("content", content)
    return files.select(
        "name", timestamp_millis("modified").alias("modified"), content.alias("content")
    )
