"""Incremental exact deduplication of a document directory using stateful streaming.

The stream keeps one RocksDB state entry per digest, with no expiry: the row count, plus the id and locator (file and
row index) of the row to keep. Texts are not stored in the state. A row whose digest occurs more than once is a
duplicate candidate; its bytes are compared with the text at the locator, so a hash collision never drops a document.

Comparison results are persisted alongside the state as each row's ``origin``: the locator that identifies its text.
Later calls therefore read only new files and the old files that contain the retained row for a new candidate.
"""

from collections.abc import Callable
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    replace,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from caretally.filesystem import Folder, escape_glob
from caretally.llm.joins import semi_join, skew_join, anti_join
from caretally.llm.tables import ensure_parquet_path, text_or_empty
from caretally.runtime import materialize_as_table, new_scratch_path
from caretally.sinks.store import Store
from caretally.streaming.flows import disk_backed_state

_LOCATOR_SCHEMA = "struct<file: string, row: long>"
_ENTRY_AND_ORIGIN_SCHEMA = (
    f"entry struct<doc_id: long, locator: {_LOCATOR_SCHEMA}>, origin {_LOCATOR_SCHEMA}"
)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of ``text`` as 32 bytes."""
    return unhex(sha2(text, 256))


class Deduplicator:
    """Identifies exact duplicate documents in a Parquet file or directory.

    Calls with the same ``state_dir`` are incremental: only new files are streamed, in micro-batches of
    ``bytes_per_batch``, and compared. The result matches a single full run, even after an interrupted call.
    Files must not change once they have landed.

    Texts are compared byte for byte, and null is treated as empty. Among duplicates, the row with the largest
    ``doc_id`` is kept; null ids sort lowest, and ties go to the last row in storage order. Texts are never truncated
    for comparison. Empty input produces empty output. Other columns are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        state_dir: str | None = None,
        bytes_per_batch: int = 1 << 40,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._location = Folder(spark, location).qualified_root()
        self._resumes = bool(state_dir)
        self._state_dir = state_dir or new_scratch_path(spark)
        self._bytes_per_batch = bytes_per_batch
        self._digest = digest

    @classmethod
    def of(cls, docs: DataFrame) -> "Deduplicator":
        """Create a deduplicator for a DataFrame, writing it to Parquet first unless it is a plain Parquet scan."""
        return cls(docs.sparkSession, ensure_parquet_path(docs))

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``locator``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for each input row."""
        return self._judge(self._landed())

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated rows with all their columns."""
        docs = self._landed()
        duplicate_locators = self._judge(docs).where(~col("kept")).select("locator")
        return anti_join(
            docs.select(struct("*").alias("row"), _row_locator(docs)),
            duplicate_locators,
        ).select("row.*")

    def _landed(self) -> DataFrame:
        return self._spark.read.parquet(escape_glob(self._location))

    def _judge(self, docs: DataFrame) -> DataFrame:
        self._catch_up(docs)
        with disk_backed_state(self._spark):
            state = (
                self._spark.read.format("statestore")
                .load(self._state_dir)
                .select("key.*", "value.*")
            )
        duplicate_digests = state.toDF("digest", "keeper", "uses").where(
            col("uses") > 1
        )
        if self._resumes:
            resolved = _assign_keepers_by_origin(
                self._all_compared(docs, duplicate_digests)
            )
        else:
            candidates, unique_rows = self._hits_and_singles(docs, duplicate_digests)
            resolved = _verify_duplicates(candidates).unionByName(
                unique_rows.withColumns({"keeper": col("entry"), "uses": lit(1)})
            )
        return resolved.select(
            "entry.doc_id",
            "entry.locator",
            "digest",
            col("keeper.doc_id").alias("keep_id"),
            col("uses").alias("group_size"),
            (col("entry.locator") == col("keeper.locator")).alias("kept"),
        )

    def _hits_and_singles(
        self, docs: DataFrame, duplicate_digests: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into duplicate candidates, with their text and state entry, and rows with a unique digest."""
        joined = skew_join(
            self._entries(docs),
            duplicate_digests,
            ["digest"],
            ["entry"],
            "left",
            matched_only=["text"],
        )
        rows = materialize_as_table(joined)
        return rows.where(isnotnull("uses")), rows.where(isnull("uses")).select(
            "digest", "entry"
        )

    def _all_compared(self, docs: DataFrame, duplicate_digests: DataFrame) -> DataFrame:
        """Return every row's origin. Results for new files go to a new table, which is ignored until fully written."""
        store = Store(self._spark, f"{self._state_dir}/compared")
        run_ids = list(takewhile(store.has, map(str, count())))
        schema = StructType(
            [
                duplicate_digests.schema["digest"],
                *StructType.fromDDL(_ENTRY_AND_ORIGIN_SCHEMA),
            ]
        )
        history = self._spark.read.schema(schema).parquet(
            *(escape_glob(store.folder.path(run_id)) for run_id in run_ids)
        )
        input_files = {file.replace(":///", ":/") for file in docs.inputFiles()}
        new_files = sorted(input_files.difference(_collect_file_paths(history)))
        if not new_files:
            return history
        candidates, unique_rows = self._hits_and_singles(
            _filter_by_files(docs, new_files) if run_ids else docs, duplicate_digests
        )
        unique_rows = unique_rows.withColumn("origin", col("entry.locator"))
        new_rows = self._with_origins(candidates, docs, history).unionByName(
            unique_rows
        )
        return history.unionByName(store.write(str(len(run_ids)), new_rows))

    def _with_origins(
        self, candidates: DataFrame, docs: DataFrame, history: DataFrame
    ) -> DataFrame:
        """Compare new candidates with each other and with one earlier row per text, reusing its origin on a match."""
        matched_history = semi_join(history, candidates.select("digest").distinct())
        keepers = materialize_as_table(
            matched_history.groupBy("origin").agg(F.max("entry").alias("entry"))
        )
        keeper_texts = semi_join(
            self._entries(_filter_by_files(docs, _collect_file_paths(keepers))),
            keepers.select("entry"),
        )
        state = candidates.select("digest", "keeper", "uses").distinct()
        prior_candidates = materialize_as_table(
            skew_join(keeper_texts, state, ["digest"], ["entry"], "inner")
        )
        grouped = materialize_as_table(
            _verify_duplicates(candidates.unionByName(prior_candidates)).join(
                keepers, "entry", "left"
            )
        )
        known_origins = grouped.where(isnotnull("origin")).select(
            "keeper", "origin", "uses"
        )
        new_rows = grouped.where(isnull("origin")).select("digest", "entry", "keeper")
        origin = coalesce("origin", "keeper.locator").alias("origin")
        return skew_join(new_rows, known_origins, ["keeper"], ["entry"], "left").select(
            "digest", "entry", origin
        )

    def _catch_up(self, docs: DataFrame) -> None:
        """Update the state store with any new files. The stream has no other output."""
        parent, _, name = self._location.rpartition("/")
        # A file stream source requires a directory or glob, so a single file is expressed as a glob.
        source_glob = (
            f"{{{escape_glob(name)}}}"
            if Folder(self._spark, parent).is_file(name)
            else escape_glob(name)
        )
        reader = self._spark.readStream.schema(docs.schema).option(
            "maxBytesPerTrigger", self._bytes_per_batch
        )
        entries = self._entries(reader.parquet(f"{escape_glob(parent)}/{source_glob}"))
        digest_stats = entries.groupBy("digest").agg(F.max("entry"), F.count("*"))
        writer = (
            digest_stats.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", self._state_dir)
        )
        with disk_backed_state(self._spark):
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _entries(self, docs: DataFrame) -> DataFrame:
        entry = struct(col("doc_id").cast("long").alias("doc_id"), _row_locator(docs))
        return docs.select(
            self._digest(text_or_empty()).alias("digest"),
            entry.alias("entry"),
            text_or_empty().alias("text"),
        )


def _row_locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    # Streaming reads report file:///folder, while batch reads report file:/folder.
    path = replace(metadata.file_path, lit(":///"), lit(":/"))
    return struct(path.alias("file"), metadata.row_index.alias("row")).alias("locator")


def _collect_file_paths(entries: DataFrame) -> list[str]:
    """Collect the entries' distinct file paths. The result is no larger than Spark's own file listing."""
    return [
        file for (file,) in entries.select("entry.locator.file").distinct().collect()
    ]


def _filter_by_files(docs: DataFrame, files: list[str]) -> DataFrame:
    """Return rows from the given files. The filter is pushed down to the file listing, so no others are opened."""
    return docs.where(_row_locator(docs)["file"].isin(files))


def _assign_keepers_by_origin(entries: DataFrame) -> DataFrame:
    """Add the retained row (``keeper``) and row count of each row's origin group."""
    groups = entries.groupBy("origin").agg(
        F.max("entry").alias("keeper"), F.count("*").alias("uses")
    )
    joined = skew_join(
        entries, groups.where(col("uses") > 1), ["origin"], ["entry"], "left"
    )
    return joined.withColumns(
        {"keeper": coalesce("keeper", "entry"), "uses": coalesce("uses", lit(1))}
    )


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Return each candidate's verified ``keeper`` and group size. Only hash collisions are grouped by full text."""
    keepers = candidates.where(col("entry.locator") == col("keeper.locator"))
    keepers = keepers.select("digest", "uses", col("text").alias("keeper_text"))
    joined = skew_join(
        candidates.select("digest", "entry", "text"),
        keepers,
        ["digest"],
        ["entry"],
        "left",
    )
    is_collision = ~col("text").eqNullSafe(col("keeper_text"))
    collision_text = when(is_collision, col("text")).otherwise("")
    members = joined.select(
        "digest",
        "entry",
        is_collision.alias("collides"),
        collision_text.alias("other_text"),
    )
    members = materialize_as_table(members)
    group_keys = ["digest", "collides", "other_text"]
    groups = members.groupBy(*group_keys).agg(
        F.max("entry").alias("keeper"), F.count("*").alias("uses")
    )
    return skew_join(members, groups, group_keys, ["entry"], "inner").select(
        "digest", "entry", "keeper", "uses"
    )
