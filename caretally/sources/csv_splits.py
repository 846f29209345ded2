"""Split large CSV files into record-aligned chunks without loading a whole file into any one task.

Spark's text source reads a file in byte ranges, whose lines are grouped into *blocks* (the ``run`` column). A block
may or may not start inside a quoted field, so its statistics are computed for both cases. A window over these small
statistics then resolves which case applies and how many records precede the block. If a block starts mid-record, that
partial record is appended to the previous chunk.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    greatest,
    inline,
    is_valid_utf8,
    isnull,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substr,
    when,
)

from caretally.filesystem import escape_glob
from caretally.operators.frames import with_computed
from caretally.runtime import materialize
from caretally.sources.csv_syntax import COMPLETE_RECORDS_PATTERN, RECORD_PATTERN
from caretally.sources.landing import SPLIT_URI, file_uri

RUN_LINES = 2_000

_RUN = [SPLIT_URI, "range_start", "run"]


def read_split_chunks(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Return one row per chunk: ``piece`` (0-based), ``text``, ``header``, ``records_before`` and the file's ``fault``."""
    blocks = materialize(_read_line_blocks(spark, uris))
    chunks = materialize(
        _reassemble_records(
            blocks.select(*_RUN, "text").join(_compute_block_positions(blocks), _RUN)
        )
    )
    header = (
        when(isnull("fault"), regexp_extract("text", RECORD_PATTERN, 0))
        .otherwise("")
        .alias("header")
    )
    return chunks.join(
        chunks.where(col("piece") == 0).select(SPLIT_URI, header), SPLIT_URI
    )


def _read_line_blocks(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read each block's text, ending every line with a line feed. Line numbering is deterministic across retries."""
    lines = spark.read.text(
        [escape_glob(unquote(uri)) for uri in uris],
        lineSep="\n",
        recursiveFileLookup=True,
    ).select(
        file_uri().alias(SPLIT_URI),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("range_start"),
        monotonically_increasing_id().alias("line"),
        concat("value", lit("\n")).alias("text"),
    )
    with_block_id = lines.withColumn("run", expr(f"line div {RUN_LINES}"))
    return with_block_id.groupBy(*_RUN, "file_size").agg(_concat_in_order("line"))


def _concat_in_order(*order: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(*order, "text")))["text"], ""
    ).alias("text")


def _with_opening_quote() -> Column:
    """Prepend an opening quote so that a block's text parses as if it started inside a quoted field."""
    return concat(lit('"'), "text")


def _text_stats(text: Column) -> Column:
    ends_open = ~text.rlike(rf"{COMPLETE_RECORDS_PATTERN}[\r\n]*+\z")
    return struct(
        ends_open.cast("int").alias("ends_open"),
        regexp_count(text, lit(RECORD_PATTERN)).alias("records"),
    )


def _compute_block_positions(blocks: DataFrame) -> DataFrame:
    """Compute each block's ``starts_open`` flag, the counts of records starting in and before it, and its ``piece``.

    A block either ends in the same quote state regardless of its start state, or propagates its start state, unchanged
    or inverted. Its end state is therefore that of the last block of the first kind, toggled by each inversion since.
    """
    file_window = Window.partitionBy(SPLIT_URI)
    ordered_window = file_window.orderBy("range_start", "run")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_stats = blocks.select(
        *_RUN,
        "file_size",
        octet_length("text").alias("bytes"),
        is_valid_utf8("text").alias("decodes"),
        _text_stats(col("text")).alias("fresh"),
        _text_stats(_with_opening_quote()).alias("continued"),
    )
    end_if_unquoted = col("fresh.ends_open")
    end_if_quoted = col("continued.ends_open")
    base_state = last(
        when(end_if_unquoted == end_if_quoted, end_if_unquoted - col("flips")),
        ignorenulls=True,
    ).over(running_window)
    record_count = when(col("starts_open"), col("continued.records") - 1).otherwise(
        col("fresh.records")
    )
    resolved_stats = (
        block_stats.withColumn(
            "flips", count_if(end_if_unquoted > end_if_quoted).over(running_window)
        )
        .withColumn("ends_open", (coalesce(base_state, lit(0)) + col("flips")) % 2 == 1)
        .withColumn("starts_open", lag("ends_open", default=False).over(ordered_window))
        .withColumn("records", record_count)
    )
    # The reader skips the 3-byte BOM. Any other size difference means that a trailing line feed was added.
    is_padded = (
        ~(col("file_size") - F.sum("bytes").over(file_window)).isin(0, 3)
        & lead("run").over(ordered_window).isNull()
    )
    return resolved_stats.select(
        *_RUN,
        "starts_open",
        "records",
        is_padded.alias("is_padded"),
        (F.sum("records").over(running_window) - col("records")).alias(
            "records_before"
        ),
        greatest(count_if(col("records") > 0).over(running_window) - 1, lit(0)).alias(
            "piece"
        ),
        when(~bool_and("decodes").over(file_window), "undecodable").alias("fault"),
    )


def _reassemble_records(blocks: DataFrame) -> DataFrame:
    """Build one chunk per block in which a record starts, completing its last record from the following blocks."""
    text = when(col("is_padded"), regexp_replace("text", r"\n\z", "")).otherwise(
        col("text")
    )
    carryover_length = when(
        col("starts_open"),
        length(regexp_extract(_with_opening_quote(), RECORD_PATTERN, 0)) - 1,
    ).otherwise(0)
    with_carryover = with_computed(blocks, text=text, carried=carryover_length)
    has_records = col("records") > 0

    def make_fragment(chunk_index: Column, fragment_text: Column) -> Column:
        return struct(
            greatest(chunk_index, lit(0)).cast("int").alias("piece"),
            fragment_text.alias("text"),
        )

    head = make_fragment(
        col("piece") - has_records.cast("int"), left("text", "carried")
    )
    tail = make_fragment(
        col("piece"),
        when(has_records, substr("text", col("carried") + 1)).otherwise(""),
    )
    fragments = with_carryover.select(
        *_RUN, "fault", "records_before", inline(array(head, tail))
    )
    records_before = F.min("records_before").alias("records_before")
    return fragments.groupBy(SPLIT_URI, "piece", "fault").agg(
        _concat_in_order("range_start", "run"), records_before
    )
