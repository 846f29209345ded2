"""Parse binary CSV content into numbered records using only built-in Spark functions.

Spark's CSV source does not number records and assumes one header for all files. This module instead splits each file
at record boundaries into chunks of a few megabytes, each carrying the file's header and its record offset. Chunks are
parsed independently with ``from_csv`` and a corrupt-record column, so a large file can be processed in parallel.
Small files and files stored in a table column are split in-row; ``csv_splits`` reads large landing files by byte range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    count,
    decode,
    desc,
    element_at,
    expr,
    get,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    map_filter,
    map_from_arrays,
    nullifzero,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    startswith,
    struct,
    substring,
    transform,
    trim,
    when,
)

from caretally.operators.frames import spread, with_computed
from caretally.runtime import task_count
from caretally.sources.csv_splits import read_split_chunks
from caretally.sources.csv_syntax import (
    FIELD_PATTERN,
    COMPLETE_RECORDS_PATTERN,
    QUOTED_PATTERN,
    RECORD_PATTERN,
    VALID_QUOTING_PATTERN,
)
from caretally.sources.landing import SPLIT_URI
from caretally.sources.layouts import Layout
from caretally.sources.unpack import FILE, MALFORMED, OK, ROW

PIECE_BYTES = 2 << 20

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()

# ``from_csv`` needs one schema per column count, so the plan includes only the most common ones. It fails on records
# with over 20,480 fields, treats U+FFFF as a line ending, drops a leading U+FEFF and corrupts stray quotes. Such
# records fall back to regex parsing.
_SCHEMAS = 16
_WIDEST_SCHEMA = 512
_LONGEST_PARSED = 20_000
_CSV_OPTIONS = """map('escape', '"', 'charToEscapeQuoteEscaping', '"', 'columnNameOfCorruptRecord', 'corrupt')"""
# Repartitioning is worth the shuffle when a file has more than this many chunks.
_PIECES_PER_TASK = 16


def parse_csv_files(
    files_df: DataFrame, layout: Layout, with_extras: bool = False
) -> DataFrame:
    """Parse CSV files into the line format ``unpack`` returns for workbooks, keeping file metadata but not ``content``.

    The header is record 0 and becomes the file-level line that holds the validation ``verdict``. Blank lines are not
    numbered. A record whose field count differs from its header's is marked malformed, with its fields in ``cells``.
    As in Spark's CSV source, headers are read eagerly to determine the schemas.
    """
    metadata_cols = [
        name for name in files_df.columns if name not in ("content", SPLIT_URI)
    ]
    chunks_df = _with_header_validation(
        _read_all_chunks(files_df, metadata_cols), layout
    )
    width_stats_df = (
        chunks_df.where(col("verdict") == OK)
        .groupBy("width")
        .agg(count("*").alias("pieces"), F.max("piece"))
    )
    top_widths = (
        width_stats_df.orderBy(desc("pieces"), "width").limit(_SCHEMAS).collect()
    )
    if any(max_chunk_index >= _PIECES_PER_TASK for _, _, max_chunk_index in top_widths):
        chunks_df = chunks_df.repartition(
            task_count(files_df.sparkSession), "file_id", "piece"
        )
    else:
        chunks_df = spread(chunks_df)

    raw_records = when(
        col("verdict") == OK, regexp_extract_all("text", lit(RECORD_PATTERN), 0)
    )
    raw_records = raw_records.when(col("piece") == 0, array(lit("")))
    records_df = chunks_df.select(
        "*", posexplode(raw_records).alias("place", "record")
    ).drop("text")
    parsed_df = with_computed(
        records_df,
        fields=_parse_record(
            [row.width for row in top_widths if row.width <= _WIDEST_SCHEMA]
        ),
    )
    return _lines(parsed_df, metadata_cols, layout, with_extras)


def _read_all_chunks(files_df: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return the chunks of all files, without loading ``content`` for files that can be read by byte range."""

    def explode_chunks(df: DataFrame) -> DataFrame:
        return df.select(
            *metadata_cols, inline(_let(col("content"), _split_into_chunks))
        )

    if SPLIT_URI in files_df.columns:
        large_files_df = files_df.where(isnotnull(SPLIT_URI)).select(
            *metadata_cols, SPLIT_URI
        )
        if uris := [uri for (uri,) in large_files_df.select(SPLIT_URI).collect()]:
            split_chunks_df = large_files_df.join(
                read_split_chunks(files_df.sparkSession, uris), SPLIT_URI
            ).drop(SPLIT_URI)
            return explode_chunks(files_df.where(isnull(SPLIT_URI))).unionByName(
                split_chunks_df
            )
    return explode_chunks(files_df)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``func``.

    An intermediate column would be copied into the row, then copied out again for each reference.
    """
    return transform(array(value), func)[0]


def _split_into_chunks(content: Column) -> Column:
    """Split a file into one or more ordered chunks. An invalid file yields one empty chunk with ``fault`` set."""

    def build_error_chunks(fault: str) -> Column:
        return array(_chunk_struct(lit(0), lit(""), lit(""), lit(0), fault))

    return (
        when(content.isNull() | (length(content) == 0), build_error_chunks("empty"))
        .when(~is_valid_utf8(content.cast("string")), build_error_chunks("undecodable"))
        .otherwise(_let(_split_at_record_boundaries(content), _number_chunks))
    )


def _chunk_struct(
    number: Column,
    text: Column,
    header: Column,
    records_before: Column,
    fault: str | None = None,
) -> Column:
    fields = (
        number.alias("piece"),
        text.alias("text"),
        header.alias("header"),
        records_before.alias("records_before"),
    )
    return struct(*fields, lit(fault).cast("string").alias("fault"))


def _number_chunks(texts: Column) -> Column:
    def append_offset(acc: Column, text: Column) -> Column:
        return array_append(
            acc, element_at(acc, -1) + regexp_count(text, lit(RECORD_PATTERN))
        )

    def build_chunks(file_info: Column) -> Column:
        return transform(
            texts,
            lambda text, number: _chunk_struct(
                number, text, file_info.header, file_info.starts[number]
            ),
        )

    record_offsets = aggregate(
        F.slice(texts, 1, size(texts) - 1), lit([0]).cast("array<int>"), append_offset
    )
    return _let(
        struct(
            regexp_extract(texts[0], RECORD_PATTERN, 0).alias("header"),
            record_offsets.alias("starts"),
        ),
        build_chunks,
    )


def _split_at_record_boundaries(content: Column) -> Column:
    """Split content into chunks of complete records, skipping any BOM. Only the last chunk may have no records."""

    def append_boundary(acc: Column, limit: Column) -> Column:
        start = element_at(acc, -1)
        # Decode as Latin-1 so that character offsets equal byte offsets. This is safe because quote and newline
        # bytes never occur inside a multibyte UTF-8 sequence.
        window = decode(substring(content, start + 1, limit - start), "ISO-8859-1")
        return array_union(
            acc,
            array(start + length(regexp_extract(window, COMPLETE_RECORDS_PATTERN, 0))),
        )

    def split_at(boundaries: Column) -> Column:
        def extract_chunk(start: Column, index: Column) -> Column:
            end = coalesce(get(boundaries, index + 1), length(content))
            return substring(content, start + 1, end - start).cast("string")

        return transform(boundaries, extract_chunk)

    start_offset = when(
        startswith(content, lit(_BYTE_ORDER_MARK)), len(_BYTE_ORDER_MARK)
    ).otherwise(0)
    limits = sequence(lit(0), length(content), lit(PIECE_BYTES))
    return _let(
        aggregate(limits, array(start_offset).cast("array<int>"), append_boundary),
        split_at,
    )


def _with_header_validation(chunks_df: DataFrame, layout: Layout) -> DataFrame:
    """Add the file's ``headers``, their count (``width``), layout field indices (``columns``) and the ``verdict``."""
    headers_df = with_computed(
        chunks_df,
        headers=transform(_split_fields(col("header")), lambda header: trim(header)),
    )
    column_indices = array(
        *(
            array_position("headers", field.place).cast("int") - 1
            for field in layout.fields
        )
    )
    missing_count = when(
        isnull("fault"),
        nullifzero(len(layout.fields) - size(array_remove(column_indices, -1))),
    )
    verdict = coalesce("fault", when(missing_count > 0, "missing_header"), lit(OK))
    new_cols = {
        "width": size("headers"),
        "columns": column_indices,
        "missing_headers": missing_count,
        "verdict": verdict,
    }
    return headers_df.withColumns(new_cols).drop("header", "fault")


def _split_fields(record: Column) -> Column:
    """Split a record into any number of fields using a regex. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, rf"\A{QUOTED_PATTERN}", 1), lit('""'), lit('"')
        )
        text = concat(unescaped, regexp_replace(field, rf"\A{QUOTED_PATTERN}", ""))
        return _let(text, lambda value: when(value != "", value))

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({FIELD_PATTERN})"), 1),
        unquote,
    )


def _parse_record(widths: Sequence[int]) -> Column:
    """Parse a record into an array of fields, or null if its field count differs from the header's."""
    record = col("record")
    is_from_csv_safe = (octet_length(record) <= _LONGEST_PARSED) & ~record.contains(
        "\uffff"
    )
    is_from_csv_safe &= ~record.startswith(_BYTE_ORDER_MARK.decode())
    is_from_csv_safe &= ~record.contains('"') | record.rlike(VALID_QUOTING_PATTERN)
    fields = _let(
        _split_fields(record), lambda values: when(size(values) == col("width"), values)
    )
    for width in widths:
        names = [f"field_{index}" for index in range(width)]
        from_csv_sql = f"from_csv(record, '{' string, '.join(names)} string, corrupt string', {_CSV_OPTIONS})"
        to_array_sql = f"parsed -> if(parsed.corrupt IS NULL, array(parsed.{', parsed.'.join(names)}), NULL)"
        use_from_csv = (col("width") == width) & is_from_csv_safe
        fields = when(
            use_from_csv, expr(f"transform(array({from_csv_sql}), {to_array_sql})[0]")
        ).otherwise(fields)
    return fields


def _lines(
    records_df: DataFrame,
    metadata_cols: Sequence[str],
    layout: Layout,
    with_extras: bool,
) -> DataFrame:
    record_number = (col("records_before") + col("place")).cast("long")
    cells = [
        get("fields", col("columns")[index]) for index in range(len(layout.fields))
    ]
    line_type = (
        when(record_number == 0, FILE)
        .when(isnull("fields"), MALFORMED)
        .when(coalesce(*cells).isNotNull(), ROW)
    )
    is_file, is_row, is_malformed = (
        col("line") == kind for kind in (FILE, ROW, MALFORMED)
    )
    lines_df = records_df.withColumn("line", line_type).where(isnotnull("line"))
    return lines_df.select(
        *metadata_cols,
        "line",
        when(is_file, col("verdict")).alias("verdict"),
        when(is_file, col("missing_headers")).alias("missing_headers"),
        when(is_file, map_from_arrays(sequence(lit(1), "width"), "headers")).alias(
            "header_row"
        ),
        when(is_row, lit(1)).cast("long").alias("data_rows"),
        nullifzero(record_number).alias("row_no"),
        when(is_row, array(*cells))
        .when(is_malformed, _split_fields(col("record")))
        .alias("cells"),
        lit(None).cast("array<boolean>").alias("numeric"),
        (
            when(is_row, _extract_extra_fields(layout))
            if with_extras
            else lit(None).cast("map<string, string>")
        ).alias("extras"),
    )


def _extract_extra_fields(layout: Layout) -> Column:
    """Return a header-to-value map of a record's non-null fields that are not declared in the layout."""
    names = array_except(
        array_compact("headers"), lit(["", *(field.place for field in layout.fields)])
    )
    values = transform(
        names,
        lambda name: element_at("fields", array_position("headers", name).cast("int")),
    )
    return map_filter(
        map_from_arrays(names, values), lambda _, value: value.isNotNull()
    )
