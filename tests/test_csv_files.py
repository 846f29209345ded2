"""Tests comparing JVM CSV parsing with Python's csv reader. The malformed contents are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from caretally.operators.frames import literal_table
from caretally.plans.intake import monitoring, steps
from caretally.sources import csv_files, csv_splits, landing
from caretally.sources.layouts import LAYOUTS
from tests.support.comparing import assert_rows_equal
from tests.support.tables import write_tables

VISITS_LAYOUT = LAYOUTS["visits"]
HEADERS = [field.place for field in VISITS_LAYOUT.fields]
SPECIAL_TOKENS = [
    *'",\n\r \t\\#\x00aё😀\uffff',
    '""',
    "\r\n",
    "null",
    "\N{BYTE ORDER MARK}",
]


def parse_expected_lines(content):
    """Yield the row number, cells and undeclared cells of each data row or malformed record."""
    header, *records = filter(
        None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    )
    for row_no, record in enumerate(records, 1):
        first_by_header = {
            name.strip(" "): text or None
            for name, text in reversed(list(zip(header, record)))
        }
        if len(record) != len(header):
            yield row_no, tuple(text or None for text in record), None
        elif any(cells := tuple(first_by_header[name] for name in HEADERS)):
            extras = sorted(
                (name, text)
                for name, text in first_by_header.items()
                if name and text and name not in HEADERS
            )
            yield row_no, cells, tuple(extras)


def written_file(draw):
    header = HEADERS + draw.choices(
        ["x", " y ", "", HEADERS[0], "a,\nb"], k=draw.choice([0, 0, 1, 2, 600])
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        quoting=draw.choice([0, 1]),
        lineterminator=draw.choice(["\n", "\r\n", "\r\n\n"]),
    )
    buffer.write("\n" * draw.choice([0, 0, 300]))
    writer.writerow(draw.sample(header, len(header)))
    for _ in range(draw.randint(0, 8)):
        field_count = len(header) + draw.choice([0, 0, 0, 0, 1, -1])
        writer.writerow(
            "".join(draw.choices(SPECIAL_TOKENS, k=draw.randint(0, 3)))
            for _ in range(field_count)
        )
    return draw.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]).encode(
        draw.choice(["utf-8", "utf-8-sig"])
    )


def file_with_stray_quotes(draw):
    records = (
        ",".join("".join(draw.choices('"abc ', k=draw.randint(0, 3))) for _ in HEADERS)
        for _ in range(8)
    )
    return "\n".join([",".join(HEADERS), *records]).encode()


@pytest.mark.parametrize(
    "piece_bytes", [csv_files.PIECE_BYTES, 97], ids=["whole files", "cut everywhere"]
)
def test_records_and_row_numbers_match_python_csv_reader(
    spark, monkeypatch, piece_bytes
):
    monkeypatch.setattr(csv_files, "PIECE_BYTES", piece_bytes)
    rng = random.Random(0)
    contents = [
        make_file(rng)
        for make_file in (written_file, file_with_stray_quotes)
        for _ in range(80)
    ]
    contents.append(
        f"{','.join(HEADERS)}\n{',' * 30_000}\na,,,,,\n\N{BYTE ORDER MARK}b,,,,,".encode()
    )
    files_df = literal_table(spark, enumerate(contents), "file_id long, content binary")
    lines = csv_files.parse_csv_files(
        files_df, VISITS_LAYOUT, with_extras=True
    ).collect()

    assert sorted(
        (line.file_id, line.verdict) for line in lines if line.verdict
    ) == list(enumerate(["ok"] * 161))
    actual = [
        (
            line.file_id,
            line.row_no,
            tuple(line.cells),
            None if line.extras is None else (*sorted(line.extras.items()),),
        )
        for line in lines
        if not line.verdict
    ]
    assert sorted(actual) == [
        (n, *line)
        for n, content in enumerate(contents)
        for line in parse_expected_lines(content)
    ]


def test_large_file_is_parsed_in_parallel_in_jvm_and_validated_as_one_file(
    spark, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr(csv_files, "PIECE_BYTES", 4_000)
    valid_csv = "".join(
        [",".join(HEADERS), *(f'\r\n"Ли,\n{n}",,,,{n},' for n in range(1, 5_001))]
    ).encode()
    contents = [
        valid_csv,
        valid_csv + b"\xff",
        valid_csv.replace(b"tap_date", b"date"),
        b"",
    ]
    input_dir = write_tables(
        tmp_path,
        report_files=[{"report": "visits", "content": content} for content in contents],
    )

    visits_df = steps.visit_file_rows(spark, input_dir)
    assert "from_csv" in plan_of(visits_df) and "Arrow" not in plan_of(visits_df)
    rows = visits_df.select("record_index", "record_no", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [(n, str(n)) for n in range(1, 5_001)]
    assert len({row[2] for row in rows}) > 1

    validation_df = monitoring.report_file_validation(spark, input_dir).select(
        "verdict", "missing_headers", "data_rows"
    )
    expected = [
        ("ok", None, 5_000),
        ("undecodable", None, None),
        ("missing_header", 1, None),
        ("empty", None, None),
    ]
    assert_rows_equal(validation_df, expected)


def write_csv_files(base_dir, contents):
    feed_dir = base_dir / "report_files" / "visits" / "k=v [1] 50%+"
    feed_dir.mkdir(parents=True)
    for index, content in enumerate(contents):
        (feed_dir / str(index)).write_bytes(content)
    return str(base_dir)


@pytest.mark.parametrize("run_lines", [1, 3])
def test_byte_range_reads_match_python_csv_reader(
    spark, tmp_path, monkeypatch, configure, run_lines
):
    monkeypatch.setattr(landing, "SPLIT_FROM_BYTES", 1)
    monkeypatch.setattr(csv_splits, "RUN_LINES", run_lines)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20011",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(run_lines)
    header = ",".join(HEADERS)
    contents = [
        make_file(rng)
        for make_file in (written_file, file_with_stray_quotes)
        for _ in range(40)
    ]
    contents += [
        f'{header}\na,,,,,"never\n\n""\nclosed{end}'.encode("utf-8-sig")
        for end in ("", "\n", "\r\n")
    ]
    contents.append((header + '\n"\n""",b,"\n\n,",,,' * 4_000).encode())
    files_df = landing.read_landing_folder(
        spark, f"{write_csv_files(tmp_path, contents)}/report_files"
    )
    lines = (
        csv_files.parse_csv_files(files_df, VISITS_LAYOUT, with_extras=True)
        .withColumn("n", col("file_name") + 0)
        .collect()
    )

    assert sorted((line.n, line.verdict) for line in lines if line.verdict) == list(
        enumerate(["ok"] * len(contents))
    )
    actual = [
        (
            line.n,
            line.row_no,
            tuple(line.cells),
            None if line.extras is None else (*sorted(line.extras.items()),),
        )
        for line in lines
        if not line.verdict
    ]
    assert sorted(actual) == [
        (n, *line)
        for n, content in enumerate(contents)
        for line in parse_expected_lines(content)
    ]


def test_large_landing_file_is_read_in_splits_and_validated_as_one_file(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(landing, "SPLIT_FROM_BYTES", 1_000)
    configure(
        {
            "spark.sql.sources.binaryFile.maxLength": "1000",
            "spark.sql.files.maxPartitionBytes": "50000",
        }
    )
    valid_csv = "".join(
        [",".join(HEADERS), *(f'\r\n"Ли,\n{n}",,,,{n},' for n in range(1, 5_001))]
    ).encode()
    small_csv = f"{','.join(HEADERS)}\na,,,,,".encode()
    input_dir = write_csv_files(
        tmp_path,
        [
            valid_csv,
            valid_csv + b"\xff",
            valid_csv.replace(b"tap_date", b"date"),
            b"\n" * 5_000,
            small_csv,
            b"",
        ],
    )

    validation_df = monitoring.report_file_validation(spark, input_dir).select(
        "verdict", "missing_headers", "data_rows"
    )
    expected_large = [
        ("ok", None, 5_000),
        ("undecodable", None, None),
        ("missing_header", 1, None),
        ("missing_header", 6, None),
    ]
    assert_rows_equal(
        validation_df, [*expected_large, ("ok", None, 1), ("empty", None, None)]
    )
