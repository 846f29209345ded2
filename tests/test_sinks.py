"""Tests for table and worklist sinks: on-disk layout and lossless round trips."""

import csv
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from caretally.filesystem import Folder
from caretally.operators.frames import literal_table
from caretally.plans.certificates.steps import export_visits_by_unit
from caretally.plans.teleconsults.steps import export_schedule_units
from caretally.run import Run
from caretally.sinks.batches import AppendTable, KeyedTable, bucket_partition, by_day
from caretally.sinks.store import MissingTableError
from caretally.sinks.worklists import read_worklist, write_worklist
from tests.support.comparing import assert_rows_equal
from tests.support.stopping import spoil, stopped_before
from tests.support.tables import EDGE_CASE_FACILITIES, write_tables

KEY_VALUE_SCHEMA = "key string, value int"


def generate_csv_edge_case_texts(count):
    """Generate synthetic strings from characters and tokens that need special handling in CSV."""
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "😀",
        "\x00",
        "null",
        "\\N",
    ]
    tokens += ["ё", "\N{BYTE ORDER MARK}"]
    return [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(count)),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
@pytest.mark.parametrize("unicode_names", [True, False])
def test_worklist_round_trips_edge_case_units_and_text(
    spark, store, monkeypatch, file_format, unicode_names
):
    if not unicode_names:
        monkeypatch.setattr(Folder, "allows_unicode_names", lambda self: False)
    units = [
        *EDGE_CASE_FACILITIES,
        "~",
        ".",
        "..",
        "a:b",
        "%41",
        "/" * 80,
        "\x00",
        "x._COPYING_",
    ]
    rows = [
        (seq, units[seq % len(units)], text, text)
        for seq, text in enumerate(generate_csv_edge_case_texts(600))
    ]
    df = literal_table(spark, rows, "seq long, unit string, inner string, last string")
    write_worklist(store, "list", df, ["unit"], ["seq"], file_format)
    expected = [
        (seq, unit, seq // len(units) + 1, *texts) for seq, unit, *texts in rows
    ]
    assert_rows_equal(read_worklist(store, "list", numbered=True), expected)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_large_partition_is_written_by_multiple_tasks_and_sorted_across_files(
    spark, store, configure, monkeypatch, file_format
):
    configure({"spark.sql.files.maxRecordsPerFile": "70"})
    monkeypatch.setattr("caretally.sinks.worklists.task_count", lambda spark: 8)
    rng = random.Random(1)
    rows = [
        (seq, rng.choice("AAAAB"), rng.choice(["x", "y", None])) for seq in range(900)
    ]
    df = literal_table(spark, rows, "seq long, unit string, doctor string")
    write_worklist(store, "list", df, ["unit"], ["doctor", "seq"], file_format)

    expected_order = [
        seq
        for seq, unit, _ in sorted(rows, key=lambda row: (row[2] or "z", row[0]))
        if unit == "A"
    ]
    files = sorted(Path(store.folder.path("list/unit=A")).glob("part-*"))
    read_records = {
        "parquet": lambda file: pq.ParquetFile(file).read().to_pylist(),
        "csv": csv_records,
    }[file_format]
    written_records = [record for file in files for record in read_records(file)]
    assert len({file.name.split("-")[1] for file in files}) > 4
    assert [int(record["seq"]) for record in written_records] == expected_order
    assert list(written_records[0]) == ["seq", "doctor"]
    numbered_df = read_worklist(store, "list", numbered=True).where("unit = 'A'")
    assert_rows_equal(
        numbered_df.select("position", "seq"), enumerate(expected_order, 1)
    )


def csv_records(file):
    return list(csv.DictReader(file.read_text(encoding="utf-8").splitlines()))


def test_rerun_removes_stale_unit_partitions(spark, store, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for rows in ([(1, "A"), (2, "B"), (3, "")], [(4, "B")]):
        write_worklist(
            store,
            "list",
            literal_table(spark, rows, "seq long, unit string"),
            ["unit"],
            ["seq"],
        )
    assert [
        folder.name for folder in Path(store.folder.path("list")).glob("unit=*")
    ] == ["unit=B"]
    assert_rows_equal(read_worklist(store, "list"), [(4, "B")])


def test_table_is_treated_as_missing_until_committed(spark, settings, store):
    store.write_files("table", spark.range(3), [], "parquet")
    with pytest.raises(MissingTableError, match="table"):
        store.read("table")
    resumed_run = Run(spark, "unused", settings, resume=True)
    assert resumed_run.stage("table", spark.range(2)).count() == 2
    assert resumed_run.stage("table", spark.range(9)).count() == 2


def test_overwrite_preserves_unrelated_files_in_output_folder(spark, store):
    store.folder.write_text("notes.txt", "keep")
    store.write("table", spark.range(1))
    store.write("table", spark.range(2))
    assert store.folder.read_text("notes.txt") == "keep"


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, store):
    table = AppendTable(store, "log", StructType.fromDDL(KEY_VALUE_SCHEMA))
    for batch_id, rows in [(0, [("a", 1)]), (1, [("b", 2)]), (1, [("b", 2)])]:
        table.append(batch_id, literal_table(spark, rows, KEY_VALUE_SCHEMA))
    store.write_files(
        "log/batch=2", literal_table(spark, [("c", 3)], KEY_VALUE_SCHEMA), [], "parquet"
    )
    assert_rows_equal(table.read(), [("a", 1, 0), ("b", 2, 1)])


def test_upserts_and_deletes_produce_plain_parquet_with_only_current_rows(spark, store):
    table = KeyedTable(
        store,
        "state",
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        bucket_partition("key", buckets=3),
    )
    rng, expected, keys = random.Random(2), {}, [None, "a", "b", "c", "d"]
    batches = [
        {key: rng.choice([None, 1, 2, -1]) for key in rng.sample(keys, 2)}
        for _ in range(6)
    ]
    for batch_id, changes in enumerate([*batches, dict.fromkeys(keys, -1)]):
        table.upsert(
            batch_id,
            literal_table(spark, changes.items(), KEY_VALUE_SCHEMA),
            delete_where=col("value") < 0,
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        assert_rows_equal(table.read(), expected.items())
        assert pq.read_table(store.folder.path("state")).num_rows == len(expected)


def test_upsert_does_not_read_or_write_unaffected_partitions(spark, store):
    schema = "key date, value int"
    unaffected_day = date(2024, 1, 2)
    updated_days = (date(2024, 1, 1), date(2024, 1, 3), None)
    table = KeyedTable(
        store, "state", StructType.fromDDL(schema), ["key"], by_day("key")
    )
    table.upsert(0, literal_table(spark, [(unaffected_day, 0), (None, 0)], schema))
    with spoil(store.folder.path(f"state/part={unaffected_day}")):
        for batch_id in (1, 2):
            updates_df = literal_table(
                spark, [(day, batch_id) for day in updated_days], schema
            )
            table.upsert(batch_id, updates_df)
            assert_rows_equal(table.read(beside=updates_df), updates_df.collect())
    assert_rows_equal(
        table.read(), [(unaffected_day, 0), *((day, 2) for day in updated_days)]
    )


@pytest.mark.parametrize(
    "marker", ["state_journal/_intent.json", "state/_applied_batch"]
)
def test_merge_retried_after_partial_marker_write_is_applied_exactly_once(
    spark, store, marker
):
    def merge_increment(batch_id):
        table.merge(
            batch_id, literal_table(spark, [("a", 1)], KEY_VALUE_SCHEMA), sum_by_key
        )

    def sum_by_key(stored_df, updates_df):
        return (
            stored_df.union(updates_df)
            .groupBy("key")
            .agg(F.sum("value").alias("value"))
        )

    table = KeyedTable(
        store,
        "state",
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        bucket_partition("key"),
    )
    merge_increment(0)
    with stopped_before(marker):
        merge_increment(1)
    store.folder.write_text(marker, "")
    for _ in range(2):
        merge_increment(1)
        assert_rows_equal(table.read(), [("a", 2)])


def test_partition_lost_in_interrupted_swap_is_recovered_from_journal(spark, store):
    table = KeyedTable(
        store, "state", StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"], col("key")
    )
    table.upsert(0, literal_table(spark, [("a", 0), ("b", 0)], KEY_VALUE_SCHEMA))
    with stopped_before("_applied"):
        table.upsert(1, literal_table(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    store.write_files(
        "state/part=a", literal_table(spark, [], KEY_VALUE_SCHEMA), [], "parquet"
    )
    assert table.last_batch() == 1
    assert_rows_equal(table.read(), [("a", 1), ("b", 0)])


def write_unit_partitions(spark, store, *units):
    write_worklist(
        store,
        "list",
        literal_table(spark, enumerate(units), "seq long, unit string"),
        ["unit"],
        ["seq"],
    )
    return sorted(
        folder.name.removeprefix("unit=")
        for folder in Path(store.folder.path("list")).glob("unit=*")
    )


def test_partition_name_is_truncated_only_when_too_long(spark, store):
    truncated_name, full_name = write_unit_partitions(
        spark, store, "а" * 125, "Отделение " + "я" * 116
    )
    assert full_name == "а" * 125 and truncated_name.startswith(
        "Отделение " + "я" * 40 + "~"
    )


def test_non_unicode_locale_transliterates_partition_names_and_warns(
    spark, store, monkeypatch
):
    monkeypatch.setattr(Folder, "allows_unicode_names", lambda self: False)
    with pytest.warns(UserWarning, match="UTF-8 locale"):
        assert write_unit_partitions(spark, store, "ОСП 3")[0].startswith("OSP 3~")


def test_write_worklist_evaluates_input_once(spark, store):
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluations(batches):
        evaluation_count.add(1)
        yield from batches

    df = spark.range(0, 9, 1, 1).selectExpr("id AS seq", "repeat('я', 300) AS unit")
    write_worklist(
        store, "list", df.mapInArrow(count_evaluations, df.schema), ["unit"], ["seq"]
    )
    assert evaluation_count.value == 1


def test_schedule_export_is_overwritten_with_normalized_units(
    spark, tmp_path, settings, store
):
    for schedule in (
        [{"doctor": "Ян"}] * 2,
        [{"doctor": "Ли", "unit": "ОСП 2 [корпус А]"}],
    ):
        export_schedule_units(
            spark,
            write_tables(tmp_path / str(len(schedule)), doctor_schedule=schedule),
            settings,
        )
    (file,) = Path(store.folder.path("schedule_units")).glob("*.csv")
    assert [(record["doctor"], record["unit"]) for record in csv_records(file)] == [
        ("Ли", "ОСП 2")
    ]


def test_visit_export_is_sorted_per_unit_and_omits_partition_column(
    spark, tmp_path, settings, store
):
    visits = [("A", "Ян"), ("B", "Ли"), ("A", None), ("A", "Ли")]
    input_dir = write_tables(
        tmp_path / "input",
        certificates=[
            {"facility": facility, "doctor": doctor} for facility, doctor in visits
        ],
    )
    export_visits_by_unit(spark, input_dir, settings)
    files = sorted(
        Path(store.folder.path("certificate_visits_by_unit/unit=A")).glob("part-*")
    )
    records = [
        record for file in files for record in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [record["seq"] for record in records] == [4, 1, 3] and "unit" not in records[
        0
    ]
