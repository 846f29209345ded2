import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

from caretally.llm.exact_dedup import Deduplicator
from caretally.llm.tables import ensure_parquet_path
from caretally.sinks.store import SCHEMA_FILE, Store

LONG_TEXT = "x" * 300_000
ROWS = [
    *((1, "same"), (9, "same"), (4, "same"), (None, "same"), (2, "Same"), (3, "same ")),
    *(
        (5, None),
        (6, ""),
        (7, "twice"),
        (7, "twice"),
        (10, LONG_TEXT + "a"),
        (11, LONG_TEXT + "b"),
        (12, LONG_TEXT + "a"),
    ),
]
EXPECTED = [
    *(
        (None, 9, 4, False),
        (1, 9, 4, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 9, 4, False),
        (5, 6, 2, False),
    ),
    *((6, 6, 2, True), (7, 7, 2, False), (7, 7, 2, True), (9, 9, 4, True)),
    *((10, 12, 2, False), (11, 11, 1, True), (12, 12, 2, True)),
]


def collect_verdicts(deduplicator):
    return (
        deduplicator.verdicts()
        .select("doc_id", "keep_id", "group_size", "kept")
        .orderBy("doc_id", "kept")
        .collect()
    )


def test_keeps_largest_id_per_text(table):
    assert collect_verdicts(Deduplicator.of(table(ROWS))) == EXPECTED


def test_resolves_hash_collisions_by_comparing_bytes(spark, table, join_plan):
    assert (
        collect_verdicts(
            Deduplicator(spark, ensure_parquet_path(table(ROWS)), digest=length)
        )
        == EXPECTED
    )


def test_kept_rows_preserves_columns_and_removes_duplicates(table):
    docs = table(ROWS)
    deduped_df = Deduplicator.of(docs).kept_rows()
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id, row.locator) for row in deduped_df.collect()) == [
        (n, "mine") for n in (2, 3, 6, 7, 9, 11, 12)
    ]


def test_incremental_run_streams_only_new_files_and_retains_state(
    spark, table, tmp_path
):
    landing_dir = str(tmp_path / "landing [1]")
    state_dir = tmp_path / "state"
    for rows in ([(1, "old"), (2, "other")], [(3, "new")]):
        table(rows).coalesce(1).write.parquet(landing_dir, mode="append")
    deduplicator = Deduplicator(spark, landing_dir, str(state_dir), bytes_per_batch=1)
    assert all(row.kept for row in collect_verdicts(deduplicator))
    table([(4, "old")]).coalesce(1).write.parquet(landing_dir, mode="append")
    results = deduplicator.verdicts().orderBy("doc_id").collect()
    assert [(row.keep_id, row.group_size) for row in results] == [
        (4, 2),
        (2, 1),
        (3, 1),
        (4, 2),
    ]

    assert sorted(path.name for path in (state_dir / "commits").glob("[0-9]*")) == [
        "0",
        "1",
        "2",
    ]
    state_rows = sorted(
        spark.read.format("statestore").load(str(state_dir)).select("value.*").collect()
    )
    assert state_rows == [
        ((row.doc_id, row.locator), row.group_size) for row in results if row.kept
    ]


def test_ensure_parquet_path_reuses_plain_scan_and_copies_filtered_scan(
    spark, table, tmp_path
):
    table(ROWS).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert ensure_parquet_path(docs).endswith(str(tmp_path / "docs"))
    assert (
        spark.read.parquet(ensure_parquet_path(docs.where("doc_id = 1"))).count() == 1
    )


def test_empty_input_returns_no_rows(table):
    assert collect_verdicts(Deduplicator.of(table([]))) == []


def test_random_duplicates_across_files_match_brute_force(table):
    rng = random.Random(0)
    rows = [
        (
            n,
            "".join(rng.choices("aAé \n", k=rng.randrange(5)))
            or rng.choice([None, ""]),
        )
        for n in range(500)
    ]
    groups = [
        [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        for _, text in rows
    ]
    expected = [
        (doc_id, max(group), len(group), doc_id == max(group))
        for (doc_id, _), group in zip(rows, groups)
    ]
    assert collect_verdicts(Deduplicator.of(table(rows).repartition(3))) == expected


def write_documents(folder, filename, rows):
    folder.mkdir(exist_ok=True)
    doc_ids, texts = zip(*rows)
    pq.write_table(
        pa.table(
            {"doc_id": pa.array(doc_ids, "int64"), "text": pa.array(texts, "string")}
        ),
        folder / filename,
    )


def test_incremental_runs_match_single_run_with_hash_collisions(
    spark, tmp_path, join_plan
):
    landing_dir = tmp_path / "landing"
    deduplicator = Deduplicator(
        spark, str(landing_dir), str(tmp_path / "state"), digest=length
    )
    write_documents(landing_dir, "0.parquet", ROWS[::2])
    deduplicator.verdicts()
    write_documents(landing_dir, "1.parquet", ROWS[1::2])
    assert collect_verdicts(deduplicator) == EXPECTED


def test_rereads_old_files_only_for_newly_matched_kept_rows_even_after_restart(
    spark, tmp_path
):
    def corrupt_file(filename):
        (landing_dir / filename).write_bytes(
            bytes((landing_dir / filename).stat().st_size)
        )

    landing_dir = tmp_path / "landing"
    state_dir = tmp_path / "state"
    deduplicator = Deduplicator(spark, str(landing_dir), str(state_dir))
    write_documents(landing_dir, "0.parquet", [(5, "met again")])
    write_documents(
        landing_dir, "1.parquet", [(1, "met again"), (2, "twice"), (3, "twice")]
    )
    deduplicator.verdicts()
    corrupt_file("1.parquet")
    write_documents(landing_dir, "2.parquet", [(4, "met again"), (6, "new")])
    expected = [
        (1, 5, 3, False),
        (2, 3, 2, False),
        (3, 3, 2, True),
        (4, 5, 3, False),
        (5, 5, 3, True),
        (6, 6, 1, True),
    ]
    deduplicator.verdicts()

    # Simulate the previous run being interrupted just before it completed.
    Store(spark, str(state_dir)).folder.write_text(f"compared/1/{SCHEMA_FILE}", "")
    assert collect_verdicts(deduplicator) == expected
    corrupt_file("2.parquet")
    assert collect_verdicts(deduplicator) == expected
