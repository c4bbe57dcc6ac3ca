"""Tests for releases, column defaults, upserts, the run log and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from hiremill import scratch
from hiremill.operators.joins import prefilter_by_join_keys
from hiremill.quality.runs import compute_load_metrics
from hiremill.warehouse import store
from hiremill.warehouse.runlog import logged_run, read_runs, run_job
from hiremill.warehouse.store import ConcurrentReleaseError, LoadCounts
from hiremill.warehouse.tables import (
    DATA_TABLES,
    STAGING,
    VACANCIES,
    Field,
    Table,
    required,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.made_up import DAY, make_dataframe

FIELDS = (required("k", "INT"), Field("v", "STRING", default="'unset'"))
NOTES = Table("test", "notes", FIELDS, key=("k",))
MEMOS = Table("test", "memos", FIELDS, key=("k",))
PARTITIONED_BY_KEY = Table("test", "by_key", FIELDS, partition_by=("k",))


@pytest.fixture
def notes(spark):
    return lambda *rows: make_dataframe(spark, "k INT, v STRING", rows)


def test_create_tables_creates_twelve_empty_tables_idempotently(warehouse):
    assert len(warehouse.create_tables()) == 12
    assert warehouse.create_tables() == []
    assert {
        count for _, count in warehouse.snapshot().row_counts(DATA_TABLES).collect()
    } == {0}
    warehouse.snapshot().register_views()
    assert (
        warehouse.spark.sql("SELECT * FROM core_vacancies").columns == VACANCIES.columns
    )


def test_defaults_fill_omitted_columns_only(warehouse, notes):
    with warehouse.release() as release:
        release.append(NOTES, notes((1, None)))
        release.append(NOTES, notes((2, "dropped")).drop("v"))
        release.append(STAGING, notes((3, "{}")).toDF("vacancy_id", "raw_json"))
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, None), (2, "unset")]
    staged_rows = collect_sorted_rows(warehouse.read(STAGING), "source", "loaded_at")
    assert staged_rows == [("source_error", release.load_time)]


def test_not_null_violation_aborts_entire_release(warehouse, notes):
    with pytest.raises(
        Exception, match="k must not be null"
    ), warehouse.release() as release:
        release.append(MEMOS, notes((1, "written first")))
        release.append(NOTES, notes((None, "refused")))
    assert warehouse.read(MEMOS).isEmpty()


def test_snapshot_is_isolated_from_later_releases(warehouse, notes):
    with warehouse.release() as release:
        release.append(NOTES, notes((1, "old")))
    snapshot_before = warehouse.snapshot()
    with warehouse.release() as release:
        release.merge(NOTES, notes((1, "new"), (2, "added")))
        assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, "old")]
    assert collect_sorted_rows(snapshot_before.read(NOTES)) == [(1, "old")]
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, "new"), (2, "added")]


def test_concurrent_releases_conflict_only_on_same_table(warehouse, notes):
    first = warehouse.begin()
    independent = warehouse.begin()
    conflicting = warehouse.begin()
    for release, target in ((first, NOTES), (independent, MEMOS), (conflicting, NOTES)):
        release.append(target, notes((1, target.name)))
    first.publish()
    independent.publish()
    with pytest.raises(ConcurrentReleaseError, match="test/notes"):
        conflicting.publish()
    assert collect_sorted_rows(warehouse.snapshot().row_counts([NOTES, MEMOS])) == [
        ("memos", 1),
        ("notes", 1),
    ]


def test_upserts_supersede_older_rows_and_are_compacted(warehouse, notes, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    for rows in (
        [(1, "a"), (2, "a"), (3, "a")],
        [(1, "b")],
        [(1, "c"), (1, "d")],
        [(4, "e")],
        [],
    ):
        with warehouse.release() as release:
            assert release.upsert(NOTES, notes(*rows)) == len(rows)
    with warehouse.release() as release:
        release.upsert(NOTES, notes(), keys=notes((2, "removed")))
    assert collect_sorted_rows(warehouse.read(NOTES)) == [
        (1, "c"),
        (1, "d"),
        (3, "a"),
        (4, "e"),
    ]
    assert len(warehouse.snapshot().parts_of(NOTES)) <= 3


def test_small_loads_are_compacted_without_rewriting_large_part(
    spark, warehouse, notes, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTS", 3)
    with warehouse.release() as release:
        release.append(NOTES, spark.range(1000).toDF("k"))
    (large_part,) = release.parts_of(NOTES)
    for k in range(5):
        with warehouse.release() as release:
            release.upsert(NOTES, notes((k, "new"), (999, str(k))))
            release.append(NOTES, notes((-1 - k, "added")))
            release.merge_recent_parts(NOTES)
        assert (
            release.parts_of(NOTES)[0] == large_part
            and len(release.parts_of(NOTES)) <= 4
        )
    value_counts = dict(collect_sorted_rows(warehouse.read(NOTES).groupBy("v").count()))
    assert value_counts == {"unset": 994, "new": 5, "added": 5, "4": 1}


def test_large_batch_prefilters_large_table_without_sort_merge_join(
    spark, nothing_is_small
):
    stored_df = spark.range(200_000)
    batch_df = spark.range(0, 200_000, 10)
    candidates_df = prefilter_by_join_keys(stored_df, batch_df, "id")
    assert (
        candidates_df.filter("id % 10 = 0").count() == 20_000
        and candidates_df.count() < 20_500
    )
    assert "SortMergeJoin" not in get_physical_plan(candidates_df)


def test_read_matching_returns_current_rows_for_batch_keys_from_large_table(
    spark, warehouse, notes, little_is_small
):
    with warehouse.release() as release:
        release.append(NOTES, spark.range(100_000).toDF("k"))
        release.upsert(NOTES, notes((1, "new"), (3, "new")))
    matched_df = release.read_matching(NOTES, notes((1, None), (2, None), (-1, None)))
    assert collect_sorted_rows(matched_df) == [(1, "new"), (2, "unset")]
    assert "xxhash64" in get_physical_plan(matched_df)


def test_superseded_folders_are_unreferenced_by_retained_releases(warehouse, notes):
    folders = []
    for version in "abc":
        with warehouse.release() as release:
            release.replace(NOTES, notes((1, version)))
            release.append(MEMOS, notes((1, version)))
        folders += [folder for folder in release.folders() if NOTES.path in folder]
    warehouse.begin().replace(NOTES, notes((1, "still being written")))
    assert warehouse.superseded_folders(releases_kept=1) == folders[:2]
    assert warehouse.superseded_folders(releases_kept=3) == []
    assert all(Path(folder).is_dir() for folder in folders)


def test_append_absent_counts_written_and_skipped_rows(warehouse, notes):
    with warehouse.release() as release:
        assert release.append_absent(NOTES, notes((1, "first"))) == LoadCounts(1, 0)
        assert release.append_absent(
            NOTES, notes((1, "late"), (2, "new"))
        ) == LoadCounts(1, 1)
        assert release.append_absent(NOTES, notes()) == LoadCounts(0, 0)
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, "first"), (2, "new")]


def test_partition_overwrite_and_partition_pruning(warehouse, notes):
    with warehouse.release() as release:
        release.append(PARTITIONED_BY_KEY, notes((1, "a"), (2, "a"), (11, "a")))
        release.replace_partitions(
            PARTITIONED_BY_KEY, notes((1, "b")), [{"k": 1}, {"k": 2}]
        )
        with pytest.raises(ValueError, match="outside the replaced"):
            release.replace_partitions(
                PARTITIONED_BY_KEY, notes((5, "stray")), [{"k": 1}]
            )
    assert collect_sorted_rows(warehouse.read(PARTITIONED_BY_KEY)) == [
        (1, "b"),
        (11, "a"),
    ]
    assert all(
        "/k=1/" in file for file in warehouse.read(PARTITIONED_BY_KEY, k=1).inputFiles()
    )


def test_run_log_records_every_attempt_and_feeds_load_metrics(warehouse):
    run_job(warehouse, "load", DAY, lambda release: LoadCounts(5, 2, 1))
    with pytest.raises(ZeroDivisionError):
        run_job(warehouse, "load", DAY, lambda release: 1 / 0)
    with logged_run(warehouse, "load", DAY):
        states = collect_sorted_rows(read_runs(warehouse), "run_state")
    assert states == [("failed",), ("running",), ("success",)]
    metrics = compute_load_metrics(read_runs(warehouse)).first()
    assert (metrics.runs, metrics.failed_runs) == (3, 1)
    assert (metrics.rows_written, metrics.rows_failed) == (5, 1)
    assert metrics.last_error.startswith("ZeroDivisionError")


def test_scratch_tables_are_written_to_shared_folder_and_cleaned_up(spark):
    with scratch.scratch_table(spark.range(3)) as stored_df:
        file = Path(stored_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.parent.exists() and file.parent.parent.exists()


def test_cleanup_removes_only_tables_created_within_context(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.tidying_up(spark):
        file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
    assert not file.exists() and existing_df.count() == 3


def test_cluster_without_shared_folder_is_rejected():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_step_keeps_result_and_removes_only_its_own_scratch_tables(spark):
    @scratch.keeps_only_result
    def duplicate_rows(df):
        return scratch.materialize(df.union(df))

    existing_df = scratch.materialize(spark.range(3))
    paths_before = set(Path(scratch.get_shared_folder(spark)).iterdir())
    assert duplicate_rows(existing_df).count() == 6 and existing_df.count() == 3
    assert (
        len(set(Path(scratch.get_shared_folder(spark)).iterdir()) - paths_before) == 1
    )


def test_long_running_job_sees_other_jobs_releases_without_full_listing(
    spark, warehouse, monkeypatch
):
    warehouse.create_tables([NOTES])
    assert warehouse.snapshot().number == 1
    monkeypatch.setattr(warehouse.folder, "last_matching", pytest.fail)
    other_writer = store.Warehouse(spark, warehouse.root)
    other_writer.create_tables([MEMOS])
    other_writer.create_tables([PARTITIONED_BY_KEY])
    latest = warehouse.snapshot()
    assert (latest.number, set(latest.parts)) == (
        3,
        {NOTES.path, MEMOS.path, PARTITIONED_BY_KEY.path},
    )


def test_row_counts_scan_only_folders_with_unknown_counts(warehouse, notes, tmp_path):
    def get_count_and_scanned_dirs(table):
        counts_df = warehouse.snapshot().row_counts([table])
        assert counts_df.first().row_count == warehouse.read(table).count()
        return counts_df.first().row_count, {
            Path(file).parent.name for file in counts_df.inputFiles()
        }

    assert get_count_and_scanned_dirs(NOTES) == (0, set())
    notes((1, "old"), (None, None)).write.parquet(str(tmp_path / "adopted"))
    warehouse.adopt({NOTES: str(tmp_path / "adopted")})
    with warehouse.release() as release:
        for table in (NOTES, MEMOS, PARTITIONED_BY_KEY):
            release.append(table, notes((2, None), (2, None), (3, "")))
    assert (get_count_and_scanned_dirs(NOTES), get_count_and_scanned_dirs(MEMOS)) == (
        (5, {"adopted"}),
        (3, set()),
    )
    assert get_count_and_scanned_dirs(PARTITIONED_BY_KEY) == (3, {"k=2", "k=3"})
    with warehouse.release() as release:
        release.upsert(NOTES, notes((2, "new")))
    assert get_count_and_scanned_dirs(NOTES)[0] == 4
