"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hiremill.crosscheck import load_duckdb_sql
from hiremill.sources.tables import create_scratch_warehouse, table_path
from hiremill.streaming import counts, loads, postings
from hiremill.streaming.jobs import read_parquet_stream
from hiremill.warehouse.runlog import read_runs
from hiremill.warehouse.tables import CORE, STAGING, UNREADABLE_LINES, VACANCIES
from tests.compare import assert_same_rows, duck, collect_sorted_rows
from tests.made_up import DAY

JOBS = {
    "lake_to_staging": (loads.lake_to_staging, "lake_lines", STAGING),
    "stream_core_upsert": (loads.core_upsert, "vacancies_raw", VACANCIES),
    "stream_latest_version": (
        postings.latest_version,
        "lake_lines",
        postings.LATEST_VERSIONS,
    ),
    "stream_lookback_dedup": (
        postings.lookback_dedup,
        "lake_lines",
        postings.APPEARANCES,
    ),
    "stream_market_counts": (
        counts.market_counts,
        "vacancies_raw",
        counts.DAILY_MARKET,
    ),
    "stream_skill_windows": (
        counts.skill_windows,
        "vacancies_raw",
        counts.SKILL_PERIODS,
    ),
    "stream_source_readiness": (counts.source_readiness, "load_runs", counts.READINESS),
}


def split_into_random_thirds(path):
    arrow_table = pq.read_table(path)
    shuffled_indices = random.Random(5).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    return [arrow_table.take(shuffled_indices[start::3]) for start in range(3)]


def delete_checkpoint_commit(warehouse, job, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash just after it was published."""
    commits_dir = Path(warehouse.root, "_streams", job.name, "commits")
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_with_out_of_order_rows_and_replay(
    spark, awkward, tmp_path, name
):
    build_job, source, target = JOBS[name]
    warehouse = create_scratch_warehouse(spark, awkward, STAGING, *CORE)
    job = build_job(
        read_parquet_stream(spark, str(tmp_path), source, files_per_batch=1)
    )
    *early_batches, late_batch = split_into_random_thirds(table_path(awkward, source))
    for index, batch in enumerate(early_batches):
        pq.write_table(batch, tmp_path / f"{index}.parquet")
    job.catch_up(warehouse)
    delete_checkpoint_commit(warehouse, job, 1)
    pq.write_table(late_batch, tmp_path / "late.parquet")
    job.catch_up(warehouse)

    expected = duck(awkward).sql(load_duckdb_sql(name))
    # Compare only keys for staging: which record is staged for a new posting depends on batching.
    columns = (
        STAGING.key
        if target is STAGING
        else set(target.columns) & set(expected.columns)
    )
    assert_same_rows(warehouse.read(target), expected, *sorted(columns))
    assert read_runs(warehouse).count() == 3


@pytest.mark.parametrize("layout", ["source=flat_board/ds={}", "flat_board/{}"])
def test_running_job_stages_lake_files_on_arrival(spark, warehouse, tmp_path, layout):
    # Synthetic files: the second contains a duplicate posting and a malformed line.
    files = {"2026-06-29": '{"id": 1}', "2026-06-30": '{"id": "1"}\ncut\n{"id": 2}'}
    lake_dir = tmp_path / "lake"
    lake_dir.mkdir()
    query = loads.lake_folder_to_staging(spark, str(lake_dir)).start(
        warehouse, timedelta(seconds=0.2)
    )
    try:
        for ds, text in files.items():
            folder = lake_dir / layout.format(ds)
            folder.mkdir(parents=True)
            (folder / "_arriving").write_text(text)
            (folder / "_arriving").rename(folder / "search.json")
            query.processAllAvailable()
    finally:
        query.stop()
    staged_rows = collect_sorted_rows(
        warehouse.read(STAGING), "source", "raw_json", "line_no"
    )
    assert staged_rows == [
        ("flat_board", '{"id": 1}', 1),
        ("flat_board", '{"id": 2}', 3),
    ]
    assert collect_sorted_rows(warehouse.read(UNREADABLE_LINES), "ds", "line_no") == [
        (DAY, 2)
    ]


def test_stream_fails_on_file_outside_partition_layout(spark, warehouse, tmp_path):
    folder = tmp_path / "lake" / "flat_board"
    folder.mkdir(parents=True)
    (folder / "stray.json").write_text('{"id": 1}')
    with pytest.raises(StreamingQueryException, match="stray.json is in no folder"):
        loads.lake_folder_to_staging(spark, str(folder.parent)).catch_up(warehouse)
    assert warehouse.read(STAGING).isEmpty()


def test_stale_checkpoint_is_rejected(spark, warehouse, tmp_path):
    job = loads.lake_to_staging(read_parquet_stream(spark, str(tmp_path), "lake_lines"))
    with warehouse.release() as release:
        release.progress["last_batch/staging"] = 4
    with pytest.raises(RuntimeError, match="behind"):
        job.publish(warehouse, spark.range(1), 0)
