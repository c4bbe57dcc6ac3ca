"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from hiremill import __version__
from hiremill.session import session_setting
from hiremill.warehouse.files import Folder

# Scratch folders allocated by this process and not yet removed. No other path is ever removed.
_own_folders: set[str] = set()

# The subset allocated by the innermost running step decorated with ``keeps_only_result``.
_step_folders: ContextVar[set[str]] = ContextVar("step_folders")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Added to a resumable table once all of its rows are written.
_MANIFEST_FILE = "_receipt.json"

P = ParamSpec("P")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_process_temp_dir().name


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="hiremill-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder and register it for cleanup."""
    folder = f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    _own_folders.add(folder)
    _step_folders.get(set()).add(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and read it back.

    This truncates lineage and gives downstream plans accurate size statistics and column pruning.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_with_totals(
    rows: DataFrame, **totals: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the ``totals`` aggregates in the same pass."""
    observation = Observation()
    metrics = (total.alias(name) for name, total in totals.items())
    return materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a temporary table that is removed when the block exits."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "table")
    try:
        yield _store(rows, folder)
    finally:
        _remove_folders(spark, {folder})


@contextmanager
def resumable_table(
    spark: SparkSession, inputs: str, rows: Callable[[], DataFrame], *totals: Column
) -> Iterator[tuple[DataFrame, dict]]:
    """Like ``scratch_table``, but also yield numeric ``totals`` and keep the table on failure.

    ``inputs`` is the cache key and must identify everything the rows depend on. A retry with the
    same key reuses the table without calling ``rows``. Only the process that wrote a table
    removes it.
    """
    label = (
        "resumable-" + hashlib.sha256(f"{__version__} {inputs}".encode()).hexdigest()
    )
    folder = _find_complete_table(spark, label) or _write_with_manifest(
        rows(), label, *totals
    )
    manifest = json.loads(Folder(spark, folder).read(_MANIFEST_FILE))
    materialized_df = spark.read.schema(
        StructType.fromJson(manifest["schema"])
    ).parquet(folder)
    yield materialized_df, manifest["totals"]
    _remove_folders(spark, {folder})


def _find_complete_table(spark: SparkSession, label: str) -> str | None:
    """Return a folder for ``label`` whose Parquet file count matches its manifest, or None."""
    shared_folder = get_shared_folder(spark)
    for manifest_path in Folder(spark, shared_folder).matching(
        f"{label}-*/{_MANIFEST_FILE}"
    ):
        folder = f"{shared_folder}/{manifest_path.partition('/')[0]}"
        table = Folder(spark, folder)
        if json.loads(table.read(_MANIFEST_FILE))["files"] == len(
            table.matching("*.parquet")
        ):
            return folder
    return None


def _write_with_manifest(rows: DataFrame, label: str, *totals: Column) -> str:
    spark = rows.sparkSession
    observation = Observation()
    folder = new_scratch_path(spark, label)
    try:
        _store(rows.observe(observation, *totals), folder)
    except BaseException:
        _remove_folders(spark, {folder})
        raise
    table = Folder(spark, folder)
    file_count = len(table.matching("*.parquet"))
    manifest = {
        "schema": rows.schema.jsonValue(),
        "files": file_count,
        "totals": observation.get,
    }
    table.add(_MANIFEST_FILE, json.dumps(manifest))
    return folder


def keeps_only_result(step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to materialize its result and clean up its intermediate files.

    The step's first argument must be a DataFrame. Its scratch tables are removed when it ends, and
    its shuffle files as soon as the table that depends on them is written.
    """

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = args[0].sparkSession
        result_folder = new_scratch_path(spark, "table")
        scratch_folders = set()
        token = _step_folders.set(scratch_folders)
        try:
            with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
                return _store(step(*args, **kwargs), result_folder)
        finally:
            _step_folders.reset(token)
            _remove_folders(spark, scratch_folders)

    return wrapper


@contextmanager
def tidying_up(spark: SparkSession) -> Iterator[None]:
    """On exit, remove all scratch folders created in the block. Use it to wrap a whole program."""
    existing_folders = set(_own_folders)
    try:
        yield
    finally:
        _remove_folders(spark, _own_folders - existing_folders)


def _remove_folders(spark: SparkSession, folders: set[str]) -> None:
    for folder in folders & _own_folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _own_folders.discard(folder)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
