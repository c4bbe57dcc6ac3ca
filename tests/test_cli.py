"""End-to-end tests of the daily workflow through the CLI."""

import pytest

from hiremill.cli import main, discover_queries
from hiremill.plans.history import MARKET_HISTORY
from hiremill.plans.maintenance import ARCHIVE
from hiremill.quality.lake import FILE_MANIFEST
from hiremill.sources.sheet import write_csv
from hiremill.sources.tables import read_table, table_path
from hiremill.streaming.counts import READINESS
from hiremill.warehouse.tables import DATA_TABLES, STAGING
from tests.made_up import DAY


def test_pipeline_runs_end_to_end(spark, sample, warehouse, tmp_path):
    def run_cli(*args):
        return main([*args, "--warehouse", warehouse.root, "--date", str(DAY)])

    write_csv(read_table(spark, sample, "sheet_rows"), str(tmp_path / "sheet"))
    read_table(spark, sample, "load_runs").write.parquet(str(tmp_path / "inbox"))
    assert run_cli("init") == 0
    assert run_cli("ingest-flat", "--feed", table_path(sample, "flat_feed")) == 0
    assert run_cli("gate") == 1
    assert run_cli("load-day") == 1
    assert run_cli("load-sheet", "--sheet", str(tmp_path / "sheet")) == 0
    for command in (
        ["gate"],
        ["manifest"],
        ["transform", "--rates", "EUR=95.5"],
        ["build-marts"],
        ["load-facts", "--replace", "month"],
        ["backfill", "market_history", "--since", "2026-05-01", "--month-ends"],
        ["expire"],
        ["archive"],
        ["compact"],
        ["stream", "readiness", "--inbox", str(tmp_path / "inbox")],
    ):
        assert run_cli(*command) == 0
    snapshot = warehouse.snapshot()
    populated_tables = (*DATA_TABLES, FILE_MANIFEST, MARKET_HISTORY, ARCHIVE, READINESS)
    assert snapshot.row_counts(populated_tables).filter("row_count = 0").collect() == []
    assert len(snapshot.parts_of(STAGING)) == 1


def test_queries_are_listed_with_descriptions_and_run_by_name(
    spark, sample, tmp_path, capsys
):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    assert all(query.__doc__ for query in discover_queries().values())
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "source_freshness", "--tables", sample, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3


def test_rejects_malformed_exchange_rate(capsys):
    with pytest.raises(SystemExit):
        main(["rerate", "--warehouse", "unused", "--rates", "EUR"])
    assert "EUR=95.5" in capsys.readouterr().err
