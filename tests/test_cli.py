"""CLI tests that run on the shared test SparkSession."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from wardledger import cli
from wardledger.catalog import STREAM_JOBS, discover_queries


@pytest.fixture
def run(spark, monkeypatch, tmp_path_factory):
    """Run a CLI command, returning its output as a DataFrame if `collect` is set. Use `capsys` for printed output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, collect=False):
        output_path = str(tmp_path_factory.mktemp("cli") / "rows")
        cli.main([*map(str, args), *(["--output", output_path] if collect else [])])
        return spark.read.parquet(output_path) if collect else None

    return run_command


def test_list_shows_every_query_with_description(run, capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert "None" not in descriptions.values()


def test_readme_lists_every_query_and_streaming_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in [*discover_queries(), *STREAM_JOBS]
        if f"`{name}`" not in readme
    ] == []


def test_streaming_job_names_match_table_names(warehouse):
    assert [job(warehouse).name for job in STREAM_JOBS.values()] == list(STREAM_JOBS)


def test_query_writes_result_to_output_path(run, empty_dir):
    assert (
        run(
            "query", "cross_hospital_id_collisions", "--data", empty_dir, collect=True
        ).count()
        == 6
    )


def test_query_persists_tables_with_store_option(run, empty_dir, warehouse):
    run("query", "silver_departments", "--data", empty_dir, "--store", warehouse.root)
    assert warehouse.table_names() == ["silver_departments"]


def test_invalid_usage_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="unknown query"):
        run("query", "nonsense", "--data", tmp_path)
    with pytest.raises(SystemExit, match="writes no tables"):
        run("query", "credit_balances", "--data", tmp_path, "--store", tmp_path)
    with pytest.raises(SystemExit, match="there are no tables"):
        run("sql", "SELECT 1", "--root", tmp_path)


def test_replaced_directories_are_listed_as_superseded(spark, run, warehouse, capsys):
    warehouse.table("empty").create("id bigint")
    warehouse.quarantine("replaced").append(spark.range(3)).replace(spark.range(1))
    run("superseded", "--root", warehouse.root)
    assert spark.read.parquet(*capsys.readouterr().out.splitlines()).count() == 3
