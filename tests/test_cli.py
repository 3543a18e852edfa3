"""Test that CLI commands dispatch to the jobs and reports."""

import json
import shutil

import pytest

from offerlens import cli
from offerlens.queries import forecasts_sql, reports, reports_sql
from offerlens.settings import ForestSettings
from offerlens.sources import schemas
from offerlens.sources.folder import TableFolder
from tests.tables import assert_same_rows, query_duckdb


@pytest.fixture
def run(spark, warehouse, capsys, monkeypatch):
    """Return a function that runs a command on the test warehouse and parses its JSON output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command):
        cli.main([warehouse.root, *command.split()])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_cli_workflow_end_to_end(spark, run, warehouse, tiny_dir, tmp_path):
    inputs_arg = f"--inputs {tiny_dir}"
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    for name in ("price_history", "anomalies", "listing_pages", "product_pages"):
        (inbox / name).mkdir(parents=True)
        shutil.copy(f"{tiny_dir}/{name}.parquet", inbox / name)

    loaded_counts = {
        row["table_name"]: row["loaded_rows"] for row in run(f"load {inputs_arg}")
    }
    report = run(f"run-cycle {inputs_arg} --name noon")
    appended_count = sum(row["appended_offers"] for row in report)
    assert (
        run("stats")[0]["offer_count"]
        == loaded_counts["price_history"] + appended_count
    )
    slug = run("products --limit 1")[0]["slug"]
    assert run(f"compare {slug}")[0]["store_count"] > 0
    assert len(run("anomalies --limit 3")) == 3
    assert len(run("audit")) == 8
    assert run(f"summary {inputs_arg} --now 2025-07-03T09:00")[0]["offers_24h"] > 0

    for command in (
        "forecast",
        "export-history",
        f"stream-offers deal-board --inbox {inbox}",
    ):
        run(command)
    for job in ("alerts", "history", "collect", "catalog", "scores"):
        run(f"stream-{job} --inbox {inbox} {inputs_arg}")
    expected_tables = {
        "forecasts",
        "history_export",
        "deal_board",
        "anomaly_outbox",
        "collected_offers",
    }
    assert expected_tables | {"sightings", "scored_offers"} <= set(
        warehouse.snapshot().parts
    )

    run("compact")
    for table in schemas.CORE_TABLES:
        run(f"export-table {table.name} --out {output_dir}")
    assert_same_rows(reports.system_stats(spark, str(output_dir)), run("stats"))


def test_writes_responses_to_queued_requests_per_route(
    spark, run, warehouse, awkward_dir, tmp_path
):
    with warehouse.change() as txn:
        for table in (*schemas.CORE_TABLES, schemas.SAVED_MODELS):
            txn.attach(table, TableFolder(spark, awkward_dir).location(table))
    run(f"answer --inputs {awkward_dir} --out {tmp_path}/answers")
    reference_sql = {
        "status": reports_sql.REQUEST_STATUSES,
        "products": reports_sql.PRODUCT_LIST_ANSWERS,
        "product": reports_sql.PRODUCT_DETAIL_ANSWERS,
        "prices": reports_sql.PRODUCT_PRICE_ANSWERS,
        "compare": reports_sql.COMPARISON_ANSWERS,
        "predict": forecasts_sql.PREDICTION_ANSWERS,
        "anomalies": reports_sql.ANOMALY_LIST_ANSWERS,
        "stats": reports_sql.STATS_ANSWERS,
    }
    for name, sql in reference_sql.items():
        responses_df = spark.read.parquet(f"{tmp_path}/answers/{name}.parquet")
        assert_same_rows(responses_df, query_duckdb(awkward_dir, sql))


def test_parses_options_into_typed_arguments():
    args = cli.build_parser().parse_args(["store", "train", "--forest", '{"trees": 7}'])
    assert args.forest == ForestSettings(trees=7)
    assert "remember_sent" not in args


@pytest.mark.parametrize(
    "command",
    [
        "collect",
        "collect --inputs in --site lojas.example",
        'train --forest {"trees":0}',
        'train --forest {"height":3}',
        "export-table nothing --out out",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(command):
    with pytest.raises(SystemExit):
        cli.main(["store", *command.split()])
