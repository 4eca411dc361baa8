"""End-to-end tests of warehouse operations through the CLI."""

import json
from pathlib import Path

import pytest

from tests.support import make_bronze_df, payload, to_sorted_tuples, utc
from tickstrata import Warehouse, cli, config
from tickstrata.sources import schemas
from tickstrata.sources.literal import literal_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_spark", lambda master: spark)


@pytest.fixture
def run(tmp_path):
    return lambda *args: cli.main(
        [*map(str, args), "--root", str(tmp_path), "--env", "prd"]
    )


@pytest.fixture
def publish(run, tmp_path):
    def publish_poll(asset):
        entry = {
            "aud": 3,
            "aud_24h_vol": 30,
            "usd": 2,
            "usd_24h_vol": 20,
            "last_updated_at": 1772111752,
        }
        body = json.dumps({asset: entry})
        poll = {
            "poll_id": 1,
            "polled_at": "2026-02-26T13:16:00Z",
            "http_status": 200,
            "body": body,
        }
        (tmp_path / asset).mkdir()
        (tmp_path / asset / "polls.json").write_text(json.dumps(poll))
        assert run("publish", tmp_path / "topic", "--responses", tmp_path / asset) == 0
        return tmp_path / "topic"

    return publish_poll


def test_exit_code_reflects_check_results(run, publish):
    assert run("freshness") == 1
    assert (
        run(
            "ingest", "--topic", publish("dogecoin"), "--option", "maxFilesPerTrigger=1"
        )
        == 0
    )
    assert run("freshness") == 0
    assert run("build") == 1
    assert run("build", "--accepted-assets", "dogecoin") == 0
    assert run("build", "--accepted-assets", "dogecoin", "--as-of", "2200-01-01") == 1


def test_maintenance_commands_run_against_same_warehouse(
    spark, run, publish, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path), "prd")
    listed_path = tmp_path / "listed"
    literal_table(spark, [("bitcoin", "Bitcoin")], schemas.LISTED_ASSETS).write.parquet(
        str(listed_path)
    )

    def run_and_get_assets(*args, table=warehouse.gold):
        assert run(*args) == 0
        return {asset for (asset,) in to_sorted_tuples(table.read().select("asset"))}

    assert run_and_get_assets("run", "--topic", publish("bitcoin")) == {"bitcoin"}
    run("ingest", "--topic", publish("dogecoin"))
    all_assets = {"bitcoin", "dogecoin"}
    full_range_args = ("--first", "2000-01-01", "--last", "2200-01-01")
    assert run_and_get_assets("repair") == all_assets
    assert run_and_get_assets("restate", *full_range_args, "--listed", listed_path) == {
        "bitcoin"
    }
    assert (
        run_and_get_assets("backfill", "--responses", tmp_path / "dogecoin")
        == all_assets
    )
    assert run_and_get_assets(
        "quarantine", "--listed", listed_path, table=warehouse.silver
    ) == {"bitcoin"}
    assert run_and_get_assets("gold", "--full-refresh") == {"bitcoin"}
    assert run_and_get_assets("stream-silver", table=warehouse.silver) == all_assets
    live_table = warehouse.table("gold", "live_latest_prices")
    assert (
        run_and_get_assets(
            "live", "latest", "--topic", tmp_path / "topic", table=live_table
        )
        == all_assets
    )
    assert (
        run("archive", *full_range_args)
        == run("add-currency", "EUR")
        == run("export", "--listed", listed_path)
        == 0
    )
    assert list(
        Path(capsys.readouterr().out.splitlines()[-1]).glob("month=2026-02/*.csv")
    )


def test_tables_and_reports_can_be_queried_with_sql(
    spark, run, publish, tmp_path, capsys
):
    topic_path = publish("dogecoin")
    listed_path = tmp_path / "listed"
    literal_table(spark, [("bitcoin", "Bitcoin")], schemas.LISTED_ASSETS).write.parquet(
        str(listed_path)
    )
    assert (
        run("run", "--topic", topic_path)
        == run("failures")
        == run("sample")
        == run("dimension", "--listed", listed_path)
        == 0
    )
    assert (
        run("preview", topic_path)
        == run("reconcile", topic_path)
        == run("compact")
        == run("report", "latest_prices")
        == 0
    )
    stdout = capsys.readouterr().out
    assert all(substring in stdout for substring in ("DOGECOIN", "current", "/data/"))

    views = "bronze_prices gold_prices gold_assets audit_silver_failures sandbox_prices reports_latest_prices".split()
    count_exprs = ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}" for view in views
    )
    assert run("sql", f"SELECT {count_exprs}", "--output", tmp_path / "counts") == 0
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "counts"))) == [
        (1, 2, 2, 2, 2, 2)
    ]


def test_bronze_and_silver_rows_are_streamed_from_directories(
    spark, run, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path), "prd")
    feed_path = tmp_path / "feed"
    ticks_path = tmp_path / "ticks"
    payloads = payload(usd=4), payload("ethereum", usd=1), payload(environment="test")
    make_bronze_df(
        spark,
        *[
            (str(i), raw_payload, utc(2026, 3, 1))
            for i, raw_payload in enumerate(payloads)
        ],
    ).write.parquet(str(feed_path))
    assert run("route", feed_path) == run("check-storage") == 0
    assert "prd/catalog" in capsys.readouterr().out
    warehouse.silver.read().write.parquet(str(ticks_path))
    assert run("live-ticks", "ratios", ticks_path) == 0
    assert to_sorted_tuples(
        warehouse.table("gold", "minute_ratios").read().select("asset", "ratio")
    ) == [("ethereum", 0.25)]


def test_live_tables_stream_from_silver_when_ticks_directory_is_omitted(
    spark, run, publish, tmp_path
):
    live_table = Warehouse(spark, str(tmp_path), "prd").table("gold", "live_prices")
    for asset in ("bitcoin", "dogecoin"):
        assert (
            run("ingest", "--topic", publish(asset))
            == run("silver")
            == run("live-ticks", "gold")
            == 0
        )
    assert run("live-ticks", "ratios") == run("live-ticks", "alerts") == 0
    assert (
        run(
            "sql",
            "SELECT asset, ratio FROM gold_minute_ratios",
            "--output",
            tmp_path / "ratios",
        )
        == 0
    )
    assert (
        to_sorted_tuples(spark.read.parquet(str(tmp_path / "ratios")))
        == [("dogecoin", 1)]
        and live_table.read().count() == 4
    )
    assert run("erase", "dogecoin") == run("live-ticks", "gold") == 0
    assert to_sorted_tuples(live_table.read().select("asset", "daily_close")) == [
        ("bitcoin", 2),
        ("bitcoin", 3),
    ]


def test_build_loads_checks_from_file_and_publishes_layers(
    spark, run, publish, tmp_path, capsys
):
    listed_path = tmp_path / "listed"
    strict_checks_path = tmp_path / "strict.toml"
    literal_table(spark, [("dogecoin", None)], schemas.LISTED_ASSETS).write.parquet(
        str(listed_path)
    )
    extra_check = 'dear = { kind = "between", column = "daily_low", low = 3 }'
    strict_checks_path.write_text(
        Path(config.LENIENT_CHECKS_PATH).read_text() + extra_check
    )
    table_args = ("--table", f"listed_assets={listed_path}")
    assert (
        run("ingest", "--topic", publish("DOGECOIN"))
        == run("build", "--checks", config.LENIENT_CHECKS_PATH, *table_args)
        == 0
    )
    assert (
        run("build", "--checks", strict_checks_path, *table_args) == 1
        and "fail: gold.dear (1)" in capsys.readouterr().out
    )
    assert (
        run("freshness", "--checks", strict_checks_path, *table_args)
        == run("failures", "--checks", strict_checks_path, *table_args)
        == 0
    )
    assert (
        run(
            "freshness",
            "--checks",
            strict_checks_path,
            *table_args,
            "--as-of",
            "2200-01-01",
        )
        == 1
    )
    assert (
        run("quarantine", "--listed", listed_path)
        == run("replay-quarantine", "--listed", listed_path)
        == 0
    )
    assert run("catalog", "--catalog-prefix", "second_") == 0
    assert (
        to_sorted_tuples(spark.table("second_prd_silver.prices").select("asset"))
        == [("dogecoin",)] * 2
    )


def test_named_queries_are_listed_and_run(spark, sample_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0 and "silver_checks" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "silver_checks",
                "--data",
                sample_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7
