"""Tests for the CLI and configuration files."""

import json
from pathlib import Path

import pytest
import yaml

from rollcall.cli import main
from rollcall.config import JOBS, CONNECTOR_TYPES, Config, ConfigError
from rollcall.plans import consuming, stores
from rollcall.plans.catalog import discover_plans
from rollcall.sinks.databases import CassandraTable, MongoCollection
from rollcall.sinks.folder import FolderTable
from tests.building import make_user
from tests.comparing import assert_rows

EXAMPLE_CONFIG_DIR = Path(__file__).parents[1] / "conf"


@pytest.fixture(autouse=True)
def session_left_as_it_was(spark):
    """Restore the Spark config after each test, since CLI commands modify the shared session."""
    original_conf = spark.conf.getAll
    yield
    for name, value in spark.conf.getAll.items():
        if name not in original_conf and spark.conf.isModifiable(name):
            spark.conf.unset(name)
        elif original_conf.get(name, value) != value:
            spark.conf.set(name, original_conf[name])


def test_folder_deployment_loads_landing_files_into_all_four_stores(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("ROLLCALL_HOME", str(tmp_path))
    config_path = str(EXAMPLE_CONFIG_DIR / "folders.yml")
    (tmp_path / "landing").mkdir()

    def land_and_publish(response_id: int, *users: dict) -> None:
        (tmp_path / "landing" / f"{response_id}.json").write_text(
            json.dumps({"results": users})
        )
        main(["publish", config_path, "--once"])

    def read_sink_output(name: str, **options):
        return FolderTable(spark, tmp_path / name, **options).read()

    land_and_publish(1, make_user("A", 20), make_user("B"))
    main(["consume", config_path, "--once"])
    land_and_publish(2, make_user("A", 40))
    main(
        [
            "consume",
            config_path,
            "--once",
            "--sink",
            "summary_table",
            "--sink",
            "detail_table",
        ]
    )

    assert_rows(read_sink_output("summary_table"), [("A", 2, 30.0), ("B", 1, None)])
    assert read_sink_output("user_detail.parquet").select("id").distinct().count() == 3
    assert "login_password" not in read_sink_output("user_detail.parquet").columns
    assert read_sink_output("user_documents.parquet").count() == 2
    assert_rows(
        read_sink_output("summary_documents", file_format="json"),
        [("A", 1, 20.0), ("B", 1, None)],
    )

    main(["show", config_path, "--sink", "summary_table"])
    assert "|A|2|30.0|" in capsys.readouterr().out.replace(" ", "")

    main(["rebuild", config_path, "--sink", "summary_documents"])
    assert_rows(
        read_sink_output("summary_documents", file_format="json"),
        [("A", 2, 30.0), ("B", 1, None)],
    )
    with pytest.raises(SystemExit):
        main(["rebuild", config_path, "--sink", "detail_table"])

    assert_rows(
        consuming.country_summary_stream(spark, tmp_path),
        [("A", 2, 30.0), ("B", 1, None)],
    )
    assert_rows(
        stores.store_reconciliation(spark, tmp_path), [("A", 1, 0, 1), ("B", 1, 0, 0)]
    )
    assert (
        stores.flatten_documents(spark, tmp_path)
        .select("document_id")
        .distinct()
        .count()
        == 2
    )


def test_service_deployment_reads_endpoints_from_env_vars(spark, monkeypatch):
    for name in (
        "CONNECTOR_PACKAGES",
        "ROLLCALL_HOME",
        "KAFKA_SERVERS",
        "CASSANDRA_HOST",
        "MONGODB_URI",
    ):
        monkeypatch.setenv(name, name.lower())
    config = Config.load(EXAMPLE_CONFIG_DIR / "services.yml")
    targets = {
        sink.name: sink.job.keywords["target"] for sink in config.open_sinks(spark)
    }
    assert config.open_log(spark).bootstrap_servers == "kafka_servers"
    assert targets["detail_table"] == CassandraTable(
        spark, "people", "user_detail", "cassandra_host"
    )
    assert targets["raw_documents"] == MongoCollection(
        spark, "mongodb_uri", "people", "users"
    )
    assert config.open_positions(spark).path == "rollcall_home/sink_positions.parquet"


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"job": "keep_sumary"}, "sinks.summary.job must be one of keep_summary"),
        ({"checkpoint": None}, "sinks.summary needs 'checkpoint'"),
        ({"checkpoint": "${NOT_SET_ANYWHERE}"}, "NOT_SET_ANYWHERE"),
        ({"exclude": []}, "sinks.summary: .*'exclude'"),
        (
            {"target": {"kind": "cassandra", "keyspace": "people"}},
            "sinks.summary.target: .*'table'",
        ),
        (
            {
                "job": "keep_totals",
                "target": {
                    "kind": "cassandra",
                    "keyspace": "people",
                    "table": "totals",
                },
            },
            "sinks.summary.target must be of the kind 'folder'",
        ),
        (
            {
                "job": "keep_sessions",
                "target": {
                    "kind": "cassandra",
                    "keyspace": "people",
                    "table": "sessions",
                },
            },
            "sinks.summary.target must be of the kind 'daily_memory'",
        ),
    ],
)
def test_invalid_config_fails_fast_with_descriptive_error(
    spark, tmp_path, change, complaint
):
    target = {"kind": "folder", "path": str(tmp_path / "table")}
    sink = {
        "job": "keep_summary",
        "checkpoint": str(tmp_path / "checkpoint"),
        "target": target,
    } | change
    (tmp_path / "config.yml").write_text(
        yaml.safe_dump({"log": {"kind": "kafka"}, "sinks": {"summary": sink}})
    )
    with pytest.raises(ConfigError, match=complaint):
        Config.load(tmp_path / "config.yml").open_sinks(spark)


def test_plans_can_be_listed_and_run(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "country_summary: Message count" in capsys.readouterr().out
    main(
        [
            "run",
            "partition_offset_audit",
            awkward_dir,
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 4


def test_plan_accepts_cli_options(spark, awkward_dir, tmp_path, capsys):
    main(["describe", "flatten_documents"])
    assert "--set exclude=" in capsys.readouterr().out
    main(
        [
            "run",
            "flatten_documents",
            awkward_dir,
            "--set",
            f"target={tmp_path}",
            "--set",
            "exclude=[email, phone]",
        ]
    )
    columns = FolderTable(spark, tmp_path).read().columns
    assert "login_password" in columns and not {"email", "phone"} & set(columns)
    with pytest.raises(SystemExit):
        main(["run", "flatten_documents", awkward_dir, "--set", "exlude=[email]"])


def test_readme_lists_all_plans_jobs_and_connectors():
    readme = (EXAMPLE_CONFIG_DIR.parent / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in [*discover_plans(), *JOBS, *CONNECTOR_TYPES]
        if f"`{name}`" not in readme
    ] == []
