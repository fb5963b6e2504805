"""Tests for the command-line interface."""

import pytest

from hotleg import cli
from hotleg.operators.codec import encode_telemetry
from hotleg.sources.topics import FileTopic
from tests.support import readings, collect_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(cli.get_available_jobs())
    assert all(
        description.endswith((".", "?")) for description in descriptions.values()
    )


def test_run_prints_and_saves_result(spark, odd_dir, tmp_path, capsys):
    cli.main(["run", "risk_distribution", odd_dir, "--out", f"{tmp_path}/levels"])
    assert "CRITICAL" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/levels").count() == 4


def test_controller_consumes_telemetry_and_publishes_commands(spark, tmp_path, capsys):
    telemetry_topic = FileTopic(f"{tmp_path}/telemetry")
    commands_topic = FileTopic(f"{tmp_path}/commands")
    telemetry_topic.publish(encode_telemetry(readings(spark, 16, flow_pct=5.0)))
    cli.main(
        [
            "controller",
            telemetry_topic.path,
            f"{tmp_path}/out",
            commands_topic.path,
            "--start",
            "earliest",
            "--catch-up",
        ]
    )
    assert collect_sorted_tuples(commands_topic.read(spark), "payload") == [
        ('{"safety_system":"SCRAM"}',)
    ]
    assert "00:00:15 UNIT-0 Safety command | SCRAM" in capsys.readouterr().out


def test_monitor_rejects_unknown_mode(tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["monitor", str(tmp_path), str(tmp_path), "--mode", "batch"])
