"""Tests for the CLI, using a stub model with a synthetic response."""

import pytest

from quietdesk import Model, Reply, cli
from quietdesk.models.chat_endpoint import ChatEndpoint
from tests.support import collect_sorted_tuples, write_export


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch, caplog):
    """Run CLI commands on the test SparkSession and restore the log level they change on teardown."""
    caplog.set_level("INFO", "quietdesk")
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_review_generates_report_from_export(spark, tmp_path, monkeypatch, capsys):
    model = Model(
        "made-up",
        lambda request: Reply('{"recommended_action": "Replace the printer"}'),
    )
    monkeypatch.setattr(ChatEndpoint, "model", lambda endpoint, name: model)
    desk_path = f"{tmp_path}/desk"
    export_path = write_export(tmp_path / "april.csv", "1", "2", "3")
    window_args = ["--window", "30", "--as-of", "2026-05-01"]
    model_args = ["--model", "made-up", "--endpoint", "https://models.example"]

    cli.main(
        [
            "review",
            desk_path,
            export_path,
            *window_args,
            *model_args,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/out/recommendations")
    assert collect_sorted_tuples(report_df, "ticket_list", "recommended_action") == [
        ("1, 2, 3", "Replace the printer")
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/overview")) == [
        (3, 1)
    ]

    cli.main(["clear-cache", desk_path])
    stdout = capsys.readouterr().out
    assert "removed 1 cached" in stdout
    assert "|3|0|" in stdout.replace(" ", "")


def test_import_and_watch_write_to_same_store(tmp_path, capsys):
    desk_path = f"{tmp_path}/desk"
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    write_export(inbox / "later.csv", "1", "2")
    cli.main(
        [
            "import",
            desk_path,
            write_export(tmp_path / "mail.csv", "1", "3", issue_type="Email"),
            "--keep-noise",
        ]
    )
    cli.main(["watch", desk_path, str(inbox)])
    assert "|3|0|" in capsys.readouterr().out.replace(" ", "").rpartition("status")[2]


def test_status_reports_missing_desk_as_empty(tmp_path, capsys):
    cli.main(["status", f"{tmp_path}/nowhere"])
    assert "|0|0|" in capsys.readouterr().out.replace(" ", "")
    assert not (tmp_path / "nowhere").exists()


@pytest.mark.parametrize(
    "options", [["--since", "soon"], ["--top", "0"], ["--model", "alone"]]
)
def test_invalid_options_fail_fast(tmp_path, options):
    with pytest.raises(SystemExit):
        cli.main(["review", str(tmp_path), *options])
