"""End-to-end CLI tests, from running a collection cycle to building a dashboard."""

import pytest

from jobloom.cli import build_parser, main
from tests.support.compare import collect_column
from tests.support.tables import make_feed_row, write_table


def test_cycle_watch_and_board_commands_end_to_end(spark, sample_dir, tmp_path, capsys):
    path_args = ["--data", sample_dir, "--warehouse", str(tmp_path / "warehouse")]
    assert main(["cycle", *path_args]) == 0
    assert "keys_inserted" in capsys.readouterr().out

    incoming_row = make_feed_row(
        1,
        job_url="new",
        country="Elsewhere",
        work_mode="Remote",
        scraped_at="2026-04-01",
    )
    write_table(tmp_path / "inbox", "posting_feed", [incoming_row])
    assert (
        main(["watch", *path_args, "--inbox", str(tmp_path / "inbox"), "--once"]) == 0
    )

    view_args = ["--where", "country", "Elsewhere", "--compare-by", "work_mode"]
    assert (
        main(
            [
                "board",
                "timeseries",
                *path_args[2:],
                *view_args,
                "--save",
                str(tmp_path / "board"),
            ]
        )
        == 0
    )
    assert collect_column(spark.read.parquet(str(tmp_path / "board")), "series") == [
        "Remote"
    ]


def test_queries_can_be_listed_and_run(spark, sample_dir, capsys):
    assert (
        main(["list"]) == main(["query", "title_keywords", "--data", sample_dir]) == 0
    )
    output = capsys.readouterr().out
    assert "build_master: " in output and "occurrences" in output


def test_watch_uses_default_interval_and_rejects_unknown_portal():
    watch_args = ["watch", "--data", "d", "--warehouse", "w", "--inbox", "i"]
    assert build_parser().parse_args(watch_args).interval == 600
    with pytest.raises(SystemExit):
        build_parser().parse_args([*watch_args, "--portal", "elm"])
