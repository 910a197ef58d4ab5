"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from tests.support import BASE_TIME, write_export, collect_sorted_rows, write_table
from tillhouse import read_snapshot
from tillhouse.cli import build_parser, main
from tillhouse.jobs import JOBS


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_report_is_published_under_job_name(spark, awkward, tmp_path):
    job = "product_statistics_as_of"
    main(
        [job, "--source", awkward, "--target", str(tmp_path), "--dates", "2025-03-12"],
        spark,
    )
    published = read_snapshot(spark, str(tmp_path))[job]
    assert set(collect_sorted_rows(published, "as_of")) == {(date(2025, 3, 12),)}


def test_show_lists_tables_and_prints_rows(spark, awkward, tmp_path, capsys):
    main(["orders_to_deliver", "--source", awkward, "--target", str(tmp_path)], spark)
    main(["show", str(tmp_path)], spark)
    assert "table orders_to_deliver" in capsys.readouterr().out
    main(["show", str(tmp_path), "orders_to_deliver", "--version", "1"], spark)
    assert "bulk@shop.example" in capsys.readouterr().out


def test_prints_rows_when_target_is_omitted(spark, awkward, capsys):
    main(["search_products", "--source", awkward, "--name", "KETTLE"], spark)
    output = capsys.readouterr().out
    assert "Oak Kettle" in output and "Lamp" not in output


def test_streaming_job_reads_input_directory(spark, tmp_path):
    write_table(
        tmp_path / "in" / "0.parquet",
        "status_changes",
        [(1, 7, "CREATED", BASE_TIME, BASE_TIME)],
    )
    path_args = [
        "--source",
        write_export(tmp_path / "source"),
        "--target",
        str(tmp_path / "out"),
    ]
    main(
        ["delivery_backlog_stream", *path_args, "--arrivals", str(tmp_path / "in")],
        spark,
    )
    backlog = read_snapshot(spark, str(tmp_path / "out"))["delivery_backlog"]
    assert collect_sorted_rows(backlog) == [(7, None, BASE_TIME)]


def test_database_config_loads_from_file_and_hides_password_in_repr(tmp_path):
    # The password is a dummy test value.
    config = {
        "url": "jdbc:mysql://db.example/shop",
        "properties": {"password": "made-up-secret"},
    }
    (tmp_path / "db.json").write_text(json.dumps(config))
    args = build_parser().parse_args(
        ["database_snapshot", "--database", f"{tmp_path}/db.json"]
    )
    assert args.database.properties == config["properties"]
    assert "made-up-secret" not in repr(args)


@pytest.mark.parametrize(
    "arguments",
    [
        ["product_statistics"],
        ["settlement_stream", "--source", "in", "--every", "1 minute"],
        ["--conf", "no-value", "daily_sales", "--source", "in"],
    ],
)
def test_rejects_incomplete_commands(spark, arguments):
    with pytest.raises(SystemExit):
        main(arguments, spark)
