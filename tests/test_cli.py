"""Tests for the command-line interface."""

from pathlib import Path

import pytest

import ordermill
from ordermill import cli
from ordermill.catalog import jobs
from tests.support.builders import (
    QUALIFYING_IMAGES,
    at,
    envelope,
    feed_rows,
    image,
    write_data_dir,
)
from tests.support.compare import rows_of

PACKAGE = Path(ordermill.__file__).parent


@pytest.fixture
def data_dir(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return write_data_dir(
        tmp_path / "data",
        {
            table: [image(table, EBELN=order) for order in "ABC"]
            for table in QUALIFYING_IMAGES
        },
        change_feed=feed_rows([envelope(image("EKPV", EBELN="A"))]),
        refresh_requests=[(1, "B", at(0))],
    )


def test_runs_job_by_name_with_parameters(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "saved")
    cli.main(
        [
            "run",
            "window_length_savings",
            data_dir,
            "--set",
            "lengths=5,30",
            "--save",
            output_path,
        ]
    )
    assert rows_of(
        spark.read.parquet(output_path), "window_seconds", "mean_wait_seconds"
    ) == [(5, 5.0), (30, 30.0)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "nothing", "."], "there is no job nothing"),
        (["run", "offset_gaps", ".", "--set", "x=1"], "has no parameter x"),
        (["stream", "absent.toml"], "cannot read absent.toml"),
        (["stream", str(PACKAGE / "replay.toml")], "needs a value for data_dir"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err


def test_every_job_is_listed_and_documented(capsys):
    cli.main(["jobs"])
    listing = capsys.readouterr().out
    readme = (PACKAGE.parent / "README.md").read_text()
    assert [
        name for name in jobs() if name not in listing or f"`{name}`" not in readme
    ] == []
