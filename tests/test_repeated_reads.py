"""Tests that the job avoids redundant scans of batches and tables. All messages and failures are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType
from ordermill.settings import folder_settings
from ordermill.sinks.keyed_table import KeyedTable
from tests.support.builders import at, envelope, create_df, image, write_data_dir
from tests.support.compare import rows_of

MESSAGE_COUNT = 2_000
# Deliberately invalid: null payload, malformed JSON, missing order number and unknown table.
INVALID_MESSAGES = [
    None,
    "cut off {",
    envelope(image("EKPO", EBELN=None)),
    envelope(image("EKES")),
]


def make_settings(base_dir, mirrors=None, **tables):
    return folder_settings(
        write_data_dir(base_dir / "data", mirrors, **tables), base_dir / "out"
    )


def stop(*_):
    raise InterruptedError("stopped")


@pytest.mark.parametrize(
    ("broadcast_limit", "scans", "join"),
    [("-1", 2, "FullOuter"), ("10m", 3, "LeftAnti")],
)
def test_lookup_scans_upserts_once_unless_keys_are_broadcast(
    spark, tmp_path, capsys, broadcast_limit, scans, join
):
    session = spark.newSession()
    schema = "k string, version int, v string"
    seed_path = str(tmp_path / "seed")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    seed_rows = [(key, 9, "seed") for key in ("kept", "blanked", "removed", "", None)]
    create_df(session, seed_rows * 2, schema).write.parquet(seed_path)
    table = KeyedTable(
        session,
        str(tmp_path / "table"),
        StructType.fromDDL(schema),
        ["k"],
        ["version"],
        seed=seed_path,
    )
    latest_rows = [("blanked", 2, None), ("added", None, "new"), (None, 2, "new")]
    stale_or_deleted_rows = [
        ("blanked", 1, "late"),
        (None, 1, "late"),
        ("removed", 1, None, True),
    ]
    table.upsert(
        create_df(
            session,
            [*latest_rows, *stale_or_deleted_rows] * 2,
            f"{schema}, tombstone boolean",
        )
    )

    single_pass_df = table.read(in_one_pass=True)
    single_pass_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == scans and join in plan
    expected = sorted(
        [*latest_rows, *[(key, 9, "seed") for key in ("kept", "", None)] * 2], key=repr
    )
    for df in (single_pass_df, table.read()):
        assert sorted(map(tuple, df.collect()), key=repr) == expected


def header(order, replication_time, table="EKKO", **headers):
    return envelope(
        image("EKKO", EBELN=order, ATT_Rep_Time=replication_time) | {"Table": table},
        **headers,
    )
