"""Tests for the settings file and the Kafka source it configures. Hosts and topics are fictitious."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from ordermill.model import SEQUENCE_ORDER
from ordermill.settings import SettingsError, parse_settings
from ordermill.sources.streams import from_topic_records
from ordermill.sources.tables import FEED_SCHEMA
from tests.support.builders import at, create_df

EXAMPLE = (Path(__file__).parents[1] / "examples/job.toml").read_text()


def example(old="", new=""):
    assert old in EXAMPLE
    return parse_settings(EXAMPLE.replace(old, new), root="/data")


def test_example_settings_read_secured_topic_from_latest_offsets():
    settings = example()
    assert (settings.output_dir, settings.window_seconds) == ("/data/ordermill", 15)
    assert settings.feed.options() == {
        "kafka.bootstrap.servers": "broker-1.example.com:9092,broker-2.example.com:9092",
        "kafka.group.id": "golden_job",
        "kafka.security.protocol": "SASL_PLAINTEXT",
        "kafka.sasl.kerberos.service.name": "kafka",
        "subscribe": "purchasing-changes",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000000",
        "maxRecordsPerPartition": "10000",
    }


def test_optional_settings_take_effect():
    assert example('# order = "arrival"', 'order = "sequence"').order == SEQUENCE_ORDER
    assert example("# keys.EKKO", "keys.EKKO").tables[0].key == ("mandt", "ebeln")
    assert example("# fields.EKPO", "fields.EKPO").fields["EKPO"] == ["ZZ_COLD_CHAIN"]
    (added_table,) = example("# added.EKES", "added.EKES").added_tables
    assert (added_table.key, list(dict(added_table.typed))) == (
        ("ebeln", "ebelp", "etens"),
        ["menge", "eindt"],
    )
    assert (
        example("# [publish]\n# golden", "[publish]\ngolden").targets["golden"].location
        == "/data/published/golden"
    )


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        ("# added.EKES", "added.EKPO", "must be a new table"),
        (
            '# added.EKES = { key = ["EBELN", ',
            "added.EKES = { key = [",
            "with EBELN in its key",
        ),
        ("# [publish]\n# golden", "[publish]\nsilver", "publish.silver is not a table"),
        (
            "# [publish]",
            "[publish]\nEKKO.block_digits = 7",
            "at most 6; publish.EKKO.table is required",
        ),
    ],
)
def test_added_tables_and_publish_targets_are_validated(old, new, problem):
    with pytest.raises(SettingsError, match=problem):
        example(old, new)


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ('topic = "purchasing-changes"', "", "source.topic is required"),
        (
            "window_seconds = 15",
            "window_secs = 15",
            "window_seconds is required; golden.window_secs is not a",
        ),
        ("window_seconds = 15", "window_seconds = 0", "must be positive"),
        ("window_seconds = 15", 'window_seconds = "15"', "must be of type int"),
        ('# mode = "upsert"', 'mode = "merge"', "must be one of upsert, replace"),
        (
            '# mode = "upsert"',
            'mode = "replace"\nstrict_amounts = true',
            "strict_amounts needs",
        ),
        ("# offset_commits", "offset_commits", "source.partition_count is required"),
        (
            '# keys.EKKO = ["MANDT", "EBELN"]',
            'keys.EKKO = ["MANDT"]',
            "must include EBELN",
        ),
        ("${root}/ordermill", "${other}/ordermill", "needs a value for other"),
        ("[golden]", "[golden", "not valid TOML"),
    ],
)
def test_invalid_settings_are_rejected(old, new, complaint):
    with pytest.raises(SettingsError, match=complaint):
        example(old, new)


def test_kafka_records_are_converted_to_feed_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    feed_df = from_topic_records(
        create_df(spark, [(None, "größe".encode(), "changes", 3, 9, at(0))], schema)
    )
    assert feed_df.schema == StructType.fromDDL(FEED_SCHEMA)
    assert feed_df.first()[:5] == (None, "größe", "changes", 3, 9)
