"""Tables maintained by the jobs: mirrors, lookups, field lists, quarantined messages, changed orders and offsets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, current_timestamp, lit, sha2, when
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ordermill.functions.envelope import build_string_schema
from ordermill.model import (
    ARRIVAL_ORDER,
    MESSAGE_ID_COLUMNS,
    PROVENANCE_COLUMNS,
    ROW_ID_COLUMNS,
    Lookup,
    SourceTable,
)
from ordermill.operators.images import flatten
from ordermill.operators.messages import is_delete
from ordermill.operators.mirrors import row_id, union_all
from ordermill.operators.repeats import deduplicate_messages
from ordermill.operators.skew import KeyFilter
from ordermill.sinks.keyed_table import TOMBSTONE, KeyedTable
from ordermill.sources.layouts import FIELD_CONFIG_SCHEMA, field_lists
from ordermill.sources.tables import COMMITS_SCHEMA, table_path
from ordermill.storage import statistics_only_for

_MESSAGE_FIELDS = [
    StructField("partition_id", LongType()),
    StructField("msg_offset", LongType()),
    StructField("arrived_at", TimestampType()),
]
_CHANGE_HEADERS = [
    StructField("change_sequence", StringType()),
    StructField("commit_time", TimestampType()),
    StructField("operation", StringType()),
]


class Mirror(KeyedTable):
    """A replica of one source table, stored at ``<root>/mirrors/<table>``.

    Each row carries the provenance of its change, and the ``order`` columns determine the latest
    version. The result is therefore independent of how changes are ordered or batched when applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: SourceTable,
        seed_dir: str | None = None,
        order: Sequence[str] = ARRIVAL_ORDER,
        apply_deletes: bool = False,
    ):
        super().__init__(
            spark,
            f"{root}/mirrors/{table.name.lower()}",
            StructType([*table.schema(), *_MESSAGE_FIELDS, *_CHANGE_HEADERS]),
            table.key,
            version=order,
            seed=table_path(seed_dir, table.name) if seed_dir else None,
            write_options=statistics_only_for(table.key),
        )
        self.table = table
        self.apply_deletes = apply_deletes

    def apply(self, changes_df: DataFrame, token: str | None = None) -> None:
        """Upsert the complete change records in ``changes_df`` that belong to this table, without a shuffle."""
        self.upsert(self.rows_of(changes_df), token)

    def rows_of(self, changes_df: DataFrame) -> DataFrame:
        flagged_df = changes_df.withColumn(
            TOMBSTONE, is_delete() & lit(self.apply_deletes)
        )
        return flatten(flagged_df, self.table, carry=[*PROVENANCE_COLUMNS, TOMBSTONE])


def mirror_overview(
    mirrors: Iterable[Mirror],
    columns: Sequence[str],
    only: KeyFilter | None = None,
    *,
    upserted: bool = False,
) -> DataFrame:
    """Union several mirrors, identifying rows by table and row key. ``columns`` missing from a mirror are null.

    With ``upserted``, unchanged rows are excluded and the seeds are not read.
    """

    def project_mirror(mirror: Mirror) -> DataFrame:
        available_columns = [
            column for column in columns if column in mirror.schema.names
        ]
        if upserted:
            df = mirror.read_upserted([*mirror.key, *available_columns], only)
        else:
            df = mirror.read(
                [*mirror.key, *available_columns], only, in_one_pass=only is not None
            )
        return df.select(*row_id(mirror.table), *available_columns)

    return union_all(map(project_mirror, mirrors)).select(*ROW_ID_COLUMNS, *columns)


class LookupTable(KeyedTable):
    """A lookup table seeded from ``seed_dir``, with updates stored at ``<root>/lookups/<name>``."""

    def __init__(self, spark: SparkSession, root: str, lookup: Lookup, seed_dir: str):
        schema = StructType(
            [
                *build_string_schema([lookup.code, "spras", lookup.text, "mandt"]),
                *_MESSAGE_FIELDS,
            ]
        )
        path = f"{root}/lookups/{lookup.name.lower()}"
        seed = table_path(seed_dir, lookup.name)
        super().__init__(
            spark,
            path,
            schema,
            [lookup.code, "spras"],
            version=ARRIVAL_ORDER,
            seed=seed,
        )


class FieldLists(KeyedTable):
    """Field lists inferred for added tables, stored at ``<root>/derived_fields``."""

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType.fromDDL(FIELD_CONFIG_SCHEMA)
        super().__init__(
            spark, f"{root}/derived_fields", schema, ["src_table", "field_name"]
        )

    def widen(self, tables: Sequence[SourceTable]) -> list[SourceTable]:
        fields_by_table = (
            field_lists(self.read(), [table.name for table in tables]) if tables else {}
        )
        return [table.carrying(fields_by_table[table.name]) for table in tables]


class UnroutableMessages(KeyedTable):
    """Messages for tables without a mirror, stored with their raw payload at ``<root>/unroutable``."""

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType(
            [*_MESSAGE_FIELDS, *build_string_schema(["src_table", "msg_value"])]
        )
        super().__init__(spark, f"{root}/unroutable", schema, MESSAGE_ID_COLUMNS)

    def add(self, messages_df: DataFrame, token: str | None = None) -> None:
        self.upsert(deduplicate_messages(messages_df.select(self.schema.names)), token)


class DeadLetters(KeyedTable):
    """Rejected messages, stored with their failure reason and raw payload at ``<root>/dead_letters``."""

    COLUMNS = (*MESSAGE_ID_COLUMNS, "arrived_at", "src_table", "reason", "msg_value")

    def __init__(self, spark: SparkSession, root: str):
        string_columns = ("src_table", "reason", "msg_value", "letter_id")
        schema = StructType(
            [
                *_MESSAGE_FIELDS,
                *(StructField(name, StringType()) for name in string_columns),
            ]
        )
        super().__init__(spark, f"{root}/dead_letters", schema, ["letter_id"])

    def add(self, failed_df: DataFrame, token: str | None = None) -> None:
        """Upsert parsed messages as dead letters. Archived lines have no offset, so they are keyed by payload hash."""
        has_offset = col("msg_offset").isNotNull()
        letter_id = when(has_offset, concat_ws(":", *MESSAGE_ID_COLUMNS)).otherwise(
            sha2("msg_value", 256)
        )
        dead_letters_df = failed_df.withColumnRenamed("outcome", "reason").select(
            *self.COLUMNS, letter_id.alias("letter_id")
        )
        self.upsert(dead_letters_df.dropDuplicates(self.key), token)


class ChangedOrders(KeyedTable):
    """Orders changed by the latest batch, stored at ``<root>/changed_orders``. Each batch replaces the previous one."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, f"{root}/changed_orders", build_string_schema(["ebeln"]), ["ebeln"]
        )


class ConsumedOffsets(KeyedTable):
    """Committed offsets per consumer group and partition, stored at ``<root>/offsets``.

    Spark resumes from its own checkpoint and doesn't commit offsets to the broker. Lag monitoring or
    a replacement job can read this table instead. It has the same schema as ``offset_commits``.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType.fromDDL(COMMITS_SCHEMA)
        key = ["consumer_group", "partition_id"]
        super().__init__(spark, f"{root}/offsets", schema, key, version=["next_offset"])

    def record(
        self, messages_df: DataFrame, consumer_group: str, token: str | None = None
    ) -> None:
        """Commit offsets for the partitions where these processed messages advance the group's position."""
        new_df = messages_df.groupBy("partition_id").agg(
            (F.max("msg_offset") + 1).alias("next_offset")
        )
        stored_df = self.upserted([*self.key, "next_offset"]).filter(
            col("consumer_group") == consumer_group
        )
        stale = (new_df.partition_id == stored_df.partition_id) & (
            new_df.next_offset <= stored_df.next_offset
        )
        metadata = {
            "commit_id": col("partition_id") + (self.log.next_number() << 32),
            "consumer_group": lit(consumer_group),
            "committed_at": current_timestamp(),
        }
        self.upsert(
            new_df.join(stored_df, stale, "left_anti")
            .withColumns(metadata)
            .select(self.schema.names),
            token,
        )
