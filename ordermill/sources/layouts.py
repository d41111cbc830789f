"""Field lists for the source tables. They come from configuration and are never hard-coded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.model import (
    REPLICATION_TIME_FIELD,
    TABLE_NAMES,
    TABLES,
    SourceTable,
    field_of,
)
from ordermill.session import run_concurrently
from ordermill.sources.tables import FIELD_CONFIG, table_path

FIELD_CONFIG_SCHEMA = "src_table string, field_pos int, field_name string"
# Field lists are collected to the driver to build schemas. In practice they have a few hundred fields.
MAX_CONFIGURED_FIELDS = 100_000


def read_field_config(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FIELD_CONFIG_SCHEMA).parquet(path)


def read_field_lists(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Read each source table's field names, in configured order, from a field configuration table."""
    return field_lists(read_field_config(spark, path), TABLE_NAMES)


def field_lists(
    config_df: DataFrame, table_names: Sequence[str]
) -> dict[str, list[str]]:
    rows = config_df.filter(col("src_table").isin(*table_names)).take(
        MAX_CONFIGURED_FIELDS + 1
    )
    if len(rows) > MAX_CONFIGURED_FIELDS:
        raise ValueError(f"More than {MAX_CONFIGURED_FIELDS} fields are configured.")
    fields_by_table: dict[str, list[str]] = {name: [] for name in table_names}
    for table, _, name in sorted(rows):
        fields_by_table[table].append(name)
    return fields_by_table


def configured_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[SourceTable] = TABLES
) -> list[SourceTable]:
    """Return ``tables`` with the distinct fields configured for them in ``data_dir``."""
    fields_by_table = read_field_lists(spark, table_path(data_dir, FIELD_CONFIG))
    return [table.carrying(fields_by_table[table.name]) for table in tables]


def full_width_tables(
    spark: SparkSession,
    tables: Sequence[SourceTable] = TABLES,
    field_config: str | None = None,
    seed_dir: str | None = None,
    extra_fields: Mapping[str, Sequence[str]] | None = None,
) -> list[SourceTable]:
    """Return ``tables`` with every field that their mirrors store.

    The columns of the mirrors in ``seed_dir`` are treated as configured, so that an incomplete
    field list cannot null out an existing column.
    """

    def read_configured_fields() -> dict[str, list[str]]:
        return read_field_lists(spark, field_config) if field_config else {}

    def read_seed_fields(table: SourceTable) -> list[str]:
        columns = (
            spark.read.parquet(table_path(seed_dir, table.name)).columns
            if seed_dir
            else []
        )
        return [field_of(column) for column in columns]

    def merge_fields(table: SourceTable, seed_fields: Sequence[str]) -> SourceTable:
        names = [*config.get(table.name, ()), *(extra_fields or {}).get(table.name, ())]
        # If two field names map to the same column, the seed's takes precedence.
        stored_fields = table.carrying(
            [*seed_fields, REPLICATION_TIME_FIELD, *names]
        ).fields.values()
        # Put the configured fields first, since messages in that order are the fastest to flatten.
        return table.carrying(name for name in names if name in stored_fields).carrying(
            stored_fields
        )

    config, *seeds = run_concurrently(
        spark, [read_configured_fields, *(partial(read_seed_fields, t) for t in tables)]
    )
    return list(map(merge_fields, tables, seeds))
