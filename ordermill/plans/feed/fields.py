"""Schema discovery and data profiling of message fields, used to create and validate the field configuration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    floor,
    get,
    length,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from ordermill.functions.values import is_date, is_not_blank, zero_if_null
from ordermill.model import (
    MESSAGE_ID_COLUMNS,
    REPLICATION_TIME_FIELD,
    ROW_ID_COLUMNS,
    UPDATE,
    SourceTable,
)
from ordermill.operators.images import (
    BEFORE_VALUES,
    VALUES,
    field_names,
    field_usage,
    parse_whole_changes,
    parse_whole_messages,
)
from ordermill.operators.messages import (
    is_routed,
    is_update_with_before,
    may_contain_any,
)
from ordermill.operators.sketches import estimate_distinct
from ordermill.sources.layouts import configured_tables, read_field_config
from ordermill.sources.tables import FIELD_CONFIG, read_feed, table_path
from ordermill.storage import output_folder, stage


def discover_fields_by_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer each table's field list from its messages, including tables unknown to the job.

    A field's position comes from the first message that contains it. The lists are also written to
    ``field_lists``, one line ``TABLE=FIELD,FIELD,...`` per table.
    """
    fields = stage(field_usage(read_feed(spark, data_dir)).drop("first_seen"))
    sorted_names = sort_array(collect_list(struct("field_pos", "field_name")))[
        "field_name"
    ]
    field_lists = fields.groupBy("src_table").agg(
        array_join(sorted_names, ",").alias("names")
    )
    lines = field_lists.select(concat_ws("=", "src_table", "names"))
    lines.write.text(f"{output_folder(spark, out_dir, 'feed')}/field_lists")
    return fields


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source fields missing from the configuration, and configured fields missing from messages."""
    join_keys = ["src_table", "field_name"]
    observed_fields = stage(field_usage(read_feed(spark, data_dir)).filter(is_routed()))
    configured_fields = read_field_config(
        spark, table_path(data_dir, FIELD_CONFIG)
    ).select(*join_keys, lit(True).alias("is_configured"))
    # Every routed message contains the table name field, so the highest field count is the message total.
    totals = observed_fields.groupBy("src_table").agg(F.max("messages").alias("total"))
    messages_with_field = zero_if_null("messages")
    drift = (
        when(col("is_configured").isNull(), "extra")
        .when(messages_with_field == 0, "never_sent")
        .when(messages_with_field < col("total"), "sometimes_absent")
    )
    return (
        observed_fields.join(configured_fields.distinct(), join_keys, "full")
        .join(totals, "src_table")
        .filter(drift.isNotNull())
        .select(
            *join_keys,
            drift.alias("drift"),
            messages_with_field.alias("messages_with"),
            (col("total") - messages_with_field).alias("messages_without"),
            "first_seen",
        )
    )


def field_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each configured field's values by inferred type, to help choose column types and lengths.

    Raw values are never shuffled. Each is first encoded as a single integer combining its length and type.
    """
    tables = configured_tables(spark, data_dir)
    type_checks = {
        "null": lambda value: value.isNull(),
        "blank": lambda value: ~is_not_blank(value),
        "digits": lambda value: value.rlike(r"\A-?[0-9]+\z"),
        "decimal": lambda value: value.rlike(r"\A-?[0-9]+\.[0-9]+\z"),
        "date": is_date,
        "other": lambda _: lit(True),
    }

    def encode_length_and_type(value: Column) -> Column:
        type_index = coalesce(
            *(
                when(check(value), index)
                for index, check in enumerate(type_checks.values())
            )
        )
        return zero_if_null(length(value)) * len(type_checks) + type_index

    encoded = col("value")
    counts = {
        f"{type_name}_count": count_if(
            encoded % len(type_checks) == list(type_checks).index(type_name)
        )
        for type_name in ("null", "blank", "date", "decimal", "digits", "other")
    }
    max_length = floor(nullif(F.max(encoded), lit(0)) / len(type_checks)).cast("int")
    messages = parse_whole_messages(read_feed(spark, data_dir), tables).filter(
        is_routed()
    )
    return (
        _explode_field_values(
            messages.select(
                *MESSAGE_ID_COLUMNS,
                "src_table",
                transform(VALUES, encode_length_and_type).alias(VALUES),
            ).distinct()
        )
        .groupBy("src_table", "slot")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            max_length.alias("max_length"),
        )
        .select("src_table", _field_name_for_slot(tables), *counts, "max_length")
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each configured field's cardinality, to identify unused columns and candidate keys.

    Nulls and blanks are excluded. ``is_constant`` is computed separately and has no approximation error.
    """
    tables = configured_tables(spark, data_dir)
    value = col("value")
    values = _explode_field_values(
        parse_whole_changes(read_feed(spark, data_dir), tables)
    )
    return estimate_distinct(
        values, ["src_table", "slot"], when(is_not_blank(value), value)
    ).select(
        "src_table", _field_name_for_slot(tables), "approx_distinct", "is_constant"
    )


def before_after_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit trail with the old and new raw value of each field changed by an update."""
    tables = configured_tables(spark, data_dir)
    return (
        parse_whole_changes(
            read_feed(spark, data_dir).filter(may_contain_any([UPDATE])),
            tables,
            with_before=True,
        )
        .filter(is_update_with_before())
        .select(
            *MESSAGE_ID_COLUMNS,
            *ROW_ID_COLUMNS,
            VALUES,
            posexplode(BEFORE_VALUES).alias("slot", "old_value"),
        )
        .withColumn("new_value", get(VALUES, "slot"))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            *MESSAGE_ID_COLUMNS,
            _field_name_for_slot(tables),
            *ROW_ID_COLUMNS,
            "old_value",
            "new_value",
        )
        .filter(col("field_name") != REPLICATION_TIME_FIELD)
        .distinct()
    )


def _explode_field_values(messages: DataFrame) -> DataFrame:
    """Explode to one row per message and field. The array index ``slot`` identifies a field until aggregation."""
    return messages.select("src_table", posexplode(VALUES).alias("slot", "value"))


def _field_name_for_slot(tables: Sequence[SourceTable]) -> Column:
    return get(field_names(tables), "slot").alias("field_name")
