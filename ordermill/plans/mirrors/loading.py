"""Load mirror tables from archives and compact the change log."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from ordermill.functions.times import timestamp_literal
from ordermill.model import (
    ARRIVAL_ORDER,
    MESSAGE_ID_COLUMNS,
    ROW_ID_COLUMNS,
    SEQUENCE_ORDER,
    SourceTable,
)
from ordermill.operators.images import (
    MIRROR,
    filter_by_mirror,
    parse_whole_messages,
    select_storable_columns,
)
from ordermill.operators.messages import (
    is_dead_letter,
    is_stored,
    parse_changes,
    parse_messages,
)
from ordermill.operators.repeats import (
    fetch_messages,
    fetch_by_row_number,
    deduplicate_feed,
)
from ordermill.operators.skew import last_per_key, last_per_key_salted
from ordermill.session import run_concurrently
from ordermill.sinks.stores import DeadLetters, Mirror, mirror_overview
from ordermill.sources.archive import read_archive
from ordermill.sources.tables import read_feed
from ordermill.storage import brief_staging, output_folder, stage, write_table

# Approximate bytes per partition when sorting payloads to break sequence ties.
TEXT_BYTES_PER_TASK = 64 << 20


def load_archive(
    spark: SparkSession,
    archive_dir: str,
    tables: Sequence[SourceTable],
    out_dir: str | None = None,
) -> DataFrame:
    """Load a directory of JSON Lines envelopes into the mirrors and return an overview of their rows.

    Lines have no arrival order, so the highest sequence is kept; ties go to the payload that sorts last.
    The load is idempotent and independent of how lines are split into files.
    Lines that cannot be stored become dead letters. Full parsing runs only after deduplication.
    """
    output_root = output_folder(spark, out_dir, "mirrors")
    mirrors = [
        Mirror(spark, output_root, table, order=SEQUENCE_ORDER) for table in tables
    ]
    with brief_staging(spark):
        deduplicated_df = _deduplicate_lines(read_archive(spark, archive_dir))
        messages = stage(
            select_storable_columns(parse_whole_messages(deduplicated_df, tables)),
            [MIRROR],
        )
        writes = [
            partial(mirror.apply, filter_by_mirror(messages, mirror.table.name))
            for mirror in mirrors
        ]
        dead_letters = filter_by_mirror(messages, None).filter(is_dead_letter())
        run_concurrently(
            spark, [*writes, partial(DeadLetters(spark, output_root).add, dead_letters)]
        )
    return mirror_overview(mirrors, ["change_sequence", "att_rep_time", "menge"])


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the latest line for each mirror row, plus the distinct dead letters.

    Lines are deduplicated on keys and payload hashes, then fetched by line number. Payloads are
    shuffled and sorted only when different ones tie for a row's highest sequence.
    """
    digest = unhex(sha2("msg_value", 256))
    dedup_columns = {
        # Key dead letters by payload hash so that one shuffle deduplicates both valid and invalid lines.
        "line_key": when(is_stored(), concat_ws("|", *ROW_ID_COLUMNS)).otherwise(
            F.hex(digest)
        ),
        "sequence": coalesce("change_sequence", lit("")),
        "digest": digest,
        "size": octet_length("msg_value"),
        "line_no": monotonically_increasing_id(),
    }
    parsed_df = parse_messages(lines).filter(is_stored() | is_dead_letter())
    numbered_df = stage(
        parsed_df.withColumns(dedup_columns).select(*lines.columns, *dedup_columns)
    )

    version_key = ["line_key", "sequence"]
    distinct_digests = numbered_df.groupBy(*version_key, "digest", "size").agg(
        F.min("line_no").alias("line_no")
    )
    latest_versions = last_per_key(
        distinct_digests.groupBy(*version_key).count(), ["line_key"], ["sequence"]
    )
    candidates = stage(
        distinct_digests.join(latest_versions.hint("merge"), version_key).select(
            "line_no", "size", "count"
        )
    )
    unique_candidates = candidates.filter("count = 1")
    tied_candidates = candidates.filter("count > 1")
    deduplicated_df = fetch_by_row_number(numbered_df, unique_candidates, "line_no")
    if tied_bytes := tied_candidates.agg(F.sum("size")).first()[0]:
        tied_lines = fetch_by_row_number(numbered_df, tied_candidates, "line_no")
        num_partitions = math.ceil(tied_bytes / TEXT_BYTES_PER_TASK)
        deduplicated_df = deduplicated_df.unionByName(
            last_per_key_salted(
                tied_lines, ["line_key"], ["msg_value"], num_partitions, by=["line_no"]
            )
        )
    return deduplicated_df.select(lines.columns)


def mirror_log_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retain_from: datetime | str = "2024-03-14",
) -> DataFrame:
    """Write a compacted change log, dropping versions superseded before ``retain_from``.

    The compacted log has all the feed's columns, so any job can read it in place of the feed, and it
    yields the same mirrors. Latest versions are selected by key first, so only their payloads are fetched.
    """
    feed = read_feed(spark, data_dir)
    is_before_cutoff = col("arrived_at") < timestamp_literal(retain_from)
    old_changes = (
        parse_changes(feed.filter(is_before_cutoff))
        .select(*ROW_ID_COLUMNS, *ARRIVAL_ORDER)
        .distinct()
    )
    version_summary = old_changes.groupBy(*ROW_ID_COLUMNS).agg(
        F.max(struct(*ARRIVAL_ORDER)).alias("last"),
        (count("*") - 1).alias("versions_dropped"),
    )
    latest_versions = stage(
        version_summary.select("last.*", *ROW_ID_COLUMNS, "versions_dropped").drop(
            "arrived_at"
        )
    )
    recent_changes = parse_changes(
        deduplicate_feed(feed.filter(~is_before_cutoff))
    ).withColumn("versions_dropped", lit(0))
    columns = [*feed.columns, *ROW_ID_COLUMNS, "versions_dropped"]
    compacted_changes = fetch_messages(
        feed.filter(is_before_cutoff), latest_versions
    ).join(latest_versions, list(MESSAGE_ID_COLUMNS))
    output_df = compacted_changes.select(columns).union(recent_changes.select(columns))
    compacted_log = write_table(
        output_df, f"{output_folder(spark, out_dir, 'feed')}/compacted_log"
    )
    return compacted_log.select(
        *MESSAGE_ID_COLUMNS, *ROW_ID_COLUMNS, "versions_dropped"
    )
