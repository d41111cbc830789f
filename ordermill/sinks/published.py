"""Publish copies of the job's tables to Spark's catalog for SQL-only consumers.

A copy is plain Parquet with one row per key, partitioned into blocks by order number prefix.
Order numbers are sequential, so a batch affects few partitions. Each one is rewritten to a new
location and then swapped in through the catalog, so changes to an order become visible atomically.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    regexp_substr,
    xxhash64,
)

from ordermill.functions.columns import any_of, quoted
from ordermill.operators.skew import MAX_RANGES
from ordermill.sinks.keyed_table import KeyedTable
from ordermill.storage import list_names, parquet_writer

# Limits the number of partitions, since their names and sizes are collected to the driver.
MAX_BLOCK_DIGITS = 6
# Target number of values written per task, regardless of table or partition size.
VALUES_PER_TASK = 5_000_000

_BLOCK = "order_block"
_BLOCK_ROWS = "order_block_rows"
_BLOCK_START = "order_block_start"
# Fallback partition for order numbers that don't start with enough digits.
_IRREGULAR = "other"


@dataclass(frozen=True)
class Target:
    """The catalog name, storage location and partition prefix length of a published table."""

    table: str
    location: str
    block_digits: int = 5


class PublishedTable:
    """Exposes ``columns`` of a keyed table as the view ``target.table``, backed by the table ``<name>_files``."""

    def __init__(
        self,
        target: Target,
        source: KeyedTable,
        columns: Sequence[str],
        order_column: str,
    ):
        self.spark = source.log.spark
        self.target = target
        self.source = source
        self.columns = columns
        self.order_column = order_column
        self.view, self.files = (
            ".".join(map(quoted, f"{target.table}{end}".split(".")))
            for end in ("", "_files")
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.view)

    def publish(self, orders_df: DataFrame | None = None) -> None:
        """Refresh the partitions containing the ``ebeln`` values in ``orders_df``, or all partitions by default."""
        if orders_df is None:
            blocks, df = None, self.source.read(self.columns)
        else:
            blocks = {
                block
                for (block,) in orders_df.select(self._block_of("ebeln"))
                .distinct()
                .collect()
            }
            df = self.source.read(
                self.columns, lambda scan_df: scan_df.filter(self._in_blocks(blocks))
            )
        df = df.withColumn(_BLOCK, self._block_of(self.order_column))
        output_dir = f"{self.target.location}/{uuid.uuid4().hex}"
        parquet_writer(self._in_even_parts(df)).partitionBy(_BLOCK).save(output_dir)
        written = {
            name.partition("=")[2]
            for name in list_names(self.spark, output_dir)
            if name.startswith(_BLOCK)
        }

        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.files} ({df.schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY ({_BLOCK}) LOCATION {_sql_literal(self.target.location)}"
        )
        existing = {
            name.partition("=")[2]
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.files}").collect()
        }
        for block in written | (existing if blocks is None else existing & blocks):
            partition = f"PARTITION ({_BLOCK} = '{block}')"
            location = _sql_literal(f"{output_dir}/{_BLOCK}={block}")
            if block not in written:
                self.spark.sql(f"ALTER TABLE {self.files} DROP {partition}")
            elif block in existing:
                self.spark.sql(
                    f"ALTER TABLE {self.files} {partition} SET LOCATION {location}"
                )
            else:
                self.spark.sql(
                    f"ALTER TABLE {self.files} ADD {partition} LOCATION {location}"
                )
        # Create the view last, so that it never exposes a partial initial load.
        columns = ", ".join(map(quoted, self.columns))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} AS SELECT {columns} FROM {self.files}"
        )

    def _in_even_parts(self, df: DataFrame) -> DataFrame:
        """Repartition into evenly sized write tasks, combining small blocks and splitting large ones.

        A rebalance can't divide a block's rows from one input split, which can be many times their on-disk size.
        Rows are assigned by key hash, so the partitioning is deterministic across task retries.
        """
        sizes = df.groupBy(_BLOCK).agg(count("*").alias(_BLOCK_ROWS)).toArrow()
        *offsets, total_rows = accumulate(sizes[_BLOCK_ROWS].to_pylist(), initial=0)
        ranges_df = self.spark.createDataFrame(
            sizes.append_column(_BLOCK_START, pa.array(offsets, pa.int64()))
        )
        position = col(_BLOCK_START) + pmod(
            xxhash64(*map(quoted, self.source.key)), col(_BLOCK_ROWS)
        )
        rows_per_task = math.ceil(VALUES_PER_TASK / len(self.columns))
        return (
            df.join(broadcast(ranges_df), _BLOCK, "left")
            .repartitionById(
                total_rows // rows_per_task + 1, (position / rows_per_task).cast("int")
            )
            .drop(_BLOCK_ROWS, _BLOCK_START)
        )

    def _block_of(self, column: str) -> Column:
        digits = regexp_substr(column, lit(f"^[0-9]{{{self.target.block_digits}}}"))
        return coalesce(digits, lit(_IRREGULAR))

    def _in_blocks(self, blocks: set[str]) -> Column:
        """Combine an exact filter on ``blocks`` with a coarser prefix filter that lets Parquet skip row groups."""
        prefixes = {""} if _IRREGULAR in blocks else blocks
        while len(prefixes) > MAX_RANGES:
            prefixes = {prefix[:-1] for prefix in prefixes}
        prefix_filter = any_of(
            col(self.order_column).startswith(prefix) for prefix in sorted(prefixes)
        )
        return prefix_filter & self._block_of(self.order_column).isin(sorted(blocks))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
