"""Merge-on-read keyed upserts on plain Parquet.

Upserts are append-only, so their cost scales with the batch rather than the table. Readers
deduplicate by key, and ``compact`` persists the deduplicated rows for later readers.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from ordermill.functions.columns import quoted
from ordermill.operators.mirrors import upsert_rows
from ordermill.operators.skew import KeyFilter, first_per_key
from ordermill.sinks.commit_log import BASE, COMMIT, DELTA, Commit, CommitLog

# Upserting a row with this column set to true deletes its key.
TOMBSTONE = "tombstone"
COMPACT_AFTER = 16


class KeyedTable:
    """A persisted table with one row per ``key``.

    Among a key's upserted rows, the highest ``version`` is kept (the lowest with ``keep_first``), and
    the latest commit breaks ties. Any upsert takes precedence over the base: the last ``replace_all``,
    or else the Parquet table at ``seed``, which is read in place and never modified.

    Every write accepts an idempotency ``token``. Writing with an already committed token is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        version: Sequence[str] = (),
        keep_first: bool = False,
        seed: str | None = None,
        write_options: Mapping[str, object] | None = None,
    ):
        self.log = CommitLog(spark, path, write_options)
        self.schema = schema
        self.key = list(key)
        self.version = list(version)
        self.keep_first = keep_first
        self.seed = seed

    def is_new(self) -> bool:
        """Return whether the table has neither a seed nor a commit."""
        return self.seed is None and not self.log.live()

    def upsert(self, df: DataFrame, token: str | None = None) -> Commit:
        """Insert or replace entire rows. If the table has no ``version``, ``df`` must be unique by key."""
        return self.log.write(
            df, token, BASE if not self.version and self.is_new() else DELTA
        )

    def replace_all(self, df: DataFrame, token: str | None = None) -> Commit:
        """Atomically replace the table's contents with ``df``, which must be unique by key."""
        return self.log.write(df, token, BASE)

    def read(
        self,
        columns: Iterable[str] | None = None,
        only: KeyFilter | None = None,
        *,
        in_one_pass: bool = False,
    ) -> DataFrame:
        """Read the current snapshot.

        ``only`` must filter on key columns, because it is applied to the scans before deduplication.
        ``in_one_pass`` saves a scan of the upserts, for callers that apply no filter other than ``only``.
        """
        columns = list(self.schema.names if columns is None else columns)
        schema = self._stored_schema(columns)
        live_commits = self.log.live()
        key_filter = only or (lambda df: df)
        base_df = self._base(schema, live_commits)
        upsert_commits = [commit for commit in live_commits if commit.kind != BASE]
        if base_df is not None and not upsert_commits:
            current_df = key_filter(base_df)
        else:
            upserts_df = key_filter(self.log.read(schema, upsert_commits))
            deduplicate = (
                self._winners if self.version or len(upsert_commits) > 1 else None
            )
            if base_df is None:
                current_df = self._winners(upserts_df)
            else:
                current_df = upsert_rows(
                    key_filter(base_df), upserts_df, self.key, deduplicate, in_one_pass
                )
        return current_df.filter(f"{TOMBSTONE} IS NOT TRUE").selectExpr(
            *map(quoted, columns)
        )

    def read_upserted(
        self, columns: Sequence[str], only: KeyFilter | None = None
    ) -> DataFrame:
        """Read only the current rows that came from upserts, without scanning the base."""
        upserts_df = self.log.read(
            self._stored_schema(columns), [c for c in self.log.live() if c.kind != BASE]
        )
        current_df = self._winners(only(upserts_df) if only else upserts_df)
        return current_df.filter(f"{TOMBSTONE} IS NOT TRUE").selectExpr(
            *map(quoted, columns)
        )

    def written_by(self, commit: Commit) -> DataFrame:
        """Return the rows written by a single commit."""
        return self.log.read(self.schema, [commit]).drop(COMMIT)

    def upserted(
        self, columns: Sequence[str], exclude: Container[Commit] = ()
    ) -> DataFrame:
        """Return rows written since the base by commits not in ``exclude``. Superseded rows remain until compaction."""
        upsert_commits = [
            commit
            for commit in self.log.live()
            if commit.kind != BASE and commit not in exclude
        ]
        return self.log.read(self._stored_schema(columns), upsert_commits).select(
            *columns
        )

    def history(self, columns: Sequence[str]) -> DataFrame:
        """Return every row ever upserted, except those deleted by a retention policy."""
        return self.log.read(self._stored_schema(columns), self.log.deltas()).select(
            *columns
        )

    def adopt_seed(self) -> None:
        """If nothing is committed yet, copy the seed sorted by key so that lookups benefit from data skipping."""
        if self.seed and not self.log.live():
            self.replace_all(self._in_key_order(self.read()))

    def compact(self, after: int = 1) -> None:
        """Merge and deduplicate the latest upsert commits once there are at least ``after`` of them.

        The base is not rewritten. Tombstones are retained so that late-arriving older changes can't restore a key.
        """
        schema = self._stored_schema(self.schema.names)
        self.log.merge(schema, lambda df: self._in_key_order(self._winners(df)), after)

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort by key, so that files and row groups cover disjoint key ranges."""
        return df.repartitionByRange(*self.key).sortWithinPartitions(*self.key)

    def _stored_schema(self, columns: Iterable[str]) -> StructType:
        required_columns = {*columns, *self.key, *self.version}
        fields = [field for field in self.schema if field.name in required_columns]
        return StructType([*fields, StructField(TOMBSTONE, BooleanType())])

    def _base(
        self, schema: StructType, live_commits: Sequence[Commit]
    ) -> DataFrame | None:
        if live_commits and live_commits[0].kind == BASE:
            return self.log.read(schema, live_commits[:1])
        if self.seed is None:
            return None
        return (
            self.log.spark.read.schema(schema)
            .parquet(self.seed)
            .withColumn(COMMIT, lit(""))
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        version_order = map(asc if self.keep_first else desc, self.version)
        return first_per_key(
            df, self.key, [*version_order, desc(COMMIT), asc(TOMBSTONE)]
        )
