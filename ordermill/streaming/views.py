"""Incrementally maintained views that stay exact despite late and duplicate messages.

A watermark bounds streaming state by dropping late rows, and without one the state grows unbounded.
Neither is acceptable for these reports, so they follow the golden table's pattern: each batch appends
a small digest (a mergeable partial aggregate), and only the affected result groups are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermill.operators.skew import build_key_filter
from ordermill.operators.tallies import merge_tallies
from ordermill.settings import Settings
from ordermill.sinks.commit_log import COMMIT, Commit, CommitLog
from ordermill.sinks.keyed_table import KeyedTable
from ordermill.streaming.runner import catch_up

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MaintainedView:
    """A materialized view that is updated incrementally from a stream.

    ``digest`` pre-aggregates a batch, ``merge`` combines digests, and ``report`` builds the result rows,
    which are unique by ``key``. ``scope`` is a digest column: each batch reads only the digests that share
    its scope values. Normally each result row depends on a single scope value. If rows span several,
    ``revise`` takes the result table and those digests before and after the batch, and returns the upserts.
    """

    digest: Transform
    report: Transform
    key: Sequence[str]
    scope: str
    merge: Transform = merge_tallies
    revise: Callable[[KeyedTable, DataFrame, DataFrame], DataFrame] | None = None

    def catch_up(self, stream: DataFrame, settings: Settings) -> DataFrame:
        """Bring the result in ``<output_dir>/result`` up to date with the stream and return it."""
        spark = stream.sparkSession
        root = settings.output_dir
        digest_log = CommitLog(spark, f"{root}/digests")
        schema = self.digest(stream).schema

        def read_digests(commits: Sequence[Commit]) -> DataFrame:
            return digest_log.read(schema, commits).drop(COMMIT)

        result_table = KeyedTable(
            spark, f"{root}/result", self.report(read_digests([])).schema, self.key
        )

        def write_batch(batch: DataFrame, token: str) -> None:
            batch_commit = digest_log.write(self.digest(batch), token)
            live_commits = digest_log.live()
            if live_commits == [batch_commit]:
                result_table.replace_all(self.report(read_digests(live_commits)), token)
                return
            scope_filter = build_key_filter(
                read_digests([batch_commit]).select(self.scope).distinct()
            )
            before, after = (
                self.merge(scope_filter(read_digests(commits)))
                for commits in (live_commits[:-1], live_commits)
            )
            result_table.upsert(
                (
                    self.revise(result_table, before, after)
                    if self.revise
                    else self.report(after)
                ),
                token,
            )
            digest_log.merge(schema, self._fold, settings.compact_after)

        catch_up(stream, write_batch, settings, compacting=[result_table])
        return result_table.read()

    def _fold(self, digests: DataFrame) -> DataFrame:
        return (
            self.merge(digests.drop(COMMIT))
            .repartitionByRange(self.scope)
            .sortWithinPartitions(self.scope)
        )
