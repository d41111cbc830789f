"""An append-only Parquet commit log with numbered commits and idempotent writes.

    <path>/rack=1/shelf=123/commit=0000012345-delta-<token>/part-*.parquet

A commit is complete once Spark has written its ``_SUCCESS`` marker. Its token identifies the batch,
so replaying a committed batch is a no-op, while a partial write is abandoned and retried under the
next commit number. Nothing is renamed, overwritten or deleted, which makes the log safe on object
stores and for concurrent readers. Only one writer may be active at a time.

``rack`` and ``shelf`` directories hold a hundred entries each, and only those with live or recent
commits are listed, so the cost of opening a table doesn't grow with its history.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ordermill.storage import exists, list_names, parquet_writer

# A delta appends rows. A merge supersedes the commits from the number in its token up to its own.
# A base supersedes all earlier commits.
DELTA, MERGE, BASE = "delta", "merge", "base"
# Partition column that identifies a row's commit. Its values sort in write order.
COMMIT = "commit"

# Number of commits per shelf directory, and of shelf directories per rack directory.
FAN_OUT = 100
# Only recent batches are replayed, so token lookups search just this many of the latest commits.
MAX_RETAINED_TOKENS = 50

_FOLDER = re.compile(rf"{COMMIT}=(\d+)-({DELTA}|{MERGE}|{BASE})-(.+)")


@dataclass(frozen=True)
class Commit:
    number: int
    kind: str
    token: str
    path: str

    @property
    def first(self) -> int:
        """The number of the oldest commit that this commit covers."""
        if self.kind == MERGE:
            return int(self.token)
        return 0 if self.kind == BASE else self.number


class CommitLog:
    """The commit log at ``path``. ``options`` are passed to the Parquet writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.options = {
            **(options or {}),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        self._complete: set[Commit] = set()

    def write(
        self, df: DataFrame, token: str | None = None, kind: str = DELTA
    ) -> Commit:
        """Commit ``df`` unless ``token`` is already committed, and return the new or existing commit."""
        return self.find(token) or self._append(df, kind, token or uuid.uuid4().hex)

    def find(self, token: str | None) -> Commit | None:
        """Return the recent complete commit written with ``token``, if any."""
        recent = islice(self._attempts(), MAX_RETAINED_TOKENS if token else 0)
        matching = (
            commit
            for commit in recent
            if commit.token == token and commit.kind != MERGE
        )
        return next(filter(self._is_complete, matching), None)

    def next_number(self) -> int:
        return next((commit.number + 1 for commit in self._attempts()), 0)

    def live(self) -> list[Commit]:
        """Return the commits that make up the current snapshot, oldest first."""
        live_commits, candidates = [], self._attempts()
        while commit := next(filter(self._is_complete, candidates), None):
            live_commits.append(commit)
            if commit.kind != DELTA:
                candidates = self._attempts(before=commit.first)
        return live_commits[::-1]

    def deltas(self) -> list[Commit]:
        """Return every complete delta still on disk, merged or not. This lists the entire log."""
        return [
            commit
            for commit in self._attempts()
            if commit.kind == DELTA and self._is_complete(commit)
        ]

    def superseded(self) -> list[str]:
        """Return the commit paths that no new reader will open, for a retention policy to delete."""
        live_commits = self.live()
        latest = live_commits[-1].number if live_commits else -1
        return [
            commit.path
            for commit in self._attempts()
            if commit.number < latest and commit not in live_commits
        ]

    def read(
        self, schema: StructType, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read ``commits``, by default the live ones. Columns added after a commit was written are null."""
        commits = self.live() if commits is None else commits
        schema = StructType([*schema.toNullable(), StructField(COMMIT, StringType())])
        if not commits:
            return self.spark.range(0).select().to(schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(commit.path for commit in commits)).drop(
            "rack", "shelf"
        )

    def merge(
        self,
        schema: StructType,
        compact_fn: Callable[[DataFrame], DataFrame],
        after: int,
    ) -> None:
        """Compact the live deltas with ``compact_fn`` once there are at least ``after`` of them.

        Compaction is size-tiered: earlier merges are included only while they are no larger than the
        range selected so far. Both the rewrites per row and the merges left to read stay logarithmic.
        """
        live_commits = self.live()
        to_merge = [commit for commit in live_commits if commit.kind == DELTA]
        if len(to_merge) < after:
            return
        end = to_merge[-1].number + 1
        for merge in reversed(
            [commit for commit in live_commits if commit.kind == MERGE]
        ):
            if merge.number - merge.first > end - to_merge[0].first:
                break
            to_merge.insert(0, merge)
        self._append(
            compact_fn(self.read(schema, to_merge)).drop(COMMIT),
            MERGE,
            str(to_merge[0].first),
        )

    def _append(self, df: DataFrame, kind: str, token: str) -> Commit:
        number = self.next_number()
        shelf_dir = f"{self.path}/rack={number // FAN_OUT**2}/shelf={number // FAN_OUT}"
        commit = Commit(
            number, kind, token, f"{shelf_dir}/{COMMIT}={number:010}-{kind}-{token}"
        )
        parquet_writer(df).options(**self.options).save(commit.path)
        self._complete.add(commit)
        return commit

    def _attempts(self, before: float = math.inf) -> Iterator[Commit]:
        """Yield commits numbered below ``before``, complete or not, newest first. Directories are listed lazily."""
        for rack_dir in self._subfolders(self.path, "rack", before / FAN_OUT**2):
            for shelf_dir in self._subfolders(rack_dir, "shelf", before / FAN_OUT):
                for match in filter(
                    None,
                    map(_FOLDER.fullmatch, reversed(list_names(self.spark, shelf_dir))),
                ):
                    if int(match[1]) < before:
                        yield Commit(
                            int(match[1]), match[2], match[3], f"{shelf_dir}/{match[0]}"
                        )

    def _subfolders(self, parent_dir: str, kind: str, before: float) -> list[str]:
        names = list_names(self.spark, parent_dir) if before else []
        numbers = (
            int(name.removeprefix(f"{kind}="))
            for name in names
            if name.startswith(f"{kind}=")
        )
        return [
            f"{parent_dir}/{kind}={number}"
            for number in sorted(numbers, reverse=True)
            if number < before
        ]

    def _is_complete(self, commit: Commit) -> bool:
        if commit not in self._complete and exists(
            self.spark, f"{commit.path}/_SUCCESS"
        ):
            self._complete.add(commit)
        return commit in self._complete
