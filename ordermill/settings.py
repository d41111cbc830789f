"""Parse and validate the streaming job's settings file before any message is read."""

from __future__ import annotations

import hashlib
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from string import Template
from typing import Any

from ordermill.model import (
    ARRIVAL_ORDER,
    DATE_TYPE,
    QUANTITY_TYPE,
    SEQUENCE_ORDER,
    TABLE_NAMES,
    TABLES,
    ConfiguredTable,
    SourceTable,
    column_of,
)
from ordermill.sinks.keyed_table import COMPACT_AFTER
from ordermill.sinks.published import MAX_BLOCK_DIGITS, Target
from ordermill.sources.streams import FileFeed, TopicFeed

ORDERINGS = {"arrival": ARRIVAL_ORDER, "sequence": SEQUENCE_ORDER}
UPSERT, REPLACE = "upsert", "replace"
GOLDEN = "golden"
REPLAY_SETTINGS = resources.files("ordermill") / "replay.toml"

_REQUIRED = object()


class SettingsError(ValueError):
    """Raised for an unreadable or invalid settings file. Lists every missing, unknown or invalid setting."""


@dataclass(frozen=True)
class Settings:
    """See ``examples/job.toml`` for the meaning of each setting."""

    feed: FileFeed | TopicFeed
    consumer_group: str
    output_dir: str
    lookup_dir: str
    window_seconds: int
    key_field: str
    offset_commits: str | None = None
    dead_letter_dir: str | None = None
    tables: Sequence[SourceTable] = TABLES
    field_config: str | None = None
    fields: Mapping[str, Sequence[str]] = field(default_factory=dict)
    seed_dir: str | None = None
    order: Sequence[str] = ARRIVAL_ORDER
    apply_deletes: bool = False
    golden_mode: str = UPSERT
    strict_amounts: bool = False
    compact_after: int = COMPACT_AFTER
    sort_seeds: bool = False
    added_tables: Sequence[SourceTable] = ()
    targets: Mapping[str, Target] = field(default_factory=dict)


def load_settings(path: str | Traversable, **variables: str) -> Settings:
    """Read a TOML settings file, substituting ``variables`` for ``${name}`` placeholders in string values."""
    try:
        text = (Path(path) if isinstance(path, str) else path).read_text(
            encoding="utf-8"
        )
    except OSError as error:
        raise SettingsError(f"cannot read {path}: {error.strerror}") from error
    return parse_settings(text, **variables)


def folder_settings(
    data_dir: str, out_dir: str, path: str | Traversable | None = None
) -> Settings:
    """Load settings for the given input and output directories. The defaults replay the retained feed.

    The file can use ``${data_dir}``, ``${out_dir}`` and ``${out_tag}``, a short hash of the output path.
    """
    out_tag = hashlib.sha256(str(out_dir).encode()).hexdigest()[:12]
    return load_settings(
        path or REPLAY_SETTINGS,
        data_dir=str(data_dir).rstrip("/"),
        out_dir=str(out_dir),
        out_tag=out_tag,
    )


def parse_settings(text: str, **variables: str) -> Settings:
    try:
        config = _SettingsFile(tomllib.loads(text), variables)
    except tomllib.TOMLDecodeError as error:
        raise SettingsError(f"not valid TOML: {error}") from error
    consumer_group = config.take("source.consumer_group", str)
    settings = Settings(
        feed=_parse_feed(config, consumer_group),
        consumer_group=consumer_group,
        offset_commits=config.take("source.offset_commits", str, None),
        output_dir=config.take("output.dir", str),
        dead_letter_dir=config.take("output.dead_letter_dir", str, None),
        compact_after=config.take("output.compact_after", int, COMPACT_AFTER),
        tables=tuple(_with_configured_key(config, table) for table in TABLES),
        field_config=config.take("mirrors.field_config", str, None),
        fields={
            t.name: config.take(f"mirrors.fields.{t.name}", list, []) for t in TABLES
        },
        seed_dir=config.take("mirrors.seed_dir", str, None),
        order=ORDERINGS.get(
            config.take("mirrors.order", str, "arrival", choices=tuple(ORDERINGS))
        ),
        apply_deletes=config.take("mirrors.apply_deletes", bool, False),
        lookup_dir=config.take("golden.lookup_dir", str),
        window_seconds=config.take("golden.window_seconds", int),
        key_field=config.take("golden.key_field", str),
        golden_mode=config.take("golden.mode", str, UPSERT, choices=(UPSERT, REPLACE)),
        strict_amounts=config.take("golden.strict_amounts", bool, False),
        sort_seeds=config.take("mirrors.sort_seeds", bool, False),
        added_tables=tuple(
            _parse_added_table(config, name)
            for name in config.sections("mirrors.added.")
        ),
        targets={
            name: _parse_target(config, name) for name in config.sections("publish.")
        },
    )
    publishable_tables = {
        GOLDEN,
        *(table.name for table in (*settings.tables, *settings.added_tables)),
    }
    config.problems += [
        f"publish.{name} is not a table"
        for name in settings.targets
        if name not in publishable_tables
    ]
    if not settings.field_config and not settings.seed_dir:
        config.problems += [
            f"mirrors.fields.{name} is required without mirrors.field_config or mirrors.seed_dir"
            for name, fields in settings.fields.items()
            if not fields
        ]
    if settings.strict_amounts and settings.golden_mode == REPLACE:
        config.problems.append(
            f"golden.strict_amounts needs golden.mode {UPSERT}, to keep a skipped order"
        )
    config.finish()
    return settings


def _parse_feed(config: _SettingsFile, consumer_group: str) -> FileFeed | TopicFeed:
    if config.take("source.kind", str, choices=("kafka", "files")) == "files":
        return FileFeed(
            config.take("source.path", str),
            config.take("source.max_batch_bytes", int, None),
        )
    has_offset_commits = "source.offset_commits" in config.values
    return TopicFeed(
        bootstrap_servers=config.take("source.bootstrap_servers", str),
        topic=config.take("source.topic", str),
        consumer_group=consumer_group,
        security_protocol=config.take(
            "source.security_protocol", str, TopicFeed.security_protocol
        ),
        max_in_flight=config.take("source.max_in_flight", int, TopicFeed.max_in_flight),
        partition_count=config.take(
            "source.partition_count", int, _REQUIRED if has_offset_commits else None
        ),
        client_options=config.take_all("source.client_options."),
    )


def _with_configured_key(config: _SettingsFile, table: SourceTable) -> SourceTable:
    setting = f"mirrors.keys.{table.name}"
    key_columns = tuple(map(column_of, config.take(setting, list, None) or table.key))
    if not set(key_columns) >= set(table.key):
        config.problems.append(f"{setting} must include {', '.join(table.key).upper()}")
    return replace(table, key=key_columns)


def _parse_added_table(config: _SettingsFile, name: str) -> SourceTable:
    def parse_columns(setting: str, default: Any = _REQUIRED) -> list[str]:
        return [
            column_of(field)
            for field in config.take(f"mirrors.added.{name}.{setting}", list, default)
            or ()
        ]

    key_columns = parse_columns("key")
    if name in TABLE_NAMES or "ebeln" not in key_columns:
        config.problems.append(
            f"mirrors.added.{name} must be a new table with EBELN in its key"
        )
    column_types = dict.fromkeys(
        parse_columns("numbers", []), QUANTITY_TYPE
    ) | dict.fromkeys(parse_columns("dates", []), DATE_TYPE)
    return ConfiguredTable(name, tuple(key_columns), tuple(column_types.items()))


def _parse_target(config: _SettingsFile, name: str) -> Target:
    block_digits = config.take(f"publish.{name}.block_digits", int, Target.block_digits)
    if block_digits and block_digits > MAX_BLOCK_DIGITS:
        config.problems.append(
            f"publish.{name}.block_digits must be at most {MAX_BLOCK_DIGITS}"
        )
    return Target(
        config.take(f"publish.{name}.table", str),
        config.take(f"publish.{name}.location", str),
        block_digits,
    )


class _SettingsFile:
    """Reads settings by dotted key and collects validation errors."""

    def __init__(self, document: Mapping[str, Any], variables: Mapping[str, str]):
        self.values = dict(_flatten(document))
        self.variables = variables
        self.problems: list[str] = []

    def take(
        self,
        name: str,
        expected_type: type,
        default: Any = _REQUIRED,
        choices: Sequence[str] = (),
    ) -> Any:
        value = self.values.pop(name, "")
        if value == "":
            return (
                self._refuse(name, "is required") if default is _REQUIRED else default
            )
        if type(value) is not expected_type:
            return self._refuse(name, f"must be of type {expected_type.__name__}")
        if expected_type is int and value <= 0:
            return self._refuse(name, "must be positive")
        if expected_type is list and not all(
            isinstance(entry, str) and entry for entry in value
        ):
            return self._refuse(name, "must list field names")
        if choices and value not in choices:
            return self._refuse(name, f"must be one of {', '.join(choices)}")
        if expected_type is not str:
            return value
        template = Template(value)
        if missing_variables := set(template.get_identifiers()) - set(self.variables):
            return self._refuse(
                name, f"needs a value for {', '.join(sorted(missing_variables))}"
            )
        return template.safe_substitute(self.variables)

    def sections(self, prefix: str) -> list[str]:
        names = (
            name.removeprefix(prefix) for name in self.values if name.startswith(prefix)
        )
        return list(dict.fromkeys(name.partition(".")[0] for name in names))

    def take_all(self, prefix: str) -> dict[str, str]:
        names = [name for name in self.values if name.startswith(prefix)]
        return {name.removeprefix(prefix): self.take(name, str) for name in names}

    def finish(self) -> None:
        self.problems += [f"{name} is not a setting" for name in self.values]
        if self.problems:
            raise SettingsError("; ".join(self.problems))

    def _refuse(self, name: str, message: str) -> None:
        self.problems.append(f"{name} {message}")


def _flatten(mapping: Mapping[str, Any], prefix: str = ""):
    for name, value in mapping.items():
        if isinstance(value, dict):
            yield from _flatten(value, f"{prefix}{name}.")
        else:
            yield f"{prefix}{name}", value
