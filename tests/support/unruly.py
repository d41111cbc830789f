"""Generate a small synthetic fuzz dataset with frequent edge cases and data quality problems.

Keys have low cardinality, so rows get many versions, start and stop qualifying, tie on timestamp
and sequence number, and become orphaned. Some message payloads are deliberately corrupted.
"""

from __future__ import annotations

import random
from pathlib import Path

from ordermill.functions.times import SECONDS_PER_DAY
from ordermill.model import DATE_TYPE, PRICE_TYPE, QUANTITY_TYPE, field_of
from tests.support.builders import TABLES, at, envelope, feed_row, image, write_data_dir

_ORDERS = [
    *["4500000001"] * 6,
    *(f"45000000{number:02}" for number in range(2, 12)),
    " 45'7",
    "Ü\\1",
]
_KEYS = {
    "ebeln": _ORDERS,
    "ebelp": ["00010", "00010", "00020"],
    "etenr": ["0001", "0001", "0002", "0003"],
    "zekkn": ["00"],
    "vgabe": ["8", "8", "8", "1", "6"],
    "gjahr": ["2024"],
    "belnr": ["D1", "D1", "D2", "D3", "D4"],
    "buzei": ["0001", "0001", "0002"],
}
_CODES = {
    "bsart": ["UB", "UB", "STO", "STO", "NB", "ub"],
    "bewtp": ["L", "L", "L", "E"],
    "bwart": ["101", "102"],
    "shkzg": ["S", "H"],
    "budat": ["2024-03-02", "2024-03-20", "2024-02-30"],
    "lfbnr": ["D1", "D2", "D3", "D4", "D9"],
    "bstae": ["Z1", "Z2", "Z3", "z1"],
    "evers": ["01", "02", "03"],
    "reswk": ["P1", "P2", "P3", "P4", "P5"],
    "werks": ["P1", "P2", "P3", "P4", "P5"],
    "loekz": [" ", " ", " ", "L"],
    "anzsn": [0, 7],
    "txz01": ['{"Table": "EKKO"}', "line\nbreak", "größe 😀", "-12", "1.5"],
}
_VALID = {
    DATE_TYPE: ["2024-02-29", "2024-03-05", "2024-03-09", "0101-01-01", "9999-12-31"],
    QUANTITY_TYPE: ["0.000", "5", "5.000", "-2.5", "9999999.999", 3],
    PRICE_TYPE: ["2.50", "-2.50", "0", "10.49"],
}
_INVALID = [
    "12.000-",
    "12,5",
    "n/a",
    "1e3",
    "5\n",
    "20240311",
    "11.03.2024",
    "0000-00-00",
    "2023-02-29",
]
_MALFORMED = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "{}",
    '{"message": 1}',
    '{"message": {"data": []}}',
]


def write_fuzz_data(
    output_dir: Path, seed: int = 1, feed_share: float = 1
) -> tuple[str, list[tuple]]:
    """Write the dataset with a fraction of its feed. Return the data directory and the remaining feed rows."""
    rng = random.Random(seed)
    mirrors = {name: _random_mirror(rng, name) for name in TABLES}
    feed = _random_feed(rng)
    split_index = round(len(feed) * feed_share)
    commits = [
        (
            commit_id,
            rng.choice(["golden_job", "audit"]),
            rng.randrange(2),
            _offset(rng.randrange(300)),
            _random_time(rng),
        )
        for commit_id in range(14)
    ]
    data_dir = write_data_dir(
        output_dir,
        mirrors,
        change_feed=feed[:split_index],
        t163m=[
            ("Z1", "E", "Confirmed"),
            ("Z1", "D", "Bestätigt"),
            ("Z2", "D", "Offen"),
            ("Z3", "E", None),
        ],
        t027b=[("01", "E", "Chilled"), ("02", "E", " ")],
        offset_commits=commits,
        refresh_requests=[
            (request_id, rng.choice([*_ORDERS, None, "1"]), at(0))
            for request_id in range(12)
        ],
    )
    return data_dir, feed[split_index:]


def _random_image(rng: random.Random, table_name: str) -> dict:
    table = TABLES[table_name]
    types = dict(table.typed)

    def random_value(column: str) -> object:
        if column in table.key:
            return rng.choice(_KEYS[column])
        if rng.random() < 0.1:
            return rng.choice([None, " ", ""])
        return rng.choice(
            _VALID[types[column]]
            if column in types
            else _CODES.get(column, ["A", "A", "B"])
        )

    return {field: random_value(column) for column, field in table.fields.items()} | {
        "Table": table_name
    }


def _row_key(row: dict) -> tuple:
    return row["Table"], *(row[field_of(column)] for column in TABLES[row["Table"]].key)


def _random_mirror(rng: random.Random, table_name: str) -> list[dict]:
    rows = [
        _random_image(rng, table_name) for _ in range(25 * len(TABLES[table_name].key))
    ]
    # Add the qualifying image so the most frequently changed order starts with golden rows.
    return list({_row_key(row): row for row in [*rows, image(table_name)]}.values())


def _offset(relative_offset: int) -> int:
    return (1 << 33) + relative_offset


def _random_time(rng: random.Random):
    return at(_random_seconds(rng))


def _random_seconds(rng: random.Random) -> float:
    """Return a time in seconds near one of a few midnights, often exactly on a window, gap or range boundary."""
    return (
        rng.choice([1, 4, 7, 10, 12]) * SECONDS_PER_DAY
        + 15 * rng.randrange(-30, 30)
        + rng.choice([0, 0, 0.0005, 7])
    )


def _random_feed(rng: random.Random) -> list[tuple]:
    rows, messages, latest_by_key = [], [], {}
    offsets = [0, 0, 0]
    for seconds in sorted(_random_seconds(rng) for _ in range(600)):
        is_redelivery = messages and rng.random() < 0.08
        messages.append(
            rng.choice(messages)
            if is_redelivery
            else _random_message(rng, latest_by_key, seconds, len(messages))
        )
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([*[1] * 20, 2, 70])
        row = feed_row(messages[-1], _offset(offsets[partition]), seconds, partition)
        rows += [row] * rng.choice([*[1] * 10, 2, 3])
    rng.shuffle(rows)
    return [*_added_table_messages(random.Random(len(rows))), *rows]


def _added_table_messages(rng: random.Random) -> list[tuple]:
    """Generate feed rows for two optionally configured tables, with fields that are problematic as column names."""
    rows = []
    for offset, seconds in enumerate(sorted(_random_seconds(rng) for _ in range(40))):
        row = _random_image(rng, "EKET") | {
            "Table": rng.choice(["EKES", "EKKN"]),
            "ZEKKN": "01",
        }
        row |= {
            "ETENS": rng.choice(["1", "1", "2", " "]),
            "MENGE": rng.choice(["1.5", "2", "n/a", None]),
        }
        row |= {
            rng.choice(["menge", "OPERATION", "A.B `c`", "Uzeit"]): "x",
            f"DAY_{seconds // SECONDS_PER_DAY:.0f}": "y",
        }
        rows.append(feed_row(envelope(row), _offset(offset), seconds, partition=3))
    return rows


def _random_message(
    rng: random.Random, latest_by_key: dict, seconds: float, index: int
) -> str | None:
    row = _random_image(rng, rng.choice(list(TABLES)))
    previous = latest_by_key.get(_row_key(row))
    if previous and rng.random() < 0.3:
        row = previous | {"ATT_Rep_Time": str(index)}
    latest_by_key[_row_key(row)] = row
    committed_at = at(
        seconds - rng.choice([0, 3, 610, 2 * SECONDS_PER_DAY, -40])
    ).strftime("%Y-%m-%dT%H:%M:%S.000")
    message = envelope(
        _corrupt_image(rng, row) if rng.random() < 0.3 else row,
        operation=rng.choice(
            ["INSERT", "INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "delete", None]
        ),
        sequence=rng.choice([*[index + 50] * 6, index + 1, 7, None]),
        before=rng.choice(
            [
                previous,
                previous,
                previous and _corrupt_image(rng, previous),
                row,
                None,
                "text",
            ]
        ),
        timestamp=rng.choice([*[committed_at] * 8, "2024-03-05 10:00:00", None]),
        transactionId=rng.choice(
            [*[f"{row['EBELN']}/{index // 40}"] * 30, f"T{index // 20}", " ", None]
        ),
    )
    return (
        rng.choice([message[:-3], message + " x", *_MALFORMED])
        if rng.random() < 0.05
        else message
    )


def _corrupt_image(rng: random.Random, row: dict) -> dict:
    table = TABLES[row["Table"]]
    typed_field = field_of(rng.choice([*dict(table.typed)] or ["menge"]))
    dropped_field = rng.choice(list(row))
    description = rng.choice(["Confirmed", "New", None])
    return rng.choice(
        [
            row | {typed_field: rng.choice(_INVALID)},
            row | {typed_field: rng.choice(_INVALID)},
            row | {field_of(rng.choice(table.key)): rng.choice([None, " "])},
            row
            | {
                "Table": rng.choice(
                    [row["Table"].lower(), row["Table"] + " ", "EKES", "", None]
                )
            },
            row
            | {
                "ZZ_COLD_CHAIN": rng.choice(["X", " "]),
                "ZZ_SCAN": {"Table": "EKPO", "codes": [1, 2]},
            },
            {name: value for name, value in row.items() if name != dropped_field},
            dict(sorted(row.items())),
            {
                "Table": "T163M",
                "SPRAS": rng.choice("EED"),
                "BSTAE": rng.choice(["Z1", "Z2", " "]),
                "BSBEZ": description,
            },
            {
                "Table": "T027B",
                "SPRAS": "E",
                "EVERS": rng.choice(["01", "03"]),
                "EVTXT": description,
            },
        ]
    )
