"""Small input datasets covering edge cases. All rows, including the corrupt ones, are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickmere.sources.datasets import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

_MONDAY = datetime(2025, 3, 3)
_IDS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    "desk-ticket-7",
    "drill-1",
    "Drill-1",
    "x" * 5000,
]
_IDS += [f"t{i}" for i in range(25)]
_SYMBOLS = [
    None,
    "",
    "VEXQUOR",
    "VEXQUOR",
    "VEXQUOR ",
    "OLMBRIX",
    "OLMBRIX.B",
    "007",
    "\u00d6/%",
    "L" * 400,
]
_DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


def _random_timestamp(rng: random.Random) -> datetime:
    return _MONDAY + timedelta(hours=6 * rng.randrange(28))


def _random_trade(rng: random.Random) -> tuple:
    symbol = rng.choice(_SYMBOLS)
    prices = (
        [float("nan"), float("inf"), 1e300]
        if symbol == "007"
        else [None, 0.0, 1000.0, 1000.01, -2.5]
    )
    times = [
        None,
        datetime(1970, 1, 1),
        _DST_GAP_TIME,
        _random_timestamp(rng) + timedelta(milliseconds=120),
    ]
    return (
        rng.choice(_IDS),
        symbol,
        rng.choice(prices),
        rng.choice([None, 0, -3, 2**31 - 1]),
        rng.choice(times),
    )


def _loads(rng: random.Random) -> list[tuple]:
    """Generate trade loads with decreasing write IDs and one day of the week missing."""
    trades = [_random_trade(rng) for _ in range(70)]
    rows = [
        (
            1000 - i,
            date(2025, 3, rng.choice([3, 4, 6, 7, 8, 9])),
            *trade,
            rng.choice([None, "", "X"]),
        )
        for i, trade in enumerate(trades + rng.sample(trades, 20))
    ]
    return rows + rng.sample(rows, 10)


def _random_messages(rng: random.Random) -> list[tuple]:
    """Generate messages with arrival times out of offset order and duplicate IDs across partitions."""
    malformed_payloads = [
        None,
        b"",
        b"{}",
        b"[{}]",
        b"null",
        b'{"trade_id":',
        b"\xff{}",
        b'{"trade_id":"a"} x',
    ]
    rows = []
    for topic, partition, start_offset in [
        ("trades", 0, 0),
        ("trades", 1, 40),
        ("trades", 7, 2**40),
        ("Trades", 0, 0),
    ]:
        for offset in sorted(rng.sample(range(start_offset, start_offset + 90), 35)):
            trade_id, symbol, price, volume, trade_time = _random_trade(rng)
            fields = {
                "trade_id": trade_id,
                "symbol": symbol,
                "price": price and str(price),
                "volume": volume,
            }
            fields |= {
                "trade_time": trade_time and trade_time.isoformat(),
                "exchange": rng.choice([None, "", 7]),
            }
            value = (
                rng.choice(malformed_payloads)
                if rng.random() < 0.2
                else json.dumps(fields).encode()
            )
            key = rng.choice([None, b"other", (trade_id or "").encode()])
            rows.append((topic, partition, offset, _random_timestamp(rng), key, value))
    return rows


def _random_entries(rng: random.Random) -> list[tuple]:
    prices = [
        None,
        "",
        " 12 ",
        "+1.50",
        "-0",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "\t1",
        "1\n",
        "\u0661",
    ]
    volumes = [None, "007", "+5", "-2147483648", "2147483648", "1.0", " "]
    times = [
        None,
        "2025-03-09 02:30:00.999999999",
        "2024-02-29 00:00:00 ",
        "2025-02-29 00:00:00",
    ]
    times += [
        "2025-03-03T10:00:00",
        "2025-03-03 24:00:00",
        "2025-03-03 10:00",
        "2025-03-03 10:00:00Z",
    ]
    return [
        (i, *_random_trade(rng)[:2], *map(rng.choice, (prices, volumes, times)))
        for i in range(80)
    ]


def _random_definitions(rng: random.Random) -> list[tuple]:
    def random_metadata_json() -> str | None:
        columns = [
            rng.choice(
                [{"id": rng.choice([1, 2, 3, 4, "5", 6.5]), "name": rng.choice("aAb")}]
                * 5
                + [3, {"id": 1}]
            )
            for _ in range(rng.randrange(5))
        ]
        metadata = {
            "table_kind": rng.choice(["keyed", "", 5, None]),
            "Table_Kind": "other",
            "updated_ms": rng.choice([2**63 - 1, 2**63, "12", 12.0]),
            "current_snapshot_id": rng.choice([-(2**62) - 1, "7", None, 1.5]),
            "columns": rng.choice([columns] * 6 + [None, "[]", {"id": 1}]),
            "properties": rng.choice(
                [{"owner": "\u00f8\n"}, {"owner": 1}, {"Owner": "x"}, "owner"]
            ),
        }
        text = json.dumps(metadata, indent=1)
        return rng.choice(
            [text] * 14 + [None, "", "{}", text[:-5], f"[{text}]", text + text]
        )

    table_paths = ["/lake/a", "/lake/ab", "/lost"]
    rows = [
        (
            f"/meta/{i} *?.json",
            rng.choice(table_paths),
            rng.randrange(9),
            random_metadata_json(),
        )
        for i in range(60)
    ]
    return [
        *rows,
        ("/broken/0.json", "/broken", 0, "{"),
        ("/broken/1.json", "/broken", 1, None),
    ]


def _random_catalog(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate a catalog with branching, orphaned and cross-table snapshots, and repeated file adds and deletes."""
    ids = [rng.randrange(-(2**63), 2**63) for _ in range(90)]
    snapshots = []
    for i, snapshot_id in enumerate(ids):
        parent_id = rng.choice(ids[max(0, i - 4) : i] * 6 + [None, 404])
        committed_at = rng.choice(
            [_random_timestamp(rng), _random_timestamp(rng), datetime(2025, 3, 9, 23)]
        )
        snapshots.append(
            (
                snapshot_id,
                rng.choice([1, 1, 2, 3]),
                parent_id,
                "append",
                committed_at,
                f"/lake/a/list{i}",
            )
        )
    heads = [
        (table_id, rng.choice(ids)) for table_id in rng.choices([1, 2, 3, 9], k=60)
    ] + [(4, 404)]
    heads += [(5, ids[-1]), (1, ids[-1])]
    manifest_entries = {
        (snapshot_id, path): (
            snapshot_id,
            rng.choice(["added"] * 4 + ["deleted"] * 3 + ["ADDED"]),
            path,
        )
        + (
            rng.choice([None, "", "VEXQUOR"]),
            rng.choice([None, 0]),
            rng.randrange(9),
            2**40 + rng.randrange(9),
        )
        + (None, rng.choice([None, 1000.0, 1000.5]))
        for snapshot_id, path in (
            (rng.choice([*ids, 404]), f"/lake/a/f{rng.randrange(60)}")
            for _ in range(220)
        )
    }
    table_paths = [
        "/lake/a",
        "/lake/ab",
        "/lake/a/inner",
        "/lake/a",
        "/lake/%",
        "/lake/empty",
    ]
    object_paths = [f"/lake/a/f{i}" for i in range(0, 70, 2)] + [
        "/lake/a/list3",
        "/lake/a",
        "/lake/a/",
    ]
    object_paths += [
        "/lake/abc/x",
        "/lake/ab/.x",
        "/lake/a/inner/deep/x",
        "/lake/z/x",
        "/lake/%/x",
        "",
        "//",
    ]
    modified_times = [_MONDAY] * 6 + [None, datetime(2025, 3, 7)]
    return {
        "lake_tables": [
            (n, f"db.t{n}", "append" if n == 2 else "keyed", path)
            for n, path in enumerate(table_paths, 1)
        ],
        "table_snapshots": snapshots,
        "table_history": [
            (i, *head, _random_timestamp(rng)) for i, head in enumerate(heads)
        ],
        "manifest_entries": [
            *manifest_entries.values(),
            *rng.sample(list(manifest_entries.values()), 20),
        ],
        "storage_objects": [
            (path, 0, rng.choice(modified_times)) for path in object_paths
        ],
    }


def write(output_dir: Path, empty: bool = False, seed: int = 7) -> None:
    """Write all datasets to ``output_dir`` as Parquet. If ``empty`` is set, write the schemas with no rows."""
    rng = random.Random(seed)
    consumers = [("keyed-writer", "trades", 0), ("keyed-writer", "trades", 1)]
    consumers += [("audit", "trades", 3), ("audit", "gone", 0)]
    datasets = {
        "trade_loads": (loads := _loads(rng)),
        "trade_messages": _random_messages(rng),
        "trade_corrections": [
            (-n, *rng.choice([_random_trade(rng), rng.choice(loads)[2:7]]))
            for n in range(25)
        ],
        "manual_entries": _random_entries(rng),
        "consumer_offsets": [
            (n, *rng.choice(consumers), rng.choice([-1, 50, 60, 999]), _MONDAY)
            for n in range(20)
        ],
        "metadata_files": _random_definitions(rng),
        **_random_catalog(rng),
    }
    for name, rows in datasets.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        )
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
