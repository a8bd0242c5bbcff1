"""Small raw test tables that cover edge cases.

All data is synthetic, including the names, emails and malformed values.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyforge.sources.schemas import RAW_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}

INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "0000-00-00 00:00:00",
    "2026-02-30 08:15:00",
    "2026-01-05 24:00:00",
]
INVALID_TIMESTAMPS += [
    " 2026-01-05 10:00:00",
    "2026-01-05T10:00:00",
    "2026-01-05 10:00:00\n",
    "2026-01-05",
]


def arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the named raw table's schema."""
    fields = [field.split() for field in RAW_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all raw tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in RAW_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate shuffled rows for all raw tables, with duplicates where a table allows them."""
    rng = random.Random(7)
    tables = {
        "ref_lists": _make_lookup_rows(),
        **_make_crm_rows(rng),
        **_make_game_rows(rng),
        **_make_market_rows(rng),
    }
    for name, rows in tables.items():
        if name not in ("crm_reps", "crm_hcps", "market_index", "market_quotes"):
            rows += rng.sample(rows, len(rows) // 8) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
    return tables


def make_degenerate_rows() -> dict[str, list[tuple]]:
    """Return one to three rows per table, with constant or null values wherever allowed."""
    return {
        "ref_lists": [("I1", "item", " ")],
        "crm_reps": [("S1",)],
        "crm_hcps": [("H1",), ("H2",)],
        "crm_calls": [("C1", "S1", "H1"), ("C2", "S1", "H2")],
        "crm_prescriptions": [("X1", "H1", "P1", "2024-01-01", 0)],
        "game_players": [(1,)],
        "game_sessions": [(1,), (1,)],
        "game_matches": [(1, 1, None, None, 1), (2, 1, None, "", 0)],
        "game_ledger": [(1, 1, "2026-01-05 10:00:00", None, "sink", 0)],
        "game_purchases": [(1, 1)],
        "market_index": [
            (1, "1999-12-01", 5.0),
            (1, "2000-01-01", 5.0),
            (2, "0001-01-01"),
        ],
        "market_quotes": [(1, "gauge", "2000-01-03")],
    }


def _make_lookup_rows() -> list[tuple]:
    def make_item_row(number, name, is_premium):
        return (
            f"I{number}",
            "item",
            name,
            "hand",
            None,
            None,
            100 * number,
            number,
            is_premium,
        )

    return [
        ("R1", "region", " north-EAST\t", None, 10),
        ("R2", "region", "North-east\u00a0", None, 20),
        ("R3", "region", "côte d'or", None, None),
        ("R9", "region", "Unused"),
        ("P1", "product", "ALPHA 2in1", "Eyes, ears", None, 5),
        ("P2", "product", "alpha 2IN1 ", None, None, 7),
        ("P3", "product", "Ébène"),
        ("R1", "product", "Same Id As A Region"),
        make_item_row(1, "long SWORD", True),
        make_item_row(2, "Long Sword ", False),
        make_item_row(3, "wand", False),
        make_item_row(4, "wand", True),
        make_item_row(5, "Stick", None),
        make_item_row(6, "Never Played", True),
        make_item_row(7, "it's mk2b", False),
        ("AA", "constituent", "One", "Energy"),
        ("BB", "constituent", "Two", "energy"),
        ("CC", "constituent", "Three", "Energy"),
        ("DD", "constituent", "Four", None),
    ]


def _make_crm_rows(rng: random.Random) -> dict[str, list[tuple]]:
    emails = [None, "", " \t\u00a0", " a@example.invalid ", "b@example.invalid"]
    regions = ["R1", "R2", "R3", "R7", None]
    reps = [
        (f"S{n}", "Namesake", regions[n % 5], n or None, emails[n % 5])
        for n in range(8)
    ]

    names = [
        'Dr "Q", jr',
        "a\r\nb\rc\nd",
        " padded ",
        "back\\slash\\",
        "",
        "NA",
        "é" * 9000,
        None,
    ]
    scores = [None, -3.0, 0.0, 100.0, 100.5, 25.0, 27.5, 1e-7, 22.0, 75.0, 50.0]
    hcps = [
        (
            f"H{n:02}",
            names[n % 8],
            rng.choice(["Skin", "Skin", "skin", None]),
            rng.choice(["R1", *regions]),
            scores[n % 11],
            n % 10 or None,
        )
        for n in range(43)
    ]

    dates = [
        "2024-01-01",
        "2024-12-31",
        "02/29/2024",
        "03/04/2024",
        "04-Mar-2024",
        "15-OCT-2024",
    ]
    dates += [
        "2023-12-31",
        "01/01/2025",
        None,
        "2024-02-31",
        "25/13/2024",
        "00-Jan-2024",
    ]
    dates += ["2024-3-4", " 2024-03-04", "04-Foo-2024", "2024-03-04 10:00:00", "tbc"]
    call_types = ["Visit", " Visit\t", "visit", "Video\u00a0", " ", None]
    durations = [None, -0.5, 0.0, 120.0, 120.5, 7.0, 8.5, 31.25]
    hcp_ids = ["H00"] * 18 + [f"H{n:02}" for n in range(36)] + ["unlisted", "h01"]
    rep_ids = [f"S{n}" for n in range(7)] + ["S99"]
    calls = [
        (f"C{n:03}", *map(rng.choice, (rep_ids, hcp_ids, dates, call_types, durations)))
        for n in range(300)
    ]
    calls.append(("C900", "S1", "H02", "2024-06-01", "No Durations", 500.0))

    prescribers = hcp_ids[:-6] + ["H40", "unlisted", "never called"]
    months = [
        "2023-12-01",
        "2024-01-01",
        "2024-03-01",
        "2024-04-01",
        "2024-09-01",
        "2024-11-01",
    ]
    counts = [-1, 0, 1, 4, 9, 150, 151]
    products = ["P1", "P2", "P3", "P8", "R2"]
    prescriptions = [
        (f"X{n:03}", *map(rng.choice, (prescribers, products, months, counts)))
        for n in range(400)
    ]
    return {
        "crm_reps": reps,
        "crm_hcps": hcps,
        "crm_calls": calls,
        "crm_prescriptions": prescriptions,
    }


def _make_game_rows(rng: random.Random) -> dict[str, list[tuple]]:
    # The second timestamp falls in New York's DST gap; the fourth is exactly 96 hours later.
    valid_times = ["2025-12-29 00:00:00", "2026-03-08 02:30:00", "2026-03-12 02:29:59"]
    valid_times += ["2026-03-12 02:30:00", "2026-01-04 23:59:59", "2026-01-05 00:00:00"]
    all_times = valid_times * 5 + INVALID_TIMESTAMPS
    platforms = ["pc", " PC", "SET-TOP\u00a0", "set-top", "Éclair", "v1.2 `x`", None]
    channels = ["ads", "Ads", "unknown", "friend", None]
    players = [
        (n, *map(rng.choice, (all_times, platforms, ["DE", None], channels)))
        for n in range(60)
    ]

    player_ids = [0] * 28 + list(range(52)) + [900, 901, -5]
    am_pm_times = ["01/05/2026 12:05 AM", "01/05/2026 12:05 PM", "03/08/2026 02:30 AM"]
    am_pm_times += ["02/26/2026 11:59 pm", "02/25/2026 01:00 PM", "01/05/2026 13:00 PM"]
    am_pm_times += ["1/5/2026 1:00 PM", "02/30/2026 01:00 AM"]
    days = [None, -1, 0, 1, 1, 3, 4, 7, 30, 31, 5_000_000_000]
    durations = [None, -2.0, -3.0, 0.0, 9.5]
    sessions = [
        tuple(
            map(rng.choice, (player_ids, days, durations, all_times + am_pm_times * 3))
        )
        for _ in range(500)
    ]

    items = [
        "long sword",
        " LONG SWORD\t",
        "Stick",
        "IT'S MK2B",
        "Unlisted",
        "x" * 900,
        None,
    ]
    results = [
        (rng.choice(all_times), rng.choice(items), rng.randint(0, 1))
        for _ in range(300)
    ]
    results += [(valid_times[0], "Wand", 1)] * 9 + [(valid_times[0], "Cursed", 0)] * 10
    results += [(valid_times[1], "Just Enough", int(n < 220)) for n in range(400)]
    matches = [
        (n, rng.choice(player_ids), *result, 5) for n, result in enumerate(results)
    ]

    transactions = [
        (rng.choice(player_ids), rng.choice(all_times), rng.choice([0, 5, 40, -30, -7]))
        for _ in range(700)
    ]
    transactions += [(57, "2026-02-01 10:00:00", -9), (58, valid_times[0], 4 * 10**15)]
    ledger = [
        (
            n,
            player_id,
            time,
            rng.choice(["loot", None]),
            "sink" if amount < 0 else "source",
            amount,
        )
        for n, (player_id, time, amount) in enumerate(transactions)
    ]

    buyer_ids = [0, 1, 2, 3, 5, 8, 13, 21, 34, 55, 900]
    prices = [0.99, 4.99, 0.0, None]
    purchases = [
        (n, *map(rng.choice, (buyer_ids, all_times, items, ["card"], prices)))
        for n in range(40)
    ]
    purchases += [(90, 44, "2026-04-01 09:00:00", "wand", None, 3.56)]
    purchases += [(91, 45, "2026-04-02 09:00:00", "wand", None, None)]
    return {
        "game_players": players,
        "game_sessions": sessions,
        "game_matches": matches,
        "game_ledger": ledger,
        "game_purchases": purchases,
    }


def _make_market_rows(rng: random.Random) -> dict[str, list[tuple]]:
    def list_months(start_year, num_months):
        return [f"{start_year + n // 12}-{n % 12 + 1:02}" for n in range(num_months)]

    def inject_missing(value):
        return rng.choices([round(value, 2), 0.0, None], [97, 2, 1])[0]

    def generate_history(market_id, start_year, num_months, cape=None):
        real_price = 50.0
        for month in list_months(start_year, num_months):
            real_price *= math.exp(rng.gauss(0.003, 0.05))
            values = [
                2 * real_price,
                1.5,
                3,
                80,
                rng.uniform(-1, 6),
                real_price,
                real_price / 30,
                4,
            ]
            values.append(cape or rng.uniform(-2, 40))
            if rng.random() > 0.02:
                yield (market_id, f"{month}-01", *map(inject_missing, values))

    def make_index_row(market_id, month, price, real_price=None, cape=None):
        return (
            market_id,
            f"{month}-01",
            price,
            None,
            None,
            None,
            3.0,
            real_price,
            None,
            None,
            cape,
        )

    index = [
        *generate_history(1, 1975, 480),
        *generate_history(2, 1920, 150),
        *generate_history(3, 1985, 130, cape=17.1),
    ]
    index += [make_index_row(4, "2020-05", 10.0, 10.0, 10.0)]
    index += [make_index_row(5, month, None) for month in list_months(2019, 15)]
    index += [
        make_index_row(6, month, 7.0, 7.0, 5.0 + n % 9)
        for n, month in enumerate(list_months(1989, 125))
    ]
    index += [
        make_index_row(7, "1926-12", 4.0),
        make_index_row(7, "1931-01", 5.0),
        make_index_row(7, "1932-06", 0.0),
    ]
    index += [make_index_row(7, "1933-02", 2.0, 0.0)]

    def make_quote_row(market_id, series, date, close):
        return (market_id, series, date, None, None, None, close)

    quotes = [
        make_quote_row(1, "gold", month, inject_missing(rng.gauss(600, 90)))
        for month in list_months(1970, 500)
    ]
    quotes += [
        make_quote_row(market_id, "gold", month, 35.1)
        for market_id in (3, 6)
        for month in list_months(1988, 90)
    ]
    quotes += [
        make_quote_row(
            market_id, "gauge", f"{month}-{day:02}", inject_missing(rng.uniform(10, 60))
        )
        for market_id in (1, 6, 99)
        for month in list_months(1995, 40)
        for day in rng.sample(range(1, 29), rng.randint(0, 4))
    ]
    quotes += [
        make_quote_row(4, "gauge", "2020-05-31", 20.0),
        make_quote_row(4, "gauge", "2020-08-01", None),
    ]
    return {"market_index": index, "market_quotes": quotes}
