"""A small synthetic market dataset with edge cases and deliberately corrupted records."""

import math
import random

from borrowdesk.schemas import FEED, INPUT_TABLES
from tests.tables import day, utc_timestamp, quote

DAYS = range(-30, 70)

# Symbols that differ only by case or whitespace, strings that look like other types, and symbols that sort
# differently by code point than in UTF-16.
SYMBOLS = [
    "AB",
    "AB ",
    "ab",
    "",
    "NULL",
    "1E5",
    'Q"T,1',
    "ﬁX",
    "😀" * 16,
    "SEVENTEEN-LETTERS",
]
SECTORS = ["Mills", "Mills ", "Cafés, Inns & Bars", "", "ALL", "x" * 65]
NOTES = [
    "clean",
    "clean",
    "missing_fee",
    "negative_qty",
    "duplicate",
    "",
    ' said "hold",\r\nthen left \\',
]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf]
CLOSURES = ["full_day", "full_day", "early_close", None]
HEADER = ",".join(FEED.names)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    feed = _make_feed(rng)
    return {
        "lending_feed": feed,
        "feed_updates": _make_updates(rng),
        "feed_lines": _make_lines(),
        "custody_statements": _make_statements(rng, feed),
        "stock_universe": _make_universe(),
        "eligibility_lists": _make_eligibility_lists(),
        "rule_sets": _make_rule_sets(),
        "desk_sectors": _to_records(
            "desk_sectors",
            [("north", "Mills")] * 2 + [("north", ""), ("south", "mills")],
        ),
        "market_holidays": _to_records(
            "market_holidays", [("west", day(3), None, closure) for closure in CLOSURES]
        ),
        "locate_requests": _make_requests(rng),
    }


def _to_records(table: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(INPUT_TABLES[table].names, row)) for row in rows]


def _make_dirty_quote(rng: random.Random, symbol: str, offset: int) -> dict:
    symbol_index = SYMBOLS.index(symbol) if symbol in SYMBOLS else 0
    # Symbols with the same index modulo three share a sine wave, so some pairs are correlated.
    signal = 250 * math.sin(offset * (1 + symbol_index % 3))
    row = quote(
        symbol,
        offset,
        sector=(
            SECTORS[symbol_index % 3] if rng.random() < 0.93 else rng.choice(SECTORS)
        ),
        borrowed_qty=50 * round((650 + signal + rng.gauss(0, 40)) / 50),
        borrow_fee_bps=rng.choice(
            [0.0, 20.0, 20.0, 199.9, 200.0, 300.0, 300.5, 301.5, 1234.5]
        ),
        lending_rate_pct=rng.choice([0.1, 0.25, 2.25]),
        avg_daily_value=rng.choice([0.0, 2000.0, 4250.0, 10_000.0, 10_000.0, 10_000.0]),
        data_quality_note=rng.choice(NOTES),
    )
    if rng.random() < 0.03:
        row["total_lendable_qty"], row["borrowed_qty"] = rng.choice(
            [(0, 0), (0, 5), (0, -5), (900, 1000)]
        )
    if rng.random() < 0.15:
        row[rng.choice(FEED.names)] = None
    for column in ("borrow_fee_bps", "lending_rate_pct", "close_price"):
        if rng.random() < 0.15:
            row[column] = rng.choice(BAD_NUMBERS)
    delay_days = rng.choice([0] * 8 + [-1, 1, 3, 30])
    minute = rng.choice([0, 600, 610, 620, 620.001, 631, 1439.999])
    return row | {
        "received_at": utc_timestamp(day(offset + delay_days), minutes=minute)
    }


def _make_feed(rng: random.Random) -> list[dict]:
    rows = [
        _make_dirty_quote(rng, symbol, offset)
        for symbol in SYMBOLS
        for offset in DAYS
        if offset % 7 != 6
        for _ in range(rng.choice([0] + [1] * 12 + [2, 2, 6]))
    ]
    rows += [
        quote("FLAT", offset, borrowed_qty=333, borrow_fee_bps=0.1, sector="Still")
        for offset in DAYS[:-9]
    ]
    rows += [
        quote("NOFEE", offset, borrow_fee_bps=None, borrowed_qty=990, close_price=99.0)
        for offset in (0, 1, 90)
    ]
    rows += [quote("NORATE", offset, lending_rate_pct=math.nan) for offset in (0, 1)]
    rows += [
        quote("ONEFEE", 0, borrow_fee_bps=None, borrowed_qty=900),
        quote("ONEFEE", 1, borrow_fee_bps=400.0),
    ]
    rows += [
        quote(
            "HUGE", 3, total_lendable_qty=2**62, borrowed_qty=2**61 + 12345, sector=None
        )
    ]
    rng.shuffle(rows)
    return [
        row | {"ingest_seq": seq}
        for row, seq in zip(rows, rng.sample(range(-50, 10**6), len(rows)))
    ]


def _make_updates(rng: random.Random) -> list[dict]:
    rows = [
        _make_dirty_quote(
            rng,
            rng.choice([*SYMBOLS[:7], "NEW"]),
            rng.choice([-40, -30, -29, 5, 6, 7, 69, 70]),
        )
        | {"withdrawn": rng.random() < 0.3}
        for _ in range(70)
    ]
    rows += [
        quote("NOFEE", 1, withdrawn=False),
        quote("ONEFEE", 1, withdrawn=True),
        quote("FLAT", 9, withdrawn=True),
    ]
    updates = [
        row | {"update_id": update_id}
        for row, update_id in zip(rows, rng.sample(range(1000), len(rows)))
    ]
    return updates + updates[::5]


def _make_lines() -> list[dict]:
    valid_fields = "2026-03-20,AB,Mills,1,1000,900,350.5,2,105,10,100,clean".split(",")

    def csv_line(**overrides: str) -> str:
        return ",".join((dict(zip(FEED.names, valid_fields)) | overrides).values())

    dates = [
        "",
        "2026-02-30",
        "2026-3-20",
        " 2026-03-20",
        "0000-01-01",
        "2025-11-20",
        "2026-01-11",
    ]
    integers = ["+7", "-007", "1.0", "1e3", " 1", "٣", str(2**63 - 1), str(2**63)]
    decimals = [
        "",
        '""',
        "1.",
        ".5",
        "-1E+2",
        ".",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        '"1,5"',
    ]
    texts = [
        "NULL",
        '"Q""T,1"',
        " AB",
        '""',
        '"open',
        '"shut"early',
        'mid"dle',
        '""""',
        "NOFEE",
    ]
    files = {
        "b.csv": [
            HEADER,
            csv_line(),
            "",
            " ",
            HEADER,
            csv_line() + ",",
            csv_line(date="never", close_price="ten"),
        ],
        "a.csv": [
            ",".join(f'"{name}"' for name in ["extra", *FEED.names[::-1], "extra"])
        ]
        + [",".join(["x", *csv_line(borrow_fee_bps="77").split(",")[::-1], ""])],
        "dates.csv": [HEADER, *(csv_line(date=text) for text in dates)],
        "integers.csv": [
            HEADER,
            *(csv_line(available_borrow_qty=text) for text in integers),
        ],
        "decimals.csv": [
            HEADER,
            *(csv_line(date="2026-03-23", borrow_fee_bps=text) for text in decimals),
        ],
        "texts.csv": [
            HEADER,
            *(csv_line(symbol=text) for text in texts),
            csv_line(data_quality_note='"' + 'a""' * 9000 + '"'),
        ],
        "header only.csv": [HEADER],
        "repeated column.csv": [HEADER + ",symbol", csv_line() + ",AB"],
        "missing column.csv": [HEADER.replace("sector", "Sector"), csv_line(), "short"],
        "empty header.csv": ["", HEADER, csv_line()],
        "broken header.csv": [HEADER + ',"', csv_line()],
    }
    rows = [
        (name, 3 + 2 * index, text)
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]
    return _to_records(
        "feed_lines", [(line_id, *row) for line_id, row in enumerate(reversed(rows))]
    )


def _make_statements(rng: random.Random, feed: list[dict]) -> list[dict]:
    rows = [
        row for row in feed if row["date"] is None or row["date"].weekday() == 4
    ] + [quote("OTHER", 200)]
    return [
        row
        | {
            "entry_id": entry_id,
            "borrow_fee_bps": (row["borrow_fee_bps"] or 20.0)
            + rng.choice([0, 5e-7, 2e-6]),
        }
        for entry_id, row in enumerate(rows)
        if rng.random() < 0.9
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    """Generate locate requests. A third compete for one quote, and some quantities overflow a long when summed."""
    quantities = [1, 1, 2, 50, 400, 0, -5, None, 2**63 - 1]
    skewed = [
        (request_id, "AB", day(5 + request_id % 3), request_id % 4)
        for request_id in range(0, 600, 3)
    ]
    uniform = [
        (
            request_id,
            rng.choice([*SYMBOLS, "SILENT", None]),
            day(rng.choice(DAYS)),
            rng.choice(quantities),
        )
        for request_id in range(600, 1000)
    ]
    return _to_records(
        "locate_requests",
        [*skewed, *uniform, *uniform[:5], (None, "AB", day(7), 3), (1, "AB", None, 3)],
    )


def _make_universe() -> list[dict]:
    base_listings = [
        (symbol, SECTORS[index % 3], "west", None, None, None)
        for index, symbol in enumerate(SYMBOLS[:-1])
    ]
    dated_listings = [
        ("ab", "Mills", "east", day(0), day(0), None),
        ("FLAT", "Still", "west", day(-100), day(5), None),
        ("FLAT", "Still", "west", day(7), day(64), None),
        ("FLAT", "Other", "west", day(66), None, None),
        ("SILENT", "Mills", "west", day(5), day(13), None),
        ("SILENT", "Mills", "west", day(14), day(16), None),
        ("SILENT", "Mills", "west", day(40), None, None),
        ("BACKWARDS", "Mills", "west", day(9), day(2), None),
    ]
    takeovers = [(f"T{step}", f"T{step + 1}") for step in range(9)]
    takeovers += [
        ("T9", "AB"),
        ("T9", "ab"),
        ("T9", None),
        ("LOST", "NOWHERE"),
        ("SELF", "SELF"),
    ]
    takeovers += [
        ("TAIL", "RING1"),
        ("RING1", "RING2"),
        ("RING2", "RING3"),
        ("RING3", "RING1"),
    ]
    delisted = [
        (symbol, "Mills", "west", None, day(-200), successor)
        for symbol, successor in takeovers
    ]
    return _to_records(
        "stock_universe", base_listings + base_listings[:2] + dated_listings + delisted
    )


def _make_eligibility_lists() -> list[dict]:
    periods = {
        "autumn": (-90, -5),
        "winter": (-4, 20),
        "interim": (10, 15),
        "spring": (22, 80),
        "void": (50, 40),
    }
    rows = [
        (name, symbol, day(start), day(end))
        for index, (name, (start, end)) in enumerate(periods.items())
        for symbol in [*SYMBOLS[index : index + 6], "AB", "SILENT"]
    ]
    rows += [("full", f"F{index}", day(0), day(0)) for index in range(100)]
    return _to_records("eligibility_lists", rows)


def _make_rule_sets() -> list[dict]:
    rows = [
        ("standard", 85.0, 300.0, 2.0, 2, 1 / 3, 1 / 3, 1 / 3),
        ("it's open", -math.inf, math.nan, math.inf, 2, 0.0, 0.0, 1.0),
        ("no axes", 85.0, 300.0, 2.0, 0, math.nan, 0.5, 0.5),
        ("four axes", 0.0, 0.0, 0.0, 4, 0.8, 0.5, -0.3),
        ("rounded", 75.0, 200.0, 1.5, 1, 0.33, 0.33, 0.33),
    ]
    return _to_records("rule_sets", rows)
