"""Two synthetic market datasets small enough to verify by hand."""

from borrowdesk.schemas import INPUT_TABLES
from tests.awkward_market import HEADER
from tests.tables import day, with_ingest_seq, utc_timestamp, quote, update


def one_week() -> dict[str, list[dict]]:
    """Build input tables where A is flagged on days 1, 2 (forward-filled fee) and 7, and B on day 1 (late row)."""
    feed = [
        quote("A", 0, borrow_fee_bps=100.0),
        quote("A", 1, borrowed_qty=900, borrow_fee_bps=300.0),
        quote(
            "A",
            2,
            borrowed_qty=900,
            available_borrow_qty=100,
            borrow_fee_bps=None,
            data_quality_note="missing_fee",
        ),
        quote("A", 3, borrowed_qty=600, borrow_fee_bps=200.0),
        quote("A", 7, borrowed_qty=950, borrow_fee_bps=400.0),
        quote("B", 0, sector="Inns", borrowed_qty=200, borrow_fee_bps=40.0),
        quote(
            "B",
            1,
            sector="Inns",
            borrowed_qty=900,
            borrow_fee_bps=40.0,
            avg_daily_value=3000.0,
        )
        | {"received_at": utc_timestamp(day(2), hours=18)},
        quote("B", 7, sector="Farms", borrowed_qty=800, borrow_fee_bps=60.0),
        quote(
            "A",
            1,
            borrowed_qty=900,
            borrow_fee_bps=999.0,
            data_quality_note="duplicate",
        ),
        quote(None, 0),
        quote("C", 0, sector=None, borrow_fee_bps=None),
    ]
    takeovers = [("M", "A"), ("N", "M"), ("L", "L"), ("U", "GONE")]
    rows_by_table = {
        "eligibility_lists": [
            *(("first", symbol, day(0), day(1)) for symbol in "AAZ"),
            ("second", "A", day(2), day(2)),
            ("second", "B", day(20), day(30)),
        ],
        "stock_universe": [
            ("A", "Mills", "west", None, None, None),
            ("B", "Inns", "west", day(0), day(3), None),
            ("Z", "Mills", "west", day(3), None, None),
            *(
                (symbol, "Mills", "west", None, day(-9), successor)
                for symbol, successor in takeovers
            ),
        ],
        "custody_statements": [
            (1, day(1), "A", 1000, 900, 999.0),
            (2, day(1), "A", 1000, 900, 300.0000005),
            (3, day(7), "A", 1000, 940, None),
            (4, day(7), "a", 1000, 950, 400.0),
        ],
        "market_holidays": [
            *[("west", day(4), "Founding Day", "full_day")] * 2,
            ("west", day(2), "Eve", "early_close"),
            ("West", day(3), "Harvest", "full_day"),
        ],
        "rule_sets": [("cheap", 101.0, 50.0, 99.0, 1, 0.0, 1.0, 0.0)],
        "desk_sectors": [("north", "Mills")] * 2
        + [("north", "Inns"), ("east", "Inns"), ("south", "inns")],
        "locate_requests": [
            (1, "A", day(0), 10),
            (4, "A", day(1), 10),
            (3, "A", day(1), 300),
            (2, "A", day(1), 300),
            (5, "A", day(2), 100),
            (6, "A", day(6), 10),
            (7, "B", day(25), None),
            (8, None, None, 10),
        ],
        "feed_lines": [
            (index, name, index, text)
            for index, (name, text) in enumerate(_make_delivered_lines())
        ],
    }
    return {
        "lending_feed": with_ingest_seq(feed),
        "feed_updates": [
            update(1, "A", 1, borrowed_qty=900, borrow_fee_bps=250.0),
            update(2, "B", 1, withdrawn=True),
            update(3, "B", 2, borrowed_qty=900, borrow_fee_bps=500.0),
            update(4, "B", 7, borrowed_qty=900, borrow_fee_bps=300.0),
        ],
        **{
            name: [dict(zip(INPUT_TABLES[name].names, row)) for row in rows]
            for name, rows in rows_by_table.items()
        },
    }


def nine_weeks() -> dict[str, list[dict]]:
    """Build input tables with periodic utilization patterns.

    P and Q alternate daily in phase, by 10 and 20 percentage points. R switches level every four days, and its fee
    follows with exponential smoothing.
    """
    feed, smoothed_fee = [], 100.0
    for offset in range(65):
        for symbol, low_utilization in (("P", 40), ("Q", 30)):
            utilization = 50 if offset % 2 else low_utilization
            feed.append(
                quote(
                    symbol,
                    offset,
                    borrowed_qty=10 * utilization,
                    borrow_fee_bps=2.0 * utilization,
                )
            )
        utilization = 80 if offset % 8 >= 4 else 20
        smoothed_fee = 10 + smoothed_fee / 2 + 2 * utilization
        feed.append(
            quote(
                "R",
                offset,
                sector="Inns",
                borrowed_qty=10 * utilization,
                borrow_fee_bps=smoothed_fee,
            )
        )
    for offset, fee in enumerate([100.0, 250.0, 100.0, 100.0, 100.0, 100.0, 400.0]):
        feed.append(
            quote("S", offset, sector="Farms", borrowed_qty=900, borrow_fee_bps=fee)
        )
    universe = [
        {"symbol": symbol, "sector": "Mills", "market": "west"} for symbol in "PQRS"
    ]
    return {"lending_feed": with_ingest_seq(feed), "stock_universe": universe}


def _make_delivered_lines() -> list[tuple[str, str]]:
    """Return (file name, line) pairs with a valid line and malformed variants covering each rejection reason."""
    valid_line = f"{day(8)},A,Mills,1,1000,975,,0.3,105,10,1e4,clean"
    malformed_lines = [
        valid_line + ",extra",
        valid_line.replace("Mills", '"Mills'),
        valid_line.replace(str(day(8)), "2026-02-30"),
        valid_line.replace(str(day(8)), "2026-1-13"),
        HEADER,
        valid_line.replace(",975,", ",975.0,"),
        valid_line.replace(",975,", ", 975,"),
        valid_line.replace(",975,", ",9223372036854775808,"),
        valid_line.replace("1e4", "NaN"),
    ]
    files = {
        "full.csv": [HEADER, valid_line, "", *malformed_lines],
        "renamed.csv": [HEADER.replace("symbol", "Symbol"), valid_line],
    }
    return [(name, line) for name, lines in files.items() for line in lines]
