"""Small test datasets covering edge cases. All names and amounts are synthetic."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

from tests.support import make_detail_row, timestamp_at_hour, month
from tests.workbook_files import build_workbooks

MONTH_HEADERS = "Jan Feb Mar Apr May Jun Jul Aug Sept Oct Nov December".split()
NAME_VARIANTS = [
    "Acme",
    "acme  inc",
    "ACME\tINC",
    "Acme\xa0Corp.",
    "Acme, Inc.",
    "Acme Inc Ltd",
    "Acme Ltd Inc",
    "Northwind Trader",
    "Northwind Traders",
    "Morthwind Traders",
    "Northwind Traders (East)",
    "Fabrikam Industrial Supply",
    "Fabrikam Industrial Supply - 12 King St",
    "Litware Labs",
    "Litware Media",
    "Alpha Technologies Inc",
    "Omega Technologies Inc",
    "Große Straße",
    "GROSSE STRASSE LLC",
    "Café <Zoë> & Co",
    "商事会社",
    "商事会社 Ltd",
    "𝔘nicode ～",
    'Say "Cheese", Ltd',
    "NA",
    "4100",
    "Inc",
    "?",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build 40+ months of data with refunds, ties, gaps, and windows that net to zero or less."""
    rng = random.Random(seed)
    offsets = [offset for offset in range(46) if offset not in (5, 17, 18)]
    detail_rows = [make_detail_row("ONLY ZEROS", offset, 0) for offset in offsets]
    for customer in [*"ABCDEFGHIJKL", "a", "É", "～", "𝔘", "", " A"]:
        amounts = rng.choices([100, 100, 250, -40, 0, "0.000001"], k=rng.randint(1, 9))
        detail_rows += [
            make_detail_row(customer, rng.choice(offsets[:14]), amount)
            for amount in amounts
        ]
    detail_rows += [
        make_detail_row("CANCELS", 20, 50),
        make_detail_row("CANCELS", 20, -50),
    ]
    detail_rows += [
        make_detail_row("REFUNDED", 29, -200),
        make_detail_row("B", 30, 10),
        make_detail_row("C", 30, -3),
    ]
    detail_rows += [
        make_detail_row("LARGE REFUND", 33, -2_000_000),
        make_detail_row("A", 45, 999_000),
    ]
    detail_rows += [
        make_detail_row("LOYAL", offset, 1_250_000) for offset in (2, 40, 44)
    ]
    detail_rows += [
        make_detail_row(name, 39, 1_000_000) for name in ("TIED 1", "TIED 2")
    ]
    detail_rows += [make_detail_row("LARGE", 38, 500_000)] * 2 + [
        make_detail_row("LAPSED", 27, 999_999)
    ]
    detail_rows += [
        make_detail_row("LAPSED", 27, -999_999),
        make_detail_row("X" * 50, 45, 999_999),
    ]

    long_rows = [
        (
            *make_detail_row(
                rng.choice(NAME_VARIANTS), rng.choice(months), rng.choice(amounts)
            ),
            source,
        )
        for source, months, amounts in [
            ("steady", range(30), [0, 10, 10, 75, -20]),
            ("shrinking", range(3, 20), [0, 5, -30]),
            ("young", range(25, 31), [1, 2]),
            ("idle", range(34), [0]),
        ]
        for _ in range(90)
    ]
    long_rows += [
        (*make_detail_row("Acme", 32, amount), "steady") for amount in (9, -9)
    ]

    postings = [
        (
            posting_id,
            timestamp_at_hour(rng.randrange(20)),
            rng.choice(
                [None, *[month(n).replace(day=1 + n) for n in range(28) if n != 9]]
            ),
            rng.choice([None, "", " \t", " Acme ", *NAME_VARIANTS]),
            rng.choice([None, *map(Decimal, [0, 5, 5, 40, -60])]),
        )
        for posting_id in range(200)
    ]
    restatements = [
        (
            n,
            timestamp_at_hour(rng.randrange(4)),
            month(rng.choice([1, 2, 5, 46])),
            rng.choice("ABCZ"),
            amount,
        )
        for n, amount in enumerate(rng.choices([None, Decimal(0), Decimal(77)], k=50))
    ]
    restatements += [(50, timestamp_at_hour(0), month(43), "ONLY ZEROS", None)]
    restatements += [(51, timestamp_at_hour(0), month(29), "REFUNDED", None)]
    restatements += [(52, timestamp_at_hour(0), month(47), "NEWCOMER", Decimal(1))]
    restatements += [(53, timestamp_at_hour(0), month(47), "D", Decimal(-1))]

    prices = [None, float("nan"), float("inf"), 1e22, 0.0, 4e-7, 5e-7, -12.5, 1000.25]
    order_dates = [
        None,
        *[datetime.datetime(2020 + n // 12, n % 12 + 1, 28, 23) for n in range(30)],
    ]
    sheet_rows = _make_sheet_rows(rng)
    return {
        "sheet_rows": sheet_rows,
        "workbook_files": _make_uploads(sheet_rows),
        "revenue_detail": detail_rows,
        "revenue_long": long_rows + long_rows[:20],
        "revenue_postings": postings + postings[::7],
        "restatements": restatements + restatements[::5],
        "orders": [
            (rng.choice([None, *range(8)]), rng.choice(prices), rng.choice(order_dates))
            for _ in range(60)
        ],
        "customer": list(
            enumerate([None, " ", "acme", " ACME\n", "Beta", "Gamma", "Straße"])
        ),
        "threshold_profiles": [
            ("defaults", None, None, None, None),
            ("low", Decimal("100.5"), 0.5, 0, 1),
            ("inverted", None, 0.0, 30, 2),
        ],
        **_make_curation_tables(rng),
    }


def make_short_history_tables() -> dict[str, list[tuple]]:
    """Build three months of data netting to zero, with no complete window or defined share."""
    rows = [("A", 0, 30), ("A", 7, -10), ("B", 1, -20), ("C", 7, 0)]
    return {
        "revenue_detail": [make_detail_row(*row) for row in rows],
        "revenue_long": [(*make_detail_row(*row), "only") for row in rows],
        "revenue_postings": [
            (posting_id, timestamp_at_hour(0), month(offset), name, Decimal(amount))
            for posting_id, (name, offset, amount) in enumerate(rows)
        ],
        "restatements": [
            (1, timestamp_at_hour(0), month(7), "C", None),
            (2, timestamp_at_hour(0), month(7), "A", None),
        ],
        "orders": [(1, 5.0, timestamp_at_hour(0))],
        "customer": [(1, "A")],
        "threshold_profiles": [("defaults", None, None, None, None)],
    }


def _make_sheet_rows(rng: random.Random) -> list[tuple]:
    amounts = [
        "10",
        "250.5",
        " 7 ",
        "+3.",
        ".5",
        "-4",
        "1.2E+03",
        "0.0000005",
        "1e22",
        "1e-9",
    ]
    amounts += [
        "0",
        None,
        "",
        "-",
        "–",
        "—",
        "1,200",
        "$5",
        "(5)",
        "12d",
        "nan",
        "inf",
        "٣",
    ]
    names = [
        *NAME_VARIANTS,
        " Acme ",
        None,
        " ",
        "NaN",
        "Subtotal",
        "Name of Customer",
        " TOTALS",
    ]

    def make_year_sheet(
        header: list[str | None], first_row: int = 0
    ) -> list[tuple[int, list]]:
        name_index = [str(cell).strip().lower() for cell in header].index(
            "name of customer"
        )
        rows = [header]
        for name in [*rng.sample(names, 16), "Grand Total"]:
            cells = rng.choices(amounts, k=len(header))
            cells[name_index] = name
            rows.append(cells[: rng.choice([2, len(header), len(header)])])
        return [(first_row + 2 * n, cells) for n, cells in enumerate(rows)]

    clean_header = ["Name of Customer", *MONTH_HEADERS]
    messy_header = [None, " MAR ", "\xa0NAME of customer", "mar"]
    workbooks = {
        "plain.xlsx": {
            "2020": make_year_sheet(clean_header),
            "2021": make_year_sheet(clean_header),
            "Notes": [(0, [])],
        },
        "_odd name 100% [a].xlsx": {
            "2021": [(0, ["Title"]), *make_year_sheet(messy_header, 59)],
            "2023": make_year_sheet(
                ["name of customer", "Jan", "Feb.", "Name of Customer", "Total"]
            ),
            "2023 ": make_year_sheet(clean_header),
            "2024": [
                (0, clean_header),
                (1, ["Late Arrival", "5"]),
                (2, ["Acme", "-5"]),
            ],
        },
        "deep header.xlsx": {
            "2020": make_year_sheet(clean_header),
            "2021": make_year_sheet(clean_header, 60),
        },
        "no months.xlsx": {
            "2020": make_year_sheet(["Name of Customer", "Jan-20"]),
            "2021": [(0, [])],
        },
        "no years.xlsx": {
            "FY2020": make_year_sheet(clean_header),
            "２０２０": make_year_sheet(clean_header),
        },
    }
    return [
        (source, sheet, *row)
        for source, sheets in workbooks.items()
        for sheet, rows in sheets.items()
        for row in rows
    ]


def _make_uploads(sheet_rows: list[tuple]) -> list[tuple]:
    files = build_workbooks(sheet_rows)
    # These files are intentionally corrupt.
    corrupt_files = {
        "empty.xlsx": b"",
        "text.xlsx": b"a,b",
        "cut.xlsx": files["plain.xlsx"][:900],
    }
    all_files = {**files, **corrupt_files, "copy.xlsx": files["plain.xlsx"]}
    return [
        (source, timestamp_at_hour(0), content) for source, content in all_files.items()
    ]


def _make_curation_tables(rng: random.Random) -> dict[str, list[tuple]]:
    master_entries = [
        ("ACME", "ACME CORP."),
        ("ACME", "ACME INC"),
        ("ACME", ""),
        ("ACME INC", "Acme Holdings "),
        ("Acme Holdings ", "ACME, INC."),
        ("NORTHWIND TRADERS", "NORTHWIND TRADERS"),
        ("NORTHWIND TRADER", "NORTHWIND TRADERS"),
        ("litware  labs", "LITWARE"),
        ("FABRIKAM INDUSTRIAL SUPPLY", None),
        ("NA", "NULL"),
        (None, "ORPHAN"),
        ("", ""),
        (None, None),
        (" ", " "),
        *[(f"LOOP {n}", f"LOOP {(n + 1) % 4}") for n in range(4)],
        ("INTO LOOP", "LOOP 2"),
        *[(f"CHAIN {n}", f"CHAIN {n + 1}") for n in range(9)],
    ]
    notes = [
        None,
        "",
        ' a, "b" ',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf\r",
        "#",
        '""',
    ]
    edited_names = [
        None,
        "",
        "ACME",
        "NA",
        "4100",
        "?",
        "UNKNOWN",
        "NORTHWIND TRADER",
        "INC",
    ]
    target_names = [None, "", "ACME INC", " padded ", 'a "b",\nc', "NORTHWIND TRADERS"]
    linked_names = [
        None,
        "",
        " ",
        "A",
        "B",
        "REFUNDED",
        "CANCELS",
        "TIED 1",
        "TIED 2",
        *NAME_VARIANTS,
    ]
    links = [(rng.choice(linked_names), rng.choice(linked_names)) for _ in range(70)]
    links += list(zip(NAME_VARIANTS, NAME_VARIANTS[1:], strict=False)) + [
        ("", ""),
        ("A", "A"),
    ]
    confidence_levels = [None, "HIGH", "high", "MEDIUM", "LOW"]
    return {
        "prior_master": [
            (3 * n, *entry, notes[n % len(notes)])
            for n, entry in enumerate(master_entries)
        ],
        "master_edits": [
            (
                edit_id,
                timestamp_at_hour(rng.randrange(3)),
                rng.choice(edited_names),
                rng.choice(target_names),
            )
            for edit_id in range(30)
        ],
        "name_links": [
            (
                index - 3,
                *pair,
                rng.choice(confidence_levels),
                rng.choice([None, None, True, False]),
            )
            for index, pair in enumerate(links + [pair[::-1] for pair in links[::4]])
        ],
    }
