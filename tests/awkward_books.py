"""Small input tables in which nearly every row is an edge case.

All names, paths and malformed values are synthetic. Values are sampled from short lists
so that ties, duplicates and nulls occur in every combination.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

DESCRIPTIONS = [
    None,
    "",
    " ",
    "of the",
    "The Velmo Bakeries #12",
    "VELMO BAKERY 12",
    "velmo baker",
    "MONTHLY FEE",
    "monthly fees",
    ' Joe\'s "Diner", Inc ',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn\r\nand more\r",
    "#hash first",
    "İSTANBUL ΟΔΟΣ Straße",
    "cafe\u0301 café x² ٣",
    "\U0001f600 smile ～",
    "～ wave",
    "12345",
    "dying skies generalizations " * 450,
]
DAYS = [
    None,
    date(1969, 12, 30),
    *(date(2024, month, day) for month in range(1, 6) for day in (1, 3, 6)),
]
AMOUNTS = [
    None,
    *map(Decimal, "0.00 -0.50 -4.75 -4.10 -5.00 12.30 1204.50 -90000.01".split()),
]

GOOD_DATE_TEXTS = [
    None,
    "",
    "  ",
    "2024-1-5",
    " 2024-01-05 ",
    "2024-02-29",
    "2024-12-31",
    "1999-06-30",
]
GOOD_DATE_TEXTS += ["2024-10-02", "2024-10-01", "0001-01-01"]
BAD_DATE_TEXTS = [
    "2023-02-29",
    "0000-01-01",
    "24-01-05",
    "2024-01-05\n",
    "\t2024-01-05",
    "2024-01-05T1",
]
GOOD_AMOUNT_TEXTS = [
    None,
    "",
    " ",
    "1,200.00",
    "1200",
    " +7.5 ",
    "-0.00",
    "-7.05",
    "0,001",
    "123,456,789",
]
BAD_AMOUNT_TEXTS = [
    "12,50",
    "4.999",
    "1e3",
    ".5",
    "5.",
    "- 5",
    "٣",
    "1" * 17,
    "12,345,678,901,234,567",
]
ACCOUNT_NAMES = [
    None,
    "",
    "Savings",
    "savings",
    "Savings ",
    'Card, "gold"',
    *map("Plan {}".format, range(40)),
]

DATE_FORMATS = [
    "%m/%d/%Y",
    "%Y%m%d",
    "%d-%b-%y",
    "%b %d, %Y",
    "(%d)[%m]$%Y.",
    "%d%b%Y",
    "%y!%m%d",
]
BROKEN_SIDECARS = [
    '{"columns": [{"name": "Date", "source": "When"',
    '{"columns": [{"name": "Date", "source": 7}]}',
    '{"columns": [{"name": "Date"}]}',
    '{"columns": [null]}',
    '{"columns": ["Date"]}',
    '{"columns": {"name": "Date", "source": "When"}}',
    '{"columns": []} trailing',
    '[{"columns": []}]',
    "{'columns': []}",
    "{}",
    "",
    *(
        json.dumps(
            {"columns": [{"name": "Date", "source": "Date", "format": date_format}]}
        )
        for date_format in (
            "%Y-%m",
            "%Y-%m-%d %H",
            "%Y%y%m%d",
            "%Y-%m-%d%",
            "%Y-%m-%d%%",
            "",
            5,
        )
    ),
]
FOLDERS = [
    "",
    "home/",
    "home/a b/",
    "home/{x}+%_/",
    "home/.hid/",
    "home/é[1]/",
    "/home/b/",
]
PATTERNS = """
    * */* */*/* /*/*/* home/** home/*/*.csv home/.*/* home/.* home/{x}+%_/* HOME/* *s*1*.*v*
    home/é[[]1]/* home/é[1]/* home/[!a]*/s?.* home/*/s[0-3]* home/s[3-0]* home/*/s[!3-0]*.*t
    home/*/[]s]* home/*/[^s]* home/*/[s-]* home/[
""".split() + ["home?a b/*", "home[/]a b/*", ""]


def build_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        **_histories(rng),
        **_exports(rng),
        **_statements(rng),
        "stop_words": [(word,) for word in ("the", "of", "s", "and", "don't")],
    }


def _positions(rng: random.Random, count: int) -> list[int]:
    """Generate unique, sometimes negative positions with both small and very large gaps."""
    scales = (3, 20_000, 1 << 34)
    return list(
        dict.fromkeys(
            rng.randrange(-scale, 40 * scale) for scale in rng.choices(scales, k=count)
        )
    )


def _histories(rng: random.Random) -> dict[str, list[tuple]]:
    paths = [f"/books/history/ledger {n}.csv" for n in range(14)]
    paths += ["/books/ledger 1.csv", "/ledger 2", "/books/history/é%+.csv.csv"]
    path_templates = [
        "{}",
        " {}\t",
        "\u00a0{}\r",
        "../..{}",
        "/.././/{}/",
        "x/../../../..{}/.",
        "\u2003{}\x85",
    ]
    lines = [
        rng.choice(path_templates).format(path) for path in rng.choices(paths, k=30)
    ]
    lines += [
        "",
        " \t\u00a0",
        "ledger 3.csv",
        "./LEDGER 3.csv",
        "absent.csv",
        "/",
        "..",
    ]
    rows = []
    for file_id in range(2, len(paths) + 2):
        names = rng.sample(ACCOUNT_NAMES, 2) + rng.sample(ACCOUNT_NAMES[:12], 1)
        dates = rng.sample(GOOD_DATE_TEXTS, 3) * 3 + [rng.choice(BAD_DATE_TEXTS)]
        for row_no in _positions(rng, rng.choice([1, 2, 25])):
            amount = rng.choice(GOOD_AMOUNT_TEXTS * 3 + BAD_AMOUNT_TEXTS)
            arrived_at = datetime(2024, 12, 1) + timedelta(
                microseconds=rng.choice([-1, 0, 10**12, -5 * 10**12])
            )
            rows.append(
                (
                    file_id,
                    row_no,
                    rng.choice(dates),
                    amount,
                    rng.choice(names),
                    arrived_at,
                )
            )
    account_types = [None, "", "cash", "Cash", "loan", "\U0001f600", "～"]
    return {
        "manifest_lines": list(zip(_positions(rng, 60), lines)),
        "balance_files": list(enumerate(paths)),
        "balance_rows": rows,
        "account_categories": [
            (rng.choice(ACCOUNT_NAMES[:25]), rng.choice(account_types))
            for _ in range(30)
        ],
    }


def _exports(rng: random.Random) -> dict[str, list[tuple]]:
    def build_sidecar(*entries: tuple) -> str:
        return json.dumps(
            {"columns": [dict(zip(("name", "source", "format"), e)) for e in entries]}
        )

    def format_csv_field(text: str | None) -> str:
        text = text or ""
        needs_quotes = any(char in text for char in ',"\r\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    # Each layout is (sidecar JSON, date format, header as (column name, value index) pairs).
    default_header = [("Date", 0), ("Amount", 1), ("Description", 2)]
    layouts = [
        (
            build_sidecar(("Date", "When", date_format), ("Description", 'Memo, "x"')),
            date_format,
            [('Memo, "x"', 2), ("When", 0), default_header[1]],
        )
        for date_format in DATE_FORMATS
    ]
    swap_sidecar = build_sidecar(
        ("T", "Date"),
        ("Date", "Amount", "%d.%m.%Y"),
        ("Amount", "T"),
        ("Date", "Absent"),
    )
    layouts += [
        (swap_sidecar, "%Y-%m-%d", [("Date", 1), ("Amount", 0), default_header[2]]),
        (
            build_sidecar(("Description", "Payee")),
            "%Y-%m-%d",
            [("Description", 3), *default_header[:2], ("Payee", 2)],
        ),
        (build_sidecar(), "%Y-%m-%d", [("Amount", 3), *default_header]),
        (
            build_sidecar(("Z", "Note")),
            "%Y-%m-%d",
            [("Note", 3), *default_header, ("a,b", 2), ("", 3)],
        ),
        (build_sidecar(("Memo", "Description")), "%Y-%m-%d", default_header),
        (build_sidecar(), "%Y-%m-%d", [("date", 0), (" Amount", 1), default_header[2]]),
    ]
    valid_sidecar_count = len(layouts)
    layouts += [(text, "%Y-%m-%d", default_header) for text in BROKEN_SIDECARS]

    files = []
    lines = [(999, 1, "a line of no export")]
    for file_id, layout_id in enumerate(
        [*range(len(layouts)), *rng.choices(range(valid_sidecar_count), k=45)]
    ):
        _, date_format, header = layouts[layout_id]
        header_text = rng.choice(["", "\ufeff"]) + ",".join(
            format_csv_field(name) for name, _ in header
        )
        if rng.random() < 0.1:
            header_text = rng.choice([None, "", "\ufeff", 'Date,"Amount'])
        sidecar_ids = rng.choice(
            [(layout_id, None), (None, layout_id), (layout_id, 0)] * 6
            + [(None, None), (500, layout_id)]
        )
        received_at = datetime(2024, 6, rng.randint(1, 3))
        files.append(
            (
                file_id,
                f"{file_id}.csv",
                f"ledger {rng.randrange(24)}",
                *sidecar_ids,
                header_text,
                received_at,
            )
        )
        for line_no in _positions(rng, rng.choice([0, 3, 12])):
            day = rng.choice(DAYS[:6])
            amount = rng.choice(AMOUNTS[::2])
            formatters = [str.upper, str.lower, " {} ".format]
            date_text = day and rng.choice(formatters)(day.strftime(date_format))
            values = [
                date_text,
                amount and f"{amount:,}",
                rng.choice(DESCRIPTIONS[:3] * 9 + DESCRIPTIONS),
                "x",
            ]
            text = ",".join(format_csv_field(values[index]) for _, index in header)
            corrupt_lines = [
                "",
                " ",
                text + ",",
                text + '"',
                f"1{text}",
                text.replace(".", ".00"),
                f"{text}\n",
            ]
            lines.append(
                (
                    file_id,
                    line_no,
                    rng.choice(corrupt_lines) if rng.random() < 0.06 else text,
                )
            )
    return {
        "sidecars": [(index, layout[0]) for index, layout in enumerate(layouts)],
        "export_files": files,
        "export_lines": lines,
    }


def _statements(rng: random.Random) -> dict[str, list[tuple]]:
    fees = [(day, Decimal("-5.00"), "MONTHLY FEE") for day in DAYS]
    history = [
        (rng.choice(DAYS), rng.choice(AMOUNTS), rng.choice(DESCRIPTIONS))
        for _ in range(70)
    ]
    edge_case_floats = [
        math.nan,
        math.inf,
        -math.inf,
        2.0**63,
        -(2.0**63),
        4.999,
        -0.0,
        1e-9,
    ]

    def sample_transactions() -> list[tuple]:
        start = rng.randrange(0, 60, 4)
        rows = history[start : start + rng.choice([0, 1, 8, 12, 30])]
        return rows + rows[:2] + rng.choice([[], [], fees[:3], rng.sample(fees, 9)])

    ledger_names = [
        "ostrevan-operating",
        "",
        " é%20/x ",
        *map("ledger {}".format, range(10)),
    ]
    ledger_rows = [
        (name, row_no, *row)
        for name in ledger_names
        for row_no, row in zip(_positions(rng, 60), sample_transactions())
    ]
    files, rows = [], []
    for file_id in range(70):
        extension = rng.choice(
            ["csv", "parquet", "feather", "avro"] * 8 + ["CSV", "csv\n", "csv.bak"]
        )
        path = f"{rng.choice(FOLDERS)}{rng.choice(['s', 's', 's', '.s'])}{file_id}.{extension}"
        valid_header = ["Amount", None, "Date", "Description", "Date"]
        headers = [valid_header] * 25 + [[], ["date", None, "Amount"]]
        if file_id:
            files.append((file_id, path, rng.choice(headers)))
        should_perturb = rng.random() < 0.2
        for row_no, (day, amount, text) in zip(
            _positions(rng, 60), sample_transactions()
        ):
            float_amount = None if amount is None else float(amount)
            if should_perturb:
                float_amount = rng.choice([float_amount] * 20 + edge_case_floats)
                text = text and text[:5]
            rows.append(
                (
                    file_id,
                    row_no,
                    day,
                    float_amount,
                    text,
                    rng.choice([None, "fees", "food"]),
                )
            )
    probes = [path for _, path, _ in files] + ["absent.csv"]
    searches = [
        (rng.choice(probes), pattern)
        for pattern in PATTERNS * 2 + rng.sample(probes, 8)
    ]
    return {
        "ledger_rows": ledger_rows,
        "statement_files": files,
        "statement_rows": rows,
        "overlap_searches": [
            (n, *search) for n, search in enumerate(searches + searches[:4])
        ],
    }
