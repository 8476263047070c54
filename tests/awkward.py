"""Generate small random tables of edge cases: nulls, blanks, ties, boundary values and duplicates.

All names, addresses and malformed values are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

NOW = datetime(2021, 6, 1)

NAMES = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    "Zoë",
    "Жан",
    "🌱",
    "\uffee",
    'A "B", C',
    "a\\b\\",
    "two\nlines",
    "cr\r\nlf\r",
    "<b>&amp;</b>",
    "$1 {{firstname}}",
    "\ufeffmark",
    "tab\t",
    '"',
    "#hash",
    "nul\x00\x1f\u2028",
]
EMAILS = [
    None,
    "",
    " ",
    "none@example.org",
    "A0@example.org",
    " a1@example.org",
    "a2@example.org ",
    "É@example.org",
    "é@example.org",
    "🌱@example.org",
    "aa3@example.org",
    *(f"a{n}@example.org" for n in range(14)),
]
PHONES = [
    None,
    "",
    "n/a",
    "555-1234",
    "0000000000",
    "+1 (555) 000-0001",
    "５５５",
    "1 555 000 0002 ",
    *(f"555000000{n}" for n in range(8)),
]
HUBS = ["north", "North", "south, east", "río/1", "", "idle", "gone"]
LINES = [None, "", "line1", "LINE2", "line12", "overflow"]
DAYS = [
    None,
    date(1582, 10, 10),
    date(2020, 9, 27),
    *(date(2020, 10, day) for day in (2, 5, 6, 9, 11, 13, 16, 18, 19, 20, 23)),
]
LOAD_TIMES = [
    datetime(2020, 10, 3),
    datetime(2020, 10, 9, 23, 59, 59),
    datetime(2020, 10, 10),
    datetime(2020, 10, 20),
    datetime(2020, 11, 1, 1, 30),
]
QUESTIONS = [
    None,
    "",
    " Opening ",
    "opening",
    "opening",
    "notes",
    "candidate_scale",
    "candidate_scale",
    "CANDIDATE SCALE",
    "candidate_scale_checkbox_value_9",
    "candidate_scale_checkbox_value_10",
    "ballot_ready",
    "ballot\nready",
    "BALLOT_READY",
    "IF_YES_TO_VT_3_FRIENDS🌱NAMES",
    "final_rating",
    "Final Rating",
]
ANSWERS = [
    None,
    "",
    " ",
    "2",
    "3",
    "03",
    " 4 ",
    "5",
    "5\n",
    "\t5",
    "5.5",
    "+5",
    "6",
    "7",
    "9",
    "10",
    "11",
    "0",
    "0000000000007",
    "999999999",
    "9999999999",
    "not_voting",
    "not voting",
    "Already_Voted",
    "already_voted",
    "ineligible",
    "complete",
    "unregistered_nc",
    "unregistered_tx",
    "Wrong Number",
    "Talking to Correct Person",
    "talking TO correct person",
    "TALKING",
    "removed",
    "REFUSED\nwrong",
    "Deceased",
    "disconnected",
    "spanish",
]
JOIN_TIMES = [
    None,
    "",
    "last spring",
    "2021-05-01 00:00:00",
    "2021-05-01 00:00:00.900",
    "2021-05-01 00:00:01",
    "2021-03-14 02:30:00",
    "2021-05-20 10:00:00-05:00",
    "2021-02-30 10:00:00",
    "2020-02-29 23:59:59",
    "2021-05-20T10:00:00",
    "2021-05-20",
    " 2021-05-20 10:00:00",
    "2021-05-20 24:00:00",
    "2021-05-20 23:59:60",
    "2021-5-2 10:00:00",
    "2022-01-01 00:00:00",
    "1500-01-01 00:00:00",
]
SYNC_MARKS = [
    None,
    "",
    "pending",
    "12/31/2020 00:00:00",
    "01/14/2021 00:00:00",
    "01/28/2021 00:00:01",
    "03/14/2021 02:30:00",
    "05/01/2021 00:00:00",
    "5/2/2021 00:00:00",
    "02/30/2021 00:00:00",
    "05/03/2021 00:00:00 ",
    "05/04/2021 00:00:00\n",
    "13/40/2021 06:00:00",
]
# Timestamps at and around every threshold, in the far past and future, and in New York's DST gap.
TIMESTAMPS = [
    None,
    datetime(2021, 3, 14, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(900, 1, 1),
    datetime(9000, 12, 31, 23, 59, 59, 999_999),
    *(
        NOW - timedelta(days=days, seconds=seconds)
        for days in (-4, 1, 7, 31, 59, 60, 61, 92, 120, 200, 400)
        for seconds in (-0.5, 0, 0.5)
    ),
]
LAYOUTS = [
    ["First Name", "Last Name", "Email", "Phone", "synced date"],
    ["Phone", "Name (first)", "Email", "Backup Email", None, ""],
    ["First and Last Name", "Email or Phone"],
    ["EMAIL", "name\nfirst", "Last synced date", "email"],
    ["Name", "Mobile"],
    ["E-mail", "First Name"],
    ["Email Address", "Phone"],
    [" LAST NAME ", "Home phone", "Email\n", "Cell phone"],
    [],
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all twelve input tables, enforcing only the invariants that the jobs rely on."""
    rng = random.Random(seed)
    return {**_dialer_tables(rng), **_hub_tables(rng), **_sheet_tables(rng)}


def _sample_rows(rng: random.Random, count: int, *pools) -> list[tuple]:
    """Sample ``count`` rows with one value from each pool, then append duplicates of the first 10%."""
    rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
    return rows + rows[: count // 10]


def _random_row_numbers(rng: random.Random, count: int) -> list[int]:
    return [*rng.sample(range(4, 4 * count), count), 2**40 + rng.randrange(9)]


def _dialer_tables(rng: random.Random) -> dict[str, list]:
    voter_ids = [
        None,
        "",
        "MI-1",
        "TX-2",
        "mi-az",
        *(f"{s}-{n}" for s in ("mi", "az", "tx") for n in range(6)),
    ]
    results = [
        None,
        "",
        "No Contact",
        "no contact",
        "No Contact ",
        "Talked to Correct Person",
    ]
    voter_ids += [f"wi-{n}" for n in range(40)]
    phones = [*PHONES, *PHONES, *(f"555200{n:04d}" for n in range(50))]
    logins = [None, "", "ann", "Ann", "bo"]
    counts = [None, 0, 1, 7]
    minutes = [None, 0.0, 0.25, 12.5, 900.0] * 8 + [float("nan"), float("inf"), -1.0]
    return {
        "call_results": _sample_rows(
            rng,
            260,
            range(-5, 220),
            phones,
            voter_ids,
            DAYS,
            LINES,
            logins,
            results,
            LOAD_TIMES,
        ),
        "script_results": _sample_rows(
            rng, 1500, range(20, 240), QUESTIONS, ANSWERS, LOAD_TIMES
        ),
        "caller_sessions": _sample_rows(
            rng, 200, EMAILS, NAMES, DAYS[:7], LINES[:3], minutes, *[counts] * 3
        ),
    }


def _hub_tables(rng: random.Random) -> dict[str, list]:
    hub_emails = [
        "n_1@hubs.example",
        "N_1@hubs.example",
        "s@hubs.example",
        "r@hubs.example",
        "",
        None,
    ]
    creator_emails = [
        *hub_emails,
        *hub_emails[:4],
        "nx1@hubs.example",
        " s@hubs.example",
    ]
    cell_values = [
        None,
        "",
        "#REF!",
        "1",
        "2",
        "-3",
        " 4",
        "1234567890",
        "2021-05-31",
        "2021-02-30",
    ]
    statuses = [None, "", "HOT LEAD", "Active Member", "Never got involved"]
    roster_pools = [
        NAMES,
        NAMES,
        EMAILS,
        PHONES,
        JOIN_TIMES,
        *[cell_values] * 6,
        statuses,
    ]
    emails = [*EMAILS, *EMAILS, *(f"b{n}@example.org" for n in range(40))]
    participations = _sample_rows(
        rng,
        500,
        range(330),
        TIMESTAMPS,
        [None, 1, 2],
        NAMES,
        NAMES,
        emails,
        PHONES,
        [None, "REGISTERED", "CONFIRMED", "CANCELLED"],
        [None, 1, 2, 3],
        [None, *range(18)],
        [None, True, False],
        TIMESTAMPS + [None] * 5,
        [NOW - timedelta(hours=h) for h in (-1, 24, 47, 48, 99)],
    )
    tied_versions = [
        (*row[:5], rng.choice(EMAILS), *row[6:]) for row in participations[:60]
    ]
    return {
        "hubs": list(zip(HUBS, hub_emails)),
        "hub_events": _sample_rows(rng, 24, range(16), NAMES, creator_emails),
        "participations": participations + tied_versions,
        "roster": [
            (hub, row_seq, *map(rng.choice, roster_pools))
            for hub in HUBS[1:]
            for row_seq in [*rng.sample([0, 1, 2, 3], 3), *_random_row_numbers(rng, 25)]
        ],
        "sync_control": [
            *_sample_rows(rng, 30, HUBS[:3] + HUBS[5:], SYNC_MARKS),
            ("", "pending"),
            ("idle", "07/01/2021 00:00:00"),
        ],
    }


def _sheet_tables(rng: random.Random) -> dict[str, list]:
    emails = [
        *EMAILS,
        *(f"c{n}@example.org" for n in range(150)),
        *["", "", "none@example.org"] * 15,
    ]
    phones = [
        *PHONES,
        *(f"555100{n:04d}" for n in range(200)),
        *[None, None, "0000000000"] * 15,
    ]

    def sample_cell(header: str | None) -> str | None:
        pools = {
            "mail": emails,
            "phone": phones,
            "synced": [None, "", "", "", " ", "01/02/2021"],
        }
        return rng.choice(
            next(
                (
                    pool
                    for keyword, pool in pools.items()
                    if keyword in (header or "").lower()
                ),
                NAMES,
            )
        )

    worksheets = [
        (f"s{n}", title) for n in range(10) for title in ("Form Responses", "día 1/2")
    ]
    sheet_rows = []
    for index, sheet in enumerate(worksheets):
        headers = LAYOUTS[index % len(LAYOUTS)]
        if index != 10:
            sheet_rows.append((*sheet, 1, headers, rng.choice(TIMESTAMPS)))
        for row_seq in [0, *_random_row_numbers(rng, 25)] if index != 12 else []:
            width = rng.choice([0, 1, *[len(headers)] * 6, len(headers) + 2])
            cells = [sample_cell(header) for header in [*headers, None, None][:width]]
            sheet_rows.append((*sheet, row_seq, cells, rng.choice(TIMESTAMPS)))

    registered_sheets = [
        *worksheets[:-1],
        *worksheets[:3],
        (None, None),
        ("s1", None),
        ("s1", "DÍA 1/2"),
        ("lost", "x"),
    ]
    texts = [
        None,
        "",
        " ",
        "Hi ",
        "{{first",
        "name}}",
        "{{firstname}}",
        "{{FirstName}}",
        *NAMES,
    ]
    links = [
        None,
        None,
        "",
        "https://a.example/?x=1&y=2",
        "https://a.example/?x=1&y=2",
        '"b"',
    ]
    return {
        "sheet_rows": sheet_rows,
        "source_registry": [
            (seq, *sheet, "old")
            for seq, sheet in zip(
                rng.sample(range(-3, 90), len(registered_sheets)), registered_sheets
            )
        ],
        "master_contacts": [
            (row_seq, *map(rng.choice, (NAMES, NAMES, emails, phones)))
            for row_seq in [1, 2, 3, *_random_row_numbers(rng, 110)]
        ],
        "template_runs": [
            (f"s{form}", paragraph, pos, rng.choice(texts), rng.choice(links))
            for form in (0, 1, 2, 3, 5, 6, 7, 12)
            for paragraph in rng.sample(range(-1, 9), 4)
            for pos in rng.sample(range(-40_000, 40_000), rng.choice([1, 2, 12]))
        ],
    }
