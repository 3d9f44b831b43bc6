"""Generators for small random billing tables made up mostly of edge cases.

All data is synthetic, including the names, the addresses and the malformed text. IDs come from
narrow ranges, so foreign keys collide, form cycles and dangle. Timestamps sit on rule boundaries.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.support import parse_ts

EDGE_CASE_TIMESTAMPS = [
    None,
    "1970-01-01 00:00:00",
    "2023-06-01 00:00:00",
    "2024-01-01 00:00:00",
    "2024-01-01 08:59:59",
    "2024-01-01 09:00:00",
    "2024-01-01 09:00:00.000001",
    "2024-01-07 23:59:59",
    "2024-01-31 00:00:00",
    "2024-03-10 02:30:00",
    "2024-03-31 02:30:00",
    "2024-04-29 23:59:58.999999",
    "2024-04-29 23:59:59",
    "2024-04-30 00:00:00",
    "2024-04-30 00:00:01",
    "2024-04-30 12:00:00.500000",
    "2024-04-30 23:59:58",
    "2024-04-30 23:59:59",
    "2024-05-03 00:00:00",
    "2024-05-30 23:59:59",
    "2024-05-31 00:00:00",
    "2024-12-31 00:00:00",
    "2024-12-31 23:59:59",
    "2099-12-31 23:59:59",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "plain",
    " padded ",
    'a "quoted", text',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "\n",
    "carriage\r\nreturn\r",
    "tab\there",
    "# not a comment",
    "<b>R&D</b> &amp;",
    "null",
    "Ёлка 📡",
    "﻿Ｆull width",
]
LEGAL_NAMES = [
    *EDGE_CASE_TEXTS,
    "ООО «Луч»",
    'ооо "ЛУЧ"',
    "ООО Лучи",
    "ООО Лук",
    "ООО Лчу",
    "ОО Луч",
    "ООО Луй",
    "А",
    "Б",
    "𐐷𐐸",
    "𐐷𐐹",
]
SERVICES = [None, "", "Internet", "Internet", "Internet", "internet", "TV & <radio>"]
ATTR_CODES = [
    *["END_DATE_OF_CONTRACT"] * 5,
    "SIGN_DATE",
    "REVIEW_DATE",
    "sign_date",
    None,
]
DISPLAY_VALUES = [
    None,
    "",
    " ",
    "30.04.2024",
    " 30.04.2024 ",
    "30.04.2024 23:59:59",
    "30.04.2024 24:00:00",
    "30.04.2024  00:00:00",
    "30.04.2024\n",
    "\t30.04.2024",
    "31.04.2024",
    "29.02.2023",
    "29.02.2024",
    "10.10.1582",
    "01.01.0000",
    "01.01.0001",
    "1.4.2024",
    "٣٠.04.2024",
    "until further notice",
]
GROUPS = [
    ("АО_Север", "north@example.org"),
    ("АО_Север", "North@Example.org "),
    ("КМ-Юг", "south@example.org, north@example.org"),
    ("КМ_", "GRP-1"),
    ("УРП\nx", "R&D <rd@example.org>"),
    ("УРП_Ё", "Ёж@example.org"),
    ("АО_Пусто", ""),
    ("КМ_Нет", None),
    ("АО", "bare@example.org"),
    ("AO_Latin", "latin@example.org"),
    (" км_пробел", "space@example.org"),
    ("ypп_", "mixed@example.org"),
    ("Тариф", "SEG-1"),
    (None, "nameless@example.org"),
]
CHANGE_OFFSET_MINUTES = [
    0,
    0,
    1,
    30,
    31,
    60,
    61,
    1440,
    1441,
    1470,
    2880,
    4400,
    43_200,
    44_000,
    98_970,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table that satisfy only the constraints the tables guarantee."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_fk(max_id: int, null_rate: float = 0.08) -> int | None:
        return None if rng.random() < null_rate else rng.randint(-1, max_id)

    def skewed_fk(max_id: int) -> int | None:
        return random_fk(max_id) if rng.random() < 0.4 else rng.randint(0, 1)

    def random_end_ts() -> str | None:
        return (
            pick(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.8
            else pick([None, "2024-04-30 00:00:00"])
        )

    def make_subscription(subscription_id: int) -> tuple:
        foreign_keys = (
            skewed_fk(30),
            skewed_fk(12),
            random_fk(60),
            random_fk(60, null_rate=0.7),
        )
        return (
            subscription_id,
            *foreign_keys,
            pick(EDGE_CASE_TEXTS),
            pick(SERVICES),
            pick(EDGE_CASE_TIMESTAMPS),
            random_end_ts(),
        )

    def make_change(change_id: int) -> tuple:
        changed_ts = parse_ts("2024-01-01 09:00:00") + timedelta(
            minutes=pick(CHANGE_OFFSET_MINUTES)
        )
        received_ts = changed_ts + timedelta(
            minutes=pick([0, 0, 1, 1440, 5000, 60_000])
        )
        return (
            change_id,
            pick("IIUUDDd"),
            changed_ts,
            received_ts,
            *make_subscription(rng.randint(250, 330)),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 6)
        rng.shuffle(rows)
        return rows

    tables_allowing_duplicates = {
        "customers": [(n, pick(LEGAL_NAMES), pick(EDGE_CASE_TEXTS)) for n in range(30)]
        + [(100 + n, name, None) for n, name in enumerate(LEGAL_NAMES)],
        "group_members": [
            (rng.randint(0, 32), random_fk(len(GROUPS))) for _ in range(50)
        ],
        "billing_docs": [
            (
                n,
                random_fk(60, null_rate=0.4),
                pick(EDGE_CASE_TEXTS),
                pick(EDGE_CASE_TEXTS),
                pick([1] * 8 + [2, None]),
                random_end_ts(),
            )
            for n in range(60)
        ],
        "doc_parties": [(rng.randint(0, 61), random_fk(33)) for _ in range(70)],
        "doc_attrs": [
            (rng.randint(0, 61), pick(ATTR_CODES), random_end_ts()) for _ in range(120)
        ],
        "device_owners": [(rng.randint(0, 14), skewed_fk(33)) for _ in range(35)],
        "device_addresses": [
            (
                rng.randint(0, 14),
                pick([1, 1, 1, 2, None]),
                pick([*"YYYYNy", "", None]),
                random_end_ts(),
            )
            for _ in range(70)
        ],
        "device_attrs": [
            (
                rng.randint(0, 14),
                pick([4849932501, 4849932601, 7]),
                random_end_ts(),
                pick(DISPLAY_VALUES),
            )
            for _ in range(90)
        ],
        "subscriptions": [make_subscription(n) for n in range(300)],
        "subscription_changes": [make_change(n) for n in range(200)],
    }
    return {
        "manager_groups": [(n, name, code) for n, (name, code) in enumerate(GROUPS)],
        "devices": [(n, pick(EDGE_CASE_TEXTS)) for n in range(12)],
        **{
            table: add_duplicates(rows)
            for table, rows in tables_allowing_duplicates.items()
        },
    }


def generate_changed_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate a later snapshot: a third of the IDs are updated or deleted, and one is inserted."""
    original = generate_edge_case_tables(seed)
    replacements = generate_edge_case_tables(seed + 100)
    return {
        table: [row for row in rows if row[0] % 3]
        + [row for row in replacements[table] if row[0] % 3 == 0 and row[0] % 4]
        + [(1000, *rows[0][1:])]
        for table, rows in original.items()
    }
