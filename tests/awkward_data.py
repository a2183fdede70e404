"""A small synthetic dataset covering the edge cases that the sources can contain.

Values are sampled from short lists to produce duplicate keys, ties and frequent nulls. The
malformed JSON and misspelled names are deliberate.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import make_arrow_table, write_parquet_file

COMPANIES = [f"{i:09d}" for i in range(1, 25)]
OWNERS = [*COMPANIES[:12], "", None]
CALL_SIGNS = [f"LA{i}" for i in range(16)] + ["la1", " LA2", "LA-3", "", "--", None]
VESSEL_NAMES = [
    "HAVØRN",
    "Havørn ",
    "HAVORN",
    "SJØBRIS",
    "SJØBRISEN",
    "Å",
    "Å",
    "",
    " ",
    "🐟 FISK",
    "ＦISK",
    None,
]
SPECIES = ["Torsk", "TORSK", " torsk", "Sei", "Ål", "Ål", "", " ", None]
GEARS = ["Garn", "Trål", "Øvrig", "", None]
SNAPSHOT_DATES = [
    date(2021, 1, 1),
    date(2023, 1, 1),
    date(2024, 3, 1),
    date(2026, 2, 27),
    date(2026, 2, 28),
]
LEDGER_FILE_DATES = [date(2026, 2, 28) - timedelta(2 * offset) for offset in range(70)]
EVENT_SOURCES = [
    "fiskeridir_vessel",
    "roller",
    "enheter",
    "kunngjoring",
    "doffin",
    "Roller",
    "kunngjoring ",
    None,
]

MALFORMED_DOCUMENTS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"roller": [',
    '{"roller": 5}',
    "{'roller': []}",
    '"text"',
]
AMOUNTS = [
    100,
    100,
    2500,
    0,
    -40,
    12.5,
    -12.5,
    2.5e7,
    "300",
    "12.4",
    "ukjent",
    "",
    None,
    True,
    [5],
]
CREDITOR_IDS = ["984851006", 816521432, "700000001", "700000002", "700000003", "", None]
CREDITOR_NAMES = ["Kystbank", "Kystbank ", "Øybank", "aDnBo Finans", "", None]


def _generate_register(rng: random.Random) -> list[dict]:
    choices = {
        "orgnr": OWNERS,
        "name": VESSEL_NAMES,
        "radio_call_sign": CALL_SIGNS,
        "municipality_code": ["0001", "0002", None],
        "length": [0.0, 9.5, 14.0, 30.0, None],
        "build_year": [0, 1980, 1999, 2022, 2030, None],
        "rebuild_year": [2010, None],
        "engine_power_kw": [0.0, 100.0, 450.5, None],
        "tonnage_gt": [12.0, 300.0, None],
    }
    rows = []
    for vessel_id in range(1, 31):
        vessel = {name: rng.choice(options) for name, options in choices.items()}
        for day in SNAPSHOT_DATES:
            vessel = {
                name: rng.choice(choices[name]) if rng.random() < 0.12 else value
                for name, value in vessel.items()
            }
            if rng.random() < 0.85:
                rows.append({"vessel_id": vessel_id, "snapshot_date": day, **vessel})
    return rows


def _generate_landings(rng: random.Random, register: list[dict]) -> list[dict]:
    rows = []
    for _ in range(1500):
        vessel = rng.choice(register)
        year = rng.choice([2019, 2020, 2022, 2023, 2023, 2024, 2024, 2025, 2025, 2026])
        day = date(year, 1, 1) + timedelta(
            rng.choice([0, 29, 30, 59, 63, 64, 180, 181, 300, 334, 364, 365, 384])
        )
        rows.append(
            {
                "fartoy_id": rng.choice(
                    [str(vessel["vessel_id"])] * 20
                    + ["01", " ", "", "x", None, None, None]
                ),
                "fangstar": rng.choice(
                    [str(year)] * 20
                    + [f" {year} ", f"{year}\n", f"0{year}", "2021", "", None]
                ),
                "radiokallesignal_seddel": rng.choice(
                    [vessel["radio_call_sign"]] * 60 + CALL_SIGNS + ["l a 9", "GONE"]
                ),
                "fartoynavn": rng.choice(
                    [*VESSEL_NAMES, "HAVØRNEN", "SJØBIRS", "HELT ANNET"]
                ),
                "lengdegruppe": rng.choice(["Under 11 m", "11-15 m", None]),
                "redskap_hovedgruppe": rng.choice(GEARS),
                "rundvekt": rng.choice(
                    [50.0, 50.0, 100.0, 49.5, 1150.0, 20000.0, 0.0, -250.0, None]
                ),
                "fangstverdi": rng.choice(
                    [500.0, 1500.0, 2499.0, 90000.0, 0.0, -900.0, None]
                ),
                "siste_fangstdato": rng.choice([day] * 15 + [None]),
                "art": rng.choice([*SPECIES, f"Sjelden {rng.randrange(100)}"]),
                "besetning": rng.choice([0, 2, 5, None]),
                "bruttotonnasje_annen": rng.choice([4.0, 80.5, None]),
                "file_year": year + rng.choice([0, 0, 0, 1]),
            }
        )
    return rows + rng.choices(rows[:40], k=120)


def _generate_lien_document(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(MALFORMED_DOCUMENTS)
    roles = []
    for _ in range(rng.randrange(4)):
        holder = {
            "navn": rng.choice(CREDITOR_NAMES),
            "organisasjonsnummer": rng.choice(CREDITOR_IDS),
        }
        role = {
            "rollegruppetype": rng.choice(
                ["rollegruppe.rett"] * 6 + ["rollegruppe.plikt", None]
            ),
            "rolleinnehaver": rng.choice([holder] * 12 + ["ukjent"]),
        }
        roles.append(rng.choice([role] * 12 + [None, 3]))
    claim = rng.choice(
        [{"belop": [{"belop": rng.choice(AMOUNTS)}, {"belop": 9}]}] * 8
        + [{"belop": []}, None, 4]
    )
    text = json.dumps(
        {"krav": claim, "roller": roles, "merknad": 'sa "}]"'},
        ensure_ascii=rng.random() < 0.5,
    )
    return rng.choice(
        [text] * 15 + [f" {text}\n", text[:-1], text + " rest", text + text]
    )


def _generate_liens(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(220):
        document_number = rng.randrange(92)
        debtor = COMPANIES[document_number // 4 + (rng.random() < 0.12)]
        rows.append(
            {
                "orgnr": rng.choice([debtor] * 30 + ["", None]),
                "dokumentnummer": rng.choice([f"D{document_number}"] * 20 + [None]),
                "full_json": _generate_lien_document(rng),
                "snapshot_date": rng.choice(
                    [*SNAPSHOT_DATES[2:], date(2026, 3, 5), None]
                ),
            }
        )
    return rows + rows[:15]


def _generate_accounts(rng: random.Random) -> list[dict]:
    amount_cols = [
        "totaleinntekter",
        "sumdriftskostnader",
        "driftsresultat",
        "arsresultat",
        "sumeiendeler",
        "sumek",
    ]
    rows = [
        {
            "offentlignr": rng.choice(
                [*map(float, COMPANIES), 2.5, 3.5, 1234567891.0, None]
            ),
            "regnskapsar": rng.choice(
                [2019, 2020, 2021, 2022, 2023, 2024, 2024, 2025, None]
            ),
            "regnskapstypekode": rng.choice(["R"] * 12 + ["K", "r", "R ", None]),
            **{
                name: rng.choice(
                    [0.0, 1.0, 1500.0, 4000.0, 5500.0, -1500.0, -700.0, None]
                )
                for name in amount_cols
            },
        }
        for _ in range(420)
    ]
    return rows + rows[:20]


def _generate_timestamp(rng: random.Random, day: date) -> datetime | None:
    midnight = datetime(day.year, day.month, day.day) - timedelta(
        rng.choice([0, 0, 1, 3, 14, 60, 61, 400, -2])
    )
    return rng.choice(
        [midnight] * 4
        + [midnight + timedelta(microseconds=1), midnight + timedelta(hours=2.5), None]
    )


def _generate_ledger(rng: random.Random) -> list[dict]:
    rows = [
        {
            "orgnr": rng.choice(OWNERS + OWNERS[:1] * 6),
            "data_source": rng.choice(EVENT_SOURCES),
            "summary": rng.choice(["a", "b", "Å", "Ｚ", "🐟", "", None]),
            "valid_time": _generate_timestamp(rng, day),
            "file_date": day,
        }
        for day in LEDGER_FILE_DATES * 7
    ]
    return (
        rows
        + [row | {"file_date": rng.choice(LEDGER_FILE_DATES)} for row in rows[:90]]
        + rows[:30]
    )


def write_edge_case_sources(output_dir: Path, seed: int) -> None:
    """Write ``<source>.parquet`` for all eight sources."""
    rng = random.Random(seed)
    register = _generate_register(rng)
    tables = {
        "fartoy": register,
        "fangstdata": _generate_landings(rng, register),
        "losore": _generate_liens(rng),
        "finstat": _generate_accounts(rng),
        "ledger": _generate_ledger(rng),
        "ais_stats": [
            {
                "orgnr": orgnr,
                "ais_days": rng.choice([0, 7, 211, None]),
                "ais_last_seen": _generate_timestamp(rng, SNAPSHOT_DATES[-1]),
            }
            for orgnr in OWNERS[2:-1]
        ],
        "ais_live": [
            {
                "mmsi": mmsi,
                "latitude": rng.choice([60.2, 60.9, -0.5, 90.0, 91.0, None]),
                "longitude": rng.choice([4.5, 4.5, -180.0, 181.0]),
                "sog": rng.choice([0.0, 8.5, -1.0, 102.3, None]),
                "nav_status": rng.choice([0, 7, None]),
                "captured_at": _generate_timestamp(rng, SNAPSHOT_DATES[-1]),
            }
            for mmsi in range(25)
        ],
        "nsr": [
            {
                "mmsino": rng.choice([*range(30), None]),
                "callsign": rng.choice(CALL_SIGNS),
                "file_date": day,
            }
            for day, n_rows in zip(LEDGER_FILE_DATES, [3, 8, 5, 5, 9, 5, 7, 1])
            for _ in range(n_rows)
        ],
    }
    for source, rows in tables.items():
        write_parquet_file(
            output_dir / f"{source}.parquet", make_arrow_table(source, rows)
        )
