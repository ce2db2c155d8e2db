"""Small input tables for tests. All users, titles and amounts are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reeltally.settings import shift_months
from reeltally.sources.schemas import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write one Parquet file. Timestamps may be ISO strings; short rows are padded with nulls."""
    columns = {}
    for index, (name, data_type) in enumerate(SCHEMAS[table].items()):
        values = [row[index] if index < len(row) else None for row in rows]
        if data_type == "timestamp_ntz":
            values = [
                at(value) if isinstance(value, str) else value for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, **rows: list[tuple]) -> Path:
    """Write all five input tables, leaving unspecified ones empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, rows.get(table, []))
    return folder


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_worked_example() -> dict[str, list[tuple]]:
    """Build an eleven-cohort dataset small enough to compute the 2024-11-10 report by hand."""
    sign_ups = {user_id: f"2024-0{user_id}-05" for user_id in range(1, 9)}
    sign_ups |= dict.fromkeys((9, 10), "2024-09-09")
    sign_ups |= dict.fromkeys((11, 12, 13), "2024-10-09")
    sign_ups |= dict.fromkeys((14, 15), "2024-11-09")
    partner_by_user = {10: 2, 12: 2, 13: 3}
    trials = [
        (user_id, day, 1, partner_by_user.get(user_id, 1))
        for user_id, day in sign_ups.items()
    ]
    charges = [
        (1, "2024-02-05", 0, 1),
        (1, "2024-07-05", 0, 1),  # last month within the horizon
        (1, "2024-08-05", 0, 1),  # first month beyond the horizon
        (9, "2024-10-09", 0, 1),
        (9, "2024-11-09", 0, 1),
        (11, "2024-11-09", 0, 1),
        (11, "2024-11-09", 0, 1),  # duplicate charge
        (99, "2024-11-09", 0, 1),  # unknown user
    ]
    return {
        "users": list(sign_ups.items()),
        "payments": [
            (payment_id, *row)
            for payment_id, row in enumerate(trials + charges, start=1)
        ],
        "commissions": [(1, 1, 100.0), (2, 2, 40.0), (3, 2, 70.0)],
        "titles": [
            (1, 60.0, "One", "drama"),
            (2, 120.0, "Two", "comedy"),
            (3, 90.0, "Three"),
        ],
        "activity": [
            (9, 3, "2024-09-16 00:00", "2024-09-16 00:30"),  # exactly at the cutoff
            (9, 1, "2024-10-09 10:00", "2024-10-09 10:30"),
            (11, 2, "2024-10-09 23:30", "2024-10-10 00:50"),
            (9, 1, "2024-11-09 10:00", "2024-11-09 12:00"),
            (
                9,
                2,
                "2024-11-09 12:00",
                "2024-11-09 12:30",
            ),  # makes mean completion 1.125, a rounding tie
            (11, 1, "2024-11-09 13:00", None),
            (14, 9, "2024-11-09 14:00", "2024-11-09 14:15"),  # unknown title
        ],
    }


def generate_messy_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate random tables full of edge cases: nulls, duplicates, ties, month ends and key skew."""
    rng = random.Random(seed)
    hot_user_id = 7
    user_ids = [-3, 0, 2**62, *range(1, 150)]
    months = [
        "2023-08",
        "2023-11",
        "2023-12",
        *(f"2024-{month:02}" for month in range(1, 12)),
    ]
    month_starts = [at(f"{month}-01") for month in months]
    offsets = [timedelta(days=offset) for offset in (0, 8, 8, 27, 29, 30)]
    days = [month_start + offset for month_start in month_starts for offset in offsets]
    days += [at("2024-09-09"), at("2024-10-09"), at("2024-11-09")] * 8
    # 02:30 on 2024-03-10 does not exist in the test session's time zone (DST gap).
    times = [
        timedelta(0),
        timedelta(hours=2.5),
        timedelta(hours=20),
        timedelta(1, 0, -1),
    ]
    delays = [timedelta(days=delay_days) for delay_days in (0, 0, 0, 0, -1, 1, 9, 40)]

    users = [(200, at("2024-12-02")), *[(11, at("2024-02-29"))] * 60]
    payments = []
    for user_id in user_ids + rng.sample(user_ids, 25) + [hot_user_id] * 80:
        start = rng.choice(days) + rng.choice(times)
        if user_id % 13 != 5 and (user_id != hot_user_id or rng.random() < 0.05):
            users.append((user_id, start + timedelta(days=rng.choice([0, 0, 0, 45]))))
        partner_id = rng.randint(1, 8)
        for month_offset in [
            0,
            *rng.sample([1, 1, 1, 2, 2, 3, 4, 7], rng.randint(0, 5)),
        ]:
            day = shift_months(start.date(), month_offset) + timedelta(
                days=rng.choice([0, 0, 0, 0, 2, 5])
            )
            paid_at = datetime.combine(day, start.time())
            trial_flag = rng.choice([int(month_offset == 0)] * 12 + [0, 1, 2, -1])
            payment_id = rng.choice(
                [rng.randint(1, 2000), 5 * 10**9 + rng.randint(1, 300), -4]
            )
            if paid_at < at("2024-12-05"):
                recorded_at = paid_at + rng.choice(delays)
                payments.append(
                    (payment_id, user_id, paid_at, trial_flag, partner_id, recorded_at)
                )

    watch_days = [at("2024-03-10"), at("2024-09-16"), at("2024-11-03"), *days[-45:]]
    watch_days += [at("2024-10-01") + timedelta(days=offset) for offset in range(20)]
    play_durations = [
        timedelta(minutes=minutes)
        for minutes in (0, -7, 10, 30, 30, 47.37, 60, 1440, 4000)
    ]
    devices = [
        "tv/4.3",
        " TV /1",
        "Приставка/2",
        "ПРИСТАВКА",
        "",
        "/9",
        "all",
        "\tweb",
        "x" * 3000,
    ]
    activity = []
    for _ in range(1200):
        user_id = rng.choice([hot_user_id, *rng.sample(user_ids, 2)])
        offset = rng.choice([*times, timedelta(minutes=30 * rng.randint(0, 6))])
        start = (
            rng.choice(watch_days)
            + offset
            + timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        )
        end = start + rng.choice(play_durations)
        title_id = rng.choice([1, rng.randint(1, 30), rng.randint(1, 30)])
        activity.append(
            (
                user_id,
                title_id,
                start,
                end,
                rng.choice(devices),
                end + rng.choice(delays),
            )
        )

    title_durations = [25.0, 47.5, 90.0, 90.0, 131.0, 0.0, -30.0, NAN, INFINITY]
    title_names = ["b", "B ", "Я", 'é, "x"', "", "～", "\U0001f37f"]
    genres = ["drama", " Drama", "МЕЛОДРАМА ", "comedy", "", " ", "unknown"]
    amounts = [100.0, 40.25, 77.0, 238.0, 0.0, -165.0, NAN, INFINITY, -INFINITY]
    tables = {
        "users": users,
        "payments": payments,
        "activity": activity,
        "commissions": [
            (commission_id, rng.randint(1, 7), rng.choice(amounts))
            for commission_id in range(20)
        ],
        "titles": [
            (
                title_id,
                rng.choice(title_durations),
                rng.choice(title_names),
                rng.choice(genres),
            )
            for title_id in [1, 1, 1, *range(1, 26), *range(1, 26, 3), 40, 41]
        ],
    }
    return {table: _corrupt_rows(rows, rng) for table, rows in tables.items()}


def _corrupt_rows(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Set random values to null, duplicate some rows, add an all-null row and shuffle."""
    rows = [
        tuple(None if rng.random() < 0.04 else value for value in row) for row in rows
    ]
    rows += [*rng.choices(rows, k=len(rows) // 10), (None,) * len(rows[0])]
    rng.shuffle(rows)
    return rows
