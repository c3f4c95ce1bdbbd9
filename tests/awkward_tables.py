"""Small synthetic test tables with a high density of edge cases.

Timestamps fall on midnights, DST transitions and report run start times. One name, firm and
partnership are hot keys, with bursts of snapshots over a few hours. Ties, nulls and duplicates are
frequent, and some response bodies and files are deliberately corrupted.
"""

import json
import random
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa

from tallyhouse.schemas import REPORT_SOURCES
from tests.rows import utc_ts, to_parquet_bytes

HOT_KEY = "Sin nombre"
NAMES = [
    *(
        "",
        " ",
        "NULL",
        "007",
        "=1+1",
        "#x\ty",
        ' a "q", b ',
        "c:\\",
        "one\r\ntwo",
        "cr\rlf\n",
    ),
    *("Café Sol", "Cafe\u0301 Sol", "CAFÉ  SOL ", "\uff21", "\U0001f33f", None),
]
SOURCES = [*REPORT_SOURCES, "Invoicing_Inbox_New", "date", "a.b`c", "", None]
COUNTS = [None, -3, 0, 0, 0, 1, 1, 2, 5, 19, 20, 49, 50, 99, 100, 101, 2**32 + 1]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(hours=1, minutes=30),
    timedelta(hours=7),
    timedelta(hours=7, microseconds=1),
    timedelta(hours=12),
    timedelta(hours=22),
    timedelta(hours=23),
    timedelta(days=1, microseconds=-1),
]
BAD_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        "{}",
        "<html></html>",
        '{"partnerships": [{"a": 1}',
    ),
    *('{"partnerships": null}', '{"partnerships": []}', '{"partnerships": {"a": 1}}'),
    *('{"partnerships": "[1]"}', '{"Partnerships": [{}]}', '[{"partnerships": [{}]}]'),
    *("{'partnerships': [{}]}", '{"partnerships": [{}]} x', '{"partnerships": [{}]}]'),
    *(
        '{"partnerships": [{}]}{}',
        '{"partnerships": [{}]}, 1',
        '{"a": {"partnerships": [{}]}}',
    ),
]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    snapshots = _make_snapshots(rng)
    responses = _make_responses(rng, snapshots)
    run_starts = [_random_timestamp(rng, first_day=5, last_day=36) for _ in range(35)]
    return {
        "status_snapshots": snapshots,
        "incoming_snapshots": _make_arrivals(rng, snapshots, responses),
        "status_responses": responses,
        "lake_objects": _make_objects(rng),
        "report_runs": [
            {"run_id": 100 - i, "started_at": started_at, "started_by": "manual"}
            for i, started_at in enumerate(run_starts + run_starts[:4])
        ],
    }


def _random_timestamp(
    rng: random.Random, first_day: int = 0, last_day: int = 39
) -> datetime:
    day_offset = timedelta(days=rng.randint(first_day, last_day))
    return utc_ts("09-24 00:00") + day_offset + rng.choice(TIMES_OF_DAY)


def _random_burst_timestamp(rng: random.Random) -> datetime:
    start = utc_ts(rng.choice(["09-30 22:30", "10-27 00:00", "10-30 22:30"]))
    return start + timedelta(minutes=rng.randrange(180))


def _make_counters(rng: random.Random) -> list | None:
    length = rng.choice([None, 0, 1, 1, 2, 9, 14, 25, 40])
    if length is None:
        return None
    entries = [
        {"source": rng.choice(SOURCES), "count": rng.choice(COUNTS)}
        for _ in range(length)
    ]
    return [entry if rng.random() > 0.05 else None for entry in entries]


def _record(rng: random.Random, name: str | None) -> dict:
    account = {
        "tradeName": name,
        "taxId": rng.choice([None, "", "007", "T1"]),
        "plan": None,
    }
    return {
        "partnership_id": rng.choice([None, *range(1, 15)]),
        "clientAccount": account if rng.random() > 0.03 else None,
        "counters": _make_counters(rng),
        "active": rng.choice([None, True, False]),
        "monthly_fee": rng.choice([None, 0.1, 110.0, 1e-7, 1.5e300]),
        "note": rng.choice(NAMES),
    }


def _make_snapshot(
    rng: random.Random, name: str | None, stamp: datetime | None, **overrides
) -> dict:
    firm_id = rng.choice([None, 1, 2, 3])
    return {
        **_record(rng, name),
        "firm_id": firm_id,
        "ingestion_ts": stamp,
        **overrides,
    }


def _make_snapshots(rng: random.Random) -> list[dict]:
    rows = [
        _make_snapshot(rng, rng.choice(NAMES), _random_timestamp(rng))
        for _ in range(500)
    ]
    rows += [_make_snapshot(rng, rng.choice(NAMES), None) for _ in range(10)]
    rows += [
        _make_snapshot(rng, "Rare", _random_timestamp(rng, day, day))
        for day in (-9, 0, 8, 17, 33, 45)
    ]
    rows += [
        _make_snapshot(rng, HOT_KEY, _random_burst_timestamp(rng), firm_id=1)
        for _ in range(700)
    ]
    rows += [
        _make_snapshot(
            rng,
            rng.choice([HOT_KEY, HOT_KEY, "007"]),
            _random_burst_timestamp(rng),
            partnership_id=1,
        )
        for _ in range(150)
    ]
    for day in range(38):
        counts = [rng.choice([0, 1, 4, 5, 5, 20, 21, 2**33]) for _ in REPORT_SOURCES]
        all_counters = [
            {"source": source, "count": n} for source, n in zip(REPORT_SOURCES, counts)
        ]
        rows.append(
            _make_snapshot(
                rng, "Steady", _random_timestamp(rng, day, day), counters=all_counters
            )
        )

    # A long chain of shuffled partnership ids, linked alternately by name and by tax id.
    for i, partnership_id in enumerate(rng.sample(range(100, 124), 24)):
        account = {"tradeName": f"N{i // 2}", "taxId": f"N{(i + 1) // 2}", "plan": None}
        overrides = {"partnership_id": partnership_id, "clientAccount": account}
        rows.append(_make_snapshot(rng, None, _random_timestamp(rng), **overrides))

    for row in rng.sample(rows, 200):
        variant_counters = rng.choice(
            [row["counters"], (row["counters"] or [])[:-1], _make_counters(rng)]
        )
        rows.append({**row, "counters": variant_counters})
    rng.shuffle(rows)
    return rows


def _make_responses(rng: random.Random, snapshots: list[dict]) -> list[dict]:
    polls = [(row["firm_id"], row["ingestion_ts"]) for row in snapshots[:150]]
    polls = [
        (firm_id, timestamp) for firm_id, timestamp in polls if firm_id and timestamp
    ]
    bodies = BAD_BODIES * 4
    for _ in range(160):
        records = [_record(rng, rng.choice(NAMES)) for _ in range(rng.randint(1, 3))]
        records[0].update(
            rng.choice([{}, {"ingestion_ts": "x"}, {"tags": [["a"], []]}])
        )
        records[0].update(
            rng.choice([{}, {"Note": {"deep": {"er": [{"x": 1.5}]}}}, {"e": {}}])
        )
        records = [
            dict(rng.sample(list(record.items()), len(record) - 1))
            for record in records
        ]
        envelope = {"total": 1, "partnerships": records + rng.choice([[], [], [None]])}
        text = json.dumps(
            envelope, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        bodies.append(rng.choice(["", "\n "]) + text + rng.choice(["", "\r\n"]))
    rng.shuffle(bodies)
    return [
        {
            "response_id": response_id,
            "firm_id": firm_id,
            "fetched_at": timestamp.replace(
                microsecond=rng.choice([0, 0, 250_000, 999_999])
            ),
            "http_status": rng.choice([200, 200, 200, 200, 200, 399, 400, None]),
            "body": body,
        }
        for response_id, body in enumerate(bodies)
        for firm_id, timestamp in [rng.choice(polls)]
    ]


def _make_arrivals(
    rng: random.Random, snapshots: list[dict], responses: list[dict]
) -> list[dict]:
    rows = (
        rng.sample(snapshots, 25)
        + [row for row in snapshots if not row["ingestion_ts"]][:3]
    )
    rows += [
        {**row, "counters": _make_counters(rng)}
        for row in rows + rng.sample(snapshots, 15)
    ]
    for response in rng.sample(responses, 30):
        overrides = {"firm_id": response["firm_id"]}
        rows += [
            _make_snapshot(rng, rng.choice(NAMES), response["fetched_at"], **overrides)
        ] * 2
    arrival_times = [
        utc_ts("10-29 12:00:00.5"),
        utc_ts("10-31 15:00"),
        utc_ts("10-31 16:00"),
    ]
    return [{**row, "arrived_at": rng.choice(arrival_times)} for row in rows]


def _make_objects(rng: random.Random) -> list[dict]:
    contents = {}
    for firm_id in range(40):
        timestamp = _random_timestamp(rng, first_day=33)
        records = [
            _make_snapshot(rng, rng.choice(NAMES), timestamp)
            for _ in range(rng.randint(1, 3))
        ]
        overrides = rng.choice(
            [
                {},
                {"monthly_fee": 90},
                {"counters": []},
                {
                    "counters": [{"count": 4, "source": REPORT_SOURCES[0]}],
                    "tags": ["a"],
                },
                {"clientAccount": {"region": "Sur", "tradeName": "007"}},
                {"ingestion_ts": timestamp + timedelta(seconds=1)},
            ]
        )
        table = pa.Table.from_pylist([{**record, **overrides} for record in records])
        table = table.drop_columns(rng.sample(table.column_names, rng.randint(0, 1)))
        local_time = timestamp.astimezone(ZoneInfo("Europe/Madrid"))
        key = f"status/{firm_id}/{local_time:%Y%m%d}/{int(timestamp.timestamp())}_0.parquet"
        contents[key] = to_parquet_bytes(table)
    valid_parquet = contents[key]
    contents |= {
        key.replace("/17", "/retry/17"): valid_parquet,
        "status/a copy.parquet": valid_parquet,
        "status/_hidden.parquet": valid_parquet,
        "status/upper.PARQUET": valid_parquet,
        "status/none.parquet": to_parquet_bytes(table.slice(0, 0)),
        "status/notes.txt": b"",
        "status_grouped/cut.parquet": valid_parquet[:-20],
        "status_grouped/zero.parquet": b"",
        "status_grouped/pages.parquet": valid_parquet[:4]
        + bytes(60)
        + valid_parquet[64:],
        "invoices/1/1.parquet": to_parquet_bytes([{"invoice_no": "F-1", "amount": 1}]),
        "invoices/1/2.parquet": to_parquet_bytes([{"amount": 2.5, "invoice_no": 7}]),
    }
    modified_at = utc_ts("10-31 12:00")
    return [
        {"object_key": k, "modified_at": modified_at, "content": v}
        for k, v in contents.items()
    ]
