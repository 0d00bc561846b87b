"""Small edge-case tables with frequent ties, nulls, duplicates and boundary values.

All data here, including the malformed files and id maps, is synthetic.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from batchgate import schemas
from batchgate.schemas import TableSpec
from tests.rows import day

CORE_JOBS = [
    "bronze_orders",
    "bronze_order_lines",
    "bronze_customer",
    "bronze_stock",
    "bronze_warehouse",
]
# The last two sort differently by code point than by UTF-16 code unit.
JOBS = [*CORE_JOBS, "a", "A", "a ", "", "it's,odd", "～", "\U0001f4e6"]
TABLES = ["t", "T", ""]
STATUSES = ["success"] * 9 + ["failed"] * 3 + ["SUCCESS", "success ", ""]
DATES = [day(offset) for offset in (*range(-33, -19), *range(-18, 2), 4)]
BAD_DATES = [
    None,
    "",
    "2024-3-5",
    "20240305",
    "2024-02-30",
    "0000-01-01",
    "2024-03-05\n",
    "２０２４-０３-０５",
]
# Seconds after 00:00 UTC of the business date, covering deadlines, gate clocks and exact 120s gaps.
OFFSETS_SECONDS = [0, 54_000, 82_800, 84_600, 86_280, 86_400, 86_520, 171_000, 400_000]

ID_MAPS = [
    '{{"{0}": 1, "{1}": "-2", "extra": 9223372036854775807}}',
    '{{"{0}": null, "{0}": "007",\n "{1}": 4}}',
    '{{"{0}": 1, "{1}": 2}}',
    '{{"{0}": 1}}',
    '{{"{0}": 1, "{1}": 2.0}}',
    '{{"{0}": 1, "{1}": 9223372036854775808}}',
    '{{"{0}": 1, "{1}": " 2"}}',
    '{{"{0}": 1, "{1}": 2}} trailing',
    '[{{"{0}": 1, "{1}": 2}}]',
    "{{}}",
]

GOOD_FILES = [
    (
        "a.json",
        '[{"order_id": 1, "amount": 2.0, "tags": [], "ship_to": {"region": "n"}}, {}]',
    ),
    ("b.JSON", '[\n{"amount": "x", "amount": 1e2, "gift": true, "note": null}]\n'),
    (
        "c.json",
        '[{"order_id": 100000000000000000000, "amount": 100000000000000000000.0}]',
    ),
    ("d.json", "[]"),
    ("e.csv", 'order_id,note\r\n1,"two\r\n\r\nlines"\r\n\r\n2\r\n3,a,b'),
    ("f.CSV", '\n"order_id","a""b",order_id\n5" nail,"x""",\n""\n'),
    ("g.csv", 'order_id\n1\n"never closed\n2\n'),
    ("h.csv", "order_id,amount\n"),
    ("i.csv", ""),
]
BAD_FILES = [
    ("j.json", '[{"order_id": 1}, {"ord'),
    ("k.json", '{"order_id": 1}'),
    ("l.json", '[{"order_id": 1}, null]'),
    ("m.json", '[{"order_id": 1}] []'),
    ("n.json", '[{"amount": NaN}]'),
    ("o.json", ""),
    ("p.csv", None),
    ("q.csv.tmp", "order_id\n1\n"),
    ("json", "[]"),
]


def generate_edge_case_tables(seed: int) -> list[tuple[TableSpec, list[dict]]]:
    """Return a ``(spec, rows)`` pair for every input table."""
    rng = Random(seed)
    manifest = _generate_manifest(rng)
    return [
        (schemas.MANIFEST, manifest),
        (schemas.JOB_ID_MAPS, _generate_id_maps()),
        (schemas.COMPLETION_LEDGER, _with_duplicates(rng, _generate_ledger(rng))),
        (
            schemas.TRIGGER_LEDGER,
            _with_duplicates(rng, _generate_triggers(rng, manifest)),
        ),
        (schemas.COMPLETION_LOG, _with_duplicates(rng, _generate_log(rng))),
        (schemas.LANDING_FILES, _files(rng)),
        (
            schemas.WAREHOUSES,
            [{"warehouse_id": n, "warehouse_name": "same"} for n in (1, 2, 9)],
        ),
        (schemas.TRIPS, _with_duplicates(rng, _generate_trips(rng))),
        *_generate_change_tables(rng),
        (schemas.COMPLETION_RECEIPTS, _with_duplicates(rng, _generate_receipts(rng))),
    ]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(all_rows)
    return all_rows


def _random_fields(rng: Random, **choices: list) -> dict:
    return {name: rng.choice(options) for name, options in choices.items()}


def _random_timestamp(rng: Random, batch_date: date) -> datetime:
    offset = timedelta(
        seconds=rng.choice(OFFSETS_SECONDS), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    return datetime.combine(batch_date, time(), UTC) + offset


def _generate_report(rng: Random, batch_date: date) -> dict:
    fields = _random_fields(
        rng,
        job_name=JOBS,
        table_name=TABLES,
        status=STATUSES,
        row_count=[None, 0, 3, 10, 30, 30, 30, 31, 90, 91, 2**40],
        source_version=[None, -1, 5, 5, batch_date.toordinal()],
        run_id=[None, "r", "R"],
    )
    return {
        **fields,
        "batch_date": batch_date,
        "completed_at": _random_timestamp(rng, batch_date),
    }


def _generate_ledger(rng: Random) -> list[dict]:
    daily_reports = [
        {**_generate_report(rng, batch_date), "job_name": "a"}
        for batch_date in DATES
        for _ in range(6)
    ]
    return daily_reports + [
        _generate_report(rng, rng.choice(DATES)) for _ in range(900)
    ]


def _generate_log(rng: Random) -> list[dict]:
    calls = []
    for call_id in rng.sample(range(-100, 2_000), 700):
        row = _generate_report(rng, day(rng.randint(-5, 5)))
        row |= {"call_id": call_id, "batch_date": row["batch_date"].isoformat()}
        if rng.random() < 0.08:
            row["batch_date"] = rng.choice(BAD_DATES)
        for name in ("job_name", "table_name", "status"):
            if rng.random() < 0.04:
                row[name] = None
        calls.append(row)
    return calls


def _generate_receipts(rng: Random) -> list[dict]:
    return [
        {
            "call_id": rng.randrange(-100, 2_000),
            "received_at": _random_timestamp(rng, day(rng.randint(-2, 2))),
        }
        for _ in range(4_000)
    ]


def _generate_manifest(rng: Random) -> list[dict]:
    dependency_lists = [[], [None], ["t", "retired", "retired"], CORE_JOBS[:3]]
    dependency_lists = [
        rng.choices([*JOBS, None], k=rng.randint(1, 4)) for _ in range(20)
    ] + dependency_lists
    return [
        {
            "silver_job": f"s{index}",
            "bundle": f"b{index // 2}",
            "requires": requires,
            **_random_fields(
                rng,
                entry_no=[1, 2],
                sla_hour_jst=[None, 0, 8, 8, 9, 9, 23, 24, -1],
                sla_minute_jst=[None, 0, 0, 0, 30, 30, 59, 60],
            ),
        }
        for index, requires in enumerate(dependency_lists)
    ]


def _generate_id_maps() -> list[dict]:
    return [
        {
            "bundle": f"b{index}",
            "silver_job_ids": template.format(f"s{2 * index}", f"s{2 * index + 1}"),
        }
        for index, template in enumerate(ID_MAPS)
    ]


def _generate_triggers(rng: Random, manifest: list[dict]) -> list[dict]:
    jobs = [row["silver_job"] for row in manifest] + ["retired", "silver_sales"]
    rows = [
        _random_fields(
            rng,
            silver_job=jobs,
            batch_date=[*DATES, day(-19), day(90)],
            trigger_run_id=[None, "r"],
        )
        for _ in range(400)
    ]
    return [
        {**row, "triggered_at": _random_timestamp(rng, row["batch_date"])}
        for row in rows
    ]


def _files(rng: Random) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "body": body,
            "landed_at": _random_timestamp(rng, day(0)),
            **_random_fields(
                rng,
                job_name=JOBS,
                table_name=TABLES[:2],
                batch_date=[day(-1), day(0), day(2)],
            ),
        }
        for file_id, (name, body) in enumerate(GOOD_FILES * 8 + BAD_FILES, start=-3)
    ]


def _generate_trips(rng: Random) -> list[dict]:
    timestamps = [
        None,
        *(_random_timestamp(rng, day(offset)) for offset in (-1, -1, -1, 0, 0)),
    ]
    rows = [
        _random_fields(
            rng,
            pickup_at=timestamps,
            dropoff_at=timestamps,
            trip_distance=[None, 0.0],
            fare_amount=[None, -2.5, 0.0, 7.25, 1e6],
            pickup_zip=[None, 1, 2, 2**40],
        )
        for _ in range(200)
    ]
    return [
        *rows,
        {"pickup_zip": 3},
        *[{"pickup_zip": 2, "fare_amount": float("nan")}] * 2,
    ]


def _generate_change_tables(rng: Random) -> list[tuple[TableSpec, list[dict]]]:
    def generate_changes(
        spec: TableSpec, count: int, **choices: list
    ) -> tuple[TableSpec, list[dict]]:
        rows = [
            {
                "change_id": change_id,
                **_random_fields(rng, batch_date=DATES[-16:], **choices),
            }
            for change_id in range(count)
        ]
        return spec, _with_duplicates(rng, rows)

    order_ids = [None, *range(12)]
    customer_ids = [None, *range(6)]
    sku_ids = [None, 1, 2, 3]
    quantities = [None, -2, 0, 1, 5, 2**31 - 1]
    prices = [None, Decimal("0.10"), Decimal("9999999999.99")]
    return [
        generate_changes(
            schemas.ORDERS,
            50,
            order_id=order_ids[:-1],
            customer_id=customer_ids,
            channel=[None, "web"],
        ),
        generate_changes(
            schemas.ORDER_LINES,
            500,
            order_id=order_ids,
            line_no=[None, 1, 2, 3],
            sku_id=sku_ids,
            quantity=quantities,
            unit_price=prices,
        ),
        generate_changes(
            schemas.CUSTOMERS,
            25,
            customer_id=customer_ids[:-1],
            home_region=[None, "n", "N", "n "],
        ),
        generate_changes(
            schemas.STOCK,
            500,
            warehouse_id=[None, 1, 2, 3],
            sku_id=sku_ids,
            bin_code=[None, "", "x", "X"],
            on_hand=quantities,
        ),
    ]
