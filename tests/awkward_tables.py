"""The smallest sample tables, extended with synthetic edge-case rows.

The extra rows are sampled from small value pools, so they contain many nulls, ties, duplicates and boundary values.
The malformed strings are synthetic test data.
"""

import random
import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMPS = [None] + [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:59:59",
        "1970-01-01",
        "2024-02-29 12:00",
        "2024-07-01",
        "2024-07-31 23:59:59.999999",
        "2024-08-01",
        "2025-01-01",
        "2025-01-02 08:00",
        "2025-03-31 23:00",
        "2025-04-01",
        "2025-04-02 09:30",
        "2025-06-29 23:59:59",
        "2025-06-30",
        "2025-06-30 18:00",
        "2025-07-01",
        "2025-07-01 10:00",
        "2025-07-12",
    )
]
AMOUNTS = [None] + [
    Decimal(text)
    for text in ("0", "0.01", "-0.05", "10", "10", "19.99", "-250", "123456789.25")
]
STATUSES = ["completed"] * 8 + [
    None,
    "",
    "Cancelled",
    "cancelled",
    "returned ",
    "Returnéd",
    "SHIPPED",
    "pending",
]
CHANNELS = [None, "", "web", "Web", "kiosk"]

VALUE_POOLS = {
    "shop_orders": {
        "customer_id": [None, -1, 0, 7, 7, 7, 2**63 - 1, *range(900_000, 900_120)],
        "order_id": [None, None, None, *range(1, 60)],
        "order_date": TIMESTAMPS,
        "order_value": AMOUNTS,
        "order_status": STATUSES,
        "channel": CHANNELS,
        "loaded_at": [
            datetime(2024, 6, 30, 23),
            datetime(2024, 7, 1),
            datetime(2025, 7, 1),
        ],
    },
    "member_orders": {
        "customer_id": [None, *range(80)],
        "order_id": [None, 1, 2, 3],
        "order_date": [None, *(timestamp.date() for timestamp in TIMESTAMPS[3:])],
        "order_value": AMOUNTS[:-1],
        "order_status": STATUSES,
    },
    "raw_orders": {
        "customer_id": [
            None,
            "NA",
            " NA",
            "GUEST",
            "007",
            " 7 ",
            "7\n",
            "-7",
            "٧",
            "9" * 18,
            "9" * 19,
            "11",
            "12",
            "13",
        ],
        "order_id": [None, "", "1", "01", "2", "3", "#3", "4.0"],
        "order_date": [
            None,
            "null",
            " ",
            "2025-06-30",
            "2025-06-30T18:00:00",
            " 2025-07-01 10:00:00 ",
            "2024-02-29",
            "2025-02-29",
            "2025-6-3",
            "2025-06-30 24:00:00",
            "2025-06-30 10:00",
            "03/15/2025",
            "15/03/2025",
            " 29.02.2024 ",
            "31.04.2025",
            "2025/06/30",
            "3/5/2025",
        ],
        "order_value": [
            None,
            "NaN",
            "0",
            "-0.00",
            "+12.5",
            " 40.00 ",
            "-3.10",
            "12,50",
            "1e3",
            "5.",
            ".5",
            "1.005",
            "99999",
        ],
        "order_status": [*STATUSES, "N/A"],
        "channel": CHANNELS,
        "note": [
            None,
            "None",
            " padded ",
            'say "hi", twice',
            "back\\slash\\",
            "two\nlines",
            "a\r\nb",
            '"',
            "#hash",
            "🎁",
        ],
        "batch_id": [1, 26, 27],
    },
    "orders": {
        "o_custkey": [None, 1, 999_999],
        "o_orderstatus": [None, "F", "Returned"],
        "o_totalprice": [None, float("nan"), float("inf"), 1e16, -0.004, 12.346],
        "o_orderdate": [None, datetime(2001, 8, 3)],
    },
}


def _sample_rows(pools: dict[str, list], count: int, rng: random.Random) -> list[dict]:
    return [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]


def _generate_edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(11)
    rows = {
        table: _sample_rows(pools, 400, rng) for table, pools in VALUE_POOLS.items()
    }
    rows["orders"] = [
        row | {"o_orderkey": -row_number}
        for row_number, row in enumerate(rows["orders"], 1)
    ]

    hot_key_fields = {
        "customer_id": 7,
        "order_id": 61,
        "order_date": TIMESTAMPS[7],
        "order_status": "completed",
    }
    rows["shop_orders"] += [rows["shop_orders"][0] | hot_key_fields] * 1700
    rows["shop_orders"].append(
        rows["shop_orders"][-1]
        | {"order_id": 62, "order_value": None, "channel": "post"}
    )
    rows["raw_orders"].append(
        rows["raw_orders"][0] | {"order_value": "free", "batch_id": 28}
    )

    change_pools = VALUE_POOLS["shop_orders"] | {
        "is_deleted": [True, False, False],
        "channel": [*CHANNELS, "post", "new"],
    }
    changes = [
        row
        | {
            "change_id": 10**6 + index,
            "changed_at": datetime(2025, 7, 5),
            "arrived_at": row["loaded_at"],
        }
        for index, row in enumerate(_sample_rows(change_pools, 100, rng))
    ]
    rows["order_changes"] = changes + changes[:20]
    return rows


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    """Write the sample tables to ``output_dir``, shuffling those extended with edge-case rows."""
    for name, rows in _generate_edge_case_rows().items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        table = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
        pq.write_table(table.take(shuffled_indices), output_dir / f"{name}.parquet")
    for name in ("centre_sets", "customer", "nation", "order_files"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", output_dir / f"{name}.parquet")
