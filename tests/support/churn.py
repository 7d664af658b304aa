"""Synthetic, randomised change history in which nearly every record is redelivered, reassigned or nulled out."""

import random

from tests.support.rows import at, make_extract_row, line, order

INGESTION_TIMES = [
    "2025-11-20 02:00",
    "2025-11-30 23:59",
    "2025-12-01",
    "2025-12-31 02:00",
    "2026-01-01",
    "2026-01-03 02:00",
]
DATES = [
    None,
    "2025-10-28",
    "2025-11-18 12:00",
    "2025-11-25",
    "2025-12-25 23:59",
    "2025-12-30",
    "2026-01-02",
]
AMOUNTS = [None, 0.0, 0.01, -0.01, 0.05, 1.15, -7.0, 7.0, 19.99, 33.33, 250.0]
IDS = range(8)


def _deliveries(rng: random.Random, keys: list[str]) -> list[tuple[str, str]]:
    return [
        (key, ingestion_ts)
        for key in keys
        for ingestion_ts in rng.sample(INGESTION_TIMES, rng.choice([1, 1, 2, 3]))
    ]


def generate_change_history(seed: int) -> dict[str, list[dict]]:
    """Generate source tables from small pools of keys, dates and amounts to maximise collisions."""
    rng = random.Random(seed)
    choice = rng.choice
    order_ids = [f"order-{n}" for n in range(90)]
    line_ids = [f"line-{n}" for n in range(200)]
    extract_keys = [
        (record_id, ingestion_ts)
        for record_id in IDS
        for ingestion_ts in INGESTION_TIMES
        if rng.random() < 0.8
    ]
    tables = {
        "raw_orders": [
            order(
                key,
                ingestion_ts,
                choice(DATES),
                choice(AMOUNTS),
                user_id=choice([None, 99, *IDS]),
                order_status=choice(
                    [None, "completed", "completed", "returned", "Returned"]
                ),
                currency=choice([None, "USD", "EUR", "Unknown"]),
            )
            for key, ingestion_ts in _deliveries(rng, order_ids)
        ],
        "raw_order_items": [
            line(
                key,
                choice([None, "no-such-order", *order_ids, *order_ids[:1] * 20]),
                ingestion_ts,
                choice(AMOUNTS),
                product_id=choice([None, 99, *IDS]),
                quantity=choice([None, -1, 0, 1, 3]),
                discount_pct=choice([None, 0, 15, 50]),
                order_date=at(choice(DATES)),
            )
            for key, ingestion_ts in _deliveries(rng, line_ids)
        ],
        "user_extracts": [
            make_extract_row(*extract_key, role=choice([None, "user", "user", "admin"]))
            for extract_key in extract_keys
        ],
        "product_extracts": [
            make_extract_row(
                *extract_key,
                category=choice([None, "Unknown", "toys", "toys"]),
                price=choice(AMOUNTS[:3]),
            )
            for extract_key in extract_keys
        ],
    }
    return {
        name: rows + rng.sample(rows, len(rows) // 4) for name, rows in tables.items()
    }
