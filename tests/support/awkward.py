"""Edge-case rows for the business rules. All data, including the malformed JSON, is synthetic."""

from itertools import count

from tests.support.rows import at, day, make_extract_row, line, order

USER, PRODUCT = 2**40, 2**41

ORDERS = [
    order("half-cents", "2025-09-02", "2025-09-01 00:00", 0.01),
    order(
        "negative-half-cents",
        "2025-09-02",
        "2025-09-01 23:59:59.999999",
        -0.01,
        currency="",
    ),
    order("lines-cancel-out", "2025-09-02", "2025-09-01", 5.0, user_id=None),
    order(
        "no-total", "2025-09-02", "2025-09-01", None, order_status=None, currency=None
    ),
    order(
        "billions",
        "2025-11-26",
        "2025-11-25",
        987654321.99,
        currency="LKR",
        user_id=USER,
    ),
    order("", "2025-12-26", "2025-12-25", 1.15, currency="EUR", user_id=USER + 1),
    order("undated", "2025-09-02", None, currency="EUR"),
    order("long-ago", "2025-09-02", "2024-02-29 23:59:59.5", user_id=USER),
    order("on-the-cutoff", "2026-01-01", "2025-12-29", user_id=USER + 2),
    order("redated", "2025-10-14", "2025-07-04", 30.0),
    order("redated", "2025-12-05", "2025-07-04", 30.0, order_status=None),
    order(
        "redated",
        "2026-01-20",
        "2026-01-19",
        31.0,
        order_status="returned",
        currency="eur",
    ),
    order("loses-a-line", "2025-10-02", "2025-10-01", 100.0, user_id=USER),
    order("gains-a-line", "2025-10-03", "2025-10-02", 100.0, user_id=USER + 1),
    order("late-header", "2026-01-25", "2025-08-15"),
    order("clocks-go-back", "2025-11-01 02:00", "2025-10-29 02:00"),
    *[order("copied", "2025-12-11", "2025-12-10", 7.77)] * 50,
]

LINES = [
    *(
        line(f"{order_id}-{n}", order_id, "2025-09-02", 1.0)
        for order_id in ("half-cents", "negative-half-cents")
        for n in (1, 2)
    ),
    line("plus", "lines-cancel-out", "2025-09-02", 0.3),
    line("minus", "lines-cancel-out", "2025-09-02", -0.1, quantity=-1),
    line("more-minus", "lines-cancel-out", "2025-09-02", -0.2, quantity=None),
    line("unpriced", "lines-cancel-out", "2025-09-02", None, product_id=None),
    line("no-total", "no-total", "2025-09-02", discount_pct=None),
    line(
        "billions-1",
        "billions",
        "2025-11-26",
        876543210.01,
        product_id=PRODUCT,
        order_date=at("2025-11-25"),
    ),
    line(
        "billions-2",
        "billions",
        "2025-11-26",
        123456789.07,
        product_id=PRODUCT + 1,
        discount_pct=150,
    ),
    line(
        "",
        "",
        "2025-12-26",
        1.01,
        product_id=PRODUCT + 2,
        discount_pct=50,
        order_date=at("2025-12-25 23:59:59"),
    ),
    line("undated", "undated", "2025-09-02"),
    line("long-ago", "long-ago", "2025-09-02", product_id=PRODUCT),
    line("on-the-cutoff", "on-the-cutoff", "2026-01-01", product_id=PRODUCT + 3),
    line("redated", "redated", "2025-10-14", product_id=PRODUCT + 3),
    line("redated", "redated", "2026-01-20", product_id=PRODUCT),
    line("stays", "loses-a-line", "2025-10-02"),
    line("moves", "loses-a-line", "2025-10-02"),
    line("moves", "gains-a-line", "2026-01-10", 30.0),
    line("was-there", "gains-a-line", "2025-10-03"),
    line("detached", "gains-a-line", "2025-10-03"),
    line("detached", None, "2025-12-10"),
    line("waits", "late-header", "2025-08-16"),
    line("just-in-time", "clocks-go-back", "2025-11-03 02:00"),
    line("just-too-late", "clocks-go-back", "2025-11-03 02:00:00.000001"),
    *[line("copied", "copied", "2025-12-11")] * 50,
]

FX_QUOTES = [
    {"fetched_at": at("2025-12-25 23:59:58"), "currency": "EUR", "rate": 0.8},
    {"fetched_at": at("2025-12-25 23:59:59"), "currency": "EUR", "rate": -1.0},
    {"fetched_at": at("2025-09-01 12:00"), "currency": "USD", "rate": 2.0},
]

INGESTION_TS_JSON = '"ingestion_ts": "2026-02-09T02:00:00"'


def _order_json(fields_json: str, order_id: str = "landed") -> str:
    return f'{{"order_id": "{order_id}", {INGESTION_TS_JSON}, {fields_json}}}'


def _record_json(fields_json: str) -> str:
    return f'{{"id": 7, {INGESTION_TS_JSON}, {fields_json}}}'


INVALID_TIMESTAMPS = (
    "2026-02-30T00:00:00",
    "2026-02-01 00:00:00",
    "2026-02-01",
    "2026-02-01T25:00:00",
    "2026-02-01T00:00:00.1234567",
    "2026-02-01T00:00:00ZZ",
    "2026-02-01T00:00:00+05:30Z",
    "2026-02-01T00:00:00\\n",
)

LANDING_LINES = {
    "orders": [
        *(
            "",
            " \t ",
            "\u00a0",
            "null",
            "12",
            '"text"',
            "[]",
            "{}",
            "{",
            "1, 2",
            "{} {}",
            "{}]",
            "{'order_id': 'a'}",
        ),
        f'[{_order_json('"user_id": 1')}]',
        _order_json('"user_id": 1') + " trailing",
        " "
        + _order_json(
            '"user_id": -0, "currency": "\\u00e9\\t\\ud83d\\ude00", "later": {"a": [1]}'
        )
        + "\r",
        f'{{"order_id": null, {INGESTION_TS_JSON}, "user_id": "wrong too"}}',
        f'{{"ORDER_ID": "a", {INGESTION_TS_JSON}}}',
        f'{{"order_id": 5, {INGESTION_TS_JSON}}}',
        '{"order_id": "a", "ingestion_ts": 1770000000}',
        *(
            _order_json(f'"user_id": {number}')
            for number in ("1.0", "1e2", '"1"', "true", 2**63 - 1, 2**63, "01")
        ),
        *(
            _order_json(f'"discount_amount": {number}')
            for number in ("1", "1.5E-1", 10**40, "NaN", '"NaN"', "[1]")
        ),
        *(_order_json(f'"order_date": "{ts}"') for ts in INVALID_TIMESTAMPS),
        _order_json(
            '"order_date": "2026-02-08T01:00:00.5+05:30", "total_amount_usd": 1', "tied"
        ),
        _order_json(
            '"order_date": "2026-02-08T23:00:00-02:00", "total_amount_usd": 2', "tied"
        ),
        '{"order_id": "copied", "ingestion_ts": "2025-12-11T00:00:00Z", "order_date": "2025-12-09T00:00:00"}',
    ],
    "order_items": [
        f'{{"order_item_id": "tied", "order_id": "tied", "final_price": 3, "quantity": 2, {INGESTION_TS_JSON}}}',
        f'{{"order_item_id": "stays", "order_id": "tied", "final_price": 1, "product_id": 7, {INGESTION_TS_JSON}}}',
    ],
    "users": [
        _record_json(
            '"birthDate": "1990-5-3", "address": null, "company": {"address": {"coordinates": {"lat": 1}}}'
        ),
        _record_json('"firstname": "wrong case", "hair": {}'),
        _record_json('"birthDate": "1990-2-30"'),
        _record_json('"hair": "brown"'),
        _record_json('"hair": []'),
        _record_json('"company": {"address": {"coordinates": {"lng": "east"}}}'),
    ],
    "products": [
        _record_json(
            '"tags": ["a", null], "reviews": [null, {}, {"date": "2026-01-01T00:00:00Z"}]'
        ),
        _record_json('"tags": [], "reviews": [], "category": "landed last"'),
        _record_json('"tags": "a"'),
        _record_json('"tags": [1]'),
        _record_json('"reviews": [3]'),
        _record_json('"reviews": {}'),
        _record_json('"reviews": [{}, {"rating": 4.5}]'),
    ],
    "../coupons *": ['{"id": 1}', ""],
}

SOURCE_DOCUMENTS = {
    "orders": [
        "",
        "[]",
        '{"orders": [{"order_id": "a"}]}',
        '[{"order_id": "a"}] []',
        '[{"order_id": "a"}], []',
        '[{"order_id": "a"}]]',
        "null",
        '["\\u007b}", {"order_id": "{braced}"}, {"order_id": "\\u007B\\"{"}]',
        '[\n {},\n null, 3, "{}", [{}],\n {"order_id": 1, "total_amount_local": "2", "order_date": "soon"}\n]',
        '[{"order_id": "two\\nlines }", "source": "old", "ingestion_ts": null, "total_amount_local": 2}]',
    ],
    "order_items": [
        '[{"order_item_id": "\\u00e9", "order_date": "2026-02-08T23:00:00-02:00", "final_price": 1e1}]'
    ],
    "users": [
        '{"users": null}',
        '{"users": {"id": 1}}',
        '{"users": [{"id": 1}], "total": oops}',
        '{"users": [{"id": 1}, oops, {"id": 2}]}',
        '{"Users": [{"id": 1}]}',
        '[{"users": [{"id": 1}]}]',
        '{"users": [{"id": 2.0, "username": 5}, {"id": 3, "username": " Zo\u00eb "}, 4], "total": 3}',
        '{"users": [{"id": 5.0, "source": "old"}, {"id": 6, "ingestion_ts": "old", "hair": {"source": "kept"}}]}',
    ],
    "products": [
        '{"products": [{"id": 1}',
        '{"products": []}',
        '{"products": [{"id": 1e2, "title": ""}]}',
    ],
}


def _get_ingestion_timestamps(rows: list[dict]) -> list:
    return sorted({row["ingestion_ts"] for row in rows})


def _make_user_rows(timestamps: list) -> list[dict]:
    """Build edge-case user extracts.

    One user is missing from an extract and reappears unchanged, one has a name that changes Unicode
    normalisation form, and shared contact details transitively link three users.
    """
    names = ["Zo\u00eb", "Zoe\u0308", None]
    return [
        *(
            make_extract_row(USER, ts, email=" A@example.test")
            for ts in timestamps[:2] + timestamps[3:]
        ),
        *(
            make_extract_row(
                USER + 1,
                ts,
                firstname=names[n % 3],
                email="a@example.test",
                phone="(555) 0100",
            )
            for n, ts in enumerate(timestamps[1:])
        ),
        make_extract_row(USER + 2, timestamps[0], phone="555-0100", email="5550100"),
        make_extract_row(
            -1, timestamps[-1], phone="none", email=" ", address={"state": "Unknown"}
        ),
    ]


def _make_product_rows(timestamps: list) -> list[dict]:
    review = {"rating": 2, "comment": None, "date": at("2025-08-01")}
    return [
        *(
            make_extract_row(PRODUCT, ts, category="ELECTRONICS", price=1.01)
            for ts in timestamps[:1] + timestamps[2:]
        ),
        make_extract_row(
            PRODUCT + 1,
            timestamps[-1],
            category="electronics ",
            reviews=[review, None, {}, review],
            stock=-4,
        ),
        make_extract_row(
            PRODUCT + 2,
            timestamps[-1],
            category="",
            price=1.01,
            tags=["\U0001f600", "\uff21", None, "b", "B", "b"],
        ),
        make_extract_row(PRODUCT + 3, timestamps[0], category="Unknown"),
    ]


def _make_archive_rows(
    texts_by_entity: dict[str, list[str]], id_column: str, text_column: str, dt: str
) -> list[dict]:
    ids = count(2**50)
    return [
        {id_column: next(ids), "entity": entity, "dt": day(dt), text_column: text}
        for entity in texts_by_entity
        for text in texts_by_entity[entity]
    ]


def add_edge_case_rows(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    malformed_line = {
        "line_id": -1,
        "entity": "users",
        "dt": day("2026-04-01"),
        "line": "service unavailable",
    }
    edge_case_rows = {
        "raw_orders": ORDERS,
        "raw_order_items": LINES,
        "user_extracts": _make_user_rows(
            _get_ingestion_timestamps(tables["user_extracts"])
        ),
        "product_extracts": _make_product_rows(
            _get_ingestion_timestamps(tables["product_extracts"])
        ),
        "landing_lines": [
            *_make_archive_rows(LANDING_LINES, "line_id", "line", "2026-02-08"),
            malformed_line,
        ],
        "source_documents": _make_archive_rows(
            SOURCE_DOCUMENTS, "doc_id", "body", "2026-02-10"
        ),
        "fx_rates": FX_QUOTES,
    }
    return {name: rows + edge_case_rows[name] for name, rows in tables.items()}
