"""Generate a small, skewed shop dataset full of edge cases. One key holds a third of each table.

All names, emails, passwords and accounts are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

ORDER_STATUSES = ["CREATED", "PENDING", "COMPLETE", "COMPLETE", "complete", "LOST"]
EMAILS = ["bulk@shop.example"] * 8 + [
    *(
        "BULK@shop.example",
        "ann@shop.example",
        "Ann@Shop.example",
        "ann@shop.example ",
        "",
    ),
    *(f"user{number}@shop.example" for number in range(12)),
]
PRODUCT_NAMES = [
    *(
        "",
        " ",
        "Lamp",
        "LAMP",
        "Lamp",
        "Oak Kettle",
        "oak  kettle",
        "50% off",
        "a_b",
        "a\\b",
    ),
    *(
        'The "Big" One',
        "tab\there",
        "Crème",
        "🌿 Rake",
        "＋ Rake",
        "竹製 Hose",
        "a|b",
        "x" * 46,
    ),
    *(f"Item {number}" for number in range(22)),
]
CATEGORY_NAMES = [
    *("Garden", "garden", "Garden", "Kitchen", "Kitchen "),
    *("", "new_in", "🎁", "＋", "y" * 26),
]
SEARCH_TERMS = [
    *(None, None, "", "%", "_", "lamp", " LAMP "),
    *("o_k%e", "50\\%", "a\\\\b", "oak\\", "🌿", "em 1"),
]
VALID_PRICES = ["1.50", " 2 ", ".5", "5.", "+1e2", "0.005", "3\r"]
PRICES = VALID_PRICES * 5 + ["0", "-1", "nan", "1e16", "0.004"]
ZERO_ACCOUNT = "0x" + "0" * 40
FIRST_ORDER_ID = 5_000_000_000


def _account_address(index: int) -> str:
    return f"0x{0xABC0 + index:040x}"


def _random_timestamp(rng: Random, days: int) -> datetime:
    """Return a timestamp near a DST change, on a coarse grid to produce ties and boundary cases."""
    offset = timedelta(days=rng.randrange(days), minutes=30 * rng.randrange(8))
    jitter = rng.choice([0, 0, 0, 0.000001, 60, 60.5])
    return datetime(2025, 3, 9, 0, 30) + offset + timedelta(seconds=jitter)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 8)


def _random_product_id(rng: Random) -> int:
    return 1 if rng.random() < 0.33 else rng.randint(1, len(PRODUCT_NAMES) + 2)


def _random_order_id(rng: Random) -> int:
    return FIRST_ORDER_ID + (0 if rng.random() < 0.33 else rng.randrange(85))


def _generate_base_tables(rng: Random) -> dict[str, list[tuple]]:
    prices = [
        Decimal(text) for text in ("0.07", "19.99", "0.00", "5.00", "-1.00", "1234.56")
    ]
    orders = [
        (
            FIRST_ORDER_ID + i,
            rng.choice(ORDER_STATUSES) if i else "CREATED",
            rng.choice(prices),
            _random_timestamp(rng, rng.choice([3, 40]))
            + timedelta(days=rng.choice([0, 0, 300])),
            rng.choice(EMAILS),
            _account_address(i),
        )
        for i in range(80)
    ]
    couriers = [
        None,
        None,
        ZERO_ACCOUNT,
        _account_address(90),
        _account_address(90).upper(),
        _account_address(91),
    ]
    escrows = [
        (
            FIRST_ORDER_ID + i,
            _account_address(i % 50),
            rng.choice(couriers),
            rng.choice([0, 5, 20, 251, 1235, -7]) if i else 20,
            rng.random() < 0.5 and i > 0,
            rng.random() < 0.3,
        )
        for i in range(83)
        if i % 20 != 7
    ]
    roles = ["customer", "customer", "courier", "owner", "Customer"]
    return {
        "products": [
            (product_id, name, rng.choice(prices))
            for product_id, name in enumerate(PRODUCT_NAMES, 1)
        ],
        "categories": [(i * 3, name) for i, name in enumerate(CATEGORY_NAMES)],
        "category_product": [
            (row_id, _random_product_id(rng), 3 * rng.choice([0, 0, 0, *range(9), 12]))
            for row_id in range(90)
        ],
        "shop_orders": orders,
        "order_product": [
            (
                row_id,
                _random_order_id(rng),
                _random_product_id(rng),
                rng.choice([1, 2, 3, 0, 2 * 10**9]),
            )
            for row_id in rng.sample(range(10_000), 500)
        ],
        "escrows": escrows,
        "shop_users": [
            (i * 7, rng.choice(EMAILS), "Fore", " ", rng.choice(roles))
            for i in range(16)
        ],
    }


def _random_feed(rng: Random) -> str | None:
    def random_line() -> str:
        category_pool = [*CATEGORY_NAMES, "Fresh", "FRESH", "n%", "Other"]
        categories = rng.choices(category_pool, k=rng.randint(1, 3))
        product_name = rng.choice(
            [f"New {rng.randrange(60)}"] * 8 + ["nEW 1", "New 1", "lamp"]
        )
        return f"{'|'.join(categories)},{product_name},{rng.choice(PRICES)}"

    text = "\n".join(random_line() for _ in range(rng.randint(1, 3)))
    return rng.choice([text] * 12 + [None, "", text + "\n", text + ",extra"])


def _random_request_body(rng: Random) -> str | None:
    def random_item() -> object:
        valid_item = {"id": _random_product_id(rng), "quantity": rng.randint(1, 100)}
        invalid_value = rng.choice(["1", 1.5, True, None, 0, -1, 2**63, [1]])
        invalid_items = [
            {"id": 1},
            {"quantity": 1},
            None,
            *({**valid_item, key: invalid_value} for key in valid_item),
        ]
        return valid_item if rng.random() < 0.85 else rng.choice(invalid_items)

    account = _account_address(rng.randrange(5))
    address = rng.choice(
        [account] * 6 + [account.upper(), account[2:], "", None, account + " "]
    )
    items = [random_item() for _ in range(rng.randrange(4))]
    body = json.dumps({"requests": items, "address": address})
    return rng.choice(
        [body] * 9 + [None, body[:-1], body + " x", "[]", "{}", "{}", "{}"]
    )


def _random_order_event(rng: Random, seq: int) -> tuple:
    order_id = _random_order_id(rng)
    raw_order_id = rng.choice(
        [str(order_id)] * 12 + [f"00{order_id}", f"+{order_id}", None, "", "9" * 30]
    )
    customer_account = _account_address((order_id - FIRST_ORDER_ID) % 50)
    account = rng.choice(
        [customer_account] * 5
        + [
            customer_account.upper(),
            customer_account[2:],
            ZERO_ACCOUNT,
            "",
            None,
            "wallet",
        ]
    )
    action = rng.choice(["pay", "pick_up", "deliver"] * 4 + ["refund"])
    return (
        seq,
        _random_timestamp(rng, 3),
        raw_order_id,
        action,
        account,
        rng.choice(EMAILS),
    )


def _random_account_request(rng: Random, seq: int) -> tuple:
    action = rng.choice(
        ["register_customer", "register_courier", "delete"] * 4 + ["login"]
    )
    email = rng.choice([*EMAILS, None, "no-at-sign", ".dot@shop.example"])
    names = (rng.choice(["Ann"] * 10 + [" ", "", None]) for _ in range(2))
    password = rng.choice(
        ["made-up-secret"] * 10 + ["short", "", None, "🌿" * 7, "p" * 257]
    )
    return (seq, _random_timestamp(rng, 3), action, email, *names, password)


def _random_request(rng: Random, request_id: int) -> tuple:
    route = rng.choice(["order", "order", "search", "search", "status", "other"])
    categories = [None, None, "", "GARDEN", "_ "]
    search_params = {
        "name": rng.choice(SEARCH_TERMS),
        "category": rng.choice(categories),
    }
    args = rng.choice([search_params] * 9 + [None])
    return (
        request_id,
        _random_timestamp(rng, 3),
        rng.choice(EMAILS),
        route,
        _random_request_body(rng),
        args,
    )


def _requests_with_resubmissions(rng: Random) -> list[tuple]:
    requests = [_random_request(rng, i * 2) for i in range(450)]
    for request_id in range(900, 1000):
        _, ts, *payload = rng.choice(requests[-30:])
        delay = timedelta(seconds=rng.choice([0, 40, 60, 61]))
        requests.append((request_id, ts + delay, *payload))
    return requests


def _random_status_change(rng: Random, change_id: int) -> tuple:
    changed_at = _random_timestamp(rng, rng.choice([4, 4, 30]))
    delay = timedelta(minutes=rng.choice([0, 1, 60, 61, 60 * 24 * 25]))
    order_id = _random_order_id(rng)
    status = rng.choice(["CREATED", *ORDER_STATUSES])
    return (change_id, order_id, status, changed_at, changed_at + delay)


def _random_login_attempt(rng: Random, seq: int) -> tuple:
    ts = _random_timestamp(rng, rng.choice([1, 3])) + timedelta(
        minutes=rng.choice([0, 0, 0, 10])
    )
    email = rng.choice([*EMAILS, *EMAILS[:9], None, "no-at-sign"])
    return (seq, ts, email, rng.random() < 0.9, rng.choice([True, True, False, None]))


def _generate_product_export(rng: Random, products: list[tuple]) -> list[tuple]:
    rows = [
        (product_id, rng.choice([name, None, f"{name} "]), price)
        for product_id, name, price in products
    ]
    rows = [*rows[2:], (99, "New", Decimal(1)), (3, "Lamp", Decimal(77))]
    return [
        (entry_id, "products", *row, *[None] * 16) for entry_id, row in enumerate(rows)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    logs = {
        "status_changes": [_random_status_change(rng, i) for i in range(330)],
        "customer_requests": _requests_with_resubmissions(rng),
        "order_events": [_random_order_event(rng, i * 2) for i in range(700)],
        "user_requests": [_random_account_request(rng, i) for i in range(200)],
    }
    tables = {
        **_generate_base_tables(rng),
        **{name: _with_duplicates(rng, rows) for name, rows in logs.items()},
        "catalog_feeds": [
            (i * 5, _random_timestamp(rng, 3), _random_feed(rng)) for i in range(70)
        ],
        "login_attempts": _with_duplicates(
            rng, [_random_login_attempt(rng, i) for i in range(600)]
        ),
    }
    return tables | {"later_export": _generate_product_export(rng, tables["products"])}
