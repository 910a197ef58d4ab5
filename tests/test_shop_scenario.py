"""End-to-end tests for a small shop, from catalog upload to delivery, with hand-computed results.

All emails, passwords and accounts are synthetic test data.
"""

import json
from decimal import Decimal

import pytest

from tests.support import (
    BASE_TIME,
    assert_rows_equal,
    write_export,
    create_df,
    local_path,
    collect_sorted_rows,
)
from tillhouse import read_snapshot
from tillhouse.jobs import JOBS
from tillhouse.plans.catalog.corrections import suggest_terms
from tillhouse.plans.catalog.search import Search, find_categories, find_products
from tillhouse.plans.fulfilment.events import validate_events
from tillhouse.plans.orders.requests import validate_orders
from tillhouse.plans.sales.statistics import category_report, product_report

# Each product's categories and price. Product n is on line n of the feed and gets the id n + 1.
CATALOG = [
    ((0,), "27.34"),
    ((0,), "41.44"),
    ((1, 2), "29.89"),
    ((2,), "37.36"),
    ((6,), "13.64"),
    ((3,), "26.33"),
    ((5,), "20.09"),
    ((4,), "47.75"),
    ((4,), "15.47"),
    ((0,), "41.3"),
    ((0, 1, 2), "17.98"),
]
FEED = "\n".join(
    f"{'|'.join(f'Category{i}' for i in categories)},Product{number},{price}"
    for number, (categories, price) in enumerate(CATALOG)
)
# Quantity by product number for each of the four orders.
ORDERS = [{0: 2, 1: 3}, {0: 2, 1: 8}, {4: 22, 6: 22}, {5: 30}]
EMAIL = "ann@shop.example"
CUSTOMER, COURIER, NOBODY = ("0x" + digit * 40 for digit in "ab0")


def order_body(items: list, **extra_fields) -> str:
    return json.dumps({"requests": items, "address": CUSTOMER, **extra_fields})


def order_request(request_id: int, quantities: list[tuple[int, int]]) -> tuple:
    items = [
        {"id": number + 1, "quantity": quantity} for number, quantity in quantities
    ]
    return (request_id, BASE_TIME, EMAIL, "order", order_body(items), None)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    """Return the store path after one refresh, with four orders placed and the first three delivered."""
    folder = tmp_path_factory.mktemp("scenario")
    steps = (("pay", CUSTOMER), ("pick_up", COURIER), ("deliver", CUSTOMER))
    events = [(str(order_id), *step) for order_id in (1, 2, 3) for step in steps]
    source = write_export(
        folder / "source",
        catalog_feeds=[(1, BASE_TIME, FEED + "\n"), (2, BASE_TIME, FEED)],
        customer_requests=[
            order_request(i, quantities.items()) for i, quantities in enumerate(ORDERS)
        ],
        order_events=[
            (seq, BASE_TIME, *event, EMAIL) for seq, event in enumerate(events)
        ],
    )
    JOBS["store_refresh"](spark, source, str(folder / "store"))
    return str(folder / "store")


def test_invalid_feeds_report_first_error(spark, tmp_path):
    cases = {
        "A,One,1\nA,Two,2\nA,Three": "Incorrect number of values on line 2.",
        "A,One,1\nA,Two,x": "Incorrect price on line 1.",
        "A,One,1\nA,Two,-1.2\nA": "Incorrect price on line 1.",
        "A,STORED,1\nA,Two,x": "Product STORED already exists.",
        "A,One,1\nA,oNE,2": "Product oNE already exists.",
        "A,One,1\n": "Incorrect number of values on line 1.",
        "": "Incorrect number of values on line 0.",
        None: "Field file is missing.",
        ",,1\r\nA|A,Stored ,2": None,
    }
    feeds = [(feed_id, BASE_TIME, content) for feed_id, content in enumerate(cases)]
    source = write_export(
        tmp_path, catalog_feeds=feeds, products=[(1, "Stored", Decimal(1))]
    )
    results_df = JOBS["catalog_validation"](spark, source)
    assert_rows_equal(
        results_df.select("feed_id", "message"), list(enumerate(cases.values()))
    )
    lenient_df = JOBS["catalog_validation"](spark, source, allow_final_newline=True)
    assert collect_sorted_rows(lenient_df.filter("accepted"), "feed_id") == [(5,), (8,)]


@pytest.mark.parametrize(
    ("search", "products", "categories"),
    [
        (Search(), range(11), range(7)),
        (Search(name="0"), [0, 10], [0, 1, 2]),
        (Search(name="2"), [2], [1, 2]),
        (Search(category="5"), [6], [5]),
        (Search(category="5,name=0"), [], []),
        (Search("0", "1"), [10], [1]),
        (Search(name="product1"), [1, 10], [0, 1, 2]),
        (Search(name="_"), range(11), range(7)),
        (Search(name="\\_"), [], []),
    ],
)
def test_search(spark, store, search, products, categories):
    shop = read_snapshot(spark, store)
    expected_products = [
        (
            n + 1,
            f"Product{n}",
            Decimal(CATALOG[n][1]),
            [f"Category{i}" for i in CATALOG[n][0]],
        )
        for n in products
    ]
    assert_rows_equal(find_products(shop, search), expected_products)
    expected_categories = [(f"Category{i}",) for i in categories]
    assert_rows_equal(find_categories(shop, search).select("name"), expected_categories)


def test_zero_result_searches_suggest_closest_term(spark):
    names = ["Oak Lamp", "Tin LAMP lamp", "Ramp", "Crème Pot", "Comb", "Cot"]
    expected = [
        ("xamp", 1, "lamp", 1, 2),
        (" ramp ", 1, "ramp", 0, 1),
        ("creme", 1, "crème", 1, 1),
        ("crmèe", 1, "crème", 2, 1),
        ("cots", 1, "cot", 1, 1),
        ("oal", 1, "oak", 1, 1),
        ("bicycle", 1, None, None, None),
        ("lamp" * 2_000, 1, None, None, None),
    ]
    terms = [None, "", "l_mp", *(row[0].upper() for row in expected)]
    searches = [
        (i, BASE_TIME, EMAIL, "search", None, {"name": term})
        for i, term in enumerate(terms)
    ]
    products_df = create_df(spark, list(enumerate(names)), "id long, name string")
    assert_rows_equal(
        suggest_terms(create_df(spark, searches * 2, "customer_requests"), products_df),
        expected,
    )


def test_invalid_orders_report_first_error(spark, store):
    valid_item = {"id": 1, "quantity": 1}
    missing_requests_error = "Field requests is missing."
    invalid_values = ["x", "1", 1.0, True, None, 0, -1, 2**63, [1]]
    cases = {
        **dict.fromkeys(
            [None, "", "{}", "[]", "null", '{"requests": "[]"}'], missing_requests_error
        ),
        **dict.fromkeys(
            [
                order_body([])[:-1],
                order_body([]) + " x",
                order_body([]) + "]",
                order_body([]) + ",1",
            ],
            missing_requests_error,
        ),
        order_body([]).replace('"', "'"): missing_requests_error,
        order_body([{}]): "Product id is missing for request number 0.",
        order_body([valid_item, 7]): "Product id is missing for request number 1.",
        order_body(
            [{"ID": 1, "quantity": 1}]
        ): "Product id is missing for request number 0.",
        order_body(
            [valid_item, {"id": "x"}]
        ): "Product quantity is missing for request number 1.",
        **{
            order_body(
                [{**valid_item, key: value}, {}]
            ): f"Invalid product {key} for request number 0."
            for key in valid_item
            for value in invalid_values
        },
        order_body([valid_item]).replace(
            '"id": 1', '"id": 1e0'
        ): "Invalid product id for request number 0.",
        order_body(
            [{**valid_item, "id": 10**10}]
        ): "Invalid product for request number 0.",
        '{"requests": []}': "Field address is missing.",
        order_body([valid_item], address=""): "Field address is missing.",
        order_body([valid_item], address="aaaaaa"): "Invalid address.",
        order_body([valid_item], address=None): "Invalid address.",
        order_body([valid_item], address=10**39): "Invalid address.",
        order_body(
            [valid_item], address=CUSTOMER[2:].upper(), note={"requests": 1}
        ): None,
        order_body([valid_item]).replace('"id": 1', '"id": "x", "id": 1'): None,
        order_body([valid_item]).replace(
            "{", '{"requests": 5, "address": "", ', 1
        ): None,
        order_body([{**valid_item, "quantity": 2**63 - 1}]): None,
        f" {order_body([])}\n": None,
    }
    rows = [
        (request_id, BASE_TIME, EMAIL, "order", body, None)
        for request_id, body in enumerate(cases)
    ]
    products_df = read_snapshot(spark, store)["products"]
    results_df = validate_orders(
        create_df(spark, rows, "customer_requests"), products_df
    )
    assert_rows_equal(
        results_df.select("request_id", "message"), list(enumerate(cases.values()))
    )


def test_totals_escrows_and_payouts(spark, store):
    totals = [
        (order_id, Decimal(t))
        for order_id, t in enumerate(["179", "386.20", "742.06", "789.90"], 1)
    ]
    assert_rows_equal(
        read_snapshot(spark, store)["shop_orders"].select("id", "price"), totals
    )
    assert_rows_equal(
        JOBS["escrow_settlement"](spark, store),
        [
            (1, COURIER, 179, 35, 115, 29),
            (2, COURIER, 387, 77, 248, 62),
            (3, COURIER, 743, 148, 476, 119),
        ],
    )
    assert_rows_equal(JOBS["orders_to_deliver"](spark, store), [(4, EMAIL)])
    assert JOBS["store_integrity_audit"](spark, store).isEmpty()
    assert JOBS["escrow_reconciliation"](spark, store).isEmpty()


def test_order_history_filters_by_customer(spark, store):
    history_df = JOBS["order_history"](spark, store, email=EMAIL.upper())
    product = {
        "categories": ["Category3"],
        "name": "Product5",
        "price": Decimal("26.33"),
    }
    order_header = (4, EMAIL, Decimal("789.90"), "CREATED", "2025-03-01T00:00:00")
    assert collect_sorted_rows(history_df)[3:] == [
        (*order_header, [{**product, "quantity": 30}])
    ]
    assert JOBS["order_history"](spark, store, email="else@shop.example").isEmpty()


def test_events_are_validated_against_state_from_prior_events(spark):
    steps = [
        (None, "pay", CUSTOMER, "Missing order id."),
        *(
            (order_id, "pay", CUSTOMER, "Invalid order id.")
            for order_id in ("-1", "x", "10000000000")
        ),
        ("1", "pick_up", None, "Missing address."),
        ("1", "pick_up", "", "Missing address."),
        ("1", "pick_up", "aaaa", "Invalid address."),
        ("1", "pick_up", COURIER, "Transfer not complete."),
        ("1", "deliver", CUSTOMER, "Invalid order id."),
        ("1", "pay", COURIER, "Insufficient funds."),
        ("001", "pay", CUSTOMER.upper(), None),
        ("1", "pay", CUSTOMER, "Transfer already complete."),
        ("1", "pick_up", COURIER, None),
        ("1", "deliver", COURIER, "Invalid customer account."),
        ("1", "pick_up", COURIER, "Invalid order id."),
        ("1", "deliver", CUSTOMER, None),
        ("1", "deliver", CUSTOMER, "Invalid order id."),
        ("1", "pick_up", COURIER, "Invalid order id."),
        ("1", "pay", CUSTOMER, "Insufficient funds."),
        ("2", "pick_up", NOBODY, None),
        ("2", "pick_up", COURIER, "Invalid order id."),
        ("2", "deliver", CUSTOMER, "Delivery not complete."),
        ("2", "pay", CUSTOMER, None),
        ("2", "pay", CUSTOMER, None),
    ]
    amounts = {1: 179, 2: 0}
    orders = [
        (order_id, "CREATED", Decimal(amount), BASE_TIME, EMAIL, "")
        for order_id, amount in amounts.items()
    ]
    escrows = [
        (order_id, CUSTOMER, None, amount, False, False)
        for order_id, amount in amounts.items()
    ]
    shop = {
        "shop_orders": create_df(spark, orders, "shop_orders"),
        "escrows": create_df(spark, escrows, "escrows"),
    }
    events = [(seq, BASE_TIME, *step[:3], EMAIL) for seq, step in enumerate(steps)]
    results_df = validate_events(create_df(spark, events, "order_events"), shop)
    assert_rows_equal(
        results_df.select("seq", "message"),
        [(seq, step[3]) for seq, step in enumerate(steps)],
    )


@pytest.mark.parametrize(
    ("placed", "delivered", "units", "ranking"),
    [
        (2, 1, {0: (2, 2), 1: (3, 8)}, "0123456"),
        (2, 2, {0: (4, 0), 1: (11, 0)}, "0123456"),
        (3, 2, {0: (4, 0), 1: (11, 0), 4: (0, 22), 6: (0, 22)}, "0123456"),
        (3, 3, {0: (4, 0), 1: (11, 0), 4: (22, 0), 6: (22, 0)}, "5601234"),
        (4, 3, {0: (4, 0), 1: (11, 0), 4: (22, 0), 5: (0, 30), 6: (22, 0)}, "5601234"),
        (4, 4, {0: (4, 0), 1: (11, 0), 4: (22, 0), 5: (30, 0), 6: (22, 0)}, "3560124"),
    ],
)
def test_reports_as_orders_progress(spark, store, placed, delivered, units, ranking):
    snapshot = read_snapshot(spark, store)
    statuses = [
        (order_id, "COMPLETE" if order_id <= delivered else "CREATED")
        for order_id in range(1, placed + 1)
    ]
    shop = {name: snapshot[name] for name in snapshot.tables}
    shop["shop_orders"] = create_df(spark, statuses, "id long, status string")
    assert_rows_equal(
        product_report(shop), [(f"Product{n}", *counts) for n, counts in units.items()]
    )
    expected_ranking = [
        (position, f"Category{n}") for position, n in enumerate(ranking, 1)
    ]
    assert_rows_equal(
        category_report(shop).select("position", "name"), expected_ranking
    )


def test_report_documents_are_plain_json(spark, store, tmp_path):
    def read_document(name: str) -> dict:
        path = read_snapshot(spark, str(tmp_path)).files[name]
        return json.loads(local_path(path).read_text(encoding="utf-8"))

    assert (
        JOBS["statistics_report"](spark, store, str(tmp_path), ["categories"]).count()
        == 7
    )
    assert (
        JOBS["statistics_report"](spark, store, str(tmp_path), ["products"]).count()
        == 5
    )
    assert read_document("categories") == {
        "statistics": [f"Category{n}" for n in "5601234"]
    }
    assert {"name": "Product5", "sold": 0, "waiting": 30} in read_document("products")[
        "statistics"
    ]


def test_user_registration_deletion_and_reregistration(spark, tmp_path):
    password = "made-up-secret"
    register = "register_customer"
    steps = [
        (register, None, "", None, None, "Field forename is missing."),
        (register, None, " ", None, None, "Field surname is missing."),
        (register, "", " ", " ", None, "Field email is missing."),
        (register, " ", " ", " ", "", "Field password is missing."),
        *(
            (register, email, " ", " ", " ", "Invalid email.")
            for email in (" ", "ann", "ann@", "ann@shop", "ann@shop.", "ann@shop.e")
        ),
        (register, EMAIL, "Ann", "Lee", "🌿" * 7, "Invalid password."),
        (
            register,
            "Owner@shop.example",
            "Ann",
            "Lee",
            password,
            "Email already exists.",
        ),
        (register, EMAIL, "Ann", "Lee", password, None),
        ("delete", EMAIL.upper(), None, None, None, None),
        ("delete", EMAIL, None, None, None, "Unknown user."),
        ("delete", None, None, None, None, "Unknown user."),
        ("register_courier", EMAIL, "Anna", "Lee", password, None),
    ]
    owner = (40, "owner@shop.example", "Olga", "Berg", "owner")
    requests = [(seq, BASE_TIME, *step[:-1]) for seq, step in enumerate(steps)]
    source = write_export(
        tmp_path / "source", shop_users=[owner], user_requests=requests * 2
    )
    users_df = JOBS["user_request_replay"](spark, source, str(tmp_path / "store"))
    assert_rows_equal(
        users_df,
        [(*owner, None), (42, EMAIL, "Anna", "Lee", "courier", len(steps) - 1)],
    )
    outcomes_df = read_snapshot(spark, str(tmp_path / "store"))["account_outcomes"]
    assert_rows_equal(
        outcomes_df.select("seq", "message"),
        [(seq, step[-1]) for seq, step in enumerate(steps)],
    )
