"""Tests for column functions on boundary and invalid values."""

import re
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from itertools import product
from random import Random

from pyspark.sql.functions import array, col, lit, regexp_like

from tests.support import assert_rows_equal, create_df
from tillhouse.functions import dates
from tillhouse.functions.accounts import canonical_account, is_account, is_zero_account
from tillhouse.functions.emails import EMAIL_PATTERN, is_email
from tillhouse.functions.money import (
    escrow_amount,
    line_amount,
    parse_price,
    split_escrow,
)
from tillhouse.functions.search_terms import term_regex
from tillhouse.operators.matching import match_terms


def assert_function_results(spark, func, cases: dict, dtype: str = "string") -> None:
    df = create_df(spark, [(value,) for value in cases], f"value {dtype}").repartition(
        1
    )
    assert_rows_equal(df.select("value", func(col("value"))), list(cases.items()))


def test_valid_prices_are_rounded_half_up_to_cents(spark):
    cases = {
        "41.3": "41.30",
        " \t2\r": "2.00",
        ".5": "0.50",
        "5.": "5.00",
        "+1E2": "100.00",
        "1999e-2": "19.99",
        "0.005": "0.01",
        "2.675": "2.68",
        "0" * 60 + "7": "7.00",
        "1." + "0" * 60 + "9": "1.00",
        "0." + "0" * 60 + "1e61": "1.00",
        "1" + "0" * 60 + "e-60": "1.00",
        "9999999999999999.994": "9999999999999999.99",
    }
    assert_function_results(
        spark, parse_price, {text: Decimal(price) for text, price in cases.items()}
    )


def test_invalid_prices_parse_to_null(spark):
    invalid_prices = [
        "",
        ".",
        "x",
        "0",
        "-1.2",
        "0.004",
        "nan",
        "inf",
        "1d",
        "0x1p3",
        "1_000",
        "1 000",
    ]
    invalid_prices += [
        "1e",
        "1e16",
        "9999999999999999.995",
        "1e-999999999",
        "1e99999999999",
        "٣",
        " 1",
    ]
    assert_function_results(spark, parse_price, dict.fromkeys([*invalid_prices, None]))


def test_escrow_amount_has_no_floating_point_error(spark):
    def compute_escrow(quantity):
        return escrow_amount(line_amount(quantity, lit(Decimal("0.07"))))

    assert_function_results(spark, compute_escrow, {100: 7, 101: 8, 0: 0}, "bigint")


def test_payouts_truncate_towards_zero_without_overflow(spark):
    max_long = 2**63 - 1
    courier_payout = max_long // 5
    owner_payout = (max_long - max_long // 5) * 4 // 5
    cases = {
        251: [50, 160, 41],
        0: [0, 0, 0],
        4: [0, 3, 1],
        -251: [-50, -160, -41],
        max_long: [
            courier_payout,
            owner_payout,
            max_long - courier_payout - owner_payout,
        ],
    }
    assert_function_results(
        spark, lambda amount: array(*split_escrow(amount).values()), cases, "bigint"
    )


def test_account_validation_and_normalization(spark):
    digits = "aB" * 20
    valid = dict.fromkeys([digits, f"0x{digits}", f"0X{digits}"], True)
    invalid = [
        "",
        "0x",
        digits[1:],
        digits + "0",
        f" {digits}",
        f"{digits}\n",
        f"0x0x{digits}",
    ]
    assert_function_results(spark, is_account, valid | dict.fromkeys(invalid, False))
    assert_function_results(
        spark, canonical_account, dict.fromkeys(valid, "0x" + "ab" * 20) | {None: None}
    )
    assert_function_results(
        spark, is_zero_account, {"0" * 40: True, "0X" + "0" * 40: True, "0x0": False}
    )


def test_email_validation_matches_python_regex(spark):
    # Synthetic addresses built from parts that cover the pattern's edge cases.
    parts = (
        ["ann", "_a", ".a", "a+b", "é", " a", ""],
        ["@", ""],
        ["shop.", "a.b-c.", ".", "shop"],
        ["c", "com", "example", "examples", "c|", "||"],
        ["", " (work)", "1", "_", "é", "²", "́", "\n", ".x"],
    )
    emails = ["".join(combination) for combination in product(*parts)]
    assert_function_results(
        spark,
        is_email,
        {email: bool(re.match(EMAIL_PATTERN, email)) for email in emails},
    )
    assert_function_results(
        spark, is_email, {"a@b.co " + "🌿" * 249: True, "a@b.co " + "🌿" * 250: False}
    )


@cache
def fits(pattern: str, name: str) -> bool:
    if not pattern:
        return not name
    if pattern[0] == "%":
        return any(fits(pattern[1:], name[offset:]) for offset in range(len(name) + 1))
    if pattern[0] == "\\":
        return name[:1] == pattern[1] and fits(pattern[2:], name[1:])
    return bool(name) and pattern[0] in ("_", name[0]) and fits(pattern[1:], name[1:])


def test_match_terms_agrees_with_brute_force(skewed):
    rng = Random(1)

    def generate_text(max_length: int) -> str:
        return "".join(rng.choices("aaaabbb%_\\.*(\n🌿é", k=rng.randint(0, max_length)))

    names = [generate_text(12) for _ in range(120)]
    terms = {generate_text(5) for _ in range(400)} | {name[1:9] for name in names}
    result = match_terms(
        create_df(skewed, [(term,) for term in terms], "term string"),
        create_df(
            skewed, list(enumerate(map(str.upper, names))), "id long, name string"
        ),
    )
    expected = [
        (t, i) for t in terms for i, name in enumerate(names) if fits(f"%{t}%", name)
    ]
    assert_rows_equal(result, expected)


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    def matches(term):
        return regexp_like(lit("a" * 200), term_regex(term))

    assert_function_results(
        spark, matches, {"a%" * 100 + "b": False, "a%" * 100: True, "%" * 50_000: True}
    )


def test_date_functions_ignore_session_time_zone(skewed):
    # This time falls in the daylight saving time gap in America/New_York.
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 5, 999999)
    df = create_df(skewed, [(dst_gap_time,)], "ts timestamp_ntz")
    seconds_since_midnight = dates.seconds_between(
        dates.start_of_day("2025-03-09"), col("ts")
    )
    assert_rows_equal(
        df.select(
            dates.format_iso_seconds("ts"),
            dates.week_start("ts"),
            seconds_since_midnight,
        ),
        [("2025-03-09T02:30:05", date(2025, 3, 3), Decimal("9005.999999"))],
    )
