"""Validate logins against account history, and authorize requests against login history.

Both are as-of joins, implemented by unioning the two sides into one timeline per email and
aggregating over preceding rows. This spreads even a hot key, such as an email under attack, across
many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, struct, when

from tillhouse.functions.checks import (
    first_matching_rule,
    null_as_false,
    is_null_or_empty,
)
from tillhouse.functions.emails import is_email
from tillhouse.model import ORDER_ACTIONS, ROUTES, Tables
from tillhouse.operators.merging import union_all
from tillhouse.operators.ordering import (
    with_preceding_aggregates,
    preceding_max,
    with_position,
)
from tillhouse.plans.relations import customer_key
from tillhouse.plans.users.access import ALLOWED_ACTIONS, TOKEN_TTL, get_shop_calls
from tillhouse.plans.users.registry import (
    INVALID_EMAIL,
    FIELD_MISSING,
    is_deletion,
    validate_account_requests,
    is_registration,
    screen_requests,
)
from tillhouse.scratch import materialize
from tillhouse.sources.snapshots import open_draft, publish, read_snapshot

# The caller gets exactly the same message for an unknown user and for a wrong password.
INVALID_CREDENTIALS = "Invalid credentials."
AUTHORIZED = "authorized"


def build_account_history(screened: DataFrame, users: DataFrame) -> DataFrame:
    """Return the ownership changes of each email as ``email_key, ts, seq, user``.

    ``user`` is an ``id, role`` struct, or null after a deletion. Existing users have a null ``ts``,
    meaning valid from the start. If several share an email, the one with the lowest id is used.
    """
    accepted = materialize(
        validate_account_requests(screened, users).filter("accepted")
    )
    max_id = users.agg(F.max("id")).first()[0] or 0
    new_users = with_position(
        accepted.filter(is_registration()), ["seq"], "id", after=max_id
    )
    user = struct("id", "role")
    return union_all(
        new_users.select("email_key", "ts", "seq", user.alias("user")),
        accepted.filter(is_deletion()).select("email_key", "ts", "seq"),
        users.groupBy(lower("email").alias("email_key")).agg(F.min(user).alias("user")),
    )


def validate_logins(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate login attempts and validate them against :func:`build_account_history` output."""
    logins = attempts.distinct().withColumns(
        {"email_key": lower("email"), "tries": lit(True)}
    )
    # Account changes have a null "tries" flag, so they sort before attempts at the same timestamp.
    change = when(col("tries").isNull(), struct("ts", "seq", "user"))
    timeline = with_preceding_aggregates(
        union_all(accounts, logins),
        ["email_key"],
        ["ts", "tries", "seq"],
        {"last": preceding_max(change)},
    )
    user = col("last.user")
    accepted = col("message").isNull()
    message = first_matching_rule(
        (is_null_or_empty(col("email")), FIELD_MISSING % "email"),
        (~col("password_sent"), FIELD_MISSING % "password"),
        (~is_email(col("email")), INVALID_EMAIL),
        (user.isNull() | ~null_as_false(col("password_matched")), INVALID_CREDENTIALS),
    )
    return (
        timeline.filter("tries")
        .withColumn("message", message)
        .select(
            "seq",
            "ts",
            "email",
            accepted.alias("accepted"),
            "message",
            (col("message").eqNullSafe(INVALID_CREDENTIALS) & user.isNull()).alias(
                "unknown_user"
            ),
            when(accepted, user["id"]).alias("user_id"),
            when(accepted, user["role"]).alias("role"),
            when(accepted, col("ts") + lit(TOKEN_TTL)).alias("expires_at"),
        )
    )


def get_protected_calls(shop: Tables) -> DataFrame:
    """Return ``source, entry_id, ts, email, action`` for distinct requests that require a login."""
    deletions = (
        shop["user_requests"]
        .filter(is_deletion())
        .select(lit("user_requests"), "seq", "ts", customer_key(), "action")
    )
    is_known_action = when(
        col("source") == "order_events", col("action").isin(*ORDER_ACTIONS)
    )
    known_calls = get_shop_calls(shop).filter(
        is_known_action.otherwise(col("action").isin(*ROUTES))
    )
    return known_calls.union(deletions).distinct()


def authorize_calls(calls: DataFrame, logins: DataFrame) -> DataFrame:
    """Return each call's authorization ``outcome`` and the latest validated login it is based on.

    All logins have the same TTL, so only the latest login per role needs an expiry check.
    """
    accepted_logins = logins.filter("accepted").select(
        customer_key(), "ts", "seq", "role", "expires_at"
    )
    login = struct("expires_at", "seq")
    role = col("role")
    latest_by_role = {
        name: preceding_max(when(role == name, login)) for name in ALLOWED_ACTIONS
    }
    latest_by_role["any_role"] = preceding_max(when(role.isNotNull(), login))
    # Logins have a null source, so they sort before calls at the same timestamp.
    sort_keys = ["ts", "source", "entry_id", "seq"]
    timeline = with_preceding_aggregates(
        union_all(accepted_logins, calls), ["email"], sort_keys, latest_by_role
    )

    def is_active(candidate: Column) -> Column:
        return candidate["expires_at"] > col("ts")

    action = col("action")
    last_login = col("any_role")
    role_rules = (
        (action.isin(*actions), col(name)) for name, actions in ALLOWED_ACTIONS.items()
    )
    role_login = first_matching_rule(*role_rules).otherwise(last_login)
    outcome = first_matching_rule(
        (is_active(role_login), AUTHORIZED),
        (is_active(last_login), "wrong_role"),
        (last_login.isNotNull(), "expired"),
    )
    return timeline.filter(col("source").isNotNull()).select(
        "source",
        "entry_id",
        "email",
        outcome.otherwise("no_login").alias("outcome"),
        when(is_active(role_login), role_login)
        .otherwise(last_login)["seq"]
        .alias("login_seq"),
    )


def _get_validated_logins(shop: Tables) -> DataFrame:
    accounts = build_account_history(
        screen_requests(shop["user_requests"]), shop["shop_users"]
    )
    return validate_logins(shop["login_attempts"], accounts)


def login_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate each login attempt against the accounts as of its timestamp and publish the results.

    Attempts are evaluated independently, and the user table is not modified.
    """
    return publish(
        target,
        login_audit=_get_validated_logins(read_snapshot(spark, source)).drop("ts"),
    )


def request_authorization(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Check that each request had an active login with the required role, and quarantine failures.

    A login is valid for one hour, even if the account is deleted in the meantime. Users of any role
    may delete their own account.
    """
    shop = read_snapshot(spark, source)
    draft = open_draft(spark, target)
    draft.write(
        request_authorization=authorize_calls(
            get_protected_calls(shop), _get_validated_logins(shop)
        )
    )
    unauthorized = draft["request_authorization"].filter(col("outcome") != AUTHORIZED)
    draft.write(unauthorized_requests=unauthorized)
    return draft.commit()["request_authorization"]
