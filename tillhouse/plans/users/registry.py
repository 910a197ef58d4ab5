"""User registration and deletion. Each lowercased email belongs to at most one user at a time.

Passwords are validated for length and dropped as soon as the log is read, so they never reach a
shuffle, scratch table or output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lower, struct, when

from tillhouse.functions.checks import first_matching_rule, is_null_or_empty
from tillhouse.functions.emails import is_email
from tillhouse.model import COURIER, CUSTOMER
from tillhouse.operators.merging import union_all
from tillhouse.operators.ordering import (
    with_preceding_aggregates,
    preceding_max,
    with_position,
)
from tillhouse.operators.skew import flag_matches, skew_join
from tillhouse.plans.bookkeeping import get_max_ids, ensure_bucketed, filter_unprocessed
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import Draft, open_draft, list_periods, read_snapshot

REGISTRATION_ROLES = {"register_customer": CUSTOMER, "register_courier": COURIER}
DELETE = "delete"

# Required fields in validation order, password length limits, and user-facing error messages.
REQUIRED_FIELDS = ("forename", "surname", "email", "password")
PASSWORD_LENGTH_RANGE = (8, 256)
FIELD_MISSING = "Field %s is missing."
INVALID_EMAIL = "Invalid email."
INVALID_PASSWORD = "Invalid password."
EMAIL_TAKEN = "Email already exists."
UNKNOWN_USER = "Unknown user."

OUTCOMES = "account_outcomes"


def is_registration() -> Column:
    """Return whether a request is a registration."""
    return col("action").isin(*REGISTRATION_ROLES)


def is_deletion() -> Column:
    """Return whether a request is a deletion."""
    return col("action") == DELETE


def screen_requests(requests: DataFrame) -> DataFrame:
    """Select account requests, record field errors in ``form_error`` and drop the password."""
    form_error = first_matching_rule(
        *(
            (is_null_or_empty(col(name)), FIELD_MISSING % name)
            for name in REQUIRED_FIELDS
        ),
        (~is_email(col("email")), INVALID_EMAIL),
        (~length("password").between(*PASSWORD_LENGTH_RANGE), INVALID_PASSWORD),
    )
    account_requests = requests.filter(is_registration() | is_deletion())
    return account_requests.withColumn(
        "form_error", when(is_registration(), form_error)
    ).drop("password")


def validate_account_requests(screened: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate and validate requests in ``seq`` order, adding ``accepted`` and ``message``.

    An email is always taken after a well-formed registration and available after a deletion, even
    if that request was rejected. Its state therefore depends only on the latest such request.
    """
    email_key = lower("email").alias("email_key")
    keyed = screened.select("*", email_key)
    flagged = flag_matches(
        keyed.distinct(),
        users.select(email_key).distinct(),
        "email_key",
        "stored",
        probe=keyed,
    )
    state_change = when(
        col("form_error").isNull(), struct("seq", is_registration().alias("takes"))
    )
    with_state = with_preceding_aggregates(
        flagged, ["email_key"], ["seq"], {"latest": preceding_max(state_change)}
    )
    is_taken = coalesce("latest.takes", "stored")
    message = coalesce(
        "form_error",
        first_matching_rule(
            (is_registration() & is_taken, EMAIL_TAKEN),
            (is_deletion() & ~is_taken, UNKNOWN_USER),
        ),
    )
    role_rules = [
        (col("action") == action, role) for action, role in REGISTRATION_ROLES.items()
    ]
    return (
        with_state.withColumns(
            {"role": first_matching_rule(*role_rules), "message": message}
        )
        .withColumn("accepted", col("message").isNull())
        .drop("form_error", "stored", "latest")
    )


def _exclude_deleted_users(users: DataFrame, validated: DataFrame) -> DataFrame:
    """Drop users whose email was deleted after their ``seq``, which is null for existing users."""
    latest_deletions = (
        validated.filter(col("accepted") & is_deletion())
        .groupBy("email_key")
        .agg(F.max("seq").alias("erased_at"))
    )
    joined = skew_join(
        users.withColumn("email_key", lower("email")),
        latest_deletions,
        "email_key",
        "left",
    )
    is_active = col("erased_at").isNull() | (col("erased_at") < col("seq"))
    return joined.filter(is_active).select(*users.columns)


def apply_account_requests(draft: Draft, screened: DataFrame) -> DataFrame:
    """Apply unprocessed screened requests to the draft and return the updated users.

    Newly added users carry the ``seq`` of their registration.
    """
    existing_users = draft["shop_users"]
    validated, new_users, num_deleted = _record_outcomes(
        draft, screened, existing_users
    )
    users = union_all(existing_users, new_users)
    if num_deleted:
        users = _exclude_deleted_users(users, validated)
        draft.write(shop_users=users.drop("seq"))
    else:
        draft.append(shop_users=new_users.drop("seq"))
    return users


def merge_account_requests(draft: Draft, screened: DataFrame) -> None:
    """Merge a small, materialized batch, touching only the user buckets for its emails."""
    bucket = ensure_bucketed(draft, "shop_users", lower("email"))
    candidate_users = draft.read_periods("shop_users", list_periods(screened, bucket))
    validated, new_users, _ = _record_outcomes(draft, screened, candidate_users)

    def merge_users(existing: DataFrame, inserts: DataFrame) -> DataFrame:
        return _exclude_deleted_users(union_all(existing, inserts), validated).drop(
            "seq"
        )

    affected_buckets = list_periods(validated.filter("accepted"), bucket)
    draft.merge_periods("shop_users", new_users, merge_users, bucket, affected_buckets)


def _record_outcomes(
    draft: Draft, screened: DataFrame, existing_users: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Record request outcomes and return the validated requests, new users and deletion count."""
    unprocessed = filter_unprocessed(screened, "seq", draft, OUTCOMES)
    validated, (max_existing_id,) = run_concurrently(
        draft.spark,
        lambda: materialize(validate_account_requests(unprocessed, existing_users)),
        lambda: get_max_ids(draft, "shop_users"),
    )
    is_new_user = col("accepted") & is_registration()
    num_added, num_deleted = (
        validated.filter("accepted")
        .agg(*map(count_if, (is_new_user, is_deletion())))
        .first()
    )

    # Keep a high-water mark in the notes so that ids of deleted users are never reused.
    last_id = max(max_existing_id, draft.notes.get("last_user_id", max_existing_id))
    draft.notes["last_user_id"] = last_id + num_added
    new_users = with_position(
        validated.filter(is_new_user), ["seq"], "id", after=last_id
    )
    outcomes = union_all(new_users, validated.filter(~is_new_user)).withColumnRenamed(
        "id", "user_id"
    )
    draft.append(
        account_outcomes=outcomes.select(
            "seq", "action", "email", "role", "accepted", "message", "user_id"
        ),
        rejected_accounts=validated.filter(~col("accepted")).select(
            "seq", "ts", "action", "email", "forename", "surname", "message"
        ),
    )
    return validated, new_users.select(*existing_users.columns, "seq"), num_deleted


def _update_users(
    spark: SparkSession, source: str, target: str | None, predicate: Column
) -> tuple[DataFrame, DataFrame]:
    """Apply requests matching ``predicate``, publish the snapshot and return outcomes and users."""
    shop = read_snapshot(spark, source)
    draft = open_draft(spark, target, base=shop)
    users = apply_account_requests(
        draft, screen_requests(shop["user_requests"].filter(predicate))
    )
    return draft.commit()[OUTCOMES].filter(predicate), users


def user_import(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add one user per valid registration with a new email and return all registration outcomes."""
    outcomes, _ = _update_users(spark, source, target, is_registration())
    return outcomes.drop("action")


def user_erasure(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete users by email, keeping their orders, and return all deletion outcomes."""
    outcomes, _ = _update_users(spark, source, target, is_deletion())
    return outcomes.select("seq", "email", "accepted", "message")


def user_request_replay(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay registrations and deletions in sequence order and return the user table."""
    _, users = _update_users(spark, source, target, is_registration() | is_deletion())
    return users
