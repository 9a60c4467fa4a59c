"""Validate and load signup requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tidyroster.operators import signups
from tidyroster.operators.profiling import credential_emails
from tidyroster.sources.scratch import materialize
from tidyroster.sources.store import TableStore

DECISIONS = "signup_decisions"
ACCEPTED = "accepted_signups"
REJECTED = "quarantine/rejected_signups"
LOADED = "loaded_signups"
UNLOADABLE = "quarantine/unloadable_signups"


def validate_signups(
    store: TableStore, batch: DataFrame, auth: DataFrame, users: DataFrame
) -> DataFrame:
    """Check a batch against the constraints and split it into accepted and rejected requests.

    Accepted requests are appended to a table with the batch's schema, ready for ``append_signups``.
    Emails and usernames accepted in earlier batches stay reserved, and a redelivered request keeps
    its original outcome. Returns ``(request_id, outcome)``.
    """
    requests = materialize(signups.parse_requests(batch))
    new_requests = store.unseen(DECISIONS, requests, "request_id")
    emails = auth.select("email")
    usernames = users.select("username")
    if DECISIONS in store:
        reserved = store.read(DECISIONS).filter("outcome = 'accepted'")
        emails = emails.union(reserved.select("email"))
        usernames = usernames.union(reserved.select("username"))

    outcomes = materialize(signups.classify_requests(new_requests, emails, usernames))
    classified = requests.join(outcomes, "request_id")
    store.publish(
        append={
            DECISIONS: classified.select("request_id", "outcome", "email", "username"),
            ACCEPTED: classified.filter("outcome = 'accepted'").select(batch.columns),
            REJECTED: classified.filter("outcome != 'accepted'").select(
                *batch.columns, "outcome"
            ),
        }
    )
    decisions = store.read(DECISIONS).select("request_id", "outcome")
    return decisions.join(requests, "request_id", "left_semi")


def append_signups(
    store: TableStore, batch: DataFrame, now: datetime | None = None
) -> None:
    """Append an ``auth`` and a ``users`` row to the store for each request not yet loaded.

    Constraints are not checked here; see ``validate_signups``. The new rows and their request ids
    are published atomically, so a batch can safely be redelivered at any point.
    """
    requests = materialize(signups.parse_requests(batch, now))
    new_requests = store.unseen(
        LOADED, requests.filter("is_loadable").drop("payload"), "request_id"
    )
    with_ids = signups.assign_ids(new_requests, store.read("auth"), store.read("users"))
    unloadable = requests.filter("NOT is_loadable").select(batch.columns)
    store.publish(
        append={
            **signups.build_account_rows(with_ids),
            LOADED: with_ids.select("request_id", "user_id", "auth_id"),
            UNLOADABLE: store.unseen(UNLOADABLE, unloadable, "request_id"),
        }
    )


def read_loaded_accounts(store: TableStore) -> DataFrame:
    """Return each loaded request with its assigned ids and current account values."""
    user_columns = (
        "full_name",
        "username",
        "birth_date",
        "phone_number",
        "created_at",
        "updated_at",
    )
    return (
        store.read(LOADED)
        .join(credential_emails(store.read("auth")), "auth_id")
        .join(store.read("users").selectExpr("id AS user_id", *user_columns), "user_id")
        .select("request_id", "user_id", "auth_id", "email", *user_columns)
    )
