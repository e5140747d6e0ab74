"""Bulk validation and updates for the account table, whose ids, e-mails and phones are unique."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    count_if,
    length,
    lit,
    max_by,
    size,
    struct,
    when,
)

from holdfast.functions.columns import (
    any_of,
    melt,
    matching_condition_names,
    union_with_source,
)
from holdfast.functions.text import is_email, is_phone
from holdfast.kernels.account_replay import APPLIED, EXISTING, UNIQUE_FIELDS
from holdfast.operators.skew import salted_join
from holdfast.session import checkpointed

FIELDS = ("username", "email", "phone", "user_role")
REQUIRED_FIELDS = ("username", "phone", "user_role")
ROLES = ("admin", "manager", "supervisor", "guest")


def is_field_supplied(field: str) -> Column:
    """Return whether a change sets the field, even to null: always for inserts, and for patches that list it."""
    change_type = col("change_type")
    return change_type.isin("insert", EXISTING) | (
        (change_type == "patch") & array_contains("supplied", field).eqNullSafe(True)
    )


def clears_required_field() -> Column:
    return any_of(
        is_field_supplied(field) & col(field).isNull() for field in REQUIRED_FIELDS
    )


def accounts_to_changes(accounts: DataFrame) -> DataFrame:
    """Convert accounts to change records with a null timestamp, so they sort before all other changes."""
    return accounts.withColumns(
        {
            "change_type": lit(EXISTING),
            "ts": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("bigint"),
            "supplied": lit(None).cast("array<string>"),
        }
    )


def extract_contact_claims(changes: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot changes to one row per supplied e-mail or phone, as ``field`` and ``value``."""
    supplied_contacts = {
        field: when(is_field_supplied(field), col(field)) for field in UNIQUE_FIELDS
    }
    return melt(changes, supplied_contacts, id_columns, "field").filter(
        col("value").isNotNull()
    )


def validate_contacts(changes: DataFrame) -> DataFrame:
    """List the supplied fields that fail validation for each insert and patch. A patch may clear the e-mail."""
    change_type = col("change_type")
    email = col("email")
    rules = {
        "username": length("username").between(1, 50),
        "email": ((length(email) <= 30) & is_email(email))
        | (email.isNull() & (change_type == "patch")),
        "phone": is_phone(col("phone")),
        "user_role": col("user_role").isin(*ROLES),
    }
    invalid_fields = matching_condition_names(
        {
            field: is_field_supplied(field) & ~rule.eqNullSafe(True)
            for field, rule in rules.items()
        }
    )
    validated = changes.filter(change_type.isin("insert", "patch")).select(
        "change_id", invalid_fields.alias("bad_fields")
    )
    return validated.distinct().select(
        "change_id", (size("bad_fields") == 0).alias("is_valid"), "bad_fields"
    )


def lookup_accounts(
    accounts: DataFrame, keys: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Return the accounts that match ``keys`` on each of the columns, labelled in ``matched_by``."""

    def find_matches(column: str) -> DataFrame:
        return accounts.join(
            keys.select(column).distinct(), column, "left_semi"
        ).select(*accounts.columns)

    return union_with_source(
        {label: find_matches(column) for label, column in columns.items()}, "matched_by"
    )


def apply_changes(accounts: DataFrame, accepted_changes: DataFrame) -> DataFrame:
    """Merge already validated changes into the account table.

    Each field comes from the latest change that supplies it. Using a plain aggregation combines
    an account's changes before the shuffle, however many it has.
    """
    sort_key = struct("ts", "change_id")
    change_log = accounts_to_changes(accounts).unionByName(
        accepted_changes, allowMissingColumns=True
    )
    latest = change_log.groupBy("account_id").agg(
        *[
            max_by(field, when(is_field_supplied(field), sort_key)).alias(field)
            for field in FIELDS
        ],
        max_by("change_type", sort_key).alias("last_change"),
    )
    return latest.filter(col("last_change") != "delete").drop("last_change")


def validate_patches(accounts: DataFrame, patches: DataFrame) -> DataFrame:
    """Add the ``outcome`` of each distinct patch, validated as one batch rather than sequentially.

    Each contact has one owner for the whole batch: the lowest account id that holds it, or else
    the account of the earliest otherwise valid patch that supplies it.
    """
    joined_patches = salted_join(
        patches,
        accounts.select("account_id", lit(True).alias("_exists")),
        ["account_id"],
        "left",
    )
    validation_error = when(col("_exists").isNull(), "not_found").when(
        clears_required_field(), "missing_field"
    )
    checked_patches = checkpointed(joined_patches.withColumn("_flaw", validation_error))

    claim_columns = ("ts", "change_id", "account_id")
    claims = extract_contact_claims(
        checked_patches.filter(col("_flaw").isNull()), *claim_columns
    )
    owners = (
        extract_contact_claims(accounts_to_changes(accounts), *claim_columns)
        .unionByName(claims)
        .groupBy("field", "value")
        .agg(F.min(struct(*claim_columns))["account_id"].alias("owner"))
    )
    conflicts = (
        salted_join(claims, owners, ["field", "value"])
        .filter(col("owner") != col("account_id"))
        .groupBy("change_id")
        .agg(concat(F.min("field"), lit("_taken")).alias("_clash"))
    )
    outcome = coalesce("_flaw", "_clash", lit(APPLIED))
    return checked_patches.join(conflicts, "change_id", "left").select(
        *patches.columns, outcome.alias("outcome")
    )


def validate_deletes(accounts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Add the ``outcome`` of each distinct delete. Only the first delete of an existing account is applied."""
    first_deletes = deletes.groupBy("account_id").agg(
        F.min(struct("ts", "change_id"))["change_id"].alias("change_id")
    )
    applied_deletes = first_deletes.join(accounts, "account_id", "left_semi").select(
        "change_id", lit(APPLIED).alias("outcome")
    )
    return deletes.join(applied_deletes, "change_id", "left").fillna(
        "not_found", ["outcome"]
    )


def count_outcomes_per_account(outcomes: DataFrame) -> DataFrame:
    is_applied = col("outcome") == APPLIED
    return outcomes.groupBy("account_id").agg(
        count_if(is_applied).alias("applied"), count_if(~is_applied).alias("rejected")
    )
