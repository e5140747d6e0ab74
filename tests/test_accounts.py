"""Compare account change processing with a sequential reference replay. All contact details are synthetic."""

import random

import pytest

from holdfast.operators import account_log
from holdfast.operators.account_log import judge_in_order
from holdfast.plans import account_table
from holdfast.plans.account_table import AccountTable
from holdfast.session import create_small_df
from holdfast.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, at

FIELDS = ("username", "email", "phone", "user_role")


def replay_changes(
    accounts: list[dict], changes: list[dict]
) -> tuple[list[tuple], dict[int, str]]:
    table = {
        account["account_id"]: {field: account.get(field) for field in FIELDS}
        for account in accounts
    }
    outcomes = {}
    for change in sorted(
        {c["change_id"]: c for c in changes}.values(),
        key=lambda c: (c["ts"], c["change_id"]),
    ):
        change_type, key = change["change_type"], change["account_id"]
        supplied_fields = {"insert": FIELDS, "patch": change.get("supplied") or ()}.get(
            change_type, ()
        )
        updates = {
            field: change.get(field) for field in FIELDS if field in supplied_fields
        }
        other_rows = [
            row
            for account_id, row in table.items()
            if account_id != key or change_type == "insert"
        ]
        violations = {
            "unknown_type": change_type not in ("insert", "patch", "delete"),
            "missing_field": any(
                value is None for field, value in updates.items() if field != "email"
            ),
            "not_found": change_type != "insert" and key not in table,
            "email_taken": updates.get("email") is not None
            and any(row["email"] == updates["email"] for row in other_rows),
            "phone_taken": any(
                row["phone"] == updates.get("phone") for row in other_rows
            ),
            "id_taken": change_type == "insert" and key in table,
        }
        outcomes[change["change_id"]] = next(
            (reason for reason, violated in violations.items() if violated), "applied"
        )
        if not any(violations.values()):
            table[key] = table.get(key, {}) | updates
            if change_type == "delete":
                del table[key]
    return [(key, *row.values()) for key, row in table.items()], outcomes


def generate_conflicting_changes(
    seed: int, cluster_sizes: list[int]
) -> tuple[list[dict], list[dict]]:
    """Generate accounts and clusters of changes that conflict on a few IDs and contacts, often with tied timestamps."""
    rng = random.Random(seed)

    def make_account(cluster: int, index: int) -> dict:
        email = rng.choice([None, *[f"{cluster}-{n}@example.org" for n in range(6)]])
        contacts = {"email": email, "phone": f"{cluster}-{rng.randrange(6)}"}
        return {
            "account_id": 100 * cluster + index,
            "username": str(rng.random()),
            "user_role": "guest",
            **contacts,
        }

    accounts = [
        make_account(cluster, index)
        for cluster in range(len(cluster_sizes))
        for index in range(3)
    ]
    changes = [
        make_account(cluster, rng.randrange(6))
        | {
            "change_id": 100 * cluster + index,
            "ts": at(rng.randrange(20)),
            "change_type": rng.choice(["insert", "insert", "patch", "patch", "delete"]),
            "supplied": rng.sample(FIELDS, rng.randrange(4)),
            "user_role": rng.choice(["admin"] * 9 + [None]),
        }
        for cluster, size in enumerate(cluster_sizes)
        for index in range(size)
    ]
    return accounts, changes


def generate_conflict_chain(length: int) -> list[dict]:
    """Generate inserts that each share one contact field with the previous insert and the other with the next."""
    common_fields = {"change_type": "insert", "username": "u", "user_role": "guest"}
    contacts = [
        {"email": f"e{n // 2}", "phone": f"p{(n + 1) // 2}"} for n in range(length)
    ]
    return [
        {
            "change_id": -1 - n,
            "account_id": -1 - n,
            "ts": at(n),
            **contact,
            **common_fields,
        }
        for n, contact in enumerate(contacts)
    ]


def compute_change_outcomes(spark, accounts: list[dict], changes: list[dict], **kwargs):
    tables = create_small_df(spark, accounts, SCHEMAS["accounts"]), create_small_df(
        spark, changes, SCHEMAS["account_changes"]
    )
    return judge_in_order(*tables, **kwargs).select("change_id", "outcome")


def test_groups_replayed_in_tasks_match_reference(spark, split_up):
    accounts, changes = generate_conflicting_changes(1, [90] * 40)
    assert_rows_equal(
        compute_change_outcomes(spark, accounts, changes),
        replay_changes(accounts, changes)[1].items(),
    )


def test_oversized_groups_resolved_by_scans_match_reference(spark, split_up):
    accounts, changes = generate_conflicting_changes(2, [16] * 30 + [4] * 5)
    changes += generate_conflict_chain(12)
    assert_rows_equal(
        compute_change_outcomes(spark, accounts, changes, events_per_group=7),
        replay_changes(accounts, changes)[1].items(),
    )


def test_long_chain_with_hot_phone_key_converges_in_few_passes(spark, monkeypatch):
    changes = generate_conflict_chain(1_000)
    overrides = [
        {"change_id": n, "account_id": n, "ts": at(n % 50), "email": f"x{n}"}
        for n in range(3_000)
    ]
    changes += [changes[0] | override for override in overrides]
    calls, original_history = [], account_log._history
    monkeypatch.setattr(
        account_log,
        "_history",
        lambda *args: calls.append(args) or original_history(*args),
    )
    assert_rows_equal(
        compute_change_outcomes(spark, [], changes, events_per_group=100),
        replay_changes([], changes)[1].items(),
    )
    assert len(calls) <= 3


def test_long_chain_in_large_component_converges_in_few_passes(spark, monkeypatch):
    # Accounts that reuse each other's phone numbers link over 50,000 events into one connected component with no hot key.
    changes = [
        change | {"ts": at(40 * n)}
        for n, change in enumerate(generate_conflict_chain(1_000))
    ]
    for n in range(17_000):
        steps = [
            ("insert", f"relay {n}"),
            ("patch", f"relay {n + 1}"),
            ("delete", None),
        ]
        for step, (change_type, phone) in enumerate(steps, 3 * n):
            override = {
                "change_id": step,
                "account_id": n,
                "ts": at(step),
                "email": None if n else "e499",
            }
            changes.append(
                changes[0]
                | override
                | {"change_type": change_type, "phone": phone, "supplied": ["phone"]}
            )
    calls, original_history = [], account_log._history
    monkeypatch.setattr(
        account_log,
        "_history",
        lambda *args: calls.append(args) or original_history(*args),
    )
    assert_rows_equal(
        compute_change_outcomes(spark, [], changes),
        replay_changes([], changes)[1].items(),
    )
    assert len(changes) > account_log.EVENTS_PER_GROUP and 0 < len(calls) <= 3


def test_chains_spanning_many_blocks_match_reference(spark, monkeypatch):
    monkeypatch.setattr(account_log, "EVENTS_PER_GROUP", 9)
    accounts, changes = generate_conflicting_changes(5, [25] * 10)
    changes += generate_conflict_chain(30)
    assert_rows_equal(
        compute_change_outcomes(spark, accounts, changes, events_per_group=7),
        replay_changes(accounts, changes)[1].items(),
    )


def test_hot_contact_keys_match_reference(spark, monkeypatch):
    monkeypatch.setattr(account_log, "_CROWDED_CLAIMS", 2)
    accounts, changes = generate_conflicting_changes(4, [16] * 30)
    assert_rows_equal(
        compute_change_outcomes(spark, accounts, changes, events_per_group=7),
        replay_changes(accounts, changes)[1].items(),
    )


def test_rejected_insert_does_not_reserve_its_other_contact(spark):
    expected = [(-1 - n, "email_taken" if n % 2 else "applied") for n in range(500)]
    assert_rows_equal(
        compute_change_outcomes(spark, [], generate_conflict_chain(500)), expected
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    accounts, changes = generate_conflicting_changes(3, [40])
    early_changes = [change for change in changes if change["ts"] < at(10)]
    table = AccountTable(
        create_small_df(spark, accounts, SCHEMAS["accounts"]), str(tmp_path)
    )
    table.merge(create_small_df(spark, early_changes, SCHEMAS["account_changes"]))

    all_changes_df = create_small_df(spark, changes, SCHEMAS["account_changes"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(account_table, "apply_changes", lambda *_: 1 / 0)
        table.merge(all_changes_df)
    assert_rows_equal(table.accounts(), replay_changes(accounts, early_changes)[0])

    table.merge(all_changes_df)
    assert_rows_equal(table.accounts(), replay_changes(accounts, changes)[0])
