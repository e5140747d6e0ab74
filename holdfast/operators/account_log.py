"""Validate an account change log in parallel, with the same result as applying it sequentially.

Whether a change is accepted depends on earlier changes, but only on those to accounts in the
same connected component of shared e-mails or phones. These conflict groups are almost always
tiny and are replayed in parallel. An oversized group (e.g. caused by a placeholder phone) is
resolved with cumulative scans distributed across tasks, and by replaying it in blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from holdfast.functions.columns import melt
from holdfast.kernels.account_replay import (
    APPLIED,
    EXISTING,
    UNIQUE_FIELDS,
    replay_groups,
)
from holdfast.operators.accounts import (
    accounts_to_changes,
    clears_required_field,
    is_field_supplied,
)
from holdfast.operators.components import connected_components
from holdfast.operators.ordering import (
    OrderedRows,
    RunningAggregate,
    Span,
    highest,
    scan_skewed_groups,
    total,
)
from holdfast.operators.skew import salted_join
from holdfast.session import checkpointed, create_small_df, written_out

EVENTS_PER_GROUP = 50_000
_CROWDED_CLAIMS = 100
_CLASHES = {field: f"{field}_taken" for field in UNIQUE_FIELDS}
_BEFORE_ALL_TIME = -(2**63)
_ORDER = ("at", "change_id")


def judge_in_order(
    accounts: DataFrame, changes: DataFrame, events_per_group: int = EVENTS_PER_GROUP
) -> DataFrame:
    """Add the ``outcome`` of each distinct change when applied in order of timestamp, then id.

    The outcome is ``applied``, or the first rejection reason among unknown_type, missing_field,
    not_found, email_taken, phone_taken and id_taken. A rejected change has no effect on later ones.
    ``changes`` is read several times.
    """
    is_known_type = col("change_type").isin("insert", "patch", "delete")
    validation_error = when(~is_known_type, "unknown_type").when(
        clears_required_field(), "missing_field"
    )
    grouped_events = _assign_conflict_groups(
        _to_uniqueness_events(accounts_to_changes(accounts)),
        _to_uniqueness_events(changes.filter(validation_error.isNull())),
    )

    oversized_groups = _find_oversized_groups(grouped_events, events_per_group)
    if oversized_groups.isEmpty():
        outcomes = _validate_groups(grouped_events)
    else:
        small_group_events, large_group_events = (
            salted_join(grouped_events, oversized_groups, ["group"], how)
            for how in ("left_anti", "left_semi")
        )
        outcomes = _validate_groups(small_group_events).unionByName(
            _resolve_conflicts_iteratively(large_group_events.drop("group"))
        )
    changes_with_outcome = changes.join(outcomes, "change_id", "left")
    return changes_with_outcome.select(
        *changes.columns, coalesce(validation_error, "outcome").alias("outcome")
    )


def _to_uniqueness_events(changes: DataFrame) -> DataFrame:
    """Project changes to their effect on unique fields. A contact is null unless supplied; a delete clears both."""
    is_delete = col("change_type") == "delete"
    return changes.select(
        "account_id",
        coalesce(unix_micros("ts"), lit(_BEFORE_ALL_TIME)).alias("at"),
        coalesce("change_id", "account_id").alias("change_id"),
        "change_type",
        *[
            when(is_field_supplied(field), col(field)).alias(field)
            for field in UNIQUE_FIELDS
        ],
        *[
            (is_field_supplied(field) | is_delete).alias(f"sets_{field}")
            for field in UNIQUE_FIELDS
        ],
    )


def _assign_conflict_groups(
    existing_events: DataFrame, change_events: DataFrame
) -> DataFrame:
    """Add each event's conflict ``group``, dropping accounts that are neither changed nor linked to another."""
    events = existing_events.unionByName(change_events)
    # Join on the contact's hash: a collision only merges two groups, which is harmless.
    account_contacts = (
        melt(
            events,
            {field: col(field) for field in UNIQUE_FIELDS},
            ["account_id"],
            "field",
        )
        .filter(col("value").isNotNull())
        .select(
            col("account_id").alias("node"), xxhash64("field", "value").alias("contact")
        )
    )
    contact_node_ranges = account_contacts.groupBy("contact").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    edges = salted_join(
        account_contacts,
        contact_node_ranges.filter(col("other") < col("last")),
        ["contact"],
    )
    components = connected_components(edges.select("node", "other")).withColumnRenamed(
        "node", "account_id"
    )
    groups = (
        components.unionByName(
            change_events.select("account_id"), allowMissingColumns=True
        )
        .groupBy("account_id")
        .agg(coalesce(F.max("component"), col("account_id")).alias("group"))
    )
    return checkpointed(salted_join(events, groups, ["account_id"]))


def _find_oversized_groups(grouped_events: DataFrame, max_events: int) -> DataFrame:
    return (
        grouped_events.groupBy("group")
        .count()
        .filter(col("count") > max_events)
        .select("group")
    )


def _validate_groups(events: DataFrame) -> DataFrame:
    """Compute each change's outcome. Most groups are a single change to one account, and skip the replay."""
    group_window = Window.partitionBy("group")
    change_type = col("change_type")
    is_single_account = F.min("account_id").over(group_window) == F.max(
        "account_id"
    ).over(group_window)
    flagged_events = events.withColumns(
        {
            "is_alone": is_single_account
            & (count_if(change_type != EXISTING).over(group_window) <= 1),
            "held": F.max(when(change_type == EXISTING, struct(*UNIQUE_FIELDS))).over(
                group_window
            ),
        }
    )
    self_conflicts = [
        when(col(field) == col("held")[field], reason)
        for field, reason in _CLASHES.items()
    ]
    outcome = (
        when((change_type == "insert") == col("held").isNull(), APPLIED)
        .when(change_type == "insert", coalesce(*self_conflicts, lit("id_taken")))
        .otherwise("not_found")
    )
    single_change_outcomes = flagged_events.filter(
        col("is_alone") & (change_type != EXISTING)
    ).select(*_ORDER, outcome.alias("outcome"))
    return single_change_outcomes.union(
        _replay_events(flagged_events.filter(~col("is_alone")).select(*events.columns))
    )


def _replay_events(events: DataFrame) -> DataFrame:
    """Apply each group's events sequentially."""
    sorted_events = events.repartition("group").sortWithinPartitions("group", *_ORDER)
    return sorted_events.mapInArrow(
        replay_groups, "at bigint, change_id bigint, outcome string"
    )


def _resolve_conflicts_iteratively(events: DataFrame) -> DataFrame:
    """Resolve conflicts by fixed-point iteration: assume a set of conflicts, recompute it, and repeat.

    An outcome depends only on earlier ones, so everything before the first mismatch is final,
    and a fixed point equals the sequential result. After each iteration the resolved events are
    frozen. The rest are regrouped into blocks, and each block is replayed in one task with the
    assumptions for all other events held fixed, which resolves a whole chain of conflicts at once.
    The iteration count therefore depends on how often a chain crosses blocks, not on its length.
    """
    by_account = OrderedRows.of(events, _ORDER, by=["account_id"])
    subgroups = None
    assumed_conflicts = create_small_df(
        events.sparkSession, [], "at bigint, change_id bigint, clash string"
    )
    while True:
        history = written_out(
            _with_owner_counts(written_out(_history(by_account, assumed_conflicts)))
        )
        mismatches = history.filter(~col("clash").eqNullSafe(_clash()))
        first_mismatch = mismatches.select(*_ORDER).orderBy(*_ORDER).first()
        if first_mismatch is None:
            return history.filter(col("change_type") != EXISTING).select(
                *_ORDER, "outcome"
            )
        subgroups = (
            _assign_subgroups(by_account.rows) if subgroups is None else subgroups
        )
        unresolved = history.filter(
            array(*_ORDER) >= lit(list(first_mismatch)).cast("array<bigint>")
        )
        unresolved_with_subgroup = written_out(unresolved.join(subgroups, list(_ORDER)))
        numbered_events = scan_skewed_groups(
            unresolved_with_subgroup, _ORDER, ["part"], place=total(lit(1))
        )
        block_id = xxhash64("part", ceil(col("place") / EVENTS_PER_GROUP))
        revised_conflicts = _replay_events(
            numbered_events.withColumn("group", block_id)
        ).filter(col("outcome").isin(list(_CLASHES.values())))
        assumed_conflicts = written_out(
            assumed_conflicts.join(unresolved, list(_ORDER), "anti").union(
                revised_conflicts
            )
        )


def _assign_subgroups(events: DataFrame) -> DataFrame:
    """Assign each event a ``part``: its connected component over low-frequency contacts and account ids."""
    link_columns = {field: col(field) for field in UNIQUE_FIELDS} | {
        "account": col("account_id").cast("string")
    }
    nodes = events.withColumn("node", xxhash64(*_ORDER))
    node_keys = (
        melt(nodes, link_columns, ["node"], "field")
        .dropna()
        .select("node", xxhash64("field", "value").alias("tie"))
    )
    key_stats = node_keys.groupBy("tie").agg(
        F.min("node").alias("other"), count("*").alias("claims")
    )
    edges = salted_join(
        node_keys, key_stats.filter(col("claims").between(2, _CROWDED_CLAIMS)), ["tie"]
    )
    labeled_nodes = nodes.join(
        connected_components(edges.select("node", "other")), "node", "left"
    )
    return written_out(
        labeled_nodes.select(*_ORDER, coalesce("component", "node").alias("part"))
    )


def _history(by_account: OrderedRows, clashes: DataFrame) -> DataFrame:
    """Given ``clashes``, add each event's ``outcome`` and its account's prior state: ``exists`` and contacts held."""

    def last_state_before(condition: Column, state: Column) -> RunningAggregate:
        return highest(
            when(condition, struct(*_ORDER, state.alias("state"))), Span.BEFORE
        )

    change_type = col("change_type")
    conflict = col("clash")
    is_create = change_type.isin(EXISTING, "insert")
    exists = col("presence.state").eqNullSafe(True)
    # Whether accepted or not, a conflict-free insert leaves the id in use and a delete leaves it free.
    presence = last_state_before(
        (is_create & conflict.isNull()) | (change_type == "delete"), is_create
    )
    rejection_reasons = (
        when(~is_create & ~exists, "not_found"),
        conflict,
        when(is_create & exists, "id_taken"),
    )
    is_applied = col("outcome") == APPLIED
    return (
        by_account.transform(lambda df: df.join(clashes, list(_ORDER), "left"))
        .scan(presence=presence)
        .transform(
            lambda df: checkpointed(
                df.withColumn("outcome", coalesce(*rejection_reasons, lit(APPLIED)))
            )
        )
        .scan(
            **{
                f"held_{f}": last_state_before(is_applied & col(f"sets_{f}"), col(f))
                for f in UNIQUE_FIELDS
            }
        )
        .rows.withColumns(
            {"exists": exists}
            | {f"held_{f}": col(f"held_{f}.state") for f in UNIQUE_FIELDS}
        )
        .drop("presence")
    )


def _with_owner_counts(history: DataFrame) -> DataFrame:
    """Add the number of accounts in ``history`` that hold each claimed contact just before the event."""

    def build_ownership_deltas(field: str) -> Column:
        is_updated = (col("outcome") == APPLIED) & col(f"sets_{field}")
        deltas = (col(field), is_updated.cast("int")), (
            when(is_updated, col(f"held_{field}")),
            lit(-1),
        )
        return array(
            *[
                struct(value.alias("value"), delta.alias("gain"))
                for value, delta in deltas
            ]
        )

    ownership_deltas = (
        melt(
            history,
            {field: build_ownership_deltas(field) for field in UNIQUE_FIELDS},
            _ORDER,
            "field",
            "moves",
        )
        .select(*_ORDER, "field", posexplode("moves").alias("step", "move"))
        .select(*_ORDER, "field", "step", "move.*")
        .filter(col("value").isNotNull())
    )
    by_contact = OrderedRows.of(
        ownership_deltas, [*_ORDER, "step"], by=["field", "value"]
    )
    claims = by_contact.scan(holders=total(col("gain"), Span.BEFORE)).rows.filter(
        col("step") == 0
    )
    owner_counts = [
        F.max(when(col("field") == f, col("holders"))).alias(f"{f}_holders")
        for f in UNIQUE_FIELDS
    ]
    return history.join(
        claims.groupBy(*_ORDER).agg(*owner_counts), list(_ORDER), "left"
    )


def _clash() -> Column:
    """Return the rejection reason for the first claimed contact that is already taken, or null."""
    change_type = col("change_type")
    is_own_contact = {
        f: (change_type == "patch") & col(f).eqNullSafe(col(f"held_{f}"))
        for f in UNIQUE_FIELDS
    }
    conflicts = [
        when(col(f"{f}_holders") > is_own_contact[f].cast("int"), reason)
        for f, reason in _CLASHES.items()
    ]
    return when(
        (change_type != EXISTING) & (col("outcome") != "not_found"),
        coalesce(*conflicts),
    )
