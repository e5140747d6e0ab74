"""Sequential replay of account changes within blocks of events, treating state outside each block as fixed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

UNIQUE_FIELDS = ("email", "phone")
EXISTING = "existing"
APPLIED = "applied"

# An account's contact values, keyed by field. Empty if the account does not exist.
Contacts = dict[str, str | None]


def replay_groups(events: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the ``outcome`` of each change. Events must be sorted by ``group`` and then by time."""
    current_group, overlay = None, _BlockOverlay()
    for batch in events:
        outcomes = []
        for event in batch.to_pylist():
            if event["group"] != current_group:
                current_group = event["group"]
                overlay = _BlockOverlay()
            outcomes.append(overlay.judge(event))
        result_batch = batch.select(["at", "change_id"]).append_column(
            "outcome", pa.array(outcomes, pa.string())
        )
        yield result_batch.filter(pc.not_equal(batch["change_type"], EXISTING))


class _BlockOverlay:
    """Tracks the corrections that a block's outcomes make to a speculative history.

    An event may carry that history: its speculative ``outcome``, whether its account ``exists``
    beforehand, the account's contacts, and how many accounts hold the contacts that the event sets.
    Without these fields, the history is assumed to be empty and the block is replayed in isolation.
    """

    def __init__(self) -> None:
        self._accounts: dict[int, tuple[Contacts, Contacts]] = {}
        self._further_holders: Counter[tuple[str, str | None]] = Counter()

    def judge(self, event: dict) -> str:
        speculative = (
            {field: event[f"held_{field}"] for field in UNIQUE_FIELDS}
            if event.get("exists")
            else {}
        )
        prev_speculative, prev_corrected = self._accounts.get(
            event["account_id"], (speculative, speculative)
        )
        # If the speculative state has changed, an event outside this block has modified the account.
        contacts = prev_corrected if prev_speculative == speculative else speculative
        outcome = self._objection(event, contacts) or APPLIED
        speculative = _apply_contact_updates(event, event.get("outcome"), speculative)
        corrected = _apply_contact_updates(event, outcome, contacts)
        self._accounts[event["account_id"]] = speculative, corrected
        for state, delta in (
            (prev_speculative, 1),
            (prev_corrected, -1),
            (speculative, -1),
            (corrected, 1),
        ):
            for contact in state.items():
                self._further_holders[contact] += delta
        return outcome

    def _objection(self, event: dict, contacts: Contacts) -> str | None:
        change_type = event["change_type"]
        if change_type == EXISTING:
            return None
        if change_type != "insert" and not contacts:
            return "not_found"
        for field in UNIQUE_FIELDS:
            value = event[field]
            holder_count = (event.get(f"{field}_holders") or 0) + self._further_holders[
                field, value
            ]
            if value is not None and holder_count > (
                change_type == "patch" and contacts[field] == value
            ):
                return f"{field}_taken"
        return "id_taken" if change_type == "insert" and contacts else None


def _apply_contact_updates(
    event: dict, outcome: str | None, contacts: Contacts
) -> Contacts:
    if outcome != APPLIED:
        return contacts
    if event["change_type"] == "delete":
        return {}
    return contacts | {
        field: event[field] for field in UNIQUE_FIELDS if event[f"sets_{field}"]
    }
