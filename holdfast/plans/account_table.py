"""The account table, stored as versioned snapshots with one snapshot per batch of changes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.kernels.account_replay import APPLIED
from holdfast.operators.account_log import judge_in_order
from holdfast.operators.accounts import apply_changes
from holdfast.session import checkpointed, run_concurrently, create_small_df
from holdfast.sources import files
from holdfast.sources.tables import SCHEMAS

# Takes the accounts and deduplicated changes, and returns the changes with an ``outcome`` column.
ChangeValidator = Callable[[DataFrame, DataFrame], DataFrame]

_JUDGED_SCHEMA = f"{SCHEMAS['account_changes']}, outcome string"


@dataclass(frozen=True)
class AccountTable:
    """Versioned account snapshots in ``folder``, starting from the ``initial`` accounts.

    Each snapshot contains the accounts and the batch's applied and rejected changes, and is
    published atomically. Reruns are therefore idempotent: a batch is either fully committed
    or not at all, and no change is processed twice.
    """

    initial: DataFrame
    folder: str

    def accounts(self) -> DataFrame:
        snapshots = self._snapshots()
        if not snapshots:
            return self.initial
        return self.initial.sparkSession.read.schema(self.initial.schema).parquet(
            f"{snapshots[-1]}/accounts"
        )

    def judged_changes(self) -> DataFrame:
        """Return all processed changes with their ``outcome``: applied, or the rejection reason."""
        spark = self.initial.sparkSession
        paths = [
            f"{snapshot}/{subdir}"
            for snapshot in self._snapshots()
            for subdir in ("applied", "rejected")
        ]
        return (
            spark.read.schema(_JUDGED_SCHEMA).parquet(*paths)
            if paths
            else create_small_df(spark, [], _JUDGED_SCHEMA)
        )

    def merge(
        self, changes: DataFrame, validator: ChangeValidator = judge_in_order
    ) -> None:
        """Validate the unprocessed changes, apply the valid ones and publish the next snapshot."""
        spark = changes.sparkSession
        accounts = self.accounts()
        pending = checkpointed(
            changes.distinct().join(self.judged_changes(), "change_id", "left_anti")
        )
        if pending.isEmpty():
            return
        validated = checkpointed(validator(accounts, pending))
        applied = validated.filter(col("outcome") == APPLIED)
        with files.publishing(
            spark, f"{self.folder}/snapshot-{len(self._snapshots()) + 1:08}"
        ) as staging_dir:
            run_concurrently(
                spark,
                [
                    lambda: apply_changes(accounts, applied).write.parquet(
                        f"{staging_dir}/accounts"
                    ),
                    lambda: applied.write.parquet(f"{staging_dir}/applied"),
                    lambda: validated.filter(col("outcome") != APPLIED).write.parquet(
                        f"{staging_dir}/rejected"
                    ),
                ],
            )

    def _snapshots(self) -> list[str]:
        names = files.list_child_names(self.initial.sparkSession, self.folder)
        return [
            f"{self.folder}/{name}" for name in names if name.startswith("snapshot-")
        ]
