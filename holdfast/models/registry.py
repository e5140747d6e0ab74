"""A file-based registry of logged runs, their saved models, and the model versions registered from them."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.trained import TrainedModel
from holdfast.operators.run_history import ARCHIVED, PRODUCTION, STAGING
from holdfast.session import create_small_df
from holdfast.sources import files
from holdfast.sources.tables import SCHEMAS

# Extends the run history schema, so the run history operators also work on these runs.
RUN_SCHEMA = f"""{SCHEMAS["training_runs"]}, source_rows bigint, test_rows bigint, cv_mean double, cv_std double,
    tn bigint, fp bigint, fn bigint, tp bigint, test_precision double, test_recall double,
    confusion array<struct<actual: int, predicted: int, row_count: bigint>>"""

_VERSION_SCHEMA = """version int, stage string, run_id string, description string, registered_at string,
    model_name string, cv_mean double, test_accuracy double"""
_MODEL_CACHE_SIZE = 8


def to_key_value_pairs(values: Mapping[str, Any]) -> list[dict[str, str]]:
    """Convert parameters or tags to the key-value format stored in the run history."""
    return [{"k": key, "v": str(value)} for key, value in values.items()]


@dataclass(frozen=True)
class Registration:
    """A model version as registered. If ``archives_staging`` is set, it archives earlier Staging versions."""

    version: int
    run_id: str
    stage: str
    archives_staging: bool
    description: str
    tags: dict[str, Any]
    registered_at: str


@dataclass(frozen=True)
class ModelRegistry:
    """An append-only store of runs, models, versions and stage transitions. Concurrent writers are not supported."""

    spark: SparkSession
    root: str
    name: str = "retention"
    _documents: dict[str, dict] = field(default_factory=dict, init=False, repr=False)
    _models: dict[str, TrainedModel] = field(
        default_factory=dict, init=False, repr=False
    )

    def log_run(self, run: Mapping[str, Any]) -> None:
        if self.find_run(run["run_id"]) is None:
            files.publish_json(
                self.spark,
                self._run_path(run["run_id"]),
                {"registry_name": self.name, **run},
            )

    def log_evaluation(self, version: int, metrics: Mapping[str, Any]) -> None:
        """Log an evaluation run separately so that it is not counted as a winning training run."""
        now = datetime.now(timezone.utc)
        run = {
            "registry_name": self.name,
            "version": version,
            "evaluated_at": now.isoformat(),
            **metrics,
        }
        files.publish_json(
            self.spark, f"{self.root}/evaluations/{now:%Y%m%d_%H%M%S_%f}.json", run
        )

    def find_run(self, run_id: str) -> dict[str, Any] | None:
        path = self._run_path(run_id)
        return (
            files.read_json(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def runs(self) -> DataFrame:
        if not files.exists(self.spark, f"{self.root}/runs"):
            return create_small_df(self.spark, [], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).json(f"{self.root}/runs")

    def save_model(
        self,
        run_id: str,
        model: TrainedModel,
        signature: Mapping[str, Any] | None = None,
    ) -> None:
        """Save a run's model unless an earlier attempt already saved it. ``signature`` describes its input."""
        if not files.exists(self.spark, self.model_folder(run_id)):
            with files.publishing(self.spark, self.model_folder(run_id)) as temp_dir:
                model.save(self.spark, temp_dir)
                if signature:
                    files.write_json(
                        self.spark, f"{temp_dir}/signature.json", signature
                    )

    def model_folder(self, run_id: str) -> str:
        return f"{self.root}/models/{run_id}"

    def register(
        self,
        run_id: str,
        stage: str | None = None,
        description: str = "",
        tags: Mapping[str, Any] | None = None,
    ) -> Registration:
        """Register a run as the next version, or return its existing registration.

        An explicit ``stage`` is assigned without affecting other versions. Otherwise the run goes to
        Production if that stage is empty, or else to Staging, archiving the existing Staging versions.
        """
        if stage not in (None, PRODUCTION, STAGING, ARCHIVED):
            raise ValueError(f"unknown stage {stage!r}")
        for existing in self.registrations():
            if existing.run_id == run_id:
                return existing
        archives_staging = stage is None and self.newest(PRODUCTION) is not None
        stage = stage or (STAGING if archives_staging else PRODUCTION)
        return self._add_version(
            run_id, stage, archives_staging, description, tags or {}
        )

    def promote(self, version: int) -> Registration:
        """Promote a version's model to Production under a new version number. Also used for rollbacks."""
        source = next(
            (reg for reg in self.registrations() if reg.version == version), None
        )
        if source is None:
            raise LookupError(f"the registry at {self.root} has no version {version}")
        production = self.newest(PRODUCTION)
        if production and production.run_id == source.run_id:
            return production
        return self._add_version(
            source.run_id,
            PRODUCTION,
            False,
            f"Promoted from version {version}",
            source.tags,
        )

    def move_to_production(self, version: int) -> None:
        """Move a version to Production and archive the other Production versions in one atomic write."""
        if not 1 <= version <= len(self.registrations()):
            raise LookupError(f"the registry at {self.root} has no version {version}")
        stages = {
            reg.version: ARCHIVED for reg in self.current() if reg.stage == PRODUCTION
        } | {version: PRODUCTION}
        transition = {
            "moved_at": datetime.now(timezone.utc).isoformat(),
            "stages": list(stages.items()),
        }
        files.publish_json(
            self.spark,
            f"{self.root}/moves/{len(self._published('moves')) + 1:08}.json",
            transition,
        )

    def registrations(self) -> list[Registration]:
        """Return all versions as registered, oldest first. Each completed training job adds one small document."""
        return [Registration(**document) for document in self._published("versions")]

    def current(self) -> list[Registration]:
        """Return all versions with their current stage, oldest first."""
        registrations = self.registrations()
        archive_cutoff = max(
            (reg.version for reg in registrations if reg.archives_staging), default=0
        )
        stages = {
            reg.version: ARCHIVED
            for reg in registrations
            if reg.stage == STAGING and reg.version < archive_cutoff
        }
        stages |= dict(
            change
            for transition in self._published("moves")
            for change in transition["stages"]
        )
        return [
            replace(reg, stage=stages.get(reg.version, reg.stage))
            for reg in registrations
        ]

    def versions(self) -> DataFrame:
        """Return one row per version with its current ``stage``, description and tags."""
        return create_small_df(
            self.spark,
            [asdict(reg) | reg.tags for reg in self.current()],
            _VERSION_SCHEMA,
        )

    def newest(self, stage: str) -> Registration | None:
        return next(
            (reg for reg in reversed(self.current()) if reg.stage == stage), None
        )

    def load(self, stage: str = PRODUCTION) -> tuple[int, TrainedModel]:
        """Return the latest version number in a stage and its model."""
        latest = self.newest(stage)
        if latest is None:
            raise LookupError(f"the registry at {self.root} has no {stage} version")
        return latest.version, self._model_of(latest)

    def load_for(
        self, available_fields: Collection[str], stage: str
    ) -> tuple[int, TrainedModel] | None:
        """Like ``load``, but return a version that needs only ``available_fields``, or None if there is none.

        Production falls back to earlier versions. Staging checks only its latest version.
        """
        versions = [reg for reg in reversed(self.current()) if reg.stage == stage]
        for reg in versions if stage == PRODUCTION else versions[:1]:
            if set(self._model_of(reg).request_fields) <= {
                name.lower() for name in available_fields
            }:
                return reg.version, self._model_of(reg)
        return None

    def _published(self, subdir: str) -> list[dict]:
        """Return the documents in a subdirectory in order. They are immutable, so each is read once and cached."""
        paths = [
            f"{self.root}/{subdir}/{name}"
            for name in files.list_child_names(self.spark, f"{self.root}/{subdir}")
        ]
        for path in set(paths).difference(self._documents):
            self._documents[path] = files.read_json(self.spark, path)
        return [self._documents[path] for path in paths]

    def _model_of(self, registration: Registration) -> TrainedModel:
        """Load a version's model through a small cache, since only a few models are served at a time."""
        if registration.run_id not in self._models:
            if len(self._models) >= _MODEL_CACHE_SIZE:
                self._models.clear()
            self._models[registration.run_id] = TrainedModel.load(
                self.spark, self.model_folder(registration.run_id)
            )
        return self._models[registration.run_id]

    def _add_version(
        self,
        run_id: str,
        stage: str,
        archives_staging: bool,
        description: str,
        tags: Mapping[str, Any],
    ) -> Registration:
        version = len(self.registrations()) + 1
        now = datetime.now(timezone.utc).isoformat()
        registration = Registration(
            version, run_id, stage, archives_staging, description, dict(tags), now
        )
        files.publish_json(
            self.spark, f"{self.root}/versions/{version:08}.json", asdict(registration)
        )
        return registration

    def _run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}.json"
