"""Candidate classifiers compared in a training job, each a configured MLlib estimator.

Training examples have a unique ``example_id``, a ``features`` vector and a zero-based
``label``. Oversampled rows also have a ``synthetic_no``. A candidate's fields are the
hyperparameters logged with its runs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from holdfast.functions.draws import SEED
from holdfast.models.boosting import boost
from holdfast.models.forest import grow_forest
from holdfast.models.perceptron import BlockPerceptron, cached_blocks
from holdfast.models.trees import cached_patterns, find_edges
from holdfast.operators.sampling import (
    allocate_class_quotas,
    collect_class_sizes,
    class_weight,
    is_in_stratified_sample,
)

# Any model that reads ``features`` and adds a ``prediction`` and, optionally, a per-class ``probability``.
Classifier = Model


@dataclass(frozen=True)
class Candidate(ABC):
    """Base class for candidate classifiers. Use ``EstimatorCandidate`` to wrap an existing estimator."""

    name: ClassVar[str]
    # Below this many rows per task, scheduling overhead exceeds the task's work in a single pass.
    fewest_rows_per_task: ClassVar[int] = 50_000
    # Whether fitting caches the rows as packed arrays, using only a few bytes per feature.
    is_compact: ClassVar[bool] = False

    @abstractmethod
    def fit(self, examples: DataFrame, class_sizes: Mapping[int, int]) -> Classifier:
        """Train on ``examples``. ``class_sizes`` maps each label to its row count."""

    def settings(self) -> dict[str, object]:
        return asdict(self)


@dataclass(frozen=True)
class EstimatorCandidate(Candidate):
    """A named wrapper for any Spark ML estimator. Cross-validation selects the best parameter map in ``grid``."""

    name: str
    estimator: Estimator
    grid: Sequence[Mapping] = ({},)

    def fit(self, examples: DataFrame, class_sizes: Mapping[int, int]) -> Classifier:
        return self.estimator.fit(examples, self.grid[0])

    def settings(self) -> dict[str, object]:
        param_map = self.estimator.extractParamMap(self.grid[0])
        return {"estimator": type(self.estimator).__name__} | {
            param.name: value for param, value in param_map.items()
        }


@dataclass(frozen=True)
class LogisticCandidate(Candidate):
    """Logistic regression that minimises total log loss plus ``penalty / 2`` times the squared coefficients.

    If ``balanced`` is set, all classes have equal total weight in the loss; otherwise all rows have equal weight.
    """

    name: ClassVar[str] = "logistic"
    fewest_rows_per_task: ClassVar[int] = 200_000
    max_iterations: int = 1_000
    penalty: float = 1.0
    tolerance: float = 1e-7
    balanced: bool = True

    def fit(self, examples: DataFrame, class_sizes: Mapping[int, int]) -> Classifier:
        # MLlib regularises the mean loss, so divide the penalty by the total weight.
        return LogisticRegression(
            maxIter=self.max_iterations,
            regParam=self.penalty / sum(class_sizes.values()),
            tol=self.tolerance,
            standardization=False,
            weightCol="weight",
        ).fit(
            examples.withColumn(
                "weight",
                class_weight("label", class_sizes) if self.balanced else lit(1.0),
            )
        )


@dataclass(frozen=True)
class RandomForestCandidate(Candidate):
    """A class-balanced random forest. Each level of depth adds a pass over the data and doubles the model size."""

    name: ClassVar[str] = "forest"
    is_compact: ClassVar[bool] = True
    fewest_rows_per_task: ClassVar[int] = 4_000
    bins: ClassVar[int] = 32
    trees: int = 300
    max_depth: int = 5
    seed: int = SEED

    def fit(self, examples: DataFrame, class_sizes: Mapping[int, int]) -> Classifier:
        row_count = sum(class_sizes.values())
        classes = range(examples.schema["label"].metadata["ml_attr"]["num_vals"])
        weights = [
            (
                row_count / len(class_sizes) / class_sizes[label]
                if label in class_sizes
                else 0.0
            )
            for label in classes
        ]
        bin_edges = find_edges(examples, row_count, self.bins, self.seed)
        class_filters = [col("label") == label for label in classes]
        with cached_patterns(
            examples, bin_edges, class_filters, self.fewest_rows_per_task
        ) as patterns:
            return grow_forest(patterns, weights, self.trees, self.max_depth, self.seed)


@dataclass(frozen=True)
class GradientBoostingCandidate(Candidate):
    """Gradient-boosted trees on log loss. Stops early once validation loss improves by no more than rounding error."""

    name: ClassVar[str] = "boosting"
    is_compact: ClassVar[bool] = True
    fewest_patterns_per_task: ClassVar[int] = 150_000
    max_trees: int = 500
    learning_rate: float = 0.05
    max_depth: int = 5
    bins: int = 255
    fewest_leaf_rows: int = 20
    held_out_share: float = 0.1
    tolerance: float = 1e-12
    seed: int = SEED

    def is_held_out(
        self, examples: DataFrame, class_sizes: Mapping[int, int]
    ) -> Column:
        """Flag up to ``held_out_share`` of each class's real rows for validation, in proportion to ``class_sizes``.

        Synthetic rows are excluded because they are interpolated from real values and all share one label. Their
        loss keeps falling as trees learn to recognise them, long after predictions for real rows stop improving.
        """
        is_real = (
            isnull("synthetic_no") if "synthetic_no" in examples.columns else lit(True)
        )
        real_df = examples.filter(is_real)
        real_sizes = collect_class_sizes(real_df, "label")
        fraction = self.held_out_share * min(
            size / class_sizes[label] for label, size in real_sizes.items()
        )
        quotas = allocate_class_quotas(
            {label: class_sizes[label] for label in real_sizes}, fraction
        )
        return is_real & is_in_stratified_sample(
            real_df, "label", ["example_id"], quotas, "early stopping", self.seed
        )

    def fit(self, examples: DataFrame, class_sizes: Mapping[int, int]) -> Classifier:
        if not set(class_sizes) <= {0, 1}:
            raise ValueError("boosting takes the classes 0 and 1 only")
        flagged_df = examples.withColumn(
            "held_out", self.is_held_out(examples, class_sizes)
        )
        is_held_out = col("held_out")
        train_df = flagged_df.filter(~is_held_out)
        bin_edges = find_edges(train_df, train_df.count(), self.bins, self.seed)
        group_filters = [
            (is_held_out == held_out) & (col("label") == label)
            for held_out in (False, True)
            for label in (0, 1)
        ]
        with cached_patterns(
            flagged_df, bin_edges, group_filters, self.fewest_patterns_per_task
        ) as patterns:
            stopping_criteria = self.max_depth, self.fewest_leaf_rows, self.tolerance
            return boost(
                patterns, self.max_trees, self.learning_rate, *stopping_criteria
            )


@dataclass(frozen=True)
class NeuralNetworkCandidate(Candidate):
    """A feed-forward network with MLlib's sigmoid units and L-BFGS.

    Without early stopping, L-BFGS uses all its iterations and overfits. Training therefore runs in rounds of
    ``stretch`` iterations, and stops once a round reduces mean log loss by less than ``tolerance`` per iteration.
    """

    name: ClassVar[str] = "neural_network"
    is_compact: ClassVar[bool] = True
    fewest_rows_per_task: ClassVar[int] = 5_000
    hidden_layers: tuple[int, ...] = (64, 32)
    max_iterations: int = 1_000
    stretch: int = 20
    tolerance: float = 1e-4
    seed: int = SEED

    def fit(self, examples: DataFrame, class_sizes: Mapping[int, int]) -> Classifier:
        num_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
        num_classes = examples.schema["label"].metadata["ml_attr"]["num_vals"]
        with cached_blocks(examples) as blocks:
            network = BlockPerceptron(
                blocks,
                layers=[num_features, *self.hidden_layers, num_classes],
                seed=self.seed,
            )
            for iteration in range(0, self.max_iterations, self.stretch):
                model = network.setMaxIter(
                    min(self.stretch, self.max_iterations - iteration)
                ).fit(examples)
                losses = model.summary().objectiveHistory
                if losses[0] - losses[-1] < self.tolerance * self.stretch:
                    break
                network.setInitialWeights(model.weights)
        return model


Candidates = Sequence[Candidate]

DEFAULT_CANDIDATES = (
    LogisticCandidate(),
    RandomForestCandidate(),
    GradientBoostingCandidate(),
    NeuralNetworkCandidate(),
)
