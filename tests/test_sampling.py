"""Tests for stratified splits and folds, sampling, nearest-neighbour search and SMOTE."""

import json
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, count, count_if, when

from holdfast.kernels.space import find_k_nearest
from holdfast.operators.cells import KDTreePartitioner
from holdfast.operators.neighbours import (
    APPROXIMATE_RADIUS_FACTOR,
    find_nearest_neighbours,
)
from holdfast.operators.sampling import (
    allocate_class_quotas,
    collect_class_sizes,
    stratified_folds,
    stratified_split,
    with_class_weights,
)
from holdfast.operators.training_rows import generate_smote_samples
from holdfast.queries import sampling
from holdfast.telecom import FEATURES
from tests.odd_tables import load_table_with_edge_cases
from tests.support import assert_rows_equal, create_df, records, to_sorted_tuples


def pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(queries[:, None] - points[None], axis=2)


def usable(table: str) -> dict[int, tuple[int, np.ndarray]]:
    """Return (label, features) by row ID for rows with a binary label and finite features."""
    rows = {
        row["row_id"]: (row["churn"], np.array([row[f] for f in FEATURES], float))
        for row in load_table_with_edge_cases(table)
    }
    return {
        row_id: row
        for row_id, row in rows.items()
        if row[0] in (0, 1) and np.isfinite(row[1]).all()
    }


def standardize_churners(table: str) -> dict[int, np.ndarray]:
    rows = usable(table)
    matrix = np.array([features for _, features in rows.values()])
    return {
        row_id: (x - matrix.mean(0)) / matrix.std(0)
        for row_id, (label, x) in rows.items()
        if label == 1
    }


def neighbor_recall(neighbours_df, points: dict[int, np.ndarray]) -> float:
    """Validate a neighbour table and return its recall against a brute-force search."""
    matrix = np.array(list(points.values()))
    k = min(5, len(points) - 1)
    exact_distances = dict(
        zip(points, np.sort(pairwise_distances(matrix, matrix))[:, 1 : k + 1])
    )
    edges = to_sorted_tuples(neighbours_df)
    assert sorted(edge[:2] for edge in edges) == [
        (point_id, r + 1) for point_id in sorted(points) for r in range(k)
    ]
    assert len(
        {
            (point_id, neighbour_id)
            for point_id, _, neighbour_id, _ in edges
            if point_id != neighbour_id
        }
    ) == len(edges)
    for point_id, rank, neighbour_id, distance in edges:
        assert distance == pytest.approx(
            np.linalg.norm(points[point_id] - points[neighbour_id]), abs=1e-9
        )
        assert (
            exact_distances[point_id][rank - 1] - 1e-9
            <= distance
            <= exact_distances[point_id][rank - 1] / APPROXIMATE_RADIUS_FACTOR + 1e-9
        )
    return np.mean(
        [
            distance <= exact_distances[point_id][rank - 1] + 1e-9
            for point_id, rank, _, distance in edges
        ]
        or [1.0]
    )


@pytest.fixture
def awkward_points() -> dict[int, np.ndarray]:
    """Return a Gaussian cluster, a grid with ties, outliers and one point duplicated across a third of the rows."""
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=(600, 4))
    outliers = rng.normal(size=(3, 4)) * 99
    parts = [cluster, rng.integers(0, 3, (400, 4)), outliers, np.zeros((500, 4))]
    return dict(enumerate(rng.permutation(np.vstack(parts))))


def create_points_df(spark, points: dict[int, np.ndarray]):
    return create_df(
        spark,
        "id bigint, point array<double>",
        [(point_id, point.tolist()) for point_id, point in points.items()],
    )


@settings(deadline=None, max_examples=30, database=None, derandomize=True)
@given(
    st.integers(0, 10_000),
    st.integers(1, 700),
    st.integers(1, 6),
    st.sampled_from([2, 5, 10_000]),
)
def test_knn_within_cell_matches_brute_force(seed, num_points, num_dims, num_levels):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, num_levels, (num_points, num_dims)) * 1.0
    queries = rng.uniform(-1, num_levels, (50, num_dims))
    expected = np.sort(pairwise_distances(queries, points))[:, :5]
    np.testing.assert_allclose(
        find_k_nearest(queries, points, 5)[1][:, :num_points], expected
    )


def test_neighbours_across_cells_are_exact(spark, split_up, awkward_points):
    neighbours_df = find_nearest_neighbours(
        create_points_df(spark, awkward_points), cell_rows=60
    )
    assert neighbor_recall(neighbours_df, awkward_points) == 1


def test_approximate_neighbours_have_high_recall_and_are_deterministic(
    spark, awkward_points
):
    points_df = create_points_df(spark, awkward_points)
    neighbours_df = find_nearest_neighbours(
        points_df, reach=APPROXIMATE_RADIUS_FACTOR, cell_rows=100
    )
    assert 0.9 < neighbor_recall(neighbours_df, awkward_points) < 1
    assert_rows_equal(
        find_nearest_neighbours(
            points_df.repartition(3), reach=APPROXIMATE_RADIUS_FACTOR, cell_rows=100
        ),
        neighbours_df,
    )


@pytest.mark.parametrize("size", [1, 2, 6, 7])
def test_neighbours_are_exact_for_small_inputs(spark, size):
    points = {point_id: np.array([float(point_id > 0)]) for point_id in range(size)}
    assert (
        neighbor_recall(
            find_nearest_neighbours(create_points_df(spark, points)), points
        )
        == 1
    )


def test_neighbour_jobs_search_standardised_minority_class(spark, odd_data):
    exact_df = sampling.minority_neighbours(spark, odd_data)
    assert neighbor_recall(exact_df, standardize_churners("feature_baseline")) == 1
    approx_df = sampling.minority_neighbours_approx(spark, odd_data)
    assert neighbor_recall(approx_df, standardize_churners("production_records")) > 0.9


def test_smote_interpolates_between_minority_neighbours(spark, odd_data, request):
    churners = standardize_churners("feature_baseline")
    synthetic_table = sampling.smote_oversample(spark, odd_data).toArrow()
    rows = records(synthetic_table)
    matrix = np.array(list(churners.values()))
    expected_count = len(usable("feature_baseline")) - 2 * len(churners)
    assert sorted(row["synthetic_no"] for row in rows) == list(
        range(1, expected_count + 1)
    )
    for row in rows:
        base = churners[row["base_id"]]
        neighbour = churners[row["neighbour_id"]]
        assert (
            row["churn"] == 1
            and row["base_id"] != row["neighbour_id"]
            and 0 <= row["gap"] < 1
        )
        assert (
            np.linalg.norm(neighbour - base)
            <= np.sort(np.linalg.norm(matrix - base, axis=1))[5] + 1e-9
        )
        np.testing.assert_allclose(
            row["scaled"], base + row["gap"] * (neighbour - base), atol=1e-9
        )

    request.getfixturevalue("split_up")
    assert_rows_equal(sampling.smote_oversample(spark, odd_data), synthetic_table)


def test_smote_oversamples_each_minority_class_from_same_class_neighbours(spark):
    labels = ["a"] * 300 + ["b"] * 120 + ["c"] * 40 + ["d"] * 2 + ["lone"]
    points = np.random.default_rng(0).integers(0, 6, (len(labels), 2)).astype(float)
    df = create_df(
        spark,
        "id int, y string, scaled array<double>",
        zip(range(463), labels, points.tolist(), strict=True),
    )
    synthetic_rows = records(generate_smote_samples(df, "y", ["id"], Counter(labels)))
    assert Counter(row["y"] for row in synthetic_rows) == {"b": 180, "c": 260, "d": 298}
    for row in synthetic_rows:
        base_id = row["base"]["id"]
        neighbour_id = row["neighbour"]["id"]
        distances = np.linalg.norm(points - points[base_id], axis=1)
        assert (
            base_id != neighbour_id
            and labels[base_id] == labels[neighbour_id] == row["y"]
        )
        assert (
            distances[neighbour_id]
            <= np.sort(distances[np.array(labels) == row["y"]])[:6][-1]
        )
        np.testing.assert_allclose(
            row["scaled"],
            points[base_id] + row["gap"] * (points[neighbour_id] - points[base_id]),
        )


def test_multilevel_partitioning_bounds_cell_size_and_preserves_neighbours(
    spark, monkeypatch
):
    monkeypatch.setattr("holdfast.operators.cells.FAN_OUT", 4)
    monkeypatch.setattr("holdfast.operators.cells._ROUTED_AT_ONCE", 300)
    matrix = np.random.default_rng(1).normal(size=(2_000, 3))
    rows = [(i, point, str(i % 2)) for i, point in enumerate(matrix.tolist())]
    points_df = create_df(spark, "id bigint, point array<double>, cell string", rows)
    partitioner = KDTreePartitioner.fit(points_df, 2_000, cell_rows=50, fewest_rows=6)
    assert (
        len(partitioner.deeper) == 2
        and partitioner.route(points_df)
        .groupBy("cell")
        .count()
        .filter("count > 100")
        .isEmpty()
    )

    distances = pairwise_distances(matrix, matrix) + 99 * (
        np.add.outer(range(2_000), range(2_000)) % 2
    )
    expected = [
        (i, rank, int(np.argsort(distances[i])[rank]))
        for i in range(2_000)
        for rank in (1, 2, 3)
    ]
    assert_rows_equal(
        find_nearest_neighbours(points_df, k=3, cell_rows=50, by="cell").drop(
            "distance"
        ),
        expected,
    )


@pytest.mark.parametrize("labels", [[0, 0, 0, 1], [0, 0], [0, 0, 1, 1], []])
def test_smote_skips_singleton_missing_and_balanced_classes(spark, labels):
    df = create_df(
        spark,
        "id int, y int, scaled array<double>",
        [(n, y, [float(n)]) for n, y in enumerate(labels)],
    )
    assert generate_smote_samples(df, "y", ["id"], Counter(labels)).count() == 0


def test_training_set_is_balanced_and_scaler_is_fit_on_real_train_rows(
    spark, odd_data, tmp_path
):
    source_rows = usable("feature_baseline")
    rows = records(sampling.prepare_training_set(spark, odd_data, str(tmp_path)))
    real_rows = [row for row in rows if not row["synthetic"]]
    assert sorted(row["row_id"] for row in real_rows) == sorted(source_rows)
    sizes = Counter((row["subset"], row["churn"]) for row in rows)
    assert sizes["train", 0] == sizes["train", 1]
    assert sizes["test", 0] + sizes["test", 1] == math.ceil(len(source_rows) / 5)

    train_features = np.array(
        [source_rows[row["row_id"]][1] for row in real_rows if row["subset"] == "train"]
    )
    expected = [
        (source_rows[row["row_id"]][1] - train_features.mean(0)) / train_features.std(0)
        for row in real_rows
    ]
    np.testing.assert_allclose(
        [row["scaled"] for row in real_rows], expected, atol=1e-9
    )
    counts = json.loads((tmp_path / "row_counts.json").read_text())
    assert counts["unusable_rows"] == len(
        load_table_with_edge_cases("feature_baseline")
    ) - len(source_rows)


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 5_174, 1: 1_869}, {0: 1_035, 1: 374}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({7: 15}, {7: 3}),
        ({}, {}),
    ],
)
def test_quotas_use_largest_remainder_method(sizes, quotas):
    assert allocate_class_quotas(sizes, 0.2) == quotas


def test_split_is_exact_uniform_and_independent_of_partitioning(spark):
    label = when(col("id") < 2, 9).when(col("id") < 50_000, 1).otherwise(0)
    df = spark.range(200_003).withColumn("y", label)
    test_df = stratified_split(df, "y", ["id"]).filter("subset = 'test'")
    assert collect_class_sizes(test_df, "y") == {
        y: n
        for y, n in allocate_class_quotas(collect_class_sizes(df, "y"), 0.2).items()
        if n
    }
    assert test_df.agg(avg("id")).first()[0] == pytest.approx(100_000, rel=0.01)
    assert (
        stratified_split(df.repartition(3), "y", ["id"])
        .filter("subset = 'test'")
        .exceptAll(test_df)
        .isEmpty()
    )


def test_folds_are_balanced_per_class_and_overall(spark):
    labels = [0] * 1_003 + [1] * 403 + [2] * 3 + [None] * 5
    fold_rows = to_sorted_tuples(
        stratified_folds(
            create_df(spark, "id int, y int", enumerate(labels)), "y", ["id"]
        )
    )
    assert len(fold_rows) == 1_409
    for classes in ([0], [1], [2], [0, 1, 2]):
        sizes = Counter(fold for _, y, _, fold in fold_rows if y in classes)
        assert max(sizes.values()) - min(sizes[fold] for fold in range(5)) <= 1


def test_split_and_fold_jobs_cover_all_labelled_rows(spark, odd_data):
    sizes = Counter(
        row["churn"]
        for row in load_table_with_edge_cases("feature_baseline")
        if row["churn"] is not None
    )
    quotas = allocate_class_quotas(sizes, 0.2)
    split_by_class = sampling.stratified_split(spark, odd_data).groupBy(
        "churn", "class_test_rows"
    )
    split_counts_df = split_by_class.agg(count("*"), count_if(col("subset") == "test"))
    assert_rows_equal(
        split_counts_df, [(y, quotas[y], size, quotas[y]) for y, size in sizes.items()]
    )
    fold_counts_df = (
        sampling.stratified_folds(spark, odd_data)
        .groupBy("churn", "class_rows")
        .agg(count("fold"))
    )
    assert_rows_equal(fold_counts_df, [(y, size, size) for y, size in sizes.items()])


def test_split_folds_and_weights_support_high_cardinality_labels(spark):
    labels = [0] * 3_000 + [y for y in range(1, 2_000) for _ in range(1 + y % 7)]
    df = create_df(spark, "id int, y int", enumerate([*labels, None]))
    sizes = Counter(labels)

    split_rows = to_sorted_tuples(stratified_split(df, "y", ["id"]))
    quotas = allocate_class_quotas(sizes, 0.2)
    assert (
        len(split_rows) == len(labels)
        and {y: quota for _, y, quota, _ in split_rows} == quotas
    )
    assert Counter(y for _, y, _, subset in split_rows if subset == "test") == +Counter(
        quotas
    )

    fold_rows = to_sorted_tuples(stratified_folds(df, "y", ["id"]))
    assert {y: size for _, y, size, _ in fold_rows} == sizes
    class_fold_sizes = Counter((y, fold) for _, y, _, fold in fold_rows)
    fold_sizes = Counter(fold for *_, fold in fold_rows)
    for counts in [
        list(fold_sizes.values()),
        *([class_fold_sizes[y, fold] for fold in range(5)] for y in sizes),
    ]:
        assert max(counts) - min(counts) <= 1

    assert_rows_equal(
        with_class_weights(df, "y"),
        [(i, y, len(labels) / 2_000 / sizes[y]) for i, y in enumerate(labels)],
    )


def test_cutoff_and_rank_strategies_select_same_rows(spark, monkeypatch):
    df = create_df(spark, "id int, y int", [(i, min(i % 9, 3)) for i in range(503)])
    cutoff_results = [
        split_fn(df, "y", ["id"]) for split_fn in (stratified_split, stratified_folds)
    ]
    monkeypatch.setattr("holdfast.operators.sampling.MOST_INLINE_CLASSES", 1)
    for split_fn, expected in zip((stratified_split, stratified_folds), cutoff_results):
        assert_rows_equal(split_fn(df, "y", ["id"]), expected)


def test_report_sample_returns_requested_number_of_distinct_rows(spark, odd_data):
    full_df = sampling.report_sample(spark, odd_data)
    assert full_df.count() == len(
        {row["row_id"] for row in load_table_with_edge_cases("scored_log")}
    )
    sample_df = sampling.report_sample(spark, odd_data, size=1_000)
    assert sample_df.count() == sample_df.intersect(full_df).count() == 1_000
    assert sample_df.filter("model_version = 'odd'").count() == pytest.approx(
        110, abs=40
    )
