from __future__ import annotations

import random
from collections import defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from holdfast.llm.queries import metadata_shards
from holdfast.llm.sharding import BALANCE_TOLERANCE, assign_kd_shards, write_shards
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import assert_rows_equal, get_data_dir, create_df, records

SCHEMA = "doc_id bigint, text string, lang string, year double"


def group_by_shard(assignments) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in sorted(records(assignments), key=lambda row: row["slot"]):
        shards[row["shard"]].append(row)
    assert all(
        [row["slot"] for row in rows] == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_splits_widest_dimension_at_weighted_median(spark):
    rows = [
        (0, "a" * 29, "de", 1990.0),
        (1, "b" * 9, "de", 2000.0),
        (2, "c" * 9, "de", 2010.0),
        (3, "d" * 9, "en", 2020.0),
        (4, "e" * 14, "fr", 1990.0),
        (5, "f" * 14, "es", 1991.0),
        (6, "g" * 14, "fr", 1992.0),
        (7, "h" * 14, "es", 1993.0),
    ]
    # The root splits on language. Its left child then spans the full year range, and its right child only three years.
    assignments = assign_kd_shards(
        create_df(spark, SCHEMA, rows), ["lang", "year"], target_bytes=30
    )
    expected = [
        (0, 0, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 2),
        (5, 2, 0),
        (7, 2, 1),
        (4, 3, 0),
        (6, 3, 1),
    ]
    assert_rows_equal(assignments.select("doc_id", "shard", "slot"), expected)


def test_balances_shards_with_skew_and_edge_cases(spark, split_up, tmp_path):
    rng = random.Random(0)
    texts = (
        [random_text(5)] * 400
        + [random_text(rng.randint(1, 9), seed) for seed in range(1, 400)] * 2
        + [None, "", "é"]
    )
    years = [None, float("nan"), float("inf"), *map(float, range(2000, 2020))]
    rows = [
        (i, text, rng.choice(["en", "en", "de", None]), rng.choice(years))
        for i, text in enumerate(texts)
    ]
    rows += [(None, "no id", None, None), rows[-1]]
    docs = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "shard", "size", "point"
    )
    assignments = assign_kd_shards(docs, ["lang", "year"], shards=3)

    shards = group_by_shard(assignments)
    sizes = [sum(row["size"] for row in shards[shard]) for shard in range(3)]
    assert max(sizes) - min(sizes) < 0.02 * max(sizes)
    contents = [(doc_id, (text or "").encode()) for doc_id, text, _, _ in rows]
    expected = [(doc_id, len(data) + 1, crc32(data)) for doc_id, data in contents]
    assert_rows_equal(assignments.select("doc_id", "size", "text_crc32"), expected)
    checksum_shards = {
        (row["text_crc32"], shard)
        for shard, members in shards.items()
        for row in members
    }
    unskewed_checksums = [
        checksum
        for checksum, _ in checksum_shards
        if checksum != crc32(random_text(5).encode())
    ]
    assert len(unskewed_checksums) == len(set(unskewed_checksums))

    write_shards(docs, assignments, str(tmp_path / "shards"))
    for shard, members in shards.items():
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert pq.read_table(file)["doc_id"].to_pylist() == [
            row["doc_id"] for row in members
        ]


def reference_shard_assignments(
    groups: list[list[tuple]],
    first: int,
    num_shards: int,
    scales: list[float],
    tolerance: float,
) -> list[tuple]:
    """Return (id, shard) for each (id, size, x, y) row. Each group of duplicate texts uses its first row's coordinates."""
    if num_shards == 1 or not groups:
        return [(row[0], first) for group in groups for row in group]
    ranges = [
        max(g[0][axis] for g in groups) - min(g[0][axis] for g in groups)
        for axis in (2, 3)
    ]
    axis = 2 + (ranges[1] / scales[1] > ranges[0] / scales[0])
    capacity, sides = sum(row[1] for group in groups for row in group) * (
        num_shards // 2
    ) / num_shards, ([], [])
    for group in sorted(groups, key=lambda group: group[0][axis]):
        imbalances = {
            count: abs(capacity - count * group[0][1])
            for count in range(len(group), -1, -1)
        }
        count = min(len(group), 0, key=imbalances.get)
        count = (
            min(imbalances, key=imbalances.get)
            if imbalances[count] > tolerance
            else count
        )
        for side, part in zip(sides, (group[:count], group[count:])):
            side += [part] * bool(part)
        capacity -= len(group) * group[0][1]
    left = reference_shard_assignments(
        sides[0], first, num_shards // 2, scales, tolerance
    )
    return left + reference_shard_assignments(
        sides[1],
        first + num_shards // 2,
        num_shards - num_shards // 2,
        scales,
        tolerance,
    )


def test_kd_tree_matches_recursive_reference(spark):
    rng, groups = random.Random(1), defaultdict(list)
    texts = (
        [random_text(3)] * 300
        + [random_text(rng.randint(1, 20), seed) for seed in range(1, 150)] * 2
        + [None, random_text(150)]
    )
    rng.shuffle(texts)
    rows = [
        (i, text, rng.random(), rng.expovariate(0.01)) for i, text in enumerate(texts)
    ]
    for doc_id, text, *coords in rows:
        groups[text].append(
            (
                doc_id,
                len(text or "") + 1,
                *(groups[text][0][2:] if groups[text] else coords),
            )
        )
    sizes = [row[1] for group in groups.values() for row in group]
    scales = [
        max(row[axis] for row in rows) - min(row[axis] for row in rows)
        for axis in (2, 3)
    ]
    expected = reference_shard_assignments(
        list(groups.values()),
        0,
        7,
        scales,
        max(BALANCE_TOLERANCE * sum(sizes) / 7, max(sizes)),
    )
    assignments = assign_kd_shards(
        create_df(spark, "doc_id bigint, text string, x double, y double", rows),
        ["x", "y"],
        shards=7,
    )
    assert_rows_equal(assignments.select("doc_id", "shard"), expected)


def test_written_shards_are_balanced_with_heavily_duplicated_row(spark, tmp_path):
    rows = [(7, "same", "en", 2000.0)] * 400 + [
        (i, f"{i}", "en", float(i)) for i in range(1_800, 2_200)
    ]
    docs = create_df(spark, SCHEMA, rows)
    write_shards(
        docs, assign_kd_shards(docs, ["year"], shards=4), str(tmp_path / "shards")
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count(),
        [(shard, 200) for shard in range(4)],
    )


def test_small_duplicate_groups_stay_in_one_shard(spark):
    assignments = records(metadata_shards(spark, get_data_dir("sf0.001")))
    assert len({(row["text_crc32"], row["shard"]) for row in assignments}) == len(
        {row["text_crc32"] for row in assignments}
    )


def test_oversized_document_is_not_split(spark):
    docs = create_df(
        spark,
        SCHEMA,
        [(0, "a", "de", 1.0), (1, "b" * 5_000_000, "en", 2.0), (2, "c", "fr", 3.0)],
    )
    assert_rows_equal(
        assign_kd_shards(docs, ["year"], shards=2).select("size", "shard"),
        [(2, 0), (5_000_001, 0), (2, 1)],
    )


def test_empty_input_and_missing_shard_target(spark):
    assert (
        assign_kd_shards(
            create_df(spark, SCHEMA, []), ["lang", "year"], shards=2
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="either"):
        assign_kd_shards(create_df(spark, SCHEMA, []), ["lang"])
