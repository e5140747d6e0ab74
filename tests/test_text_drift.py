"""Tests for drift in text columns and high-cardinality labels, with hand-computed expected values."""

import math

import pytest
from pyspark.sql.functions import col
from holdfast.queries.quality import cohort_drift_report
from tests.support import add_parquet_file, assert_rows_equal

MAX_JS_DISTANCE = math.sqrt(math.log(2))


def test_cohort_drift_report_compares_categorical_distributions(spark, tmp_path):
    earlier_cohort = zip([13, 40, 72, None], "aabb", ["Yes", "Yes", "Yes", "No"])
    recent_cohort = zip(
        [0, 1, 2, 12, 12], [*"bbcc", ""], ["Yes", "No", "No", "No", None]
    )
    rows = [
        dict(zip(("tenure", "contract", "partner"), values))
        for values in (*earlier_cohort, *recent_cohort)
    ]
    add_parquet_file(
        tmp_path,
        "subscribers",
        [row | {"row_id": row_id, "gender": "Male"} for row_id, row in enumerate(rows)],
    )
    report_df = cohort_drift_report(spark, str(tmp_path))

    partner_distance = math.sqrt(0.75 * math.log(1.5) + 0.25 * math.log(0.5))
    expected = [
        (
            "contract",
            1,
            MAX_JS_DISTANCE / math.sqrt(2),
            4.0,
            math.exp(-2),
            False,
            0.0,
            False,
        ),
        ("partner", 1, partner_distance, math.sqrt(2), math.erfc(1), False, 0.0, False),
        ("gender", 0, 0.0, 0.0, 1.0, False, 0.0, False),
        ("churn", 5, None, None, None, False, 0.0, False),
    ]
    assert report_df.count() == 18
    assert_rows_equal(
        report_df.filter(col("column_name").isin([name for name, *_ in expected])),
        expected,
    )
