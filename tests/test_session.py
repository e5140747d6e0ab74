"""Tests that intermediate results go to the configured directory and do not depend on executor-local storage."""

import os

from holdfast.session import (
    checkpointed,
    resolve_output_dir,
    session_setting,
    get_shared_dir,
    written_out,
)
from tests.support import assert_rows_equal


def test_intermediate_results_use_session_checkpoint_dir(spark, tmp_path):
    original_dir = get_shared_dir(spark)
    with (
        session_setting(
            spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
        ),
        session_setting(spark, "spark.checkpoint.dir", str(tmp_path)),
    ):
        assert resolve_output_dir(spark).startswith(f"{tmp_path}{os.sep}")
        materialised_dfs = [
            materialise(spark.range(3).repartition(2))
            for materialise in (checkpointed, written_out)
        ]
    spark.sparkContext.setCheckpointDir(original_dir)

    assert list(tmp_path.glob("*/rdd-*/part-*")) and list(
        tmp_path.glob("holdfast-*/*.parquet")
    )
    for df in materialised_dfs:
        assert_rows_equal(df, [(0,), (1,), (2,)])
