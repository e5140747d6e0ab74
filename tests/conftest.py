from __future__ import annotations

import pytest

from holdfast.session import session_setting
from holdfast.streaming.base import StreamJob
from tests.odd_tables import write_edge_case_tables
from tests.support import start_spark


@pytest.fixture(scope="session")
def spark():
    return start_spark()


@pytest.fixture(autouse=True)
def few_state_partitions(monkeypatch):
    monkeypatch.setattr(StreamJob, "state_partitions", 2)


@pytest.fixture
def split_up(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to exercise the large-input code paths."""
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)
