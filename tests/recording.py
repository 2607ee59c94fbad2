"""Helpers for capturing and inspecting the physical plans of the DataFrames a job writes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from farefence.operators.skew import GROUP_ROWS_SETTING
from farefence.session import configure_session
from tests.comparing import get_physical_plan


def create_session_with_task_rows(
    spark: SparkSession, rows_per_task: int
) -> SparkSession:
    """Create a session that limits rows per task and disables auto-broadcast to mimic large tables."""
    session = spark.newSession()
    configure_session(session)
    session.conf.set(GROUP_ROWS_SETTING, rows_per_task)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.debug.maxToStringFields", 1000)
    return session


@contextmanager
def capture_write_plans(column: str) -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames with ``column`` that are written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        if column in df.columns:
            plans.append(get_physical_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


def count_shuffles(plan: str) -> int:
    """Count the shuffle exchanges in a physical plan."""
    return len(re.findall(r"\bExchange ", plan))
