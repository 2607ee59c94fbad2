"""Tests for scratch table lifecycle and cleanup."""

import pytest

from farefence.sources.workspace import materialize, materialize_result, scratch_scope
from tests.comparing import list_scratch_tables


def test_scratch_scope_removes_only_its_own_tables_on_error(spark):
    existing_df = materialize(spark.range(3))
    tables_before = list_scratch_tables(spark)
    with pytest.raises(KeyError), scratch_scope(spark):
        assert materialize(existing_df).count() == 3
        raise KeyError
    assert list_scratch_tables(spark) == tables_before
    assert existing_df.count() == 3


def test_materialize_result_keeps_result_and_removes_intermediate_tables(spark):
    tables_before = list_scratch_tables(spark)
    result_df = materialize_result(
        spark, lambda: materialize(spark.range(5)).filter("id > 2")
    )
    assert sorted(result_df.collect()) == [(3,), (4,)]
    assert len(list_scratch_tables(spark) - tables_before) == 1
