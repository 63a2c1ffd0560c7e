"""Fixtures for the training-data operators."""

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []

    def capture_plan_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def native(written_plans):
    """Fail the test if its operator runs Python on the executors or joins without a join key."""
    yield
    forbidden_nodes = ("Python", "Pandas", "Arrow", "CartesianProduct", "NestedLoop")
    assert written_plans and not [
        node for plan in written_plans for node in forbidden_nodes if node in plan
    ]
