import pytest
from pyspark.sql import udf


@pytest.fixture
def no_python_in_tasks(monkeypatch):
    """Fail the test if any Python UDF is serialized for the executors."""
    monkeypatch.setattr(
        udf,
        "_wrap_function",
        lambda *_: pytest.fail("A Python function was sent to the executors"),
    )
