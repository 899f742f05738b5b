import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import get_physical_plan


@pytest.fixture
def natively(monkeypatch):
    """Return a collect helper that rejects Python operators and Cartesian or nested loop joins.

    The same plan check applies to every DataFrame written to Parquet during the test.
    """
    original_write = DataFrameWriter.parquet

    def assert_native_plan(df):
        assert not re.search(
            "Python|InPandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
        )
        return df

    def checked_write(writer, *args, **kwargs):
        assert_native_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
    return lambda df: [tuple(row) for row in assert_native_plan(df).collect()]
