import pytest
from pyspark.sql import DataFrame


@pytest.fixture()
def corpus(spark):
    """Makes a document table from texts; ids count from 0."""
    def make(texts: list, ids: list | None = None) -> DataFrame:
        rows = list(zip(ids or range(len(texts)), texts, strict=True))
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return make
