import pytest
from pyspark.sql import types as T

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs."""
    def make(rows, schema=DOCUMENT):
        full = [(i, t, "en", "web", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, schema).repartition(3)
    return make


@pytest.fixture
def empty_documents(spark):
    return spark.createDataFrame([], T._parse_datatype_string(DOCUMENT))
