import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table from (doc_id, text) pairs, with columns that operators also use."""

    def build(rows, schema="doc_id bigint, text string"):
        from pyspark.sql import functions as F

        return spark.createDataFrame(rows, schema).withColumns(
            {"id": F.lit("x"), "key": F.lit(1), "fingerprint": F.lit("y"), "node": F.lit(None).cast("string")}
        )

    return build
