import pytest
from pyspark.sql import functions as F


def test_clean_tokens_literal(spark):
    from cairn.operators.text import clean_tokens
    # made-up message for the test
    df = spark.createDataFrame([("Call the FRIENDS now!! café 2 u",)], "m string")
    got = df.select(F.array_join(clean_tokens(F.col("m")), " ")).first()[0]
    assert got == "call friend caf u"
