import pyarrow as pa
from cairn.operators.blocks import meet, packed


def test_every_row_meets_every_row_once(spark):
    df = spark.range(230)

    def pairs(left, right):
        a, b = left.column("id").to_pylist(), right.column("id").to_pylist()
        return pa.table({"a": [x for x in a for _ in b], "b": [y for _ in a for y in b]})

    got = meet(packed(df, "id", 50), packed(df.where("id < 90"), "id", 20), pairs, "a long, b long")
    assert got.count() == got.distinct().count() == 230 * 90
