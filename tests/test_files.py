import pytest

from cairn.plans.ingest import profile_source
from cairn.sources import files

# Values made up to break a careless reader.
TEXTS = [None, "", " ", " a ", "\ta\t", 'q"uo"te', '"', '""', "a,b", "a;b", "a\tb", "l1\nl2", "l1\r\nl2", "cr\ronly", "\n", "\\", "\\N", '\\"',
         "x\\", "null", "#c", "'", "🙂é", "﻿x", "a\x0bb", "l" * 50_000]


@pytest.mark.parametrize("sep, fmt", [(",", "csv"), (";", "csv"), ("\t", "tsv")])
def test_delimited_files_keep_every_value(spark, tmp_path, sep, fmt):
    rows = [(i, text, other, None if i % 3 else i / 7) for i, text in enumerate(TEXTS) for other in ("z", text)]
    df = spark.createDataFrame(rows + rows[:3], "i int, a string, b string, x double")
    path = str(tmp_path / "t")
    files.write_table(df, path, fmt, sep=sep)
    back = files.read_csv(spark, path, df.schema, sep=sep, header=fmt == "csv")
    key = lambda r: tuple(map(repr, r))
    assert sorted(map(tuple, back.collect()), key=key) == sorted(rows + rows[:3], key=key)


def test_a_header_with_other_names_is_an_error(spark, tmp_path):
    path = str(tmp_path / "t")
    files.write_table(spark.createDataFrame([(1, 2)], "a int, b int"), path, "csv")
    with pytest.raises(Exception, match="(?i)header"):
        files.read_csv(spark, path, "b int, a int").collect()


def test_corpus_files_keep_every_text(spark, tmp_path):
    rows = [("a.txt", "x\r\ny\n"), ("b é+%20.txt", "\n é 🙂 "), ("empty.txt", ""), ("none.txt", None)]
    path = str(tmp_path / "books")
    files.write_corpus(spark.createDataFrame(rows, "name string, text string"), path)
    assert sorted(map(tuple, files.read_corpus(spark, path).collect())) == [(n, t or "") for n, t in sorted(rows)]


def test_white_space_separated_numbers(spark, tmp_path):
    (tmp_path / "n.txt").write_text("1700  5.0\n\n 1701\t11\n1702 x\n")
    got = files.read_delimited(spark, str(tmp_path / "n.txt"), names=["year", "spots"]).collect()
    assert [tuple(r) for r in got] == [(1700.0, 5.0), (1701.0, 11.0), (1702.0, None)]


def test_profile_counts_signless_zeros_and_empty_tables(spark):
    df = spark.createDataFrame([(0.0, ""), (-0.0, None), (None, "é🙂")], "x double, t string")
    got = {r.column: (r.rows, r.nulls, r.distinct_values, r.chars) for r in profile_source(df, "s").collect()}
    assert got == {"x": (3, 1, 1, None), "t": (3, 1, 2, 2)}
    assert {(r.rows, r.distinct_values) for r in profile_source(df.limit(0), "s").collect()} == {(0, 0)}
