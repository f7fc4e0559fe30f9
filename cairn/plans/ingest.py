"""Loading the studies' inputs from the files they come in, and a profile that shows loss or damage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans import wine
from cairn.sources.files import read_corpus, read_csv, read_delimited

# Answers in the order of the survey's file.
ANSWERS = ["Diabetes_binary", "HighBP", "HighChol", "CholCheck", "Smoker", "Stroke", "HeartDiseaseorAttack", "PhysActivity",
           "Fruits", "Veggies", "HvyAlcoholConsump", "AnyHealthcare", "NoDocbcCost", "DiffWalk", "Sex", "BMI", "GenHlth",
           "MentHlth", "PhysHlth", "Age", "Education", "Income"]
SURVEY_SCHEMA = ", ".join(["respondent_id bigint", *(f"{answer} int" for answer in ANSWERS)])
MESSAGE_SCHEMA = "msg_id bigint, label string, message string"
WINE_SCHEMA = ", ".join(["sample_id bigint", *(f"{measure} double" for measure in wine.MEASURES), "quality int"])
COLORS = ("red", "white")


def load_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables in ``folder``, by source.

    ``survey`` is comma-separated with header, ``sms`` tab-separated without, ``wine/<colour>`` semicolon-separated with
    header for each colour, and ``books`` holds one text file for each book. The wines of all colours come in one table with
    their colour.
    """
    wines = [read_csv(spark, f"{folder}/wine/{color}", WINE_SCHEMA, sep=";").select("sample_id", F.lit(color).alias("color"), *wine.MEASURES, "quality")
             for color in COLORS]
    return {
        "survey": read_csv(spark, f"{folder}/survey", SURVEY_SCHEMA),
        "sms": read_delimited(spark, f"{folder}/sms", "\t", schema=MESSAGE_SCHEMA),
        "wine": reduce(DataFrame.unionByName, wines),
        "books": read_corpus(spark, f"{folder}/books"),
    }


def profile_source(df: DataFrame, source: str) -> DataFrame:
    """One row per column: its type, rows, nulls, distinct values and, for text, characters.

    Distinct values meet as checksums, so that long texts aren't shuffled. Zeros count as one value whatever their sign.
    """
    def key(name: str, kind: str):
        value = F.col(f"`{name}`")
        if kind in ("double", "float"):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)
        return F.sha2(value.cast("string"), 256) if kind == "string" else value.cast("string")

    facts = F.array(*[F.struct(
        F.lit(name).alias("column"), F.lit(kind).alias("type"), key(name, kind).alias("key"),
        (F.length(f"`{name}`") if kind == "string" else F.lit(None)).cast("long").alias("chars")) for name, kind in df.dtypes])
    # One row per column and value after the first step, which each task prepares for its own rows.
    values = df.select(F.inline(facts)).groupBy("column", "type", "key").agg(F.count("*").alias("rows"), F.sum("chars").alias("chars"))
    found = values.groupBy("column").agg(F.sum("rows").alias("rows"), F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("nulls"),
                                         F.count("key").alias("distinct_values"), F.sum("chars").alias("chars"))
    # An empty table has its columns too.
    columns = df.sparkSession.createDataFrame([(name, kind) for name, kind in df.dtypes], "column string, type string")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    chars = F.when(F.col("type") == "string", F.coalesce("chars", F.lit(0)))
    return F.broadcast(columns).join(found, "column", "left").select(
        F.lit(source).alias("source"), "column", "type", zero("rows"), zero("nulls"), zero("distinct_values"), chars.alias("chars"))


def profile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of every table in ``folder``."""
    return reduce(DataFrame.unionByName, [profile_source(df, source) for source, df in load_sources(spark, folder).items()])


# ----------------------------------------------------------- reference SQL
# DuckDB statement over views named for the tables that the files hold.

def _profile_sql(source: str, table: str, columns: list[tuple[str, str]]) -> list[str]:
    return [f"""SELECT '{source}' AS source, '{c}' AS "column", '{kind}' AS type, count(*) AS rows, count(*) - count({c}) AS nulls,
  count(DISTINCT {c}) AS distinct_values, {f"coalesce(sum(length({c})), 0)" if kind == "string" else "NULL"} AS chars FROM {table}""" for c, kind in columns]


SOURCE_PROFILE_SQL = " UNION ALL ".join([
    *_profile_sql("survey", "survey_responses", [("respondent_id", "bigint"), *((c, "int") for c in ANSWERS)]),
    *_profile_sql("sms", "sms_messages", [("msg_id", "bigint"), ("label", "string"), ("message", "string")]),
    *_profile_sql("wine", "wine_samples", [("sample_id", "bigint"), ("color", "string"), *((c, "double") for c in wine.MEASURES), ("quality", "int")]),
    *_profile_sql("books", "book_files", [("name", "string"), ("text", "string")])])
