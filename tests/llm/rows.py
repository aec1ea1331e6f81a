"""Small documents, made up for the tests, with the odd rows that real tables have."""

from pyspark.sql import DataFrame, SparkSession

SHARED = "This line stands in several documents."
PROSE = " ".join(f"word{i * i % 97} and more{i % 13}" for i in range(60))

DOCS = [
    (1, f"One text\n{SHARED}\nEnd", "en", "a"),
    (2, f"  {SHARED.upper()}  \nOther end", "en", "a"),
    (3, f"Third\n{SHARED}", "fr", "b"),
    (4, "One  text\nwith\tspaces", "en", None),
    (5, "One text with spaces", "en", "b"),
    (5, "One text with spaces", "en", "b"),
    (6, PROSE, "en", "a"),
    (7, PROSE, None, "c"),
    (8, f"Before it. {PROSE} And after it.", "de", "c"),
    (9, "", "en", "c"),
    (10, None, "en", "a"),
    (None, "A row without an id", "en", "a"),
    (None, None, None, None),
    (11, "é À ß 日本語 \x0b\x0c\r\n" * 80, "xx", "b"),
]


def documents(spark: SparkSession, rows=DOCS) -> DataFrame:
    """The rows with extra columns whose names the operators use themselves."""
    schema = "doc_id long, text string, lang string, source string, row_id int, pos int, size int, fingerprint string"
    return spark.createDataFrame([(*r, 1, 2, 3, "x") for r in rows], schema)


def ordered(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
