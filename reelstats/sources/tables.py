"""Fixed schemas of the tables and readers that enforce them.

Every reader passes the schema to Spark instead of letting it infer one, so a
file with a drifted column type fails at read time rather than giving quietly
different answers, and Parquet scans read only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("runtime", T.DoubleType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("popularity", T.DoubleType()),
    ]
)

MOVIE_GENRES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("genre", T.StringType()),
    ]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

MOVIE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signed_up_at", T.TimestampType()),
        T.StructField("country", T.StringType()),
    ]
)

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "movie_genres": MOVIE_GENRES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "movie_csv": MOVIE_CSV_SCHEMA,
    "users": USERS_SCHEMA,
}

MOVIE_COLUMNS = [f.name for f in MOVIES_SCHEMA.fields]
RATING_COLUMNS = [f.name for f in RATINGS_SCHEMA.fields]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Read headerless CSV of table ``name`` with its fixed schema.

    Every field is read as text (no inference), then named and cast by
    position; empty text and values that do not cast become null.  Quoted fields may use
    doubled quotes.  With ``multi_line`` they may also span lines; Spark then
    reads each file in one task, so ask for it only where fields do.
    """
    schema = SCHEMAS[name]
    text_schema = ", ".join(f"_c{i} STRING" for i in range(len(schema.fields)))
    raw = spark.read.csv(path, schema=text_schema, header=False, multiLine=multi_line, escape='"', quote='"')
    return raw.select(*[F.nullif(raw[f"_c{i}"], F.lit("")).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the tables from ``base`` with its fixed schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    @property
    def movies(self) -> DataFrame:
        return read_table(self.spark, self.base, "movies")

    @property
    def movie_genres(self) -> DataFrame:
        return read_table(self.spark, self.base, "movie_genres")

    @property
    def ratings(self) -> DataFrame:
        return read_table(self.spark, self.base, "ratings")

    @property
    def movie_csv(self) -> DataFrame:
        return read_table(self.spark, self.base, "movie_csv")

    @property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.base, "users")
