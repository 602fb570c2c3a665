"""Parse delivered catalogue CSV lines into typed movie rows, with a quarantine.

Deliveries arrive as a table of raw record lines (``line_no``, ``file_name``,
``line``); a record may contain newlines inside quoted fields, so one table row
is one record.  Each line is split into fields by a single regular expression
evaluated inside the JVM (``regexp_extract_all``), then every field is unquoted
and typed with built-in expressions.  Nothing runs in Python, so parsing is as
parallel as the scan and keeps whole-stage code generation.

Field rules (headerless, positional, no type inference):

* fields are separated by commas; a field wrapped in double quotes may contain
  commas, newlines and doubled quotes (which stand for one quote);
* a quote inside an unquoted field is an ordinary character;
* an empty field, quoted or not, is null; any other text is kept as is,
  spaces included.

A line is valid when it has exactly eight fields, the id is an integer, the
release date is absent or starts with a real ``YYYY-MM-DD`` day (any time and
offset after it are ignored), runtime and popularity are absent or decimal
numbers, and budget and revenue are absent or whole numbers, possibly written
with a ``.0`` fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.tables import MOVIE_COLUMNS

# One CSV field: either a complete quoted field followed by a comma or the end
# of the record, or a run of non-comma characters.  A field starts at the
# record start or right after a comma (a look-behind, so an empty field between
# two commas is found too).  The quoted body is written as runs of non-quote
# characters separated by doubled quotes, with possessive quantifiers: the
# regex engine then loops once per doubled quote instead of recursing once per
# character, so fields thousands of words long cannot overflow its stack.
QUOTED_BODY = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD_PATTERN = rf'(?:^|(?<=,))({QUOTED_BODY}(?=,|\z)|[^,]*)'
QUOTED_FIELD = rf'^{QUOTED_BODY}\z'
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+(\.0+)?\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

CSV_FIELD_COUNT = 8
TYPED_COLUMNS = ["file_name", "line_no", *MOVIE_COLUMNS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "reason", "line"]


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    text = F.when(F.regexp_like(field, F.lit(QUOTED_FIELD)), inner).otherwise(field)
    return F.when(text == "", F.lit(None)).otherwise(text)


def csv_fields(line: str | Column = "line") -> Column:
    """The unquoted fields of one CSV record as ``array<string>`` (empty fields are null)."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(c, F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def _date_of(text: Column) -> Column:
    return F.when(F.regexp_like(text, F.lit(DATE_PREFIX)), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def _whole_number(text: Column) -> Column:
    return F.when(
        F.regexp_like(text, F.lit(WHOLE_NUMBER_TEXT)),
        F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("bigint"),
    )


def _decimal(text: Column) -> Column:
    return F.when(F.regexp_like(text, F.lit(DECIMAL_TEXT)), text.try_cast("double"))


def parse_lines(movie_csv: DataFrame) -> DataFrame:
    """Every delivered line with its parsed fields, typed values and validation result.

    Columns: file_name, line_no, line, field_count, the eight typed movie
    columns (null when the line is invalid) and ``reason`` (null for a valid
    line, else the first failing check: ``empty_line``, ``field_count``,
    ``bad_id``, ``bad_date``, ``bad_number``).
    """
    f = F.col("_f")

    def present(i: int) -> Column:
        return F.get(f, i).isNotNull()

    with_fields = movie_csv.select("file_name", "line_no", "line", csv_fields("line").alias("_f"))
    typed = with_fields.select(
        "file_name", "line_no", "line",
        F.size(f).alias("field_count"),
        F.get(f, 0).alias("_id_text"),
        F.when(F.regexp_like(F.get(f, 0), F.lit(INTEGER_TEXT)), F.get(f, 0).try_cast("bigint")).alias("movie_id"),
        F.get(f, 1).alias("title"),
        F.get(f, 2).alias("summary"),
        present(3).alias("_has_date"),
        _date_of(F.get(f, 3)).alias("release_date"),
        present(4).alias("_has_runtime"),
        _decimal(F.get(f, 4)).alias("runtime"),
        present(5).alias("_has_budget"),
        _whole_number(F.get(f, 5)).alias("budget"),
        present(6).alias("_has_revenue"),
        _whole_number(F.get(f, 6)).alias("revenue"),
        present(7).alias("_has_popularity"),
        _decimal(F.get(f, 7)).alias("popularity"),
    )
    bad_number = (
        (F.col("_has_runtime") & F.col("runtime").isNull())
        | (F.col("_has_budget") & F.col("budget").isNull())
        | (F.col("_has_revenue") & F.col("revenue").isNull())
        | (F.col("_has_popularity") & F.col("popularity").isNull())
    )
    reason = (
        F.when(F.col("line") == "", "empty_line")
        .when(F.col("field_count") != CSV_FIELD_COUNT, "field_count")
        .when(F.col("movie_id").isNull(), "bad_id")
        .when(F.col("_has_date") & F.col("release_date").isNull(), "bad_date")
        .when(bad_number, "bad_number")
    )
    return typed.withColumn("reason", reason).select(
        "file_name", "line_no", "line", "field_count", *MOVIE_COLUMNS, "reason"
    )


def valid_movie_rows(movie_csv: DataFrame) -> DataFrame:
    """Typed rows of the valid lines, repeats kept: file_name, line_no and the eight movie columns."""
    return parse_lines(movie_csv).where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined_lines(movie_csv: DataFrame) -> DataFrame:
    """The lines failing validation with the first failing reason: file_name, line_no, reason, line."""
    return parse_lines(movie_csv).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def latest_delivered_movies(movie_csv: DataFrame) -> DataFrame:
    """One row per delivered movie_id: the valid line with the greatest line_no (eight movie columns)."""
    from reelstats.operators.ranking import top1_per_group

    rows = valid_movie_rows(movie_csv)
    cols = [c for c in MOVIE_COLUMNS if c != "movie_id"]
    return top1_per_group(rows, ["movie_id"], [F.col("line_no")], cols).select(*MOVIE_COLUMNS)


def raw_fields(movie_csv: DataFrame, width: int = CSV_FIELD_COUNT) -> DataFrame:
    """Every non-empty line as text fields under positional names ``c0`` .. ``c{width-1}``.

    Fields beyond ``width`` are dropped; missing ones are null.
    """
    f = csv_fields("line")
    return movie_csv.where(F.col("line") != "").select(
        "line_no", *[F.get(f, i).alias(f"c{i}") for i in range(width)]
    )


def split_on_commas(movie_csv: DataFrame) -> DataFrame:
    """Split each line on every comma, quotes being ordinary characters (the quick line scan).

    Columns: line_no, field_count, f0, f1.  Pieces keep every character; an
    empty piece is an empty string, a missing one null.
    """
    pieces = F.split(F.col("line"), ",", -1)
    return movie_csv.select(
        "line_no",
        F.size(pieces).alias("field_count"),
        F.get(pieces, 0).alias("f0"),
        F.get(pieces, 1).alias("f1"),
    )


def write_delivery_files(movie_csv: DataFrame, folder: str) -> str:
    """Write the delivered lines back out as CSV text files, one folder per delivery file.

    Lines keep their quoting, so a record with quoted newlines spans several
    text lines, as in the original delivery.
    """
    movie_csv.select("file_name", "line").write.mode("errorifexists").partitionBy("file_name").text(folder)
    return folder


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read headerless catalogue CSV files letting the reader infer column types.

    Quoted fields may span lines (``multiLine``), and doubled quotes are read
    as one quote.  Only for ad hoc exploration: inference can turn a release
    date with a zone offset into a timestamp in another year, so the analytics
    always use ``parse_lines``.
    """
    return spark.read.csv(path, header=False, inferSchema=True, multiLine=multi_line, escape='"', quote='"')


def read_csv_as_text(spark: SparkSession, path: str, width: int = CSV_FIELD_COUNT,
                     multi_line: bool = False) -> DataFrame:
    """Read headerless CSV files with every one of ``width`` positional columns a string."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    return spark.read.csv(path, schema=schema, header=False, multiLine=multi_line, escape='"', quote='"')
