"""Typed customer rows from the lines of CSV files, with bad lines set apart.

A cell is wholly in double quotes, where commas are text and a doubled quote
stands for one, or holds no quote. Each file's first line names its columns, so
files of several export versions load together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.config import EXTRACT_SCHEMA, EXTRACT_TS, SOURCE_FILE

#: The customer columns a CSV export can hold.
CUSTOMER_FIELDS = [f for f in EXTRACT_SCHEMA.fields if f.name not in (EXTRACT_TS, SOURCE_FILE)]
#: A comma and the cell after it.
CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
NUMBERS = {T.LongType(): r"^-?[0-9]+\z", T.DoubleType(): r"^-?[0-9]+(\.[0-9]+)?\z"}


def raw_cells(line: str) -> Column:
    """A line's cells as written. Text that breaks the quoting is in none of them."""
    return F.regexp_extract_all(F.concat(F.lit(","), F.col(line)), F.lit(CELL), F.lit(1))


def plain(cell: Column) -> Column:
    """A cell's text without its quotes; null when empty."""
    quoted = F.replace(F.regexp_extract(cell, r'(?s)^"(.*)"\z', 1), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(cell.startswith('"'), quoted).otherwise(cell), F.lit(""))


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of CSV files, as ``parse_lines`` takes them; only headers have a number. Empty lines are left out."""
    place = [F.col("_metadata.file_path").alias("file_name"), F.monotonically_increasing_id().alias("line_id")]
    start = spark.read.text(path).where("_metadata.file_block_start = 0").select("value", *place)
    first = start.groupBy("file_name").agg(F.min_by("value", "line_id").alias("line"), F.lit(1).alias("line_no"))
    # Spark's CSV reader passes over the header of each file; a separator that no text holds leaves lines whole.
    whole = spark.read.schema("line string").option("header", "true").option("quote", "").option("sep", "\x01\x02\x01")
    return whole.csv(path).select("line", *place).unionByName(first, allowMissingColumns=True)


def headers(lines: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """Per file: the number of its columns, and the place of each of ``fields`` (-1 if it has none)."""
    first = lines.where("line_no = 1").groupBy("file_name").agg(F.min("line").alias("header"))
    names = first.withColumn("names", F.transform(raw_cells("header"), lambda c: F.lower(plain(c))))
    places = [(F.coalesce(F.array_position("names", f.name), F.lit(0)) - 1).cast("int").alias(f.name) for f in fields]
    return names.select("file_name", F.size("names").alias("width"), F.struct(*places).alias("places"))


def parse_lines(lines: DataFrame, fields: Sequence[T.StructField] = CUSTOMER_FIELDS, files: DataFrame | None = None) -> DataFrame:
    """Every line after its file's header: line_id, file_name, line_no, line, reason, bad_numbers, customer.

    ``reason`` is null for good lines, whose typed columns are in ``customer``.
    ``bad_numbers`` lists column and text of each cell that is not the number or time
    it should be. Those of ``fields`` that a header lacks are null, other columns are ignored.
    ``files`` are the ``headers`` of these lines and fields, where they are known already.
    """
    files = headers(lines, fields) if files is None else files
    split = lines.where("not line_no <=> 1").withColumn("raw", raw_cells("line")).join(files, "file_name", "left")
    cells = split.withColumn("cells", F.transform("raw", plain))
    texts = cells.withColumn("texts", F.struct(*[F.get("cells", F.col(f"places.{f.name}")).alias(f.name) for f in fields]))
    values, bad = [], []
    for f in fields:
        text = F.col(f"texts.{f.name}")
        value = text.try_cast(f.dataType)
        values.append(value.alias(f.name))
        if f.dataType != T.StringType():
            wrong = text.isNotNull() & (~text.rlike(NUMBERS.get(f.dataType, "")) | value.isNull())
            bad.append(F.when(wrong, F.struct(F.lit(f.name).alias("column"), text.alias("text"))))
    checked = texts.withColumns({"bad_numbers": F.array_compact(F.array(*bad)), "customer": F.struct(*values)})
    reason = (
        F.when(F.col("width").isNull(), "file without header")
        .when(F.array_join("raw", ",") != F.col("line"), "broken quoting")
        .when(F.size("raw") < F.col("width"), "too few cells")
        .when(F.size("raw") > F.col("width"), "too many cells")
        .when(F.size("bad_numbers") > 0, "bad number")
    )
    return checked.select("line_id", "file_name", "line_no", "line", reason.alias("reason"), "bad_numbers", "customer")
