"""';'-separated dimension files: the legacy layout, the quoted layout, loading.

Spark's CSV writer trims spaces, escapes with backslashes and rewrites line
breaks inside values, and its reader turns a quoted '' into NULL, so both
layouts are rendered as text lines with built-in expressions and written
with the text writer (UTF-8, no byte-order mark, CR LF after every line).
Each output folder is a set of part files, one per task.

Legacy layout: fields joined by ';' with no quoting, NULL as ''. A row whose
line would not split into exactly eight fields, or would hold CR or LF,
cannot be carried; it goes to a quarantine folder instead.

Quoted layout: NULL is an empty unquoted field; '' and values holding ';',
'"', CR or LF are enclosed in quotes with inner quotes doubled; every value
survives a reload, with NULL and '' distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cepdim.functions.text import (
    DELIMITER,
    empty_to_null,
    field_count,
    has_line_break,
    is_int_text,
    to_line,
    to_quoted_line,
)
from cepdim.schemas import DIMENSION_COLUMNS, DIMENSION_SCHEMA
from cepdim.sources.paths import check_replaceable

LINE_SEPARATOR = "\r\n"
BYTE_ORDER_MARK = "\ufeff"


def classify_legacy(df: DataFrame, columns: Sequence[str] = DIMENSION_COLUMNS) -> DataFrame:
    """Adds the legacy ``line`` and ``reason`` ('delimiter', 'line_break' or NULL)."""
    line = to_line(columns)
    reason = F.when(field_count(line) != F.lit(len(columns)), F.lit("delimiter")).when(
        has_line_break(line), F.lit("line_break")
    )
    return df.select(*columns, line.alias("line"), reason.alias("reason"))


def write_legacy(
    df: DataFrame,
    folder: str,
    quarantine: str,
    columns: Sequence[str] = DIMENSION_COLUMNS,
) -> None:
    """Writes exportable rows as legacy lines into ``folder``, replacing it.

    Refused rows, with their reason, replace the Parquet folder
    ``quarantine``. The classified rows are persisted (memory and disk) so
    that the input is computed once for both writes.
    """
    spark = df.sparkSession
    check_replaceable(spark, folder)
    check_replaceable(spark, quarantine)
    classified = classify_legacy(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (
            classified.where(F.col("reason").isNull())
            .select("line")
            .write.mode("overwrite")
            .option("lineSep", LINE_SEPARATOR)
            .text(folder)
        )
        (
            classified.where(F.col("reason").isNotNull())
            .drop("line")
            .write.mode("overwrite")
            .parquet(quarantine)
        )
    finally:
        classified.unpersist()


def read_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a legacy export folder, without terminators."""
    return spark.read.option("lineSep", LINE_SEPARATOR).text(folder).withColumnRenamed(
        "value", "line"
    )


def _typed_fields(line: str) -> list:
    """The eight dimension columns of a legacy line, '' made NULL."""
    fields = F.split(F.col(line), DELIMITER, -1)
    cols = []
    for i, f in enumerate(DIMENSION_SCHEMA.fields):
        v = empty_to_null(F.get(fields, F.lit(i)))
        cols.append((v.cast(f.dataType) if f.name == "cod_cidade" else v).alias(f.name))
    return cols


def split_legacy(lines: DataFrame, line: str = "line") -> DataFrame:
    """Legacy lines back into the eight typed dimension columns, '' as NULL."""
    return lines.select(*_typed_fields(line))


def quoted_records(df: DataFrame, columns: Sequence[str] = DIMENSION_COLUMNS) -> DataFrame:
    """One quoted ';' record per row, as column ``record``."""
    return df.select(to_quoted_line(columns).alias("record"))


def write_quoted(
    df: DataFrame, folder: str, columns: Sequence[str] = DIMENSION_COLUMNS
) -> None:
    """Writes quoted ';' records into ``folder``, replacing it."""
    check_replaceable(df.sparkSession, folder)
    (
        quoted_records(df, columns)
        .write.mode("overwrite")
        .option("lineSep", LINE_SEPARATOR)
        .text(folder)
    )


def read_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Reads quoted ';' records back into the eight typed dimension columns.

    Quoted fields may hold ';', '"' (doubled) and line breaks; an empty
    unquoted field is NULL and a quoted '' stays ''. A value made only of
    U+0000 would read back as NULL.
    """
    return spark.read.csv(
        folder,
        schema=DIMENSION_SCHEMA,
        sep=DELIMITER,
        quote='"',
        escape='"',
        multiLine=True,
        lineSep=LINE_SEPARATOR,
        header=False,
        nullValue="\u0000",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        mode="FAILFAST",
    )


def write_delimited(
    df: DataFrame,
    folder: str,
    dialect: str = "legacy",
    quarantine: str | None = None,
    columns: Sequence[str] = DIMENSION_COLUMNS,
) -> None:
    """Writes ';' files in a layout: ``legacy`` (with a quarantine) or ``quoted``."""
    if dialect == "legacy":
        write_legacy(df, folder, quarantine or f"{folder.rstrip('/')}_quarantine", columns)
    elif dialect == "quoted":
        write_quoted(df, folder, columns)
    else:
        raise ValueError("dialect must be 'legacy' or 'quoted'")


def read_delimited(spark: SparkSession, folder: str, dialect: str = "legacy") -> DataFrame:
    """Reads ';' files back into the eight typed dimension columns.

    ``legacy`` lines must split into exactly eight fields, with an empty or
    integer city id; any other line fails the read rather than loading
    shifted values. '' reads as NULL. ``quoted`` records keep '' and NULL
    apart.
    """
    if dialect == "quoted":
        return read_quoted(spark, folder)
    if dialect != "legacy":
        raise ValueError("dialect must be 'legacy' or 'quoted'")
    lines = read_legacy(spark, folder)
    city = F.get(F.split(F.col("line"), DELIMITER, -1), F.lit(3))
    good = (field_count("line") == F.lit(len(DIMENSION_COLUMNS))) & (
        (city == F.lit("")) | F.coalesce(is_int_text(city), F.lit(False))
    )
    checked = lines.select(
        F.when(good, F.col("line"))
        .otherwise(F.raise_error(F.concat(F.lit("malformed line: "), F.col("line"))))
        .alias("line")
    )
    return split_legacy(checked)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` of every text file in ``folder``.

    A line ends at LF; one CR right before it belongs to the ending, any other CR to the
    line. All byte-order marks at the start of a file are dropped.

    Lines are numbered from 1 in each file. A large file is read by several tasks,
    so lines are counted per block first and the counts of earlier blocks added.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("row").alias("first"), F.count("*").alias("n")
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    numbered = lines.join(before, ["file_name", "block"]).select(
        "file_name", (F.col("row") - F.col("first") + F.col("before") + 1).alias("line_no"), "line"
    )
    unmarked = F.regexp_replace("line", f"^{BYTE_ORDER_MARK}+", "")
    return numbered.withColumn("line", F.when(F.col("line_no") == 1, unmarked).otherwise(F.col("line")))


def load_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Loads a folder of ';' files; returns (loaded, quarantined), see ``parse_files``."""
    return parse_files(read_lines(spark, folder))


def _unmarked(line: str, first: F.Column) -> F.Column:
    """The line without the byte-order mark that opens a file's first line."""
    marked = first & F.col(line).startswith(BYTE_ORDER_MARK)
    rest = F.col(line).substr(F.lit(2), F.length(F.col(line)))
    return F.when(marked, rest).otherwise(F.col(line))


def without_marks(lines: DataFrame) -> DataFrame:
    """``line_no, file_name, line`` with the byte-order mark that opens a file dropped."""
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("__first"))
    text = _unmarked("line", F.col("line_no") == F.col("__first")).alias("line")
    return lines.join(first, "file_name").select("line_no", "file_name", text)


def parse_files(
    lines: DataFrame,
    file_name: str = "file_name",
    line_no: str = "line_no",
    line: str = "line",
) -> tuple[DataFrame, DataFrame]:
    """Parses ';' dimension files given as lines; returns (loaded, quarantined).

    A file is the lines sharing ``file_name``, in ``line_no`` order. A
    byte-order mark at the start of its first line is dropped. A file loads
    only if every line splits into exactly eight fields and every fourth
    field is empty or a signed decimal integer in INT range; otherwise all of
    its lines go to the quarantine. Loaded rows carry the file name, the line
    number and the eight typed columns, '' made NULL and nothing trimmed.

    Per-file facts (first line, number of bad lines) come from one
    aggregation with one row per file, joined back; no file is ever gathered
    into one task.
    """
    n = len(DIMENSION_COLUMNS)
    fields = F.split(F.col(line), DELIMITER, -1)
    city = F.get(fields, F.lit(3))
    bad = (field_count(line) != F.lit(n)) | ~(
        (city == F.lit("")) | F.coalesce(is_int_text(city), F.lit(False))
    )
    checked = lines.withColumn("__bad", bad.cast("int"))
    per_file = checked.groupBy(F.col(file_name).alias("__file")).agg(
        F.min(line_no).alias("__first"), F.sum("__bad").alias("__bad_lines")
    )
    joined = checked.join(per_file, checked[file_name] == per_file["__file"], "inner")
    good = joined.where(F.col("__bad_lines") == 0)
    parsed = good.withColumn(line, _unmarked(line, F.col(line_no) == F.col("__first")))
    loaded = parsed.select(
        F.col(file_name).alias("file_name"),
        F.col(line_no).alias("line_no"),
        *_typed_fields(line),
    )
    quarantined = joined.where(F.col("__bad_lines") > 0).select(
        F.col(file_name).alias("file_name"),
        F.col(line_no).alias("line_no"),
        F.col(line).alias("line"),
        F.col("__bad").cast("boolean").alias("bad_line"),
    )
    return loaded, quarantined
