"""Header CSV with a declared schema: export, and a typed read with rejects.

Both directions keep text exactly (no white-space trimming), quote with
standard double quotes, write nulls as empty fields and times as ISO-8601
UTC. Reading never infers types: every field is read as text, listed null
tokens become null, and each column is cast to its declared type; a line
with a field that fails its type goes to the rejects output instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Texts read as missing values in any column.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "null", "None", "NaN", "nan")
# Stands for a quoted empty field while reading, which is a text, unlike an empty field without quotes.
EMPTY_TEXT = "\u0001empty\u0001"
# Lines of one exported file at most: a file whose fields may hold line breaks is read by one task.
FILE_LINES = 1_000_000
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of header CSV files (one header per file, no index)."""
    df.write.mode(mode).options(**_COMMON).option("nullValue", "").option("maxRecordsPerFile", FILE_LINES).csv(path)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multi_line: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): the typed rows, and the lines that did not fit the schema.

    rejects has the raw text fields plus ``reason``. Without ``multi_line`` large
    files are split between tasks, which is right only if no field holds a line break.
    """
    text_schema = StructType(
        [StructField(f.name, StringType(), True) for f in schema.fields]
        + [StructField("_corrupt", StringType(), True)]
    )
    raw = (
        spark.read.options(**_COMMON)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .option("nullValue", "")
        .option("emptyValue", EMPTY_TEXT)
        .schema(text_schema)
        .csv(path)
    )
    tokens = list(null_tokens)
    texts = {f.name: F.col(f"`{f.name}`") for f in schema.fields}
    texts = {name: F.when(c == EMPTY_TEXT, F.lit("")).otherwise(c) for name, c in texts.items()}
    cleaned = raw.select(*[F.when(~c.isin(tokens), c).alias(name) for name, c in texts.items()], "_corrupt")
    typed_cols, bad = [], F.col("_corrupt").isNotNull()
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        t = c if isinstance(f.dataType, StringType) else c.try_cast(f.dataType)
        typed_cols.append(t.alias(f.name))
        bad = bad | (c.isNotNull() & t.isNull())
    flagged = cleaned.select("*", bad.alias("_bad"), *[t.alias(f"_t_{i}") for i, t in enumerate(typed_cols)])
    rows = flagged.where(~F.col("_bad")).select(
        *[F.col(f"_t_{i}").alias(f.name) for i, f in enumerate(schema.fields)]
    )
    rejects = flagged.where(F.col("_bad")).select(
        *[F.col(f"`{f.name}`") for f in schema.fields],
        F.when(F.col("_corrupt").isNotNull(), F.lit("malformed")).otherwise(F.lit("bad_value")).alias("reason"),
    )
    return rows, rejects


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    rejects_path: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Typed rows of a header CSV folder; lines that fail the schema are
    written to ``rejects_path`` with a reason."""
    rows, rejects = read_csv_typed(spark, path, schema, null_tokens, multi_line)
    rejects.write.mode("overwrite").parquet(rejects_path)
    return rows
