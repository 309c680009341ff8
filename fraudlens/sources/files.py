"""Delimited and JSON inputs as loaders receive them.

CSV: a header row, fields with commas, quotes or line breaks quoted with
inner quotes doubled, and missing values written as an empty field or one of
several tokens.  Every column is read as text first, the tokens are nulled,
then values are cast to the declared types, so a token never fails a cast.

JSON: a document holding one object that maps keys to values, either at the
top level or under a named member.  Each file is parsed by one task (a JSON
value cannot be split); a folder of shards is parsed in parallel, and the
entries are spread over the cluster right after parsing.  A large document with
one entry a line, in one file or several parts, is read line by line instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts that mean "missing" in delimited inputs.
NULL_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None"]
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _cast(col, dtype: T.DataType, timestamp_format: str):
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(col, F.lit(timestamp_format))
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(col, timestamp_format)
    if isinstance(dtype, T.StringType):
        return col
    return col.cast(dtype)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens=NULL_TOKENS, multi_line: bool = False,
             timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Read headed CSV into typed rows.

    With ``schema`` the header names are checked against it and values are
    cast to its types; without it every column stays text.  ``multi_line``
    allows line breaks inside quoted fields but stops files from being split,
    so it is off unless needed.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", multi_line).option("inferSchema", False)
           .option("mode", "FAILFAST").csv(path))
    tokens = list(null_tokens)
    cleaned = raw.select(*[
        F.when(F.col(f"`{c}`").isin(tokens) | (F.col(f"`{c}`") == ""), F.lit(None))
         .otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    if schema is None:
        return cleaned
    missing = [f.name for f in schema.fields if f.name not in cleaned.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    return cleaned.select(*[_cast(F.col(f"`{f.name}`"), f.dataType, timestamp_format).alias(f.name)
                            for f in schema.fields])


def read_json_map(spark: SparkSession, path: str, key: str, value: str,
                  root: str | None = None, partitions: int | None = None) -> DataFrame:
    """Rows (key, value) from JSON objects mapping key text to value text.

    ``root`` names the member holding the object (``None``: the top-level
    object).  Keys and values keep their text exactly; when a key repeats in
    a document its last value wins.  A document without ``root`` fails the
    job.
    """
    docs = spark.read.text(path, wholetext=True).withColumn("_doc", F.col("_metadata.file_path"))
    if root is None:
        entries = F.from_json("value", T.MapType(T.StringType(), T.StringType()))
        parsed = docs.select("_doc", entries.alias("m"))
        checked = parsed.withColumn("m", F.when(F.col("m").isNotNull(), F.col("m")).otherwise(
            F.raise_error(F.lit("JSON document is not an object of key/value pairs"))))
    else:
        schema = T.StructType([T.StructField(root, T.MapType(T.StringType(), T.StringType()))])
        parsed = docs.select("_doc", F.from_json("value", schema).alias("d"))
        checked = parsed.select("_doc", F.when(F.col(f"d.`{root}`").isNotNull(), F.col(f"d.`{root}`"))
                                 .otherwise(F.raise_error(F.lit(f"JSON document has no member {root}")))
                                 .alias("m"))
    entries = checked.select("_doc", F.posexplode("m").alias("_pos", key, value))
    # a repeated key keeps its last value; grouping also spreads the entries
    # of one large document over the cluster
    last = F.max_by(F.col(value), F.struct("_doc", "_pos"))
    rows = entries.groupBy(key).agg(last.alias(value))
    return rows.repartition(partitions) if partitions else rows


def json_has_member(spark: SparkSession, path: str, root: str) -> bool:
    """Whether every JSON document under ``path`` holds member ``root``."""
    schema = T.StructType([T.StructField(root, T.MapType(T.StringType(), T.StringType()))])
    docs = spark.read.text(path, wholetext=True).select(F.from_json("value", schema).alias("d"))
    return docs.where(F.col(f"d.`{root}`").isNull()).isEmpty()


def read_json_lines_map(spark: SparkSession, path: str, key: str, value: str, root: str) -> DataFrame:
    """As ``read_json_map``, for one document with a line for each entry.

    The first line opens the member ``root`` (``{"root": {``), the last one closes it, and
    commas stand at either end of a line.  The files under ``path`` are the document's
    parts in the order of their names; they are split and parsed by many tasks.
    """
    lines = _document_lines(spark, path)
    entry = F.from_json(F.concat(F.lit("{"), F.regexp_replace("value", r"^\s*,|,\s*$", ""), F.lit("}")),
                        T.MapType(T.StringType(), T.StringType()))
    checked = F.when(F.size(entry) > 0, entry).otherwise(
        F.raise_error(F.concat(F.lit("not an entry of a JSON object: "), F.col("value"))))
    entries = (lines.where(~_opens(root) & ~F.col("value").rlike(r"^[\s}]*$"))
               .select("_place", F.explode(checked).alias(key, value)))
    return entries.groupBy(key).agg(F.max_by(value, "_place").alias(value))


def json_lines_have_member(spark: SparkSession, path: str, root: str) -> bool:
    """Whether a document with one entry a line opens the member ``root``."""
    return not _document_lines(spark, path).where(_opens(root)).isEmpty()


def _document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their place: ids rise within a block of a file, and blocks have an order."""
    return spark.read.text(path).select("value", F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line")).alias("_place"))


def _opens(root: str) -> Column:
    return F.regexp_replace("value", r"\s", "") == F.lit(f'{{"{root}":{{')
