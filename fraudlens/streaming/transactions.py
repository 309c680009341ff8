"""Streaming loads, daily totals and scoring of arriving transactions.

Each job reads a folder of transaction files as a stream, keeps its progress
(offsets, commits and state) in a checkpoint folder and writes through an
exactly-once sink, so a stopped job restarted on the same checkpoint neither
loses nor repeats rows.  Files may come in any order, so re-delivered
transactions are dropped by the keys seen so far, without a time limit: that
state grows with the number of transactions and belongs in the RocksDB store,
which keeps it on disk (see ``RECOMMENDED_CONF``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.functions.money import parse_money
from fraudlens.operators.warehouse import enrich
from fraudlens.session import list_files
from fraudlens.sources.parts import Part, commit_parts, current_parts, new_folder


def run_folder(spark: SparkSession, source: str, root: str) -> str:
    """The folder for the progress and results of a job over the files that ``source`` names.

    A stream reads each file once. As long as files are only added, the folder stays the same;
    once a file that a run knew is gone or has changed, its rows are no longer current, and a
    new folder is begun. The files known are kept as a table in the folder.
    """
    now = list_files(spark, source)
    last = current_parts(spark, root).get("run")
    if last:
        known = spark.read.schema(now.schema).parquet(f"{last.folder}/inputs")
        if known.join(now, now.columns, "left_anti").isEmpty():
            now.join(known, now.columns, "left_anti").coalesce(1).write.mode("append").parquet(f"{last.folder}/inputs")
            return last.folder
    folder = new_folder(root)
    now.write.parquet(f"{folder}/inputs")
    commit_parts(spark, root, [Part("run", folder, "", now.schema.json())])
    return folder


def arriving(spark: SparkSession, source: str, schema: T.StructType,
             files_per_batch: int | None = None) -> DataFrame:
    """Parquet files that ``source`` (a folder or a pattern) names, as a stream of rows."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def without_redelivery(stream: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Drop rows whose key was already seen, in this or any earlier batch."""
    return stream.dropDuplicates([key])


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def load_stream(spark: SparkSession, source: str, schema: T.StructType, target: str,
                checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append distinct arriving transactions, amount parsed, to ``target``."""
    rows = without_redelivery(arriving(spark, source, schema, files_per_batch))
    cleaned = rows.withColumn("amount", parse_money("amount"))
    _run(cleaned.writeStream.format("parquet").option("path", target).outputMode("append"),
         checkpoint)


def append_stream(spark: SparkSession, source: str, schema: T.StructType, target: str,
                  checkpoint: str, transform=None, files_per_batch: int | None = None) -> None:
    """Append every arriving row (repeats kept) to ``target``, exactly once.

    The file sink records each committed batch in its log; a batch cut short
    leaves files that readers of the table ignore, and a restart rewrites
    it.  Committed batches are never replayed.
    """
    rows = arriving(spark, source, schema, files_per_batch)
    if transform is not None:
        rows = transform(rows)
    _run(rows.writeStream.format("parquet").option("path", target).outputMode("append"),
         checkpoint)


def daily_totals_stream(spark: SparkSession, source: str, schema: T.StructType, target: str,
                        checkpoint: str, late_days: int = 7,
                        files_per_batch: int | None = None) -> None:
    """Per-day count and amount, accepting rows up to ``late_days`` late.

    A row counts for the calendar day of its transaction when it arrives
    before that day + (late_days + 1) days at midnight; later rows are
    counted in ``n_late`` only.  The result has one row per calendar day, so
    the full table is rewritten after every batch.
    """
    rows = without_redelivery(arriving(spark, source, schema, files_per_batch))
    day = F.to_date("transaction_date")
    deadline = F.to_timestamp_ntz(F.date_add(day, late_days + 1))
    tagged = rows.select(day.alias("day"), (F.col("loaded_at") >= deadline).alias("late"),
                         parse_money("amount").alias("v"))
    totals = tagged.groupBy("day").agg(
        F.count_if(~F.col("late")).alias("n"),
        F.sum(F.when(~F.col("late"), F.col("v"))).alias("total_amount"),
        F.count_if(F.col("late")).alias("n_late"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    _run(totals.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def scoring_stream(spark: SparkSession, source: str, schema: T.StructType, target: str,
                   checkpoint: str, pipeline: PipelineModel, holders: DataFrame,
                   cards: DataFrame, codes: DataFrame,
                   files_per_batch: int | None = None) -> None:
    """Score each distinct arriving transaction with a saved model."""
    rows = without_redelivery(arriving(spark, source, schema, files_per_batch))
    enriched = enrich(rows.select("transaction_id", "transaction_date", "client_id", "card_id",
                                  "merchant_id", "merchant_city", "merchant_state", "amount",
                                  "use_chip", "mcc", "loaded_at"), holders, cards, codes)
    scored = pipeline.transform(enriched).select(
        "transaction_id", vector_to_array("probability")[1].alias("probability"))
    out = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    _run(out.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
