import datetime as dt

from pyspark.sql import functions as F

from fraudlens.plans import loads
from fraudlens.plans.loads import resumable_load
from fraudlens.streaming import transactions as streams

SCHEMA = ("transaction_id long, transaction_date timestamp_ntz, client_id long, card_id long, "
          "amount string, use_chip string, merchant_id long, merchant_city string, "
          "merchant_state string, zip string, mcc int, errors string, loaded_at timestamp_ntz")


def txn(i, day, loaded_days, amount="$10.00"):
    d = dt.datetime(2020, 1, day, 12, 0)
    return (i, d, 1, 2, amount, "Chip Transaction", 3, "X", "CA", "90001", 5411, None,
            d + dt.timedelta(days=loaded_days))


def drop_file(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_resumable_load_skips_committed_batches(spark, scratch_dir):
    src, target, progress = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/progress"
    schema = spark.createDataFrame([], SCHEMA).schema
    drop_file(spark, [txn(1, 1, 1), txn(1, 1, 1)], src)  # a delivered copy stays a copy
    drop_file(spark, [txn(2, 2, 1, "$1,000.00")], src)
    assert resumable_load(spark, src, schema, target, progress, files_per_batch=1).count() == 3
    # a batch cut short leaves an uncommitted file behind; readers ignore it
    spark.createDataFrame([txn(99, 3, 1)], SCHEMA).write.mode("append").parquet(f"{target}/stray")
    drop_file(spark, [txn(3, 3, 1)], src)
    out = resumable_load(spark, src, schema, target, progress, files_per_batch=1)
    assert sorted(r.transaction_id for r in out.collect()) == [1, 1, 2, 3]
    assert out.where("transaction_id = 2").first().amount is None


def test_stream_load_drops_redelivered(spark, scratch_dir):
    src = f"{scratch_dir}/in"
    schema = spark.createDataFrame([], SCHEMA).schema
    drop_file(spark, [txn(1, 1, 1), txn(2, 1, 1)], src)
    drop_file(spark, [txn(2, 1, 1), txn(3, 2, 1, " $1,234.50")], src)
    streams.load_stream(spark, src, schema, f"{scratch_dir}/out", f"{scratch_dir}/p", files_per_batch=1)
    rows = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert sorted(r.transaction_id for r in rows) == [1, 2, 3]
    assert {r.transaction_id: r.amount for r in rows}[3] == 1234.5


def test_daily_totals_late_rule(spark, scratch_dir):
    src = f"{scratch_dir}/in"
    schema = spark.createDataFrame([], SCHEMA).schema
    drop_file(spark, [txn(1, 1, 1), txn(2, 1, 7.4)], src)
    drop_file(spark, [txn(3, 1, 7.6), txn(3, 1, 7.6), txn(4, 2, 1, None)], src)
    streams.daily_totals_stream(spark, src, schema, f"{scratch_dir}/daily", f"{scratch_dir}/p",
                                files_per_batch=1)
    got = {r.day.day: (r.n, r.total_amount, r.n_late) for r in spark.read.parquet(f"{scratch_dir}/daily").collect()}
    # day 1 ends at midnight; rows loaded up to 7 days after that count
    assert got == {1: (2, 20.0, 1), 2: (1, None, 0)}


def test_out_of_order_files_and_restarts_lose_nothing(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001/card_txns.parquet"
    txns = spark.read.parquet(source)
    part = F.pmod(F.xxhash64("transaction_id"), F.lit(4))
    first = f"{scratch_dir}/tables"
    for i in range(4):  # each file holds arrivals of the whole period
        txns.where(part == i).coalesce(1).write.mode("append").parquet(f"{first}/card_txns.parquet")
    distinct = txns.distinct().count()
    assert loads.stream_transaction_load(spark, first, files_per_batch=1).count() == distinct
    days = loads.stream_daily_totals(spark, first, files_per_batch=1)
    assert days.selectExpr("sum(n + n_late)").first()[0] == distinct
    one = f"{data_dir}/sf0.001"
    assert sorted(days.select("day", "n", "n_late").collect()) == sorted(
        loads.stream_daily_totals(spark, one).select("day", "n", "n_late").collect())


def test_second_call_resumes_the_load(spark, data_dir, scratch_dir):
    txns = spark.read.parquet(f"{data_dir}/sf0.001/card_txns.parquet")
    folder = f"{scratch_dir}/tables"
    early = F.col("transaction_id") % 2 == 0
    txns.where(early).coalesce(1).write.parquet(f"{folder}/card_txns.parquet")
    assert loads.resume_transaction_load(spark, folder).count() == txns.where(early).count()
    txns.where(~early).coalesce(1).write.mode("append").parquet(f"{folder}/card_txns.parquet")
    assert loads.resume_transaction_load(spark, folder).count() == txns.count()
