"""Loads that can be repeated, and replacements that can be stopped at any point."""

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.warehouse import master_view
from fraudlens.plans import inputs, loads
from fraudlens.sources import deliveries, parts, tables
from fraudlens.sources.deliveries import load_delivery


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


SCHEMA = "k long, part string"


def test_a_repeated_delivery_adds_nothing(spark, scratch_dir):
    first, second, target = f"{scratch_dir}/first", f"{scratch_dir}/second", f"{scratch_dir}/out"
    old = spark.createDataFrame([(1, None), (1, None), (2, "x")], SCHEMA)
    old.write.parquet(f"{first}/january.parquet")
    spark.createDataFrame([(3, "y")], SCHEMA).write.parquet(f"{first}/february.parquet")
    assert load_delivery(spark, first, target) == {"january.parquet": 3, "february.parquet": 1}
    before = parts.current_parts(spark, target)
    assert load_delivery(spark, first, target) == {} and parts.current_parts(spark, target) == before
    # The same rows in another order, in files of another time, are the same content.
    old.orderBy(F.desc("k")).write.parquet(f"{second}/january.parquet")
    spark.createDataFrame([(None, "3"), (4, None)], SCHEMA).write.parquet(f"{second}/february.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{second}/march.parquet")
    assert load_delivery(spark, second, target) == {"february.parquet": 2, "march.parquet": 0}
    assert parts.current_parts(spark, target)["january.parquet"].folder == before["january.parquet"].folder
    want = [(1, None), (1, None), (2, "x"), (4, None), (None, "3")]
    assert values(parts.read_parts(spark, target)) == sorted(want, key=repr)


def test_a_stopped_delivery_is_repeated(spark, scratch_dir, monkeypatch):
    source, target = f"{scratch_dir}/in", f"{scratch_dir}/out"
    spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA).write.parquet(f"{source}/one.parquet")
    load_delivery(spark, source, target)
    spark.createDataFrame([(3, "c")], SCHEMA).write.mode("append").parquet(f"{source}/one.parquet")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # all rows are written, but not yet current
        m.setattr(deliveries, "commit_parts", stop)
        with pytest.raises(KeyboardInterrupt):
            load_delivery(spark, source, target)
    assert values(parts.read_parts(spark, target)) == [(1, "a"), (2, "b")]
    load_delivery(spark, source, target)
    assert values(parts.read_parts(spark, target)) == [(1, "a"), (2, "b"), (3, "c")]


def test_a_stopped_replacement_leaves_the_old_table(spark, scratch_dir):
    target = f"{scratch_dir}/table"
    tables.append_table(spark.range(3), target)
    tables.replace_table(spark.range(5), target)
    broken = spark.range(0, 100, 1, 10).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.replace_table(broken, target)
    assert tables.read_table(spark, target).count() == 5
    reader = tables.read_table(spark, target)
    tables.replace_table(spark.range(7), target)
    tables.append_table(spark.range(1), target)
    assert tables.read_table(spark, target).count() == 8
    assert reader.count() == 5  # a reader keeps the version that it found


def test_tables_are_replaced_together(spark, scratch_dir):
    parts.replace_tables({"a": spark.range(1), "b": spark.range(1).withColumn("x", F.lit("old"))}, scratch_dir)
    reader = parts.read_tables(spark, scratch_dir)
    spark.range(9).write.parquet(parts.new_folder(scratch_dir))  # a stopped replacement
    assert parts.read_tables(spark, scratch_dir)["a"].count() == 1
    parts.replace_tables({"a": spark.range(2), "b": spark.range(2)}, scratch_dir)
    now = parts.read_tables(spark, scratch_dir)
    assert (now["a"].count(), now["b"].columns) == (2, ["id"])
    assert (reader["a"].count(), reader["b"].columns) == (1, ["id", "x"])


@pytest.mark.parametrize("job", ["resume_transaction_load", "stream_transaction_load"])
def test_streams_follow_a_replaced_table(spark, data_dir, scratch_dir, job):
    load, source = getattr(loads, job), f"{scratch_dir}/tables/card_txns.parquet"
    txns = spark.read.parquet(f"{data_dir}/sf0.001/card_txns.parquet").dropDuplicates(["transaction_id"])
    early = txns.where("transaction_id % 3 = 0")
    early.coalesce(1).write.parquet(source)
    assert load(spark, f"{scratch_dir}/tables").count() == early.count()
    txns.where("transaction_id % 3 = 1").coalesce(1).write.mode("append").parquet(source)
    assert load(spark, f"{scratch_dir}/tables").count() == txns.where("transaction_id % 3 < 2").count()
    late = txns.where("transaction_id % 3 = 2")
    late.coalesce(1).write.mode("overwrite").parquet(source)
    got = load(spark, f"{scratch_dir}/tables")
    assert values(got.select("transaction_id")) == values(late.select("transaction_id"))
    assert load(spark, f"{scratch_dir}/tables").count() == late.count()


def test_daily_totals_follow_a_replaced_table(spark, data_dir, scratch_dir):
    source = f"{scratch_dir}/tables/card_txns.parquet"
    txns = spark.read.parquet(f"{data_dir}/sf0.001/card_txns.parquet").dropDuplicates(["transaction_id"])
    for rest in (0, 1):
        rows = txns.where(f"transaction_id % 2 = {rest}")
        rows.coalesce(1).write.mode("overwrite").parquet(source)
        days = loads.stream_daily_totals(spark, f"{scratch_dir}/tables")
        assert days.selectExpr("sum(n + n_late)").first()[0] == rows.count()
