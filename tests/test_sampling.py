import pytest
from pyspark.sql import functions as F

from fraudlens.operators.sampling import bucket_count, sample_n, split_quotas, stratified_split, top_k


def keyed(spark, n, positives=0):
    return spark.createDataFrame([(i, 1 if i < positives else 0) for i in range(n)],
                                 "transaction_id long, is_fraud int")


def test_sample_exact_size_and_repeatable(spark):
    df = keyed(spark, 5000)
    a = {r[0] for r in sample_n(df, 700, "transaction_id").select("transaction_id").collect()}
    b = {r[0] for r in sample_n(df.repartition(7), 700, "transaction_id").select("transaction_id").collect()}
    assert len(a) == 700 and a == b


def test_sample_zooming_gives_the_same_rows(spark):
    df = keyed(spark, 3000)
    plain = {r[0] for r in sample_n(df, 500, "transaction_id").select("transaction_id").collect()}
    zoomed = sample_n(df, 500, "transaction_id", buckets=4, max_ranked=10)
    assert {r[0] for r in zoomed.select("transaction_id").collect()} == plain


def test_sample_stays_in_several_partitions(spark):
    sample = sample_n(keyed(spark, 5000).repartition(6), 700, "transaction_id")
    assert sample.groupBy(F.spark_partition_id()).count().count() >= 6


def test_sample_larger_than_rows_keeps_all(spark):
    df = keyed(spark, 50)
    assert sample_n(df, 500, "transaction_id").count() == 50


def test_quota_example():
    q = split_quotas({0: 1449, 1: 51})
    assert q[0] == (1014, 218, 217) and q[1] == (36, 7, 8)


def test_split_counts_disjoint_complete_and_partition_free(spark):
    df = keyed(spark, 1000, positives=100)
    out = stratified_split(df, "is_fraud", "transaction_id")
    counts = {(r.split, r.is_fraud): r["count"] for r in out.groupBy("split", "is_fraud").count().collect()}
    assert counts == {("train", 0): 630, ("train", 1): 70, ("validation", 0): 135,
                      ("validation", 1): 15, ("test", 0): 135, ("test", 1): 15}
    assert out.select("transaction_id").distinct().count() == 1000
    again = stratified_split(df.repartition(5), "is_fraud", "transaction_id")
    diff = out.join(again.withColumnRenamed("split", "s2"), ["transaction_id", "is_fraud"])
    assert diff.where(F.col("split") != F.col("s2")).count() == 0


def test_split_needs_two_rows_per_class(spark):
    with pytest.raises(ValueError):
        stratified_split(keyed(spark, 50, positives=1), "is_fraud", "transaction_id")


def test_top_k_ties_and_order(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 9.0), (3, 9.0), (4, 1.0)], "transaction_id long, amount double")
    rows = top_k(df, "amount", "transaction_id", k=2).collect()
    assert [(r.transaction_id, r.rank) for r in rows] == [(3, 2), (2, 1)]


def test_bucket_count_grows_with_rows():
    assert bucket_count(0) == 256
    assert bucket_count(256_000_000, 1_000_000) == 256
    assert bucket_count(256_000_001, 1_000_000) == 512
    assert bucket_count(10**12, 1_000_000) == 1 << 20


def test_sample_size_is_exact_with_equal_keys(spark):
    df = spark.createDataFrame([(i // 50,) for i in range(1000)] + [(None,)] * 100, "k long")
    for n in (0, 1, 75, 120, 1099):
        assert sample_n(df, n, "k", buckets=4).count() == n
