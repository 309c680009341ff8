import os

from fraudlens.operators.warehouse import distinct_transactions, labels_by_transaction
from fraudlens.session import with_row_position

SCHEMA = "transaction_id long, amount string, merchant_city string"


def test_one_row_per_key_and_per_distinct_keyless_row(spark):
    rows = [(1, "$1.00", "A"), (1, "$1.00", "A"), (2, "$2.00", "B"),
            (None, "$3.00", "C"), (None, "$3.00", "C"), (None, "$4.00", "D")]
    got = distinct_transactions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(set(rows), key=repr)


def test_unused_columns_are_not_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "txns")
    spark.createDataFrame([(1, "$1.00", "A"), (1, "$1.00", "A")], SCHEMA).write.parquet(path)
    df = distinct_transactions(spark.read.parquet(path)).select("amount")
    plan = df._jdf.queryExecution().executedPlan().toString()
    keyed_scan = [line for line in plan.splitlines() if "FileScan" in line and "isnotnull" in line]
    assert keyed_scan and all("merchant_city" not in line for line in keyed_scan)
    assert [r.amount for r in df.collect()] == ["$1.00"]


def test_latest_label_wins_over_files_without_a_sort(spark, scratch_dir):
    path = os.path.join(scratch_dir, "label files, 100%")
    for name, rows in (("b", [("7", "Yes"), ("8", "odd")]), ("a", [("7 ", "No"), (" 7", "No"), ("8", "No")])):
        spark.createDataFrame(rows, "transaction_id string, is_fraud string").coalesce(1).write.parquet(f"{path}/{name}")
    flags = with_row_position(spark.read.parquet(f"{path}/a", f"{path}/b"))
    labels = labels_by_transaction(flags, "row_pos")
    assert sorted(map(tuple, labels.collect())) == [(7, 1, "Yes"), (8, None, "odd")]
    plan = labels.select("transaction_id", "label")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
