import os

import pytest

from fraudlens.sources.files import json_lines_have_member, read_csv, read_json_lines_map, read_json_map
from fraudlens.sources.tables import append_table, read_table, replace_table


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_quotes_and_null_tokens(spark, scratch_dir):
    write(f"{scratch_dir}/in/a.csv",
          'id,city,note\n1,"a ""b"", c",NA\n2,NULL,\n3,x,"two\nlines"\n4, keep ,None\n')
    rows = read_csv(spark, f"{scratch_dir}/in", multi_line=True).orderBy("id").collect()
    assert rows[0].city == 'a "b", c' and rows[0].note is None
    assert rows[1].city is None and rows[1].note is None
    assert rows[2].note == "two\nlines"
    assert rows[3].city == " keep "


def test_json_nested_last_duplicate_wins(spark, scratch_dir):
    write(f"{scratch_dir}/j/doc.json", '{"target": {"1": "No", "2": "Yes", "1": "Yes"}}')
    rows = read_json_map(spark, f"{scratch_dir}/j", "transaction_id", "is_fraud", root="target").collect()
    assert sorted((r.transaction_id, r.is_fraud) for r in rows) == [("1", "Yes"), ("2", "Yes")]


def test_json_missing_member_fails(spark, scratch_dir):
    write(f"{scratch_dir}/j/doc.json", '{"other": {"1": "No"}}')
    with pytest.raises(Exception):
        read_json_map(spark, f"{scratch_dir}/j", "k", "v", root="target").collect()


def test_json_document_in_parts_is_read_by_lines(spark, scratch_dir):
    write(f"{scratch_dir}/j/part-0", '{"target": {\n"1": "No",\n"2": " y\\n}",\n')
    write(f"{scratch_dir}/j/part-1", '"3": "No"\n,"1": "Yes"\n}}\n')
    rows = read_json_lines_map(spark, f"{scratch_dir}/j", "k", "v", "target").collect()
    assert sorted((r.k, r.v) for r in rows) == [("1", "Yes"), ("2", " y\n}"), ("3", "No")]
    assert json_lines_have_member(spark, f"{scratch_dir}/j", "target")
    assert not json_lines_have_member(spark, f"{scratch_dir}/j", "other")


def test_json_flat_keeps_code_text(spark, scratch_dir):
    write(f"{scratch_dir}/j/doc.json", '{"0742": "Vet ", "5411": "GROCERY"}')
    rows = read_json_map(spark, f"{scratch_dir}/j", "mcc", "description").collect()
    assert sorted((r.mcc, r.description) for r in rows) == [("0742", "Vet "), ("5411", "GROCERY")]


def test_append_and_replace(spark, scratch_dir):
    df = spark.range(10)
    append_table(df, f"{scratch_dir}/t1")
    append_table(df, f"{scratch_dir}/t1")
    assert read_table(spark, f"{scratch_dir}/t1").count() == 20
    replace_table(df, f"{scratch_dir}/t2")
    replace_table(df, f"{scratch_dir}/t2")
    assert read_table(spark, f"{scratch_dir}/t2").count() == 10


def test_csv_goes_to_a_named_table(spark, scratch_dir):
    from fraudlens.plans.loads import load_csv

    rows = [("1", "$1,234.50", "Two\nlines"), ("2", "$-7.00", None)]
    frame = spark.createDataFrame(rows, "id string, amount string, city string")
    frame.write.option("header", True).option("escape", '"').csv(f"{scratch_dir}/in")
    load_csv(spark, f"{scratch_dir}/in", "csv_amounts", replace=True)
    load_csv(spark, f"{scratch_dir}/in", "csv_amounts")
    got = spark.table("csv_amounts").distinct().orderBy("id").collect()
    assert [tuple(r) for r in got] == [("1", 1234.5, "Two\nlines"), ("2", -7.0, None)]
    assert spark.table("csv_amounts").count() == 4
