from fraudlens.operators.features import (Vocabulary, assemble, fit_vocabulary, one_hot_sparse,
                                          vocabulary_table)
from fraudlens.operators.cleaning import fill_zero


def test_first_level_dropped(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c")], "transaction_id long, x string")
    vocab = fit_vocabulary(df, ["x"])
    assert vocab.feature_names([]) == ["x_b", "x_c"]


def test_missing_is_baseline(spark):
    df = fill_zero(spark.createDataFrame([(1, "b"), (2, None), (3, "a")], "transaction_id long, x string"))
    table = {r.level: (r.position, r.kept) for r in vocabulary_table(df, ["x"]).collect()}
    assert table == {"0": (0, False), "a": (1, True), "b": (2, True)}


def test_case_and_spaces_are_levels(spark):
    df = spark.createDataFrame([(1, "Toy Shops"), (2, "TOY SHOPS"), (3, "Toy Shops  ")],
                               "transaction_id long, x string")
    assert len(fit_vocabulary(df, ["x"]).kept("x")) == 2


def test_single_level_and_unseen_level(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, "a", 1)], "transaction_id long, x string, is_fraud int")
    vocab = fit_vocabulary(df, ["x"])
    assert vocab.kept("x") == ()
    wide = Vocabulary(("x",), (("x", ("b",)),))
    new = spark.createDataFrame([(3, "zzz", 0)], "transaction_id long, x string, is_fraud int")
    assert assemble(new, wide, numeric=[]).first().features == [0.0]
    assert one_hot_sparse(new, wide).count() == 0


def test_vector_marks_the_level_of_each_column(spark):
    vocab = Vocabulary(("x", "y", "z"), (("x", ("a", "b", "c")), ("y", ()), ("z", ("d",))))
    rows = spark.createDataFrame([(1, 5, "a", "n", "d", 0), (2, 6, "c", "n", None, 1), (3, None, "C", "n", "e", 0), (4, 8, "b", "n", "d", 0)],
                                 "transaction_id long, amount int, x string, y string, z string, is_fraud int")
    found = {r.transaction_id: r.features for r in assemble(rows, vocab, numeric=["amount"]).collect()}
    assert found == {1: [5, 1, 0, 0, 1], 2: [6, 0, 0, 1, 0], 3: [None, 0, 0, 0, 0], 4: [8, 0, 1, 0, 1]}


def test_levels_cost_one_look_up_a_column(spark, capsys):
    rows = spark.createDataFrame([(1, "a", 0)], "transaction_id long, x string, is_fraud int")
    wide = Vocabulary(("x",), (("x", tuple(f"level {i}" for i in range(20))),))
    assemble(rows, wide, numeric=[]).explain()
    assert capsys.readouterr().out.count("CASE WHEN") == 1
