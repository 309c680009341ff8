"""Training-data preparation and the boosted-tree model: encoding, splits,
oversampling, training, prediction, explanation, reports and scoring.

Preparation is deterministic (seeded hashes), so the split and encoding can
be rebuilt at any time.  A fitted model is saved under the shared folder,
keyed by its inputs and parameters; later jobs on the same inputs load it
instead of fitting again.  The model is written last, so a stopped fit never
leaves a half-saved model that looks complete.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import cleaning, explain, metrics, model as gbt, oversampling, profiling
from fraudlens.operators.audits import ranked
from fraudlens.operators.features import (CATEGORICAL_COLUMNS, NUMERIC_FEATURES, Vocabulary,
                                          assemble, fit_vocabulary, one_hot_sparse,
                                          vocabulary_table)
from fraudlens.operators.sampling import sample_n, stratified_split
from fraudlens.plans import inputs
from fraudlens.plans.views import FILL_ZERO_SQL, IDENTIFIER_COLUMNS, NUMERIC_COLUMNS
from fraudlens.session import input_signature, path_exists, shared_root

log = logging.getLogger("fraudlens")

KEY = "transaction_id"
SEED = 42
TRAIN_SAMPLE = 150_000
ANALYSIS_SAMPLE = 1_000_000
MODEL_PARAMS = {"trees": 100, "depth": 5, "rate": 0.1, "seed": SEED}


@dataclass
class Prepared:
    """The filled model table with its split, the vocabulary and the vectors."""

    table: DataFrame
    vocab: Vocabulary
    features: DataFrame


def filled(spark: SparkSession, folder: str, sample: int | None = None) -> DataFrame:
    view = inputs.view(spark, folder)
    if sample is not None:
        view = sample_n(view, sample, KEY, SEED, "sample")
    return cleaning.fill_zero(cleaning.drop_columns(view, IDENTIFIER_COLUMNS))


def prepare(spark: SparkSession, folder: str, sample: int | None = None,
            train_only_vocabulary: bool = False) -> Prepared:
    """Sample, fill, split 70/15/15 and encode.

    The split table is checkpointed to the shared folder: it feeds many
    passes (counts, vocabulary, training, evaluation) and its lineage holds
    the whole star join.
    """
    shared_root(spark)
    table = stratified_split(filled(spark, folder, sample), "is_fraud", KEY, seed=SEED).checkpoint()
    source = table.where(F.col("split") == "train") if train_only_vocabulary else table
    vocab = fit_vocabulary(source)
    return Prepared(table, vocab, assemble(table, vocab, carried=["split"]))


def model_dir(spark: SparkSession, folder: str, sample: int | None) -> str:
    """Where the model for these inputs and parameters lives."""
    if sample is not None and sample >= inputs.txns(spark, folder).count():
        sample = None
    tag = repr((folder, input_signature(spark, folder, inputs.TABLES), sample, sorted(MODEL_PARAMS.items())))
    return f"{shared_root(spark)}/models/{hashlib.sha1(tag.encode()).hexdigest()[:20]}"


def fitted_model(spark: SparkSession, folder: str, sample: int | None) -> str:
    """Path of the saved model for the inputs; fits and saves it when absent.

    The encoded rows with their split and the balanced training rows are saved beside it, so that no report
    on the model builds them again.
    """
    path = model_dir(spark, folder, sample)
    if path_exists(spark, f"{path}/summary/part-*"):
        return path
    prep = prepare(spark, folder, sample)
    n_cols = len(NUMERIC_FEATURES) + sum(len(lv) for _, lv in prep.vocab.levels) + 1
    prep.features.write.mode("overwrite").parquet(f"{path}/rows")
    train_rows = model_rows(spark, path, "train")
    oversampling.smote(train_rows, KEY, "label", k=5, seed=SEED).write.mode("overwrite").parquet(f"{path}/training")
    balanced = spark.read.parquet(f"{path}/training")
    n_rows = spark.read.parquet(f"{path}/rows").count()
    before = {r["label"]: r["count"] for r in train_rows.groupBy("label").count().collect()}
    after = {r["label"]: r["count"] for r in balanced.groupBy("label").count().collect()}
    lines = [f"dataset shape after encoding: ({n_rows}, {n_cols})",
             f"training rows before oversampling: {before.get(0, 0)} non-fraud, {before.get(1, 0)} fraud",
             f"training rows after oversampling: {after.get(0, 0)} non-fraud, {after.get(1, 0)} fraud"]
    spark.createDataFrame([("\n".join(lines),)], "lines string").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/training_lines")
    fit = gbt.train(balanced, **MODEL_PARAMS)
    acc = gbt.predict(fit, balanced).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()["a"]
    gbt.save(spark, gbt.scoring_pipeline(fit, prep.vocab), prep.vocab, path)
    summary = spark.createDataFrame(
        [(MODEL_PARAMS["trees"], MODEL_PARAMS["depth"], MODEL_PARAMS["rate"],
          len(prep.vocab.feature_names()), sum(after.values()), float(acc))],
        "n_trees int, max_depth int, learning_rate double, n_features int, n_rows bigint, "
        "train_accuracy double")
    summary.coalesce(1).write.mode("overwrite").parquet(f"{path}/summary")
    return path


def model_rows(spark: SparkSession, path: str, split: str) -> DataFrame:
    """The encoded rows of one split that a saved model was made with: key, label and features."""
    return spark.read.parquet(f"{path}/rows").where(F.col("split") == split).drop("split")


def _trees(spark: SparkSession, path: str):
    pipeline, vocab, numeric = gbt.load(spark, path)
    return pipeline, pipeline.stages[-1], vocab


# ---- encoding -------------------------------------------------------------

def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary_table(filled(spark, folder), CATEGORICAL_COLUMNS)


def one_hot_drop_first(spark: SparkSession, folder: str) -> DataFrame:
    table = filled(spark, folder)
    return one_hot_sparse(table, fit_vocabulary(table), KEY)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    table = filled(spark, folder)
    return assemble(table, fit_vocabulary(table), "is_fraud", KEY)


def dataset_shape(spark: SparkSession, folder: str) -> DataFrame:
    view = inputs.view(spark, folder)
    vocab = fit_vocabulary(filled(spark, folder))
    encoded = len(NUMERIC_FEATURES) + sum(len(lv) for _, lv in vocab.levels) + 1
    return view.agg(F.count(F.lit(1)).alias("n")).select(F.inline(F.array(
        F.struct(F.lit("extracted").alias("stage"), F.col("n").alias("n_rows"),
                 F.lit(len(view.columns)).alias("n_cols")),
        F.struct(F.lit("encoded").alias("stage"), F.col("n").alias("n_rows"),
                 F.lit(encoded).alias("n_cols")))))


def train_only_encoding(spark: SparkSession, folder: str) -> DataFrame:
    prep = prepare(spark, folder)
    return vocabulary_table(prep.table.where(F.col("split") == "train"), CATEGORICAL_COLUMNS)


# ---- sampling and splitting ------------------------------------------------

def random_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sample_n(inputs.view(spark, folder), TRAIN_SAMPLE, KEY, SEED, "sample").select(KEY)


def stratified_split_rows(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_split(filled(spark, folder), "is_fraud", KEY, seed=SEED).select(
        KEY, "is_fraud", "split")


def split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    split = stratified_split_rows(spark, folder)
    grid = spark.createDataFrame([(s, c) for s in ("train", "validation", "test") for c in (0, 1)],
                                 "split string, is_fraud int")
    counts = split.groupBy("split", "is_fraud").agg(F.count(F.lit(1)).alias("n"))
    return (F.broadcast(grid).join(counts, ["split", "is_fraud"], "left")
             .select("split", "is_fraud", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


# ---- oversampling -----------------------------------------------------------

def _train_rows(spark: SparkSession, folder: str) -> DataFrame:
    prep = prepare(spark, folder)
    return prep.features.where(F.col("split") == "train").drop("split")


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    return oversampling.smote(_train_rows(spark, folder), KEY, "label", k=5, seed=SEED)


def smote_lsh(spark: SparkSession, folder: str) -> DataFrame:
    return oversampling.smote(_train_rows(spark, folder), KEY, "label", k=5, seed=SEED,
                              approximate=True)


def smote_recall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Recall of the approximate neighbour search against the exact one on the training minority."""
    minority = _train_rows(spark, folder).where(F.col("label") == 1).select(KEY, "features")
    return oversampling.neighbour_recall(minority, KEY, k=5)


def smote_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    train = _train_rows(spark, folder)
    out = oversampling.smote(train, KEY, "label", k=5, seed=SEED)
    before = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit("before"))
    after = out.groupBy("label").agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit("after"))
    return before.unionByName(after).select("stage", F.col("label").cast("int"), "n")


# ---- model ------------------------------------------------------------------

def boosted_train(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{fitted_model(spark, folder, None)}/summary")


def validation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The validation transactions with their amount, label, probability and prediction."""
    path = fitted_model(spark, folder, None)
    _, trees, _ = _trees(spark, path)
    amount = F.col("features")[NUMERIC_FEATURES.index("amount")]
    return gbt.predict(trees, model_rows(spark, path, "validation")).select(KEY, amount.alias("amount"), "label", "probability", "prediction")


def boosted_predict(spark: SparkSession, folder: str) -> DataFrame:
    return validation_scores(spark, folder).drop("amount")


def model_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted fraud probability against observed fraud rate in ten bands, validation split."""
    return metrics.calibration_bands(boosted_predict(spark, folder), "probability", "label", 10)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    _, trees, vocab = _trees(spark, fitted_model(spark, folder, None))
    return gbt.feature_importance(spark, trees, vocab.feature_names())


def split_gain_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The average gain of the splits that use each feature."""
    path = fitted_model(spark, folder, None)
    _, _, vocab = _trees(spark, path)
    return explain.split_gains(explain.tree_nodes(spark, path), vocab.feature_names())


def tree_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log-loss on training and validation rows after each tree, to choose how many to train."""
    path = fitted_model(spark, folder, None)
    _, trees, _ = _trees(spark, path)
    return explain.loss_by_trees(trees, spark.read.parquet(f"{path}/training"), model_rows(spark, path, "validation"))


def alert_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """How much each attribute of every alerted transaction raised or lowered its score."""
    path = fitted_model(spark, folder, TRAIN_SAMPLE)
    pipeline, trees, vocab = _trees(spark, path)
    view = inputs.view(spark, folder)
    alerts = explain.with_vectors(pipeline, view, KEY).where("prediction = 1")
    return explain.contributions(alerts, explain.tree_nodes(spark, path), trees.treeWeights, vocab, KEY)


def top_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    best = ranked(feature_importance(spark, folder), [F.desc("importance"), F.asc("position")], 10)
    return best.orderBy(F.desc("rank")).select("position", "feature", "importance")


def _report(spark: SparkSession, folder: str, split: str, sample: int | None) -> DataFrame:
    path = fitted_model(spark, folder, sample)
    _, trees, _ = _trees(spark, path)
    return metrics.classification_report(gbt.predict(trees, model_rows(spark, path, split)), "label", "prediction")


def train_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 150,000 rows, prepare, split, balance, train and report on validation.

    Prints the table's shape and the class counts, also when a saved model is used again.
    """
    path = fitted_model(spark, folder, TRAIN_SAMPLE)
    print(spark.read.parquet(f"{path}/training_lines").first()["lines"])
    return _report(spark, folder, "validation", TRAIN_SAMPLE)


def evaluate_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "test", TRAIN_SAMPLE)


def score_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the saved preprocessing-and-trees model and score every view row."""
    pipeline, _, _ = _trees(spark, fitted_model(spark, folder, TRAIN_SAMPLE))
    return gbt.score(pipeline, inputs.view(spark, folder), KEY)


def full_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, train, evaluate and explain on a 1,000,000-row sample.

    Returns one long table (section, item, value): view shape, histogram and density of
    the amounts, correlations with the label, validation confusion matrix and report, and the top ten
    feature importances; the model stays saved for later scoring.
    """
    shared_root(spark)
    view = inputs.view(spark, folder).select(KEY, *NUMERIC_COLUMNS)
    sampled = sample_n(view, ANALYSIS_SAMPLE, KEY, SEED, "sample").checkpoint()
    path = fitted_model(spark, folder, ANALYSIS_SAMPLE)
    _, trees, vocab = _trees(spark, path)
    scored = gbt.predict(trees, model_rows(spark, path, "validation"))
    corr = (profiling.correlation(sampled, NUMERIC_COLUMNS).where(F.col("col_b") == "is_fraud")
            .select(F.lit("correlation_with_fraud").alias("section"), F.col("col_a").alias("item"),
                    F.col("r").alias("value")))
    shape = sampled.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("shape").alias("section"), F.lit("rows").alias("item"), "value")
    hist = profiling.histogram(sampled, "amount", 50).select(
        F.lit("amount_histogram").alias("section"), F.format_string("%.2f to %.2f", "bin_lo", "bin_hi").alias("item"),
        F.col("n").cast("double").alias("value"))
    curve = profiling.density(sampled, "amount", 200, 50).select(
        F.lit("amount_density").alias("section"), F.format_string("%.2f", "x").alias("item"),
        F.col("density").alias("value"))
    cm = metrics.confusion_matrix(scored, "label", "prediction").select(
        F.lit("confusion_matrix").alias("section"),
        F.concat_ws(">", F.col("actual").cast("string"), F.col("predicted").cast("string")).alias("item"),
        F.col("n").cast("double").alias("value"))
    rep = metrics.classification_report(scored, "label", "prediction").select(
        F.lit("validation_f1").alias("section"), F.col("name").alias("item"), F.col("f1").alias("value"))
    imp = ranked(gbt.feature_importance(spark, trees, vocab.feature_names()),
                 [F.desc("importance"), F.asc("position")], 10).select(
        F.lit("top_importance").alias("section"), F.col("feature").alias("item"),
        F.col("importance").alias("value"))
    return shape.unionByName(hist).unionByName(curve).unionByName(corr).unionByName(cm).unionByName(rep).unionByName(imp)


# ---- reference SQL ------------------------------------------------------------

_FILLED = FILL_ZERO_SQL

_LEVELS = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {i} AS col_idx, CAST({c} AS VARCHAR) AS level FROM f"
    for i, c in enumerate(CATEGORICAL_COLUMNS))

_VOCAB = f"""
SELECT column_name, col_idx, level, CAST(row_number() OVER (
         PARTITION BY column_name ORDER BY level <> '0', level) - 1 AS INTEGER) AS position
FROM ({_LEVELS}) WHERE level IS NOT NULL
"""

ONE_HOT_VOCABULARY_SQL = f"""
WITH f AS ({_FILLED}), v AS ({_VOCAB})
SELECT column_name, level, position, position > 0 AS kept FROM v
"""

_VALUE_OF = "CASE v.column_name " + " ".join(
    f"WHEN '{c}' THEN f.{c}" for c in CATEGORICAL_COLUMNS) + " END"

ONE_HOT_DROP_FIRST_SQL = f"""
WITH f AS ({_FILLED}), v AS ({_VOCAB})
SELECT f.transaction_id, v.column_name, v.column_name || '_' || v.level AS feature
FROM f JOIN v ON v.position > 0 AND {_VALUE_OF} = v.level
"""

FEATURE_MATRIX_SQL = f"""
WITH f AS ({_FILLED}), v AS ({_VOCAB}),
x AS (SELECT f.transaction_id,
             list(CASE WHEN {_VALUE_OF} = v.level THEN 1.0 ELSE 0.0 END
                  ORDER BY v.col_idx, v.position) AS ind
      FROM f, (SELECT * FROM v WHERE position > 0) v GROUP BY f.transaction_id)
SELECT f.transaction_id, CAST(f.is_fraud AS INTEGER) AS label,
       CAST([f.amount, f.current_age, f.yearly_income, f.total_debt, f.credit_score,
             f.credit_limit] AS DOUBLE[]) || coalesce(x.ind, CAST([] AS DOUBLE[])) AS features
FROM f LEFT JOIN x USING (transaction_id)
"""

DATASET_SHAPE_SQL = f"""
WITH f AS ({_FILLED}), v AS ({_VOCAB})
SELECT 'extracted' AS stage, count(*) AS n_rows, 19 AS n_cols FROM f
UNION ALL
SELECT 'encoded', count(*), CAST(7 + (SELECT count(*) FROM v WHERE position > 0) AS INTEGER) FROM f
"""

# Exact class quotas of the 70/15/15 split: floor shares, leftovers to the
# largest remainders (ties to the smaller label), at each of the two stages.
SPLIT_CLASS_COUNTS_SQL = f"""
WITH c AS (SELECT is_fraud AS k, count(*) AS n FROM ({_FILLED}) GROUP BY 1),
t AS (SELECT sum(n) AS total, (3 * sum(n) + 9) // 10 AS hold FROM c),
t2 AS (SELECT total, hold, (hold + 1) // 2 AS test FROM t),
s1 AS (SELECT k, n, (total - hold) * n // total AS base,
              (total - hold) * n % total AS rem, total - hold AS keep FROM c, t2),
r1 AS (SELECT k, n, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, k)
                                  <= keep - sum(base) OVER () THEN 1 ELSE 0 END AS train FROM s1),
s2 AS (SELECT k, n - train AS h, train, (hold - test) * (n - train) // hold AS base,
              (hold - test) * (n - train) % hold AS rem, hold - test AS keep FROM r1, t2),
r2 AS (SELECT k, train, h, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, k)
                                      <= keep - sum(base) OVER () THEN 1 ELSE 0 END AS val FROM s2),
g AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) s(split),
                    (VALUES (0), (1)) l(is_fraud))
SELECT g.split, g.is_fraud,
       CAST(coalesce(CASE g.split WHEN 'train' THEN r2.train WHEN 'validation' THEN r2.val
                     ELSE r2.h - r2.val END, 0) AS BIGINT) AS n
FROM g LEFT JOIN r2 ON r2.k = g.is_fraud
"""
