"""Feature encoding: a one-hot vocabulary fitted once, sparse indicator rows,
and the ordered feature vector used by the model.

Levels are ordered by Unicode code point, compared exactly.  The fill marker
``0`` always sorts first, so where a column had missing values "missing" is
the dropped baseline and every real level keeps an indicator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL_COLUMNS = ["use_chip", "gender", "card_brand", "card_type", "mcc_description"]
NUMERIC_FEATURES = ["amount", "current_age", "yearly_income", "total_debt",
                    "credit_score", "credit_limit"]
FILL_MARKER = "0"


@dataclass(frozen=True)
class Vocabulary:
    """Kept levels per categorical column, in encoding order."""

    columns: tuple[str, ...]
    levels: tuple[tuple[str, tuple[str, ...]], ...]

    def kept(self, column: str) -> tuple[str, ...]:
        return dict(self.levels)[column]

    def feature_names(self, numeric=NUMERIC_FEATURES) -> list[str]:
        names = list(numeric)
        for col, levels in self.levels:
            names += [f"{col}_{lv}" for lv in levels]
        return names

    def to_json(self) -> dict:
        return {"columns": list(self.columns), "levels": [[c, list(l)] for c, l in self.levels]}

    @staticmethod
    def from_json(data: dict) -> "Vocabulary":
        return Vocabulary(tuple(data["columns"]), tuple((c, tuple(l)) for c, l in data["levels"]))


def vocabulary_table(df: DataFrame, cols=CATEGORICAL_COLUMNS) -> DataFrame:
    """(column_name, level, position, kept) for every distinct value."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for c in cols])).alias("e")).select("e.*").where(F.col("level").isNotNull())
    levels = long.distinct()
    order = Window.partitionBy("column_name").orderBy(F.col("level") != F.lit(FILL_MARKER), "level")
    return (levels.withColumn("position", (F.row_number().over(order) - 1).cast("int"))
                  .withColumn("kept", F.col("position") > 0))


def fit_vocabulary(df: DataFrame, cols=CATEGORICAL_COLUMNS) -> Vocabulary:
    """Collect the kept levels (a small table: one row per distinct level)."""
    rows = vocabulary_table(df, cols).where("kept").collect()
    by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in cols}
    for r in rows:
        by_col[r["column_name"]].append((r["position"], r["level"]))
    return Vocabulary(tuple(cols), tuple((c, tuple(lv for _, lv in sorted(by_col[c]))) for c in cols))


def indicators(col: str, levels: tuple[str, ...]) -> Column:
    """An array with 1.0 at the place of the row's level and 0.0 elsewhere.

    It is cut from one constant array, so a row costs one look-up a column and not a comparison for each level.
    """
    n = len(levels)
    place = F.array_position(F.array(*map(F.lit, levels)), F.col(col).cast("string"))
    band = F.array(*[F.lit(float(i == n)) for i in range(2 * n + 1)])
    return F.slice(band, F.when(place > 0, n + 2 - place).otherwise(1).cast("int"), n)


def feature_vector(vocab: Vocabulary, numeric=NUMERIC_FEATURES) -> Column:
    """The features in vector order: numeric, then indicators."""
    numbers = F.array(*[F.col(c).cast("double") for c in numeric])
    return F.concat(numbers, *[indicators(col, levels) for col, levels in vocab.levels if levels])


def assemble(df: DataFrame, vocab: Vocabulary, label: str = "is_fraud",
             key: str = "transaction_id", numeric=NUMERIC_FEATURES, carried=()) -> DataFrame:
    """(key, label, features array<double>) with one fixed vector layout, and the ``carried`` columns."""
    return df.select(key, F.col(label).cast("int").alias("label"),
                     feature_vector(vocab, numeric).alias("features"), *carried)


def one_hot_sparse(df: DataFrame, vocab: Vocabulary, key: str = "transaction_id") -> DataFrame:
    """(key, column_name, feature) for each value that is a kept level.

    The vocabulary is a handful of levels per column, so it is broadcast.
    """
    spark = df.sparkSession
    kept = spark.createDataFrame(
        [(c, lv, f"{c}_{lv}") for c, levels in vocab.levels for lv in levels],
        "column_name string, level string, feature string")
    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for c in vocab.columns])).alias("e")).select(key, "e.*")
    return long.join(F.broadcast(kept), ["column_name", "level"]).select(key, "column_name", "feature")


def encoding_sql(vocab: Vocabulary, numeric=NUMERIC_FEATURES) -> tuple[str, list[str], dict[str, int]]:
    """A SQL statement for SQLTransformer that fills raw rows and numbers their levels at scoring time.

    Also returns the names of the filled numbers (``f0``, ``f1``...), and for the level numbers
    (``c0``, ``c1``...) how many levels are kept. Any other value has that count as its number.
    """
    def q(s: str) -> str:
        return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"

    numbers = {f"f{i}": f"CAST(coalesce(nanvl(CAST(`{c}` AS DOUBLE), 0.0), 0.0) AS DOUBLE)" for i, c in enumerate(numeric)}
    places, sizes = {}, {}
    for i, (col, levels) in enumerate(vocab.levels):
        if levels:
            found = f"array_position(array({', '.join(map(q, levels))}), coalesce(CAST(`{col}` AS STRING), '0'))"
            places[f"c{i}"] = f"CAST(pmod({found} - 1, {len(levels) + 1}) AS DOUBLE)"
            sizes[f"c{i}"] = len(levels)
    parts = [f"{value} AS {name}" for name, value in (numbers | places).items()]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__", [*numbers], sizes
