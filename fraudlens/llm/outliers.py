"""Quality outliers: documents whose text statistics stand far from their group's.

Documents are grouped by language and source. For each group a robust centre and
covariance are estimated from the three quarters of its documents that lie closest
together (minimum covariance determinant): from two starts, distances, their quantile and
the moments of the nearer rows are computed over all rows in turn, and the estimate of least
determinant is taken. The same is done for each language. A group's estimate moves from
that of its language to its own as the group grows. A document far from the centre by
Mahalanobis distance is an outlier.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.frames import map_columns, stored
from fraudlens.llm.words import run_hashes, word_hashes

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
COLUMNS = ("word_length", "symbols", "repeated_lines", "repeated_words")
# Least spread of each statistic: many groups have no variation at all in some.
SPREAD = (0.08, 0.08, 0.15, 0.15)
NEARER = 0.75
STEPS = 4
POOL_ROWS = 100  # a group of so many rows counts as much as its language
OUTLIER_RATE = 1e-5  # of documents that follow their group's distribution
ESTIMATE = "group string, start int, center array<double>"


def quality_outliers(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs(doc_id, text, lang, source)``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in repeated
    three-word windows), ``distance`` (squared, from the group's centre) and ``kept``.
    Only rows that pass the base rules shape the estimates and are judged by them. Null
    languages and sources are groups like others. Repeated lines and repeated words seldom
    reject a text by themselves: they count together with the other statistics. A null text has no words and fails. Other columns are not read.
    """
    rows = stored(map_columns(docs.select("doc_id", "text", "lang", "source"), _statistics,
                              "doc_id long, lang string, source string, n_words long, word_chars long, "
                              "n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"), "outliers")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumns({
        "word_length": F.log(F.col("word_chars") / F.col("n_words")),
        "symbols": F.sqrt(F.col("n_symbols") / F.col("n_words")),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / F.col("n_lines")),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / F.col("n_words"))})
    own = F.concat(F.lit("own "), F.to_json(F.struct("lang", "source")))
    pool = F.concat(F.lit("pool "), F.to_json(F.struct("lang")))
    passed = rows.where("not base_failed").withColumns({"own": own, "pool": pool})
    names = passed.groupBy("own", "pool").agg(F.count("*").alias("n"))
    points = stored(passed.select(F.explode(F.array("own", "pool")).alias("group"), *COLUMNS), "outliers")
    found = _estimates(points)
    of = lambda name: found.select(F.col("group").alias(name), F.col("best").alias(f"{name}_best"))
    estimates = stored(map_columns(names.join(of("own"), "own").join(of("pool"), "pool").drop("pool"), _mixed,
                                   "own string, center array<double>, inverse array<double>"), "outliers")
    judged = (rows.withColumn("own", own).join(estimates, "own", "left")
              .withColumn("distance", F.when(~F.col("base_failed"), _distance())))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "distance",
                         (~F.col("base_failed") & (F.col("distance") <= _quantile(1 - OUTLIER_RATE))).alias("kept"))


def _statistics(columns: dict) -> dict:
    out: dict[str, list] = {k: columns[k] for k in ("doc_id", "lang", "source")}
    rows = [text_statistics(text or "") for text in columns["text"]]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
    return out | dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))


def text_statistics(text: str) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in repeated windows, lines."""
    words = text.encode("utf-8", "surrogatepass").split()
    windows = run_hashes(word_hashes(words), WINDOW)
    repeated = np.zeros(len(words), bool)
    if len(windows):
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        places = order[np.r_[same, False] | np.r_[False, same]]
        for i in range(WINDOW):
            repeated[places + i] = True
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), int(repeated.sum()), len(lines))


def _estimates(points: DataFrame) -> DataFrame:
    """``group`` and ``best``: its centre and covariance of least determinant, refined over all of its rows."""
    start = points.groupBy("group").agg(
        F.array(*[F.percentile_approx(c, 0.5) for c in COLUMNS]).alias("median"),
        F.array(*[(F.percentile_approx(c, 0.75) - F.percentile_approx(c, 0.25)) / 1.349 for c in COLUMNS]).alias("quartiles"),
        F.array(*[F.avg(c) for c in COLUMNS]).alias("mean"),
        F.array(*[F.stddev_pop(c) for c in COLUMNS]).alias("deviation"))
    estimates = stored(map_columns(start, _first_estimates, f"{ESTIMATE}, inverse array<double>"), "outliers")
    steps = []
    for _ in range(STEPS):
        far = points.join(estimates, "group").withColumn("distance", _distance())
        # Stored, its size is known, and the rows of a large group need no shuffle.
        limit = stored(far.groupBy("group", "start").agg(
            F.percentile_approx("distance", NEARER, 1000).alias("limit")), "outliers")
        near = far.join(limit, ["group", "start"]).where("distance <= limit")
        pairs = [(a, b) for i, a in enumerate(COLUMNS) for b in COLUMNS[i:]]
        moments = near.groupBy("group", "start").agg(
            F.array(*[F.avg(c) for c in COLUMNS]).alias("center"),
            F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("moments"))
        estimates = stored(map_columns(moments, _next_estimates, f"{ESTIMATE}, inverse array<double>, "
                                       "covariance array<double>, determinant double"), "outliers")
        steps.append(estimates)
    return reduce(DataFrame.union, steps).groupBy("group").agg(
        F.min_by(F.struct("center", "covariance"), F.struct("determinant", "start")).alias("best"))


def _first_estimates(columns: dict) -> dict:
    groups = columns["group"]
    spreads = columns["quartiles"] + columns["deviation"]
    return {"group": groups * 2, "start": [0] * len(groups) + [1] * len(groups),
            "center": columns["median"] + columns["mean"],
            "inverse": [np.linalg.inv(np.diag(np.maximum(s, SPREAD)**2)).ravel() for s in spreads]}


def _next_estimates(columns: dict) -> dict:
    size, limit = len(COLUMNS), _quantile(NEARER)
    matrices = []
    for values in columns.pop("moments"):
        matrix = np.zeros((size, size))
        matrix[np.triu_indices(size)] = values
        matrix = matrix + np.triu(matrix, 1).T
        matrix *= NEARER / _chance(limit, size + 2)  # the nearer rows vary less than all
        matrices.append(matrix + np.diag(np.square(SPREAD)))
    return columns | {"inverse": [np.linalg.inv(m).ravel() for m in matrices], "covariance": [m.ravel() for m in matrices],
                      "determinant": [float(np.linalg.det(m)) for m in matrices]}


def _mixed(columns: dict) -> dict:
    """Estimates between those of groups and of their languages, by the number of rows."""
    out: dict[str, list] = {"own": columns["own"], "center": [], "inverse": []}
    for n, own, pool in zip(columns["n"], columns["own_best"], columns["pool_best"], strict=True):
        share = n / (n + POOL_ROWS)
        center, covariance = (share * np.array(own[k]) + (1 - share) * np.array(pool[k]) for k in ("center", "covariance"))
        out["center"].append(center)
        out["inverse"].append(np.linalg.inv(covariance.reshape(len(COLUMNS), -1)).ravel())
    return out


def _distance() -> Column:
    gaps = [F.col(c) - F.col("center")[i] for i, c in enumerate(COLUMNS)]
    return sum(a * b * F.col("inverse")[i * len(COLUMNS) + j] for i, a in enumerate(gaps) for j, b in enumerate(gaps))


def _chance(value: float, degrees: int) -> float:
    """Chi-squared distribution function for an even number of degrees."""
    half = value / 2
    return 1 - math.exp(-half) * sum(half**k / math.factorial(k) for k in range(degrees // 2))


def _quantile(share: float) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chance(middle, len(COLUMNS)) < share else (low, middle)
    return high
