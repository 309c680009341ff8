"""Toxicity: boosted trees over a few dense features of each text, with calibrated chances.

Which words insult is learned from the labels, in any language: a word counts once for each
different word before it, and at most once a text, so that neither a passage copied many times nor one long
text is evidence for its words.
A text is then described by how often such words stand in it, how near they are to a word
for "you", how many are disguised (``m0r0n``, ``i d i o t``), and by its capitals and
punctuation. Boosted trees turn these features into a raw score, and an isotonic fit on
labelled texts that the trees have not seen turns that into a probability.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.frames import map_columns, stored

MAX_LABELLED = 40_000  # labelled texts to learn from at most, about
MAX_LEXICON = 5_000
EVIDENCE = 10.0  # how much likelier (as a logarithm) a word's contexts must be under its own toxic share
CALIBRATION_PART = 4  # one labelled text in so many serves the calibration
TREES, DEPTH, RATE = 20, 3, 0.3

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(w.encode() for w in (
    "you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer "
    "tu te toi ton ta tes vous votre vos tú ti contigo usted ustedes vosotros").split())
# Signs that stand for letters in disguised words.
LOOKALIKES = bytes.maketrans(b"013457@$!", b"oieastasi")
# Whatever is neither a letter nor part of a non-ASCII character ends a word.
LETTERS = bytes(b if b >= 0x80 or 97 <= b <= 122 else 0x20 for b in range(256))
DISGUISED = re.compile(rb"[a-z@$]++[0-9@$!*_-][a-z0-9@$!*_-]*[a-z0-9]")
SPACED = re.compile(rb"(?<![^\s])[a-z](?:[ .-][a-z]){3,}(?![^\s.,;:!?])")
CAPITAL_WORD = re.compile(rb"\b[A-Z]{3,}\b")
NO_CAPITAL = bytes(b for b in range(256) if not 65 <= b <= 90)
LOUD = re.compile(rb"[!?]{2,}")
FEATURES = ("lexicon_density", "lexicon_weight", "lexicon_entries", "second_person_density", "nearness",
            "capitals", "capital_words", "marks", "loud_marks", "disguised", "log_words")


class ToxicityModel(NamedTuple):
    """Weights of the words of the lexicon, the trees, and the calibration.

    ``trees`` and ``calibration`` are None when the labels had one class only; every text
    then gets ``share``, the toxic share of the labels.
    """

    lexicon: dict[bytes, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def words_of(raw: bytes) -> list[bytes]:
    """Words of a text in UTF-8; only A-Z are lower-cased."""
    return raw.lower().translate(LETTERS).split()


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def learn_lexicon(labelled: DataFrame) -> dict[bytes, float]:
    """Words that stand in toxic texts far more often than elsewhere, with their log-odds.

    ``labelled(text, toxic)`` holds at most some ten thousand texts.
    """
    def contexts(columns: dict) -> dict:
        out: dict[str, list] = {"word": [], "before": [], "toxic": [], "first": []}
        for text, toxic in zip(columns["text"], columns["toxic"], strict=True):
            words = words_of(utf8(text))
            seen = set()
            for before, word in set(zip([b"", *words], words)):
                for name, value in (("word", word), ("before", before), ("toxic", toxic), ("first", int(word not in seen))):
                    out[name].append(value)
                seen.add(word)
        return out

    found = map_columns(labelled.select("text", "toxic"), contexts, "word binary, before binary, toxic int, first int")
    # A context that clean texts share is no evidence, nor are many contexts of one text.
    each = found.groupBy("word", "before").agg(
        F.min("toxic").alias("toxic"), F.sum(F.col("first") * F.col("toxic")).alias("texts"),
        F.sum(F.col("first") * (1 - F.col("toxic"))).alias("clean_texts"))
    words = each.groupBy("word").agg(
        F.least(F.sum("toxic"), F.sum("texts")).alias("t"), F.least(F.sum(1 - F.col("toxic")), F.sum("clean_texts")).alias("c"))
    counts = stored(words.select("word", "t", (F.col("t") + F.col("c")).alias("n")), "toxicity")
    total = counts.agg(F.sum("t").alias("t"), F.sum("n").alias("n")).first()
    if not total["t"] or total["t"] == total["n"]:
        return {}
    usual = total["t"] / total["n"]
    own, rest = F.col("t") / F.col("n"), F.col("n") - F.col("t")
    evidence = F.col("t") * F.log(own / usual) + F.when(rest > 0, rest * F.log((1 - own) / (1 - usual))).otherwise(0.0)
    rows = (counts.where((F.col("t") > 0) & (own > usual)).withColumn("evidence", evidence)
            .where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "word").limit(MAX_LEXICON).collect())
    odds = math.log(usual / (1 - usual))
    return {bytes(r["word"]): math.log((r["t"] + 0.5) / (r["n"] - r["t"] + 0.5)) - odds for r in rows}


def text_features(text: str | None, lexicon: dict[bytes, float]) -> list[float]:
    """The values of ``FEATURES`` for one text; a text without words has zeros."""
    raw = utf8(text)
    words = words_of(raw)
    if not words:
        return [0.0] * len(FEATURES)
    found = lexicon.keys() & words
    addressed = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    hits, weight, near = 0, 0.0, 0.0
    for i, word in enumerate(words) if found else ():
        if word in found:
            hits, weight = hits + 1, weight + lexicon[word]
            at = bisect_left(addressed, i)
            near = max([near, *(1 / (1 + abs(i - j)) for j in addressed[max(0, at - 1):at + 1])])
    lowered = raw.lower()
    hidden = [m[0].translate(LOOKALIKES, b"*_-") for m in DISGUISED.finditer(lowered)]
    hidden += [m[0].translate(None, b" .-") for m in SPACED.finditer(lowered)]
    per_word = 100 / len(words)
    return [hits * per_word, weight, float(len(found)), len(addressed) * per_word, near,
            len(raw.translate(None, NO_CAPITAL)) / len(raw), len(CAPITAL_WORD.findall(raw)) * per_word,
            (raw.count(b"!") + raw.count(b"?")) * per_word, len(LOUD.findall(raw)) * per_word,
            float(sum(word in lexicon for word in hidden)), math.log(len(words))]


def with_features(docs: DataFrame, lexicon: dict[bytes, float], carried: dict[str, str]) -> DataFrame:
    """The columns ``carried`` (name to type) of ``docs`` and ``features``."""
    names = list(carried)

    def apply(columns: dict) -> dict:
        return {n: columns[n] for n in names} | {"features": [text_features(t, lexicon) for t in columns["text"]]}

    schema = ", ".join(f"{name} {kind}" for name, kind in carried.items())
    return map_columns(docs.select(*names, "text"), apply, f"{schema}, features array<double>")


def learn_toxicity(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labelled(text, toxic)`` with labels 0 and 1; rows without a label don't count.

    Of larger tables a share of the texts, chosen by their hashes, of about ``max_labelled``
    texts is used. Copies of a text thus stay together, here and in the calibration part.
    """
    rows = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"),
                                                      F.xxhash64(F.lit("toxicity"), "text").alias("draw"))
    total, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return ToxicityModel({}, None, None, float(bool(toxic)))
    if total > max_labelled:
        rows = rows.where(F.pmod("draw", F.lit(1 << 20)) < (max_labelled << 20) // total)
    lexicon = learn_lexicon(rows)
    known = stored(with_features(rows, lexicon, {"toxic": "int", "draw": "long"}), "toxicity")
    data = known.select(F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("vector"),
                        (F.pmod(F.shiftright("draw", 20), F.lit(CALIBRATION_PART)) == 0).alias("held"))
    classes = {(r["held"], r["label"]): r["count"] for r in data.groupBy("held", "label").count().collect()}
    if not all((False, label) in classes for label in (0.0, 1.0)):
        return ToxicityModel(lexicon, None, None, toxic / total)
    trees = GBTClassifier(featuresCol="vector", maxIter=TREES, maxDepth=DEPTH, stepSize=RATE, seed=42).fit(data.where("not held"))
    # The trees give few different scores; each counts once, with its weight.
    raw = trees.transform(data.where("held")).select(F.round(vector_to_array("probability")[1], 3).alias("raw"), "label")
    groups = raw.groupBy("raw").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    calibration = None
    if any(held for held, _ in classes):
        calibration = IsotonicRegression(featuresCol="raw", weightCol="weight", predictionCol="score").fit(groups)
    return ToxicityModel(lexicon, trees, calibration, toxic / total)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``: ``doc_id`` and ``score``, the chance that it is toxic.

    Null and empty texts are scored as texts without words. Repeated rows are scored each.
    Other columns are not read.
    """
    if model.trees is None:
        return docs.select("doc_id", F.lit(model.share).alias("score"))
    rows = with_features(docs, model.lexicon, {"doc_id": "long"})
    scored = model.trees.transform(rows.select("doc_id", array_to_vector("features").alias("vector")))
    raw = scored.select("doc_id", vector_to_array("probability")[1].alias("raw"))
    if model.calibration is None:
        return raw.withColumnRenamed("raw", "score")
    return model.calibration.transform(raw).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
