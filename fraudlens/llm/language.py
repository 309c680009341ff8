"""Languages of texts by n-gram filters that answer for all languages at once.

The frequent n-grams of every language go into a Bloom filter. The filters lie bit by bit
side by side: each position has one bit for each language, in as many 64-bit words as that takes.
The words of an n-gram's positions, combined by AND, are the set of languages that have it. A text's n-grams
are counted by language, less those expected to pass by chance, and the largest count decides.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.frames import map_columns
from fraudlens.llm.words import mixed

GRAM = 4  # bytes
POSITION_BITS = 18
HASHES = 3
TEXTS_A_LANGUAGE = 2_000  # bound of the labelled texts to learn from
GRAMS_A_LANGUAGE = 20_000
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())
ASCII_LETTER = re.compile("[A-Za-z]")
UNKNOWN = "und"
TEXTS_AT_ONCE = 100  # each byte of them takes some 60 bytes of memory


class LanguageFilters:
    """Names of the languages, words of bits a position, chance of a false hit a language."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.names = sorted(grams)
        self.bits = np.zeros((1 + len(grams) // 64, 1 << POSITION_BITS), np.uint64)
        for i, name in enumerate(self.names):
            for place in _positions(grams[name]):
                np.bitwise_or.at(self.bits[i // 64], place, np.uint64(1 << i % 64))
        self.chance = np.array([self._has(self.bits, i).mean() ** HASHES for i in range(len(self.names))])

    @staticmethod
    def _has(words: np.ndarray, language: int) -> np.ndarray:
        return words[language // 64] >> np.uint64(language % 64) & np.uint64(1)

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of n-grams of every text, and those of each language without chance hits."""
        parts = [_letters(text) for text in texts]
        sizes = np.array([len(p) for p in parts])
        places = _positions(_grams(b"".join(parts) + b" " * GRAM)[:sizes.sum()])
        languages = [np.bitwise_and.reduce([words[place] for place in places]) for words in self.bits]
        starts = np.cumsum(sizes) - sizes
        hits = np.stack([np.add.reduceat(self._has(languages, i).astype(np.uint8), starts, dtype=np.int64)
                         for i in range(len(self.names))], axis=1)
        return sizes, np.clip((hits - self.chance * sizes[:, None]) / (1 - self.chance), 0, None)

    def judge(self, texts: list[str | None]) -> dict:
        """``lang_pred`` and ``score`` of every text."""
        if not self.names:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)}
        parts = [self.count(texts[at:at + TEXTS_AT_ONCE]) for at in range(0, len(texts), TEXTS_AT_ONCE)]
        sizes, hits = (np.concatenate(side) for side in zip(*parts, strict=True))
        best = hits.argmax(axis=1)
        scores = hits[np.arange(len(best)), best] / sizes
        known = [has_letter(text) for text in texts]
        return {"lang_pred": [self.names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
                "score": np.where(known, np.clip(scores, 0, 1), 0.0)}


def learn_languages(labelled: DataFrame, texts: int = TEXTS_A_LANGUAGE) -> LanguageFilters:
    """Learn from ``labelled(text, lang)``, from about ``texts`` texts of each language.

    The texts are chosen by their hash. Rows without text or language are left out; when none is left, the
    filters know no language.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilters({})
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for name, count in counts.items():
        chosen = chosen | ((F.col("lang") == name) & (share < texts / count))
    grams = map_columns(rows.where(chosen), _gram_counts, "lang string, gram long, n long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    grams = grams.withColumn("rate", rate).withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    kept = (grams.where("n > 1 and rate >= top / 5").withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= GRAMS_A_LANGUAGE).groupBy("lang").agg(F.collect_list("gram").alias("grams")))
    found = {r["lang"]: np.array(r["grams"], np.uint64) for r in kept.collect()}
    return LanguageFilters({name: found.get(name, np.empty(0, np.uint64)) for name in counts})


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Language of every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the share of the text's n-grams that the
    language has. A null text or one without a letter is ``und`` with score 0, and so is every
    text if the filters know no language. Of equal counts the first name in the alphabet wins. Other columns are not read.
    """
    def predict(columns: dict) -> dict:
        return {"doc_id": columns["doc_id"]} | filters.judge(columns["text"])

    return map_columns(docs.select("doc_id", "text"), predict, "doc_id long, lang_pred string, score double")


def has_letter(text: str | None) -> bool:
    return bool(text) and (ASCII_LETTER.search(text) is not None or any(map(str.isalpha, text)))


def _letters(text: str | None) -> bytes:
    return b" " + (text or "").encode("utf-8", "surrogatepass").translate(LETTERS) + b" " * (GRAM - 1)


def _grams(data: bytes) -> np.ndarray:
    letters = np.frombuffer(data, np.uint8).astype(np.uint64)
    total = letters[:len(letters) - GRAM + 1].copy()
    for i in range(1, GRAM):
        total |= letters[i:len(letters) - GRAM + 1 + i] << np.uint64(8 * i)
    return total


def _positions(grams: np.ndarray) -> list[np.ndarray]:
    spread = mixed(grams + np.uint64(1))
    return [spread >> np.uint64(20 * i) & np.uint64((1 << POSITION_BITS) - 1) for i in range(HASHES)]


def _gram_counts(columns: dict) -> dict:
    out: dict[str, list] = {"lang": [], "gram": [], "n": []}
    for name in sorted(set(columns["lang"])):
        texts = b"".join(_letters(t) for t, x in zip(columns["text"], columns["lang"], strict=True) if x == name)
        grams, counts = np.unique(_grams(texts), return_counts=True)
        out["lang"] += [name] * len(grams)
        out["gram"] += grams.tolist()
        out["n"] += counts.tolist()
    return out
