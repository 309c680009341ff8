"""Masked pseudo-likelihood: how well a text's words follow from the words around them.

A small network sees two words on either side of a gap and predicts the word in it: first
its class, then the word within the class. It is trained in NumPy on the partitions of the
corpus side by side and averaged. It has one entry for each frequent word and one for all
others; which of the others a word is has the probability of its share among them, by a
table of the counts of all words. A document's score is the sum of the log-probabilities of
all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.frames import arrow_schema, map_columns, map_groups, stored
from fraudlens.llm.words import space_words, word_hashes

CLASSES = 64
WORDS = CLASSES * 64  # known words, and one entry for all others
SIZE = 16
AROUND = (-2, -1, 1, 2)
BATCH = 4096
RATE = 0.5
CHUNK = 8192
WORDS_A_TRAINER = 4_000_000  # with fewer, a copy of the network learns little more than frequencies


class Network:
    """Vectors for the words at each place around the gap, and weights for the output."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        """``words`` are the hashes of known words by falling count, after that of all others."""
        self.order = np.argsort(words[1:])
        self.sorted = words[1:][self.order]
        logs = np.log(np.maximum(counts, 0.5)).astype(np.float32)
        rng = np.random.default_rng(7)
        self.inputs = rng.normal(0, 0.1, (len(AROUND), WORDS + 1, SIZE)).astype(np.float32)
        self.classes = np.zeros((SIZE + 1, CLASSES), np.float32)
        self.outputs = np.zeros((CLASSES, SIZE + 1, WORDS // CLASSES), np.float32)
        by_class = np.pad(logs, (0, WORDS - len(logs)), constant_values=-30).reshape(CLASSES, -1)
        self.classes[-1] = np.logaddexp.reduce(by_class, axis=1)
        self.outputs[:, -1] = by_class

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the words of a text; 0 for words that aren't known."""
        if not len(self.sorted):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at] + 1, 0)

    def weights(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in (self.inputs, self.classes, self.outputs)])

    def load(self, weights: np.ndarray) -> None:
        for name in ("inputs", "classes", "outputs"):
            old = getattr(self, name)
            setattr(self, name, weights[:old.size].reshape(old.shape).astype(np.float32))
            weights = weights[old.size:]

    def predict(self, around: np.ndarray, words: np.ndarray, learn: bool = False) -> np.ndarray:
        """Log-probability of each word between those around it; may learn from them."""
        order = np.argsort(words // (WORDS // CLASSES), kind="stable")
        around, words = around[order], words[order]
        own, within = words // (WORDS // CLASSES), words % (WORDS // CLASSES)
        hidden = np.ones((len(words), SIZE + 1), np.float32)
        hidden[:, :-1] = np.tanh(sum(self.inputs[i][around[:, i]] for i in range(len(AROUND))))
        rows = np.arange(len(words))
        by_class = _log_softmax(hidden @ self.classes)
        bounds = np.searchsorted(own, np.arange(CLASSES + 1))
        by_word = np.empty((len(words), WORDS // CLASSES), np.float32)
        for c in np.unique(own):
            part = slice(bounds[c], bounds[c + 1])
            by_word[part] = hidden[part] @ self.outputs[c]
        by_word = _log_softmax(by_word)
        result = np.empty(len(words), np.float32)
        result[order] = by_class[rows, own] + by_word[rows, within]
        if learn:
            self._learn(around, own, within, hidden, np.exp(by_class), np.exp(by_word), bounds)
        return result

    def _learn(self, around, own, within, hidden, by_class, by_word, bounds) -> None:
        rows, rate = np.arange(len(own)), np.float32(RATE / len(own))
        by_class[rows, own] -= 1
        by_word[rows, within] -= 1
        back = by_class @ self.classes.T
        self.classes -= rate * (hidden.T @ by_class)
        for c in np.unique(own):
            part = slice(bounds[c], bounds[c + 1])
            back[part] += by_word[part] @ self.outputs[c].T
            self.outputs[c] -= rate * (hidden[part].T @ by_word[part])
        back = back[:, :-1] * (1 - hidden[:, :-1]**2)
        for i in range(len(AROUND)):
            order = np.argsort(around[:, i], kind="stable")
            ids = around[order, i]
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            # A word's vector moves by the mean of a few gradients, however rare the word is.
            self.inputs[i][ids[starts]] -= np.float32(RATE / 64) * np.add.reduceat(back[order], starts)


class Model(NamedTuple):
    """The network, and ``others(word, n)``: the counts of the words that it has no entry for."""

    network: Network
    others: DataFrame
    n_others: int


def _log_softmax(values: np.ndarray) -> np.ndarray:
    values -= values.max(axis=1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=1, keepdims=True))


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Words around every word of all texts, and the words; beyond a text's ends is no word."""
    gap = np.full(2, WORDS, np.int64)
    joined = np.concatenate([gap, *[part for ids in texts for part in (ids, gap)]])
    places = np.flatnonzero(joined != WORDS)
    return np.stack([joined[places + step] for step in AROUND], axis=1), joined[places]


def train_network(docs: DataFrame) -> Model:
    """Train on ``docs(text)``: word counts and one pass of training over all words of all texts.

    Copies of the network are trained side by side, each on about ``WORDS_A_TRAINER`` words at
    least, and averaged. Their number depends on the corpus, not on how its files are split.
    """
    counts = map_columns(docs.select("text"), _word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "likelihood")
    known = counts.orderBy(F.desc("n"), "word").limit(WORDS - 1).collect()
    total = counts.agg(F.sum("n")).first()[0] or 0
    words = np.zeros(WORDS, np.uint64)
    seen = np.zeros(WORDS)
    words[1:len(known) + 1] = np.array([r["word"] for r in known], np.int64).view(np.uint64)
    seen[1:len(known) + 1] = [r["n"] for r in known]
    seen[0] = total - seen.sum()
    least = known[-1] if known else {"n": 0, "word": 0}
    others = counts.where((F.col("n") < least["n"]) | (F.col("n") == least["n"]) & (F.col("word") > least["word"]))
    network = Network(words[:len(known) + 1], seen[:len(known) + 1])
    schema = "chunk int, n long, weights array<float>"
    arrow = arrow_schema(schema)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                around, targets = windows([network.ids(word_hashes(space_words(t)))
                                           for t in batch.column(0)[start:start + 200].to_pylist()])
                for at in range(0, len(targets), BATCH):
                    network.predict(around[at:at + BATCH], targets[at:at + BATCH], learn=True)
                learned += len(targets)
        if learned:
            weights = network.weights()
            parts = [weights[i:i + CHUNK] for i in range(0, len(weights), CHUNK)]
            yield pa.RecordBatch.from_pydict({"chunk": range(len(parts)), "n": [learned] * len(parts), "weights": parts},
                                             schema=arrow)

    trained = docs.select("text").coalesce(max(1, total // WORDS_A_TRAINER)).mapInArrow(train, schema)
    parts = map_groups(trained, ["chunk"], _mean, schema).orderBy("chunk").collect()
    if parts:
        network.load(np.concatenate([np.array(r["weights"], np.float32) for r in parts]))
    return Model(network, others, int(seen[0]))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all words) and
    ``mean_log_likelihood`` (null without words, as for a null text). Repeated rows are
    scored each. A word that training did not see counts as seen once. Other columns are not
    read.
    """
    network, log_others = model.network, float(np.log(max(1, model.n_others)))

    def score(columns: dict) -> dict:
        sizes, sums, others = [], [], []
        for start in range(0, len(columns["text"]), 100):
            hashes = [word_hashes(space_words(t)) for t in columns["text"][start:start + 100]]
            texts = [network.ids(h) for h in hashes]
            around, words = windows(texts)
            logs = [network.predict(around[i:i + BATCH], words[i:i + BATCH]) for i in range(0, len(words), BATCH)]
            ends = np.cumsum([len(t) for t in texts])
            total = np.r_[0.0, np.cumsum(np.concatenate([*logs, np.empty(0)]), dtype=float)]
            sizes += [len(t) for t in texts]
            rare = [h[t == 0].view(np.int64) for h, t in zip(hashes, texts, strict=True)]
            sums += (total[ends] - total[np.r_[0, ends[:-1]]] - log_others * np.array([len(r) for r in rare])).tolist()
            others += rare
        return {"doc_id": columns["doc_id"], "n_words": sizes, "log_likelihood": sums, "others": others}

    rows = map_columns(docs.select("doc_id", "text"), score,
                       "doc_id long, n_words long, log_likelihood double, others array<long>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "likelihood")
    # The logarithm of a single count is 0 and adds nothing.
    shares = (rows.select("row", F.explode("others").alias("word")).join(model.others.where("n > 1"), "word")
              .groupBy("row").agg(F.sum(F.log("n")).alias("share")))
    total = F.col("log_likelihood") + F.coalesce("share", F.lit(0.0))
    return rows.drop("others").join(shares, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))


def _word_counts(columns: dict) -> dict:
    words, counts = np.unique(np.concatenate([word_hashes(space_words(t)) for t in columns["text"]]), return_counts=True)
    return {"word": words.view(np.int64), "n": counts}


def _mean(group: pa.Table) -> dict:
    """Mean of one chunk of weights over the partitions, by the words that each learned from."""
    total, learned = 0.0, 0
    for n, weights in zip(group.column("n").to_pylist(), group.column("weights"), strict=True):
        total = total + n * weights.values.to_numpy().astype(float)
        learned += n
    return {"chunk": [group.column("chunk")[0].as_py()], "n": [learned], "weights": [(total / learned).astype(np.float32)]}
