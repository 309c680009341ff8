"""Personal data in texts: patterns, and a skip-chain random field for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Words with a digit
or ``@`` are the nodes of a conditional random field over these kinds and "none". Each
node has weights by the shape of its word; neighbours in the text share a potential, and so
do distant words that are alike: numbers with the same last digits, and words with the same
letters or the same name before ``@``. All words alike are linked to the first of them, so that any two are two
links apart, however long the text is. The weights are learned from what the
patterns find in all texts. Loopy message passing then carries a label from one mention to
the others of the same document, such as a number that is repeated without its prefix, until
no belief changes any more.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.frames import map_columns, stored

KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<kind:int,start:int,end:int>"
NODE = "struct<start:int,end:int,shape:int,label:int,before:int,same:int>"
LAST_DIGITS = 7  # of a number, whatever prefix it is given
SETTLED = 1e-3  # change of a message that is none
SURE = 0.9

CANDIDATE = re.compile(r"[0-9@]")
WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
LOCAL_PART = "".join(map(chr, range(48, 58))) + "".join(map(chr, range(65, 91))) + "".join(map(chr, range(97, 123))) + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``base`` (spans of the patterns) and ``added`` (further spans of the
    random field, none of which overlaps a base span). A span is ``(kind, start, end)`` with
    the place of the kind in ``KINDS`` and code points, end exclusive; spans are in order of
    start and kind. A null text has none. Repeated rows are searched each. Other columns are
    not read.
    """
    rows = stored(map_columns(docs.select("doc_id", "text"), _nodes,
                              f"doc_id long, base array<{SPAN}>, nodes array<{NODE}>"), "personal_data")
    field = learn_field(rows)
    return map_columns(rows, lambda c: _labelled(c, field), f"doc_id long, base array<{SPAN}>, added array<{SPAN}>")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    if not CANDIDATE.search(text):
        return []
    spans = [(0, a, b) for a, b in _emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m.groups())]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def _emails(text: str) -> list[tuple[int, int]]:
    """Read from each ``@`` to both sides, which takes linear time on any text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - len(before) + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _nodes(columns: dict) -> dict:
    """Base spans and nodes; a node knows its neighbour and the first word like it, or -1."""
    bases, nodes = [], []
    for text in columns["text"]:
        base = base_spans(text or "")
        found, firsts, next_base = [], {}, 0
        for m in WORD.finditer(text or "") if CANDIDATE.search(text or "") else ():
            start, end = m.span()
            while next_base < len(base) and base[next_base][2] <= start:
                next_base += 1
            label = next((k + 1 for k, a, b in base[next_base:next_base + len(KINDS)] if a < end and start < b), 0)
            digits = NOT_DIGIT.sub("", m[0])
            near = bool(found) and start - found[-1][1] == 1
            same = firsts.setdefault(_likeness(m[0], digits), len(found))
            found.append((start, end, _shape(m[0], digits), label, len(found) - 1 if near else -1, same if same < len(found) else -1))
        bases.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in base])
        names = ("start", "end", "shape", "label", "before", "same")
        nodes.append([dict(zip(names, n, strict=True)) for n in found])
    return {"doc_id": columns["doc_id"], "base": bases, "nodes": nodes}


def _likeness(word: str, digits: str) -> str:
    """What words that may mean the same have in common."""
    name, at, rest = word.strip(".,;:!?()<>\"'").lower().partition("@")
    if at:
        return f"@{name or rest}"
    return digits[-LAST_DIGITS:] if len(digits) >= 4 else name


def _shape(word: str, digits: str) -> int:
    """Features of a word, three bits for each count and one for each mark."""
    count = sum(len(digits) > limit for limit in (0, 1, 3, 6, 9, 13, 19))
    dots = min(7, word.count("."))
    letters = sum(sum(map(str.isalpha, word)) > limit for limit in (0, 1, 4, 8, 16))
    marks = sum((mark in word) << i for i, mark in enumerate("@+(-=/\"")) 
    return count | dots << 3 | letters << 6 | marks << 9


def _features(shapes: np.ndarray) -> np.ndarray:
    counts = [(shapes[:, None] >> at & 7) == np.arange(8) for at in (0, 3, 6)]
    marks = shapes[:, None] >> np.arange(9, 16) & 1
    return np.concatenate([*counts, marks, np.ones((len(shapes), 1))], axis=1).astype(float)


class Field:
    """Weights by feature and label, and potentials of neighbours and of similar words."""

    def __init__(self, weights: np.ndarray, near: np.ndarray, same: np.ndarray):
        self.weights, self.near, self.same = weights, near, same

    def beliefs(self, shapes: np.ndarray, labels: np.ndarray, near: np.ndarray, same: np.ndarray) -> np.ndarray:
        """Label chances of all nodes; edges are rows of two places. Found labels are given."""
        own = _features(shapes) @ self.weights
        own[labels > 0] = -30.0
        own[labels > 0, labels[labels > 0]] = 0.0
        edges = np.concatenate([near, same])
        potential = np.concatenate([np.broadcast_to(self.near, (len(near), *self.near.shape)),
                                    np.broadcast_to(self.same, (len(same), *self.same.shape))])
        source, target = np.r_[edges[:, 0], edges[:, 1]], np.r_[edges[:, 1], edges[:, 0]]
        potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
        back = np.r_[np.arange(len(edges)) + len(edges), np.arange(len(edges))]
        messages, total = np.zeros((len(source), own.shape[1])), own.copy()
        by_source = np.argsort(source, kind="stable")
        starts = np.searchsorted(source[by_source], np.arange(len(own) + 1))
        active, rounds = np.arange(len(source)), 0  # messages whose senders have heard something new
        while len(active):
            sent = (total[source[active]] - messages[back[active]])[:, :, None] + potential[active]
            new = np.logaddexp.reduce(sent, axis=1)
            new -= np.logaddexp.reduce(new, axis=1)[:, None]
            # Messages that would go round in a loop forever come to rest.
            rounds += 1
            change = (new - messages[active]) * 0.99 ** max(0, rounds - len(own))
            messages[active] += change
            np.add.at(total, target[active], change)
            heard = np.unique(target[active[np.abs(change).max(axis=1) > SETTLED]])
            counts = starts[heard + 1] - starts[heard]
            ends = np.cumsum(counts)
            active = by_source[np.repeat(starts[heard] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        return np.exp(total - np.logaddexp.reduce(total, axis=1)[:, None])


def learn_field(rows: DataFrame) -> Field:
    """Learn from counts of shapes and label pairs over all texts (their number is bounded)."""
    nodes = rows.select("nodes", F.explode("nodes").alias("node"))
    shapes = nodes.groupBy("node.shape", "node.label").count().collect()
    size = len(KINDS) + 1
    tables = []
    for link in ("before", "same"):
        pairs = nodes.where(F.col(f"node.{link}") >= 0).select(
            F.get("nodes", F.col(f"node.{link}"))["label"].alias("a"), F.col("node.label").alias("b"))
        table = np.full((size, size), 0.5)
        for r in pairs.groupBy("a", "b").count().collect():
            table[r["a"], r["b"]] += r["count"]
        # How much more often the labels meet than they would by chance.
        tables.append(np.log(table * table.sum() / np.outer(table.sum(axis=1), table.sum(axis=0))))
    weights = np.zeros((_features(np.zeros(1, np.int64)).shape[1], size))
    if shapes:
        features = _features(np.array([r["shape"] for r in shapes]))
        wanted = np.eye(size)[[r["label"] for r in shapes]]
        share = np.array([r["count"] for r in shapes], float)[:, None]
        share /= share.sum()
        for _ in range(500):
            scores = features @ weights
            chances = np.exp(scores - np.logaddexp.reduce(scores, axis=1)[:, None])
            weights += 2.0 * (features.T @ (share * (wanted - chances)) - 1e-4 * weights)
    return Field(weights, *tables)


def _labelled(columns: dict, field: Field) -> dict:
    nodes = [(row, n) for row, own in enumerate(columns["nodes"]) for n in own]
    added: list[list] = [[] for _ in columns["nodes"]]
    if nodes:
        sizes = np.array([len(own) for own in columns["nodes"]])
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        values = {k: np.array([n[k] for _, n in nodes]) for k in ("shape", "label", "before", "same")}
        edges = []
        for link in ("before", "same"):
            to = np.flatnonzero(values[link] >= 0)
            edges.append(np.stack([first[to] + values[link][to], to], axis=1))
        chances = field.beliefs(values["shape"], values["label"], *edges)
        best = chances.argmax(axis=1)
        new = (best > 0) & (values["label"] == 0) & (chances.max(axis=1) >= SURE)
        for place in np.flatnonzero(new):
            row, node = nodes[place]
            kind, spans = int(best[place]) - 1, added[row]
            if spans and spans[-1]["kind"] == kind and spans[-1]["end"] + 1 == node["start"]:
                spans[-1]["end"] = node["end"]
            else:
                spans.append({"kind": kind, "start": node["start"], "end": node["end"]})
    return {"doc_id": columns["doc_id"], "base": columns["base"], "added": added}
