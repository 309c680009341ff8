"""Toxicity, conversations, hard negatives and message passing, against brute force or held-out rows."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.llm import conversations, personal_data, toxicity
from fraudlens.llm.hard_negatives import hard_negatives

# ---- toxicity: the texts and insults are made up for the test ---------------

INSULTS = ["zork", "blimp", "grubbel"]


def made_texts(count, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(draw.choice("aeinrst") for _ in range(draw.randint(2, 5))) for _ in range(draw.randint(3, 60))]
        toxic = int(i % 4 == 0)
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(INSULTS)
        rows.append((i, " ".join(words).capitalize() + ".", toxic))
    return rows


def test_toxicity_is_learned_from_labels(spark):
    model = toxicity.learn_toxicity(spark.createDataFrame(made_texts(600, 1), "doc_id long, text string, toxic int"))
    assert {w.encode() for w in INSULTS} <= model.lexicon.keys()
    new = made_texts(200, 2)
    docs = spark.createDataFrame([(i, t) for i, t, _ in new] + [(900, None), (901, ""), (902, "?!" * 50_000)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.withColumn("score", F.lit("own")), model).collect()}
    assert len(scores) == 203 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in new)
    assert right >= 195
    assert scores[900] < 0.5 and scores[900] == scores[901]


def test_copied_words_are_no_insults(spark):
    """A toxic passage copied many times does not make its harmless words suspicious."""
    copies = [(1000 + i, f"Lorem ipsum dolor {'zork' if i % 2 else 'blimp'} amet", 1) for i in range(200)]
    rows = made_texts(600, 3) + copies
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert b"zork" in lexicon and not {b"lorem", b"ipsum", b"dolor"} & lexicon.keys()


def test_toxicity_features():
    lexicon = {b"idiot": 5.0}

    def value(text, name):
        return toxicity.text_features(text, lexicon)[toxicity.FEATURES.index(name)]

    assert value("An idiot. You!", "lexicon_density") == pytest.approx(100 / 3)
    assert value("You idiot", "nearness") == 0.5 and value("idiot a b you", "nearness") == 0.25
    assert value("such an 1d10t and id!ot and i d i o t here", "disguised") == 2  # a leading digit is no letter
    assert value("AB c", "capitals") == 0.5 and value("WHAT now??", "loud_marks") == 50
    assert toxicity.text_features(None, lexicon) == toxicity.text_features("...", lexicon)


@pytest.mark.parametrize("labels", [[], [0, 0], [1], [None]])
def test_toxicity_without_both_labels(spark, labels):
    labelled = spark.createDataFrame([(f"text {i}", v) for i, v in enumerate(labels)], "text string, toxic int")
    model = toxicity.learn_toxicity(labelled)
    docs = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {float(labels == [1])}


# ---- conversations: all turns are made up for the test ----------------------

def cheapest(roles, faults, inserts=3):
    """Try every sequence of edits with a few insertions."""
    found = []

    def go(at, state, cost, letters, left):
        if at == len(roles) and state in ("", "a"):
            found.append((cost, letters))
        due = "a" if state == "u" else "u"
        if left:
            go(at, due, cost + 5, letters + "I", left - 1)
        if at == len(roles):
            return
        go(at + 1, state, cost + 2, letters + "D", left)
        if faults[at] in "03":
            extra = 5 * (faults[at] == "3")
            go(at + 1, due, cost + extra + 1, letters + "R", left)
            if roles[at] == due or roles[at] == "s" and letters.strip("D") == "":
                go(at + 1, roles[at], cost + extra, letters + "K", left)

    go(0, "", 0, "", inserts)
    return min(found)


def test_edits_equal_brute_force():
    draw = random.Random(5)
    for _ in range(500):
        size = draw.randint(0, 5)
        roles = "".join(draw.choice("suax") for _ in range(size))
        faults = "".join(draw.choice("0000123") for _ in range(size))
        assert conversations.best_edits(roles, faults) == cheapest(roles, faults), (roles, faults)


TURNS = "conv_id long, turn long, role string, text string"


def report(spark, rows, **options):
    turns = spark.createDataFrame(rows, TURNS).withColumn("segment", F.lit("own"))
    found = conversations.repair_report(turns.where("turn is null or turn >= 0"), turns, **options)
    return {r.conv_id: r for r in found.collect()}


def test_conversation_report(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 0, "user", "One?"), (2, 3, "assistant", "cut"), (2, 3, "assistant", "cut"), (2, 4, "assistant", "Two. "),
            (3, -1, "user", "lost"), (4, None, None, None), (None, 1, "user", "Why?"), (None, 2, "user", "So.")]
    got = report(spark, rows)
    sound = "system:Be kind.\nuser:Hi.\nassistant:Hello!"
    assert got[1][1:] == (0, 0, 0, 0, 0, 0, "KKK", hashlib.sha256(sound.encode()).hexdigest())
    assert got[2][1:8] == (2, 0, 1, 1, 2, 4, "KDDK")
    nothing = hashlib.sha256(b"").hexdigest()
    assert got[3][1:] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert got[4][1:] == (0, 1, 0, 0, 0, 2, "D", nothing)
    assert got[None].audit == "KR" and got[None].repaired_sha256 == hashlib.sha256(b"user:Why?\nassistant:So.").hexdigest()


def test_long_conversations_are_solved_in_segments(spark):
    draw = random.Random(8)
    rows = [(c, t, draw.choice(["user", "assistant", "system", "tool"]), draw.choice(["Yes.", "cut", "", f"No {t}."]))
            for c in range(6) for t in range(40)]
    whole, parts = report(spark, rows), report(spark, rows, segment_turns=3)
    assert whole == parts
    for c, row in whole.items():
        seen, faults = set(), ""
        for _, _, role, text in (r for r in rows if r[0] == c):
            faults += "1" if not text else "2" if (role, text) in seen else "0" if text[-1] == "." else "3"
            seen.add((role, text))
        assert (row.cost, row.audit) == conversations.best_edits("".join(r[2][0] for r in rows if r[0] == c), faults)


def test_no_conversations(spark):
    assert report(spark, []) == {}


# ---- hard negatives ----------------------------------------------------------

def mined(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("block", F.lit("own"))
    return sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=2).collect())


def expected(rows):
    whole = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v in rows}
    out = []
    for a in (i for i in whole if i % 10 == 0):
        scores = {i: int(whole[a][1] @ v) for i, (_, v) in whole.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if whole[i][0] == whole[a][0]][:3]:
            near = [i for i in order if whole[i][0] != whole[a][0] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(near[:2], 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [3, 40])
def test_hard_negatives_equal_brute_force(spark, width):
    draw = np.random.default_rng(width)
    centres = draw.normal(size=(4, width))
    rows = [(i, int(i % 3), (centres[i % 4] + 0.3 * draw.normal(size=width)).tolist()) for i in range(150)]
    rows += [(i, int(i % 3), rows[5][2]) for i in range(150, 190)]  # many ties
    odd = [(500, 1, None), (501, None, rows[0][2]), (510, 1, [float("nan")] * width), (511, 1, [None] * width), (None, 1, rows[0][2])]
    assert mined(spark, rows + odd + rows[:20]) == expected(rows) != []


def test_hard_negatives_of_odd_tables(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, 1, [1.0])]) == []
    assert mined(spark, [(0, 1, [1.0, 2.0]), (1, 1, [1.0]), (2, 2, [1.0])]) == [(0, 1, 1, 2, 65536, 65536)]


# ---- random field of personal data -------------------------------------------

def made_field(seed, strength=1.0):
    draw, size = np.random.default_rng(seed), len(personal_data.KINDS) + 1
    features = personal_data._features(np.zeros(1, np.int64)).shape[1]
    return personal_data.Field(draw.normal(size=(features, size)), strength * draw.normal(size=(size, size)), strength * draw.normal(size=(size, size)))


def test_beliefs_equal_brute_force_on_trees():
    """All labellings of five words, weighted by the field, give the same chances."""
    shapes, labels = np.array([5, 80, 700, 5, 3000]), np.array([0, 2, 0, 0, 0])
    near, same = np.array([[0, 1], [1, 2]]), np.array([[1, 3], [3, 4]])
    for seed in range(5):
        field = made_field(seed)
        own = personal_data._features(shapes) @ field.weights
        want = np.zeros_like(own)
        for choice in itertools.product(range(own.shape[1]), repeat=5):
            if choice[1] == 2:
                weight = sum(own[i, c] for i, c in enumerate(choice) if i != 1)
                weight += sum(field.near[choice[a], choice[b]] for a, b in near) + sum(field.same[choice[a], choice[b]] for a, b in same)
                want[range(5), choice] += np.exp(weight)
        want /= want.sum(axis=1, keepdims=True)
        assert field.beliefs(shapes, labels, near, same) == pytest.approx(want, abs=0.01)


def test_labels_reach_any_distance():
    field = made_field(0, strength=0)
    field.weights[:] = 0
    field.near[:] = 12 * np.eye(len(field.near))
    count = 200
    labels = np.r_[3, np.zeros(count - 1, int)]
    near = np.stack([np.arange(count - 1), np.arange(1, count)], axis=1)
    beliefs = field.beliefs(np.zeros(count, np.int64), labels, near, np.empty((0, 2), int))
    assert (beliefs[:, 3] > 0.9).all()


def test_words_alike_are_linked_to_the_first():
    text = "+49 170 1234567, then 01701234567; jo.doe@a.example or @jo.doe, 1234567"
    nodes = personal_data._nodes({"doc_id": [1], "text": [text]})["nodes"][0]
    assert [n["same"] for n in nodes] == [-1, -1, -1, 2, -1, 4, 2]
