"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests, the personal data in them too.
"""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from fraudlens.llm import jobs, likelihood, outliers, packing, token_store, tokens
from fraudlens.llm.boilerplate import drop_boilerplate
from fraudlens.llm.components import connected_components
from fraudlens.llm.contamination import benchmark_overlap
from fraudlens.llm.language import identify_language, learn_languages
from fraudlens.llm.near_duplicates import near_duplicates, shared_at_least
from fraudlens.llm.outliers import quality_outliers, text_statistics
from fraudlens.llm.personal_data import base_spans, find_personal_data
from fraudlens.llm.sharding import ring_shards, ring_spans
from fraudlens.llm.tokens import vocabulary_file, word_encoder
from fraudlens.llm.words import space_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long, place string"
OPERATORS = {
    "near_duplicates": near_duplicates,
    "benchmark_overlap": lambda d: benchmark_overlap(d, d.withColumn("item_id", F.col("doc_id"))),
    "likelihood": lambda d: likelihood.score_documents(d, likelihood.train_network(d)),
    "packing": packing.pack_documents,
    "outliers": quality_outliers,
    "boilerplate": drop_boilerplate,
    "sharding": ring_shards,
    "personal_data": find_personal_data,
    "language": lambda d: identify_language(d, learn_languages(d)),
}


def table(spark, rows):
    """Documents with two further columns, named like columns that operators use inside."""
    return spark.createDataFrame([(i, t, "en", "a", None, 1, "x") for i, t in rows], SCHEMA)


def odd_rows():
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (None, "one two"),
            (6, "###"), (7, long), (8, long + " end"), (9, "ünï " * 30)]


def words_of(length, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(length)]


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    out = OPERATORS[name](table(spark, odd_rows()))
    assert out.count() >= len(odd_rows())
    assert OPERATORS[name](table(spark, [])).count() == 0


def brute_groups(rows, percent=75):
    sets = []
    for _, text in rows:
        w = space_words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows, strict=True):
        first[g].append(doc_id)
    return {d: (len(s), min(first[g])) for g, s, (d, _) in zip(group, sets, rows, strict=True)}


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(5), []
    for base in range(12):
        words = words_of(rng.choice([3, 8, 30, 90, 400]), base)
        for _ in range(12):
            copy = words[:]
            for _ in range(rng.randrange(1 + len(copy) // 18)):
                copy[rng.randrange(len(copy))] = f"x{rng.random()}"
            rows.append((len(rows), " ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy)))
    common = " ".join(words_of(60, 99))
    rows += [(len(rows) + i, common + " " + " ".join(words_of(40, 1000 + i))) for i in range(60)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, rows)).collect()}
    assert got == brute_groups(rows)


def test_shared_sketch_entries():
    assert [shared_at_least(n, 75) for n in (1, 4, 30)] == [1, 3, 23]
    s = shared_at_least(1000, 75)
    assert sum(math.comb(40, k) * 0.75**k * 0.25**(40 - k) for k in range(s)) <= 1e-10


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(50) if i != 20] + [(100, 90), (90, 95)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 if i <= 20 else 21 for i in range(51)} | {90: 90, 95: 90, 100: 90}


def test_benchmark_overlap_equals_brute_force(spark):
    items = [(i, " ".join(words_of(n, i))) for i, n in enumerate([12, 30, 10, 9, 3, 0])] + [(9, None)]
    docs = []
    for i in range(40):
        words = words_of(80, 100 + i)
        source = items[i % 5][1].split()
        cut = source[i % 3:]
        words[i:i] = cut
        docs.append((i, ", ".join(words).title()))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    wanted = {}
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            w = split(item)
            size = min(10, len(w))
            parts = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in parts:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        wanted[doc_id] = (len(words), len(hit), sorted(found))
    out = benchmark_overlap(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in out.collect()} == wanted


def test_encoder_equals_the_tokenizer():
    encoder = word_encoder(vocabulary_file())
    rng = random.Random(3)
    parts = [*"ab Jc.,!'12é—̌\n\t ΣßİKͅ", "'s", "<|endoftext|>", "  ", "中", "Hello,", "world."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_keeps_recurring_words(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    encoder, learned = tokens.WordEncoder(vocabulary_file()), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda new: (learned.extend(new), learn(new)))
    for start in range(0, 600, 20):
        encoder.encode(["often " + " ".join(f"word{i}" for i in range(start, start + 20))])
        assert len(encoder.known) <= 50 + 21
    assert learned.count(b"often") == 1


def test_packing_is_gapless_and_meets_its_bound(spark):
    rng = random.Random(1)
    items = [(i, rng.randrange(1, 900)) for i in range(4000)]
    placed = packing.pack(spark.createDataFrame(items, "uid long, length long"), 1000, group_rows=2000).collect()
    lengths, bins = dict(items), defaultdict(list)
    for r in placed:
        bins[r.sequence_id].append((r.offset, lengths[r.uid]))
    assert len(placed) == len(items)
    for parts in bins.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1000
    bound = packing.lower_bound(np.bincount(list(lengths.values()), minlength=1001))
    assert bound <= len(bins) <= 1.01 * bound
    assert packing.lower_bound(np.bincount([600] * 7, minlength=1001)) == 7


def fewest_bins(sizes, capacity):
    """By trying every bin for each item in turn."""
    best = len(sizes)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(sizes):
            best = len(rooms)
            return
        for i in {room: i for i, room in enumerate(rooms) if room >= sizes[at]}.values():
            place(at + 1, [*rooms[:i], rooms[i] - sizes[at], *rooms[i + 1:]])
        place(at + 1, [*rooms, capacity - sizes[at]])

    place(0, [])
    return best


def test_bounds_and_packing_against_the_optimum():
    rng, equal = random.Random(6), 0
    for _ in range(300):
        sizes = np.array([rng.randrange(1, 20) for _ in range(rng.randrange(1, 9))])
        bound, optimum = packing.lower_bound(np.bincount(sizes, minlength=21)), fewest_bins(sizes.tolist(), 20)
        used = int(packing.best_fit(sizes, 20)[0].max()) + 1
        assert bound <= optimum <= used <= optimum + 1
        equal += used == optimum
    assert equal > 290


@pytest.mark.parametrize("sizes, passed_on", [([10] * 40, 2), ([12, 8] * 20, 2), ([7] * 40, None)])
def test_a_certified_group_keeps_its_sequences(sizes, passed_on):
    group = pa.table({"uid": range(len(sizes)), "length": sizes, "pool": [0] * len(sizes)})
    out = packing._packed(group, 20, 0, 15)
    bins = len(set(out["sequence_id"].tolist()))
    certified = bins == packing.lower_bound(np.bincount(sizes, minlength=21))
    assert certified == (passed_on is not None)
    assert int(out["loose"].sum()) == passed_on if certified else int(out["loose"].sum()) >= 15


def test_pieces_equal_the_cut_token_ids(spark):
    texts = dict([(1, "a short text"), (2, None), (3, " ".join(words_of(300, 1))), (4, "")])
    encoder = word_encoder(vocabulary_file())
    wanted = set()
    for doc_id, text in texts.items():
        ids = np.r_[np.frombuffer(encoder.encode([text or ""])[0], "<u4"), 0].astype("<u4")
        wanted |= {(doc_id, at // 64, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes()))
                   for at in range(0, len(ids), 64)}
    out = packing.pack_lengths(table(spark, list(texts.items())), 64).collect()
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in out} == wanted and len(out) == len(wanted)


def test_token_store_round_trip(spark, scratch_dir):
    rng = np.random.default_rng(0)
    ids = np.r_[rng.integers(0, 70_000, 3000), rng.integers(0, 300, 3000)].astype("<u4")
    levels = token_store.encode(ids)
    assert (token_store.decode(levels) == ids).all()
    assert all(token_store.token_at(levels, i) == ids[i] for i in range(len(ids)))
    rows = [(i, t) for i, (_, t) in enumerate(odd_rows())]
    token_store.write_tokens(table(spark, rows), f"{scratch_dir}/store")
    encoder, start = word_encoder(vocabulary_file()), 0
    for r, (doc_id, text) in zip(sorted(token_store.read_documents(spark, f"{scratch_dir}/store").collect()), rows, strict=True):
        assert (r.doc_id, r.start, bytes(r.ids)) == (doc_id, start, encoder.encode([text])[0] + b"\1\0\0\0")
        start += len(r.ids) // 4


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = jobs.document_languages(spark, f"{data_dir}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    out = identify_language(table(spark, odd_rows()), learn_languages(docs)).collect()
    assert all((r.lang_pred == "und") == (r.doc_id in (1, 2, 3, 6)) and 0 <= r.score <= 1 for r in out)


def test_text_statistics_equal_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choices(["a", "b", "é", " ", "\n", "#", "a b ", "\t"], k=rng.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert text_statistics(text) == (len(words), sum(map(len, words)), text.count("#"),
                                         len(lines) - len(set(lines)), len(repeated), len(lines))


def test_outliers_are_junk_and_clean_texts_stay(spark):
    rows = [(i, " ".join(words_of(200, i))) for i in range(300)]
    rows += [(1000 + i, " ".join(w + "###" for w in words_of(200, i))) for i in range(10)]
    kept = {r.doc_id: r.kept for r in quality_outliers(table(spark, rows)).collect()}
    assert all(kept[i] == (i < 1000) for i in kept)


def test_estimates_have_the_least_determinant(spark):
    """Against the same steps in NumPy, from many random starts; a third of the rows are far off."""
    rng = np.random.default_rng(3)
    rows = np.r_[rng.normal(0, 1, (500, 4)) @ rng.normal(0, 0.6, (4, 4)), rng.normal(6, 0.3, (140, 4))]
    points = spark.createDataFrame([("g", *map(float, r)) for r in rows], ["group", *outliers.COLUMNS])
    best = outliers._estimates(points).first().best
    correction = outliers.NEARER / outliers._chance(outliers._quantile(outliers.NEARER), 6)
    least = np.inf
    for _ in range(50):
        near = rows[rng.choice(len(rows), 5, replace=False)]
        for _ in range(30):
            matrix = np.cov(near.T, bias=True) * correction + np.diag(np.square(outliers.SPREAD))
            gaps = rows - near.mean(axis=0)
            near = rows[np.argsort(np.einsum("ij,jk,ik->i", gaps, np.linalg.inv(matrix), gaps))[:480]]
        least = min(least, np.linalg.det(np.cov(near.T, bias=True) * correction + np.diag(np.square(outliers.SPREAD))))
    assert np.linalg.det(np.reshape(best.covariance, (4, 4))) < 1.1 * least
    assert np.abs(best.center).max() < 0.5


def test_small_groups_lean_on_their_language():
    own, pool = ({"center": [c] * 4, "covariance": np.eye(4).ravel().tolist()} for c in (1.0, 0.0))
    found = outliers._mixed({"own": ["a", "b", "c"], "n": [1, 100, 9900], "own_best": [own] * 3, "pool_best": [pool] * 3})
    assert [round(float(c[0]), 2) for c in found["center"]] == [0.01, 0.5, 0.99]


def test_boilerplate_lines_go_and_copies_stay(spark):
    rows = [(i, f"Menu\nown text {i}\n\n Menu ") for i in range(40)] + [(100 + i, "a copied page") for i in range(40)]
    out = {r.doc_id: r.text for r in drop_boilerplate(table(spark, rows)).collect()}
    assert out == {i: f"own text {i}\n" if i < 100 else "a copied page" for i in out}


def test_boilerplate_on_few_pages_of_a_site_goes(spark):
    every = {"on a tenth": 10, "on a thirtieth": 30, "on a hundredth": 100}
    rows = [(i, "\n".join([f"own text {i}", *(line for line, n in every.items() if i % n == 0)])) for i in range(1000)]
    out = drop_boilerplate(table(spark, rows)).collect()
    assert {r.doc_id: r.text for r in out} == {i: f"own text {i}" for i in range(1000)}
    small = drop_boilerplate(table(spark, [(i, f"Menu\nown text {i}") for i in range(5)])).collect()
    assert {r.text for r in small} == {f"own text {i}" for i in range(5)}


def test_near_copies_keep_their_lines(spark):
    shared = "\n".join(f"line {i} of a page in several versions" for i in range(20))
    rows = [(i, f"{shared}\nversion {i}") for i in range(5)] + [(10 + i, f"another page {i}") for i in range(95)]
    assert {r.doc_id: r.text for r in drop_boilerplate(table(spark, rows)).collect()} == dict(rows)


def test_every_line_over_the_ratio_goes(spark):
    """Also from a page on which little or nothing else stands, and of a block of lines on many pages."""
    menu = "\n".join(f"entry {i} of the menu" for i in range(3))
    rows = [(i, f"{menu}\n" + "\n".join(f"sentence {k} of text {i}" for k in range(6))) for i in range(200)]
    out = {r.doc_id: (r.text, r.n_dropped_lines) for r in drop_boilerplate(
        table(spark, [*rows, (500, menu), (501, f"{menu}\nx")])).collect()}
    assert out == {i: (t.removeprefix(menu + "\n"), 3) for i, t in rows} | {500: ("", 3), 501: ("x", 3)}


def test_short_sentences_and_thin_evidence_stay(spark):
    """A word or two repeat by chance, and a line on four of 400 pages may do so too."""
    rows = [(i, "\n".join([f"own text {i}", f"more of text {i}", *["With."] * (i % 40 == 0),
                           *["a line that four pages share"] * (i % 100 == 0)])) for i in range(400)]
    assert {r.doc_id: r.text for r in drop_boilerplate(table(spark, rows)).collect()} == dict(rows)


def test_shards_are_even_and_few_rows_move_with_slack(spark):
    rows = ring_shards(spark.range(3001).selectExpr("id doc_id", "'é' text"), 16).collect()
    slots = defaultdict(list)
    for r in rows:
        assert (r.size, r.text_crc32) == (3, zlib.crc32("é".encode()))
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} == {187, 188}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = {c: 10 for c in range(1 << 14)}
    before, after = ({s["cell"]: s["shard"] for s in ring_spans(counts, n, 256, 0.25)} for n in (16, 17))
    assert sum(before[c] != after[c] for c in counts) < 0.2 * len(counts)


def test_personal_data_patterns():
    patterns = [(0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                (3, r"\+[0-9][\x20().0-9-]+[0-9]"), (1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")]
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices([*"a@.+-( 1259_é", "12", "b.c", "+49 123 "], k=rng.randrange(40)))
        spans = base_spans(text)
        for kind, pattern in patterns:
            want = [m.span() for m in re.finditer(pattern, text)
                    if kind == 0 or kind == 3 and 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15
                    or kind == 1 and all(int(p) < 256 for p in m[0].split("."))]
            assert [s[1:] for s in spans if s[0] == kind] == want, text
    assert base_spans("4111 1111 1111 1111, 4111 1111 1111 1112") == [(2, 0, 19)]
    assert base_spans("a" * 300_000 + "1" * 300_000 + "@") == []


def test_natural_texts_score_above_shuffled_ones(spark):
    rng = random.Random(0)
    pairs = [("red", "apple", "falls"), ("old", "train", "stops"), ("cold", "river", "flows")]
    texts = [" ".join(w for _ in range(60) for w in rng.choice(pairs)) for _ in range(400)]
    network = likelihood.train_network(table(spark, list(enumerate(texts))).coalesce(1))
    mixed = [" ".join(rng.sample(t.split(), 180)) for t in texts[:20]]
    scores = {r.doc_id: r.mean_log_likelihood for r in likelihood.score_documents(
        table(spark, list(enumerate(texts[:20] + mixed))), network).collect()}
    assert all(scores[i] > scores[i + 20] for i in range(20))


def test_scores_equal_a_direct_computation(spark):
    texts = ["red apple falls red apple", "old train stops", "red train"]
    docs = table(spark, list(enumerate(texts)))
    model = likelihood.train_network(docs)
    network, beyond = model.network, likelihood.WORDS
    for r in likelihood.score_documents(docs, model).collect():
        ids = [beyond] * 2 + network.ids(likelihood.word_hashes(space_words(texts[r.doc_id]))).tolist() + [beyond] * 2
        total = 0.0
        for at in range(2, len(ids) - 2):
            around = [network.inputs[i][ids[at + step]] for i, step in enumerate(likelihood.AROUND)]
            hidden = np.r_[np.tanh(np.sum(around, axis=0)), 1.0]
            group, place = divmod(ids[at], likelihood.WORDS // likelihood.CLASSES)
            for scores, own in ((hidden @ network.classes, group), (hidden @ network.outputs[group], place)):
                total += scores[own] - np.log(np.exp(scores).sum())
        assert r.log_likelihood == pytest.approx(total, rel=1e-4) and r.n_words == len(ids) - 4


def test_learning_does_not_depend_on_partitions(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")

    def mean(model):
        return likelihood.score_documents(docs, model).agg(F.sum("log_likelihood") / F.sum("n_words")).first()[0]

    one, many = (mean(likelihood.train_network(docs.repartition(n))) for n in (1, 64))
    assert one == pytest.approx(many, abs=0.03)


def test_rare_words_score_below_frequent_ones(spark):
    # Invented words: 5,000 frequent ones, more than the network has entries for, and rarer ones.
    rows = [(i, " ".join(f"w{(i * 50 + j) % 5000}" for j in range(500))) for i in range(200)]
    rows += [(1000, " ".join(f"twice{j}" for j in range(300)))] * 2 + [(2000, " ".join(f"once{j}" for j in range(300)))]
    docs = table(spark, rows)
    found = {r.doc_id: r.mean_log_likelihood for r in likelihood.score_documents(docs, likelihood.train_network(docs)).collect()}
    assert min(found[i] for i in range(200)) > found[1000] > found[2000]
    assert found[1000] - found[2000] > 0.5


def test_words_at_all_places_are_learned(spark):
    rng = random.Random(0)
    pairs = [("red", "apple"), ("old", "train"), ("cold", "river")]
    texts = [" ".join("the {} {} and".format(*rng.choice(pairs)) for _ in range(50)) for _ in range(2000)]
    model = likelihood.train_network(table(spark, list(enumerate(texts))).coalesce(1))
    wrong = texts[0].replace("apple", "_").replace("train", "apple").replace("river", "train").replace("_", "river")
    right, swapped = (r.mean_log_likelihood for r in likelihood.score_documents(
        table(spark, [(0, texts[0]), (1, wrong)]).coalesce(1), model).orderBy("doc_id").collect())
    assert right > swapped + 0.2


def test_more_than_64_languages(spark):
    """Made-up languages, each with its own letters."""
    letters = [chr(0x4E00 + 9 * i) + chr(0x4E03 + 9 * i) for i in range(70)]
    rows = [(i, "".join(random.Random(k).choices(pair + " ", k=60)), f"l{i:02}") for i, pair in enumerate(letters) for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_language(docs, learn_languages(docs)).collect()
    assert {r.lang_pred for r in found if r.doc_id == 69} == {"l69"} and all(r.lang_pred == f"l{r.doc_id:02}" for r in found)
