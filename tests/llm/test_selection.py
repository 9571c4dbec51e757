"""Mixing, quality, language model scores, benchmark overlaps and personal data."""
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from nordscreen.llm.hidden_markov import N_SYMBOLS, Model, expected_counts, log_likelihoods, score_texts
from nordscreen.llm.mixing import mix_sources, mixed_documents
from nordscreen.llm.personal_data import find_personal_data, passes_luhn, pattern_spans
from nordscreen.llm.quality import document_statistics, fit_discriminant, score_documents
from nordscreen.llm.winnowing import clean_documents, find_overlaps
from tests.llm.conftest import SCHEMA, invented_text


def test_mix_meets_its_targets(spark, no_docs):
    rng = random.Random(1)
    rows = [(i, invented_text(rng, rng.randrange(0, 80)), rng.choice(["a", "a", "a", "b", "c", "d", None]), "k", 1) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "a", "k", 1)], SCHEMA)
    got = mix_sources(docs).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.taken == r.copies * r.size and r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    free = {s for s in sizes if targets[s] < 2 * sizes[s] - 1e-6}
    levels = [targets[s] / weights[s] for s in free]
    assert max(levels) - min(levels) < 1e-6 and all(weights[s] * levels[0] >= 2 * sizes[s] for s in sizes if s not in free)
    assert all(abs(taken[s] - targets[s]) <= 80 for s in sizes)
    assert {r.doc_id: r for r in got} == {r.doc_id: r for r in mix_sources(docs.repartition(5)).collect()}
    copies = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert copies == Counter({r.doc_id: r.copies for r in got if r.copies})
    assert mix_sources(no_docs).count() == 0


def test_quality_model_separates_held_out_documents(spark, odd_docs, no_docs):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        text = invented_text(rng, rng.randrange(20, 120))
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), "a", "k", 1))
    statistics = document_statistics(spark.createDataFrame(rows, SCHEMA))
    labelled = statistics.withColumn("label", (F.col("doc_id") % 3 > 0).cast("int"))
    model = fit_discriminant(labelled.filter("doc_id < 300"), "label")
    scores = {r.doc_id: r.score for r in score_documents(statistics.filter("doc_id >= 300"), model).collect()}
    assert sum((s >= 0.5) == (i % 3 > 0) for i, s in scores.items()) >= 0.98 * len(scores)
    odd = score_documents(document_statistics(odd_docs), model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    untrained = fit_discriminant(document_statistics(no_docs).withColumn("label", F.lit(1)), "label")
    assert {r.score for r in score_documents(document_statistics(odd_docs), untrained).collect()} == {0.5}


def tiny_model():
    rng = np.random.default_rng(3)
    emit = rng.random((N_SYMBOLS, 2))
    return Model(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), emit / emit.sum(0))


def test_forward_recursion_sums_over_all_state_sequences():
    model, texts = tiny_model(), [[4, 9, 0], [0], [7, 7, 2, 9, 0]]
    starts = np.cumsum([0] + [len(t) for t in texts])
    got = log_likelihoods(model, np.concatenate(texts), starts)
    for text, log in zip(texts, got):
        total = 0.0
        for path in np.ndindex(*[2] * len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for t in range(1, len(text)):
                p *= model.move[path[t - 1], path[t]] * model.emit[text[t], path[t]]
            total += p
        assert math.isclose(log, math.log10(total))
    start, moves, emitted = expected_counts(model, np.concatenate(texts), starts[:-1], np.diff(starts))
    assert math.isclose(start.sum(), 3) and math.isclose(moves.sum(), 6) and math.isclose(emitted.sum(), 9)


def test_scores_of_texts(odd_docs, odd_rows, no_docs):
    got = {r.doc_id: r for r in score_texts(odd_docs, F.col("doc_id") % 5 == 0, rounds=2).collect()}
    texts = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in odd_rows}
    counts = Counter(w for i, ws in texts.items() if i % 5 for w in ws)
    total = sum(counts.values())
    for i, ws in texts.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 0, len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    assert score_texts(no_docs, F.lit(False), rounds=1).count() == 0


def test_overlaps_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(4)
    items = [invented_text(rng, n) for n in (40, 12, 10, 9, 3, 1)] + [None, "", "?!"]
    items.append(items[0])
    words = items[0].split()
    texts = [f"{invented_text(rng, 30)} {' '.join(words[5:30])} {invented_text(rng, 9)}", ", ".join(words[3:12]).upper(), items[1].upper() + "! " + items[1],
             items[3].replace(" ", "-"), f"{items[4]} {items[5]}", items[2] + " " + " ".join(words[20:]), None, "", invented_text(rng, 300)]
    docs = spark.createDataFrame([(i, t, "a", "k", 1) for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    for r in find_overlaps(docs, bench).collect():
        own, hit, found = split(texts[r.doc_id]), set(), set()
        for i, item in enumerate(map(split, items)):
            size = min(10, len(item))
            windows = {tuple(item[a:a + size]) for a in range(len(item) - size + 1)} if item else set()
            for a in range(len(own) - size + 1):
                if tuple(own[a:a + size]) in windows:
                    hit |= set(range(a, a + size))
                    found.add(str(i))
        assert (r.n_words, r.n_hit, r.items) == (len(own), len(hit), sorted(found)), r.doc_id
    assert {r.doc_id for r in clean_documents(docs, bench).collect()} == {1, 6, 7, 8}
    assert find_overlaps(odd_docs, bench.limit(0)).filter("n_hit > 0").count() == 0 and find_overlaps(no_docs, bench).count() == 0


@pytest.mark.parametrize("text,want", [
    ("a.b@mail.example.com, x@y, @z.com", [(0, 0, 20)]),
    ("10.0.0.255 and 10.0.0.256", [(0, 1, 10)]),
    ("4539 1488 0343 6467 / 4539 1488 0343 6468", [(0, 2, 19)]),
    ("+1 (017) 555-7713 +12", [(0, 3, 17)]),
    ("0" * 5000 + ".1.1.1", [(0, 1, 5006)]), ("9" * 5000 + ".1.1.1", []),
    ("a@b@c.de", [(2, 0, 8)]), ("", [])])
def test_patterns(text, want):
    # Addresses and numbers made up for the test.
    assert pattern_spans(text) == want


def test_linear_patterns_equal_plain_ones():
    rng = random.Random(5)
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choices("a1.@- +9", k=30))
        want = [(m.start(), 0, m.end()) for m in plain[0].finditer(text)]
        want += [(m.start(), 1, m.end()) for m in plain[1].finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in pattern_spans(text) if s[1] < 2] == sorted(want), text


def test_tagger_adds_what_the_patterns_miss(spark, odd_docs, no_docs):
    # A made-up card number with a wrong check digit, and a made-up phone number without a country code.
    wrong = "4539148803436468"
    assert not passes_luhn(wrong)
    texts = [f"erblein thonin {wrong} thanea inoner", "der inat (017) 555-7713 onnt than", "nothing here at all", f"x {'y' * 5000} a.b12@mail.example.com"]
    docs = spark.createDataFrame([(i, t, "a", "k", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert got[0].spans == "card:15:31" and got[0].pattern_spans == "" and got[0].n_card == 0
    assert got[1].spans.startswith("phone:") and got[2].spans == "" and got[3].n_email == 1
    assert find_personal_data(odd_docs).filter("spans != ''").count() == 0 and find_personal_data(no_docs).count() == 0
