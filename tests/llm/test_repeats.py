"""Frequent phrases, collocations and periodic runs against brute force."""
import random
import re
from collections import Counter, defaultdict

import numpy as np

from nordscreen.llm.periods import find_runs, lyndon_groups, periodic_runs
from nordscreen.llm.phrases import collocations, frequent_phrases

DOCS = "doc_id long, text string, lang string, grp string"


def phrase_counts(rows, longest):
    counts, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").lower()):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return counts, totals


def phrase_rows():
    """Made-up texts of few words, a passage that comes often and a language that holds most rows."""
    rng = random.Random(1)
    passage = "The rare passage. Comes again, word for word"
    texts = [" ".join(rng.choices("ab cd ef gh. ij, Kl mn! op".split(" "), k=rng.randrange(0, 60))) for _ in range(300)]
    texts = [f"{t} {passage}" if i % 9 == 0 else t for i, t in enumerate(texts)] + [None, "", " \t\n", "x" * 30_000, "a a a a a a a", "é à é à"]
    return [(i, t, rng.choice(["en", "en", "en", "de", None, "und"]), "clash") for i, t in enumerate(texts)]


def test_frequent_phrases_equal_plain_counting(spark):
    rows = phrase_rows()
    counts, totals = phrase_counts(rows, 4)
    want = {(g, " ".join(p)): n for (g, p), n in counts.items() if n >= 12} | {(g, ""): n for g, n in totals.items()}
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for shards in (1, 4):
        got = frequent_phrases(docs, 12, longest=4, shards=shards).collect()
        assert {(r.grp, r.phrase): r["count"] for r in got} == want and len(got) == len(want)
    assert frequent_phrases(docs.limit(0), 1).count() == 0


def test_counts_are_whole_where_phrases_share_slots(spark):
    rows = phrase_rows()
    counts, totals = phrase_counts(rows, 5)
    want = {(g, " ".join(p)): n for (g, p), n in counts.items() if n >= 12} | {(g, ""): n for g, n in totals.items()}
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for slots in (16, 256):
        got = frequent_phrases(docs, 12, shards=4, slots=slots).collect()
        assert {(r.grp, r.phrase): r["count"] for r in got} == want and len(got) == len(want)


def test_words_that_name_groups_are_counted_apart(spark):
    rows = [(1, "en en x " * 5, "de", ""), (2, "de de y " * 7, "en", "")]
    counts, totals = phrase_counts(rows, 3)
    want = {(g, " ".join(p)): n for (g, p), n in counts.items() if n >= 4} | {(g, ""): n for g, n in totals.items()}
    got = frequent_phrases(spark.createDataFrame(rows, DOCS).coalesce(1), 4, longest=3, shards=1).collect()
    assert {(r.grp, r.phrase): r["count"] for r in got} == want and len(got) == len(want)


def test_collocations_equal_plain_scoring(spark):
    rows = phrase_rows()
    counts, totals = phrase_counts(rows, 5)
    for percent in (100, 60):
        frequent = {k: n for k, n in counts.items() if n >= 8}
        absorbed = {(g, p[i:j]) for (g, p), n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * n >= percent * frequent[g, p[i:j]]}
        scored = defaultdict(list)
        for (g, p), a in frequent.items():
            if len(p) > 1 and (g, p) not in absorbed:
                score, k = min((1000 * a * totals[g] // (counts[g, p[:k]] * counts[g, p[k:]]), k) for k in range(1, len(p)))
                scored[g].append((-score, -a, " ".join(p).encode(), counts[g, p[:k]], counts[g, p[k:]]))
        want = {(g, i + 1, p.decode(), -a, left, right, totals[g], -score)
                for g, found in scored.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:7])}
        got = collocations(frequent_phrases(spark.createDataFrame(rows, DOCS), 8), 7, percent).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_scores_beyond_64_bits(spark):
    rows = [("en", "", 4 * 10 ** 15), ("en", "a", 3 * 10 ** 12), ("en", "b", 10 ** 12 + 1), ("en", "a b", 10 ** 12)]
    (got,) = collocations(spark.createDataFrame(rows, "grp string, phrase string, count long"), 5).collect()
    assert got.score == 1000 * 10 ** 12 * 4 * 10 ** 15 // (3 * 10 ** 12 * (10 ** 12 + 1))


def test_groups_hold_equal_lyndon_words():
    rng = random.Random(2)
    for _ in range(300):
        text = [rng.randrange(3) for _ in range(rng.randrange(12))]
        letters = np.unique(text, return_inverse=True)[1].tolist()
        group, length = lyndon_groups(letters)
        for i in range(len(text)):
            lyndon = [j - i for j in range(i + 1, len(text) + 1) if all(text[i:j] < text[k:j] for k in range(i + 1, j))]
            assert length[i] == max(lyndon)
            assert all((group[i] == group[j]) == (text[i:i + length[i]] == text[j:j + length[j]]) for j in range(len(text)))


def plain_runs(words, least, exponent):
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                size = end - start
                inner = words[start:end]
                if size >= max(least, exponent * period) and not any(inner[:-q] == inner[q:] for q in range(1, period)):
                    found.append((start, size, period))
                start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_and_collapsed_texts_equal_plain_search(spark, odd_docs, no_docs):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "a " * 5000, "A a " * 12, "x" * 50_000]
    for _ in range(150):
        words = [rng.choice("abcd"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(80))]
        a, period = rng.randrange(len(words) + 1), rng.randrange(1, 12)
        texts.append(" ".join(w if i < a else words[a + (i - a) % period] for i, w in enumerate(words)) + rng.choice(["", " z", "\n"]))
    for least, exponent in ((24, 3), (7, 3), (20, 4)):
        docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "key long, text string").repartition(2)
        want = Counter()
        for i, words in enumerate((t or "").split() for t in texts):
            runs = plain_runs(words, least, exponent)
            repeats = {w for start, size, period in runs for w in range(start + period, start + size)}
            want[i // 2, tuple(runs), " ".join(w for j, w in enumerate(words) if j not in repeats)] += 1
        got = periodic_runs(docs, least, exponent, key="key").collect()
        assert Counter((r.key, tuple(map(tuple, r.runs)), r.collapsed) for r in got) == want
    assert periodic_runs(odd_docs).count() == odd_docs.count() and periodic_runs(no_docs).count() == 0


def test_runs_of_one_long_text():
    words = np.array([i % 700 for i in range(50_000)] + [*range(1000, 1600)])
    assert find_runs(words, 24, 3) == {(0, 50_000, 700)}
