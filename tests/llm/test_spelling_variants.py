"""Spelling variants of made-up words, against all pairs compared one by one."""

import random

from pyspark.sql import functions as F

from tillbook.llm import spelling_variants as module
from tillbook.llm.spelling_variants import letter_runs, near_words, spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def made_up_words(seed, count=300, letters="abcé", least=3, most=9):
    pick = random.Random(seed)
    return list(dict.fromkeys("".join(pick.choice(letters) for _ in range(pick.randint(least, most))) for _ in range(count)))


def test_near_words_equal_all_pairs_compared():
    for seed, most in ((1, 5), (2, 9), (3, 3)):
        words = made_up_words(seed, least=1, most=most)
        found = {(words[a], words[b]) for a, b in zip(*near_words(words))}
        assert found == {(a, b) for a in words for b in words if one_apart(a, b)}
    assert [len(x) for x in near_words(["alone"])] == [0, 0]


def expected(counts, ratio):
    out = {}
    for word, n in counts.items():
        near = [other for other in counts if one_apart(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form = best if best and counts[best] >= ratio * n else None
        out[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in out.values():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {(word, *row) for word, row in out.items()}


def test_variants_equal_brute_force_also_in_groups_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 16)
    pick = random.Random(9)
    words = made_up_words(4) + ["same" + tail for tail in made_up_words(5, 150, "xyz", 3, 5)]
    counts = {word: int(1.9 ** pick.randint(0, 12)) for word in words}
    rows = [(word, "x") for word, n in counts.items() for _ in range(n)] + [(None, "x")] * 5
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "word string, near string").repartition(5)
    found = spelling_variants(table, min_letters=4, min_count=2, ratio=3)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    kept = {word: n for word, n in counts.items() if len(word) >= 4 and n >= 2}
    want = expected(kept, 3)
    assert {tuple(row) for row in found.collect()} == want and found.count() == len(want)
    assert any(row[2] != row[1] and row[2] != row[0] for row in want)  # some forms have a form
    assert spelling_variants(table.limit(0)).count() == 0


def test_runs_of_letters(spark):
    texts = ["Straße, CAFÉ ab1cd naïve-x", "", None, "×÷ " + "Q" * 3000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(letter_runs(F.col("text"), 3).alias("runs")).collect()
    assert [r.runs for r in rows] == [["straße", "cafÉ", "naïve"], [], None, ["q" * 3000]]
