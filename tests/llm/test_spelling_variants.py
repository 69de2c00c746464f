"""Spelling variants, against a comparison of all words with each other."""

import random
from collections import Counter

from airshed.llm import spelling_variants


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts, ratio):
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit_apart(word, other))
        form = near[0] if near and -near[0][0] >= ratio * n else None
        rows[word] = (form and form[1], n, len(near), form and -form[0])

    def root(word):
        return root(rows[word][0]) if rows[word][0] else word

    return sorted((word, form, root(word), n, n_near, form_n) for word, (form, n, n_near, form_n) in rows.items())


def made_up_counts():
    """Words over few letters, so that many are near each other, with counts of all sizes."""
    rng = random.Random(3)
    words = {"".join(rng.choice("aabÿ") for _ in range(rng.randint(1, 9))) for _ in range(400)}
    words |= {"x" * 3000, "x" * 3001, "x" * 2999 + "y", "straße", "strasse", "ab😀", "ab"}
    return {word: rng.choice([1, 2, 3, 20, 30, 200, 3000, 30000]) for word in sorted(words)}


def test_variants_equal_a_comparison_of_all_words(spark):
    counts = made_up_counts()
    df = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")], "word string, n long, near string").repartition(4)
    got = spelling_variants.spelling_variants(df, ratio=10).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == plain_variants(counts, 10)


def test_filters_sent_in_parts_find_the_same_pairs(spark):
    words = spark.createDataFrame(list(made_up_counts().items()), "word string, n long")
    whole, parts = (sorted(map(tuple, spelling_variants.near_pairs(words, size).collect())) for size in (2**20, 500))
    assert whole == parts and len(set(whole)) == len(whole)


def test_words_of_texts_are_counted_whole(spark):
    texts = ["Größere GRÖSSERE größere-Größere", None, "", "7 größere", "Éclair's éclairs"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = spelling_variants.letter_runs(docs)
    expected = Counter({"größere": 4, "grÖssere": 1, "Éclair": 1, "s": 1, "éclairs": 1})
    assert Counter(r.word for r in runs.collect()) == expected
    assert spelling_variants.vocabulary(runs, 7, 2).collect() == [("größere", 4)]
    assert spelling_variants.spelling_variants(spelling_variants.vocabulary(runs.limit(0))).collect() == []
