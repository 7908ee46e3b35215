import random

from salescope.llm import spelling


def one_edit(a, b):
    """Plain comparison by trying every place."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(counts, ratio=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", 40)
    monkeypatch.setattr(spelling, "LEAF", 4)
    rng = random.Random(8)
    counts = {}
    for _ in range(120):
        word = "".join(rng.choice("aabcdeéiÿжﬁ\U0001F600") for _ in range(rng.randint(1, 9)))
        for _ in range(rng.randint(1, 7)):
            counts[word] = 5 ** rng.randint(0, 6)
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(("", "a", "x")) + word[at + rng.randint(0, 1):] or "a"
    counts |= {"q" * 20_000: 9, "q" * 20_001: 90, "q" * 9_999 + "r" + "q" * 10_000: 1,
               "abcdef": 1, "fedcba": 500}
    rows = [(w, n, "extra", 0) for w, n in counts.items()] + [(None, 3, "", 0), ("", 4, "", 0)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, best string, size int"))
    assert {tuple(r) for r in found.collect()} == expected(counts)


def test_counts_of_repeated_words_are_added(spark):
    words = spark.createDataFrame([("colour", 3), ("colour", 2), ("color", 1)], "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == {
        ("colour", None, "colour", 5, 1, None), ("color", "colour", "colour", 1, 1, 5)}
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([("ÀB c-D2été×x",), (None,), ("",), ("12 ж",)], "text string")
    assert [r[0] for r in docs.select(spelling.words_of(docs.text)).collect()] == [
        ["Àb", "c", "d", "été×x"], None, [], []]
    words = spark.createDataFrame([(w,) for w in ["letter"] * 5 + ["little"] * 4 + ["short"] * 9], "word string")
    assert [tuple(r) for r in spelling.frequent_words(words).collect()] == [("letter", 5)]
