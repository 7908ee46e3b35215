import math
import random

import numpy as np
import pytest

from salescope.llm import buckets, embeddings, ngram_join
from salescope.llm.components import connected_components


def grouped(pairs, nodes):
    """Smallest reachable node of every node."""
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {
        **{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "two words", "Two  words", "one"]
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((20, 80, 200)))]
        for _ in range(rng.randrange(1, 8)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    classes = grouped(pairs, range(len(texts)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, weight int")
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (classes[i], sum(i in p for p in pairs)) for i in range(len(texts))}
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_prefix_is_as_long_as_the_recall_allows():
    length = ngram_join.prefix_length(0.999, 0.8, 20, 10)
    found = [1 - (1 - 0.8 ** n) ** 20 for n in (length, length + 1)]
    assert found[0] >= 0.999 > found[1]


def test_lost_links_are_estimated_from_those_seen_rarely():
    rng = np.random.default_rng(4)
    for chance in (0.05, 0.1, 0.2):
        seen = rng.binomial(20, chance, 200_000)
        share = ngram_join.lost_share((seen > 0).sum(), (seen == 1).sum(), (seen == 2).sum())
        assert abs(share - (seen == 0).mean()) < 0.02
    assert ngram_join.lost_share(0, 0, 0) == 0


@pytest.mark.parametrize("changed, turns", [(1, 1), (3, 2)])
def test_prefixes_are_shortened_only_when_links_are_lost(spark, monkeypatch, changed, turns):
    """Pairs of texts of 140 words: one changed word leaves a Jaccard of 0.93, three leave 0.801."""
    rng, texts, calls = random.Random(3), [], []
    for _ in range(4000):
        base = [f"w{rng.randrange(10**6)}" for _ in range(140)]
        copy = list(base)
        for at in (20, 60, 100)[:changed]:
            copy[at] = "changed"
        texts += [" ".join(base), " ".join(copy)]

    def counting(*args):
        calls.append(args)
        return buckets.shared_buckets(*args)

    monkeypatch.setattr(ngram_join, "shared_buckets", counting)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = ngram_join.similar_documents(docs).collect()
    assert len(calls) == turns
    assert len(got) == len(texts)
    assert sum(r.n_links == 1 and r.class_id == r.doc_id // 2 * 2 for r in got) >= len(texts) - 2


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    rows = []
    for group in range(60):
        center = rng.standard_normal(64)
        for _ in range(1 + group % 6):
            rows.append((len(rows), (center + 0.1 * rng.standard_normal(64)).tolist(), group % 3))
    rows += [(900, rows[0][1], rows[0][2]), (901, rows[0][1], None), (902, None, 1), (903, [0.0] * 64, 1),
             (904, [math.nan] * 64, 1), (905, [None] + [1.0] * 63, 1), (906, [math.inf] * 64, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    able = [(i, np.float32(v).astype(float), g) for i, v, g in rows if i < 901]
    pairs = [(a[0], b[0]) for n, a in enumerate(able) for b in able[:n] if a[2] == b[2]
             and a[1] @ b[1] / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.98]
    got = {r.vec_id: r for r in embeddings.near_duplicates(frame).collect()}
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got.values())
    assert 0.97 * 2 * len(pairs) <= found <= 2 * len(pairs)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(901, 907))
    assert got[900].component_id == 0 and not got[900].kept
