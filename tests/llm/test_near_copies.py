import random
import re

import numpy as np
import pytest

from landledger.llm import jaccard_join
from landledger.llm.components import components
from rows import ODD_TEXTS, documents, sentence


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def brute(texts, percent=80):
    """Groups by comparing all pairs: the smallest index that links lead to."""
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def near_copies(seed):
    """Groups of copies with more and more changed words, so that many pairs are close to the threshold."""
    r = random.Random(seed)
    texts = []
    for size in (6, 12, 30, 60, 60, 120):
        base = sentence(r, size)
        for changes in range(14):
            copy = list(base)
            for _ in range(changes // 3):
                copy[r.randrange(len(copy))] = sentence(r, 1)[0]
            texts.append(" ".join(copy[changes % 2:]))
    passage = " ".join(sentence(r, 40))
    texts += [f"{' '.join(sentence(r, n))} {passage}" for n in (3, 5, 8, 20, 40)]
    return texts


@pytest.mark.parametrize("tile", [jaccard_join.TILE_SHINGLES, 300])
def test_groups_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile)  # the small one cuts groups into many tiles
    texts = near_copies(1) + ODD_TEXTS + ["A B c", "a b C", "same text twice over and over"] + ["same text twice over and over"]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(documents(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == brute(texts)


def test_short_texts_link_with_a_longer_copy(spark):
    r = random.Random(4)
    texts = []
    for _ in range(200):
        words = sentence(r, 9)
        texts += [" ".join(words[:8]), " ".join(words)]  # 4 of 5 shingles in common
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(documents(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == brute(texts)


def test_one_of_each_group_stays(spark):
    texts = near_copies(2)
    docs = documents(spark, texts + [None, None, ""])
    kept = jaccard_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in brute(texts + [None, None, ""])})


def test_rows_with_the_same_id_are_told_apart(spark):
    r = random.Random(5)
    first, second, third = (" ".join(sentence(r, 30)) for _ in range(3))
    rows = [(1, first), (2, first + " end"), (2, second), (3, third), (3, third), (3, third + " end"), (4, third), (5, None), (5, ""), (5, first), (None, first)]
    docs = spark.createDataFrame([(k, text, "en") for k, text in rows], "doc_id long, text string, node string")
    kept = jaccard_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == 6 and sum(k == 3 for k, _ in found) == 1
    assert {x for x in found if x[0] != 3} == {(1, first), (2, second), (5, None), (5, ""), (None, first)}


def test_empty_table(spark):
    assert jaccard_join.similar_groups(documents(spark, [])).count() == 0


def test_components_of_long_chains(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, 101), (101, 100), (7, 7), (205, 200), (203, 205)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100, 200: 200, 203: 200, 205: 200}


def test_local_join_skips_no_link():
    r = np.random.default_rng(3)
    base = np.arange(60)
    sets = [np.unique(np.where(r.random(60) < 0.05, r.integers(100, 400, 60), base)) for _ in range(80)]
    sizes = np.array([len(s) for s in sets])
    group = jaccard_join.linked(sets, sizes, sizes * 20 // 100 + 1, np.full(80, -1), 80)
    expected = list(range(80))
    for a in range(80):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 180 * common >= 80 * (sizes[a] + sizes[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if g == high else g for g in expected]
    assert group.tolist() == expected
