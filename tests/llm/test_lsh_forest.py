"""Candidates of the near-duplicate join: prefixes adapt to each text, and few links are missed."""

from __future__ import annotations

import random

import numpy as np

from moderato.llm import shingle_join


def _missed(chosen: np.ndarray) -> np.ndarray:
    lengths = np.array(shingle_join.prefix_lengths())
    return np.prod(1 - shingle_join.SIMILARITY ** lengths[chosen], axis=1)


def test_prefixes_are_longer_in_crowded_branches():
    """Every text reaches the wanted recall; one that is crowded in some tries uses the others more."""
    trees, n = shingle_join._TREES, len(shingle_join.prefix_lengths())
    sizes = np.ones((4, trees, n))
    sizes[1, :5] = [900, 500, 100][:n]
    sizes[2] = np.random.default_rng(3).integers(1, 99, (trees, n))
    sizes[2] = -np.sort(-sizes[2], axis=1)
    sizes[3] = 5000  # copies of each other share all prefixes
    chosen = shingle_join.choose_lengths(sizes)
    assert (_missed(chosen) <= 1 - shingle_join.RECALL).all()
    assert (chosen[1, :5] == n - 1).all() and (chosen[1, 5:] < n - 1).any()
    assert len({tuple(row) for row in chosen.tolist()}) > 2
    assert shingle_join.choose_lengths(sizes[:0]).shape == (0, trees)


def test_links_near_the_threshold_are_found(spark):
    """Pairs just above the similarity, some within a crowd that shares half of its text."""
    rng = random.Random(5)
    shared = [f"s{i}" for i in range(110)]
    rows = []
    for pair in range(400):
        own = [f"w{rng.randrange(10 ** 9)}" for _ in range(114 if pair % 2 else 224)]
        words = own + shared if pair % 2 else own
        # 220 or more five-grams each; 24 of them differ at one end: similarity 0.80 to 0.81.
        other = [f"x{rng.randrange(10 ** 9)}" for _ in range(23)] + words[23:]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_links, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert all(links in (0, 1) and component in (i, i - i % 2) for i, (links, component) in found.items())
    assert sum(links for links, _ in found.values()) >= 0.99 * len(rows)


def test_plain_words_have_the_shingles_of_the_text():
    shingler = shingle_join.Shingler()
    for text in ["", " ... ", "One", "One, two;three\nFOUR five - six", "Ünï çodé Ärger, 12 a_b\x85c\tD e"]:
        plain = shingle_join.plain_words(text.encode())
        assert shingler.shingles(plain).tolist() == shingler.shingles(text.encode()).tolist()
        assert shingle_join.plain_words(plain) == plain
