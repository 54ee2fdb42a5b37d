"""Spelling groups of made-up words against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from moderato.llm import spelling_groups
from moderato.llm.spelling_groups import are_near, count_words, group_spellings


def edits(a: str, b: str) -> int:
    """The edit distance of two words, by the textbook's table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_groups(counts: dict[str, int], ratio: int) -> list[tuple]:
    near = {w: [u for u in counts if edits(w, u) == 1] for w in counts}
    form = {w: min(near[w], key=lambda u: (-counts[u], u), default=None) for w in counts}
    form = {w: f if f and counts[f] >= ratio * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), counts[w], len(near[w]), counts.get(form[w], 0)) for w in counts)


def made_up_words() -> dict[str, int]:
    rng = random.Random(8)
    words = {"".join(rng.choices("aabcé", k=rng.randrange(1, 8))) for _ in range(250)}
    words |= {"x" * n for n in (1, 2, 3, 40, 41, 5000, 5001)} | {"chain" + "o" * n for n in range(5)}
    return {w: 10 ** rng.randrange(5) * rng.randrange(1, 3) for w in sorted(words)} \
        | {"chain" + "o" * n: 10 ** n for n in range(5)}


@pytest.mark.parametrize("unit", [1 << 20, 1])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, unit):
    monkeypatch.setattr(spelling_groups, "_UNIT_LETTERS", unit)
    counts = made_up_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    found = group_spellings(words, 10).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == plain_groups(
        {w: n for w, n in counts.items()}, 10)
    assert group_spellings(words.limit(0)).count() == 0


def test_near_means_one_edit():
    rng = random.Random(4)
    words = ["".join(rng.choices("ab", k=rng.randrange(6))) for _ in range(120)]
    assert all(are_near(a, b) == (edits(a, b) == 1) for a in words for b in words)


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling_groups, "_COUNTED_WORDS", 3)
    texts = ["Übermut ÜBERMUT übermut", "ABCDEFG abcdefg1abcdefg", None, "", "short " * 3, "einmalig", "ŁabcdefgŁ" * 2000]
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w)
                       for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    assert dict(map(tuple, count_words(docs).collect())) == {w: n for w, n in expected.items() if n > 1}
