"""The audit of sources against a plain version, and perfect hashes against dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from moderato.llm import source_divergence
from moderato.llm.perfect_hash import PerfectHash, find_words, word_windows
from moderato.llm.source_divergence import audit_sources

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_audit(rows, min_docs: int, top: int = 50) -> list[tuple]:
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = TERM.findall((text or "").translate(LOWER))
        seen[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    out = []
    for lang, source in counts:
        terms = [w for w, n in seen[lang].items() if n >= min_docs]
        sources = [s for own, s in counts if own == lang]

        def shares(count):
            total = sum(count[w] for w in terms) + 5 * len(terms)
            return {w: 1 + 10 ** 9 * (count[w] + 5) // total for w in terms}

        own, every = shares(counts[lang, source]), shares(sum((counts[lang, s] for s in sources), Counter()))
        pairs = [(-sum(abs(own[w] - other[w]) for w in terms), s.encode())
                 for s in sources if s != source for other in [shares(counts[lang, s])]]
        telling = [(every[w] - own[w], w.encode()) for w in terms if counts[lang, source][w] and own[w] > every[w]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
            out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["Été", "ÉTÉ", "straße", "x", "Word", "wörd", "Ω", " ", *(f"{a}{b}" for a in "bcdfgh" for b in "aeiou")]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", None, "\0"]),
             rng.choice([" ", "1", "\n"]).join(rng.choices(words, k=rng.randrange(40)))) for _ in range(200)]
    return [*rows, *rows[:3], ("en", "empty", None), ("xx", "p", "rare"), ("xx", "q", ""), ("one", "alone", "rare")]


def test_audit_equals_the_plain_version(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, site string, text string, block long").repartition(5)
    expected = plain_audit(rows, 4, 7)
    audit = lambda: sorted(map(tuple, audit_sources(docs, "lang", "site", "text", 4, 7).collect()))
    assert audit() == expected
    # Several shards, passes, hand-overs within a task and blocks of sources change nothing.
    for name, value in (("SHARD_TERMS", 5), ("PASS_BYTES", 2000), ("SOURCES_PER_UNIT", 2), ("_DENSE_SLOTS", 600),
                        ("_COUNTED_TERMS", 20)):
        monkeypatch.setattr(source_divergence, name, value)
    assert audit() == expected
    assert audit_sources(docs.limit(0), "lang", "site").count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total, terms = 7 * 10 ** 14 + 1, 9 * 10 ** 14 + 7, 10 ** 6
    assert source_divergence._divided(np.array([counts]), np.array([total]), terms)[0] \
        == 1 + 10 ** 9 * (counts + 5) // (total + 5 * terms)


def test_perfect_hash_gives_each_key_its_own_slot():
    rng = random.Random(2)
    keys = sorted({"".join(rng.choices("abcdé", k=rng.randrange(1, 9))).encode() for _ in range(3000)})
    table = PerfectHash(keys[::2])
    assert sorted(table.keys) == keys[::2]
    words = find_words(np.frombuffer(b" ".join(keys).upper(), np.uint8))
    slots = table.slots(words)
    assert all(slots[1::2] == -1) and [table.keys[s] for s in slots[::2]] == keys[::2]
    assert (PerfectHash([]).slots(words) == -1).all()


def test_keys_with_equal_hashes_are_told_apart():
    a, b = b"a", b"b"
    for _ in range(12):  # strings that every polynomial hash of machine words confuses
        a, b = a + b, b + a
    words = find_words(np.frombuffer(b" ".join([a, b, b"c"]), np.uint8))
    assert words.hashes[0] == words.hashes[1]
    for keys in ([a, b], [a], [b]):
        table = PerfectHash(keys)
        assert [table.keys[s] if s >= 0 else None for s in table.slots(words)] == [k if k in keys else None for k in (a, b, b"c")]


def test_windows_keep_words_whole():
    texts = [b"x" * 3_000_000 + b" y", None, b"", b"a b" * 500_000]
    found = Counter()
    for words, text in word_windows(texts):
        found.update(zip(text.tolist(), words.sizes.tolist()))
    assert found == {(0, 3_000_000): 1, (0, 1): 1, (3, 1): 2, (3, 2): 499_999}


def test_sources_of_a_language_are_looked_up_together():
    calls = []

    class Counted(PerfectHash):
        def slots(self, words):
            calls.append(len(words.starts))
            return super().slots(words)

    sources = [f"s{i}" for i in range(50)]
    found = source_divergence.found_slots(["en"] * 50, sources, [b"One two three"] * 50,
                                          {"en": (1, {0: Counted([b"one", b"two"])})})
    assert sorted((source, sorted(slots.tolist())) for _, source, _, slots in found) == sorted(
        (s, [0, 1]) for s in sources)
    assert calls == [150]
