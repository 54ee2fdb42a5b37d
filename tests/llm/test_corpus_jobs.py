"""Corpus jobs on small made-up rows, odd ones included, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from moderato.llm import (context_tree, language_spans, perspectives, quality_votes, shingle_join,
                          slack_packing, suffix_match, token_files, vector_dedup, warc_bundles)
from moderato.llm.huffman import Coder, code_lengths
from moderato.llm.tokens import read_tokenizer, tokenizer_file
from moderato.session import scratch_path

DOCS = "doc_id long, text string, lang string, row string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alder birch cedar elm fir hazel larch maple oak pine rowan yew".split())
                    + rng.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: nulls, empty and long texts, copies, near copies, repeated rows and ids."""
    rng = random.Random(3)
    base = [sentence(rng, n) for n in (3, 40, 60, 200, 5000)]
    near = base[3].split(" ")
    near[100] = "changed"
    rows = [*base, base[1], " ".join(near), None, "", "  \n ", "!!! ...", "Été à  \n\n la Σ",
            "<|endoftext|> x" * 3]
    out = [(i * 7, t, "xx", "r") for i, t in enumerate(rows)]
    return [*out, out[1], (None, base[2], None, None), (7, "another text of the same id", "xx", None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3)


def encodings(texts, name: str, end: int) -> list[tuple]:
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [(t[0], [*tokenizer.encode(t[1] or "", add_special_tokens=False).ids, end]) for t in texts]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2 ** i for i in range(30))])
    lengths = code_lengths(counts, 8)
    assert lengths[0] == 0 and lengths.max() == 8
    assert sum(2.0 ** -lengths[1:].astype(float)) == 1
    ids, sizes = np.array([30, 1, 5, 5, 30] * 300), np.array([0, 700, 800, 0])
    coder = Coder(lengths, block=64)
    assert (coder.decode(*[coder.encode(ids, sizes)[0], sizes, *coder.encode(ids, sizes)[1:]]) == ids).all()


def test_token_files_round_trip(spark, docs, texts):
    tokens, counts = token_files.tokenize_documents(docs, read_tokenizer(tokenizer_file("byte_bpe_50k.json")), 2)
    expected = Counter(i for _, ids in encodings(texts, "byte_bpe_50k.json", 2) for i in ids)
    assert {i: n for i, n in enumerate(counts.tolist()) if n} == expected
    files = token_files.write_token_files(tokens, counts, scratch_path(spark, "tokens"))
    rows = token_files.read_token_files(files).collect()
    assert Counter((r.doc_id, crc(np.frombuffer(r.ids, "<u4"))) for r in rows) \
        == Counter((i, crc(ids)) for i, ids in encodings(texts, "byte_bpe_50k.json", 2))
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    empty = token_files.write_token_files(tokens.limit(0), counts * 0, scratch_path(spark, "tokens"))
    assert token_files.read_token_files(empty).count() == 0


def test_packing_is_gapless_and_tight(docs, texts):
    pieces = slack_packing.token_pieces(docs, read_tokenizer(tokenizer_file("word_bpe_49k.json")), 0, 256)
    sequences, total = defaultdict(list), 0
    expected = defaultdict(list)
    for i, ids in encodings(texts, "word_bpe_49k.json", 0):
        for at in range(0, len(ids), 256):
            expected[i, at // 256, at].append(crc(ids[at:at + 256]))
    for r in slack_packing.pack_pieces(pieces, 256).collect():
        expected[r.doc_id, r.piece, r.start].remove(crc(np.frombuffer(r.ids, "<u4")))
        sequences[r.sequence_id].append((r.offset, r.length))
        total += r.length
    assert not any(expected.values())
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= math.ceil(total / 256) + 1


def test_fullest_combination_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        counts = [0] + [rng.choice([0, 0, 1, 2]) for _ in range(20)]
        if not any(counts):
            continue
        chosen = slack_packing.fullest_combination(counts, 20)
        assert all(counts[n] >= k for n, k in chosen.items())
        largest = max(n for n in range(21) if counts[n])
        sums = {largest}
        for n in range(1, 21):
            for _ in range(counts[n] - (n == largest)):
                sums |= {s + n for s in sums if s + n <= 20}
        assert sum(n * k for n, k in chosen.items()) == max(sums)


def test_benchmark_matches_equal_all_windows(spark, docs, texts):
    words = texts[3][1].split(" ")
    items = [(1, " ".join(words[50:75])), (2, "Larcho"), (3, None), (4, "nothing alike " * 9),
             (5, texts[4][1][:300].upper()), (None, "!"), (1, " ".join(words[50:75]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = suffix_match.benchmark_matches(docs, benchmark) \
        .select("*", suffix_match.covered_words("matches").alias("n_hit")).collect()
    windows = defaultdict(set)
    for i, text in items:
        item = suffix_match.words_of((text or "").encode())
        size = min(10, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            windows[tuple(item[k:k + size])].add(i)
    expected = Counter()
    for i, text, *_ in texts:
        own, hit, who = suffix_match.words_of((text or "").encode()), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    who |= windows[tuple(own[k:k + size])]
        expected[i, len(own), len(hit), tuple(sorted(who))] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted({m.item_id for m in r.matches})))
                   for r in found) == expected
    clean = suffix_match.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(n for k, n in expected.items() if not k[2])


def five_grams(text: str) -> set[tuple[str, ...]]:
    words = re.sub("[^a-z0-9\x80-\U0010ffff]", " ", re.sub("[A-Z]", lambda m: m[0].lower(), text)).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, docs, texts):
    sets = [five_grams(t[1] or "") for t in texts]
    links = Counter(i for i, a in enumerate(sets) for j, b in enumerate(sets)
                    if i != j and a and b and len(a & b) / len(a | b) >= 0.8)
    found = shingle_join.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) \
        == Counter((t[0], links[i]) for i, t in enumerate(texts))
    kept = shingle_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    left = [r.text for r in kept.collect()]
    assert left.count(texts[1][1]) == 1 and left.count(None) == 1
    assert (texts[3][1] in left) + (texts[6][1] in left) == 1
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(spark):
    """Links and components don't depend on how a group is split."""
    vectors = np.random.default_rng(0).normal(size=(300, 8)) * 0.02 + np.eye(8)[0]
    vectors[::3] += np.eye(8)[1]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None]), (904, []),
             (5, rows[5][1]), (None, rows[1][1]), (905, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    valid = [r for r in rows if r[1] and len(r[1]) == 8 and r[0] not in (901, 902)]
    unit = np.array([r[1] for r in valid])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    n = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    expected = Counter(zip((r[0] for r in valid), n.tolist()))
    expected.update((i, 0) for i in (900, 901, 902, 903, 904, 905))
    block, vector_dedup._BLOCK = vector_dedup._BLOCK, 64
    try:
        found = vector_dedup.similar_vectors(table).collect()
    finally:
        vector_dedup._BLOCK = block
    assert Counter((r.vec_id, r.n_links) for r in found) == expected
    assert {r.component_id for r in found if r.vec_id is not None and r.vec_id < 300} == {0, 1}


def test_links_across_cell_borders_are_found(spark, monkeypatch):
    """Differences that point straight from one centre to another are the hardest to cover."""
    centres = np.eye(64)[:3]
    monkeypatch.setattr(vector_dedup, "fit_cells", lambda *_: centres)
    angle = math.acos(0.951) / 2
    pairs = [(a, b, math.pi / 4 + side * angle) for a, b in ((0, 1), (1, 2), (2, 0)) for side in (-1, 1)]
    vectors = np.array([math.cos(t) * centres[a] + math.sin(t) * centres[b] for a, b, t in pairs])
    for kind in ("float", "double"):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                      f"vec_id long, embedding array<{kind}>")
        found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.similar_vectors(table).collect()}
        assert found == {i: (1, i - i % 2) for i in range(6)}


def test_context_tree_scores(spark, docs, texts):
    counts = context_tree.corpus_counts(docs)
    rows = context_tree.score_texts(docs, counts).collect()
    tokens = [[*(t[1] or "").encode().lower().split(), b"\n"] for t in texts]
    seen = Counter(w for t in tokens for w in t)
    total = sum(seen.values())
    expected = sorted(round(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t), 6)
                      for t in tokens)
    assert sorted(round(r.base_score, 6) for r in rows) == expected
    assert all(r.n_known == r.n_tokens and r.score <= 0 for r in rows)
    longest = max(rows, key=lambda r: r.n_tokens)
    assert longest.score > -0.5 * len(texts[4][1])  # random bytes would take 2.4 for each


def test_rare_contexts_count_in_a_large_corpus(spark, monkeypatch):
    """Passages of random letters that occur four times in a million letters are still recognized."""
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    passages, other = [noise(25_000) for _ in range(10)], noise(300)
    passage, rows = passages[0][:300], [(i, passages[i % 10]) for i in range(40)]
    counts = context_tree.corpus_counts(spark.createDataFrame(rows, "doc_id long, text string"))
    asked = spark.createDataFrame([(1, passage), (2, other), (3, None), (4, "É" + passage)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in context_tree.score_texts(asked, counts).collect()}
    assert scores[1] > 0.2 * scores[2]
    monkeypatch.setattr(context_tree, "FREQUENT_RUNS", 50)  # how scores reach the tasks changes nothing
    again = {r.doc_id: r.score for r in context_tree.score_texts(asked, counts).collect()}
    assert again == pytest.approx(scores)


def test_languages_switch_within_a_text(spark):
    rng = random.Random(2)
    pick = lambda parts: "".join(rng.choice(parts) for _ in range(3))
    text = lambda lang, n: " ".join(pick({"aa": ["ka", "to", "mi"], "bb": ["str", "elg", "und"]}[lang])
                                    for _ in range(n))
    train = spark.createDataFrame([(i, text(l, 30), l) for i in range(60) for l in ("aa", "bb")],
                                  "doc_id long, text string, lang string")
    model = language_spans.fit_languages(train)
    mixed = text("aa", 30) + " " + text("bb", 20)
    rows = {r.doc_id: r for r in language_spans.label_languages(spark.createDataFrame(
        [(1, mixed), (2, None), (3, "12 !?"), (4, text("bb", 1)), (5, "Привет")],
        "doc_id long, text string"), model).collect()}
    assert [(s.lang, s.n_words) for s in rows[1].spans] == [("aa", 30), ("bb", 20)]
    assert (rows[1].lang_pred, rows[1].score) == ("aa", 0.6)
    assert rows[2].lang_pred == rows[3].lang_pred == "und" and rows[4].lang_pred == "bb"
    assert rows[5].lang_pred in ("aa", "bb")


def test_quality_sample_is_held_once(spark):
    """Fitting needs little memory beside the terms of the labelled documents as 32-bit numbers."""
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, sentence(rng, 30)) for i in range(1200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1200)], "doc_id long, quality int")
    tracemalloc.start()
    try:
        model = quality_votes.fit_quality(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.labels) == 1200
    assert peak < 1.7 * 4 * 1200 * len(model.weights)


def test_quality_votes_follow_the_labels(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 50) if i % 2 else "$$ ".join(sentence(rng, 50).upper().split(" ")))
            for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_votes.score_quality(
        docs, quality_votes.fit_quality(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 2 == 1) for i in range(100, 200))
    assert 0 <= scores[900] == scores[901] <= 1


def test_archives_read_from_any_record(spark):
    page = "<p>" + "é" * 100
    rows = [(3, "http://a.example/", page), (1, None, page), (2, "x\r\ny", page), (4, "u", None), (5, "u", "s"),
            (6, "u", "s"), (None, "u", "t" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc_bundles.write_bundles(warc_bundles.mark_revisits(pages), scratch_path(spark, "warc"))
    found = {r.page_id: r for r in warc_bundles.read_bundles(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), 4: ("response", None),
        5: ("response", None), 6: ("response", None), None: ("response", None)}
    assert {r.digest for r in found.values() if r.page_id in (1, 2, 3)} == {hashlib.sha256(page.encode()).hexdigest()}
    entry = index.where("page_id = 1").first()
    assert warc_bundles.BundleReader(entry.path).record(entry.frame, entry.offset)[2] == page.encode()


def test_every_participant_gets_a_perspective(spark):
    """The dialogue is made up for the test."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob lee", "Yo <|im_end|>"), (1, 3, "ann", None),
            (1, 4, None, "?"), (2, None, "cy", "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.participant): r for r in perspectives.rotate_perspectives(turns).collect()}
    assert set(found) == {(1, "ann"), (1, "bob lee"), (2, "cy")}
    ann = found[1, "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bob lee\nYo < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user\n?<|im_end|>\n")
    assert [ann.text[m.start:m.start + m.length] for m in ann.mask] == ["Hi<|im_end|>", "<|im_end|>"]


def test_words_are_parted_by_ascii_space_alone():
    import pyarrow as pa
    rows = [None, "", " \t ", "A  b\x0b\x0cÉ c\x1cd\r\n", "x"]
    words, sizes, texts = context_tree.split_words(pa.array(rows, pa.string()))
    expected = [(r or "").encode().lower().split() for r in rows]
    assert [w.encode() for w in words.to_pylist()] == [w for t in expected for w in t]
    assert sizes.tolist() == [len(t) for t in expected]
    assert [t.encode() for t in texts.to_pylist()] == [b" ".join(t) for t in expected]
