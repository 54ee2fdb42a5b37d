"""Corpus jobs on odd input, and against plain versions of the same rules. Dialogues and junk are made up."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moderato.llm import language_spans, perspectives, quality_votes, shingle_join, vector_dedup, warc_bundles

SOUNDS = {"aa": ["ka", "to", "mi"], "bb": ["str", "elg", "und"], "cc": ["oui", "eau", "zè"]}


def words(rng: random.Random, lang: str, n: int) -> list[str]:
    return ["".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(n)]


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, lang, 30)), lang) for i in range(40) for lang in SOUNDS]
    return language_spans.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_spans_are_the_best_of_all_sequences(languages):
    rng = random.Random(9)
    labeller = language_spans.SpanLabeller(languages, penalty=3.0)
    for _ in range(40):
        text = [w for lang in rng.choices(list(SOUNDS), k=3) for w in words(rng, lang, 2)]
        scores = languages.word_scores(text)

        def value(labels) -> float:
            return sum(scores[i, label] for i, label in enumerate(labels)) \
                - 3 * sum(a != b for a, b in zip(labels, labels[1:]))

        best = max(map(value, itertools.product(range(3), repeat=len(text))))
        _, labels = labeller.label([" ".join(text)])
        assert value(labels.tolist()) == pytest.approx(best, abs=1e-3)


def test_texts_without_letters_or_languages(spark, languages):
    rows = [(1, "½ ² ③"), (2, "m² katomi"), (3, "٣ 12"), (4, ""), (5, None), (5, None)]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_spans.label_languages(docs, languages).collect()}
    assert found[2][0] in SOUNDS and all(found[i] == ("und", 0.0) for i in (1, 3, 4, 5))
    nothing = language_spans.fit_languages(docs)  # no row names its language
    assert {(r.lang_pred, r.score) for r in language_spans.label_languages(docs, nothing).collect()} == {("und", 0.0)}
    assert [r.doc_id for r in language_spans.keep_identified(docs, nothing).collect()] == [2]


def test_long_dialogues_are_cut_by_length(spark):
    rows = [(1, 250 + i, "ab"[i % 2], str(i)) for i in range(12)] + [(2, i * 10 ** 9, "ab"[i % 2], str(i)) for i in range(600)]
    rows += [(3, None, "a", str(i)) for i in range(300)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found: dict = {}
    for r in perspectives.rotate_perspectives(turns).orderBy("part").collect():
        found.setdefault((r.conv_id, r.participant), []).append(r)
    assert {k: [r.n_turns for r in v] for k, v in found.items()} == {
        (1, "a"): [12], (1, "b"): [12], (2, "a"): [256, 256, 88], (2, "b"): [256, 256, 88], (3, "a"): [256, 44]}
    said = [part.partition("\n")[2] for r in found[2, "a"] for part in r.text.split("<|im_end|>\n")[:-1]]
    assert said == [str(i) for i in range(600)]


def test_speakers_keep_names_of_their_own(spark):
    names = ["bob lee", "bob_lee", "x\ny", "x\\ny", "a<|im_end|>"]
    turns = spark.createDataFrame([(1, i, n, "hi") for i, n in enumerate([*names, "me"])],
                                  "conv_id long, turn long, role string, text string")
    text = perspectives.rotate_perspectives(turns).where("participant = 'me'").first().text
    headings = [line for line in text.split("\n") if line.startswith("<|im_start|>user")]
    assert len(set(headings)) == len(names)
    assert text.count("<|im_end|>") == len(names) + 1


def test_all_columns_survive_deduplication(spark):
    rows = [(1, "one two three four five six", "a", 1, 2), (2, "one two three four five six", "b", 3, 4), (3, None, "c", 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, _repeat int, k int")
    kept = shingle_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_votes_equal_a_plain_search_for_neighbours(spark):
    """Junk that differs from good text in its words alone is told apart."""
    rng = random.Random(4)
    good, junk = "river stone garden window letter morning".split(), "casino jackpot viagra lottery bonus winner".split()
    rows = [(i, " ".join(rng.choices((junk, good)[i % 2], k=40)).capitalize() + ".") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, quality int")
    model = quality_votes.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_votes.score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 2 == 1) for i in range(150, 300))
    for doc_id, text in rows[150:170]:
        own = model.latent(quality_votes.term_vectors([text.encode()]))[0]
        near = sorted(((float(own @ v), label) for v, label in zip(model.vectors, model.labels)), reverse=True)
        near = [(max(c, 1e-4) ** 64, label) for c, label in near[:quality_votes.NEIGHBOURS]]
        assert scores[doc_id] == pytest.approx(sum(w * y for w, y in near) / sum(w for w, _ in near), abs=1e-3)


def test_archived_pages_equal_a_plain_comparison(spark, sf01):
    pages = dict(spark.read.parquet(f"{sf01}/pages.parquet").select("page_id", "html").collect())
    first: dict = {}
    for page_id in sorted(pages):
        first.setdefault((pages[page_id] or "").encode(), page_id)
    rows = warc_bundles.archive_pages(spark, sf01).collect()
    assert len(rows) == len(pages)
    for r in rows:
        payload = (pages[r.page_id] or "").encode()
        refers_to = first[payload] if len(payload) >= 100 and first[payload] != r.page_id else None
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if refers_to else "response", refers_to)


def test_vectors_near_the_threshold_are_all_found(spark, monkeypatch):
    """Clustered vectors in many small cells, some pairs just above the threshold and some just below."""
    monkeypatch.setattr(vector_dedup, "VECTORS_PER_CELL", 20)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 16)) * 0.5 + rng.normal(size=(8, 16))[rng.integers(8, size=400)]
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = rng.normal(size=base.shape)
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = np.where(np.arange(400) % 2, 0.9502, 0.9498)[:, None]
    vectors = np.concatenate([base, cosine * base + np.sqrt(1 - cosine ** 2) * side])
    n = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.n_links for r in vector_dedup.similar_vectors(table).collect()} == dict(enumerate(n.tolist()))
    assert n.sum() >= 400


def test_pipeline_packs_what_its_steps_keep(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = docs
    for _, step in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, step(spark, kept, tables)
        assert kept.schema.names == docs.schema.names
        assert kept.exceptAll(before).count() == 0
    packed = corpus_pipeline.run(spark, tables)
    assert sorted(r[0] for r in packed.select("doc_id").distinct().collect()) == sorted(r.doc_id for r in kept.collect())
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
