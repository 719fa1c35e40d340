"""Token, similarity, toxicity and fingerprint operators against plain computations on small made-up texts."""

import os
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callsift.llm import chunked_bpe
from callsift.llm.bpe import default_vocabulary, encoder
from callsift.llm.fingerprints import fingerprint, lexicon, likeness
from callsift.llm.ngram_jaccard import choose_bands, join_similar
from callsift.llm.token_store import EliasFano, read_token_table, write_token_table
from callsift.llm.toxicity import learn, score_toxicity, scored_by_joins

DOCS = "doc_id long, text string, lang string"
PARTS = ["'", "s", "re", "ll", " ", "  ", "\n", "a", "Word", "é", "1", "²", "_", "-", "<|endoftext|>", "日", "́", "😀", "\U0001e4d0"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=30).map("".join))
def test_encoding_equals_the_library(library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert encoder(default_vocabulary()).encode(text).tolist() == ids
    assert encoder(default_vocabulary()).decode(np.array(ids, int)) == library.decode(ids, skip_special_tokens=False)


def test_chunks_join_without_a_trace(library, monkeypatch):
    for name, value in ("SHORTEST", 3), ("WINDOW", 2), ("MEAN_BITS", 2):
        monkeypatch.setattr(chunked_bpe, name, value)
    tool, draw = chunked_bpe.ChunkEncoder(encoder(default_vocabulary())), random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 40)))
        assert tool.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert tool.reused > 0


def test_runs_of_one_letter_are_encoded_once(library):
    # Rolling hashes of these runs cut them at every allowed place.
    began = time.monotonic()
    for text in "混" * 300_000, "a b" + "混" * 50_000 + " c " + "混" * 50_000 + "1":
        assert chunked_bpe.ChunkEncoder(encoder(default_vocabulary())).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert time.monotonic() - began < 60


@given(st.lists(st.integers(0, 10**6), max_size=300))
def test_elias_fano_returns_every_value(values):
    values = np.cumsum(np.array(values, np.int64))
    packed = EliasFano.of(values)
    assert packed.all(len(values)).tolist() == values.tolist() == [packed.select(i) for i in range(len(values))]


def test_token_table_round_trip(spark, tmp_path, library):
    texts = {3: "two words", 1: None, 2: "", 9: "long " * 5000, 7: "two words"}
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], DOCS).repartition(3)
    write_token_table(docs, str(tmp_path / "t"), default_vocabulary())
    start = 0
    for row in read_token_table(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def grams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    n = min(5, len(words))
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if words else frozenset([text or ""])


def test_similar_texts_share_a_class(spark, monkeypatch):
    from callsift.llm import ngram_jaccard
    monkeypatch.setattr(ngram_jaccard, "BLOCK", 8)
    draw = random.Random(5)
    base = [f"w{draw.randrange(500)}" for _ in range(300)]
    texts = [" ".join(base)] * 3 + [None, "", "!", "one two", "One, two."]
    for _ in range(40):
        edited = list(base)
        for at in draw.sample(range(300), draw.randint(1, 9)):
            edited[at] = "new"
        texts.append(" ".join(edited))
    texts += [" ".join(f"w{draw.randrange(500)}" for _ in range(200)) for _ in range(10)]
    sets = [grams(t) for t in texts]
    close = [(a, b) for a, b in combinations(set(sets), 2) if len(a & b) >= 0.8 * len(a | b)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in join_similar(docs).collect()}
    assert len(got) == len(texts)
    found = sum(got[sets.index(s)].n_links for s in set(sets)) / 2
    assert 0.98 * len(close) <= found <= len(close)
    assert all(got[sets.index(a)].class_id == got[sets.index(b)].class_id for a, b in close)
    assert got[3].class_id == got[4].class_id == 3 and got[5].class_id == 5 and got[6].class_id == got[7].class_id == 6
    assert join_similar(docs.where("false")).count() == 0


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999, 256)
    assert bands * rows <= 256 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_toxic_spellings_are_learned(spark):
    # Invented insults in invented prose; an unseen variant of their stem must stand out too.
    draw = random.Random(1)
    prose = lambda: " ".join("".join(draw.choices(["ta", "ri", "mo", "sel", "nu", "gu", "ro", "bo", "zi", "ik", "an", "ob"], k=3)) for _ in range(60))
    insult = lambda: "grobz" + draw.choice(["ik", "an", "el", "or", "us"])
    rows = [(f"{prose()} {insult()} {prose()}" if i % 4 == 0 else prose(), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    models = learn(labelled)
    docs = spark.createDataFrame([(1, f"{prose()} grobzum {prose()}", "en"), (2, prose(), "en"), (3, None, "en"), (4, "", "en"),
                                  (5, f"{prose()} grobzan {prose()}", "en")], DOCS)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, models).collect()}
    assert scores[5] >= 0.7 and scores[1] > 0.2 > 0.1 > max(scores[2], scores[3], scores[4])
    # Models too large to send give the same scores, for repeated rows too.
    repeated = docs.unionAll(docs.where("doc_id in (3, 5)"))
    joined = scored_by_joins(repeated, learn(labelled, sent_runs=10), sent_words=20).select("doc.doc_id", "score").collect()
    assert sorted(r.doc_id for r in joined) == [1, 2, 3, 3, 4, 5, 5]
    assert all(r.score == pytest.approx(scores[r.doc_id], abs=1e-9) for r in joined)


def test_fingerprints_tell_copies_edits_and_strangers_apart(spark):
    draw = random.Random(2)
    text = lambda: [f"w{draw.randrange(2000)}" for _ in range(150)]
    one, other = text(), text()
    rows = [" ".join(one), " ".join(one).upper(), " ".join(one[:-3]), " ".join(other), "", None] + [" ".join(text()) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(rows)], DOCS)
    found = docs.withColumn("h", fingerprint(F.col("text"), lexicon(docs))).where("doc_id < 6")
    pairs = found.alias("a").join(found.select(F.col("doc_id").alias("other"), F.col("h").alias("g")), F.col("doc_id") <= F.col("other"))
    like = {(r.doc_id, r.other): r.like for r in pairs.select("doc_id", "other", likeness(F.col("h"), F.col("g")).alias("like")).collect()}
    assert like[0, 1] == like[4, 5] == 1 and like[0, 2] > 0.3 > like[0, 3] and like[3, 4] == 0


def test_vocabulary_path_comes_from_the_environment():
    assert default_vocabulary().startswith(os.environ["TOKENIZER_DIR"])
