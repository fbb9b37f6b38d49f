"""Language, benchmark passages, licenses, scores and subwords on small made-up texts."""

import math
import os
import random
import struct
from collections import Counter

import pytest
import sentencepiece

from starling.llm import (
    decontamination, language_id, language_model, license_scan, segmentation, subwords, token_counts)
from tests.llm import brute_force

SCHEMA = "doc_id long, text string"


def made_up(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sté", "ur", "gra"], "cc": ["дом", "ре", "ка"]}
    rows = [(i, made_up(rng, sounds[lang], 40), lang) for i, lang in enumerate(list(sounds) * 20)]
    docs = spark.createDataFrame(rows + [(100, None, "aa"), (101, "12 -- 3", "aa"), (102, "loka", None)],
                                 SCHEMA + ", lang string")
    profiles = language_id.learn_profiles(docs.filter("doc_id % 2 = 0"))
    got = {r.row.doc_id: r for r in language_id.identify(docs, profiles, ["doc_id"]).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language_id.identify(docs, {}, ["doc_id"]).collect()} == {"und"}
    assert language_id.learn_profiles(docs.limit(0)) == {}


def test_passages_equal_plain_search(spark):
    rng = random.Random(2)
    items = [(i, made_up(rng, ["ab", "é", "c1"], 25)) for i in range(5)] + [(5, "Just  three, words"), (6, None), (None, "!")]
    texts = [made_up(rng, ["ab", "é", "c1"], 60) for _ in range(5)]
    texts += [f"É: {texts[0]} -- {items[i][1].upper()}!! {texts[1]}" for i in range(3)]
    texts += ["just three\nwords", "unjust three words", None, "", " ".join(["just three words"] * 3000)]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame(docs, SCHEMA).selectExpr("doc_id", "text", "1 AS n_hit")
    got = decontamination.find_passages(frame, spark.createDataFrame(items, SCHEMA), ["doc_id", "n_hit"]).collect()
    assert {r.row.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in got} == brute_force.passages(docs, items, 10)
    short = next(r for r in got if r.row.doc_id == 8)
    assert [(s.start, s.end) for s in short.spans] == [(0, 16)]
    kept = decontamination.drop_contaminated(frame, spark.createDataFrame(items, SCHEMA))
    assert kept.columns == frame.columns and kept.filter("doc_id = 8").count() == 0 and kept.filter("text IS NULL").count() == 1
    assert decontamination.drop_contaminated(frame, spark.createDataFrame([], SCHEMA)).count() == len(docs)


def test_license_phrases_equal_plain_search(spark):
    texts = ["All rights reserved. ALL  RIGHTS, reserved", "cc by cc-by", "cc bye", "the General Public License", None, "",
             "Licensed under the Apache License, Version 2.0.", "Licensed under the fine Apache License, Version 2.0",
             "x " * 5000 + "all rights reserved", "rights reserved all", "Released under the MIT License."]
    docs = list(enumerate(texts)) + [(0, texts[0])]
    got = license_scan.scan_notices(spark.createDataFrame(docs, SCHEMA), ["doc_id"]).collect()
    expected = brute_force.phrase_places(docs, license_scan.PHRASES)
    assert len(got) == len(docs)
    for r in got:
        words, places, labels = expected[r.row.doc_id]
        assert (r.n_words, r.n_places, list(r.phrase_labels)) == (words, len(places), labels)
        assert (r.first_word, r.last_word) == ((places[0], places[-1]) if places else (None, None))
    labels = {r.row.doc_id: list(r.labels) for r in got}
    assert labels[6] == labels[7] == ["apache-2.0"] and labels[10] == ["mit"] and labels[9] == []


def test_notices_are_found_with_one_word_missing_added_or_changed(spark):
    docs, expected = [], {}
    for notice, label in license_scan.NOTICES.items():
        words = notice.split()
        for i, word in enumerate(words):
            kinds = [words[:i] + ["truly"] + words[i:]]
            if word not in license_scan.NAMES:
                kinds += [words[:i] + words[i + 1:], words[:i] + ["truly"] + words[i + 1:]]
            for changed in kinds:
                expected[len(docs)] = label
                docs.append((len(docs), " ".join(["so", "it", "is", *changed, "and", "more"])))
    others = ["licensed under the license", "studied under the MIT professor", "released under the own license"]
    docs += [(1000 + i, text) for i, text in enumerate(others)] + [(2000, "Licensed under CC BY-SA")]
    got = {r.row.doc_id: list(r.labels) for r in license_scan.scan_notices(spark.createDataFrame(docs, SCHEMA), ["doc_id"]).collect()}
    assert [docs[i][1] for i, label in expected.items() if label not in got[i]] == []
    assert [got[1000 + i] for i in range(len(others))] == [[]] * len(others)
    assert got[2000] == ["cc-by", "cc-by-sa"]


def test_model_scores(spark):
    """Base scores equal plain counting; probabilities of the model beat them on held-out texts."""
    rng = random.Random(3)
    follows = {"a": "bc", "b": "de", "c": "ab", "d": "ac", "e": "b"}

    def text(n):
        words = ["a"]
        while len(words) < n:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    docs = [(i, text(50)) for i in range(200)] + [(200, None), (201, "A  unseen words"), (202, "a")]
    frame = spark.createDataFrame(docs, SCHEMA)
    training = frame.filter("doc_id < 150")
    words = language_model.count_words(training)
    got = language_model.score(frame, words, language_model.train(training, words), ["doc_id"]).collect()
    counts = Counter()
    for i, t in docs[:150]:
        counts.update([*brute_force.space_words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in got:
        tokens = [*brute_force.space_words(dict(docs)[r.row.doc_id]), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        assert r.base_score == pytest.approx(base) and r.n_tokens == len(tokens)
        assert r.n_known == sum(counts[t] > 0 for t in tokens)
    held_out = [r for r in got if 150 <= r.row.doc_id < 200]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_model_of_no_texts_and_rare_words(spark, monkeypatch):
    frame = spark.createDataFrame([(1, "a a a b c"), (2, "b q")], SCHEMA)
    empty = frame.limit(0)
    words = language_model.count_words(empty)
    got = language_model.score(frame, words, language_model.train(empty, words), ["doc_id"]).collect()
    assert all(r.n_known == 0 and abs(r.base_score) < 1e-9 for r in got)
    everything = language_model.count_words(frame)
    vectors = language_model.train(frame, everything)
    full = language_model.score(frame, everything, vectors, ["doc_id"]).collect()
    monkeypatch.setattr(language_model, "HELD_WORDS", 1)
    joined = language_model.score(frame, language_model.count_words(frame), vectors, ["doc_id"]).collect()
    assert {r.row.doc_id: (r.n_known, round(r.base_score, 9)) for r in full} == {
        r.row.doc_id: (r.n_known, round(r.base_score, 9)) for r in joined}


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with a subword model")
    return subwords.default_model_path()


TEXTS = ["the thousand and one", "naïve  spaces\n\tand 한국말 🙂", "a", "", None, " lead", "word " * 4000, "theathth"]


def test_encoding_round_trip_and_counts(spark, model_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), SCHEMA)
    encoded = segmentation.encode(docs, model_path, ["doc_id", "text"])
    got = {r.row.doc_id: r for r in segmentation.decode(encoded, model_path).collect()}
    counts = {r.row.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model_path, ["doc_id"]).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].decoded == (text or "") and got[i].round_trip and len(got[i].ids) == counts[i]


def test_n_best_equals_every_split(spark, model_path):
    """Against all splits of short words."""
    vocabulary = subwords.Vocabulary(subwords.read_model(model_path))
    library = vocabulary.processor

    def splits(rest):
        if not rest:
            return [(0.0, [])]
        out = []
        for n in range(1, len(rest) + 1):
            i = library.piece_to_id(rest[:n])
            if i != library.unk_id():
                out += [(library.get_score(i) + score, [i, *ids]) for score, ids in splits(rest[n:])]
        return out

    for word in ("theath", "and", "ration", "banana", "x"):
        every = sorted((s for s, _ in splits("▁" + word)), reverse=True)
        found = vocabulary.n_best("▁" + word, 4)
        assert [s for s, _ in found] == every[:4]
        ids, score, loss = vocabulary.best("▁" + word)
        assert (score, ids) == found[0] and loss == found[0][0] - found[1][0]
        assert vocabulary.count("▁" + word) == len(ids)


def test_splits_equal_the_library(model_path):
    """The file gives a few pieces the score -1e9, beside which the library's 32-bit sums lose all
    other scores, so both sides get a model in which it is -50,000."""
    model = subwords.read_model(model_path).replace(struct.pack("<f", -1e9), struct.pack("<f", -5e4))
    unigram = b"\x12\x02\x18\x01"  # sets the model type to unigram when added to a model file
    library = sentencepiece.SentencePieceProcessor(model_proto=model + unigram)
    vocabulary = subwords.Vocabulary(model)
    rng = random.Random(6)
    for text in [*filter(None, TEXTS[:6]), *(made_up(rng, ["the", "ath", "on", "tre", "é", "ing, ", "q"], 30) for _ in range(100))]:
        units = vocabulary.split(text)
        assert [i for u in units for i in vocabulary.best(u)[0]] == library.encode(text)
        assert sum(map(vocabulary.count, units)) == len(library.encode(text))


def test_alternatives_of_a_text(spark, model_path):
    row = segmentation.encode(spark.createDataFrame([(1, "the banana and the ration")], SCHEMA), model_path, ["doc_id"]).first()
    scores = [row.score, *(a.score for a in row.alternatives)]
    assert len(scores) == segmentation.N_BEST and scores == sorted(scores, reverse=True)
    vocabulary = subwords.Vocabulary(subwords.read_model(model_path))
    for other in row.alternatives:
        ids = list(row.ids)
        for change in reversed(other.changes):
            ids[change.start:change.start + change.length] = change.ids
        assert vocabulary.decode(ids) == "the banana and the ration"
        assert sum(vocabulary.processor.get_score(i) for i in ids) == other.score
