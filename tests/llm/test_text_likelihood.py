"""The attention model's gradients and windows, and both scores of whole tables."""

import math
import zlib
from collections import Counter

import numpy as np

from tests.conftest import data_dir
from tidemark.llm import attention, text_likelihood
from tidemark.llm.queries import document_likelihoods
from tidemark.sources.tables import read_table


def test_each_token_is_scored_once_and_sees_no_later_one():
    model = attention.reader(attention.new_model(9))
    for length in (1, 3, 4, 5, 15, 16, 17, 28, 29, 200):
        classes = np.random.default_rng(length).integers(0, 8, length).astype(np.uint8)
        inputs, targets, scored = attention.cut_windows(classes, 8)
        assert (targets[scored] == classes).all()
        before = attention.log_chances(model, inputs, targets, scored)
        if length > 1:
            changed = classes.copy()
            changed[-1] = (changed[-1] + 1) % 8
            assert np.allclose(before[:-1], attention.log_chances(model, *attention.cut_windows(changed, 8))[:-1], atol=1e-5)


def test_scoring_agrees_with_training():
    windows = attention.cut_windows(np.random.default_rng(1).integers(0, 8, 100).astype(np.uint8), 8)
    for scale in (1, 30):  # the large weights would overflow without care
        model = {n: p * np.float32(scale) for n, p in attention.new_model(9).items()}
        scorer = attention.reader(model)
        assert scorer.steep == (scale > 1)
        loss = attention.gradients(model, *windows)[0]
        assert abs(-np.maximum(attention.log_chances(scorer, *windows), np.log(1e-30)).mean() - loss) < 1e-3 * max(1, loss)


def test_gradients():
    model = {n: p.astype(float) for n, p in attention.new_model(7).items()}
    windows = attention.cut_windows(np.random.default_rng(0).integers(0, 6, 40), 6)
    _, grad = attention.gradients(model, *windows)
    for name, values in model.items():
        at = tuple(0 if s == 1 else s // 2 for s in values.shape)
        values[at] += 1e-4
        up = attention.gradients(model, *windows)[0]
        values[at] -= 2e-4
        down = attention.gradients(model, *windows)[0]
        values[at] += 1e-4
        assert abs((up - down) / 2e-4 - grad[name][at]) < 1e-4, name


def test_scores(spark):
    for folder in ("sf0.01", "odd"):
        docs = [(r.doc_id, (r.text or "").encode().lower().split()) for r in read_table(spark, data_dir(folder), "documents").collect()]
        learnt = [ws for d, ws in docs if d is None or zlib.crc32(str(d).encode()) % 7 != 2]
        counts = Counter(w for ws in learnt for w in ws)
        tokens, kinds = sum(counts.values()) + len(learnt), len(counts) + 1

        def expected(key, words):
            found = [counts[w] for w in words] + [len(learnt)]
            return key, len(found), sum(c > 0 for c in found), tokens, round(sum(math.log10((c + 1) / (tokens + kinds + 1)) for c in found), 4)

        rows = document_likelihoods(spark, data_dir(folder)).collect()
        assert sorted(map(str, (expected(*d) for d in docs))) == sorted(str((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4))) for r in rows)
        assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    # Texts of the corpus's own language are likelier than the same pieces in any order would be.
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 1.3 * sum(r.base_score for r in held)


def test_score_agrees_with_a_plain_sum_over_words(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tidemark.llm.queries import tokenizer_file

    monkeypatch.setattr(text_likelihood, "STEPS", 20)
    seen = []
    learn = text_likelihood.learn
    monkeypatch.setattr(text_likelihood, "learn", lambda *args: seen.append(learn(*args)) or seen[-1])
    texts = ["a red kite over the red hill", "the hill", "", None, "zyx unheard words", "red " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    path = tokenizer_file("piece_bpe_32k.model")
    rows = text_likelihood.text_likelihoods(docs, F.col("doc_id") != 4, path).collect()
    (model,) = seen
    counts = Counter(w for i, t in enumerate(texts) if i != 4 for w in (t or "").split())
    processor = text_likelihood.load_model(path)
    for row in rows:
        words = [*(texts[row.doc_id] or "").split(), None]
        spelled = [processor.encode(w) if w else [processor.eos_id()] for w in words]
        ids = [i for part in spelled for i in part]
        inputs, _, scored = attention.cut_windows(model.classes[ids], 255)
        logits = (attention._attend(model.network, inputs)[-1][scored] @ model.network["out"] + model.network["bias"]).astype(float)
        chances = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
        begin, at, total = chances[:, model.begins].sum(axis=1), 0, 0.0
        for word, part in zip(words, spelled, strict=True):
            by_pieces = math.prod(chances[at + k, model.classes[i]] * math.exp(model.shares[i]) for k, i in enumerate(part)) / begin[at]
            at += len(part)
            if word:
                by_pieces *= begin[at]
            assert 0 < by_pieces <= 1
            n = counts[word] if word else len(texts) - 1
            total += math.log10((1 - text_likelihood.WHOLE) * by_pieces + text_likelihood.WHOLE * n / (sum(counts.values()) + len(texts) - 1))
        assert math.isclose(row.score, total, rel_tol=1e-3), row


def test_every_text_trains_the_model(spark):
    """Texts of one repeated word, too long for the first weights, make its pieces likelier."""
    from tidemark.llm.queries import tokenizer_file

    path = tokenizer_file("piece_bpe_32k.model")
    end = text_likelihood.load_model(path).eos_id()
    classes = np.arange(32_000 + 1_000) % 255
    docs = spark.createDataFrame([("hill " * 30_000,)] * 3 + [(None,), ("",)], "text string")
    first = attention.new_model(256)
    trained = text_likelihood.train_on_all(docs, "text", first, classes.astype(np.uint8), path, end)
    (hill,) = text_likelihood.load_model(path).encode("hill")
    windows = attention.cut_windows(np.full(100, classes[hill], np.uint8), 255)
    before, after = (attention.log_chances(attention.reader(m), *windows).mean() for m in (first, trained))
    assert after > before + 0.02  # a few steps at a small rate
    assert all(first[name].shape == trained[name].shape for name in first)


def test_every_window_of_a_text_trains_the_model(spark):
    """A text of eight windows, each with a word of its own: one step makes the class of every word likelier."""
    from tidemark.llm.queries import tokenizer_file

    path = tokenizer_file("piece_bpe_32k.model")
    processor = text_likelihood.load_model(path)
    words = ["hill", "river", "house", "water", "night", "music", "paper", "green"]
    pieces = [i for (i,) in processor.encode(words)]
    classes = np.zeros(processor.get_piece_size(), np.uint8)
    classes[pieces] = np.arange(1, 9)
    docs = spark.createDataFrame([(" ".join(f"{w} " * 12 for w in words),)], "text string")
    first = attention.new_model(256)
    trained = text_likelihood.train_on_all(docs, "text", first, classes, path, processor.eos_id())
    assert (trained["bias"][1:9] > first["bias"][1:9]).all()


def test_empty_table(spark, odd_docs):
    from pyspark.sql import functions as F

    from tidemark.llm.queries import tokenizer_file
    from tidemark.llm.text_likelihood import text_likelihoods

    assert text_likelihoods(odd_docs.limit(0), F.lit(True), tokenizer_file("piece_bpe_32k.model")).count() == 0
    nothing = text_likelihoods(odd_docs, F.lit(False), tokenizer_file("piece_bpe_32k.model")).collect()
    assert len(nothing) == odd_docs.count() and all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in nothing)


def test_rare_words_are_known_as_wholes_too(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "STEPS", 20)

    def scores(frequent):
        monkeypatch.setattr(text_likelihood, "FREQUENT", frequent)
        return {r.doc_id: r.score for r in document_likelihoods(spark, data_dir("sf0.001")).collect()}

    few, all_words = scores(50), scores(100_000)
    assert few.keys() == all_words.keys()
    assert all(math.isclose(few[k], all_words[k], rel_tol=1e-4) for k in few)
