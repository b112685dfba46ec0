import random

import numpy as np

from meterlake.llm.window_lm import (
    BATCH, HIDDEN, SHAPES, Trainer, WindowNetwork, _stretches, learn_vocabulary, score_documents, vocabulary_size, window_size,
)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def invented_texts(count, seed=3):
    """Sentences drawn from a few words, made up for the test."""
    draw = random.Random(seed)
    phrases = ["the cat sat on a mat", "we went to see the sea", "it is what it was"]
    return [" ".join(draw.choice(phrases) for _ in range(30)) for _ in range(count)]


def test_rare_words_of_the_corpus_score_above_nonsense_of_the_same_shape(spark):
    usual = invented_texts(60)
    rare = [f"{text} quokkas {text}" for text in usual[:3]]
    nonsense = [f"{text} {word} {text}" for text, word in zip(usual[:3], ("xqzvkwj", "vvkqjzx", "zzxwqpk"))]
    got = [r.log_likelihood for r in score_documents(documents(spark, [*usual, *rare, *nonsense])).orderBy("doc_id").collect()]
    assert all(a > b for a, b in zip(got[60:63], got[63:]))


def test_words_beyond_the_vocabulary_count_over_the_whole_corpus(spark, monkeypatch):
    monkeypatch.setattr("meterlake.llm.window_lm.vocabulary_size", lambda n_words: 5)
    texts = [*invented_texts(20), "the quokkas sat", "the quokkas sat", "the wombats sat"]
    got = {r.doc_id: r.log_likelihood for r in score_documents(documents(spark, texts)).collect()}
    assert abs(got[20] - got[22] - np.log(2)) < 1e-4 and abs(got[20] - got[21]) < 1e-9


def test_vocabulary_holds_exact_counts_of_all_words(spark):
    texts = ["One one two", "two TWO 3.5 once", None, ""]
    found = learn_vocabulary(documents(spark, texts))
    assert len(found.words) == 2 and found.others.sum() == 2
    counts = np.append(found.others, sorted([2, 3])) + 0.5
    assert np.allclose(np.sort(found.shares), np.sort(counts / counts.sum()))


def test_scores_are_nearly_log_probabilities():
    """Trained on pairs where one token always follows another, made up for the test."""
    draw = np.random.default_rng(2)
    shares = np.full(SHAPES + 41, 1 / (SHAPES + 41))
    network = WindowNetwork(shares, 1)
    trainer = Trainer(network)
    every = np.arange(1, len(shares))
    follower = np.roll(every, 1)
    text = np.arange(2 * BATCH) // 2
    for _ in range(300):
        first = draw.integers(0, len(every), BATCH)
        trainer.learn(np.column_stack([every[first], follower[first]]).ravel(), text)
    pairs = np.column_stack([every, follower]).ravel()
    hidden = network.hidden(network.weights[pairs], np.arange(len(pairs)) // 2)[1::2]
    scores = hidden @ network.weights[:, 2 * HIDDEN : -1].T + network.weights[:, -1]
    assert (scores.argmax(axis=1) == follower).mean() > 0.9
    assert abs(np.log(np.exp(scores).sum(axis=1)).mean()) < 0.3


def test_scores_do_not_depend_on_how_words_are_batched(spark, monkeypatch):
    docs = documents(spark, invented_texts(30))
    vocabulary = learn_vocabulary(docs)
    network = WindowNetwork(vocabulary.shares, 2)
    network.weights[:] = np.random.default_rng(4).normal(size=network.weights.shape)
    token, text = np.arange(50) % len(vocabulary.shares), np.arange(50) // 7
    whole = network.log_chances(token, text)
    monkeypatch.setattr("meterlake.llm.window_lm.BATCH", 4)
    parts = [network.log_chances(token[part], text[part])[own] for part, own in _stretches(50, 2)]
    assert np.allclose(np.concatenate(parts), whole, atol=1e-5)


def test_vocabulary_and_window_grow_with_the_corpus():
    sizes = [10**k for k in range(4, 14, 3)]
    assert all(vocabulary_size(a) < vocabulary_size(b) and window_size(a) < window_size(b) for a, b in zip(sizes, sizes[1:]))


def test_odd_rows_and_repeated_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, None), (3, " \n "), (4, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as text_key", "2 as word")
    got = score_documents(docs).collect()
    assert len(got) == 6
    assert len({r.log_likelihood for r in got if r.n_tokens == 3}) == 1
    assert all(r.mean_log_likelihood is None and r.log_likelihood == 0 for r in got if not r.n_tokens)
