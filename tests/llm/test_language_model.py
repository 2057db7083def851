"""Counts and scores of the language model against plain counting."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelwise.llm import language_model

SCHEMA = "doc_id long, text string, role string"
END = "</s>"


def made_up_texts(seed, size):
    rng = random.Random(seed)
    words = ["The", "cat", "sat", "on", "mat", "über", "a b", "x\x1cy"]
    return ["".join(rng.choice(words) + rng.choice([" ", "\n", " \t"]) for _ in range(rng.randrange(30)))
            for _ in range(size)] + ["", None, " \n ", "cat"]


def grams(text, size):
    words = [END, *(text or "").encode().lower().split(), END]
    return [tuple(words[max(0, i - size + 1):i + 1]) for i in range(1, len(words))]


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "ROUTE_BYTES", 500)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_counts_of_every_order(spark, small_tasks):
    texts = made_up_texts(3, 120)
    rows = [(i, text or "", i % 3) for i, text in enumerate(texts)]
    got = language_model._count_grams(spark.createDataFrame(rows, "id long, text string, role int").repartition(3), 3)
    found = {row.id: row for row in got.where("role is not null").collect()}
    assert len(found) == len(texts)
    for size in (1, 2, 3):
        counted, deleted = (Counter(g for i, t in enumerate(texts) if i % 3 == role for g in grams(t, size))
                            for role in (0, 1))
        for i, text in enumerate(texts):
            assert found[i][f"all{size}"] == [counted[g] + deleted[g] for g in grams(text, size)]
            assert found[i][f"kept{size}"] == ([counted[g] for g in grams(text, size)] if i % 3 == 1 else [])


def test_base_scores_and_gain(spark, small_tasks):
    sentences = ["one two three four.", "five six seven eight.", "nine ten one three."]  # made up
    rng = random.Random(1)
    texts = [" ".join(rng.choice(sentences) for _ in range(9)) for _ in range(200)] + [None, "unheard of"]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "one two", "x"), (0, texts[0], "x")]
    learned = F.col("doc_id") % 10 != 0
    got = language_model.score_documents(spark.createDataFrame(rows, SCHEMA), learned, order=2).collect()
    assert len(got) == len(rows)
    tokens = Counter(g for i, text, _ in rows if i is not None and i % 10 for g in grams(text, 1))
    total, distinct = sum(tokens.values()), len(tokens)
    for row in got:
        text = "one two" if row.doc_id is None else texts[row.doc_id]
        expected = [tokens[g] for g in grams(text, 1)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(expected), sum(c > 0 for c in expected), total)
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in expected)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        if row.doc_id is not None and row.doc_id < 200 and row.doc_id % 10 == 0:
            assert row.score > 0.5 * row.base_score  # the next word of these sentences is nearly certain


def test_probabilities_sum_to_one(spark):
    texts = [t or "" for t in made_up_texts(9, 150)]
    docs = spark.createDataFrame([(i, t, int(i % 4 == 0)) for i, t in enumerate(texts)], "id long, text string, role int")
    counts = language_model._count_grams(docs, 2)
    model = language_model.fit_mixture(counts, 2)
    singles, pairs = (Counter(g for t in texts for g in grams(t, size)) for size in (1, 2))
    context = (b"cat",)
    known = singles[context]
    weights = model.weights[2 * language_model.BITS + int(np.frexp(float(known))[1])]
    assert singles.total() == model.tokens and len(singles) == model.words
    seen = sum(weights @ [1 / (model.words + 1), count / model.tokens, pairs[context + word] / known]
               for word, count in singles.items())
    assert math.isclose(seen + weights[0] / (model.words + 1), 1)


@pytest.mark.parametrize("rows", [[], [(1, "a b", "x")]])
def test_nothing_to_learn_from(spark, rows):
    got = language_model.score_documents(spark.createDataFrame(rows, SCHEMA), F.lit(None).cast("boolean")).collect()
    assert [(row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) for row in got] \
        == [(3, 0, 0, 0.0, 0.0)] * len(rows)
