"""Language model, language identification and toxicity on small made-up corpora."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweave.llm import language_id, toxicity
from riskweave.llm.language_model import score_texts
from riskweave.llm.samples import sample_by_class

SCHEMA = "doc_id long, text string, lang string, training string"
ODD = [None, "", "  ", "1 2 3", "Ñ", "a" * 100_000]


def sentences(seed, letters, n):
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices(letters, k=rnd.randint(2, 5))) for _ in range(60)]
    return [" ".join(rnd.choices(vocabulary, k=rnd.randint(5, 40))) for _ in range(n)]


def test_language_model_counts_and_gain(spark):
    texts = sentences(1, "abcdef", 200) + ODD
    # Made up for the test: every second text repeats fixed pairs, which only a pair model can foresee.
    texts = [" ".join(w for x in (t or "").split() for w in (x, x + "q")) if i % 2 else t for i, t in enumerate(texts)]
    rows = [(i, t, None, "x") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 != 1).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", t or "") + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(t), sum(counts[w] > 0 for w in t))
        assert got[i]["train_tokens"] == total and got[i]["score"] <= 0
    held_out = [r for i, r in got.items() if i % 5 == 1]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_languages_are_told_apart(spark):
    texts = [(t, lang) for lang, letters in (("aa", "abcde"), ("bb", "cdefg")) for t in sentences(lang, letters, 80)]
    rows = [(i, t, lang if i % 4 else None, "x") for i, (t, lang) in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = language_id.identify(docs, language_id.learn(docs)).collect()
    assert sum(r["lang_pred"] == texts[r["doc_id"]][1] for r in found) == len(texts)
    assert all(0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(ODD)], SCHEMA)
    assert [r["lang_pred"] == "und" for r in language_id.identify(odd, language_id.learn(docs)).orderBy("doc_id").collect()] \
        == [True, True, True, True, False, False]
    assert {r["lang_pred"] for r in language_id.identify(docs, language_id.learn(odd)).collect()} == {"und"}


def test_scores_do_not_depend_on_neighbouring_rows(spark):
    docs = spark.createDataFrame([(i, t, "aa" if i % 2 else "bb", "x") for i, t in enumerate(sentences(2, "abcd", 40))], SCHEMA)
    model = language_id.learn(docs)
    every = {r["doc_id"]: r["bits_per_byte"] for r in language_id.identify(docs.coalesce(1), model).collect()}
    alone = language_id.identify(docs.where("doc_id = 7"), model).first()
    assert alone["bits_per_byte"] == pytest.approx(every[7])


def test_toxic_words_are_learned(spark):
    rnd = random.Random(4)
    # Made up for the test: "zog" and "vex" stand for insults.
    texts = [t + (f" {rnd.choice(('zog', 'vex'))} end" if i % 5 == 0 else "") for i, t in enumerate(sentences(3, "abcdef", 400))]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)
    model = toxicity.learn(docs.where("doc_id < 300").withColumn("toxic", (F.col("doc_id") % 5 == 0).cast("int")))
    held_out = toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 5 == 0) for r in held_out)
    odd = toxicity.score_toxicity(spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(ODD)], SCHEMA), model)
    assert all(0 <= r["score"] < 0.3 for r in odd.collect()) and odd.count() == len(ODD)
    empty = toxicity.learn(docs.where("false").withColumn("toxic", F.lit(1)))
    assert toxicity.score_toxicity(docs.limit(1), empty).first()["score"] == 0.5


def test_forms_of_a_toxic_word_are_alike(spark):
    rnd = random.Random(6)
    # Made up for the test: every toxic text has another form of the insult "zogvex".
    texts = [t + (f" zogvex{''.join(rnd.choices('abcdef', k=4))} end" if i % 8 == 0 else "")
             for i, t in enumerate(sentences(7, "abcdef", 600))]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)
    model = toxicity.learn(docs.where("doc_id < 400").withColumn("toxic", (F.col("doc_id") % 8 == 0).cast("int")))
    scores = toxicity.score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 8 == 0) for r in scores)


def test_toxic_share_does_not_depend_on_the_sample(spark):
    # Made up for the test: one text in ten is labelled toxic, and its words don't tell which.
    texts = sentences(5, "abcdef", 3000)
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)
    labelled = docs.withColumn("toxic", (F.col("doc_id") % 10 == 0).cast("int"))
    for per_class in (150, 4000):
        scores = toxicity.score_toxicity(docs, toxicity.learn(labelled, per_class=per_class)).agg(F.avg("score")).first()[0]
        assert 0.05 < scores < 0.2


def test_copies_enter_a_sample_once(spark):
    texts = [f"text {i}" for i in range(400)]
    for copied in texts[:8]:  # whichever text has the copies, the sample keeps its size
        rows = spark.createDataFrame([(t, "a") for t in texts + [copied] * 400] + [("b", "b"), ("c", None)], "text string, lang string")
        sample = [tuple(r) for r in sample_by_class(rows, "lang", 200).collect()]
        assert len(set(sample)) == len(sample) and 150 < len(sample) < 250
        assert ("b", "b", 1.0) in sample and {r[2] for r in sample} == {0.5, 1.0}
