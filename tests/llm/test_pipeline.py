"""Every stage's result on a small corpus made up here, with nulls, an empty table and columns of clashing names."""

import random

import numpy as np
import pytest

import corpus_pipeline as cp
from riskweave.llm.line_dedup import drop_repeated_runs

EXTRA = ["id", "best", "found", "removed", "gone", "score", "lang_pred", "lines_removed", "block", "stop"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(90, 30)), (2, None), (3, "short")], "item_id long, text string").write.parquet(path + "/benchmark.parquet")
    return path


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "aa" if i % 2 else None, "s", None, *EXTRA) for i, t in texts.items()], SCHEMA)


def run(spark, stage, texts, folder):
    docs = frame(spark, texts)
    out = dict(cp.STAGES)[stage](spark, docs, folder)
    assert out.columns == docs.columns and out.dtypes == docs.dtypes
    rows = {r["doc_id"]: r for r in out.collect()}
    assert all(tuple(r)[5:] == tuple(EXTRA) for r in rows.values())
    assert dict(cp.STAGES)[stage](spark, docs.where("false"), folder).collect() == []
    return rows


def test_language_stage(spark, folder):
    rows = run(spark, "language identification", {1: prose(1, 30), 2: prose(2, 30), 3: None, 4: "", 5: "12 -", 7: prose(3, 9)}, folder)
    assert {i: r["lang"] for i, r in rows.items()} == {1: "aa", 2: "aa", 7: "aa"}


def test_line_stage(spark, folder):
    long = prose(4, 60)
    rows = run(spark, "line deduplication", {1: f"a\n{long}", 2: f"{long}\nb", 3: long, 4: None, 5: ""}, folder)
    assert {i: (r["text"], r["n_chars"]) for i, r in rows.items()} == {
        1: (f"a\n{long}", len(long) + 2), 2: ("b", 1), 4: (None, None), 5: ("", 0)}


def test_near_duplicate_stage(spark, folder):
    text = prose(5, 80)
    rows = run(spark, "near-duplicate removal", {3: text + " end", 2: text, 9: prose(6, 80), 4: None, 5: "", 6: ""}, folder)
    assert set(rows) == {2, 9, 4, 5, 6}


def test_benchmark_stage(spark, folder):
    item = prose(90, 30).split()
    rows = run(spark, "benchmark decontamination", {
        1: " ".join([prose(7, 20), *item[15:], prose(8, 5), *item[:15]]), 2: " ".join(item[:10]), 3: prose(9, 40), 4: None, 5: ""}, folder)
    assert set(rows) == {2, 3, 4, 5}


def test_packing_stage(spark, folder):
    docs = frame(spark, {1: prose(10, 3000), 2: None, 3: "a <|endoftext|> b"})
    rows = cp.pack_sequences(spark, docs, folder).collect()
    ids = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in rows if r["doc_id"] > 1}
    assert ids[2] == [0] and ids[3].count(50256) == 1
    assert sum(r["length"] for r in rows if r["doc_id"] == 1) > 2048 and all(len(r["ids"]) == 4 * r["length"] for r in rows)
    assert cp.pack_sequences(spark, docs.where("false"), folder).collect() == []


@pytest.mark.parametrize("seed", range(3))
def test_line_runs_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    line = ["", "a", "b b", "c c c", "d d d d d", "e e e e e e e"]
    texts = [[rnd.choice(line[:rnd.randint(2, 6)]) for _ in range(rnd.randint(1, 14))] for _ in range(40)] + [line[4:5] * 9]
    least, places = 6, {}
    for doc, lines in enumerate(texts):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split()) for x in lines[a:b]) >= least:
                    places.setdefault(tuple(lines[a:b]), []).append((doc, a, b))
    gone = {(doc, i) for found in places.values() for doc, a, b in found if found[0][0] < doc or found[0][2] <= a for i in range(a, b)}
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in drop_repeated_runs(docs, least=least).collect()}
    assert got == {doc: "\n".join(x for i, x in enumerate(lines) if (doc, i) not in gone) for doc, lines in enumerate(texts)}
