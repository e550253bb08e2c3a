"""Joins and deduplication against brute force, on small rows that the tests make up."""

import random
import re

import numpy as np
import pytest

from riskweave.llm import embedding_dedup
from riskweave.llm.components import connected_components
from riskweave.llm.embedding_dedup import embedding_components
from riskweave.llm.line_dedup import drop_repeated_runs
from riskweave.llm.ngram_join import ngram_components

SCHEMA = "doc_id long, text string, block string, n long, id string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def smallest_reachable(ids, links):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != least or found[b] != least
            found[a] = found[b] = least
    return found


def made_up_texts():
    """Random texts with copies changed in a few places, shared passages, and odd rows."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abcdeé", k=rnd.randint(2, 6)))
    passage, texts = " ".join(word() for _ in range(40)), []
    for i in range(12):
        text = [word() for _ in range(rnd.randint(30, 90))] + passage.split() * (i % 3 == 0)
        texts.append(" ".join(text))
        for changes in (0, 1, 1, 2, 3, 4):
            copy = list(text)
            for _ in range(changes):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" ".join(copy).upper() if changes == 1 else " ".join(copy))
    return texts + [None, "", " \t\n", "one", "ONE", "one two", "one  two", "two one", "x " * 3000, "x " * 2999]


def test_ngram_groups_match_brute_force(spark):
    texts = dict(enumerate(made_up_texts()))
    sets = {}
    for i, text in texts.items():
        w = words(text)
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(len(w) - 4, min(len(w), 1)))}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    rows = [(i, text, "x", 1, None) for i, text in texts.items()]
    got = {r["doc_id"]: r for r in ngram_components(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = smallest_reachable(sets, links)
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r["component_id"] for i, r in got.items()} == want


def test_ngram_groups_of_null_ids_and_empty_tables(spark):
    rows = [(None, "a b c d e f", "x", 1, None), (3, "a b c d e f", "x", 1, None), (3, "a b c d e f", "x", 1, None)]
    got = ngram_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got if r["doc_id"]) == [(3, 3), (3, 3)]
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]
    assert ngram_components(spark.createDataFrame([], SCHEMA)).collect() == []


def test_later_copies_of_line_runs_go(spark):
    long, part = " ".join(f"w{i}" for i in range(55)), " ".join(f"p{i}" for i in range(20))
    texts = {1: f"head\n{long}\ntail", 2: f"other\n{long}\nend", 3: f"{part}\n{part} a\n{part} b",
             4: f"x\n{part}\n{part} a\n{part} b\ny", 5: f"{part}\nnew", 6: None, 7: "", 8: long, 9: f"{long}\n{long} z\n{long}"}
    rows = [(i, text, "x", 1, None) for i, text in texts.items()] + [(None, long, "x", 1, None)]
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in drop_repeated_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (texts[1], 0), 2: ("other\nend", 1), 3: (texts[3], 0), 4: ("x\ny", 3), 5: (texts[5], 0), 6: (None, 0),
                   7: ("", 0), 8: ("", 1), 9: (f"{long} z", 2), None: (long, 0)}
    assert drop_repeated_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_embedding_groups_match_brute_force(spark):
    rnd = np.random.default_rng(3)
    base = rnd.standard_normal((20, 16))
    vectors = [list(map(float, b + rnd.standard_normal(16) * s)) for b in base for s in (0, 0, 0.01, 0.05, 0.1, 0.2)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0] * 8]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(500 + i, v, 1) for i, v in enumerate(odd)]
    rows += [(600, vectors[0], None), (601, vectors[0], None)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a in range(len(unit)) for b in range(a) if (a - b) % 2 == 0 and unit[a] @ unit[b] >= 0.98]
    want = smallest_reachable([r[0] for r in rows], links)
    schema = "vec_id long, embedding array<float>, label int"
    got = {r["vec_id"]: r for r in embedding_components(spark.createDataFrame(rows, schema)).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_links"] for i, r in got.items()} == {i: sum(i in x for x in links) for i in want}
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())
    assert embedding_components(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("kind", ["float", "double"])
def test_full_buckets_of_embeddings_are_split(spark, monkeypatch, kind):
    rnd = np.random.default_rng(6)
    vectors = rnd.standard_normal(16) + rnd.standard_normal((150, 16)) * 0.14
    if kind == "float":
        vectors = vectors.astype(np.float32).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a in range(150) for b in range(a) if unit[a] @ unit[b] >= 0.98]
    assert 1000 < len(links) < 150 * 149 / 2
    rows = [(i, list(map(float, v)), 1) for i, v in enumerate(vectors)]
    monkeypatch.setattr(embedding_dedup, "BLOCK", 20)
    got = embedding_components(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label int"), missed=1e-9).collect()
    assert {r["vec_id"]: r["n_links"] for r in got} == {i: sum(i in x for x in links) for i in range(150)}
    assert {r["vec_id"]: r["component_id"] for r in got} == smallest_reachable(range(150), links)


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(9, i) for i in range(30)] + [(50, 51)] * 3])
def test_connected_components(spark, links):
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    links = [x for x in links if x[0] != x[1]]
    assert sorted(map(tuple, got)) == sorted(smallest_reachable({i for x in links for i in x}, links).items())
