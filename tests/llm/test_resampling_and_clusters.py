"""Importance resampling, clustering and substring deduplication against brute force, on rows that the tests make up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash

from riskweave.llm import importance_resampling as ir
from riskweave.llm.centroid_clusters import cluster_vectors, integer_vectors
from riskweave.llm.substring_dedup import copied_strings, drop_copied_strings
from riskweave.llm.suffix_order import big_endian_words, suffix_array

SCHEMA = "doc_id long, text string, part string, block string, id string"
ODD = [None, "", " \n", "a", "Ñandú 7", "ab" * 3000, "a" * 2000, "x\u0000y", "one two"]


def random_texts(seed, n, least=1, most=60):
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcDé1", k=rnd.randint(1, 9))) for _ in range(80)] + ["w" * 45]
    return [rnd.choice([" ", "  ", ", ", "\n"]).join(rnd.choices(vocabulary, k=rnd.randint(least, most))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "p", "b", "c") for i, t in enumerate(texts)], SCHEMA)


def features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_hashes_equal_the_library():
    rnd = random.Random(1)
    texts = [bytes(rnd.randrange(256) for _ in range(n)) for n in [*range(1, 80), 300]]
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()
    size = np.array([len(x) for x in texts])
    assert ir.xxhash64(words, np.cumsum(size) - size, size).tolist() == [xxhash.xxh64_intdigest(x) for x in texts]


@pytest.mark.parametrize("texts", [random_texts(2, 300) + ODD, ODD, []])
def test_resampling_matches_brute_force(spark, texts):
    target = random_texts(3, 20) + [None]
    got = {r["doc_id"]: tuple(r)[1:] for r in ir.resample(frame(spark, texts), frame(spark, target)).collect()}
    counts = [Counter(crc32(f.encode()) % 10000 for t in side for f in features(t)[1]) for side in (texts, target)]
    (s, t), (total, target_total) = counts, [sum(c.values()) for c in counts]
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total + 10000) / ((s[b] + 1) * (target_total + 10000))))
    want, able = {}, []
    for i, text in enumerate(texts):
        words, found = features(text)
        weight = sum(gain(crc32(f.encode()) % 10000) for f in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = len(found), weight, score
        if len(words) >= 20:
            able.append((-score, i))
    ranks = {i: rank for rank, (_, i) in enumerate(sorted(able)[:5 * len(able) // 100], 1)}
    assert got == {i: (*x, ranks.get(i)) for i, x in want.items()}


def test_clusters_match_brute_force(spark):
    rnd = random.Random(4)
    vectors = [[rnd.choice([-1, 0, 0.26, 1]) * (i % 4) + rnd.random() / 9 for _ in range(5)] for i in range(200)]
    odd = [None, [], [1.0] * 4, [1.0] * 4 + [None], [float("nan")] * 5, [float("inf")] * 5]
    rows = [(i, v) for i, v in enumerate([*vectors, *odd, vectors[0]])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["id"]: tuple(r)[1:] for r in cluster_vectors(integer_vectors(frame, size=5), clusters=6).collect()}
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows if i < 200 or i == 206}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:6]]

    def assign():
        far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
        return {i: min((far(v, c), k) for k, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(3):
        members = [[kept[i] for i, (_, k) in assign().items() if k == n] for n in range(6)]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    best = assign()
    inertia = Counter()
    for distance, k in best.values():
        inertia[k] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert got == {i: (k, d, inertia[k], sum(inertia.values()), digest[k]) for i, (d, k) in best.items()}
    few = cluster_vectors(integer_vectors(frame.where("vec_id < 3"), size=5), clusters=6)
    assert sorted(r["distance"] for r in few.collect()) == [0, 0, 0]
    assert cluster_vectors(integer_vectors(frame.where("false"), size=5)).collect() == []


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "az\x00"])
def test_suffix_array_is_sorted(letters):
    rnd = random.Random(letters)
    texts = ["".join(rnd.choices(letters, k=rnd.randint(12, 60))).encode() for _ in range(60)]
    first = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    needed = np.array([rnd.randint(1, len(x) - 9) for x in texts])
    order = suffix_array(data, big_endian_words(data), first, needed, 10).tolist()
    wanted = {int(a) + i for a, n in zip(first, needed) for i in range(n)}
    order = [i for i in order if i in wanted]
    assert len(order) == len(wanted) == len(set(order))
    prefixes = [data[i:i + 10].tobytes() for i in order]
    assert prefixes == sorted(prefixes)
    places = [(i, x[i:i + 10]) for x in texts for i in range(len(x) - 9)]
    total = Counter(x for _, x in places)
    assert [x.tolist() for x in copied_strings(texts, 10)] == [[i for i in range(len(x) - 9) if total[x[i:i + 10]] > 1] for x in texts]


def made_up_copies():
    """Texts with shared passages, cut at various places and put into other surroundings."""
    rnd = random.Random(6)
    passages = random_texts(7, 5, 10, 30)
    texts = []
    for text in random_texts(8, 150, 1, 20):
        a = rnd.choice(passages)
        cut = sorted((rnd.randrange(len(a)), rnd.randrange(len(a))))
        texts.append(text + a[cut[0]:cut[1]] + rnd.choice(["", text, "é"]))
    return texts + ODD + texts[:3]


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_copied_strings_match_brute_force(spark, crowd):
    texts, length = made_up_copies(), 30
    data = [(t or "").encode() for t in texts]
    total = Counter(x[i:i + length] for x in data for i in range(len(x) - length + 1))
    got = {r["doc_id"]: r for r in drop_copied_strings(frame(spark, texts), length=length, gram=12, crowd=crowd).collect()}
    assert len(got) == len(texts)
    for i, x in enumerate(data):
        gone = np.zeros(len(x), bool)
        for j in range(len(x) - length + 1):
            gone[j:j + length] |= total[x[j:j + length]] > 1
        assert got[i]["kept"] == bytes(b for b, g in zip(x, gone) if not g)
        spans = [m.span() for m in re.finditer("1+", "".join("01"[int(g)] for g in gone))]
        assert [tuple(s) for s in got[i]["removed"]] == spans
    assert drop_copied_strings(frame(spark, [])).collect() == []


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_strings_that_differ_in_case_are_no_copies(spark, crowd):
    text = "The Same Words, Written Differently"
    texts = [text, text.lower(), "Before. " + text.upper(), "Before. " + text.upper() + "!", text.swapcase() + "?"]
    got = {r["doc_id"]: r["kept"].decode() for r in drop_copied_strings(frame(spark, texts), length=20, gram=8, crowd=crowd).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: "", 3: "!", 4: texts[4]}
