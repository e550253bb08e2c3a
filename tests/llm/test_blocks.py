"""Totals over blocks, whatever their number and the session's settings."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskweave.llm.blocks import shared_totals, with_totals
from riskweave.llm.language_model import score_texts
from riskweave.llm.ngram_join import ngram_components
from riskweave.llm.words import counted, in_slices, mix

SCHEMA = "block int, key long"


@pytest.mark.parametrize("fan_bits", [8, 2, 1])
def test_totals_through_several_levels(spark, fan_bits):
    rng = np.random.default_rng(1)
    rows = [(int(b), int(k)) for b, k in zip(rng.integers(0, 13, 900), rng.integers(0, 200, 900))]
    blocked = spark.createDataFrame(rows, SCHEMA)

    def keys(table):
        found = mix(table["key"].to_numpy().astype(np.uint64))
        return counted(found, np.stack([np.ones(len(found), np.int64), np.arange(len(found)) * 0 + 2]))

    def totals(table, told):
        found, own = keys(table)
        every = with_totals(own, told)
        assert (every[1] == 2 * every[0]).all()
        return pa.table({"key": found.view(np.int64), "n": every[0]})

    told = shared_totals(blocked, 13, keys, fan_bits)
    got = blocked.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(totals, "key long, n long").distinct().collect()
    want = Counter(int(mix(np.array([k], np.uint64)).view(np.int64)[0]) for _, k in rows)
    assert {tuple(r) for r in got} == set(want.items()) and len(got) == len(want)


def test_results_do_not_depend_on_shuffle_partitions(spark):
    texts = [" ".join(f"w{(i * j) % 17}" for j in range(i % 40)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (1, 2, 32):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            scores = {r["doc_id"]: round(r["score"], 9) for r in score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
            found.append((scores, sorted(map(tuple, ngram_components(docs).collect()))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2]


def test_slices_hold_all_rows_and_few_bytes():
    texts = pa.array(["a" * n for n in (5, 0, 70, 3, 3, 30, 1)] + [None, "é"])
    slices = list(in_slices([pa.RecordBatch.from_arrays([texts], ["text"])], most=10))
    assert pa.chunked_array([x["text"] for x in slices]).to_pylist() == texts.to_pylist()
    assert all(len(x) == 1 or sum(len(t or "") for t in x["text"].to_pylist()) <= 10 for x in slices)
