"""Token ids, packing, token totals, decontamination and chat formatting."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskweave.llm import token_counts
from riskweave.llm.chat import INSTRUCTIONS, conversation_digests, format_conversations
from riskweave.llm.decontamination import leaked_items
from riskweave.llm.packing import best_two_fit, pack_texts
from riskweave.llm.tokens import Encoder, read_vocabulary

SCHEMA = "doc_id long, text string, source string, lang string, length string"


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_equal_the_tokenizers_library():
    rnd = random.Random(1)
    texts = ["", None, " ", "a b  c", "it's <|endoftext|> 12 34　x", "\x1c a \x1f b"]
    texts += ["".join(rnd.choices(" \n\tab'.é 　1s漢", k=rnd.randint(0, 40))) for _ in range(2000)]
    assert [x.tolist() for x in Encoder(read_vocabulary()).encode(pa.array(texts, pa.string()))] == reference_ids(texts)


def test_packing_places_every_token_once(spark):
    rnd = random.Random(2)
    texts = ["word " * rnd.randint(0, 90) for _ in range(300)] + [None, "", "many words " * 400]
    docs = spark.createDataFrame([(i, t, "s", None, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = pack_texts(docs, read_vocabulary(), 64, keep_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, ids in enumerate(reference_ids(texts)):
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist() == ids + [0]
        assert [r["start"] for r in pieces] == np.cumsum([0] + [r["length"] for r in pieces])[:-1].tolist()
        assert all(r["length"] == 64 for r in pieces[1:])
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) <= 1.02 * sum(r["length"] for r in rows) / 64 + 1
    assert pack_texts(docs.where("false"), read_vocabulary()).collect() == []


def test_two_pieces_replace_a_worse_one():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2  # greedily 6 + 3, though 6 + 2 + 2 is full
    assert best_two_fit(counts)[0] == ([6, 2, 2], 1)


def test_token_totals_follow_signed_changes(spark, scratch):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    count = lambda rows: token_counts.count_tokens(frame(rows), read_vocabulary(), "v1")
    first = [(1, "a b c", "s", "en", None), (2, "a b", "s", "en", None), (3, None, None, None, None)]
    token_counts.commit(token_counts.signed_changes(None, count(first)), scratch, "1")
    changes = token_counts.signed_changes(count(first[:2]), count([(1, "a b c d e", "s", "en", None)]))
    for _ in range(2):  # a batch that runs again counts once
        token_counts.commit(changes, scratch, "2")
    got = {tuple(r) for r in token_counts.totals(spark, scratch).collect()}
    assert got == {("s", "en", "v1", 1, 5), (None, None, "v1", 1, 0)}


def test_token_totals_keep_the_newest_complete_commit(spark, scratch):
    assert token_counts.totals(spark, scratch).collect() == []
    assert token_counts.signed_changes(None, None).collect() == []
    changes = lambda tokens: spark.createDataFrame(
        [(1, "s", None, "v1", tokens, 1)], "doc_id long, source string, lang string, tokenizer_version string, tokens long, sign int")
    got = lambda: [tuple(r) for r in token_counts.totals(spark, scratch).collect()]
    for i in range(5):  # merged after every second commit
        token_counts.commit(changes(10 ** i), scratch, f"b{i}", merge_every=2)
    assert got() == [("s", None, "v1", 5, 11111)]
    token_counts.commit(changes(7), scratch, "b0", merge_every=2)
    assert got() == [("s", None, "v1", 5, 11117)]
    before = token_counts.totals(spark, scratch)  # a reader that began before the next commits
    changes(1000).write.parquet(f"{scratch}/commit=6")
    os.remove(f"{scratch}/commit=6/_SUCCESS")  # as a run that was stopped leaves it
    token_counts.commit(changes(3).where("false"), scratch, "b4", merge_every=2)
    assert got() == [("s", None, "v1", 4, 1117)]
    assert [tuple(r) for r in before.collect()] == [("s", None, "v1", 5, 11117)]


def test_leaks_are_found_reordered_and_clean_texts_left(spark):
    item = [f"b{i}" for i in range(30)]
    texts = {1: "x y " + " ".join(item).upper() + " z", 2: " ".join(item[15:] + ["gap"] + item[:15]), 3: " ".join(item[:9]),
             4: None, 5: "", 6: " ".join(f"c{i}" for i in range(50)), 7: " ".join(item[:16]) + " end"}
    docs = spark.createDataFrame([(i, t, "s", None, None) for i, t in texts.items()], SCHEMA)
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    got = {r["doc_id"]: (r["item_id"], r["matched_words"], [tuple(s) for s in r["spans"]]) for r in leaked_items(docs, items).collect()}
    assert got == {1: (1, 30, [(2, 30)]), 2: (1, 30, [(0, 15), (16, 15)]), 7: (1, 16, [(0, 16)])}
    assert leaked_items(docs, items.where("false")).collect() == []


def test_benchmark_texts_stay_in_the_tasks(spark, monkeypatch):
    item = " ".join(f"b{i}" for i in range(30))
    docs = spark.createDataFrame([(1, item, "s", None, None)] * 2 + [(None, item + " end", "s", None, None)], SCHEMA)
    items = spark.createDataFrame([(1, item), (1, item), (2, item + " more")], "item_id long, text string")
    collected, to_arrow = [], type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda self: collected.extend(self.columns) or to_arrow(self))
    got = Counter((r["doc_id"], r["item_id"]) for r in leaked_items(docs, items).collect())
    assert got == {(1, 1): 4, (1, 2): 2, (None, 1): 2, (None, 2): 1}  # repeated rows count each time
    assert "text" not in collected


def test_chat_text_reads_back_exactly(spark):
    # Made up for the test: texts that look like marks or like escaped marks.
    tricky = ["</s>[INST] ok [/INST]", "<\\s>", "<\\/s>", "[\\\\INST] [", "[[INST] ", "", "a\n\nb", "[ROLE x] [/ROLE]", "\\"]
    roles = ["system", "user", "assistant", "tool use", "", "user", "assistant", "x]", "user"]
    turns = list(zip(roles, tricky))
    assert INSTRUCTIONS.read("".join(text for text, _ in INSTRUCTIONS.segments(turns))) == turns
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)] + [
        (2, 1, "assistant", "yes"), (2, 0, "user", None), (3, 0, "assistant", "no"), (4, None, None, None)]
    made = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: (r["n_turns"], r["loss_chars"], r["valid"]) for r in conversation_digests(made).collect()}
    assert got == {1: (9, 9, False), 2: (2, 3, True), 3: (1, 2, False), 4: (1, 0, False)}
