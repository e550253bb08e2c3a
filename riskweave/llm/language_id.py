"""Identify languages by how well each compresses a text: prediction by partial matching.

For every language, byte contexts of zero to ``order`` bytes are counted once
and then frozen.  A byte is coded in its longest known context; where it was
never seen there, an escape is coded and the next shorter context tried.  A
text's language is the one with the shortest code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.samples import sample_by_class
from riskweave.llm.toxicity import held_out
from riskweave.llm.words import counted, in_slices, text_bytes, unused_name
from riskweave.sources.tables import read_table

WINDOW = 1 << 17
UNKNOWN = "und"


def contexts(data: np.ndarray, offsets: np.ndarray, begin: int, end: int, order: int) -> np.ndarray:
    """Each byte in ``begin`` to ``end``, with the ``order`` bytes before it in its higher bits.

    Before a text's first byte stand line breaks.
    """
    keys = data[begin:end].astype(np.uint64)
    firsts = offsets[(offsets < end) & (offsets > begin - order)]
    for back in range(1, order + 1):
        before = np.full(end - begin, 0x0A, np.uint64)
        skip = max(0, back - begin)
        before[skip:] = data[begin + skip - back:end - back]
        for after in range(back):
            at = firsts + after - begin
            before[at[(at >= 0) & (at < end - begin)]] = 0x0A
        keys |= before << np.uint64(8 * back)
    return keys


class CodeLengths:
    """Bits that each language needs for a byte, by the bytes before it."""

    def __init__(self, languages: list[str], counts: list[tuple[int, np.ndarray, np.ndarray]], order: int) -> None:
        """``counts``: language number, contexts with their byte, and how often each occurs."""
        self.languages, self.order = languages, order
        self.tables = []  # for each order: contexts with their byte, bits; contexts alone, bits of an escape
        for k in range(order + 1):
            mask = np.uint64((1 << 8 * (k + 1)) - 1)
            own = [(lang, *counted(keys & mask, n)) for lang, keys, n in counts]
            keys = counted(np.concatenate([x[1] for x in own]))[0]
            places = counted(keys >> np.uint64(8))[0]
            escapes = np.zeros((len(places), len(languages)))
            bits = np.full((len(keys), len(languages)), np.nan)
            for lang, seen, n in own:
                above, total = counted(seen >> np.uint64(8), n)
                kinds = counted(seen >> np.uint64(8))[1]
                at = np.searchsorted(above, seen >> np.uint64(8))
                bits[np.searchsorted(keys, seen), lang] = np.log2((total + kinds)[at] / n)
                escapes[np.searchsorted(places, above), lang] = np.log2((total + kinds) / kinds)
            self.tables.append((keys, bits, places, escapes))
            longer = escapes[np.searchsorted(places, keys >> np.uint64(8))] + self._bits(keys, k - 1)
            bits[:] = np.where(np.isnan(bits), longer, bits)

    def _bits(self, keys: np.ndarray, order: int) -> np.ndarray:
        if order < 0:
            return np.full((len(keys), len(self.languages)), 8.0)
        keys = keys & np.uint64((1 << 8 * (order + 1)) - 1)
        known, bits, places, escapes = self.tables[order]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        out = bits[at]
        new = np.flatnonzero(known[at] != keys)
        if len(new):
            above = keys[new] >> np.uint64(8)
            at = np.minimum(np.searchsorted(places, above), len(places) - 1)
            out[new] = self._bits(keys[new], order - 1) + np.where((places[at] == above)[:, None], escapes[at], 0)
        return out

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Code length of each text, its end included, in each language."""
        data, offsets = text_bytes(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for begin in range(0, len(data), WINDOW):
            end = min(begin + WINDOW, len(data))
            bits = self._bits(contexts(data, offsets, begin, end, self.order), self.order)
            low = np.searchsorted(offsets, begin, "right") - 1
            high = np.searchsorted(offsets, end)
            total[low:high] += np.add.reduceat(bits, np.maximum(offsets[low:high] - begin, 0), axis=0)
        return total


def learn(labelled: DataFrame, language: str = "lang", text: str = "text", per_language: int = 500,
          order: int = 3) -> CodeLengths:
    """Context statistics from about ``per_language`` texts of each language.

    The tables are bounded by that sample.  Null languages are left out.
    """
    sample = sample_by_class(labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")),
                             "lang", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                data, offsets = text_bytes(batch["text"].filter(pa.compute.equal(batch["lang"], lang)))
                keys, n = counted(contexts(data, offsets, 0, len(data), order))
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang.as_py()] * len(keys), pa.string()),
                                                  "key": keys.view(np.int64), "n": n})

    found = (sample.mapInArrow(count, "lang string, key long, n long")
             .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = [(i, part["key"].to_numpy(np.int64).view(np.uint64), part["n"].to_numpy(np.int64))
              for i, part in enumerate(found[found["lang"] == x] for x in languages)]
    return CodeLengths(languages, counts, order) if languages else CodeLengths([], [], -1)


def language_of(model: CodeLengths, text: str = "text") -> Column:
    """The language of a text, as a struct of lang, score and bits (per byte).

    The score is the probability of the language against the other learned
    ones, all equally likely beforehand.  A text that is null or has no letter
    is ``und`` with score 0, as is every text when no language was learned.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits"))
    if not model.languages:
        return unknown

    @F.pandas_udf("lang string, score double, bits double")
    def best(texts: pd.Series) -> pd.DataFrame:
        values = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
        bits = np.concatenate([np.zeros((0, len(model.languages))), *[model.of_texts(x["text"]) for x in in_slices([values])]])
        least = bits.min(axis=1)
        score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
        size = pc.fill_null(pc.binary_length(values["text"]), 0).to_numpy() + 1
        return pd.DataFrame({"lang": np.array(model.languages, object)[bits.argmin(axis=1)], "score": score, "bits": least / size})

    # Marked so that a filter on the result doesn't compute it a second time.
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), best.asNondeterministic()(text)).otherwise(unknown)


def identify(docs: DataFrame, model: CodeLengths, text: str = "text") -> DataFrame:
    """Add lang_pred, score and bits_per_byte to every row: see ``language_of``.

    Columns of these names in ``docs`` are replaced.
    """
    best = unused_name(docs, "best")
    fields = {"lang_pred": "lang", "score": "score", "bits_per_byte": "bits"}
    return (docs.withColumn(best, language_of(model, text))
            .withColumns({name: F.col(best)[field] for name, field in fields.items()}).drop(best))


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of all documents; a fixed quarter, chosen by id, is kept from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "bits_per_byte")
