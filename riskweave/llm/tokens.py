"""Token ids of many texts at once under a byte-level BPE vocabulary.

Texts repeat most of their words.  A token never crosses from a character into
a blank that begins a word, so texts are cut there, each distinct piece of a
batch is encoded once, and the ids are put together again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from riskweave.llm.words import text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 12 << 20

# Bytes that may begin white space: ASCII blanks, and the lead bytes of wider ones.
_maybe_space = np.zeros(256, bool)
_maybe_space[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary in rank format: one base64 token and its id a line.

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


SPECIAL = "<|endoftext|>"  # its id follows those of the vocabulary


class Encoder:
    """Encodes texts; the string that names the special token becomes that token."""

    def __init__(self, vocabulary: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = tiktoken.Encoding("byte_bpe_special", pat_str=PATTERN, mergeable_ranks=ranks,
                                         special_tokens={SPECIAL: max(ranks.values()) + 1})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The uint32 ids of each text in turn; none for a null or empty text."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
        at = 0
        while at < len(texts):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES)))
            yield from self._with_special(texts.slice(at, to - at))
            at = to

    def _with_special(self, texts: pa.Array) -> list[np.ndarray]:
        found = np.flatnonzero(pc.fill_null(pc.match_substring(texts, SPECIAL), False))
        ids = self._encode_slice(texts)
        for i in found:
            ids[i] = self.special.encode_to_numpy(texts[i].as_py(), allowed_special="all").astype(np.uint32)
        return ids

    def _encode_slice(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = text_bytes(texts)
        begins_piece = data == 0x20
        begins_piece[:-1] &= ~_maybe_space[data[1:]]
        begins_piece[offsets[:-1]] = True
        cut = np.append(np.flatnonzero(begins_piece), len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cut) - 1, [None, pa.py_buffer(cut), pa.py_buffer(data)])
        # Each text's last piece ends before the line break that closes the text.
        last = np.searchsorted(cut, offsets[1:]) - 1
        mask = np.zeros(len(pieces), bool)
        mask[last] = True
        bare = pa.array([data[cut[i]:cut[i + 1] - 1].tobytes() for i in last], pa.large_binary())
        pieces = pc.replace_with_mask(pieces, pa.array(mask), bare).dictionary_encode()
        ids, starts, counts = self._encode_pieces(pieces.dictionary)
        which = pieces.indices.to_numpy()
        size = counts[which]
        after = np.cumsum(size)
        take = np.arange(after[-1]) + np.repeat(starts[which] - (after - size), size)
        return np.split(ids[take], after[last[:-1]])

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces' ids, and where each piece's begin and how many they are."""
        _, offsets, data = pieces.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(pieces) + 1]
        data = np.append(np.frombuffer(data, np.uint8)[:offsets[-1]], np.zeros(2, np.uint8))
        sizes = np.diff(offsets)
        # Other pieces than a blank before a word would run into the piece before them.
        follows = (data[offsets[:-1]] == 0x20) & (sizes > 1) & ~_maybe_space[data[offsets[:-1] + 1]]
        heads = [self.encoding.encode_to_numpy(x.decode()) for x in pieces.filter(pa.array(~follows)).to_pylist()]
        joined = self.encoding.encode_to_numpy(data[:-2][np.repeat(follows, sizes)].tobytes().decode())
        ends = np.searchsorted(np.cumsum(self.lengths[joined]), np.cumsum(sizes[follows]), "right")
        counts = np.zeros(len(pieces), np.int64)
        counts[~follows] = [len(x) for x in heads]
        counts[follows] = np.diff(ends, prepend=0)
        starts = np.zeros(len(pieces), np.int64)
        starts[~follows] = np.cumsum(counts[~follows]) - counts[~follows]
        starts[follows] = counts[~follows].sum() + np.cumsum(counts[follows]) - counts[follows]
        return np.concatenate([*heads, joined]).astype(np.uint32), starts, counts
