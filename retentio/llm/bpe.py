"""Byte-level BPE through tables of distinct words.

Text is cut into words exactly as a byte-level BPE tokenizer cuts it. Each
block of documents gets a table of its distinct words; a word is encoded
once, and its ids are joined back at every position where it stands. Decoding
joins each id with its piece of text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.texts import id_and_text, slices, text_buffers

TOKENIZER_FILE = "byte_bpe_50k.json"

# Text handled at once inside a task; a longer document is handled alone.
BLOCK_BYTES = 2_000_000
# Rows decoded at once inside a task.
DECODED_ROWS = 1000
# Distinct words remembered between blocks; beyond that the table starts anew.
MOST_WORDS = 400_000

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
# Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# English endings that are words of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def char_class(code: int) -> int:
    kind = unicodedata.category(chr(code))[0]
    return SPACE if code in WHITE_SPACE else {"L": LETTER, "N": NUMBER}.get(kind, OTHER)


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """The pieces and the special tokens of a tokenizer file, with their ids."""
    with open(path, encoding="utf-8") as file:
        kept = json.load(file)
    model, steps, special = kept["model"], kept["pre_tokenizer"], {t["content"]: t["id"] for t in kept["added_tokens"]}
    if model["type"] != "BPE" or steps["type"] != "ByteLevel" or steps["add_prefix_space"] or kept["normalizer"]:
        raise ValueError(f"{path} is no plain byte-level BPE")
    # Byte-level files show printable bytes as themselves and the others as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    pieces = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in model["vocab"].items() if piece not in special}
    return pieces, {text.encode(): i for text, i in special.items()}


class WordTable:
    """Encodes blocks of documents, remembering the ids of words seen before."""

    def __init__(self, path: str):
        import tiktoken

        pieces, self.special = read_vocabulary(path)
        # Many words go through one call, with a zero byte between them.
        self.words = tiktoken.Encoding("words", pat_str=r"[^\x00]+|\x00", mergeable_ranks=pieces, special_tokens={})
        self.odd_words = tiktoken.Encoding("odd words", pat_str=r"[\s\S]+", mergeable_ranks=pieces, special_tokens={})
        self.between = pieces[b"\x00"]
        self.classes = np.full(0x110000, UNKNOWN, np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.pool = np.zeros(0, np.uint32)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)

    def _class_of(self, codes: np.ndarray) -> np.ndarray:
        found = self.classes[codes]
        if (found == UNKNOWN).any():
            for code in np.unique(codes[found == UNKNOWN]).tolist():
                self.classes[code] = char_class(code)
            found = self.classes[codes]
        return found

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """The class of each byte's character."""
        ascii_classes = self._class_of(np.arange(128))
        out = ascii_classes[data & 0x7F]
        lead = np.flatnonzero(data >= 0xC0)
        if len(lead):
            b = data[lead].astype(np.int64)
            size = 2 + (b >= 0xE0) + (b >= 0xF0)
            code = b & (0x7F >> size)
            for k in range(1, 4):
                more = size > k
                code[more] = (code[more] << 6) | (data[lead[more] + k] & 0x3F)
            kind = self._class_of(code)
            for k in range(4):
                more = size > k
                out[lead[more] + k] = kind[more]
        return out

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions where words start; every document starts a new word."""
        n = len(data)
        if not n:
            return np.zeros(0, np.int64)
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        whole = []
        text = data.tobytes()
        for special in self.special:
            at = text.find(special)
            while at >= 0:
                end = at + len(special)
                if not edge[at + 1:end].any():
                    edge[[at, end]] = True
                    whole.append((at, end))
                at = text.find(special, end)
        edge = edge[:n]
        kind = self._classes(data)
        start = edge.copy()
        start[1:] |= kind[1:] != kind[:-1]
        # The last character of white space before a word stands apart from the rest, and a blank joins the word.
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:])
        start[last[data[last] == 0x20] + 1] = False
        while len(last):
            inside = (data[last] & 0xC0) == 0x80
            start[last[~inside]] = True
            last = last[inside] - 1
        quote = np.flatnonzero((data == 0x27) & start)
        for ending in ENDINGS:
            size = len(ending)
            found = quote[quote + size < n]
            for k, letter in enumerate(ending.encode(), 1):
                found = found[(data[found + k] == letter) & ~edge[found + k]]
            start[found + 1] = False
            start[(found + size + 1)[found + size + 1 < n]] = True
        for at, end in whole:
            start[at + 1:end] = False
        return np.flatnonzero(start)

    def _learn(self, words: list[bytes]) -> None:
        """Adds words to the table. Special tokens and words with a zero byte in them are encoded apart."""
        odd = [w for w in words if w in self.special or 0 in w]
        plain = [w for w in words if w not in self.special and 0 not in w] if odd else words
        ids = np.array(self.words.encode_ordinary(b"\x00".join([*plain, b""]).decode()), np.uint32)
        ends = np.flatnonzero(ids == self.between)
        count = np.diff(ends, prepend=-1) - 1
        parts = [ids[ids != self.between]]
        for word in odd:
            own = [self.special[word]] if word in self.special else self.odd_words.encode_ordinary(word.decode())
            parts.append(np.array(own, np.uint32))
        count = np.concatenate([count, [len(x) for x in parts[1:]]]).astype(np.int64)
        self.known.update(zip([*plain, *odd], range(len(self.first), len(self.first) + len(count)), strict=True))
        self.first = np.concatenate([self.first, len(self.pool) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.pool = np.concatenate([self.pool, *parts])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of texts, and each text's offsets into them."""
        data, offsets = text_buffers(column)
        starts = self.word_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.known) > MOST_WORDS:
            self.forget()
        ends = np.append(starts, len(data)).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        held, cuts = text_buffers(words.dictionary)
        raw, cuts = held.tobytes(), cuts.tolist()
        distinct = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        word = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        count = self.count[word]
        after = np.cumsum(count)
        ids = self.pool[np.repeat(self.first[word] - (after - count), count) + np.arange(after[-1])]
        return ids, np.append(0, after)[np.searchsorted(starts, offsets)]


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token ids of every whole text: doc_id, ids (array of int).

    Strings of special tokens inside a text get the special id, as in the
    tokenizers library; nothing is added, cut or padded. A null text counts as
    empty and has no ids. Repeated rows are encoded each.
    """
    path = path or tokenizer_path()
    docs = id_and_text(docs)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in slices(batches, "text", BLOCK_BYTES):
            table = table or WordTable(path)
            ids, offsets = table.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.mapInArrow(blocks, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The text that each row's ids stand for: doc_id, text. No ids, or null, give an empty text."""
    path = path or tokenizer_path()
    encoded = encoded.select("doc_id", F.coalesce(F.col("ids"), F.array().cast("array<int>")).alias("ids"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in (b.slice(k, DECODED_ROWS) for b in batches for k in range(0, b.num_rows, DECODED_ROWS)):
            if table is None:
                by_id = {i: piece for known in read_vocabulary(path) for piece, i in known.items()}
                table = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy().astype(np.int64)
            data, ends = text_buffers(table.take(lists.values.slice(offsets[0], offsets[-1] - offsets[0])))
            raw, cuts = data.tobytes(), ends[offsets - offsets[0]].tolist()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.mapInArrow(blocks, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
