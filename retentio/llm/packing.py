"""Packing documents into training sequences of equal attention cost.

A token costs a fixed amount, and attention inside a piece of a document
grows with the square of the piece, so a sequence holding one long piece is
dearer than one holding many short pieces. Documents are dealt out longest
first, each to the sequence that is cheapest so far and still has room.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from retentio.llm.bpe import BLOCK_BYTES, WordTable, tokenizer_path
from retentio.llm.texts import id_and_text, slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Tokens packed together inside a task; bounds its memory, not the result's quality.
BLOCK_TOKENS = 4_000_000
# Cost of a piece: LINEAR * tokens + QUADRATIC * tokens ** 2.
LINEAR, QUADRATIC = 1.0, 1 / SEQUENCE_TOKENS


def lay_out(tokens: list[int], room: int = SEQUENCE_TOKENS) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces (document, start, length, sequence, offset) of documents with so many tokens, and the number of sequences.

    Sequences hold `room` tokens each and are filled to the last one. What
    remains of the block goes to sequences whose sizes are powers of two, which
    need no padding either. A document that the cheapest sequence cannot take
    whole is cut there and goes on in the next cheapest.
    """
    pieces, sequence, rest = [], 0, []
    for doc, n in enumerate(tokens):
        for start in range(0, n - n % room, room):
            pieces.append((doc, start, room, sequence, 0))
            sequence += 1
        rest.append(n % room)
    whole, tail = divmod(sum(rest), room)
    left = [room] * whole + [1 << k for k in reversed(range(tail.bit_length())) if tail >> k & 1]
    size = list(left)
    cheapest = [(0.0, k) for k in range(len(left))]
    for doc in sorted(range(len(tokens)), key=rest.__getitem__, reverse=True):
        while rest[doc]:
            cost, k = cheapest[0]
            n = min(rest[doc], left[k])
            pieces.append((doc, tokens[doc] - rest[doc], n, sequence + k, size[k] - left[k]))
            rest[doc] -= n
            left[k] -= n
            if left[k]:
                heapq.heapreplace(cheapest, (cost + LINEAR * n + QUADRATIC * n * n, k))
            else:
                heapq.heappop(cheapest)
    return sorted(pieces), sequence + len(left)


def pack(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Training sequences of all documents, one row per piece of a document.

    doc_id, start (the document's tokens before the piece), length,
    doc_tokens (with the closing token that every document gets), sequence_id,
    offset (the piece's place in its sequence), ids (the tokens as unsigned
    32-bit little-endian numbers). Each token lies in exactly one piece and each
    sequence is filled without gaps. A null or empty text is its closing token
    alone; repeated rows are packed each; an empty table gives no rows.
    """
    path = path or tokenizer_path()
    docs = id_and_text(docs)

    def laid_out(doc_ids: list[pa.Array], ids: list[np.ndarray], tokens: list[int], first: int) -> tuple[pa.RecordBatch, int]:
        pieces, sequences = lay_out(tokens)
        doc, start, length, sequence, offset = np.array(pieces, np.int64).T
        cuts = np.append(0, np.cumsum(length * 4)).astype(np.int32)
        data = np.concatenate(ids).astype("<u4")
        columns = {
            "doc_id": pa.concat_arrays(doc_ids).take(pa.array(doc)), "start": pa.array(start), "length": pa.array(length),
            "doc_tokens": pa.array(np.array(tokens, np.int64)[doc]), "sequence_id": pa.array(first + sequence), "offset": pa.array(offset),
            "ids": pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(cuts), pa.py_buffer(data)]),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns)), sequences

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = None, ([], [], [])
        # Partition in the high bits, so that numbers never meet.
        sequence = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text", BLOCK_BYTES):
            table = table or WordTable(path)
            ids, offsets = table.encode(batch.column("text"))
            held[0].append(batch.column("doc_id"))
            held[1].append(np.insert(ids, offsets[1:], END_OF_DOCUMENT))
            held[2].extend((np.diff(offsets) + 1).tolist())
            if sum(map(len, held[1])) >= BLOCK_TOKENS:
                out, n = laid_out(*held, sequence)
                yield out
                sequence, held = sequence + n, ([], [], [])
        if held[2]:
            yield laid_out(*held, sequence)[0]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(blocks, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
