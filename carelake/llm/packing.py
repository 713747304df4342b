"""Packing of token ids into training sequences of one length, with balanced attention cost.

A document costs its length for the layers that look at single tokens and the square of its length for
attention. Documents go from the longest down, each into the cheapest sequence that has room for it, so
sequences take about equally long to train on. The last gaps are filled by cutting documents.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.blank_words import number_words, word_places
from carelake.llm.tables import read
from carelake.llm.words import slices, utf8
from carelake.session import ensure_importable_on_workers

VOCABULARY, END_ID = "word_bpe_49k.json", 2
SEQUENCE = 4096
# Cost of a token besides attention, as so many tokens attended to: 6 times a model width of 4096.
TOKEN_COST = 24_576
# A task packs documents together once they hold this many tokens.
WINDOW_TOKENS = 1 << 21
SLICE_BYTES, CACHED_WORDS = 1 << 20, 400_000


# Byte-level vocabularies write a byte as the character of that number if it is printable, and the others
# in order as characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _simplified(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text with fewer distinct words but the same ids: A-Z in lower case, and where words can be cut.

    A letter may change only if no combining mark can follow it, and an apostrophe may belong to the
    letters after it. Strings of special tokens must stay whole.
    """
    following = np.append(data[1:], np.uint8(0x20))
    if ((data == ord("<")) & (following == ord("|"))).any():
        return data, np.zeros(0, np.int64)
    data = np.where((data >= 65) & (data <= 90) & (following < 128), data + np.uint8(32), data)
    letter = (data | 32 >= 97) & (data | 32 <= 122)
    other = ~letter & (data < 128)
    ends = letter[:-1] & other[1:] | other[:-1] & (data[:-1] != ord("'")) & letter[1:]
    return data, np.flatnonzero(ends) + 1


class Encoder:
    """Token ids of whole texts by a tokenizer that lower-cases them, drops white space and encodes runs of
    letters on their own. Each distinct word is encoded once, and its ids are put in wherever it occurs.
    """

    def __init__(self, definition: str):
        self.tokenizer = _tokenizer(definition)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Position of each word in the table of known words."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self._forget()
            new = words
        if new:
            # A lower-case word needs no more than the model; splitting and normalizing would leave it as it is.
            merge, ids, sizes, plain, rest = self.tokenizer.model.tokenize, [], [], [], []
            for w in new:
                if w.isalpha() and w == w.lower() and is_normalized("NFC", w):
                    coded = [t.id for t in merge(w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
                    ids += coded
                    sizes.append(len(coded))
                    plain.append(w)
                else:
                    rest.append(w)
            for coded in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False):
                ids += coded.ids
                sizes.append(len(coded.ids))
            self.known.update(zip(plain + rest, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Ids of each text, with ``end_id`` after the last."""
        data, offsets = utf8(texts)
        for low, high in slices(offsets, SLICE_BYTES):
            part, cuts = _simplified(data[offsets[low]:offsets[high]])
            first, last, rows = word_places(part, offsets[low:high + 1] - offsets[low], cuts)
            numbers, words = number_words(part, first, last)
            word = self._learn(words.to_pylist())[numbers]
            size = self.starts[word + 1] - self.starts[word]
            ends = np.r_[0, np.cumsum(size)]
            ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[word] - ends[:-1], size)]
            for a, b in zip(ends[rows[:-1]], ends[rows[1:]]):
                yield np.append(ids[a:b], np.uint32(end_id))


def pack(lengths: np.ndarray, sequence: int, token_cost: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces (document, start, length, sequence number, offset) and the capacity of each sequence.

    All sequences are full. What is left over for the last one goes into shorter ones, each as long as a
    power of two. No document is cut as long as some sequence has room for it.
    """
    total = int(lengths.sum())
    rest = [1 << k for k in range(sequence.bit_length() - 1, -1, -1) if total % sequence >> k & 1]
    capacity = np.array([sequence] * (total // sequence) + rest, np.int64)
    free, cost, pieces = capacity.copy(), np.zeros(len(capacity)), []
    waiting = [(-min(int(n) - s, sequence), i, s) for i, n in enumerate(lengths) for s in range(0, int(n), sequence)]
    heapq.heapify(waiting)
    while waiting:
        length, document, start = heapq.heappop(waiting)
        length = -length
        room = free >= length
        if not room.any():
            room = free > 0
        at = int(np.where(room, cost, np.inf).argmin())
        placed = min(length, int(free[at]))
        pieces.append((document, start, placed, at, capacity[at] - free[at]))
        free[at] -= placed
        cost[at] += placed * (placed + token_cost)
        if placed < length:
            heapq.heappush(waiting, (placed - length, document, start + placed))
    return np.array(pieces, np.int64).reshape(-1, 5), capacity


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, sequence: int = SEQUENCE,
                   token_cost: int = TOKEN_COST, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Pieces of documents in sequences of ``sequence`` tokens.

    Per piece: doc_id, start (tokens of its document before it), length, ids (little-endian 32-bit numbers),
    doc_tokens, sequence_id, offset (its place in the sequence) and sequence_tokens (how long that is).

    Sequences are full. Only where a task's documents end, some are shorter; each of these is as long as a
    power of two, so nothing is padded. Documents are packed with others of their partition, about
    ``window_tokens`` at a time, without a shuffle; the same partitions give the same sequences. Input
    sorted by topic should be shuffled before.

    A null text is empty and consists of ``end_id`` alone. Repeated rows are documents of their own, as are
    rows without a doc_id. An empty table has no pieces. Other columns are ignored. ``tokenizer_file`` is
    read by the driver and travels with the tasks. It must work like
    the one :class:`Encoder` describes.
    """
    if sequence & sequence - 1:
        raise ValueError("the length of a sequence must be a power of two")
    ensure_importable_on_workers(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, names, texts, size = Encoder(definition.value), [], [], 0
        number = TaskContext.get().partitionId() << 40

        def flush():
            nonlocal number
            pieces, capacity = pack(np.array([len(t) for t in texts]), sequence, token_cost)
            document, start, length, at, offset = pieces.T
            ids = [texts[d][s:s + n].astype("<u4").tobytes() for d, s, n in pieces[:, :3]]
            out = pa.RecordBatch.from_arrays([
                pa.concat_arrays(names).take(pa.array(document)), *map(pa.array, (start, length)), pa.array(ids, pa.binary()),
                pa.array(np.array([len(t) for t in texts])[document]), *map(pa.array, (number + at, offset, capacity[at]))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens"])
            number += len(capacity)
            return out

        for batch in batches:
            begun = 0
            for row, ids in enumerate(encoder.encode(batch["text"], end_id)):
                texts.append(ids)
                size += len(ids)
                if size >= window_tokens:
                    names.append(batch["doc_id"].slice(begun, row + 1 - begun))
                    yield flush()
                    names, texts, size, begun = [], [], 0, row + 1
            names.append(batch["doc_id"].slice(begun))
        if texts:
            yield flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pieces_of, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_tokens long")


def run_pack_documents(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens, by default with the word vocabulary in TOKENIZER_DIR;
    a checksum stands for the ids of each piece."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = pack_documents(read(spark, source_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
