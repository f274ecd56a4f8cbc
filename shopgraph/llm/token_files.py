"""Token files: the ids of a whole corpus as one array in id order, cut into files, with compact boundaries.

A file holds one block::

    head      see ``_HEAD``: place of the block, counts, bytes per id, smallest document id
    ids       document ids less the smallest, Elias-Fano coded
    ends      where each document's tokens end in this block, Elias-Fano coded
    tokens    16- or 32-bit little-endian unsigned integers
    trailer   the text TOKENEND

Spark's own file writer commits the files, so lost or repeated tasks leave no partial block, and any
storage that Spark writes to will do.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopgraph.llm.elias_fano import EliasFano
from shopgraph.llm.textbytes import pieces
from shopgraph.session import Scratch

# partition, block in it, documents, those without an id (they come first), tokens, smallest id, bytes per token
_HEAD = struct.Struct("<IIQQQqB")
TRAILER = "TOKENEND"
# Tokens of one block in bytes; a longer document makes a longer block.
BLOCK_BYTES = 64 << 20
# Distinct words whose ids a worker remembers; beyond that it starts anew.
CACHED_WORDS = 1_000_000


class _Encoder:
    """Token ids of texts. Where the tokenizer drops white space, each distinct word is encoded once."""

    def __init__(self, path: str, end_id: int | None):
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_file(path), [] if end_id is None else [end_id]
        one = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = not one(" \n\t") and one("so it\nis") == one("so") + one("it") + one("is")
        # A special token is never merged with its neighbours, so it can stand between words encoded together.
        special = [(x.content, i) for i, x in self.tokenizer.get_added_tokens_decoder().items() if x.special]
        self.gap, self.gap_id = special[0] if special else (None, None)
        self._forget()

    def _forget(self) -> None:
        """The words known so far, and where the ids of each lie in one array; place 0 is the end mark."""
        self.known: dict[str, int] = {}
        self.flat, self.starts = np.array(self.end, np.uint32), np.array([0, len(self.end)])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        if self.gap and not any(self.gap in word for word in words):
            ids = np.concatenate(self._encode(
                [self.gap.join([*words[i:i + 200], ""]) for i in range(0, len(words), 200)]))
            gaps = np.flatnonzero(ids == self.gap_id)
            ends, ids = gaps - np.arange(len(gaps)), np.delete(ids, gaps)
        else:
            parts = self._encode(words)
            ends, ids = np.cumsum([len(x) for x in parts]), np.concatenate(parts)
        self.known.update(zip(words, range(len(self.starts) - 1, len(self.starts) - 1 + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, ends + len(self.flat)])
        self.flat = np.concatenate([self.flat, ids.astype(np.uint32)])

    def _parts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Places of the parts of all texts in order, and how many parts each text has."""
        if not self.by_word:
            self._forget()
            parts = self._encode(column.to_pylist())
            self.flat = np.concatenate([self.flat, *parts])
            self.starts = np.cumsum([0, len(self.end), *map(len, parts)])
            return np.arange(1, len(parts) + 1), np.ones(len(parts), np.int64)
        words = pc.ascii_split_whitespace(column)
        coded = pc.dictionary_encode(words.flatten())
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        places = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(places < 0)
        places[new] = len(self.starts) - 1 + np.arange(len(new))
        self._learn(distinct[new].tolist())
        return places[coded.indices.to_numpy()], pc.list_value_length(words).to_numpy(zero_copy_only=False)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and each text's number of ids, end mark included."""
        places, per_text = self._parts(pc.fill_null(column.cast(pa.large_string()), ""))
        ends = np.cumsum(per_text)
        places = np.insert(places, ends, 0)  # the end mark after each text
        starts = self.starts[places]
        sizes = self.starts[places + 1] - starts
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        return ids, np.diff(before[ends + np.arange(1, len(ends) + 1)], prepend=0)


# One per worker process, so that later tasks know the words of earlier ones.
_encoder = lru_cache(maxsize=2)(_Encoder)


def _encode_rows(batches: Iterator[pa.RecordBatch], path: str, end_id: int | None, kind: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(path, end_id)
    for batch, _ in pieces(batches, "text"):
        ids, sizes = encoder(batch.column(1))
        ids = np.ascontiguousarray(ids.astype(kind))
        ends = np.concatenate([[0], np.cumsum(sizes)]) * ids.itemsize
        data = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays([batch.column(0), data], ["id", "tokens"])


def _pack(batches: Iterator[pa.RecordBatch], width: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    partition, block = TaskContext.get().partitionId(), 0
    ids: list[int | None] = []
    tokens: list[bytes] = []
    held = 0

    def packed() -> pa.RecordBatch:
        known = np.array([x for x in ids if x is not None], np.int64)
        ends = np.cumsum([len(x) for x in tokens]) // width
        first = int(known[0]) if len(known) else 0
        head = _HEAD.pack(partition, block, len(ids), len(ids) - len(known), int(ends[-1]), first, width)
        data = b"".join([head, EliasFano.encode(known - first).to_bytes(), EliasFano.encode(ends).to_bytes(), *tokens])
        return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["data"])

    for batch in batches:
        for key, value in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(key.as_py())
            tokens.append(value.as_py())
            held += len(tokens[-1])
            if held >= block_bytes:
                yield packed()
                ids, tokens, held, block = [], [], 0, block + 1
    if ids:
        yield packed()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, text: str = "text", id_col: str = "doc_id",
                      end_id: int | None = 1, block_bytes: int = BLOCK_BYTES) -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending document order to folder ``path``.

    ``tokenizer`` is a tokenizers-library file that every executor can open. A null text counts as empty.
    Rows with a null id come first; rows that repeat an id are all kept, in the order of their texts. An
    empty table writes no block. Ids take two bytes each when the vocabulary allows it.

    Texts are put in order before they are encoded, so tokens are only ever written to the final files.
    """
    from tokenizers import Tokenizer

    largest = max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end_id or 0)
    width = 2 if largest < 1 << 16 else 4
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text].alias("text"))
    blocks = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(
        lambda batches: _pack(_encode_rows(batches, tokenizer, end_id, f"<u{width}"), width, block_bytes), "data binary")
    # The text writer stores the bytes of a value as they are and ends each with the separator.
    blocks.select(F.col("data").cast("string")).write.option("lineSep", TRAILER).option("maxRecordsPerFile", 1).text(path)


class TokenBlock:
    """One file's content: document ids, boundaries and tokens, the latter without a copy."""

    def __init__(self, data: bytes):
        view = memoryview(data)
        if bytes(view[-len(TRAILER):]) != TRAILER.encode():
            raise ValueError("the file does not end as a token file must")
        self.partition, self.block, self.n_docs, self.n_null, self.n_tokens, self.first, width = _HEAD.unpack_from(view)
        self.ids, size = EliasFano.from_bytes(view[_HEAD.size:])
        self.ends, more = EliasFano.from_bytes(view[_HEAD.size + size:])
        at = _HEAD.size + size + more
        self.tokens = np.frombuffer(view[at:at + self.n_tokens * width], f"<u{width}")

    def doc_ids(self) -> list[int | None]:
        return [None] * self.n_null + (self.ids.all() + self.first).tolist()

    def document(self, k: int) -> np.ndarray:
        """The tokens of the k-th document of the block."""
        return self.tokens[self.ends.select(k - 1) if k else 0:self.ends.select(k)]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["partition", "block", "id", "local_start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for data in batch.column(0):
            block = TokenBlock(data.as_buffer())
            ends = block.ends.all()
            starts = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(block.tokens[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
            same = lambda x: pa.array(np.full(block.n_docs, x, np.int64))
            columns = [same(block.partition), same(block.block), pa.array(block.doc_ids(), pa.int64()),
                       pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)


def read_token_index(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document from the files in ``path``: id, ``start`` (tokens of all documents before it),
    ``n_tokens``, ``ids_crc32`` (checksum of its ids as 32-bit little-endian integers)."""
    scratch = Scratch(spark, "token-index")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    rows = scratch.write(files.select("content").mapInArrow(
        _index, "partition long, block long, id long, local_start long, n_tokens long, ids_crc32 long"))
    # One row per block: few enough to be put in order by a single task.
    before = Window.orderBy("partition", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("partition", "block").agg(F.sum("n_tokens").alias("size")).select(
        "partition", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return scratch.finish(rows.join(blocks, ["partition", "block"]).select(
        F.col("id").alias(id_col), (F.col("base") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32"))
