"""Conversations as training rows: token ids and which of them a model is to learn.

A turn is written as ``role MARK text MARK``, where ``MARK`` is a special token of the tokenizer, so that no token
reaches from a text into what surrounds it. Whole conversations are rendered and encoded once; the learned tokens
are those between two places in the sorted token offsets, found by binary search for each learned turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "<|endoftext|>"
# Characters that are encoded together; also where a long conversation is cut, between two turns.
PART_CHARS = 1_000_000


def escape(text: str, mark: str = MARK) -> str:
    """Double the second character of everything that begins like ``mark``, so that ``mark`` can't occur."""
    return text.replace(mark[:2], mark[:2] + mark[1])


def unescape(text: str, mark: str = MARK) -> str:
    return text.replace(mark[:2] + mark[1], mark[:2])


@lru_cache(maxsize=2)
def load_tokenizer(path: str, mark: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {x.content for x in tokenizer.get_added_tokens_decoder().values() if x.special}
    if mark not in special or mark[1] == mark[2]:
        raise ValueError(f"{mark} can't mark turns: it must be a special token of {path} whose second and third characters differ")
    return tokenizer


class _Part:
    """Consecutive turns of one conversation and where the learned texts lie in them."""

    def __init__(self, key: pa.Array):
        self.key, self.pieces, self.size, self.spans = key, [], 0, []

    def add(self, role: str, text: str, mark: str, learned: bool) -> None:
        head = escape(role, mark) + mark
        body = escape(text, mark)
        start = self.size + len(head)
        if learned:
            self.spans.append((start, start + len(body)))
        self.pieces += [head, body, mark]
        self.size = start + len(body) + len(mark)


def _encode(parts: list[_Part], tokenizer) -> pa.RecordBatch:
    texts = ["".join(part.pieces) for part in parts]
    ids, loss = [], []
    for part, coded in zip(parts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        offsets, spans = np.array(coded.offsets).reshape(-1, 2), np.array(part.spans, np.int64).reshape(-1, 2)
        first = np.searchsorted(offsets[:, 0], spans[:, 0], side="left")
        end = np.searchsorted(offsets[:, 1], spans[:, 1], side="right")
        ids.append(coded.ids)
        loss.append([{"start": a, "end": b} for a, b in zip(first.tolist(), end.tolist(), strict=True)])
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([part.key for part in parts]), pa.array(texts), pa.array(ids, pa.list_(pa.int32())),
         pa.array(loss, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["id", "text", "ids", "loss"])


def _format(batches: Iterator[pa.RecordBatch], path: str, mark: str, learned: str) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(path, mark)
    parts: list[_Part] = []
    held = 0
    for batch in batches:
        keys = batch.column("id")
        for i, (key, role, text) in enumerate(zip(keys.to_pylist(), *(batch.column(x).to_pylist() for x in ("role", "text")), strict=True)):
            if held >= PART_CHARS:
                yield _encode(parts, tokenizer)
                parts, held = [], 0
            if not parts or parts[-1].key[0].as_py() != key:
                parts.append(_Part(keys.slice(i, 1)))
            before = parts[-1].size
            parts[-1].add(role or "", text or "", mark, role == learned)
            held += parts[-1].size - before
    if parts:
        yield _encode(parts, tokenizer)


def format_conversations(turns: DataFrame, tokenizer: str, id_col: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", mark: str = MARK, learned: str = "assistant") -> DataFrame:
    """Token ids of each conversation with the ranges to learn: ``id, part, text, ids, loss``.

    ``ids`` encodes ``text``, the rendered turns; ``loss`` lists the token ranges (end exclusive) that hold exactly the
    texts of the ``learned`` role. A conversation is one row, or several in the order of ``part`` if it is very long or
    was cut between two tasks; their ids one after the other are those of the whole.

    Turns are taken by number, null first; equal numbers by role, then text. A null role or text is empty, a null id
    is a conversation of its own, repeated rows stay, an empty table gives no rows, and other columns are not read.
    ``tokenizer`` is a tokenizers-library file that every executor can open.
    """
    rows = turns.select(turns[id_col].alias("id"), turns[turn].alias("turn"), turns[role].alias("role"), turns[text].alias("text"))
    # Ranges reach into a conversation, so that no task has to take a huge one alone.
    ordered = rows.repartitionByRange("id", "turn", "role", F.substring("text", 1, 50)).sortWithinPartitions("id", "turn", "role", "text")
    kind = turns.schema[id_col].dataType.simpleString()
    coded = ordered.select("id", "role", "text").mapInArrow(
        lambda batches: _format(batches, tokenizer, mark, learned), f"id {kind}, text string, ids array<int>, loss array<struct<start:int,end:int>>")
    return coded.select(F.col("id").alias(id_col), F.monotonically_increasing_id().alias("part"), "text", "ids", "loss")


class _ReadBack:
    """What the token ids of one conversation say, gathered part by part."""

    def __init__(self, key: pa.Array):
        self.key, self.turns, self.loss_chars, self.chars = key, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, ids: list[int], loss: list[dict], tokenizer, mark: str) -> None:
        decode = lambda part: tokenizer.decode(part, skip_special_tokens=False)
        text = decode(ids)
        self.chars += len(text)
        fields = text.split(mark)[:-1]
        self.turns += len(fields) // 2
        self.all.update("".join(unescape(field, mark) + "\n" for field in fields).encode())
        for span in loss:
            learned = unescape(decode(ids[span["start"]:span["end"]]), mark)
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> pa.RecordBatch:
        values = [self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars]
        return pa.RecordBatch.from_arrays([self.key, *(pa.array([x]) for x in values)],
                                          ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def _read(batches: Iterator[pa.RecordBatch], path: str, mark: str) -> Iterator[pa.RecordBatch]:
    tokenizer, current = load_tokenizer(path, mark), None
    for batch in batches:
        keys = batch.column("id")
        for i, (key, ids, loss) in enumerate(zip(*(batch.column(x).to_pylist() for x in ("id", "ids", "loss")), strict=True)):
            if current is None or current.key[0].as_py() != key:
                if current:
                    yield current.row()
                current = _ReadBack(keys.slice(i, 1))
            current.add(ids, loss, tokenizer, mark)
    if current:
        yield current.row()


def read_conversations(formatted: DataFrame, tokenizer: str, id_col: str = "conv_id", mark: str = MARK) -> DataFrame:
    """Check sums of each conversation, read back from its token ids: all turns, and what is to be learned.

    ``turns_sha256`` is over role, line feed, text, line feed of each turn; ``loss_sha256`` over the learned texts with
    nothing between them. Parts are read in order, one at a time.
    """
    kind = formatted.schema[id_col].dataType.simpleString()
    parts = formatted.select(F.col(id_col).alias("id"), "part", "ids", "loss").repartition("id").sortWithinPartitions("id", "part")
    return parts.mapInArrow(
        lambda batches: _read(batches, tokenizer, mark),
        f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").withColumnRenamed("id", id_col)
