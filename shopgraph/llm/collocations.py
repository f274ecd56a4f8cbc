"""Phrases whose words keep company more often than their parts would suggest.

Every word opens one window: itself and the words after it in its piece, padded with nulls at the piece's end.
Only these longest windows are counted. A ROLLUP over their columns then sums them into the counts of all shorter
phrases, since each occurrence of a phrase is the beginning of exactly one window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.llm.textbytes import Texts, mix, pieces
from shopgraph.session import Scratch

# Phrases do not reach across these characters; blanks part the words within a piece.
BREAKS, BLANKS = b".,;:!?\x0A\x0B\x0C\x0D", b"\x20\x09"
# Scores count in millionths.
SCALE = 1_000_000
# Words that a task counts together before it hands them on.
COUNTED_TOGETHER = 1_000_000

_PACKED = pa.ipc.IpcWriteOptions(compression="zstd")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BREAKS, _BLANKS = np.zeros(256, np.int32), np.zeros(256, bool)
_BREAKS[list(BREAKS)], _BLANKS[list(BREAKS + BLANKS)] = 1, True


def _words(batch: pa.RecordBatch, texts: Texts) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """All words in order, for each whether the next one follows in the same piece, and their languages."""
    gaps = _BLANKS[texts.data]
    starts, ends = texts.spans(gaps)
    owner = texts.owner(starts)
    place = np.cumsum(_BREAKS[texts.data])[starts]
    linked = np.zeros(len(starts), bool)
    linked[:-1] = (owner[1:] == owner[:-1]) & (place[1:] == place[:-1])
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[texts.data[~gaps]])])
    return words, linked, batch.column("lang").take(pa.array(owner))


def _join_codes(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct pairs of two codes: each row's number, and a row that holds each pair."""
    _, first, code = np.unique(left * np.int64(right.max(initial=0) + 1) + right, return_index=True, return_inverse=True)
    return code, first


def _sums(codes: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, np.int64)
    np.add.at(out, codes, counts)
    return out


def _count(held: list[tuple[pa.Array, np.ndarray, pa.Array]], order: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Count the windows of the held words and pack them by the bucket of their language and first two words."""
    words = pa.chunked_array([x[0] for x in held]).combine_chunks().dictionary_encode()
    linked, codes = np.concatenate([x[1] for x in held]), words.indices.to_numpy().astype(np.int64) + 1
    langs = pa.chunked_array([x[2] for x in held]).combine_chunks().dictionary_encode()
    columns = [langs.indices.to_numpy().astype(np.int64), codes]
    for k in range(1, order):
        # Each further column leads by one word more, while the piece goes on.
        follows = np.append(linked[k - 1:], np.zeros(k - 1, bool)) & (columns[-1] > 0)
        columns.append(np.where(follows, np.roll(codes, -k), 0))
    group, rows = columns[0], np.arange(len(codes))
    for column in columns[1:]:
        group, rows = _join_codes(group, column)
    counts = np.bincount(group, minlength=len(rows))
    columns = [c[rows] for c in columns]
    hashed = lambda x: np.append(np.uint64(0), (t := Texts(x)).hashes(t.offsets[:-1], t.offsets[1:]))
    word, lang = hashed(words.dictionary), hashed(langs.dictionary)
    bucket = lang[columns[0] + 1]
    for column in columns[1:3]:
        bucket = mix(bucket ^ word[column])
    bucket = (bucket % np.uint64(buckets)).astype(np.int64)
    order_by = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order_by], np.arange(buckets + 1))
    taken = [pc.take(langs.dictionary, pa.array(columns[0][order_by]))]
    for column in columns[1:]:
        taken.append(pc.take(words.dictionary, pa.array(column[order_by] - 1, mask=column[order_by] == 0)).cast(pa.string()))
    table = pa.RecordBatch.from_arrays([*taken, pa.array(counts[order_by])], [str(k) for k in range(order + 2)])
    for k in np.flatnonzero(np.diff(ends)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=_PACKED) as writer:
            writer.write_batch(table.slice(ends[k], ends[k + 1] - ends[k]))
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["bucket", "windows"])


def _windows(batches: Iterator[pa.RecordBatch], order: int, buckets: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch, texts in pieces(batches, "text"):
        held.append(_words(batch, texts))
        size += len(held[-1][1])
        if size >= COUNTED_TOGETHER:
            yield from _count(held, order, buckets)
            held, size = [], 0
    if size:
        yield from _count(held, order, buckets)


def _merge(packed: pa.Table, order: int, least: int) -> pa.Table:
    """Add up the windows of one bucket. What is too rare for a phrase is cut back to its first words."""
    table = pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in packed["windows"])
    coded = pa.chunked_array([c for k in range(1, order + 1) for c in table.column(k).chunks]).combine_chunks().dictionary_encode()
    codes = pc.fill_null(coded.indices, -1).to_numpy().astype(np.int64).reshape(order, -1) + 1
    langs = table.column(0).combine_chunks().dictionary_encode()
    prefixes, code = [], langs.indices.to_numpy().astype(np.int64)
    for column in codes:
        code, _ = _join_codes(code, column)
        prefixes.append(code)
    counts = table.column(order + 1).to_numpy()
    keep = np.ones(len(counts), bool)
    for k in range(1, order):  # the first word stays in any case: other buckets have windows with it too
        keep &= _sums(prefixes[k], counts, prefixes[k].max() + 1)[prefixes[k]] >= least
        codes[k] *= keep
    code, rows = langs.indices.to_numpy().astype(np.int64), None
    for column in codes:
        code, rows = _join_codes(code, column)
    names = [pc.take(coded.dictionary, pa.array(c[rows] - 1, mask=c[rows] == 0)) for c in codes]
    return pa.table([pc.take(langs.dictionary, pa.array(langs.indices.to_numpy()[rows])), *names, pa.array(_sums(code, counts, len(rows)))],
                    ["lang", *(f"w{k + 1}" for k in range(order)), "c"])


def longest_windows(texts: DataFrame, order: int, least: int) -> DataFrame:
    """How often windows of ``order`` words occur: ``lang, w1, w2, ..., c``; missing words are null.

    Tasks count their own windows and pack them into buckets by their first two words, which moves far fewer and
    smaller rows than one per window. Beginnings that stand ``least`` times keep their exact sums.
    """
    columns = ", ".join(f"w{k + 1} string" for k in range(order))
    buckets = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.mapInArrow(lambda batches: _windows(batches, order, buckets), "bucket int, windows binary")
    return packed.groupBy("bucket").applyInArrow(lambda table: _merge(table, order, least), f"lang string, {columns}, c long")


def phrase_counts(windows: DataFrame, order: int, least: int) -> DataFrame:
    """Occurrences of all phrases that stand at least ``least`` times, and of each language's words.

    ``size`` tells how many of the word columns belong to the phrase; with 0 the row counts all words.
    """
    names = [f"w{k + 1}" for k in range(order)]
    summed = windows.rollup("lang", *names).agg(
        F.sum("c").alias("f"), F.grouping_id().alias("level"))
    size = reduce(lambda rest, k: rest.when(F.col("level") == (1 << k) - 1, order - k), range(1, order + 1), F.when(F.col("level") == 0, order))
    sized = summed.withColumn("size", size).where(F.col("size").isNotNull())
    # A null inside the phrase is padding: the window is shorter than the phrase would be.
    whole = reduce(lambda a, b: a & b, ((F.col("size") < k + 1) | F.col(w).isNotNull() for k, w in enumerate(names)))
    return sized.where(whole & ((F.col("f") >= least) | (F.col("size") == 0))).drop("level")


def _phrase(words: list[str]) -> Column:
    return F.concat_ws(" ", *words)


def _with_parts(phrases: DataFrame, known: DataFrame, names: list[str]) -> DataFrame:
    """Add the count of every phrase's beginnings and endings, and from them its weakest cut."""
    cuts = []
    for k in range(1, len(names)):
        for side, words in (("l", names[:k]), ("r", names[k:])):
            part = known.select(F.col("lang"), F.col("phrase").alias("part"), F.col("a").alias(f"{side}{k}"))
            phrases = phrases.withColumn("part", _phrase(words)).join(part, ["lang", "part"]).drop("part")
        # Whole-number decimals keep the products exact beyond 64 bits.
        score = F.expr(f"({SCALE} * cast(a AS decimal(15,0)) * cast(a AS decimal(15,0))) div "
                       f"(cast(l{k} AS decimal(15,0)) * cast(r{k} AS decimal(15,0)))")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    return phrases.select("lang", "phrase", "a", F.array_min(F.array(*cuts)).alias("cut"))


def find_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", order: int = 3, least: int = 10,
                      cover_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``order`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language;
    ``score`` is ``a * a / (l * r)`` in millionths, rounded down. Phrases that stand fewer than ``least`` times
    are left out, and so are those of which ``cover_percent`` % lie in one longer phrase. A null language is
    "und", a null or empty text has no words, repeated rows count each time, other columns are not read, and an
    empty table gives no rows. Upper-case A to Z count as lower case.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    rows = docs.select(F.coalesce(docs[lang], F.lit("und")).alias("lang"), docs[text].alias("text"))
    names = [f"w{k + 1}" for k in range(order)]
    counts = scratch.write(phrase_counts(longest_windows(rows, order, least), order, least).select(
        "lang", *names, "size", F.when(F.col("size") > 0, _phrase(names)).alias("phrase"), F.col("f").alias("a")))
    known = counts.where(F.col("size") > 0)
    scored = reduce(DataFrame.unionByName, (
        _with_parts(known.where(F.col("size") == size), known, names[:size]) for size in range(2, order + 1)))
    inner = F.array(*(F.when(F.col("size") >= end, _phrase(names[start:end]))
                      for start in range(order) for end in range(start + 2, order + 1)))
    covers = known.where(F.col("size") > 2).select("lang", "a", F.col("phrase").alias("longer"), F.explode(inner).alias("phrase"))
    cover = covers.where(F.col("phrase") != F.col("longer")).groupBy("lang", "phrase").agg(F.max("a").alias("cover"))
    kept = scored.join(cover, ["lang", "phrase"], "left").where(
        F.col("cover").isNull() | (100 * F.col("cover") < cover_percent * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    words = counts.where(F.col("size") == 0).select("lang", F.col("a").alias("n"))
    return scratch.finish(ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
