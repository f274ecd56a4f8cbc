"""The corpus pipeline on small tables made up for these tests, with odd rows and without any rows."""

import random

import corpus_pipeline
from shopgraph.llm.near_dedup import near_duplicates

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(words)) + "."


def _tables(spark, folder, docs, benchmark, labels):
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_every_stage_takes_effect(spark, scratch_dir):
    item = _text(900, 20)
    texts = {1: _text(1), 2: _text(2), 3: _text(1), 4: f"{_text(4)} {item} {_text(5)}", 5: None, 6: "", 7: "too short", 8: "again and " * 60}
    docs = [(i, text, None, "s", None) for i, text in texts.items()]
    _tables(spark, scratch_dir, docs, [(1, item), (2, None)], [(1, 1, 0), (2, None, None)])
    result = corpus_pipeline.run(spark, scratch_dir).orderBy("doc_id").collect()
    assert [r.doc_id for r in result] == [1, 2]
    assert [r.start for r in result] == [0, result[0].n_tokens]


def test_mixing_repeats_a_scarce_language_and_drops_toxic_text(spark, scratch_dir):
    """Made-up languages with words of their own: French has a tenth of the English text and should have two fifths."""
    def text(prefix, seed):
        draw = random.Random(seed)
        return " ".join(f"{prefix}{draw.choice('abcdefgh')}" for _ in range(40))

    kinds = ["en"] * 40 + ["fr"] * 4 + ["toxic"] * 10
    docs = [(i, text(kind, i), "en" if kind == "toxic" else kind, "s", None) for i, kind in enumerate(kinds)]
    _tables(spark, scratch_dir, docs, [], [(i, 1, int(kind == "toxic")) for i, kind in enumerate(kinds)])
    mixed = corpus_pipeline.mixing(spark, spark.read.parquet(f"{scratch_dir}/documents.parquet"), scratch_dir)
    copies = [kinds[r.doc_id] for r in mixed.collect()]
    assert (copies.count("en"), copies.count("toxic")) == (40, 0)
    assert 14 <= copies.count("fr") <= 18


def test_no_rows(spark, scratch_dir):
    _tables(spark, scratch_dir, [], [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    rows = [(1, _text(1)), (1, _text(1)), (2, _text(1)), (None, _text(1)), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
