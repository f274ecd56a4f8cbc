"""Operators that compare documents, against brute force on small corpora with copies and odd rows."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopgraph.llm.decontamination import drop_leaks, edit_match, find_leaks
from shopgraph.llm.elias_fano import EliasFano
from shopgraph.llm.line_dedup import repeated_lines, within_edits
from shopgraph.llm.mixing import document_rates, fit_rates, mix_documents, reached_weights
from shopgraph.llm.near_dedup import near_duplicates
from shopgraph.llm.token_files import read_token_index, write_token_files
from shopgraph.session import Scratch

SCHEMA = "doc_id long, text string, id string, component string"


def edits(a, b, free_ends=False):
    row = [0 if free_ends else j for j in range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row) if free_ends else row[-1]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose with exact copies, copies with a few words changed, short and missing texts."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("aeioustrln") for _ in range(pick.randint(2, 7)))
    texts = []
    for _ in range(25):
        words = [word() for _ in range(pick.randint(30, 120))]
        texts.append(" ".join(words))
        for changes in range(pick.randint(0, 6)):
            copy = list(words)
            for _ in range(changes):
                copy[pick.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "Two Words", "two words", "two", "two words more", texts[0].upper()]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, texts[0], "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(corpus, size, percent):
    sets = {}
    for row in corpus.where("doc_id is not null").collect():
        words = re.findall("[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = near_duplicates(corpus, shingle_words=size, similarity_percent=percent).collect()
    assert len(got) == len(sets) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_similar_documents_of_one_template(spark):
    """Documents at similarity 0.84 to each other, of which one pair per template is at 0.87."""
    texts, pairs = [], {}
    for t in range(6):
        template = " ".join(f"t{t}x{i}" for i in range(210))
        own = [[f"d{t}x{i}x{k}" for k in range(20)] for i in range(70)]
        own[50][:4] = own[20][:4]
        pairs[len(texts) + 50] = len(texts) + 20
        texts += [f"{template} {' '.join(words)}" for words in own]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = near_duplicates(docs, shingle_words=1, similarity_percent=85).where("not kept").collect()
    assert {r.doc_id: r.component_id for r in got} == pairs


def test_bit_parallel_distances():
    pick = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(pick.choice("abc") for _ in range(pick.randint(0, 12))) for _ in range(2))
        k = pick.randint(1, 4)
        assert within_edits(a, b, k) == (edits(a, b) <= k)
        if a:
            places = {c: sum(1 << i for i, x in enumerate(a) if x == c) for c in a}
            assert edit_match(places, len(a), list(b))[0] == edits(a, b, free_ends=True)


def test_repeated_lines(spark):
    line = "a line that several documents have in common"
    texts = [f"{line}\nsomething only the first one says here", "short\nshort\n \n \nshirt", f"own words of the third document\n{line}!",
             line.replace("several", "severol") + f"\n{line}", None, "", line.replace("documents", "pages and books")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, line, "x", "y")], SCHEMA)
    got = {r.doc_id: (r.n_lines, [tuple(d) for d in r.dropped]) for r in repeated_lines(docs).collect()}
    start = len("own words of the third document\n")
    assert got == {0: (2, []), 1: (3, [(6, 1)]), 2: (2, [(start, 0)]),
                   3: (2, [(0, 0), (len(line) + 1, 0)]), 4: (0, []), 5: (0, []), 6: (1, []), None: (0, [])}
    assert repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_against_all_pairs(spark):
    """Lines of all lengths and their variants, up to 40,000 bytes, compared pair by pair."""
    pick = random.Random(11)
    letters = lambda n: "".join(pick.choice("abcd ") for _ in range(n)).replace("  ", "ab")

    def changed(line):
        at = pick.randrange(len(line))
        return line[:at] + pick.choice(["", "x", line[at] + "y"]) + line[at + 1:]

    lines = [letters(n) for n in (1, 3, 9, 14, 15, 16, 17, 18, 24, 30, 31, 32, 33, 34, 40, 64, 90) for _ in range(5)] + [letters(40_000)]
    lines += [changed(line) for line in lines] + [changed(changed(line)) for line in lines] + [changed(changed(changed(line))) for line in lines[20:]]
    pick.shuffle(lines)
    docs = [lines[i:i + 4] for i in range(0, len(lines), 4)]
    places = [(d, sum(len(x) + 1 for x in doc[:k]), line) for d, doc in enumerate(docs) for k, line in enumerate(doc) if line.strip(" ")]
    group = list(range(len(places)))
    for i, (_, _, a) in enumerate(places):
        for j, (_, _, b) in enumerate(places[:i]):
            k = min(2, min(len(a), len(b)) // 16)
            if a == b or k and abs(len(a) - len(b)) <= k and group[i] != group[j] and (edits(a, b) <= k if len(a) < 1000 else within_edits(a, b, k)):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: places[group.index(g)][:2] for g in set(group)}
    expected = {(d, start, first[g][0]) for (d, start, _), g in zip(places, group) if (d, start) != first[g]}
    table = spark.createDataFrame([(d, "\n".join(doc), "x", "y") for d, doc in enumerate(docs)], SCHEMA)
    got = {(r.doc_id, x.start, x.first_id) for r in repeated_lines(table).collect() for x in r.dropped}
    assert len(expected) > 80 and got == expected


def test_close_lines_with_a_common_opening(spark):
    """Both edits lie outside of the opening, the only segment that the two lines share with each other."""
    pick = random.Random(3)
    letters = lambda n: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    texts, pairs = [], {}
    for _ in range(6):
        opening = letters(20)
        lines = [opening + letters(40) for _ in range(60)]
        lines.append(lines[30][:30] + "#" + lines[30][31:50] + "#" + lines[30][51:])
        pairs[len(texts) + 60] = len(texts) + 30
        texts += lines
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.dropped[0].first_id for r in repeated_lines(docs).where("n_dropped > 0").collect()} == pairs


def test_leaks(spark):
    items = ["the quick brown fox jumps over the lazy dog while seven wizards watch from a tall stone tower", "short item", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"before {items[0]} after", "The QUICK, brown fox jumps over a lazy dog while seven wizards watch from a tall stone tower!",
             items[0][:40], None, "", "a short item indeed", "a shorter item", "clean " * 5000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    assert {(r.doc_id, r.item_id, r.edits) for r in find_leaks(docs, benchmark).collect()} == {(0, 0, 0), (1, 0, 1), (5, 1, 0)}
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {2, 3, 4, 6, 7}
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0


def test_leaks_of_short_items_with_a_changed_word(spark):
    items = ["which river flows through the old capital", "name the three largest lakes that lie north of the long wall and their depth"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [items[0].replace("flows", "runs"), items[0].replace("flows through", "runs past"),
             items[1].replace("largest", "biggest").replace("long", "great")]
    docs = spark.createDataFrame([(i, f"so {t} then", "x", "y") for i, t in enumerate(texts)], SCHEMA)
    assert {(r.doc_id, r.item_id, r.edits) for r in find_leaks(docs, benchmark).collect()} == {(0, 0, 1), (2, 1, 2)}


def test_elias_fano_round_trip():
    pick = np.random.default_rng(2)
    for n, top in [(0, 1), (1, 1), (1, 1 << 40), (1000, 3), (5000, 1 << 33)]:
        values = np.sort(pick.integers(0, top, n))
        data = EliasFano.encode(values).to_bytes()
        coded, size = EliasFano.from_bytes(memoryview(data + b"more"))
        assert size == len(data) and coded.all().tolist() == values.tolist()
        assert [coded.select(k) for k in range(0, n, 97)] == values[::97].tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, corpus, scratch_dir, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = corpus.where("doc_id is not null")
    write_token_files(docs, f"{scratch_dir}/tokens", path, block_bytes=2000)
    expected, start = {}, 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array([*Tokenizer.from_file(path).encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected[row.doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_index(spark, f"{scratch_dir}/tokens").collect()} == expected


def test_tokens_are_written_once(spark, corpus, scratch_dir, monkeypatch):
    """No table of tokens is kept beside the files."""
    monkeypatch.setattr(Scratch, "write", lambda *_: pytest.fail("tokens were written to a scratch table"))
    write_token_files(corpus, f"{scratch_dir}/tokens", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert spark.read.format("binaryFile").load(f"{scratch_dir}/tokens/part-*").count() > 0


def test_mixing_reaches_weights_and_finds_held_out_domains(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    known = labels.selectExpr("doc_id AS id", "if(toxic = 1, 'toxic', 'clean') AS domain")
    rates = document_rates(docs, known.where("id % 2 = 0"), {"clean": 0.9, "toxic": 0.1}).cache()
    assert rates.count() == docs.count()
    assert all(abs(r.reached - r.target) < 0.002 for r in reached_weights(rates, {"clean": 0.9, "toxic": 0.1}).collect())
    held = rates.join(known.where("id % 2 = 1"), rates.doc_id == known.id)
    assert held.selectExpr("avg(if((p_toxic > 0.5) = (domain = 'toxic'), 1, 0))").first()[0] > 0.88
    odd = spark.createDataFrame([(1, None, "x", "y"), (None, "some words", "x", "y"), (2, "", "x", "y")], SCHEMA)
    assert mix_documents(odd, known.limit(0), {"clean": 1.0}).count() == 3


@pytest.mark.parametrize("weights", [[0.5, 0.5], [0.2, 0.8], [0.9, 0.1]])
def test_scarce_domain_reaches_its_target(spark, weights):
    """One token in a hundred is of the second domain."""
    rows = spark.range(2000).selectExpr("id", "10 + id % 7 AS n_tokens", "if(id % 100 = 0, 0.97D, 0.001D * (id % 3)) AS p1")
    scratch = Scratch(spark, "rates")
    rates = fit_rates(rows.withColumn("p0", 1 - F.col("p1")), weights, scratch).cache()
    first, second, least = rates.selectExpr("sum(rate * n_tokens * p0)", "sum(rate * n_tokens * p1)", "min(rate)").first()
    scratch.clear()
    assert least >= 0 and abs(second / (first + second) - weights[1]) < 0.002


def test_unwanted_and_missing_domains(spark):
    """The second domain is unwanted, the third has no tokens; rows that are hardly unwanted stay whole."""
    rows = spark.createDataFrame([(1, 50, 0.99, 0.01, 0.0), (2, 60, 0.6, 0.4, 0.0), (3, 70, 0.1, 0.9, 0.0), (4, 0, 1.0, 0.0, 0.0)],
                                 "id long, n_tokens long, p0 double, p1 double, p2 double")
    scratch = Scratch(spark, "rates")
    assert [r.rate for r in fit_rates(rows, [0.7, 0.0, 0.3], scratch).orderBy("id").collect()] == [1, 1, 0, 1]
    assert fit_rates(rows.limit(0), [0.7, 0.0, 0.3], scratch).count() == 0


def test_mixing_keeps_columns_with_any_name(spark):
    docs = spark.createDataFrame([(1, "some words", 5, 6), (2, "more words", 7, 8)], "doc_id long, text string, copies int, row int")
    labelled = spark.createDataFrame([], "id long, domain string")
    assert sorted(map(tuple, mix_documents(docs, labelled, {"clean": 1.0}).collect())) == sorted(map(tuple, docs.collect()))
