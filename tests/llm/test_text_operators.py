"""Scans of single texts against plain Python, on rows with nulls, odd characters, repeats and long runs."""

import collections
import re

import pytest

from shopgraph.llm.license_rules import license_rules
from shopgraph.llm.licenses import scan_licenses
from shopgraph.llm.personal_data import find_personal_data
from shopgraph.llm.quality import judge_quality, keep_good

PHRASES = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}
# Made-up texts; the personal data in them belongs to nobody.
TEXTS = [
    None, "", " \n\t ", "one", "été 𝒳 naïve\u00a0word", "same line here\nsame line here\nsame line here",
    "Released under The MIT. License; CC-BY-NC cc by nc", "a@b.com_x@y.de +1 (234) 567-8901 2 3.4.5.6.7.8.9 300.1.1.1",
    "pay 4111 1111-1111 1111 or 4111111111111112, IBAN GB82WEST12345698765432 not GB82WEST12345698765433",
    "9" * 20000 + " " + "a" * 20000 + "@", "a b c d e f g h i j " * 40, "x### y*** | <z> " * 30,
    " ".join(f"word{i}" for i in range(300)), "1.2.3.4 " * 500,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "found", 1) for i, text in enumerate(TEXTS)] + [(3, "one", "again", 2), (None, "no id", "x", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, id int")


def test_license_phrases_and_labels(docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    rows = scan_licenses(docs, phrases=PHRASES).collect()
    assert len(rows) == docs.count()
    for row in (r for r in rows if r.doc_id is not None):
        words = word.findall((TEXTS[row.doc_id] or "").lower())
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert (row.n_words, sorted((d.start, d.label) for d in row.phrases)) == (len(words), places)
    assert [(d.label, d.start, d.end) for d in next(r for r in rows if r.doc_id == 6).licenses] == [("mit", 0, 5)]


def test_license_rules_find_usual_statements(spark):
    stated = {"This work is licensed under the GNU General Public License, version 3.": "gpl-3",
              "Distributed under the terms of the Mozilla Public License 2.0": "mpl-2",
              "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause", "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
              "The license of a driver is no license text": None}
    found = {r.text: [d.label for d in r.licenses] for r in scan_licenses(
        spark.createDataFrame([(t,) for t in stated], "text string"), id_col="text").collect()}
    assert found == {text: [label] if label else [] for text, label in stated.items()}
    assert len(license_rules()) > 200


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_matches_plain_patterns(docs):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    rows = find_personal_data(docs).collect()
    assert len(rows) == docs.count()
    for row in (r for r in rows if r.doc_id is not None and r.doc_id != 9):  # 9 is quadratic for the plain patterns
        expected = [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, TEXTS[row.doc_id] or "") if ok(m[0])]
        assert [(d.kind, d.start, d.end) for d in row.found if d.kind in kinds] == expected
    accounts = [d.text for r in rows if r.doc_id == 8 for d in r.found if d.kind == "iban"]
    assert accounts == ["GB82WEST12345698765432"]


def test_long_secrets_and_accounts_before_capitals(spark):
    # Made up for the test: the token opens nothing, the account is the usual example number.
    token, account = "eyJ" + "aB3_" * 200 + ".x-y", "DE89 3704 0044 0532 0130 00"
    docs = spark.createDataFrame([(1, f'token = "{token}"'), (2, f"IBAN {account} BIC COBADEFFXXX"), (3, f"{account}1")],
                                 "doc_id long, text string")
    got = {r.doc_id: [(d.kind, d.text) for d in r.found if d.kind in ("iban", "secret")] for r in find_personal_data(docs).collect()}
    assert got == {1: [("secret", f'token = "{token}"')], 2: [("iban", account)], 3: []}


def test_quality_figures(docs):
    word = re.compile("[^\x20\x09-\x0D]+")
    rows = judge_quality(docs).collect()
    for row in (r for r in rows if r.doc_id is not None):
        text = TEXTS[row.doc_id] or ""
        words, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
        runs = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
    assert {r.doc_id for r in rows if r.kept} == {12}
    assert keep_good(docs).collect() == docs.where("doc_id = 12").collect()


def test_quality_agrees_with_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_quality(docs).join(labels, "doc_id").where("not base_failed")
    right, total = judged.selectExpr("count_if(kept = (quality = 1))", "count(*)").first()
    assert right > 0.97 * total


@pytest.mark.parametrize("operator", [scan_licenses, find_personal_data, judge_quality, keep_good])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0
