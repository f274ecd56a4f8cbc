"""Collocations against plain counting of every phrase."""

import collections
import random
import re

from shopgraph.llm.collocations import find_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted_plainly(rows, order, least, cover_percent, top):
    found, words = collections.Counter(), collections.Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            piece = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(piece)
            found.update((lang or "und", *piece[i:i + k]) for k in range(1, order + 1) for i in range(len(piece) - k + 1))
    phrases = {p: n for p, n in found.items() if len(p) > 2 and n >= least}
    covered = set()
    for p, n in phrases.items():
        inner = {(p[0], *p[i:j]) for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)} - {p}
        covered |= {q for q in inner if 100 * n >= cover_percent * found[q]}
    by_lang = collections.defaultdict(list)
    for p, a in phrases.items():
        if p not in covered:
            parts = [(found[p[:k]], found[p[:1] + p[k:]]) for k in range(2, len(p))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            by_lang[p[0]].append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return {(lang, i, p.decode(), -a, l, r, words[lang], -score)
            for lang, rows in by_lang.items() for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}


def test_matches_plain_counting(spark):
    random.seed(5)
    text = lambda n: "".join(random.choice(["tea ", "Milk\t", "é ", "sugar, ", "a", "b ", "\n", "rare%d " % random.randrange(99)]) for _ in range(n))
    rows = [(text(random.randrange(80)), random.choice(["en", "de", None])) for _ in range(150)] + [(None, "en"), ("", "fr"), (". , ", "en"), (text(9000), "en")]
    docs = spark.createDataFrame([(*r, 1) for r in rows * 2], "text string, lang string, phrase int")
    for order, least, cover, top in ((3, 10, 50, 2000), (4, 4, 70, 15), (2, 30, 50, 2000)):
        got = find_collocations(docs, order=order, least=least, cover_percent=cover, top=top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        got = [tuple(r) for r in got.collect()]
        assert len(got) > 10 and set(got) == counted_plainly(rows * 2, order, least, cover, top) and len(got) == len(set(got))
    assert find_collocations(docs.limit(0)).count() == 0


def test_counts_beyond_64_bits(spark):
    """Two words that always stand together score one, however often they do."""
    docs = spark.range(3000).selectExpr("repeat('so it ', 2000) AS text", "'en' AS lang")
    best = {r.phrase: (r.a, r.l, r.r, r.score) for r in find_collocations(docs, order=2).collect()}
    assert best["so it"] == (6_000_000, 6_000_000, 6_000_000, 1_000_000)
    assert best["it so"] == (5_997_000, 6_000_000, 6_000_000, 999_000)
