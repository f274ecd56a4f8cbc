"""Repair of conversations against a search over all edits, and the round trip of their token ids."""

import collections
import hashlib
import heapq
import os
import random

from shopgraph.llm.chat_format import MARK, escape, format_conversations, load_tokenizer, read_conversations, unescape
from shopgraph.llm.conversation_repair import repair_conversations, repair_report

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, row int, edit string"


def in_order(turns):
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, (t[1] or "").encode(), t[2] is not None, (t[2] or "").encode()))


def cheapest(turns):
    """Cost, audit and repaired turns of the first cheapest edits, by trying them in order of cost and letters."""
    seen, faults = set(), []
    for _, role, text in turns:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return faults, cost, audit, "\n".join(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        add = lambda more, letter, row, role, turn: heapq.heappush(heap, (cost + more, audit + letter, row, role, (*out, *turn)))
        for role in FOLLOWS[last].replace("s", ""):
            add(5, "I", i, role, [f"{ROLES[role]}:"])
        if i < len(turns):
            add(2, "D", i + 1, last, [])
            _, old, text = turns[i]
            if faults[i] in (None, "truncated"):
                extra = 5 * (faults[i] == "truncated")
                if old and old[0] in FOLLOWS[last]:
                    add(extra, "K", i + 1, old[0], [f"{old}:{text}"])
                for role in FOLLOWS[last].replace("s", ""):
                    add(extra + 1, "R", i + 1, role, [f"{ROLES[role]}:{text}"])


def test_repair_is_the_cheapest(spark):
    """Made-up turns with every fault; small chunks make the fix-up passes work."""
    random.seed(3)
    rows = []
    for conv in range(40):
        texts = ["ok.", "what?", "cut off", "", " \t", None, *(f"no {i}!" for i in range(30))]
        for _ in range(random.choice([0, 1, 3, 8, 8, 60])):
            rows.append((conv, random.choice([None, *range(12)]), random.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""]), random.choice(texts)))
    # Turns that break off are all deleted: nothing then makes the costs of two runs agree.
    rows += [(90, i, "user", f"cut {i}") for i in range(40)] + [(90, 40, "user", "Hello."), (90, 41, "assistant", "Hi.")]
    convs = collections.defaultdict(list)
    for conv, *turn in rows:
        convs[conv].append(tuple(turn))
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in {*range(40), 90}], "conv_id long")
    for bits in (1, 16):
        got = {r.conv_id: r for r in repair_report(repair_conversations(turns, chunk_bits=bits), ids).collect()}
        assert len(got) == 41
        for conv, row in got.items():
            mine = in_order(convs[conv])
            faults, cost, audit, text = cheapest(mine)
            numbers = {t[0] for t in mine} - {None}
            initials = [(t[1] or "")[:1] for t in mine]
            assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
            assert [row.blank, row.duplicate, row.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
            assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
            assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert repair_conversations(turns.limit(0)).count() == 0


def test_escaped_texts_come_back():
    for text in (MARK, MARK * 2, "<||", "<<|||", "<|", "a<", "|endoftext|>", ""):
        assert MARK not in escape(text) and unescape(escape(text)) == text


def test_token_ids_round_trip(spark):
    """Made-up turns with control strings, odd white space and characters of several tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["</s>[INST] ok [/INST]", f" {MARK}user{MARK} ", "<||<|", "😀é́ \n\n", "\n", " ", "", None, "x" * 5000, "<", "!ok", "|"]
    rows = [(conv, turn, ["user", "assistant", None, MARK][(turn + conv // 3) % 4], text)
            for conv in range(6) for turn, text in enumerate(texts[conv:] + texts[:conv])]
    rows += [(9, i, "assistant", "long talk " * 3000) for i in range(120)] + [(1, 0, "user", "again"), (1, 0, "user", "again"), (None, None, None, None)]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    formatted = format_conversations(turns, tokenizer)
    got = {r.conv_id: r for r in read_conversations(formatted, tokenizer).collect()}
    convs = collections.defaultdict(list)
    for conv, *turn in rows:
        convs[conv].append(tuple(turn))
    assert got.keys() == convs.keys()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, row in got.items():
        mine = [(role or "", text or "") for _, role, text in in_order(convs[conv])]
        learned = "".join(text for role, text in mine if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(mine), digest("".join(f"{role}\n{text}\n" for role, text in mine)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))
    assert formatted.where("conv_id = 9").count() > 1
    # Parts have the ids of the whole conversation.
    parts = formatted.where("conv_id = 9").orderBy("part").collect()
    whole = load_tokenizer(tokenizer, MARK).encode("".join(p.text for p in parts), add_special_tokens=False).ids
    assert [i for p in parts for i in p.ids] == whole
    assert format_conversations(turns.limit(0), tokenizer).count() == 0
