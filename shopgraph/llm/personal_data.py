"""Personal data in text: patterns propose spans, checksums confirm them, words nearby adjust the score."""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.text_spans import match_spans


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a right Luhn checksum: every second digit from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, its first four characters moved to the end and
    letters read as 10 to 35."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda text: F.length(_digits(text)).between(low, high)


# Characters of an account number by the country that it starts with.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers end at their country's length, whatever follows; those of other countries at the last capital or digit."""
    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_LENGTHS.items()]
    other = f"(?!{'|'.join(ACCOUNT_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``hint`` is a cheap test that every text with a match passes."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# Possessive repeats and look-behinds keep the search linear in long runs of digits or letters; they find
# the same matches as the plain patterns.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda text: F.lit(True), 0.9, "mail|contact|write to|courriel|correo"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]\\.[0-9]",
         lambda text: text.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}\z"), 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]",
         lambda text: F.when(_digit_count(13, 19)(text), luhn(_digits(text))).otherwise(False),
         0.7, "card|visa|credit|debit|carte|tarjeta|karte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "\\+[0-9]", _digit_count(9, 15), 0.6, "phone|call|mobile|fax|tel"),
    Kind("iban", _account_pattern(), "[A-Z]{2}[0-9]{2}",
         lambda text: mod_97(F.replace(text, F.lit(" "), F.lit(""))), 0.8, "iban|account|bank|konto|compte|cuenta"),
    Kind("secret", r"""(?i)\b(?:token|secret|password|passwd|api[_-]?key)["']?\s{0,3}[:=]\s{0,3}["'][^"'\s]{8,}+["']""",
         "[:=]", lambda text: F.lit(True), 0.8, "token|secret|key|password"),
)
# Characters before a match in which context words count, and what they add to the score.
CONTEXT_CHARS, CONTEXT_SCORE = 60, 0.1


def find_personal_data(docs: DataFrame, text: str = "text", id_col: str = "doc_id", least_score: float = 0.5) -> DataFrame:
    """One row per document: its id and ``found``, an array of (kind, start, end, text, score).

    Spans are in characters, end exclusive, ordered by kind as in ``KINDS`` and then by start; spans of
    different kinds may overlap. A match that fails its check is dropped and its characters are not tried
    again for that kind. Null and empty texts have no spans. Repeated rows and null ids stay; other columns
    are not read.
    """
    body = F.coalesce(F.col("text"), F.lit(""))

    def spans(kind: Kind) -> Column:
        near = lambda m: F.lower(F.substring(m["before"], -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(kind.context)
        found = F.transform(F.filter(match_spans(body, F.lit(kind.pattern)), lambda m: kind.valid(m["text"])), lambda m: F.struct(
            F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["text"].alias("text"),
            (F.lit(kind.score) + F.when(near(m), CONTEXT_SCORE).otherwise(0.0)).alias("score")))
        hinted = body.contains(kind.hint) if kind.hint == "@" else body.rlike(kind.hint)
        return F.when(hinted, F.filter(found, lambda m: m["score"] >= least_score))

    empty = F.array().cast("array<struct<kind:string,start:int,end:int,text:string,score:double>>")
    rows = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
    return rows.select(F.col("id").alias(id_col), F.flatten(F.array(
        *(F.coalesce(spans(kind), empty) for kind in KINDS))).alias("found"))
