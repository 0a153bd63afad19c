"""Personal data in texts: proposals, checks and context.

Regular expressions propose spans. Validators confirm them: Luhn for payment
cards, modulo 97 for bank accounts (IBAN), value ranges for IP addresses and
digit counts for phone numbers. Each kind has a score of its own, and words
that announce such data shortly before a span raise it; spans that reach
`THRESHOLD` are reported. Everything is built from SQL expressions.

A null or empty text has no spans. Spans are in characters, the end exclusive.
Overlapping spans of different kinds are all reported and redacted as one.

The patterns use possessive quantifiers and start at the edge of a run, which
changes no match but keeps the time linear on very long runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3


@dataclass(frozen=True)
class Kind:
    """What is looked for. `score` counts before context is seen."""

    name: str
    pattern: str
    score: float
    context: str


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "mail",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|credit|debit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|tel|call|mobile|fax"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
        0.6,
        "iban|account|bank",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        "ssn|social security|tax id",
    ),
)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    back = F.reverse(digits)
    doubled = F.translate(back, "0123456789", "0246813579")
    value = lambda i: F.when(i % 2 == 1, F.substr(back, i, F.lit(1))).otherwise(F.substr(doubled, i, F.lit(1)))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i).cast("int"))
    return total % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an IBAN without spaces passes its checksum."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    code = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    add = lambda rest, c: (rest * F.when(code(c) < 10, 10).otherwise(100) + code(c)) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


def _valid(kind: Kind, found: Column) -> Column:
    digits = _digits(found)
    if kind.name == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("long"), F.lit(0)) <= 255
        )
    if kind.name == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind.name == "phone":
        return F.length(digits).between(9, 15)
    if kind.name == "iban":
        return mod_97(F.replace(found, F.lit(" ")))
    return F.lit(True)


def find_kind(text: Column, kind: Kind) -> Column:
    """Spans of one kind: array of (kind, start, end, score) by start."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    nothing = F.array().cast("array<struct<kind:string,start:long,end:long,score:double>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        before = F.lower(F.substr(text, F.greatest(start - CONTEXT_CHARS + 1, F.lit(1)).cast("int"),
                                  F.least(start, F.lit(CONTEXT_CHARS)).cast("int")))
        score = F.lit(kind.score) + F.when(before.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"))
        keep = F.when(_valid(kind, pair["match"]), score >= THRESHOLD).otherwise(False)
        spans = F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(between, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    first = F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("spans"))
    walked = F.aggregate(F.slice(pairs, F.lit(1), F.size(found)), first, add)["spans"]
    return F.when(text.rlike(kind.pattern), walked).otherwise(nothing)


def find_spans(text: Column | str, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """All spans of a text: array of (kind, start, end, score), in the order of
    `kinds`, then by start."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.concat(*(find_kind(text, kind) for kind in kinds))


def redact(text: Column | str, spans: Column | str) -> Column:
    """The text with each span replaced by its kind in brackets. A span that
    overlaps an earlier one only removes what is left of it. Null stays null."""
    text = F.col(text) if isinstance(text, str) else text
    spans = F.col(spans) if isinstance(spans, str) else spans
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def add(state: Column, span: Column) -> Column:
        gap = F.substr(text, (state["at"] + 1).cast("int"),
                       F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        label = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"),
                        F.concat(state["text"], gap, label).alias("text"))

    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    finish = lambda state: F.concat(state["text"], F.substr(text, (state["at"] + 1).cast("int")))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, first, add, finish)).otherwise(text)
