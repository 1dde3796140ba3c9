"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby adjust their scores.

Everything is built from Spark SQL functions.  A text is marked around each match of a kind's pattern and split at
the marks, so every second piece is a match and the pieces' lengths give its place.  Patterns use possessive
repeats and begin only where a run of their characters begins, which keeps them linear on very long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK, STAND_IN = "\u0001", "\u0002"  # a mark that is already in a text is read as the other control character
ACCEPT = 0.5
CONTEXT_CHARS = 40
SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _mod97(x: Column) -> Column:
    """Whether letters (10 to 35) and digits, the first four moved to the end, leave 1 when divided by 97."""
    plain = F.replace(x, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    value = lambda c: F.when(F.ascii(c) >= 65, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    step = lambda left, c: F.pmod(left * F.when(F.ascii(c) >= 65, 100).otherwise(10) + value(c), F.lit(97))
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """``score`` is what a confirmed match is worth; a match of ``context`` shortly before it adds ``boost``."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    hint: str = ""  # a character that every match has, to pass over other texts quickly
    context: str = ""
    boost: float = 0.4
    base: bool = False


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda x: F.lit(True), 0.9, "@", base=True),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
         lambda x: x.rlike(r"^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(\.0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"),
         0.6, ".", r"(?i)\b(ip|host|address|server)\b", base=True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+",
         lambda x: F.length(_digits(x)).between(12, 19) & F.call_function("luhn_check", _digits(x)), 0.7, "", r"(?i)\b(card|visa|credit|karte|tarjeta|carte)\b", base=True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda x: F.length(_digits(x)).between(9, 15), 0.6, "+", r"(?i)\b(phone|tel|call|mobile|fax)\b", base=True),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _mod97, 0.9),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda x: ~x.rlike("^(000|666|9)|-00-|-0000$"), 0.3, "-", r"(?i)\b(ssn|social security|national id)\b"),
    Kind("secret", r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{24,}+",
         lambda x: x.rlike("[0-9]") & x.rlike("[A-Za-z]"), 0.2, "", r"(?i)(token|secret|passwo?r?d|api[_ -]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?$"),
]


def _pieces(text: Column, kind: Kind) -> Column:
    """The text around and between matches, with the matches at odd places."""
    marked = F.split(F.regexp_replace(text, kind.pattern, f"{MARK}$0{MARK}"), MARK)
    return F.when(F.contains(text, F.lit(kind.hint)), marked).otherwise(F.array(text)) if kind.hint else marked


def _score(kind: Kind, match: Column, before: Column) -> Column:
    told = F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS).rlike(kind.context) if kind.context else F.lit(False)
    return F.when(kind.confirm(match), F.lit(kind.score) + F.when(told, kind.boost).otherwise(0.0)).otherwise(0.0)


def _spans(pieces: Column, kind: Kind, rank: int) -> Column:
    """Accepted matches with their places in code points (end exclusive)."""
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"), F.lit("").alias("before"),
                     F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        score = _score(kind, piece, state["before"])
        span = F.array(F.struct(state["at"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                F.lit(kind.name).alias("kind"), score.alias("score")))
        found = F.when(state["match"] & (score >= ACCEPT), F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["match"]).alias("match"), piece.alias("before"), found.alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.size(pieces) > 1, F.aggregate(pieces, start, step, lambda state: state["found"])).otherwise(none)


def find_personal_data(docs: DataFrame, carry: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """``carry`` columns (default ``doc_id``) of every row, and ``found``: its spans by start, then kind.

    A span has start, end (exclusive; both in code points), kind and score.  Spans of one kind never overlap; those
    of different kinds may.  Null and empty texts have none.
    """
    rows = docs.select(F.struct(*(carry or ["doc_id"])).alias("_row"), F.translate(F.coalesce(text_col, F.lit("")), MARK, STAND_IN).alias("_text"))
    rows = rows.select("_row", *[_pieces(F.col("_text"), kind).alias(f"_{kind.name}") for kind in KINDS])
    spans = [_spans(F.col(f"_{kind.name}"), kind, rank) for rank, kind in enumerate(KINDS)]
    return rows.select("_row", F.array_sort(F.concat(*spans)).alias("found")).select("_row.*", "found")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with every accepted span replaced by its kind in angle brackets.

    Kinds are replaced one after another in the order of ``KINDS``.  Null texts stay null.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.translate(text_col, MARK, STAND_IN).alias("_text"))
    for kind in KINDS:
        rows = rows.select("_row", "_text", _pieces(F.col("_text"), kind).alias("_pieces"))
        pieces = F.col("_pieces")
        clean = F.transform(pieces, lambda piece, i: F.when(
            (i % 2 == 1) & (_score(kind, piece, F.get(pieces, i - 1)) >= ACCEPT), f"<{kind.name}>").otherwise(piece))
        rows = rows.select("_row", F.when(F.size(pieces) > 1, F.array_join(clean, "")).otherwise(F.col("_text")).alias("_text"))
    columns = [F.col("_text").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns]
    return rows.select(*columns)
