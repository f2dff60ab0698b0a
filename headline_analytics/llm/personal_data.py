"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

All of it is column expressions. A pattern's matches and the text between them give each
span's place; lengths are counted in code points.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    `pattern` proposes spans, left to right without overlap. Possessive quantifiers and the
    look-behinds keep matching linear in the text; they find the same spans as the plain form
    in the comment. `valid` confirms a match. A confirmed span scores `score`, plus 0.3
    where a word of `context` stands near it; spans below the threshold are dropped.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column] | None
    score: float
    context: str


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column, low: int, high: int) -> Column:
    digits = _digits(match)
    return F.length(digits).between(low, high) & F.call_function("luhn_check", digits)


def _mod_97(match: Column) -> Column:
    """The account number check: move four characters to the end, letters count 10 to 35."""
    compact = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    rest = F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0),
                       lambda acc, c: (acc * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)
    return F.length(compact).between(15, 34) & (rest == 1)


def kinds() -> list[Kind]:
    """The kinds looked for, in the order in which spans are listed."""
    octet = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return [
        # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
        Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             None, 0.9, "mail|contact|write to"),
        # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), each part at most 255
        Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
             lambda m: m.rlike(rf"^{octet}(?:\.{octet}){{3}}$"), 0.7, r"\bip\b|address|host|server"),
        # [0-9]([\x20-]?[0-9])+, 16 to 19 digits that pass the Luhn check
        Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda m: _luhn(m, 16, 19), 0.8, "card|visa|master|credit|payment"),
        # \+[0-9][\x20().0-9-]+[0-9], 8 to 15 digits
        Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), 0.7,
             "phone|call|tel|mobile|fax"),
        Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
             _mod_97, 0.7, "iban|account|bank|transfer"),
        # shorter card numbers are too often something else: only context lifts them over the threshold
        Kind("short_card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,14}(?![\x20-]?[0-9])",
             lambda m: _luhn(m, 13, 15), 0.3, "card|visa|master|credit|amex|payment"),
    ]


def _spans(kind: Kind, threshold: float) -> Column:
    """Confirmed spans of one kind from its matches and the texts between them."""
    found, between = F.col(f"found.{kind.name}"), F.col(f"between.{kind.name}")
    lengths = F.transform(found, lambda m, i: F.struct(
        F.length(F.get(between, i)).alias("gap"), F.length(m).alias("own")))
    starts = F.aggregate(
        lengths, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda acc, x: F.struct((acc["at"] + x["gap"] + x["own"]).alias("at"),
                                F.concat(acc["starts"], F.array(acc["at"] + x["gap"])).alias("starts")),
        lambda acc: acc["starts"])

    def span(x: Column, i: Column) -> Column:
        near = F.concat_ws(" ", F.right(F.get(between, i), F.lit(CONTEXT_CHARS)),
                           F.left(F.get(between, i + 1), F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(near.rlike(f"(?i){kind.context}"), 0.3).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"),
                        (x["start"] + F.length(x["match"])).alias("end"), x["match"].alias("match"),
                        F.least(score, F.lit(1.0)).alias("score"))

    pairs = F.arrays_zip(found.alias("match"), starts.alias("start"))
    placed = F.transform(pairs, span)
    valid = kind.valid or (lambda m: F.lit(True))
    return F.filter(placed, lambda s: (s["score"] >= threshold) & valid(s["match"]))


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add `pii_spans`: kind, start, end (exclusive, in code points), match and score of each span.

    Reads `text`. Spans are listed by kind, then by start; spans of different kinds may overlap.
    A NULL or empty text has no spans. All other columns are kept, except an earlier `pii_spans`.
    """
    listed = kinds()
    rare = {"email": "@", "phone": "+"}  # texts without the character need no matching
    text = F.col("searched")

    def matches(kind: Kind) -> Column:
        all_matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        if kind.name not in rare:
            return all_matches
        return F.when(F.contains(text, F.lit(rare[kind.name])), all_matches).otherwise(F.array().cast("array<string>"))

    rows = docs.drop("pii_spans").select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("searched"))
    found = rows.select("*", F.struct(*[matches(k).alias(k.name) for k in listed]).alias("found"))
    some = {k.name: F.size(F.col(f"found.{k.name}")) > 0 for k in listed}
    split = found.select("*", F.struct(*[
        F.when(some[k.name], F.split(text, k.pattern, -1)).alias(k.name) for k in listed]).alias("between"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,match:string,score:double>>")
    spans = F.concat(*[F.when(some[k.name], _spans(k, threshold)).otherwise(none) for k in listed])
    return split.select("row.*", spans.alias("pii_spans"))


def mask_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace every span in `text` by its kind in brackets, such as [EMAIL], and count `n_chars` anew.

    Of overlapping spans the one that starts first (then the longest) names the kind, and what
    any of them covers is replaced. Texts without spans stay as they are, NULL included.
    """
    found = find_personal_data(docs.select(F.struct("*").alias("row"), "text"), threshold)
    ordered = F.array_sort(F.transform("pii_spans", lambda s: F.struct(s["start"], -s["end"], s["end"], s["kind"])))
    merged = F.aggregate(
        ordered, F.array().cast("array<struct<start:int,end:int,kind:string>>"),
        lambda acc, s: F.when(
            (F.size(acc) > 0) & (s["start"] < F.element_at(acc, -1)["end"]),
            F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.struct(
                F.element_at(acc, -1)["start"].alias("start"),
                F.greatest(F.element_at(acc, -1)["end"], s["end"]).alias("end"),
                F.element_at(acc, -1)["kind"].alias("kind")))),
        ).otherwise(F.concat(acc, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))))
    text = F.col("text")
    parts = F.transform("merged", lambda s, i: F.concat(
        F.substring(text, F.coalesce(F.get(F.col("merged"), i - 1)["end"], F.lit(0)) + 1,
                    s["start"] - F.coalesce(F.get(F.col("merged"), i - 1)["end"], F.lit(0))),
        F.lit("["), F.upper(s["kind"]), F.lit("]")))
    rest = F.substring(text, F.element_at("merged", -1)["end"] + 1, F.length(text))
    masked = F.when(F.size("merged") > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(text)
    out = found.withColumn("merged", F.when(F.size("pii_spans") > 0, merged)).select("row", masked.alias("masked"))
    new = {"text": F.col("masked").alias("text"), "n_chars": F.length("masked").cast("long").alias("n_chars")}
    return out.select(*[new.pop(c, F.col("row")[c].alias(c)) for c in docs.columns], *new.values())
