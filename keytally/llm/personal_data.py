r"""Personal data in texts, with DataFrame functions only.

Regular expressions propose spans.  Checksums and ranges confirm them: Luhn
for card numbers, mod-97 for IBANs, 255 for address parts, the number of digits
for phones.  Weaker proposals (national phone numbers, IBANs) start with a low
score that nearby context words raise; those of at least ``LEAST_SCORE`` stay,
with their score.  An IBAN with right check digits stays without context too.

Positions are found without a search: the lengths of the pieces between the
matches and of the matches add up to them.  They count code points, end
exclusive.  A null text is empty.  A text's spans never leave its row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "A-Za-z0-9._%+-"
#: Each pattern finds what its comment says, without retrying a long run from each of its characters.
# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
EMAIL = (
    rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
    r"[A-Za-z0-9.-]*?(?=\.(?![A-Za-z0-9-])|[^A-Za-z0-9.-]|\z)"
)
# [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# [0-9]([\x20-]?[0-9])+
CARD = r"[0-9](?=[\x20-]?[0-9])[0-9\x20-]*?[0-9](?![\x20-]?[0-9])"
# \+[0-9][\x20().0-9-]+[0-9]
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"\b[A-Z]{2}[0-9]{2}(?=((?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b))"
#: No IBAN has fewer characters without spaces.
_LEAST_IBAN = 15
NATIONAL_PHONE = r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}[\x20-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20-])[0-9]{3}-[0-9]{4}(?![0-9-])"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
CONTEXT = {
    "iban": r"(?i:\b(?:iban|bank|account|konto|compte|cuenta|transfer)\b)",
    "national_phone": r"(?i:\b(?:phone|tel|telephone|telefon|t[eé]l[eé]phone|tel[eé]fono|call|mobile|fax|cell)\b)",
}
BASE_SCORE = {"iban": 0.6, "national_phone": 0.3}
CONTEXT_SCORE, CONTEXT_CHARS, LEAST_SCORE = 0.4, 40, 0.6
#: Spans that are gathered in one array before they are joined with the others.
CHUNK = 256
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_phone")


_SPANS = "array<struct<start:int,stop:int,value:string,score:double>>"


def _span(start: Column, stop: Column, value: Column, score: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"), value.alias("value"), score.alias("score"))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), then), 0)


def fold_spans(items: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The spans that ``step`` gives for each item and the position reached before it.

    ``step`` returns the position reached and an array of spans.  Items are taken
    in chunks, so that the work grows with their number and not with its square.
    """
    def start(at: Column, kind: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(kind).alias("out"))

    def add(state: Column, item: Column) -> Column:
        at, spans = step(state["at"], item)
        return F.struct(at.alias("at"), F.concat(state["out"], spans).alias("out"))

    def add_chunk(state: Column, chunk: Column) -> Column:
        done = F.aggregate(chunk, start(state["at"], _SPANS), add)
        return _let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["out"], F.array(d["out"])).alias("out")))

    def whole(items: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK)), lambda k: F.slice(items, k, F.lit(CHUNK)))
        return F.flatten(F.aggregate(chunks, start(F.lit(0), f"array<{_SPANS}>"), add_chunk, lambda s: s["out"]))

    return _let(items, whole)


def spans_of(text: Column, pattern: str) -> Column:
    """All matches as an array of ``(start, stop, value, score)`` with a score of 1."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.transform(F.arrays_zip(found.alias("value"), F.split(text, pattern, -1).alias("gap")), lambda x: F.struct(x["value"].alias("value"), F.length(x["gap"]).alias("gap")))

    def add(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + piece["gap"]
        stop = start + F.length(piece["value"])
        span = _span(start, stop, piece["value"], F.lit(1.0))
        return F.coalesce(stop, start), F.when(piece["value"].isNull(), F.array().cast(_SPANS)).otherwise(F.array(span))

    return F.when(text.rlike(pattern), fold_spans(pieces, add)).otherwise(F.array().cast(_SPANS))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(number, -k, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(k % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Whether an IBAN's check digits are right."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), add) == 1


def with_context(pattern: str, kind: str) -> str:
    """The pattern with one more group, which holds a character if a context word of the kind is near."""
    before, after = rf"(?<={CONTEXT[kind]}[\s\S]{{0,{CONTEXT_CHARS}}})", rf"(?=[\s\S]{{0,{CONTEXT_CHARS}}}?{CONTEXT[kind]})"
    return rf"{pattern}(?:(?:{before}|{after})(?<=([\s\S])))?"


def context_scores(text: Column, pattern: str, group: int, kind: str) -> Column:
    """The score of every match of a pattern made by :func:`with_context`."""
    near = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.transform(near, lambda x: F.lit(BASE_SCORE[kind]) + F.when(x != "", CONTEXT_SCORE).otherwise(0.0))


def ibans_of(text: Column) -> Column:
    """All IBANs with right check digits, as :func:`spans_of` gives them.

    Short words, numbers or another IBAN behind one look like more groups of
    it.  So each is tried without its last groups too, and the longest part
    that passes counts.  The next one is looked for behind that part.
    """
    pattern = with_context(IBAN, "iban")
    rest = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    proposed = F.arrays_zip(spans_of(text, pattern).alias("span"), rest.alias("rest"), context_scores(text, pattern, 2, "iban").alias("score"))

    def longest(found: Column) -> Column:
        start = found["span"]["start"]

        def best(groups: Column) -> Column:
            parts = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.struct(n.alias("n"), F.array_join(F.slice(groups, 1, n), " ").alias("value")))
            whole = lambda p: (p["n"] == F.size(groups)) | (F.length(F.replace(p["value"], F.lit(" "), F.lit(""))) >= _LEAST_IBAN)
            return F.get(F.filter(parts, lambda p: whole(p) & passes_mod_97(p["value"])), 0)["value"]

        value = _let(F.split(F.concat(found["span"]["value"], found["rest"]), " "), best)
        return _let(value, lambda v: _span(start, start + F.length(v), v, found["score"]))

    def add(at: Column, span: Column) -> tuple[Column, Column]:
        kept = span["value"].isNotNull() & (span["start"] >= at)
        return F.when(kept, span["stop"]).otherwise(at), F.when(kept, F.array(span)).otherwise(F.array().cast(_SPANS))

    return fold_spans(F.transform(proposed, longest), add)


def national_phones_of(text: Column) -> Column:
    """National phone numbers with a context word nearby."""
    pattern = with_context(NATIONAL_PHONE, "national_phone")
    found = F.arrays_zip(spans_of(text, pattern).alias("span"), context_scores(text, pattern, 1, "national_phone").alias("score"))
    spans = F.transform(found, lambda x: _span(x["span"]["start"], x["span"]["stop"], x["span"]["value"], x["score"]))
    return F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, and with one array of spans for each kind.

    The arrays are in a struct ``found``, in text order within a kind.
    """
    docs = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    text = F.col("text")
    length = lambda s: F.length(digits(s["value"]))
    found = {
        "email": spans_of(text, EMAIL),
        "ip": F.filter(spans_of(text, IP), lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter(spans_of(text, CARD), lambda s: F.when(length(s).between(16, 19), passes_luhn(digits(s["value"]))).otherwise(False)),
        "phone": F.filter(spans_of(text, PHONE), lambda s: length(s).between(8, 15)),
        "iban": ibans_of(text),
        "national_phone": national_phones_of(text),
    }
    # A generator keeps the optimizer from repeating the searches for each later use.
    row = F.explode(F.array(F.struct(*(c.alias(k) for k, c in found.items()))))
    return docs.select(*(c for c in docs.columns if c not in ("text", "found")), row.alias("found"))


def span_list(found: Column, kinds: tuple[str, ...]) -> Column:
    """The spans of some kinds as ``kind:start:end``, comma-joined."""

    def written(kind: str) -> Column:
        return F.transform(found[kind], lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["stop"].cast("string")))

    return F.array_join(F.concat(*map(written, kinds)), ",")
