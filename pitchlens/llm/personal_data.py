"""Personal data in texts, from fixed formats and from the contexts they stand in.

E-mail addresses, IP addresses, card and phone numbers are found by their formats.
They seed a search for identifiers of other formats: the word before an identifier is
one pattern, that word with the identifier's shape another; patterns are scored by how
many of their instances are known, instances by their best pattern, in turns. What
stands in a pattern of high score is taken for an identifier as well, and is known when
other patterns are scored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.plans.storage import materialize

KINDS = ("email", "ip", "card", "phone")
FOUND = "context"

# Possessive quantifiers and look-behinds match what the plain formats match, but
# never try a long run of characters from each of its positions.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A word without digits, then one with some.
_MENTION = r"(?<!\S)[^\s0-9]++\s++[^\s0-9]*+[0-9]\S*+"
_BEFORE = 200  # characters before an identifier in which its context is looked for


def _matches(text: Column, pattern: str, hint: Column) -> Column:
    """Array of structs (start, end, match) of a pattern, in code points.

    `hint` is a cheap test that every text with a match passes.
    """
    spans = F.array().cast("array<struct<start: int, end: int, match: string>>")

    def add(s: Column, part: Column) -> Column:
        start = s["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match")))
        return F.when(part["match"].isNull(), s).otherwise(F.struct(end.alias("at"), F.concat(s["spans"], span).alias("spans")))

    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    start = F.struct(F.lit(0).alias("at"), spans.alias("spans"))
    return F.when(hint, F.aggregate(parts, start, add)["spans"]).otherwise(spans)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def value(char: Column, place: Column) -> Column:
        doubled = char.cast("int") * (place % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def formatted_data(text: Column) -> Column:
    """Array of structs (kind, start, end): addresses and numbers in a fixed format."""
    byte = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"

    def count_between(match: Column, low: int, high: int) -> Column:
        return F.length(_digits(match)).between(low, high)

    def spans(kind: str, pattern: str, hint: Column, valid: Callable[[Column], Column]) -> Column:
        right = F.filter(_matches(text, pattern, hint), lambda s: valid(s["match"]))
        return F.transform(right, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(
        spans("email", _EMAIL, text.contains("@"), lambda m: F.lit(True)),
        spans("ip", _IP, text.rlike(r"[0-9]\.[0-9]"), lambda m: m.rlike(rf"^{byte}\.{byte}\.{byte}\.{byte}$")),
        spans("card", _CARD, text.rlike(r"[0-9][\x20-]?[0-9]"), lambda m: F.when(count_between(m, 16, 19), _luhn(_digits(m))).otherwise(False)),
        spans("phone", _PHONE, text.contains("+"), lambda m: count_between(m, 8, 15)),
    )


def _mentions(text: Column, known: Column, min_digits: int) -> Column:
    """Array of structs (start, end, patterns, instance, seed) of identifiers in their context.

    Seeds are the known spans, whatever they look like; the others are single tokens of
    `min_digits` digits or more that touch none of them.
    """

    def mention(start: Column, end: Column, word: Column, instance: Column, seed: bool) -> Column:
        shape = F.regexp_replace(F.regexp_replace(instance, "[A-Za-z]+", "a"), "[0-9]+", "9")
        name = F.regexp_replace(F.lower(word), r"^[^\p{L}]+|[^\p{L}]+$", "")
        patterns = F.array(F.concat_ws(" ", F.lower(word), shape), F.when(name != "", name))
        return F.struct(
            start.alias("start"), end.alias("end"), F.array_compact(patterns).alias("patterns"), instance.alias("instance"), F.lit(seed).alias("seed")
        )

    def of_span(s: Column) -> Column:
        # The word before may be followed by a bracket or quote that the identifier stands in.
        before = F.substring(text, F.greatest(s["start"] - _BEFORE, F.lit(0)) + 1, F.least(s["start"], F.lit(_BEFORE)))
        word = F.regexp_extract(before, r"(?<!\S)([^\s0-9]++)\s++[^\s0-9]*+$", 1)
        return mention(s["start"], s["end"], word, F.substring(text, s["start"] + 1, s["end"] - s["start"]), True)

    def of_token(s: Column) -> Column:
        word, token = F.regexp_extract(s["match"], r"^\S+", 0), F.regexp_extract(s["match"], r"\S+$", 0)
        core = F.regexp_extract(token, r"[A-Za-z0-9+](?:.*[A-Za-z0-9])?", 0)
        start = s["end"] - F.length(token) + F.instr(token, core) - 1
        return mention(start, start + F.length(core), word, core, False)

    long_enough = F.filter(_matches(text, _MENTION, text.rlike("[0-9]")), lambda s: F.length(_digits(F.regexp_extract(s["match"], r"\S+$", 0))) >= min_digits)

    def both(spans: Column) -> Column:
        seeds = F.filter(F.transform(spans, of_span), lambda m: ~m["patterns"][0].startswith(" "))  # some word stands before
        others = F.filter(F.transform(long_enough, of_token), lambda m: ~F.exists(spans, lambda k: (k["start"] < m["end"]) & (k["end"] > m["start"])))
        return F.concat(seeds, others)

    # A one-element array names the known spans, so that they are computed once.
    return F.transform(F.array(known), both)[0]


def reliable_patterns(
    mentions: DataFrame, rounds: int = 3, min_score: float = 0.8, min_seeds: int = 3
) -> DataFrame:
    """(pattern) with a high score, from `mentions` (pattern, instance, seed).

    A pattern scores the mean of its different instances' scores; an instance scores 1
    if it is a seed anywhere, else what its best pattern scores. Under patterns of a word
    alone, which say less than those with a shape, only scores of `min_score` or more
    count. Patterns with fewer than `min_seeds` instances of such a score prove nothing
    and score 0.
    """
    links = materialize(mentions.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")))
    scores = links.groupBy("instance").agg(F.max(F.col("seed").cast("double")).alias("score"))
    sure = F.col("score") >= min_score
    counted = F.when(sure | F.col("pattern").contains(" "), F.col("score")).otherwise(0.0)
    patterns = None
    for _ in range(rounds):
        patterns = materialize(
            links.join(scores, "instance")
            .groupBy("pattern")
            .agg(F.when(F.count_if(sure) >= min_seeds, F.avg(counted)).otherwise(0.0).alias("trust"))
        )
        scores = links.join(patterns, "pattern").groupBy("instance").agg(
            F.greatest(F.max(F.col("seed").cast("double")), F.max("trust")).alias("score")
        )
    return patterns.where(F.col("trust") >= min_score).select("pattern")


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_digits: int = 6, **scoring
) -> DataFrame:
    """(doc_id, spans) for every row: structs (kind, start, end) in code points.

    Kinds are those of the formats, by kind then start, then `context` for identifiers
    of `min_digits` digits or more that only their context gives away; these never
    overlap the others. Null texts are empty. Rows with a null id get formats only, and
    rows that share an id should share their text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("spans", formatted_data(F.col("text")))
    base = materialize(base.select("doc_id", "spans", _mentions(F.col("text"), F.col("spans"), min_digits).alias("mentions")))
    mentions = base.select("doc_id", F.explode("mentions").alias("m")).select("doc_id", "m.*", F.explode("m.patterns").alias("pattern"))
    found = (
        mentions.where(~F.col("seed"))
        .join(reliable_patterns(mentions, **scoring), "pattern", "left_semi")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct(F.lit(FOUND).alias("kind"), "start", "end"))).alias("more"))
    )
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return base.join(found, "doc_id", "left").select("doc_id", F.concat("spans", F.coalesce("more", none)).alias("spans"))
