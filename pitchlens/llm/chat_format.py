"""Conversations as training text: turns with typed content become one marked string.

A turn's content is a list of parts (`PART`): text, images, audio and documents. Each
part is visited in order: text is kept, an attachment leaves a placeholder and an entry
in the conversation's list of attachments, with the tokens that it takes once a model
expands it. The n-th placeholder stands for the n-th attachment.

    <|im_start|>ROLE
    CONTENT<|im_end|>

Only the template writes `<|`. Where a text holds it, a backslash is put between the two
characters, or one more if some are there, so every text can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
TEXT, IMAGE, AUDIO, DOCUMENT = "text", "image", "audio", "document"
START, END = "<|im_start|>", "<|im_end|>"
NEXT_TEXT = "<|text|>"
NEW_LINE = "<|line|>"
_PLACEHOLDER = rf"<\|({IMAGE}|{AUDIO}|{DOCUMENT})\|>"


@dataclass(frozen=True)
class TokenRates:
    """How many tokens attachments take: one for each square of `patch` pixels, and so on."""

    patch: int = 28
    per_second: float = 25.0
    per_page: int = 256


def text_part(text: Column) -> Column:
    """A turn's plain text as a content of one part."""
    missing = [F.lit(None)] * 5
    return F.array(F.struct(F.lit(TEXT), text, *missing)).cast(f"array<{PART}>")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit(TEXT)) == TEXT


def _kind(part: Column) -> Column:
    return F.when(part["type"].isin(IMAGE, AUDIO), part["type"]).otherwise(DOCUMENT)


def _visible(content: Column) -> Column:
    """The parts that leave something in the text: attachments and texts that aren't empty."""
    return F.filter(content, lambda p: p.isNotNull() & (~_is_text(p) | (F.length(p["text"]) > 0)))


def _flat(parts: Column) -> Column:
    """The parts as text, attachments as placeholders, with a mark between two texts in a row."""

    def visit(part: Column, n: Column) -> Column:
        after_text = F.coalesce(_is_text(F.get(parts, n - 1)) & (n > 0), F.lit(False))
        text = F.concat(F.when(after_text, NEXT_TEXT).otherwise(""), escape(part["text"]))
        return F.when(_is_text(part), text).otherwise(F.concat(F.lit("<|"), _kind(part), F.lit("|>")))

    return F.array_join(F.transform(parts, visit), "")


def _attachments(parts: Column, rates: TokenRates) -> Column:
    """Kind, reference and expanded tokens of each attachment, in order; one token at least."""

    def visit(part: Column) -> Column:
        kind = _kind(part)
        squares = F.ceil(part["width"] / rates.patch) * F.ceil(part["height"] / rates.patch)
        sounds = F.ceil(part["seconds"] * rates.per_second)
        pages = part["pages"].cast("long") * rates.per_page
        tokens = F.when(kind == IMAGE, squares).when(kind == AUDIO, sounds).otherwise(pages)
        return F.struct(kind.alias("type"), part["ref"].alias("ref"), F.greatest(tokens, F.lit(1)).cast("long").alias("tokens"))

    return F.transform(F.filter(parts, lambda p: ~_is_text(p)), visit)


def format_chats(
    turns: DataFrame, content: Column | None = None, loss_role: str = "assistant", rates: TokenRates = TokenRates()
) -> DataFrame:
    """One row per `conv_id`: `formatted`, the `loss` spans and the `attachments`.

    `turns` holds `conv_id`, `turn` and `role`; `content` is an array of `PART`, by default
    the column `text` as a single part. Turns stand in the order of `turn`, those without a
    number last; turns with equal numbers are ordered by role and content, and repeated rows
    are turns of their own. Rows without a conv_id form one conversation. A missing role,
    text or content is empty, a part without a type is a text, and one of an unknown type a
    document. `loss` lists the places of the contents of `loss_role`, as bytes of
    `formatted`, start included and end not. Other columns are ignored. No turns, no rows.
    """
    parts = _visible(text_part(F.col("text")) if content is None else content)
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.coalesce(parts, F.array().cast(f"array<{PART}>")).alias("parts"))
    rows = rows.select(
        "conv_id",
        "turn",
        (F.col("role") == loss_role).alias("trained"),
        F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n")).alias("opening"),
        _flat(F.col("parts")).alias("body"),
        _attachments(F.col("parts"), rates).alias("attached"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "opening", "body", F.to_json("attached"))
    size = F.octet_length("opening") + F.octet_length("body") + len(f"{END}\n")
    placed = rows.withColumn("n", F.row_number().over(in_order)).withColumn(
        "at", F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    )
    start = F.coalesce("at", F.lit(0)) + F.octet_length("opening")
    turn = F.struct(
        "n",
        F.concat("opening", "body", F.lit(f"{END}\n")).alias("text"),
        F.when(F.col("trained"), F.struct(start.alias("start"), (start + F.octet_length("body")).alias("end"))).alias("loss"),
        "attached",
    )
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return chats.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.array_compact("turns.loss").alias("loss"),
        F.flatten("turns.attached").alias("attachments"),
    )


def _parts(body: Column) -> Column:
    """A turn's content as it was: texts, and the types of attachments in their places."""
    marked = F.regexp_replace(body, _PLACEHOLDER, rf"{NEXT_TEXT}<|$1|>{NEXT_TEXT}")
    pieces = F.filter(F.split(marked, r"<\|text\|>"), lambda p: p != "")

    def part(piece: Column) -> Column:
        kind = F.regexp_extract(piece, f"^{_PLACEHOLDER}$", 1)
        return F.struct(F.when(kind == "", TEXT).otherwise(kind).alias("type"), F.when(kind == "", unescape(piece)).alias("text"))

    return F.transform(pieces, part)


def plain_text(body: Column) -> Column:
    """The texts of a turn's content, joined, without attachments and as they were written."""
    return F.array_join(F.transform(_parts(body), lambda p: p["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: `role`, `text` and the typed `parts`."""

    def turn(piece: Column) -> Column:
        fields = F.split(F.split(piece, r"<\|im_end\|>")[0], "\n", 2)
        role = unescape(F.replace(fields[0], F.lit(NEW_LINE), F.lit("\n")))
        return F.struct(role.alias("role"), plain_text(fields[1]).alias("text"), _parts(fields[1]).alias("parts"))

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def loss_texts(formatted: Column, loss: Column) -> Column:
    """What stands under the loss spans of a formatted conversation, one text each."""
    data = formatted.cast("binary")
    return F.transform(
        loss, lambda s: plain_text(F.substring(data, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")).cast("string"))
    )
