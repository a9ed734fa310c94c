"""Document fingerprints as Merkle trees over sections and paragraphs.

A text splits into sections at empty lines, sections into paragraphs at line ends,
and paragraphs into short pieces. Each level's hashes come from the level below, so
equal roots mean equal texts, and where roots differ, the branches that differ lead
to the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.operators.ordering import with_neighbors

PIECE_CHARS = 16


def merkle_tree(text: Column) -> Column:
    """Struct (root, sections) of a text; null counts as empty.

    root is a hexadecimal SHA-256; sections are structs (hash, paragraphs), and
    paragraphs structs (hash, pieces) with one number for each 16 characters.
    """

    def paragraph(line: Column) -> Column:
        pieces = F.regexp_extract_all(line, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
        return F.struct(F.xxhash64(line).alias("hash"), F.transform(pieces, lambda p: F.hash(p)).alias("pieces"))

    def section(paragraphs: Column) -> Column:
        return F.struct(F.xxhash64(F.transform(paragraphs, lambda p: p["hash"])).alias("hash"), paragraphs.alias("paragraphs"))

    def tree(sections: Column) -> Column:
        hashes = F.transform(sections, lambda s: F.hex(s["hash"]))
        return F.struct(F.sha2(F.array_join(hashes, ","), 256).alias("root"), sections.alias("sections"))

    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), lambda s: F.transform(F.split(s, "\n", -1), paragraph))
    # One-element arrays name a value in a lambda, so that it is computed once.
    return F.transform(F.array(F.transform(lines, section)), tree)[0]


def pieces_of(tree: Column) -> Column:
    """The numbers of all pieces of a tree, in text order."""
    return F.flatten(F.flatten(F.transform(tree["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["pieces"]))))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Array of structs (section, paragraph), counted from 0: where `new` differs from `old`.

    Only sections whose hash is new are looked into, and there only paragraphs.
    """
    known = F.transform(old["sections"], lambda s: s["hash"])
    lines = F.flatten(F.transform(old["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["hash"])))

    def inside(s: Column, i: Column) -> Column:
        places = F.transform(
            s["paragraphs"], lambda p, j: F.when(~F.array_contains(lines, p["hash"]), F.struct(i.alias("section"), j.alias("paragraph")))
        )
        empty = F.slice(places, 1, 0)
        return F.when(F.array_contains(known, s["hash"]), empty).otherwise(F.filter(places, lambda p: p.isNotNull()))

    return F.flatten(F.transform(new["sections"], inside))


def fingerprint(tree: Column) -> Column:
    """A tree as text: its root, then eight hexadecimal digits for each piece."""
    return F.concat_ws(":", tree["root"], F.array_join(F.transform(pieces_of(tree), lambda p: F.lpad(F.hex(p.bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))), 8, "0")), ""))


def likeness(root_a: Column, pieces_a: Column, root_b: Column, pieces_b: Column) -> Column:
    """1 for equal roots, else the share of different pieces that both trees hold."""
    larger = F.greatest(F.size(F.array_distinct(pieces_a)), F.size(F.array_distinct(pieces_b)), F.lit(1))
    return F.when(root_a == root_b, 1.0).otherwise(F.size(F.array_intersect(pieces_a, pieces_b)) / larger)


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: int = 4) -> DataFrame:
    """Each document's tree beside that of an edited text and of the next document.

    The edit replaces the last 1/`share` of the characters by the first as many (or
    all) of the next document in id order; after the last comes the first. Returns
    doc_id, n_chars, edited (text), tree, edited_tree, next_root and next_pieces. Null
    texts are empty. Ids must be unique integers; rows with a null id are left out.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    sizes = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"))
    last = sizes.agg(F.max_by(F.struct("doc_id", "n_chars"), "doc_id").alias("last"))
    before = (
        with_neighbors(sizes, "doc_id", ["doc_id", "n_chars"])
        .crossJoin(F.broadcast(last))  # a single row
        .select(
            "doc_id",
            F.coalesce("prev_doc_id", "last.doc_id").alias("to"),
            F.floor(F.coalesce("prev_n_chars", "last.n_chars") / share).cast("int").alias("take"),
        )
    )
    tree = merkle_tree(F.col("text"))
    following = (
        docs.join(before, "doc_id")
        .select("to", F.expr("substring(text, 1, take)").alias("head"), tree.alias("t"))
        .select(F.col("to").alias("doc_id"), "head", F.col("t.root").alias("next_root"), pieces_of(F.col("t")).alias("next_pieces"))
    )
    edited = F.concat(F.expr(f"substring(text, 1, int(length(text) - floor(length(text) / {share})))"), F.col("head"))
    return docs.join(following, "doc_id").withColumn("edited", edited).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        "edited",
        tree.alias("tree"),
        merkle_tree(F.col("edited")).alias("edited_tree"),
        "next_root",
        "next_pieces",
    )
