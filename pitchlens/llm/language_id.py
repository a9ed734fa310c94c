"""Language identification by compression.

A text compresses best with a dictionary written in its own language. Each
language gets a raw-content zstandard dictionary cut from labelled documents; a
text is encoded with every dictionary and takes the language of the smallest
encoding. When the runner-up is almost as small, the answer is rejected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_RESULT = "language string, score double, margin double, letters long"


def _letters_only(text: str) -> bytes:
    """Lower-case words joined by single spaces: case, digits and marks tell no language.

    Empty without any letter: signs such as fractions alone are no words.
    """
    words = _NOT_LETTERS.sub(" ", text.lower()).strip()
    return words.encode() if any(map(str.isalpha, words)) else b""


def learn_dictionaries(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order_cols: tuple[str, ...] = ("doc_id",),
    documents_per_language: int = 100,
    chars_per_document: int = 1000,
) -> dict[str, bytes]:
    """One dictionary for each language of `labelled`, from a bounded sample.

    The sample holds at most `documents_per_language` documents, picked by a hash
    of `order_cols`, and `chars_per_document` characters of each, so a dictionary
    has a fixed largest size. Rows with a null language or text teach nothing.
    More than 1,000 languages raise an error: such a column names something else.
    """
    pick = Window.partitionBy("lang").orderBy("_pick", "text")
    sample = (
        labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
        .select(
            F.col(lang_col).cast("string").alias("lang"),
            F.substring(text_col, 1, chars_per_document).alias("text"),
            F.xxhash64(*order_cols).alias("_pick"),
        )
        .withColumn("_n", F.row_number().over(pick))
        .where(F.col("_n") <= documents_per_language)
    )
    languages: dict[str, list[tuple[int, bytes]]] = {}
    for row in sample.select("lang", "_n", "text").toLocalIterator():
        languages.setdefault(row["lang"], []).append((row["_n"], _letters_only(row["text"])))
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    return {lang: b"\n".join(text for _, text in sorted(parts)) for lang, parts in sorted(languages.items())}


def language_of(
    text: Column, dictionaries: dict[str, bytes], level: int = 6, piece_bytes: int = 2048
) -> Column:
    """Struct column (language, score, margin, letters) of a text column.

    Long texts are encoded in pieces, so that the dictionary counts in each. The
    margin is how much larger the second smallest encoding is, as a share of the
    smallest; the score is the best language's weight when every extra byte makes
    a language e times less likely. Null texts, texts without a letter, and any
    text when there are no dictionaries are `und` with score and margin 0. Equal
    sizes go to the first language in alphabetical order.
    """

    @F.pandas_udf(_RESULT)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = {}
        for lang, content in dictionaries.items():
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(level=level)
            coders[lang] = zstandard.ZstdCompressor(
                dict_data=trained, write_content_size=False, write_checksum=False, write_dict_id=False
            )

        def one(value: str | None) -> tuple[str, float, float, int]:
            data = _letters_only(value) if value else b""
            if not data or not coders:
                return UNDETERMINED, 0.0, 0.0, len(data)
            pieces = [data[i : i + piece_bytes] for i in range(0, len(data), piece_bytes)]
            sizes = {lang: sum(len(coder.compress(p)) for p in pieces) for lang, coder in coders.items()}
            best, *others = sorted(sizes, key=sizes.get)
            weight = sum(math.exp(sizes[best] - size) for size in sizes.values())
            margin = (sizes[others[0]] - sizes[best]) / sizes[best] if others else 1.0
            return best, 1 / weight, margin, len(data)

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["language", "score", "margin", "letters"])

    return identify(text)


def identify_languages(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text_col: str = "text",
    min_margin: float = 0.005,
    sure_letters: int = 100,
    result_col: str = "identified",
) -> DataFrame:
    """Add `identified`: struct (language, score, margin, accepted) for each row.

    A language is rejected (accepted is false) when its margin is under
    `min_margin`. Texts of fewer than `sure_letters` bytes of letters are too short
    to show a margin and keep their best language; `und` is never accepted. All
    other columns stay as they are; one already named like the result is replaced.
    """
    found = docs.withColumn(result_col, language_of(F.col(text_col), dictionaries))
    got = F.col(result_col)
    accepted = (got["language"] != UNDETERMINED) & (
        (got["margin"] >= min_margin) | (got["letters"] < sure_letters)
    )
    return found.withColumn(
        result_col,
        F.struct(got["language"].alias("language"), got["score"].alias("score"),
                 got["margin"].alias("margin"), accepted.alias("accepted")),
    )
