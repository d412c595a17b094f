"""Fill-in-the-middle: move a random middle part of each text to its end.

A model that is trained on such texts learns to fill a gap from both sides. The two cuts
are drawn by character, but texts are stored as UTF-8 bytes. The bytes are therefore viewed
as 64-bit words: arithmetic on a whole word marks the last byte of each character, the
marks of each word are counted, a search in the running counts finds the word that holds a
cut, and a multiplication finds the byte within it. No text is decoded in Python.

The draws depend on ``doc_id`` and ``seed`` alone, so every run cuts alike and equal rows
come out equal. Null texts count as empty, and a null ``doc_id`` as an empty one. Empty
texts and texts that hold a marker stay as they are. Other columns pass through untouched;
existing columns named like the outputs are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fleetscope.llm.text import blocks

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second", "first_byte", "second_byte")])
_ONES, _HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


class Characters:
    """Where characters end in a run of UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros(len(data) // 8 * 8 + 8, dtype=np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8").astype(np.uint64)
        # a byte that begins a character is any but 10xxxxxx; the byte before it ends one
        begins = (~(words >> np.uint64(7)) | (words >> np.uint64(6))) & _ONES
        self.ends = begins >> np.uint64(8)
        self.ends[:-1] |= begins[1:] << np.uint64(56)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def until(self, places: np.ndarray) -> np.ndarray:
        """How many characters end before each byte."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.ends[word] & below)

    def after(self, counts: np.ndarray) -> np.ndarray:
        """The byte after so many characters."""
        word = np.maximum(np.searchsorted(self.before, counts) - 1, 0)
        wanted = (counts - self.before[word]).astype(np.uint64)
        # each byte of `sums` counts the marks up to it; the high bit shows where it reaches the wanted number
        sums = self.ends[word] * _ONES
        reached = ((sums | _HIGH) - wanted * _ONES) & _HIGH
        return np.where(counts > 0, word * 8 + 9 - np.bitwise_count(reached), 0)


@F.arrow_udf(_CUTS)
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Characters of each text, and both cuts in characters and in bytes."""
    draws, columns = np.stack([one.to_numpy(), other.to_numpy()]), [np.zeros((5, 0), dtype=np.int64)]
    for block in blocks(texts):
        characters = Characters(block.data)
        until = characters.until(block.offsets)
        n = np.diff(until)
        cuts = np.sort(draws[:, block.first : block.first + len(block)] % (n + 1), axis=0)
        places = np.where(cuts > 0, characters.after(until[:-1] + cuts) - block.offsets[:-1], 0)
        columns.append(np.stack([n, *cuts, *places]))
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(columns, axis=1)], fields=list(to_arrow_type(_CUTS)))


def draws(seed: int, count: int = 4) -> list[Column]:
    """Whole numbers below 2^32 drawn from ``doc_id``: the first groups of eight digits of a hash."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def transform(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add ``output``, the text with its middle moved to the end, and how it was made.

    ``form`` is ``plain`` for the texts left as they are, among them ``plain`` per cent of
    all; ``suffix_first`` per cent of the rest begin with the suffix (``spm``) and the others
    with the prefix (``psm``). ``n`` counts the characters of the text, ``prefix_chars`` and
    ``middle_chars`` those of two parts (null for plain texts).
    """
    one, other, whether, order = draws(seed)
    text = F.coalesce("text", F.lit(""))
    stays = (text == "") | (whether % 100 >= 100 - plain)
    for marker in markers:
        stays |= F.contains(text, F.lit(marker))
    form = F.when(stays, PLAIN).when(order % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    data, first, second = text.cast("binary"), F.col("_fim.first_byte").cast("int"), F.col("_fim.second_byte").cast("int")
    part = lambda start, size: F.substring(data, start + 1, size).cast("string")
    prefix, middle, suffix = part(F.lit(0), first), part(first, second - first), part(second, F.octet_length(text) - second)
    before_prefix, before_suffix, before_middle = map(F.lit, markers)
    moved = F.when(F.col("form") == PREFIX_FIRST, F.concat(before_prefix, prefix, before_suffix, suffix, before_middle, middle)).when(
        F.col("form") == SUFFIX_FIRST, F.concat(before_suffix, suffix, before_prefix, prefix, before_middle, middle)
    )
    cut = F.col("form") != PLAIN
    return (
        docs.withColumn("_fim", _cuts("text", one, other))
        .withColumn("form", form)
        .withColumns(
            {
                "n": F.col("_fim.n"),
                "prefix_chars": F.when(cut, F.col("_fim.first")),
                "middle_chars": F.when(cut, F.col("_fim.second") - F.col("_fim.first")),
                "output": F.coalesce(moved, text),
            }
        )
        .drop("_fim")
    )


def restored(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``output`` was made from."""
    prefix, suffix, middle = markers
    text = F.col(output)
    between = lambda start, end: F.substring_index(F.substring_index(text, end, 1), start, -1)
    last = F.substring_index(text, middle, -1)
    return (
        F.when(F.col(form) == PREFIX_FIRST, F.concat(between(prefix, suffix), last, between(suffix, middle)))
        .when(F.col(form) == SUFFIX_FIRST, F.concat(between(prefix, middle), last, between(suffix, prefix)))
        .otherwise(text)
    )
