"""Language identification with hyperdimensional profiles.

Each letter has a random vector of plus and minus ones. A run of three letters is the
elementwise product of its letters' vectors, each rotated by its place in the run, so
that order matters. The vectors of all runs of a text add up to the text's vector, and
those of all texts of a language to its profile. The profile with the largest cosine
to the text gives its language.

Runs are counted on bytes of lower-cased UTF-8, with every other character as a word
boundary. Null texts and texts without a letter get ``und`` and score 0. Rows without a
language teach nothing; equal scores go to the language that sorts first. Other columns
pass through untouched; existing columns named like the outputs are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.text import Block, blocks

DIMENSIONS = 1024
BITS = 6  # of a letter's symbol: 0 for boundaries, a-z, and 32 for the bytes of other letters
CODES = 1 << 3 * BITS

_SYMBOLS = np.zeros(256, dtype=np.int32)
_SYMBOLS[ord("a") : ord("z") + 1] = range(1, 27)
_SYMBOLS[0x80:] = 32 + np.arange(128) % 32
_LETTERS = np.random.default_rng(11).choice(np.array([-1, 1], dtype=np.int8), (1 << BITS, DIMENSIONS))
_BEFORE, _AFTER = np.roll(_LETTERS, 2, axis=1), np.roll(_LETTERS, 1, axis=1)


def _vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vectors of runs of three letters."""
    low = (1 << BITS) - 1
    return (_BEFORE[codes >> 2 * BITS] * _LETTERS[codes >> BITS & low] * _AFTER[codes & low]).astype(np.float32)


def _codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The run around each letter of the block, with the number of its text."""
    padded = np.zeros(len(block.data) + 2, dtype=np.int32)
    padded[1:-1] = _SYMBOLS[block.data]
    before, after = padded[:-2].copy(), padded[2:].copy()
    inner = block.offsets[1:-1]
    before[inner[inner < len(before)]] = 0
    after[inner[inner > 0] - 1] = 0
    letters = np.flatnonzero(padded[1:-1])
    owner = np.searchsorted(block.offsets, letters, side="right") - 1
    return before[letters] << 2 * BITS | padded[1:-1][letters] << BITS | after[letters], owner


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch and language, how often each run occurs."""
    for batch in batches:
        names = batch.column(1).dictionary_encode()
        which, names = names.indices.to_numpy(), names.dictionary
        counts = np.zeros((len(names), CODES), dtype=np.int64)
        for block in blocks(pc.utf8_lower(batch.column(0))):
            codes, owner = _codes(block)
            for i in np.unique(which[block.first : block.first + len(block)]):
                counts[i] += np.bincount(codes[which[block.first + owner] == i], minlength=CODES)
        language, code = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(language)), pa.array(code.astype(np.int32)), pa.array(counts[language, code])], ["lang", "code", "n"]
        )


@dataclass(frozen=True)
class Profiles:
    languages: list[str]
    vectors: np.ndarray  # one column of length one for each language


def learn(docs: DataFrame) -> Profiles:
    """Profiles of all languages in ``lang`` over all rows with a text.

    Counts are summed before they are shuffled. What comes back is at most ``CODES``
    numbers for each language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counts = known.mapInArrow(_counted, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    names, codes, numbers = (counts[c].to_numpy() for c in ("lang", "code", "n"))
    languages, vectors = sorted(set(names)), []
    for name in languages:
        own, total = np.flatnonzero(names == name), np.zeros(DIMENSIONS)
        for part in np.array_split(own, len(own) // 4096 + 1):
            total += numbers[part].astype(np.float64) @ _vectors(codes[part])
        vectors.append(total / max(float(np.linalg.norm(total)), 1e-9))
    return Profiles(languages, np.array(vectors, dtype=np.float32).reshape(-1, DIMENSIONS).T)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine to that language's profile (at least 0)."""
    if not profiles.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(profiles)  # DIMENSIONS numbers a language

    @F.arrow_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def closest(texts: pa.Array) -> pa.Array:
        profiles = shared.value
        best, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        for block in blocks(pc.utf8_lower(texts)):
            codes, owner = _codes(block)
            for low in range(0, len(block), 512):
                part = slice(*np.searchsorted(owner, [low, low + 512]))
                size = min(512, len(block) - low)
                present = np.flatnonzero(np.bincount(codes[part], minlength=CODES))
                place = np.zeros(CODES, dtype=np.int64)
                place[present] = np.arange(len(present))
                counts = np.bincount((owner[part] - low) * len(present) + place[codes[part]], minlength=size * len(present))
                vectors = counts.reshape(size, len(present)).astype(np.float32) @ _vectors(present)
                cosines = vectors @ profiles.vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                rows = slice(block.first + low, block.first + low + size)
                best[rows], score[rows] = cosines.argmax(axis=1), cosines.max(axis=1)
        return pa.StructArray.from_arrays([pa.array(profiles.languages, pa.string()).take(pa.array(best)), pa.array(np.clip(score, 0, 1))], ["lang", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_closest", closest("text"))
    return found.withColumns({
        "lang_pred": F.when(lettered, F.col("_closest.lang")).otherwise("und"),
        "score": F.when(lettered, F.col("_closest.score")).otherwise(0.0),
    }).drop("_closest")
