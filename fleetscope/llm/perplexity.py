"""Quality rules: counts of symbols and repetition, and bands of n-gram perplexity.

Two language models judge each text. One is made of words and word pairs, grows with the
corpus and tells real words in their usual order from others in any script; see
``word_model``. The other judges spelling, also of words that no other text has. It is a
modified Kneser-Ney model on runs of four characters, counted with Spark over all texts: a
few sorted arrays of packed n-grams with their probabilities, at most 2 ** 20 entries long,
so it can be broadcast. Since texts may change language, each passage of some hundred
characters is scored with the model that it fits best, compared with the usual perplexity
of that language.

Every language has models and limits of its own, however few rows it has; rows without a
language share theirs. The limits are taken from the spread of the language's own texts, and
texts beyond them are rejected. Perplexity of words has an upper limit only, since copies of
a text make it easy to foretell.

Null and empty texts have no words, no symbols and relative perplexity 1. Rows are judged one by
one, so repeated rows get the same verdict. Other columns pass through untouched;
existing columns named like the outputs are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.text import NOT_SPACE, Block, blocks, byte_runs, byte_set, mix, sums_by_text
from fleetscope.llm.word_model import add_word_entropy

ORDER, BITS = 4, 5
CODES = 1 << ORDER * BITS
NO_LANGUAGE = ""
PASSAGE = 256  # bytes

# 0 for white space, a-z without case, digits, common punctuation, symbols, and the first and later bytes of other characters
_SYMBOLS = np.full(256, 29, dtype=np.int32)
_SYMBOLS[~NOT_SPACE] = 0
_SYMBOLS[ord("a") : ord("z") + 1] = _SYMBOLS[ord("A") : ord("Z") + 1] = range(1, 27)
_SYMBOLS[ord("0") : ord("9") + 1] = 27
_SYMBOLS[list(b".,;:'\"?-()")] = 28
_SYMBOLS[0x80:0xC0] = 30
_SYMBOLS[0xC0:] = 31

_MARKS = byte_set(list(b"#*$%&|<>"))
_FIRST_BYTES = ~byte_set(list(range(0x80, 0xC0)))
_LINE = ~byte_set([0x0A])

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURED = T.StructType([*(T.StructField(name, T.LongType()) for name in COUNTS), T.StructField("entropy", T.DoubleType())])


def _ngrams(block: Block) -> np.ndarray:
    """For each byte, the packed symbols of it and the three before it in its text."""
    symbols = _SYMBOLS[block.data]
    codes = symbols.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(symbols)
        earlier[back:] = symbols[:-back]
        for place in range(back):
            first = block.offsets[:-1] + place
            earlier[first[first < len(earlier)]] = 0
        codes |= earlier << back * BITS
    return codes


def _repeated(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur more than once in their text, and which of them aren't the first."""
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def _measures(block: Block) -> list[np.ndarray]:
    """The counts of each text of a block, in the order of COUNTS."""
    n, runs = len(block), byte_runs(block.data)
    starts, stops, firsts = block.words(NOT_SPACE)
    text = np.repeat(np.arange(n), np.diff(firsts))
    chars = NOT_SPACE[block.data] & _FIRST_BYTES[block.data]

    line_starts, line_stops, line_firsts = block.words(_LINE)
    filled = np.searchsorted(starts, line_stops) > np.searchsorted(starts, line_starts)
    line_text = np.repeat(np.arange(n), np.diff(line_firsts))[filled]
    _, later = _repeated(line_text, runs(line_starts[filled], line_stops[filled]))

    covered = np.zeros(len(starts), dtype=bool)
    if len(starts) > 2:
        windows = byte_runs_of(runs(starts, stops))
        inside = np.flatnonzero(text[2:] == text[:-2])
        twice, _ = _repeated(text[inside], windows[inside])
        for step in range(3):
            covered[inside[twice] + step] = True
    return [
        np.diff(firsts),
        sums_by_text(chars, block.offsets),
        sums_by_text(_MARKS[block.data], block.offsets),
        np.bincount(line_text[later], minlength=n),
        sums_by_text(covered, firsts),
    ]


def byte_runs_of(hashes: np.ndarray) -> np.ndarray:
    """Hashes of every three words in a row."""
    return mix(mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:])


@dataclass(frozen=True)
class Model:
    """Per order, the highest first: sorted n-grams, their probabilities, sorted contexts, their back-off weights."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    usual: float = 0.0  # log-probability of a character in the texts that it was learned from

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        out, weight, rest = np.zeros(len(codes)), np.ones(len(codes)), np.arange(len(codes))
        for depth, (grams, chances, contexts, weights) in enumerate(self.levels):
            now = codes[rest] & (1 << (ORDER - depth) * BITS) - 1
            place = np.minimum(np.searchsorted(grams, now), len(grams) - 1)
            known = grams[place] == now
            out[rest[known]] = weight[rest[known]] * chances[place[known]]
            rest, before = rest[~known], now[~known] >> BITS
            place = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            weight[rest] *= np.where(contexts[place] == before, weights[place], 1)
        out[rest] = weight[rest] / (1 << BITS)
        return np.log(out)


def _fit(grams: np.ndarray, counts: np.ndarray) -> Model:
    """A modified Kneser-Ney model from sorted n-grams of the highest order and their counts."""
    tables = [(grams, counts)]
    for order in range(ORDER - 1, 0, -1):  # lower orders count in how many contexts an n-gram occurs
        tables.append(np.unique(tables[-1][0] & (1 << order * BITS) - 1, return_counts=True))
    levels, lower = [], np.full(1, 1 / (1 << BITS))
    for grams, counts in reversed(tables):
        ones, twos, threes, fours = (max(int((counts == i).sum()), 1) for i in (1, 2, 3, 4))
        share = ones / (ones + 2 * twos)
        cut = np.clip([0, 1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])
        cuts = cut[np.minimum(counts, 3)]
        contexts, place = np.unique(grams >> BITS, return_inverse=True)
        total = np.bincount(place, counts)
        weights = np.bincount(place, cuts) / total
        if levels:
            under = levels[-1][0]
            below = lower[np.searchsorted(under, grams & (1 << int(np.log2(CODES)) - BITS * (ORDER - len(levels))) - 1)]
        else:
            below = lower[0]
        lower = (counts - cuts) / total[place] + weights[place] * below
        levels.append((grams, lower, contexts, weights))
    model, (grams, counts) = Model(levels[::-1]), tables[0]
    return replace(model, usual=float(counts @ model.log_probability(grams) / counts.sum()))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in the partition, by language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch.column(1).to_pylist(), dtype=object)
        for name in set(names):
            own = batch.column(0).filter(pa.array(names == name))
            total = counts.setdefault(name, np.zeros(CODES, dtype=np.int64))
            for block in blocks(own):
                total += np.bincount(_ngrams(block), minlength=CODES)
    for name, total in counts.items():
        codes = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes), pa.string()), pa.array(codes.astype(np.int32)), pa.array(total[codes])], ["lang", "code", "n"])


def model_language(docs: DataFrame) -> Column:
    """The language whose models and limits a row is judged by: its own, or the one for all rows without."""
    return F.coalesce(docs["lang"], F.lit(NO_LANGUAGE))


def learn(docs: DataFrame, language: Column) -> dict[str, Model]:
    """One model for each value of ``language``, from the n-grams of all texts."""
    counted = docs.select("text", language.alias("lang")).mapInArrow(_counted, "lang string, code int, n long")
    rows = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()  # at most CODES rows a language
    names, codes, counts = (rows[c].to_numpy() for c in ("lang", "code", "n"))
    models = {}
    for name in sorted(set(names)):
        own = np.flatnonzero(names == name)
        own = own[np.argsort(codes[own])]
        models[name] = _fit(codes[own].astype(np.int64), counts[own])
    return models


def measure(docs: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Add the counts of each text, ``perplexity``, relative to what is usual in its languages, and ``word_perplexity``."""
    shared = docs.sparkSession.sparkContext.broadcast(list(models.values()))

    @F.arrow_udf(MEASURED)
    def measured(texts: pa.Array) -> pa.Array:
        parts, entropies = [], []
        for block in blocks(texts):
            parts.append(_measures(block))
            codes, sizes = _ngrams(block), np.diff(block.offsets)
            present = np.flatnonzero(np.bincount(codes, minlength=CODES))
            passages = -(-sizes // PASSAGE)
            firsts = np.concatenate([[0], np.cumsum(passages)])
            within = np.arange(firsts[-1]) - np.repeat(firsts[:-1], passages)
            starts = np.append(np.repeat(block.offsets[:-1], passages) + within * PASSAGE, len(codes))
            best, table = np.full(firsts[-1], -np.inf), np.zeros(CODES)
            for model in shared.value:
                table[present] = model.log_probability(present) - model.usual
                best = np.maximum(best, sums_by_text(table[codes], starts))
            entropies.append(-sums_by_text(best, firsts) / np.maximum(sizes, 1))
        columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)] if parts else [pa.array([], pa.int64())] * len(COUNTS)
        return pa.StructArray.from_arrays([*columns, pa.array(np.concatenate([np.zeros(0), *entropies]))], MEASURED.names)

    found = add_word_entropy(docs, model_language(docs), "_words").withColumn("_measured", measured("text"))
    perplexities = {"perplexity": F.exp("_measured.entropy"), "word_perplexity": F.exp("_words")}
    return found.withColumns({name: F.col(f"_measured.{name}") for name in COUNTS} | perplexities).drop("_measured", "_words")


def judge(measured: DataFrame, language: Column, width: float = 6.0) -> DataFrame:
    """Add ``base_failed`` and ``kept``.

    Short and repetitive texts fail at once. Of the others, each language's middle
    half sets its limits: the median of the logarithm of ``perplexity``, plus and minus
    ``width`` times the distance between the quartiles. For ``word_perplexity``, which copies
    lower, only the upper quartile counts: its distance from the median is taken twice.
    ``measured`` is read twice, so it should be a stored table.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumns({"base_failed": failed, "_language": language, "_log": F.log("perplexity"), "_words": F.log("word_perplexity")})
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000).alias(f"{name}_q") for name in ("_log", "_words")]
    bands = judged.where(~F.col("base_failed")).groupBy("_language").agg(*quartiles)
    low, middle, high = (F.col("_log_q")[i] for i in range(3))
    far = F.abs(F.col("_log") - middle) > width * F.greatest(high - low, F.lit(0.005))
    middle, high = F.col("_words_q")[1], F.col("_words_q")[2]
    far |= F.col("_words") - middle > width * F.greatest(2 * (high - middle), F.lit(0.05))
    return judged.join(F.broadcast(bands), "_language", "left").withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).drop("_language", "_log", "_words", "_log_q", "_words_q")
