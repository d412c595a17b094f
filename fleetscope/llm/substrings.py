"""Remove passages that occur more than once anywhere in the corpus.

Every text is parsed relative to all texts, in the manner of relative Lempel-Ziv: into the
longest runs of words that also occur elsewhere, and the words between them. The
reference is indexed by phrases. Of the phrases in a window of ``WINDOW`` words, the one
with the smallest hash stands for it, so equal windows are found through equal phrases,
and one phrase stands for some ten windows in a row. If the words around a phrase are the
same wherever it occurs, all its windows repeat and belong to a factor. Elsewhere a factor
begins or ends, and there each window is looked up by itself. Factors of at least
``WINDOW`` words are removed, their first occurrence included.

Rows are counted one by one, so a text that stands in two rows is removed from both. Null,
empty and short texts have no window and stay as they are. Words are separated by white
space and compared unchanged. Rows may share a ``doc_id``; results follow the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fleetscope.llm.text import NOT_SPACE, Block, Runs, blocks, byte_runs, without_words
from fleetscope.session import run_folder

WINDOW, PHRASE = 35, 16
REACH = WINDOW - PHRASE + 1  # phrases in a window


def _rows(**columns: T.DataType) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(name, kind) for name, kind in columns.items()]))


PHRASES = _rows(phrase=T.LongType(), around=T.LongType(), first=T.IntegerType(), end=T.IntegerType())
WINDOWS = _rows(window=T.LongType(), start=T.IntegerType())
SPANS = _rows(first=T.IntegerType(), end=T.IntegerType())


def _lists(kind: T.ArrayType, columns: list[list[np.ndarray]], sizes: list[np.ndarray]) -> pa.Array:
    """Arrow lists of structs from flat columns and the length of each list."""
    arrow = to_arrow_type(kind).value_type
    flat = [pa.array(np.concatenate(c) if c else [], field.type) for c, field in zip(columns, arrow)]
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(flat, fields=list(arrow)))


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _words(block: Block) -> tuple[Runs, np.ndarray, np.ndarray]:
    """Hashes of runs of words, the first word of each text, and the text of each word."""
    starts, stops, firsts = block.words(NOT_SPACE)
    return Runs(byte_runs(block.data)(starts, stops)), firsts, np.repeat(np.arange(len(block)), np.diff(firsts))


@F.arrow_udf(PHRASES)
def _phrases(texts: pa.Array) -> pa.Array:
    """The phrases that stand for the windows of each text, and the window starts of each."""
    columns, sizes = [[], [], [], []], []
    for block in blocks(texts):
        runs, firsts, text = _words(block)
        least = runs.windows(PHRASE)
        count = len(text) - WINDOW + 1
        if count < 1:
            sizes.append(np.zeros(len(block), dtype=np.int64))
            continue
        place, width = np.arange(len(least)), 1
        while width < REACH:  # the leftmost smallest phrase among the next `width`
            step = min(width, REACH - width)
            right = least[step:] < least[:-step]
            place = np.where(right, place[step:], place[:-step])
            least = np.where(right, least[step:], least[:-step])
            width += step
        valid = np.flatnonzero(text[WINDOW - 1 :] == text[:count])
        place, phrase = place[valid], least[valid]
        new = np.ones(len(valid) + 1, dtype=bool)
        new[1:-1] = place[1:] != place[:-1]
        cuts = np.flatnonzero(new)
        first, last = valid[cuts[:-1]], valid[cuts[1:] - 1]
        offset = place[cuts[:-1]] - first
        around = runs(first, last + WINDOW) + offset.astype(np.uint64)
        start = firsts[text[first]]
        for column, values in zip(columns, (_signed(phrase[cuts[:-1]]), _signed(around), first - start, last + 1 - start)):
            column.append(values)
        sizes.append(np.bincount(text[first], minlength=len(block)))
    return _lists(PHRASES, columns, sizes)


@F.arrow_udf(WINDOWS)
def _windows(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """The windows of each text that start in the given ranges."""
    columns, sizes, ranges = [[], []], [], ranges.to_pylist()
    for block in blocks(texts):
        runs, firsts, _ = _words(block)
        size = np.zeros(len(block), dtype=np.int64)
        for i in range(len(block)):
            own = ranges[block.first + i] or ()
            starts = np.concatenate([np.zeros(0, np.int64), *(np.arange(r["first"], r["end"]) for r in own)])
            columns[0].append(_signed(runs(starts + firsts[i], starts + firsts[i] + WINDOW)))
            columns[1].append(starts)
            size[i] = len(starts)
        sizes.append(size)
    return _lists(WINDOWS, columns, sizes)


@F.arrow_udf(SPANS)
def _factors(ranges: pa.Array, starts: pa.Array) -> pa.Array:
    """Word ranges covered by repeated windows: whole ranges of starts, and single ones."""
    out = []
    for whole, single in zip(ranges.to_pylist(), starts.to_pylist()):
        spans: list[dict[str, int]] = []
        for first, end in sorted([(r["first"], r["end"]) for r in whole or ()] + [(s, s + 1) for s in single or ()]):
            if spans and first <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], end + WINDOW - 1)
            else:
                spans.append({"first": first, "end": end + WINDOW - 1})
        out.append(spans)
    return pa.array(out, to_arrow_type(SPANS))


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType())]))
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    counts = [np.zeros(0, np.int64), *(np.diff(block.words(NOT_SPACE)[2]) for block in blocks(texts))]
    return pa.StructArray.from_arrays([without_words(texts, spans, NOT_SPACE), pa.array(np.concatenate(counts), pa.int64())], ["text", "n_words"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of ``text``; add ``n_words`` before and the removed ``spans``.

    ``docs`` has ``doc_id`` and ``text``. Phrases are counted before they are shuffled,
    and all joins are on hashes or documents, so that a passage in most of the texts is
    no more work than many rare ones. The repeated phrases and windows are stored and read
    again: Spark then shuffles them for the join alone, and can split the rows of a hot one.
    Factors are stored because two later steps need them.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "substrings")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    key = ["doc_id", "_text"]
    docs = docs.withColumn("_text", F.xxhash64("text"))
    phrases = docs.select(*key, F.explode(_phrases("text")).alias("p")).select(*key, "p.*")
    index = (
        phrases.groupBy("phrase")
        .agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
        .where("n > 1")
        .select("phrase", (F.col("least") == F.col("most")).alias("whole"))
    )
    index = stored(index, "phrases")
    span = F.struct("first", "end")
    found = phrases.join(index, "phrase").groupBy(*key).agg(
        F.collect_list(F.when(F.col("whole"), span)).alias("_whole"), F.collect_list(F.when(~F.col("whole"), span)).alias("_edges")
    )
    found = stored(found, "factors")
    same = lambda left, right: F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & F.col(f"{left}._text").eqNullSafe(F.col(f"{right}._text"))
    parsed = docs.alias("d").join(found.alias("f"), same("d", "f"), "left").select("d.*", "_whole", "_edges")
    windows = parsed.where(F.size("_edges") > 0).select(*key, F.explode(_windows("text", "_edges")).alias("w")).select(*key, "w.*")
    twice = stored(windows.groupBy("window").count().where("count > 1").select("window"), "windows")
    edges = windows.join(twice, "window").groupBy(*key).agg(F.collect_set("start").alias("_starts"))
    joined = parsed.alias("d").join(edges.alias("e"), same("d", "e"), "left").select("d.*", "_starts")
    cut = joined.withColumn("spans", _factors("_whole", "_starts")).withColumn("_cut", _cut("text", "spans"))
    return cut.withColumns({"text": F.col("_cut.text"), "n_words": F.col("_cut.n_words")}).drop("_text", "_whole", "_edges", "_starts", "_cut")
