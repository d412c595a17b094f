"""Near duplicates: a similarity join of texts on runs of five words.

Each distinct text gets several labels, each made of equally many minimal hashes (MinHash
banding). Their number is the largest at which a pair at the threshold still shares a label
with the target probability. Texts that share one are then compared exactly, and those with
a Jaccard similarity of ``percent`` per cent or more are linked.

Comparisons happen in blocks of bounded size within a group of candidates. A block returns
only counts and a few links that hold its classes together, never all pairs, and equal texts
are compared once.

Words are runs of letters, digits and non-ASCII characters, without case. A text of fewer than
five words is one run; null texts and texts without words are alike to nothing, each in a
class of its own, but equal ones share a class. Rows may share a ``doc_id``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.links import compared, connected, distinct_by_text
from fleetscope.llm.text import LOWER, WORD_BYTES, Block, Runs, blocks, byte_runs, mix
from fleetscope.session import run_folder

SHINGLE = 5
TREES, LONGEST = 24, 8


def prefix_length(trees: int, longest: int, threshold: float, recall: float) -> int:
    """The longest prefix at which a pair of the threshold's similarity meets with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of a block, and where each text's begin."""
    folded = Block(block.first, LOWER[block.data], block.offsets)
    starts, stops, firsts = folded.words(WORD_BYTES)
    runs, words = Runs(byte_runs(folded.data)(starts, stops)), np.diff(firsts)
    sizes = np.where(words > 0, np.maximum(words - SHINGLE + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    first = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes) + np.repeat(firsts[:-1], sizes)
    return runs(first, np.minimum(first + SHINGLE, np.repeat(firsts[1:], sizes))), ends


def _labels(length: int):
    """A column function: the label prefix of each text in each tree; none for texts without words."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, (TREES, LONGEST), dtype=np.uint64) | np.uint64(1)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def labels(texts: pa.Array) -> pa.Array:
        found, sizes = [np.zeros(0, np.int64)], [0]
        for block in blocks(texts):
            shingles, ends = _shingles(block)
            filled = np.flatnonzero(np.diff(ends))
            label = np.zeros((len(filled), TREES), dtype=np.uint64)
            if len(filled):
                for tree in range(TREES):
                    for factor in factors[tree, :length]:
                        label[:, tree] = mix(label[:, tree] + np.minimum.reduceat(shingles * factor, ends[filled]))
            found.append(label.view(np.int64).ravel())
            sizes.extend(np.where(np.diff(ends) > 0, TREES, 0))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(found)))

    return labels


@F.arrow_udf(T.ArrayType(T.LongType()))
def _sets(texts: pa.Array) -> pa.Array:
    """The word runs of each text as hashes, each once."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for block in blocks(texts):
        shingles, ends = distinct_by_text(*_shingles(block))
        found.append(shingles)
        sizes.append(np.diff(ends))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(found).view(np.int64)))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_copy", F.md5(F.coalesce("text", F.lit(""))))


def _classes(docs: DataFrame, percent: int, recall: float) -> DataFrame:
    """For every distinct text its hash, smallest ``doc_id``, number of links and class."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    row = F.struct(F.xxhash64("doc_id", "text").alias("a"), F.hash("text", "doc_id").alias("b"))  # one row of each text is compared
    labels = _labels(prefix_length(TREES, LONGEST, percent / 100, recall))
    keyed = _keyed(docs).select(F.col("_copy").alias("copy"), "doc_id", row.alias("row"), labels("text").alias("labels"))
    texts = keyed.groupBy("copy").agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.first("labels").alias("labels"))
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()), "texts")

    met = texts.select("node", F.posexplode("labels").alias("tree", "label"))
    hubs = stored(met.groupBy("tree", "label").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1"), "hubs")
    candidates = connected(met.join(hubs, ["tree", "label"]).select("node", "hub"), "candidates")
    grouped = candidates.union(candidates.select("root", "root").distinct()).toDF("node", "group")
    wanted = grouped.join(texts.select("node", "row"), "node").select("node", "row")
    sets = stored(docs.select(row.alias("row"), "text").join(wanted, "row").select("node", _sets("text").alias("hashes")).dropDuplicates(["node"]), "sets")
    found = compared(grouped, sets, percent, "compared")

    classes = connected(found.select("node", "root"), "classes")
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    named = texts.select("copy", "node", "doc_id").join(classes, "node", "left").join(links, "node", "left")
    return named.select(F.col("copy").alias("_copy"), "doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "node").alias("root"))


def find(docs: DataFrame, percent: int = 80, recall: float = 0.999) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    A class holds texts that are connected by links and has the smallest ``doc_id`` among
    them as its name. ``n_links`` counts the different texts that a text is linked with.
    """
    classes = _classes(docs, percent, recall)
    names = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    named = classes.join(names, "root").select("_copy", "class_id", "n_links")
    return _keyed(docs).select("doc_id", "_copy").join(named, "_copy").select("doc_id", "class_id", "n_links")


def keep_one(docs: DataFrame, percent: int = 80, recall: float = 0.999) -> DataFrame:
    """One row of each class: the one with the smallest ``doc_id``, and of its text the smallest hash."""
    first = _classes(docs, percent, recall).groupBy("root").agg(F.min(F.struct("doc_id", "_copy")).alias("f")).select("f.*")
    keyed = _keyed(docs)
    same = keyed["_copy"].eqNullSafe(first["_copy"]) & keyed["doc_id"].eqNullSafe(first["doc_id"])
    return keyed.join(first, same, "left_semi").dropDuplicates(["_copy", "doc_id"]).drop("_copy")
