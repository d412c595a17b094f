"""Near-duplicate removal by MinHash with tensored banding.

A text is the set of its runs of three words. The usual banding makes each table key from
hashes of its own. Here two small collections of ``HALVES`` half keys are made instead, and
every half of one is combined with every half of the other: 54 minimal hashes give 81 keys
of six hashes each, for which 486 would be needed otherwise. Two texts at the default 85%
share a key with probability 0.9996, more similar ones more surely.

Texts that share a key are candidates only; links are confirmed on the full sets. Each text
is first compared with the smallest text under its keys. That alone holds most groups of
copies together, at a cost in proportion to their number. Keys whose texts are not in one
class after that are rare; there, all texts are compared with each other, in blocks.

Words are separated by white space, and the case of A-Z doesn't count. A text of one or two
words is one run. Null texts and texts without words are linked with nothing. Equal sets are
compared once, however many rows have them. Rows may share a ``doc_id``; a null one counts
as the largest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fleetscope.llm.links import alike, compared, connected, distinct_by_text
from fleetscope.llm.text import LOWER, NOT_SPACE, Block, Runs, blocks, byte_runs, mix
from fleetscope.session import run_folder

SHINGLE = 3
#: Half keys in each of the two collections, and minimal hashes in each half.
HALVES, HASHES = 9, 3

_LONGS = T.ArrayType(T.LongType())
_SKETCH = T.StructType([T.StructField("size", T.LongType()), T.StructField("copy", T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])), T.StructField("left", _LONGS), T.StructField("right", _LONGS)])


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The different word runs of each text as hashes, and where each text's begin."""
    folded = Block(block.first, LOWER[block.data], block.offsets)
    starts, stops, firsts = folded.words(NOT_SPACE)
    runs, words = Runs(byte_runs(folded.data)(starts, stops)), np.diff(firsts)
    sizes = np.where(words > 0, np.maximum(words - SHINGLE + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    first = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes) + np.repeat(firsts[:-1], sizes)
    return distinct_by_text(runs(first, np.minimum(first + SHINGLE, np.repeat(firsts[1:], sizes))), ends)


@F.arrow_udf(_SKETCH)
def _sketches(texts: pa.Array) -> pa.Array:
    """Of each text the size of its set, a digest of it, and its half keys."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, (2 * HALVES, HASHES), dtype=np.uint64) | np.uint64(1)
    sizes, digests, halves = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.uint64)], [np.zeros((0, 2 * HALVES), np.uint64)]
    for block in blocks(texts):
        shingles, ends = _shingles(block)
        filled = np.flatnonzero(np.diff(ends))
        digest, half = np.zeros((len(block), 2), np.uint64), np.zeros((len(block), 2 * HALVES), np.uint64)
        if len(filled):
            starts = ends[filled]
            digest[filled, 0] = np.add.reduceat(mix(shingles), starts)
            digest[filled, 1] = np.add.reduceat(mix(shingles * factors[0, 0]), starts)
            for number, group in enumerate(factors):
                key = np.full(len(filled), number, dtype=np.uint64)
                for factor in group:
                    key = mix(key + np.minimum.reduceat(shingles * factor, starts))
                half[filled, number] = key
        sizes.append(np.diff(ends))
        digests.append(digest)
        halves.append(half)
    size, digest, half = np.concatenate(sizes), np.concatenate(digests).view(np.int64), np.concatenate(halves).view(np.int64)
    ends = pa.array(np.concatenate([[0], np.cumsum(np.where(size > 0, HALVES, 0))]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(part[size > 0].ravel())) for part in (half[:, :HALVES], half[:, HALVES:])]
    arrow = to_arrow_type(_SKETCH)
    copy = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in digest.T], fields=list(arrow.field("copy").type))
    return pa.StructArray.from_arrays([pa.array(size), copy, *(part.cast(arrow.field("left").type) for part in lists)], fields=list(arrow))


@F.arrow_udf(_LONGS)
def _sets(texts: pa.Array) -> pa.Array:
    """The word runs of each text as hashes, each once."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for block in blocks(texts):
        shingles, ends = _shingles(block)
        found.append(shingles)
        sizes.append(np.diff(ends))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(found).view(np.int64)))


def components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts are linked if they share at least ``percent`` per cent of the union of their sets.
    ``component_id`` is the smallest ``doc_id`` that can be reached over links, and the row
    that has it is ``kept``.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "tensored")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    row = F.struct(F.xxhash64("doc_id", "text").alias("a"), F.hash("text", "doc_id").alias("b"))
    rows = stored(docs.select("doc_id", row.alias("row"), _sketches("text").alias("s")).select("doc_id", "row", "s.*"), "rows")
    smallest = [F.min(c).alias(c) for c in ("doc_id", "row")]
    nodes = rows.where("size > 0").groupBy("copy").agg(*smallest, *(F.first(c).alias(c) for c in ("left", "right")))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    keys = nodes.select("node", "right", F.explode("left").alias("l")).select("node", "l", F.explode("right").alias("r"))
    keys = keys.select("node", F.xxhash64("l", "r").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = stored(keys.join(hubs, "key"), "met")
    pairs = stored(met.where("node <> hub").select("node", "hub").distinct(), "pairs")

    wanted = pairs.select("node").union(pairs.select("hub")).distinct().join(nodes.select("node", "row"), "node")
    sets = stored(docs.select(row.alias("row"), "text").join(wanted, "row").select("node", _sets("text").alias("hashes")), "sets")
    other = sets.select(F.col("node").alias("hub"), F.col("hashes").alias("others"))
    links = stored(pairs.join(sets, "node").join(other, "hub").where(alike("hashes", "others", percent)).select("node", "hub"), "links")

    # keys with texts that the smallest one doesn't hold together
    classes = connected(links, "tensored-first")
    named = met.where("n > 2").join(classes, "node", "left").select("key", "node", "hub", F.coalesce("root", "node").alias("root"))
    open_keys = named.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a <> b").select("key")
    groups = connected(named.join(open_keys, "key").select("node", "hub"), "tensored-open")
    groups = groups.union(groups.select("root", "root").distinct()).toDF("node", "group")
    more = compared(groups, sets, percent, "tensored-compared").select("node", F.col("root").alias("hub"))

    classes = connected(links.union(more), "tensored-classes")
    members = nodes.select("node", "copy", "doc_id").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = members.join(names, "root").select("copy", "component_id")
    alone = rows.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    found = rows.where("size > 0").join(named, "copy").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    return found.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
