"""What searches for similar texts share: exact comparison of sets, and classes of linked texts.

Texts are sets of 64-bit hashes here, each known by a number (``node``). Nothing returns
pairs: a comparison of many texts gives counts and the few links that hold them together.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.text import return_memory
from fleetscope.session import run_folder

#: Hashes that one side of a comparison holds, on average; a larger text is a side of its own.
BLOCK_HASHES = 300_000
#: What a small text counts at least, so that a side has a thousand texts at most.
LEAST_HASHES = 300
#: Columns of hashes that are compared at a time.
WIDTH = 2048

COMPARED = "node long, links long, root long"


def distinct_by_text(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes of each text in order, and where each text's begin."""
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    order = np.lexsort((hashes, text))
    hashes = hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(ends)))


def alike(one: str, other: str, percent: int) -> Column:
    """Whether two sets of hashes share at least ``percent`` per cent of their union."""
    common = F.size(F.array_intersect(one, other)).cast("long")
    return 100 * common >= percent * (F.size(one) + F.size(other) - common)


def connected(links: DataFrame, name: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all linked nodes but the roots.

    ``links`` has two columns of longs. In turn, every node tells its larger and its smaller
    neighbours of the smallest one, until nothing changes. Each turn is written to the
    shared folder, so a lost executor costs one turn at most. The smallest neighbours are
    stored as well: Spark can then split the rows of a node that has very many.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, name)

    def stored(frame: DataFrame, part: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{part}")
        return spark.read.parquet(f"{folder}/{part}")

    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct(), "links")
    before = None
    for turn in count():
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = stored(both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("node", "m").alias("m")), f"least{turn}")
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("m").alias("root")).distinct()
        small = large.groupBy("node").agg(F.min("root").alias("m"))
        told = large.join(small, "node").select(F.when(F.col("root") == F.col("m"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("m").alias("root"))
        edges = stored(told.where("node <> root").distinct(), f"turn{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def _comparer(percent: int):
    """Links within groups of texts: for each text their number and the first text that it is joined with."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("group", "ascending"), ("node", "ascending")]).combine_chunks()
        nodes, groups, sides = (rows[c].to_numpy() for c in ("node", "group", "side"))
        lists = rows["hashes"].combine_chunks()
        hashes, ends = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        cross, links, root = bool(rows["cross"][0].as_py()), np.zeros(len(nodes), dtype=np.int64), nodes.copy()
        bounds = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
        for low, high in zip(bounds[:-1], bounds[1:]):
            linked = _alike(hashes[ends[low] : ends[high]], np.diff(ends[low : high + 1]), percent)
            if cross:
                linked &= sides[low:high, None] != sides[None, low:high]
            links[low:high] = linked.sum(axis=1)
            root[low:high] = nodes[low:high][_smallest(linked)]
        return_memory()
        return pa.table({"node": nodes, "links": links, "root": root})

    return compare


def _alike(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the texts are linked with which, by counting what they share."""
    n = len(sizes)
    _, column = np.unique(hashes, return_inverse=True)
    row = np.repeat(np.arange(n), sizes)
    held_twice = np.bincount(column)[column] > 1
    row, column = row[held_twice], np.unique(column[held_twice], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), dtype=np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, WIDTH):
        part = slice(*np.searchsorted(column, [start, start + WIDTH]))
        held = np.zeros((n, WIDTH), dtype=np.float32)
        held[row[part], column[part] - start] = 1
        common += held @ held.T  # at most WIDTH, so exact
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    return linked


def _smallest(linked: np.ndarray) -> np.ndarray:
    """The first text that each is connected with; a few steps for most groups."""
    own = np.arange(len(linked))
    while True:
        near = np.minimum(own, np.where(linked, own[None, :], len(own)).min(axis=1, initial=len(own)))
        near = near[near]
        if (near == own).all():
            return own
        own = near


def compared(grouped: DataFrame, sets: DataFrame, percent: int, name: str) -> DataFrame:
    """Compare all texts of each group: ``node``, its number of ``links`` and a ``root`` it is connected with.

    ``grouped`` has ``node`` and ``group`` (not negative); ``sets`` has ``node`` and ``hashes``, each hash
    once. A large group is cut into blocks, and each pair of blocks is a task of its own,
    so a text may have several rows. Small groups share tasks.
    """
    sized = grouped.join(sets.select("node", F.greatest(F.size("hashes"), F.lit(LEAST_HASHES)).alias("size")), "node")
    groups = sized.groupBy("group").agg(F.ceil(F.sum("size") / BLOCK_HASHES).alias("n_blocks"))
    parts = F.lit(1 + (sized.agg(F.sum("size")).first()[0] or 0) // BLOCK_HASHES).cast("long")
    side = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    tasks = (
        grouped.join(groups, "group")
        .select("node", "group", "n_blocks", side.alias("side"), F.explode(F.sequence(F.lit(0), F.col("n_blocks").cast("int") - 1)).alias("other"))
        .withColumn("pack", F.when(F.col("n_blocks") == 1, F.pmod(F.xxhash64("group"), parts)).otherwise(-1 - F.col("group")))
        .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
        .withColumn("cross", F.col("low") != F.col("high"))
    )
    folder = run_folder(grouped.sparkSession, name)
    found = tasks.join(sets, "node").select("pack", "low", "high", "group", "node", "side", "cross", "hashes")
    found.groupBy("pack", "low", "high").applyInArrow(_comparer(percent), COMPARED).write.parquet(folder)
    return grouped.sparkSession.read.parquet(folder)
