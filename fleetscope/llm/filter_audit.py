"""What text filters remove, alone and in any order of use.

Every document is tried on all filters first. Since the filters don't change texts, the set
of filters that a document fails tells what happens to it in every order, so documents are
reduced to counts by set before any order is looked at.

One filter drops exact copies: texts that a smaller ``doc_id`` has too. Copies are found by
comparing whole texts in compressed tries, whose ends hold the smallest id. Each task first
builds tries of its own, so a text in most of the rows leaves it once or a few times. The
texts are then dealt out by ranges of a key made of longer and longer prefixes: where many
texts begin alike, the borders of the ranges fall within the longer ones. Within a range
texts are in order of the key, so a trie can end at any change of it and stays small.

Null texts count as empty, and empty texts are copies of one another. A null ``doc_id`` is
larger than all others. Rows that share both text and ``doc_id`` are not copies of each
other. A document without a label, or with a null one, is neither good nor toxic; if it has
several, any 1 counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.text import return_memory
from fleetscope.session import run_folder

#: A text beyond this many bytes of a trie begins a new one, if its key is new too.
TRIE_BYTES = 16 << 20
#: Prefixes that ranges are made of, in characters; the whole text comes last.
PREFIXES = (16, 256, 4096)
NO_ID = (1 << 63) - 1

FILTERS = "ABCDE"


def failures() -> Column:
    """A bit for each of the filters A to D that the text fails.

    They ask for 200 words, for half of the words to be different, for at most 2% capital
    letters, and for none of the characters ``#$%&*|``.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    bit = lambda fails, value: F.when(fails, value).otherwise(0)
    few = F.size(words) < 200
    repeated = 100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long")
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.length(text).cast("long")
    return bit(few, 1) + bit(repeated, 2) + bit(capitals, 4) + bit(text.rlike("[#$%&*|]"), 8)


class Trie:
    """A compressed trie of texts: edges hold runs of bytes, and ends the smallest id and the text's key."""

    def __init__(self) -> None:
        self.root: list = [{}, None]
        self.size = 0

    def add(self, text: bytes, number: int, key: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            edge = node[0].get(text[at])
            if edge is None:
                edge = node[0][text[at]] = [text[at:], [{}, None]]
                self.size += len(text) - at
            elif not text.startswith(edge[0], at):
                run = edge[0]
                same = shared(run, text[at : at + len(run)])
                edge[:] = [run[:same], [{run[same]: [run[same:], edge[1]]}, None]]
            at += len(edge[0])
            node = edge[1]
        node[1] = (min(number, node[1][0]) if node[1] else number, key)

    def ends(self) -> Iterator[tuple[bytes, int, int]]:
        """Every text with its smallest id and its key."""
        left = [(b"", self.root)]
        while left:
            text, (edges, end) = left.pop()
            if end:
                yield text, *end
            left.extend((text + run, node) for run, node in edges.values())


def shared(one: bytes, other: bytes) -> int:
    """How many bytes two different runs begin with alike."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _merged(texts: bool):
    """A function of batches that gives each text once for each trie, with its smallest id."""

    def found(trie: Trie) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[], [], []]
        size = 0
        for text, number, key in trie.ends():
            for column, value in zip(columns, (number, key, text)):
                column.append(value)
            size += len(text)
            if size >= 4 << 20 or len(columns[0]) >= 50_000:
                yield batch(columns)
                columns, size = [[], [], []], 0
        yield batch(columns)
        return_memory()

    def batch(columns: list[list]) -> pa.RecordBatch:
        arrays = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64())]
        if texts:
            arrays.append(pa.array(columns[2], pa.binary()))
        return pa.RecordBatch.from_arrays(arrays, names=["id", "key", "text"][: len(arrays)])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = Trie(), None
        for rows in batches:
            for number, key, text in zip(rows["id"].to_pylist(), rows["key"].to_pylist(), rows["text"]):
                if trie.size >= TRIE_BYTES and key != last:
                    yield from found(trie)
                    trie = Trie()
                trie.add(text.as_py(), number, key)
                last = key
        yield from found(trie)

    return merge


def first_copies(docs: DataFrame) -> DataFrame:
    """``id`` and ``key`` of the first document with each text; ``docs`` has both and ``text`` in bytes."""
    folder = run_folder(docs.sparkSession, "first-copies")
    docs.select("id", "key", "text").mapInArrow(_merged(texts=True), "id long, key long, text binary").write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)
    text = F.col("text").cast("string")
    order = [F.substring(text, 1, PREFIXES[0]), *(F.xxhash64(F.substring(text, 1, size)) for size in PREFIXES[1:]), F.col("key")]
    names = [f"_prefix{i}" for i in range(len(order))]
    ranged = stored.withColumns(dict(zip(names, order))).repartitionByRange(*names).sortWithinPartitions(*names)
    return ranged.select("id", "key", "text").mapInArrow(_merged(texts=False), "id long, key long")


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (a bit for each filter), and how many documents, good and toxic ones fail just these."""
    text = F.coalesce("text", F.lit(""))
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    docs = docs.select(number.alias("id"), F.xxhash64(text).alias("key"), text.cast("binary").alias("text"), F.coalesce("source", F.lit("")).alias("part"), failures().alias("failed"))
    first = first_copies(docs).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    rows = docs.select("id", "key", "part", "failed").join(known, "id", "left").join(first, ["id", "key"], "left")
    failed = F.col("failed") + F.when(F.col("first"), 0).otherwise(16)
    count = lambda label: F.coalesce(F.sum(label), F.lit(0)).cast("long").alias(label)
    return rows.groupBy("part", failed.alias("failed")).agg(F.count("*").alias("n"), count("quality"), count("toxic"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part of the documents, order of the filters and step, what the step's filter does.

    ``docs`` has ``doc_id``, ``text`` and ``source``, which names the part; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``. ``kept`` and ``removed`` count documents after and
    in the step, ``redundant`` those failing its filter that were removed before,
    ``unique_fails`` those failing no other filter, ``good_lost`` and ``toxic_lost`` the good
    and toxic ones removed. ``shapley`` adds up what the filter removes over all orders.
    """
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    sets = failed_sets(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", "n", "quality", "toxic")).alias("sets"))  # 32 at most

    def total(which, of: str = "n") -> Column:
        return F.aggregate("sets", F.lit(0).cast("long"), lambda sum, s: sum + F.when(which(s["failed"]), s[of]).otherwise(0))

    earlier, own = F.col("earlier"), F.col("own")
    before = lambda failed: failed.bitwiseAND(earlier) != 0
    fails = lambda failed: failed.bitwiseAND(own) != 0
    removed = lambda failed: fails(failed) & ~before(failed)
    # in all orders together, each filter that a document fails comes first equally often
    share = F.aggregate("sets", F.lit(0).cast("long"), lambda sum, s: sum + F.when(fails(s["failed"]), s["n"] * F.lit(factorial(len(FILTERS))) / F.bit_count(s["failed"])).otherwise(0).cast("long"))
    bit = "shiftleft(1, ascii({}) - ascii('A'))"
    steps = (
        sets.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("own", F.expr(bit.format("substring(filter_order, step, 1)")))
        .withColumn("earlier", F.expr(f"aggregate(sequence(1, {len(FILTERS)}), 0, (bits, i) -> bits + if(i < step, {bit.format('substring(filter_order, i, 1)')}, 0))"))
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        total(lambda failed: ~before(failed) & ~fails(failed)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda failed: fails(failed) & before(failed)).alias("redundant"),
        total(lambda failed: failed == own).alias("unique_fails"),
        total(removed, "quality").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        share.alias("shapley"),
    )
