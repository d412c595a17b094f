"""Find and remove passages of benchmark items in training texts.

All items go into one generalised suffix automaton over lower-cased words. The words of
each text stream through it, and the automaton tracks the longest run up to each word
that occurs in some item. A run of ``window`` words, or of a whole item where that is
shorter, is a hit. Only stretches made of words that items use are streamed, since no
other can hold a hit.

Items are taken in blocks of bounded size, and tasks build an automaton for each, so a
benchmark of any size works. Null and empty texts have no words and no hits; null and
empty items match nothing; equal items are all reported. Other columns pass through
untouched; existing columns named like the outputs are replaced.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fleetscope.llm.text import LOWER, Block, blocks, byte_runs, byte_set, without_words
from fleetscope.session import run_folder, work_root

#: Words are runs of these bytes after lower-casing A-Z.
ITEM_WORDS = byte_set([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
BLOCK_WORDS, WORD_SIZE = 200_000, 5  # words of items in an automaton, and bytes that one has at least as a rule

SPANS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]))
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS), T.StructField("items", T.ArrayType(T.StringType()))])


def _word_list(data: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return [data[a:b] for a, b in zip(starts.tolist(), stops.tolist())]


class Automaton:
    """A suffix automaton over the words of many items."""

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, set[str]] = defaultdict(set)  # by state: items with a window that ends there
        self.short: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))  # whole items, by state and length
        self.least = window
        self.words: set[bytes] = set()

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: bytes, target: int) -> int:
        """The state for runs that end in ``target`` and are no longer than one more than ``at``."""
        if self.length[target] == self.length[at] + 1:
            return target
        copy = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, at = self._state(self.length[last] + 1, {}, 0), last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._split(at, word, self.next[at][word])
            last = new
        self.words.update(words)

    def follow(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest run up to it that some item holds."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def holding(self, state: int, length: int) -> int:
        """The state that stands for the last ``length`` words."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def name(self, item: str, words: list[bytes]) -> None:
        """Note where the item's windows end; all items must have been added."""
        size = min(len(words), self.window)
        self.least = min(self.least, size)
        for i, (state, _) in enumerate(self.follow(words), 1):
            if len(words) >= self.window and i >= size:
                self.items[self.holding(state, size)].add(item)
            elif i == len(words):
                self.short[self.holding(state, size)][size].add(item)

    def close(self) -> None:
        self.items, self.short = dict(self.items), {state: dict(sizes) for state, sizes in self.short.items()}
        self.hashes = np.sort(_hashes(self.words))
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """First and end word of each hit with its items."""
        for end, (state, length) in enumerate(self.follow(words), 1):
            if length >= self.window:
                yield end - self.window, end, self.items[self.holding(state, self.window)]
            while self.short and state > 0:
                for size, items in self.short.get(state, {}).items():
                    if size <= length:
                        yield end - size, end, items
                state = self.link[state]


def _hashes(words: set[bytes]) -> np.ndarray:
    words = sorted(words)
    stops = np.cumsum([len(w) for w in words], dtype=np.int64)
    return byte_runs(np.frombuffer(b"".join(words), dtype=np.uint8))(stops - [len(w) for w in words], stops) if words else np.zeros(0, np.uint64)


def _built(held: list[tuple[str, list[bytes]]], window: int) -> Automaton:
    automaton = Automaton(window)
    for _, words in held:
        automaton.add(words)
    for item, words in held:
        automaton.name(item, words)
    automaton.close()
    return automaton


def _builder(window: int, block_words: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The items of a task as automata of about ``block_words`` words each."""
        held, size = [], 0

        def stored() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_built(held, window))], pa.binary())], ["automaton"])

        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                block = next(blocks(pa.array([text])))
                block.data = LOWER[block.data]
                if words := _word_list(block.data.tobytes(), *block.words(ITEM_WORDS)[:2]):
                    held.append((item, words))
                    size += len(words)
                if size >= block_words:
                    yield stored()
                    held, size = [], 0
        if held:
            yield stored()

    return build


def _automata(items: DataFrame, window: int) -> Iterator[Automaton]:
    """One automaton for each block of items, built in tasks and read one at a time; an empty one if no item has a word."""
    spark, folder = items.sparkSession, run_folder(items.sparkSession, "benchmark")
    named = items.where(F.col("text").isNotNull()).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = size // (WORD_SIZE * BLOCK_WORDS) + 1
    named.repartition(tasks).mapInArrow(_builder(window, BLOCK_WORDS), "automaton binary").write.parquet(folder)
    none = True
    for row in spark.read.schema("automaton binary").parquet(folder).toLocalIterator():
        none = False
        yield pickle.loads(row["automaton"])
    if none:
        yield _built([], window)


def _join(spans: list[tuple[int, int]], first: int, end: int) -> None:
    """Add a range to ranges that don't touch; it must end after them or at the end of the last."""
    while spans and first <= spans[-1][1]:
        earlier = spans.pop()
        first, end = min(first, earlier[0]), max(end, earlier[1])
    spans.append((first, end))


def _scan(block: Block, automaton: Automaton) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
    """Per text of a block: the number of words, hit word ranges and their items."""
    block = Block(block.first, LOWER[block.data], block.offsets)
    starts, stops, firsts = block.words(ITEM_WORDS)
    hashes = byte_runs(block.data)(starts, stops)
    known = automaton.maybe[hashes >> np.uint64(44)]
    maybe = np.flatnonzero(known)
    if len(maybe):
        place = np.minimum(np.searchsorted(automaton.hashes, hashes[maybe]), len(automaton.hashes) - 1)
        known[maybe] = automaton.hashes[place] == hashes[maybe]
    data, spans, items = block.data.tobytes(), [[] for _ in range(len(block))], [set() for _ in range(len(block))]
    edge = np.zeros(len(known) + 1, dtype=bool)
    edge[firsts] = True
    edge[1:-1] |= known[1:] != known[:-1]
    cuts = np.flatnonzero(edge)
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a >= automaton.least and known[a]:
            text = int(np.searchsorted(firsts, a, side="right")) - 1
            skipped = int(a - firsts[text])
            for first, end, names in automaton.hits(_word_list(data, starts[a:b], stops[a:b])):
                _join(spans[text], skipped + first, skipped + end)
                items[text] |= names
    return np.diff(firsts), spans, items


def find(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Add ``n_words``, ``spans`` (word ranges that items hold) and ``items`` (their ids).

    ``items`` has ``item_id`` and ``text``. Each block of items takes one more pass over
    the texts; what earlier passes found is checkpointed, so that a worker holds one
    automaton at a time.
    """
    work_root(docs.sparkSession)
    found = docs.withColumn("_found", F.lit(None).cast(FOUND))
    for number, automaton in enumerate(_automata(items, window)):
        if number:
            found = found.checkpoint()
        found = found.withColumn("_found", _scanner(docs, automaton)("text", "_found"))
    return found.withColumns({name: F.col(f"_found.{name}") for name in FOUND.names}).drop("_found")


def _scanner(docs: DataFrame, automaton: Automaton):
    shared = docs.sparkSession.sparkContext.broadcast(automaton)  # of BLOCK_WORDS words and one item at most

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        earlier, rows = earlier.to_pylist(), []
        for block in blocks(texts):
            for n_words, spans, items in zip(*_scan(block, shared.value)):
                if before := earlier[len(rows)]:
                    found, spans = sorted([*spans, *((s["first"], s["end"]) for s in before["spans"])], key=lambda s: s[1]), []
                    for first, end in found:
                        _join(spans, first, end)
                    items |= set(before["items"])
                rows.append({"n_words": int(n_words), "spans": [{"first": a, "end": b} for a, b in spans], "items": sorted(items)})
        return pa.array(rows, to_arrow_type(FOUND))

    return scan


@F.arrow_udf(T.StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return without_words(texts, spans, ITEM_WORDS, LOWER)


def remove(found: DataFrame, coverage: float = 0.05) -> DataFrame:
    """Cut the spans out of every text in which they cover at least ``coverage`` of the words.

    A span goes with what stands between it and the next word. Texts below the limit
    stay as they are.
    """
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s.end - s.first)
    over = (hit > 0) & (hit >= F.lit(coverage) * F.col("n_words"))
    return found.withColumn("text", F.when(over, _cut("text", "spans")).otherwise(F.col("text")))
