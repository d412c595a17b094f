"""A language model of word pairs, counted over all texts, and how well it foretells each text.

Words and pairs of words are counted by their hashes, separately for each language. Each
task works on groups of texts. It sums the counts of a group and sends them, as sorted arrays,
to the parts of the model that they belong to; a larger corpus has more parts. Each part adds
up what it gets and answers every group with the counts in the whole corpus, in the group's
own order. To score its texts, a task reads the answers to its groups and nothing else, so
all that is sent and read stays in proportion to the corpus.

A text is foretold from the other rows only: its own counts are taken off. The probability of a
word after another is smoothed with that of the word alone, and this with a constant.

Words are runs of letters, digits and characters beyond ASCII, without the case of A-Z. In
scripts that are written without spaces, such as Chinese and Thai, each character is a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.text import LOWER, WORD_BYTES, Block, blocks, byte_runs, mix, return_memory
from fleetscope.session import run_folder

#: N-grams that a part of the model is meant for, and those that a group of texts has.
PART_GRAMS, GROUP_GRAMS = 1 << 20, 1 << 21
PRIOR, UNKNOWN = 1.0, 2.0**-20
ASKED = "part int, task int, number long, grams binary, n int"
ANSWERED = "task int, number long, part int, counts binary, n int"


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the number of each one's text."""
    starts, stops, firsts = block.words(WORD_BYTES)
    data = block.data
    if len(data) and data.max() >= 0xE0:
        second = np.append(data[1:], 0)
        alone = (data >= 0xE3) & (data <= 0xE9) | (data == 0xF0) & (second >= 0xA0)
        alone |= (data == 0xE0) & (second >= 0xB8) | (data == 0xE1) & ((second <= 0x81) | (second == 0x9E) | (second == 0x9F))
        at = np.flatnonzero(alone)
        after = at + np.where(data[at] == 0xF0, 4, 3)
        inner = after[~np.isin(after, stops)]
        before = at[~np.isin(at, starts)]
        starts, stops = np.union1d(starts, np.concatenate([at, inner])), np.union1d(stops, np.concatenate([after, before]))
        firsts = np.searchsorted(starts, block.offsets)
    return starts, stops, np.repeat(np.arange(len(block)), np.diff(firsts))


def _grams(block: Block, salts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of it with the one before, and the number of its text; first words have no pair."""
    folded = Block(block.first, LOWER[block.data], block.offsets)
    starts, stops, text = _words(folded)
    words = mix(byte_runs(folded.data)(starts, stops) ^ salts[text])
    pairs = np.zeros_like(words)
    pairs[1:] = np.where(text[1:] == text[:-1], mix(mix(words[:-1]) + words[1:]), 0)
    return words, pairs, text


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers in few bytes."""
    return pa.compress(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by the highest bits of the keys, and those bits; sorting numbers is much faster than ``argsort``."""
    low = np.uint64(max(len(keys), 1).bit_length())
    mixed = keys >> low << low | np.arange(len(keys), dtype=np.uint64)
    mixed.sort()
    return (mixed & (np.uint64(1) << low) - np.uint64(1)).astype(np.int64), mixed >> low


@dataclass
class Group:
    """Texts in a row that are counted and scored together: the n-grams, each one's text, and the rows they are from."""

    number: int
    words: np.ndarray
    pairs: np.ndarray
    text: np.ndarray
    salts: np.ndarray
    rows: list[pa.RecordBatch]

    def grams(self, bits: int) -> np.ndarray:
        """The different n-grams in order; the highest ``bits`` name the part. The salts count all words of a language."""
        own = np.concatenate([self.words, self.pairs[self.pairs != 0], mix(self.salts)[self.text]])
        return np.sort(own >> np.uint64(32 - bits))


def _groups(batches: Iterator[pa.RecordBatch], text_at: int, salt_at: int, grams_each: int) -> Iterator[Group]:
    """The rows of a task in groups.

    A group ends with the text that brings the n-grams so far to a multiple of
    ``grams_each``. So groups depend on the texts alone, not on how rows are batched.
    """
    held, salts, rows, size, so_far, now = [], [], [], 0, 0, 0

    def group() -> Group:
        words, pairs, text = (np.concatenate(x) for x in zip(*held)) if held else (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        return Group(now, words, pairs, text, np.concatenate([np.zeros(0, np.uint64), *salts]), rows)

    for batch in batches:
        begun, own = 0, batch.column(salt_at).to_numpy().view(np.uint64)
        for block in blocks(batch.column(text_at)):
            words, pairs, text = _grams(block, own[block.first : block.first + len(block)])
            grams = 2 * np.bincount(text, minlength=len(block))
            numbers = (so_far + np.cumsum(grams) - grams) // grams_each
            so_far += int(grams.sum())
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(block)]
            for first, end in zip(cuts, cuts[1:]):
                if numbers[first] != now:
                    rows.append(batch.slice(begun, block.first + first - begun))
                    yield group()
                    held, salts, rows, size, now, begun = [], [], [], 0, int(numbers[first]), block.first + first
                part = slice(*np.searchsorted(text, [first, end]))
                held.append((words[part], pairs[part], text[part] - first + size))
                salts.append(own[block.first + first : block.first + end])
                size += end - first
        rows.append(batch.slice(begun))
    if rows:
        yield group()
    return_memory()


def _asker(bits: int, grams_each: int):
    """Counts of n-grams, summed over each group and cut into the parts of the model."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for group in _groups(batches, 0, 1, grams_each):
            grams = group.grams(bits)
            first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)])
            counts, grams = np.diff(np.append(first, len(grams))), grams[first]
            cuts = np.searchsorted(grams, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
            parts = np.flatnonzero(np.diff(cuts))
            low = grams.astype(np.uint32)
            packed = [_packed(np.concatenate([np.diff(low[a:b], prepend=np.uint32(0)), counts[a:b]])) for a, b in zip(cuts[parts], cuts[parts + 1])]
            columns = [pa.array(parts, pa.int32()), pa.array([task] * len(parts), pa.int32()), pa.array([group.number] * len(parts), pa.int64()), pa.array(packed, pa.binary()), pa.array(np.diff(cuts)[parts], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "task", "number", "grams", "n"])

    return ask


def _answer(rows: pa.Table) -> pa.Table:
    """One part of the model: for each group the counts of its n-grams in the whole corpus."""
    asked = []
    for packed, n in zip(rows["grams"].to_pylist(), rows["n"].to_pylist()):
        numbers = _unpacked(packed, 2 * n)
        asked.append((np.cumsum(numbers[:n], dtype=np.uint32), numbers[n:]))
    both = np.concatenate([grams.astype(np.uint64) << np.uint64(32) | counts for grams, counts in asked])
    both.sort()
    grams = (both >> np.uint64(32)).astype(np.uint32)
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.minimum(np.add.reduceat((both & np.uint64((1 << 32) - 1)).astype(np.int64), first), (1 << 32) - 1)
    grams = grams[first]
    answers = pa.array([_packed(counts[np.searchsorted(grams, own)]) for own, _ in asked], pa.binary())
    return_memory()
    return pa.table([rows["task"], rows["number"], rows["part"], answers, rows["n"]], ["task", "number", "part", "counts", "n"])


class Answers:
    """What the model has answered to the groups of one task."""

    def __init__(self, folder: str, task: int):
        store, path = fs.FileSystem.from_uri(f"{folder}/task={task}")
        self.files = [f.path for f in store.get_file_info(fs.FileSelector(path, allow_not_found=True)) if f.path.endswith(".parquet")]
        self.store = store

    def of(self, number: int) -> np.ndarray:
        """The counts of the n-grams of a group, in their order."""
        found = [pq.read_table(file, filesystem=self.store, partitioning=None, filters=[("number", "=", number)]) for file in self.files]
        rows = pa.concat_tables(found).sort_by("part") if found else None
        if not rows:
            return np.zeros(0, np.int64)
        return np.concatenate([_unpacked(packed, n) for packed, n in zip(rows["counts"].to_pylist(), rows["n"].to_pylist())]).astype(np.int64)


def _own(text: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in its own text."""
    keys = mix(grams + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order, keys = _sorted(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes, out = np.diff(np.append(first, len(keys))), np.empty(len(keys), dtype=np.int64)
    out[order] = np.repeat(sizes, sizes)
    return out


def _entropies(group: Group, bits: int, answers: np.ndarray) -> np.ndarray:
    """Mean negative log-probability of the words of each text."""
    words, pairs, text, salts = group.words, group.pairs, group.text, group.salts
    out = np.zeros(len(salts))
    if not len(words):
        return out
    grams = group.grams(bits)
    grams = grams[np.concatenate([[True], grams[1:] != grams[:-1]])]
    if len(grams) != len(answers):
        raise ValueError("the input's partitions changed between two reads; write or checkpoint it first")

    def known(hashes: np.ndarray) -> np.ndarray:
        order, _ = _sorted(hashes)
        found = np.empty(len(hashes), dtype=np.int64)
        found[order] = answers[np.searchsorted(grams, hashes[order] >> np.uint64(32 - bits))]
        return found

    sizes = np.bincount(text, minlength=len(salts))
    follows = pairs != 0
    alone = np.maximum(known(words) - _own(text, words), 0)
    both = np.zeros(len(words), dtype=np.int64)
    both[follows] = np.maximum(known(pairs[follows]) - _own(text[follows], pairs[follows]), 0)
    total = np.zeros(len(salts), dtype=np.int64)
    total[sizes > 0] = np.maximum(known(mix(salts[sizes > 0])) - sizes[sizes > 0], 0)
    chance = (alone + PRIOR * UNKNOWN) / (total[text] + PRIOR)
    before = np.append(0, alone[:-1])
    chance[follows] = ((both + PRIOR * chance) / (np.maximum(before, both) + PRIOR))[follows]
    return np.bincount(text, -np.log(chance), len(salts)) / np.maximum(sizes, 1)


def add_word_entropy(docs: DataFrame, language: Column, column: str = "word_entropy", grams_each: int = GROUP_GRAMS) -> DataFrame:
    """Add how badly the other texts of its ``language`` foretell the words of each text, as a mean over its words.

    Null texts and texts without words get 0. Texts are scored in groups of about
    ``grams_each`` n-grams, which bounds a task's memory. The answers of the model are stored in the
    shared folder. ``docs`` must have the same partitions whenever it is computed, as a
    scan of files has; write or checkpoint anything else first.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "word-model")
    salted = docs.drop(column).withColumn("_salt", F.xxhash64(language))
    size = salted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(size // 3 // PART_GRAMS, 1).bit_length(), 24)
    asked = salted.select("text", "_salt").mapInArrow(_asker(bits, grams_each), ASKED)
    answered = asked.groupBy("part").applyInArrow(_answer, ANSWERED)
    answered.repartition("task").write.partitionBy("task").parquet(folder)
    names = docs.drop(column).columns
    at = names.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers = Answers(folder, TaskContext.get().partitionId())
        for group in _groups(batches, at, len(names), grams_each):
            entropies, first = _entropies(group, bits, answers.of(group.number)), 0
            for rows in group.rows:
                own = pa.array(entropies[first : first + len(rows)])
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], own], [*names, column])
                first += len(rows)

    schema = T.StructType([*docs.drop(column).schema.fields, T.StructField(column, T.DoubleType())])
    return salted.select(*names, "_salt").mapInArrow(score, schema)
