"""Token counts without storing tokens.

A byte-level tokenizer splits a text into pieces and encodes each by itself, so a text's
count is the sum over its pieces. The lengths of the most frequent pieces of a bounded
sample are broadcast as one small table. Each worker looks up its pieces there first,
then in a cache of its own, and encodes only what neither has. No piece is shuffled.

Null texts count as empty and have no tokens. Special tokens that occur in a text count
as the tokenizer counts them: as one token each. Other columns pass through untouched; an
existing column named like the output is replaced.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fleetscope.llm.bpe import byte_letters
from fleetscope.llm.characters import LETTERS, NUMBERS, SPACES, UNSURE

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same split with the commonest kind of piece first.
PIECES = re.compile(rf" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: Pieces that a worker remembers besides the frequent ones.
CACHE_PIECES = 300_000


class Lengths(dict):
    """Numbers of tokens by piece; what is missing is encoded and remembered."""

    def __init__(self, path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent, self.tokenizer = frequent, Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(byte[letter] for letter in token): i for token, i in vocabulary.items()}
        #: The same vocabulary in a library that encodes single pieces faster; ids are in the order of the merges.
        self.encoding = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHE_PIECES + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        self[piece] = n = len(self.encoding.encode_ordinary(piece))
        return n

    def pieces(self, text: str) -> list[str]:
        if text.isascii() or not UNSURE.search(text):
            return PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.special.search(text):
            return sum(map(self.__getitem__, self.pieces(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.count(part) for part in parts)


_kept: dict[str, Lengths] = {}


def worker_lengths(key: str, path: str, frequent: Broadcast) -> Lengths:
    """The worker's lengths, kept from task to task while the job is the same."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = Lengths(path, frequent.value)
    return _kept[key]


def frequent_lengths(sample: DataFrame, path: str, size: int = 1 << 16) -> dict[str, int]:
    """Token counts of the ``size`` most frequent pieces of a bounded sample of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, counts = Lengths(path, {}), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for part in lengths.special.split(text or ""):
                    counts.update(lengths.pieces(part))
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["piece", "n"])

    total = Counter()
    rows = sample.select("text").mapInArrow(counted, "piece string, n long").toArrow()
    for piece, n in zip(rows["piece"].to_pylist(), rows["n"].to_pylist()):
        total[piece] += n
    lengths = Lengths(path, {})
    return {piece: lengths[piece] for piece, _ in sorted(total.items(), key=lambda x: (-x[1], x[0]))[:size]}


def count_tokens(docs: DataFrame, path: str, frequent: dict[str, int], column: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text under the tokenizer file ``path``."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    key = uuid.uuid4().hex

    @F.arrow_udf(T.LongType())
    def counted(texts: pa.Array) -> pa.Array:
        lengths = worker_lengths(key, path, shared)
        return pa.array([lengths.count(text) for text in texts.to_pylist()], pa.int64())

    return docs.withColumn(column, counted("text"))
