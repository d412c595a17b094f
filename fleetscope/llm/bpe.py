"""Byte-pair encoding and decoding with a word-end vocabulary.

A text is normalised and split into words, and each word into bytes. A short word is held
as two flat lists: the boundaries of its parts, and the merge rank of each pair of
neighbours. The smallest rank is looked for again and again; its boundary goes, and the
two ranks beside it are looked up anew. In a long word a heap finds the smallest rank, so
that the time stays in proportion to its length. Workers remember the short words they
have encoded.

Null texts count as empty: they get no ids and decode to an empty text. Special tokens in a
text keep their own ids. Other columns pass through untouched; existing columns named like
the outputs are replaced.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import cached_property, lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fleetscope.llm.characters import LETTERS, NUMBERS, SPACES, UNSURE
from fleetscope.llm.text import return_memory

WORDS = re.compile(rf"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
CACHE_WORDS = 50_000
LONG_WORD = 200
NEVER = 1 << 40


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class Encoder(dict):
    """Ids by word, as the bytes of an int32 array; what is missing is encoded and remembered."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, self.older = settings["model"], {}
        self.end = model["end_of_word_suffix"] or ""
        self.vocabulary = model["vocab"]
        #: By merged part: its rank, and in the low bits how long the left half must be.
        self.ranks = {a + b: rank << 16 | len(a) for rank, (a, b) in enumerate(model["merges"])}
        self.letters = byte_letters()
        added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.special = {text: np.int32(i).tobytes() for text, i in added.items()}
        #: The tokenizer without its vocabulary, as text: it only normalises and splits texts with rare characters.
        self.splitter = json.dumps(settings | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None})
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")" if added else "(?!)")

    @cached_property
    def library(self) -> Tokenizer:
        """The library's normaliser and word splitter, for texts with rare characters."""
        return Tokenizer.from_str(self.splitter)

    def __missing__(self, word: str) -> bytes:
        """Words used since the cache was last full stay; the rest are forgotten when it is full again."""
        if len(word) > LONG_WORD:
            return self.encoded(word)
        if len(self) >= CACHE_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids = self.older.get(word) or self.encoded(word)
        return ids

    def encoded(self, word: str) -> bytes:
        letters = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        cuts = self.merged(letters + self.end, len(letters)) if len(letters) <= LONG_WORD else self.linked(letters + self.end, len(letters))
        letters += self.end
        parts = [letters[a:b] for a, b in zip(cuts, cuts[1:])]
        return array("i", [self.vocabulary[p] for p in parts if p in self.vocabulary]).tobytes()

    def merged(self, letters: str, size: int) -> list[int]:
        """The boundaries left after merging the pair of the smallest rank, the leftmost first, until none has a rank."""
        get, cuts = self.ranks.get, [*range(size), len(letters)]
        ranks = [self.rank(letters, i, i + 1, cuts[i + 2]) for i in range(size - 1)]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            del cuts[at + 1], ranks[at]
            if at:
                start, middle, end = cuts[at - 1 : at + 2]
                rank = get(letters[start:end], NEVER)
                ranks[at - 1] = rank if rank & 0xFFFF == middle - start else NEVER
            if at < len(ranks):
                start, middle, end = cuts[at : at + 3]
                rank = get(letters[start:end], NEVER)
                ranks[at] = rank if rank & 0xFFFF == middle - start else NEVER
        return cuts

    def rank(self, letters: str, start: int, middle: int, end: int) -> int:
        """The rank of merging the two parts that meet at ``middle``."""
        rank = self.ranks.get(letters[start:end], NEVER)
        return rank if rank & 0xFFFF == middle - start else NEVER

    def linked(self, letters: str, size: int) -> list[int]:
        """The same for long words, where a look at all ranks for each merge would take too long.

        A heap holds rank and place of every pair that can merge, and each part knows its
        neighbours. A pair that has changed since is recognised by its rank.
        """
        stop, end, before = len(letters), [*range(1, size), len(letters)], [*range(-1, size - 1)]
        heap: list[int] = []

        def offer(start: int, middle: int) -> None:
            rank = self.rank(letters, start, middle, end[middle])
            if rank != NEVER:
                heappush(heap, rank << 32 | start)

        for middle in range(1, size):
            offer(middle - 1, middle)
        while heap:
            least = heappop(heap)
            start = least & 0xFFFFFFFF
            middle = end[start]
            if middle in (0, stop) or self.rank(letters, start, middle, end[middle]) != least >> 32:
                continue
            end[start], end[middle] = end[middle], 0  # no part begins in the middle any more
            if start:
                offer(before[start], start)
            if end[start] != stop:
                before[end[start]] = start
                offer(start, end[start])
        return [*(i for i in range(size) if end[i]), stop]

    def words(self, text: str) -> list[str]:
        if text.isascii():
            return WORDS.findall(text.lower())
        if UNSURE.search(text):
            text = self.library.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if "<" not in text or not self.specials.search(text):
            return b"".join(map(self.__getitem__, self.words(text)))
        return b"".join(self.special[p] if p in self.special else self.ids(p) for p in self.specials.split(text))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(path)


@lru_cache(maxsize=1)
def token_names(path: str) -> np.ndarray:
    """The text of each token, by id."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    names = settings["model"]["vocab"] | {token["content"]: token["id"] for token in settings["added_tokens"]}
    tokens = np.full(max(names.values()) + 1, "", dtype=object)
    tokens[list(names.values())] = list(names)
    return tokens


def _ids(texts: pa.Array, path: str) -> pa.ListArray:
    own = encoder(path)
    found = [own.ids(text.as_py()) for text in texts]
    offsets = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))


def _texts(lists: pa.ListArray, path: str) -> pa.Array:
    names = token_names(path)
    return pa.array([" ".join(names[ids.values.to_numpy()]) if ids.is_valid else "" for ids in lists], pa.string())


def encode(docs: DataFrame, path: str, column: str = "ids") -> DataFrame:
    """Add the token ids of each text under the tokenizer file ``path``."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, path)
        return_memory()
        return ids

    # texts are encoded once, however often the ids are used
    return docs.withColumn(column, encoded.asNondeterministic()("text"))


def decode(docs: DataFrame, path: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """Add the text of the token ids, with a space between tokens."""

    @F.arrow_udf(T.StringType())
    def decoded(lists: pa.Array) -> pa.Array:
        return _texts(lists, path)

    return docs.withColumn(column, decoded(ids))


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Add ``ids`` and ``decoded``, as ``encode`` and then ``decode`` do, in one pass.

    A task then needs one Python worker instead of two, and the ids travel once.
    """

    @F.arrow_udf(T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]))
    def both(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, path)
        found = pa.StructArray.from_arrays([ids, _texts(ids, path)], ["ids", "decoded"])
        return_memory()
        return found

    found = docs.withColumn("_both", both.asNondeterministic()("text"))
    return found.withColumns({"ids": F.col("_both.ids"), "decoded": F.col("_both.decoded")}).drop("_both")
