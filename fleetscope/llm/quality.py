"""Quality classifier on learned subword embeddings.

Every white-space separated word and every run of three and four bytes has a
learned vector, found by its hash; a word that repeats the one before it has the
vector of repetition instead of its own. A document is the mean of its vectors, with
words, runs of three and runs of four weighing the same, and a softmax layer turns
that into the probability of each class. Training is plain
stochastic gradient descent in numpy over a bounded sample of labelled rows.

Because the mean and the layer before the softmax are both linear, a trained model
is one number for each hash bucket. Scoring reads every text once, whole.

Null and empty texts, and texts without any feature, get the score of the bias
alone. Equal texts get equal scores. Other columns pass through untouched; an
existing column named like an output is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.text import NOT_SPACE, Block, blocks, byte_runs, sums_by_text

BUCKET_BITS = 17
NGRAMS = (3, 4)
REPETITION = np.uint64(0)


def _features(block: Block) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per kind of feature: the buckets in a block, and where each text's begin."""
    runs = byte_runs(block.data)
    starts, stops, words = block.words(NOT_SPACE)
    hashes = runs(starts, stops)
    repeats = np.zeros(len(hashes) + 1, dtype=bool)
    repeats[1:-1] = hashes[1:] == hashes[:-1]
    repeats[words] = False
    hashes[repeats[:-1]] = REPETITION
    at, found = [starts], [hashes]
    for size in NGRAMS:
        grams = runs.windows(size)
        within = np.ones(len(grams), dtype=bool)
        for back in range(1, size):  # none reaches from one text into the next
            ends = block.offsets[1:] - back
            within[ends[(ends >= 0) & (ends < len(grams))]] = False
        places = np.flatnonzero(within)
        at.append(places)
        found.append(grams[places])
    buckets = [(x >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for x in found]
    return buckets, [words] + [np.searchsorted(places, block.offsets) for places in at[1:]]


@F.arrow_udf(T.StructType([T.StructField(name, T.ArrayType(kind)) for name, kind in (("buckets", T.IntegerType()), ("shares", T.FloatType()))]))
def _held(texts: pa.Array) -> pa.Array:
    """Distinct feature buckets of each text with their shares in its mean."""
    keys, shares, sizes = [np.zeros(0, np.int64)], [np.zeros(0)], [0]
    for block in blocks(texts):
        groups, firsts = _features(block)
        for i in range(len(block)):
            parts = [g[f[i] : f[i + 1]] for g, f in zip(groups, firsts)]
            weights = np.concatenate([np.full(len(x), 1 / max(len(x), 1)) for x in parts])
            key, place = np.unique(np.concatenate(parts), return_inverse=True)
            keys.append(key)
            shares.append(np.bincount(place, weights, len(key)) / len(parts))
            sizes.append(len(key))
    offsets = pa.array(np.cumsum(sizes), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), kind)) for x, kind in ((keys, pa.int32()), (shares, pa.float32()))]
    return pa.StructArray.from_arrays(lists, ["buckets", "shares"])


@dataclass(frozen=True)
class QualityModel:
    """What a document's mean feature adds to the odds of class 1, by bucket."""

    odds: np.ndarray
    bias: float


def train(sample: DataFrame, dimensions: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit the model on ``text`` and ``label`` (0 or 1) of a bounded sample.

    The sample's features are found on the executors and gathered here, so its size
    must be bounded by the caller. Without rows, every score is one half.
    """
    rows = sample.select(_held("text").alias("f"), "label").select("f.buckets", "f.shares", "label").toArrow()
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    examples = []
    for buckets, shares, label in zip(rows["buckets"], rows["shares"], rows["label"]):
        if len(buckets):
            examples.append((label.as_py(), buckets.values.to_numpy(), shares.values.to_numpy()))
    examples.sort(key=lambda x: (len(x[1]), x[1].tobytes(), x[0]))  # the same order whatever the partitions
    steps, step = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            label, buckets, share = examples[i]
            now = rate * (1 - step / steps)
            mean = share @ vectors[buckets]
            scores = np.exp((z := mean @ layer + bias) - z.max())
            wrong = scores / scores.sum()
            wrong[label] -= 1
            back = layer @ wrong
            layer -= now * np.outer(mean, wrong)
            bias -= now * wrong
            # a document's shares sum to one, so its vectors move by their size times a common factor
            vectors[buckets] -= (now * share / (share @ share) ** 0.5)[:, None] * back
            step += 1
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the probability of class 1 for every text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 ** BUCKET_BITS numbers

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        model, out = shared.value, [np.zeros(0)]
        for block in blocks(texts):
            groups, firsts = _features(block)
            means = [sums_by_text(model.odds[g].astype(np.float64), f) / np.maximum(np.diff(f), 1) for g, f in zip(groups, firsts)]
            out.append(1 / (1 + np.exp(-np.clip(sum(means) / len(means) + model.bias, -500, 500))))
        return pa.array(np.concatenate(out))

    return docs.withColumn(column, scored("text"))
