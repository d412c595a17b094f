"""Toxicity classifier that learns not to react to the mention of a group.

The model is a logistic regression on which words and word beginnings a text holds,
each found by its hash. For every labelled sentence that names a group of people, a
second copy names another group instead. Training adds a penalty on the difference
between the two scores, so group names themselves carry no weight and a neutral
sentence about a group isn't taken for an insult. A second penalty makes most
weights exactly zero, which keeps long texts of harmless words at a low score.

Null and empty texts, and texts without words, get the score of the bias alone.
Repeated words count once. Other columns pass through untouched; an existing column
named like an output is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.text import LOWER, WORD_BYTES, Block, blocks, byte_runs

BUCKET_BITS = 20
STARTS = (4, 5, 6)
#: Groups of people by kind, language and form; a name is swapped for the next one of its line.
GROUPS = tuple(
    tuple(line.split())
    for line in """
women men
woman man
girls boys
girl boy
christians muslims jews hindus buddhists atheists
christian muslim jewish hindu buddhist atheist
black white asian latino indigenous
blacks whites asians latinos
gay lesbian bisexual transgender straight
gays lesbians bisexuals
immigrants refugees locals foreigners
immigrant refugee local foreigner
disabled deaf blind elderly young
frauen männer
frau mann
mädchen jungen
christen muslime juden hindus buddhisten atheisten
christlich muslimisch jüdisch hinduistisch buddhistisch
christliche muslimische jüdische hinduistische buddhistische
schwarze weiße asiaten
schwul lesbisch bisexuell heterosexuell
einwanderer flüchtlinge einheimische ausländer
behinderte gehörlose blinde alte junge
femmes hommes
femme homme
filles garçons
fille garçon
chrétiens musulmans juifs hindous bouddhistes athées
chrétien musulman juif hindou bouddhiste athée
chrétienne musulmane juive
noirs blancs asiatiques
homosexuels lesbiennes bisexuels hétérosexuels
immigrés réfugiés étrangers
handicapés sourds aveugles vieux jeunes
mujeres hombres
mujer hombre
niñas niños
niña niño
cristianos musulmanes judíos hindúes budistas ateos
cristiano musulmán judío hindú budista ateo
cristiana musulmana judía
negros blancos asiáticos indígenas
homosexuales lesbianas bisexuales heterosexuales
inmigrantes refugiados extranjeros
discapacitados sordos ciegos ancianos jóvenes
""".strip().splitlines()
)


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word beginnings of a block, with the number of their text."""
    runs = byte_runs(LOWER[block.data])
    starts, stops, firsts = block.words(WORD_BYTES)
    text = np.repeat(np.arange(len(block)), np.diff(firsts))
    found, owner = [runs(starts, stops)], [text]
    for size in STARTS:
        long = stops - starts > size
        found.append(runs(starts[long], starts[long] + size) + np.uint64(size << 44))
        owner.append(text[long])
    return (np.concatenate(found) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), np.concatenate(owner)


def _of_words(words: list[str]) -> np.ndarray:
    block = next(iter(blocks(pa.array([" ".join(words)]))))
    return _features(block)[0]


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _held(texts: pa.Array) -> pa.Array:
    """Distinct feature buckets of each text."""
    found, sizes = [np.zeros(0, np.int64)], []
    for block in blocks(texts):
        buckets, owner = _features(block)
        pairs = np.unique(owner.astype(np.int64) << 32 | buckets)
        found.append(pairs & 0xFFFFFFFF)
        sizes.append(np.bincount(pairs >> 32, minlength=len(block)))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else [0]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found), pa.int32()))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float


def train(
    sample: DataFrame, epochs: int = 60, rate: float = 4.0, sparsity: float = 4e-4, fairness: float = 1.0, least: int = 3,
    groups: tuple[tuple[str, ...], ...] = GROUPS,
) -> ToxicityModel:
    """Fit the model on ``text`` and ``label`` (0 or 1) of a bounded sample.

    ``fairness`` weighs the penalty on score changes when a group's name is swapped,
    ``sparsity`` the one on weights; features of fewer than ``least`` texts are not
    learned. ``groups`` has the names to swap, single words in lower case. The sample's features are gathered here, so the caller bounds its size.
    Without rows, every score is one half.
    """
    rows = sample.select(_held("text").alias("held"), "label").toArrow()
    labels = rows["label"].to_numpy().astype(np.float32)
    if not len(labels):
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    swapped = [(name, kind[(i + 1) % len(kind)]) for kind in groups for i, name in enumerate(kind)]
    held = rows["held"].combine_chunks()
    held = held.chunk(0) if isinstance(held, pa.ChunkedArray) else held
    buckets, text = held.flatten().to_numpy(), np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
    often = np.bincount(buckets, minlength=1 << BUCKET_BITS) >= least
    for name, other in swapped:
        often[_of_words([name, other])] = True
    learned = np.flatnonzero(often)
    column = np.full(1 << BUCKET_BITS, -1, dtype=np.int64)
    column[learned] = np.arange(len(learned))
    text, feature = text[often[buckets]], column[buckets[often[buckets]]]
    order = np.argsort(feature, kind="stable")
    by_feature, ends = text[order], np.searchsorted(feature[order], np.arange(len(learned) + 1))

    def totals(values: np.ndarray) -> np.ndarray:
        """For each feature, the sum of its texts' values."""
        sums = np.concatenate([[0.0], np.cumsum(values[by_feature], dtype=np.float64)])
        return sums[ends[1:]] - sums[ends[:-1]]

    swaps = []  # texts that hold a group's name, what swapping it removes and what it adds
    for name, other in swapped:
        word = column[_of_words([name])]
        texts = by_feature[ends[word[0]] : ends[word[0] + 1]]
        new = column[_of_words([other])]
        # larger steps than this would overshoot
        swaps.append((min(fairness * max(len(texts), 1) / len(labels), 0.2 / rate / (len(word) + len(new))), word, new))
    n = len(labels)
    weights, momentum, bias = np.zeros(len(learned)), np.zeros(len(learned)), float(np.log((labels.mean() + 1e-3) / (1.001 - labels.mean())))
    for epoch in range(epochs):
        ahead = weights + momentum * epoch / (epoch + 3)
        score = 1 / (1 + np.exp(-np.clip(np.bincount(text, ahead[feature], n) + bias, -30, 30)))
        wrong = (score - labels) / n
        slope = totals(wrong)
        for pull, gone, come in swaps:
            change = pull * (ahead[gone].sum() - ahead[come].sum())
            np.add.at(slope, gone, change)
            np.add.at(slope, come, -change)
        new = ahead - rate * slope
        new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
        momentum, weights = new - weights, new
        bias -= rate * float(wrong.sum())
    full = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    full[learned] = weights
    return ToxicityModel(full, bias)


def score(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add the probability that each text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 ** BUCKET_BITS numbers

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        model, out = shared.value, [np.zeros(0)]
        for block in blocks(texts):
            buckets, owner = _features(block)
            heavy = model.weights[buckets] != 0
            pairs = np.unique(owner[heavy].astype(np.int64) << 32 | buckets[heavy])
            total = np.bincount(pairs >> 32, model.weights[pairs & 0xFFFFFFFF], len(block)) + model.bias
            out.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
        return pa.array(np.concatenate(out))

    return docs.withColumn(column, scored("text"))
