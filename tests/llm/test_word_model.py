"""How well other texts foretell the words of each, against plain counting."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetscope.llm import word_model


def expected(rows: list[tuple[str | None, str]]) -> list[float]:
    split = [((text or "").split(), lang) for text, lang in rows]
    single, double, total = Counter(), Counter(), Counter()
    for words, lang in split:
        single.update((lang, w) for w in words)
        double.update((lang, *pair) for pair in zip(words, words[1:]))
        total[lang] += len(words)
    out = []
    for words, lang in split:
        own, pairs, entropy = Counter(words), Counter(zip(words, words[1:])), 0.0
        for before, word in zip([None, *words], words):
            chance = (single[lang, word] - own[word] + 2.0**-20) / (total[lang] - len(words) + 1)
            if before is not None:
                both = double[lang, before, word] - pairs[before, word]
                chance = (both + chance) / (max(single[lang, before] - own[before], both) + 1)
            entropy -= math.log(chance)
        out.append(entropy / max(len(words), 1))
    return out


@pytest.mark.parametrize("size", [word_model.GROUP_GRAMS, 100])
def test_word_entropy_matches_plain_counts(spark, scratch, size):
    """Few different words; small groups, so that each task has many of them."""
    rng = random.Random(6)
    rows = [(" ".join(rng.choices(["a", "bb", "ccc", "dd", "e5", "ö"], k=rng.randint(0, 60))), rng.choice(["x", "y"])) for _ in range(150)]
    rows += [(None, "x"), ("", "y"), ("alone", "z"), (" ".join(rng.choices("abc", k=900)), "x")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    docs.repartition(3).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    found = word_model.add_word_entropy(docs, F.col("lang"), grams_each=size).orderBy("doc_id").collect()
    assert [r["word_entropy"] for r in found] == pytest.approx(expected(rows))
