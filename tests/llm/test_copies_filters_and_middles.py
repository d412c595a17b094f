"""Near copies, the filter audit and moved middles on made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import fill_in_middle, filter_audit, jobs, tensored
from fleetscope.llm.links import compared
from tests.llm.test_text_operators import ODD, table, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text: str | None) -> frozenset:
    found = WORD.findall((text or "").lower())
    return frozenset(tuple(found[i : i + 3]) for i in range(max(1, len(found) - 2))) if found else frozenset()


def linked_groups(texts: list) -> list[int]:
    """For each text the first one that it is connected with."""
    sets, own = [runs(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        before = list(own)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    own[i] = own[j] = min(own[i], own[j])
        if own == before:
            break
    return own


def family(seed: int, copies: int, edits: int, size: int = 150) -> list[str]:
    """Copies of a made-up text, each with some words changed."""
    rng, base, out = random.Random(seed), words(seed, size).split(), []
    for _ in range(copies):
        text = list(base)
        for place in rng.sample(range(size), rng.randint(0, edits)):
            text[place] = f"changed{rng.random()}"
        out.append(" ".join(text))
    return out


def test_near_copies_match_brute_force(spark):
    texts = [*ODD, "ONE", "a b", "A  b", *family(1, 25, 3), *family(2, 25, 8), *family(3, 12, 20), *[words(4, 50)] * 9]
    random.Random(5).shuffle(texts)
    rows = tensored.components(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == linked_groups(texts)
    assert [r["n_shingles"] for r in rows] == [len(runs(t)) for t in texts]
    assert [r["doc_id"] for r in rows if r["kept"]] == sorted(set(linked_groups(texts)))
    assert tensored.components(table(spark, [])).count() == 0


def test_large_groups_are_compared_in_blocks(spark):
    """Made-up sets: each shares nine tenths with the next, so that all hang together."""
    sets = spark.createDataFrame([(i, list(range(i * 15, i * 15 + 300))) for i in range(2100)], "node long, hashes array<long>")
    found = compared(sets.select("node", F.lit(0).cast("long").alias("group")), sets, 85, "test")
    links = {r["node"]: r["links"] for r in found.groupBy("node").agg(F.sum("links").alias("links")).collect()}
    assert links == {i: (i > 0) + (i < 2099) for i in range(2100)}


def expected_audit(rows: list, good: set, toxic: set) -> dict:
    least, fails, out = {}, [], {}
    for number, text, source in rows:
        least[text or ""] = min(number, least.get(text or "", number))
    for number, text, source in rows:
        text = text or ""
        found = WORD.findall(text)
        tests = len(found) < 200, 2 * len(set(found)) < len(found), 50 * len(re.findall("[A-Z]", text)) > len(text), re.search("[#$%&*|]", text), least[text] < number
        fails.append((source or "", {f for f, failed in zip("ABCDE", tests) if failed}, number in good, number in toxic))
    removals = Counter()
    for order in permutations("ABCDE"):
        for source, failed, _, _ in fails:
            removals[source, next((f for f in order if f in failed), None)] += 1
    for source in {f[0] for f in fails}:
        own = [f for f in fails if f[0] == source]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                earlier = set(order[: step - 1])
                removed = [f for f in own if name in f[1] and not f[1] & earlier]
                out[source, "".join(order), step] = (
                    sum(not f[1] & {*earlier, name} for f in own),
                    len(removed),
                    sum(name in f[1] and bool(f[1] & earlier) for f in own),
                    sum(f[1] == {name} for f in own),
                    sum(f[2] for f in removed),
                    sum(f[3] for f in removed),
                    removals[source, name],
                )
    return out


def test_filter_audit_matches_brute_force(spark, monkeypatch):
    texts = [*ODD, words(1, 250), words(1, 250), words(2, 250) + " #", "A" + words(3, 300), "ABCDEFGH " * 40 + words(3, 300), "same " * 300, words(2, 250) + " #", words(1, 250)]
    rows = [(i * 7 % 31, text, (None, "", "web", "books")[i % 4]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, source string, failed string, n int")
    labels = spark.createDataFrame([(0, 1, 0), (7, 0, 1), (7, 1, None), (14, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    expected = expected_audit(rows, {0, 7}, {7, 14})
    for size in (filter_audit.TRIE_BYTES, 500):
        monkeypatch.setattr(filter_audit, "TRIE_BYTES", size)
        found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit(docs, labels).collect()}
        assert found == expected
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


def test_tries_hold_texts_that_begin_alike():
    rng, trie = random.Random(1), filter_audit.Trie()
    texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(400)]
    for number, text in enumerate(texts):
        trie.add(text, number, hash(text))
    assert sorted(trie.ends()) == sorted((text, texts.index(text), hash(text)) for text in set(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_middles_match_brute_force(spark, seed):
    texts = [*ODD, "a<S>b", "漢", "é" * 9, *(words(i, i % 9) + "ß漢🙂"[: i % 4] for i in range(60)), "x<", "P>x"]
    docs = table(spark, texts).withColumns({"form": F.lit("x"), "n": F.lit("x")})
    for row in fill_in_middle.transform(docs, seed=seed).withColumn("back", fill_in_middle.restored()).collect():
        text = texts[row["doc_id"]] or ""
        digits = hashlib.sha256(f"{seed}:{row['doc_id']}".encode()).hexdigest()
        one, other, whether, order = (int(digits[i : i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((one % (len(text) + 1), other % (len(text) + 1)))
        form, output = "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        if order % 100 < 20:
            form, output = "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        if not text or "<S>" in text or whether % 100 >= 90:
            form, output, a, b = "plain", text, None, None
        assert (row["n"], row["form"], row["output"], row["back"]) == (len(text), form, output, text)
        assert (row["prefix_chars"], row["middle_chars"]) == (a, None if a is None else b - a)
    assert fill_in_middle.transform(docs.limit(0)).count() == 0


def test_every_character_end_is_found():
    text = "aé漢🙂" * 50 + "z"
    characters = fill_in_middle.Characters(np.frombuffer(text.encode(), dtype=np.uint8))
    assert characters.after(np.arange(len(text) + 1)).tolist() == [len(text[:i].encode()) for i in range(len(text) + 1)]


def test_jobs_have_the_stated_columns(spark, small):
    assert dict(jobs.near_copies(spark, small).dtypes) == {"doc_id": "bigint", "n_shingles": "bigint", "component_id": "bigint", "kept": "boolean"}
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert dict(jobs.filter_orders(spark, small).dtypes) == {"part": "string", "filter_order": "string", "step": "int"} | dict.fromkeys(counts, "bigint")
    moved = jobs.middles_to_fill(spark, small)
    assert moved.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    restored = moved.join(spark.read.parquet(f"{small}/documents.parquet"), "doc_id")
    assert restored.where(F.col("restored_sha256") != F.sha2(F.coalesce("text", F.lit("")), 256)).count() == 0
