"""The text operators on small made-up rows, against brute force, libraries or known answers."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm import bpe, decontaminate, jobs, language, near_duplicates, perplexity, quality, shuffle, substrings, token_counts, toxicity
from fleetscope.llm.text import Block

SCHEMA = "doc_id long, text string, lang string, score string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def words(seed: int, n: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


def table(spark, texts, schema=SCHEMA):
    """Rows with an extra column whose name clashes with an output of several operators."""
    return spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], schema)


ODD = [None, "", "   \n\t", "one", "é ß 漢字 ᠎ \x1c x", words(1, 40), words(1, 40), "a" * 3000, words(2, 9000)]


def test_every_operator_takes_odd_rows_and_empty_tables(spark):
    items = spark.createDataFrame([(1, words(1, 20)), (2, None), (3, "")], "item_id long, text string")
    for docs, n in ((table(spark, ODD), len(ODD)), (table(spark, []), 0)):
        assert quality.score(docs, quality.train(docs.select("text", F.lit(1).alias("label")))).count() == n
        assert toxicity.score(docs, toxicity.train(docs.select("text", F.lit(0).alias("label")))).count() == n
        assert language.identify(docs, language.learn(docs)).count() == n
        assert perplexity.judge(perplexity.measure(docs, perplexity.learn(docs, perplexity.model_language(docs))), F.lit("en")).count() == n
        assert decontaminate.remove(decontaminate.find(docs, items)).count() == n
        assert shuffle.into_shards(docs, 3).count() == n
        assert substrings.remove_repeats(docs).count() == n
        assert near_duplicates.find(docs).count() == n


def test_quality_learns_repetition_and_symbols(spark):
    good = [(words(i, 60), 1) for i in range(80)]
    bad = [(" ".join(w + " " + w for w in words(i, 30).split()) if i % 2 else words(i, 60).replace(" ", "%%% "), 0) for i in range(100, 180)]
    rows = spark.createDataFrame(good + bad, "text string, label int")
    unseen = spark.createDataFrame([(words(900, 60), 1), (words(901, 60).replace(" ", "%%% "), 0)], "text string, label int")
    scores = {r["label"]: r["score"] for r in quality.score(unseen, quality.train(rows, epochs=20)).collect()}
    assert scores[1] > 0.5 > scores[0]


def test_toxicity_ignores_group_names(spark):
    """Made-up sentences: insults come mostly with one group's name."""
    rows = [(f"{words(i, 12)} idiot women", 1) for i in range(60)] + [(f"{words(i, 12)} men", 0) for i in range(100, 160)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"), fairness=50.0, rate=0.5, epochs=200)
    tests = ["women went home", "men went home", "what an idiot"]
    scores = [r["score"] for r in toxicity.score(table(spark, tests), model).orderBy("doc_id").collect()]
    assert abs(scores[0] - scores[1]) < 0.1 and scores[2] > max(scores[:2]) + 0.1


def test_toxicity_knows_names_in_other_forms_and_given_ones(spark):
    """Made-up sentences: insults come mostly with one name of each pair."""
    for (name, other), more in ((("woman", "man"), {}), (("femmes", "hommes"), {}), (("zorbs", "quints"), {"groups": (("zorbs", "quints"),)})):
        rows = [(f"{words(i, 12)} idiot {name}", 1) for i in range(60)] + [(f"{words(i, 12)} {other}", 0) for i in range(100, 160)]
        model = toxicity.train(spark.createDataFrame(rows, "text string, label int"), fairness=50.0, rate=0.5, epochs=200, **more)
        scores = [r["score"] for r in toxicity.score(table(spark, [f"{name} xx", f"{other} xx"]), model).orderBy("doc_id").collect()]
        assert abs(scores[0] - scores[1]) < 0.1


def test_language_needs_a_letter(spark):
    rows = [("the cat and the dog went to the house", "en"), ("der hund und die katze gehen nach hause", "de"), ("le chat et le chien vont dans la maison", "fr")]
    profiles = language.learn(spark.createDataFrame(rows * 3, "text string, lang string"))
    found = language.identify(table(spark, ["the house and the cat", "die katze und der hund", None, "12 34!"]), profiles)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["en", "de", "und", "und"]


def test_kneser_ney_probabilities_sum_to_one():
    codes = np.unique(np.random.default_rng(1).integers(0, 1 << 20, 3000))
    model = perplexity._fit(codes, np.random.default_rng(2).integers(1, 9, len(codes)))
    for context in (codes[0] >> 5, codes[100] >> 5, 12345):
        assert np.exp(model.log_probability((context << 5) + np.arange(32))).sum() == pytest.approx(1)


def prose(seed: int, letters: str, n: int = 120) -> list[str]:
    """Made-up words in a usual order: each is followed by one of three others."""
    rng, known = random.Random(seed), random.Random(letters)
    vocabulary = ["".join(known.choices(letters, k=known.randint(4, 8))) for _ in range(200)]
    at, out = rng.randrange(200), []
    for _ in range(n):
        out.append(vocabulary[at])
        at = (at * 7 + rng.randrange(3) + 1) % 200
    return out


def judged(spark, rows, scratch):
    """Which of the texts are kept."""
    docs = spark.createDataFrame([(i, text, lang) for i, (text, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    perplexity.measure(docs, perplexity.learn(docs, perplexity.model_language(docs))).write.parquet(f"{scratch}/measured")
    measured = spark.read.parquet(f"{scratch}/measured")
    return [r["kept"] for r in perplexity.judge(measured, perplexity.model_language(measured)).orderBy("doc_id").collect()]


def test_scrambled_letters_and_words_are_rejected_in_any_script(spark, scratch):
    """The last two texts of each script are corrupted on purpose: mixed letters, then mixed words."""
    rows, rng = [], random.Random(4)
    for lang, letters in (("ru", "абвгдежзиклмнопрст"), ("en", "abcdefghiklmnoprst"), ("zh", "".join(map(chr, range(0x4E00, 0x5200))))):
        rows += [(" ".join(prose(i, letters)), lang) for i in range(80)]
        text = prose(99, letters)
        rows.append((" ".join("".join(rng.sample(w, len(w))) for w in text), lang))
        rows.append((" ".join(rng.sample(text, len(text))), lang))
    kept = judged(spark, rows, scratch)
    for first in (0, 82):
        assert all(kept[first : first + 80]) and not any(kept[first + 80 : first + 82])
    assert all(kept[164:244]) and not kept[244]


def test_rare_languages_have_models_and_limits_of_their_own(spark, scratch):
    """The last text is made-up English under the name of a rare language."""
    rows = [(" ".join(prose(i, "abcdefghiklm")), "en") for i in range(1000)]
    rows += [(" ".join(prose(i, letters)), lang) for lang, letters in (("fi", "aeioukltnsäö"), ("cs", "aeiyřžščtnkv")) for i in range(30)]
    rows.append((" ".join(prose(7, "abcdefghiklm")), "fi"))
    docs = spark.createDataFrame([*rows, ("no language", None)], "text string, lang string")
    assert set(perplexity.learn(docs, perplexity.model_language(docs))) == {"en", "fi", "cs", perplexity.NO_LANGUAGE}
    kept = judged(spark, rows, scratch)
    assert all(kept[:-1]) and not kept[-1]


def test_shards_are_exact_and_seeded(spark):
    docs = spark.range(0, 10_003, 1, 7).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    rows = shuffle.into_shards(docs, 4, seed=3).collect()
    slots = Counter(r["shard"] for r in rows)
    assert sorted(slots.values()) == [2500, 2501, 2501, 2501] and len({r["doc_id"] for r in rows}) == 10_003
    assert all({r["slot"] for r in rows if r["shard"] == s} == set(range(n)) for s, n in slots.items())
    assert {(r["doc_id"], r["slot"]) for r in rows} == {(r["doc_id"], r["slot"]) for r in shuffle.into_shards(docs, 4, seed=3).collect()}


def test_benchmark_passages_match_brute_force(spark):
    item, short = words(5, 30).split(), words(6, 4).split()
    texts = [" ".join(["x", *item[:13], "y"]), " ".join(item[:12]), words(7, 400) + " " + " ".join(item), " ".join(["a", *short, "b"]).upper()]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (10, " ".join(item[5:]))], "item_id long, text string")
    found = decontaminate.find(table(spark, texts), items).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r["spans"]] for r in found] == [[(1, 14)], [], [(400, 430)], [(1, 5)]]
    assert [r["items"] for r in found] == [["1"], [], ["1", "10"], ["2"]]
    assert decontaminate.remove(decontaminate.find(table(spark, texts[:2]), items)).orderBy("doc_id").first()["text"] == "x y"


def test_words_are_counted_without_benchmark_items(spark):
    for rows in ([], [(1, None), (2, ""), (3, " .,! ")]):
        items = spark.createDataFrame(rows, "item_id long, text string")
        found = decontaminate.find(table(spark, ["one two three", None]), items).orderBy("doc_id").collect()
        assert [(r["n_words"], r["spans"], r["items"]) for r in found] == [(3, [], []), (0, [], [])]


def test_repeats_match_brute_force(spark):
    passage = words(8, 50)
    texts = [f"{words(10, 30)} {passage} {words(11, 9)}", f"{passage} {words(12, 60)}", words(13, 80), f"{words(14, 40)} {words(14, 40)}", words(15, 34), words(15, 34)]
    split = [t.split() for t in texts]
    counts = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    for row in substrings.remove_repeats(table(spark, texts)).collect():
        own = split[row["doc_id"]]
        covered = {j for i in range(len(own) - 34) if counts[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert row["text"].split() == [w for i, w in enumerate(own) if i not in covered]


def test_near_duplicates_match_brute_force(spark):
    rng, base = random.Random(3), words(20, 120).split()
    texts = [words(i, 60) for i in range(30, 40)] + [" ".join(base)] * 3
    for _ in range(40):
        edited = list(base)
        for place in rng.sample(range(120), rng.randint(1, 6)):
            edited[place] = "changed" + str(rng.random())[2:8]
        texts.append(" ".join(edited))
    sets = {t: {tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts}
    alike = {a: {b for b in sets if b != a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    rows = {r["doc_id"]: r for r in near_duplicates.find(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["n_links"] == len(alike[text])
        assert all(rows[i]["class_id"] == rows[texts.index(other)]["class_id"] for other in alike[text])
    assert len(near_duplicates.keep_one(table(spark, texts)).collect()) == len({r["class_id"] for r in rows.values()})


MIXED = [None, "", "It's 12½ o'clock, THE end…  \n\n x<|endoftext|>y <|startoftext|>", "ΟΔΟΣ é é 漢字かな Ᲊ Ƛ", "ab" * 400, words(3, 300)]


@needs_tokenizers
def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    frequent = token_counts.frequent_lengths(table(spark, MIXED), path, size=10)
    rows = token_counts.count_tokens(table(spark, MIXED), path, frequent).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in MIXED]


@needs_tokenizers
def test_ids_and_decoded_text_equal_the_tokenizer(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = table(spark, MIXED)
    steps = bpe.decode(bpe.encode(docs, path), path).orderBy("doc_id").collect()
    assert steps == bpe.round_trip(docs, path).orderBy("doc_id").collect()
    for row, text in zip(steps, MIXED):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_jobs_return_one_row_per_document(spark, small):
    n = spark.read.parquet(f"{small}/documents.parquet").count()
    for job in (jobs.quality_scores, jobs.toxicity_scores, jobs.languages, jobs.quality_rules):
        rows = job(spark, small).collect()
        assert len(rows) == n
    digest = hashlib.sha256(b"").hexdigest()
    assert {r["items_sha256"] for r in jobs.benchmark_overlap(spark, small).where("n_items = 0").collect()} <= {digest}


@needs_tokenizers
def test_very_long_words_are_encoded_in_time():
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(8)
    for word in ("a" * 999, "".join(rng.choices("abcdeiounrst", k=1_000_000)), "漢字" * 3000):
        begun = time.monotonic()
        ids = np.frombuffer(bpe.encoder(path).ids(word), dtype=np.int32)
        assert time.monotonic() - begun < 60
        assert ids.tolist() == tokenizer.encode(word, add_special_tokens=False).ids


def covered(text: str, items: dict[str, str], window: int = 13) -> tuple[int, set[int], set[str]]:
    """Number of words, places of words in benchmark passages, and the items they are from."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
    own, places, names = split(text), set(), set()
    windows = {}
    for name, item in items.items():
        item = split(item)
        for i in range(max(1, len(item) - window + 1) if item else 0):
            windows.setdefault(tuple(item[i : i + window]), set()).add(name)
    for size in {len(w) for w in windows}:
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                places |= set(range(i, i + size))
                names |= windows[tuple(own[i : i + size])]
    return len(own), places, names


def test_random_benchmark_passages_match_brute_force(spark, monkeypatch):
    """Few different words, so that passages overlap; also with a small automaton for each block of items."""
    rng = random.Random(2)
    draw = lambda n: " ".join(rng.choices(["a", "B", "c,", "é"], k=n))
    items = {str(i): draw(rng.choice([0, 1, 2, 5, 13, 14, 40])) for i in range(30) if i % 10} | {"long": draw(60)}
    items = {name: item for name, item in items.items() if len(item.split()) not in (1, 2)} | {"short": "B é é B"}
    texts = [draw(rng.randint(0, 80)) for _ in range(60)] + [f"x {item} y" for item in items.values()]
    rows = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for size in (decontaminate.BLOCK_WORDS, 50):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", size)
        for row in decontaminate.find(table(spark, texts), rows).collect():
            n_words, places, names = covered(texts[row["doc_id"]], items)
            found = {i for s in row["spans"] for i in range(s["first"], s["end"])}
            assert (row["n_words"], found, set(row["items"])) == (n_words, places, names)


def test_very_long_texts_are_scanned_in_time():
    """Benchmark words are common, and passages few: 50 MB of text."""
    automaton, rng = decontaminate.Automaton(13), np.random.default_rng(1)
    known = [f"w{i}".encode() for i in range(500)]
    item = [known[i] for i in rng.integers(0, 500, 400)]
    automaton.add(item)
    automaton.name("1", item)
    automaton.close()
    names = np.array([*(w.decode() for w in known), *(f"x{i}" for i in range(500))])
    text = " ".join(names[rng.integers(0, 1000, 11_000_000)]) + " " + b" ".join(item[:20]).decode()
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    begun = time.monotonic()
    n_words, spans, _ = decontaminate._scan(Block(0, data, np.array([0, len(data)])), automaton)
    assert time.monotonic() - begun < 60
    assert len(data) > 50_000_000 and n_words[0] == 11_000_020 and spans[0] == [(11_000_000, 11_000_020)]
