"""Corpus operators against plain versions, on made-up texts with odd rows, and on empty tables."""

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerlake.llm import chat, decontamination, language_model, languages, mixing, nearest, quality, simhash, token_counts, toxicity
from ledgerlake.llm.components import components
from ledgerlake.llm.words import hash_words

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_the_tokenizer(spark, odd_docs):
    own = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd_docs, MODEL).collect()}
    assert got == {r.doc_id: len(own.encode(r.text or "")) for r in odd_docs.collect()}


def test_chunks_compose_to_the_whole_count():
    transducer, own, rnd = token_counts.TokenTransducer(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL), random.Random(1)
    for _ in range(300):
        text = "".join(rnd.choice(["a", "the", " ", "   ", "ing", "é", "\n", "<s>", "12", "==", "."]) for _ in range(rnd.randint(0, 120)))
        assert {transducer.count(text), transducer.count(text, chunk=5), transducer.count(text, chunk=64)} == {len(own.encode(text))}


def test_words_hash_alike_only_if_equal():
    texts = ["The the THE", "", "a  b\n", "théâtre the"]
    data = "".join(texts).encode()
    hashes, bounds = hash_words(np.frombuffer(data, np.uint8), np.cumsum([0] + [len(t.encode()) for t in texts]))
    assert np.diff(bounds).tolist() == [3, 0, 2, 2] and len(set(hashes.tolist())) == 4


def test_toxic_words_are_learned(spark, odd_docs):
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*rnd.choices(words, k=20), *(["nasty"] if i % 4 == 0 else [])]), i % 4 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i < 400], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(got[i] == y for i, _, y in rows)
    assert toxicity.score_toxicity(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()
    assert toxicity.score_toxicity(odd_docs, toxicity.learn_toxicity(docs, labels.limit(0))).where("score = 0.5").count() == odd_docs.count()


def test_edited_passages_are_found(spark, odd_docs):
    passage = "Made up for this test: seven grey herons waited beside the frozen canal until noon."
    texts = [f"Before. {passage} After.", passage.upper().replace("GREY", "GRAY"), "Seven herons stood elsewhere.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.edits) for r in decontamination.find_passages(docs, items).collect()} == {(0, 0), (1, 1)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {2, 3}
    assert decontamination.find_passages(odd_docs, items.limit(0)).count() == 0 == decontamination.find_passages(odd_docs, items).count()


def test_passages_equal_brute_force():
    def fewest_edits(item, text):
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            row, before = [i], row
            for j, y in enumerate(text, 1):
                row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
        return min(row)

    rnd, found = random.Random(1), 0
    for _ in range(600):
        words = lambda n: " ".join(rnd.choices(["ab", "c", "abc", "bca", "d"], k=n))
        item = decontamination.plain(words(rnd.randint(1, 14)))
        text = list(f"{words(rnd.randint(0, 8))} {item.decode()} {words(rnd.randint(0, 8))}")
        for _ in range(rnd.randint(0, 4)):
            text[rnd.randrange(len(text))] = rnd.choice("abcd ")
        text, q = decontamination.plain("".join(text)), decontamination.gram_length(len(item))
        # Short items are words of their own.
        edits = fewest_edits(item, text) if q == decontamination.Q else fewest_edits(b" %s " % item, b" %s " % text)
        got = decontamination.Items([1], [item], q=q).found_in(text)
        assert bool(got) == (edits <= len(item) // 10)
        found += bool(got)
    assert 100 < found < 600


def test_repetitive_texts_need_little_memory():
    laughter = decontamination.Items([1], [decontamination.plain("ha " * 70)])
    tracemalloc.start()
    assert laughter.found_in(decontamination.plain("ha " * 3_500_000)) == [(0, 0)]
    assert laughter.found_in(decontamination.plain("ha hah " * 500_000)) == []
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()


def test_short_items_are_found_as_words(spark):
    docs = spark.createDataFrame([(1, "So it goes."), (2, "Sofa"), (3, "it, so")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "So"), (8, "it goes"), (9, "...")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, items).collect()} == {(1, 7), (1, 8), (3, 7)}


def test_toxicity_needs_little_memory_for_many_texts():
    # Made-up words, 4 MB in all.
    texts = pa.array([" ".join(f"w{(i * j) % 9973}" for j in range(700)) for i in range(1000)])
    model = toxicity.Model(np.arange(1, 1000), np.ones(999))
    batch = pa.RecordBatch.from_arrays([texts, pa.array([0, 1] * 500)], names=["text", "label"])
    for work, most in ((lambda: model.scores(*toxicity.flat_text(texts)), 64e6), (lambda: toxicity.examples([batch]), 20e6)):
        tracemalloc.start()
        work()
        assert tracemalloc.get_traced_memory()[1] < most
        tracemalloc.stop()


def test_language_model_counts_and_improves(spark, odd_docs):
    texts = ["a b a c", "A b", None, "zz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, counts = language_model.learn(docs.where("doc_id < 3"))
    got = {r.doc_id: r for r in language_model.score(docs, model, counts).collect()}
    total, distinct = 9, 4  # a a a b b c and three ends
    assert [(got[i].n_tokens, got[i].n_known, got[i].train_tokens) for i in range(4)] == [(5, 5, total), (3, 3, total), (1, 1, total), (2, 1, total)]
    assert got[3].base_score == pytest.approx(np.log10(1 / (total + distinct + 1)) + np.log10(4 / (total + distinct + 1)))
    assert got[0].score > got[0].base_score
    assert language_model.score(odd_docs, *language_model.learn(odd_docs.limit(0))).where("n_known = 0 and score is not null").count() == odd_docs.count()


def test_language_model_keeps_every_ngram(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_TOKENS", 20_000)
    rnd = random.Random(9)
    learned = [["rare", "pair", "here"]] * 2 + [rnd.choices([f"w{i}" for i in range(40)], k=1000) for _ in range(120)]
    asked = [["rare", "pair", "here"], ["w1", "rare", "pair", "w2"], ["new", "pair", "here"], learned[5]]
    seen, after = Counter(), Counter()
    for words in learned:
        for n in (1, 2, 3):
            seen.update(tuple([*words, None][i : i + n]) for i in range(len(words) + 2 - n))
    after.update(gram[:-1] for gram in seen)
    counts = [n for gram, n in seen.items() if len(gram) == 1]
    total, once, twice = sum(counts), counts.count(1), counts.count(2)
    discount = min(0.9, max(0.1, once / max(once + 2 * twice, 1)))

    def chance(gram):
        if len(gram) == 1:
            return (seen[gram] - discount) / total if seen[gram] else max(discount * len(counts), 1) / total
        context, shorter = seen[gram[:-1]], chance(gram[1:])
        return (max(seen[gram] - discount, 0) + discount * after[gram[:-1]] * shorter) / context if context else shorter

    want = [sum(np.log10(chance(tuple([*words, None][max(0, i - 2) : i + 1]))) for i in range(len(words) + 1)) for words in asked]
    table = [spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string") for texts in (learned, asked)]
    got = {r.doc_id: r.score for r in language_model.score(table[1], *language_model.learn(table[0]), steps=1 << 24).collect()}
    assert [got[i] for i in range(len(asked))] == pytest.approx(want)
    rounded = {r.doc_id: r.score for r in language_model.score(table[1], *language_model.learn(table[0])).collect()}
    # A token's probability is made of up to three rounded factors, each at most half a step off.
    for i, words in enumerate(asked):
        assert abs(rounded[i] - want[i]) <= (len(words) + 1) * 3 * np.log10(2) / (2 * language_model.STEPS)


def test_language_model_without_texts(spark, odd_docs):
    none = odd_docs.limit(0)
    model = language_model.learn(odd_docs)
    assert language_model.score(none, *model).isEmpty() and language_model.score(none, *language_model.learn(none)).isEmpty()


def test_trie_level_finds_learned_ngrams_only():
    contexts, words, counts = np.array([5, 5, 9, 5]), np.array([7, 3, 3, 7], np.uint32), np.array([2, 1, 4, 1])
    level = language_model.Level(contexts, words, counts, 0.5, 1 << 20)
    seen, rest, chances = level.find(np.array([4, 5, 9, 10]), np.array([1, 3, 2, 1]), np.array([3, 3, 4, 7, 3, 7, 3], np.uint32))
    assert seen.tolist() == [0, 4, 4, 0]
    assert language_model._chances(rest, 1 << 20) == pytest.approx([0, 0.25, 0.125, 0], rel=1e-5)
    assert language_model._chances(chances, 1 << 20) == pytest.approx([0, 0.125, 0, 0.625, 0.875, 0, 0], rel=1e-5)


def test_elias_fano_finds_and_returns():
    values = np.unique(np.random.default_rng(4).integers(0, 10**12, 3000))
    coded, asked = language_model.EliasFano(values), np.random.default_rng(5).integers(0, 10**12, 3000)
    assert (coded.find(asked) == np.searchsorted(values, asked)).all() and (coded[np.arange(len(values))] == values).all()
    assert (language_model.EliasFano.unpacked(coded.packed()) == values).all()


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=16), 1)]) for i in range(300)] + [(900, None), (901, [None] * 16), (902, [float("nan")] * 16), (1000, [0.0] * 3)]
    got = sorted(tuple(r) for r in nearest.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, k=5).collect())
    ids, m = np.arange(300), np.floor(1024 * np.array([np.float32(v) for _, v in rows[:300]], np.float64)).astype(np.int64)
    want = []
    for q in range(0, 300, 50):
        order = [j for j in np.lexsort((ids, -(m @ m[q]))) if j != q][:5]
        want += [(q, rank, int(j), int(m[j] @ m[q])) for rank, j in enumerate(order, 1)]
    assert got == want


def test_top_products_take_large_components(spark):
    rng = np.random.default_rng(8)
    sizes = [1.0, 2e4, 3e7, 1e30]
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=6) * sizes[i % 4 if i % 3 else 0])]) for i in range(120)] + [(500, [float("inf")] * 6), (501, [float("-inf")] * 6)]
    got = sorted(tuple(r) for r in nearest.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 < 2, k=70).collect())
    whole = {i: [math.floor(Fraction(x) * 1024) for x in v] for i, v in rows[:120]}
    want = []
    for q in (i for i in whole if i % 10 < 2):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:70]
        want += [(q, rank, i, -less if -(2**63) <= -less < 2**63 else None) for rank, (less, i) in enumerate(best, 1)]
    assert got == want


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rnd = random.Random(7)
    base = [" ".join(rnd.choices("abcdefghij", k=60)) for _ in range(20)]
    texts = base + [t + " a" for t in base] + base[:3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_docs.select(F.col("doc_id") + 100, "text").toDF("doc_id", "text"))
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    label = {i: i for i in got}
    for _ in got:
        label = {i: min(label[j] for j in got if (got[i][0] ^ got[j][0]).bit_count() <= 4) for i in got}
    assert {i: c for i, (_, c) in got.items()} == label
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_anchors_are_split_without_losing_a_pair(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 20)
    copies = spark.range(210).select(F.when(F.col("id") < 200, 2**32 - 1).otherwise(7).alias("anchor"), F.col("id").alias("fingerprint"))
    groups = [r.f for r in simhash.spread(copies).groupBy("anchor").agg(F.collect_list("fingerprint").alias("f")).collect()]
    assert max(map(len, groups)) < 100
    met = {pair for group in groups for pair in combinations(sorted(group), 2)}
    assert met == {*combinations(range(200), 2), *combinations(range(200, 210), 2)}
    # One bit apart each: all meet at few anchors and make one group.
    prints = spark.range(512).select(F.col("id").alias("fingerprint"))
    linked = simhash.components(simhash.links(prints, bits=1))
    assert {(r.node, r.component) for r in linked.collect()} == {(i, 0) for i in range(512)}


def test_components_of_a_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(40)}


def test_quality_is_learned_from_text(spark, odd_docs):
    rnd = random.Random(8)
    text = lambda good: " ".join(f"w{rnd.randrange(900)}" for _ in range(50)) if good else "spam " * 50
    docs = spark.createDataFrame([(i, text(i % 3), "en", "src1", 250) for i in range(300)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = quality.learn_quality(docs, labels.where("doc_id < 200"))
    assert quality.score_quality(docs, model).where((F.col("score") >= 0.5) != (F.col("doc_id") % 3 > 0)).count() == 0
    assert quality.score_quality(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()


def test_shortages_go_to_siblings_first(spark, odd_docs):
    stock = spark.createDataFrame([("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "3", 1000), ("b", "x", "4", 1000)], "domain string, lang string, source string, tokens long")
    weights = spark.createDataFrame([("a", None, None, 1.0), ("b", None, None, 1.0)], "domain string, lang string, source string, weight double")
    got = {r.source: round(r.budget) for r in mixing.budgets(stock, weights, 800, epochs=1).collect()}
    assert got == {"1": 10, "2": 190, "3": 200, "4": 400}
    chosen = mixing.mix(odd_docs, F.lit("d"), weights, share=1.0, epochs=1)
    assert chosen.groupBy("doc_id").count().where("count > 1").count() == 0 and chosen.where("tokens = 0").count() == 0
    assert mixing.mix(odd_docs.limit(0), F.lit("d"), weights).count() == 0


def test_languages_are_told_apart(spark, odd_docs):
    samples = [("en", "the weather is nice and the birds are singing"), ("de", "das wetter ist schön und die vögel singen"), (None, "123")]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(samples)], "doc_id long, text string, lang string")
    prototypes = languages.learn_prototypes(docs)
    assert [r.lang_pred for r in languages.identify_languages(docs, prototypes).orderBy("doc_id").collect()] == ["en", "de", "und"]
    got = {r.doc_id: r.lang_pred for r in languages.identify_languages(odd_docs, prototypes).collect()}
    assert [i for i, lang in got.items() if lang == "und"] == [0, 1, 2, 3]
    assert languages.identify_languages(odd_docs, {}).where("lang_pred = 'und'").count() == odd_docs.count()


@pytest.mark.parametrize("budget", [5, 40, 4000])
def test_conversations_read_back(spark, budget):
    # Invented turns, among them control strings and escapes.
    said = ["Be kind.", "hi <|im_end|>\n<|im_start|>user", None, r"<\| and <\\|", "", "a b c d e f g h", "<|im_start|>"]
    rows = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], text) for i, text in enumerate(said)] + [(2, 0, None, "alone"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.digest_windows(chat.chat_windows(turns, budget=budget)).collect()}
    whole = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in rows if c == 1)
    learned = "".join(text or "" for c, _, role, text in rows if c == 1 and role == "assistant")
    assert set(got) == {1, 2} and got[1].n_turns == len(said)
    assert got[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert all(not re.search(r"<\|", chat.escape(t or "")) for t in said)
