"""Language model, language identification and toxicity on small made-up texts."""

import random

import numpy as np
from dealersync.llm import language_id, toxicity
from pyspark.sql import functions as F


def test_phrases_are_the_longest_that_the_sample_holds():
    sample, text = b"abracadabra alakazam", b"abrakazamcadabralala"
    parser = language_id.CrossParser((("x", sample),))
    count, i = 0, 0
    while i < len(text):
        n = 1
        while i + n < len(text) and text[i:i + n + 1] in sample:
            n += 1
        count, i = count + 1, i + n
    got = parser.phrases(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert round(got[0, 0] / np.log2(len(sample) + 2)) == count


def test_languages_of_odd_texts(spark):
    rows = [("en", "the house and the garden were there with them"), ("de", "das haus und der garten waren schon da")]
    samples = language_id.language_samples(spark.createDataFrame(rows * 5 + [(None, "x"), ("fr", None)],
                                                                 "lang string, text string"))
    asked = [(1, "the garden and the house"), (2, "der garten und das haus " * 3000), (3, None), (4, "12 ?!"), (5, "")]
    docs = spark.createDataFrame(asked, "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify(docs, samples).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language_id.identify(docs, ()).collect()} == {"und"}


def test_toxic_words_are_learnt_per_language(spark):
    """The insults are made up for the test."""
    rng = random.Random(2)
    rows = []
    for i in range(600):
        lang = "xx" if i % 2 else "yy"
        words = [f"{lang}{rng.randrange(300)}" for _ in range(rng.choice([5, 60]))]
        toxic = i % 5 == 0
        if toxic:
            words.insert(0, "grumpflig" if lang == "xx" else "snarzobel" + rng.choice(["a", "en", "ist"]))
        rows.append((i, " ".join(words), lang, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    chain = toxicity.fit_from_labels(docs, docs.where("doc_id % 3 != 0"))
    assert set(chain.categories) == {"toxic_xx", "toxic_yy", "toxic"}
    scored = toxicity.score(docs.withColumnRenamed("toxic", "truth"), chain)
    assert scored.where(F.col("toxic") != (F.col("truth") == 1)).count() == 0
    odd = spark.createDataFrame([(1, None, None), (2, "", "xx")], "doc_id long, text string, lang string")
    assert toxicity.drop_toxic(odd, chain).count() == 2
    assert toxicity.drop_toxic(odd, toxicity.fit_from_labels(odd, docs.limit(0))).count() == 2


def test_weak_evidence_does_not_add_up_over_a_long_text(spark):
    """The insult is made up for the test; each rare word is seen in four toxic texts only."""
    rng = random.Random(5)
    rare = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(40)]

    def plain(n):
        return [f"w{rng.randrange(300)}" for _ in range(n)]
    rows = [(i, " ".join([*plain(30), *(["grumpflig", rare[i // 5 % 40]] if i % 5 == 0 else [])]), "xx", int(i % 5 == 0))
            for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    chain = toxicity.fit_from_labels(docs, docs)
    clean = [" ".join([*plain(800), word]) for word in rare]
    texts = [*clean, " ".join(clean), " ".join([*clean, "grumpflig", *clean])]
    scored = toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), chain)
    assert [r.doc_id for r in scored.where("toxic").collect()] == [len(texts) - 1]


def test_blocks_hold_all_of_a_text():
    words = [f"w{i}" for i in range(3000)]
    blocks = list(toxicity.text_blocks(" ".join(words)))
    assert [w for b in blocks for w in b.split()] == words and len(blocks) > 5
    unbroken = "".join(words)
    blocks = list(toxicity.text_blocks(f"a {unbroken} b"))
    assert max(map(len, blocks)) <= toxicity.BLOCK_CHARS
    assert all(any(unbroken[i:i + 6] in b for b in blocks) for i in range(len(unbroken) - 5))
    assert list(toxicity.text_blocks(None)) == [""]


def _phrases(text: bytes, sample: bytes) -> int:
    """Greedy parse into the longest parts found in the sample, one after another."""
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_long_texts_need_as_many_phrases_as_one_whole_parse():
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 8))) for _ in range(60)]
    samples = tuple((name, " ".join(rng.choice(part, 300)).encode()) for name, part in (("x", words[:40]), ("y", words[20:])))
    text = " ".join(rng.choice(words, 3000)).encode()
    parser = language_id.CrossParser(samples)
    assert len(text) > 5 * language_id.SEGMENT_BYTES
    got = parser.phrases(np.frombuffer(text + text[:70], np.uint8), np.array([0, len(text), len(text) + 70]))
    want = [[_phrases(t, sample) for _, sample in samples] for t in (text, text[:70])]
    weights = np.array([np.log2(len(sample) + 2) for _, sample in samples])
    assert np.allclose(got / weights, want, atol=1)


def test_every_telling_word_becomes_a_feature(spark):
    """More made-up toxic words than any fixed number of features that a model might keep."""
    words = [f"w{i:05d}" for i in range(6000)]
    toxic = spark.createDataFrame([(" ".join(words),)] * 4, "text string")
    clean = spark.createDataFrame([("nothing here",)] * 200, "text string")
    assert {f"={w}" for w in words} <= set(toxicity._select_features(toxic, clean))
