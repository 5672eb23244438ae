"""Language filters: accuracy on unseen text and defined results for odd texts."""

import random

import pyarrow as pa

from tidemark.llm import language

SOUNDS = {"aa": "ka lo mi ta re so", "bb": "sch ung ein ver ich der", "cc": "éa où ça ité aux eur"}


def sentence(rng, lang):
    return " ".join("".join(rng.choices(SOUNDS[lang].split(), k=rng.randrange(1, 4))) for _ in range(12))


def test_unseen_texts_and_odd_ones(spark, docs):
    rng = random.Random(1)
    known = [(sentence(rng, x), x) for x in SOUNDS for _ in range(60)] + [(None, "aa"), ("schung", None), ("", "dd")]
    filters = language.learn(spark.createDataFrame(known, "text string, lang string"))
    assert filters.names == ["aa", "bb", "cc"]
    texts = [(i, sentence(rng, x), x) for i, x in enumerate(list(SOUNDS) * 20)]
    odd = [(100, None), (101, ""), (102, "12 34 !?"), (103, "日"), (104, "z")]
    got = {r["doc_id"]: r for r in language.identify(docs(*((i, t) for i, t, _ in texts), *odd), filters).collect()}
    assert all(got[i]["lang_pred"] == x for i, _, x in texts)
    assert [got[i]["lang_pred"] for i in (100, 101, 102)] == ["und"] * 3
    assert all(got[i]["lang_pred"] in SOUNDS for i in (103, 104))
    assert all(0 <= r["lang_score"] <= 1 for r in got.values())


def test_more_languages_than_a_mask_word_holds(spark, docs):
    letters = "abcdefghij"
    names = [x + y for x in letters for y in letters[:7]]
    word = lambda name: f"{name}{name[::-1]}q{name} " * 5
    filters = language.learn(spark.createDataFrame([(word(n), n) for n in names], "text string, lang string"))
    got = language.identify(docs(*((i, word(n)) for i, n in enumerate(names))), filters).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == names


def test_nothing_learned(spark, docs):
    filters = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert language.identify(docs((1, "abc")), filters).first()["lang_pred"] == "und"


def test_neighbours_do_not_change_a_score():
    texts = ["ka", "schver", "", "éa où", "ka"]
    near, bounds = language.grams(pa.array(texts))
    for i, text in enumerate(texts):
        alone, _ = language.grams(pa.array([text]))
        assert near[bounds[i] : bounds[i + 1]].tolist() == alone.tolist() and len(alone) == len(text.encode()) + 2


def test_copies_are_drawn_once(spark):
    rows = [("one text with many copies", "aa")] * 300 + [("another text", "aa"), ("a third text", "bb")]
    names, drawn = language.draw(spark.createDataFrame(rows, "text string, lang string"))
    assert names == ["aa", "bb"] and sorted(r["text"] for r in drawn.collect()) == ["a third text", "another text", "one text with many copies"]
