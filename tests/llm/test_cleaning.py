"""Line cleaning: base statistics against a direct count, and the line rules."""

import random
import re

from tidemark.llm.cleaning import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(text):
    text = text or ""
    w = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    grams = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    inside = {i + j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)}
    failed = len(w) < 10 or 100 * len(inside) > 20 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def test_statistics_equal_direct_count(spark, docs):
    rng = random.Random(2)
    parts = ["a", "b", "é", "日本", "\n", "\n", " ", " ", "# ", "x|y", "a b c d e f", "\n\n", "\t"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(40))) for _ in range(150)]
    texts += [None, "", "\n", texts[3], "one two three four five six seven eight nine ten. " * 9]
    got = clean_lines(docs(*enumerate(texts))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: direct(t) for i, t in enumerate(texts)}


def test_lines_and_documents_that_go(spark, docs):
    # Made-up pages.
    prose = "The river rose slowly over the old stone bridge that night.\nNobody in the village had seen so much water before.\n"
    menu = "Home | News | Sport | Weather | Travel | Culture | Science | Opinion | Letters | About"
    rows = docs((1, prose), (2, prose + "Read more\n" + "We use cookies, see our privacy policy.\n" + "Fine."), (3, f"Short text here.\n{menu}"), (4, None))
    got = {r["doc_id"]: r for r in clean_lines(rows).collect()}
    assert got[1]["kept"] and got[1]["text"] == prose
    assert got[2]["kept"] and got[2]["text"] == prose + "Fine."
    assert not got[3]["kept"] and not got[3]["base_failed"] and got[3]["text"] == "Short text here.\n"
    assert not got[4]["kept"] and got[4]["text"] is None
