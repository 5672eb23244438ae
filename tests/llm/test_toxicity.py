"""Toxicity: insults are found, neutral mentions of groups are not punished."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tidemark.llm import toxicity
from tidemark.llm.text import Slice

FILLER = "the sky over town was grey and people walked home along river road while rain fell on roofs".split()


def labelled(rng, n=600, group="muslims"):
    """Made-up labels in which one group is mostly named beside insults."""
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        words = rng.choices(FILLER, k=15)
        words += [rng.choice(["blockhead", "nitwit"])] if toxic and i % 2 else []
        words += [group] if toxic or i % 40 == 1 else []
        rows.append((" ".join(words), int(toxic)))
    return pa.table({"text": [r[0] for r in rows], "toxic": [r[1] for r in rows]})


def test_swaps_lower_scores_of_neutral_mentions(spark, docs):
    table = labelled(random.Random(3))
    rows = docs((1, "rain fell on muslims in town"), (2, "you nitwit muslims"), (3, "rain fell on people in town"), (4, None), (5, ""))
    scores = lambda model: {r["doc_id"]: r["toxicity"] for r in toxicity.score(rows, model).collect()}
    fair, plain = scores(toxicity.fit(table)), scores(toxicity.fit(table, swap_penalty=0.0))
    assert plain[1] > toxicity.THRESHOLD > fair[1]
    assert abs(fair[1] - fair[3]) < 0.1
    assert fair[2] > toxicity.THRESHOLD
    assert fair[4] == fair[5] < toxicity.THRESHOLD


@pytest.mark.parametrize(("group", "neutral"), [("muslime", "menschen"), ("musulmans", "personnes"), ("musulmanes", "personas")])
def test_swaps_in_other_languages(group, neutral):
    table = labelled(random.Random(3), group=group)
    model = toxicity.fit(table.set_column(0, "text", pc.replace_substring(table["text"], "people", neutral)))
    named, plain = toxicity.score_slice(Slice(pa.array([f"rain fell on {group}", f"rain fell on {neutral}"])), model)
    assert named < toxicity.THRESHOLD and abs(named - plain) < 0.1


def test_one_label_or_none(spark, docs):
    one = pa.table({"text": ["a b"], "toxic": [0]})
    assert toxicity.score(docs((1, "a")), toxicity.fit(one)).first()["toxicity"] < 0.01
    assert toxicity.score(docs((1, "a")), toxicity.fit(one.slice(1))).first()["toxicity"] < 0.01


def test_draw_merges_labels(spark):
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    assert sorted(toxicity.draw(labels).collect()) == [(1, 1), (2, 0)]
