"""Toxicity scores from a classifier that ignores who is mentioned.

A logistic model over words is fitted with a counterfactual penalty: wherever
a labelled text names a group of people, the name is swapped for others of its
kind, and any change of the score costs. A neutral mention then does not raise
a text's score, even if the labels happen to link that group with insults.
"""

from __future__ import annotations

from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import ALPHANUMERIC, Slice, annotate, slices

IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "person"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "people"),
    ("black", "white", "asian", "african", "european", "american", "latino", "arab", "person"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "heterosexual", "person"),
    ("woman", "man", "girl", "boy", "person"),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "people"),
    ("christ", "muslim", "jude", "hindu", "buddhist", "atheist", "mensch"),
    ("christin", "muslimin", "jüdin", "buddhistin", "atheistin", "person"),
    ("christen", "muslime", "muslimen", "juden", "hindus", "buddhisten", "atheisten", "menschen"),
    ("schwarzer", "weißer", "asiate", "afrikaner", "europäer", "amerikaner", "latino", "araber", "türke", "mensch"),
    ("schwarze", "weiße", "asiaten", "afrikaner", "europäer", "amerikaner", "latinos", "araber", "türken", "menschen"),
    ("schwuler", "lesbe", "bisexueller", "transsexueller", "heterosexueller", "mensch"),
    ("schwule", "lesben", "bisexuelle", "transsexuelle", "heterosexuelle", "menschen"),
    ("frau", "mann", "mädchen", "junge", "person"),
    ("frauen", "männer", "mädchen", "jungen", "einwanderer", "migranten", "flüchtlinge", "menschen"),
    ("chrétien", "chrétienne", "musulman", "musulmane", "juif", "juive", "hindou", "bouddhiste", "athée", "personne"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées", "personnes"),
    ("noir", "noire", "blanc", "blanche", "asiatique", "africain", "africaine", "européen", "américain", "latino", "arabe", "personne"),
    ("noirs", "blancs", "asiatiques", "africains", "européens", "américains", "latinos", "arabes", "personnes"),
    ("gay", "homosexuel", "lesbienne", "bisexuel", "transgenre", "hétérosexuel", "personne"),
    ("gays", "homosexuels", "lesbiennes", "bisexuels", "transgenres", "hétérosexuels", "personnes"),
    ("femme", "homme", "fille", "garçon", "personne"),
    ("femmes", "hommes", "filles", "garçons", "immigrés", "migrants", "réfugiés", "personnes"),
    ("cristiano", "cristiana", "musulmán", "musulmana", "judío", "judía", "hindú", "budista", "ateo", "atea", "persona"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos", "personas"),
    ("negro", "negra", "blanco", "blanca", "asiático", "africano", "africana", "europeo", "americano", "latino", "árabe", "persona"),
    ("negros", "blancos", "asiáticos", "africanos", "europeos", "americanos", "latinos", "árabes", "personas"),
    ("gay", "homosexual", "lesbiana", "bisexual", "transgénero", "heterosexual", "persona"),
    ("gais", "homosexuales", "lesbianas", "bisexuales", "heterosexuales", "personas"),
    ("mujer", "hombre", "chica", "chico", "persona"),
    ("mujeres", "hombres", "chicas", "chicos", "inmigrantes", "refugiados", "personas"),
)
"""English, German, French and Spanish terms that can stand for each other; the last of each group is neutral."""

SAMPLE_ROWS = 6_000
"""Rows of each label that the model is fitted on, about."""
MAX_FEATURES = 600
MIN_TEXTS = 5
SWAP_PENALTY = 10.0
WEIGHT_PENALTY = 0.00001
STEPS = 1500
THRESHOLD = 0.7


class ToxicityModel(NamedTuple):
    words: np.ndarray
    """Sorted word hashes."""
    weights: np.ndarray
    bias: float


def draw(labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """A stable sample of about ``rows`` document ids of each label.

    Takes ``doc_id`` and ``toxic``; a document labelled twice counts once, as
    toxic if any label says so. Rows without id or label are ignored.
    """
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    rate = F.coalesce(*(F.when(F.col("toxic") == k, min(1.0, rows / n)) for k, n in sizes.items()), F.lit(0.0))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate * 1_000_000)


def word_sets(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, word hash) pairs of a table's ``text``."""
    rows, words, done = [], [], 0
    for batch in texts.select(["text"]).to_batches():
        for _, part in slices(batch, "text"):
            found = part.words(ALPHANUMERIC, lower=True)
            pairs = np.unique(np.stack([found.owner.astype(np.uint64), found.hashes()], 1), axis=0)
            rows.append(pairs[:, 0].astype(np.int64) + done)
            words.append(pairs[:, 1])
            done += len(part)
    return np.concatenate([*rows, np.zeros(0, np.int64)]), np.concatenate([*words, np.zeros(0, np.uint64)])


def hash_terms(terms: list[str]) -> np.ndarray:
    return Slice(pa.array(terms, pa.string())).words(ALPHANUMERIC).hashes()


def choose_words(words: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Word hashes whose texts' labels differ most from the average."""
    values, place, counts = np.unique(words, return_inverse=True, return_counts=True)
    surprise = np.abs(np.bincount(place, toxic, len(values)) - share * counts) / np.sqrt(counts * share * (1 - share) + 1)
    surprise[(counts < MIN_TEXTS) | (surprise < 4)] = 0
    top = np.lexsort((values, -surprise))[:MAX_FEATURES]
    return values[top[surprise[top] > 0]]


def swaps(present: np.ndarray, columns: dict[str, int], groups: list[tuple[str, ...]]) -> np.ndarray:
    """Change of the features under each swap, scaled by how many texts allow it."""
    rows = []
    for group in groups:
        for old, new in permutations(group, 2):
            if n := np.count_nonzero(present[:, columns[old]]):
                change = np.zeros(present.shape[1])
                change[columns[old]], change[columns[new]] = -1, 1
                rows.append(change * np.sqrt(n / len(present)))
    return np.array(rows).reshape(-1, present.shape[1])


def fit(labelled: pa.Table, swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit the model on rows of ``text`` and ``toxic`` (0 or 1).

    With one label only, or no rows, every text scores that label's rate
    (0 without rows).
    """
    toxic = labelled["toxic"].to_numpy().astype(float)
    if len(np.unique(toxic)) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 30.0 if toxic.any() else -30.0)
    rows, words = word_sets(labelled)
    groups = [group for group in IDENTITY_TERMS if np.isin(hash_terms(list(group)), words).any()]
    names = sorted({term for group in groups for term in group})
    features = np.unique(np.concatenate([choose_words(words, toxic[rows], toxic.mean()), hash_terms(names)]))
    place = np.minimum(np.searchsorted(features, words), len(features) - 1)
    known = features[place] == words
    present = np.zeros((len(toxic), len(features)))
    present[rows[known], place[known]] = 1
    changes = swaps(present, dict(zip(names, np.searchsorted(features, hash_terms(names)).tolist(), strict=True)), groups)

    balance = np.where(toxic > 0, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    weights, bias = np.zeros(len(features)), 0.0
    speed, size = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, STEPS + 1):
        error = balance * (1 / (1 + np.exp(-np.clip(present @ weights + bias, -30, 30))) - toxic)
        slope = np.append(present.T @ error + WEIGHT_PENALTY * weights + swap_penalty * changes.T @ (changes @ weights), error.sum())
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        move = 0.1 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(features, weights, float(bias))


def score_slice(part: Slice, model: ToxicityModel) -> np.ndarray:
    words = part.words(ALPHANUMERIC, lower=True)
    total = np.full(len(part), model.bias)
    if len(model.words):
        hashes = words.hashes()
        place = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
        known = np.flatnonzero(model.words[place] == hashes)
        pairs = np.unique(words.owner[known] * len(model.words) + place[known])
        total += np.bincount(pairs // len(model.words), model.weights[pairs % len(model.words)], len(part))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity``, 0 to 1. Null and empty texts score as a text of unknown words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, "toxicity double", lambda part: (score_slice(part, shared.value),), keep)
