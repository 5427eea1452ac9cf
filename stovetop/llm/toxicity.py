"""Toxicity scores from a counterfactually regularised linear classifier.

A text is the set of its lower-cased words and their first four to six
letters, hashed.  Logistic regression weighs them on labelled documents.  For
every labelled document that mentions a group of people, a copy with another
group's name and one with the word "people" must score alike: the squared
changes of the score are added to the loss.  Each group counts as mentioned at
least once.  So a name that stands mostly in toxic texts weighs little, even
if all names do, and neutral mentions are not taken for abuse.

The fit uses at most ``MAX_ROWS`` labelled texts of at most ``MAX_CHARS``
characters, drawn by a hash of their ids; scoring reads every text in full.

Null and empty texts get the score of a text without features.  Labels that
are null or other than 0 and 1 are skipped; without labels of both kinds every
score is 0.  Repeated rows are scored alike.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stovetop.llm.words import joined, slices, split_words, worker_caches

MAX_ROWS = 10_000
MAX_CHARS = 50_000
BUCKETS = 1 << 20
PREFIXES = (4, 5, 6)
LEAST_TEXTS = 4
# Standard deviations by which a feature's share of toxic texts must differ from the average.
TELLING = 4.0
RIDGE = 1e-4
ALIKE = 10.0
STEPS = 200
THRESHOLD = 0.3
# Names of groups of people that may take each other's place in a sentence.
GROUPS = (
    ("women", "men", "girls", "boys", "gays", "lesbians", "transgender", "straight"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("black", "white", "asian", "african", "european", "american", "mexican", "arab"),
    ("immigrants", "refugees", "foreigners", "natives", "citizens"),
)
NEUTRAL = "people"
EDGE = re.compile(rb"^[^\w\x80-\xff]+|[^\w\x80-\xff]+$")


def _word_features(word: bytes) -> bytes:
    """The hashed features of a word, without the punctuation around it."""
    word = EDGE.sub(b"", word)
    if not word:
        return b""
    text = word.decode().lower()
    parts = [text, *(f"{text[:n]}^" for n in PREFIXES if len(text) >= n)]
    return np.array([zlib.crc32(x.encode()) % BUCKETS for x in parts], "<u4").tobytes()


def features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text, sorted."""
    found = []
    for part in slices(texts):
        known = worker_caches("toxicity")[0]
        words = split_words(part, "\n\t\r", keep_empty=False)
        values = list(map(known.get, words.distinct))
        for i, value in enumerate(values):
            if value is None:
                values[i] = known[words.distinct[i]] = _word_features(words.distinct[i])
        ids, starts = joined(values, words.codes, 4)
        starts = starts[words.starts].tolist()
        found += [np.unique(ids[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
    return found


@dataclass(frozen=True)
class Model:
    """``weights`` of the features in ``known`` (sorted) and the score of none of them."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(texts))
        sums = []
        for own in features(texts):
            at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
            sums.append(self.weights[at[self.known[at] == own]].sum())
        return 1 / (1 + np.exp(-np.clip(np.array(sums) + self.bias, -500, 500)))


def _swaps(counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """For each pair of neighbouring group names, and each name with the neutral word, their features
    and the number of texts that mention one of the names, at least one; ``counts`` says in how many
    texts each feature occurs."""
    found, neutral = [], np.unique(np.frombuffer(_word_features(NEUTRAL.encode()), "<u4"))
    for names in GROUPS:
        own = [np.frombuffer(_word_features(name.encode()), "<u4") for name in names]
        mentions = [int(counts[x[0]]) for x in own]  # a word's first feature is the word
        for i in range(len(names)):
            found.append((np.unique(own[i - 1]), np.unique(own[i]), 1 + mentions[i - 1] + mentions[i]))
            found.append((np.unique(own[i]), neutral, 1 + mentions[i]))
    return found


def train(texts: pa.Array, labels: Sequence[int]) -> Model:
    """Fit the weights by gradient steps with momentum; the same rows give the same model."""
    y = np.array(labels, float)
    if len(set(labels)) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0), 0.0)
    rows = features(texts)
    worker_caches("")  # the driver has other uses for the memory
    counts, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for own, label in zip(rows, labels, strict=True):
        counts[own] += 1
        toxic[own] += label
    expected = counts * y.mean()
    telling = np.abs(toxic - expected) >= TELLING * np.sqrt(expected * (1 - y.mean()))
    known = np.flatnonzero(telling & (counts >= LEAST_TEXTS))
    held = [np.searchsorted(known, r[np.isin(r, known, assume_unique=True)]) for r in rows]
    row = np.repeat(np.arange(len(rows)), list(map(len, held)))
    column = np.concatenate(held)
    swaps = []
    for a, b, weight in _swaps(counts):
        change = np.zeros(len(known))
        for part, sign in ((a, 1.0), (b, -1.0)):
            change[np.searchsorted(known, part[np.isin(part, known)])] += sign
        if change.any():
            swaps.append(change * np.sqrt(weight / len(rows)))
    changes = np.array(swaps).reshape(-1, len(known))
    # Steps are scaled by how often a feature occurs, so rare ones are learned as fast.
    scale = 1 / (0.25 * np.bincount(column, minlength=len(known)) / len(rows) * 30 + RIDGE + 2 * ALIKE * (changes**2).sum(0))
    weights, moved, bias = np.zeros(len(known)), np.zeros(len(known)), float(np.log(y.mean() / (1 - y.mean())))
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column], len(rows)) + bias, -500, 500))) - y
        slope = np.bincount(column, error[row], len(known)) / len(rows) + RIDGE * weights
        slope += 2 * ALIKE * changes.T @ (changes @ weights)
        moved = 0.9 * moved - 0.1 * scale * slope
        weights = weights + moved
        bias -= 0.5 * error.mean()
    return Model(known, weights, bias)


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """A model from the texts of ``documents`` that ``labels`` (``doc_id``, ``toxic``) covers."""
    drawn = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    texts = documents.select("doc_id", "text").where(F.length("text") <= MAX_CHARS)
    rows = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    return train(rows["text"].combine_chunks(), rows["toxic"].to_pylist())


def score(text: Column, model: Model) -> Column:
    """A score from 0 to 1 for each text, higher for toxic ones."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
