"""Text quality learned from trusted positives and unlabelled text.

Good texts are easy to collect and bad ones come in ever new kinds, so the
classifier sees no text marked as bad.  It learns from positives, from
unlabelled web text, and from an estimate of the share of good texts in the
latter (the class prior):

1. *Prior.*  A first model tells positives from unlabelled texts.  Above a
   score that bad texts rarely reach, unlabelled texts are as frequent as
   positives times the prior.  The threshold is chosen, and the share counted,
   on texts that this model has not seen.
2. *Risk.*  The errors on good texts are measured on the positives.  Those on
   bad ones follow from the unlabelled texts, less the part that good texts
   have in them.  This difference can't be negative for a true risk; where it
   is on the sample, the fit steps back instead of following it.

A text is described by how its words are written, in any language: the shares
of word shapes (``Word,`` is ``Aa,``), of word lengths, of words said twice in
a row, and of repeated passages.  The fit uses about ``MAX_ROWS`` texts of either kind, drawn
by a hash of their ids; scoring reads every text in full.

Null and empty texts are texts without words.  Labels other than 1 and
documents without an id are not learned from; without positives or unlabelled
texts every score is 0.5.  Repeated rows are scored alike.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stovetop.llm.samples import drawn
from stovetop.llm.words import slices, split_words, worker_caches

MAX_ROWS = 10_000
SHAPES, LENGTHS = 512, 16
WINDOWS = (1, 3, 8)
WIDTH = SHAPES + LENGTHS + len(WINDOWS) + 1
# The kind of each byte: small letters (and all bytes of others than a to z), capitals, digits, or itself.
KINDS = bytes(97 if x > 127 or 97 <= x <= 122 else 65 if 65 <= x <= 90 else 57 if 48 <= x <= 57 else x for x in range(256))
STEPS = 400
RATE = 0.05
RIDGE = 1e-4
THRESHOLD = 0.5
# How sure the estimate of the prior is of its counts.
DOUBT = 0.1
ODD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1 << 16)
def _pattern_code(kinds: bytes) -> int:
    """The hashed shape and the length of words with these kinds of characters, as one number."""
    shape = zlib.crc32(re.sub(rb"(.)\1+", rb"\1", kinds, flags=re.DOTALL)) % SHAPES
    return shape * LENGTHS + min(len(kinds), LENGTHS) - 1


def _repeated(words: np.ndarray, window: int) -> float:
    """The share of windows that occurred before in the text."""
    count = len(words) - window + 1
    if count < 2:
        return 0.0
    runs = np.zeros(count, np.uint64)
    for i in range(window):
        runs = runs * ODD + words[i : i + count]
    return 1 - len(np.unique(runs)) / count


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``WIDTH`` numbers from 0 to 1 for each text."""
    found = []
    for part in slices(texts):
        known = worker_caches("text quality")[0]
        words = split_words(part, "\n\t\r", keep_empty=False)
        codes = list(map(known.get, words.distinct))
        for i, code in enumerate(codes):
            if code is None:
                codes[i] = known[words.distinct[i]] = _pattern_code(words.distinct[i].translate(KINDS))
        own = np.array(codes, np.int64)[words.codes]
        names = words.codes.astype(np.uint64) + np.uint64(1)
        for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
            shares = [np.bincount(own[a:b] // LENGTHS, minlength=SHAPES), np.bincount(own[a:b] % LENGTHS, minlength=LENGTHS)]
            # Roots make a share of 1 % count for a tenth, so that rare signs show.
            again = [_repeated(names[a:b], w) for w in WINDOWS] + [(names[a + 1 : b] == names[a : b - 1]).sum() / max(1, b - a)]
            found.append(np.concatenate([np.sqrt(np.concatenate(shares) / max(1, b - a)), np.sqrt(again)]))
    return np.array(found, np.float32).reshape(-1, WIDTH)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass(frozen=True)
class Model:
    """``weights`` of the features and a last one that each text has; ``prior`` is the share of good texts."""

    weights: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(rows @ self.weights[:-1] + self.weights[-1])


def _descend(slope, width: int) -> np.ndarray:
    """Weights after gradient steps (Adam) along ``slope``."""
    weights, mean, square = np.zeros((3, width), np.float32)
    for step in range(1, STEPS + 1):
        down = slope(weights)
        mean, square = 0.9 * mean + 0.1 * down, 0.999 * square + 0.001 * down**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled texts; both have a last column of ones."""

    def slope(weights: np.ndarray) -> np.ndarray:
        p, u = positive[::2], unlabelled[::2]
        return p.T @ (_sigmoid(p @ weights) - 1) / len(p) + u.T @ _sigmoid(u @ weights) / len(u) + RIDGE * weights

    weights = _descend(slope, positive.shape[1])
    p, u = (np.sort(x[1::2] @ weights) for x in (positive, unlabelled))
    if not len(p) or not len(u):
        return 0.5
    over_p, over_u = 1 - np.arange(len(p)) / len(p), 1 - np.searchsorted(u, p) / len(u)
    doubt = sum(np.sqrt(np.log(4 / DOUBT) / 2 / len(x)) for x in (p, u))
    best = int(np.argmin((over_u + doubt) / over_p))
    return float(np.clip(over_u[best] / over_p[best], 0.01, 0.99))


def train(positive: np.ndarray, unlabelled: np.ndarray) -> Model:
    """Minimise the non-negative risk on rows of features; the same rows give the same model."""
    if not len(positive) or not len(unlabelled):
        return Model(np.zeros(WIDTH + 1), 0.5)
    p, u = (np.column_stack([x, np.ones(len(x), np.float32)]) for x in (positive, unlabelled))
    prior = estimated_prior(p, u)

    def slope(weights: np.ndarray) -> np.ndarray:
        in_p, in_u = p @ weights, u @ weights
        good = p.T @ (_sigmoid(in_p) - 1) * (prior / len(p))
        bad = u.T @ _sigmoid(in_u) / len(u) - p.T @ _sigmoid(in_p) * (prior / len(p))
        risk = np.logaddexp(0, in_u).mean() - prior * np.logaddexp(0, in_p).mean()
        return (good + bad if risk >= 0 else -bad) + RIDGE * weights

    return Model(_descend(slope, WIDTH + 1), prior)


def described(text: Column) -> Column:
    """The features of each text as an array."""

    @F.arrow_udf("array<float>")
    def describe(texts: pa.Array) -> pa.Array:
        rows = features(texts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * WIDTH), pa.array(rows.ravel()))

    return describe(text)


def _rows(documents: DataFrame) -> np.ndarray:
    found = documents.select("doc_id", described(F.col("text")).alias("row")).toArrow().sort_by("doc_id")["row"]
    return found.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """A model from the texts that ``labels`` (``doc_id``, ``quality``) marks as good and from
    ``documents`` without regard to labels."""
    trusted = drawn(labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct(), "doc_id", max_rows)
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    return train(_rows(texts.join(F.broadcast(trusted), "doc_id")), _rows(drawn(texts, "doc_id", max_rows)))


def score(text: Column, model: Model) -> Column:
    """A score from 0 to 1 for each text, higher for good ones."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(texts)))

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
