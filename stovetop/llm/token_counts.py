"""Token counts of whole texts through a two-tier table of word lengths.

Where a tokenizer's rules let each word be encoded with the one space before
it, a text has as many tokens as its words and line breaks together.  The
first tier is a table of frequent words and their token counts, taken from a
bounded sample and sent to every task.  A word that it lacks is encoded once
and kept in a second tier, the cache of the worker.  Both only save time:
counts come from the tokenizer alone, and no words are shuffled.

Texts with other white space than single spaces and line breaks between
words, or with strings that the tokenizer reads as special tokens, are
encoded as a whole.  Null texts count as empty.  Repeated rows are counted
alike.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stovetop.llm.words import Words, slices, split_words, worker_caches

SAMPLE_ROWS = 2_000
SAMPLE_CHARS = 20_000
FREQUENT = 20_000
WORD_BYTES = 64
# Anything but single spaces and line breaks between words.
IRREGULAR = (
    r"^[ \n]|[ \n]$|[ \n][ \n]|[\x00\t\x0b\x0c\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"
)
PROBE = "It's (a) probe, isn't it? 12.5% of x² end."


def spaced_words(texts: pa.Array) -> Words:
    """Words with the space before them; the first of a line has none."""
    return split_words(pc.replace_substring(texts, " ", "\x00 "), at="\x00")


class WordCounter:
    """Counts tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        mark = self._ids("\n")
        self.mark = mark[0] if len(mark) == 1 else None
        self.cache: dict[bytes, int] = {}
        parts = PROBE.replace(" ", "\n ").split("\n")
        self.by_word = self.mark is not None and self._ids(PROBE) == [i for x in parts for i in self._ids(x)]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def lengths(self, words: list[bytes]) -> list[int]:
        """Tokens of each word; those joined by line breaks cost the library one call for many."""
        runs = [words[i : i + 256] for i in range(0, len(words), 256)]
        joined = ["\n".join(x.decode() for x in run) for run in runs]
        found: list[int] = []
        for encoding in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(encoding.ids)
            ends = np.concatenate([[-1], np.flatnonzero(ids == self.mark), [len(ids)]])
            found += (np.diff(ends) - 1).tolist()
        return found

    def _regular(self, texts: pa.Array) -> np.ndarray:
        odd = pc.match_substring_regex(texts, IRREGULAR)
        for text in self.special:
            odd = pc.or_(odd, pc.match_substring(texts, text))
        return ~odd.to_numpy(zero_copy_only=False) & self.by_word

    def count(self, texts: pa.Array, frequent: dict[bytes, int]) -> np.ndarray:
        found = []
        for part in slices(texts):
            regular = self._regular(part)
            counts = np.zeros(len(part), np.int64)
            for i in np.flatnonzero(~regular):
                counts[i] = len(self._ids(part[int(i)].as_py()))
            whole = part.filter(pa.array(regular))
            words = spaced_words(whole)
            self.cache = worker_caches(f"token counts {self.path}")[0]
            self.cache[b""] = 0
            sizes = [frequent.get(x) or self.cache.get(x) for x in words.distinct]
            new = [i for i, size in enumerate(sizes) if size is None]
            for i, size in zip(new, self.lengths([words.distinct[i] for i in new]), strict=True):
                sizes[i] = self.cache[words.distinct[i]] = size
            total = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64)[words.codes])])
            breaks = pc.count_substring(whole, "\n").to_numpy(zero_copy_only=False)
            counts[regular] = np.diff(total[words.starts]) + breaks
            found.append(counts)
        return np.concatenate(found) if found else np.zeros(0, np.int64)


@lru_cache(maxsize=2)
def _counter(path: str) -> WordCounter:
    """The counter of this worker process; it outlives single tasks."""
    # Spark runs one task a core, so the library's own threads would only compete.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCounter(path)


def frequent_words(documents: DataFrame, tokenizer_file: str) -> dict[bytes, int]:
    """Token counts of the ``FREQUENT`` most frequent short words of a sample."""
    sample = documents.select("text").where(F.length("text") <= SAMPLE_CHARS).limit(SAMPLE_ROWS).toArrow()["text"]
    seen: Counter[bytes] = Counter()
    for part in slices(sample.combine_chunks()):
        words = spaced_words(part)
        seen.update(dict(zip(words.distinct, np.bincount(words.codes).tolist(), strict=True)))
    chosen = [word for word, _ in seen.most_common(FREQUENT) if 0 < len(word) <= WORD_BYTES and b"\n" not in word]
    return dict(zip(chosen, _counter(tokenizer_file).lengths(chosen), strict=True))


def token_count(documents: DataFrame, tokenizer_file: str) -> Column:
    """The number of tokens of ``documents.text``, as a column of ``documents``."""
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_words(documents, tokenizer_file))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(tokenizer_file).count(texts, frequent.value))

    return counted(F.col("text"))
