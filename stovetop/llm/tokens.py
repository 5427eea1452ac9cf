"""Token ids of whole texts, word by word, through a cache each worker keeps.

A tokenizer spends most of its time on words it has seen before.  Where its
rules make every white-space-separated word independent of its neighbours, a
text's ids are the ids of its words in order.  :class:`WordEncoder` looks
each distinct word up and sends only new ones to the ``tokenizers`` library,
many at a time.  Whether a tokenizer allows this is tested on a probe text
when it is loaded; where it doesn't, whole texts go to the library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stovetop.llm.words import joined, slices, split_words, worker_caches

ID = np.dtype("<u4")
PUNCTUATION = ".,;:!?)$%&*#"
PROBE = "It's  a probe, isn't it?\n\n(Élan vital) 12.5%  of\tx² end."


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Whole texts to ids, as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, path: str) -> None:
        self.path, self.tokenizer = path, Tokenizer.from_file(path)
        self.cache: dict[bytes, bytes] = {}
        self.letters: dict[str, bytes] = {}
        words = [x for part in PROBE.split("\n") for x in part.split(" ")]
        self.by_word = self._ids(PROBE) == [i for w in words for i in self._ids(w)]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = None
        if suffix and self._ids("word,") == self._ids("word") + self._ids(","):
            self.ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        """Add words to the cache.  Letters and the punctuation behind them are looked up apart."""
        texts = [word.decode() for word in words]
        cores = [text.rstrip(PUNCTUATION) for text in texts] if self.ends is not None else texts
        # Some capitals become a letter and a mark, which would join the punctuation.
        split = [self.ends is not None and core.isalpha() and (core.isascii() or core.lower().isalpha()) for core in cores]
        self._learn_letters([core for core in {c for c, s in zip(cores, split, strict=True) if s} if core not in self.letters])
        for word, text, core, parted in zip(words, texts, cores, split, strict=True):
            if not parted:
                self.cache[word] = self._bytes(text)
            elif len(core) == len(text):
                self.cache[word] = self.letters[core]
            else:
                tail = text[len(core) :]
                self.cache[word] = self.letters[core] + (self.letters.get(tail) or self.letters.setdefault(tail, self._bytes(tail)))

    def _bytes(self, text: str) -> bytes:
        return np.array(self._ids(text), ID).tobytes()

    def _learn_letters(self, words: list[str]) -> None:
        """Words of letters only end with a token that says so, and go to the library many at once."""
        runs = [words[i : i + 256] for i in range(0, len(words), 256)]
        found = self.tokenizer.encode_batch_fast([" ".join(run) for run in runs], add_special_tokens=False)
        for run, encoding in zip(runs, found, strict=True):
            ids = np.array(encoding.ids, ID)
            ends = (np.flatnonzero(self.ends[ids]) + 1).tolist()
            if len(ends) == len(run):
                raw = ids.tobytes()
                for word, start, end in zip(run, [0, *ends[:-1]], ends, strict=True):
                    self.letters[word] = raw[4 * start : 4 * end]
            else:  # a letter that the tokenizer's rules take for something else
                self.letters.update((word, self._bytes(word)) for word in run)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of the column its ids in one array, and the start of each text's ids
        in it (with a last entry for the end)."""
        for part in slices(texts):
            if not self.by_word:
                found = [np.array(self._ids(x), ID) for x in part.to_pylist()]
                yield np.concatenate(found), np.cumsum([0, *map(len, found)])
                continue
            self.cache, self.letters = worker_caches(f"ids {self.path}", 2)
            words = split_words(part)
            values = list(map(self.cache.get, words.distinct))
            new = [i for i, x in enumerate(values) if x is None]
            self._learn([words.distinct[i] for i in new])
            for i in new:
                values[i] = self.cache[words.distinct[i]]
            ids, starts = joined(values, words.codes, ID.itemsize)
            yield ids, starts[words.starts]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process; it outlives single tasks."""
    # Spark runs one task a core, so the library's own threads would only compete.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)
