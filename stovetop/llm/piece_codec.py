"""SentencePiece encoding and decoding for merge-type vocabularies.

A word starts as single characters.  An agenda holds the score of every
adjacent pair of symbols whose text is a piece; the best pair, the leftmost
of equals, is merged and its neighbours get new scores, until no pair is
left.  Characters outside the vocabulary become byte pieces.

No piece of such a vocabulary runs from one word into the next, so a text is
encoded word by word, and each worker keeps the words it has met.  The
``sentencepiece`` library encodes the new words of each Arrow batch as well,
as a check: a word for which the two disagree is counted and logged.

Null texts count as empty and have no ids.  Repeated rows are coded alike.
"""

from __future__ import annotations

import hashlib
import heapq
import logging
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stovetop.llm.words import joined, slices, split_words, worker_caches

log = logging.getLogger(__name__)

SPACE = "\u2581"
SHORT = 64
NONE = float("-inf")


class PieceCodec:
    """Encodes and decodes as ``SentencePieceProcessor`` does, without begin and end ids."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.library = lib = SentencePieceProcessor(model_file=path)
        size = lib.get_piece_size()
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(lib.id_to_piece(i)[3:5], 16): i for i in range(size) if lib.is_byte(i)}
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.cache: dict[bytes, bytes] = {}
        self.disagreements = 0

    def merge(self, symbols: list[str]) -> list[str]:
        """Merge a short word's symbols; the agenda is the list of its pairs' scores."""
        score = self.scores.get
        agenda = [score(a + b, NONE) for a, b in zip(symbols, symbols[1:], strict=False)]
        while agenda and (best := max(agenda)) > NONE:
            i = agenda.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del agenda[i]
            if i:
                agenda[i - 1] = score(symbols[i - 1] + symbols[i], NONE)
            if i < len(agenda):
                agenda[i] = score(symbols[i] + symbols[i + 1], NONE)
        return symbols

    def merge_long(self, symbols: list[str]) -> list[str]:
        """The same for long ones; the agenda is a heap, and outdated entries are skipped."""
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        agenda: list[tuple[float, int, str]] = []

        def propose(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (text := symbols[i] + symbols[j]) in self.scores:
                heapq.heappush(agenda, (-self.scores[text], i, text))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        while agenda:
            _, i, text = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j < 0 or symbols[i] + symbols[j] != text:
                continue
            symbols[i], symbols[j], after[i] = text, "", after[j]
            if after[j] >= 0:
                before[after[j]] = i
            propose(before[i], i)
            propose(i, after[i])
        return [x for x in symbols if x]

    def encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        for piece in (self.merge if len(word) <= SHORT else self.merge_long)(list(word)):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes.get(b, self.library.unk_id()) for b in piece.encode()]
        return ids

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        # The library puts the first space sign in front of a text itself.
        for word, text, right in zip(words, texts, self.library.encode([x[1:] for x in texts], num_threads=1), strict=True):
            ids = self.encode_word(text)
            if ids != right and text != SPACE:  # the library cannot be given a lone space sign
                self.disagreements += 1
                log.warning("the library encodes %r otherwise", text[:80])
            self.cache[word] = np.array(ids, "<u4").tobytes()

    def _known(self, words: list[bytes]) -> list[bytes]:
        values = list(map(self.cache.get, words))
        new = [i for i, x in enumerate(values) if x is None]
        self._learn([words[i] for i in new])
        for i in new:
            values[i] = self.cache[words[i]]
        return values

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of a column."""
        found: list[np.ndarray] = []
        for part in slices(texts):
            if not self.by_word:
                found += [np.array(x, "<u4") for x in self.library.encode(part.to_pylist(), num_threads=1)]
                continue
            self.cache = worker_caches(f"pieces {self.path}")[0]
            plain = pa.array(self.library.normalize(part.to_pylist()), pa.large_string())
            # A word begins at a space sign; runs of them, which belong together, are rare.
            simple = pc.invert(pc.match_substring_regex(plain, f"{SPACE}{SPACE}|\\x00")).to_numpy(zero_copy_only=False)
            marked = pc.replace_substring(plain.filter(pa.array(simple)), SPACE, f"\x00{SPACE}")
            words = split_words(marked, "", keep_empty=False, at="\x00")
            ids, starts = joined(self._known(words.distinct), words.codes, 4)
            starts = starts[words.starts]
            row = 0
            for i, easy in enumerate(simple.tolist()):
                if easy:
                    found.append(ids[starts[row] : starts[row + 1]])
                    row += 1
                else:
                    parts = re.findall(f"{SPACE}+[^{SPACE}]*", plain[i].as_py())
                    found.append(np.frombuffer(b"".join(self._known([x.encode() for x in parts])), "<u4"))
        return found

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.library.decode([x.tolist() for x in ids], num_threads=1) if ids else []


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec of this worker process; it outlives single tasks."""
    return PieceCodec(path)


def piece_ids(text: Column, model_file: str) -> Column:
    """The ids of each text."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([x.astype(np.int32) for x in codec(model_file).encode(texts)], pa.list_(pa.int32()))

    return encoded(text)


def round_trip(text: Column, model_file: str) -> Column:
    """A struct of ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the text that the ids decode to)."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        counts, sums, decoded = [], [], []
        for part in slices(texts):
            ids = codec(model_file).encode(part)
            counts += map(len, ids)
            sums += [hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest() for x in ids]
            decoded += [hashlib.sha256(x.encode()).hexdigest() for x in codec(model_file).decode(ids)]
        columns = [pa.array(counts, pa.int64()), pa.array(sums, pa.string()), pa.array(decoded, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
