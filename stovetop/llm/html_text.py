"""The main text of web pages, by a recurrent labeller of their blocks.

:func:`blocks` cuts a page into leaf blocks: runs of text between tags that
break a line, each with the path of tags, classes and ids above it.  A
bidirectional LSTM reads the blocks in page order, as vectors of the hashed
path and the hashed words, and says for each whether it belongs to the
article.  What a block is often shows only from the blocks around it.  An open
tag knows the vector of all names above it, so a block costs the same however
deep it lies.

The network is small and written in numpy.  :func:`trained_model` fits it on
pages that :func:`example_page` composes from the usual parts of a web page,
so it needs no labelled crawl; the same seed gives the same weights.

Inside a block white space becomes one space; blocks are joined by line
breaks.  Scripts, styles and the head never count as text.  A null or empty
page has an empty text.  Repeated rows give the same text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 40_000  # invented ones, so that no word of the examples stands for a verdict
PATH_SIZE, WORD_SIZE, HASHES, HIDDEN = 48, 12, 1 << 14, 24
SPAN = 1_024  # blocks of a page whose inputs are weighed at a time
INLINE = frozenset(
    "a abbr acronym b bdi bdo big blink br cite code data del dfn em font i img ins kbd label mark meter nobr output picture progress q rb rp rt rtc ruby "
    "s samp slot small span strike strong sub sup time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup "
    "mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style noscript template svg iframe object select option textarea button canvas".split())
# Start tags that end an open element of the same kind; any of a block ends an open paragraph.
REPEATING = frozenset("p li dt dd tr td th option".split())

PARTS = "nav menu header banner sidebar aside notice cookie consent ad ads advert sponsored promo form login search subscribe newsletter comments comment reply respond footer copyright share social related breadcrumb pagination popup widget".split()
BODIES = "content article post entry story body text main page".split()


class Path:
    """The distinct names (tags, classes, ids) above a block, as the sum of their vectors.

    Pages read from the same ``root`` share their paths.
    """

    __slots__ = ("below", "vector")

    def __init__(self, vector: np.ndarray) -> None:
        self.vector, self.below = vector, {}

    def under(self, names: tuple[str, ...]) -> Path:
        """The path with further names, none of which it holds."""
        if not names:
            return self
        found = self.below.get(names)
        if found is None:
            found = self.below[names] = Path(self.vector + _codes()[[_row(x) for x in names]].sum(0))
        return found


@dataclass
class Block:
    path: Path
    text: str
    linked: int


class _Reader(HTMLParser):
    def __init__(self, root: Path) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.root = root
        self.above: list[tuple[str, tuple[str, ...], Path]] = []  # open tags, the names each adds, and the path with them
        self.names: set[str] = set()
        self.tags: Counter[str] = Counter()
        self.held: list[str] = []
        self.links = self.linked = self.unseen = 0

    def flush(self) -> None:
        if self.held:
            text = " ".join("".join(self.held).split())
            if text:
                self.found.append(Block(self.above[-1][2] if self.above else self.root, text, self.linked))
            self.held, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.held.append(" ")
            return
        self.flush()
        self.links = 0
        if tag == "body":  # a head that was never closed ends here
            self._close(int(bool(self.above) and self.above[0][0] == "html"))
        if self.above and (self.above[-1][0] == "p" or (tag in REPEATING and self.above[-1][0] == tag)):
            self._close(len(self.above) - 1)
        if tag not in VOID:
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            own = dict.fromkeys((tag, *(f".{x}" for x in re.findall("[a-z]+", named.lower()))))
            new = tuple(x for x in own if x not in self.names)
            self.above.append((tag, new, (self.above[-1][2] if self.above else self.root).under(new)))
            self.names.update(new)
            self.tags[tag] += 1
            self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in INLINE and tag not in VOID:
            self.handle_endtag(tag)

    def _close(self, at: int) -> None:
        for tag, new, _ in self.above[at:]:
            self.names.difference_update(new)
            self.tags[tag] -= 1
            self.unseen -= tag in UNSEEN
        del self.above[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.flush()
        if self.tags[tag]:
            at = len(self.above) - 1
            while self.above[at][0] != tag:
                at -= 1
            self._close(at)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.held.append(data)
            self.linked += len(data) * (self.links > 0)


def blocks(html: str, root: Path | None = None) -> list[Block]:
    """The leaf blocks of a page, in order, without scripts, styles and the head."""
    reader = _Reader(root or Path(np.zeros(PATH_SIZE)))
    closed = max(0, html.rfind("-->"))  # a comment that never ends hides nothing
    reader.feed(html[:closed] + html[closed:].replace("<!--", ""))
    reader.close()
    reader.flush()
    return reader.found


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    return np.random.default_rng(7).normal(size=(HASHES, PATH_SIZE)) / 3


@lru_cache(maxsize=1)
def _word_codes() -> np.ndarray:
    return _codes()[:, :WORD_SIZE].astype(np.float32)


@lru_cache(maxsize=200_000)
def _row(token: str) -> int:
    return zlib.crc32(token.encode("utf-8", "replace")) % HASHES


def vectors(page: list[Block]) -> np.ndarray:
    """One row per block: path, words, length, share of linked text and whether it ends a sentence."""
    rows = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 3))
    for row, block in zip(rows, page, strict=True):
        words = block.text.lower().split(" ")
        row[:PATH_SIZE] = block.path.vector
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.add.reduce(_word_codes().take(list(map(_row, words)), 0)) / len(words)
        row[-3:] = np.log1p(len(words)) / 4, block.linked / len(block.text), block.text.endswith((".", "!", "?"))
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _run(x: np.ndarray, wx: np.ndarray, wh: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
    """States of one direction over ``x`` (steps, pages, features), and what the backward pass needs when ``learning``."""
    steps, pages, _ = x.shape
    h, c = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN))
    states, kept = np.zeros((steps, pages, HIDDEN)), []
    for t in range(steps):
        if t % SPAN == 0:
            drive = x[t : t + SPAN] @ wx[:-1] + wx[-1]
        z = drive[t % SPAN] + h @ wh
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = np.split(gates, 3, 1)
        before, c = c, f * c + i * new
        curved = np.tanh(c)
        if learning:
            kept.append((h, before, i, f, o, new, curved))
        states[t] = h = o * curved
    return states, kept


def _back(slope: np.ndarray, x: np.ndarray, wh: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``wx`` and ``wh`` for the gradients of the states."""
    dx, dwh = np.zeros((*x.shape[:2], 4 * HIDDEN)), np.zeros_like(wh)
    dh, dc = np.zeros_like(slope[0]), np.zeros_like(slope[0])
    for t in range(len(x) - 1, -1, -1):
        h, before, i, f, o, new, curved = kept[t]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - curved**2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * curved * o * (1 - o), dc * i * (1 - new**2)], 1)
        dx[t], dwh = dz, dwh + h.T @ dz
        dh, dc = dz @ wh.T, dc * f
    flat = dx.reshape(-1, 4 * HIDDEN)
    return np.vstack([x.reshape(-1, x.shape[2]).T @ flat, flat.sum(0)]), dwh


def _turned(lengths: np.ndarray, steps: int) -> np.ndarray:
    """For each step and page the step that it is from the end; padding stays in place."""
    t = np.arange(steps)[:, None]
    return np.where(t < lengths, lengths - 1 - t, t)


@dataclass
class Labeller:
    """Weights of both directions and of the verdict."""

    weights: list[np.ndarray]

    def _forward(self, pages: list[np.ndarray], learning: bool = False) -> tuple:
        lengths = np.array(list(map(len, pages)))
        x = np.zeros((max(1, lengths.max()), len(pages), PATH_SIZE + WORD_SIZE + 3))
        for k, page in enumerate(pages):
            x[: len(page), k] = page
        turn, every = _turned(lengths, len(x)), np.arange(len(pages))
        ahead, kept = _run(x, *self.weights[:2], learning)
        behind, kept_behind = _run(x[turn, every], *self.weights[2:4], learning)
        both = np.concatenate([ahead, behind[turn, every]], 2)
        return lengths, x, turn, every, kept, kept_behind, both, _sigmoid(both @ self.weights[4][:-1] + self.weights[4][-1])

    def main(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page whether each block belongs to the article; pages of like length share a run."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order, at = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k])), 0
        while at < len(order):
            run = order[at : at + 256]
            while len(run) > 1 and len(run) * len(pages[run[-1]]) > 16_384:
                run = run[: len(run) // 2]
            score = self._forward([pages[k] for k in run])[-1]
            for n, k in enumerate(run):
                found[k] = score[: len(pages[k]), n] > 0.5
            at += len(run)
        return found

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        lengths, x, turn, every, kept, kept_behind, both, score = self._forward(pages, True)
        slope = np.zeros_like(score)
        for k, own in enumerate(labels):
            slope[: len(own), k] = (score[: len(own), k] - own) / lengths.sum()
        dboth = slope[..., None] * self.weights[4][:-1]
        first = _back(dboth[..., :HIDDEN], x, self.weights[1], kept)
        second = _back(dboth[..., HIDDEN:][turn, every], x[turn, every], self.weights[3], kept_behind)
        return [*first, *second, np.append((slope[..., None] * both).sum((0, 1)), slope.sum())]


@lru_cache(maxsize=1)
def _invented_words() -> list[str]:
    rng = np.random.default_rng(3)
    return ["".join(rng.choice(list("abcdefghilmnoprstu"), rng.integers(2, 9))) for _ in range(WORDS)]


def example_page(rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A page composed of menus, notices, adverts, forms, comments and an article, with its labels."""
    main: set[str] = set()

    def words(low: int, high: int, article: bool = False) -> str:
        text = " ".join(_invented_words()[i] for i in rng.integers(0, WORDS, rng.integers(low, high)))
        text = text.capitalize() + ("." if rng.random() < 0.8 else "")
        if article:
            main.add(text)
        return text

    def part() -> str:
        name = str(rng.choice(PARTS))
        inner = "".join(
            [
                lambda: f"<ul>{''.join(f'<li><a href=x>{words(1, 4)}</a></li>' for _ in range(rng.integers(2, 8)))}</ul>",
                lambda: f"<p>{words(3, 60)}</p>" * int(rng.integers(1, 3)),
                lambda: words(2, 40),
                lambda: f"<div>{words(2, 60)}</div><h3>{words(1, 6)}</h3>",
            ][rng.integers(4)]()
            for _ in range(rng.integers(1, 3))
        )
        if name in ("nav", "header", "aside", "form", "footer") and rng.random() < 0.7:
            return f"<{name}>{inner}</{name}>"
        tag, kind = rng.choice(["div", "section", "div", "ul", "article" if name == "comment" else "div"]), rng.choice(["class", "id"])
        mark = rng.choice([name, f"{name}-box", f"site-{name}", f"{name} block"])
        return f'<{tag} {kind}="{mark}">{inner}</{tag}>'

    def article() -> str:
        inner = f"<h1>{words(2, 12, True)}</h1>" if rng.random() < 0.8 else ""
        for _ in range(rng.integers(1, 9)):
            tag = rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "div", "td", "pre"])
            inner += f"<{tag}>{words(1, 90, True)}</{tag}>" if rng.random() < 0.9 else f"<p><b>{words(1, 60, True)}<br>"
            inner += part() if rng.random() < 0.2 else ""
        body, other = rng.choice(BODIES, 2)
        frames = [
            f"<article>{inner}</article>", f"<main>{inner}</main>", f"<main><article>{inner}</article></main>",
            f'<div class="{body}">{inner}</div>', f'<div id="{body}">{inner}</div>', f'<div class="{other}-{body}">{inner}</div>',
            f'<section class="{body}-{other}">{inner}</section>', f"<div>{inner}</div>",
        ]
        return frames[rng.integers(len(frames))]

    before, after = ("".join(part() for _ in range(rng.integers(0, 4))) for _ in range(2))
    found = blocks(f"<html><body>{before}{article()}{after}</body></html>")
    return found, np.array([block.text in main for block in found], float)


@lru_cache(maxsize=1)
def trained_model(pages: int = 3_000, passes: int = 8, seed: int = 11) -> Labeller:
    """Fit the labeller on composed pages, by steps of the Adam method."""
    rng = np.random.default_rng(seed)
    examples = [(vectors(page), labels) for page, labels in (example_page(rng) for _ in range(pages)) if page]
    size = PATH_SIZE + WORD_SIZE + 4
    shapes = [(size, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN + 1,)]
    model = Labeller([rng.normal(size=shape) / np.sqrt(shape[0]) for shape in shapes])
    mean, square, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    for turn in range(passes):
        order = rng.permutation(len(examples))
        for at in range(0, len(order), 32):
            batch, step = [examples[k] for k in order[at : at + 32]], step + 1
            for k, slope in enumerate(model.gradients([x for x, _ in batch], [y for _, y in batch])):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                rate = 0.01 * (1 - turn / passes) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                model.weights[k] = model.weights[k] - rate * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return model


def main_texts(pages: Iterator[str], model: Labeller) -> list[str]:
    root = Path(np.zeros(PATH_SIZE))
    found = [blocks(html, root) for html in pages]
    verdicts = model.main([vectors(page) for page in found])
    return ["\n".join(b.text for b, yes in zip(page, own, strict=True) if yes) for page, own in zip(found, verdicts, strict=True)]


def main_text(html: Column, model: Labeller | None = None) -> Column:
    """The main text of each page."""
    model = model or trained_model()

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        texts: list[str] = []
        for at in range(0, len(pages), 512):
            texts += main_texts((x or "" for x in pages.slice(at, 512).to_pylist()), model)
        return pa.array(texts, pa.string())

    return extracted(html)
