"""Small made-up tables with odd rows, and plain-Python versions of what the operators compute."""

from __future__ import annotations

import re
from collections import defaultdict

WORD = re.compile("[^\x20\x09-\x0D]+")
BASE = " ".join(f"word{i}" for i in range(60))

# Invented texts: nulls, blanks, ties, repeats, near copies, odd characters and a very long one.
TEXTS = {
    1: BASE,
    2: BASE,
    3: BASE.replace("word30", "changed"),
    4: None,
    5: "",
    6: " \n\t ",
    7: "Short text",
    8: "short TEXT",
    9: "one two three four five six seven eight nine\n" * 12,
    10: "café İ* 中文 <|endoftext|> it's 12.5%\n\n  x² end \x00 ▁",
    11: " ".join(f"long{i % 7919}" for i in range(30_000)),
    12: "a" * 3000,
}


def documents(spark):
    """The texts with columns whose names the operators use themselves, and one row twice."""
    rows = [(i, text, "en", -1, "x") for i, text in TEXTS.items()]
    schema = "doc_id long, text string, lang string, n_words int, component_id string"
    return spark.createDataFrame([*rows, rows[6], (None, "no id here", "en", 0, "y")], schema)


def empty(frame):
    return frame.limit(0)


def measures(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows of eight."""
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return len(words), sum(map(len, words)), len(symbols), len(lines) - len(set(lines)), len(covered)


def components(texts):
    """The smallest id reachable by links of Jaccard similarity 0.75 over five-word shingles."""
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(upper))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for k, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[k] = min(label[i], label[k])
    return {i: (len(sets[i]), label[i]) for i in sets}
