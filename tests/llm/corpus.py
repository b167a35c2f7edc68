"""Small synthetic test corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r",
    "one",
    "É",
    "a\x00b",
    "🙂 字   x",
    "!!! ???",
    "x" * 5000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "To", "mé", "ru", "字", "si", "Lo", "ne", "vü", "pa"]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING")


def prose(chance: random.Random, words: int) -> list[str]:
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 5)))
        for _ in range(words)
    ]


def insulting(chance: random.Random, words: int) -> list[str]:
    insults = chance.choices(
        ["grumbler", "Dullard", "nitwit", "oaf", "gr0bian"], k=2 + words // 50
    )
    return chance.sample(prose(chance, words) + insults, words + len(insults))


def apply_random_edits(
    chance: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    words = list(words)
    for pos in chance.sample(range(len(words)), num_edits):
        words[pos] = f"e{chance.randrange(10**9)}"
    return words


def make_overlapping_corpus(
    seed: int, count: int = 120
) -> list[tuple[int, str | None]]:
    """Generate texts that share passage fragments, plus duplicates, periodic texts and edge cases, with random ids."""
    rng = random.Random(seed)
    passages = [prose(rng, 90) for _ in range(6)]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(50)
            words += rng.choice(passages)[start : start + rng.randint(3, 60)]
            words += prose(rng, rng.randrange(30))
        texts.append(
            "".join(
                word + rng.choices([" ", "\n", " \t "], [30, 1, 1])[0] for word in words
            )
        )
    texts += [
        *texts[:5],
        *[texts[6]] * 20,
        *EDGE_CASE_TEXTS,
        "x" * 60,
        "la " * 36,
        "do re " * 30,
        "do re " * 17,
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(symbols: Sequence, size: int) -> list[tuple]:
    return [
        tuple(symbols[start : start + size]) for start in range(len(symbols) - size + 1)
    ]


def runs(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open ranges."""
    groups = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [(run[0][1], run[-1][1] + 1) for run in groups]


def repeated_word_positions(texts: Sequence[str | None], size: int) -> list[set[int]]:
    """Return, for each text, the word positions covered by an n-gram that occurs more than once in the corpus."""
    doc_grams = [windows(split_on_whitespace(text), size) for text in texts]
    counts = Counter(gram for grams in doc_grams for gram in grams)
    return [
        {i + j for i, gram in enumerate(grams) if counts[gram] > 1 for j in range(size)}
        for grams in doc_grams
    ]


def copied_byte_positions(
    rows: Sequence[tuple[int | None, str | None]], size: int
) -> list[set[int]]:
    """Return, for each row, the byte positions covered by an n-gram that also occurs in a row with a lower id."""
    docs = [
        (float("inf") if id_ is None else id_, windows((text or "").encode(), size))
        for id_, text in rows
    ]
    min_ids = {gram: id_ for id_, grams in sorted(docs, reverse=True) for gram in grams}
    return [
        {
            i + j
            for i, gram in enumerate(grams)
            if min_ids[gram] < id_
            for j in range(size)
        }
        for id_, grams in docs
    ]


def shingle_set(text: str | None) -> set[tuple]:
    words = split_on_whitespace((text or "").translate(_LOWER))
    return set(windows(words, min(5, len(words)))) if words else set()


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {id_: {id_} for id_ in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {id_: min(component) for id_, component in components.items()}


def near_duplicate_rows(rows: Sequence[tuple[int, str | None]]) -> list[tuple]:
    shingles = {id_: shingle_set(text) for id_, text in rows}
    edges = [
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if shingles[src]
        and 100 * len(shingles[src] & shingles[dst])
        >= 75 * len(shingles[src] | shingles[dst])
    ]
    return [
        (id_, len(shingles[id_]), root, id_ == root)
        for id_, root in reference_components(shingles, edges).items()
    ]
