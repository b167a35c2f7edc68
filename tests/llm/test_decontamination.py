"""Test benchmark contamination detection against a brute-force n-gram search."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stockwright.llm.decontamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    normalized_words,
    prose,
    windows,
)
from tests.support import assert_same_rows, collect_by_key


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id BIGINT, text STRING")


def brute_force(doc_id, text, items, tolerance):
    words = normalized_words(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        size = min(13, len(normalized_words(item_text)))
        max_mismatches = min(tolerance, max(size - 3, 0) // 3)
        for item_gram in windows(normalized_words(item_text), size) if size else []:
            for start, doc_gram in enumerate(windows(words, size)):
                if (
                    sum(
                        item_word != doc_word
                        for item_word, doc_word in zip(item_gram, doc_gram)
                    )
                    <= max_mismatches
                ):
                    hits.update(range(start, start + size))
                    item_ids.add(item_id)
    sorted_ids = sorted(str(item_id) for item_id in item_ids - {None})
    return (
        doc_id,
        len(words),
        len(hits),
        sorted(hits),
        sorted_ids,
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.mark.parametrize("tolerance", [0, 2])
def test_matches_brute_force(spark, as_if_large, tolerance):
    rng = random.Random(tolerance)
    passages = [prose(rng, size) for size in (30, 20, 13, 12, 4, 3, 2, 1)]
    items = [(i + 5, " ".join(words)) for i, words in enumerate(passages)]
    items += [items[0], (100, items[0][1]), (5, items[1][1]), (None, "no id here")]
    items += [(20, None), (21, "?!"), (22, "la " * 15)]
    texts = [*EDGE_CASE_TEXTS, "NO, id; here", "la " * 40, "la " * 12]
    for _ in range(80):
        excerpt = rng.choice(passages)[rng.randrange(2) :][: rng.randint(10, 30)]
        words = [
            *prose(rng, rng.randrange(3)),
            *excerpt,
            *prose(rng, rng.choice([1, 5, 90])),
        ]
        texts.append(
            rng.choice([" ", ", ", "-\n"]).join(
                apply_random_edits(rng, words, rng.randrange(2))
            )
        )
    rows = [*enumerate(texts), (None, items[0][1]), *[(1, items[2][1])] * 40]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items), tolerance=tolerance
    )
    assert_same_rows(
        actual.collect(), [brute_force(*row, items, tolerance) for row in rows]
    )


def test_flags_five_percent_overlap_and_scans_long_texts_fully(spark):
    item_text = " ".join(f"w{i}" for i in range(13))
    docs = documents(
        spark,
        [
            (filler_count, "x " * filler_count + item_text)
            for filler_count in (247, 248, 900_000)
        ],
    )
    rows_by_id = collect_by_key(
        find_contamination(docs, benchmark(spark, [(1, item_text)])), "doc_id"
    )
    assert {
        doc_id: (row.n_hit, row.contaminated) for doc_id, row in rows_by_id.items()
    } == {
        247: (13, True),
        248: (13, False),
        900_000: (13, False),
    }


def test_handles_empty_input_and_column_collisions(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a b")])).count()
        == 0
    )
    colliding_cols = {name: F.lit("mine") for name in ("row", "n_hit", "token", "a.b")}
    docs = documents(spark, [(1, "a b")]).withColumns(colliding_cols)
    items = benchmark(spark, []).withColumns(colliding_cols)
    assert tuple(
        find_contamination(docs, items, keep=list(colliding_cols)).first()
    ) == (*["mine"] * 3, 2, 0, [], [], False)
