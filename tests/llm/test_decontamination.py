import random
import re

import pytest

from fareloom.llm import decontamination
from fareloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import bag, make_df

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(
    text: str, items: list[tuple], window: int
) -> tuple[int, set[int], list[int]]:
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(window, len(item_words))
        ngrams = [
            item_words[n : n + ngram_size]
            for n in range(len(item_words) - ngram_size + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return len(words), matched_positions, sorted(matched_item_ids)


@pytest.mark.parametrize(("window", "filter_words"), [(10, 2**22), (10, 1), (3, 2**22)])
def test_matches_brute_force_even_with_saturated_filter(
    spark, monkeypatch, window, filter_words
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_WORDS", filter_words)
    rng = random.Random(window)

    def generate_repetitive_text(num_words: int) -> str:
        return " ".join(rng.choices(["a", "B"], k=num_words))

    item_texts = [
        generate_random_text(rng, num_words)
        for num_words in (1, 2, 5, 9, 10, 11, 30, 30, 60)
    ]
    items = list(
        enumerate(
            [
                *item_texts,
                generate_repetitive_text(8),
                generate_repetitive_text(25),
                "z " * 40,
                "?!",
                "",
                None,
            ]
        )
    )
    texts = [generate_repetitive_text(300), "z " * 9, "z, " * 200]
    for words in map(str.split, item_texts):
        for length in (1, 4, 8, 9, 10, 11, 60):
            start = rng.randrange(max(len(words) - length, 0) + 1)
            leaked_text = rng.choice([" ", ", ", "_\n"]).join(
                words[start : start + length]
            )
            padding = [generate_random_text(rng, rng.randrange(12)) for _ in range(2)]
            texts.append(f"{padding[0]} {leaked_text.replace('a', 'A')}. {padding[1]}")

    docs_df = documents(spark, enumerate(texts))
    result = find_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, items), window
    ).collect()
    assert len(result) == len(texts)
    for row in result:
        matched_positions = {n for span in row.spans for n in range(*span)}
        assert (
            row.n_words,
            matched_positions,
            row.item_ids,
        ) == brute_force_contamination(row.text, items, window)
        assert row.n_hit == len(matched_positions)
        assert all(
            prev_span.stop < next_span.start
            for prev_span, next_span in zip(row.spans, row.spans[1:])
        )


def test_handles_edge_case_rows(spark):
    padding = generate_random_text(random.Random(8), 300_000)
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, "x y"), (1, "x y"), (1, "u v"), (2, "x y"), (None, "w")],
    )
    rows = [
        (None, "x y"),
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, "u v z"),
        (3, "u v z"),
    ]
    rows += [(4, "w"), (4, "z"), (5, f"{padding} x y")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result = find_contamination(docs_df, items_df).collect()
    assert bag(
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids) for row in result
    ) == bag(
        [
            *[
                (None, 2, 2, 1, 2),
                (None, 1, 0),
                (1, 0, 0),
                (2, 0, 0),
                (3, 3, 2, 1),
                (3, 3, 2, 1),
            ],
            *[(4, 1, 1), (4, 1, 0), (5, 300_002, 2, 1, 2)],
        ]
    )
    assert_columns_preserved(result, "n_words", "spans")
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert bag(clean_df.select("doc_id", "text")) == bag(rows[n] for n in (1, 2, 3, 7))


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "x y")])
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, "x")])
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert find_contamination(docs_df, items_df.limit(0)).collect() == [
        (1, "x y", 2, 0, [], [])
    ]
