import random
import re
from itertools import combinations

import pytest

from fareloom.llm.jaccard_join import (
    ShingleSimilarity,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from fareloom.llm.queries import near_duplicate_components, read_table
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    brute_force_component_ids,
    generate_random_text,
    make_similarity_predicate,
    with_conflicting_columns,
)
from tests.support import bag, get_sample_folder


def shingles(text: str | None, length: int) -> set[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return {" ".join(words[n : n + length]) for n in starts}


def brute_force_clusters(
    rows: list[tuple[int, str]], similarity: ShingleSimilarity
) -> list[tuple]:
    rows = sorted(rows)
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    component_ids = brute_force_component_ids(
        shingle_sets, make_similarity_predicate(similarity.percent)
    )
    return [
        (row[0], len(shingle_set), rows[root][0])
        for row, shingle_set, root in zip(rows, shingle_sets, component_ids)
    ]


def test_sample_matches_brute_force(spark):
    folder = get_sample_folder("sf0.001")
    rows = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    expected = brute_force_clusters(rows, ShingleSimilarity(4, 85))
    assert sorted(near_duplicate_components(spark, folder).collect()) == expected


@pytest.mark.parametrize(
    "similarity", [ShingleSimilarity(4, 85), ShingleSimilarity(1, 50)]
)
def test_clusters_near_threshold_match_brute_force(spark, many_partitions, similarity):
    rng = random.Random(5)
    boilerplate = generate_random_text(rng, 100)
    texts = []
    for size in (1, 3, 5, 9, 20, 47, 130, 400):
        variants = [generate_random_text(rng, size)]
        for _ in range(20):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + size // 25)
                )
            )
        words = variants[0].split()
        texts += [
            *variants,
            *(" ".join(words[: size * n // 100]) for n in (50, 84, 86, 87)),
        ]
    texts += [
        f"{boilerplate} {generate_random_text(rng, rng.randint(4, 14))}"
        for _ in range(40)
    ]
    texts += ["A b\tC\r\nd E", "a B c\x0bD\x0ce", "É b c d e", "é b c d e", "a b c d e"]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = find_similarity_components(documents(spark, rows), similarity).drop("text")
    assert sorted(result.collect()) == brute_force_clusters(rows, similarity)

    pairs_df, canonical_df = find_similar_pairs(documents(spark, rows), similarity)
    shingles_by_id = {
        doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    canonical_ids = dict(canonical_df.collect())
    is_similar = make_similarity_predicate(similarity.percent)
    assert all(
        shingle_set == shingles_by_id[canonical_ids[doc_id]]
        for doc_id, shingle_set in shingles_by_id.items()
        if shingle_set
    )
    candidates = combinations(sorted(set(canonical_ids.values()), reverse=True), 2)
    assert bag(pairs_df) == bag(
        pair for pair in candidates if is_similar(*map(shingles_by_id.get, pair))
    )


def test_threshold_is_inclusive_at_every_size(spark):
    rows = []
    for scale in range(1, 40):
        for shortfall in (0, 1):
            words = [f"w{scale}-{shortfall}-{n}" for n in range(20 * scale)]
            rows += [" ".join(words), " ".join(words[: 17 * scale - shortfall])]
    result = find_similarity_components(
        documents(spark, enumerate(rows)), ShingleSimilarity(1, 85)
    )
    duplicate_ids = sorted(
        row.doc_id for row in result.collect() if row.component_id != row.doc_id
    )
    assert duplicate_ids == list(range(1, len(rows), 4))


@pytest.mark.parametrize("percent", [1, 50, 80, 85, 99, 100])
def test_compatible_set_sizes_share_a_band(percent):
    similarity = ShingleSimilarity(percent=percent)
    for larger in range(1, 300):
        for smaller in range(-(-larger * percent // 100), larger + 1):
            assert similarity.bands(larger) & similarity.bands(smaller)


def test_edge_case_rows(spark):
    long_text = generate_random_text(random.Random(6), 150_000)
    rows = [
        *[
            (None, "x y"),
            (None, "alone"),
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "X  Y"),
            (4, "X  Y"),
        ],
        *[(5, "p q"), (5, "r s"), (6, "r s"), (7, long_text), (8, f"{long_text} end")],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = find_similarity_components(docs).collect()
    assert bag((row.doc_id, row.n_shingles, row.component_id) for row in result) == bag(
        [
            *[
                (None, 1, 4),
                (None, 1, None),
                (1, 0, 1),
                (2, 0, 2),
                (3, 0, 3),
                (4, 1, 4),
                (4, 1, 4),
            ],
            *[(5, 1, 5), (5, 1, 5), (6, 1, 5), (7, 149_996, 7), (8, 149_997, 7)],
        ]
    )
    assert_columns_preserved(result)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert bag(deduped_df.select("doc_id", "text")) == bag([*rows[1:9], rows[10]])


def test_empty_input(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []
