import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm.mixing import MixConfig, mix_sources, allocate_targets, split_quotas
from fareloom.llm.queries import read_table, source_mix
from tests.llm.support import (
    assert_columns_preserved,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import bag, make_df, get_sample_folder

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Allocate 1.5x the total words by weight, redistributing any excess over 2x a source's size."""
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes) - sum(2 * sizes[n] for n in capped)
        uncapped_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        targets = [
            2 * sizes[n] if n in capped else remaining_budget * w / uncapped_weight
            for n, w in enumerate(weights)
        ]
        if not (
            over_cap := {n for n, target in enumerate(targets) if target > 2 * sizes[n]}
        ):
            return targets
        capped |= over_cap


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1, max_size=8)
)
def test_targets_match_iterative_redistribution(sources):
    sizes, weights = map(list, zip(*sources))
    targets = list(map(float, allocate_targets(sizes, weights, 1.5, 2)))
    assert targets == pytest.approx(compute_expected_targets(sizes, weights))


def test_every_sample_source_meets_its_target(spark):
    folder = get_sample_folder("sf0.01")
    docs = read_table(spark, folder, "documents").collect()
    word_counts = {row.doc_id: len(row.text.encode().split()) for row in docs}
    sizes, sampled_words = Counter(), Counter()
    for row in docs:
        sizes[row.source] += word_counts[row.doc_id]
    names = sorted(sizes)
    weights = [(3, 1, 2)[n % 3] for n in range(len(names))]
    targets = dict(
        zip(names, compute_expected_targets([sizes[name] for name in names], weights))
    )

    result = source_mix(spark, folder).collect()
    assert sorted((row.doc_id, row.size) for row in result) == sorted(
        word_counts.items()
    )
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / row.source_size
        assert (
            int(epochs) * row.size
            <= row.taken
            <= np.ceil(epochs) * row.size
            <= 2 * row.size
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_quota_split_is_exact_and_matches_global_shuffle_distribution():
    quotas = np.array([60_000, 0, 30_000, 9_999, 1])
    num_shards = 250
    _, offsets, counts = map(
        np.array, zip(*split_quotas(quotas, num_shards, 3, range(num_shards)))
    )
    assert (counts.sum(axis=0) == quotas).all() and (counts.sum(axis=1) == 400).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(400 * 0.6 * 0.4, rel=0.25)
    ((_, _, single_shard_counts),) = split_quotas(quotas, num_shards, 3, range(77, 78))
    assert (single_shard_counts == counts[77]).all()


def test_shards_match_planned_usage_and_are_interleaved_and_deterministic(
    spark, configure
):
    rng = random.Random(13)
    rows = [
        (n, generate_random_text(rng, rng.randint(5, 25)), "aab"[n % 3])
        for n in range(900)
    ]
    weights = {"a": 1, "b": 1}
    config = MixConfig(shards=4, block_words=50)
    mix = mix_sources(make_df(spark, DOCUMENTS_SCHEMA, rows), weights, config)
    samples = mix.shards().collect()

    sampled_words = Counter()
    by_shard = defaultdict(list)
    for sample in samples:
        assert sample.text.split() == rows[sample.doc_id][1].split()[: sample.taken]
        sampled_words[sample.doc_id] += sample.taken
        by_shard[sample.shard].append(sample)
    assert sampled_words == Counter(
        dict(mix.usage().select("doc_id", "taken").collect())
    )
    assert sum(sample.text != rows[sample.doc_id][1] for sample in samples) <= len(
        weights
    )
    assert len({(sample.doc_id, sample.epoch) for sample in samples}) == len(samples)
    for shard_samples in by_shard.values():
        assert [sample.position for sample in shard_samples] == list(
            range(1, len(shard_samples) + 1)
        )
        assert sum(sample.taken for sample in shard_samples) == pytest.approx(
            sampled_words.total() / 4, rel=0.1
        )
        assert (
            sum(a.source != b.source for a, b in zip(shard_samples, shard_samples[1:]))
            > len(shard_samples) / 3
        )

    configure("spark.sql.shuffle.partitions", "3")
    rerun_mix = mix_sources(
        make_df(spark, DOCUMENTS_SCHEMA, rows[::-1]).repartition(5), weights, config
    )
    assert bag(rerun_mix.shards()) == bag(samples)


def test_edge_case_rows(spark):
    rows = [
        (None, "a b", None),
        (1, None, "x"),
        (2, "", "x"),
        *[(3, "c\td e", "x")] * 2,
    ]
    rows += [
        (3, "f", "x"),
        (4, " ", "blank"),
        (5, "w " * 500_000, "long"),
        (6, "g", "unlisted"),
    ]
    weights = dict.fromkeys([None, "x", "blank", "long"], 1)
    mix = mix_sources(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        weights,
        MixConfig(scale=5),
    )
    assert bag(mix.usage().select("doc_id", "size", "taken")) == bag(
        [(None, 2, 4), (1, 0, 0), (2, 0, 0), (3, 3, 6), (3, 3, 6), (3, 1, 2), (4, 0, 0)]
        + [(5, 500_000, 1_000_000), (6, 1, 0)]
    )
    samples = mix.shards().collect()
    assert bag(sample[:3] for sample in samples) == bag(
        [rows[n] for n in (0, 3, 4, 5, 7)] * 2
    )
    assert_columns_preserved(samples, "shard", "taken")


def test_empty_input(spark):
    mix = mix_sources(make_df(spark, DOCUMENTS_SCHEMA, []), {})
    assert mix.usage().collect() == mix.shards().collect() == []


def test_rejects_too_many_sources(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "a", "x"), (2, "b", "y")])
    with pytest.raises(ValueError):
        mix_sources(docs, {}, MixConfig(max_sources=1))
