import random

import pytest

import corpus_pipeline
from fareloom.llm.frames import stored
from fareloom.llm.queries import read_table
from tests.llm.support import (
    assert_columns_preserved,
    apply_random_edits,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import bag, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture
def item(spark, tmp_path):
    text = generate_random_text(random.Random(19), 30)
    benchmark_df = make_df(spark, "item_id long, text string", [(1, text)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return text


def test_each_stage_removes_only_expected_rows(spark, tmp_path, item):
    rng = random.Random(20)
    clean_rows = [
        (n, generate_random_text(rng, 200), "xx", f"s{n % 3}") for n in range(30)
    ]
    clean_rows += [
        (None, generate_random_text(rng, 50), None, None),
        (30, generate_random_text(rng, 100_000), "xx", "s0"),
    ]
    bad_rows_by_stage = {
        "language_id": [
            (40, None, "xx", "s0"),
            (41, "", "xx", "s0"),
            (42, "12 34", "xx", "s0"),
        ],
        "exact_dedup": [(43, clean_rows[0][1], "xx", "s1"), clean_rows[1]],
        "jaccard_join": [
            (44, apply_random_edits(rng, clean_rows[2][1], 2), "xx", "s1")
        ],
        "decontamination": [
            (45, f"{generate_random_text(rng, 90)} {item[:120]}", "xx", "s2")
        ],
    }
    expected = bag(
        clean_rows + [row for rows in bad_rows_by_stage.values() for row in rows]
    )
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, expected.elements())
    )
    input_dtypes = docs.dtypes

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = stored(stage(spark, docs, str(tmp_path)))
        expected -= bag(bad_rows_by_stage[name])
        assert docs.dtypes == input_dtypes
        assert bag(row[:4] for row in docs.collect()) == expected

    samples = mix_stage(spark, docs, str(tmp_path)).collect()
    total_words = sum(len(text.split()) for _, text, _, _ in clean_rows)
    assert sum(len(sample.text.split()) for sample in samples) == pytest.approx(
        1.5 * total_words, abs=2
    )
    assert_columns_preserved(samples, "shard", "taken")


def test_empty_input_produces_no_shards(spark, tmp_path, item):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns[:4] == read_table(spark, str(tmp_path), "documents").columns
    assert result.collect() == []
