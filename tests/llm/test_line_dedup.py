import random

import pytest
from pyspark.sql import DataFrameWriter

from fareloom.llm.line_dedup import dedup_lines
from fareloom.llm.line_shingles import LineSimilarity
from fareloom.llm.queries import line_dedup, read_table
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
from tests.test_scale import get_executed_plan


def shingles(line: str) -> set[str]:
    return {line[n : n + 8] for n in range(max(len(line) - 7, 1))}


def brute_force_line_dedup(rows: list[tuple[int, str]]) -> dict[int, str]:
    lines = [
        (doc_id, line) for doc_id, text in sorted(rows) for line in text.split("\n")
    ]
    component_ids = brute_force_component_ids(
        [shingles(line) for _, line in lines], make_similarity_predicate(80)
    )
    retained_lines = {doc_id: [] for doc_id, _ in rows}
    for n, (doc_id, line) in enumerate(lines):
        if component_ids[n] == n or not line.strip():
            retained_lines[doc_id].append(line)
    return {
        doc_id: "\n".join(doc_lines) for doc_id, doc_lines in retained_lines.items()
    }


def test_sample_matches_brute_force(spark):
    folder = get_sample_folder("sf0.001")
    rows = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    assert dict(
        line_dedup(spark, folder).select("doc_id", "text").collect()
    ) == brute_force_line_dedup(rows)


def test_edit_chains_repetitive_and_non_latin_lines_match_brute_force(
    spark, many_partitions
):
    rng = random.Random(2)
    edit_chain = [generate_random_text(rng, 80)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    cjk_line = generate_random_text(rng, 60, "的一是不了人我在有他😀").replace(" ", "")
    lines = [
        *edit_chain,
        *(apply_random_edits(rng, edit_chain[0], 40) for _ in range(5)),
        *("=" * n for n in (9, 80, 5000)),
        *("ha " * 400, "ha " * 90, "ho " * 400),
        *(cjk_line, cjk_line[:100] + "x" + cjk_line[100:]),
        *("short", "short", "Short", "", "", " \t"),
    ]
    rng.shuffle(lines)
    rows = [(50 - n, "\n".join(lines[n::9])) for n in range(9)]
    result = dedup_lines(documents(spark, rows)).select("doc_id", "text")
    assert dict(result.collect()) == brute_force_line_dedup(rows)


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = random.Random(3)
    above, below = [], []
    while len(above) < 600:
        line = generate_random_text(rng, rng.choice([15, 40, 150]))
        pair = (line, apply_random_edits(rng, line, 1 + len(line) // 85))
        if not make_similarity_predicate(83)(*map(shingles, pair)):
            (
                above if make_similarity_predicate(80)(*map(shingles, pair)) else below
            ).append("\n".join(pair))
    result = dedup_lines(documents(spark, enumerate(above + below)))
    removed_counts = dict(result.select("doc_id", "n_lines_removed").collect())
    assert sum(removed_counts[n] for n in range(len(above))) >= 0.985 * len(above)
    assert not any(removed_counts[n] for n in range(len(above), len(removed_counts)))


def test_high_recall_at_threshold_for_short_and_long_lines(spark):
    rng = random.Random(5)
    shingle_counts = (5, 10, 15, 50, 60, 65)
    num_pairs = 600
    rows = []
    for count in shingle_counts:
        for _ in range(num_pairs):
            line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count + 7))
            rows.append((len(rows), f"{line}\n{line[: -count // 5]}"))
    result = dedup_lines(documents(spark, rows)).select("doc_id", "n_lines_removed")
    removed_counts = [row.n_lines_removed for row in sorted(result.collect())]
    for start in range(0, len(rows), num_pairs):
        assert removed_counts[start : start + num_pairs].count(1) >= 0.99 * num_pairs


def test_edge_case_rows(spark):
    long_line = generate_random_text(random.Random(4), 100_000)
    rows = [
        (None, "shared line\nonly here"),
        (1, None),
        (2, ""),
        *[(3, "shared line\n\nshared line")] * 2,
        (4, "one of two"),
        (4, "the other"),
        (5, long_line),
        (6, f"{long_line} end\ntail"),
    ]
    result = dedup_lines(with_conflicting_columns(documents(spark, rows))).collect()
    assert bag((r.doc_id, r.text, r.n_lines, r.n_lines_removed) for r in result) == bag(
        [
            (None, "only here", 2, 1),
            (1, None, 0, 0),
            (2, "", 0, 0),
            *[(3, "shared line\n", 3, 1)] * 2,
            (4, "one of two", 1, 0),
            (4, "the other", 1, 0),
            (5, long_line, 1, 0),
            (6, "tail", 2, 1),
        ]
    )
    assert_columns_preserved(result)


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError):
        LineSimilarity(percent=0)


def test_plans_contain_no_python_udfs(spark, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df).toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    rng = random.Random(6)
    line = generate_random_text(rng, 80)
    rows = [(n, apply_random_edits(rng, line, n)) for n in range(12)]
    plans.append(get_executed_plan(dedup_lines(documents(spark, rows))).toString())
    assert any("sketch" in plan for plan in plans)
    assert not any("Python" in plan or "InArrow" in plan for plan in plans)
