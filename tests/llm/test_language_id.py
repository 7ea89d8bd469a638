import random
import zlib

import pytest

from fareloom.llm.language_id import identify_languages, filter_by_language_score, train
from fareloom.llm.queries import document_languages, read_table
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import bag, make_df, get_sample_folder

LABELLED_SCHEMA = "text string, lang string"
# Three synthetic languages that share most of their letters.
SYLLABLES = {
    "ka": "ka ti mo nu ra si".split(),
    "or": "or unt esk ilm ast rn".split(),
    "yé": "yé oua lai eu mé nie".split(),
}


def generate_language_text(rng: random.Random, lang: str, num_chars: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_chars)
    )
    return " ".join(words)[:num_chars]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [
        (generate_language_text(rng, lang, 3000), lang)
        for lang in SYLLABLES
        for _ in range(5)
    ]
    edge_case_rows = [(None, "ka"), ("zzz", None), ("12 !?", "digits"), ("", "empty")]
    return train(make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows))


def test_held_out_accuracy_on_sample(spark):
    folder = get_sample_folder("sf0.01")
    labels = dict(
        read_table(spark, folder, "documents").select("doc_id", "lang").collect()
    )
    result = document_languages(spark, folder).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    eval_rows = [row for row in result if row.held_out and row.lang_pred != "und"]
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in eval_rows)
        >= 0.98 * len(eval_rows)
        > 200
    )


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, "text", "leak" if zlib.crc32(b"%d" % n) % 4 == 2 else "fair")
        for n in range(20)
    ]
    docs = make_df(
        spark,
        f"doc_id long, {LABELLED_SCHEMA}",
        [(n, lang * 9, lang) for n, _, lang in rows],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"fair"}


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    rng = random.Random(10)
    mixtures = [{"ka": 1.0}, {"or": 0.7, "yé": 0.3}, {"ka": 0.1, "or": 0.3, "yé": 0.6}]
    texts = (
        " ".join(
            generate_language_text(rng, lang, int(share * 4000))
            for lang, share in mixture.items()
        )
        for mixture in mixtures
    )
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        expected = mixtures[row.doc_id]
        assert row.lang_shares == pytest.approx(expected, abs=0.02)
        assert row.lang_pred == max(expected, key=expected.get)
        assert row.score == pytest.approx(row.lang_shares[row.lang_pred])


def test_penalty_controls_short_passage_detection(spark, model):
    rng = random.Random(11)
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_language_text(rng, 'ka', 2000)} {generate_language_text(rng, 'yé', 30)}",
            )
        ],
    )
    assert set(identify_languages(docs, model).first().lang_shares) == {"ka", "yé"}
    assert identify_languages(docs, model, penalty=1000).first().lang_shares == {
        "ka": 1.0
    }


def test_edge_case_rows(spark, model):
    rng = random.Random(12)
    # The dominant language only starts after the first 600,000 characters.
    long_text = (
        generate_language_text(rng, "ka", 6000) * 100
        + generate_language_text(rng, "or", 9000) * 100
    )
    rows = [
        (None, "KATI MONU"),
        (1, None),
        (2, ""),
        (3, "12 + ½ …"),
        (4, "oua"),
        (4, "oua"),
    ]
    rows += [(5, long_text), (6, "совсем другое письмо без знакомых букв")]
    docs = with_conflicting_columns(documents(spark, rows))
    result = identify_languages(docs, model).collect()
    assert model.languages == ("ka", "or", "yé")
    assert bag(
        (r.doc_id, r.lang_pred, round(r.score, 2)) for r in result if r.doc_id != 6
    ) == bag(
        [
            (None, "ka", 1),
            *[(n, "und", 0) for n in (1, 2, 3)],
            *[(4, "yé", 1)] * 2,
            (5, "or", 0.6),
        ]
    )
    (unseen_script_row,) = (row for row in result if row.doc_id == 6)
    assert (
        unseen_script_row.lang_pred in model.languages
        and unseen_script_row.lang_shares == {"und": 1.0}
    )
    assert_columns_preserved(result, "score")

    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert bag(filtered_df.select("doc_id")) == bag([(None,), (4,), (4,), (5,)])


def test_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = train(make_df(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, [(1, "kati")])
    assert identify_languages(docs, empty_model).collect() == [
        (1, "kati", "und", 0.0, {})
    ]
    assert filter_by_language_score(docs, empty_model).count() == 1


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError):
        train(
            make_df(spark, LABELLED_SCHEMA, [("a", "x"), ("b", "y")]), max_languages=1
        )
