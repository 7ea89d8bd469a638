import re

from pyspark.sql import functions as F

from fareloom.llm import licenses
from fareloom.llm.license_templates import TEMPLATES
from tests.support import bag, make_df


def test_prefilter_skips_plain_prose_without_false_negatives(spark, monkeypatch):
    could_match = licenses._screen(TEMPLATES, 0.7)
    prose = licenses._extract_words(F.lit("so we use no other source of water"))
    assert not spark.range(1).select(could_match(prose)).first()[0]

    tokenized_texts = (
        text.split() for _, text in licenses._list_license_texts(TEMPLATES)
    )
    prefixes = {
        " ".join(words[: len(words) * n // 8])
        for words in tokenized_texts
        for n in range(1, 9)
    }
    files = make_df(
        spark,
        "path string, text string",
        [(f"f{n}", prefix) for n, prefix in enumerate(prefixes)],
    )
    prefiltered_result = licenses.scan_licenses(files).collect()
    assert (
        0
        < sum(row.license is not None for row in prefiltered_result)
        < len(prefiltered_result)
    )
    monkeypatch.setattr(licenses, "_screen", lambda *_: lambda words: F.lit(True))
    assert bag(prefiltered_result) == bag(licenses.scan_licenses(files))


def test_tokenizer_splits_only_on_ascii_latin_1_and_general_punctuation(spark):
    code_points = [*range(0x2100), 0xD7FF, 0xE000, 0xFFFD, 0x1F600, 0x10FFFF]
    text = (
        " ".join(f"a{chr(code_point)}я.2" for code_point in code_points)
        + " "
        + "aя" * 20_000
    )
    word_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\xBF\u2000-\u206F]+(?:\.[0-9]+)?"
    assert spark.range(1).select(licenses._extract_words(F.lit(text))).first()[
        0
    ] == re.findall(word_pattern, text)
