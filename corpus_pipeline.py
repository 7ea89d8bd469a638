"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes a SparkSession, the previous stage's output, and the table directory. The first
four stages filter rows without modifying them; the last returns the training mix. Edge cases such
as nulls, duplicate rows and empty input are handled as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession

from fareloom.llm import language_id
from fareloom.llm.decontamination import drop_contaminated
from fareloom.llm.exact_dedup import drop_exact_duplicates
from fareloom.llm.frames import stored
from fareloom.llm.jaccard_join import ShingleSimilarity, drop_near_duplicates
from fareloom.llm.queries import read_table, build_standard_mix


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier and keep documents at least half in one labelled language.

    Drops null and empty texts and texts with no letters. Keeps all documents if none is labelled.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train(docs), min_score=0.5
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs, ShingleSimilarity(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the standard mix, excluding texts with no words."""
    return build_standard_mix(docs).shards()


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
