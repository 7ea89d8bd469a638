"""Predefined jobs that apply the corpus operators to the tables in a folder."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import cycle, groupby, islice
from operator import itemgetter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fareloom.llm import chat, language_id
from fareloom.llm.chat_template import INSTRUCTION_TAGS, ChatTemplate
from fareloom.llm.decontamination import find_contamination
from fareloom.llm.exact_dedup import mark_exact_copies
from fareloom.llm.frames import map_partitions, stored
from fareloom.llm.jaccard_join import ShingleSimilarity, find_similarity_components
from fareloom.llm.line_dedup import dedup_lines
from fareloom.llm.mixing import MixPlan, MixConfig, Source, mix_sources
from fareloom.llm.suffix_dedup import remove_duplicate_substrings
from fareloom.llm.warc import read_archives, write_archives
from fareloom.operators.joins import skew_join
from fareloom.scratch import new_scratch_folder

_IS_HELD_OUT = "crc32(STRING(doc_id)) % 4 <=> 2"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_reference_sql(job_name: str) -> str:
    """Read a job's DuckDB reference query. Only jobs expressible in SQL have one."""
    return Path(__file__).with_name(f"{job_name}.sql").read_text(encoding="utf-8")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines from the corpus, keeping the first occurrence."""
    return dedup_lines(_read_texts(spark, folder))


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus word count, with source weights cycling through 3, 1, 2."""

    def cycle_weights(sources: list[Source]) -> list[int]:
        return list(islice(cycle((3, 1, 2)), len(sources)))

    return mix_sources(docs, cycle_weights, MixConfig(scale=1.5, max_repeats=2))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document adds to the standard mix, with its source's target."""
    usage = build_standard_mix(read_table(spark, folder, "documents")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "n_draws"
    )


def chat_round_trip(
    conversations: DataFrame, template: ChatTemplate = INSTRUCTION_TAGS
) -> DataFrame:
    """Render and re-parse each conversation, then hash its turns and the text used for the loss.

    ``fault`` is the first error, as reported by ``chat.validate_conversations``, or null if valid.
    """
    parts = chat.parse_rendered(
        chat.render_conversations(chat.format_turns(conversations, template)), template
    )
    turns_expr = "array_join(transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')), '')"
    content_exprs = (
        "size(turns)",
        "length(text)",
        turns_expr,
        "learned",
        "fault",
        "last_role",
    )
    sorted_parts = (
        parts.selectExpr("conv_id", "part", *content_exprs)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_partitions(
        sorted_parts,
        partial(_digest_conversations, final=template.final),
        f"""conv_id {sorted_parts.dtypes[0][1]}, n_turns long, turns_sha256 string, loss_chars long,
        loss_sha256 string, formatted_chars long, fault string""",
    )


def _digest_conversations(
    parts: Iterator[tuple], final: tuple[str, ...]
) -> Iterator[tuple]:
    """Hash each conversation, streaming its parts in order because hashing is sequential."""
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        turn_cnt = loss_chars = formatted_chars = 0
        error = None
        for (
            _,
            _,
            part_turns,
            part_chars,
            turns_text,
            loss_text,
            part_error,
            last_role,
        ) in conv_parts:
            turns_hash.update(turns_text.encode())
            loss_hash.update(loss_text.encode())
            turn_cnt += part_turns
            loss_chars += len(loss_text)
            formatted_chars += part_chars
            error = error or part_error
        if not error and last_role not in final:
            error = "unfinished"
        digests = (turn_cnt, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest())
        yield conv_id, *digests, formatted_chars, error


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings and summarise the removed and retained bytes per document."""
    return remove_duplicate_substrings(
        _read_texts(spark, folder), min_bytes=100
    ).selectExpr(
        "doc_id",
        "BIGINT(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (sum, span) -> sum + span.stop - span.start) AS n_removed",
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents at 85% Jaccard similarity on 4-word shingles."""
    similarity = ShingleSimilarity(shingle_words=4, percent=85)
    return find_similarity_components(_read_texts(spark, folder), similarity).drop(
        "text"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    docs = _read_texts(spark, folder).selectExpr(
        "*", "sha2(nvl(text, ''), 256) AS text_sha256"
    )
    marked = mark_exact_copies(docs, keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ',')"
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(
        _read_texts(spark, folder), benchmark, window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.filter(f"NOT ({_IS_HELD_OUT})"))
    return language_id.identify_languages(docs, model).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "size(lang_shares) AS n_langs",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC and read them back, resolving revisits to their original payloads."""
    archive_dir = new_scratch_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_dir)
    records = stored(
        read_archives(spark, archive_dir).selectExpr(
            "BIGINT(fields['page-id']) AS page_id",
            "record_type",
            "nvl(fields['warc-refers-to'], fields['warc-record-id']) AS holder",
            "BIGINT(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
        )
    )
    payloads = records.filter("record_type = 'response'").selectExpr(
        "holder", "page_id AS holder_id", "payload_bytes", "payload_digest"
    )
    pages = records.select("page_id", "record_type", "holder")
    return skew_join(pages, payloads.distinct(), ["holder"]).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', holder_id, NULL) AS refers_to",
    )
