"""Language identification with support for multilingual documents.

Each document is split into short *chunks*, which are assumed to be monolingual and scored by the
likelihood of their character n-grams. Expectation-maximisation estimates the language proportions,
and a language is added to the mixture only if its log-likelihood gain exceeds a penalty. See
Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents"
(2014).
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fareloom.functions.columns import exprs
from fareloom.llm.frames import TEXT_BYTES_EXPR, map_partitions, unpack_doc

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 2**_BUCKET_BITS
# Fraction of each language's probability mass spread uniformly over all n-grams, seen or not.
_SMOOTHING = 0.01
_CHUNK_CHARS = 8
# Texts that would exceed this limit use longer chunks, so memory stays bounded.
_MAX_CHUNKS = 2**16
_BATCH_CHARS = 2**14
_EM_MAX_ITERATIONS = 100
_EM_TOLERANCE = 1e-3
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_shares map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of hashed n-grams, with one column for each of the ``languages``.

    A final, uniform background column models text that fits no language, such as an unknown script.
    ``alphabet`` maps letter code points to lower case and all other code points to a space.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    alphabet: np.ndarray


def train(labelled: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model on n-gram counts from the full ``text`` of every row with a ``lang`` label.

    The model takes 1 MB per language regardless of row count. Raises ``ValueError`` if there are
    more than ``max_languages``. Languages whose texts contain no letters are omitted; duplicate
    rows are counted each time.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    alphabet = _build_alphabet()
    broadcast_alphabet = labelled.sparkSession.sparkContext.broadcast(alphabet)
    partial_counts = map_partitions(
        labelled.selectExpr("STRING(lang)", "BINARY(text)"),
        partial(_count_ngrams, broadcast_alphabet),
        "lang string, bucket array<int>, count array<long>",
    )
    totals = (
        partial_counts.selectExpr("lang", "inline(arrays_zip(bucket, count))")
        .groupBy("lang", "bucket")
        .agg(*exprs("sum(count) AS count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((_NUM_BUCKETS, len(languages) + 1), np.float32)
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[totals["bucket"].to_numpy(), lang_indices] = totals["count"].to_numpy()
    counts[:, -1] = 1
    counts *= ((1 - _SMOOTHING) / counts.sum(axis=0, dtype=np.float64)).astype(
        np.float32
    )
    return LanguageModel(
        tuple(languages), np.log(counts + _SMOOTHING / _NUM_BUCKETS), alphabet
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 6.0
) -> DataFrame:
    """Add ``lang_shares``, the dominant language ``lang_pred`` and its ``score`` to every row.

    The score is the proportion of the text in that language. Text in no known language gets its own
    share under ``und``. Each additional language must improve the log-likelihood by ``penalty``
    nats plus half the log of the chunk count. Ties go to the language that sorts first.

    Predictions depend only on the text, so duplicate rows agree and nulls in other columns have no
    effect. Null texts and texts without letters get ``und`` with score 0, as do all texts if the
    model has no languages. Other columns and empty tables follow the package conventions.
    """
    predictions = _add_prediction(docs, model, penalty)
    result_cols = predictions.select("verdict.*").columns
    return unpack_doc(predictions, **{name: f"verdict.{name}" for name in result_cols})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, penalty: float = 6.0
) -> DataFrame:
    """Keep rows where ``identify_languages`` scores one known language at least ``min_score``.

    A model with no languages has no basis for rejecting rows, so all rows are kept.
    """
    if not model.languages:
        return docs
    return unpack_doc(
        _add_prediction(docs, model, penalty).where(F.col("verdict.score") >= min_score)
    )


def _add_prediction(docs: DataFrame, model: LanguageModel, penalty: float) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    prediction_type = StructType.fromDDL(_PREDICTION_SCHEMA)
    arrow_type = to_arrow_type(prediction_type)

    @F.arrow_udf(prediction_type)
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        return pa.array(
            [_predict_language(local_model, text.as_py(), penalty) for text in texts],
            arrow_type,
        )

    return docs.selectExpr("struct(*) AS doc").withColumn(
        "verdict", predict(F.expr(TEXT_BYTES_EXPR))
    )


def _build_alphabet() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    symbols = (
        ord(char.lower()[0]) if char.isalpha() else _SPACE for char in characters
    )
    return np.fromiter(symbols, np.uint32)


def _encode_text(alphabet: np.ndarray, text: bytes) -> np.ndarray:
    """Encode text as lower-case code points, one space before each word. Empty if no letters."""
    utf32_bytes = f" {text.decode(errors='replace')}".encode("utf-32-le")
    symbols = alphabet.take(np.frombuffer(utf32_bytes, np.uint32))
    keep_mask = symbols != _SPACE
    keep_mask[:-1] |= keep_mask[1:]
    return symbols[keep_mask]


def _iter_ngram_buckets(
    symbols: np.ndarray, start: int, stop: int
) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash buckets of n-grams starting in ``[start, stop)``."""
    size = min(stop, len(symbols)) - start
    padded = np.full(size + _MAX_NGRAM_LENGTH, _SPACE, np.uint32)
    unpadded = symbols[start : start + len(padded)]
    padded[: len(unpadded)] = unpadded
    hashes = np.uint32(0)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + padded[offset : offset + size]) * _HASH_MULTIPLIER
        yield (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)


def _count_ngrams(alphabet: Broadcast, rows: Iterator[tuple]) -> Iterator[tuple]:
    counts = defaultdict(partial(np.zeros, _NUM_BUCKETS, np.int64))
    for lang, text in rows:
        symbols = _encode_text(alphabet.value, text)
        for start in range(0, len(symbols), _BATCH_CHARS):
            for buckets in _iter_ngram_buckets(symbols, start, start + _BATCH_CHARS):
                np.add.at(counts[lang], buckets, 1)
    for lang, bucket_counts in counts.items():
        nonzero_buckets = bucket_counts.nonzero()[0]
        yield lang, nonzero_buckets.astype(np.int32), bucket_counts[nonzero_buckets]


def _score_chunks(model: LanguageModel, symbols: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of each chunk (columns) under each language (rows)."""
    chunk_size = max(_CHUNK_CHARS, math.ceil(len(symbols) / _MAX_CHUNKS))
    batch_size = chunk_size * math.ceil(_BATCH_CHARS / chunk_size)
    scores = []
    for start in range(0, len(symbols), batch_size):
        ngram_buckets = _iter_ngram_buckets(symbols, start, start + batch_size)
        by_position = sum(
            model.log_likelihoods.take(buckets, axis=0) for buckets in ngram_buckets
        )
        scores.append(
            np.add.reduceat(by_position, np.arange(0, len(by_position), chunk_size))
        )
    # Down-weight the scores because overlapping n-grams are not independent.
    return (
        np.ascontiguousarray(np.concatenate(scores).T, np.float64) / _MAX_NGRAM_LENGTH
    )


def _fit_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit mixture weights by expectation-maximisation and return them with their log-likelihood."""
    weights = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(_EM_MAX_ITERATIONS):
        previous = weights
        weights = (
            previous
            * (likelihoods @ (1 / (previous @ likelihoods)))
            / likelihoods.shape[1]
        )
        if abs(weights - previous).max() < _EM_TOLERANCE:
            break
    return weights, np.log(weights @ likelihoods).sum()


def _select_language_mixture(scores: np.ndarray, penalty: float) -> dict[int, float]:
    """Return mixture weights, greedily adding languages whose gain exceeds the penalty."""
    relative_scores = np.maximum(scores - scores.max(axis=0), -100)
    likelihoods = np.exp(relative_scores)
    lang_logliks = relative_scores.sum(axis=1)
    selected = [int(lang_logliks.argmax())]
    weights = [1.0]
    best_loglik = lang_logliks.max()
    min_gain = penalty + math.log(scores.shape[1]) / 2
    # Upper bounds: no mixture beats the best language per chunk, and no subset beats all languages.
    rank_scores, max_loglik = (
        _fit_mixture_weights(likelihoods)
        if -best_loglik > min_gain
        else (lang_logliks, best_loglik)
    )
    for candidate in np.argsort(-rank_scores, kind="stable").tolist():
        if max_loglik - best_loglik <= min_gain:
            break
        if candidate not in selected:
            new_weights, new_loglik = _fit_mixture_weights(
                likelihoods[[*selected, candidate]]
            )
            if new_loglik - best_loglik > min_gain:
                selected = [*selected, candidate]
                weights = new_weights.tolist()
                best_loglik = new_loglik
    return dict(sorted(zip(selected, weights, strict=True)))


def _predict_language(
    model: LanguageModel, text: bytes, penalty: float
) -> tuple[str, float, list]:
    symbols = _encode_text(model.alphabet, text)
    if len(symbols) == 0 or not model.languages:
        return UNDETERMINED, 0.0, []
    scores = _score_chunks(model, symbols)
    weights = _select_language_mixture(scores, penalty)
    labels = (*model.languages, UNDETERMINED)
    known_langs = [n for n in weights if n < len(model.languages)]
    best = (
        max(known_langs, key=weights.get)
        if known_langs
        else int(scores[:-1].sum(axis=1).argmax())
    )
    lang_shares = {labels[n]: weight for n, weight in weights.items()}
    return labels[best], min(weights.get(best, 0.0), 1.0), list(lang_shares.items())
