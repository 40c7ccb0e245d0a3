"""Language identification for potentially multilingual documents.

A text is modelled as a sequence of short segments, each drawn from one language's distribution of
byte 4-grams. Expectation-maximization estimates each document's mixture weights, and a language is
included only if it raises the likelihood by more than a penalty (following Lui et al.,
"Automatic Detection and Language Identification of Multilingual Documents", TACL 2014). A uniform
background component absorbs text that matches none of the languages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
)

from keytide.llm.arrays import (
    HASH_MULTIPLIER,
    build_list_array,
    lengths_to_offsets,
    iter_text_batches,
    sliding_int_view,
)
from keytide.llm.documents import text_or_empty

UNDETERMINED = "und"

# A model takes 512 KB per language and is broadcast, so the number of languages is bounded.
MAX_LANGUAGES = 256

_NGRAM_SIZE = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NUM_COUNT_BLOCKS = 16
_SEGMENT_SIZE = 32
_NGRAM_BATCH_SIZE = 1 << 17
_EM_ITERATIONS = 12
_LETTER_PATTERN = r"\p{L}"

# Fraction of any language's n-grams assumed to be names, keys or typos, regardless of training size.
_NOISE = 0.03

# Lowercases ASCII letters, maps all other ASCII to spaces and leaves non-ASCII bytes unchanged.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
_PADDING = b" " * (_NGRAM_SIZE - 1)

_COUNTS_SCHEMA = "lang string, block bigint, counts binary"
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probability ratios of hashed n-grams against the background distribution."""

    languages: list[str]
    log_ratios: Broadcast[np.ndarray]


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on rows with non-null ``lang`` and ``text``, including duplicates.

    Each task emits one fixed-size count table per language, so a dominant language causes no skew.
    """
    examples = labelled_docs.select(col("lang").cast("string"), "text").dropna()
    lang_rows = examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"a model can have at most {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in lang_rows)

    partial_counts = examples.mapInArrow(_count_ngrams, _COUNTS_SCHEMA).repartition(
        "lang", "block"
    )
    counts = np.zeros(
        (len(languages), _NUM_COUNT_BLOCKS, _NUM_BUCKETS // _NUM_COUNT_BLOCKS),
        np.float32,
    )
    for lang, block, totals in partial_counts.mapInArrow(
        _merge_counts, _COUNTS_SCHEMA
    ).collect():
        counts[languages.index(lang), block] = np.frombuffer(totals, np.int64)
    log_ratios = _compute_log_ratios(counts.reshape(len(languages), _NUM_BUCKETS))
    return LanguageModel(
        languages, labelled_docs.sparkSession.sparkContext.broadcast(log_ratios)
    )


def predict_language(
    model: LanguageModel, text: Column, *, max_languages: int = 3, penalty: float = 1.0
) -> Column:
    """Return a struct of ``lang_pred``, its share of the text as ``score``, and all ``languages``.

    Each mixture component, up to ``max_languages``, costs ``penalty`` times the log of the text
    length. Ties go to the language that sorts first. Text that matches no known language gets the
    closest one with a score near 0. Text that is null or has no letters is ``und`` with score 0,
    as is every text if the model was trained on no data.
    """
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )

    @arrow_udf(f"struct<{_PREDICTION_SCHEMA}>")
    def infer_mixture(texts: pa.Array) -> pa.Array:
        has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        return pa.concat_arrays(
            _predict_batch(model, batch, has_letters[rows], max_languages, penalty)
            for rows, batch in iter_text_batches(texts)
        )

    return infer_mixture(coalesce(text, lit("")))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields for every row, even if its id is null."""
    predictions = docs.select(
        "doc_id", predict_language(model, col("text")).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, *, min_share: float = 0.25
) -> DataFrame:
    """Keep rows, with or without an id, whose text is at least ``min_share`` in known languages.

    The default is low because one address or key can be half of a short but otherwise valid text.
    A model trained on no data keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(_LETTER_PATTERN))
    shares = predict_language(model, col("text"))["languages"]["share"]
    return docs.filter(aggregate(shares, lit(0.0), lambda acc, x: acc + x) >= min_share)


def _concat_padded_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Normalize texts and pad to whole segments; return the joined buffer and segment counts.

    The padding is wide enough that no n-gram contains letters from two texts.
    """
    normalized = [
        _PADDING + b" ".join(text.translate(_NORMALIZATION_TABLE).split())
        for text in texts
    ]
    segment_counts = np.array([-(-len(text) // _SEGMENT_SIZE) for text in normalized])
    padded = map(bytes.ljust, normalized, (segment_counts * _SEGMENT_SIZE).tolist())
    return b"".join([*padded, _PADDING]), segment_counts


def _iter_ngram_buckets(buffer: bytes) -> Iterator[np.ndarray]:
    """Yield each n-gram's hash bucket in bounded batches. All-space n-grams map to bucket 0."""
    ngrams = sliding_int_view(buffer, _NGRAM_SIZE)
    blank = np.frombuffer(b" " * _NGRAM_SIZE, ngrams.dtype)
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        hashes = (ngrams[start : start + _NGRAM_BATCH_SIZE] ^ blank) * HASH_MULTIPLIER
        yield (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            for _, texts in iter_text_batches(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for buckets in _iter_ngram_buckets(_concat_padded_texts(texts)[0]):
                    counts[lang.as_py()] += np.bincount(buckets, minlength=_NUM_BUCKETS)
    for lang, lang_counts in counts.items():
        for block, block_counts in enumerate(np.split(lang_counts, _NUM_COUNT_BLOCKS)):
            yield _build_counts_batch(lang, block, block_counts)


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for lang, block, counts in zip(*batch.columns):
            totals[lang.as_py(), block.as_py()] += np.frombuffer(
                counts.as_py(), np.int64
            )
    return (
        _build_counts_batch(lang, block, total)
        for (lang, block), total in totals.items()
    )


def _build_counts_batch(lang: str, block: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"lang": [lang], "block": [block], "counts": [counts.tobytes()]}
    )


def _compute_log_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute Witten-Bell smoothed log ratios: more distinct n-grams make unseen ones likelier."""
    counts[:, 0] = 0
    num_distinct = np.count_nonzero(counts, axis=1, keepdims=True) + 1
    ratios = (counts * _NUM_BUCKETS + num_distinct) / (
        counts.sum(axis=1, keepdims=True) + num_distinct
    )
    ratios = (1 - _NOISE) * ratios + _NOISE
    ratios[:, 0] = 1
    # N-grams overlap, so divide by their size to count each byte's evidence only once.
    return (np.log(ratios) / _NGRAM_SIZE).astype(np.float32)


def _score_segments(log_ratios: np.ndarray, buffer: bytes) -> np.ndarray:
    """Return log likelihoods by language (row) and segment (column), with the background last."""
    batch_scores = [
        np.stack(
            [
                table.take(buckets).reshape(-1, _SEGMENT_SIZE).sum(axis=1)
                for table in log_ratios
            ]
        )
        for buckets in _iter_ngram_buckets(buffer)
    ]
    return np.pad(np.concatenate(batch_scores, axis=1), ((0, 1), (0, 0))).astype(
        np.float64
    )


def _fit_mixtures(
    likelihoods: np.ndarray, segment_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM; return mixture weights (components x documents) and per-document log likelihoods."""
    starts = lengths_to_offsets(segment_counts)[:-1]
    weights = np.full((len(likelihoods), len(segment_counts)), 1 / len(likelihoods))
    for _ in range(_EM_ITERATIONS if len(likelihoods) > 1 else 0):
        joint = np.repeat(weights, segment_counts, axis=1) * likelihoods
        weights = (
            np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / segment_counts
        )
    marginal = (np.repeat(weights, segment_counts, axis=1) * likelihoods).sum(axis=0)
    return weights, np.add.reduceat(np.log(marginal), starts)


def _select_mixtures(
    scores: np.ndarray, segment_counts: np.ndarray, max_languages: int, penalty: float
) -> np.ndarray:
    """Return the weights of each document's best mixture, with 0 for unselected components.

    The candidates are the top k components of the full mixture, for k up to ``max_languages``.
    """
    likelihoods = np.exp(scores - scores.max(axis=0)) + 1e-30
    ranking = np.argsort(
        -_fit_mixtures(likelihoods, segment_counts)[0], axis=0, kind="stable"
    )
    best_weights = np.zeros(ranking.shape)
    best_score = np.full(len(segment_counts), -np.inf)
    for k in range(1, min(max_languages, len(scores)) + 1):
        top_k = np.repeat(ranking[:k], segment_counts, axis=1)
        top_weights, score = _fit_mixtures(
            np.take_along_axis(likelihoods, top_k, axis=0), segment_counts
        )
        score -= k * penalty * np.log(segment_counts * _SEGMENT_SIZE)
        weights = np.zeros(ranking.shape)
        np.put_along_axis(weights, ranking[:k], top_weights, axis=0)
        best_weights = np.where(score > best_score, weights, best_weights)
        best_score = np.maximum(score, best_score)
    return best_weights


def _predict_batch(
    model: LanguageModel,
    texts: list[bytes],
    has_letters: np.ndarray,
    max_languages: int,
    penalty: float,
) -> pa.StructArray:
    buffer, segment_counts = _concat_padded_texts(texts)
    scores = _score_segments(model.log_ratios.value, buffer)
    shares = (
        _select_mixtures(scores, segment_counts, max_languages, penalty)[:-1]
        * has_letters
    ).T.clip(0, 1)
    monolingual_scores = np.add.reduceat(
        scores[:-1], lengths_to_offsets(segment_counts)[:-1], axis=1
    ).T
    ranking = np.lexsort((-monolingual_scores, -shares))
    shares = np.take_along_axis(shares, ranking, axis=1)
    labels = pa.array([*model.languages, UNDETERMINED])
    is_detected = shares > 0
    fields = {
        "lang_pred": labels.take(
            np.where(has_letters, ranking[:, 0], len(model.languages))
        ),
        "score": pa.array(shares[:, 0]),
        "languages": build_list_array(
            is_detected.sum(axis=1),
            lang=labels.take(ranking[is_detected]),
            share=shares[is_detected],
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
