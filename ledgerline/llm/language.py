"""Nearest-centroid language identification that rejects low-similarity predictions.

Each text is represented as an L2-normalized TF-IDF vector of character n-grams, hashed into a fixed number
of dimensions. Spherical k-means fits several centroids per language, since a single mean would poorly
represent a language with multiple scripts or styles. Model size depends only on the number of languages.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    floor,
    lit,
    log2,
    median,
    sqrt,
    xxhash64,
)

from ledgerline.llm.hashing import find_equal_runs
from ledgerline.llm.rows import named, text_bytes, with_struct_fields
from ledgerline.llm.tasks import apply_batched_udf, slice_batches, cache_per_worker

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_ITERATIONS = 20


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language identification model.

    Each language's ``centroids`` are fitted on at most ``sample_per_language`` distinct texts. IDF weights
    and rejection thresholds use all labelled texts. A text is rejected if its cosine similarity is below
    ``least_share`` times the median for its language and length. ``most_languages`` caps the size of the
    broadcast model, which takes ``4 * centroids * 2 ** feature_bits`` bytes per language.
    """

    centroids: int = 4
    sample_per_language: int = 2000
    least_share: float = 0.5
    feature_bits: int = 15
    most_languages: int = 256


class _NgramCounter:
    """Counts hashed character 1- to 3-grams in lowercased text, treating non-letters as separators."""

    def __init__(self, bits: int):
        self._bits = bits

    @cached_property
    def _letters(self) -> np.ndarray:
        code_points = np.arange(0x110000, dtype=np.uint32)
        return code_points * np.char.isalpha(code_points.view("U1"))

    def counts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's sorted feature indices and their counts."""
        padded = f" {text.decode(errors='replace').lower()} "
        letters = self._letters.take(
            np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        )
        ngrams = [letters * _HASH_MULTIPLIER]
        for length in range(1, _MAX_NGRAM_LENGTH):
            prefixes = ngrams[-1][:-1]
            # Separator-only n-grams hash to 0, but a leading separator must still change the hash.
            ngrams.append(
                ((prefixes ^ (prefixes >> 15)) + letters[length:] * (2 * length + 1))
                * _HASH_MULTIPLIER
            )
        hashes = np.concatenate(ngrams)
        features = np.sort(hashes[hashes != 0] >> (32 - self._bits))
        starts, ends = find_equal_runs(features)
        return features[starts].astype(np.int64), ends - starts


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, centroids (one per column), their language labels, and rejection thresholds.

    ``limits`` maps each language to interpolation points for the minimum cosine similarity as a function
    of the square root of a text's distinct feature count, to which similarity is roughly proportional.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...] = ()
    limits: Mapping[str, tuple[list[float], list[float]]] = field(default_factory=dict)


class _Classifier:
    def __init__(self, model: LanguageModel):
        self._model = model
        self._grams = _NgramCounter(len(model.idf).bit_length() - 1)

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        features, counts = self._grams.counts(text)
        weights = (1 + np.log(counts, dtype=np.float32)) * self._model.idf[features]
        return features, weights / (np.sqrt(weights @ weights) or 1)

    def classify(self, text: bytes) -> tuple[str, float, bool, int]:
        features, weights = self.vector(text)
        if not len(features) or not self._model.languages:
            return UNDETERMINED, 0.0, not len(features), len(features)
        scores = weights @ self._model.centroids.take(features, axis=0)
        nearest = scores.argmax()
        language = self._model.languages[nearest]
        score = min(float(scores[nearest]), 1.0)
        thresholds = self._model.limits.get(language)
        is_rejected = thresholds is not None and score < np.interp(
            len(features) ** 0.5, *thresholds
        )
        return language, score, bool(is_rejected), len(features)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``rejected`` and ``n_features``, using only the text column.

    ``score`` is the cosine similarity to the nearest centroid; ties go to the language that sorts first.
    Rejected texts still get their nearest language. Texts that are null or have no letters are labelled
    ``und``, score 0 and are rejected. A model with no languages predicts ``und`` for every text and
    rejects only those without letters.
    """
    classifier = cache_per_worker(documents.sparkSession, partial(_Classifier, model))
    schema = "lang_pred string, score double, rejected boolean, n_features int"
    return with_struct_fields(
        documents,
        apply_batched_udf(
            lambda data: classifier().classify(data), schema, text_bytes(text)
        ),
    )


def fit_languages(
    examples: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled texts, ignoring rows with a null label or no letters."""
    labelled = examples.filter(named(label).isNotNull()).select(
        named(label).cast("string").alias("lang"), text_bytes(text).alias("text")
    )
    distinct_count = approx_count_distinct(xxhash64("text"))
    text_counts = dict(
        labelled.groupBy("lang")
        .agg(distinct_count)
        .limit(settings.most_languages + 1)
        .collect()
    )
    if len(text_counts) > settings.most_languages:
        raise ValueError(
            f"{label} has more than {settings.most_languages} values; raise most_languages"
        )

    idf = _compute_idf(labelled, settings.feature_bits)
    model = LanguageModel(idf, np.zeros((len(idf), 0), np.float32))
    if not text_counts:
        return model
    model = _fit_centroids(
        model,
        _sample_per_language(labelled, text_counts, settings.sample_per_language),
        settings.centroids,
    )
    return replace(
        model, limits=_fit_rejection_thresholds(labelled, model, settings.least_share)
    )


def _compute_idf(labelled: DataFrame, bits: int) -> np.ndarray:
    """Compute smoothed IDF from per-partition document frequencies. An extra slot holds the document count."""
    ngram_counter = cache_per_worker(
        labelled.sparkSession, partial(_NgramCounter, bits)
    )
    dimensions = 1 << bits

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(dimensions + 1, np.int64)
        for batch in slice_batches(batches):
            for text in batch["text"].to_pylist():
                features, _ = ngram_counter().counts(text)
                doc_freq[features] += 1
                doc_freq[dimensions] += len(features) > 0
        nonzero = np.flatnonzero(doc_freq)
        yield pa.record_batch([nonzero, doc_freq[nonzero]], ["feature", "texts"])

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    merged_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    totals = np.zeros(dimensions + 1)
    totals[merged_counts["feature"].to_numpy()] = merged_counts["texts"].to_numpy()
    return (1 + np.log((1 + totals[dimensions]) / (1 + totals[:dimensions]))).astype(
        np.float32
    )


def _sample_per_language(
    labelled: DataFrame, text_counts: Mapping[str, int], max_samples: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, prefiltering to keep the shuffle small."""
    fractions = (
        lit(item)
        for language, count in text_counts.items()
        for item in (language, 1.25 * max_samples / max(count, 1))
    )
    uniform_hash: Column = xxhash64("text", lit(1)) / 2.0**64 + 0.5
    candidates = labelled.withColumn("draw", uniform_hash).filter(
        col("draw") <= create_map(*fractions)[col("lang")]
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= max_samples)
    )


def _fit_centroids(
    model: LanguageModel, sample: DataFrame, n_centroids: int
) -> LanguageModel:
    classifier = cache_per_worker(sample.sparkSession, partial(_Classifier, model))
    dimensions = len(model.idf)

    def cluster_texts(texts: pa.Table) -> pa.Table:
        vectors = (
            classifier().vector(text.as_py()) for text in texts.sort_by("place")["text"]
        )
        centroids = spherical_kmeans(
            [vector for vector in vectors if len(vector[0])], dimensions, n_centroids
        )
        weights = pa.array([centroids.ravel()], pa.list_(pa.float32()))
        return pa.table({"lang": texts["lang"][:1], "weights": weights})

    centroid_table = (
        sample.groupBy("lang")
        .applyInArrow(cluster_texts, "lang string, weights array<float>")
        .toArrow()
    )
    centroid_table = centroid_table.sort_by("lang")
    blocks = [
        weights.values.to_numpy().reshape(-1, dimensions)
        for weights in centroid_table["weights"]
    ]
    languages = tuple(
        language
        for language, block in zip(centroid_table["lang"].to_pylist(), blocks)
        for _ in block
    )
    centroids = np.hstack([model.centroids, *(block.T for block in blocks)])
    return replace(
        model, centroids=np.ascontiguousarray(centroids), languages=languages
    )


def spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], dimensions: int, n_centroids: int
) -> np.ndarray:
    """Fit up to ``n_centroids`` unit-norm centroids to sparse unit vectors, seeded with the first vectors."""
    if not vectors:
        return np.zeros((0, dimensions), np.float32)
    assignments = np.arange(min(n_centroids, len(vectors)))
    for _ in range(_MAX_ITERATIONS):
        sums = np.zeros((n_centroids, dimensions), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        previous = assignments
        assignments = [
            (centroids[:, features] @ weights).argmax() for features, weights in vectors
        ]
        if np.array_equal(previous, assignments):
            break
    return centroids


def _fit_rejection_thresholds(
    labelled: DataFrame, model: LanguageModel, fraction: float
) -> dict[str, tuple[list, list]]:
    """Return ``fraction`` of the median score of correct predictions, per language and log2 feature-count bucket."""
    correct = identify_languages(labelled, model).filter(
        col("lang_pred") == col("lang")
    )
    buckets = correct.filter(col("n_features") > 0).groupBy(
        "lang", floor(log2("n_features")).alias("band")
    )
    medians = buckets.agg(
        median(F.round(sqrt("n_features"), 1)), median(F.round("score", 3))
    )
    thresholds = {}
    for language, _, sqrt_count, median_score in sorted(medians.collect()):
        sqrt_counts, min_scores = thresholds.setdefault(language, ([0.0], [0.0]))
        sqrt_counts.append(sqrt_count)
        min_scores.append(fraction * median_score)
    return thresholds
