"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Each
language is clustered into a few centroids to cover different scripts or registers. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if that
similarity is far below the baseline for texts of the same language and size.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import batched
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    floor,
    lit,
    map_from_arrays,
    xxhash64,
)

from musterkit.functions.columns import to_column
from musterkit.llm.texts import (
    slice_batches,
    arrays_to_lists,
    sliced_udf,
    sanitize_text,
)
from musterkit.operators.frames import collect_bounded
from musterkit.session import changed_setting
from musterkit.storage import Scratch, materialize

UNDETERMINED = "und"
N_FEATURES = 2**16

# Fibonacci hashing constant: 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Texts are bucketed by the bit length of their distinct n-gram count (the size_class column).
N_SIZE_BUCKETS = N_FEATURES.bit_length() + 1

# A size bucket's baseline similarity is this quantile, provided the bucket has enough texts.
BASELINE_QUANTILE = 0.05
MIN_TEXTS_PER_BUCKET = 20
COSINE_STEPS = 100

KMEANS_ITERATIONS = 8

SPACE = np.uint32(ord(" "))

# Matches an identifier from its first digit; starting at letters would attempt every word.
IDENTIFIER_SUFFIX_PATTERN = re.compile("[0-9][a-z0-9]*")

PREDICTION_DDL = "lang string, score double, rejected boolean"
PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for language identification.

    Centroids are fitted on at most ``max_sample_rows`` labelled texts, split evenly across
    languages; document frequencies and rejection thresholds use all labelled texts. A text is
    rejected if its cosine similarity is at most ``rejection_share`` times the baseline. More than
    ``max_languages`` labels raise an error, which bounds the model size (256 KB per centroid).
    """

    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    n_centroids: int = 4
    max_sample_rows: int = 12_000
    rejection_share: float = 0.5
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted language identification model.

    ``centroids`` and ``least_cosines`` (the rejection thresholds) have one column per entry of
    ``languages``. ``identified`` holds the predictions for the labelled rows if `fit_languages` was
    called with ``id_col``.
    """

    ngram_sizes: tuple[int, ...]
    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    least_cosines: np.ndarray
    identified: DataFrame | None = None

    def nearest(self, text: str) -> tuple[int, float, int]:
        """Return the nearest centroid index (or -1), cosine similarity and text size bucket."""
        features, values = tf_idf(text, self.ngram_sizes, self.idf)
        size_class = len(features).bit_length()
        if not size_class or not len(self.languages):
            return -1, 0.0, size_class
        cosines = values @ self.centroids.take(features, axis=0)
        return int(cosines.argmax()), min(float(cosines.max()), 1.0), size_class

    def identify(self, text: str) -> dict:
        return self.verdict(*self.nearest(text))

    def verdict(self, centroid: int, cosine: float, size_class: int) -> dict:
        if centroid < 0:
            return {"lang": UNDETERMINED, "score": 0.0, "rejected": size_class == 0}
        rejected = bool(cosine <= self.least_cosines[size_class, centroid])
        return {"lang": self.languages[centroid], "score": cosine, "rejected": rejected}


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    settings: LanguageSettings = LanguageSettings(),
    id_col: str | None = None,
) -> LanguageProfiles:
    """Fit language profiles on the labelled rows.

    Rows with a null label and texts without letters provide no training signal. Duplicate texts
    count once towards centroids and rejection thresholds. Some label noise is tolerated: a centroid
    whose assigned texts are mostly in another language is pruned. Without usable training data,
    the model has no languages.

    Fitting scores every labelled text. If ``id_col`` is set, the scores are persisted with
    `materialize`, and the result's ``identified`` has one row per labelled row: the ID (even if
    null or duplicated) and the ``language`` that `identify_languages` would return.
    """
    id_cols = [to_column(id_col).alias("id")] if id_col else []
    labelled_df = docs.select(
        to_column(label_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
        *id_cols,
    ).filter(col("lang").isNotNull())
    error_message = f"{label_col} has more than {settings.max_languages} languages"
    label_counts = dict(
        collect_bounded(
            labelled_df.groupBy("lang").count(), settings.max_languages, error_message
        )
    )
    idf = _compute_idf(labelled_df, sum(label_counts.values()), settings.ngram_sizes)
    with Scratch(docs.sparkSession) as scratch:
        sample_df = scratch.table(
            _sample(labelled_df.drop("id"), label_counts, settings.max_sample_rows)
        )
        profiles = _prune_centroids(_fit_centroids(sample_df, idf, settings), sample_df)
    nearest_df = _assign_nearest_centroids(labelled_df.drop("lang"), profiles)
    if not id_col:
        return _fit_rejection_thresholds(profiles, nearest_df, settings.rejection_share)

    nearest_df = materialize(nearest_df)
    with _one_file_per_task(docs.sparkSession):
        profiles = _fit_rejection_thresholds(
            profiles, nearest_df, settings.rejection_share
        )
    return replace(
        profiles,
        identified=_predict_from_nearest(nearest_df, profiles).toDF(id_col, "language"),
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add or replace the ``output`` column with a struct of ``lang``, ``score`` and ``rejected``.

    ``score`` is the cosine similarity between the full, untruncated text and the nearest centroid;
    ties go to the language that sorts first. Rejected texts still report their nearest language.
    Null texts and texts without letters get ``und`` with score 0 and are rejected. If the model has
    no languages, all other texts also get ``und`` but are not rejected. Rows are classified
    independently, and none are dropped.
    """
    return docs.withColumn(
        output, _make_language_udf(profiles)(sanitize_text(text_col))
    )


def drop_rejected(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, leaving the rest unchanged."""
    return docs.filter(
        ~_make_language_udf(profiles)(sanitize_text(text_col))["rejected"]
    )


def count_ngrams(text: str, ngram_sizes: Sequence[int]) -> SparseVector:
    """Return the distinct hashed n-grams of a text's lower-cased words, and their counts.

    Hashes and other identifiers are language-neutral, so they are ignored unless the text has no
    other words.
    """
    sorted_features = np.sort(
        np.concatenate(_hash_ngrams(text, ngram_sizes)), kind="stable"
    )
    is_boundary = np.concatenate(
        [
            [len(sorted_features) > 0],
            sorted_features[1:] != sorted_features[:-1],
            [True],
        ]
    )
    boundaries = np.flatnonzero(is_boundary)
    return sorted_features[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def tf_idf(text: str, ngram_sizes: Sequence[int], idf: np.ndarray) -> SparseVector:
    """Return a text's L2-normalised sparse TF-IDF vector, using sublinear term frequency."""
    features, counts = count_ngrams(text, ngram_sizes)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / (np.sqrt(values @ values) or 1)


def spherical_k_means(vectors: Sequence[SparseVector], k: int) -> np.ndarray:
    """Return up to ``k`` unit-length centroids as rows, seeded with the first ``k`` vectors."""
    clusters = [[vector] for vector in vectors[:k]]
    for _ in range(KMEANS_ITERATIONS):
        centroids = np.stack(
            [_unit_centroid(cluster) for cluster in clusters if cluster], axis=1
        )
        clusters = [[] for _ in range(centroids.shape[1])]
        for features, values in vectors:
            clusters[(values @ centroids.take(features, axis=0)).argmax()].append(
                (features, values)
            )
    return np.stack([_unit_centroid(cluster) for cluster in clusters if cluster])


def _strip_identifiers(text: str) -> str:
    """Replace each [a-z0-9] run containing a digit with a space, unless no letters would remain."""
    if not any(digit in text for digit in digits):
        return text
    *parts, last = IDENTIFIER_SUFFIX_PATTERN.split(text)
    stripped = " ".join([*(part.rstrip(ascii_lowercase) for part in parts), last])
    return stripped if any(map(str.isalpha, stripped)) else text


@cache
def _build_letter_table() -> np.ndarray:
    """Build a boolean lookup table marking the code points that are letters."""
    return np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("<U1")
    )


def _to_code_points(text: str) -> np.ndarray:
    """Return the code points of a text's words, separated and padded by single spaces."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    is_letter = _build_letter_table().take(code_points)
    keep_mask = np.concatenate([[is_letter.any()], is_letter[1:] | is_letter[:-1]])
    return np.where(is_letter, code_points, SPACE)[keep_mask]


def _hash_ngrams(text: str, ngram_sizes: Sequence[int]) -> list[np.ndarray]:
    """Return one array of hashed feature indices per n-gram size, including duplicates."""
    code_points = _to_code_points(_strip_identifiers(text.lower()))
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    features = []
    for size in range(1, max(ngram_sizes) + 1):
        hashes = (hashes[:-1] ^ code_points[size - 1 :]) * HASH_MULTIPLIER
        if size in ngram_sizes:
            features.append((hashes >> 16).astype(np.uint16))
    return features


def _feature_presence(text: str, ngram_sizes: Sequence[int]) -> np.ndarray:
    """Return a binary vector marking the features present in the text."""
    presence = np.zeros(N_FEATURES, np.uint8)
    for features in _hash_ngrams(text, ngram_sizes):
        presence[features.astype(np.intp)] = 1
    return presence


def _unit_centroid(vectors: Iterable[SparseVector]) -> np.ndarray:
    total = np.zeros(N_FEATURES, np.float32)
    for features, values in vectors:
        np.add.at(total, features, values)
    return total / np.linalg.norm(total)


def _make_language_udf(profiles: LanguageProfiles):
    # A DataFrame cannot be serialised into the UDF closure.
    profiles = replace(profiles, identified=None)

    def identify(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in slices:
            yield pa.array(
                [profiles.identify(text) for text in chunk.to_pylist()], PREDICTION_TYPE
            )

    return sliced_udf(identify, PREDICTION_DDL)


def _predict_from_nearest(
    nearest_df: DataFrame, profiles: LanguageProfiles
) -> DataFrame:
    """Return the ``id`` and prediction for each row produced by `_assign_nearest_centroids`."""

    def predict(centroid: pa.Array, cosine: pa.Array, size_class: pa.Array) -> pa.Array:
        columns = centroid.to_pylist(), cosine.to_pylist(), size_class.to_pylist()
        return pa.array(map(profiles.verdict, *columns), PREDICTION_TYPE)

    return nearest_df.select(
        "id", arrow_udf(predict, PREDICTION_DDL)("centroid", "cosine", "size_class")
    )


def _one_file_per_task(spark: SparkSession):
    """Stop Spark from packing small files into one partition, which one task would aggregate."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return changed_setting(
        spark, "spark.sql.files.openCostInBytes", max_partition_bytes
    )


def _assign_nearest_centroids(
    labelled_df: DataFrame, profiles: LanguageProfiles
) -> DataFrame:
    """Replace ``text`` with its hash and the fields returned by `LanguageProfiles.nearest`."""

    def find_nearest(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"centroid": pa.int32(), "cosine": pa.float64(), "size_class": pa.int32()}
        )
        for chunk in slices:
            yield pa.array(
                [profiles.nearest(text) for text in chunk.to_pylist()], result_type
            )

    nearest_col = sliced_udf(
        find_nearest, "centroid int, cosine double, size_class int"
    )(col("text"))
    assigned_df = labelled_df.withColumns(
        {"found": nearest_col, "text_hash": xxhash64("text")}
    )
    return assigned_df.select("*", "found.*").drop("text", "found")


def _compute_idf(
    labelled_df: DataFrame, n_texts: int, ngram_sizes: Sequence[int]
) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES, np.int64)
        for chunk in slice_batches(batches):
            # uint8 addition is cheapest, so sum in batches small enough to avoid overflow.
            for texts in batched(chunk["text"].to_pylist(), np.iinfo(np.uint8).max):
                counts += sum(_feature_presence(text, ngram_sizes) for text in texts)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_frequencies, "feature long, n long"
    )
    table = partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_FEATURES)
    counts[table["feature"].to_numpy()] = table["n"].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + counts))).astype(np.float32)


def _sample(
    labelled_df: DataFrame, label_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Return each language's distinct texts with the lowest hashes, and their sampling rate."""
    quota = max(1, max_rows // max(1, len(label_counts)))
    sampling_rates = map_from_arrays(
        lit(list(label_counts)).cast("array<string>"),
        lit([min(1.0, quota / n) for n in label_counts.values()]).cast("array<double>"),
    )
    hashed_df = labelled_df.withColumns(
        {"draw": xxhash64("text") / 2.0**64 + 0.5, "rate": sampling_rates[col("lang")]}
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked_df = (
        hashed_df.filter("draw <= rate").distinct().withColumn("place", row_number)
    )
    return ranked_df.filter(col("place") <= quota).select(
        "lang", "text", "place", "rate"
    )


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, settings: LanguageSettings
) -> LanguageProfiles:
    def cluster_language(group: pa.Table) -> pa.Table:
        texts = group.sort_by("place")["text"]
        vectors = [tf_idf(text.as_py(), settings.ngram_sizes, idf) for text in texts]
        vectors = [vector for vector in vectors if len(vector[0])]
        group_centroids = (
            spherical_k_means(vectors, settings.n_centroids) if vectors else idf[:0]
        )
        return pa.table(
            {
                "lang": group["lang"][:1],
                "centroids": arrays_to_lists([group_centroids.ravel()]),
            }
        )

    centroids_df = sample_df.groupBy("lang").applyInArrow(
        cluster_language, "lang string, centroids array<float>"
    )
    table = centroids_df.toArrow().sort_by("lang")
    centroid_lists = table["centroids"].combine_chunks()
    labels = np.array(table["lang"].to_pylist(), object)
    languages = labels.repeat(centroid_lists.value_lengths().to_numpy() // N_FEATURES)
    centroids = np.ascontiguousarray(
        centroid_lists.flatten().to_numpy().reshape(-1, N_FEATURES).T
    )
    zero_thresholds = np.zeros((N_SIZE_BUCKETS, len(languages)))
    return LanguageProfiles(
        settings.ngram_sizes, idf, languages, centroids, zero_thresholds
    )


def _prune_centroids(
    profiles: LanguageProfiles, sample_df: DataFrame
) -> LanguageProfiles:
    """Drop centroids that are assigned more rows of another language than of their own."""
    while True:
        nearest_df = _assign_nearest_centroids(sample_df, profiles)
        weighted_counts = (
            nearest_df.groupBy("centroid", "lang").agg(F.sum(1 / col("rate"))).collect()
        )
        own_counts, max_counts = np.zeros((2, len(profiles.languages)))
        for centroid, language, n_rows in weighted_counts:
            if centroid >= 0:
                own_counts[centroid] += n_rows * (
                    language == profiles.languages[centroid]
                )
                max_counts[centroid] = max(max_counts[centroid], n_rows)
        keep_mask = own_counts >= max_counts
        if keep_mask.all() or not keep_mask.any():
            return profiles
        profiles = replace(
            profiles,
            languages=profiles.languages[keep_mask],
            centroids=np.ascontiguousarray(profiles.centroids[:, keep_mask]),
            least_cosines=profiles.least_cosines[:, keep_mask],
        )


def _fit_rejection_thresholds(
    profiles: LanguageProfiles, nearest_df: DataFrame, rejection_share: float
) -> LanguageProfiles:
    """Fit a rejection threshold per language and size bucket from all distinct labelled texts."""
    cosine_bin = floor(col("cosine") * COSINE_STEPS).alias("step")
    grouped = nearest_df.groupBy("centroid", "size_class", cosine_bin)
    table = grouped.agg(count_distinct("text_hash")).toArrow()
    centroid, size_class, bins, n_texts = (
        column.to_numpy() for column in table.columns
    )
    labels, label_indices = np.unique(profiles.languages, return_inverse=True)
    histogram = np.zeros((N_SIZE_BUCKETS, len(labels), COSINE_STEPS + 1))
    is_assigned = centroid >= 0
    indices = (
        size_class[is_assigned],
        label_indices[centroid[is_assigned]],
        bins[is_assigned],
    )
    np.add.at(histogram, indices, n_texts[is_assigned])

    cumulative = histogram.cumsum(axis=2)
    totals = histogram.sum(axis=2)
    baseline = (cumulative < BASELINE_QUANTILE * totals[:, :, None]).sum(
        axis=2
    ) / COSINE_STEPS
    # Longer texts are closer to their centroid, so make the baseline non-decreasing with size.
    # A bucket with too few texts inherits the baseline of the next smaller bucket.
    has_enough_texts = totals >= MIN_TEXTS_PER_BUCKET
    baseline = np.minimum.accumulate(np.where(has_enough_texts, baseline, 1)[::-1])[
        ::-1
    ]
    baseline = np.maximum.accumulate(np.where(has_enough_texts, baseline, 0))
    return replace(profiles, least_cosines=rejection_share * baseline[:, label_indices])
