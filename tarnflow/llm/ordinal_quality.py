"""An ordinal quality classifier based on cumulative-link regression (McCullagh 1980).

All grades share one weight per hashed text feature and are separated by increasing thresholds:

    P(grade >= grades[k]) = sigmoid(weights . features - thresholds[k - 1])

Tail probabilities are therefore monotonic, and any grade can be used as the selection cutoff
without refitting. Scoring takes one pass with no shuffle, and the model size is fixed at 1 MB.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, lit

from tarnflow.errors import NoDataError
from tarnflow.llm.batches import map_texts, release_memory, offsets_to_row_indices
from tarnflow.llm.columns import sanitize_text, with_struct_fields
from tarnflow.llm.labelled import sample_labelled_documents
from tarnflow.llm.minimize import minimize
from tarnflow.llm.words import tokenize_words_and_punctuation
from tarnflow.storage import files

FEATURE_BUCKETS = 2**18

_STEM_BYTES = 5
_MAX_SHAPE_LENGTH = 15
_NUM_SHAPES = 256
_PRIOR_TEXTS = 5


@dataclass(frozen=True)
class CsrMatrix:
    """A compressed sparse row matrix. Row `r` holds entries `bounds[r]` up to `bounds[r + 1]`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        is_nonempty = np.diff(self.bounds) > 0
        sums = np.zeros(len(is_nonempty))
        products = weights[self.columns]
        products *= self.values
        sums[is_nonempty] = np.add.reduceat(
            products, self.bounds[:-1][is_nonempty], dtype=np.float64
        )
        return sums

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the sum of each column, weighted by `row_weights`."""
        products = np.repeat(row_weights, np.diff(self.bounds))
        products *= self.values
        return np.bincount(self.columns, products, n_columns)


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with ascending `grades`, `thresholds` between them and shared `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per grade."""
        scores = extract_hashed_features(texts).times(self.weights)
        tail_probs = _sigmoid(scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf])
        return tail_probs[:, :-1] - tail_probs[:, 1:]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a JSON file."""
        files.write_json(
            spark, path, {name: array.tolist() for name, array in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from a JSON file written by `save`."""
        if not (payload := files.read_json(spark, path)):
            raise NoDataError(f"there is no model at {path}")
        weights = np.array(payload["weights"], np.float32)
        return cls(
            np.array(payload["grades"]), np.array(payload["thresholds"]), weights
        )


def fit_ordinal_model(
    documents: DataFrame,
    ratings: DataFrame,
    grade_column: str = "grade",
    max_examples: int = 10_000,
    l2_penalty: float = 3e-5,
    seed: int = 0,
) -> OrdinalModel:
    """Fit a model on the full text of a seeded sample of at most `max_examples` rated documents.

    Higher grades are better. Feature hashing runs in Spark, so the driver collects features rather
    than text. If the sample contains only one grade, the model predicts it for every text.
    """
    sample_df = sample_labelled_documents(
        documents, ratings, grade_column, max_examples, seed
    )
    labels, features, used_buckets = _collect_features(sample_df)
    release_memory()
    grades, ranks = np.unique(labels, return_inverse=True)
    thresholds = np.empty(0)
    weights = np.zeros(FEATURE_BUCKETS, np.float32)
    if len(grades) > 1:
        thresholds, weights[used_buckets] = _fit(
            features, len(used_buckets), ranks, l2_penalty
        )
    return OrdinalModel(grades, thresholds, weights)


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score the `text` column, adding `expected_grade`, `tail_probability` and `kept`.

    `tail_probability` is P(grade >= `min_grade`), and `kept` is true if it is at least
    `min_probability`. Null or empty text has no features, so its prediction depends only on the
    thresholds. A model fitted on no ratings returns null for both scores and keeps every document.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        grades = broadcast_model.value.grades
        results = [pa.nulls(len(texts), pa.float64())] * 2
        if len(grades):
            probs = broadcast_model.value.probabilities(texts)
            results = [probs @ grades, np.minimum(probs @ (grades >= min_grade), 1.0)]
        return pa.StructArray.from_arrays(
            results, ["expected_grade", "tail_probability"]
        )

    scores_col = map_texts(
        score_batch,
        sanitize_text("text"),
        "expected_grade double, tail_probability double",
    )
    is_kept = ifnull(col("tail_probability") >= min_probability, lit(True))
    return with_struct_fields(documents, scores_col).withColumn("kept", is_kept)


def extract_hashed_features(texts: pa.Array) -> CsrMatrix:
    """Encode each text as the square roots of its relative feature frequencies (a unit vector).

    Each token (a word, number or punctuation run) produces three features: its lowercase form, its
    stem, which groups rare variants of a word, and its shape, which encodes its length, its case
    and whether it repeats the previous token.
    """
    tokens, offsets = tokenize_words_and_punctuation(texts)
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    token_ids = encoded.indices.to_numpy()
    lowercased = list(map(bytes.lower, vocabulary))
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, lowercased), np.int64)[token_ids]
    stems = np.fromiter(
        (xxhash.xxh32_intdigest(t[:_STEM_BYTES], 1) for t in lowercased), np.int64
    )
    shapes = np.fromiter(map(_encode_token_shape, vocabulary), np.int64)[token_ids]
    rows = offsets_to_row_indices(offsets)
    shapes[1:] += (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])

    hash_buckets = _NUM_SHAPES + np.stack([hashes, stems[token_ids]]) % (
        FEATURE_BUCKETS - _NUM_SHAPES
    )
    buckets = np.vstack([shapes, hash_buckets])
    flat_indices, counts = np.unique(
        rows * FEATURE_BUCKETS + buckets, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, FEATURE_BUCKETS)
    values = np.sqrt(counts / (len(buckets) * np.diff(offsets)[rows])).astype(
        np.float32
    )
    return CsrMatrix(np.searchsorted(rows, np.arange(len(offsets))), columns, values)


def _encode_token_shape(token: bytes) -> int:
    length = min(len(token), _MAX_SHAPE_LENGTH)
    return (
        length << 4 | token.isdigit() << 3 | token.isupper() << 2 | token.islower() << 1
    )


def _collect_features(sample_df: DataFrame) -> tuple[np.ndarray, CsrMatrix, np.ndarray]:
    """Collect the labels, the features reindexed from 0, and each new index's original bucket."""
    features_col = map_texts(
        _extract_feature_lists, col("text"), "columns array<int>, values array<float>"
    )
    table = with_struct_fields(sample_df, features_col).drop("text").toArrow()
    order = np.argsort(table["draw"].to_numpy())
    columns, values = (
        [np.empty(0, dtype), *table[name].to_numpy()[order]]
        for name, dtype in (("columns", np.int32), ("values", np.float32))
    )
    buckets = np.concatenate(columns)
    is_used = np.zeros(FEATURE_BUCKETS, bool)
    is_used[buckets] = True
    offsets = np.cumsum(list(map(len, columns)))
    bucket_to_index = np.cumsum(is_used) - 1
    features = CsrMatrix(offsets, bucket_to_index[buckets], np.concatenate(values))
    return (
        table["label"].cast(pa.float64()).to_numpy()[order],
        features,
        np.flatnonzero(is_used),
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = extract_hashed_features(texts)
    flat_arrays = (features.columns.astype(np.int32), features.values)
    list_arrays = [
        pa.ListArray.from_arrays(features.bounds, array) for array in flat_arrays
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _fit(
    features: CsrMatrix, n_features: int, ranks: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the thresholds and weights by penalised maximum likelihood.

    Thresholds are parameterised as the first threshold and the log of each gap to keep them sorted.
    """
    n_thresholds = int(ranks.max())
    scale = _prior_scale(features, n_features, ranks)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum(np.r_[params[0], np.exp(params[1:n_thresholds])]),
            params[n_thresholds:] * scale,
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack_params(params)
        edges = np.r_[-np.inf, thresholds, np.inf]
        scores = features.times(weights)
        lower = edges[ranks] - scores
        upper = edges[ranks + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        ).sum()

        grad_lower = _sigmoid(lower) + (1 / gap_factor - 1)
        grad_upper = -_sigmoid(-upper) - (1 / gap_factor - 1)
        grad_thresholds = (
            np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
        )
        grad_gaps = (
            np.cumsum(grad_thresholds[::-1])[::-1] * np.r_[1, np.diff(thresholds)]
        )
        grad_weights = scale * features.column_sums(
            -grad_lower - grad_upper, n_features
        )
        raw_weights = params[n_thresholds:]
        return (
            loss + l2_penalty * (raw_weights @ raw_weights) / 2,
            np.r_[grad_gaps, grad_weights + l2_penalty * raw_weights],
        )

    with np.errstate(all="ignore"):
        return unpack_params(minimize(objective, np.zeros(n_thresholds + n_features)))


def _prior_scale(features: CsrMatrix, n_features: int, ranks: np.ndarray) -> np.ndarray:
    """Return the KL divergence (in nats) of each feature's grade distribution from the overall one.

    This sets the scale of the prior on each weight. Without it, the model would overfit to the
    many words that occur in only one or two examples before learning the few informative ones.
    """
    entry_ranks = np.repeat(ranks, np.diff(features.bounds))
    columns_by_grade = (
        features.columns[entry_ranks == rank] for rank in np.unique(entry_ranks)
    )
    doc_counts = np.array(
        [np.bincount(columns, minlength=n_features) for columns in columns_by_grade],
        ndmin=2,
    )
    marginal = doc_counts.sum(axis=1, keepdims=True) / max(doc_counts.sum(), 1)
    smoothed = (doc_counts + _PRIOR_TEXTS * marginal) / (
        doc_counts.sum(axis=0) + _PRIOR_TEXTS
    )
    return (smoothed * np.log(smoothed / marginal)).sum(axis=0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
