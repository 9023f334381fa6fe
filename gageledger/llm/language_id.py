"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams, up to
a maximum order, that two texts share, divided by the geometric mean of their distinct n-gram counts
(Ionescu, Popescu and Cahill, 2014). The regression is solved in the span of a few landmark texts
(Nyström), with one column of one-vs-rest coefficients per language.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    create_map,
    greatest,
    length,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from gageledger.llm.batches import slice_by_size
from gageledger.llm.columns import deterministic_uniform
from gageledger.runtime import materialize

UNDETERMINED = "und"

_ROWS_PER_PRODUCT = 128
_BYTES_PER_PRODUCT = 2**18
_GRAMS_PER_PRODUCT = 2**11
# An n-gram is identified by the upper bits of its hash. During sorting, the lower bits store the text's row index.
_ROW_BITS = np.uint64(2**16 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FITTING_TASKS = 8
# To limit model size, a longer text is used as a landmark only if its language has no shorter one.
_LANDMARK_CHARS = 10_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` has one row per landmark n-gram in `grams` and one column per entry in `languages`. It is
    the product of the landmark presence matrix and the coefficients, so a single matrix multiplication
    gives a text's kernel values times the coefficients.
    """

    languages: list[str]
    max_order: int
    grams: np.ndarray
    weights: np.ndarray


def has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def fit_language_model(
    examples: DataFrame,
    *,
    examples_per_language: int = 1000,
    landmarks: int = 256,
    max_order: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on the full `text` and the `lang` label of at most `examples_per_language` rows per language.

    Rows are sampled by a hash of `doc_id` and `text`. Rows with a null language or no letters are
    excluded; if none remain, the model is empty. The `landmarks` are split evenly across languages.
    Raises ValueError if there are more languages than landmarks.
    """
    sample, languages = _balanced_sample(examples, examples_per_language, landmarks)
    if not languages:
        return LanguageModel(
            [], max_order, np.empty(0, np.uint64), np.empty((0, 0), np.float32)
        )
    texts = _landmark_texts(sample, landmarks // len(languages))
    rows, grams = _extract_ngram_sets(texts, max_order)
    grams, gram_indices = np.unique(grams, return_inverse=True)
    presence = np.zeros((len(grams), len(texts)), bool)
    presence[gram_indices, rows] = True
    kernel = _Kernel(max_order, grams, presence)

    gram_matrix, targets = _normal_equations(sample, kernel, languages)
    # Whitening by the landmark kernel matrix reduces the problem to ordinary ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.against_landmarks(texts))
    above_cutoff = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    system = whitening.T @ gram_matrix @ whitening + ridge * np.eye(above_cutoff.sum())
    coefficients = whitening @ np.linalg.solve(system, whitening.T @ targets)
    weights = presence @ (kernel.scales[:, None] * coefficients).astype(np.float32)
    return LanguageModel(languages, max_order, grams, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict `lang_pred` from `text` alone and add its `score`, its share (0 to 1) of the positive model outputs.

    Texts are never truncated. Null texts, texts without letters, and all texts under an empty model
    get `und` and 0. Ties go to the first language in code point order. Duplicate rows get identical
    results. Existing `lang_pred` and `score` columns are replaced, and all others are preserved.
    Empty input yields empty output.
    """

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, model)

    prediction = predict(when(has_letter(col("text")), col("text")))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose language is identified with a score of at least `min_score`.

    An empty model cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(has_letter(col("text")))
    scored = identify_languages(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _balanced_sample(
    examples: DataFrame, per_language: int, max_languages: int
) -> tuple[DataFrame, list[str]]:
    valid_examples = examples.filter(col("lang").isNotNull() & has_letter(col("text")))
    candidates = valid_examples.select(
        "lang", "text", deterministic_uniform("doc_id", "text").alias("draw")
    )
    # Downsample each language to about twice its quota first, so a large language is not shuffled whole to one task.
    fraction = greatest(F.min("draw"), 2 * per_language / count("*"))
    fractions = dict(candidates.groupBy("lang").agg(fraction).take(max_languages + 1))
    if len(fractions) > max_languages:
        raise ValueError(
            f"The examples have more languages than the {max_languages} landmarks"
        )
    if not fractions:
        return candidates, []
    fraction_map = create_map(
        *(lit(value) for entry in fractions.items() for value in entry)
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    downsampled = candidates.filter(
        col("draw") <= fraction_map[col("lang")]
    ).withColumn("place", rank)
    return materialize(
        downsampled.filter(col("place") <= per_language).drop("place")
    ), sorted(fractions)


def _landmark_texts(sample: DataFrame, per_language: int) -> pa.Array:
    excess_chars = greatest(length("text") - _LANDMARK_CHARS, lit(0))
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(excess_chars, xxhash64("text"))
    )
    ranked = sample.select("lang", "text").distinct().withColumn("place", rank)
    landmarks = ranked.filter(
        col("place") <= when(excess_chars == 0, per_language).otherwise(1)
    ).toArrow()
    return landmarks.sort_by([("lang", "ascending"), ("place", "ascending")])[
        "text"
    ].combine_chunks()


def _extract_ngram_sets(
    texts: pa.Array, max_order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as row indices and hashes.

    Texts are lowercased, and ASCII non-letters are treated as spaces.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    code_points[
        (code_points < ord("a")) | (code_points > ord("z")) & (code_points < 128)
    ] = ord(" ")
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint64), [len(text) for text in padded]
    )
    hashes = np.zeros(len(code_points), np.uint64)
    unique_keys = []
    for shift in range(max_order):
        last_chars = code_points[shift:]
        hashes = (hashes[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
        keys = (hashes & ~_ROW_BITS | rows[shift:])[
            rows[shift:] == rows[: len(last_chars)]
        ]
        keys.sort()
        unique_keys += [keys[:1], keys[1:][keys[1:] != keys[:-1]]]
    keys = np.concatenate(unique_keys)
    return (keys & _ROW_BITS).astype(np.intp), keys & ~_ROW_BITS


def _multiply_presence_matrix(
    texts: pa.Array,
    max_order: int,
    vocabulary: np.ndarray,
    get_matrix_rows: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per vocabulary n-gram, in batches."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy()
        + _BYTES_PER_PRODUCT // _ROWS_PER_PRODUCT
    )
    product = np.zeros((len(texts), get_matrix_rows(np.arange(0)).shape[1]))
    for batch in slice_by_size(sizes, _BYTES_PER_PRODUCT):
        rows, batch_grams = _extract_ngram_sets(texts[batch], max_order)
        gram_indices = np.minimum(
            np.searchsorted(vocabulary, batch_grams), len(vocabulary) - 1
        )
        in_vocabulary = vocabulary[gram_indices] == batch_grams
        used_mask = (
            np.bincount(gram_indices[in_vocabulary], minlength=len(vocabulary)) > 0
        )
        presence = np.zeros((len(sizes[batch]), used_mask.sum()), bool)
        presence[
            rows[in_vocabulary], (np.cumsum(used_mask) - 1)[gram_indices[in_vocabulary]]
        ] = True
        used_indices = np.flatnonzero(used_mask)
        for start in range(0, len(used_indices), _GRAMS_PER_PRODUCT):
            chunk = slice(start, start + _GRAMS_PER_PRODUCT)
            product[batch] += presence[:, chunk].astype(np.float64) @ get_matrix_rows(
                used_indices[chunk]
            ).astype(np.float64)
        product[batch] /= np.sqrt(np.bincount(rows))[:, None]
    return product


class _Kernel:
    """String kernel between input texts and the landmarks, whose `presence` matrix has one row per n-gram."""

    def __init__(self, max_order: int, grams: np.ndarray, presence: np.ndarray):
        # Bit-pack the presence matrix because every task receives a copy.
        self._max_order = max_order
        self._grams = grams
        self._bits = np.packbits(presence, axis=1)
        self.scales = 1 / np.sqrt(presence.sum(axis=0))

    def against_landmarks(self, texts: pa.Array) -> np.ndarray:
        return (
            _multiply_presence_matrix(
                texts, self._max_order, self._grams, self._presence_rows
            )
            * self.scales
        )

    def _presence_rows(self, gram_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits[gram_indices], axis=1, count=len(self.scales))


def _normal_equations(
    sample: DataFrame, kernel: _Kernel, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y, where K holds the sample's kernel values and Y its one-vs-rest targets."""
    n_landmarks = len(kernel.scales)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            kernel_values = kernel.against_landmarks(batch["text"])
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            total += kernel_values.T @ np.hstack([kernel_values, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.repartition(_FITTING_TASKS)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    total = sum(np.frombuffer(row.total) for row in partial_sums).reshape(
        n_landmarks, -1
    )
    return total[:, :n_landmarks], total[:, n_landmarks:]


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    label_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        outputs = _multiply_presence_matrix(
            texts.drop_null(),
            model.max_order,
            model.grams,
            lambda indices: model.weights[indices],
        )
        positive_outputs = np.maximum(outputs, 0)
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        label_indices[is_valid] = outputs.argmax(axis=1)
        scores[is_valid] = positive_outputs.max(axis=1) / np.maximum(
            positive_outputs.sum(axis=1), 1e-12
        )
    labels = pa.array([*model.languages, UNDETERMINED]).take(label_indices)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores.round(6))], ["lang_pred", "score"]
    )
