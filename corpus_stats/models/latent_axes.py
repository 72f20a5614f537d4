"""Latent semantic analysis: the top singular vectors of the book-by-word matrix A.

Uses restarted block Lanczos iteration on G = A A'. Each book's row holds its coordinates in a few
trial vectors (``basis``) and in their products with G (``image``). Only the Gram matrix of those
columns is collected, so neither the books nor the vocabulary need to fit on one machine.

G squares the singular values, so an axis far smaller than the first is lost to rounding error.
Such axes are recovered by deflation: solving again with the known axes projected out of every
word-space vector.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, expr, lit, posexplode

from corpus_stats.models.book_space import BookSpace
from corpus_stats.plans.dense import gram_matrix, multiply_by_matrix
from corpus_stats.plans.lineage import materialize

# Extra trial vectors beyond the requested axes; they speed up convergence for close singular values.
OVERSAMPLING_VECTORS = 6
MIN_ITERATIONS = 4

_MAX_BASIS_BLOCKS = 3

# Directions whose squared norm is below this fraction of the largest are numerical noise.
_ZERO_TOLERANCE = 1e-12
# A single solve is accurate for squared singular values down to this fraction of its rounding scale.
_ACCURACY_THRESHOLD = 1e-8
# A singular value below this fraction of the largest is indistinguishable from rounding error.
_RANK_TOLERANCE = 1e-13


def _solve_generalized_eigenproblem(
    metric: np.ndarray, operator: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve operator w = eigenvalue * metric w, largest eigenvalue first, with w' metric w = 1."""
    squared_norms, directions = np.linalg.eigh(metric)
    is_nonzero = squared_norms > _ZERO_TOLERANCE * squared_norms.max(initial=0.0)
    orthonormal = directions[:, is_nonzero] / np.sqrt(squared_norms[is_nonzero])
    eigenvalues, rotation = np.linalg.eigh(orthonormal.T @ operator @ orthonormal)
    return eigenvalues[::-1], orthonormal @ rotation[:, ::-1]


def _rayleigh_ritz(gram: np.ndarray, num_axes: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the top singular values and the coefficients w that give their axes as A' basis w."""
    # For v = A' basis w, v'v is w' (basis' image) w and |Av|^2 is w' (image' image) w.
    size = len(gram) // 2
    eigenvalues, coeffs = _solve_generalized_eigenproblem(
        gram[:size, size:], gram[size:, size:]
    )
    return np.sqrt(eigenvalues[:num_axes].clip(0)), coeffs[:, :num_axes]


def _restart_coefficients(
    gram: np.ndarray, num_trials: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients for the top Ritz vectors u and for the next trial vectors.

    The former apply to the basis, the latter to the basis and image together. Restarting from the
    u bounds the basis size and stops a dominant axis from masking small ones in the dot products.
    The trial vectors are the normalized residuals G u - eigenvalue * u that are not numerical noise.
    """
    size = len(gram) // 2
    eigenvalues, coeffs = _solve_generalized_eigenproblem(
        gram[:size, :size], gram[:size, size:]
    )
    residuals = np.vstack([-coeffs * eigenvalues, coeffs])[:, :num_trials]
    squared_norms = np.sum(residuals * (gram @ residuals), axis=0)
    is_nonzero = squared_norms > _ZERO_TOLERANCE * (gram.diagonal() @ residuals**2)
    return coeffs[:, : _MAX_BASIS_BLOCKS * num_trials], residuals[
        :, is_nonzero
    ] / np.sqrt(squared_norms[is_nonzero])


def _has_converged(history: list[np.ndarray], tolerance: float) -> bool:
    """Return whether the latest singular values' estimated relative error is within ``tolerance``.

    In the worst case the error decays with the square of the iteration count. The remaining error
    is then the last improvement times half that count; the full count is used as a safety margin.
    The improvements sum to at most the true values, so the check eventually passes for any matrix.
    """
    if len(history) < MIN_ITERATIONS:
        return False
    estimated_error = len(history) * (history[-1] - np.max(history[:-1], axis=0))
    return bool(np.all(estimated_error <= tolerance * history[-1]))


def _init_random_vectors(books: DataFrame, width: int, seed: int) -> DataFrame:
    empty_array = array().cast("array<double>")
    random_sql = ", ".join(
        f"xxhash64({seed}, {n}, book_id) / power(2, 63)" for n in range(width)
    )
    return books.withColumns(
        {
            "basis": empty_array,
            "image": empty_array,
            "vec": expr(f"array({random_sql})"),
        }
    )


def _project_and_deflate(
    space: BookSpace, found: DataFrame, rank: int, books: DataFrame, width: int
) -> DataFrame:
    """Map the books' ``vec`` to word space and project out the ``rank`` axes in ``found``."""
    word_vectors = space.mix_books(books, width)
    axes_and_vec = concat("axes", "vec")
    word_vectors = materialize(
        word_vectors.join(found.withColumnRenamed("vec", "axes"), "word_no")
    )
    # Orthogonalize twice: rounding errors left by the first pass would dominate a small residual.
    for _ in range(2):
        gram = gram_matrix(word_vectors, axes_and_vec, rank + width)
        coeffs = np.linalg.solve(gram[:rank, :rank], gram[:rank, rank:])
        word_vectors = word_vectors.withColumn(
            "vec", multiply_by_matrix(axes_and_vec, np.vstack([-coeffs, np.eye(width)]))
        )
    return word_vectors.drop("axes")


def _solve_top_axes(
    space: BookSpace,
    project_to_words: Callable[[DataFrame, int], DataFrame],
    books: DataFrame,
    num_axes: int,
    largest_singular_value: float | None,
    tolerance: float,
) -> tuple[DataFrame, list[float]]:
    """Compute up to ``num_axes`` top axes from the trial vectors in ``books``, dropping inaccurate ones."""
    basis_and_image = concat("basis", "image")
    basis_size = width = num_axes + OVERSAMPLING_VECTORS
    history = []
    while True:
        if largest_singular_value is None:
            # No deflation is needed yet, so the word vectors can stay local to their tiles.
            products = space.to_words_and_back(books, width)
        else:
            products = space.score_books(project_to_words(books, width), width)
        books = materialize(
            books.join(products.toDF("book_id", "product"), "book_id").select(
                "book_id",
                concat("basis", "vec").alias("basis"),
                concat("image", "product").alias("image"),
            )
        )
        gram = gram_matrix(books, basis_and_image, 2 * basis_size)
        values, coeffs = _rayleigh_ritz(gram, num_axes)
        max_value = values.max(initial=0.0)
        values = values[
            values**2
            >= max_value
            * min(
                max_value, _ACCURACY_THRESHOLD * (largest_singular_value or max_value)
            )
        ]
        history.append(np.pad(values, (0, num_axes - len(values))))
        if _has_converged(history, tolerance):
            ritz_vectors = books.withColumn(
                "vec", multiply_by_matrix("basis", coeffs[:, : len(values)])
            )
            return (
                materialize(project_to_words(ritz_vectors, len(values))),
                values.tolist(),
            )
        ritz_coeffs, trial_coeffs = _restart_coefficients(
            gram, num_axes + OVERSAMPLING_VECTORS
        )
        books = books.select(
            "book_id",
            multiply_by_matrix("basis", ritz_coeffs).alias("basis"),
            multiply_by_matrix("image", ritz_coeffs).alias("image"),
            multiply_by_matrix(basis_and_image, trial_coeffs).alias("vec"),
        )
        width = trial_coeffs.shape[1]
        basis_size = ritz_coeffs.shape[1] + width


def _append_axes(found: DataFrame, new_axes: DataFrame, width: int) -> DataFrame:
    """Orthonormalize ``new_axes`` and append them to ``found``.

    Their norms are derived from small products, so they are measured again and corrected.
    """
    correction = np.linalg.inv(
        np.linalg.cholesky(gram_matrix(new_axes, col("vec"), width))
    ).T
    orthonormal = new_axes.select(
        "word_no", multiply_by_matrix("vec", correction).alias("more")
    )
    joined = found.join(orthonormal, "word_no")
    return materialize(joined.select("word_no", concat("vec", "more").alias("vec")))


def compute_word_vectors(
    paragraphs: DataFrame, num_axes: int = 10, tolerance: float = 0.02, seed: int = 0
) -> tuple[DataFrame, list[float]]:
    """Return each word's loadings on the top axes as ``vec``, and the axes' singular values.

    The axes are orthonormal. Fewer than ``num_axes`` are returned only if the matrix has a lower
    rank at machine precision. ``tolerance`` is the relative error allowed in a singular value.
    """
    seeds = count(seed)
    with BookSpace(paragraphs) as space:
        initial_vectors = _init_random_vectors(
            space.books, num_axes + OVERSAMPLING_VECTORS, next(seeds)
        )
        found, values = _solve_top_axes(
            space, space.mix_books, initial_vectors, num_axes, None, tolerance
        )
        while 0 < len(values) < num_axes:
            num_missing, deflate = num_axes - len(values), partial(
                _project_and_deflate, space, found, len(values)
            )
            width = num_missing + OVERSAMPLING_VECTORS
            initial_vectors = _init_random_vectors(space.books, width, next(seeds))
            norms = np.sqrt(
                gram_matrix(
                    deflate(initial_vectors, width), col("vec"), width
                ).diagonal()
            )
            if norms.max() <= _RANK_TOLERANCE * values[0]:
                break
            new_axes, new_values = _solve_top_axes(
                space, deflate, initial_vectors, num_missing, values[0], tolerance
            )
            found, values = (
                _append_axes(found, new_axes, len(new_values)),
                values + new_values,
            )
        order = sorted(range(len(values)), key=values.__getitem__, reverse=True)
        sorted_vec = array(*(col("vec")[axis] for axis in order)).cast("array<double>")
        vectors = materialize(space.name_words(found.withColumn("vec", sorted_vec)))
        return vectors, sorted(values, reverse=True)


def explode_loadings(vectors: DataFrame, singular_values: list[float]) -> DataFrame:
    """Explode word vectors into one row per word and 1-based ``axis``."""
    position = col("pos")
    return vectors.select("word", posexplode("vec").alias("pos", "loading")).select(
        "word",
        (position + 1).alias("axis"),
        "loading",
        lit(singular_values).cast("array<double>")[position].alias("singular_value"),
    )
