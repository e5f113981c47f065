"""A class-factored log-bilinear trigram model, trained with noise-contrastive estimation (NCE).

The embeddings of the two previous symbols are projected linearly to a prediction vector, and each logit is the dot
product of that vector and a target embedding (Mnih and Teh 2012). The prediction's last coordinate is fixed at 1, so
the last coordinate of a target embedding acts as its bias. One softmax selects a class and a second selects a symbol
within it (Baltescu and Blunsom 2015), so an exact probability costs about O(sqrt(vocabulary size)). Texts are arrays of
symbols terminated by `END`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.functions.syntax import array_of
from lendgauge.llm.arrays import Ragged, run_offsets
from lendgauge.llm.corpus import SEED
from lendgauge.llm.texts import release_memory
from lendgauge.operators.frames import select_columns, aggregate_by

END = 0
SYMBOL_DTYPE = "<i4"

_MAX_SAFE_LOGIT = 60
_SCORE_BATCH_SIZE = 2**15
_TOKEN_BATCH_SIZE = 2**16
_WAVE_GROWTH = 8


def _build_trigrams(symbols: np.ndarray) -> np.ndarray:
    """Return one row per symbol: the two preceding symbols in its text, padded with `END`, and the symbol itself."""
    padded = np.pad(symbols, (2, 0), constant_values=END)
    return np.column_stack(
        [np.where(padded[1:-1] == END, END, padded[:-2]), padded[1:-1], symbols]
    )


def compute_class_bounds(probabilities: np.ndarray) -> np.ndarray:
    """Return the start offset of each class of consecutive symbols, followed by the end offset of the last class.

    Classes have roughly equal sums of sqrt(probability), so frequent symbols fall in small, cheap-to-score classes.
    """
    sqrt_probs = np.sqrt(probabilities)
    return run_offsets(
        (
            (sqrt_probs.cumsum() - sqrt_probs)
            / sqrt_probs.sum()
            * math.ceil(math.sqrt(len(sqrt_probs)))
        ).astype(int)
    )


def _log_softmax(
    predictions: np.ndarray, targets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each prediction's label under a softmax over all `targets`."""
    sums = np.empty(len(labels))
    ones = np.ones(len(targets), targets.dtype)
    targets_t = np.ascontiguousarray(targets.T)
    batch_size = max(_SCORE_BATCH_SIZE // len(targets), 1)
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        for start in range(0, len(labels), batch_size):
            logits = predictions[start : start + batch_size] @ targets_t
            sums[start : start + batch_size] = np.exp(logits, out=logits) @ ones
        normalisers = np.log(sums)
    # NCE training keeps the sums close to 1, so few rows need the slower, numerically stable log-sum-exp.
    for i in np.flatnonzero(~(np.abs(normalisers) < _MAX_SAFE_LOGIT)):
        normalisers[i] = np.logaddexp.reduce(targets @ predictions[i], dtype=np.float64)
    return (
        np.einsum("nd,nd->n", predictions, targets.take(labels, axis=0)) - normalisers
    )


def _unique_with_inverse(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices without sorting. All values must be below `upper_bound`."""
    lookup = np.empty(upper_bound, np.int32)
    indices = np.arange(len(values), dtype=np.int32)
    lookup[values] = indices
    distinct = values[lookup[values] == indices]
    lookup[distinct] = indices[: len(distinct)]
    return distinct, lookup[values]


def _contrastive_gradients(
    predictions: np.ndarray, targets: np.ndarray, log_noise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the NCE gradients for predictions and targets, using the other targets in each group as noise samples."""
    log_odds = predictions @ np.ascontiguousarray(targets.mT) - log_noise[..., None, :]
    errors = 0.5 * np.tanh(0.5 * log_odds) + (
        0.5 - np.eye(log_odds.shape[-1], dtype=log_odds.dtype)
    )
    return errors @ targets, errors.mT @ predictions


class LogBilinear:
    """A view over one weight matrix holding the context, target and class embeddings and the position matrices.

    Class c contains the symbols from `bounds[c]` (inclusive) to `bounds[c + 1]` (exclusive).
    """

    def __init__(self, weights: np.ndarray, bounds: np.ndarray):
        self.weights = weights
        self.bounds = bounds
        self.classes = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.uint16), np.diff(bounds)
        )
        self._width = weights.shape[1]
        self._starts = np.cumsum([bounds[-1], bounds[-1], len(bounds) - 1])
        self._contexts, self._targets, self._class_targets, self._positions = np.split(
            weights, self._starts
        )

    def by_class(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each class present in `symbols` with the indices of its symbols."""
        classes = self.classes[symbols]
        order = np.argsort(classes, kind="stable")
        for start, stop in pairwise(run_offsets(classes[order])):
            yield int(classes[order[start]]), order[start:stop]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self._contexts.take(contexts, axis=0).reshape(
            len(contexts), 2 * self._width
        )
        predictions = inputs @ self._positions
        predictions[:, -1] = 1
        return inputs, predictions

    def gradient(
        self, grids: np.ndarray, symbol_noise: np.ndarray, class_noise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the weight rows used by a batch and the NCE loss gradient for those rows.

        `grids` holds square grids of trigrams. The targets in each grid row are random symbols from one random class,
        so the rest of a trigram's row provides noise samples for its symbol, and the rest of its column for its class.
        `symbol_noise` and `class_noise` are the logs of the expected noise sample counts.
        """
        trigrams = grids.reshape(-1, 3)
        symbols = grids[..., 2]
        classes = self.classes[symbols].swapaxes(1, 2)
        inputs, predictions = self._predict(trigrams[:, :2])
        predictions = predictions.reshape(*symbols.shape, self._width)
        row_grad, target_grad = _contrastive_gradients(
            predictions, self._targets.take(symbols, axis=0), symbol_noise[symbols]
        )
        column_grad, class_grad = _contrastive_gradients(
            predictions.swapaxes(1, 2),
            self._class_targets.take(classes, axis=0),
            class_noise[classes],
        )
        prediction_grad = (row_grad + column_grad.swapaxes(1, 2)).reshape(
            -1, self._width
        )
        prediction_grad[:, -1] = 0

        sparse_grads = [
            (trigrams[:, :2], prediction_grad @ self._positions.T),
            (self._starts[0] + symbols, target_grad),
            (self._starts[1] + classes, class_grad),
            (np.arange(self._starts[2], len(self.weights)), inputs.T @ prediction_grad),
        ]
        rows, grads = (
            np.concatenate(arrays, axis=None)
            for arrays in zip(*sparse_grads, strict=True)
        )
        unique_rows, inverse = _unique_with_inverse(rows, len(self.weights))
        flat_indices = (
            np.arange(len(unique_rows) * self._width)
            .reshape(-1, self._width)
            .take(inverse, axis=0)
        )
        return unique_rows, np.bincount(flat_indices.ravel(), grads).reshape(
            -1, self._width
        ).astype(self.weights.dtype)

    def _log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        predictions = self._predict(trigrams[:, :2])[1]
        symbols = trigrams[:, 2]
        log_probs = _log_softmax(
            predictions, self._class_targets, self.classes[symbols]
        )
        for class_id, indices in self.by_class(symbols):
            start, stop = self.bounds[class_id : class_id + 2]
            log_probs[indices] += _log_softmax(
                predictions[indices],
                self._targets[start:stop],
                symbols[indices] - start,
            )
        return log_probs

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol, normalised exactly over the full vocabulary."""
        batches = np.array_split(
            _build_trigrams(symbols), len(symbols) // _TOKEN_BATCH_SIZE + 1
        )
        return np.concatenate([self._log_probabilities(batch) for batch in batches])


def _split_into_groups(items: np.ndarray, size: int) -> np.ndarray:
    """Split `items` into consecutive groups of `size`, wrapping around to pad the last group."""
    return np.resize(items, (-(-len(items) // size), size))


@dataclass(frozen=True)
class TrainingConfig:
    """Adagrad training on random shards of about `shard_tokens` tokens, with parameter averaging in Spark.

    Shards are trained in waves. Each wave has eight times as many shards as the previous one and starts from its
    averaged parameters. Every shard is used once, so the number of jobs is logarithmic in the corpus size. A step only
    updates the vectors in its batch, and each vector is averaged over the shards that updated it, weighted by their
    update counts.
    """

    width: int = 16
    noise_samples: int = 15
    batch_tokens: int = 2048
    learning_rate: float = 0.15
    shard_tokens: int = 2**22
    epochs: int = 1
    seed: int = SEED

    def _initial_state(self, unigram: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Initialise weights near the unigram model. The last column accumulates mean squared gradients for Adagrad."""
        class_probs = np.add.reduceat(unigram, bounds[:-1])
        biases = np.log(
            np.append(unigram / np.repeat(class_probs, np.diff(bounds)), class_probs)
        )
        shape = (len(unigram) + len(biases) + 2 * self.width, self.width + 1)
        state = 0.1 * np.random.default_rng(self.seed).standard_normal(
            shape, np.float32
        )
        state[len(unigram) : -2 * self.width, -2] = biases
        state[:, -1] = 1
        return state

    def _squares(
        self, model: LogBilinear, symbols: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Randomly arrange the indices of all symbols into the square grids that `LogBilinear.gradient` expects."""
        size = self.noise_samples + 1
        shuffled = (
            rng.permutation(indices.astype(np.int32))
            for _, indices in model.by_class(symbols)
        )
        grid_rows = np.concatenate(
            [_split_into_groups(indices, size) for indices in shuffled]
        )
        return grid_rows[_split_into_groups(rng.permutation(len(grid_rows)), size)]

    def _log_noise(self, model: LogBilinear, samples: np.ndarray) -> list[np.ndarray]:
        """Return the log of the expected noise sample count for each symbol within its class, and for each class."""
        counts = np.bincount(samples.ravel(), minlength=len(model.classes))
        class_counts = np.add.reduceat(counts, model.bounds[:-1]).clip(1)
        distributions = (
            counts.clip(1) / class_counts[model.classes],
            class_counts / samples.size,
        )
        return [
            np.log(self.noise_samples * probs, dtype=np.float32)
            for probs in distributions
        ]

    def _train_shard(
        self, state: np.ndarray, bounds: np.ndarray, shard: pa.Table
    ) -> pa.Table:
        trigrams = _build_trigrams(
            Ragged.from_bytes(
                shard["symbols"].combine_chunks().sort(), SYMBOL_DTYPE
            ).values
        )
        release_memory()
        model = LogBilinear(state[:, :-1].copy(), bounds)
        grad_sq_sums = state[:, -1].copy()
        steps = np.zeros(len(state), np.int64)
        rng = np.random.default_rng([self.seed, shard["shard"][0].as_py()])
        for _ in range(self.epochs):
            grids = self._squares(model, trigrams[:, 2], rng)
            log_noise = self._log_noise(model, trigrams[grids, 2])
            for batch in np.array_split(
                grids, min(-(-grids.size // self.batch_tokens), len(grids))
            ):
                rows, gradient = model.gradient(
                    trigrams.take(batch, axis=0), *log_noise
                )
                grad_sq_sums[rows] += (
                    np.einsum("nd,nd->n", gradient, gradient) / self.width
                )
                gradient *= (self.learning_rate / np.sqrt(grad_sq_sums[rows]))[:, None]
                model.weights[rows] = model.weights.take(rows, axis=0) - gradient
                steps[rows] += 1

        rows = np.flatnonzero(steps)
        updated_state = np.column_stack([model.weights[rows], grad_sq_sums[rows]])
        vectors = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * updated_state.shape[1], updated_state.ravel()
        )
        return pa.table({"row": rows, "vector": vectors, "steps": steps[rows]})

    def _wave(
        self, state: np.ndarray, bounds: np.ndarray, texts: DataFrame
    ) -> np.ndarray:
        broadcast_state = texts.sparkSession.sparkContext.broadcast(state)
        trained_df = texts.groupBy("shard").applyInArrow(
            lambda shard: self._train_shard(broadcast_state.value, bounds, shard),
            "row bigint, vector array<float>, steps bigint",
        )
        average_expr = array_of(
            f"float(sum(double(vector[{i}]) * steps) / sum(steps))"
            for i in range(state.shape[1])
        )
        averaged = aggregate_by(trained_df, ["row"], vector=average_expr).toArrow()
        broadcast_state.destroy()
        state = state.copy()
        vectors = averaged["vector"].combine_chunks().flatten().to_numpy()
        state[averaged["row"].to_numpy()] = vectors.reshape(-1, state.shape[1])
        return state

    def fit(self, texts: DataFrame, n_tokens: int, unigram: np.ndarray) -> LogBilinear:
        """Train on (row_id, symbols) rows containing `n_tokens` symbols in total. Texts are not deduplicated."""
        n_shards = -(-n_tokens // self.shard_tokens)
        sharded_df = select_columns(
            texts, "symbols", shard=f"pmod(xxhash64(row_id), {n_shards})"
        )
        bounds = compute_class_bounds(unigram)
        state = self._initial_state(unigram, bounds)
        wave = range(1)
        while wave.start < n_shards:
            state = self._wave(
                state,
                bounds,
                sharded_df.filter(f"shard >= {wave.start} AND shard < {wave.stop}"),
            )
            wave = range(wave.stop, wave.stop + _WAVE_GROWTH * len(wave))
        return LogBilinear(state[:, :-1].copy(), bounds)
