"""A second-order factorization machine over binary features (Rendle 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from cohortlab.llm.batches import slices

_STEPS_PER_CHUNK = 25
_WARM_UP_STEPS = 200
# Gradients are scaled down for rows with more active features than this, to avoid overshooting.
_FULL_STEP_FEATURES = 32
_FEATURE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Penalties are relative to the loss summed over all rows.

    Each step masks a `dropout` fraction of every row's features, so that a predictive feature gets
    weight even if it always co-occurs with others in the training data.
    """

    n_factors: int = 8
    steps: int = 1200
    batch_rows: int = 256
    rate: float = 1.0
    factor_rate: float = 0.1
    weight_penalty: float = 0.1
    factor_penalty: float = 0.3
    dropout: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier whose log odds are the sum of `bias`, the `weights` of the features
    present, and the pairwise inner products of their `factors`."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, n_rows: int, rows: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Predict probabilities from distinct (row, feature) index pairs, in linear time."""
        return _sigmoid(self.margins(n_rows, rows, features)[0])

    def margins(
        self, n_rows: int, rows: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds of each row and the per-row sums of each factor."""
        adjusted_weights = self.weights - _squared_norms(self.factors) / 2
        factor_sums = np.zeros((self.factors.shape[1], n_rows))
        for total, factor in zip(factor_sums, self.factors.T, strict=True):
            total[:] = np.bincount(rows, factor[features], n_rows)
        linear = self.bias + np.bincount(rows, adjusted_weights[features], n_rows)
        return linear + (factor_sums**2).sum(axis=0) / 2, factor_sums

    def used(self) -> np.ndarray:
        """Return a mask of the features with a non-zero weight or factor."""
        return (self.weights != 0) | self.factors.any(axis=1)

    def only(self, features: np.ndarray) -> "FactorizationMachine":
        """Return a model restricted to the given features."""
        return FactorizationMachine(
            self.bias, self.weights[features], self.factors[features]
        )

    @classmethod
    def fit(
        cls,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        n_features: int,
        training: TrainingConfig,
        extra_penalties: np.ndarray | float = 0.0,
    ) -> "FactorizationMachine":
        """Minimise log loss on feature lists, using proximal AdaGrad on class-balanced batches.

        Regularisation, including the per-feature `extra_penalties`, sets the weight and factors of
        uninformative features to exactly zero, so that long texts do not accumulate noise. Such a
        feature stays inactive until a full pass finds that its gradient exceeds its penalty.
        `labels` must contain both classes.
        """
        state = _TrainingState(examples, labels, n_features, training, extra_penalties)
        active = np.ones(n_features, bool)
        next_full_pass = _WARM_UP_STEPS
        for step in range(0, training.steps, _STEPS_PER_CHUNK):
            if step == next_full_pass:
                active = active | state.pulled_off_zero()
                next_full_pass = 2 * step
            state.advance(
                active, range(step, min(step + _STEPS_PER_CHUNK, training.steps))
            )
            active = state.machine().used()
        return state.machine()


class _TrainingState:
    """Mutable model parameters and optimiser state used during training."""

    def __init__(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        n_features: int,
        training: TrainingConfig,
        extra_penalties: np.ndarray | float,
    ):
        self._examples = examples
        self._labels = labels
        self._training = training
        self._random = np.random.default_rng(training.seed)
        self._surcharges = np.broadcast_to(np.float32(extra_penalties), n_features)[
            :, None
        ]
        self._shares = np.zeros(n_features, np.float32)
        for features in examples:
            self._shares[features] += 1 / len(examples)
        # Initialise the many rare features near zero so their noise doesn't mask real interactions.
        init_factors = self._random.standard_normal(
            (n_features, training.n_factors), np.float32
        )
        init_factors *= 0.02 * np.sqrt(self._shares)[:, None]
        self._bias = _Parameters.of(np.zeros((1, 1), np.float32))
        self._weights = _Parameters.of(np.zeros((n_features, 1), np.float32))
        self._factors = _Parameters.of(init_factors)

    def machine(self) -> FactorizationMachine:
        return self._machine(self._weights, self._factors)

    def advance(self, active: np.ndarray, steps: range) -> None:
        """Run the given training steps on the active features."""
        training = self._training
        active_ids = np.flatnonzero(active)
        index_map = np.cumsum(active, dtype=np.int32) - 1
        weights = self._weights[active_ids]
        factors = self._factors[active_ids]
        extra_penalties = self._surcharges[active_ids]
        frequencies = self._shares[active_ids]
        class_rows = [np.flatnonzero(self._labels == label) for label in (0, 1)]

        @cache
        def get_active_features(row: int) -> np.ndarray:
            features = self._examples[row]
            return index_map.take(features[active.take(features)])

        for step in steps:
            samples = [
                self._random.choice(rows, training.batch_rows // 2)
                for rows in class_rows
            ]
            batch = np.concatenate(samples)
            rows, features = self._shown(
                [get_active_features(row) for row in batch.tolist()]
            )
            margins, sums = self._machine(weights, factors).margins(
                len(batch), rows, features
            )
            errors = (_sigmoid(margins) - self._labels[batch]) / len(batch)
            # Learn interactions of frequent features before phasing in the rare ones of long texts.
            warmup = min(1, step / _WARM_UP_STEPS)
            feature_scale = frequencies ** (1 - warmup)
            row_scale = (
                np.bincount(rows, feature_scale[features], len(batch))
                / _FULL_STEP_FEATURES
            )
            errors /= np.maximum(1, row_scale)
            grads = np.zeros((1 + training.n_factors, len(active_ids)), np.float32)
            _accumulate_gradients(grads, rows, features, errors, sums)
            grads *= feature_scale
            weight_grads, factor_grads = np.hsplit(grads.T, [1])
            factor_grads -= weight_grads * factors.values
            # The extra penalty decays as a feature's parameters grow.
            decay = 1 + weights.values**2 + _squared_norms(factors.values)[:, None]
            weight_reg, factor_reg = self._penalties(extra_penalties / decay, warmup)
            factors.step(factor_grads, training.factor_rate, factor_reg)
            weights.step(weight_grads, training.rate, weight_reg)
            self._bias.step(errors.sum().reshape(1, 1), training.rate, 0)
        self._weights[active_ids], self._factors[active_ids] = weights, factors

    def pulled_off_zero(self) -> np.ndarray:
        """Return a mask of the features whose gradient over all examples exceeds their penalty."""
        active = self.machine().used()
        index_map = np.cumsum(active) - 1
        model = self.machine().only(active)
        sample_weights = 0.5 / np.bincount(self._labels)[self._labels]
        grads = np.zeros((1 + self._training.n_factors, len(active)), np.float32)
        for batch in slices(np.array([*map(len, self._examples)]), _FEATURE_BATCH_SIZE):
            rows, features = self._shown(self._examples[batch])
            n_rows = batch.stop - batch.start
            is_active = active[features]
            margins, sums = model.margins(
                n_rows, rows[is_active], index_map[features[is_active]]
            )
            errors = (_sigmoid(margins) - self._labels[batch]) * sample_weights[batch]
            _accumulate_gradients(grads, rows, features, errors, sums)
        weight_reg, factor_reg = self._penalties(self._surcharges[:, 0], 1)
        return (np.abs(grads[0]) > weight_reg) | (
            _squared_norms(grads[1:].T) > factor_reg**2
        )

    def _penalties(
        self, extra: np.ndarray, warmup: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and factor penalties, including the per-feature `extra` penalty.

        For factors it ramps up during warm-up, since two zero factors give each other no gradient.
        """
        training = self._training
        weight_reg = training.weight_penalty + extra
        factor_reg = training.factor_penalty + extra * (
            warmup**3 * training.n_factors**0.5
        )
        return weight_reg / len(self._labels), factor_reg / len(self._labels)

    def _shown(self, examples: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Apply dropout and return the remaining (row, feature) index pairs."""
        rows = np.repeat(np.arange(len(examples)), [*map(len, examples)])
        draws = self._random.integers(256, size=len(rows), dtype=np.uint8)
        keep_mask = draws >= round(256 * self._training.dropout)
        return rows[keep_mask], np.concatenate(examples)[keep_mask].astype(np.intp)

    def _machine(
        self, weights: "_Parameters", factors: "_Parameters"
    ) -> FactorizationMachine:
        return FactorizationMachine(
            self._bias.values.item(), weights.values[:, 0], factors.values
        )


@dataclass
class _Parameters:
    """A parameter matrix with per-row AdaGrad step sizes and row-wise group lasso shrinkage."""

    values: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "_Parameters":
        return cls(
            np.asfortranarray(values), np.full((len(values), 1), 1e-3, np.float32)
        )

    def __getitem__(self, rows: np.ndarray) -> "_Parameters":
        return _Parameters(np.asfortranarray(self.values[rows]), self.squares[rows])

    def __setitem__(self, rows: np.ndarray, subset: "_Parameters") -> None:
        self.values[rows], self.squares[rows] = subset.values, subset.squares

    def step(
        self, gradient: np.ndarray, learning_rate: float, penalty: np.ndarray | float
    ) -> None:
        self.squares += _squared_norms(gradient)[:, None]
        step_size = learning_rate / np.sqrt(self.squares)
        self.values -= step_size * gradient
        norms = np.sqrt(_squared_norms(self.values))[:, None]
        self.values *= np.maximum(0, 1 - step_size * penalty / np.maximum(norms, 1e-12))


def _accumulate_gradients(
    grads: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    errors: np.ndarray,
    sums: np.ndarray,
) -> None:
    """Accumulate row errors and their products with the factor sums into `grads`, per feature."""
    for grad, row_grads in zip(
        grads, np.float32([errors, *(errors * sums)]), strict=True
    ):
        np.add.at(grad, features, row_grads[rows])


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
