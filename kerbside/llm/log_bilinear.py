"""A log-bilinear trigram model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two preceding symbols are multiplied by their position matrices and summed to predict the next
embedding. A symbol's probability is proportional to its unigram probability times the exponential of its score: the dot
product of its target embedding with the prediction, plus a bias.
"""

from dataclasses import dataclass

import numpy as np

BOUNDARY = 0

_DIMENSIONS = 16
_NOISE_SAMPLES = 12
# Tokens in a group share noise samples, so the noise terms reduce to small matrix multiplications.
_GROUP_TOKENS = 64
_BATCH_TOKENS = 32 * _GROUP_TOKENS
_SCORING_BATCH_SIZE = 1 << 14


def trigrams(symbols: np.ndarray) -> np.ndarray:
    """Return the trigram ending at each symbol. Each text ends in ``BOUNDARY``, and contexts never span texts."""
    padded = np.concatenate([np.full(2, BOUNDARY, symbols.dtype), symbols])
    return np.column_stack(
        [
            np.where(padded[1:-1] == BOUNDARY, BOUNDARY, padded[:-2]),
            padded[1:-1],
            symbols,
        ]
    )


@dataclass(frozen=True)
class LogBilinear:
    """Trigram model with ``unigram`` probabilities (also the noise distribution) and a flat ``parameters`` vector."""

    unigram: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(cls, unigram: np.ndarray) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution in every context."""
        model = cls(
            unigram,
            np.zeros(
                (2 * _DIMENSIONS + 1) * len(unigram) + 2 * _DIMENSIONS**2, np.float32
            ),
        )
        contexts, positions, _, _ = model._parts(model.parameters)
        contexts[:] = np.random.default_rng(0).normal(0, 0.2, contexts.shape)
        positions[:] = np.vstack([0.5 * np.eye(_DIMENSIONS), np.eye(_DIMENSIONS)])
        return model

    def learn(
        self,
        examples: np.ndarray,
        grad_sq_sum: np.ndarray,
        lr: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad pass over the trigram ``examples``, updating the parameters and ``grad_sq_sum`` in place."""
        n_steps = -(-len(examples) // _BATCH_TOKENS)
        noise_cdf = np.cumsum(self.unigram)[:-1]
        for step in range(n_steps):
            # Striding spreads a batch over many texts. The last group is padded with rows from the start of the batch.
            batch = examples[step::n_steps].astype(np.intp)
            n_groups = -(-len(batch) // _GROUP_TOKENS)
            noise = np.searchsorted(noise_cdf, rng.random((n_groups, _NOISE_SAMPLES)))
            gradient = self.gradient(
                np.resize(batch, (n_groups, _GROUP_TOKENS, 3)), noise
            )
            grad_sq_sum += gradient * gradient
            self.parameters[:] += lr * gradient / np.sqrt(grad_sq_sum)

    def gradient(self, groups: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the NCE log-likelihood gradient for each group's true symbols against its ``noise`` samples."""
        contexts, positions, targets, biases = self._parts(self.parameters)
        context_ids = groups[..., :2]
        true_ids = groups[..., 2]
        context_vecs = contexts.take(context_ids, axis=0).reshape(-1, 2 * _DIMENSIONS)
        predicted = (context_vecs @ positions).reshape(*true_ids.shape, _DIMENSIONS)
        true_vecs = targets.take(true_ids, axis=0)
        noise_vecs = targets.take(noise, axis=0)

        # The unigram probability is a factor of both the model and noise distributions, so it cancels in the odds.
        offsets = biases - np.float32(np.log(noise.shape[1]))
        true_errors = 0.5 - 0.5 * np.tanh(
            0.5 * (np.einsum("gtd,gtd->gt", predicted, true_vecs) + offsets[true_ids])
        )
        noise_errors = -0.5 - 0.5 * np.tanh(
            0.5 * (predicted @ noise_vecs.mT + offsets[noise][:, None])
        )
        grad_predicted = (
            true_errors[..., None] * true_vecs + noise_errors @ noise_vecs
        ).reshape(-1, _DIMENSIONS)

        # Avoid zeros_like: add.at is many times slower on an unpickled dtype object.
        gradient = np.zeros(len(self.parameters), self.parameters.dtype.type)
        grad_contexts, grad_positions, grad_targets, grad_biases = self._parts(gradient)
        grad_positions[:] = context_vecs.T @ grad_predicted
        _scatter_add_rows(grad_contexts, context_ids, grad_predicted @ positions.T)
        _scatter_add_rows(grad_targets, true_ids, true_errors[..., None] * predicted)
        _scatter_add_rows(grad_targets, noise, noise_errors.mT @ predicted)
        np.add.at(grad_biases, true_ids.ravel(), true_errors.ravel())
        np.add.at(grad_biases, noise.ravel(), noise_errors.sum(axis=1).ravel())
        return gradient

    def log_normalisers(self) -> np.ndarray:
        """Compute the exact log normalising constant for every two-symbol context.

        The exponential factorises over the two positions, so one matrix multiplication covers all contexts.
        """
        contexts, positions, targets, biases = self._parts(
            self.parameters.astype(np.float64)
        )
        lag2_factors, lag1_factors = (
            np.exp(contexts @ matrix @ targets.T) for matrix in np.split(positions, 2)
        )
        lag2_factors *= self.unigram * np.exp(biases)
        return np.log(lag2_factors @ lag1_factors.T).astype(np.float32)

    def log_probabilities(
        self, examples: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each trigram's last symbol given its context."""
        contexts, positions, targets, biases = self._parts(self.parameters)
        log_probs = (np.log(self.unigram) + biases)[examples[:, 2]] - log_normalisers[
            examples[:, 0], examples[:, 1]
        ]
        for start in range(0, len(examples), _SCORING_BATCH_SIZE):
            batch = examples[start : start + _SCORING_BATCH_SIZE]
            predicted = (
                contexts.take(batch[:, :2], axis=0).reshape(-1, 2 * _DIMENSIONS)
                @ positions
            )
            log_probs[start : start + len(batch)] += np.einsum(
                "td,td->t", predicted, targets.take(batch[:, 2], axis=0)
            )
        return log_probs

    def _parts(self, vector: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the context embeddings, stacked position matrices, target embeddings and biases."""
        vocab_size = len(self.unigram)
        rows = vector[:-vocab_size].reshape(-1, _DIMENSIONS)
        return (
            rows[:vocab_size],
            rows[vocab_size:-vocab_size],
            rows[-vocab_size:],
            vector[-vocab_size:],
        )


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = (
        row_indices.reshape(-1, 1) * _DIMENSIONS + np.arange(_DIMENSIONS)
    ).ravel()
    np.add.at(table.reshape(-1), flat_indices, values.ravel())
