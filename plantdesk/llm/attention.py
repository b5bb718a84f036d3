"""Multiple-instance classifier with gated attention (Ilse, Tomczak and Welling, 2018).

Each text is a bag of passages, and each passage is encoded as ``h = tanh(W x)``. Attention weights
are a softmax of ``w · (tanh(V h) * sigmoid(U h))`` over the bag. The weighted sum of the encodings
is scored by logistic regression. The network is trained end to end on bag-level labels only.
"""

from typing import NamedTuple, Self

import numpy as np

from plantdesk.llm.arrays import lengths_to_offsets, get_parent_indices, concat_ranges
from plantdesk.llm.passages import PassageBags

_ENCODING_UNITS, _ATTENTION_UNITS = 32, 16
_STEPS, _BAGS_PER_STEP = 800, 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 1e-4
# Decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = 0.9, 0.999


class ForwardPass(NamedTuple):
    """Forward pass activations. The first four are per passage and the last two are per bag."""

    encodings: np.ndarray
    relevance: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """Weight matrices of the five layers. The last row of each is its bias."""

    encoder: np.ndarray
    relevance: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, feature_count: int, rng: np.random.Generator) -> Self:
        """Initialise a network that scores every bag 0.5."""

        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.standard_normal((fan_in + 1, fan_out)) / np.sqrt(fan_in)

        return cls(
            init_layer(feature_count, _ENCODING_UNITS),
            init_layer(_ENCODING_UNITS, _ATTENTION_UNITS),
            init_layer(_ENCODING_UNITS, _ATTENTION_UNITS),
            init_layer(_ATTENTION_UNITS, 1),
            np.zeros((_ENCODING_UNITS + 1, 1)),
        )

    def forward(self, bags: PassageBags) -> ForwardPass:
        bag_offsets = lengths_to_offsets(bags.sizes)[:-1]
        bag_indices = get_parent_indices(bags.sizes)
        encodings = np.tanh(_apply_linear(self.encoder, bags.features))
        relevance = np.tanh(_apply_linear(self.relevance, encodings))
        gates = _sigmoid(_apply_linear(self.gate, encodings))
        logits = _apply_linear(self.attention, relevance * gates)
        attention = np.exp(
            logits - np.maximum.reduceat(logits, bag_offsets)[bag_indices]
        )
        attention /= np.add.reduceat(attention, bag_offsets)[bag_indices]
        pooled = np.add.reduceat(attention * encodings, bag_offsets)
        scores = _sigmoid(_apply_linear(self.output, pooled))[:, 0]
        return ForwardPass(encodings, relevance, gates, attention, pooled, scores)

    def gradient(self, bags: PassageBags, labels: np.ndarray) -> Self:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        encodings, relevance, gates, attention, pooled, scores = self.forward(bags)
        bag_indices = get_parent_indices(bags.sizes)
        grad_output = (scores - labels)[:, None] / len(labels)
        grad_pooled = (grad_output @ self.output[:-1].T)[bag_indices]
        grad_logits = attention * ((encodings - pooled[bag_indices]) * grad_pooled).sum(
            axis=1, keepdims=True
        )
        grad_gated = grad_logits @ self.attention[:-1].T
        grad_relevance = grad_gated * gates * (1 - relevance**2)
        grad_gate = grad_gated * relevance * gates * (1 - gates)
        grad_via_attention = (
            grad_relevance @ self.relevance[:-1].T + grad_gate @ self.gate[:-1].T
        )
        grad_encoder = (attention * grad_pooled + grad_via_attention) * (
            1 - encodings**2
        )
        return AttentionNetwork(
            _compute_layer_gradient(bags.features, grad_encoder),
            _compute_layer_gradient(encodings, grad_relevance),
            _compute_layer_gradient(encodings, grad_gate),
            _compute_layer_gradient(relevance * gates, grad_logits),
            _compute_layer_gradient(pooled, grad_output),
        )


def fit_network(
    bags: PassageBags, labels: np.ndarray, seed: int = 0
) -> AttentionNetwork:
    """Minimise the cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.untrained(bags.features.shape[1], rng)
    if not len(labels):
        return network
    bag_offsets = lengths_to_offsets(bags.sizes)
    feature_means = bags.features.mean(axis=0, dtype=np.float64)
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BAGS_PER_STEP)
        features = (
            bags.features[
                concat_ranges(bag_offsets[batch_indices], bags.sizes[batch_indices])
            ]
            - feature_means
        )
        grads = network.gradient(
            PassageBags(features, bags.sizes[batch_indices]), labels[batch_indices]
        )
        bias_correction = np.sqrt(1 - _ADAM_BETAS[1] ** step) / (
            1 - _ADAM_BETAS[0] ** step
        )
        step_size = _LEARNING_RATE * (1 - step / _STEPS) * bias_correction
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            grad += _WEIGHT_DECAY * weights
            first_moment += (1 - _ADAM_BETAS[0]) * (grad - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    # Fold the mean centring into the encoder bias so that inference can use uncentred features.
    network.encoder[-1] -= feature_means @ network.encoder[:-1]
    return network


def _apply_linear(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return inputs @ layer[:-1] + layer[-1]


def _compute_layer_gradient(inputs: np.ndarray, grad_outputs: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ grad_outputs, grad_outputs.sum(axis=0)])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
