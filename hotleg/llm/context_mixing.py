"""A bit-level logistic context-mixing model of text.

See Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005).

- Six *predictors* look up how often a 0 and a 1 followed the previous 0 to 5 bytes and the
  preceding bits of the current byte. Each context has its own counters.
- The *mixer* computes a weighted sum of their logits. Its weights are gated: each predictor's
  weight is selected by the number of previously seen contexts and its own quantized count.
- An *adaptive probability map* refines the sum, with one curve per bit prefix of the current byte.

The mixer and the map are trained online, with a gradient update after each mini-batch.

The unit of work is an *n-gram*: a byte and the five before it, packed as a little-endian integer.
The predictors' ``bit_counts`` array has the axes (n-gram, predictor, bit position, bit value).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hotleg.llm.arrays import (
    byte_view,
    sliding_uint64,
    sizes_to_parent_indices,
    concat_ranges,
    run_starts,
    splitmix64,
)

CONTEXT_BYTES = 5
GRAM_BITS = 8 * (CONTEXT_BYTES + 1)
# Never occurs in UTF-8. Pads the start of each text and is predicted once as its end marker.
_BOUNDARY = 0xFF

_PREDICTORS = CONTEXT_BYTES + 1
_LEVELS = 10
_KNOTS = 17
_MIXER_SIZE = (_PREDICTORS + 1) * _PREDICTORS * _LEVELS
_PRIOR = 0.1
_MAX_LOGIT = 12.0
_GRAMS_PER_UPDATE = 128
_GRAMS_PER_BATCH = 2048
_LEARNING_RATE = 0.04


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an ASCII-lowercased n-gram per byte and end marker, and each text's start index."""
    data, offsets = byte_view(texts)
    padded = np.insert(data, np.repeat(offsets, CONTEXT_BYTES), _BOUNDARY)
    ngrams = sliding_uint64(np.frombuffer(padded.tobytes().lower(), np.uint8))
    text_indices = np.arange(len(texts))
    positions = concat_ranges(
        offsets[:-1] + CONTEXT_BYTES * text_indices, np.diff(offsets) + 1
    )
    return ngrams.take(positions) & (2**GRAM_BITS - 1), offsets[:-1] + text_indices


def count_bits(
    contexts: np.ndarray, next_bytes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Count zeros and ones at each bit of each byte, grouped by context and preceding bits.

    Each row counts how often a byte followed a context. Rows must be contiguous by context and
    sorted by byte within each context.
    """
    bit_counts = np.empty((len(counts), 8, 2), np.float32)
    for bit in range(8):
        starts = run_starts(contexts, next_bytes >> 8 - bit)
        ones = counts * (next_bytes >> 7 - bit & 1)
        totals = np.add.reduceat(np.column_stack([counts - ones, ones]), starts)
        bit_counts[:, bit] = totals.repeat(np.diff(starts, append=len(counts)), axis=0)
    return bit_counts


def initial_parameters() -> np.ndarray:
    """Return uniform mixer weights followed by zero-initialized map corrections."""
    return np.concatenate([np.full(_MIXER_SIZE, 0.2), np.zeros(256 * _KNOTS)]).astype(
        np.float32
    )


def train_online(
    bit_counts: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the parameters with one AdaGrad pass over the counted n-grams, shuffled by hash.

    A frequent n-gram is repeated, with its weight split across the repeats. Each prediction uses
    leave-one-out counts, so the weights of long contexts reflect how well they generalize to
    unseen text.
    """
    repeats = np.ceil(counts / counts.mean()).astype(np.int64)
    ngram_indices = sizes_to_parent_indices(repeats)
    repeat_indices = concat_ranges(0, repeats).view(np.uint64)
    ngram_indices = ngram_indices[
        np.argsort(splitmix64(splitmix64(ngrams[ngram_indices]) + repeat_indices))
    ]
    sample_weights = (counts / repeats / counts.mean()).astype(np.float32)

    parameters = initial_parameters()
    squared_grad_sum = np.ones(len(parameters))
    for start in range(0, len(ngram_indices), _GRAMS_PER_UPDATE):
        batch = ngram_indices[start : start + _GRAMS_PER_UPDATE]
        prediction = _predict(
            ngrams[batch], bit_counts[batch], parameters, is_counted=True
        )
        grad = prediction.slope(sample_weights[batch], len(parameters))
        squared_grad_sum += grad**2
        parameters -= _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return parameters


def code_lengths(
    ngrams: np.ndarray, bit_counts: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Return the code length, in bits, of the last byte of each n-gram."""
    split_indices = range(_GRAMS_PER_BATCH, len(ngrams), _GRAMS_PER_BATCH)
    batches = zip(np.split(ngrams, split_indices), np.split(bit_counts, split_indices))
    return np.concatenate([_predict(*batch, parameters).costs() for batch in batches])


@dataclass(frozen=True)
class _Prediction:
    """Forward-pass results for a batch. Axes are predictor (where present), n-gram and bit."""

    bits: np.ndarray
    opinions: np.ndarray
    weights: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    past_knot: np.ndarray
    refined: np.ndarray

    def costs(self) -> np.ndarray:
        return np.log(1 + np.exp((1 - 2 * self.bits) * self.refined)).sum(
            axis=1
        ) / np.log(2)

    def slope(self, sample_weights: np.ndarray, size: int) -> np.ndarray:
        """Compute the log-loss gradient, using mixed logits for the mixer and refined for the map."""
        mixer_error, map_error = (
            (1 / (1 + np.exp(-logits)) - self.bits) * sample_weights[:, None]
            for logits in (self.mixed, self.refined)
        )
        indices = [self.weights, self.knots, self.knots + 1]
        grads = [
            mixer_error * self.opinions,
            map_error * (1 - self.past_knot),
            map_error * self.past_knot,
        ]
        return np.bincount(
            np.concatenate(indices, None), np.concatenate(grads, None), size
        )


def _predict(
    ngrams: np.ndarray,
    bit_counts: np.ndarray,
    parameters: np.ndarray,
    is_counted: bool = False,
) -> _Prediction:
    bits = _bits(ngrams).astype(np.float32)
    bit_counts = np.ascontiguousarray(bit_counts.swapaxes(0, 1))
    zeros = bit_counts[..., 0] - is_counted * (1 - bits)
    ones = bit_counts[..., 1] - is_counted * bits
    logits = np.log((ones + _PRIOR) / (zeros + _PRIOR))

    # Read each integer count's bit length from its float32 exponent.
    levels = (((zeros + ones).view(np.int32) >> 23) - 126).clip(0, _LEVELS - 1)
    gates = np.count_nonzero(levels, axis=0) * _PREDICTORS
    weight_indices = (gates + np.arange(_PREDICTORS)[:, None, None]) * _LEVELS + levels
    mixed = (
        (parameters.take(weight_indices) * logits)
        .sum(axis=0)
        .clip(-_MAX_LOGIT, _MAX_LOGIT)
    )

    position = (mixed + _MAX_LOGIT) * ((_KNOTS - 1.001) / (2 * _MAX_LOGIT))
    prefixes = (256 | _last_bytes(ngrams)[:, None]) >> np.arange(8, 0, -1)
    knots = _MIXER_SIZE + prefixes * _KNOTS + position.astype(int)
    frac = position - np.floor(position)
    correction = parameters.take(knots) * (1 - frac) + parameters.take(knots + 1) * frac
    refined = (mixed + correction).clip(-_MAX_LOGIT, _MAX_LOGIT)
    return _Prediction(bits, logits, weight_indices, mixed, knots, frac, refined)


def _last_bytes(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> 8 * CONTEXT_BYTES).view(np.int64)


def _bits(ngrams: np.ndarray) -> np.ndarray:
    return _last_bytes(ngrams)[:, None] >> np.arange(7, -1, -1) & 1
