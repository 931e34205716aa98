"""A skip-chain conditional random field (Sutton and McCallum 2004) over the tokens of whole documents.

In addition to the linear chain, a skip edge links each capitalised word or long number to the next similar token in its
document, at any distance. All skip edges share one potential, so a mention with informative context propagates its
label to mentions without it. Skip edges create cycles, so inference uses loopy belief propagation; training computes
its expected counts from the same beliefs.

Arrays over labels and tokens have shape (labels, tokens), so message passing is vectorised over all tokens in a batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from datalathe.llm.arrays import offsets_to_segment_ids, ranges, sort_order
from datalathe.llm.texts import Words, lookup_indices
from datalathe.llm.word_classes import CLASS_COUNT, classify_words

# Context window offsets for the word and shape features.
CONTEXT = (-3, -2, -1, 0, 1, 2)
# Context window offsets for the word class bigram features.
CLASS_CONTEXT = (-2, -1, 0, 1)
# If beliefs have not converged after PLAIN_ROUNDS undamped iterations, continue with damping up to MAX_ROUNDS.
PLAIN_ROUNDS, MAX_ROUNDS = 30, 600
TOLERANCE = 0.01
PENALTY = 0.01
STEP_SIZE = 0.6

# A word that occurs three times at the same short interval is repetitive noise. Such mentions are not independent
# evidence, and edges between them would make beliefs self-reinforcing, so they are flagged with a feature instead.
_LONGEST_LOOP = 24
_REACH = max(map(abs, CONTEXT))
_ROUNDS_PER_CHECK = 3
_OUTSIDE_TEXT, _SIGN, _LOWER, _TITLE, _UPPER, _INITIAL, _MIXED, _UPPER_CODE, _DIGITS = (
    range(9)
)
_LONGEST_DIGITS = 12
_SHAPES = _DIGITS + _LONGEST_DIGITS


@dataclass(frozen=True)
class TokenGraph:
    """A graph of document tokens. ``features`` has one row per template; skip edges go from ``earlier`` to ``later``."""

    features: np.ndarray
    bounds: np.ndarray
    earlier: np.ndarray
    later: np.ndarray

    @classmethod
    def of(
        cls, tokens: Words, vocabulary: pa.Array, unlinked_words: pa.Array
    ) -> "TokenGraph":
        """Build the features and skip edges for a batch of tokenised documents.

        Words outside ``vocabulary`` are represented only by shape and word class. ``unlinked_words`` get no skip edges.
        """
        lowercased = pc.utf8_lower(tokens.spellings)
        lengths = pc.utf8_length(tokens.spellings).to_numpy()
        shapes = _token_shapes(tokens.spellings, lengths)
        word_ids = lookup_indices(lowercased, vocabulary) + 1
        doc_ids = offsets_to_segment_ids(tokens.bounds)
        positions = np.arange(len(doc_ids)) + _REACH * (doc_ids + 1)
        padded_shapes, padded_words, padded_classes = np.zeros(
            (3, len(doc_ids) + _REACH * len(tokens.bounds)), np.int32
        )
        padded_shapes[positions], padded_words[positions] = (
            shapes[tokens.ids],
            word_ids[tokens.ids],
        )
        shape_bigrams = padded_shapes * _SHAPES + np.roll(padded_shapes, -1)
        features = [
            values.take(positions + offset)
            for values in (padded_words, shape_bigrams)
            for offset in CONTEXT
        ]
        padded_classes[positions] = classify_words(tokens.spellings)[tokens.ids]
        class_bigrams = padded_classes * CLASS_COUNT + np.roll(padded_classes, -1)
        features += [class_bigrams.take(positions + offset) for offset in CLASS_CONTEXT]

        stem_ids = pc.utf8_rtrim(lowercased, "s").dictionary_encode().indices.to_numpy()
        candidates = np.flatnonzero(~np.isin(shapes, [_SIGN, _LOWER])[tokens.ids])
        keys = doc_ids[candidates] * len(stem_ids) + stem_ids[tokens.ids[candidates]]
        order = sort_order(keys)
        is_similar = np.diff(keys[order]) == 0
        skip_src = candidates[order[:-1][is_similar]]
        skip_dst = candidates[order[1:][is_similar]]

        gaps = skip_dst - skip_src
        repeat_flags = np.zeros(len(doc_ids), np.int32)
        repeat_edges = np.flatnonzero(
            (skip_dst[:-1] == skip_src[1:])
            & (gaps[:-1] == gaps[1:])
            & (gaps[1:] <= _LONGEST_LOOP)
        )
        repeat_flags[skip_src[repeat_edges]] = repeat_flags[skip_dst[repeat_edges]] = (
            repeat_flags[skip_dst[repeat_edges + 1]]
        ) = 1
        is_linkable = (lengths >= 3) & (lookup_indices(lowercased, unlinked_words) < 0)
        is_edge = (
            is_linkable[tokens.ids[skip_dst]]
            & (gaps > 1)
            & (repeat_flags[skip_src] + repeat_flags[skip_dst] < 2)
        )
        return cls(
            np.array([*features, repeat_flags]),
            tokens.bounds,
            skip_src[is_edge],
            skip_dst[is_edge],
        )


# A graph with the ground-truth label of each token.
LabelledGraph = tuple[TokenGraph, np.ndarray]


class _Messages(NamedTuple):
    """Messages to each token from its left and right neighbours, and in both directions along each skip edge."""

    from_left: np.ndarray
    from_right: np.ndarray
    onward: np.ndarray
    backward: np.ndarray


@dataclass(frozen=True)
class SkipChainField:
    """CRF log potentials: ``unary`` indexed by template, feature value and label; ``chain`` and ``skip`` by label pair."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[LabelledGraph], vocab_size: int, labels: int, epochs: int
    ) -> "SkipChainField":
        """Maximise the L2-regularised likelihood of the token labels with AdaGrad, taking one step per batch."""
        num_templates = 2 * len(CONTEXT) + len(CLASS_CONTEXT) + 1
        shapes = (
            (num_templates, max(vocab_size + 1, _SHAPES**2), labels),
            (labels, labels),
            (labels, labels),
        )
        weights = [np.zeros(shape, np.float32) for shape in shapes]
        model = cls(*weights)
        squared_grad_sums = [np.ones(shape) for shape in shapes]
        for graph, true_labels in list(batches) * epochs:
            for weight, squared_grad_sum, gradient in zip(
                weights, squared_grad_sums, model._gradients(graph, true_labels)
            ):
                gradient = gradient - PENALTY * weight
                squared_grad_sum += gradient**2
                weight += STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
        return model

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return self.infer(graph)[0]

    def infer(self, graph: TokenGraph) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`marginals` and whether each document converged within ``MAX_ROUNDS`` iterations."""
        potentials = self._potentials(graph)
        lengths = np.diff(graph.bounds)
        lengths = lengths[lengths > 0]
        skip_src = graph.earlier
        skip_dst = graph.later
        messages, marginals, active = (
            _init_messages(potentials, skip_src),
            np.empty_like(potentials),
            np.arange(graph.bounds[-1]),
        )
        for iteration in range(0, MAX_ROUNDS, _ROUNDS_PER_CHECK):
            if not len(active):
                break
            doc_starts = np.cumsum(lengths) - lengths
            recent_beliefs = []
            for remaining in reversed(range(_ROUNDS_PER_CHECK)):
                new_messages = self._pass(
                    potentials, doc_starts, skip_src, skip_dst, messages
                )
                damped = ((old + new) / 2 for old, new in zip(messages, new_messages))
                messages = (
                    new_messages if iteration < PLAIN_ROUNDS else _Messages(*damped)
                )
                if remaining < 2:
                    recent_beliefs.append(
                        _normalize_columns(
                            _compute_beliefs(potentials, skip_src, skip_dst, messages)
                        )
                    )
            marginals[:, active] = recent_beliefs[1]
            is_unconverged = (
                np.maximum.reduceat(
                    np.abs(recent_beliefs[1] - recent_beliefs[0]).max(axis=0),
                    doc_starts,
                )
                > TOLERANCE
            )
            tokens = ranges(doc_starts[is_unconverged], lengths[is_unconverged])
            edges = np.flatnonzero(np.repeat(is_unconverged, lengths)[skip_dst])
            skip_src = np.searchsorted(tokens, skip_src[edges])
            skip_dst = np.searchsorted(tokens, skip_dst[edges])
            message_indices = tokens, tokens, edges, edges
            messages = _Messages(
                *(
                    message.take(indices, axis=1)
                    for message, indices in zip(messages, message_indices)
                )
            )
            potentials = potentials.take(tokens, axis=1)
            lengths = lengths[is_unconverged]
            active = active[tokens]
        return marginals, np.diff(np.searchsorted(active, graph.bounds)) == 0

    def _potentials(self, graph: TokenGraph) -> np.ndarray:
        scores = np.zeros((graph.features.shape[1], len(self.chain)), np.float32)
        for weights, values in zip(self.unary, graph.features):
            scores += weights.take(values, axis=0)
        scores = np.ascontiguousarray(scores.T)
        return np.exp(np.maximum(scores - scores.max(axis=0), -25))

    def _pass(
        self,
        potentials: np.ndarray,
        doc_starts: np.ndarray,
        skip_src: np.ndarray,
        skip_dst: np.ndarray,
        messages: _Messages,
    ) -> _Messages:
        """Run one synchronous belief propagation iteration. Each message excludes the one received from its target."""
        chain = np.exp(self.chain)
        skip = np.exp(self.skip)
        local_potentials = _apply_skip_messages(
            potentials, skip_src, skip_dst, messages
        )
        rightward = local_potentials * messages.from_left
        leftward = local_potentials * messages.from_right
        from_left = np.roll(_normalize_columns(chain.T @ rightward), 1, axis=1)
        from_right = np.roll(_normalize_columns(chain @ leftward), -1, axis=1)
        from_left[:, doc_starts] = from_right[:, doc_starts - 1] = 1
        src_beliefs, dst_beliefs = (
            rightward.take(nodes, 1) * messages.from_right.take(nodes, 1)
            for nodes in (skip_src, skip_dst)
        )
        forward = skip.T @ (src_beliefs / messages.backward)
        backward = skip @ (dst_beliefs / messages.onward)
        return _Messages(
            from_left,
            from_right,
            _normalize_columns(forward),
            _normalize_columns(backward),
        )

    def _gradients(
        self, graph: TokenGraph, true_labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the unary, chain and skip gradients, computed as observed minus expected feature counts."""
        potentials = self._potentials(graph)
        doc_starts = graph.bounds[:-1][np.diff(graph.bounds) > 0]
        messages = _init_messages(potentials, graph.earlier)
        for _ in range(3 * _ROUNDS_PER_CHECK):
            messages = self._pass(
                potentials, doc_starts, graph.earlier, graph.later, messages
            )
        beliefs = _normalize_columns(
            _compute_beliefs(potentials, graph.earlier, graph.later, messages)
        )
        observed = np.eye(len(self.chain), dtype=np.float32)[:, true_labels]

        def compute_pairwise_gradient(
            weights: np.ndarray,
            left: np.ndarray,
            right: np.ndarray,
            to_left: np.ndarray,
            to_right: np.ndarray,
        ):
            left_beliefs = beliefs[:, left] / to_left
            right_beliefs = beliefs[:, right] / to_right
            potential = np.exp(weights)
            expected = potential * (
                (
                    left_beliefs
                    / (left_beliefs * (potential @ right_beliefs)).sum(axis=0)
                )
                @ right_beliefs.T
            )
            return observed[:, left] @ observed[:, right].T - expected

        residuals = observed - beliefs
        chain_dst = np.delete(np.arange(len(true_labels)), doc_starts)
        unary_grad = [
            [
                np.bincount(values, residual, self.unary.shape[1])
                for residual in residuals
            ]
            for values in graph.features
        ]
        chain_grad = compute_pairwise_gradient(
            self.chain,
            chain_dst - 1,
            chain_dst,
            messages.from_right[:, chain_dst - 1],
            messages.from_left[:, chain_dst],
        )
        skip_grad = compute_pairwise_gradient(
            self.skip, graph.earlier, graph.later, messages.backward, messages.onward
        )
        return [
            np.transpose(unary_grad, (0, 2, 1)),
            chain_grad,
            skip_grad + skip_grad.T,
        ]


def _init_messages(potentials: np.ndarray, edges: np.ndarray) -> _Messages:
    chain_messages = np.ones_like(potentials)
    skip_messages = np.ones((len(potentials), len(edges)), np.float32)
    return _Messages(chain_messages, chain_messages, skip_messages, skip_messages)


def _apply_skip_messages(
    potentials: np.ndarray,
    skip_src: np.ndarray,
    skip_dst: np.ndarray,
    messages: _Messages,
) -> np.ndarray:
    local_potentials = potentials.copy()
    local_potentials[:, skip_dst] *= messages.onward
    local_potentials[:, skip_src] *= messages.backward
    return local_potentials


def _compute_beliefs(
    potentials: np.ndarray,
    skip_src: np.ndarray,
    skip_dst: np.ndarray,
    messages: _Messages,
) -> np.ndarray:
    return (
        _apply_skip_messages(potentials, skip_src, skip_dst, messages)
        * messages.from_left
        * messages.from_right
    )


def _normalize_columns(weights: np.ndarray) -> np.ndarray:
    """Scale each column in place to sum to 1. A small epsilon prevents division by zero later."""
    weights += np.float32(1e-30)
    weights *= 1 / weights.sum(axis=0)
    return weights


def _token_shapes(words: pa.Array, lengths: np.ndarray) -> np.ndarray:
    predicates = pc.utf8_is_digit, pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_title
    is_digit, is_alpha, is_upper, is_title = (
        predicate(words).to_numpy(zero_copy_only=False) for predicate in predicates
    )
    cases = [
        (is_digit, _DIGITS - 1 + np.minimum(lengths, _LONGEST_DIGITS)),
        (is_alpha & is_upper, np.where(lengths == 1, _INITIAL, _UPPER)),
        (is_alpha & is_title, _TITLE),
        (is_alpha, _LOWER),
        (lengths == 1, _SIGN),
        (is_upper, _UPPER_CODE),
    ]
    return np.select(*zip(*cases), default=_MIXED)
