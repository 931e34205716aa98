"""Extract nested phrases from sentences with a shift-reduce parser trained on a dependency treebank.

The parser uses arc-hybrid transitions: it either shifts the next token onto the stack, or attaches the top of the stack
to the next token (left-arc) or to the one below it (right-arc) (Kuhlmann, Gómez-Rodríguez and Satta 2011). An attached
token's span is complete, and the action's label encodes the phrases that it forms. A sentence therefore takes two
transitions per token, and its phrases are always nested or disjoint. The action classifier is trained with Spark ML,
and each task parses a whole batch of sentences at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    posexplode,
    when,
)

from datalathe.functions.vectors import from_matrix
from datalathe.operators.annotation import (
    CLAUSE_TAGS,
    MODIFIER_TAGS,
    Labeller,
    fit_tagger,
    treebank_tokens,
    with_tags,
)
from datalathe.runtime import broadcast_model, default_partition_count

# The dependency relations whose spans form each phrase type. A 'VP' runs from a verb to the end of its span.
PHRASE_ROLES = {
    "NP": ["nsubj", "obj"],
    "PP": ["obl", "nmod"],
    "S": ["root", "advcl", "parataxis"],
}
PHRASE_TYPES = [*PHRASE_ROLES, "VP"]
# Rarer features and actions come mostly from annotation errors, and would make the model many times larger.
MIN_CLUES, MIN_ACTION_SHARE = 6, 0.001
# A token's label is a bitmask: one bit per phrase type, and one for punctuation, which never extends a span.
_VERB_BIT = len(PHRASE_ROLES)
_PUNCTUATION_BIT = len(PHRASE_TYPES)
# An action is encoded as move + _MOVES * label.
_SHIFT, _TO_NEXT, _TO_BELOW, _MOVES = range(4)

# Feature templates. s0 is the top of the stack and b0 the next token in the buffer. 'first' is the start of a token's
# current span, and 'left' and 'right' are the labels of its outermost children. 'noun' is the next token that isn't a
# modifier, and 'mark' the next token with a tag in CLAUSE_TAGS.
_FEATURE_TEMPLATE_SPEC = """
    s0.tag | s0.word | b0.word | s1.word+s0.tag | s0.tag+b0.tag | s0.tag+b0.word | s0.word+b0.tag | s0.word+b0.word
    | s1.word+b0.word | s1.tag+s0.tag+b0.tag | s1.tag+s0.tag+b0.word | s0.tag+b0.tag+b1.tag | s0.tag+b0.word+b1.word
    | s0.tag+b0.tag+b1.tag+b2.tag | s2.tag+s1.tag+s0.tag+b0.tag | s0.tag+s0.first+s1.tag | s0.tag+s0.first+b0.tag
    | s0.tag+s0.first_word | s0.tag+s0.left+s0.right | s1.tag+s1.first+s1.right+s0.tag | s0.tag+b0.tag+b0.first+b0.left
    | s0.tag+b0.tag+noun.tag+mark.tag | s1.tag+s0.tag+b0.tag+mark.tag | s0.tag+s0.first+b0.word+b1.tag
    | s0.tag+b0.tag+noun.word | s0.ending+s0.left+s1.tag | b0.ending+s0.tag+s1.tag"""
_FEATURE_TEMPLATES = [
    template.strip().split("+") for template in _FEATURE_TEMPLATE_SPEC.split("|")
]


@dataclass(frozen=True)
class PhraseParser:
    """A part-of-speech tagger and a linear classifier over parser ``actions``.

    ``weights`` has one row per sorted feature hash in ``clues``, and a last row for the intercept. If ``slots`` is set,
    feature hashes are taken modulo ``slots``; see :class:`Labeller`.
    """

    tagger: Labeller
    actions: np.ndarray
    clues: np.ndarray
    weights: np.ndarray
    slots: int | None = None

    @classmethod
    def fit(
        cls, treebank: DataFrame, key: str, max_sentences: int = 200_000
    ) -> "PhraseParser":
        """Train on at most ``max_sentences`` whose ``annotation`` lists each token, pos, head_no and dependency.

        Training uses predicted tags to match the input at inference time. Tokens with non-projective (crossing) arcs
        are attached to a nearby head.
        """
        tokens = treebank_tokens(treebank, key, max_sentences)
        tagger = fit_tagger(tokens, key)
        deprel = col("dependency")
        flags = [
            *(deprel.isin(rels) for rels in PHRASE_ROLES.values()),
            col("pos") == "VERB",
            deprel == "punct",
        ]
        label = sum(when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags))
        labelled = tokens.withColumn("label", label).fillna({"head_no": -1}).drop("pos")
        labelled = labelled.repartition(
            default_partition_count(labelled.sparkSession), key
        )
        sentences = _group_into_sentences(
            with_tags(tagger, labelled, key), key, "head_no", "label"
        ).select("entries")
        transitions = sentences.mapInArrow(
            _oracle_transitions, "clues ARRAY<BIGINT>, action STRING"
        )
        classifier = Labeller.fit(transitions, "action", MIN_CLUES, MIN_ACTION_SHARE)

        features, weights = classifier.weights()
        features = np.array(features, np.int64)
        # Shift and right-arc must be available even if they never occur in the training data.
        actions = np.array([*map(int, classifier.labels), _SHIFT, _TO_BELOW])
        weights = np.pad(
            weights[[*np.argsort(features), -1]], [(0, 0), (0, 2)], constant_values=-1e6
        )
        return cls(
            tagger,
            actions,
            np.sort(features),
            weights.astype(np.float32),
            classifier.slots,
        )

    def parse(self, tokens: DataFrame, key: str) -> DataFrame:
        """Parse tokens (``key``, token_no, token) into phrases with type, ``first_token``, ``last_token`` and text."""
        model = broadcast_model(
            tokens.sparkSession, (self.actions, self.clues, self.weights, self.slots)
        )

        @arrow_udf("array<struct<bit bigint, first bigint, last bigint>>")
        def parse_batch(entries: pa.Array) -> pa.Array:
            (actions, vocab, weights, num_buckets), state = model.value, _ParserState(
                entries
            )
            while state.active.size:
                features = state.clues() % num_buckets if num_buckets else state.clues()
                indices = np.searchsorted(vocab, features)
                in_vocab = (
                    vocab.take(indices, mode="clip") == features
                    if len(vocab)
                    else indices < 0
                )
                scores = (weights[indices] * in_vocab[:, :, None]).sum(
                    axis=1
                ) + weights[-1]
                state.apply(
                    actions[
                        np.where(
                            state.allowed()[:, actions % _MOVES], scores, -np.inf
                        ).argmax(axis=1)
                    ]
                )
            return state.phrases()

        tagged = with_tags(
            self.tagger,
            tokens.select(key, "token_no", "token", lower("token").alias("word")),
            key,
        )
        spans = _group_into_sentences(tagged, key).select(
            key, "tokens", inline(parse_batch("entries"))
        )
        first = col("first").cast("int")
        last = col("last").cast("int")
        return spans.select(
            key,
            lit(PHRASE_TYPES)[col("bit")].alias("phrase_type"),
            first.alias("first_token"),
            last.alias("last_token"),
            array_join(F.slice("tokens", first + 1, last - first + 1), " ").alias(
                "phrase"
            ),
        )


def annotated_phrases(treebank: DataFrame, key: str) -> DataFrame:
    """Derive gold phrases from each ``annotation``. A span covers a token and its non-punctuation descendants."""

    def get_ancestors(token_idx: Column) -> Column:
        def append_head(path: Column, _: Column) -> Column:
            return array_union(
                path, array(get("annotation", element_at(path, -1))["head_no"])
            )

        return aggregate("annotation", array(token_idx), append_head)

    tokens = treebank.select(
        key, "annotation", posexplode("annotation").alias("token_no", "entry")
    )
    descendants = tokens.select(
        key, "token_no", "entry", explode(get_ancestors(col("token_no"))).alias("head")
    )
    spans = descendants.filter(
        "head = token_no OR NOT entry.dependency <=> 'punct'"
    ).groupBy(key, "head")
    head_entry = F.max(when(expr("head = token_no"), col("entry"))).alias("own")
    spans = spans.agg(
        F.min("token_no").alias("first"),
        F.max("token_no").alias("last_token"),
        head_entry,
    )
    phrase_type = coalesce(
        *(
            when(col("own.dependency").isin(rels), name)
            for name, rels in PHRASE_ROLES.items()
        )
    )
    stack_expr = "stack(2, by_role, first, if(own.pos = 'VERB', 'VP', NULL), head) AS (phrase_type, first_token)"
    return (
        spans.withColumn("by_role", phrase_type)
        .selectExpr(key, stack_expr, "last_token")
        .dropna()
        .distinct()
    )


def _group_into_sentences(tagged: DataFrame, key: str, *extra_cols: str) -> DataFrame:
    """Return one row per sentence, with its ``tokens`` and the ``entries`` used for feature extraction."""
    hashes = "xxhash64(word) AS word, xxhash64(right(word, 2)) AS ending, xxhash64(pos) AS tag"
    flags = f"nvl(pos NOT IN {tuple(MODIFIER_TAGS)}, true) AS noun, nvl(pos IN {tuple(CLAUSE_TAGS)}, true) AS mark"
    entry = f"struct({', '.join([hashes, flags, *extra_cols])}) AS entry"
    grouped = tagged.groupBy(key).agg(
        expr(f"sort_array(collect_list(struct(token_no, token, {entry}))) AS listed")
    )
    return grouped.selectExpr(key, "listed.token AS tokens", "listed.entry AS entries")


def _oracle_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the features and gold action for every transition in the annotated sentences."""
    for batch in filter(len, batches):
        state = _ParserState(batch["entries"])
        entries = batch["entries"].flatten()
        transitions = []
        heads = entries.field("head_no").to_numpy() + state.origins
        labels = entries.field("label").to_numpy()
        positions = np.arange(len(heads))
        heads = np.where(
            (heads >= state.origins) & (heads < state.ends[state.owners]),
            heads,
            positions,
        )
        last_head_or_child = heads.copy()
        np.maximum.at(last_head_or_child, heads, positions)
        while state.active.size:
            top = state.top[state.active]
            next_token = state.next[state.active]
            allowed = state.allowed()
            moves = np.where(
                allowed[:, _TO_BELOW] & (last_head_or_child[top] < next_token),
                _TO_BELOW,
                _SHIFT,
            )
            moves = np.where(
                allowed[:, _TO_NEXT] & (heads[top] == next_token), _TO_NEXT, moves
            )
            transitions.append(
                (state.clues(), moves + _MOVES * labels[top] * (moves != _SHIFT))
            )
            state.apply(transitions[-1][1])
        features, actions = map(np.concatenate, zip(*transitions))
        yield pa.record_batch(
            {"clues": from_matrix(features), "action": actions.astype(str)}
        )


class _ParserState:
    """Parser state for a batch of sentences flattened into one token array. Position -1 means no token."""

    def __init__(self, sentences: pa.ListArray):
        entries = sentences.flatten()
        lengths = pc.list_value_length(sentences).to_numpy().astype(np.int64)
        self.ends = lengths.cumsum()
        self.active = np.arange(len(lengths))
        self.top, self.next = np.full(len(lengths), -1), self.ends - lengths
        self.owners = np.repeat(self.active, lengths)
        self.origins = self.next[self.owners]
        positions = np.arange(len(entries))
        self._values = {
            name: np.append(entries.field(name).to_numpy(), 0)
            for name in ("word", "ending", "tag")
        }
        self._below = np.full(len(entries) + 1, -1)
        self._labels = np.zeros(len(entries), np.int64)
        self._values |= {side: self._below.copy() for side in ("left", "right")}
        self._first = np.append(positions, -1)
        self._last = positions.copy()
        self._ahead = {}
        for flag in ("noun", "mark"):
            flagged = np.append(
                np.flatnonzero(entries.field(flag).to_numpy(zero_copy_only=False)),
                len(entries),
            )
            lookahead = flagged[np.searchsorted(flagged, positions, side="right")]
            self._ahead[flag] = np.append(
                np.where(lookahead < self.ends[self.owners], lookahead, -1), -1
            )
        self._atoms = sorted(
            {
                tuple(atom.split("."))
                for template in _FEATURE_TEMPLATES
                for atom in template
            }
        )
        is_used = [
            [".".join(atom) in template for template in _FEATURE_TEMPLATES]
            for atom in self._atoms
        ]
        hash_coeffs = (
            np.random.default_rng(0).integers(
                1 << 62, size=(len(is_used) + 1, len(_FEATURE_TEMPLATES))
            )
            | 1
        )
        self._factors = hash_coeffs[1:] * is_used
        self._offsets = hash_coeffs[0]

    def allowed(self) -> np.ndarray:
        """Return a mask of the valid moves for each active sentence. The last token left on the stack is the root."""
        top = self.top[self.active]
        has_next = self.next[self.active] < self.ends[self.active]
        return np.column_stack(
            [
                has_next,
                has_next & (top >= 0),
                (top >= 0) & ((self._below[top] >= 0) | ~has_next),
            ]
        )

    def clues(self) -> np.ndarray:
        """Return a 64-bit hash of each feature for each active sentence."""
        top = self.top[self.active]
        next_token = self.next[self.active]
        end = self.ends[self.active]
        positions = {
            f"b{offset}": np.where(next_token + offset < end, next_token + offset, -1)
            for offset in range(3)
        }
        positions |= {
            "s0": top,
            "s1": self._below[top],
            "s2": self._below[self._below[top]],
        }
        positions |= {
            flag: lookahead[positions["b0"]] for flag, lookahead in self._ahead.items()
        }

        def get_attribute(token: str, name: str) -> np.ndarray:
            if name.startswith("first"):
                return self._values["tag" if name == "first" else "word"][
                    self._first[positions[token]]
                ]
            return self._values[name][positions[token]]

        return (
            np.column_stack([get_attribute(*atom) for atom in self._atoms])
            @ self._factors
            + self._offsets
        )

    def apply(self, actions: np.ndarray) -> None:
        """Apply one action to each active sentence."""
        labels, moves = np.divmod(actions, _MOVES)
        for move, side in ((_TO_NEXT, "left"), (_TO_BELOW, "right")):
            sentence_idx = self.active[moves == move]
            label = labels[moves == move]
            child = self.top[sentence_idx]
            head = self.next[sentence_idx] if move == _TO_NEXT else self._below[child]
            self._labels[child], self.top[sentence_idx] = label, self._below[child]
            extends_span = (head >= 0) & (label >> _PUNCTUATION_BIT == 0)
            child = child[extends_span]
            head = head[extends_span]
            self._values[side][head] = label[extends_span]
            self._first[head] = np.minimum(self._first[head], self._first[child])
            self._last[head] = np.maximum(self._last[head], self._last[child])
        sentence_idx = self.active[moves == _SHIFT]
        self._below[self.next[sentence_idx]] = self.top[sentence_idx]
        self.top[sentence_idx] = self.next[sentence_idx]
        self.next[sentence_idx] += 1
        self.active = self.active[self.allowed().any(axis=1)]

    def phrases(self) -> pa.ListArray:
        """Return each parsed sentence's phrases as a type ``bit`` and ``first`` and ``last`` token indices."""
        heads, bits = np.nonzero(
            self._labels[:, None] >> np.arange(len(PHRASE_TYPES)) & 1
        )
        first = np.where(bits == _VERB_BIT, heads, self._first[heads])
        sentence_starts = self.origins[heads]
        fields = [bits, first - sentence_starts, self._last[heads] - sentence_starts]
        spans = pa.StructArray.from_arrays(fields, ["bit", "first", "last"])
        return pa.ListArray.from_arrays(
            np.append(0, np.searchsorted(heads, self.ends)), spans
        )
