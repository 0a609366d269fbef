"""A conditional random field (CRF) that tags each token as inside or outside a span."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxonloom.llm.batches import NON_PUNCTUATION_MASK, TokenizedTexts, split_words
from taxonloom.llm.chain import compute_marginals
from taxonloom.llm.fitting import minimise

_AFFIX_CHARS = 5
_BASELINE_LOG_ODDS = -6.0
# Weight matrix rows: the token's form, prefix and suffix, and the previous and next tokens' forms.
_FORM, _PREFIX, _SUFFIX, _BEFORE, _AFTER = range(5)
_PENALTIES = np.array([0.2, 0.2, 2.0, 2.0, 2.0])[:, None]


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenized texts and the lowercase ``forms`` of its vocabulary."""

    words: TokenizedTexts
    forms: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize on ASCII punctuation and whitespace; strip other punctuation from the forms."""
        words = split_words(texts, NON_PUNCTUATION_MASK)
        forms = pc.utf8_lower(words.vocabulary)
        non_alnum_mask = pc.invert(pc.utf8_is_alnum(forms))
        stripped = pc.replace_substring_regex(
            forms.filter(non_alnum_mask), r"[\pP\pZ\pC]", ""
        )
        return cls(words, pc.replace_with_mask(forms, non_alnum_mask, stripped))

    def continues(self) -> np.ndarray:
        """Return a mask of the tokens that follow another token in the same text."""
        mask = np.ones(len(self.words.ids) + 1, bool)
        mask[self.words.bounds] = False
        return mask[:-1]

    def prefixes(self) -> pa.Array:
        """Return the prefix of each form, which approximates its stem."""
        return pc.utf8_slice_codeunits(self.forms, 0, _AFFIX_CHARS)

    def features(self) -> pa.Array:
        """Concatenate the vocabulary's forms, prefixes and suffixes, in that order."""
        suffixes = pc.utf8_slice_codeunits(self.forms, -_AFFIX_CHARS)
        return pa.concat_arrays([self.forms, self.prefixes(), suffixes])


@dataclass(frozen=True)
class SpanTagger:
    """A CRF with one column of ``weights`` per ``known`` feature; unknown features get zeros."""

    known: pa.Array
    weights: np.ndarray
    bias: float = 0.0
    coupling: float = 0.0

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[Tokens, np.ndarray]], n_steps: int = 40
    ) -> "SpanTagger":
        """Fit the tagger to tokens and their boolean tags by L2-regularized maximum likelihood.

        Only features that occur in or next to a span get weights.
        """
        span_features = []
        for tokens, tags in examples:
            near_span_mask = np.zeros(len(tokens.forms), bool)
            near_span_mask[
                tokens.words.ids[tags | np.roll(tags, 1) | np.roll(tags, -1)]
            ] = True
            span_features.append(tokens.features().filter(np.tile(near_span_mask, 3)))
        known_features = pa.chunked_array(span_features, pa.large_string()).unique()
        initial_tagger = cls(
            known_features, np.zeros((len(_PENALTIES), len(known_features) + 1))
        )
        encoded = [(*initial_tagger._encode(tokens), tags) for tokens, tags in examples]

        def unpack(params: np.ndarray) -> SpanTagger:
            weights = params[2:].reshape(initial_tagger.weights.shape)
            return replace(
                initial_tagger, weights=weights, bias=params[0], coupling=params[1]
            )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            tagger = unpack(params)
            penalty_grad = np.append(params[:2], _PENALTIES * tagger.weights)
            return sum(
                (tagger._gradient(*example) for example in encoded), penalty_grad
            )

        return unpack(
            minimise(compute_gradient, 2 + initial_tagger.weights.size, n_steps)
        )

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return each token's marginal probability of being inside a span."""
        return self._marginals(*self._encode(tokens))[0]

    def _encode(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        feature_ids = pc.index_in(tokens.features(), self.known).fill_null(
            len(self.known)
        )
        columns = feature_ids.to_numpy().reshape(3, -1)[
            [_FORM, _PREFIX, _SUFFIX, _FORM, _FORM]
        ]
        return columns, tokens.words.ids, tokens.continues()

    def _marginals(
        self, columns: np.ndarray, token_ids: np.ndarray, has_prev: np.ndarray
    ) -> tuple:
        form_weights = np.take_along_axis(self.weights, columns, axis=1)
        emissions = (
            form_weights[:_BEFORE].sum(axis=0) + self.bias + _BASELINE_LOG_ODDS
        )[token_ids]
        emissions[1:] += form_weights[_BEFORE][token_ids[:-1]] * has_prev[1:]
        emissions[:-1] += form_weights[_AFTER][token_ids[1:]] * has_prev[1:]
        return compute_marginals(emissions, self.coupling, has_prev)

    def _gradient(
        self,
        columns: np.ndarray,
        token_ids: np.ndarray,
        has_prev: np.ndarray,
        tags: np.ndarray,
    ) -> np.ndarray:
        """Return expected minus observed feature counts for the bias, coupling and weights."""
        token_probs, pair_probs = self._marginals(columns, token_ids, has_prev)
        errors = token_probs - tags
        n_forms = columns.shape[1]
        curr_grad = np.bincount(token_ids, errors, n_forms)
        prev_grad = np.bincount(token_ids[:-1], errors[1:] * has_prev[1:], n_forms)
        next_grad = np.bincount(token_ids[1:], errors[:-1] * has_prev[1:], n_forms)
        weight_grads = [
            np.bincount(row, grad, self.weights.shape[1])
            for row, grad in zip(
                columns, (curr_grad, curr_grad, curr_grad, prev_grad, next_grad)
            )
        ]
        for row in weight_grads:
            row[-1] = 0
        n_tagged_pairs = np.sum(tags[1:] & tags[:-1] & has_prev[1:])
        return np.concatenate(
            [[errors.sum(), pair_probs.sum() - n_tagged_pairs], *weight_grads]
        )
