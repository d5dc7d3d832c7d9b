"""Prefix filtering with k-wise signatures: similar sets must share at least one (Wang et al., SIGMOD 2016).

All sets use the same global token order, rarest first. For a set of ``n`` tokens, at most ``n - ceil(t * n)`` can
be missing from a match with Jaccard similarity ``t``. Rare tokens are signatures on their own. A frequent token
would make candidate pairs of all sets containing it, so tokens of frequency class ``k`` form signatures only in
combinations of ``k``.

A candidate that shares fewer than ``k`` of ``m`` tokens has at least ``m - k + 1`` mismatches. The first ``k - 1``
tokens of a class therefore add nothing to this lower bound, and each later token adds one. The prefix is extended
until the bound exceeds the allowed mismatches. To keep the number of combinations linear in the set size, each
class is hash-partitioned into subclasses of a few tokens, and tokens are combined only within a subclass.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tickerloom.llm.ragged import positions_in_runs, concat_ranges
from tickerloom.llm.words import combine_hashes


@dataclass(frozen=True)
class PrefixFilterScheme:
    """A signature scheme in which ``class_counts`` holds the exclusive upper frequency bounds of classes 1, 2, etc."""

    threshold: Fraction
    class_counts: tuple[int, ...]

    def least_overlap(self, size):
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def signatures(
        self, tokens: np.ndarray, counts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of a set of ``size`` tokens and the maximum match size for each.

        ``tokens`` contains only tokens that may occur in other sets, and ``counts`` their corpus frequencies. The
        remaining tokens sort first and are guaranteed mismatches. A signature's maximum match size applies to
        sets that share no earlier signature.
        """
        order = np.lexsort((tokens, counts))
        tokens = tokens[order]
        classes = np.searchsorted(self.class_counts, counts[order], side="right") + 1
        # A pair uses the smaller set's subclass count, so generate signatures for every count a smaller match can have.
        n_subclasses = self._subclasses(self.least_overlap(size))
        max_subclasses = self._subclasses(size)
        parts = [self._sign(tokens, classes, size, n_subclasses)]
        while n_subclasses < max_subclasses:
            n_subclasses = max(1, 2 * n_subclasses)
            parts.append(self._sign(tokens, classes, size, n_subclasses))
        signatures, mismatches = map(np.concatenate, zip(*parts, strict=True))
        mismatch_order = np.argsort(mismatches, kind="stable")
        signatures, first_indices = np.unique(
            signatures[mismatch_order], return_index=True
        )
        num = self.threshold.numerator
        den = self.threshold.denominator
        return (
            signatures.view(np.int64),
            (size - mismatches[mismatch_order[first_indices]]) * (num + den) // num
            - size,
        )

    def _subclasses(self, size: int) -> int:
        """Return the largest power-of-two subclass count that still reaches the mismatch bound, or 0 if none does."""
        overhead_tokens = sum(range(len(self.class_counts) + 1))
        max_subclasses = (self.least_overlap(size) - 1) // max(overhead_tokens, 1)
        return 1 << max_subclasses.bit_length() >> 1

    def _sign(
        self, tokens: np.ndarray, classes: np.ndarray, size: int, n_subclasses: int
    ) -> tuple[np.ndarray, ...]:
        """Return the extended prefix's signatures, each with the mismatch lower bound before its last token."""
        if not n_subclasses:
            classes, n_subclasses = np.ones_like(classes), 1
        subclass_ids = classes * n_subclasses + (tokens % np.uint64(n_subclasses)).view(
            np.int64
        )
        order = np.argsort(subclass_ids, kind="stable")
        n_preceding = positions_in_runs(subclass_ids[order])
        adds_mismatch = np.empty(len(tokens), bool)
        adds_mismatch[order] = n_preceding >= classes[order] - 1
        mismatches = size - len(tokens) + np.cumsum(adds_mismatch) - adds_mismatch
        in_prefix = adds_mismatch & (mismatches <= size - self.least_overlap(size))

        # Build combinations backwards from their last token, extending with each earlier token in the same subclass.
        heads = np.flatnonzero(in_prefix[order])
        hashes = tokens[order[heads]]
        mismatches = mismatches[order[heads]]
        n_remaining = classes[order[heads]] - 1
        completed = [(hashes[n_remaining == 0], mismatches[n_remaining == 0])]
        while n_remaining.any():
            n_choices = np.where(n_remaining > 0, n_preceding[heads], 0)
            heads = concat_ranges(heads - n_choices, n_choices)
            hashes = combine_hashes(np.repeat(hashes, n_choices), tokens[order[heads]])
            mismatches = np.repeat(mismatches, n_choices)
            n_remaining = np.repeat(n_remaining - 1, n_choices)
            completed.append((hashes[n_remaining == 0], mismatches[n_remaining == 0]))
        return tuple(map(np.concatenate, zip(*completed, strict=True)))
