"""The near-duplicate similarity threshold, and the signature and LSH band sizes derived from it."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

# Number of signature hashes compared at a time.
HASHES_PER_BATCH = 32

# Bands are sized so that a pair exactly at the threshold collides with about this probability.
_BAND_AGREEMENT = 0.3
_MAX_BAND_SIZE = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least `percent`.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased; a shorter text is a single shingle.
    There are no false positives. Banding and pruning can each miss a true link, with a probability of about
    `miss_probability` at the threshold and far less above it.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent < 100
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(f"Out of range: {self}")

    @cached_property
    def band_hashes(self) -> int:
        return min(
            max(round(math.log(_BAND_AGREEMENT, self.percent / 100)), 1), _MAX_BAND_SIZE
        )

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(
                self.miss_probability, 1 - (self.percent / 100) ** self.band_hashes
            )
        )

    @cached_property
    def hashes(self) -> int:
        """The signature length: a whole number of batches, the last of which is not used by any band."""
        return (
            math.ceil(self.bands * self.band_hashes / HASHES_PER_BATCH) + 1
        ) * HASHES_PER_BATCH

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each batch to remain a candidate.

        With a uniform prior, m matches among n hashes give the similarity a Beta(m + 1, n - m + 1) posterior. The
        probability that it reaches the threshold t equals that of at most m successes in n + 1 trials at t. A pair
        is pruned once that falls below a batch's share of the miss probability (Satuluri and Parthasarathy,
        "Bayesian locality sensitive hashing for fast similarity search", 2012).
        """
        hash_counts = range(HASHES_PER_BATCH, self.hashes + 1, HASHES_PER_BATCH)
        min_probability = self.miss_probability / len(hash_counts)
        return [
            sum(
                cdf < min_probability
                for cdf in accumulate(_binomial_pmf(n + 1, self.percent))
            )
            for n in hash_counts
        ]

    def reached(self, intersection_size, union_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts scalars or arrays."""
        return 100 * intersection_size >= self.percent * union_size


def _binomial_pmf(trials: int, percent: int) -> list[float]:
    """Return the probability of each possible number of successes."""
    weights = (
        math.comb(trials, k) * percent**k * (100 - percent) ** (trials - k)
        for k in range(trials + 1)
    )
    return [weight / 100**trials for weight in weights]
