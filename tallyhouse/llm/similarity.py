"""Jaccard threshold checks in integer arithmetic, to avoid rounding errors on borderline pairs."""

from dataclasses import dataclass
from fractions import Fraction


@dataclass(frozen=True)
class Jaccard:
    """The threshold ``shared / of``. Its predicates accept numbers, NumPy arrays or Spark columns."""

    shared: int
    of: int

    @classmethod
    def at_least(cls, similarity: float) -> "Jaccard":
        """Convert a decimal similarity to a rational threshold."""
        ratio = Fraction(similarity).limit_denominator(10_000)
        if not 0 < ratio <= 1:
            raise ValueError(
                f"similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(ratio.numerator, ratio.denominator)

    def reached(self, overlap, size_sum):
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        return overlap * (self.of + self.shared) >= size_sum * self.shared

    def allows(self, difference, size_sum):
        """Check whether two sets with a symmetric difference of this size can meet the threshold."""
        return difference * (self.of + self.shared) <= size_sum * (
            self.of - self.shared
        )

    def least_partner(self, size: int) -> int:
        """Return the minimum size of a set that can be similar to a set of this size."""
        return -(-size * self.shared // self.of)

    def most_different(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and a similar set."""
        return size * (self.of - self.shared) // self.shared
