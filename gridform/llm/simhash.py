"""64-bit SimHash fingerprints and search within a Hamming radius, as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridform.llm.corpus import integer_array

BITS = 64


@dataclass(frozen=True)
class Tally:
    """Accumulates, for each hash bit, the total weight of the features with that bit set (Charikar, 2002).

    Several `width`-bit counters are packed into each 64-bit lane, so summing a few lanes sums all 64 counters.
    """

    width: int

    @classmethod
    def up_to(cls, total_weight: int) -> "Tally":
        """Return a tally with the narrowest counters that hold `total_weight` with two bits of headroom."""
        return cls(16 if total_weight < 2**14 else 32)

    @property
    def _ones(self) -> Column:
        return F.lit(sum(1 << shift for shift in range(0, BITS, self.width)))

    def lanes(self, feature_hash: Column, weight: Column) -> list[Column]:
        """Return one feature's contribution to each lane."""
        return [
            F.shiftright(feature_hash, lane).bitwiseAND(self._ones) * weight
            for lane in range(self.width)
        ]

    def fingerprint(self, lanes: Sequence[Column], total_weight: Column) -> Column:
        """Build the fingerprint from summed lanes, setting each bit whose counter exceeds half the total weight."""
        flag_bit = self.width - 2
        # Adding this bias sets the flag bit only in counters that exceed half the total weight.
        bias = (2**flag_bit - 1 - F.shiftright(total_weight, 1)) * self._ones
        majority_bits = [
            F.shiftright(lane + bias, flag_bit).bitwiseAND(self._ones) for lane in lanes
        ]
        shifted_bits = [
            F.shiftleft(bits, lane_index)
            for lane_index, bits in enumerate(majority_bits)
        ]
        return reduce(lambda acc, bits: acc.bitwiseOR(bits), shifted_bits)


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012), which finds every fingerprint within `radius` bits.

    Fingerprints are split into `n_blocks` blocks. Two that differ in at most `radius` bits differ in at most
    `radius // n_blocks` bits in some block. Stored fingerprints are indexed under every block value within
    that distance of their own, so a query needs only one lookup per block.
    """

    radius: int = 14
    n_blocks: int = 5

    def __post_init__(self) -> None:
        if self.radius < 0 or not 3 <= self.n_blocks <= BITS:
            raise ValueError(
                "radius must not be negative, and n_blocks must be from 3 to 64"
            )

    @property
    def _blocks(self) -> list[tuple[int, int]]:
        offsets = [BITS * block // self.n_blocks for block in range(self.n_blocks + 1)]
        return [(start, end - start) for start, end in pairwise(offsets)]

    def _flips(self, width: int) -> list[int]:
        counts = range(self.radius // self.n_blocks + 1)
        return [
            sum(1 << bit for bit in bits)
            for count in counts
            for bits in combinations(range(width), count)
        ]

    def _values(self, fingerprint: Column) -> list[Column]:
        return [
            F.shiftright(fingerprint, start).bitwiseAND(2**width - 1)
            for start, width in self._blocks
        ]

    @property
    def n_stored_keys(self) -> int:
        """The number of `stored_keys` per fingerprint."""
        return sum(len(self._flips(width)) for _, width in self._blocks)

    def search_keys(self, fingerprint: Column) -> list[Column]:
        """Return one lookup key per block, encoding the block's index and value as an integer below 2 ** 28."""
        return [
            value.bitwiseOR(block << 22)
            for block, value in enumerate(self._values(fingerprint))
        ]

    def stored_keys(self, fingerprint: Column) -> Column:
        """Return an array of all keys under which a fingerprint is indexed."""

        def build_neighbor_keys(key: Column, width: int) -> Column:
            flip_masks = integer_array(self._flips(width))
            return F.transform(flip_masks, lambda mask: key.bitwiseXOR(mask))

        keys = zip(self.search_keys(fingerprint), self._blocks, strict=True)
        return F.concat(*[build_neighbor_keys(key, width) for key, (_, width) in keys])

    def accepts(self, key: Column, query: Column, stored: Column) -> Column:
        """Return whether two fingerprints joined on `key` are within the radius and match in no earlier block."""
        difference = query.bitwiseXOR(stored)
        block_matches = [
            F.bit_count(value) <= self.radius // self.n_blocks
            for value in self._values(difference)
        ]
        first_match = F.coalesce(
            *[F.when(is_match, block) for block, is_match in enumerate(block_matches)]
        )
        return (F.bit_count(difference) <= self.radius) & (
            first_match >= F.shiftright(key, 22)
        )
