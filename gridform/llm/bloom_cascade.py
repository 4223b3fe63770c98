"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the member keys. The second holds the false positives of the first, the third holds the
members that are false positives of the second, and so on until a filter has no false positives. Lookups need no
join and are exact for every key in the universe that the cascade was built from. The cascade uses a few bytes
per member, regardless of key length or universe size.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.corpus import integer_array
from gridform.runtime import checkpoint

# Filters are embedded in the query plan. This limit allows for roughly ten million keys.
MAX_FILTER_BITS = 2**28
# Using at least this many hash functions limits the false positive rate to 1/32.
MIN_HASHES = 5
# Maximum number of partitions used to fetch a filter's words to the driver. Each partition runs as a separate job.
FETCH_PARTS = 8


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose bits are packed into 64-bit `words`."""

    seed: int
    n_hashes: int
    words: tuple[int, ...]

    @staticmethod
    def most_hashes(n_keys: int) -> int:
        """Return the maximum number of hash functions that keeps a filter of `n_keys` within `MAX_FILTER_BITS`."""
        return int(MAX_FILTER_BITS * log(2) / n_keys)

    @classmethod
    def build(
        cls, keys_df: DataFrame, n_keys: int, n_hashes: int, seed: int
    ) -> BloomFilter:
        """Build a half-full filter from the `key` column, with a false positive rate of about `2 ** -n_hashes`."""
        if n_hashes > cls.most_hashes(n_keys):
            raise ValueError(
                f"{n_keys} keys need a filter of more than {MAX_FILTER_BITS} bits; split the list"
            )
        n_words = ceil(n_keys * n_hashes / log(2) / 64)
        bits_df = keys_df.select(
            F.explode(_bits(F.col("key"), seed, n_hashes, n_words)).alias("bit")
        )
        words_df = bits_df.groupBy(F.shiftright("bit", 6)).agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
        )
        words_by_index = dict(
            words_df.coalesce(FETCH_PARTS).toLocalIterator(prefetchPartitions=True)
        )
        return cls(
            seed, n_hashes, tuple(words_by_index.get(i, 0) for i in range(n_words))
        )

    def passes(self, key: Column) -> Column:
        """Check whether the filter might contain `key`. False positives are possible, but false negatives are not."""
        words = integer_array(self.words)
        bits = _bits(key, self.seed, self.n_hashes, len(self.words))
        return F.forall(
            bits,
            lambda bit: F.bit_get(words[F.shiftright(bit, 6)], (bit % 64).cast("int"))
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately hold member keys and non-member false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
        """Build a cascade that distinguishes the keys in `members_df` from all other keys in `universe_df`.

        Both inputs need a `key` column, which may contain duplicates. The universe is scanned twice and never
        shuffled: its size determines the first filter's false positive rate, so that there are only about as many
        false positives as members.
        """
        keys_df = checkpoint(members_df.select("key").dropna().distinct())
        n_keys = keys_df.count()
        if n_keys == 0:
            return cls(())
        n_universe = universe_df.agg(F.approx_count_distinct("key")).first()[0]
        levels = [
            BloomFilter.build(
                keys_df,
                n_keys,
                max(MIN_HASHES, ceil(log2(1 + n_universe / n_keys))),
                seed=0,
            )
        ]
        false_pos_df = (
            universe_df.select("key")
            .dropna()
            .filter(levels[0].passes(F.col("key")))
            .distinct()
            .subtract(keys_df)
        )
        while n_false_pos := (false_pos_df := checkpoint(false_pos_df)).count():
            levels.append(
                BloomFilter.build(
                    false_pos_df, n_false_pos, MIN_HASHES, seed=len(levels)
                )
            )
            keys_df, false_pos_df = false_pos_df, keys_df.filter(
                levels[-1].passes(F.col("key"))
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Check whether a key from the universe is a member. Null keys evaluate to false."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return key.isNotNull() & is_member


def _bits(key: Column, seed: int, n_hashes: int, n_words: int) -> Column:
    hashes = [F.xxhash64(F.lit(seed), F.lit(i), key) for i in range(n_hashes)]
    return F.array(*[F.pmod(hash_col, F.lit(64 * n_words)) for hash_col in hashes])
