"""Detect benchmark contamination in training documents using only built-in Spark functions.

Texts are tokenized into five-word shingles, ignoring case and non-alphanumeric characters. A document
window is a run of consecutive shingles with the same length as some benchmark item. Each window gets a
SimHash fingerprint, a `HammingIndex` retrieves all items of that size with nearby fingerprints, and the
candidate pairs are verified by exact weighted Jaccard similarity.

Shingles that occur in many items are down-weighted, so a shared question template contributes little.
A shingle that occurs in no item is *out of vocabulary* (OOV): it has full weight in the similarity but is
excluded from the fingerprint. Two kinds of window are pruned without losing recall: one that starts with
an OOV shingle is never more similar than the next, and one with too much OOV weight cannot reach the
threshold for any item. As a result, only the few in-vocabulary shingles are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.bloom_cascade import BloomFilter
from gridform.llm.corpus import integer_array, select_texts, exclude_documents
from gridform.llm.simhash import HammingIndex, Tally
from gridform.operators.frames import create_empty_df
from gridform.operators.skew import (
    BYTES_PER_BROADCAST_ROW,
    MAX_BROADCAST_BYTES,
    attach,
    broadcast_if_small,
)
from gridform.runtime import checkpoint

FULL_WEIGHT = 4
BLOOM_HASHES = 6

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_MATCHES_SCHEMA = (
    "doc_id bigint, item_id bigint, similarity double, first_word int, n_words int"
)


@dataclass(frozen=True)
class Decontaminator:
    """Finds, flags and removes documents that contain benchmark items.

    Attributes:
        threshold: Minimum weighted Jaccard similarity of a window and an item (intersection over union).
        shingle_words: Words per shingle. A shorter text forms a single shingle, so such an item matches
            only a document with exactly the same words, rather than every text that contains them.
        index: Hamming index defining the search radius. An exact copy is at distance 0; a window at the default
            threshold has an expected distance of 7 bits and is within the default radius 99.7% of the time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    index: HammingIndex = HammingIndex()

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the most similar window for each matching document and benchmark item (`item_id`, `text`).

        Returns `doc_id`, `item_id`, `similarity`, and the window's zero-based `first_word` and `n_words`.
        Ties go to the earliest window, and windows are truncated at the end of the document. Texts without
        words and rows with a null id never match; duplicate documents and items are counted once.
        """
        tokenized = benchmark.select(
            F.col("item_id").cast("bigint"), _words().alias("words")
        ).filter("size(words) > 0")
        items = checkpoint(
            tokenized.dropna().distinct().withColumn("item", F.xxhash64("words"))
        )
        item_shingles = self._shingles(items.select("item", "words").distinct(), "item")
        idf_weight = FULL_WEIGHT - F.floor(F.log2(F.count_distinct("item")))
        weights = checkpoint(
            item_shingles.groupBy("shingle").agg(
                F.greatest(idf_weight, F.lit(1)).alias("weight")
            )
        )
        max_item_size = items.agg(F.max(self._n_shingles())).first()[0]
        if max_item_size is None:
            return create_empty_df(docs.sparkSession, _MATCHES_SCHEMA)

        tally = Tally.up_to(2 * max_item_size * FULL_WEIGHT)
        profiles = checkpoint(
            _build_item_profiles(item_shingles.join(weights, "shingle"), tally)
        )
        shingles = self._shingles(
            select_texts(docs).select("doc_id", _words().alias("words")), "doc_id"
        )
        windows = self._windows(
            _build_tiles(
                _filter_weighted_shingles(shingles, weights), max_item_size, tally
            ),
            profiles,
            max_item_size,
            tally,
        )
        verified = self._verify(self._near_items(windows, profiles), profiles)

        best_window = F.max(
            F.struct("similarity", -F.col("first_word"), "first_word", "span")
        )
        n_words = (F.col("best.span") + self.shingle_words - 1).cast("int")
        best_matches = verified.groupBy("doc_id", "item").agg(best_window.alias("best"))
        item_matches = best_matches.join(
            items.select("item", "item_id", F.size("words").alias("item_words")), "item"
        )
        return item_matches.select(
            "doc_id",
            "item_id",
            "best.similarity",
            "best.first_word",
            F.least(n_words, "item_words").alias("n_words"),
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each `doc_id` with a `contaminated` flag, the matching `item_ids` and their maximum `similarity`."""
        agg_exprs = (
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
        doc_matches = self.matches(docs, benchmark).groupBy("doc_id").agg(*agg_exprs)
        doc_ids = docs.select(F.col("doc_id").cast("bigint")).dropna().distinct()
        return doc_ids.join(doc_matches, "doc_id", "left").select(
            "doc_id",
            F.isnotnull("similarity").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Remove every document that matches a benchmark item."""
        return exclude_documents(docs, self.matches(docs, benchmark))

    def _n_shingles(self) -> Column:
        return F.greatest(F.size("words") - self.shingle_words + 1, F.lit(1))

    def _shingles(self, tokenized: DataFrame, id_col: str) -> DataFrame:
        """Return the `shingle` hash at every `position` of each text, along with the text's `n_shingles`."""
        positions = tokenized.select(
            id_col,
            "words",
            F.explode(F.sequence(F.lit(0), self._n_shingles() - 1)).alias("position"),
        )
        shingle = F.xxhash64(
            *[
                F.get("words", F.col("position") + offset)
                for offset in range(self.shingle_words)
            ]
        )
        return positions.select(
            id_col,
            self._n_shingles().alias("n_shingles"),
            "position",
            shingle.alias("shingle"),
        )

    def _windows(
        self, tiles: DataFrame, profiles: DataFrame, max_item_size: int, tally: Tally
    ) -> DataFrame:
        """Compute the `fingerprint` and in-vocabulary `terms` of every window that could reach the threshold."""
        # There is one row per item size, so the collect is bounded by the longest item's word count.
        sizes, min_weights = zip(
            *profiles.groupBy("size").agg(F.min("item_weight")).collect(), strict=True
        )
        starts = tiles.filter(
            F.element_at("sums", -1)["weight"] / min(min_weights) >= self.threshold
        )
        starts = starts.select(
            "*", F.posexplode("offsets").alias("low", "offset")
        ).filter(F.col("offset") < max_item_size)
        windows = starts.select(
            "*", F.posexplode(integer_array(sizes)).alias("size_no", "size")
        )

        first_word = (F.col("tile") * max_item_size + F.col("offset")).cast("int")
        span = F.least("size", F.col("n_shingles") - first_word).cast("int")
        high = F.coalesce(F.get("n_before", F.col("offset") + span), F.size("offsets"))
        min_weight = integer_array(min_weights)[F.col("size_no")]
        keep_cols = ["doc_id", "size", "terms", "low"]
        spans = _select_with_barrier(
            windows,
            *keep_cols,
            "sums",
            first_word=first_word,
            span=span,
            high=high,
            least_weight=min_weight,
        )

        keep_cols += ["first_word", "span", "high"]
        upper = F.col("sums")[F.col("high")]
        lower = F.col("sums")[F.col("low")]
        n_in_vocab = F.col("high") - F.col("low")
        in_vocab_weight = upper["weight"] - lower["weight"]
        window_weight = in_vocab_weight + (F.col("span") - n_in_vocab) * FULL_WEIGHT
        candidates = spans.filter(
            in_vocab_weight / F.greatest(window_weight, "least_weight")
            >= self.threshold
        )
        boundary_sums = _select_with_barrier(
            candidates,
            *keep_cols,
            upper=upper,
            lower=lower,
            known=in_vocab_weight,
            window_weight=window_weight,
        )

        keep_cols += ["window_weight"]
        lanes = {
            name: F.col("upper")[name] - F.col("lower")[name]
            for name in _lane_names(tally)
        }
        window_sums = _select_with_barrier(boundary_sums, *keep_cols, "known", **lanes)
        fingerprinted = window_sums.select(
            *keep_cols,
            tally.fingerprint([*map(F.col, lanes)], F.col("known")).alias(
                "fingerprint"
            ),
        )
        terms = F.slice("terms", F.col("low") + 1, n_in_vocab)
        return _select_with_barrier(
            fingerprinted,
            "doc_id",
            "size",
            "first_word",
            "span",
            "window_weight",
            "fingerprint",
            terms=terms,
        )

    def _near_items(self, windows: DataFrame, profiles: DataFrame) -> DataFrame:
        """Pair each window once with every `item` of the same size within the Hamming radius."""
        join_key = (F.shiftleft(F.col("size").cast("bigint"), 28) + F.col("key")).alias(
            "slot"
        )
        item_index = profiles.withColumn(
            "key", F.explode(self.index.stored_keys(F.col("item_fingerprint")))
        )
        item_index = item_index.select(join_key, "item", "item_fingerprint")
        if (
            profiles.count() * self.index.n_stored_keys * BYTES_PER_BROADCAST_ROW
            <= MAX_BROADCAST_BYTES
        ):
            item_index = F.broadcast(item_index)
        probes = windows.withColumn(
            "key", F.explode(F.array(*self.index.search_keys(F.col("fingerprint"))))
        )
        candidates = probes.select("*", join_key).join(item_index, "slot")
        return candidates.filter(
            self.index.accepts(
                F.col("key"), F.col("fingerprint"), F.col("item_fingerprint")
            )
        )

    def _verify(self, candidates: DataFrame, profiles: DataFrame) -> DataFrame:
        """Keep candidates whose weighted Jaccard `similarity` meets the threshold, treating shingles as multisets."""
        item_terms = profiles.select("item", "item_weight", "item_terms", "repeats")
        payload_bytes = 8 * F.size("item_terms") + 32 * F.size("repeats")
        pairs = candidates.join(broadcast_if_small(item_terms, payload_bytes), "item")

        def add_repeat_weight(acc: Column, repeat: Column) -> Column:
            n_in_window = F.size("terms") - F.size(
                F.array_remove("terms", repeat["term"])
            )
            return acc + _term_weight(repeat["term"]) * F.greatest(
                F.least(n_in_window, repeat["n"]) - 1, F.lit(0)
            )

        common_terms = F.array_intersect("terms", "item_terms")
        distinct_weight = F.aggregate(
            common_terms,
            F.lit(0).cast("bigint"),
            lambda acc, term: acc + _term_weight(term),
        )
        keep_cols = [
            "doc_id",
            "item",
            "first_word",
            "span",
            "window_weight",
            "item_weight",
        ]
        overlaps = _select_with_barrier(
            pairs,
            *keep_cols,
            shared=F.aggregate("repeats", distinct_weight, add_repeat_weight),
        )
        similarity = F.col("shared") / (
            F.col("window_weight") + F.col("item_weight") - F.col("shared")
        )
        return overlaps.withColumn("similarity", similarity).filter(
            F.col("similarity") >= self.threshold
        )


def _select_with_barrier(df: DataFrame, *cols: str, **exprs: Column) -> DataFrame:
    """Select columns through a generator so the optimiser cannot collapse adjacent projections.

    Catalyst would otherwise inline `exprs` at every reference and generate methods too large to compile.
    """
    return df.select(
        F.inline(
            F.array(
                F.struct(*cols, *[expr.alias(name) for name, expr in exprs.items()])
            )
        )
    )


def _lane_names(tally: Tally) -> list[str]:
    return [f"lane{i}" for i in range(tally.width)]


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.col("text").cast("string")), F.lit(_WORD_PATTERN), 0
    )


def _encode_term() -> Column:
    """Pack a shingle's weight into the three lowest bits of its hash, so term sets can be primitive arrays."""
    return F.col("shingle").bitwiseAND(~7).bitwiseOR(F.col("weight")).alias("term")


def _term_weight(term: Column) -> Column:
    return term.bitwiseAND(7)


def _filter_weighted_shingles(shingles: DataFrame, weights: DataFrame) -> DataFrame:
    """Inner-join shingles to `weights`. If it is too large to broadcast, a Bloom filter reduces the shuffle."""
    vocab_size = weights.count()
    if vocab_size * BYTES_PER_BROADCAST_ROW <= MAX_BROADCAST_BYTES:
        return shingles.join(F.broadcast(weights), "shingle")
    if n_hashes := min(BLOOM_HASHES, BloomFilter.most_hashes(vocab_size)):
        bloom_filter = BloomFilter.build(
            weights.select(F.col("shingle").alias("key")), vocab_size, n_hashes, seed=0
        )
        shingles = _select_with_barrier(shingles, *shingles.columns).filter(
            bloom_filter.passes(F.col("shingle"))
        )
    return attach(shingles, weights, ["shingle"], "inner")


def _build_item_profiles(weighted_shingles: DataFrame, tally: Tally) -> DataFrame:
    """Compute each item's size, weight, fingerprint, distinct terms and counts of repeated terms."""
    shingle_counts = weighted_shingles.groupBy(
        "item", "n_shingles", "shingle", "weight"
    ).agg(F.count("*").alias("n"))
    weight = F.col("weight") * F.col("n")
    lanes = [F.sum(lane) for lane in tally.lanes(F.col("shingle"), weight)]
    return shingle_counts.groupBy("item", F.col("n_shingles").alias("size")).agg(
        F.sum(weight).alias("item_weight"),
        tally.fingerprint(lanes, F.sum(weight)).alias("item_fingerprint"),
        F.collect_list(_encode_term()).alias("item_terms"),
        F.collect_list(F.when(F.col("n") > 1, F.struct(_encode_term(), "n"))).alias(
            "repeats"
        ),
    )


def _build_tiles(
    weighted_shingles: DataFrame, max_item_size: int, tally: Tally
) -> DataFrame:
    """Group each document's in-vocabulary shingles into overlapping tiles of length `2 * max_item_size`.

    A window that starts in the first half of a tile is fully contained in it. Each tile stores its shingles'
    `offsets` and `terms`, the prefix `sums` of their weights and lanes (starting at zero), and the number of
    shingles before each offset, so any window's fingerprint can be derived from a single subtraction.
    """
    tile_id = F.floor(F.col("position") / max_item_size)
    tiled = weighted_shingles.withColumn(
        "tile", F.explode(F.array(tile_id, tile_id - 1))
    ).filter(F.col("tile") >= 0)
    tiled = tiled.withColumn(
        "offset", (F.col("position") - F.col("tile") * max_item_size).cast("int")
    )
    tile_window = Window.partitionBy("doc_id", "tile").orderBy("offset")
    cumulative_window = tile_window.rowsBetween(Window.unboundedPreceding, 0)
    lanes = tally.lanes(F.col("shingle"), F.col("weight"))
    addends = {"weight": F.col("weight")} | dict(
        zip(_lane_names(tally), lanes, strict=True)
    )
    prefix_sums = F.struct(
        *[
            F.sum(addend).over(cumulative_window).alias(name)
            for name, addend in addends.items()
        ]
    )
    zeros = F.struct(*[F.lit(0).cast("bigint").alias(name) for name in addends])
    offset_delta = F.col("offset") - F.lag("offset", 1, -1).over(tile_window)
    hits = tiled.withColumn(
        "hit",
        F.struct(
            "offset",
            offset_delta.alias("step"),
            _encode_term(),
            prefix_sums.alias("sums"),
        ),
    )
    tiles = hits.groupBy("doc_id", "tile", "n_shingles").agg(
        F.sort_array(F.collect_list("hit")).alias("hits")
    )
    array_cols = {
        "offsets": F.col("hits.offset"),
        "terms": F.col("hits.term"),
        "sums": F.array_prepend("hits.sums", zeros),
        "n_before": F.flatten(
            F.transform("hits", lambda hit, i: F.array_repeat(i, hit["step"]))
        ),
    }
    return _select_with_barrier(tiles, "doc_id", "tile", "n_shingles", **array_cols)
