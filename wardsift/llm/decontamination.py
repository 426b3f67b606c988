"""Detect benchmark contamination in documents, allowing for word substitutions.

Spaced seeds come from Ma, Tromp and Li, "PatternHunter: faster and more sensitive homology
search" (2002). A mask such as 1111011 hashes the words at its 1 positions and ignores the rest.
The masks are chosen so that, for any allowed set of substitutions in a window, at least one mask
placement avoids them all. Seed matches are only candidates, verified against the surrounding words.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.llm.arrays import bind_once, indices
from wardsift.llm.corpus import join_without_broadcast, select_texts
from wardsift.operators.joins import fits_broadcast, join_many_to_one
from wardsift.runtime.scratch import SizedFrame, materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as `window` aligned words with at most `substitutions` mismatches.

    Positions beyond either end of a text count as mismatches. Benchmark items shorter than the
    required match count must match in full, and items shorter than every mask are ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        if any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of ones and zeros, and has ones at both ends"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatch_positions}"
                )

    @property
    def reach(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window containing it."""
        return self.window - min(map(len, self.masks))


DEFAULT_OVERLAP_CONFIG = OverlapConfig()


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the sorted overlapping `item_ids` for each row.

    `benchmark` has `item_id` and `text` columns. Null, empty and very short texts never match, on
    either side. Rows with the same ID get the same result. An item with a null ID still flags a
    document as contaminated, but is omitted from `item_ids`.
    """
    overlaps_by_doc = find_benchmark_overlaps(documents, benchmark, config).groupBy(
        "doc_id"
    )
    items = overlaps_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    joined = join_without_broadcast(
        select_texts(documents).select("doc_id"), items, "doc_id", "left"
    )
    return joined.select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `word` (seed position in the document) per verified match.

    Words are lowercased runs of letters and digits, so matching ignores case and punctuation.
    Texts are scanned once without a shuffle, unless the benchmark is too large to broadcast. In
    that case, the seeds of heavily duplicated passages are salted to avoid skew.
    """
    items = benchmark.select("item_id", _word_hashes().alias("words"))
    mask_length = F.get(F.lit(list(map(len, config.masks))), "mask")
    valid_seeds = _explode_seeds(items, config).filter(
        F.col("word") + mask_length <= F.size("words")
    )
    item_seeds = valid_seeds.select(
        "seed",
        "item_id",
        _seed_context(config).alias("item_words"),
        F.least(F.size("words"), F.lit(config.window - config.substitutions)).alias(
            "needed"
        ),
    )
    index = materialize(item_seeds.distinct(), "benchmark-seeds")

    benchmark_seeds = index.reduced(lambda df: df.select("seed").distinct())
    matches = _find_seed_matches(select_texts(documents), benchmark_seeds, config)
    candidates = matches.select(
        "doc_id", "word", "seed", _seed_context(config).alias("own_words")
    )

    verified = join_many_to_one(candidates, index, ["seed"], "inner").filter(
        _has_matching_window(config)
    )
    return verified.select("doc_id", "item_id", "word")


def _find_seed_matches(
    texts: DataFrame, benchmark_seeds: SizedFrame, config: OverlapConfig
) -> DataFrame:
    """Return `doc_id`, `word`, `seed` and the text's `words` for each match in `benchmark_seeds`.

    With a broadcast join, the lookup runs in the scan task, where the words are already available.
    """
    seeds = _explode_seeds(
        texts.select("doc_id", _word_hashes().alias("words")), config
    )
    if fits_broadcast(benchmark_seeds):
        return join_many_to_one(seeds, benchmark_seeds, ["seed"], "left_semi")

    # Drop `words` to keep shuffled rows narrow, then recompute it for the matching documents.
    matches = join_many_to_one(
        seeds.drop("words"), benchmark_seeds, ["seed"], "left_semi"
    )
    match_set = F.collect_set(F.struct("word", "seed")).alias("hits")
    doc_matches = materialize(matches.groupBy("doc_id").agg(match_set), "hits")
    candidates = join_without_broadcast(texts, doc_matches.rows, "doc_id").withColumn(
        "words", _word_hashes()
    )
    return candidates.select("doc_id", "words", F.inline_outer("hits"))


def _word_hashes() -> Column:
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _explode_seeds(df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode each row into one row per `word` position and `mask` index, with its `seed` hash.

    A mask can extend past the end of the text. These partial seeds never match complete ones, and
    filtering them out here would make Spark hash every seed several times.
    """
    exploded = df.withColumn("word", F.explode(indices(F.size("words"))))
    offsets = range(max(map(len, config.masks)))
    lookahead = {
        f"ahead_{offset}": F.get("words", F.col("word") + offset) for offset in offsets
    }
    seeds = [
        F.xxhash64(
            F.lit(mask_index), *(f"ahead_{offset}" for offset in _mask_offsets(mask))
        )
        for mask_index, mask in enumerate(config.masks)
    ]
    seed_per_mask = F.posexplode(F.array(*seeds)).alias("mask", "seed")
    return exploded.withColumns(lookahead).select(*exploded.columns, seed_per_mask)


def _seed_context(config: OverlapConfig) -> Column:
    """Return the words of all windows containing the seed at `word`, null-padded at the ends."""
    offsets = range(-config.reach, config.window)
    return F.array(*(F.get("words", F.col("word") + offset) for offset in offsets))


def _has_matching_window(config: OverlapConfig) -> Column:
    def any_window_matches(match_flags: Column) -> Column:
        def window_matches(start: Column) -> Column:
            window_flags = F.slice(match_flags, start + 1, config.window)
            return F.size(F.filter(window_flags, lambda is_match: is_match)) >= F.col(
                "needed"
            )

        return F.exists(indices(F.lit(config.reach + 1)), window_matches)

    match_flags = F.zip_with(
        "own_words", "item_words", lambda left, right: left == right
    )
    return bind_once(match_flags, any_window_matches)
