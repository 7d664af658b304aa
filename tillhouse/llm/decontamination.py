"""Detect benchmark contamination in training documents using spaced seeds, in pure Spark SQL.

A document overlaps a test item if at least 11 words match in an aligned window of 13 consecutive
words. Plain n-grams would miss such a passage after a single substitution. A spaced seed hashes only
the positions that its mask selects, and the masks are chosen so that at least one avoids any two
substitutions (Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005). Every overlap
therefore shares a seed with its item, and each seed match is verified against the surrounding words.

A Bloom filter of bounded size drops nearly all training seeds during the scan. The rest are
equi-joined with the test seeds, each carrying a few words of context, so no text is shuffled.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillhouse.llm.corpus import document_key, exclude_by_key
from tillhouse.operators.bloom import possibly_among
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Padding for both ends of a text. The values differ so that padded positions never match.
DOCUMENT_PADDING = 0
ITEM_PADDING = 1

# Texts are split into segments of this many words so that per-word rows never carry an entire long text.
SEGMENT_WORDS = 256


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks that guarantee no false negatives. A mask hashes ``#`` and ignores ``-``."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "###-#--##")

    def __post_init__(self):
        placements = [
            {shift + position for position in self.positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {replaced} are replaced"
                )

    @staticmethod
    def positions(mask: str) -> list[int]:
        return [position for position, char in enumerate(mask) if char == "#"]

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum offset of a seed from the start of its window, in words."""
        return self.window - self.shortest

    @property
    def context(self) -> int:
        """Number of words spanned by all the windows that can contain a seed."""
        return self.lead + self.window


def _split_into_segments(
    texts: DataFrame, id_col: str, pad_value: int, seeds: SpacedSeeds
) -> DataFrame:
    """Split texts into overlapping segments. ``words`` holds the word hashes from offset ``first``, plus context."""
    hashes = transform(
        regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0),
        lambda word: xxhash64(word),
    )
    padding = lit(pad_value).cast("bigint")
    padded = concat(
        array_repeat(padding, seeds.lead), hashes, array_repeat(padding, seeds.window)
    )
    n_words = size("padded") - seeds.context

    def build_segment(start: Column) -> Column:
        words = F.slice("padded", start + 1, SEGMENT_WORDS + seeds.context)
        return struct(
            start.alias("first"), words.alias("words"), n_words.alias("n_words")
        )

    segments = transform(sequence(lit(0), n_words, lit(SEGMENT_WORDS)), build_segment)
    return texts.select(id_col, padded.alias("padded")).select(id_col, inline(segments))


def _hash_spaced_seeds(
    texts: DataFrame, id_col: str, pad_value: int, seeds: SpacedSeeds
) -> DataFrame:
    """Emit one seed hash per mask and word, with its offset in the segment (``at``) and the text (``position``)."""
    last_offset = least(
        col("n_words") - col("first") - seeds.shortest, lit(SEGMENT_WORDS - 1)
    )
    offsets = when(last_offset >= 0, sequence(lit(0), last_offset))
    exploded = _split_into_segments(texts, id_col, pad_value, seeds).withColumn(
        "at", explode(offsets)
    )

    def hash_seed(mask: str) -> Column:
        return xxhash64(
            *(
                col("words")[col("at") + (seeds.lead + offset)]
                for offset in seeds.positions(mask)
            )
        )

    hashes = array(
        *(
            hash_seed(mask).bitwiseXOR(mask_index)
            for mask_index, mask in enumerate(seeds.masks)
        )
    )
    return exploded.select(
        "*", expr("first + at AS position"), posexplode(hashes).alias("mask", "seed")
    )


def _max_window_matches(seeds: SpacedSeeds) -> Column:
    """Return the maximum number of matching words between ``context`` and ``item_context`` in any window."""
    window_masks = [(2**seeds.window - 1) << shift for shift in range(seeds.lead + 1)]
    return aggregate(
        zip_with(
            "context",
            "item_context",
            lambda doc_word, item_word: (doc_word == item_word).cast("bigint"),
        ),
        lit(0).cast("bigint"),
        lambda bits, is_match: bits * 2 + is_match,
        lambda bits: array_max(
            array(*(bit_count(bits.bitwiseAND(mask)) for mask in window_masks))
        ),
    )


def _find_verified_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    context = F.slice("words", col("at") + 1, seeds.context)
    item_seeds = _hash_spaced_seeds(
        benchmark.select("item_id", "text").distinct(), "item_id", ITEM_PADDING, seeds
    )
    min_matches = least("n_words", lit(seeds.window - seeds.substitutions)).alias(
        "needed"
    )
    item_pos = col("position").alias("item_position")
    item_seeds = materialize(
        item_seeds.select(
            "seed", "item_id", item_pos, context.alias("item_context"), min_matches
        )
    )
    doc_seeds = _hash_spaced_seeds(
        docs.select(document_key(), "text"), "key", DOCUMENT_PADDING, seeds
    )
    doc_seeds = possibly_among(doc_seeds, item_seeds, ["seed"])
    hits = skew_join(
        doc_seeds.select("key", "seed", "mask", "position", context.alias("context")),
        item_seeds,
        "seed",
    )
    verified = hits.where(_max_window_matches(seeds) >= col("needed"))
    seed_end = col("position") + lit([len(mask) for mask in seeds.masks])[col("mask")]
    return verified.groupBy(
        "key", "item_id", (col("position") - col("item_position")).alias("shift")
    ).agg(
        F.min("position").alias("doc_word"),
        F.min("item_position").alias("item_word"),
        (F.max(seed_end) - F.min("position")).alias("n_words"),
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per ``doc_id``, ``item_id`` and alignment at which their ``text`` overlaps.

    The verified seeds span ``n_words`` words from the zero-based offsets ``doc_word`` and ``item_word``.
    Words are runs of letters and digits, compared in lower case. An item shorter than the match
    threshold must match in full; one shorter than every mask is too short to be evidence and never matches.
    Null and empty texts never match, and duplicate rows count once.
    """
    return _find_verified_overlaps(docs, benchmark, seeds).select(
        "key.doc_id", "item_id", "doc_word", "item_word", "n_words"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, leaked ``item_ids`` and ``longest_overlap`` (in words) per row of ``docs``.

    Rows with null or duplicate ids are evaluated on their own text, and other columns are ignored.
    If the benchmark is empty, no document is flagged.
    """
    leaks = _find_verified_overlaps(docs, benchmark, seeds).groupBy("key")
    leaks = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("n_words").alias("longest"),
    )
    return skew_join(docs.select(document_key()), leaks, "key", "left").select(
        "key.doc_id",
        col("longest").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("longest").alias("longest_overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap any test item, preserving all columns."""
    # Materialize the keys so Spark knows their size and only shuffles the texts if the keys are too large to broadcast.
    return exclude_by_key(
        docs,
        materialize(
            _find_verified_overlaps(docs, benchmark, seeds).select("key").distinct()
        ),
    )
