"""Seed-and-extend benchmark decontamination: match rare n-grams, then run local alignment."""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.llm.batches import (
    sizes_to_offsets,
    to_numpy_arrays,
    expand_runs,
    map_chunks,
    pack_lists,
    take_rows,
)
from docmart.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    annotate_documents,
    select_keyed_texts,
    array_or_empty,
)
from docmart.llm.words import build_ngrams, tokenize_normalized
from docmart.llm.workspace import Workspace
from docmart.operators.lookups import join_lookup

# Alignment score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, PENALTY = 2, 1

# The filter size is fixed; a larger benchmark only lets more false positives through to the join.
_FILTER_BITS = 2**26
_PASSAGE_KEY = [*DOCUMENT_KEY, "passage_start"]


@dataclass(frozen=True)
class SeedConfig:
    """Settings for selecting an item's seed n-grams and the context to align around them.

    An n-gram of length ``words`` is rare if its surprisal under the corpus word frequencies is at
    least ``rare_bits``. Unlike counting the n-gram itself, this does not make a frequently leaked
    item look common. The rarest ``min_share`` of an item's n-grams are always seeds, however many
    other items contain them. So are the rarest of its least shared n-grams, where occurring in up
    to ``max_items`` items counts as unshared. A passage extends ``margin`` words beyond its seeds.
    """

    words: int = 3
    rare_bits: float = 27.0
    max_items: int = 8
    min_share: float = 0.5
    margin: int = 48


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying an alignment as a leak.

    An alignment that scores at least as high as ``long_run`` matching words is a partial leak. One
    that reaches ``similarity`` of an item's maximum score is a leak if it also scores at least as
    high as ``short_run`` matching words, or matches the whole item.

    Text shared by many items is treated as a prompt if it makes up less than ``coverage`` of an
    item, and otherwise as the common body of variants of one question. An alignment found only
    through prompt seeds is a leak only if it contains at least ``coverage`` of the item's words.
    """

    similarity: float = 0.5
    short_run: int = 6
    long_run: int = 13
    coverage: float = 0.75

    def least_score(self, item_words: Column) -> Column:
        min_words = F.greatest(item_words * self.similarity, F.lit(self.short_run))
        return MATCH * F.least(min_words, item_words, F.lit(self.long_run))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    seeding: SeedConfig = SeedConfig(),
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Find exact and edited copies of the items in ``benchmark`` (``item_id``, ``text``).

    Matching ignores case and punctuation. Each text is scanned for the items' rare n-grams (seeds),
    and the surrounding passages are joined to the items on those seeds. Each candidate pair is
    aligned word by word with the Smith-Waterman algorithm. The benchmark can be any size because
    only a fixed-size filter is broadcast. A passage is paired with every item that shares one of
    its seeds, so each variant of a question is evaluated on its own alignment.

    Returns ``docs`` with ``contaminated`` and ``leaks`` columns. ``leaks`` has one entry per leaked
    item, best first, with ``similarity`` (the score relative to an exact copy), ``score``,
    ``item_id``, and the word offsets ``start`` and ``end``. Items with the same words are
    deduplicated, keeping the smallest id. Texts and items that are null or shorter than a seed
    never match; items with a null id are still matched. See ``docmart.llm.corpus`` for the handling
    of duplicate rows and other columns.
    """
    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    with Workspace(docs.sparkSession) as workspace:
        items = workspace.save(_prepare_items(benchmark, seeding))
        word_counts = workspace.save(_count_item_words(texts, items))
        seeds = workspace.save(
            _select_rare_seeds(items, word_counts, seeding, criteria)
        )
        transform = partial(
            _extract_candidate_passages,
            _build_bitmap_filter(seeds.select("seed")),
            seeding,
        )
        schema = f"{DOCUMENT_KEY_SCHEMA}, passage_start int, passage array<long>, seeds array<long>"
        passages = workspace.save(map_chunks(texts, transform, schema).distinct())
        pairs = (
            passages.select(
                *_PASSAGE_KEY, F.explode(F.array_distinct("seeds")).alias("seed")
            )
            .join(seeds, "seed")
            .groupBy(*_PASSAGE_KEY, "item_key")
            .agg(F.bool_and("in_prompt").alias("only_prompt"))
            .join(items.drop("seeds"), "item_key")
        )
        alignments = map_chunks(
            join_lookup(pairs, passages.drop("seeds"), _PASSAGE_KEY, "inner"),
            _align_pairs,
            f"{DOCUMENT_KEY_SCHEMA}, item_key binary, item_id long, item_words int, "
            "only_prompt boolean, held_words int, score int, start int, end int",
            by="passage",
        )
        leaks = workspace.keep(_select_leaks(alignments, criteria))
    return annotate_documents(
        docs,
        leaks,
        contaminated=F.col("leaks").isNotNull(),
        leaks=array_or_empty("leaks"),
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and exclusive end in ``passage``.

    Only one row of the scoring matrix is kept. Each cell packs the score into its high 32 bits and
    the alignment start into its low 32 bits, so a single maximum propagates both.
    """
    match, penalty = MATCH << 32, PENALTY << 32
    initial_row = np.arange(len(passage) + 1)
    gap_costs = initial_row * penalty
    row = initial_row
    best = initial_row
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, match, -penalty)
        row = np.maximum(row - penalty, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        best = np.maximum(best, row)
    end = int(np.argmax(best >> 32))
    return int(best[end] >> 32), int(best[end] & 0xFFFFFFFF), end


def _prepare_items(benchmark: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Return deduplicated items, with word hashes in ``words`` and n-gram hashes in ``seeds``."""

    def hash_items(portion: pa.RecordBatch) -> dict[str, object]:
        words = tokenize_normalized(portion["text"])
        hashes = words.hashes()
        ngrams = build_ngrams(hashes, words.bounds, seeding.words)
        ngram_offsets = np.searchsorted(ngrams.text, np.arange(len(words.bounds)))
        columns = {
            "words": pack_lists(hashes, words.bounds),
            "seeds": pack_lists(ngrams.hashes, ngram_offsets),
        }
        return {"item_id": portion["item_id"]} | columns

    texts = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    return (
        map_chunks(
            texts, hash_items, "item_id long, words array<long>, seeds array<long>"
        )
        .filter("size(seeds) > 0")
        .groupBy("words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item_key", F.unhex(F.md5(F.col("words").cast("string"))))
    )


def _build_bitmap_filter(hashes: DataFrame) -> Broadcast:
    """Broadcast a bitmap with one bit set per value in a column of uniformly distributed hashes."""
    bit = F.pmod(hashes.columns[0], F.lit(_FILTER_BITS)).alias("bit")
    bits_by_block = hashes.select(bit).groupBy(F.expr("bit DIV 64"))
    block_masks = bits_by_block.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    ).toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def _probe_bitmap_filter(hashes: np.ndarray, bitmap: Broadcast) -> np.ndarray:
    """Return the indices of the hashes that pass the filter. False positives are possible."""
    bits = hashes & (_FILTER_BITS - 1)
    return np.flatnonzero((bitmap.value[bits >> 6] >> (bits & 63)) & 1)


def _count_item_words(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Count each benchmark word in the corpus. All other words are counted under a null word."""
    word_filter = _build_bitmap_filter(items.select(F.explode("words")))

    def count_words(portion: pa.RecordBatch) -> dict[str, object]:
        hashes = tokenize_normalized(portion["text"]).hashes()
        words, counts = np.unique(
            hashes[_probe_bitmap_filter(hashes, word_filter)], return_counts=True
        )
        return {
            "word": [*words.tolist(), None],
            "n": np.append(counts, len(hashes) - counts.sum()),
        }

    partial_counts = map_chunks(texts, count_words, "word long, n long")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _select_rare_seeds(
    items: DataFrame,
    word_counts: DataFrame,
    seeding: SeedConfig,
    criteria: LeakCriteria,
) -> DataFrame:
    """Select each item's seeds, flagging those within a shared prompt as ``in_prompt``."""
    total = word_counts.agg(F.sum("n")).first()[0] or 0
    surprisal = F.log2((total + 1) / (F.coalesce("n", F.lit(0)) + 1))
    item_window = Window.partitionBy("item_key")
    exploded_words = F.posexplode(F.arrays_zip("words", "seeds")).alias("place", "at")
    words = items.select("item_key", exploded_words).selectExpr(
        "item_key", "place", "at.words AS word", "at.seeds AS seed"
    )
    leading_window = item_window.orderBy("place").rowsBetween(0, seeding.words - 1)
    trailing_window = item_window.orderBy("place").rowsBetween(1 - seeding.words, 0)
    items_by_seed = items.select(
        F.explode(F.array_distinct("seeds")).alias("seed")
    ).groupBy("seed")
    # Variants differ at different positions, so shared text also includes words that occur in more
    # than half as many items.
    less_shared_window = item_window.orderBy(F.log2("word_holders")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    ngrams = (
        join_lookup(
            join_lookup(words, word_counts, ["word"]), items_by_seed.count(), ["seed"]
        )
        .withColumn("bits", F.sum(surprisal).over(leading_window))
        .withColumn("word_holders", F.max("count").over(trailing_window))
        .withColumn(
            "extent",
            1 - F.count("*").over(less_shared_window) / F.count("*").over(item_window),
        )
        .withColumn("extent", F.max("extent").over(leading_window))
        .filter("seed IS NOT NULL")
        .withColumn("surplus", F.greatest(F.col("count") - seeding.max_items, F.lit(0)))
        .groupBy("item_key", "seed", "bits", "surplus")
        .agg(F.max("extent").alias("extent"))
    )
    rarity = F.least(
        F.percent_rank().over(item_window.orderBy(F.desc("bits"))),
        F.when(
            ~F.col("is_shared"),
            F.percent_rank().over(item_window.orderBy("surplus", F.desc("bits"))),
        ),
    )
    in_prompt = F.col("is_shared") & (F.col("extent") < criteria.coverage)
    return (
        ngrams.withColumn(
            "is_shared", F.col("surplus") > F.min("surplus").over(item_window)
        )
        .withColumn("rarity", rarity)
        .filter(
            (F.col("bits") >= seeding.rare_bits)
            | (F.col("rarity") <= seeding.min_share)
        )
        .select("seed", "item_key", in_prompt.alias("in_prompt"))
    )


def _extract_candidate_passages(
    seeds: Broadcast, seeding: SeedConfig, portion: pa.RecordBatch
) -> dict[str, object]:
    """Extract the passages around candidate seed matches, merging passages that would overlap."""
    words = tokenize_normalized(portion["text"])
    hashes = words.hashes()
    ngrams = build_ngrams(hashes, words.bounds, seeding.words)
    hits = _probe_bitmap_filter(ngrams.hashes, seeds)
    hit_rows = ngrams.text[hits]
    positions = ngrams.place[hits]
    is_passage_start = (np.diff(hit_rows, prepend=-1) > 0) | (
        np.diff(positions, prepend=0) > 2 * seeding.margin
    )
    hit_offsets = np.append(np.flatnonzero(is_passage_start), len(hits))
    passage_rows = hit_rows[hit_offsets[:-1]]
    starts = np.maximum(positions[hit_offsets[:-1]] - seeding.margin, 0)
    ends = np.minimum(
        positions[hit_offsets[1:] - 1] + seeding.words + seeding.margin,
        words.counts[passage_rows],
    )
    passage_indices, relative_positions = expand_runs(ends - starts)
    word_indices = (words.bounds[passage_rows] + starts)[
        passage_indices
    ] + relative_positions
    return take_rows(portion, DOCUMENT_KEY, passage_rows) | {
        "passage_start": starts,
        "passage": pack_lists(hashes[word_indices], sizes_to_offsets(ends - starts)),
        "seeds": pack_lists(ngrams.hashes[hits], hit_offsets),
    }


def _align_pairs(pairs: pa.RecordBatch) -> dict[str, object]:
    items = to_numpy_arrays(pairs["words"])
    passages = to_numpy_arrays(pairs["passage"])
    scores, starts, ends = np.array(list(map(smith_waterman, items, passages))).T
    overlap_counts = [
        (Counter(item.tolist()) & Counter(passage[start:end].tolist())).total()
        for item, passage, start, end in zip(items, passages, starts, ends)
    ]
    offsets = pairs["passage_start"].to_numpy()
    return {
        name: pairs[name]
        for name in (*DOCUMENT_KEY, "item_key", "item_id", "only_prompt")
    } | {
        "held_words": overlap_counts,
        "item_words": pc.list_value_length(pairs["words"]),
        "score": scores,
        "start": starts + offsets,
        "end": ends + offsets,
    }


def _select_leaks(alignments: DataFrame, criteria: LeakCriteria) -> DataFrame:
    similarity = F.col("score") / (MATCH * F.col("item_words"))
    leak = F.struct(similarity.alias("similarity"), "score", "item_id", "start", "end")
    is_covered = F.col("held_words") >= criteria.coverage * F.col("item_words")
    return (
        alignments.filter(F.col("score") >= criteria.least_score(F.col("item_words")))
        .filter(~F.col("only_prompt") | is_covered)
        .groupBy(*DOCUMENT_KEY, "item_key")
        .agg(F.max(leak).alias("leak"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("leak"), asc=False).alias("leaks"))
    )
