"""Detect benchmark items in training text: BM25 retrieves candidates per passage, and n-gram overlap verifies them.

Words are lower-cased runs of letters and digits, so matching ignores case, punctuation and layout. In scripts
without spaces, each character is a word. The index terms are word bigrams, because unigrams are too common to
rule a passage out. An item is retrieved by its full text, by its question alone, or by a long n-gram that is
unique to it.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    Vocabulary,
    offsets_to_segment_ids,
    mix_hashes,
    count_unique,
)
from marketlake.llm.bm25 import Bm25Index, CollectionStats
from marketlake.llm.tasks import (
    apply_to_text,
    document_identity,
    limit_arrow_batches,
    filter_by_identity,
)
from marketlake.llm.texts import (
    hash_ngrams,
    prose_words,
    rolling_hashes,
    split_long_text,
)
from marketlake.session import checkpoint

logger = logging.getLogger(__name__)

INDEX_BYTES = 8 << 20

# Matches characters of scripts written without spaces (group 1), and the full-width punctuation used with them.
_UNSEGMENTED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}])|[！-／：-＠［-｀｛-･]"

_TERM_WORDS, _RUN_WORDS = 2, 3
_CHUNK_BYTES = 2 << 20
_LEAK_METRICS = ("score", "question_overlap", "answer_overlap")
_LEAKS_TYPE = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), *((name, pa.float64()) for name in _LEAK_METRICS)]
    )
)


class LeakThresholds(NamedTuple):
    """Thresholds that determine whether a passage leaks a benchmark item.

    Attributes:
        min_score: minimum BM25 score for retrieval, as a fraction of the item's (or its question's) score
            against itself.
        min_both: an item leaks if at least this fraction of both its question's and its answer's words is
            covered by trigrams that also occur in the passage.
        min_question: an item also leaks, regardless of its answer, if this fraction of its question is covered.
        stride: number of words between passage starts, raised to the longest item's length if that is greater.
            Passages are two strides long, so any copy of an item fits entirely in one. Overlap is measured in
            windows sized the same way per item, so a long item does not loosen the check for the others.
        min_run: an item leaks, regardless of score and overlap, if a passage contains this many of its words in
            a row. N-grams shared by differently worded items, such as a common instruction, are ignored.
    """

    min_score: float = 0.25
    min_both: float = 0.5
    min_question: float = 0.8
    stride: int = 64
    min_run: int = 13


def _segment_characters(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column, _UNSEGMENTED_SCRIPT_PATTERN, r" \1 ")


class _TokenizedItems:
    """Word hashes for a table of items, with each question followed by its answer."""

    def __init__(self, items: pa.Table) -> None:
        questions, answers = (
            _segment_characters(items[name].combine_chunks())
            for name in ("question", "answer")
        )
        words = prose_words(
            pc.binary_join_element_wise(
                questions, answers, pa.scalar(" ", questions.type)
            )
        )
        self.hashes = words.hashes()
        self.bounds = words.bounds
        self.question_words = np.diff(prose_words(questions).bounds)

    def runs(
        self, length: int, questions_only: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and hash of every n-gram of `length` words."""
        item_indices = offsets_to_segment_ids(self.bounds)
        starts, hashes = hash_ngrams(self.hashes, item_indices, length)
        ends = (
            self.bounds[:-1] + self.question_words
            if questions_only
            else self.bounds[1:]
        )
        in_bounds = starts + length <= ends[item_indices[starts]]
        return item_indices[starts[in_bounds]], hashes[in_bounds]

    def wordings(self) -> np.ndarray:
        """Return an order-sensitive fingerprint of each item's words."""
        positions = (
            np.arange(len(self.hashes))
            - self.bounds[offsets_to_segment_ids(self.bounds)]
        )
        prefix_sums = np.insert(
            np.cumsum(mix_hashes(self.hashes + positions.astype(np.uint64))), 0, 0
        )
        return np.diff(prefix_sums[self.bounds])

    def shared_runs(self, length: int) -> np.ndarray:
        """Return the hashes of the n-grams shared by differently worded items."""
        item_indices, hashes = self.runs(length)
        order = np.argsort(hashes)
        hashes = hashes[order]
        fingerprints = self.wordings()[item_indices[order]]
        return hashes[1:][
            (hashes[1:] == hashes[:-1]) & (fingerprints[1:] != fingerprints[:-1])
        ]


class _BenchmarkStats(NamedTuple):
    """Global statistics a shard needs: maximum item length in words, item and question BM25 stats, and shared n-grams."""

    longest: int = 0
    collections: tuple[CollectionStats | None, ...] = (None, None)
    shared_runs: np.ndarray | None = None


class LeakMatcher:
    """Matches every passage in a batch of texts against the indexes of a set of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        rule: LeakThresholds,
        stats: _BenchmarkStats = _BenchmarkStats(),
    ) -> None:
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._words = _TokenizedItems(items)
        self._stride = int(
            np.diff(self._words.bounds).max(initial=max(rule.stride, stats.longest))
        )
        self._indexes = [
            Bm25Index(
                *self._words.runs(_TERM_WORDS, questions_only), collection=collection
            )
            for questions_only, collection in zip(
                (False, True), stats.collections, strict=True
            )
        ]
        item_indices, ngrams = self._words.runs(rule.min_run)
        shared_ngrams = (
            self._words.shared_runs(rule.min_run)
            if stats.shared_runs is None
            else stats.shared_runs
        )
        is_distinctive = ~np.isin(ngrams, shared_ngrams)
        item_indices = item_indices[is_distinctive]
        ngrams = ngrams[is_distinctive]
        self._runs = Vocabulary(ngrams)
        self._run_postings, _ = count_unique(
            self._runs.find(ngrams)[1] << 32 | item_indices
        )

    def too_short(self) -> list[int | None]:
        """Return the ids of the items that have too few words to match any text."""
        return [
            self._item_ids[item]
            for item in np.flatnonzero(np.diff(self._words.bounds) < _RUN_WORDS)
        ]

    def _overlaps(
        self, item: int, passage: np.ndarray
    ) -> Iterator[tuple[float, float]]:
        """Yield the fractions of an item's question and answer that each window covers; 0 for an empty part."""
        words = self._words.hashes[
            self._words.bounds[item] : self._words.bounds[item + 1]
        ]
        item_ngrams = rolling_hashes(words, _RUN_WORDS)
        passage_ngrams = rolling_hashes(passage, _RUN_WORDS)
        stride = max(self._rule.stride, len(words))
        for start in (
            np.unique(np.flatnonzero(np.isin(passage_ngrams, item_ngrams)) // stride)
            * stride
        ):
            covered = (
                np.convolve(
                    np.isin(item_ngrams, passage_ngrams[start : start + 2 * stride]),
                    np.ones(_RUN_WORDS),
                )
                > 0
            )
            question, answer = np.split(covered, [self._words.question_words[item]])
            yield question.sum() / max(len(question), 1), answer.sum() / max(
                len(answer), 1
            )

    def _quoted(
        self, passages: np.ndarray, ngram_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (passage, item) for every item that contains one of the passage's long n-grams."""
        for pair in np.unique(passages << 32 | ngram_ids).tolist():
            passage, ngram_id = divmod(pair, 1 << 32)
            start, end = np.searchsorted(
                self._run_postings, [ngram_id << 32, (ngram_id + 1) << 32]
            )
            yield from (
                (passage, item)
                for item in (self._run_postings[start:end] - (ngram_id << 32)).tolist()
            )

    def _verified(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, tuple]]:
        """Yield (text index, item index, metrics) for each verified leak in the tokenized texts."""
        text_indices = offsets_to_segment_ids(offsets)
        rule = self._rule

        def get_passage_starts(positions: np.ndarray) -> np.ndarray:
            # A passage is identified by its start offset. Passages overlap, so each word belongs to the
            # latest passage that starts at or before it and to the previous one.
            text_starts = offsets[text_indices[positions]]
            latest_starts = positions - (positions - text_starts) % self._stride
            return np.concatenate(
                [latest_starts, np.maximum(latest_starts - self._stride, text_starts)]
            )

        starts, ngrams = hash_ngrams(hashes, text_indices, rule.min_run)
        in_vocab, ngrams = self._runs.find(ngrams)
        passages = get_passage_starts(starts[in_vocab])
        fits_passage = (
            np.tile(starts[in_vocab], 2) + rule.min_run <= passages + 2 * self._stride
        )
        exact_matches = set(
            self._quoted(passages[fits_passage], np.tile(ngrams, 2)[fits_passage])
        )

        starts, bigrams = hash_ngrams(hashes, text_indices, _TERM_WORDS)
        candidates = set(exact_matches)
        for index in self._indexes:
            in_vocab, terms = index.terms.find(bigrams)
            hits = index.search(
                get_passage_starts(starts[in_vocab]), np.tile(terms, 2), rule.min_score
            )
            candidates.update((start, item) for start, item, _ in hits)

        index = self._indexes[0]
        for start, item in sorted(candidates):
            row = text_indices[start]
            end = min(start + 2 * self._stride, offsets[row + 1])
            for question, answer in self._overlaps(item, hashes[start:end]):
                if (
                    (start, item) in exact_matches
                    or question >= rule.min_question
                    or min(question, answer) >= rule.min_both
                ):
                    _, terms = index.terms.find(
                        bigrams[slice(*np.searchsorted(starts, [start, end]))]
                    )
                    yield row, item, (
                        round(index.score(terms, item), 9),
                        question,
                        answer,
                    )

    def __call__(self, column: pa.Array) -> pa.Array:
        best_metrics = [{} for _ in range(len(column))]
        carryover = np.empty(0, np.uint64)
        for words in map(prose_words, split_long_text(_segment_characters(column))):
            hashes, offsets = words.hashes_after(carryover)
            for row, item, metrics in self._verified(hashes, offsets):
                best_metrics[row][item] = max(best_metrics[row].get(item, ()), metrics)
            carryover = hashes[max(len(hashes) // self._stride - 1, 0) * self._stride :]
        return pa.array(
            [
                [(self._item_ids[item], *leaks[item]) for item in leaks]
                for leaks in best_metrics
            ],
            _LEAKS_TYPE,
        )


def build_completion_items(
    benchmark: DataFrame, answer_fraction: float = 0.3
) -> DataFrame:
    """Split each item's `text` into a question and an answer, which is the last `answer_fraction` of the words."""
    items = benchmark.select(
        "item_id", F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("words")
    )
    answer_length = F.floor(F.size("words") * answer_fraction).cast("int")
    question_length = F.size("words") - answer_length
    parts = {
        "question": F.slice("words", 1, question_length),
        "answer": F.slice("words", question_length + 1, answer_length),
    }
    return items.select(
        "item_id",
        *(F.array_join(words, " ").alias(name) for name, words in parts.items()),
    )


def _shard_items(items: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into one or more shards of about `index_bytes` of text."""
    text_columns = (
        F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ("question", "answer")
    )
    items = items.select(F.col("item_id").cast("long"), *text_columns).distinct()
    total_bytes = (
        items.agg(
            F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / index_bytes)
    return [
        items.filter(F.pmod(F.xxhash64(*items.columns), F.lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    ]


def _extract_item_terms(
    batches: Iterator[pa.RecordBatch], min_run: int
) -> Iterator[pa.RecordBatch]:
    """Emit two rows of terms and long n-grams per item: one for its full text and one for its question.

    Both rows carry the full item's word count and fingerprint.
    """
    for batch in batches:
        words = _TokenizedItems(pa.Table.from_batches([batch]))
        columns = {
            "shard": batch["shard"],
            "words": np.diff(words.bounds),
            "wording": words.wordings().view(np.int64),
        }
        for questions_only in (False, True):
            columns["questions_only"] = np.full(len(batch), questions_only)
            for name, length in {"terms": _TERM_WORDS, "runs": min_run}.items():
                item_indices, hashes = words.runs(length, questions_only)
                offsets = np.searchsorted(item_indices, np.arange(len(batch) + 1))
                columns[name] = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            yield pa.record_batch(columns)


def _compute_benchmark_stats(
    shards: list[DataFrame], rule: LeakThresholds
) -> Iterator[_BenchmarkStats]:
    """Compute benchmark-wide statistics once and yield them per shard, restricted to that shard's terms."""
    limit_arrow_batches(shards[0].sparkSession)
    items = reduce(
        DataFrame.union,
        (
            shard.withColumn("shard", F.lit(shard_id))
            for shard_id, shard in enumerate(shards)
        ),
    )
    schema = "shard int, words long, wording long, questions_only boolean, terms array<long>, runs array<long>"
    item_terms = checkpoint(
        items.mapInArrow(
            lambda batches: _extract_item_terms(batches, rule.min_run), schema
        )
    )
    ngrams = item_terms.filter("NOT questions_only").select(
        "shard", "wording", F.explode("runs").alias("run")
    )
    is_shared = F.min("wording") != F.max("wording")
    shard_ids = F.collect_set("shard").alias("shards")
    shared_ngrams = checkpoint(
        ngrams.groupBy("run")
        .agg(is_shared.alias("is_shared"), shard_ids)
        .filter("is_shared")
    )
    aggregates = (
        F.max("words"),
        F.count_if(F.size("terms") > 0),
        F.sum(F.size("terms")),
    )
    totals = sorted(item_terms.groupBy("questions_only").agg(*aggregates).collect())
    postings = item_terms.select(
        "shard", "questions_only", F.explode(F.array_distinct("terms")).alias("term")
    )
    doc_freqs = checkpoint(
        postings.groupBy("questions_only", "term").agg(
            F.count("*").alias("spread"), shard_ids
        )
    )
    for shard_id in range(len(shards)):
        shard_terms = (
            doc_freqs.filter(F.array_contains("shards", shard_id))
            .drop("shards")
            .toArrow()
        )
        collections = []
        for questions_only, _, num_items, total_terms in totals:
            terms = shard_terms.filter(
                pc.equal(shard_terms["questions_only"], questions_only)
            )
            hash_order = np.argsort(terms["term"].to_numpy().view(np.uint64))
            collections.append(
                CollectionStats(
                    num_items, total_terms, terms["spread"].to_numpy()[hash_order]
                )
            )
        shard_ngrams = (
            shared_ngrams.filter(F.array_contains("shards", shard_id))
            .select("run")
            .toArrow()["run"]
        )
        yield _BenchmarkStats(
            totals[0][1], tuple(collections), shard_ngrams.to_numpy().view(np.uint64)
        )


def _match_shard(
    shard: DataFrame, rule: LeakThresholds, stats: _BenchmarkStats = _BenchmarkStats()
) -> Column:
    """Return an array column of the shard's items that are leaked in `text`."""
    return_type = f"array<struct<item_id: long, {', '.join(f'{name}: double' for name in _LEAK_METRICS)}>>"
    matcher = LeakMatcher(shard.toArrow(), rule, stats)
    if item_ids := matcher.too_short():
        logger.warning(
            "items of under %d words cannot be found in any text: %s",
            _RUN_WORDS,
            item_ids,
        )
    return F.array_sort(
        apply_to_text(shard.sparkSession, matcher, return_type, _CHUNK_BYTES)
    )


def _find_leaks_by_shard(
    docs: DataFrame, shards: list[DataFrame], rule: LeakThresholds
) -> DataFrame:
    """Return the `leaks` of each contaminated `identity`. Runs one pass per shard to hold only one index at a time."""
    leak_columns = (
        _match_shard(shard, rule, stats)
        for shard, stats in zip(
            shards, _compute_benchmark_stats(shards, rule), strict=True
        )
    )
    shard_hits = (
        docs.select(document_identity(docs), F.explode(column).alias("leak"))
        for column in leak_columns
    )
    all_hits = reduce(
        DataFrame.union, (checkpoint(hits.distinct()) for hits in shard_hits)
    )
    return all_hits.groupBy("identity").agg(
        F.array_sort(F.collect_list("leak")).alias("leaks")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakThresholds = LeakThresholds(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` and `leaks`: the leaked items, sorted by `item_id`, with their best passage's metrics.

    `items` has `item_id`, `question` and `answer`. If their text fits in `index_bytes`, it is broadcast as one
    index and the corpus is scanned once without a shuffle. Larger benchmarks take one pass per shard, using
    benchmark-wide statistics, so `index_bytes` does not affect the result.

    Null or empty texts have no leaks, and long texts are scanned in full. Duplicate rows and rows with a null
    id each get a result; empty input gives empty output. Duplicate items count once, and tied items are all
    reported. An item with a null answer is matched on its question. An item without a question matches only
    by a long n-gram. Items with fewer than three words never match, and their ids are logged as a warning.
    With no items, nothing matches. The `score` is always computed against the full item.
    """
    shards = _shard_items(items, index_bytes)
    if len(shards) == 1:
        return docs.select("doc_id", _match_shard(*shards, rule).alias("leaks"))
    joined = docs.select(document_identity(docs)).join(
        _find_leaks_by_shard(docs, shards, rule), "identity", "left"
    )
    return joined.select(
        "identity.doc_id", F.coalesce("leaks", F.array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakThresholds = LeakThresholds(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, and return the rest unchanged."""
    shards = _shard_items(items, index_bytes)
    if len(shards) == 1:
        return docs.filter(F.size(_match_shard(*shards, rule)) == 0)
    return filter_by_identity(
        docs, _find_leaks_by_shard(docs, shards, rule), "left_anti"
    )
