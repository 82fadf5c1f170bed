"""Mix sources to target weights using only DataFrame operations.

1. Pack each source's words into fixed-length blocks, with documents in pseudorandom order.
2. For each output shard, sample the number of slots per source from a multinomial distribution.
3. Number each source's slots across shards and map them to its blocks with a pseudorandom permutation
   that changes every epoch. Blocks are therefore sampled without replacement within an epoch.
4. Join slots to blocks by index.

These steps shuffle only ids and word counts. Text is shuffled once, when the mix is materialized as
documents or blocks. All randomness is hash-based, so reruns and task retries are deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import with_column_evaluated_once
from marketlake.llm.tasks import broadcast_if_small, pick_representative_row
from marketlake.session import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
POSITION_COLUMNS = ("shard", "slot", "offset")

_WORD_WITH_WHITESPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"
_SWAP_ROUNDS = 48
_TICKET_RANGES = 4_096
_SOURCE_BUCKETS = 4_096


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a data mix.

    Attributes:
        volume: number of words to sample, as a multiple of the total word count.
        max_epochs: maximum a source can contribute, as a multiple of its own size.
        block_words: number of words per block.
        shard_blocks: number of slots drawn per output shard.
        seed: random seed; different seeds produce different mixes.
    """

    volume: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 1_024
    shard_blocks: int = 256
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. `document` is a struct of `doc_id`, `source` and a hash of the text.

    Attributes:
        sizes: each `document` with its `size`, and its source's `source_size` and `target`.
        spans: the word spans that fill each `shard` and `slot`. A span is `n_words` words from `first_word` of a
            `document` of the given `size`, placed at `offset` in the `block` assigned to the slot in this `epoch`.
    """

    sizes: DataFrame
    spans: DataFrame


def _document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("digest"))


def _source_join_key(source: Column) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(source.alias("source")).alias("pool")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_prefix_sum(
    df: DataFrame, keys: list[str], value_col: str, order_by: list[Column | str]
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` per key, ordered by `bucket` and then `order_by`.

    Summing within buckets and then across them avoids processing a large group in a single task.
    """
    bucket_keys = [*keys, "bucket"]
    totals = df.groupBy(*bucket_keys).agg(F.sum(value_col).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("bucket")
    ) - F.col("total")
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = df.withColumn(
        "within", F.sum(value_col).over(bucket_window) - F.col(value_col)
    )
    joined = summed.join(
        totals.select(*bucket_keys, bucket_offset.alias("across")), bucket_keys
    )
    return joined.withColumn("before", F.col("across") + F.col("within")).drop(
        "across", "within", "bucket"
    )


def _solve_words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Solve for the words per unit of weight at which no source has any excess left to redistribute.

    Each iteration divides the volume left by capped sources among the rest. These are Newton steps, so few are needed.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = size * settings.max_epochs <= weight * words_per_weight
        sums = (
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*sums).first()
        if not uncapped_weight:
            return words_per_weight
        next_estimate = (
            settings.volume * total_words - settings.max_epochs * capped_words
        ) / float(uncapped_weight)
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per source with its `target` word count, number of `blocks`, slot `quota` and `first_ticket`."""
    size = F.col("source_size")
    weight = F.col("weight")
    block_size = settings.block_words
    # Cast weights to decimal so their sum does not depend on row order.
    weights = weights.groupBy(_source_join_key(F.col("source"))).agg(
        F.max(weight.cast("decimal(38, 18)")).alias("weight")
    )
    sources = sizes.groupBy("pool").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = checkpoint(sources.join(weights.filter(weight > 0), "pool", "left"))
    cap = F.when(weight > 0, size * float(settings.max_epochs)).otherwise(0.0)
    targets = sources.withColumn(
        "target", F.least(cap, weight * _solve_words_per_weight(sources, settings))
    ).drop("weight")

    words = F.round("target").cast("long")
    blocks = _int_div(size + block_size - 1, block_size)
    epoch_size = F.greatest(size, F.lit(1))
    quota = _int_div(words, epoch_size) * blocks + _int_div(
        words % epoch_size + block_size - 1, block_size
    )
    bucket = F.pmod(F.xxhash64("pool"), F.lit(_SOURCE_BUCKETS))
    targets = targets.withColumns(
        {"words": words, "blocks": blocks, "quota": quota, "bucket": bucket}
    )
    return _with_prefix_sum(targets, [], "quota", ["pool"]).withColumnRenamed(
        "before", "first_ticket"
    )


def _pack_blocks(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the document spans that make up each source's blocks. Only a source's last block can be partial."""
    block_size = settings.block_words
    sort_key = F.xxhash64(F.lit(settings.seed), "document")
    bucket = F.pmod(sort_key, F.ceil(F.sqrt("documents")))
    non_empty = sizes.filter(F.col("size") > 0).select(
        "pool", "document", "size", bucket.alias("bucket")
    )
    doc_start = F.col("before")
    doc_end = F.col("before") + F.col("size")
    with_offsets = _with_prefix_sum(non_empty, ["pool"], "size", [sort_key, "document"])
    spans = with_offsets.withColumn(
        "block",
        F.explode(
            F.sequence(
                _int_div(doc_start, block_size), _int_div(doc_end - 1, block_size)
            )
        ),
    )
    block_start = F.col("block") * block_size
    span_start = F.greatest(doc_start, block_start)
    span_end = F.least(doc_end, block_start + block_size)
    span_cols = {
        "first_word": span_start - doc_start,
        "offset": span_start - block_start,
        "n_words": span_end - span_start,
    }
    return spans.withColumns(span_cols).select(
        "pool", "block", "document", "size", *span_cols
    )


def draw_slot_counts(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample the `count` of slots that each `shard` assigns to each source (`pool`).

    Each slot draws a random ticket in `[0, total slots)`, and each source owns a ticket range the size of its quota.
    An extra final shard offers every source its full quota, to cover any shortfall from the random draws.
    """
    total_slots = targets.agg(F.sum("quota")).first()[0] or 0
    range_width = total_slots // _TICKET_RANGES + 1
    first_ticket = F.col("first_ticket")
    quota = F.col("quota")
    active = targets.filter(quota > 0).select("pool", "first_ticket", "quota")
    source_ranges = active.withColumn(
        "range",
        F.explode(
            F.sequence(
                _int_div(first_ticket, range_width),
                _int_div(first_ticket + quota - 1, range_width),
            )
        ),
    )
    ticket = F.pmod(F.xxhash64(F.lit(settings.seed), "id"), F.lit(max(total_slots, 1)))
    draw_cols = {
        "shard": _int_div(F.col("id"), settings.shard_blocks),
        "ticket": ticket,
        "range": _int_div(ticket, range_width),
    }
    draws = targets.sparkSession.range(total_slots).withColumns(draw_cols)
    matched = draws.join(broadcast_if_small(source_ranges), "range").filter(
        F.col("ticket").between(first_ticket, first_ticket + quota - 1)
    )
    final_shard = active.select(
        "pool",
        F.lit(-(-total_slots // settings.shard_blocks)).alias("shard"),
        quota.alias("count"),
    )
    return matched.groupBy("pool", "shard").count().unionByName(final_shard)


def permute(index: Column, size: Column, key: Column) -> Column:
    """Permute `0 .. size - 1` pseudorandomly with the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index, swap_or_not)


def _assign_blocks_to_slots(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign a `block` to each slot, along with `room`, the number of words remaining in its source's target."""
    counts = draw_slot_counts(targets, settings).withColumn(
        "bucket", F.floor(F.sqrt("shard"))
    )
    counts = _with_prefix_sum(counts, ["pool"], "count", ["shard"]).join(
        targets, "pool"
    )
    start = F.col("before")
    end = F.least(F.col("before") + F.col("count"), F.col("quota"))
    draws = (
        counts.filter(start < end)
        .withColumn("draw", F.explode(F.sequence(start, end - 1)))
        .repartition("shard")
    )
    epoch = F.col("epoch")
    index = F.col("index")
    full_blocks = F.col("full_blocks")
    draws = draws.withColumn(
        "epoch", _int_div(F.col("draw"), F.col("blocks"))
    ).withColumns(
        {
            "index": F.col("draw") % F.col("blocks"),
            "full_blocks": _int_div(F.col("source_size"), settings.block_words),
            "key": F.xxhash64(F.lit(settings.seed), "pool", epoch),
        }
    )
    interleave_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "draw"), "pool"
    )
    slots = draws.withColumn("slot", F.row_number().over(interleave_window) - 1)
    # Keep the partial block last in each epoch, so the words sampled before a slot can be derived from its draw number.
    block = F.when(
        index < full_blocks, permute(index, full_blocks, F.col("key"))
    ).otherwise(index)
    remaining_words = (
        F.col("words") - epoch * F.col("source_size") - index * settings.block_words
    )
    return with_column_evaluated_once(slots, "block", block).select(
        "pool", "shard", "slot", "epoch", "block", remaining_words.alias("room")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan which document spans fill each slot of each output shard.

    `weights` has the columns `source` and `weight`. The volume is split across sources by weight. Each source
    is capped at `max_epochs`, and its excess is redistributed to the others. Draws beyond a source's target are
    discarded and its last block is truncated, so each source meets its target to the nearest word.

    A null source is treated like any other. Sources without a positive weight are not sampled, and if a source
    has several weights the largest is used. Null or empty texts have size 0 and are never sampled; long texts
    span multiple blocks. Rows are deduplicated on id, source and text, and ids may be null. Empty input
    produces an empty mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    word_counts = checkpoint(
        docs.select(_document_key().alias("document"), size.alias("size")).distinct()
    )
    word_counts = word_counts.select("*", _source_join_key(F.col("document.source")))
    targets = broadcast_if_small(
        checkpoint(_compute_source_targets(word_counts, weights, settings))
    )
    sizes = word_counts.join(targets, "pool")
    spans = _assign_blocks_to_slots(targets, settings).join(
        _pack_blocks(sizes, settings), ["pool", "block"]
    )
    spans = spans.withColumn(
        "n_words", F.least("n_words", F.col("room") - F.col("offset"))
    )
    return MixPlan(
        sizes.select("document", "size", "source_size", "target"),
        spans.filter(F.col("n_words") > 0).drop("pool", "room"),
    )


def count_sampled_words(mix: MixPlan) -> DataFrame:
    """Count the words sampled from each document, including repeats.

    Returns `doc_id`, `size`, `source_size`, `target`, the count as `taken`, and `source`.
    """
    sampled_counts = mix.spans.groupBy("document").agg(F.sum("n_words").alias("taken"))
    joined = mix.sizes.join(sampled_counts, "document", "left").fillna(0, ["taken"])
    return joined.select(
        "document.doc_id", "size", "source_size", "target", "taken", "document.source"
    )


def _with_spans(docs: DataFrame, mix: MixPlan, needs_words: Column) -> DataFrame:
    """Return each sampled document's `row`, `size` and sorted `spans`.

    Text is split into `words` only where `needs_words` is true. Each word keeps its trailing whitespace.
    """
    span = F.struct("epoch", "first_word", "n_words", "shard", "slot", "offset")
    spans = mix.spans.groupBy("document").agg(
        F.max("size").alias("size"), F.array_sort(F.collect_list(span)).alias("spans")
    )
    deduplicated = docs.groupBy(_document_key().alias("document")).agg(
        pick_representative_row()
    )
    words = F.when(
        needs_words,
        F.regexp_extract_all("row.text", F.lit(_WORD_WITH_WHITESPACE_PATTERN), 0),
    )
    return deduplicated.join(spans, "document").select(
        "row", "size", "spans", words.alias("words")
    )


def _span_text(span: Column) -> Column:
    return F.array_join(
        F.slice(
            "words", (span["first_word"] + 1).cast("int"), span["n_words"].cast("int")
        ),
        "",
    )


def _count_span_words(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span["n_words"]
    )


def _append_or_merge_span(stretches: Column, span: Column) -> Column:
    """Append `span` to `stretches`, or merge it into the last element if they are contiguous in the same epoch."""
    last = F.try_element_at(stretches, F.lit(-1))
    is_contiguous = (last["epoch"] == span["epoch"]) & (
        last["first_word"] + last["n_words"] == span["first_word"]
    )
    extended = last.withField("n_words", last["n_words"] + span["n_words"])
    merged = F.array_append(F.slice(stretches, 1, F.size(stretches) - 1), extended)
    return F.when(is_contiguous, merged).otherwise(F.array_append(stretches, span))


def build_mixed_rows(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return each `build_mixed_documents` row as the struct `row`, with its start in the mix as `POSITION_COLUMNS`."""

    def to_positioned_row(span: Column) -> Column:
        text = F.when(span["n_words"] == F.col("size"), F.col("row.text")).otherwise(
            _span_text(span)
        )
        row = F.col("row").withField("text", text).alias("row")
        return F.struct(row, *(span[name].alias(name) for name in POSITION_COLUMNS))

    is_partial = _count_span_words(F.col("spans")) < F.col("size") * F.size(
        F.array_distinct("spans.epoch")
    )
    merged_spans = F.aggregate("spans", F.slice("spans", 1, 0), _append_or_merge_span)
    return _with_spans(docs, mix, is_partial).select(
        F.inline(F.transform(merged_spans, to_positioned_row))
    )


def build_mixed_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the mix with the schema of `docs`, with one row per contiguous span of `text` sampled in an epoch.

    Non-adjacent words are never concatenated. A fully sampled text of any length keeps its original whitespace.
    Texts without words are dropped, duplicate rows count as one document, and empty input returns no rows.
    """
    return build_mixed_rows(docs, mix).select("row.*")


def build_mixed_blocks(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the mix as training sequences: `shard`, `slot`, `source` and the block's `pieces` (`doc_id`, `text`).

    Long texts span multiple blocks, texts without words are dropped, duplicate rows count as one document, and
    empty input returns no blocks.
    """

    def extract_piece(span: Column) -> Column:
        piece = F.struct(
            span["offset"].alias("offset"),
            F.col("row.doc_id"),
            _span_text(span).alias("text"),
        )
        position_cols = (span[name].alias(name) for name in ("shard", "slot"))
        return F.struct(*position_cols, F.col("row.source"), piece.alias("piece"))

    pieces = _with_spans(docs, mix, F.lit(True)).select(
        F.inline(F.transform("spans", extract_piece))
    )
    sorted_pieces = F.transform(
        F.array_sort(F.collect_list("piece")), lambda piece: piece.dropFields("offset")
    )
    return pieces.groupBy("shard", "slot", "source").agg(sorted_pieces.alias("pieces"))
