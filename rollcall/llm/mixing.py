"""Mix data sources to target weights in fixed-length blocks, using only built-in Spark functions.

Tokens are words. Each source's documents are concatenated and split into blocks. The output is a
sequence of shards with a fixed number of slots, and each shard samples its slot count per source.
A source's slots are numbered across shards, and a pseudorandom permutation, seeded per source and
epoch, maps each slot number to a block index. Blocks are then joined on that index.

Slot counts are multinomial, conditioned on every source meeting its overall quota, which is equivalent
to sampling without replacement. Shard composition therefore varies randomly, while word targets are
met exactly and no block repeats more often than allowed. Planning uses only document sizes; text is
read again only for outputs that need it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    with_doc_key,
    sanitize_text,
)
from rollcall.operators.skew import counted_join
from rollcall.session import get_shuffle_partitions
from rollcall.workspace import materialize, materialize_with_metric

Weights = Mapping[str | None, float] | Sequence[float]

_MAX_BROADCAST_SOURCES = 100_000
_SAMPLE_KEYS_PER_RANGE = 256
_SHARDS_PER_BUCKET = 1024
_SHUFFLE_ROUNDS = 32


class DataMixture:
    """A mixture of documents by ``source``, planned at construction. Deterministic for a given input and seed.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is assigned round-robin
    to the sources in code point order, nulls last. The total word budget is ``budget`` times the corpus
    word count. Each source is capped at ``max_epochs`` times its own word count, and any shortfall is
    redistributed to the other sources by weight.

    A null source is treated as a separate source. Null or empty text has no words and is never sampled,
    and long texts span multiple blocks. Null ids and duplicate rows are treated as regular documents.
    ``documents`` passes extra columns through, and empty input produces an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        *,
        budget: float = 1.0,
        max_epochs: int = 1,
        block_words: int = 1024,
        shard_blocks: int = 256,
        seed: int = 0,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or min(*weight_values, budget) < 0
            or min(max_epochs, block_words, shard_blocks) < 1
        ):
            raise ValueError(
                "weights and budget must not be negative, and the other sizes must be positive"
            )
        self._docs = docs
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._seed = F.lit(seed)
        doc_sizes = with_doc_key(docs).select(
            "key",
            F.col("doc.source").cast("string").alias("source"),
            F.regexp_count(sanitize_text("doc.text"), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
        doc_sizes = doc_sizes.withColumn("source_id", F.xxhash64("source"))
        self._sizes, self._rows = materialize_with_metric(
            doc_sizes, "document-sizes", F.count("*")
        )
        self._sources = materialize(
            self._quotas(_targets(self._sizes, weights, budget, max_epochs)), "sources"
        )
        self._source_count, total_draws = self._sources.agg(
            F.count("*"), F.sum("draws")
        ).first()
        self._tickets = total_draws or 0

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``source``."""
        sampled_words = self._spans().groupBy("row").agg(F.sum("words").alias("taken"))
        usage_df = self._with_source(self._sizes, "source_size", "target").join(
            sampled_words, "row", "left"
        )
        return usage_df.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the packed blocks: ``shard``, ``slot``, ``source``, ``tokens`` and the contributing ``doc_ids``.

        All blocks are full, except the last of a source's epoch and the one that reaches its target.
        """
        span_struct = F.struct("shard", "slot", "offset", "first_word", "words")
        doc_spans = (
            self._spans()
            .groupBy("key", "row")
            .agg(F.collect_list(span_struct).alias("spans"))
        )
        tokenized = F.array(
            F.regexp_extract_all(sanitize_text("doc.text"), F.lit(WORD_PATTERN), 0)
        )
        slices = F.transform(
            tokenized,
            lambda words: F.transform(
                "spans",
                lambda span: span.withField("tokens", _slice_words(words, span)),
            ),
        )
        segments = self._with_documents(doc_spans).select(
            "key.doc_id", "doc.source", F.inline(slices[0])
        )
        sorted_segments = F.array_sort(
            F.collect_list(F.struct("offset", "tokens", "doc_id"))
        ).alias("pieces")
        packed_blocks = segments.groupBy("shard", "slot", "source").agg(sorted_segments)
        tokens = F.flatten("pieces.tokens").alias("tokens")
        doc_ids = F.col("pieces.doc_id").alias("doc_ids")
        return packed_blocks.select("shard", "slot", "source", tokens, doc_ids)

    def documents(self) -> DataFrame:
        """Return each input row once per epoch in which it is sampled.

        If an epoch samples only some of a document's blocks, ``text`` contains only those words, each with
        its trailing whitespace. Fully sampled documents are unchanged.
        """
        spans = F.array_sort(F.collect_list(F.struct("first_word", "words"))).alias(
            "spans"
        )
        is_complete = (F.sum("words") == F.max("size")).alias("whole")
        doc_spans = self._spans().groupBy("key", "row", "epoch").agg(spans, is_complete)
        tokenized = F.array(
            F.regexp_extract_all(
                sanitize_text("doc.text"),
                F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
                0,
            )
        )
        slices = F.transform(
            tokenized,
            lambda words: F.flatten(
                F.transform("spans", lambda span: _slice_words(words, span))
            ),
        )
        text = F.when(F.col("whole"), F.col("doc.text")).otherwise(
            F.array_join(slices[0], "")
        )
        return (
            self._with_documents(doc_spans)
            .select(F.col("doc").withField("text", text).alias("doc"))
            .select("doc.*")
        )

    def _quotas(self, targets: DataFrame) -> DataFrame:
        """Add each source's word ``quota``, blocks to sample (``draws``) and first sample key (``first_ticket``)."""
        source_size = F.greatest("source_size", F.lit(1))
        quota = F.round("target").cast("long")
        blocks_per_epoch = F.ceil(source_size / self._block_words)
        draws = _int_div(quota, source_size) * blocks_per_epoch + F.ceil(
            quota % source_size / self._block_words
        )
        cumulative_window = Window.orderBy("source_id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sources = targets.withColumns(
            {"quota": quota, "blocks": blocks_per_epoch, "draws": draws}
        )
        return sources.withColumn(
            "first_ticket", F.sum("draws").over(cumulative_window) - F.col("draws")
        )

    def _shard_counts(self) -> DataFrame:
        """Return the slot ``count`` per ``shard`` and source.

        Each source is assigned a range of sample keys, and each slot draws one key without replacement.
        """
        sample_key = permute_index(
            F.col("id"), F.lit(max(self._tickets, 1)), self._seed
        )
        samples = self._docs.sparkSession.range(self._tickets).select(
            _int_div(F.col("id"), self._shard_blocks).alias("shard"),
            F.explode(F.array(sample_key)).alias("ticket"),
        )
        first_key = F.col("first_ticket")
        last_key = F.col("first_ticket") + F.col("draws") - 1
        range_bins = F.sequence(
            _int_div(first_key, _SAMPLE_KEYS_PER_RANGE),
            _int_div(last_key, _SAMPLE_KEYS_PER_RANGE),
        )
        source_bins = self._sources.filter("draws > 0").withColumn(
            "stretch", F.explode(range_bins)
        )
        samples = samples.withColumn(
            "stretch", _int_div(F.col("ticket"), _SAMPLE_KEYS_PER_RANGE)
        ).join(source_bins, "stretch")
        return (
            samples.filter(F.col("ticket").between(first_key, last_key))
            .groupBy("shard", "source_id")
            .count()
        )

    def _slots(self) -> DataFrame:
        """Return the source, ``epoch``, ``block`` and word capacity (``room``) for each ``shard`` and ``slot``."""
        shard_window = Window.partitionBy("shard").orderBy("source_id")
        counts = self._shard_counts().withColumn(
            "first_place", F.sum("count").over(shard_window) - F.col("count")
        )
        counts = materialize(counts, "shard-counts")
        counts = _with_prefix_sum(
            counts, "count", _int_div(F.col("shard"), _SHARDS_PER_BUCKET), ["shard"]
        )
        counts = self._with_source(counts, "source_size", "quota", "blocks")
        # Repartition before exploding: the counts are so small that Spark would process all slots in one task.
        counts = counts.repartition(
            get_shuffle_partitions(counts.sparkSession), "shard"
        )
        slots = counts.withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
        )

        draw_index = F.col("start") + F.col("number")
        slots = slots.withColumns(
            {
                "epoch": _int_div(draw_index, F.col("blocks")),
                "index": draw_index % F.col("blocks"),
            }
        )
        # Keep a source's partial block last in every epoch, so the word count before each draw is known.
        full_blocks = _int_div(F.col("source_size"), self._block_words)
        permuted_index = permute_index(
            F.col("index"), full_blocks, F.xxhash64(self._seed, "source_id", "epoch")
        )
        words_used = (
            F.col("epoch") * F.col("source_size") + F.col("index") * self._block_words
        )
        shard_size = F.least(
            F.lit(self._shard_blocks),
            self._tickets - F.col("shard") * self._shard_blocks,
        )
        return slots.select(
            "shard",
            permute_index(
                F.col("first_place") + F.col("number"),
                shard_size,
                F.xxhash64(self._seed, "shard"),
            ).alias("slot"),
            "source_id",
            "epoch",
            F.when(F.col("index") < full_blocks, permuted_index)
            .otherwise(F.col("index"))
            .alias("block"),
            F.least(F.lit(self._block_words), F.col("quota") - words_used).alias(
                "room"
            ),
        )

    def _packed(self) -> DataFrame:
        """Return one row per document and ``block``, with its ``offset`` in the block and its ``first_word`` index."""
        non_empty_docs = self._sizes.filter("size > 0").select(
            "key", "row", "source_id", "size"
        )
        non_empty_docs = non_empty_docs.withColumn(
            "place", F.xxhash64(self._seed, "key")
        )
        bucket_bits = self._rows.bit_length() // 2 + 1
        doc_offsets = _with_prefix_sum(
            non_empty_docs,
            "size",
            F.shiftright("place", 64 - bucket_bits),
            ["place", "key", "row"],
        )
        start = F.col("start")
        end = F.col("start") + F.col("size") - 1
        blocks = F.sequence(
            _int_div(start, self._block_words), _int_div(end, self._block_words)
        )
        relative_start = start - F.col("block") * self._block_words
        return doc_offsets.withColumn("block", F.explode(blocks)).withColumns(
            {
                "offset": F.greatest(relative_start, F.lit(0)),
                "first_word": F.greatest(-relative_start, F.lit(0)),
            }
        )

    def _spans(self) -> DataFrame:
        """Return the document spans assigned to each slot, with their length in ``words``."""
        word_count = F.least(
            F.col("size") - F.col("first_word"), F.col("room") - F.col("offset")
        )
        return (
            self._packed()
            .join(self._slots(), ["source_id", "block"])
            .withColumn("words", word_count)
            .filter("words > 0")
        )

    def _with_source(self, df: DataFrame, *columns: str) -> DataFrame:
        sources = self._sources.select("source_id", *columns)
        if self._source_count <= _MAX_BROADCAST_SOURCES:
            return df.join(F.broadcast(sources), "source_id")
        return counted_join(df, sources, ["source_id"])

    def _with_documents(self, doc_spans: DataFrame) -> DataFrame:
        return with_doc_key(self._docs).dropDuplicates(["key"]).join(doc_spans, "key")


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, without a lookup table.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up all indices
    and uses a hash to decide whether to swap each pair.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_number), size) - current, size)
        return F.when(
            F.xxhash64(seed, round_number, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its ``source_size`` and ``target`` word count.

    Allocates the budget by water-filling: sources saturate in order of limit / weight. Each source gives
    a candidate level (words per unit weight) assuming all earlier ones are saturated; the maximum is used.
    """
    sources = doc_sizes.groupBy("source_id", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = sources.withColumns(
        {"weight": _source_weight(weights), "limit": F.col("source_size") * max_epochs}
    )
    saturation_order = Window.orderBy(F.try_divide("limit", "weight"), "source_id")
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated_words = F.coalesce(
        F.sum(F.when(F.col("weight") > 0, F.col("limit"))).over(preceding_window),
        F.lit(0),
    )
    remaining_weight = F.sum("weight").over(full_window) - F.coalesce(
        F.sum("weight").over(preceding_window), F.lit(0)
    )
    level = F.try_divide(
        F.sum("source_size").over(full_window) * float(budget) - allocated_words,
        remaining_weight,
    )
    uncapped_target = F.col("weight") * F.coalesce(
        F.max("level").over(full_window), F.lit(0)
    )
    target = F.least("limit", uncapped_target).alias("target")
    return sources.withColumn("level", level).select("source_id", "source_size", target)


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return F.get(F.lit([float(weight) for weight in weights]), rank % len(weights))
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())),
    )
    mapped_weight = F.coalesce(F.try_element_at(weight_map, "source"), F.lit(0.0))
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _with_prefix_sum(
    df: DataFrame, value_col: str, bucket: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``value_col`` within each source.

    ``bucket`` must be non-decreasing in the sort order. Sums are computed within buckets and then
    across buckets, so no single task processes all rows of a source.
    """
    df = df.withColumn("cell", bucket)
    bucket_totals = df.groupBy("source_id", "cell").agg(
        F.sum(value_col).alias("in_cell")
    )
    bucket_offset = F.sum("in_cell").over(
        Window.partitionBy("source_id").orderBy("cell")
    ) - F.col("in_cell")
    local_offset = F.sum(value_col).over(
        Window.partitionBy("source_id", "cell").orderBy(*order_by)
    ) - F.col(value_col)
    df = df.join(
        bucket_totals.select("source_id", "cell", bucket_offset.alias("start")),
        ["source_id", "cell"],
    )
    return df.withColumn("start", F.col("start") + local_offset).drop("cell")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(
        words, (span["first_word"] + 1).cast("int"), span["words"].cast("int")
    )
