"""Mix sources by target weight into shards of fixed-length token blocks, using only built-in Spark functions.

Each source's documents are concatenated in random order, and the token stream is split into blocks. Each slot of each
output shard samples a source, so per-shard source counts are multinomial. A source's slots are numbered, mapped to
block indices through a pseudorandom permutation, and joined to the blocks on that index.

Planning uses only token counts. The token data is shuffled twice: once into stream order and once by block index.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from datalathe.functions.columns import as_column, select_without_pushdown
from datalathe.functions.hashing import random_bucket, random_sort_key
from datalathe.functions.numeric import is_finite
from datalathe.llm.frames import optional_text
from datalathe.operators.joins import Lookup
from datalathe.operators.ordering import with_position, with_running_totals
from datalathe.runtime import (
    checkpoint_with_metrics,
    scratch_table,
    default_partition_count,
)

BUCKETS_PER_TASK = 4
PERMUTATION_ROUNDS = 48
# Maximum bin size for the range join from a slot's ``ticket`` to its source, run as an equi-join on the bin.
_TICKETS_PER_RUN = 4096


class _WordTokens:
    """Token operations for text columns. Words are stored compactly as a single space-delimited string."""

    @staticmethod
    def of(text: Column) -> Column:
        return trim(
            regexp_replace(
                coalesce(text.cast("string"), lit("")), r"\s\s++|[\t-\r]", " "
            )
        )

    @staticmethod
    def count(tokens: Column) -> Column:
        n_spaces = octet_length(tokens) - octet_length(replace(tokens, lit(" ")))
        return n_spaces + (tokens != "").cast("long")

    @staticmethod
    def listed(tokens: Column) -> Column:
        return split(tokens, " ")

    @staticmethod
    def part(token_array: Column, start: Column, length: Column) -> Column:
        return array_join(F.slice(token_array, start + 1, length), " ")

    @staticmethod
    def joined(parts: Column) -> Column:
        return array_join(parts, " ")


class _ArrayTokens:
    """Token operations for pre-tokenized array columns."""

    @staticmethod
    def of(array: Column) -> Column:
        return coalesce(array, F.array())

    @staticmethod
    def count(tokens: Column) -> Column:
        return F.size(tokens).cast("long")

    @staticmethod
    def listed(tokens: Column) -> Column:
        return tokens

    @staticmethod
    def part(token_array: Column, start: Column, length: Column) -> Column:
        return F.slice(token_array, start + 1, length)

    @staticmethod
    def joined(parts: Column) -> Column:
        return flatten(parts)


_Tokens = type[_WordTokens] | type[_ArrayTokens]


@dataclass(frozen=True)
class Mix:
    """A planned data mixture. ``origin`` wraps the source in a struct to provide a null-safe join key.

    ``sources`` holds each origin's ``weight``, ``source_size`` and ``target``. ``documents`` holds each row's
    ``doc_id``, ``size`` and ``start`` offset in its source's token stream. ``blocks`` has one row per ``shard`` and
    ``slot``, with the assigned ``block``, the ``epoch``, and the document spans (``pieces``) and their ``tokens``.
    """

    sources: Lookup
    documents: DataFrame
    blocks: DataFrame
    tokens: _Tokens

    def shards(self) -> DataFrame:
        """Return training rows with ``tokens`` and document ``spans``, partitioned by shard and sorted by slot."""
        spans = transform(
            "pieces", lambda span: span.dropFields("place", "start", "tokens")
        )
        content_cols = self.tokens.joined(col("pieces.tokens")).alias(
            "tokens"
        ), spans.alias("spans")
        df = self.blocks.select(
            "shard",
            "slot",
            "origin.source",
            "epoch",
            "block",
            "n_tokens",
            *content_cols,
        )
        return df.repartition("shard").sortWithinPartitions("shard", "slot")

    def usage(self) -> DataFrame:
        """Return one row per input row with the number of its tokens used in the mix (``taken``), including repeats."""
        spans_df = self.blocks.select("origin", inline("pieces"))
        token_counts_df = spans_df.groupBy("origin", "start").agg(
            F.sum(self.tokens.count(col("tokens"))).alias("taken")
        )
        # Exclude empty documents from the join because they share a start offset with the next document.
        nonempty_df = self.documents.filter("size > 0").join(
            token_counts_df, ["origin", "start"], "left"
        )
        usage_df = nonempty_df.unionByName(
            self.documents.filter("size = 0"), allowMissingColumns=True
        ).fillna({"taken": 0})
        return self.sources.attach_to(usage_df).select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    block_length: int = 2048,
    blocks_per_shard: int = 8192,
    column: str = "text",
    seed: int = 0,
) -> Mix:
    """Mix the documents (doc_id, source) by ``weights`` (source, weight). ``column`` holds text or arrays of tokens.

    The token budget, ``budget_share`` times the total token count, is allocated to sources by weight. Each source is
    capped at ``max_epochs`` times its size, and any excess is redistributed by weight. A source contributes its target,
    rounded to the nearest token, and repeats no token until all have been used. Only the last block of its stream and
    the block in its last slot can be partial. The result is deterministic for the same rows and ``seed``, regardless of
    row order or partitioning.

    Text is tokenized on ASCII whitespace. Null and empty texts have size 0 and contribute nothing, and long texts span
    multiple blocks. Null is treated as a regular source. Sources without a finite positive weight contribute nothing,
    and multiple weights for one source are summed. Rows with null or duplicate ids are treated as separate documents.
    Other columns are ignored, and empty input produces an empty mix.
    """
    if budget_share < 0 or min(max_epochs, block_length, blocks_per_shard) < 1:
        raise ValueError(
            "budget_share must not be negative, and the epochs and sizes must be at least 1"
        )
    tokens = (
        _ArrayTokens
        if isinstance(docs.schema[column].dataType, ArrayType)
        else _WordTokens
    )
    bucketed_df = _with_order_buckets(docs, tokens, column, seed)
    doc_sizes_df = scratch_table(bucketed_df.drop("tokens"))
    buckets_df = doc_sizes_df.groupBy("origin", "strand").agg(
        F.sum("size").alias("size")
    )
    buckets_df = scratch_table(
        with_running_totals(buckets_df, ["strand"], ["size"], ["origin"])
    )
    sources = _with_targets(buckets_df, weights, budget_share, max_epochs)
    sources = Lookup(_with_quotas(sources, block_length), ["origin"])

    slots_df = _with_block_indices(
        sources.attach_to(_assign_slots(sources, blocks_per_shard, seed)),
        block_length,
        seed,
    )
    assigned_df = _pack_blocks(
        _with_start_offsets(bucketed_df, buckets_df), tokens, block_length
    ).join(slots_df, ["origin", "block"])
    blocks_df = assigned_df.select(
        "shard",
        "slot",
        "origin",
        "epoch",
        "block",
        "n_tokens",
        _truncate_to_slot(tokens),
    )
    return Mix(
        sources,
        _with_start_offsets(doc_sizes_df, buckets_df).select(
            "doc_id", "origin", "size", "start"
        ),
        blocks_df,
        tokens,
    )


def permuted_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of 0 to ``size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), a bijection for any size that needs no lookup table.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(PERMUTATION_ROUNDS)), index.cast("long"), swap_or_not
    )


def _origin(df: DataFrame) -> Column:
    return struct(optional_text(df, "source")).alias("origin")


def _with_order_buckets(
    docs: DataFrame, tokens: _Tokens, column: str, seed: int
) -> DataFrame:
    """Add a random sort key (``order``) and its range bucket (``strand``), which splits sources to avoid skew."""
    df = select_without_pushdown(
        docs, "doc_id", _origin(docs), tokens.of(as_column(column)).alias("tokens")
    )
    bucket_bits = (
        BUCKETS_PER_TASK * default_partition_count(docs.sparkSession)
    ).bit_length()
    derived_cols = {
        "size": tokens.count(col("tokens")),
        "order": random_sort_key("doc_id", "tokens", seed=seed),
    }
    return df.withColumns(derived_cols).withColumn(
        "strand", shiftright("order", 64 - bucket_bits)
    )


def _with_start_offsets(df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    bucket_window = Window.partitionBy("origin", "strand").orderBy(
        "order", "doc_id", "size"
    )
    cumulative_df = df.withColumn(
        "end",
        F.sum("size").over(bucket_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    joined_df = cumulative_df.join(
        buckets_df.select("origin", "strand", "size_before"), ["origin", "strand"]
    )
    return joined_df.withColumn("start", expr("size_before + end - size"))


def _with_targets(
    buckets_df: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's token ``target`` by water-filling: its weight times a common scale factor, up to its cap.

    Sources are sorted by ``cap / weight``, the order in which they reach their caps. Each yields a candidate scale
    factor by capping only the sources before it and splitting the remaining budget by weight. No candidate is too high
    and one is exact, so the maximum is the correct value.
    """
    weight = col("weight").cast("double")
    weights_by_source = weights.filter(is_finite(weight) & (weight > 0)).groupBy(
        _origin(weights)
    )
    sizes_df = buckets_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources_df = sizes_df.join(
        weights_by_source.agg(F.sum(weight).alias("weight")), "origin", "left"
    ).fillna({"weight": 0})
    sources_df, metrics = checkpoint_with_metrics(
        sources_df.withColumn("cap", max_epochs * col("source_size")),
        tokens=F.sum("source_size"),
    )
    cumulative_df = with_running_totals(
        sources_df.filter("weight > 0"),
        [expr("cap / weight"), "origin"],
        ["cap", "weight"],
    )
    remaining_budget = float(budget_share * (metrics["tokens"] or 0)) - col(
        "cap_before"
    )
    (scale,) = cumulative_df.agg(
        F.max(remaining_budget / expr("greatest(weight_total - weight_before, weight)"))
    ).first()
    return sources_df.withColumn(
        "target", least("cap", col("weight") * (scale or 0.0))
    ).drop("cap")


def _with_quotas(sources_df: DataFrame, block_length: int) -> DataFrame:
    """Add each source's rounded token target (``wanted``), ``n_blocks`` and required number of slots (``quota``)."""

    def block_count_sql(size_sql: str) -> str:
        return f"(({size_sql}) + {block_length - 1}) div {block_length}"

    quota_sql = f"if(wanted > 0, wanted div source_size * n_blocks + {block_count_sql('wanted % source_size')}, 0) AS quota"
    counts_df = sources_df.selectExpr(
        "*",
        "bigint(rint(target)) AS wanted",
        f"{block_count_sql('source_size')} AS n_blocks",
    )
    return with_running_totals(
        counts_df.selectExpr("*", quota_sql), ["origin"], ["quota"]
    )


def _assign_slots(sources: Lookup, blocks_per_shard: int, seed: int) -> DataFrame:
    """Assign each ``shard`` and ``slot`` an origin and a ``draw``, its zero-based index among that source's slots.

    Each slot samples a source with replacement, with probability proportional to the source's quota. Sampling variance
    means that some sources reach their quota early. Their surplus slots are reassigned to undersampled sources.
    """
    active_sources_df = sources.table.filter("quota > 0")
    spark = sources.table.sparkSession
    source_count, slot_count = active_sources_df.selectExpr(
        "count(*)", "nvl(sum(quota), 0)"
    ).first()
    bin_size = min(_TICKETS_PER_RUN, slot_count // max(source_count, 1) + 1)
    bins = expr(
        f"explode(sequence(quota_before div {bin_size}, (quota_before + quota - 1) div {bin_size})) AS run"
    )
    slots_df = spark.range(
        slot_count, numPartitions=default_partition_count(spark)
    ).select(
        expr(f"id div {blocks_per_shard} AS shard"),
        expr(f"int(id % {blocks_per_shard}) AS slot"),
        random_bucket("id", buckets=max(slot_count, 1), seed=seed).alias("ticket"),
    )
    candidates_df = slots_df.withColumn("run", expr(f"ticket div {bin_size}")).join(
        active_sources_df.select("*", bins), "run"
    )
    sampled_df = candidates_df.filter("ticket - quota_before BETWEEN 0 AND quota - 1")
    sampled_df = scratch_table(sampled_df.select("shard", "slot", "origin", "quota"))
    numbered_df = with_position(
        sampled_df, ["shard", "slot"], ["origin"]
    ).withColumnRenamed("position", "draw")

    totals_df = active_sources_df.join(
        sampled_df.groupBy("origin").agg(F.count("*").alias("drawn")), "origin", "left"
    )
    undersampled_df = totals_df.fillna({"drawn": 0}).filter("drawn < quota")
    missing_draws_df = undersampled_df.selectExpr(
        "origin", "explode(sequence(drawn, quota - 1)) AS draw", "drawn", "quota"
    )
    missing_draws_df = with_position(
        missing_draws_df, [expr("(draw - drawn + 0.5D) / (quota - drawn)"), "origin"]
    )
    surplus_slots_df = with_position(
        numbered_df.filter("draw >= quota").select("shard", "slot"), ["shard", "slot"]
    )
    columns = ["shard", "slot", "origin", "draw"]
    return scratch_table(
        numbered_df.filter("draw < quota")
        .select(columns)
        .union(surplus_slots_df.join(missing_draws_df, "position")[columns])
    )


def _with_block_indices(slots_df: DataFrame, block_length: int, seed: int) -> DataFrame:
    """Add each slot's ``block`` and ``n_tokens``. Full blocks are permuted per epoch; any partial block comes last."""
    positions_df = slots_df.selectExpr(
        "*",
        "draw div n_blocks AS epoch",
        "draw % n_blocks AS place",
        f"source_size div {block_length} AS n_full",
    )
    permuted = permuted_index(
        col("place"), col("n_full"), random_sort_key("origin", "epoch", seed=seed)
    )
    block = (
        when(expr("place < n_full"), permuted).otherwise(col("place")).alias("block")
    )
    remaining_tokens_sql = (
        f"least(source_size, wanted - epoch * source_size) - place * {block_length}"
    )
    n_tokens = expr(f"int(least({remaining_tokens_sql}, {block_length})) AS n_tokens")
    return positions_df.select("shard", "slot", "origin", "epoch", block, n_tokens)


def _pack_blocks(df: DataFrame, tokens: _Tokens, block_length: int) -> DataFrame:
    """Pack documents into blocks, returning each source's ``block`` indices with their document spans (``pieces``).

    A span holds ``length`` tokens, starting at offset ``first`` in the document and offset ``place`` in the block.
    """
    blocks_sql = f"explode(sequence(start div {block_length}, (start + size - 1) div {block_length})) AS block"
    exploded_df = (
        df.filter("size > 0")
        .withColumn("tokens", tokens.listed(col("tokens")))
        .selectExpr("*", blocks_sql)
    )
    relative_start = col("start") - col("block") * block_length
    block_offset = greatest(relative_start, lit(0)).cast("int")
    doc_offset = greatest(-relative_start, lit(0)).cast("int")
    length = least(col("size") - doc_offset, block_length - block_offset).cast("int")
    fields = (
        doc_offset.alias("first"),
        length.alias("length"),
        tokens.part(col("tokens"), doc_offset, length).alias("tokens"),
    )
    spans_df = exploded_df.select(
        "origin",
        "block",
        struct(block_offset.alias("place"), "start", "doc_id", *fields).alias("piece"),
    )
    spans_by_block = spans_df.repartition("origin", "block").groupBy("origin", "block")
    return spans_by_block.agg(sort_array(collect_list("piece")).alias("pieces"))


def _truncate_to_slot(tokens: _Tokens) -> Column:
    """Truncate ``pieces`` to the slot's ``n_tokens``."""

    def truncate_span(span: Column) -> Column:
        max_length = col("n_tokens") - span["place"]
        truncated_tokens = tokens.part(
            tokens.listed(span["tokens"]), lit(0), max_length
        )
        truncated_span = span.withField("length", max_length).withField(
            "tokens", truncated_tokens
        )
        return when(span["length"] > max_length, truncated_span).otherwise(span)

    return transform(
        F.filter("pieces", lambda span: span["place"] < col("n_tokens")), truncate_span
    ).alias("pieces")
