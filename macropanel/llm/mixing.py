"""Mix sources to target weights using only DataFrame functions.

1. Shuffle each source's documents and pack their words into fixed-length blocks.
2. Sample a source for every output slot, which determines the source counts per shard. The counts
   are multinomial, conditioned on the source totals, so sampling noise cannot affect the targets.
3. Map each source's slots, in output order, to its block indices with a pseudorandom permutation,
   using a new permutation for each epoch.
4. Join the blocks to the slots on the block index.

Planning uses only word counts. Texts are joined in last, and only when needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from macropanel.llm.frames import (
    DOCUMENT_KEY,
    document_key_columns,
    alias_columns,
    random_fraction,
    require_positive,
    source_key,
    store,
    with_prefix_sum,
)
from macropanel.llm.texts import WHITESPACE, to_regex_char_class, count_units
from macropanel.operators.joins import lookup_join, get_shuffle_partitions
from macropanel.operators.ordering import with_position
from macropanel.workspace import checkpoint

_ROW_KEY = (*DOCUMENT_KEY, "row_key")
_SHUFFLE_ROUNDS = 48
_DRAWS_PER_ROW = 256
_WORD_WITH_SPACE_PATTERN = (
    f"[^{to_regex_char_class(WHITESPACE)}]+[{to_regex_char_class(WHITESPACE)}]*"
)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of the range ``[0, size)``.

    Uses the swap-or-not shuffle (Hoang et al., 2012). Each round pairs up the indices and swaps
    each pair based on a hash bit, so it works for any size and needs no lookup table.
    """

    def swap_or_not(current: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - current, size)
        swap_hash = xxhash64(key, round_num, greatest(current, partner))
        return when(swap_hash < 0, partner).otherwise(current)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("bigint"), swap_or_not)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct and add key columns that cover all of its fields."""
    rows = docs.select(
        *alias_columns(document_key_columns()),
        "source",
        "text",
        struct("*").alias("row"),
    )
    return rows.withColumn("row_key", xxhash64(to_json(col("row").dropFields("text"))))


def _extract_passages(text: Column, spans: Column) -> Column:
    """Extract the text of each word span, keeping the whitespace after each word."""

    def slice_spans(words: Column) -> Column:
        return transform(
            spans,
            lambda span: array_join(
                F.slice(words, span["start"] + 1, span["words"]), ""
            ),
        )

    # Bind the words to a lambda argument so the text is split once rather than once per span.
    return transform(
        array(regexp_extract_all(text, lit(_WORD_WITH_SPACE_PATTERN), 0)), slice_spans
    )[0]


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan for ``docs``, viewable as usage statistics, documents or blocks.

    ``packed`` holds each row's ``size`` and its word offset within its source (``before``).
    ``sources`` holds each source's ``source_size`` and ``target``. ``spans`` has one row per
    document span in a sampled block, with ``shard``, ``slot``, ``epoch``, ``start`` and ``words``.
    """

    docs: DataFrame
    packed: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source statistics and number of words ``taken``."""
        join_keys = ["source_key", "before", "size"]
        words_taken = self.spans.groupBy(*join_keys).agg(F.sum("words").alias("taken"))
        rows = self.packed.join(words_taken, join_keys, "left").fillna({"taken": 0})
        source_stats = self.sources.select("source_key", "source_size", "target")
        return lookup_join(rows, source_stats, ["source_key"]).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        rows = (
            _with_row_key(self.docs)
            .select(*_ROW_KEY, "row")
            .dropDuplicates(list(_ROW_KEY))
        )
        return rows.join(doc_spans, list(_ROW_KEY))

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples words from it.

        A fully sampled text is unchanged. Otherwise it contains only the sampled words, in order.
        """
        doc_spans = self.spans.groupBy(*_ROW_KEY, "before", "size", "epoch").agg(
            sort_array(collect_list(struct("start", "words"))).alias("spans"),
            F.sum("words").alias("taken"),
        )
        text = col("row.text")
        partial_text = array_join(_extract_passages(text, col("spans")), "")
        sampled_text = when(col("taken") == col("size"), text).otherwise(partial_text)
        rows = self._with_rows(doc_spans).select(
            col("row").withField("text", sampled_text).alias("row")
        )
        return rows.select("row.*")

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot`` with ``source``, ``n_words`` and ``passages``.

        Each passage holds the ``doc_id`` and ``text`` of a document span in the block.
        """
        span = struct("shard", "slot", "before", "start", "words")
        doc_spans = self.spans.groupBy(*_ROW_KEY).agg(collect_list(span).alias("span"))
        texts = _extract_passages(col("row.text"), col("span")).alias("text")
        passages = self._with_rows(doc_spans).select(
            "row.doc_id", "row.source", inline(arrays_zip("span", texts))
        )
        sorted_passages = sort_array(
            collect_list(struct("span.before", "doc_id", "text"))
        )
        return passages.groupBy("span.shard", "span.slot", "source").agg(
            F.sum("span.words").alias("n_words"),
            transform(
                sorted_passages, lambda passage: passage.dropFields("before")
            ).alias("passages"),
        )


def assign_cyclic_weights(docs: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, null last."""
    source = col("source")
    ranked_sources = with_position(
        docs.select(source).distinct(), [], [source.asc_nulls_last()]
    )
    pattern_index = ((col("position") - 1) % len(pattern)).cast("int")
    return ranked_sources.select(
        source, get(lit([*map(float, pattern)]), pattern_index).alias("weight")
    )


def _with_targets(
    sources: DataFrame, size_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = (size_ratio * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, number of ``blocks`` and ``draws`` to meet the quota."""
    safe_size_expr = "greatest(source_size, 1)"
    return sources.selectExpr(
        "*",
        "floor(target) AS quota",
        f"(source_size + {block_words - 1}) div {block_words} AS blocks",
    ).selectExpr(
        "*",
        f"quota div {safe_size_expr} * blocks + (quota % {safe_size_expr} + {block_words - 1}) div {block_words}"
        " AS draws",
    )


def _sample_sources(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Assign a source to each ``shard`` and ``slot`` by sampling the draws without replacement."""
    draw_counts = sources.select("source_key", "draws").filter(col("draws") > 0)
    total_draws = draw_counts.agg(F.sum("draws")).first()[0] or 1
    draw_offsets = with_prefix_sum(
        draw_counts, [], random_fraction(seed, "source_key"), ["source_key"], "draws"
    )
    first = col("first")
    last = col("before") + col("draws") - 1
    draws = (
        draw_offsets.withColumn(
            "first", explode(sequence("before", last, lit(_DRAWS_PER_ROW)))
        )
        .repartition(get_shuffle_partitions(draw_offsets), "first")
        .withColumn("last", least(first + _DRAWS_PER_ROW - 1, last))
        .select("source_key", explode(sequence("first", "last")).alias("ticket"))
    )
    position = permute_index(col("ticket"), lit(total_draws), lit(seed))
    return draws.withColumn("place", position).selectExpr(
        "source_key",
        f"place div {shard_blocks} AS shard",
        f"place % {shard_blocks} AS slot",
    )


def _sample_blocks(
    slots: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each slot a ``block``, an ``epoch`` and the number of words to take (``length``).

    A source's partial block comes last in every epoch, and its final slot is truncated to the quota.
    """
    counts = slots.groupBy("source_key", "shard").agg(
        count("*").alias("count"), sort_array(collect_list("slot")).alias("slots")
    )
    counts = checkpoint(counts)
    num_shards = (counts.agg(F.max("shard")).first()[0] or 0) + 1
    counts = with_prefix_sum(
        counts, ["source_key"], col("shard") / num_shards, ["shard"], "count"
    )
    source_stats = sources.select("source_key", "source_size", "quota", "blocks")
    draws = (
        lookup_join(counts, source_stats, ["source_key"])
        # Slots are small but expensive to permute, so stop AQE from coalescing partitions by size.
        .repartition(get_shuffle_partitions(counts), "source_key", "shard")
        .select(
            *source_stats.columns,
            "shard",
            "before",
            posexplode("slots").alias("nth", "slot"),
        )
        .selectExpr(
            "*", "(before + nth) div blocks AS epoch", "(before + nth) % blocks AS turn"
        )
    )
    index_in_epoch = col("turn")
    full_blocks = expr(f"source_size div {block_words}")
    shuffled_block = permute_index(
        index_in_epoch, full_blocks, xxhash64(lit(seed), "source_key", "epoch")
    )
    remaining_words = (
        col("quota") - col("epoch") * col("source_size") - index_in_epoch * block_words
    )
    return draws.select(
        "source_key",
        when(index_in_epoch < full_blocks, shuffled_block)
        .otherwise(index_in_epoch)
        .alias("block"),
        "shard",
        "slot",
        "epoch",
        least(remaining_words, lit(block_words)).alias("length"),
    )


def _join_blocks(packed: DataFrame, draws: DataFrame, block_words: int) -> DataFrame:
    """Return the document spans that fall within the sampled blocks."""
    block_range_expr = (
        f"sequence(before div {block_words}, (before + size - 1) div {block_words})"
    )
    doc_blocks = packed.filter(col("size") > 0).withColumn(
        "block", explode(expr(block_range_expr))
    )
    block_start = col("block") * block_words - col("before")
    start = greatest(block_start, lit(0))
    end = least(block_start + col("length"), "size")
    return (
        doc_blocks.join(draws, ["source_key", "block"])
        .withColumns({"start": start.cast("int"), "words": (end - start).cast("int")})
        .filter(col("words") > 0)
        .drop("length")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size_ratio: float = 1.0,
    max_epochs: float = 2,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``size_ratio`` times the total word count, allocated by source ``weight``.

    Words are delimited by ASCII whitespace. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the other sources by weight. Each source meets its target exactly,
    rounded down to a whole word, and no word repeats until its source is exhausted. The plan is
    deterministic for the given rows and seed, regardless of row order or partitioning.

    ``weights`` has ``source`` and ``weight`` columns; duplicate entries are summed. Null is treated
    as a regular source. Sources without a positive weight and null or empty texts contribute
    nothing. Duplicate rows and rows with a null id count as separate documents.
    """
    require_positive(
        size_ratio=size_ratio,
        max_epochs=max_epochs,
        block_words=block_words,
        shard_blocks=shard_blocks,
    )
    derived_columns = {"source_key": source_key(), "size": count_units(WHITESPACE)}
    doc_sizes = store(
        _with_row_key(docs).select(
            *_ROW_KEY, "row.doc_id", "source", *alias_columns(derived_columns)
        ),
        "sizes",
    )
    shuffle_order = random_fraction(seed, *DOCUMENT_KEY)
    packed = checkpoint(
        with_prefix_sum(doc_sizes, ["source_key"], shuffle_order, _ROW_KEY, "size")
    )

    source_weights = weights.groupBy(source_key().alias("source_key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = checkpoint(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    sources = _with_quotas(_with_targets(sources, size_ratio, max_epochs), block_words)
    draws = _sample_blocks(
        _sample_sources(sources, shard_blocks, seed), sources, block_words, seed
    )
    return MixturePlan(
        docs, packed, sources, _join_blocks(packed, checkpoint(draws), block_words)
    )
