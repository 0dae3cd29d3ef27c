"""Mix sources according to target weights, truncating each at its exact word budget.

Each document gets a pseudorandom hash key. A source is repeated for as many full epochs as fit in its budget, and the
remainder is filled in key order, up to the exact word where the budget ends. Keys are uniformly distributed, so
equal-width key ranges split a source evenly even if it dominates the corpus. Prefix sums are computed in parallel
within each range, then offset by the total of the preceding ranges.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import cols, constant
from tallyloom.llm.texts import first_words, text_or_empty, word_count
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordering import with_running_totals
from tallyloom.sources.scratch import materialize

_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixConfig:
    """Settings that control how much of each source goes into a mix."""

    weights: Mapping[str | None, float] | Sequence[float]
    """Weights by source (0 if unlisted), or a sequence assigned round-robin in code point order, nulls last."""
    total_share: float = 1.0
    """Size of the mix as a fraction of the corpus word count."""
    max_epochs: float = 1.0
    """Maximum number of epochs per source. Any shortfall is redistributed to the other sources by weight."""
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each row of ``docs``.

    ``taken`` is the number of words the document contributes across all epochs. Per source, it sums to the rounded
    ``target``. Null sources and ids are treated like any other value, and documents or sources without words
    contribute nothing. Duplicate rows each count; if the budget ends on them, they split the remaining words
    equally, rounded down.
    """
    words_taken = F.col("epochs") * F.col("size") + F.col("last_epoch_words")
    plan = _apply_source_budgets(docs, config)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        words_taken.alias("taken"),
        "origin.source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row of ``docs`` once per epoch that includes it.

    The text where a source's budget ends is truncated. Texts aren't shuffled, only joined to their source's cutoff.
    """
    is_incomplete = F.col("last_epoch_words") < F.col("size")
    first_incomplete = F.min(
        F.when(is_incomplete, F.struct("key", F.col("last_epoch_words").alias("words")))
    )
    cutoffs = (
        _apply_source_budgets(docs, config)
        .groupBy("origin", "epochs")
        .agg(first_incomplete.alias("cut"))
    )
    keyed = docs.select(
        F.struct(*cols(docs.columns)).alias("row"), _source_join_key(), _key(config)
    )
    joined = lookup(
        keyed, materialize(cutoffs.dropna(subset="cut")), ["origin"], "inner"
    )

    n_full = F.col("epochs").cast("int") + (F.col("key") < F.col("cut.key")).cast("int")
    n_truncated = ((F.col("key") == F.col("cut.key")) & (F.col("cut.words") > 0)).cast(
        "int"
    )
    copies = F.concat(
        F.array_repeat(F.lit(True), n_full), F.array_repeat(F.lit(False), n_truncated)
    )
    text = F.when(F.col("whole"), F.col("row.text")).otherwise(
        first_words(F.col("row.text"), F.col("cut.words"))
    )
    exploded = joined.select("row", "cut", F.explode(copies).alias("whole"))
    return exploded.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _key(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("key")


def _apply_source_budgets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document with its source's ``target`` and full ``epochs``, and its own ``last_epoch_words``."""
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            _source_join_key(),
            _key(config),
            word_count(text_or_empty()).alias("size"),
        )
    )
    n_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    with_ranges = doc_sizes.withColumn(
        "key_range", F.shiftright("key", 64 - n_ranges.bit_length())
    )

    range_sizes = materialize(
        with_ranges.groupBy("origin", "key_range").agg(F.sum("size").alias("words"))
    )
    targets = _compute_source_targets(
        materialize(
            range_sizes.groupBy("origin").agg(F.sum("words").alias("source_size"))
        ),
        config,
    )
    range_offset = F.sum("words").over(
        Window.partitionBy("origin").orderBy("key_range")
    ) - F.col("words")
    budgets = range_sizes.join(targets, "origin").withColumn(
        "words_left", F.col("words_left") - range_offset
    )

    range_window = Window.partitionBy("origin", "key_range").orderBy("key")
    ties_window = range_window.rangeBetween(Window.currentRow, Window.currentRow)
    words_before = F.sum("size").over(range_window) - F.sum("size").over(ties_window)
    row_budget = F.floor(
        (F.col("words_left") - words_before) / F.count("*").over(ties_window)
    )
    with_budgets = with_ranges.join(budgets, ["origin", "key_range"])
    return with_budgets.withColumn(
        "last_epoch_words", F.greatest(F.lit(0), F.least("size", row_budget))
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and the ``words_left`` for a final partial epoch."""
    with_caps = _weighted(sources, config.weights).withColumn(
        "most", F.col("source_size") * float(config.max_epochs)
    )
    # Water-filling: sources reach their caps in this order as the words per unit of weight increase. Each row computes
    # that rate assuming only the preceding sources are capped, and the true rate is the maximum of these.
    order = F.struct(
        F.coalesce(F.try_divide("most", "weight"), F.lit(float("inf"))).alias("dry_at"),
        "origin",
    )
    ranked = materialize(
        with_running_totals(with_caps, [], order, ["most", "weight", "source_size"])
    )
    remaining_budget = F.col("source_size_total") * float(config.total_share) - F.col(
        "most_before"
    )
    words_per_weight = ranked.agg(
        F.max(
            F.try_divide(
                remaining_budget, F.col("weight_total") - F.col("weight_before")
            )
        )
    ).first()[0]

    target = F.least("most", F.col("weight") * (words_per_weight or 0.0))
    budget = F.round(target).cast("long")
    size = F.greatest("source_size", F.lit(1))
    epochs = F.call_function("div", budget, size).alias("epochs")
    words_left = (budget % size).alias("words_left")
    return ranked.select(
        "origin", "source_size", target.alias("target"), epochs, words_left
    )


def _weighted(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_map = constant(
            {name: value for name, value in weights.items() if name is not None},
            "map<string,double>",
        )
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.try_element_at(weight_map, source)
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    nulls_last = F.struct(source.isNull().alias("is_null"), "origin")
    indexed = with_running_totals(
        sources.withColumn("sources", F.lit(1)), [], nulls_last, ["sources"]
    )
    weight = constant(list(weights), "array<double>")[
        F.col("sources_before") % len(weights)
    ]
    return indexed.select(*sources.columns, weight.alias("weight"))
