"""Class association rules over baskets of tokens (Liu, Hsu and Ma, 1998), mined with Spark's FP-growth.

FP-growth generates candidate itemsets that are frequent within one verdict. Each candidate is then counted over all
examples and pruned by support and confidence. Rules are matched to baskets through an inverted index: each rule is
indexed by its rarest token, so a basket is checked only against the rules indexed by one of its own tokens.

Tokens that always co-occur, such as those of a site's template, are treated as equivalent. Only one representative
of each equivalence class is mined, so the cost depends on how many ways the examples differ, not on their length.
"""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns
from tallyloom.operators.joins import lookup, measure_table_bytes, with_group_totals
from tallyloom.operators.ordering import with_row_index
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Number of tokens per group when a long basket is split; see ``_build_transactions``.
_GROUP_TOKENS = 3


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds that an itemset of at most ``max_tokens`` tokens must meet to become a rule."""

    min_support: float = 0.002
    min_examples: int = 3
    """Minimum fraction and count of all examples that must contain the tokens and have the rule's verdict."""
    min_confidence: float = 0.9
    """Minimum fraction of the examples containing the tokens that must have the rule's verdict."""
    max_tokens: int = 3

    def __post_init__(self) -> None:
        if (
            not 0.5 < self.min_confidence <= 1
            or min(self.min_examples, self.max_tokens) < 1
        ):
            raise ValueError(
                f"A rule needs a confidence above one half, an example and a token, unlike {self}"
            )


def mine_rules(examples: DataFrame, pruning: PruningConfig) -> DataFrame:
    """Mine rules from ``examples``, which have a unique ``example`` id, a ``basket`` of tokens and a ``verdict``.

    Each rule has ``tokens`` (rarest first), ``verdict``, ``support`` (an example count), ``confidence`` and a
    zero-based ``rank``. A rule is kept only if its confidence exceeds that of every rule with the same verdict on a
    proper subset of its tokens. Rules are ranked by confidence, then support, then fewest tokens, then token text.
    """
    examples = materialize(examples)
    min_count = max(
        pruning.min_examples, math.ceil(pruning.min_support * examples.count())
    )
    example_tokens = examples.select(
        "example", "verdict", F.explode("basket").alias("token")
    )
    frequent_tokens = materialize(_find_frequent_tokens(example_tokens, min_count))
    baskets = materialize(
        _build_baskets(
            example_tokens,
            frequent_tokens.filter(F.col("token") == F.col("first_twin")),
        )
    )
    candidates = materialize(
        _mine_frequent_itemsets(baskets, min_count, pruning.max_tokens)
    )

    basket_counts = baskets.groupBy(
        F.col("items.token").alias("basket"), "verdict"
    ).count()
    n_blocked = F.sum(F.when(F.col("verdict") == BLOCK, F.col("count")).otherwise(0))
    n_total = F.sum("count")
    support = F.greatest(n_blocked, n_total - n_blocked)
    rule_stats = find_matching_rules(basket_counts, candidates).groupBy("tokens")
    rule_stats = rule_stats.agg(
        F.when(2 * n_blocked > n_total, BLOCK).otherwise(ALLOW).alias("verdict"),
        support.alias("support"),
        (support / n_total).alias("confidence"),
    )
    strong_rules = materialize(
        rule_stats.filter(
            (F.col("support") >= min_count)
            & (F.col("confidence") >= pruning.min_confidence)
        )
    )
    rank_order = [
        F.desc("confidence"),
        F.desc("support"),
        F.size("tokens"),
        F.sort_array("tokens"),
    ]
    rules = _expand_equivalent_tokens(
        _drop_redundant_rules(strong_rules), frequent_tokens, pruning.max_tokens
    )
    return with_row_index(materialize(rules), rank_order, "rank")[0]


def find_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``baskets`` to every rule whose ``tokens`` are a subset of its ``basket``."""
    inverted_index = rules.withColumn("posted_under", F.get("tokens", 0))
    candidates = lookup(
        baskets.withColumn("posted_under", F.explode("basket")),
        inverted_index,
        ["posted_under"],
        "inner",
    )
    return candidates.filter(F.size(F.array_except("tokens", "basket")) == 0).drop(
        "posted_under"
    )


def select_best_rules(examples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best-ranked matching rule for each ``example`` whose ``basket`` matches any stored rule."""
    example_tokens = examples.select("example", F.explode("basket").alias("token"))
    relevant_tokens = lookup(
        example_tokens,
        rules.select(F.explode("tokens").alias("token")).distinct(),
        ["token"],
        "left_semi",
    )
    matches = find_matching_rules(
        relevant_tokens.groupBy("example").agg(F.collect_list("token").alias("basket")),
        rules,
    )
    return lookup(
        matches.groupBy("example").agg(F.min("rank").alias("rank")), rules, ["rank"]
    )


def _find_frequent_tokens(example_tokens: DataFrame, min_count: int) -> DataFrame:
    """Find tokens in at least ``min_count`` examples of one verdict. Equivalent tokens share a 128-bit hash of example ids."""
    majority_count = F.greatest(
        *[F.count_if(F.col("verdict") == verdict) for verdict in VERDICTS]
    )
    digest = {
        f"digest_{half}": F.bit_xor(F.xxhash64(F.lit(half), "example"))
        for half in (0, 1)
    }
    token_counts = example_tokens.groupBy("token").agg(
        F.count("*").alias("n"),
        majority_count.alias("n_commoner"),
        *alias_columns(digest),
    )
    frequent_tokens = token_counts.filter(F.col("n_commoner") >= min_count)
    return with_group_totals(
        frequent_tokens, ["n", *digest], {"first_twin": F.min("token")}
    ).drop(*digest)


def _build_baskets(example_tokens: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each example's ``verdict`` and ``items``: its tokens that appear in ``token_counts``, rarest first."""
    item = F.struct("n", "token", (F.col("n_commoner") < F.col("n")).alias("is_mixed"))
    baskets = lookup(example_tokens, token_counts, ["token"], "inner").groupBy(
        "example", "verdict"
    )
    return baskets.agg(F.sort_array(F.collect_list(item)).alias("items")).drop(
        "example"
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return candidate sets of ``tokens``: all that could form a rule, plus some false positives."""
    transactions = _build_transactions(baskets, max_tokens)
    min_support = (min_count - 0.5) / max(transactions.count(), min_count)
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    itemsets = fp_growth.fit(transactions).freqItemsets.select(
        F.sort_array("items").alias("items")
    )
    has_verdict = F.col("items")[0]["n"] == 0
    candidates = itemsets.filter(
        has_verdict & F.size("items").between(2, max_tokens + 1)
    )
    return candidates.select(
        F.slice("items.token", 2, max_tokens).alias("tokens")
    ).distinct()


def _build_transactions(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Build short transactions (``items``: a verdict plus tokens) that cover every itemset that could form a rule.

    FP-growth has no maximum pattern length: forty tokens shared by many examples would yield 2^40 itemsets. Each
    basket is therefore split into groups and emitted once per combination of ``max_tokens`` groups; most baskets
    have only one combination. A token that occurs with only one verdict gets its own transaction, since no longer
    rule could have higher confidence.
    """
    verdict = F.array(
        F.struct(
            F.lit(0).cast("long").alias("n"),
            F.col("verdict").alias("token"),
            F.lit(False),
        )
    )
    verdict = verdict.cast(baskets.schema["items"].dataType)
    pure_items = baskets.withColumn("item", F.explode("items")).filter(
        ~F.col("item.is_mixed")
    )
    mixed_items = F.filter("items", lambda item: item["is_mixed"]).alias("mixed")
    combinations = baskets.select(
        mixed_items, verdict.alias("items"), F.lit(-1).alias("group")
    )
    group_index = F.col("group")
    n_groups = F.ceil(F.size("mixed") / _GROUP_TOKENS).cast("int")
    for n_to_choose in range(max_tokens, 0, -1):
        next_groups = F.sequence(
            group_index + 1, F.greatest(group_index + 1, n_groups - n_to_choose)
        )
        extended_items = F.concat(
            "items", F.slice("mixed", group_index * _GROUP_TOKENS + 1, _GROUP_TOKENS)
        )
        combinations = combinations.withColumn(
            "group", F.explode(next_groups)
        ).withColumn("items", extended_items)
    return combinations.select("items").union(
        pure_items.select(F.array_append(verdict, F.col("item")))
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    longer_rules = rules.select(
        F.col("tokens").alias("basket"),
        F.struct("verdict", "confidence").alias("longer"),
    )
    dominates = (F.col("verdict") == F.col("longer.verdict")) & (
        F.col("confidence") >= F.col("longer.confidence")
    )
    redundant_rules = find_matching_rules(longer_rules, rules).filter(
        dominates & (F.size("tokens") < F.size("basket"))
    )
    return rules.join(
        redundant_rules.select(F.col("basket").alias("tokens")), "tokens", "left_anti"
    )


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame, max_tokens: int
) -> DataFrame:
    """Emit each rule for every substitution of equivalent tokens. Two equivalent tokens in a rule would be redundant."""
    equivalents = frequent_tokens.select("first_twin", "token")
    token_cols = [f"token_{position}" for position in range(max_tokens)]
    equivalents_bytes = measure_table_bytes(equivalents)
    for position, name in enumerate(token_cols):
        keyed_rules = rules.withColumn("first_twin", F.get("tokens", position))
        rules = lookup(
            keyed_rules,
            equivalents.toDF("first_twin", name),
            ["first_twin"],
            table_bytes=equivalents_bytes,
        )
    return rules.withColumn("tokens", F.array_compact(F.array(*token_cols))).drop(
        "first_twin", *token_cols
    )
