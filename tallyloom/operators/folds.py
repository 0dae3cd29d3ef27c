"""Stratified group folds and train/test splits that keep groups intact and preserve class proportions.

Assignment depends only on a group's *profile*, its row count per class. Groups are aggregated into profiles and then
counted per profile. That small table is allocated greedily, largest profile first, to determine how many groups of
each profile go to each fold. A seeded hash then selects which ones. A group's rows are never collected.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import col
from tallyloom.operators.joins import lookup
from tallyloom.operators.ordering import with_running_totals
from tallyloom.operators.reshape import union_all
from tallyloom.operators.splits import SPLIT_COLUMN, TEST, TRAIN, random_sort_key
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import materialize

FOLD, GROUP_ID = "fold", "group_id"

# Above this limit, profiles are split into partitions that are balanced independently.
PROFILES_PER_TASK = 200_000


def with_group_folds(
    df: DataFrame,
    id_cols: Sequence[str],
    group: Column,
    label: str,
    shares: Sequence[float],
    seed: int = 0,
) -> DataFrame:
    """Add ``group_id`` and a 1-based ``fold``, giving each fold approximately its share of each ``label`` class.

    Rows with the same ``group`` value share a fold, and a row with a null group forms its own group. Null labels
    form their own class. Small groups offset large ones, so balance is limited only by groups that exceed a fold's
    share or have no smaller groups to offset them. Scans ``df`` twice; row order and storage do not affect the result.
    """
    if len(shares) < 2 or min(shares) <= 0:
        raise ValueError(
            f"There must be two or more folds with a positive share, unlike {shares}"
        )
    group_hash = F.xxhash64(F.lit(seed), F.lit("group"), group)
    row_hash = random_sort_key(id_cols, seed)
    keyed_df = df.withColumn(
        GROUP_ID, F.when(group.isNull(), row_hash).otherwise(group_hash)
    )
    class_counts = keyed_df.groupBy(
        GROUP_ID, F.xxhash64(col(label)).alias("class_id")
    ).count()
    groups = class_counts.groupBy(GROUP_ID).agg(
        F.sort_array(F.collect_list(F.struct("class_id", "count"))).alias("profile")
    )
    groups = groups.withColumns(
        {"profile_id": F.xxhash64("profile"), "groups": F.lit(1)}
    )
    ranked_groups = materialize(
        with_running_totals(groups, ["profile_id"], F.col(GROUP_ID), ["groups"])
    )

    group_rank = F.col("groups_before")
    profiles = ranked_groups.filter(group_rank == 0).select(
        "profile_id", "profile", "groups_total"
    )
    partition_id = F.pmod(
        "profile_id", F.lit(max(1, math.ceil(profiles.count() / PROFILES_PER_TASK)))
    )
    partitions = profiles.withColumn("part", partition_id).groupBy("part")
    boundaries = partitions.applyInArrow(
        lambda partition: _compute_fold_boundaries(partition, shares, seed),
        "profile_id long, ends array<long>",
    )
    fold = 1 + F.size(F.filter("ends", lambda end: end <= group_rank))
    assignments = lookup(ranked_groups, materialize(boundaries), ["profile_id"]).select(
        GROUP_ID, fold.alias(FOLD)
    )
    return lookup(keyed_df, materialize(assignments), [GROUP_ID])


def split_by_group(
    df: DataFrame,
    id_cols: Sequence[str],
    group: Column,
    label: str,
    test_share: float,
    seed: int = 0,
) -> DataFrame:
    """Add ``data_split``: 'test' for whole groups covering about ``test_share`` of each class, 'train' for the rest."""
    folds_df = with_group_folds(
        df, id_cols, group, label, [test_share, 1 - test_share], seed
    )
    return folds_df.withColumn(
        SPLIT_COLUMN, F.when(F.col(FOLD) == 1, TEST).otherwise(TRAIN)
    ).drop(FOLD, GROUP_ID)


def fold_sizes(df: DataFrame, label: str) -> DataFrame:
    """Return ``n_rows`` per fold and class, and ``n_groups`` per fold, for the output of ``with_group_folds``."""
    class_counts = df.groupBy(FOLD, col(label)).agg(F.count("*").alias("n_rows"))
    return class_counts.join(
        df.groupBy(FOLD).agg(F.count_distinct(GROUP_ID).alias("n_groups")), FOLD
    )


def transform_out_of_fold(
    df: DataFrame, n_folds: int, fit: Callable[[DataFrame], Transformer]
) -> DataFrame:
    """Transform each fold of a materialized ``df`` with a model fitted on the other folds. Fits run concurrently."""
    holdout_filters = [F.col(FOLD) == fold for fold in range(1, n_folds + 1)]
    models = run_concurrently(
        df.sparkSession,
        [partial(fit, df.filter(~is_holdout)) for is_holdout in holdout_filters],
    )
    return union_all(
        model.transform(df.filter(is_holdout))
        for model, is_holdout in zip(models, holdout_filters)
    )


def allocate_groups_to_folds(
    profiles: Sequence[dict[int, int]],
    n_groups: Sequence[int],
    shares: Sequence[float],
    seed: int,
) -> np.ndarray:
    """Return the number of groups of each profile to assign to each fold.

    Groups are assigned greedily, largest first, to the fold that most reduces the squared per-class deficits. Groups
    with the same profile are assigned in one batch, so the cost does not grow with their number.
    """
    class_totals: dict[int, int] = {}
    for profile, n in zip(profiles, n_groups):
        for label, size in profile.items():
            class_totals[label] = class_totals.get(label, 0) + n * size
    deficits = {
        label: n_rows * np.divide(shares, sum(shares))
        for label, n_rows in class_totals.items()
    }
    rng = np.random.default_rng(seed)
    quotas = np.zeros((len(profiles), len(shares)), np.int64)
    squared_norms = [
        sum(size * size for size in profile.values()) for profile in profiles
    ]
    for i in sorted(range(len(profiles)), key=squared_norms.__getitem__, reverse=True):
        capacity = (
            sum(size * deficits[label] for label, size in profiles[i].items())
            / squared_norms[i]
        )
        quotas[i] = _allocate_by_remaining_capacity(
            capacity + 1e-9 * rng.random(len(shares)), n_groups[i]
        )
        for label, size in profiles[i].items():
            deficits[label] -= size * quotas[i]
    return quotas


def _allocate_by_remaining_capacity(capacity: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the group count per fold when each group in turn goes to the fold with the most remaining capacity."""
    threshold = (
        (np.sort(capacity)[::-1].cumsum() - n_groups) / np.arange(1, len(capacity) + 1)
    ).max()
    quota = np.floor(capacity - threshold - 1).clip(min=0).astype(np.int64)
    for _ in range(n_groups - quota.sum()):
        quota[(capacity - quota).argmax()] += 1
    return quota


def _compute_fold_boundaries(
    partition: pa.Table, shares: Sequence[float], seed: int
) -> pa.Table:
    partition = partition.sort_by("profile_id")
    profiles = [
        {entry["class_id"]: entry["count"] for entry in profile}
        for profile in partition["profile"].to_pylist()
    ]
    quotas = allocate_groups_to_folds(
        profiles,
        partition["groups_total"].to_pylist(),
        shares,
        seed + partition["part"][0].as_py(),
    )
    return pa.table(
        {"profile_id": partition["profile_id"], "ends": quotas.cumsum(axis=1).tolist()}
    )
