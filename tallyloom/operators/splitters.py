"""Cross-validation splitters with a common result type.

A splitter assigns each row a small integer, its *part*, and lists the train and test parts of each split. Rows are
therefore stored once regardless of the number of splits, and additive statistics are computed once per part. For a
custom scheme, add the ``PART`` column and construct ``CrossValidationSplits`` directly. For repeated
cross-validation, rerun a random splitter with a different seed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import constant
from tallyloom.functions.numeric import count_cuts_below
from tallyloom.operators.folds import FOLD, GROUP_ID, with_group_folds
from tallyloom.operators.ordering import with_row_index
from tallyloom.operators.splits import random_sort_key
from tallyloom.sources.local import collect_bounded, local_table
from tallyloom.sources.scratch import materialize

PART, SPLIT_NO = "_part", "split_no"

# Each split requires a model fit. Above this many groups, prefer group k-fold to leave-one-group-out.
MAX_LEFT_OUT_GROUPS = 200


class Split(NamedTuple):
    """A description of the held-out data and the IDs of the train and test parts."""

    held_out: str
    train: Sequence[int]
    test: Sequence[int]


@dataclass(frozen=True)
class CrossValidationSplits:
    """Stored rows with a zero-based ``PART``, and the splits over those parts. Rows with a null part are excluded."""

    rows: DataFrame
    splits: Sequence[Split]

    def __post_init__(self) -> None:
        if overlapping := [
            split.held_out
            for split in self.splits
            if set(split.train) & set(split.test)
        ]:
            raise ValueError(
                f"The splits {overlapping} test on rows that they train on"
            )

    def __iter__(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the train and test DataFrames for each split."""
        for _, *train_test_parts in self.splits:
            yield tuple(
                self.rows.filter(F.col(PART).isin(list(parts))).drop(PART)
                for parts in train_test_parts
            )

    def test_rows(self) -> DataFrame:
        """Return each row once per test set it belongs to, with the one-based ``split_no``."""
        n_parts = 1 + max(
            (part for split in self.splits for part in split.test), default=0
        )
        test_splits_by_part = [
            [i for i, split in enumerate(self.splits, 1) if part in split.test]
            for part in range(n_parts)
        ]
        split_numbers = F.get(
            constant(test_splits_by_part, "array<array<int>>"), F.col(PART).cast("int")
        )
        return self.rows.withColumn(SPLIT_NO, F.explode(split_numbers)).drop(PART)

    def sizes(self) -> DataFrame:
        """Return the ``held_out`` description and the ``n_train`` and ``n_test`` row counts per ``split_no``."""
        counts = dict(self.rows.groupBy(PART).count().collect())
        sizes = [
            (
                split_no,
                held_out,
                *(
                    sum(counts.get(part, 0) for part in parts)
                    for parts in train_test_parts
                ),
            )
            for split_no, (held_out, *train_test_parts) in enumerate(self.splits, 1)
        ]
        return local_table(
            self.rows.sparkSession,
            sizes,
            f"{SPLIT_NO} int, held_out string, n_train long, n_test long",
        )


def k_fold(
    df: DataFrame,
    ids: Sequence[str],
    n_splits: int,
    stratum: Column | None = None,
    seed: int = 0,
) -> CrossValidationSplits:
    """Build random folds whose sizes differ by at most one row, overall and per ``stratum`` value, including null.

    Rows are sorted by stratum and a seeded hash of their IDs, then assigned round-robin. A stratum can therefore span
    many tasks or contain a single row, and the result is independent of the order and partitioning of ``df``.
    """
    splits = _build_leave_one_out_splits(
        [f"fold {fold}" for fold in range(1, n_splits + 1)]
    )
    stratum_keys = [] if stratum is None else [F.xxhash64(F.lit(seed), stratum)]
    indexed_df, _ = with_row_index(
        df, [*stratum_keys, random_sort_key(ids, seed)], PART
    )
    return CrossValidationSplits(
        indexed_df.withColumn(PART, F.col(PART) % n_splits), splits
    )


def group_k_fold(
    df: DataFrame,
    ids: Sequence[str],
    n_splits: int,
    group: Column,
    label: str,
    seed: int = 0,
) -> CrossValidationSplits:
    """Build folds using ``with_group_folds``, keeping groups intact and roughly preserving class proportions."""
    splits = _build_leave_one_out_splits(
        [f"fold {fold}" for fold in range(1, n_splits + 1)]
    )
    assigned_df = with_group_folds(df, ids, group, label, [1] * n_splits, seed)
    return CrossValidationSplits(
        materialize(assigned_df.withColumn(PART, F.col(FOLD) - 1).drop(FOLD, GROUP_ID)),
        splits,
    )


def leave_one_group_out(df: DataFrame, group: Column) -> CrossValidationSplits:
    """Build one split per ``group`` value, in lexicographic order. Rows with a null group are in every training set."""
    group_name = group.cast("string")
    group_rows = collect_bounded(
        df.select(group_name.alias("group")).dropna().distinct(),
        MAX_LEFT_OUT_GROUPS,
        "groups",
    )
    names = sorted(name for (name,) in group_rows)
    part = F.coalesce(
        F.array_position(constant(names, "array<string>"), group_name) - 1,
        F.lit(len(names)),
    )
    return CrossValidationSplits(
        df.withColumn(PART, part), _build_leave_one_out_splits(names)
    )


def build_rolling_origin_splits(
    df: DataFrame,
    day: Column,
    n_splits: int,
    horizon_days: int,
    gap_days: int = 0,
    window_days: int | None = None,
) -> CrossValidationSplits:
    """Build rolling-origin splits that test on the last ``n_splits`` periods of ``horizon_days``, earliest first.

    Each training window ends ``gap_days`` before its test period and covers ``window_days``, or all history if None.
    Splitting by date keeps each day's rows together and needs no shuffle. Rows with a null date are excluded.
    """
    if (
        min(n_splits, horizon_days, 1 if window_days is None else window_days) < 1
        or gap_days < 0
    ):
        raise ValueError(
            "n_splits, horizon_days and window_days must be at least 1, and gap_days at least 0"
        )
    if (max_date := df.agg(F.max(day.cast("date"))).first()[0]) is None:
        raise ValueError("No row has a day to split by")

    # Ranges are (start, end] in day offsets relative to the latest date, which is 0.
    test_ranges = [
        (-i * horizon_days, (1 - i) * horizon_days) for i in range(n_splits, 0, -1)
    ]
    train_ranges = [
        (window_days and start - gap_days - window_days, start - gap_days)
        for start, _ in test_ranges
    ]
    boundaries = sorted(
        {bound for day_range in test_ranges + train_ranges for bound in day_range}
        - {None}
    )

    def get_parts(start: int | None, end: int) -> range:
        return range(
            0 if start is None else boundaries.index(start) + 1,
            boundaries.index(end) + 1,
        )

    def format_period(start: int, end: int) -> str:
        return f"{max_date + timedelta(start + 1)}/{max_date + timedelta(end)}"

    assigned_df = df.withColumn(
        PART, count_cuts_below(F.datediff(day, F.lit(max_date)), boundaries)
    )
    return CrossValidationSplits(
        assigned_df,
        [
            Split(format_period(*test), get_parts(*train), get_parts(*test))
            for train, test in zip(train_ranges, test_ranges)
        ],
    )


def _build_leave_one_out_splits(names: Sequence[str]) -> list[Split]:
    """Build one split holding out each named part. The extra part, ``len(names)``, is never held out."""
    if len(names) < 2:
        raise ValueError(
            f"Two or more folds or groups must take turns, unlike {list(names)}"
        )
    parts = range(len(names) + 1)
    return [
        Split(name, [part for part in parts if part != test_part], [test_part])
        for test_part, name in enumerate(names)
    ]
