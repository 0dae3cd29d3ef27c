"""Process a stream of weekly panel data with new, late-arriving and restated rows."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyloom.functions.columns import col
from tallyloom.functions.missing import finite_or_null, number
from tallyloom.marketing.settings import ColumnRoles
from tallyloom.streaming.runner import StreamRun

# The latest version of a group's weeks in date order. Target and media values are unimputed and flattened row-major.
_STATE_SCHEMA = "days array<bigint>, versions array<bigint>, measures array<double>"


def refresh_adstocks(
    run: StreamRun, panel: DataFrame, roles: ColumnRoles, half_life: float
) -> DataFrame:
    """Upsert the latest version of each week, with its ``<medium>_adstock`` columns, into the ``weeks`` table.

    An incoming week can change a group's later adstocks and, through backfilling, its earlier ones. The state store
    therefore holds all of a group's weeks (bounded by the date range), and only changed rows are written.
    Tasks drop superseded versions before the shuffle, however often a week is restated.
    """
    measure_cols = [roles.target, *roles.media]
    weeks_df = panel.select(
        col(roles.group).alias("member"),
        F.unix_date(col(roles.time)).cast("bigint").alias("day"),
        col(roles.version).cast("bigint").alias("version"),
        F.array(*map(number, measure_cols)).alias("measures"),
    ).dropna()
    latest_df = weeks_df.mapInPandas(
        lambda batches: map(_keep_latest_versions, batches), weeks_df.schema
    )
    update_state = partial(_update_adstock_state, 0.5 ** (1 / half_life))
    updates_df = latest_df.groupBy("member").applyInPandasWithState(
        update_state,
        weeks_df.schema,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    value_cols = [*measure_cols, *(f"{channel}_adstock" for channel in roles.media)]
    value_exprs = [finite_or_null(F.col("measures")[i]) for i in range(len(value_cols))]
    output_df = updates_df.select(
        "member",
        F.date_from_unix_date(F.col("day").cast("int")),
        "version",
        *value_exprs,
    )
    return run.upsert(
        output_df.toDF(*roles.keys, roles.version, *value_cols), "weeks", roles.keys
    )


def _keep_latest_versions(weeks: pd.DataFrame) -> pd.DataFrame:
    return weeks.sort_values(["day", "version"]).drop_duplicates(
        ["member", "day"], keep="last"
    )


def _update_adstock_state(
    decay: float, key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge incoming weeks into the state and yield those that are new, restated or have changed adstocks.

    Adstock values are appended to the ``measures`` array of each output row.
    """
    weeks = old_weeks = None
    if state.exists:
        days, versions, measures = state.get
        measures = list(np.reshape(measures, (len(days), -1)))
        weeks = old_weeks = pd.DataFrame(
            {"member": key[0], "day": days, "version": versions, "measures": measures}
        )
    for batch in arrivals:
        weeks = _keep_latest_versions(pd.concat([weeks, batch]))
    state.update(
        (
            weeks["day"].tolist(),
            weeks["version"].tolist(),
            np.concatenate(list(weeks["measures"])).tolist(),
        )
    )

    values = _compute_adstocks(weeks, decay)
    is_changed = np.ones(len(weeks), bool)
    if old_weeks is not None:
        indices = weeks["day"].searchsorted(old_weeks["day"])
        values_match = np.isclose(
            values[indices], _compute_adstocks(old_weeks, decay), 0, 0, equal_nan=True
        ).all(axis=1)
        is_changed[indices] = ~values_match | (
            weeks["version"].to_numpy()[indices] != old_weeks["version"]
        )
    yield weeks.assign(measures=list(values))[is_changed]


def _compute_adstocks(weeks: pd.DataFrame, decay: float) -> np.ndarray:
    """Return each week's measures and adstocks. Adstocks use media values that are backfilled, then forward-filled."""
    measures = np.stack(list(weeks["measures"]))
    filled_media = pd.DataFrame(measures[:, 1:]).bfill().ffill().to_numpy()
    return np.hstack(
        [
            measures,
            list(accumulate(filled_media, lambda acc, values: values + decay * acc)),
        ]
    )
