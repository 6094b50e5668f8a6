"""Running per-sensor profile held in keyed state.

State per sensor: reading count, latest temperature and offset, maximum,
the last five temperatures (oldest first) and the first offset. Each
micro-batch folds a sensor's new readings in offset order into the state
and emits the updated profile (update semantics: the latest row per sensor
is its current profile).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

TAIL = 5
PROFILE_SCHEMA = ("id string, readings long, last_temperature double, max_temperature double, "
                  "last_five string, first_rec_id long, last_rec_id long")
STATE_SCHEMA = ("readings long, last_temperature double, max_temperature double, last_five string, "
                "first_rec_id long, last_rec_id long")


def _fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("rec_id", kind="stable")
    if state.exists:
        n, last, mx, tail, first, last_id = state.get
        tail = json.loads(tail)
    else:
        n, last, mx, tail, first, last_id = 0, None, None, [], None, None
    temps = rows["temperature"].tolist()
    n += len(temps)
    last = temps[-1]
    mx = max([t for t in [mx] if t is not None] + temps)
    tail = (tail + temps)[-TAIL:]
    first = int(rows["rec_id"].iloc[0]) if first is None else first
    last_id = int(rows["rec_id"].iloc[-1])
    state.update((n, last, mx, json.dumps(tail), first, last_id))
    yield pd.DataFrame({"id": [key[0]], "readings": [n], "last_temperature": [last],
                        "max_temperature": [mx], "last_five": [json.dumps(tail)],
                        "first_rec_id": [first], "last_rec_id": [last_id]})


def keyed_profile_stream(readings: DataFrame) -> DataFrame:
    """Updated profiles (one row per sensor touched in each micro-batch)."""
    return readings.select("rec_id", "id", "temperature").groupBy("id").applyInPandasWithState(
        _fold, PROFILE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
