"""Keyed state with single entries, timers and expiry, for streams in pandas."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from rillet.session import RECOMMENDED_CONF

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def with_state(rows: DataFrame, keys: list[str], processor: StatefulProcessor, schema: str,
               mode: str = "append", time_mode: str = "None") -> DataFrame:
    """``rows`` handed to ``processor`` by key.

    List, map and timed state need the RocksDB store, so it is chosen for the
    session's streams from now on. Spark also loads the processor in a process
    that does not see this package, so the module of its class travels with it;
    that module must not need others of this package.
    """
    rows.sparkSession.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    cloudpickle.register_pickle_by_value(sys.modules[type(processor).__module__])
    return rows.groupBy(*keys).transformWithStateInPandas(processor, schema, mode, time_mode)
