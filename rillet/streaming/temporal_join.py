"""Temporal join of two streams: each probe meets the version in force at its time.

A probe waits in keyed state until no version of its time can arrive any more,
and then takes the latest one at or before its time. "Any more" is decided by
the arrival times of both streams, on which the watermark runs: a version may
arrive ``delay`` after the time from which it is valid. Probes themselves may
arrive however late, as the versions stay in state.

A hot key is spread over several groups of state: each holds a share of its
probes and all of its versions, which are few.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rillet.streaming.state import with_state

SPREAD = 8
PROBES_PER_ENTRY = 1000


class _Matcher(StatefulProcessor):
    """State of a group: its versions, and the probes that still wait.

    Many waiting probes share an entry of the state, as a JSON text. Spark describes the
    columns anew with every entry that it hands to Python, and reading that takes longer than the probe.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.versions = handle.getListState("versions", "at long, rank long, row string")
        self.waiting = handle.getListState("waiting", "probes string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        probes = []
        for batch in rows:
            new = batch[batch["side"] == "version"]
            if len(new):
                self.versions.appendList(list(zip(new["at"].tolist(), new["rank"].tolist(), new["row"])))
            new = batch[batch["side"] == "probe"]
            probes += zip(new["at"].tolist(), new["row"])
        yield from self._match(probes, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        probes = [probe for (entry,) in self.waiting.get() for probe in json.loads(entry)]
        self.waiting.clear()
        yield from self._match(probes, timerValues)

    def close(self) -> None:
        pass

    def _match(self, probes: list[tuple[int, str]], timers) -> Iterator[pd.DataFrame]:
        settled = timers.getCurrentWatermarkInMs() * 1000
        later = [probe for probe in probes if probe[0] >= settled]
        if later:
            self.waiting.appendList([(json.dumps(later[start:start + PROBES_PER_ENTRY]),)
                                     for start in range(0, len(later), PROBES_PER_ENTRY)])
            self.handle.registerTimer(min(at for at, _ in later) // 1000 + 1)
        ready = [probe for probe in probes if probe[0] < settled]
        found = []
        if ready:
            versions = sorted(self.versions.get())
            times = [version[0] for version in versions]
            for at, row in ready:
                place = bisect_right(times, at)
                if place:
                    found.append((row, versions[place - 1][2]))
        if found:
            yield pd.DataFrame(found, columns=["probe", "version"])


def temporal_join_stream(probes: DataFrame, versions: DataFrame, *, key: str, probe_time: str, probe_arrival: str,
                         version_time: str, version_arrival: str, version_rank: str, probe_cols: list[str],
                         version_cols: list[str], delay: str = "1 second", spread: int = SPREAD) -> DataFrame:
    """``probe_cols`` and ``version_cols`` of each probe and the version of its ``key`` in force at ``probe_time``.

    That is the latest version at or before the time, ties to the highest
    ``version_rank`` (a number). Probes without one are dropped, as are those with a
    NULL key or time. Arrival times must rise with the micro-batches of each
    stream; a last row with a far arrival time and a NULL key ends the waiting.
    """
    groups = F.array(*[F.lit(i) for i in range(spread)])
    p = probes.withWatermark(probe_arrival, delay).select(
        F.col(key).cast("string").alias("key"), F.pmod(F.xxhash64(*probe_cols), F.lit(spread)).cast("int").alias("share"),
        F.when(F.col(probe_time).isNull(), "none").otherwise("probe").alias("side"),
        F.coalesce(F.unix_micros(probe_time), F.lit(0)).alias("at"), F.lit(0).cast("long").alias("rank"),
        F.to_json(F.struct(*probe_cols)).alias("row"), F.col(probe_arrival).alias("arrival"))
    v = versions.withWatermark(version_arrival, delay).select(
        F.col(key).cast("string").alias("key"), F.explode(groups).alias("share"),
        F.when(F.col(version_time).isNull(), "none").otherwise("version").alias("side"),
        F.coalesce(F.unix_micros(version_time), F.lit(0)).alias("at"), F.coalesce(F.col(version_rank).cast("long"), F.lit(0)).alias("rank"),
        F.to_json(F.struct(*version_cols)).alias("row"), F.col(version_arrival).alias("arrival"))
    # rows without a key are not filtered out: Spark would do so before it reads their time for the watermark
    tagged = p.union(v).withColumn("side", F.when(F.col("key").isNull(), "none").otherwise(F.col("side")))
    pairs = with_state(tagged, ["key", "share"], _Matcher(), "probe string, version string", time_mode="EventTime")
    return pairs.select(F.from_json("probe", probes.select(*probe_cols).schema).alias("p"),
                        F.from_json("version", versions.select(*version_cols).schema).alias("v")).select("p.*", "v.*")
