"""Recent activity of each sensor in keyed state that changes entry by entry and expires.

A sensor's state is a value (count, maximum, last arrival), a list (its latest
temperatures) and a map (readings by day). A micro-batch changes only the
entries that it touches; days that are too old are removed from the map. After an idle
time the sensor starts anew, and a timer on the watermark frees its state even if
it never reports again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ACTIVITY_SCHEMA = ("id string, last_rec_id long, readings long, max_temperature double, last_temperatures array<double>, "
                   "readings_by_day map<string, long>")


class SensorActivity(StatefulProcessor):
    """For rows (rec_id, id, arrival_ts, temperature) by ``id``; emits the sensor's activity after each batch."""

    def __init__(self, idle_hours: int, days_kept: int, latest_kept: int) -> None:
        self.idle_ms, self.days_kept, self.latest_kept = idle_hours * 3_600_000, days_kept, latest_kept

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.total = handle.getValueState("total", "readings long, highest double, last_ms long")
        self.latest = handle.getListState("latest", "temperature double")
        self.days = handle.getMapState("days", "day string", "readings long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True).sort_values("rec_id", kind="stable", ignore_index=True)
        ms = new["arrival_ts"].astype("datetime64[ms]").astype("int64")
        readings, highest, before = self.total.get() if self.total.exists() else (0, None, int(ms[0]))
        pauses = ms.diff().fillna(ms[0] - before) > self.idle_ms
        if pauses.any():
            self._forget()
            readings, highest, start = 0, None, int(pauses[pauses].index[-1])
            new, ms = new[start:], ms[start:]
        temperatures, last = new["temperature"], int(ms.iloc[-1])
        readings += len(new)
        highest = float(temperatures.max()) if highest is None else max(highest, float(temperatures.max()))
        self.total.update((readings, highest, last))
        latest = ([t for t, in self.latest.get()] + temperatures.tolist())[-self.latest_kept:]
        self.latest.put([(t,) for t in latest])
        for day, count in new["arrival_ts"].dt.strftime("%Y-%m-%d").value_counts().items():
            self.days.updateValue((day,), ((self.days.getValue((day,))[0] if self.days.containsKey((day,)) else 0) + int(count),))
        oldest = (new["arrival_ts"].iloc[-1] - pd.Timedelta(days=self.days_kept - 1)).strftime("%Y-%m-%d")
        by_day = {day: count for (day,), (count,) in self.days.iterator()}
        for day in [day for day in by_day if day < oldest]:
            self.days.removeKey((day,))
            del by_day[day]
        self._watch(last + self.idle_ms + 1)
        yield pd.DataFrame({"id": [key[0]], "last_rec_id": [int(new["rec_id"].iloc[-1])], "readings": [readings],
                            "max_temperature": [highest], "last_temperatures": [latest], "readings_by_day": [by_day]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._forget()
        return iter(())

    def close(self) -> None:
        pass

    def _forget(self) -> None:
        self.total.clear()
        self.latest.clear()
        self.days.clear()

    def _watch(self, at_ms: int) -> None:
        """Keep a single timer, at the end of the idle time."""
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(at_ms)
