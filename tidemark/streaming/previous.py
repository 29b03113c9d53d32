"""The previous value of each key on a stream, in event-time order."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ORDER = ["event_ms", "append_ms", "log_partition", "log_offset"]
#: Rows that one entry of a key's buffer holds; a call to the state store costs as much for one row.
CHUNK_ROWS = 10_000


class PreviousPrice(StatefulProcessor):
    """Holds a key's rows back until the watermark has passed them, then adds the previous price.

    The buffer holds what arrived within the watermark's delay, and a timer wakes the key when its
    next row is due. Rows leave in order of event time, ties in order of arrival.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", ", ".join([*(f"{c} array<bigint>" for c in ORDER), "price array<double>"]))
        self.last = handle.getValueState("last", "price double")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        return self._release(key, [part[[*ORDER, "price"]] for part in rows], timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._release(key, [], timerValues.getCurrentWatermarkInMs())

    def _release(self, key, new: list[pd.DataFrame], watermark_ms: int) -> Iterator[pd.DataFrame]:
        held = [pd.DataFrame(dict(zip([*ORDER, "price"], chunk, strict=True))) for chunk in self.waiting.get()]
        if not held and not new:
            return
        rows = pd.concat([part.astype({"price": "float64"}) for part in [*held, *new]]).sort_values(ORDER, ignore_index=True)
        n_due = int(rows["event_ms"].searchsorted(watermark_ms, side="right"))
        due, later = rows[:n_due], rows[n_due:]
        if len(later):
            self.handle.registerTimer(int(later["event_ms"].iloc[0]))
        if new or n_due:
            chunks = [later[i : i + CHUNK_ROWS] for i in range(0, len(later), CHUNK_ROWS)]
            self.waiting.put([tuple(chunk[c].tolist() for c in chunk) for chunk in chunks]) if chunks else self.waiting.clear()
        if n_due:
            known = self.last.get()
            before = float("nan") if known is None or known[0] is None else known[0]
            self.last.update((float(due["price"].iloc[-1]),))
            yield due.assign(product_id=key[0], previous_price=due["price"].shift(fill_value=before))[
                ["log_partition", "log_offset", "event_ms", "product_id", "price", "previous_price"]
            ]

    def close(self) -> None:
        pass
