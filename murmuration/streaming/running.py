"""Handles on streaming jobs: their queries, tables and counts, and a clean end."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from types import TracebackType

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from murmuration.sinks.keyed_table import KeyedTable


class RunningJob:
    """The queries of a job by name, in the order in which records pass them, and the tables they keep.

    Stopping loses nothing: started again with the same root, every query goes on
    from its checkpoint. Used as a context manager, the job stops at the end of the block.
    """

    def __init__(self, available_now: bool = False, interval: str = "1 minute") -> None:
        self.available_now, self.interval = available_now, interval
        self.queries: dict[str, StreamingQuery] = {}
        self.tables: dict[str, KeyedTable] = {}

    def add(self, queries: dict[str, StreamingQuery]) -> None:
        """Take charge of further queries; a job that only works off what has landed waits for them here."""
        self.queries.update(queries)
        if self.available_now:
            for query in queries.values():
                query.awaitTermination()

    def active(self) -> bool:
        """Whether all queries run; a job with a failed query is no longer whole."""
        return all(query.isActive for query in self.queries.values())

    def failures(self) -> dict[str, str]:
        """What ended the queries that failed, by name."""
        return {name: str(query.exception()) for name, query in self.queries.items() if query.exception() is not None}

    def wait(self, seconds: float | None = None) -> bool:
        """Wait until the job ends or the time is over; true if it ended.

        If a query fails, the others are stopped and the failure is raised.
        """
        pause = threading.Event()
        waited = 0.0
        while self.active() and (seconds is None or waited < seconds):
            pause.wait(0.2)
            waited += 0.2
        failed = self.failures()
        if failed:
            self.stop()
            raise RuntimeError("; ".join(f"{name}: {reason}" for name, reason in failed.items()))
        return not self.active()

    def stop(self) -> None:
        """End all queries, the first stage first. What they have not finished is done again after the next start."""
        for query in self.queries.values():
            query.stop()

    def __enter__(self) -> RunningJob:
        return self

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None) -> None:
        self.stop()


class BatchCounts(StreamingQueryListener):
    """Collects the counts that queries observe, batch by batch, while they run.

    Register it with ``spark.streams.addListener`` before the job starts. ``report``
    is called with a query's run id, the batch number and its counts as they arrive.
    """

    def __init__(self, report: Callable[[str, int, dict[str, int]], None] | None = None) -> None:
        self.report = report
        self._changed = threading.Condition()
        self._totals: dict[str, dict[str, int]] = {}
        self._ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        run, progress = str(event.progress.runId), event.progress
        counts = {name: int(n or 0) for row in progress.observedMetrics.values() for name, n in row.asDict().items()}
        with self._changed:
            totals = self._totals.setdefault(run, {})
            for name, n in counts.items():
                totals[name] = totals.get(name, 0) + n
        if self.report and counts:
            self.report(run, progress.batchId, counts)

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def totals(self, queries: Iterable[StreamingQuery], seconds: float = 60) -> dict[str, int]:
        """The counts of these queries summed over their run, once their last reports have arrived.

        Reports come a little later than the work, so this waits for ended queries' last one.
        """
        queries = list(queries)
        ended = {str(query.runId) for query in queries if not query.isActive}
        with self._changed:
            if not self._changed.wait_for(lambda: ended <= self._ended, seconds):
                raise TimeoutError("the last reports of the queries have not arrived")
            sums: dict[str, int] = {}
            for query in queries:
                for name, n in self._totals.get(str(query.runId), {}).items():
                    sums[name] = sums.get(name, 0) + n
            return sums
