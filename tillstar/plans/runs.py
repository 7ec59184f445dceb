"""Progress tracking for resuming an interrupted multi-step job."""

from __future__ import annotations

import logging

from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class JobRun:
    """Tracks a job run, resuming the unfinished run if there is one or starting a new one.

    Each step commits its completion marker atomically with its tables. Steps completed against a
    different ``source`` are not treated as done.
    """

    def __init__(self, warehouse: Warehouse, job: str, source: str) -> None:
        self._warehouse = warehouse
        self._job = job
        self._marks_at_start = warehouse.marks()
        self._number = int(self._marks_at_start.get(job, 0)) + 1
        self._label = f"run {self._number} from {source}"

    def is_done(self, step: str) -> bool:
        """Return whether a previous attempt of this run completed ``step``."""
        done = self.mark(step).items() <= self._marks_at_start.items()
        if done:
            log.info("%s, %s: %s is done already", self._job, self._label, step)
        return done

    def mark(self, step: str) -> dict[str, str]:
        """Return the completion marker to commit with the tables written by ``step``."""
        return {f"{self._job}/{step}": self._label}

    def finish(self) -> None:
        """Mark the run as complete so that the next one starts from the beginning."""
        self._warehouse.commit(marks={self._job: str(self._number)})
