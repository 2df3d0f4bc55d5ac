"""Run the importer as a service that watches an inbox, polls a remote share, or both.

All state is persisted in the store, so the service can be stopped and restarted at any time.
"""

import itertools
import logging
import math
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from docmart.plans import polling
from docmart.plans.importer import Importer
from docmart.scratch import Scratch
from docmart.sources.files import Folder
from docmart.sources.ledger_files import compact_ledger
from docmart.sources.store import MAX_FOLDERS, ConcurrentCommit

DEFAULT_POLL_SECONDS = 300
MIN_POLL_SECONDS = 30

_log = logging.getLogger(__name__)


def resolve_poll_interval(seconds: int | None = None) -> int:
    """Return the poll interval: 300 seconds by default, with a minimum of 30."""
    return max(DEFAULT_POLL_SECONDS if seconds is None else seconds, MIN_POLL_SECONDS)


@dataclass
class IngestionService:
    """Copies new files from ``share`` to ``inbox`` and imports files that arrive in ``inbox``.

    Without an inbox, files are copied to the store's landing folder. ``archives`` may specify the
    'imported' and 'error' folders of a previous installation; files already there or in the inbox
    are not copied again. An inbox file is imported once it has been unchanged for
    ``settle_seconds``, and reimported whenever it changes.
    """

    importer: Importer
    inbox: Folder | None = None
    share: polling.Share | None = None
    archives: Mapping[str, polling.Share] = field(default_factory=dict)
    watch_seconds: float = 10
    poll_seconds: int | None = None
    settle_seconds: float = 2
    _is_seeded: bool = field(default=False, init=False)

    def run(
        self, cycles: int | None = None, sleep: Callable[[float], None] = time.sleep
    ) -> int:
        """Process the backlog, then continue indefinitely or for a total of ``cycles`` cycles.

        Failed steps are logged and retried on their next scheduled run. Returns the failure count.
        """
        poll_interval = resolve_poll_interval(self.poll_seconds)
        cycle_interval = self.watch_seconds if self.inbox else poll_interval
        seconds_since_poll, failure_count = math.inf, 0
        for cycle in itertools.islice(itertools.count(), cycles):
            if cycle:
                sleep(cycle_interval)
            started_at = time.monotonic()
            if self.share and seconds_since_poll >= poll_interval:
                seconds_since_poll = 0
                failure_count += _run_and_report_failure("the poll", self._poll)
            if self.inbox:
                failure_count += _run_and_report_failure(
                    "the import", self._import_inbox
                )
            failure_count += _run_and_report_failure("the compaction", self._compact)
            seconds_since_poll += cycle_interval + time.monotonic() - started_at
        return failure_count

    def _poll(self) -> None:
        local_folders = ({"in": self.inbox} if self.inbox else {}) | dict(self.archives)
        if local_folders and not self._is_seeded:
            polling.seed_ledger(self.importer.store, local_folders)
            self._is_seeded = True
        if self.inbox:
            polling.copy_new_and_changed_files(self.importer, self.share, self.inbox)
        else:
            polling.poll_folder(self.importer, self.share)

    def _compact(self) -> None:
        compact_ledger(self.importer.store, MAX_FOLDERS)
        self.importer.store.compact(MAX_FOLDERS)

    def _import_inbox(self) -> None:
        importer = self.importer
        store = self.importer.store
        with Scratch(store.spark) as scratch:
            pending = importer.waiting_files(self.inbox, scratch, self.settle_seconds)
            if not self.share:
                importer.import_listed(self.inbox, pending)
            elif not pending.isEmpty():
                with_source_metadata = scratch.save(
                    polling.restore_source_metadata(store, pending)
                )
                importer.import_listed(
                    self.inbox,
                    with_source_metadata,
                    partial(polling.mark_entries, store),
                )


def _run_and_report_failure(name: str, step: Callable[[], None]) -> bool:
    """Run a step; log and return True on failure. Only a concurrent commit stops the service."""
    try:
        step()
    except ConcurrentCommit:
        raise
    except Exception as error:
        _log.warning("%s failed and will be tried again: %s", name, error)
        return True
    return False
