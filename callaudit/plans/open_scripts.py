"""Load a run's pending scripts and track the status flags that its stages set."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame

from callaudit.operators.archive import get_archive_states, get_ids_to_archive
from callaudit.operators.keyed import (
    current_scripts,
    flag_repeats,
    deduplicate_and_materialize,
)
from callaudit.operators.redaction import is_pending_redaction
from callaudit.plans.run import Run
from callaudit.schemas import SCRIPT_VERSION_KEY
from callaudit.session import materialize_parquet


class OpenScripts:
    """The current scripts (`rows`) in folders containing any version of a script pending redaction or archiving."""

    def __init__(self, run: Run):
        self._run = run
        self._table = run.warehouse["scripts"]
        ids = get_ids_to_archive(
            self._table.read(run.periods), also=is_pending_redaction()
        )
        self.rows = deduplicate_and_materialize(
            flag_repeats(self._table.around(ids), ["script_id"]), current_scripts
        )
        self._marks: dict[str, DataFrame] = {}

    @cached_property
    def states(self) -> DataFrame:
        """The archive states of `rows`, without the text columns."""
        return materialize_parquet(get_archive_states(self.rows))

    def mark(self, flag: str, scripts: DataFrame) -> None:
        """Buffer an update to `flag` for script versions whose stage output has been written."""
        self._marks[flag] = scripts.select(*SCRIPT_VERSION_KEY)

    def store_marks(self) -> None:
        self._table.raise_flags(self._marks, self._run.periods)


@contextmanager
def open_scripts(run: Run, shared: OpenScripts | None = None) -> Iterator[OpenScripts]:
    """Yield the open scripts and flush their flags on exit. With `shared`, its owner flushes once for all stages."""
    scripts = shared or OpenScripts(run)
    yield scripts
    if shared is None:
        scripts.store_marks()
