"""Checkpoint the steps of a job so that it can resume after an interruption."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from filedrop.state.folder import CommitFolder


class Journal(CommitFolder):
    """Checkpointed plans and receipts of one job. Reuse the folder for a rerun; use a new one for a new job."""

    def once(self, step: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the checkpointed result of a step, computing it only if no run has completed it."""
        manifest = self.read_marker(step)
        if manifest is None:
            manifest = self.write_rows(step, compute())
            self.write_marker(step, manifest)
        return self.read_rows(manifest)

    def begin_run(self) -> tuple[str, bool]:
        """Return the token used to name this job's hidden files, and whether the job had already started."""
        if previous_run := self.read_marker("run"):
            return previous_run["token"], True
        self.write_marker("run", {"token": (token := uuid.uuid4().hex)})
        return token, False

    def has_finished(self, step: str) -> bool:
        return self.read_marker(step) is not None

    def section(self, name: str) -> Journal:
        """Return a nested journal for one operator of a larger job."""
        return Journal(self.spark, self.tree.locate(name))
