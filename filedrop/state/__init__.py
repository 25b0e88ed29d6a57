"""Job state persisted between runs: journals of completed steps, and tables with atomic commits."""

from filedrop.state.journal import Journal
from filedrop.state.versioned import VersionedTable

__all__ = ["Journal", "VersionedTable"]
