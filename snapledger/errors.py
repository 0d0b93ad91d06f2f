"""Library exceptions. A failed call logs the exception class name as its error code."""


class SnapledgerError(Exception):
    """Base class for all snapledger exceptions."""


class RunNotFound(SnapledgerError):
    """The selected run does not exist, or compaction has removed one of its snapshots."""


class ObjectNotFound(SnapledgerError):
    """The requested object does not exist in the run or published layer."""


class UnreadableSource(SnapledgerError):
    """A source folder contains data that cannot be read as a complete table."""


class SnapshotAlreadyExists(SnapledgerError):
    """The object version is already recorded in the log and must not be overwritten."""


class SnapshotMissing(SnapledgerError):
    """A snapshot that is about to be recorded or published is not in the store."""


class ConcurrentWrite(SnapledgerError):
    """Another call committed first, so this call's changes are based on stale state."""


class ReadOnlyStore(SnapledgerError):
    """A write was attempted on a read-only store."""


class UnknownMethod(SnapledgerError):
    """The entry point does not support the requested method."""
