"""Exception types that callers may want to handle separately."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class EntityDefinitionError(ValueError):
    """An entity's definition is invalid, so it cannot be fetched or stored."""


class MissingColumnsError(ValueError):
    """A source table is missing columns from its declared schema."""


class TimezoneOffsetLostError(ValueError):
    """A source returns an offset-aware timestamp in a type that drops the UTC offset."""


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table while this job was preparing its write."""


# Exceptions Spark raises when a source's underlying file, database or query fails.
SOURCE_EXCEPTIONS = (PySparkException, Py4JJavaError)
