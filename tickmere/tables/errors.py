"""Exceptions raised by table operations."""


class TableError(Exception):
    """A table operation was rejected, leaving the table unchanged."""


class NoSuchTable(TableError):
    """The folder or name holds no table."""


class NoSuchVersion(TableError):
    """The version never existed or has expired."""


class DefinitionError(TableError):
    """The requested schema, key or partition layout is invalid."""


class ConflictError(TableError):
    """A concurrent writer changed the table, or the name is already in use."""
