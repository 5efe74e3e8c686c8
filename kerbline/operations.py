"""Change set operations, named as in the registry's write service."""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto

from kerbline.functions.sql import Sql, literals

YES, NO = "JA", "NEI"
# Default key for an entry's object id; callers can override it.
ID_KEY = "objektId"


class DuplicatePolicy(Enum):
    """How a change set handles duplicate entries."""

    REFUSE_OBJECT_TWICE = auto()
    KEEP_FIRST_PER_VERSION = auto()


@dataclass(frozen=True)
class Operation:
    """A change set operation. Those without a duplicate policy (`repeats`) accept no entries."""

    name: str
    repeats: DuplicatePolicy | None = None
    cascade_key: str | None = None

    @property
    def key(self) -> str:
        """The document key that holds this operation's entries."""
        return self.name[:1].lower() + self.name[1:]


CLOSE = Operation("Lukk", DuplicatePolicy.REFUSE_OBJECT_TWICE, "kaskadelukking")
RESTORE = Operation(
    "Gjenopprett", DuplicatePolicy.REFUSE_OBJECT_TWICE, "kaskadegjenoppretting"
)
REMOVE = Operation("Fjern", DuplicatePolicy.KEEP_FIRST_PER_VERSION, "kaskadefjerning")
UPDATE = Operation("Oppdater", DuplicatePolicy.KEEP_FIRST_PER_VERSION)
PARTIAL_UPDATE = Operation("DelvisOppdater", DuplicatePolicy.KEEP_FIRST_PER_VERSION)

LIFECYCLE_OPERATIONS = (CLOSE, RESTORE, REMOVE)
UPDATE_OPERATIONS = (UPDATE, PARTIAL_UPDATE)
OPERATIONS_WITHOUT_ENTRIES = (
    Operation("Registrer"),
    Operation("Korriger"),
    Operation("DelvisKorriger"),
)
OPERATIONS = (*LIFECYCLE_OPERATIONS, *UPDATE_OPERATIONS, *OPERATIONS_WITHOUT_ENTRIES)


def get_operation(name: str) -> Operation:
    """Look up an operation by its exact name, raising ValueError if it is unknown."""
    by_name = {operation.name: operation for operation in OPERATIONS}
    if name not in by_name:
        raise ValueError(
            f"Unknown operation {name!r}; choose from {', '.join(by_name)}"
        )
    return by_name[name]


def filter_by_duplicate_policy(
    policy: DuplicatePolicy, operations: Iterable[Operation] = OPERATIONS
) -> list[Operation]:
    """Return the operations that use the given duplicate policy."""
    return [operation for operation in operations if operation.repeats is policy]


def operation_in(operations: Iterable[Operation]) -> Sql:
    """Build a predicate that checks whether the `operation` column is one of `operations`."""
    names = literals(operation.name for operation in operations)
    return f"(operation IN ({names}))" if names else "false"


def operation_key(operations: Iterable[Operation]) -> Sql:
    """Map the `operation` column, which must be one of `operations`, to its document key."""
    cases = " ".join(
        f"WHEN '{operation.name}' THEN '{operation.key}'" for operation in operations
    )
    return f"CASE operation {cases} END"


def format_yes_no(flag: Sql) -> Sql:
    """Format a boolean as the service's `YES` or `NO` value, treating null as false."""
    return f"IF({flag}, '{YES}', '{NO}')"


def validate_id_key(key: str) -> str:
    """Return `key` after checking that it is an identifier, so it needs no escaping in a document."""
    if not key.isidentifier():
        raise ValueError(f"{key!r} can't be the key of an entry's object id")
    return key
