"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable

Sql = str


def identifier(name: str) -> Sql:
    """Quote an identifier that may contain dots, spaces or non-ASCII characters."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> Sql:
    """Format a string, integer or double as a SQL literal."""
    if isinstance(value, str):
        # Escape dollar signs because Spark substitutes ${...} variables in SQL text.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    return str(value) if isinstance(value, int) else f"double('{value!r}')"


def literals(values: Iterable[str | int | float]) -> Sql:
    """Format values as comma-separated literals, for `IN (...)` and `array(...)`."""
    return ", ".join(literal(value) for value in values)


def alias_columns(columns: dict[str, Sql]) -> list[Sql]:
    """Return `expression AS name` for each column."""
    return [
        f"{expression} AS {identifier(name)}" for name, expression in columns.items()
    ]


def all_of(conditions: Iterable[Sql]) -> Sql:
    """Combine the conditions with AND. The result is true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def matches(text: Sql, pattern: str) -> Sql:
    """Check whether the entire string matches the regular expression."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate `value` once and bind it to `name` in `body`.

    Spark does not eliminate common subexpressions inside lambdas, so an unbound value would be
    recomputed for every array element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def matching_labels(rules: dict[str, Sql]) -> Sql:
    """Return an array of the labels whose condition is true."""
    cases = ", ".join(
        f"IF({rule}, {literal(label)}, NULL)" for label, rule in rules.items()
    )
    return f"array_except(array({cases}), array(string(NULL)))"
