"""Brute-force reference implementations for verifying results."""


def connected_components(edges) -> set[frozenset]:
    """Return the connected components of the graph defined by `edges`."""
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components
