"""Exact orientation predicate for a point relative to an edge (after Shewchuk, 1997).

The determinant is first computed in double precision and accepted if it exceeds its rounding error
bound. Only the few nearly collinear points fall back to exact arithmetic, which tracks the rounding
error of every product and sum. The result is exact unless coordinate products overflow or
underflow, which requires magnitudes above about 1e150 or below 1e-140.
"""

from kerbline.functions.sql import Sql, let

# Three times the relative error of the determinant's two products and their difference.
RELATIVE_ERROR_BOUND = "1e-15D"
# Multiplying by 2**27 + 1 splits a double into two halves whose products are exact.
_SPLITTER = "134217729D"


def cross_products(edge: Sql, x: Sql, y: Sql) -> tuple[Sql, Sql]:
    """Return the determinant's two terms. Their difference is positive left of the edge."""
    return (
        f"({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)",
        f"({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1)",
    )


def side(edge: Sql, x: Sql, y: Sql) -> Sql:
    """Return 1, 0 or -1 if the point is left of, collinear with or right of the directed edge."""
    x1, y1, x2, y2 = (f"{edge}.{name}" for name in ("x1", "y1", "x2", "y2"))
    factors = f"array({x2}, -{x2}, -{x1}, {x1}, {x}, -{x}), array({y}, {y1}, {y}, {y2}, {y1}, {y2})"
    terms = f"flatten(zip_with({factors}, (_u, _v) -> {_two_product('_u', '_v')}))"
    orientation = f"""CASE
        WHEN abs(_c[0] - _c[1]) >= {RELATIVE_ERROR_BOUND} * (abs(_c[0]) + abs(_c[1])) THEN signum(_c[0] - _c[1])
        WHEN {x} = {x2} AND {y} = {y2} THEN 0D
        ELSE {_sign_of_sum(terms)} END"""
    return let("_c", f"array({', '.join(cross_products(edge, x, y))})", orientation)


def _two_product(u: Sql, v: Sql) -> Sql:
    """Return the rounded product and its rounding error."""
    high_parts = (
        f"{_SPLITTER} * {value} - ({_SPLITTER} * {value} - {value})" for value in (u, v)
    )
    u_low, v_low = f"({u} - _h[0])", f"({v} - _h[1])"
    error = f"{u_low} * {v_low} - ({u} * {v} - _h[0] * _h[1] - {u_low} * _h[1] - _h[0] * {v_low})"
    return let("_h", f"array({', '.join(high_parts)})", f"array({u} * {v}, {error})")


def _sign_of_sum(terms: Sql) -> Sql:
    """Return the sign of the exact sum, using a nonoverlapping expansion of rising magnitude."""
    total = "(_run[0] + _digit)"
    error = (
        f"(_run[0] - ({total} - ({total} - _run[0]))) + (_digit - ({total} - _run[0]))"
    )
    # While adding a term, the accumulator holds the rounded total, then the finalized components.
    components = "slice(_run, 2, size(_run))"
    two_sum = f"(_run, _digit) -> array({total}) || {components} || array({error})"
    eliminate_zeros = (
        f"_run -> filter({components} || array(_run[0]), _kept -> _kept != 0)"
    )
    grow_expansion = f"(_digits, _term) -> aggregate(_digits, array(_term), {two_sum}, {eliminate_zeros})"
    leading_sign = "_digits -> signum(nvl(try_element_at(_digits, -1), 0D))"
    return f"aggregate({terms}, CAST(array() AS ARRAY<DOUBLE>), {grow_expansion}, {leading_sign})"
