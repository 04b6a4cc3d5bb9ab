"""Small SQL snippets for the DuckDB statements that check the analyses."""


def rnd(expr: str, digits: int) -> str:
    """Round half away from zero, the same arithmetic as ``round_half_up``."""
    scale = f"{float(10 ** digits)!r}"
    x = f"CAST(({expr}) AS DOUBLE)"
    return f"(CASE WHEN {x} < 0 THEN -floor(-{x} * {scale} + 0.5) / {scale} ELSE floor({x} * {scale} + 0.5) / {scale} END)"


def div(num: str, den: str) -> str:
    """num / den as a double, NULL on a zero denominator."""
    return f"(CAST(({num}) AS DOUBLE) / NULLIF(CAST(({den}) AS DOUBLE), 0))"


def pct(num: str, den: str, digits: int) -> str:
    return rnd(f"CAST(100 AS DOUBLE) * {div(num, den)}", digits)
