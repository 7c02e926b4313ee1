"""SQL helpers for the DuckDB queries in the ``_sql`` modules.

They share no code with the Spark queries, so comparing results exposes bugs in either version.
"""

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"


def with_ctes(select_sql: str, **ctes: str) -> str:
    """Wrap ``select_sql`` in a query that defines each keyword argument as a materialized CTE."""
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM ({select_sql})"


def trim_to_null(expr: str) -> str:
    """Return SQL that trims Unicode whitespace and converts an empty result to null."""
    return f"nullif(regexp_replace({expr}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'), '')"


def json_text(expr: str) -> str:
    """Return SQL for the text of a JSON string or number (in plain decimal form), else null."""
    return rf"""CASE
        WHEN json_type({expr}) = 'VARCHAR' THEN ({expr} ->> '$')
        WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN regexp_replace(({expr} ->> '$')::DECIMAL(38, 15)::VARCHAR, '\.?0+$', '') END"""


def round_half_even(expr: str, scale_factor: int) -> str:
    """Return SQL that rounds a double half to even, to a multiple of ``1 / scale_factor``."""
    return f"(round_even(({expr}) * {scale_factor}, 0) / {scale_factor} + 0.0)"


def money_sum(amount: str, condition: str = "true") -> str:
    """Return a SQL aggregate that sums amounts as exact decimals, or 0 if there are none."""
    return f"coalesce(sum({amount}::DECIMAL(38, 2)) FILTER ({condition}), 0)::DOUBLE"


def is_valid_email(address: str) -> str:
    """Return a SQL predicate that checks the format of an already trimmed email address."""
    allowed_char = f"[^@{WHITE_SPACE}]"
    return rf"coalesce(regexp_full_match({address}, '{allowed_char}+@{allowed_char}*\.{allowed_char}*'), false)"
