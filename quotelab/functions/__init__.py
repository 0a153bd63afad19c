"""Column expressions shared by the operators (all JVM-side built-ins)."""

from quotelab.functions.quote_columns import (
    bad_price,
    content_hash_unit,
    imbalance,
    is_clean,
    liquidity,
    mid_price,
    reject_reason,
    spread,
    spread_lvl2,
)

__all__ = [
    "bad_price",
    "content_hash_unit",
    "imbalance",
    "is_clean",
    "liquidity",
    "mid_price",
    "reject_reason",
    "spread",
    "spread_lvl2",
]
