"""Row-level Spark SQL snippets.

Expressions are built as SQL strings because they are repeated for every channel: a string takes one
JVM call, whereas a tree of `Column` objects takes one per node. Arguments are plain column
names or SQL expressions.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

INFINITY = "double('inf')"


def listed(items: Iterable[str]) -> str:
    return ", ".join(items)


def array(items: Iterable[str]) -> str:
    return f"array({listed(items)})"


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_names_literal(names: Iterable[str]) -> str:
    """Return an array literal of column names."""
    return array(
        "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'" for name in names
    )


def double(value: float | None) -> str:
    """Return a double literal that represents `value` without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_finite(value: str) -> str:
    """Test whether `value` is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) < {INFINITY}"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def null_count(columns: Iterable[str]) -> str:
    return " + ".join(f"int({column} IS NULL)" for column in columns)


def all_not_null(columns: Iterable[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def ascii_lower(text: str) -> str:
    """Lowercase A-Z only, so that non-ASCII characters cannot case-fold to ASCII."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def seeded_hash(seed: int, keys: Iterable[str]) -> str:
    """Return a 64-bit hash of the seed and keys, which is deterministic across task retries."""
    return f"xxhash64({seed}L, {listed(keys)})"


def seeded_uniform(seed: int, keys: Iterable[str]) -> str:
    """Return a pseudo-random number in [0, 1) determined by the seed and keys."""
    return f"(shiftrightunsigned({seeded_hash(seed, keys)}, 11) / {2**53}D)"
