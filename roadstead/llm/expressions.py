"""Building blocks for long Spark SQL expressions."""

from __future__ import annotations


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def replace_matches(text: str, pattern: str, replacements: str) -> str:
    """Return SQL that replaces matches of ``pattern`` in ``text`` with successive array elements."""
    segments = f"split({text}, r'{pattern}', -1)"
    return f"concat_ws('', zip_with({segments}, {replacements}, (gap, new) -> concat_ws('', gap, new)))"
