"""Keyed, format-preserving pseudonymization of PII in pure Spark SQL."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from roadstead.frames import with_columns
from roadstead.llm.expressions import let, replace_matches
from roadstead.llm.feistel import permute
from roadstead.llm.pii_formats import FORMATS, PiiFormat


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    report_in: str | None = None,
) -> DataFrame:
    """Replace each valid card, IBAN, phone, SSN, IP address, date and email address in ``text``.

    Each pseudonym is a valid value in the same format. The mapping is one-to-one and consistent
    across documents, and needs no lookup table or shuffle. Invalid values, null texts, other
    columns and the row count are unchanged. If ``report_in`` is set, that column lists the kinds
    of the replaced values in order.

    Anyone with the key can reverse the mapping. Query plans contain a digest that is as sensitive
    as the key, so restrict access to them and to the event log too.
    """
    return _replace_pii(docs, key, formats, report_in, inverse=False)


def depseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Restore the values replaced by ``pseudonymize``."""
    return _replace_pii(docs, key, formats, None, inverse=True)


def _replace_pii(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat],
    report_in: str | None,
    inverse: bool,
) -> DataFrame:
    if not key:
        raise ValueError("the pseudonym key is empty")
    any_format = "|".join(f"(?:{fmt.pattern})" for fmt in formats)
    # A match must not be adjacent to a letter or digit, except that a time may follow a date.
    pii_pattern = rf"(?<![A-Za-z\d])(?:{any_format})(?:(?![A-Za-z\d])|(?=T\d\d:))"

    matches = f"regexp_extract_all(text, r'{pii_pattern}', 0)"
    new_text = replace_matches(
        "text", pii_pattern, "transform(swaps, swap -> swap.written)"
    )
    kinds = "filter(transform(swaps, swap -> swap.kind), kind -> kind IS NOT NULL)"
    rewritten = let(
        "swaps",
        f"transform({matches}, value -> {_replacement_sql(key, formats, inverse)})",
        f"struct(if(size(swaps) > 0, {new_text}, text) AS text, {kinds} AS kinds)",
    )
    unchanged = "struct(text AS text, CAST(array() AS array<string>) AS kinds)"

    result_col = f"result_{uuid.uuid4().hex}"
    docs = with_columns(
        docs, **{result_col: f"if(text RLIKE '[0-9@]', {rewritten}, {unchanged})"}
    )
    report_cols = {report_in: f"{result_col}.kinds"} if report_in else {}
    return with_columns(docs, text=f"{result_col}.text", **report_cols).drop(result_col)


def _replacement_sql(key: str, formats: Sequence[PiiFormat], inverse: bool) -> str:
    """Build SQL for the ``kind`` (null if invalid) and replacement (``written``) of ``value``."""

    def case_by_format(get_sql: Callable[[PiiFormat], str]) -> str:
        cases = (
            f"WHEN {index} THEN {get_sql(fmt)}" for index, fmt in enumerate(formats)
        )
        return f"CASE format_no {' '.join(cases)} END"

    kind = case_by_format(lambda fmt: f"'{fmt.kind}'")
    permuted = permute(
        case_by_format(lambda fmt: fmt.digits), "radices", kind, key, inverse
    )
    pseudonym = let(
        "radices",
        case_by_format(lambda fmt: fmt.radices),
        let("permuted", permuted, case_by_format(lambda fmt: fmt.render)),
    )
    replacement = (
        f"if({case_by_format(lambda fmt: fmt.valid)}, "
        f"struct({kind} AS kind, {pseudonym} AS written), "
        "struct(string(NULL) AS kind, value AS written))"
    )
    format_cases = (
        f"WHEN value RLIKE r'^(?:{fmt.pattern})$' THEN {index}"
        for index, fmt in enumerate(formats)
    )
    parsed = let("parts", case_by_format(lambda fmt: fmt.parse), replacement)
    return let("format_no", f"CASE {' '.join(format_cases)} END", parsed)
