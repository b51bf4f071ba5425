"""Test that pseudonyms are valid, consistent, one-to-one and reversible.

All personal data in this file is synthetic or a published example number.
"""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from roadstead.llm import queries
from roadstead.llm.feistel import permute
from roadstead.llm.pseudonyms import pseudonymize, depseudonymize
from tests.builders import column, records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents

KEY = "a made-up key with a ' quote"
VALID_IDENTIFIERS = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "899-01-0001": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.55": "ipv4",
    "Jo.Doe7@mail.example.com": "email",
    "jo.doe7@mail.example.com": "email",
    "éa.12@example.org": "email",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
}
LONG_FORM_DATES = {"February 29, 2024": "%B %d, %Y", "29 February 2024": "%d %B %Y"}
INVALID_IDENTIFIERS = [
    "4111 1111 1111 1112",
    "x4111111111111111",
    "DE88 3704 0044 0532 0130 00",
    "666-12-3456",
    "256.1.1.1 and 1.2.3.4.5",
    "2023-02-29, 13/13/2020 and 1776-07-04",
    "version 2.0 @ noon",
]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    values = [
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(digits(number)[::-1])
    ]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


@pytest.fixture(scope="module")
def swapped(spark):
    values = [*VALID_IDENTIFIERS, *LONG_FORM_DATES]
    docs = make_documents(spark, [f"<{value}>" for value in values])
    actual = records(pseudonymize(docs, KEY, report_in="kinds"), "doc_id")
    assert [row["kinds"] for row in actual] == [
        [VALID_IDENTIFIERS.get(value, "date")] for value in values
    ]
    return {value: row["text"][1:-1] for value, row in zip(values, actual)}


@pytest.mark.parametrize(("value", "kind"), VALID_IDENTIFIERS.items())
def test_pseudonym_is_a_different_valid_value_in_the_same_format(swapped, value, kind):
    pseudonym = swapped[value]
    assert pseudonym != value and shape(pseudonym) == shape(value)
    if kind == "card":
        assert passes_luhn(pseudonym) and pseudonym[0] == value[0]
    if kind == "iban":
        rearranged = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
        assert int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    if kind == "ipv4":
        assert str(IPv4Address(pseudonym)) == pseudonym


def test_pseudonyms_are_consistent_across_formats(swapped):
    assert digits(swapped["4111 1111 1111 1111"]) == swapped["4111111111111111"]
    assert digits(swapped["+1 (202) 555-0143"]) == "1" + digits(swapped["202.555.0143"])
    assert (
        swapped["Jo.Doe7@mail.example.com"].lower()
        == swapped["jo.doe7@mail.example.com"]
    )
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "29.02.2024": "%d.%m.%Y",
        "02/29/2024": "%m/%d/%Y",
    }
    dates = {
        datetime.strptime(swapped[value], fmt)
        for value, fmt in (date_formats | LONG_FORM_DATES).items()
    }
    assert len(dates) == 1


def test_invalid_identifiers_are_unchanged(spark):
    texts = [*INVALID_IDENTIFIERS, *EDGE_CASE_TEXTS]
    assert (
        column(pseudonymize(make_documents(spark, texts), KEY), "text", "doc_id")
        == texts
    )


def test_depseudonymize_restores_texts_only_with_correct_key(spark):
    dates = (
        date(1900, 1, 1) + timedelta(offset) for offset in (*range(0, 73049, 97), 73048)
    )
    texts = [
        ", ".join([*VALID_IDENTIFIERS, *LONG_FORM_DATES, *INVALID_IDENTIFIERS]),
        " ".join(map(str, dates)),
    ]
    texts += ["+1 (202) 555-0143 4111111111111111", "2024-02-29T10:00:00"]
    pseudonymized_df = pseudonymize(make_documents(spark, texts), KEY)
    assert not set(texts) & set(column(pseudonymized_df, "text", "doc_id"))
    assert column(depseudonymize(pseudonymized_df, KEY), "text", "doc_id") == texts
    assert not set(texts) & set(
        column(depseudonymize(pseudonymized_df, "another key"), "text", "doc_id")
    )


def test_feistel_network_permutes_entire_domain(spark):
    digits_expr = "array(int(id % 7), int(id div 7 % 10), int(id div 70)) AS digits"
    domain_df = spark.range(7 * 10 * 3).selectExpr(
        digits_expr, "array(7, 10, 3) AS radices"
    )
    pairs = domain_df.selectExpr(
        "digits", permute("digits", "radices", "'test'", KEY)
    ).collect()
    assert sorted(permuted for _, permuted in pairs) == sorted(
        original for original, _ in pairs
    )
    assert sum(original == permuted for original, permuted in pairs) < 6


def test_pseudonymization_query_is_reversible_and_has_no_python_udf_or_shuffle(
    spark, data_dir, capsys
):
    dataset_dir = str(data_dir / "sf0.01")
    pseudonymized_df = queries.pseudonymized_documents(spark, dataset_dir)
    pseudonymized_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)

    original_texts = column(
        queries.read_table(spark, dataset_dir, "documents"), "text", "doc_id"
    )
    assert (
        column(
            depseudonymize(pseudonymized_df, queries.get_pseudonym_key(spark)),
            "text",
            "doc_id",
        )
        == original_texts
    )
    pii_pattern = (
        r"\b\d{16}\b|[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}\b"
    )
    for original, row in zip(original_texts, records(pseudonymized_df, "doc_id")):
        pii_values = [
            v
            for v in re.findall(pii_pattern, original)
            if not v.isdigit() or passes_luhn(v)
        ]
        assert row["n_replaced"] == len(pii_values)
        assert not any(value in row["text"] for value in pii_values)
