"""Tests that pseudonyms are format-preserving, valid, deterministic and reversible. All values and keys are synthetic."""

import re
from collections import Counter
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import array, col, lit

from quietdesk.llm.feistel import Feistel
from quietdesk.llm.pseudonyms import pseudonymize, restore
from quietdesk.llm.queries import PSEUDONYM_KEY_SETTING, pseudonymized_texts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, temporary_settings, collect_sorted_tuples

SECRET_KEY = "made-up key"
VALID_IDENTIFIERS = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "iban": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "phone": ["+1 (017) 555-7713", "212-555-0100", "+49 30 1234567", "+442079460000"],
    "ipv4": ["192.0.2.17", "255.255.10.0"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01", "2099-12-31"],
    "email": ["Jo.Doe99@mail.example.com", "réné+x@example.org"],
    "secret": [
        "0123456789abcdef0123456789abcdef01234567",
        "0123456789ABCDEF0123456789ABCDEF",
    ],
}
INVALID_IDENTIFIERS = [
    *(
        "4111111111111112",
        "x4111111111111111",
        "0.4111111111111111",
        "GB83WEST12345698765432",
    ),
    *("666-45-6789", "123-00-6789", "256.1.1.1", "01.2.3.4", "1.2.3.4.5"),
    *(
        "2023-02-29",
        "13/13/2020",
        "1899-12-31",
        "+1 2 3",
        "me@home",
        "Version 2.0.",
        "a" * 40,
    ),
]


def pseudonymize_texts(spark, texts, key=SECRET_KEY, **options):
    return [
        row.text
        for row in sorted(
            pseudonymize(documents(spark, enumerate(texts)), key, **options).collect()
        )
    ]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban):
    return (
        int(
            "".join(str(int(char, 36)) for char in iban[4:].replace(" ", "") + iban[:4])
        )
        % 97
        == 1
    )


def test_pseudonyms_differ_from_input_and_preserve_format_and_validity(spark):
    values = [value for examples in VALID_IDENTIFIERS.values() for value in examples]
    pseudonyms = dict(zip(values, pseudonymize_texts(spark, values)))
    assert all(
        pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)
        for value in values
    )
    assert all(passes_luhn(pseudonyms[card]) for card in VALID_IDENTIFIERS["card"])
    assert all(
        passes_mod_97(pseudonyms[iban]) and pseudonyms[iban][:2] == iban[:2]
        for iban in VALID_IDENTIFIERS["iban"]
    )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+", pseudonyms[ssn])
        for ssn in VALID_IDENTIFIERS["ssn"]
    )
    assert all(
        IPv4Address(pseudonyms[address]) for address in VALID_IDENTIFIERS["ipv4"]
    )
    assert all(
        bytes.fromhex(pseudonyms[secret]) for secret in VALID_IDENTIFIERS["secret"]
    )
    assert pseudonyms["+49 30 1234567"].startswith("+49 ") and pseudonyms[
        "réné+x@example.org"
    ].endswith(".org")

    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in zip(VALID_IDENTIFIERS["date"], date_formats)
            }
        )
        == 1
    )


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    rows = [
        *enumerate(f"See {value} here, 1." for value in INVALID_IDENTIFIERS),
        (50, "7" * 200_000),
        (51, "a." * 50_000 + "@"),
    ]
    result_df = pseudonymize(
        with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS)), SECRET_KEY
    )
    actual = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        rows + EDGE_CASE_ROWS
    )
    assert {row.n_replaced for row in actual} == {0} and preserves_conflicting_columns(
        actual
    )
    assert not re.search("Exchange|Python", get_physical_plan(result_df))
    assert pseudonymize(documents(spark, []), SECRET_KEY, ["card"]).collect() == []


def test_equal_values_share_pseudonym_only_under_same_key(spark):
    texts = ["From 192.0.2.17 on 2024-02-29.", "(192.0.2.17, 192.0.2.17)"]
    first, second = pseudonymize_texts(spark, texts, kinds=["ipv4"])
    address = first.split()[1]
    assert [first, second] == [text.replace("192.0.2.17", address) for text in texts]
    assert (
        address
        not in pseudonymize_texts(
            spark, texts, key="another made-up key", kinds=["ipv4"]
        )[0]
    )


def test_distinct_dates_map_to_distinct_pseudonyms(spark):
    dates = [date(1999, 1, 1) + timedelta(offset) for offset in range(1500)]
    [text] = pseudonymize_texts(spark, [" ".join(map(str, dates))], kinds=["date"])
    assert len({date.fromisoformat(value) for value in text.split()}) == len(dates)


def test_cipher_permutes_entire_domain(spark):
    digits = array(col("id") % 7, col("id") % 4, col("id") % 9)
    pairs = (
        spark.range(252)
        .select(digits, Feistel(SECRET_KEY).permute(digits, lit([7, 4, 9]), "test"))
        .collect()
    )
    assert sorted(ciphertext for _, ciphertext in pairs) == sorted(
        plaintext for plaintext, _ in pairs
    )
    assert sum(plaintext == ciphertext for plaintext, ciphertext in pairs) < 6


def test_restore_recovers_original_texts(spark, sample):
    texts_df = spark.read.parquet(f"{sample}/documents.parquet").select(
        "doc_id", "text"
    )
    with temporary_settings(spark, {PSEUDONYM_KEY_SETTING: SECRET_KEY}):
        pseudonymized_df = pseudonymized_texts(spark, sample)
    assert pseudonymized_df.filter(col("text").rlike(r"@mail\d\.example")).isEmpty()
    all_identifiers = "; ".join(
        value for examples in VALID_IDENTIFIERS.values() for value in examples
    )
    extra_df = documents(spark, [(-1, all_identifiers)]).select(texts_df.columns)
    restored_df = restore(
        pseudonymized_df.union(pseudonymize(extra_df, SECRET_KEY)), SECRET_KEY
    )
    assert collect_sorted_tuples(
        restored_df, "doc_id", "text"
    ) == collect_sorted_tuples(texts_df.union(extra_df))


def test_rejects_empty_key_and_invalid_kinds(spark):
    for key, kinds in [("", None), (SECRET_KEY, ["name"]), (SECRET_KEY, [])]:
        with pytest.raises(ValueError):
            pseudonymize(documents(spark, []), key, kinds)
