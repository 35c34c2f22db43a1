"""Surrogates. All names, numbers, addresses and credentials here are made up for the tests."""

import ipaddress
import re

import pytest

from millrace.llm.pii import replace_pii
from millrace.llm.pii_names import SCRIPTS
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_normalized_rows

KEY = "made-up key"
# Maps each sample name to (prefix to preserve, value to replace).
PII_SAMPLES = {
    "email": ("", "first.last9@mail.example.org"),
    "loud email": ("", "FIRST.LAST9@MAIL.EXAMPLE.ORG"),
    "russian email": ("", "почта@пример.рф"),
    "phone": ("+1 ", "(212) 555-0147"),
    "dotted phone": ("", "212.555.0147"),
    "foreign phone": ("+44 ", "20 7946 0958"),
    "card": ("", "4111 1111 1111 1111"),
    "bare card": ("", "4111111111111111"),
    "mistyped card": ("", "9111111111111112"),
    "iban": ("", "DE89 3704 0044 0532 0130 00"),
    "ssn": ("", "078-05-1120"),
    "ipv4": ("", "203.0.113.77"),
    "ipv6": ("", "2001:db8::8a2e:370:7334"),
    "token": ('auth_token = "', "0123456789abcdef0123456789abcdef"),
    "password": ("password=", "Tr0ub4dor&3"),
    "access key": ("AKIA", "MADEUPFORTESTS42"),
    "web token": ("eyJ", "madeUpHeader9.madeUpClaims0.made-Up_Signature"),
}
NAME_SAMPLES = {
    "english": "Mary Stone met John Stone. Then Mrs. Stone left, and Mary's dog, not Stonehenge.",
    "unknown": "so Mrs. Zelda Brook-Hill told Dr. Stone about Zelda",
    "russian": "Иван Петров и Ольга Петрова",
    "greek": "Ελένη Παππά",
    "linked": "John F. Quill, Mr. van der Holm and Mary Ann Evers; der Holm, F. and Evers",
}
# Maps each input text to a regex that its output must match.
ADDRESS_CASES = {
    "at 221B Old Mill Street, 221B Old Mill Street": r"at ([1-9]\d\d[A-Z] \w+ner \w+ner Street), \1",
    "au 12, rue de la Mill": r"au [1-9]\d, rue de la [A-Z]\w+ner",
    "en Calle Mill, 5": r"en Calle [A-Z]\w+ner, [1-9]",
    "in der Millstraße 7a": r"in der [A-Z]\w+nerstraße [1-9][a-z]",
}
MAC_ADDRESS_TEXT = "00:00:5E:00:53:AF is 00-00-5e-00-53-af"
NON_PII_TEXTS = [
    "Version 2.0.1 of 2023-10-25 at 12:30:45 cost $1,234,567.89 in 1698235200000 ms",
    "1.2.3.4.5 and 999.1.1.1, the token: ring, std::vector, a@b, Stone Age, Mary said. New York",
    "Wall Street fell 3 points, Route 66 is a road, Maria drove 12 Miles, Paul von dort, 10:20:30",
]


def shape(text):
    char_classes = {r"\d": "0", "[a-z]": "a", "[A-Z]": "A", "[а-я]": "я"}
    for pattern, placeholder in char_classes.items():
        text = re.sub(pattern, placeholder, text)
    return text


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    weighted = (
        int(digit) << index % 2
        for index, digit in enumerate(reversed(extract_digits(number)))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def run_pii_replacement(spark, texts, key=KEY):
    result_df = replace_pii(documents(spark, enumerate(texts)), key)
    return [row.text for row in result_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def results(spark):
    texts = {
        name: f"so 見{prefix}{value}!! {prefix}{value}"
        for name, (prefix, value) in PII_SAMPLES.items()
    }
    texts |= NAME_SAMPLES | {text: text for text in [*ADDRESS_CASES, MAC_ADDRESS_TEXT]}
    return dict(zip(texts, run_pii_replacement(spark, texts.values())))


@pytest.fixture(scope="module")
def surrogates(results):
    return {
        name: results[name][-len(value) :] for name, (_, value) in PII_SAMPLES.items()
    }


@pytest.mark.parametrize("name", PII_SAMPLES)
def test_replacement_preserves_format_and_surrounding_text(results, surrogates, name):
    (prefix, value), surrogate = PII_SAMPLES[name], surrogates[name]
    assert surrogate != value and shape(surrogate) == shape(value)
    assert results[name] == f"so 見{prefix}{surrogate}!! {prefix}{surrogate}"


def test_surrogates_preserve_checksum_and_format_validity(surrogates):
    assert passes_luhn(surrogates["card"]) and not passes_luhn(
        surrogates["mistyped card"]
    )
    iban = surrogates["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert [
        ipaddress.ip_address(surrogates[name]).version for name in ("ipv4", "ipv6")
    ] == [4, 6]
    assert re.fullmatch("[0-9a-f]+", surrogates["token"])


def test_entity_format_variants_share_a_surrogate_across_documents(surrogates):
    assert surrogates["loud email"] == surrogates["email"].upper()
    assert extract_digits(surrogates["phone"]) == extract_digits(
        surrogates["dotted phone"]
    )
    assert extract_digits(surrogates["card"]) == surrogates["bare card"]


def test_name_surrogates_preserve_gender_script_and_coreference(results):
    def get_given_names(script, gender):
        return SCRIPTS[script].given_names[gender].split()

    english_pattern = (
        r"(\w+) (\w+) met (\w+) \2\. Then Mrs\. \2 left, and \1's dog, not Stonehenge\."
    )
    female_name, surname, male_name = re.fullmatch(
        english_pattern, results["english"]
    ).groups()
    assert female_name in get_given_names(
        "Latin", "female"
    ) and male_name in get_given_names("Latin", "male")
    assert not {female_name, surname, male_name} & {"Mary", "Stone", "John"}
    unknown_pattern = (
        rf"so Mrs\. (\w+na) [A-Z]\w+ner-[A-Z]\w+ner told Dr\. {surname} about \1"
    )
    assert re.fullmatch(unknown_pattern, results["unknown"])

    male_name, surname, female_name = re.fullmatch(
        r"(\w+) ([А-я]+ов) и (\w+) \2а", results["russian"]
    ).groups()
    assert male_name in get_given_names(
        "Cyrillic", "male"
    ) and female_name in get_given_names("Cyrillic", "female")
    assert surname != "Петров"
    female_name, surname = results["greek"].split()
    assert female_name in get_given_names("Greek", "female") and re.fullmatch(
        "[Α-ω]+", surname
    )


def test_replaces_surnames_after_initials_particles_and_middle_names(results):
    pattern = r"\w+ F\. \w+ner, Mr\. van der (\w+ner) and \w+ \w+na (\w+ner); der \1, F\. and \2"
    assert re.fullmatch(pattern, results["linked"])


@pytest.mark.parametrize("text", ADDRESS_CASES)
def test_street_address_surrogates_preserve_locale_format(results, text):
    assert re.fullmatch(ADDRESS_CASES[text], results[text])


def test_mac_address_format_variants_share_a_surrogate(results):
    upper_mac, lower_mac = results[MAC_ADDRESS_TEXT].split(" is ")
    assert (
        re.fullmatch(r"[\dA-F]{2}(:[\dA-F]{2}){5}", upper_mac)
        and upper_mac not in MAC_ADDRESS_TEXT
    )
    assert lower_mac == upper_mac.lower().replace(":", "-")


def test_surrogates_are_unique_and_disjoint_from_inputs_in_small_value_space(
    spark, as_if_large
):
    addresses = [".".join(f"{n:04}") for n in range(1_500)]
    replaced_texts = run_pii_replacement(
        spark, [" ".join(addresses), *[addresses[7]] * 1_500]
    )
    assert len(set(replaced_texts[0].split()) - set(addresses)) == len(addresses)
    assert set(replaced_texts[1:]) == {replaced_texts[0].split()[7]}


def test_surrogates_are_deterministic_per_key(spark, surrogates):
    email = PII_SAMPLES["email"][1]
    assert (
        run_pii_replacement(spark, [email])
        == [surrogates["email"]]
        != run_pii_replacement(spark, [email], "other")
    )


def test_edge_case_and_non_pii_rows_are_unchanged(spark):
    long_text = f"{generate_text(0, 50_000)} 203.0.113.77"
    rows = with_edge_case_rows(NON_PII_TEXTS) + [(7, "9" * 50_000), (8, "a." * 50_000)]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, long_text), (None, long_text)])
    )
    result_df = replace_pii(docs_df, KEY)
    assert result_df.columns == docs_df.columns and "Python" not in get_physical_plan(
        result_df
    )
    assert_rows_equal(
        result_df.filter("n_replaced = 0 AND row = 'extra'").select("doc_id", "text"),
        rows,
    )
    (first_text,), (second_text,) = collect_normalized_rows(
        result_df.filter("n_replaced = 1").select("text")
    )
    assert (
        first_text == second_text != long_text and first_text[:-12] == long_text[:-12]
    )
    assert run_pii_replacement(spark, []) == []
