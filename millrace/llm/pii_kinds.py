"""Detection, normalization, surrogate generation and formatting rules for each kind of PII."""

import string
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm import pii_names
from millrace.llm.documents import let

# After this many collisions, assume the format's value space is too small and widen it.
_ATTEMPTS_PER_WIDTH = 4
_CASED = r"\p{Ll}\p{Lu}"
_MAILBOX = rf"[\w{_CASED}][\w{_CASED}.%+-]{{0,254}}+"
_DOMAIN = rf"(?:[\w{_CASED}-]++\.){{1,9}}[{_CASED}]{{2,}}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_HEX_PAIR = r"\p{XDigit}{2}"

# Street types in English, French, Spanish and German addresses.
_STREET_TYPES = {
    "en": "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Terrace",
    "fr": "[Rr]ue|[Aa]venue|[Bb]oulevard|[Ii]mpasse|[Qq]uai",
    "es": "Calle|Avenida|Plaza|Paseo",
    "de": r"straße|strasse|str\.|gasse|allee",
}
_HOUSE_NUMBER = r"[1-9]\d{0,4}+[A-Za-z]?"
_STREET_NAME = r"\p{Lu}\p{Ll}++(?:[ -]\p{Lu}\p{Ll}++){0,2}"
_STREET_PREPOSITION = "(?:de la |de |des |du |del )?"
_ADDRESS = (
    rf"{_HOUSE_NUMBER} {_STREET_NAME} (?:{_STREET_TYPES['en']})"
    rf"|{_HOUSE_NUMBER},? (?:{_STREET_TYPES['fr']}) {_STREET_PREPOSITION}{_STREET_NAME}"
    rf"|(?=\p{{Lu}})(?:(?:{_STREET_TYPES['es']}) {_STREET_PREPOSITION}{_STREET_NAME},?"
    rf"|\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_STREET_TYPES['de']})) {_HOUSE_NUMBER}"
)

# A mention cannot start or end inside a word, but may adjoin text in scripts that use no spaces.
LEFT_WORD_BOUNDARY = rf"(?<![\w{_CASED}])"
RIGHT_WORD_BOUNDARY = rf"(?![\d{_CASED}])"


class KeyedRandom(NamedTuple):
    """Pseudorandom generator for one entity and attempt, reproducible only with the secret key."""

    seed: Column
    attempt: int

    @property
    def widening(self) -> int:
        return self.attempt // _ATTEMPTS_PER_WIDTH

    def number(self, upper_bound: Column | int, index: Column) -> Column:
        return F.pmod(F.xxhash64(self.seed, index), F.lit(upper_bound)).cast("int")

    def pick(self, alphabet: str, index: Column) -> Column:
        return F.substring(F.lit(alphabet), self.number(len(alphabet), index) + 1, 1)

    def scramble(self, value: Column) -> Column:
        """Randomize each letter and digit, preserving case, script and hexadecimal format."""

        def replace_char(char: Column, index: Column, is_hex: Column) -> Column:
            letter = F.when(is_hex, self.pick("abcdef", index))
            letter = letter.when(
                char < "\x80", self.pick(string.ascii_lowercase, index)
            )
            for name, script in pii_names.SCRIPTS.items():
                script_letter = self.pick(script.consonants + script.vowels, index)
                letter = letter.when(char.rlike(rf"\p{{Is{name}}}"), script_letter)
            letter = letter.otherwise(self.pick(string.ascii_lowercase, index))
            return (
                F.when(char.between("0", "9"), self.pick(string.digits, index))
                .when(
                    char.rlike(r"\p{L}"),
                    let(letter, lambda new: _match_case(char, new)),
                )
                .otherwise(char)
            )

        def replace_all_chars(is_hex: Column) -> Column:
            return F.transform(
                F.split(value, ""), lambda old, i: replace_char(old, i, is_hex)
            )

        return F.array_join(
            let(value.rlike(r"\A[\p{XDigit}:-]++\z"), replace_all_chars), ""
        )


class EntityKind(NamedTuple):
    """Detection and replacement rules for one kind of entity.

    ``forms`` maps a prefix regex to a value regex; the prefix is preserved in the output.
    ``identity`` normalizes a surface form to its canonical value. ``propose`` generates a candidate
    surrogate from that value, its role and a generator. ``write`` formats it to match a mention.
    """

    forms: Mapping[str, str]
    propose: Callable[[Column, Column, KeyedRandom], Column]
    identity: Callable[[Column], Column] = lambda surface: surface
    write: Callable[[Column, Column], Column] = lambda surface, surrogate: surrogate


def _match_case(old: Column, new: Column) -> Column:
    return F.when(old != F.lower(old), F.upper(new)).otherwise(new)


def _match_case_per_char(surface: Column, surrogate: Column) -> Column:
    return F.array_join(
        F.zip_with(F.split(surface, ""), F.split(surrogate, ""), _match_case), ""
    )


def _strip_formatting(surface: Column) -> Column:
    return F.regexp_replace(surface, r"[^A-Z\d]", "")


def _match_formatting(surface: Column, surrogate: Column) -> Column:
    separators = F.split(surface, r"[A-Z\d]")
    chars = F.split(surrogate, "")
    return F.array_join(
        F.zip_with(separators, chars, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _match_formatting_and_case(surface: Column, surrogate: Column) -> Column:
    return _match_case(surface, F.lower(_match_formatting(F.upper(surface), surrogate)))


def _scramble_identity(identity: Column, _: Column, draw: KeyedRandom) -> Column:
    return draw.scramble(identity)


def _generate_secret(identity: Column, _: Column, draw: KeyedRandom) -> Column:
    return draw.scramble(F.concat(identity, F.lit("0" * draw.widening)))


def _generate_email(identity: Column, _: Column, draw: KeyedRandom) -> Column:
    """Randomize everything except the top-level domain, since a domain may identify its owner."""
    prefix = F.concat(
        F.lit("x" * draw.widening), F.regexp_extract(identity, r".*\.", 0)
    )
    return F.concat(draw.scramble(prefix), F.substring_index(identity, ".", -1))


def _generate_number(identity: Column, _: Column, draw: KeyedRandom) -> Column:
    """Randomize all but the first digit, which may be a trunk prefix or identify a card brand."""
    return F.concat(
        F.left(identity, F.lit(1)), draw.scramble(F.substr(identity, F.lit(2)))
    )


def _generate_card_number(identity: Column, role: Column, draw: KeyedRandom) -> Column:
    """Generate a card number that passes the Luhn check if and only if the original does."""

    def luhn_sum(number: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            doubled = F.translate(digit, string.digits, "0246813579")
            return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        digits = F.transform(F.split(F.reverse(number), ""), weight_digit)
        return F.aggregate(digits, F.lit(0), lambda total, digit: total + digit)

    def append_check_digit(payload: Column) -> Column:
        checksum_diff = luhn_sum(identity) - luhn_sum(F.concat(payload, F.lit("0")))
        return F.concat(payload, F.pmod(checksum_diff, F.lit(10)).cast("string"))

    return let(
        _generate_number(F.left(identity, F.length(identity) - 1), role, draw),
        append_check_digit,
    )


def _generate_iban(identity: Column, _: Column, draw: KeyedRandom) -> Column:
    """Generate an IBAN with the same country code and valid ISO 13616 check digits."""
    country = F.left(identity, F.lit(2))

    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    def add_check_digits(account: Column) -> Column:
        rearranged = F.split(F.concat(account, country, F.lit("00")), "")
        check_digits = 98 - F.aggregate(rearranged, F.lit(0), update_mod97)
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)

    return let(draw.scramble(F.substr(identity, F.lit(5))), add_check_digits)


def _generate_ipv4(identity: Column, _: Column, draw: KeyedRandom) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        if draw.widening:
            return draw.number(256, index)
        return (
            F.when(F.length(octet) == 1, draw.number(10, index))
            .when(F.length(octet) == 2, 10 + draw.number(90, index))
            .otherwise(100 + draw.number(156, index))
        )

    return F.array_join(
        F.transform(F.split(identity, r"\."), replace_octet).cast("array<string>"), "."
    )


def _generate_name(identity: Column, role: Column, draw: KeyedRandom) -> Column:
    return pii_names.generate_synthetic_name(
        identity, role, draw.pick, n_syllables=2 + draw.attempt // 2
    )


def _generate_address(identity: Column, role: Column, draw: KeyedRandom) -> Column:
    """Generate a house number and street name, preserving the street type and thus the language."""

    def replace_part(part: Column, index: Column) -> Column:
        part_rng = draw._replace(seed=F.concat(draw.seed, index.cast("string")))
        house_number = F.concat(
            part_rng.pick("123456789", F.lit(-1)),
            part_rng.scramble(F.substr(part, F.lit(2))),
        )
        is_name = part.rlike(rf"\A(?!(?:{'|'.join(_STREET_TYPES.values())})\z)\p{{Lu}}")
        name = F.initcap(_generate_name(part, role, part_rng))
        return (
            F.when(part.rlike(r"\A\d"), house_number)
            .when(is_name, name)
            .otherwise(part)
        )

    parts = F.split(identity, f"(?<=[ -])|(?=[ ,-]|(?:{_STREET_TYPES['de']}) )")
    return F.array_join(F.transform(parts, replace_part), "")


_SECRET_ASSIGNMENT = (
    r"""(?=[\w-]{3,60}+["']? ?[:=])[\w-]*?"""
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"
    r"""["']? ?(?:= ?["']?|: ?["']|: ?(?=[^\s"'\d]{0,99}+\d))"""
)

# If two kinds match at the same position, the one listed first takes precedence.
ENTITY_KINDS = {
    "secret": EntityKind(
        {
            _SECRET_ASSIGNMENT: r"""[^\s"']{3,}[\p{L}\d]""",
            "AKIA|ASIA": r"[A-Z\d]{16}",
            "(?i:gh[opsu]_|github_pat_|sk-|[rs]k_live_|xox[abp]-)|AIza": r"[\w-]{19,}\p{Alnum}",
            "eyJ": r"[\w-]{8,999}+\.[\w-]{8,}+\.[\w-]{8,}\p{Alnum}",
            "Bearer ": r"[\w.+/-]{19,}\p{Alnum}",
            r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----\s++": r"[\p{Alnum}+/\s]{39,}\p{Alnum}",
        },
        _generate_secret,
    ),
    "email": EntityKind(
        {"": f"{_MAILBOX}@{_DOMAIN}"},
        _generate_email,
        F.lower,
        _match_case_per_char,
    ),
    "iban": EntityKind(
        {
            "": r"[A-Z]{2}\d\d ?[A-Z\d]{4} ?\d{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{1,4}+){1,6}"
        },
        _generate_iban,
        _strip_formatting,
        _match_formatting,
    ),
    "card": EntityKind(
        {"": r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{16}|[3-6]\d{12,18}"},
        _generate_card_number,
        _strip_formatting,
        _match_formatting,
    ),
    "ssn": EntityKind({"": r"\d{3}-\d\d-\d{4}"}, _scramble_identity),
    "ipv4": EntityKind(
        {"": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"}, _generate_ipv4
    ),
    "ipv6": EntityKind(
        {
            "": r"(?=[a-fA-F:]{0,38}+\d)"
            rf"(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})"
        },
        _scramble_identity,
        F.lower,
        _match_case_per_char,
    ),
    "mac": EntityKind(
        {"": f"{_HEX_PAIR}(?:(?::{_HEX_PAIR}){{5}}|(?:-{_HEX_PAIR}){{5}})"},
        _scramble_identity,
        lambda surface: _strip_formatting(F.upper(surface)),
        _match_formatting_and_case,
    ),
    "phone": EntityKind(
        {
            r"(?:\+?1[ .-]?)?": r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+(?:[17]|\d{2,3}(?=[ .-])|\d\d)[ .-]?": r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}",
            "": r"0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,5}",
        },
        _generate_number,
        _strip_formatting,
        _match_formatting,
    ),
    "address": EntityKind({"": _ADDRESS}, _generate_address),
    "name": EntityKind(
        {pii_names.TITLE: pii_names.NAME_AFTER_TITLE, "": pii_names.FULL_NAME},
        _generate_name,
        pii_names.name_identity,
        pii_names.written_name,
    ),
}
