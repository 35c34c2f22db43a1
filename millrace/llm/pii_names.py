"""Detect personal names and generate surrogate names of the same gender and script."""

import hmac
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Script(NamedTuple):
    """A writing system's letters, synthetic name suffixes and common given names."""

    consonants: str
    vowels: str
    endings: dict[str, str]
    given_names: dict[str, str]


# Common given names that are not also ordinary words.
SCRIPTS = {
    "Latin": Script(
        "bdfgklmnprstv",
        "aeiou",
        {"female": "na", "male": "do", "given": "ri", "surname": "ner"},
        {
            "female": "Alice Amanda Amy Ana Angela Anna Barbara Camille Carmen Carol Catherine "
            "Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane "
            "Jennifer Jessica Julia Julie Karen Laura Linda Lisa Lucía Margaret Maria María Marie "
            "Marta Mary Michelle Monika Nancy Olivia Patricia Petra Priya Sabine Sandra Sarah "
            "Sofia Sophie Susan",
            "male": "Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Brian Carlos Charles "
            "Christopher Daniel David Diego Edward Francisco François George Hans Jacques James "
            "Javier John Jorge José Joseph Juan Jürgen Kevin Klaus Louis Luis Manuel Matthew "
            "Michael Michel Miguel Mohammed Nicolas Pablo Paul Pedro Peter Philippe Pierre Richard "
            "Robert Stefan Steven Thomas William Wolfgang",
        },
    ),
    "Cyrillic": Script(
        "бвгдзклмнпрст",
        "аеиоу",
        {"female": "ла", "male": "мир", "given": "ля", "surname": "нов"},
        {
            "female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            "male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
        },
    ),
    "Greek": Script(
        "βγδθκλμνπρτ",
        "αειο",
        {"female": "νη", "male": "ρος", "given": "λι", "surname": "δου"},
        {
            "female": "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
            "male": "Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος",
        },
    ),
}
# Title patterns, keyed by the role they imply for the following given name.
_TITLES = {
    "female": r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme\.?|Señora|Sra\.|[Гг]оспожа|[Κκ]υρία",
    "male": r"Mr\.?|Herrn?|Monsieur|Señor|Sr\.|[Гг]осподин|[Κκ]ύριος",
    "given": r"Dr\.|Prof\.",
}
_GIVEN_NAME_POOLS = [
    (gender, names.split())
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
]
_GENDER_BY_NAME = {
    name.lower(): gender for gender, names in _GIVEN_NAME_POOLS for name in names
}

WORD = r"(?:Ma?c|O')?\p{Lu}\p{Ll}++"
_NAME = rf"{WORD}(?:-{WORD})?"
_GIVEN_NAME = "|".join(
    re.escape(name) for _, names in _GIVEN_NAME_POOLS for name in names
)
# Initials and particles are not identifying enough to replace, but a name can continue after them.
_INITIALS_AND_PARTICLES = (
    r"(?:\p{Lu}\. ){0,2}(?:v[ao]n (?:de[nr]? )?|de (?:la )?|del |d[ai] )?"
)
_TRAILING_NAMES = rf"{_NAME}(?: {_INITIALS_AND_PARTICLES}{_NAME})?"
# The lookaheads reject most words early, before trying every title and given name.
TITLE = rf"(?=\p{{L}}{{2,8}}+\.? [\p{{Lu}}vd])(?:(?:{'|'.join(_TITLES.values())}) ){{1,3}}{_INITIALS_AND_PARTICLES}"
FULL_NAME = rf"(?=\p{{Lu}}\p{{Ll}}++[ -][\p{{Lu}}vd])(?:(?:{_GIVEN_NAME})[ -]){{1,3}}{_INITIALS_AND_PARTICLES}{_TRAILING_NAMES}"
NAME_AFTER_TITLE = f"{FULL_NAME}|{_TRAILING_NAMES}"

_FEMININE_SURNAME = "(?<=ов|ев|ин)а$"


def split_name_parts(name: Column, title: Column) -> Column:
    """Split a name into structs of ``surface`` (a word and its trailing text) and ``role``."""
    title_role = F.coalesce(
        *(
            F.when(title.rlike(f"^(?:{pattern}) "), role)
            for role, pattern in _TITLES.items()
        )
    )
    first_word = F.lower(_extract_first_word(name))
    gender = F.coalesce(_lookup_value(_GENDER_BY_NAME, first_word), title_role)
    n_given = F.regexp_count(F.regexp_extract(name, "^.* ", 0), F.lit(WORD))

    def build_part(surface: Column, index: Column) -> Column:
        role = F.when(index < n_given, gender).when(
            (n_given > 0) | (title != ""), "surname"
        )
        return F.struct(surface.alias("surface"), role.alias("role"))

    return F.transform(F.split(name, f"(?<=[ -])(?={WORD})"), build_part)


def name_identity(surface: Column) -> Column:
    """Normalize a name to lowercase, mapping feminine Russian surnames to the masculine form."""
    word = F.lower(_extract_first_word(surface))
    masculine_form = F.regexp_replace(word, _FEMININE_SURNAME, "")
    return F.when(word.isin(list(_GENDER_BY_NAME)), word).otherwise(masculine_form)


def swap_given_name(identity: Column, secret_key: str) -> Column:
    """Map a common given name to another of the same gender and script, or null if unlisted.

    The key defines a cyclic permutation of each pool, so the mapping is one-to-one and no name
    maps to itself.
    """
    replacements = {}
    for _, names in _GIVEN_NAME_POOLS:
        lowercase_names = [name.lower() for name in names]
        shuffled = sorted(
            lowercase_names,
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        replacements |= zip(shuffled, shuffled[1:] + shuffled[:1])
    return _lookup_value(replacements, identity)


def generate_synthetic_name(
    identity: Column,
    role: Column,
    pick_char: Callable[[str, Column], Column],
    n_syllables: int,
) -> Column:
    """Generate a pronounceable name in the same script, with a suffix matching its role."""

    def generate_for_script(script: Script) -> Column:
        alphabets = [script.consonants, script.vowels] * n_syllables
        letters = [
            pick_char(alphabet, F.lit(index))
            for index, alphabet in enumerate(alphabets)
        ]
        return F.concat(
            *letters, _lookup_value(script.endings, F.coalesce(role, F.lit("surname")))
        )

    non_latin_cases = (
        F.when(identity.rlike(rf"\p{{Is{name}}}"), generate_for_script(script))
        for name, script in SCRIPTS.items()
        if name != "Latin"
    )
    return F.coalesce(*non_latin_cases, generate_for_script(SCRIPTS["Latin"]))


def written_name(surface: Column, surrogate: Column) -> Column:
    """Capitalize a surrogate name and append the original mention's gender suffix and separator."""
    word = _extract_first_word(surface)
    suffix = F.when(
        word.rlike(_FEMININE_SURNAME) & surrogate.endswith("ов"), "а"
    ).otherwise("")
    return F.concat(F.initcap(surrogate), suffix, F.substr(surface, F.length(word) + 1))


def _extract_first_word(text: Column) -> Column:
    return F.regexp_extract(text, "^[^ -]+", 0)


def _lookup_value(mapping: dict[str, str], key: Column) -> Column:
    pairs = ",".join(f"{name}:{value}" for name, value in mapping.items())
    return F.try_element_at(F.str_to_map(F.lit(pairs)), key)
