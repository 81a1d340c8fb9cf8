"""Generate surrogate values for entities from a secret key, and format them to match the original text."""

import functools
import hmac
import string
import unicodedata
from random import Random
from typing import NamedTuple

from starloom.llm.entities import (
    FEMALE,
    MALE,
    NAME_KINDS,
    SURNAME,
    UNGENDERED,
    iban_remainder,
    luhn_remainder,
)

# After this many collisions, assume the format is running out of values and allow a longer surrogate.
ATTEMPTS_PER_LENGTH = 6


class _Script(NamedTuple):
    consonants: str
    vowels: str
    endings: dict[str, list[str]]


# Letters used to generate names in each script, and endings for female, male and gender-neutral names and surnames.
_SCRIPTS = {
    "LATIN": _Script(
        "bdfgklmnprstv",
        "aeiou",
        {
            FEMALE: ["a", "ina", "ette"],
            MALE: ["o", "us", "bert"],
            UNGENDERED: ["el", "in", "y"],
            SURNAME: ["son", "ley", "man"],
        },
    ),
    "CYRILLIC": _Script(
        "бвгдклмнпрст",
        "аеиоу",
        {
            FEMALE: ["а", "ия"],
            MALE: ["ий", "ан"],
            UNGENDERED: ["и", "ель"],
            SURNAME: ["ов", "ин"],
        },
    ),
    "GREEK": _Script(
        "βγδκλμνπρτ",
        "αειο",
        {
            FEMALE: ["α", "η"],
            MALE: ["ος", "ης"],
            UNGENDERED: ["ι", "ελ"],
            SURNAME: ["ιδης", "ακος"],
        },
    ),
}


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Return an entity's surrogate in canonical form. Each ``attempt`` derives a new candidate from the key."""
    rng = _make_keyed_rng(key, kind, value, str(attempt))
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, value, extra_length)
    if kind == "email":
        local, _, domain = value.rpartition("@")
        # Addresses with the same domain share a surrogate domain under the reserved example.org.
        host = _randomize_characters(
            _make_keyed_rng(key, "domain", domain), domain.partition(".")[0]
        )
        return f"{_randomize_characters(rng, local + '0' * extra_length)}@{host}.example.org"
    if kind == "ipv4":
        return _generate_ip_address(rng, value, extra_length)
    if kind in ("ipv6", "secret"):
        return _generate_code(rng, value + "0" * extra_length)
    if kind == "iban":
        account = _randomize_characters(rng, value[4:] + "0" * extra_length)
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        )
    rest = _randomize_characters(rng, value[1:] + "0" * extra_length)
    if kind == "card":
        body = value[0] + rest[:-1]
        return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
    # No social security number starts with 9, and the leading 0 or 1 of a phone number is a dialling prefix.
    return (
        "9"
        if kind == "ssn"
        else value[0] if value[0] in "01" else rng.choice("23456789")
    ) + rest


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format a surrogate with the capitalization, separators and digit script of the mention it replaces."""
    if kind in ("secret", "ipv4"):
        return surrogate
    if kind in (*NAME_KINDS, "email", "ipv6"):
        return (
            surrogate.upper()
            if mention.isupper()
            else surrogate.capitalize() if mention[0].isupper() else surrogate
        )
    surrogate_chars, parts = iter(surrogate), []
    for character in mention:
        replacement = next(surrogate_chars) if character.isalnum() else character
        parts.append(
            chr(ord(character) - int(character) + int(replacement))
            if character.isdecimal()
            else replacement
        )
    return "".join([*parts, *surrogate_chars])


def _make_keyed_rng(key: bytes, *parts: str) -> Random:
    return Random(hmac.digest(key, "\0".join(parts).encode(), "sha256"))


def _generate_name(rng: Random, kind: str, value: str, extra_length: int) -> str:
    script = _SCRIPTS.get(_get_script(value[0]))
    if not script:
        return _randomize_characters(rng, value + value[-1] * extra_length)
    num_syllables = max(1, len(value) // 2 - 1) + extra_length
    stem = "".join(
        rng.choice(script.consonants) + rng.choice(script.vowels)
        for _ in range(num_syllables)
    )
    ending = rng.choice(script.endings[kind])
    linking_consonant = (
        rng.choice(script.consonants) if ending[0] not in script.consonants else ""
    )
    feminine_suffix = (
        "а" if kind == SURNAME and value.endswith(("ва", "на", "ая")) else ""
    )
    return stem + linking_consonant + ending + feminine_suffix


def _generate_ip_address(rng: Random, value: str, fallback_level: int) -> str:
    """Generate octets of the same widths, falling back on collisions to any octets, then an IPv6 documentation address."""
    if fallback_level > 2:
        return "2001:db8::" + _generate_code(rng, "ffff:ffff:ffff")
    choices = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
    return ".".join(
        str(rng.choice(range(256) if fallback_level else choices[len(octet)]))
        for octet in value.split(".")
    )


def _generate_code(rng: Random, value: str) -> str:
    """Randomize a value, preserving its alphabet if it is decimal or hexadecimal."""
    for digits in ("0123456789", "0123456789abcdef", "0123456789ABCDEF"):
        if set(value) <= {*digits, ":", "-"}:
            return "".join(
                rng.choice(digits) if character in digits else character
                for character in value
            )
    return _randomize_characters(rng, value)


def _randomize_characters(rng: Random, value: str) -> str:
    return "".join(rng.choice(_get_character_class(character)) for character in value)


def _get_character_class(character: str) -> str:
    """Return characters of the same script and category as a letter or digit. Return anything else unchanged."""
    for alphabet in (
        string.digits,
        "aeiou",
        "bcdfghjklmnpqrstvwxyz",
        string.ascii_uppercase,
    ):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    nearby = map(chr, range(max(ord(character) - 32, 128), ord(character) + 32))
    return "".join(
        filter(functools.partial(_is_same_character_class, character), nearby)
    )


def _is_same_character_class(one: str, other: str) -> bool:
    return unicodedata.category(one) == unicodedata.category(other) and _get_script(
        one
    ) == _get_script(other)


def _get_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]
