"""Detect personally identifiable information (PII) and secrets in text.

Each mention has a kind and a canonical value that does not depend on how the entity is formatted.
Given names and surnames are separate entities, so each can be tracked when it appears alone.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

FEMALE = "female_name"
MALE = "male_name"
UNGENDERED = "given_name"
SURNAME = "surname"
NAME_KINDS = (FEMALE, MALE, UNGENDERED, SURNAME)

# Common given names in Latin, Cyrillic and Greek script (excluding those that are also ordinary words), and titles.
GIVEN_NAMES = {
    FEMALE: """Alice Amelia Ana Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nancy
        Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula Анна Елена Ирина Мария Наталья Ольга Татьяна
        Ελένη Κατερίνα Μαρία Σοφία""".split(),
    MALE: """Ahmed Alexander Andreas Andrew Antonio Carlos Charles Christopher Daniel David François George Hans Jacques
        James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Michel Miguel Mohammed Nicolas Paul
        Peter Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang Александр Алексей Андрей Дмитрий Иван
        Михаил Сергей Γιάννης Γιώργος Δημήτρης Νίκος""".split(),
}
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Mme Madame Sra Señora".split(),
    MALE: "Mr Herr Monsieur Señor".split(),
    UNGENDERED: "Dr Prof Mx".split(),
}
# Name particles that may precede a surname.
PARTICLES = "al bin da de del della den der di du la le van von".split()

_GIVEN_NAME_GENDERS = {
    name: kind for kind, names in GIVEN_NAMES.items() for name in names
}
_TITLE_GENDERS = {title: kind for kind, titles in TITLES.items() for title in titles}
_WORD = r"[^\W\d_]{2,40}\b"
_NAME_CUE = "|".join([*_GIVEN_NAME_GENDERS, *_TITLE_GENDERS])
# An optionally hyphenated name. Up to two initials or a prefix (as in "O'Neil") may precede it but are not captured.
_CAPITAL = "[A-ZÀ-ÖØ-ÞΑ-ΩА-Я]"
_NAME = rf"(?:{_CAPITAL}\. ?){{0,2}}(?:[ODd]['’])?({_WORD}(?:-(?={_CAPITAL}){_WORD})?)"
_PARTICLE = rf"(?:{'|'.join(PARTICLES)})[ -]"
_FULL_NAME_PATTERN = re.compile(
    rf"\b({_NAME_CUE})(?=(-(?={_CAPITAL}){_WORD})?(\.?) (?:{_PARTICLE}){{0,2}}{_NAME}(?: {_NAME})?)"
)
_SECRET_CUE = "(?i:token|secret|password|passwd|api[_-]?key)"
_KEY_PREFIX = "AKIA|gh[pousr]_|sk-|xox[abp]-"
_KEY_BLOCK = "PRIVATE KEY-----"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEX_GROUP = "[0-9a-fA-F]{1,4}"
_IPV6 = f"(?:{_HEX_GROUP}:){{7}}{_HEX_GROUP}|(?:{_HEX_GROUP}:){{2,6}}(?::{_HEX_GROUP}){{1,5}}"

# Prefilter that Arrow can evaluate on a whole batch. A text that does not match contains no mentions.
ANY_CUE = rf"[\p{{Nd}}@]|::|{_SECRET_CUE}|{_KEY_PREFIX}|{_KEY_BLOCK}|Bearer |eyJ|(?:{_NAME_CUE})[. -]"


class Mention(NamedTuple):
    """An occurrence of the entity (``kind``, ``value``) at the character span ``[start, stop)``."""

    start: int
    stop: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 if it is valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _extract_digits(written: str) -> str:
    return "".join(
        str(int(character)) for character in written if character.isdecimal()
    )


def _normalize_card_number(written: str) -> str | None:
    """Return the digits if valid. 16-digit numbers skip the Luhn check, as a mistyped one still leaks most of the card."""
    digits = _extract_digits(written)
    return digits if len(digits) == 16 or luhn_remainder(digits) == 0 else None


def _normalize_iban(written: str) -> str | None:
    iban = written.replace(" ", "")
    return iban if iban_remainder(iban) == 1 else None


# (kind, pattern, normalizer) in order of precedence. Group 1 is the mention; the normalizer returns None if invalid.
_PATTERNS: list[tuple[str, re.Pattern, Callable[[str], str | None]]] = [
    (
        "secret",
        re.compile(
            rf"{_KEY_BLOCK}\s++([A-Za-z0-9+/=]{{16,}}+(?:\r?\n[A-Za-z0-9+/=]++(?![^\r\n]))*+)"
        ),
        str,
    ),
    ("secret", re.compile(r"://[\w.%+-]{0,64}+:([^\s/@]{1,128}+)@"), str),
    (
        "email",
        re.compile(
            r"(?<![\w.+-])([\w.+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})\b"
        ),
        str.lower,
    ),
    (
        "secret",
        re.compile(
            _SECRET_CUE
            + r"""["']? ?[=:] ?["']?((?<=["'])[^\s"']{8,}|(?=\w*\d)[\w+/=.-]{8,})"""
        ),
        str,
    ),
    (
        "secret",
        re.compile(rf"\b(?:{_KEY_PREFIX})([A-Za-z0-9]{{16,}}[A-Za-z0-9_-]*)"),
        str,
    ),
    (
        "secret",
        re.compile(r"eyJ(?<![\w-]eyJ)([\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)"),
        str,
    ),
    (
        "secret",
        re.compile(r"Bearer (?=[\w+/~-]*\d)([\w+/~-]{16,}+(?:\.[\w+/~-]++)*+)"),
        str,
    ),
    (
        "iban",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        _normalize_iban,
    ),
    ("ipv4", re.compile(rf"(?<![\w.])({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.\d)"), str),
    ("ipv6", re.compile(rf"(?<![\w:])({_IPV6})\b"), str.lower),
    (
        "card",
        re.compile(
            r"\b(?<!\d\.)(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b"
        ),
        _normalize_card_number,
    ),
    ("ssn", re.compile(r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?![\w-])"), _extract_digits),
    (
        "phone",
        re.compile(r"(?:\((?=\d{3}\))|\b)(\d{3}(?:\) ?|[-. ])\d{3}[-. ]\d{4})\b"),
        _extract_digits,
    ),
    (
        "phone",
        re.compile(r"(?<!\w)\+(?:[17]|\d\d)[ .-]?\(?(\d(?:\)?[ .-]?\d){6,11})\b"),
        _extract_digits,
    ),
]


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping mentions in a text, sorted by position."""
    covered_mask, mentions = bytearray(len(text)), []
    for mention in (*_find_pattern_mentions(text), *_find_name_mentions(text)):
        if covered_mask.find(1, mention.start, mention.stop) < 0:
            covered_mask[mention.start : mention.stop] = b"\1" * (
                mention.stop - mention.start
            )
            mentions.append(mention)
    return sorted(mentions)


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern, normalize in _PATTERNS:
        for match in pattern.finditer(text):
            if (value := normalize(match[1])) and any(map(str.isalnum, value)):
                yield Mention(*match.span(1), kind, value)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield every occurrence of names identified by a title, or by a known given name followed by a surname."""
    kind_by_name = {}
    for cue, hyphenated_suffix, dot, first, second in _FULL_NAME_PATTERN.findall(text):
        if (
            not first[0].isupper()
            or first in (cue, *_TITLE_GENDERS)
            or (dot and cue in _GIVEN_NAME_GENDERS)
        ):
            continue
        given_names = [cue + hyphenated_suffix] if cue in _GIVEN_NAME_GENDERS else []
        names = [
            name
            for name in (*given_names, first, second)
            if name[:1].isupper() and name not in _TITLE_GENDERS
        ]
        gender = (
            _GIVEN_NAME_GENDERS.get(names[0].partition("-")[0]) or _TITLE_GENDERS[cue]
        )
        for name in names:
            for part in name.split("-"):
                kind_by_name.setdefault(
                    part.lower(),
                    _GIVEN_NAME_GENDERS.get(
                        part, SURNAME if name == names[-1] else gender
                    ),
                )
    for match in re.finditer(rf"\b{_WORD}", text) if kind_by_name else ():
        if match[0][0].isupper() and match[0].lower() in kind_by_name:
            yield Mention(
                *match.span(), kind_by_name[match[0].lower()], match[0].lower()
            )
