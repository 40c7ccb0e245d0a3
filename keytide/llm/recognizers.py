"""PII recognizers: the regex pattern, validator and context words for each entity type."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII entity type."""

    kind: str
    pattern: str
    """Pattern for the ``regex`` module. Its leftmost, non-overlapping matches are the candidates."""
    trigger: str
    """Cheap RE2 prefilter that must match every text containing a valid match."""
    confirm: Callable[[str], bool]
    """Checksum or range validator. Invalid matches are dropped without retrying their substrings."""
    score: float
    """Base confidence of a validated match, before context adjustment."""
    supporting: str = ""
    """Space-separated context words that raise the score."""
    opposing: str = ""
    """Space-separated context words that lower the score."""


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Return whether an IBAN has a valid mod-97 checksum (ISO 7064)."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _is_iban(match: str) -> bool:
    iban = match.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod97(iban)


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv6(match: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(match)) >> 125 != 0
    except ValueError:
        return False


def _is_secret(match: str) -> bool:
    return not match.isalpha() and len(set(match)) >= 5


_PHONE_WORDS = "phone telephone tel mobile cell call fax téléphone telefon teléfono"
_REFERENCE_WORDS = "order invoice serial tracking isbn"

RECOGNIZERS = (
    Recognizer(
        "email",
        # Anchor at the start of a local part or the end of the previous match. This avoids
        # quadratic time on long words without changing the matches.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        confirm=bool,
        score=0.9,
        supporting="email mail contact write reply courriel correo",
        opposing="placeholder dummy",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=r"[0-9](\.[0-9]+){3}",
        confirm=_is_ipv4,
        score=0.75,
        supporting="ip address host server client login",
        opposing="version release build section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        trigger=r"[0-9]([ -]?[0-9]){15}",
        confirm=_is_card,
        score=0.8,
        supporting="card credit debit visa mastercard payment carte karte tarjeta",
        opposing=_REFERENCE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        confirm=_is_phone,
        score=0.75,
        supporting=_PHONE_WORDS,
        opposing=_REFERENCE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        trigger=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        confirm=_is_iban,
        score=0.9,
        supporting="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger=r"-[0-9]{2}-[0-9]{4}",
        confirm=_is_ssn,
        score=0.4,
        supporting="ssn social security taxpayer",
        opposing=_REFERENCE_WORDS,
    ),
    Recognizer(
        "local_number",
        r"(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
        trigger=r"[0-9]{3}[ .-][0-9]{4}",
        confirm=bool,
        score=0.4,
        supporting=_PHONE_WORDS,
        opposing=_REFERENCE_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        trigger=r":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]",
        confirm=_is_ipv6,
        score=0.7,
        supporting="ip address host server client login",
    ),
    Recognizer(
        "secret",
        r"\bAKIA[A-Z0-9]{16}\b"
        r"""|(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?\K[\w+/!$%&*-]{8,}+""",
        trigger=r"""AKIA|(?i:password|passwd|secret|token|api_?key)["']? ?[=:]""",
        confirm=lambda match: match.startswith("AKIA") or _is_secret(match),
        score=0.7,
        supporting="key access login credentials auth",
        opposing="placeholder dummy example",
    ),
)
