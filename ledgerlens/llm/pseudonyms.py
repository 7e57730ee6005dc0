"""Format-preserving pseudonyms for personal data and credentials in free text.

Every value found is replaced by a keyed permutation of itself inside its own
format: digits stay digits, letters stay letters, punctuation stays in place, card
numbers keep a valid check digit, bank account numbers a valid mod-97 remainder and
dates stay calendar dates. The permutation is a Feistel network, so one value always
gets one pseudonym (links between documents survive) and two values never share one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def permute_number(value: int, size_left: int, size_right: int, tweak: bytes, key: bytes) -> int:
    """A keyed bijection on ``range(size_left * size_right)`` by alternating modular Feistel rounds."""
    left, right = divmod(value, size_right)
    for i in range(ROUNDS):
        source = right if i % 2 == 0 else left
        digest = hashlib.blake2b(b"%d:%d:" % (i, source) + tweak, key=key, digest_size=16).digest()
        add = int.from_bytes(digest, "little")
        if i % 2 == 0:
            left = (left + add) % size_left
        else:
            right = (right + add) % size_right
    return left * size_right + right


#: Symbols permuted at once: half of them, of up to 36 kinds, fit into a round's 128 bits.
WIDEST = 48


def permute_symbols(text: str, alphabet: str, tweak: bytes, key: bytes) -> str:
    """A keyed bijection on strings of the same length over ``alphabet``.

    Long strings are permuted piece by piece; each piece depends on all text before it.
    """
    if len(text) > WIDEST:
        out, before = [], b""
        for at in range(0, len(text), WIDEST):
            piece = text[at : at + WIDEST]
            out.append(permute_symbols(piece, alphabet, tweak + before, key))
            before = hashlib.blake2b(before + piece.encode(), key=key, digest_size=16).digest()
        return "".join(out)
    base, n, value = len(alphabet), len(text), 0
    for c in text:
        value = value * base + alphabet.index(c)
    value = permute_number(value, base ** (n // 2), base ** (n - n // 2), tweak + b":%d" % n, key)
    out = []
    for _ in range(n):
        value, digit = divmod(value, base)
        out.append(alphabet[digit])
    return "".join(reversed(out))


DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Digits alone count as a form of their own.
HEXADECIMAL = (DIGITS, DIGITS + LOWER[:6], DIGITS + UPPER[:6])


def permute_by_class(text: str, tweak: bytes, key: bytes) -> str:
    """Permute the digits, small and capital letters of ``text`` among themselves; the rest stays."""
    for name, alphabet in ((b"d", DIGITS), (b"l", LOWER), (b"u", UPPER)):
        found = "".join(c for c in text if c in alphabet)
        if found:
            new = iter(permute_symbols(found, alphabet, tweak + name, key))
            text = "".join(next(new) if c in alphabet else c for c in text)
    return text


def luhn_digit(body: str) -> str:
    total = 0
    for i, c in enumerate(reversed(body)):
        d = int(c) * (2 if i % 2 == 0 else 1)
        total += d - 9 if d > 9 else d
    return str(-total % 10)


def _digits_into(template: str, digits: str) -> str:
    new = iter(digits)
    return "".join(next(new) if c in DIGITS else c for c in template)


def card(value: str, key: bytes) -> str:
    """Payment card numbers: 13 to 19 digits from 2 to 6 on, with a valid check digit.

    Other long numbers, such as times in milliseconds and book numbers, stay as they are.
    """
    digits = "".join(c for c in value if c in DIGITS)
    if digits[0] not in "23456" or luhn_digit(digits[:-1]) != digits[-1]:
        return value
    while True:  # walk the cycle until the result is a card number too
        body = permute_symbols(digits[:-1], DIGITS, b"card", key)
        digits = body + luhn_digit(body)
        if body[0] in "23456":
            return _digits_into(value, digits)


def _mod97(country: str, check: str, body: str) -> int:
    return int("".join(str(int(c, 36)) for c in body + country + check)) % 97


def account(value: str, key: bytes) -> str:
    """International bank account numbers with a valid remainder; other strings stay as they are."""
    plain = value.replace(" ", "")
    country, check, body = plain[:2], plain[2:4], plain[4:]
    if _mod97(country, check, body) != 1:
        return value
    body = permute_by_class(body, b"account" + country.encode(), key)
    new = iter(f"{country}{98 - _mod97(country, '00', body):02d}{body}")
    return "".join(c if c == " " else next(new) for c in value)


def whole_account(found: str) -> str:
    """The longest beginning of ``found`` that is a valid account number, or nothing.

    Capital words and numbers that follow an account number look like a part of it.
    """
    for end in range(len(found), 14, -1):
        if found[end - 1] != " " and not found[end : end + 1].isalnum():
            plain = found[:end].replace(" ", "")
            if 15 <= len(plain) <= 34 and _mod97(plain[:2], plain[2:4], plain[4:]) == 1:
                return found[:end]
    return ""


def address(value: str, key: bytes) -> str:
    """IPv4 addresses; four numbers that are no address stay as they are."""
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return value
    n = permute_number(int.from_bytes(bytes(parts), "big"), 1 << 16, 1 << 16, b"ip", key)
    return ".".join(map(str, n.to_bytes(4, "big")))


def long_address(value: str, key: bytes) -> str:
    """IPv6 addresses, linked across their notations; other strings stay as they are."""
    try:
        n = int(ipaddress.IPv6Address(value))
    except ValueError:
        return value
    low = permute_number(n % (1 << 125), 1 << 62, 1 << 63, b"ip6", key)  # the leading bits tell the kind of address
    new = str(ipaddress.IPv6Address(n >> 125 << 125 | low))
    return new.upper() if value.isupper() else new


#: Month names by language, as they are written inside a sentence.
MONTHS = tuple(
    tuple(names.split())
    for names in (
        "January February March April May June July August September October November December",
        "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec",
        "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
        "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
        "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    )
)
_MONTH = "|".join(sorted({m for names in MONTHS for m in names} | {"Sept"}, key=len, reverse=True))
_DATE_PART = re.compile(r"\d+(?:st|nd|rd|th|er)?|[^\W\d_]+", re.I)


def _month(word: str) -> tuple[tuple[str, ...], int] | None:
    """The list of names a month's name is from, and its number."""
    word = "Sep" if word.lower() == "sept" else word
    for same in (str, str.lower):
        for names in MONTHS:
            for i, name in enumerate(names):
                if same(name) == same(word):
                    return names, i + 1
    return None


def _other_day(day: dt.date, key: bytes) -> dt.date | None:
    """Another day from 1900 to 2099. Days after the 12th stay after it, so that a date whose
    day and month cannot be mixed up gets the same pseudonym in every notation."""
    size = LAST_DAY - FIRST_DAY + 1
    at = day.toordinal() - FIRST_DAY
    if not 0 <= at < size:
        return None
    while True:
        at = permute_number(at, 271, 271, b"date", key)
        if at < size and ((new := dt.date.fromordinal(at + FIRST_DAY)).day > 12) == (day.day > 12):
            return new


def date(value: str, key: bytes) -> str:
    """Calendar dates from 1900 to 2099 in numbers or with a month's name; impossible dates stay as they are.

    Of two leading numbers that could both be the month, the second is taken for it.
    """
    parts = list(_DATE_PART.finditer(value))
    named = [(i, m) for i, p in enumerate(parts) if (m := _month(p[0]))]
    numbers = [i for i, p in enumerate(parts) if p[0][0] in DIGITS]
    read = [int(re.match(r"\d+", parts[i][0])[0]) for i in numbers]
    if named:
        day_at, year_at, month_at = numbers[0], numbers[1], named[0][0]
        day, year, month = read[0], read[1], named[0][1][1]
    elif len(parts[0][0]) == 4:
        (year_at, month_at, day_at), (year, month, day) = numbers, read
    elif read[1] > 12:
        (month_at, day_at, year_at), (month, day, year) = numbers, read
    else:
        (day_at, month_at, year_at), (day, month, year) = numbers, read
    try:
        new = _other_day(dt.date(year, month, day), key)
    except ValueError:
        return value
    if new is None:
        return value
    wide = named and parts[day_at][0][0] == "0" or not named and all(len(parts[i][0]) > 1 for i in numbers)
    number = "02d" if wide else "d"
    ending = parts[day_at][0].lstrip(DIGITS)
    if ending.lower() == "er":
        ending = ending if new.day == 1 else ""
    elif ending:
        ending = "th" if new.day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(new.day % 10, "th")
    month_text = f"{new.month:{number}}"
    if named:
        word = parts[month_at][0]
        month_text = named[0][1][0][new.month - 1]
        month_text = month_text.upper() if word.isupper() else month_text.capitalize() if word[0].isupper() else month_text.lower()
    changed = {day_at: f"{new.day:{number}}{ending}", month_at: month_text, year_at: f"{new.year:04d}"}
    out, at = [], 0
    for i, p in enumerate(parts):
        out += [value[at : p.start()], changed.get(i, p[0])]
        at = p.end()
    return "".join([*out, value[at:]])


def phone(value: str, key: bytes) -> str:
    """Telephone numbers: the country code or leading zero stays, the other digits are permuted."""
    head = re.match(r"\+\d{1,3}(?=\D)|0", value)
    cut = head.end() if head else 0
    digits = "".join(c for c in value[cut:] if c in DIGITS)
    return value[:cut] + _digits_into(value[cut:], permute_symbols(digits, DIGITS, b"phone", key))


def email(value: str, key: bytes) -> str:
    """The part before the @ is permuted; the same mailbox in other letter case stays linked."""
    local, _, domain = value.partition("@")
    new = permute_by_class(local.lower(), b"mail" + domain.lower().encode(), key)
    return (new.upper() if local.isupper() else new) + "@" + domain


def _alphabet(value: str) -> str | None:
    return next((a for a in HEXADECIMAL if not value.strip(a)), None)


def secret(value: str, key: bytes) -> str:
    """Credentials: numbers map to numbers, hexadecimal ones to hexadecimal ones, others to others."""
    alphabet = _alphabet(value)
    while True:  # walk the cycle until the result has the same form
        value = permute_symbols(value, alphabet, b"secret", key) if alphabet else permute_by_class(value, b"secret", key)
        if _alphabet(value) == alphabet:
            return value


#: Names of credentials, then a separator and the value, in quotes or up to the next space. A
#: bare word after "secret: " or "key: " may be prose and must hold a digit.
_CREDENTIAL = re.compile(
    r"""(?:(?P<pass>passw(?:or)?d|passphrase|passwort|pwd)|secret|token|(?:api|access|private|auth|account|signing|encryption|secret)[ _-]?key)\w*"""
    r"""["']?\s{0,3}(?:=>|:=|[:=])\s{0,3}(?:"(?P<a>[^"\n]{4,})"|'(?P<b>[^'\n]{4,})'|(?P<c>(?(pass)|(?:(?<==)|(?=[^\s"']*\d)))[^\s"']{6,}))""",
    re.I,
)
_CREDENTIAL_NAMES = ("passw", "passphrase", "pwd", "secret", "token", "key")

#: Credentials that show what they are by how they begin; the part after that is replaced.
_TOKEN = re.compile(
    r"(?<![A-Za-z0-9])(?:gh[oprsu]_|github_pat_|glpat-|sk-|sk_live_|xox[abprs]-|AIza|[Bb]earer )(?P<a>[A-Za-z0-9_.~+/-]{16,}=*)"
    r"|(?<![A-Za-z0-9])eyJ(?P<b>[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+)"
    r"|-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<c>[^-]+)-----END "
)
_TOKEN_STARTS = ("_", "-", "earer ", "AIza", "eyJ")

#: What marks a kind of value (a cheap test of the whole text), how it looks, and its permutation.
KINDS: tuple[tuple[str, re.Pattern, Callable[[str, bytes], str]], ...] = (
    ("@", re.compile(r"(?<![\w.+-])[A-Za-z0-9][\w.+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), email),
    ("token", _TOKEN, secret),
    ("AKIA", re.compile(r"(?<=AKIA)[0-9A-Z]{16}(?![0-9A-Za-z])"), secret),
    ("credential", _CREDENTIAL, secret),
    ("", re.compile(r"(?<![\w.])(?<!ersion )(?<!elease )(?<!uild )\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"), address),
    (":", re.compile(r"(?<![\w:.])[23Ff][0-9A-Fa-f]{3}:[0-9A-Fa-f:]{2,34}(?<!:)(?![\w:])"), long_address),
    (
        "",
        re.compile(
            r"(?<![\w-])(?:19|20)\d\d([-/.])\d\d?\1\d\d?(?:(?![\w-])|(?=[Tt_]\d\d))"
            r"|(?<![\w./-])\d\d?([-/.])\d\d?\2(?:19|20)\d\d(?:(?![\w-])|(?=[Tt_]\d\d))"
        ),
        date,
    ),
    (
        "month",
        re.compile(
            rf"(?<!\w)(?:\d\d?(?:st|nd|rd|th|er|\.)?(?: of| de|-)?[ -]?(?:{_MONTH})\.?,?(?: de| del)?[ -]?(?:19|20)\d\d"
            rf"|(?:{_MONTH})\.? \d\d?(?:st|nd|rd|th)?,? (?:19|20)\d\d)(?!\w)",
            re.I,
        ),
        date,
    ),
    ("", re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)"), account),
    ("", re.compile(r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)"), card),
    (
        "",
        re.compile(
            r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
            r"|\(0?\d{3}\) ?\d{3}-\d{4}|0[1-9]\d{1,3}[ /-]\d{3,4}[ -]?\d{3,4}|\d{3}([.-])\d{3}\1\d{4}|\d{3}-\d{2}-\d{4})(?!\w)"
        ),
        phone,
    ),
)
_HAS_DIGIT = re.compile(r"\d\D?\d")
_YEAR_BY_MONTH = re.compile(r"[^\W\d_]\.?,?[ -](?:19|20)\d\d(?!\d)|\d(?:st|nd|rd|th)?,? (?:19|20)\d\d(?!\d)", re.I)


def _marked(mark: str, text: str, digits: bool) -> bool:
    if mark == "credential":
        if "=" not in text and ":" not in text:
            return False
        low = text.lower()
        return any(name in low for name in _CREDENTIAL_NAMES)
    if mark == "token":
        return any(start in text for start in _TOKEN_STARTS)
    if mark == "month":
        return digits and _YEAR_BY_MONTH.search(text) is not None
    return mark in text if mark else digits


def _found(pattern: re.Pattern, change: Callable, text: str) -> Iterator[tuple[int, int]]:
    """Where values of a kind are; account numbers without the words that follow them."""
    at = 0
    while m := pattern.search(text, at):
        if change is account:
            size = len(whole_account(m[0]))
            at = m.start() + (size or 1)
            if size:
                yield m.start(), at
        else:
            at = m.end()
            yield m.span(next((g for g in "abc" if m[g] is not None), 0) if pattern in (_CREDENTIAL, _TOKEN) else 0)


def pseudonymize_text(text: str, key: bytes) -> str:
    """Replace every personal value in one text. A value is replaced once, by the first kind it fits."""
    spans: list[tuple[int, int, str]] = []
    digits = _HAS_DIGIT.search(text) is not None
    for mark, pattern, change in KINDS:
        if not _marked(mark, text, digits):
            continue
        for start, end in _found(pattern, change, text):
            if all(end <= a or b <= start for a, b, _ in spans):
                spans.append((start, end, change(text[start:end], key)))
    if not spans:
        return text
    out, at = [], 0
    for a, b, new in sorted(spans):
        out += [text[at:a], new]
        at = b
    return "".join([*out, text[at:]])


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the column ``text`` replaced; all other columns and rows stay.

    Null texts stay null and empty ones empty; repeated rows get equal results.
    """
    secret_key = hashlib.sha256(key.encode()).digest()

    @F.pandas_udf("string")
    def change(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: t if t is None else pseudonymize_text(t, secret_key))

    return docs.withColumn(text, change(F.col(f"`{text}`")))
