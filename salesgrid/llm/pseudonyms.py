"""Pseudonyms for personal data that keep its format.

E-mail and IPv4 addresses, phone, card, bank account (IBAN) and social security numbers and calendar dates
are found by pattern, checked (check digits, octets, real dates) and replaced by a keyed permutation within
their own format: a number of 16 digits becomes another of 16 digits, a date another date, a valid check
digit stays valid. The same value becomes the same pseudonym in every document, so records stay
linked, and without the key it can't be traced back.

The permutation is a Feistel network over the integers below a format's size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.workers import ship_package

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# Characters that may stand for each other: first code point and count of each run. The last two are Chinese
# characters and Korean syllables; see ``alphabet`` for other scripts.
ALPHABETS = [range(first, first + count) for first, count in (
    (ord("0"), 10), (ord("a"), 26), (ord("A"), 26), (0xC0, 23), (0xD8, 31), (0xF8, 136), (0x4E00, 20992), (0xAC00, 11172))]

# Characters of a bank account number (IBAN) by country.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

# A candidate is neither part of a longer word nor of a longer number.
_PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "iban": r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "date": r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![\w-])",
    "ipv4": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
}


def _phone_pattern() -> str:
    """Phone numbers: the usual national groupings first, as they show where a number ends, then 7 to 15 digits
    in any grouping after a + or a leading 0. These go on over blanks, but not into another candidate."""
    blank = r" \u00a0\u202f"
    gap, wide = rf"[{blank}.-]", rf"[{blank}./\u2013-]"
    lead = rf"(?<!\w)(?<!\d\.)(?<!\w-)(?<!\d/)\(?(?:00(?=[1-9])|(?=0[1-9]))(?!0\d[./-][0-3]?\d[./-][12]\d{{3}}(?!\d))"
    others = "|".join(_PATTERNS[kind] for kind in ("date", "ipv4", "ssn", "card"))
    new_number = rf"{others}|\(?0[1-9](?:{wide}{{0,3}}\d){{5}}"
    return "|".join([
        rf"(?<!\w)(?<!\d\.)(?<!\w-)(?:(?:\+|00)33{gap}?(?:\(0\){gap}?)?|0)[1-9](?:(?:{gap}\d\d){{4}}|\d{{8}})(?!\w)",
        rf"(?<![\w.,-])0[{blank}]8\d\d(?:(?:{gap}\d\d){{3}}|(?:{gap}\d{{3}}){{2}})(?!\w)",
        rf"(?<![\w.-])(?:[6-9]\d\d(?:{gap}\d\d){{3}}|[89]\d{gap}\d{{3}}(?:{gap}\d\d){{2}})(?!\w)",
        r"(?<!\w)\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}(?!\w)",
        rf"(?:(?<!\w)\+(?=\d)|{lead})\d(?:[{blank}()./\u2013-]{{0,3}}\d){{6}}"
        rf"(?:(?:{wide}{{1,3}}(?!{new_number}))?\d){{0,8}}(?!\w|:\d)",
        r"(?<!\w)(?:\(\d{2,4}\)|(?<!\+)\d{3}|(?<=[ .-])\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}(?!\w)",
    ])


_PATTERNS["phone"] = _phone_pattern()
# All but e-mail addresses start a word with one of few characters, which is quick to rule out.
_NUMBERS = "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items() if kind != "email")
_NUMBERS = rf"(?=[A-Z\d+(])(?<!\w)(?:{_NUMBERS})"
_PRIVATE = re.compile(rf"(?P<email>{_PATTERNS['email']})|{_NUMBERS}")
_NUMERIC = re.compile(_NUMBERS)
# What else may start where a candidate of a kind was rejected.
_KINDS = list(_PATTERNS)
_NEXT = {kind: re.compile("|".join(f"(?P<{k}>{_PATTERNS[k]})" for k in _KINDS[i + 1:])) for i, kind in enumerate(_KINDS[:-1])}


def alphabet(c: str) -> Sequence[int]:
    """Code points that may stand for a letter or digit, its own among them; none for other signs."""
    for run in ALPHABETS:
        if ord(c) in run:
            return run
    if c.isdecimal():
        return range(ord(c) - int(c), ord(c) - int(c) + 10)
    return _letters(ord(c) >> 8, c.islower(), c.isupper()) if c.isalnum() else ()


@lru_cache(maxsize=None)
def _letters(block: int, lower: bool, upper: bool) -> tuple[int, ...]:
    """The letters of one case, or without case, in a block of 256 code points, without those of ``ALPHABETS``."""
    return tuple(i for i in range(block << 8, block + 1 << 8) if not any(i in run for run in ALPHABETS)
                 and (c := chr(i)).isalnum() and not c.isdecimal() and (c.islower(), c.isupper()) == (lower, upper))


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the check digit that payment cards use."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _iban_rest(text: str) -> int:
    """An account number's remainder modulo 97; 1 if its check digits are right."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def account_number(text: str) -> str | None:
    """The account number that a text of its characters and blanks starts with: as long as its country has them, or
    for other countries the longest that ends with a word, and with right check digits."""
    ends = [m.end() for m in re.finditer(r"\w", text)]
    length = _IBAN_LENGTHS.get(text[:2])
    words = [text[:end] for i, end in enumerate(ends, 1)
             if (i == length if length else i >= 12) and not text[end:end + 1].isalnum()]
    return next((word for word in reversed(words) if _iban_rest(word.replace(" ", "")) == 1), None)


class Pseudonyms:
    """Keyed permutations of texts within their format."""

    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()
        self.replace = lru_cache(maxsize=100_000)(self._replace)

    def permute(self, value: int, size: int, purpose: str,
                allowed: Callable[[int], bool] = lambda _: True) -> int:
        """A one-to-one mapping of the allowed integers below ``size`` onto themselves: Feistel rounds on two
        halves of the number, repeated until the result is in the range and allowed (cycle walking)."""
        half = isqrt(max(size - 1, 0)) + 1
        width = (half.bit_length() + 7) // 8
        while True:
            left, right = divmod(value, half)
            for i in range(ROUNDS):
                mixed = blake2b(right.to_bytes(width, "big"), key=self.key, person=f"{purpose}:{i}".encode()[:16],
                                digest_size=min(64, width + 8)).digest()
                left, right = right, (left + int.from_bytes(mixed, "big")) % half
            value = left * half + right
            if value < size and allowed(value):
                return value

    def _characters(self, text: str, purpose: str, allowed: Callable[[str], bool] = lambda _: True) -> str:
        """Permute the letters and digits of a text, each within its alphabet; other signs stay."""
        places = [(i, letters) for i, c in enumerate(text) if (letters := alphabet(c))]
        value, size = 0, 1
        for i, letters in places:
            value, size = value * len(letters) + letters.index(ord(text[i])), size * len(letters)

        def written(number: int) -> str:
            out = list(text)
            for i, letters in reversed(places):
                number, digit = divmod(number, len(letters))
                out[i] = chr(letters[digit])
            return "".join(out)

        return written(self.permute(value, size, purpose, lambda n: allowed(written(n)))) if places else text

    def _email(self, text: str) -> str:
        name, host = text.split("@")
        first, rest = host.split(".", 1)
        return f"{self._characters(f'{name}@{first}', 'email')}.{rest}"

    def _ipv4(self, text: str) -> str | None:
        octets = [int(x) for x in text.split(".")]
        if max(octets) > 255:
            return None
        return ".".join(map(str, self.permute(int.from_bytes(bytes(octets), "big"), 2**32, "ipv4").to_bytes(4, "big")))

    def _card(self, text: str) -> str:
        """Numbers with a right check digit keep one, others stay without."""
        digits = re.sub(r"\D", "", text)
        right = luhn_valid(digits)
        new = iter(self._characters(digits, "card", lambda d: luhn_valid(d) == right))
        return re.sub(r"\d", lambda _: next(new), text)

    def _ssn(self, text: str) -> str | None:
        def issued(number: str) -> bool:
            return number[:3] not in ("000", "666") and number[0] != "9" and "00" != number[4:6] and number[7:] != "0000"

        return self._characters(text, "ssn", issued) if issued(text) else None

    def _phone(self, text: str) -> str:
        """The country code stays, and so do the zeros that start a number; no others come to follow them."""
        code = re.match(r"(?:\+|\(?00)\d{1,3}(?:\D?\(0\)|(?=\D))|\+\d|\(?00?(?=[1-9])|", text)[0]
        zeros = text[len(code) - 1:len(code)] == "0"
        return code + self._characters(text[len(code):], "phone", lambda new: not zeros or new[0] != "0")

    def _iban(self, text: str) -> str:
        compact = text.replace(" ", "")
        account = self._characters(compact[4:], "iban")
        check = 98 - _iban_rest(f"{compact[:2]}00{account}")
        new = iter(f"{compact[:2]}{check:02d}{account}")
        return re.sub(r"\w", lambda _: next(new), text)

    def _date(self, text: str) -> str | None:
        """A real date between 1900 and 2099 becomes another, written alike. Day/month is read before
        month/day; a date that can only be month/day becomes one of the same kind."""
        mark = re.search(r"\D", text)[0]
        parts = text.split(mark)
        orders = ["ymd"] if len(parts[0]) == 4 else ["dmy", "mdy"] if mark == "/" else ["dmy"]

        def read(values: list[str], order: str) -> int | None:
            named = dict(zip(order, map(int, values)))
            try:
                day = date(named["y"], named["m"], named["d"]).toordinal()
            except ValueError:
                return None
            return day if FIRST_DAY <= day <= LAST_DAY else None

        def write(day: int, order: str) -> list[str]:
            d = date.fromordinal(FIRST_DAY + day)
            named = {"y": f"{d.year:04d}", "m": f"{d.month:02d}", "d": f"{d.day:02d}"}
            return [named[x] for x in order]

        for order in orders:
            day = read(parts, order)
            if day is not None:
                own = orders[:orders.index(order)]
                new = self.permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, order,
                                   lambda n: all(read(write(n, order), o) is None for o in own))
                return mark.join(write(new, order))
        return None

    def _replace(self, kind: str, text: str) -> str | None:
        return getattr(self, f"_{kind}")(text)

    def text(self, text: str) -> tuple[str, int]:
        """The text with all personal data replaced, and the number of values that changed."""
        pattern = _PRIVATE if "@" in text else _NUMERIC
        parts, done, count, match = [], 0, 0, pattern.search(text)
        while match:
            start, new = match.start(), None
            while match:
                kind, old = match.lastgroup, match[0]
                if kind == "iban":
                    old = account_number(old)
                new = old and self.replace(kind, old)
                if new is not None or kind not in _NEXT:
                    break
                match = _NEXT[kind].match(text, start)
            if new is None:
                match = pattern.search(text, start + 1)
            else:
                parts += [text[done:start], new]
                done = start + len(old)
                count += new != old
                match = pattern.search(text, done)
        return "".join([*parts, text[done:]]), count


def pseudonymise(docs: DataFrame, key: bytes, name: str = "n_replaced") -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` replaced and the number of replacements as column
    ``name`` (replaced if it exists). Null texts stay null with 0 replacements; other columns stay."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("text string, n_replaced int")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pseudonyms = Pseudonyms(key)
        for texts in batches:
            yield pd.DataFrame([(None, 0) if t is None else pseudonyms.text(t) for t in texts],
                               columns=["text", "n_replaced"])

    new = docs.withColumn(name, replaced("text"))
    return new.withColumn("text", F.col(name)["text"]).withColumn(name, F.col(name)["n_replaced"])
