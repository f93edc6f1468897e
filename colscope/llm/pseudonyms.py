"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Every value that passes the checks of its kind is replaced by another value of
the same format, found by a keyed Feistel permutation of all such values. Equal
values get equal pseudonyms in every document, different values different ones,
and whoever holds the key can undo it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8


def permute(value: int, size: int, key: bytes, kind: str, backwards: bool = False) -> int:
    """The place of ``value`` in a keyed permutation of 0 to ``size - 1``."""
    if size < 2:
        return value
    half = math.isqrt(size - 1) + 1
    rounds = range(ROUNDS)[::-1] if backwards else range(ROUNDS)
    while True:
        left, right = divmod(value, half)
        for i in rounds:
            source = left if backwards else right
            width = half.bit_length() // 8 + 9
            mark = f"{kind}/{size}/{i}/{source}".encode()
            mixed = int.from_bytes(hashlib.shake_128(key + mark).digest(width)) % half
            if backwards:
                left, right = (right - mixed) % half, left
            else:
                left, right = right, (left + mixed) % half
        value = left * half + right
        if value < size:  # otherwise go on until the walk is back in range
            return value


def _luhn(digits: str) -> int:
    """The check digit that completes ``digits``."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d)
                for i, d in enumerate(reversed(digits)))
    return -total % 10


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(new), text)


def _digits(text: str, key: bytes, kind: str, keep: int = 0, check: bool = False) -> str:
    old = re.sub(r"[^0-9]", "", text)
    body = old[keep:-1] if check else old[keep:]
    new = old[:keep] + str(permute(int(body), 10 ** len(body), key, kind)).zfill(len(body))
    return _refill(text, new + str(_luhn(new)) if check else new)


def _letters(text: str, key: bytes, kind: str) -> str:
    """Letters and digits permuted together, each staying of its sort."""
    sorts = {**dict.fromkeys("0123456789", ("0", 10)), **{chr(c): ("a", 26) for c in range(97, 123)},
             **{chr(c): ("A", 26) for c in range(65, 91)}}
    value, size = 0, 1
    for c in text:
        if c in sorts:
            value, size = value * sorts[c][1] + ord(c) - ord(sorts[c][0]), size * sorts[c][1]
    value, new = permute(value, size, key, kind), []
    for c in reversed(text):
        if c in sorts:
            value, place = divmod(value, sorts[c][1])
            c = chr(ord(sorts[c][0]) + place)
        new.append(c)
    return "".join(reversed(new))


_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73049  # 1900 to 2099


def _date(text: str, key: bytes) -> str | None:
    """A date of the same order and separators, or None if it is no date.

    Slashes mostly stand for month, day, year and other marks for day, month, year. A
    date that is only valid the other way round becomes another such date.
    """
    a, mark, b, c = re.fullmatch(r"(\d+)(\D)(\d+)\D(\d+)", text).groups()
    orders = ["ymd"] if len(a) == 4 else ["mdy", "dmy"] if mark == "/" else ["dmy", "mdy"]
    for order in orders:
        part = dict(zip(order, map(int, (a, b, c))))
        try:
            place = dt.date(part["y"], part["m"], part["d"]).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        while 0 <= place < _DAYS:
            place = permute(place, _DAYS, key, "date")
            new = dt.date.fromordinal(_FIRST_DAY + place)
            if order == orders[0] or new.day > 12:
                parts = {"y": f"{new.year:04}", "m": f"{new.month:02}", "d": f"{new.day:02}"}
                return mark.join(parts[p] for p in order)
    return None


_EMAIL = re.compile(r"(?<![\w.+%-])([\w.+%-]{1,64})@((?:[\w-]{1,63}\.)+[^\W\d_]{2,24})")
_SECRET = re.compile(r"(?<![0-9A-Za-z])(?=[A-Za-z]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])")
_NUMBER = re.compile(
    r"(?<![\w.])(?:(?P<date>\d{4}([-/.])\d{2}\2\d{2}|\d{2}([-/.])\d{2}\3\d{4})"
    r"|(?P<ip>\d{1,3}(?:\.\d{1,3}){3})"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4})"
    r"|(?P<card>\d{4}([ -]?)\d{4}\7\d{4}\7\d{1,7}|\d{4}([ -]?)\d{6}\8\d{5})"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]\d{2,4}){1,4}|\+\d{8,15}))(?![\w]|\.\d)"
    r"|(?<![\w.])(?P<plus>\+\d{1,3}[ .-]?\(\d{2,4}\)[ .-]?\d{2,4}(?:[ .-]\d{2,4}){0,3})(?!\w)")


def _number(found: re.Match, key: bytes) -> str:
    kind, text = found.lastgroup, found[0]
    digits = re.sub(r"\D", "", text)
    if not text.isascii():
        return text
    if kind == "date":
        return _date(text, key) or text
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return text
        new = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ip")
        return ".".join(str(b) for b in new.to_bytes(4))
    if kind == "ssn":
        return _digits(text, key, kind)
    if kind == "card":
        # The numbers that pass the check are permuted among themselves.
        valid = int(digits[-1]) == _luhn(digits[:-1])
        return _digits(text, key, "card" if valid else "account", check=valid)
    if not 8 <= len(digits) <= 15:
        return text
    return _digits(text, key, "phone", keep=1 if text[0] == "+" else 0)


def pseudonymize(text: str | None, key: bytes) -> tuple[str | None, int]:
    """``text`` with every personal value replaced, and how many there were."""
    if not text:
        return text, 0
    count = 0

    def swap(change):
        def replace(found: re.Match) -> str:
            nonlocal count
            new = change(found)
            count += new != found[0]
            return new
        return replace

    if "@" in text:
        text = _EMAIL.sub(swap(lambda m: f"{_letters(m[1], key, 'email')}@{m[2]}"), text)
    text = _NUMBER.sub(swap(lambda m: _number(m, key)), text)
    text = _SECRET.sub(swap(lambda m: _hex(m[0], key)), text)
    return text, count


def _hex(text: str, key: bytes) -> str:
    new = f"{permute(int(text, 16), 16 ** len(text), key, 'secret'):0{len(text)}x}"
    return new if text.lower() == text else new.upper()


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced`` with pseudonyms in every whole text.

    Mail addresses, phone, card, account and social security numbers, network
    addresses, dates and long hexadecimal secrets are replaced. What fails the
    checks of its kind, such as an impossible date, stays. Null texts stay null.
    Other columns are ignored; rows are judged one by one.
    """
    secret = key.encode()

    @F.pandas_udf("text string, n_replaced long")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([pseudonymize(t, secret) for t in batch], columns=["text", "n_replaced"])

    return docs.select("doc_id", replace(F.col("text")).alias("__new")).select("doc_id", "__new.*")
