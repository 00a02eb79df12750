"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A value is validated, read as a number within the set of all values of its
format, and moved within this set by a keyed permutation (a Feistel network
with cycle walking). The same value gets the same pseudonym in every document,
different values never meet, and a holder of the key can turn them back.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from datetime import date, timedelta
from math import prod

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.common import free_name, read_documents, small_batches

ROUNDS = 8
KINDS = ("email", "date", "card", "phone", "ip", "ssn", "iban")
FIRST_DAY, DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days
KEY_SETTING = "spark.jobpulse.pseudonymKey"

PRIVATE = re.compile(r"""
    (?P<email> (?<![\w.%+-]) [A-Za-z0-9._%+-]{1,64} (?= @ (?:[A-Za-z0-9-]+\.)+ [A-Za-z]{2,} ) )
  | (?P<date>  (?<![\d/.-]) (?: \d{4}-\d\d-\d\d | \d\d([/.])\d\d\3\d{4} ) (?! [\d/-] ) )
  | (?P<card>  (?<![\w.-]) (?: \d{13,19} | \d{4}(?P<gap>[ -])(?: \d{4}(?P=gap)\d{4}(?P=gap)\d{4} | \d{6}(?P=gap)\d{5} ) ) (?! \d | [.-]\d ) )
  | (?P<iban>  (?<!\w) [A-Z]{2}\d\d (?: [A-Z0-9]{11,30} | (?:[ ][A-Z0-9]{4}){2,7} (?:[ ][A-Z0-9]{1,3})? ) (?!\w) )
  | (?P<phone> (?<![\w+]) (?: \+\d{1,3} [ ]? \(0\) [ ]? \d{1,5} (?:[ /-]?\d{2,9}){1,4} | (?:\+\d{1,3}[ .-]?)? \(\d{3}\) [ .-]? \d{3} [ .-] \d{4} | \+\d{8,15}
                            | \+\d{1,3} (?: (?:[ -]\d{1,4}){0,2} [ -]\d{5,12} | [ -]\d (?:[ -]\d{2,4}){2,4} | (?:[ -]\d{2,4}){2,4} )
                            | \d{3}(?P<dash>[ .-])\d{3}(?P=dash)\d{4}
                            | 0\d{1,4} [ /-] (?: \d{5,8} | \d{3,4} [ -] \d{3,5} ) | \(0\d{1,4}\) [ -]? \d{5,8}
                            | 0\d(?P<dot>[ .-])\d\d (?: (?P=dot)\d\d ){3} ) (?!\d) )
  | (?P<ip>    (?<![\w.]) (?:(?:0|[1-9]\d{0,2})\.){3} (?:0|[1-9]\d{0,2}) (?! \d | \.\d ) )
  | (?P<ssn>   (?<![\w-]) \d{3}-\d\d-\d{4} (?! \d | -\d ) )
    """, re.X | re.A)
#: Phone numbers of three, three and four digits, which have no leading zero of their own.
THREE_THREE_FOUR = re.compile(r"\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}|\d{3}([ .-])\d{3}\1\d{4}", re.A)
#: Days that are written month first without doubt, as there is no such month.
LATE_DAYS = [n for n in range(DAYS) if (FIRST_DAY + timedelta(days=n)).day > 12]


class Permutation:
    """Keyed permutations of the numbers below any size."""

    def __init__(self, key: bytes, back: bool = False):
        self.key, self.back = hashlib.sha256(key).digest(), back

    def __call__(self, value: int, size: int, kind: str) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask, order = (1 << half) - 1, range(ROUNDS)

        def mixed(n: int, part: int) -> int:
            data = f"{kind}:{size}:{n}:{part}".encode()
            return int.from_bytes(hashlib.blake2b(data, key=self.key).digest(), "big") & mask

        while True:  # the halves may hold numbers beyond the size: walk on until one fits
            left, right = value >> half, value & mask
            for n in reversed(order) if self.back else order:
                left, right = (right ^ mixed(n, left), left) if self.back else (right, left ^ mixed(n, right))
            value = left << half | right
            if value < size:
                return value


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(d if i % 2 else d // 5 + 2 * d % 10 for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def _refilled(form: str, digits: str) -> str:
    """`form` with its digits replaced in turn."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in form)


def _spelled(name: str, move: Permutation, kind: str) -> str:
    """Letters stay letters and digits digits; capitals keep their places."""
    sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in name]
    value = 0
    for c, n in zip(name.lower(), sizes):
        value = value * n + (int(c) if n == 10 else ord(c) - 97 if n == 26 else 0)
    form = re.sub("[a-z]", "a", re.sub("[0-9]", "0", name.lower()))
    value, out = move(value, prod(sizes), f"{kind} {form}"), []
    for c, n in zip(reversed(name), reversed(sizes)):
        value, d = divmod(value, n)
        new = str(d) if n == 10 else chr(97 + d) if n == 26 else c
        out.append(new.upper() if c.isupper() else new)
    return "".join(reversed(out))


def _email(name: str, move: Permutation) -> str:
    return _spelled(name, move, "email")


def _iban(text: str, move: Permutation) -> str | None:
    """The country stays; the check digits are made anew."""
    def rest(account: str, check: str) -> int:
        return int("".join(str(int(c, 36)) for c in account + text[:2] + check)) % 97

    account = text[4:].replace(" ", "")
    if rest(account, text[2:4]) != 1:
        return None
    account = _spelled(account, move, f"iban {text[:2]}")
    new = iter(f"{98 - rest(account, '00'):02}{account}")
    return text[:2] + "".join(c if c == " " else next(new) for c in text[2:])


def _date(text: str, move: Permutation) -> str | None:
    """Day first, or month first where only that gives a date; these move among their like."""
    parts = [int(p) for p in re.split("[/.-]", text)]
    year, month, day = parts if "-" in text else reversed(parts)
    month_first = "-" not in text and month > 12
    if month_first:
        month, day = day, month
    try:
        n = (date(year, month, day) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= n < DAYS:
        return None
    if month_first:
        new = FIRST_DAY + timedelta(days=LATE_DAYS[move(bisect_left(LATE_DAYS, n), len(LATE_DAYS), "month-first date")])
        return new.strftime(f"%m{text[2]}%d{text[2]}%Y")
    new = FIRST_DAY + timedelta(days=move(n, DAYS, "date"))
    return new.isoformat() if "-" in text else new.strftime(f"%d{text[2]}%m{text[2]}%Y")


def _card(text: str, move: Permutation) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    n = len(digits) - 1
    new = f"{move(int(digits[:-1]), 10**n, f'card {n}'):0{n}}"
    return _refilled(text, new + luhn_digit(new))


def _phone(text: str, move: Permutation) -> str:
    """The country code stays where it stands apart, and so does the zero before an area code."""
    code = re.match(r"\+\d{1,3}(?=\D)" if THREE_THREE_FOUR.fullmatch(text) else r"\+\d{1,3} ?\(0\)|\+\d{1,3}(?=\D)|\(?0", text)
    kept = code[0] if code else ""
    digits = re.sub(r"\D", "", text[len(kept):])
    n = len(digits)
    return kept + _refilled(text[len(kept):], f"{move(int(digits), 10**n, f'phone {kept} {n}'):0{n}}")


def _ip(text: str, move: Permutation) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, move(int.from_bytes(bytes(parts), "big"), 2**32, "ip").to_bytes(4, "big")))


def _ssn(text: str, move: Permutation) -> str | None:
    """Areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = map(int, text.split("-"))
    if not 0 < area < 900 or area == 666 or not group or not serial:
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(move(value, 898 * 99 * 9999, "ssn"), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


MOVES = {"email": _email, "date": _date, "card": _card, "phone": _phone, "ip": _ip, "ssn": _ssn, "iban": _iban}


def replaced(text: str | None, move: Permutation) -> tuple[str | None, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind were replaced.

    What looks like a value but fails its validation stays as it is.
    """
    counts = dict.fromkeys(KINDS, 0)
    if not text or not re.search("[0-9@]", text):
        return text, counts

    def new(match: re.Match) -> str:
        kind = next(k for k in KINDS if match[k] is not None)
        value = MOVES[kind](match[0], move)
        counts[kind] += value is not None
        return match[0] if value is None else value

    return PRIVATE.sub(new, text), counts


def pseudonymized(docs: DataFrame, key: str, text_col: str = "text", into: str = "private", back: bool = False) -> DataFrame:
    """`docs` with the struct column `into` (longer if the name is taken): the new text and the count of each kind.

    `back` turns pseudonyms made with the same key into the first values. Null
    and empty texts stay as they are.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("text string, " + ", ".join(f"{k} long" for k in KINDS))
    def with_pseudonyms(texts: pd.Series) -> pd.DataFrame:
        move = Permutation(key.encode(), back)
        found = [replaced(t, move) for t in texts]
        return pd.DataFrame({"text": pd.Series([t for t, _ in found], dtype=object)}
                            | {k: pd.Series([c[k] for _, c in found], dtype="int64") for k in KINDS})

    return docs.withColumn(free_name(docs, into), with_pseudonyms(F.col(text_col)))


def pseudonymized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal values, and their counts.

    The key is the session's `spark.jobpulse.pseudonymKey`; without it a key for
    trials is used, which anybody can read here.
    """
    key = spark.conf.get(KEY_SETTING, "for trials only")
    docs = pseudonymized(read_documents(spark, base_dir).select("doc_id", "text"), key)
    return docs.select("doc_id", "private.text", *[F.col(f"private.{k}").alias(f"n_{k}") for k in KINDS])
