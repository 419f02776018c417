"""Personal numbers, dates, addresses and secrets replaced by pseudonyms of the same format."""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
import string
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.llm.corpus import documents

KEY_SETTING = "spark.tradepulse.pseudonymKey"
ROUNDS = 8
# Longer texts are permuted in parts of this size, as numbers that stand for whole texts would get too large.
PART_CHARS = 256
# The shortest card number.
CARD_DIGITS = 13

_PATTERNS = {
    "secret": r"\b(?i:password|passwd|pwd|token|secret|api[_-]?key)\s*[=:]\s*[\"']?(?P<secret_value>[A-Za-z0-9+/_-]{8,})",
    "cloud_key": r"\bAKIA(?P<cloud_key_value>[A-Z0-9]{16})\b",
    "email": r"(?<![\w.+-])(?P<email_value>[A-Za-z0-9][\w.+-]*)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "day": r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[/.]\d{2}[/.]\d{4}|[1-9]\d?[/.][1-9]\d?[/.]\d{4})(?![\d/-])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d.+-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)",
    "abroad": r"(?<![\w+])\+[1-9](?:[ .()-]{0,2}\d){8,14}(?!\d)",
    "plain_phone": r"(?<![\w.+-])[2-9]\d{9}(?![\w-]|\.\d)",
}
# Calling codes of countries have one, two or three digits; these have one or two.
_COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_ANY = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in _PATTERNS.items()), re.ASCII)
# Every pattern needs a digit, an @ sign, or an assignment.
_MAYBE = re.compile(r"[0-9@=:]")
_DAYS = (datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal())


def permute(value: int, size: int, tweak: str, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers below `size`: a Feistel network on two halves,
    repeated until the result is below `size` again. `back` undoes it."""
    left_size = 1 << (size.bit_length() + 1) // 2
    right_size = -(-size // left_size)

    def noise(half: int, turn: int) -> int:
        text = f"{tweak}/{size}/{turn}/{half}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=key, digest_size=32).digest() * (1 + size.bit_length() // 256), "big")

    while True:
        left, right = value % left_size, value // left_size
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if turn % 2:
                right = (right + sign * noise(left, turn)) % right_size
            else:
                left = (left + sign * noise(right, turn)) % left_size
        value = right * left_size + left
        if value < size:
            return value


def _alphabet(char: str, hexadecimal: bool) -> str:
    if hexadecimal and char in "0123456789abcdef":
        return "0123456789abcdef"
    return next((a for a in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if char in a), char)


def _permute_text(text: str, tweak: str, key: bytes, back: bool, valid: Callable[[str], bool] = lambda _: True) -> str:
    """`text` with digits turned into digits and letters into letters; other characters stay.
    The permutation is repeated until `valid` holds, as it does for `text` itself."""
    if len(text) > PART_CHARS:
        return "".join(_permute_text(text[i:i + PART_CHARS], f"{tweak}/{i}", key, back) for i in range(0, len(text), PART_CHARS))
    hexadecimal = tweak == "secret" and bool(re.fullmatch("[0-9a-f]+", text))
    alphabets = [_alphabet(c, hexadecimal) for c in text]
    size = 1
    for a in alphabets:
        size *= len(a)
    shape = tweak + "/" + ".".join(str(len(a)) for a in alphabets)
    value = 0
    for a, c in zip(alphabets, text):
        value = value * len(a) + a.index(c)
    while size > 1:
        value, out, rest = (x := permute(value, size, shape, key, back)), [], x
        for a in reversed(alphabets):
            rest, k = divmod(rest, len(a))
            out.append(a[k])
        text = "".join(reversed(out))
        if valid(text):
            break
    return text


def _luhn(digits: str) -> int:
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _refill(shape: str, characters: str) -> str:
    """`shape` with its letters and digits replaced in order; separators stay."""
    source = iter(characters)
    return "".join(next(source) if c.isalnum() else c for c in shape)


def _card(text: str, key: bytes, back: bool) -> str | None:
    """A security code or expiry date may follow the card number, so when all digits together
    fail the check, shorter parts that end at a separator are tried, the longest first."""
    def checks(digits: str) -> bool:
        return int(digits[-1]) == _luhn(digits[:-1])

    longer = []
    for end in [len(text), *(m.start() for m in reversed([*re.finditer("[ -]", text)]))]:
        digits = re.sub(r"\D", "", text[:end])
        if len(digits) < CARD_DIGITS:
            break
        if checks(digits):
            rests = [x[len(digits):] for x in longer]
            # The longer parts must fail with the new number too, so that it is read alike again.
            body = _permute_text(digits[:-1], "card", key, back, lambda x: not any(checks(x + str(_luhn(x)) + rest) for rest in rests))
            return _refill(text[:end], body + str(_luhn(body))) + text[end:]
        longer.append(digits)
    return None


def _iban(text: str, key: bytes, back: bool) -> str | None:
    plain = text.replace(" ", "")
    if _iban_rest(plain[4:] + plain[:4]) != 1:
        return None
    body = _permute_text(plain[4:], "iban" + plain[:2], key, back)
    return _refill(text, f"{plain[:2]}{98 - _iban_rest(body + plain[:2] + '00'):02d}{body}")


def _day(text: str, key: bytes, back: bool) -> str | None:
    """Days that can be written with a single digit, as in 1/2/1990, stay among themselves, so that both
    ways to write them give one pseudonym and are read alike again."""
    def short(day: datetime.date) -> bool:
        return min(day.day, day.month) < 10

    first, second = re.findall(r"\D", text)
    form = "%Y-%m-%d" if text[4] == "-" else f"%d{first}%m{second}%Y"
    for layout in (form, form.replace("%d", "%x").replace("%m", "%d").replace("%x", "%m")):
        try:
            old = datetime.datetime.strptime(text, layout).date()
        except ValueError:
            continue
        day = old.toordinal()
        if _DAYS[0] <= day < _DAYS[1]:
            # A month-first day keeps a number over 12 in second place, so it is read alike again.
            while True:
                day = _DAYS[0] + permute(day - _DAYS[0], _DAYS[1] - _DAYS[0], "day", key, back)
                new = datetime.date.fromordinal(day)
                if short(new) == short(old) and (layout == form or new.day > 12):
                    written = new.strftime(layout)
                    return re.sub(r"\b0", "", written) if re.search(r"\b\d\b", text) else written
    return None


def _ip(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or text != ".".join(map(str, parts)):
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 2**32, "ip", key, back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _valid_ssn(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _ssn(text: str, key: bytes, back: bool) -> str | None:
    digits = text.replace("-", "")
    return _refill(text, _permute_text(digits, "ssn", key, back, _valid_ssn)) if _valid_ssn(digits) else None


def _phone(text: str, key: bytes, back: bool) -> str:
    """The country's calling code stays. So does whether the number begins with 0 or 1, as ten digits
    without separators are only read as a phone number when they don't."""
    digits = re.sub(r"\D", "", text)
    ten = re.fullmatch(_PATTERNS["phone"], text, re.ASCII)
    lead = len(digits) - 10 if ten else len(_COUNTRY.match(digits)[0]) if text[0] == "+" else 0
    body = digits[lead:]
    return _refill(text, digits[:lead] + _permute_text(body, "phone", key, back, lambda x: (x[0] in "01") == (body[0] in "01")))


_CHANGES = {
    "iban": _iban, "day": _day, "ip": _ip, "card": _card,
    "ssn": _ssn, "phone": _phone, "abroad": _phone, "plain_phone": _phone,
}


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """`text` with its personal values replaced, and their number. `back` restores them."""
    count = 0

    def change(match: re.Match) -> str:
        nonlocal count
        kind = next(name for name in _PATTERNS if match[name] is not None)
        if kind in _CHANGES:
            new = _CHANGES[kind](match[0], key, back)
        else:
            part = match[f"{kind}_value"]
            start = match.start(f"{kind}_value") - match.start()
            new = match[0][:start] + _permute_text(part, kind, key, back) + match[0][start + len(part):]
        count += new is not None
        return match[0] if new is None else new

    lines = [_ANY.sub(change, line) if _MAYBE.search(line) else line for line in text.split("\n")]
    return "\n".join(lines), count


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with personal values in `text` replaced by pseudonyms, counted in `replaced`.

    Card numbers (with a right check digit), bank accounts, social security and phone numbers,
    dates from 1900 to 2099, IPv4 addresses, the name part of mail addresses, and passwords, tokens
    and access keys are permuted within their format under `key`: a card number becomes
    another valid one, a date another date. Equal values get equal pseudonyms in all documents,
    whatever separators they are written with, so records stay linked; who has the key can turn
    them back. Only a card number with more digits right after it may get another pseudonym than
    it has elsewhere. Numbers that fail their check are left alone. Ten digits in a row that begin with
    2 to 9 count as a phone number, whatever they mean.

    Null text stays null with 0 replaced. Rows are independent. A column `replaced` of the
    input is overwritten, and n_chars is not touched, since no length changes but that of IP
    addresses. All other columns are passed through.
    """
    secret = hashlib.sha256(key.encode()).digest()

    def change(texts: pd.Series) -> pd.DataFrame:
        rows = [pseudonymise(t, secret) if isinstance(t, str) else (None, 0) for t in texts]
        return pd.DataFrame(rows, columns=["text", "replaced"])

    changed = docs.withColumn("_new", F.pandas_udf(change, "text string, replaced int")(F.col("text")))
    return changed.withColumns({"text": F.col("_new.text"), "replaced": F.col("_new.replaced")}).drop("_new")


def pseudonymise_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms, under the key in the session's settings. Without one a random
    key is drawn for this run, and nobody can turn the pseudonyms back."""
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymise_documents(documents(spark, tables_dir).select("doc_id", "text"), key)
