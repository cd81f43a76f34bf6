"""Replacing personal data with keyed surrogates of the same kind and format.

Detected are e-mail addresses, telephone numbers, IPv4 and IPv6 addresses, card, account and
social security numbers, secret tokens, and names that follow a title. Each is replaced by a
surrogate derived from a secret key: digits by digits, letters by letters, keeping length, case
and separators; an address by an address; a name by a name of the gender its title tells, in its
own script. Equal values get equal surrogates in every document, so mentions still refer to each
other. Where a document names a person with a title, the words of the name are replaced wherever
they stand in that document.

Before anything is replaced, the distinct values of the whole table are checked. A value whose
surrogate is also that of another value, or is itself a value found in the texts, gets the next
surrogate of its own series, until all are apart. Where nearly all numbers of a length are in
use, later surrogates get longer. The values are kept in the checkpoint folder for this.

A NULL text stays NULL, an empty one empty. Repeated rows are treated alike.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from collections.abc import Callable
from ipaddress import IPv6Address

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.tables import fresh_name, read_table
from parcelhouse.session import ensure_checkpoint_dir

#: Session setting that holds the secret key.
KEY_SETTING = "spark.parcelhouse.surrogateKey"
#: Titles that tell the gender of the name after them, and titles that do not.
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин")
OTHER_TITLES = ("Dr", "Prof", "Professor", "Doctor")
#: Syllables of surrogate names, and the endings of first names by gender, by script.
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "lu", "ma", "ne", "ri", "so", "tu", "va", "ke", "li", "no", "ra", "se"),
    "cyrillic": ("ба", "де", "фи", "го", "лу", "ма", "не", "ри", "со", "ту", "ва", "ке", "ли", "но", "ра", "се"),
}
ENDINGS = {("latin", "f"): "na", ("latin", "m"): "ron", ("latin", "any"): "lis",
           ("cyrillic", "f"): "на", ("cyrillic", "m"): "рон", ("cyrillic", "any"): "лис"}

#: How known kinds of secret tokens begin; surrogates keep it.
TOKEN_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_", "sk-", "xox", "AIza", "eyJ")
_HEX = "[0-9A-Fa-f]{1,4}"
_NAME = r"[^\W\d_a-z]\w+(?:[-'’]\w+)*"
#: Kinds of personal data and their patterns; where several match, the first of the list is taken.
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "token": r"(?<![0-9A-Za-z])(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{30,}|github_pat_\w{30,}|sk-[\w-]{20,}"
             r"|xox[a-z]-[\w-]{10,}|AIza[\w-]{35}|eyJ[\w-]{5,}\.[\w-]{5,}\.[\w-]*)(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?:(?=[A-Z]{0,6}\d)[0-9A-Z]{11,30}"
            r"| [0-9A-Z]{4} \d{4}(?: (?=[A-Z]*\d)[0-9A-Z]{1,4}){1,6})(?![0-9A-Za-z])",
    "ipv6": rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?!(?:[0-9A-Fa-f]*:){{8}}){_HEX}(?:(?::{_HEX}){{7}}"
            rf"|(?::{_HEX})*::(?:{_HEX}(?::{_HEX})*)?)(?![\w:])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "social": r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:0\d(?:[ .-]?\d\d){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}"
             r"|(?:\+\d{1,3}\W{1,6}|1[-. ])?(?:\(\d{2,4}\)\W{0,6}|\d{3}[-. ])?\d{3}[-. ]\d{4})(?!\d)"
             r"|(?<!\w)\+\d{1,3}(?:[ .-]?\d(?:[ .-]?\d\d){4}|(?:[ -]?\d{2,4}){2,4})(?!\d)",
    "name": rf"(?<!\w)(?:(?:{'|'.join(FEMALE_TITLES + MALE_TITLES + OTHER_TITLES)})\.? )+(?:[^\W\d_a-z]\. ?)*{_NAME}(?: {_NAME})?",
}
#: Every value starts a word, or a number right after a letter.
_ANY = re.compile(r"(?:(?<![0-9A-Za-z])|(?<=[A-Za-z])(?=\d))(?:"
                  + "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()) + ")")
_DIGIT_OR_AT = re.compile(r"[\d@]")
_MARKS = FEMALE_TITLES + MALE_TITLES + OTHER_TITLES + TOKEN_STARTS
_TITLES = re.compile(rf"(?:(?:{'|'.join(FEMALE_TITLES + MALE_TITLES + OTHER_TITLES)})\.? )+")
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})")
#: After so many surrogates of a number that were taken, the next ones are a digit longer.
_TRIES = 8
#: Up to so many texts with later surrogates are broadcast.
_FEW = 100_000


class Surrogates:
    """Derives the surrogates of one key; each attempt gives another series."""

    def __init__(self, key: bytes, attempt: int = 0) -> None:
        self.key, self.attempt = key + b"/%d" % attempt, attempt

    def number(self, kind: str, value: str) -> int:
        return int.from_bytes(hmac.digest(self.key, f"{kind}:{value}".encode(), hashlib.sha512), "big")

    def permute(self, kind: str, digits: list[int], base: int) -> list[int]:
        """A keyed one-to-one mapping of the digit strings of each length (a Feistel network)."""
        left, right = digits[:len(digits) // 2], digits[len(digits) // 2:]
        for turn in range(10):
            shift = self.number(f"{kind} {turn} {base}", str(right))
            for i in reversed(range(len(left))):
                shift, left[i] = divmod(shift + left[i], base)
            left, right = right, left
        return left + right

    def digits(self, kind: str, value: str, base: str = "0123456789") -> str:
        return "".join(base[i] for i in self.permute(kind, [base.index(c) for c in value], len(base)))

    def characters(self, kind: str, value: str) -> str:
        """Digits for digits, capitals for capitals and small letters for small ones."""
        seed = hmac.digest(self.key, f"{kind}:{value}".encode(), hashlib.sha512)
        stream = hashlib.shake_256(seed).digest(4 * len(value))
        out = []
        for i, c in enumerate(value):
            at = int.from_bytes(stream[4 * i:4 * i + 4], "big")
            first, size = ("0", 10) if "0" <= c <= "9" else ("A", 26) if "A" <= c <= "Z" else ("a", 26) if "a" <= c <= "z" else (c, 1)
            out.append(chr(ord(first) + at % size))
        return "".join(out)

    def word(self, kind: str, value: str, syllables: int, script: str = "latin") -> str:
        left, out = self.number(kind, value), []
        for _ in range(syllables):
            left, at = divmod(left, len(SYLLABLES[script]))
            out.append(SYLLABLES[script][at])
        return "".join(out)

    def replace(self, kind: str, value: str) -> str:
        """The surrogate of a part that `rewrite` asks for."""
        if kind == "user":
            return self.word(kind, value, 10)
        if kind == "host":
            return self.word(kind, value, 6) + ".example"
        if kind in ("secret", "ipv6"):
            return self.digits(kind, value, "0123456789abcdef")
        if kind in ("token", "iban"):
            return self.characters(kind, value)
        if kind == "ip":
            return ".".join(map(str, self.permute(kind, list(map(int, value.split("."))), 256)))
        if kind.startswith("name "):
            script, gender = "cyrillic" if re.search("[а-яё]", value) else "latin", kind[5:]
            if gender == "family":
                return self.word(kind, value, 7, script)
            return self.word(kind, value, 5, script) + ENDINGS[script, gender]
        country, space, rest = value.rpartition(" ")
        return country + space + self.digits(kind + country, rest + "0" * (self.attempt // _TRIES))


def may_hold_any(text: str) -> bool:
    """Whether the text needs the full search: it has a digit, an @, a title or the start of a token."""
    return bool(_DIGIT_OR_AT.search(text)) or any(mark in text for mark in _MARKS)


def in_places(value: str, made: str) -> str:
    """`value` with its digits and letters exchanged for those of `made`; what is left over follows."""
    left = iter(made)
    out = "".join((next(left).upper() if c.isupper() else next(left)) if c.isalnum() else c for c in value)
    return out + "".join(left)


def rewrite(text: str, surrogate: Callable[[str, str], str]) -> tuple[str, int]:
    """The text with its personal data replaced, and the number of replacements.

    `surrogate` is asked for each part that stands for something of its own, such as a family
    name or the host of an address, by kind and by value without separators and case.
    """
    if not may_hold_any(text):
        return text, 0
    matches = list(_ANY.finditer(text))
    words: dict[str, str] = {}
    for m in matches:
        if m.lastgroup == "name":
            titles = _TITLES.match(m[0])[0].replace(".", "").split()
            gender = "f" if set(titles) & set(FEMALE_TITLES) else "m" if set(titles) & set(MALE_TITLES) else "any"
            *first, last = re.findall(_NAME, m[0][_TITLES.match(m[0]).end():])
            # The last name stands for the person, so "Mrs Ann Lee" and "Mrs Lee" keep it in common.
            words[last] = "name family"
            for name in first:
                if words.get(name, "name any") == "name any":
                    words[name] = "name " + gender

    def named(part: str) -> str:
        part = re.sub(r"[^\W\d_](?=\.)", lambda m: surrogate("name family", m[0].lower())[0].upper(), part)
        return re.sub(_NAME, lambda m: surrogate(words[m[0]], m[0].lower()).capitalize() if m[0] in words else m[0], part)

    def replaced(kind: str, value: str) -> str:
        if kind == "email":
            whole = value.lower()
            made = f"{surrogate('user', whole)}@{surrogate('host', whole.rpartition('@')[2])}"
            return made.upper() if value.isupper() else made
        if kind == "name":
            titles = _TITLES.match(value)[0]
            return titles + named(value[len(titles):])
        if kind == "ip":
            return surrogate(kind, ".".join(str(int(n)) for n in value.split(".")))
        if kind == "ipv6":
            made = str(IPv6Address(int(surrogate(kind, f"{int(IPv6Address(value)):032x}"), 16)))
            return made.upper() if value.isupper() else made
        if kind == "secret":
            made = surrogate(kind, value.lower())
            return made.upper() if value.isupper() else made
        if kind == "token":
            start = next(s for s in TOKEN_STARTS if value.startswith(s))
            return start + surrogate(kind, value[len(start):])
        kept = value[:2] if kind == "iban" else _COUNTRY.match(value)[0] if value[0] == "+" else ""
        bare = "".join(str(int(c)) if c.isdecimal() else c for c in value[len(kept):].lower() if c.isalnum())
        if kind == "iban":
            return kept + in_places(value[2:], surrogate(kind, bare))
        made = surrogate(kind, f"{kept} {bare}" if kept else bare)
        return kept + in_places(value[len(kept):], made.rpartition(" ")[2])

    out, at, count = [], 0, 0
    any_word = "|".join(map(re.escape, sorted(words, key=len, reverse=True)))
    again = re.compile(rf"(?<!\w)(?:{any_word})(?: (?:{any_word}))*(?!\w)") if words else None
    for m in [*matches, None]:
        end = m.start() if m else len(text)
        if again:
            between, more = again.subn(lambda w: named(w[0]), text[at:end])
            out.append(between)
            count += more
        else:
            out.append(text[at:end])
        if m:
            out.append(replaced(m.lastgroup, m[0]))
            at, count = m.end(), count + 1
    return "".join(out), count


def values_in(text: str) -> list[str]:
    """The distinct parts for which `rewrite` needs surrogates, as "kind:value"."""
    seen: dict[str, None] = {}

    def note(kind: str, value: str) -> str:
        seen[f"{kind}:{value}"] = None
        return value

    rewrite(text, note)
    return list(seen)


def as_read(kind: str, value: str) -> str:
    """What tells a value from others in the texts: first and family names are all names there."""
    return f"{kind.split(' ')[0]}:{value}"


def later_surrogates(values: DataFrame, key: bytes) -> DataFrame | None:
    """(value, attempt) for the distinct `values` that can't have their first surrogate; None if all can."""

    @F.pandas_udf("string")
    def read(values: pd.Series) -> pd.Series:
        return pd.Series([as_read(*v.split(":", 1)) for v in values])

    def made(attempt: int) -> Column:
        maker = Surrogates(key, attempt)

        @F.pandas_udf("string")
        def surrogate(values: pd.Series) -> pd.Series:
            parts = [v.split(":", 1) for v in values]
            return pd.Series([as_read(kind, maker.replace(kind, value)) for kind, value in parts])

        return surrogate("value")

    used, waiting, later, attempt = values.select(read("value").alias("word")), values, None, 0
    while True:
        free = (waiting.select("value", made(attempt).alias("word")).join(used, "word", "left_anti")
                .groupBy("word").agg(F.min("value").alias("value")).checkpoint())
        if attempt:
            settled = free.select("value", F.lit(attempt).alias("attempt"))
            later = settled if later is None else later.union(settled)
        waiting = waiting.join(free, "value", "left_anti").checkpoint()
        if waiting.isEmpty():
            return later
        used, attempt = used.union(free.select("word")), attempt + 1


def pseudonymise(docs: DataFrame, key: bytes, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """The same rows with personal data in the text replaced; `count_column` adds the number of replacements."""
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([values_in(t) if isinstance(t, str) else [] for t in texts])

    @F.pandas_udf("text string, n int")
    def replaced(texts: pd.Series, later: pd.Series) -> pd.DataFrame:
        makers, out = {0: Surrogates(key)}, []
        for text, entries in zip(texts, later):
            attempts = {value: int(n) for n, value in (e.split(" ", 1) for e in entries)} if entries is not None else {}

            def surrogate(kind: str, value: str) -> str:
                attempt = attempts.get(f"{kind}:{value}", 0)
                if attempt not in makers:
                    makers[attempt] = Surrogates(key, attempt)
                return makers[attempt].replace(kind, value)

            out.append(rewrite(text, surrogate) if isinstance(text, str) else (None, 0))
        return pd.DataFrame(out, columns=["text", "n"])

    text_hash, made, entries = (fresh_name(docs, stem) for stem in ("text_hash", "replaced", "later_surrogates"))
    mentions = docs.select(F.xxhash64(text_column).alias(text_hash), F.explode(found(F.col(text_column))).alias("value")).checkpoint()
    later = later_surrogates(mentions.select("value").distinct().checkpoint(), key)
    if later is None:
        rows = docs.withColumn(entries, F.lit(None).cast("array<string>"))
    else:
        by_text = (mentions.join(later, "value").groupBy(text_hash)
                   .agg(F.collect_set(F.concat_ws(" ", F.col("attempt").cast("string"), "value")).alias(entries)).checkpoint())
        few = by_text.limit(_FEW + 1).count() <= _FEW
        rows = docs.withColumn(text_hash, F.xxhash64(text_column)).join(F.broadcast(by_text) if few else by_text, text_hash, "left")
    columns = [F.col(f"{made}.text").alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns]
    if count_column:
        columns.append(F.col(f"{made}.n").alias(count_column))
    return rows.withColumn(made, replaced(F.col(text_column), F.col(entries))).select(*columns)


def secret_key(spark: SparkSession) -> bytes:
    """The key that the session's setting `KEY_SETTING` holds, or else a random one for this call alone.

    Who knows the key can find out what a surrogate stands for. Set one to get the same surrogates in
    every run.
    """
    configured = spark.conf.get(KEY_SETTING, None)
    return configured.encode() if configured else secrets.token_bytes(32)


def pseudonymise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and how much was replaced, under `secret_key`."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(docs, key=secret_key(spark), count_column="n_replaced")
