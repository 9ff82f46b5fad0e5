"""Replacing personal data by surrogates of the same kind and shape.

Each detected value gets a replacement drawn from a keyed hash: an address for
an address, a number of the same format with valid check digits, a name of the
same script and, if any title tells it, of the same gender. Equal values get
equal replacements everywhere, and a family name gets the same one with and
without a first name, so references stay together. Replacements that coincide
with each other or with a real value are drawn again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.storage import materialised

MAX_SENT = 1 << 20  # values drawn again whose table is sent to every task
TITLES = {
    "m": "Mr Mister Sir Herr Monsieur Señor Sr господин г-н".split(),
    "f": "Mrs Ms Miss Madam Frau Madame Mme Señora Sra госпожа г-жа".split(),
    "": "Dr Prof Professor Доктор".split(),
}
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
FIRST_NAMES = {
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Martin Oscar Paul Simon Victor".split(),
    ("latin", "f"): "Alice Anna Clara Diana Elena Emma Flora Irene Julia Laura Maria Nora Olivia Sara Vera".split(),
    ("cyrillic", "m"): "Адам Борис Виктор Глеб Денис Иван Кирилл Лев Максим Олег Павел Роман Семён Тимур Фёдор".split(),
    ("cyrillic", "f"): "Алиса Анна Вера Галина Дарья Елена Жанна Ирина Клара Лидия Мария Нина Ольга Полина Софья".split(),
}
SYLLABLES = {"latin": "ba be da de ga ko la le ma mo na ni ra ro sa ta".split(), "cyrillic": "ба бе да де га ко ла ле ма мо на ни ра ро са та".split()}
WORD = r"[^\W\d_]"
CAPITAL = "[" + "".join(c for c in map(chr, range(0x530)) if c.isupper()) + "]"
PARTICLES = "von van der den de di da la le zu".split()
# Initials and particles may stand before each word of a name.
NAME_WORD = rf"(?:(?:{CAPITAL}\.)+[ ])*(?:(?:{'|'.join(PARTICLES)})[ ])*{CAPITAL}{WORD}*(?:['’]{CAPITAL}{WORD}*)*"
ANY_TITLE = rf"(?:{'|'.join(sorted(map(re.escape, GENDER), key=len, reverse=True))})"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)",
    "card": r"(?<![\w-])\d{4}(?:[ -]?\d{4}){3}(?![\w-])",
    "other_card": r"(?<![\w.-])(?:3\d{3}[ -]?\d{6}[ -]?\d{4,5}|[3-6]\d{3}(?:[ -]?\d{4}){2,3}[ -]?\d{1,3})(?![\w-])",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    # Without a country: area code in brackets, groups of 3-3-4 or 3-3-2-2, or a leading 0 that starts no date.
    "national_phone": r"(?<![\w+.,/-])(?:(?:[18][ .-]?)?\((?:0\d{1,4}|[2-9]\d{2})\)[ ]?(?=(?:[ .-]?\d){6})\d{2,8}(?:[ .-]?\d{2,4}){0,3}"
    r"|(?:1[ .-])?[2-9]\d{2}(?P<gap>[ .-])\d{3}(?P=gap)\d{4}|(?:8[ -])?\d{3}[ -]\d{3}[ -]\d{2}[ -]\d{2}"
    r"|(?!\d\d(?P<dash>[ ./-])\d\d(?P=dash)\d{4}(?!\d))0\d{1,4}(?:[ ./-]\d{2,8}){1,5}|(?<!ISBN )(?<!ISBN: )0[1-9]\d{8,10})(?![\w/]|[.,-]\d)",
    "name": rf"(?<!\w)(?P<titles>(?:{ANY_TITLE}\.?[ ](?:[a-z]{{1,4}}\.[ ]?)*)+)(?P<who>{NAME_WORD}(?:[ -]{NAME_WORD}){{0,2}})",
}
DETECT = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
NUMBER_START = re.compile(r"\d[\d .()-]{5}")


def detected(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, stop, kind, value) of each entity, in order. A name's value leaves out its title.

    Where a text names someone with a title, all mentions of the name or a part
    of it count, also those without a title.

    Texts without an @, a long number or a title, which is most of them, are
    passed over by much quicker searches.
    """
    if "@" not in text and not NUMBER_START.search(text) and not any(title in text for title in GENDER):
        return
    found, mentions = [], {}
    for match in DETECT.finditer(text):
        kind, start, stop = next(k for k in PATTERNS if match[k] is not None), match.start(), match.end()
        if kind == "name":
            gender = next(filter(None, (GENDER.get(t.rstrip(".")) for t in match["titles"].split())), "")
            name = " ".join(w for w in match["who"].split(" ") if w not in PARTICLES)
            found.append((match.start("who"), stop, "name" + gender, name))
            given, _, family = name.rpartition(" ")
            mentions.setdefault(name, ("name" + gender, name))
            for half in (family, *family.split("-")):
                mentions.setdefault(half, ("name", half))
            for word in given.split():
                mentions.setdefault(word, ("first" + gender, name))
            continue
        digits = [int(d) for d in match[0] if d.isdecimal()]
        if kind == "other_card" and _checked(digits) != digits or kind == "national_phone" and len(digits) < 9:
            continue
        found.append((start, stop, {"other_card": "card", "national_phone": "phone"}.get(kind, kind), match[0]))
    known = sorted((m for m in mentions if len(m.rstrip(".")) > 1), key=len, reverse=True)
    if known:
        taken = sorted(found)
        at = 0
        for match in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, known))})(?=s?(?!\w))", text):
            while at < len(taken) and taken[at][1] <= match.start():
                at += 1
            if at == len(taken) or match.end() <= taken[at][0]:
                found.append((match.start(), match.end(), *mentions[match[0]]))
    yield from sorted(found)


def canonical(kind: str, value: str) -> str:
    """What two spellings of one entity have in common."""
    if kind in ("phone", "card", "national_id"):
        return re.sub(r"\D", "", value)
    return value.lower() if kind == "email" else value


def _draws(key: bytes, *what: object) -> Iterator[int]:
    count = 0
    while True:
        yield from hmac.digest(key, "\x1f".join(map(str, (*what, count))).encode("utf-8", "replace"), hashlib.sha256)
        count += 1


def _checked(digits: list[int]) -> list[int]:
    """The digits with the last one set so that they pass the card checksum."""
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits[:-1])))
    return [*digits[:-1], -total % 10]


def drawn_parts(kind: str, value: str) -> list[tuple[str, str, str]]:
    """(type, kind, value) of all that is drawn for an entity.

    A name has a given part, drawn for the whole name, and a family name, drawn
    by itself, or one for each half of a double name.
    """
    if kind.startswith("first"):  # a mention by first name only
        return [("given", "given" + kind[5:], value)]
    if not kind.startswith("name"):
        return [(kind, kind, canonical(kind, value))]
    given, _, family = value.rpartition(" ")
    return [("given", "given" + kind[4:], value)] * bool(given) + [("family", "family", half) for half in family.split("-")]


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of a value: same kind, length, separators and letter case.

    Names become longer with the attempts, so that there are always enough.
    """
    same = canonical(kind, value)
    draw = _draws(key, kind[:4], same, attempt)
    if kind == "family" or kind.startswith("given"):
        script = "cyrillic" if re.search("[Ѐ-ӿ]", value) else "latin"
        pick = lambda options: options[next(draw) % len(options)]
        if kind == "family":
            return "".join(pick(SYLLABLES[script]) for _ in range(5 + attempt // 8)).capitalize()
        first = FIRST_NAMES[script, kind[5:] or "mf"[next(draw) % 2]]
        return "-".join(pick(first) for _ in range(1 + attempt // 8))
    if kind == "ip":
        return ".".join(str(next(draw) % 254 + 1) for _ in range(4))
    if kind == "email":
        local, _, domain = value.partition("@")
        swap = lambda c: str(next(draw) % 10) if c.isdigit() else chr((65 if c.isupper() else 97) + next(draw) % 26) if c.isalpha() else c
        # One domain for all who share one; its length follows the old one's.
        place = same.partition("@")[2]
        host = _draws(key, "domain", place)
        return "".join(map(swap, local)) + "@" + "".join(chr(97 + next(host) % 26) for _ in range(max(10, len(place.rpartition(".")[0])))) + ".example.org"
    keep = 1 + (len(same) in (14, 15)) if kind == "card" else len(same) - 7 if kind == "phone" else 0  # the issuer's digits, the country and area
    digits = [int(d) if i < keep else next(draw) % 10 for i, d in enumerate(same)]
    if kind == "card" and _checked([int(d) for d in same])[-1] == int(same[-1]):
        digits = _checked(digits)
    left = iter(digits)
    return re.sub(r"\d", lambda _: str(next(left)), value)


def replacement(key: bytes, kind: str, value: str, settled: dict[tuple[str, str], tuple[str, int]]) -> str:
    """The replacement of an entity; ``settled`` has kind and attempt of parts that differ from the first draw."""
    parts = [(t, *settled.get((t, v), (k, 0)), v) for t, k, v in drawn_parts(kind, value)]
    if not kind.startswith(("name", "first")):
        return surrogate(key, kind, value, parts[0][2])
    given = [surrogate(key, k, v, a) for t, k, a, v in parts if t == "given"]
    family = "-".join(surrogate(key, k, v, a) for t, k, a, v in parts if t == "family")
    return " ".join(filter(None, [*given, family]))


def _entities(docs: DataFrame) -> DataFrame:
    """Distinct (type, value) pairs of a corpus, in canonical form.

    A name that is seen with several titles, which is ``mixed``, gets one gender.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {part for text in batch["text"] if text for _, _, kind, value in detected(text) for part in drawn_parts(kind, value)}
            yield pd.DataFrame(sorted(found), columns=["type", "kind", "value"])

    return docs.select("text").mapInPandas(find, "type string, kind string, value string").groupBy("type", "value").agg(F.max("kind").alias("kind"), (F.min("kind") != F.max("kind")).alias("mixed"))


def collisions(docs: DataFrame, key: bytes) -> DataFrame:
    """Values whose first replacement is taken, with the attempt that is free.

    Names seen with several titles are listed too. The type of a given name
    ends in its gender. Given names need to differ within a family only.
    Two values collide if their replacements are equal, and a replacement
    must not be a value that occurs itself. All but the smallest of the
    colliding values are drawn again until none collide.
    """

    def drawn(kind: Column, value: Column, attempt: Column) -> Column:
        @F.pandas_udf("string")
        def draw(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
            new = [canonical(k, surrogate(key, k, v, a)) for k, v, a in zip(kinds, values, attempts)]
            return pd.Series([f"{n}\n{v.rpartition(' ')[2]}" if k.startswith("given") else n for k, v, n in zip(kinds, values, new)], dtype="object")

        return draw(kind, value, attempt)

    values = materialised(_entities(docs).withColumn("attempt", F.lit(0)), "entities")
    real = values.select("type", F.col("value").alias("new"), F.lit(True).alias("real"))
    while True:
        named = values.withColumn("new", drawn(F.col("kind"), F.col("value"), F.col("attempt")))
        first = named.groupBy("type", "new").agg(F.min("value").alias("first"))
        judged = named.join(first, ["type", "new"]).join(real, ["type", "new"], "left")
        again = F.col("real").isNotNull() | (F.col("value") != F.col("first"))
        values = materialised(judged.select("type", "value", "kind", "mixed", (F.col("attempt") + again.cast("int")).alias("attempt"), again.alias("again")), "entities")
        if values.where("again").isEmpty():
            return values.where("attempt > 0 or mixed").select(F.col("kind").alias("type"), "value", "attempt")
        values = values.drop("again")


def _settled_rows(docs: DataFrame, row: str, taken: DataFrame) -> DataFrame:
    """For each row, the entries of ``taken`` that its text needs, as one column ``__settled``."""

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, t, v) for i, text in zip(batch[row], batch["text"]) if text for t, v in {(t, v) for _, _, kind, value in detected(text) for t, _, v in drawn_parts(kind, value)}]
            yield pd.DataFrame(found, columns=[row, "of", "value"]).astype({row: "int64"})

    parts = docs.select(row, "text").mapInPandas(needed, f"{row} long, of string, value string")
    return parts.join(taken, ["of", "value"]).groupBy(row).agg(F.collect_list(F.struct("of", "value", "type", "attempt")).alias("__settled"))


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data replaced, and ``n_replaced``, the entities per text.

    A column ``n_replaced`` of the input is replaced. Texts without personal
    data, empty and NULL ones stay as they are. Up to MAX_SENT of the values
    that ``collisions`` lists are sent to every task; a larger table is joined
    to the texts that hold them, with the same result.
    """
    taken = collisions(docs, key).withColumn("of", F.when(F.col("type").startswith("given"), "given").otherwise(F.col("type")))
    sent = taken.select("of", "value", "type", "attempt").limit(MAX_SENT + 1).collect()
    row = "__row"
    if len(sent) > MAX_SENT:
        sent = []
        docs = materialised(docs.withColumn(row, F.monotonically_increasing_id()), "texts")
        docs = docs.join(_settled_rows(docs, row, taken), row, "left").drop(row)
    else:
        docs = docs.withColumn("__settled", F.lit(None).cast("array<struct<of:string,value:string,type:string,attempt:int>>"))
    everywhere = {(t, v): (k, a) for t, v, k, a in sent}

    @F.pandas_udf("text string, n int")
    def replace(texts: pd.Series, settled: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, settled):
            known = everywhere if own is None else {(s["of"], s["value"]): (s["type"], s["attempt"]) for s in own}
            parts, at, n = [], 0, 0
            for start, stop, kind, value in detected(text or ""):
                parts += [text[at:start], replacement(key, kind, value, known)]
                at, n = stop, n + 1
            out.append(("".join(parts) + text[at:] if n else text, n))
        return pd.DataFrame(out, columns=["text", "n"])

    done = docs.withColumn("__new", replace(docs["text"], docs["__settled"]))
    return done.withColumns({"text": F.col("__new.text"), "n_replaced": F.col("__new.n")}).drop("__new", "__settled")
