"""Surrogates of made-up personal data."""

import re

from shelfshare.llm import surrogates

KEY = b"test"
TEXT = "Mail Anna.B2@mail.example.com or call +1 (743) 555-3824, card 4111 1111 1111 1111, from 10.1.2.3. Frau Erika Muster and Mr Smith wrote; г-н Иван Петров too."


def test_kinds_shapes_and_references(spark):
    rows = [(1, TEXT), (2, "again anna.b2@mail.example.com, 4111111111111111"), (3, None), (4, ""), (5, "Version 2.0 of 2020."), (1, TEXT)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = surrogates.pseudonymised(docs, KEY).collect()
    first = next(r for r in got if r.doc_id == 1)
    assert first.n_replaced == 7
    assert not any(x in first.text for x in ("Anna.B2", "555-3824", "4111", "10.1.2.3", "Erika", "Muster", "Smith", "Петров"))
    assert re.fullmatch(r"Mail [A-Z][a-z]{3}\.[A-Z]\d@\w+\.example\.org or call \+1 \(743\) \d{3}-\d{4}, card 4\d{3} \d{4} \d{4} \d{4}, from [\d.]+\. Frau (\w+) \w+ and Mr \w+ wrote; г-н (\w+) \w+ too\.", first.text)
    frau, herr = re.search(r"Frau (\w+)", first.text)[1], re.search(r"г-н (\w+)", first.text)[1]
    assert frau in surrogates.FIRST_NAMES["latin", "f"] and herr in surrogates.FIRST_NAMES["cyrillic", "m"]
    digits = [int(d) for d in re.sub(r"\D", "", re.search(r"card ([\d ]+)", first.text)[1])]
    assert surrogates._checked(digits) == digits
    second = next(r for r in got if r.doc_id == 2).text
    assert re.search(r"card ([\d ]+)", first.text)[1].replace(" ", "") in second
    assert re.search(r"(\S+)@", first.text)[1].lower() in second
    assert sorted((r.doc_id, r.text) for r in got if r.doc_id in (4, 5)) == [(4, ""), (5, "Version 2.0 of 2020.")]
    assert surrogates.pseudonymised(docs.limit(0), KEY).count() == 0


def test_numbers_without_a_country_and_mentions_without_a_title():
    # Made-up numbers and people.
    values = lambda text: [(kind, text[a:b]) for a, b, kind, _ in surrogates.detected(text)]
    phones = ["(555) 123-4567", "030 1234567", "030/1234567", "555-123-4567", "1-555-123-4567", "8 (495) 123-45-67", "01 23 45 67 89", "(030) 1234567", "01711234567", "020 7946 0958"]
    cards = ["3782 822463 10005", "378282246310005", "30569309025904", "4222222222222", "4111 1111 1111 1111"]
    assert [values(f"Now {p}, or so.") for p in phones] == [[("phone", p)] for p in phones]
    assert [values(f"Now {c}.") for c in cards] == [[("card", c)] for c in cards]
    for other in ("01.02.2020", "01-02-2020 12:30", "1700000000000", "(2019) 123-130", "ISBN 0306406152", "378282246310006", "0.12345678", "2020-01-02 10:11:12"):
        assert values(f"Now {other}.") == []
    assert values("id 012-34-5678") == [("national_id", "012-34-5678")]
    text = "Weber came. Prof. Dr. med. Anna Weber, Herr von Stein and Mr J. O'Neil met; Anna Weber, Anna, Webers Hund, Stein and O'Neil's Steinway."
    assert [v for _, v in values(text)] == ["Weber", "Anna Weber", "von Stein", "J. O'Neil", "Anna Weber", "Anna", "Weber", "Stein", "O'Neil"]
    new = [surrogates.replacement(KEY, kind, value, {}) for _, _, kind, value in surrogates.detected(text)]
    assert new[1] == new[4] == f"{new[5]} {new[0]}" and new[6] == new[0] and new[2] == new[7] and new[3].endswith(" " + new[8])


def test_names_stay_together_under_all_titles(spark):
    # Made-up people.
    texts = ["Dr Weber", "Frau Weber", "Dr Anna Weber", "Frau Anna Weber", "Mr John Smith", "Mr Smith", "Frau Weber-Smith"]
    texts += [f"Mr {first}{letter} Smith" for first in ("Al", "Bo", "Cy") for letter in "abcdefgh"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = dict(surrogates.pseudonymised(docs, KEY).select("doc_id", "text").collect())
    names = [new[i].partition(" ")[2] for i in range(len(texts))]
    assert names[0] == names[1] == names[2].split()[1] and names[2] == names[3]
    assert names[2].split()[0] in surrogates.FIRST_NAMES["latin", "f"]
    assert names[4].split()[1] == names[5] and names[6] == f"{names[0]}-{names[5]}"
    smiths = [names[4], *names[7:]]
    assert len(set(smiths)) == len(smiths) and {n.split()[1] for n in smiths} == {names[5]}


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    values = [f"{i}.{j}.7.9" for i in range(1, 4) for j in range(1, 4)]
    taken = surrogates.surrogate(KEY, "ip", values[0])
    docs = spark.createDataFrame([(i, f"x {v} y") for i, v in enumerate([*values, taken])], "doc_id long, text string")
    assert {tuple(r) for r in surrogates.collisions(docs, KEY).collect()} == {("ip", values[0], 1)}
    new = [r.text for r in surrogates.pseudonymised(docs, KEY).collect()]
    assert len(set(new)) == len(new) and not any(taken in t for t in new)


def test_many_redrawn_values_are_joined(spark, monkeypatch):
    # Made-up people and addresses.
    texts = ["Dr Weber", "Frau Weber", "Dr Anna Weber and 1.1.7.9", None, "", "no data", "ann@big.example.com, BOB@big.example.com", *(f"Mr {a}{b} Smith" for a in "ABCD" for b in "abcdefgh")]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced int")
    before = dict(surrogates.pseudonymised(docs, KEY).select("doc_id", "text").collect())
    monkeypatch.setattr(surrogates, "MAX_SENT", 0)
    after = surrogates.pseudonymised(docs, KEY)
    assert after.columns == docs.columns
    assert dict(after.select("doc_id", "text").collect()) == before
    one, two = re.findall(r"@(\S+?)(?:,|$)", before[6])
    assert one == two
