"""Pseudonyms keep formats and links and can be turned back. All values are made up for the test."""

import random
import re

import pytest

from jobpulse.llm import pseudonyms as ps

KEY = b"test"


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000, 4096])
def test_permutes_every_size(size):
    move, back = ps.Permutation(KEY), ps.Permutation(KEY, back=True)
    new = [move(i, size, "x") for i in range(size)]
    assert sorted(new) == list(range(size)) and [back(i, size, "x") for i in new] == list(range(size))
    assert size < 97 or new != [move(i, size, "y") for i in range(size)]


def card(rng, n=16):
    digits = "".join(rng.choice("0123456789") for _ in range(n - 1))
    return digits + ps.luhn_digit(digits)


def form(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


def test_round_trip_and_formats():
    assert ps.luhn_digit("411111111111111") == "1"
    rng = random.Random(7)
    values = [card(rng), card(rng, 13), card(rng, 19), "+1 (017) 555-7713", "(212) 555-0100", "+4915112345678", "+44 20 7946 0958", "97.51.17.173",
              "0.0.0.0", "1999-02-28", "31/12/2001", "01.02.1950", "665-01-0001", "667-99-9999", "ann.b_7@mail7.example.com", "ANN.B_7@MAIL7.EXAMPLE.COM"]
    c = card(rng)
    values.append(" ".join(c[i:i + 4] for i in range(0, 16, 4)))
    for value in values:
        for text in (value, f"é {value}!! {value}, end.", f"{value}\n{card(rng)} {value}"):
            new, counts = ps.replaced(text, ps.Permutation(KEY))
            assert value not in new and sum(counts.values()) >= 1, value
            if "." not in value or "@" in value:
                assert form(new) == form(text)
            assert ps.replaced(new, ps.Permutation(KEY, back=True))[0] == text


def test_national_phones_grouped_cards_and_month_first_dates():
    rng = random.Random(3)
    phones = ["555-123-4567", "555.123.4567", "030 123 4567", "030 1234567", "0171/2345678", "(030) 1234567", "020 7946 0958", "01 23 45 67 89",
              "+49 30 1234567", "+49 171 2345678", "+1 5551234567", "+33 1 23 45 67 89", "+49 4101 12345", "+49 (0)30 1234567", "+44 (0)20 7946 0958", "+49(0)171-2345678"]
    c = card(rng, 15)
    values = [(p, "phone") for p in phones] + [(f"{c[:4]}{gap}{c[4:10]}{gap}{c[10:]}", "card") for gap in " -"]
    values += [(f"{month:02}{gap}{day}{gap}1999", "date") for month in (2, 12) for day in (13, 28) for gap in "/."]
    for n in range(20):  # other keys, other pseudonyms
        for value, kind in values:
            text = f"é {value}, {value}!"
            new, counts = ps.replaced(text, ps.Permutation(b"%d" % n))
            assert counts == dict.fromkeys(ps.KINDS, 0) | {kind: 2} and form(new) == form(text), value
            assert ps.replaced(new, ps.Permutation(b"%d" % n, back=True))[0] == text, value
    for text in ("13/31/1999", "02/30/1999", "05-2024", "01-12-1999"):
        assert ps.replaced(text, ps.Permutation(KEY))[0] == text


def test_equal_values_stay_linked_and_invalid_ones_stay():
    rng = random.Random(1)
    move, c = ps.Permutation(KEY), card(rng)
    spaced = "-".join(c[i:i + 4] for i in range(0, 16, 4))
    assert ps.replaced(c, move)[0] == ps.replaced(spaced, move)[0].replace("-", "")
    assert ps.replaced("Ab1@x.example.com", move)[0].lower() == ps.replaced("aB1@x.example.com", move)[0].lower()
    wrong = c[:-1] + str((int(c[-1]) + 1) % 10)
    for text in (wrong, "256.1.1.1", "1.2.3.4.5", "2001-02-30", "000-12-1234", "12 345 6789", "v1.2.3", "", None):
        assert ps.replaced(text, move) == (text, dict.fromkeys(ps.KINDS, 0))


def test_column(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "at 97.51.17.173", "x"), (4, "at 97.51.17.173", "x"), (5, "word " * 90_000 + "8.8.8.8", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, card string")
    new = ps.pseudonymized(docs, "k")
    got = [r.private for r in new.orderBy("doc_id").collect()]
    assert [g.text for g in got[:2]] == [None, ""] and got[2] == got[3] and got[2].ip == got[4].ip == 1 and "97.51" not in got[2].text
    back = ps.pseudonymized(new.select("doc_id", "private.text"), "k", back=True)
    assert [r.private.text for r in back.orderBy("doc_id").collect()] == [r[1] for r in rows]
    assert ps.pseudonymized(docs.limit(0), "k").count() == 0


def test_bank_accounts_keep_country_and_valid_check_digits():
    def valid(iban):
        return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    known = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606"]  # printed in many manuals
    for value in known:
        text = f"é {value}, {value}."
        new, counts = ps.replaced(text, ps.Permutation(KEY))
        assert counts["iban"] == 2 and value not in new and form(new) == form(text)
        assert valid(new[2:2 + len(value)].replace(" ", "")) and new[2:4] == value[:2]
        assert ps.replaced(new, ps.Permutation(KEY, back=True))[0] == text
        wrong = value[:-1] + ("1" if value[-1] != "1" else "2")
        assert ps.replaced(wrong, ps.Permutation(KEY))[1]["iban"] == 0


def test_a_callers_column_stays(spark):
    docs = spark.createDataFrame([(1, "mail ann@example.com", "mine")], "doc_id long, text string, private string")
    out = ps.pseudonymized(docs, "key").first()
    assert out.private == "mine" and out.private_.email == 1
