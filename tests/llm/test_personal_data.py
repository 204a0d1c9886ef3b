import random
import re
import time

from plinth.llm.personal_data import CARD, EMAIL, IP, PHONE, find_personal_data, known_spans
from tests.llm.corpora import documents, odd_texts


def by_patterns(text):
    """Every match of every pattern, each checked in the plainest way."""
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = [int(c) for c in match[0] if c.isdigit()]
        doubled = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        if 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append((match.start(), 2, match.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_known_spans_match_the_patterns():
    rng = random.Random(4)
    parts = ["a", "b@", "@", "x.y", " ", ".", "-", "c.d", "1", "22", "255", "+1", "(", "é", "@a.b", "%", "4111111111111111", "4111 1111-11111111"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert known_spans(text) == by_patterns(text), text


def test_contexts_of_known_matches_reveal_others(spark):
    # All addresses, numbers and keys here are made up for the test.
    texts = [(i, f"please write to user{i}@mail.example soon or wait {i}") for i in range(30)]
    texts += [(100, "please write to user100(at)mail99 soon or wait"), (101, "released as version 20.04.1-beta2 of the program")]
    texts += [(200 + i, f"released as version {i}.04.1-beta{i} of the program") for i in range(10, 20)]
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    assert all(len(rows[i].known) == 1 and not rows[i].added for i in range(30))
    added = [texts[30][1][span.start:span.end] for span in rows[100].added]
    assert added == ["user100(at)mail99"]
    assert all(not rows[i].added for i in rows if i != 100)


def test_identifiers_far_from_known_matches_are_found(spark):
    # All addresses and keys here are made up for the test. No address stands after "=": the first keys are
    # known by the words after them, and only they tell that "=" comes before keys.
    texts = [(i, f"write to user{i}@mail.example soon") for i in range(40)]
    texts += [(100 + i, f"token = key{i:03}x{i * 7919:06} soon") for i in range(30)]
    texts += [(200 + i, f"token = key{i:03}y{i * 7907:06} end{i}") for i in range(60)]
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    for doc_id, text in texts[40:]:
        assert [text[span.start:span.end] for span in rows[doc_id].added] == [text.split()[2]], text


def test_odd_rows(spark):
    rows = find_personal_data(documents(spark, odd_texts())).collect()
    assert sorted((r.doc_id for r in rows), key=str) == sorted((doc_id for doc_id, _ in odd_texts()), key=str)
    assert not any(r.known or r.added for r in rows)
    assert find_personal_data(documents(spark, [])).count() == 0


def test_long_numbers_take_linear_time():
    plain = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(5)
    for _ in range(3_000):
        text = "".join(rng.choices("0129. x", k=rng.randint(1, 30)))
        expected = [match.span() for match in plain.finditer(text) if all(int(part) <= 255 for part in match.group().split("."))]
        assert [(start, end) for start, kind, end in known_spans(text) if kind == 1] == expected
    begin = time.perf_counter()
    assert known_spans("1" * 5_000 + ".1.1.1 " + "0" * 5_000 + "7.1.1.1") == [(5_007, 1, 10_014)]
    assert known_spans("3" * 1_000_000) == []
    assert time.perf_counter() - begin < 2
