"""The word-shape field on sentences that its own table doesn't hold. All addresses and numbers are made up."""

import pyarrow as pa

from fuelcast.llm import personal_data, words
from fuelcast.llm.personal_samples import SAMPLES

UNSEEN = """\
Ring {phone|(022) 555-0171} and ask for Ann.
My phone number is {phone|555-0199}.
Telefon: {phone|0151 5550123}
Tel. {phone|044-555-0108}, every day.
You can reach her on {phone|(068) 555-0150}.
Appelez le {phone|02 55 50 17 31} ce soir.
Their phone: {phone|(077) 555-0166}
Leave a message at {phone|(081) 555-0127} if nobody answers.
Write to {email|tom.lee(at)example.com} today.
Contact {email|sales [at] example [dot] com} first.
Send the form to {email|ann (at) example (dot) org} please.
Complaints go to {email|help[at]example[dot]org} only.
Please block {ip|198[.]51[.]100[.]7} now.
We saw {ip|192.0.2[.]99} twice.
Attacks came from {ip|203[.]0[.]113[.]45} and {ip|198.51.100.3} overnight.
Your card {card|**** **** **** 9913} was declined.
Paid by card {card|XXXX-XXXX-XXXX-4821} yesterday.
Built in 1871-1874, it burned down on 1921-03-04.
The score was 21-17 after 45 minutes.
Release 3.11.2 fixes 14 faults in module (core).
Ticket 7743920183746151 was closed.
From 9:15 to 17:30 there were 1200 visitors.
He paid 1,399.99 for 250 shares in 2008.
See chapter 12, pages 210-245 (appendix).
The museum owns 8820417736201946 pixels of scans.
On 03.10.1990 about 300 guests came to house 17-19.
"""


def found(model, text):
    block = next(words.blocks(pa.array([text], pa.string())))
    base, added = personal_data.find_personal(model, block)
    return set(base[0]), set(added[0])


def test_marks_are_read_in_bytes():
    assert personal_data.read_marks("é {ip|1.1.1.1}, {email|ü@x.y}") == ("é 1.1.1.1, ü@x.y", [("ip", 3, 10), ("email", 12, 18)])
    assert personal_data.read_marks("") == ("", [])


def test_the_field_adds_what_the_rules_miss():
    model = personal_data.train_shapes(SAMPLES.splitlines())
    right = wanted = added_in_all = 0
    for text, marks in map(personal_data.read_marks, UNSEEN.splitlines()):
        base, added = found(model, text)
        missed = set(marks) - base
        right, wanted, added_in_all = right + len(added & missed), wanted + len(missed), added_in_all + len(added)
    assert wanted == 17
    assert right / wanted >= 0.9 and right / added_in_all >= 0.9


def test_odd_texts():
    model = personal_data.train_shapes(SAMPLES.splitlines())
    assert found(model, " \n\t ") == (set(), set())
    assert found(model, "... ,, !!! \" ''") == (set(), set())
    base, added = found(model, "word " * 100_000 + "call (017) 555-0142 now")
    assert not base and added == {("phone", 500_005, 500_019)}
    # Without sentences to learn from, only the rules speak.
    assert found(personal_data.train_shapes([]), "call 555-0142 or 1.1.1.1") == ({("ip", 17, 24)}, set())


def test_texts_do_not_depend_on_their_neighbours():
    model = personal_data.train_shapes(SAMPLES.splitlines())
    texts = [personal_data.read_marks(line)[0] for line in UNSEEN.splitlines()]
    block = next(words.blocks(pa.array([*texts, None, "", *texts[::-1]], pa.string())))
    base, added = personal_data.find_personal(model, block)
    alone = [found(model, t) for t in texts]
    assert [(set(a), set(b)) for a, b in zip(base, added)] == [*alone, (set(), set()), (set(), set()), *alone[::-1]]
