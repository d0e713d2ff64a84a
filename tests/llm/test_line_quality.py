"""The line field on made-up pages that it hasn't seen."""

import numpy as np
import pyarrow as pa
from tests.llm.plain import prose

from fuelcast.llm import line_quality, words
from fuelcast.llm.page_lines import PAGES

UNSEEN = """\
- Home | Travel | Food | Contact
+ The old railway was closed in spring, and the tracks became a path.
+ Today it leads past two villages and a mill to the coast.
- Share | Print | Mail
- Terms | Privacy | Cookies

+ Die Brücke wurde im Herbst gesperrt, weil ein Pfeiler nachgab.
+ Der Umweg über das Nachbardorf dauert zwanzig Minuten.
- Kontakt | Impressum | Karriere

- SALE!!! -70% | $5.99 | $7.99
- LOGIN | CART (0) | HELP
"""


def line_labels(model, page):
    block = next(words.blocks(pa.array(["\n".join(p for p, _ in page)])))
    found = line_quality.measure(block)
    return line_quality.viterbi(model, found.items, found.row)


def test_marked_pages_teach_content_from_boilerplate():
    model = line_quality.train_lines(line_quality.marked_pages(PAGES))
    pages = line_quality.marked_pages(UNSEEN)
    assert [len(p) for p in pages] == [5, 3, 2]
    got = np.concatenate([line_labels(model, p) for p in pages])
    want = np.array([label for p in pages for _, label in p])
    assert (got == want).mean() >= 0.9


def test_labels_change_inside_a_page():
    good = ["\n".join(prose(i * 50 + k, 12) + "." for k in range(6)) for i in range(30)]
    bad = ["\n".join(f"### $$ {prose(i * 9 + k, 2)} | ***" for k in range(4)) for i in range(30)]
    model = line_quality.train_lines(line_quality.spliced_pages(good[:20] + bad[:20], [1] * 20 + [0] * 20))
    for page in line_quality.spliced_pages(good[20:] + bad[20:], [1] * 10 + [0] * 10)[20:]:
        assert line_labels(model, page).tolist() == [1] * 3 + [0] * 4 + [1] * 3


def test_pages_without_words_or_labels():
    model = line_quality.train_lines(line_quality.spliced_pages([" ", "", "a b\n\n c"], [0, 1, 1]))
    assert line_labels(model, [("x y\n \nz", 1)]).tolist() == [1, 1]
    assert len(line_quality.train_lines([]).first) == 2
