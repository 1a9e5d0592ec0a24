"""Markup rules and repeated text; every page here is made up for the tests."""

from __future__ import annotations

import time
from collections import defaultdict

import pandas as pd
import pytest

from logweave.llm import main_text as module
from logweave.llm.main_text import blocks, main_text

SCHEMA = "page_id long, url string, html string, host string"


def test_remarks_of_readers_go_and_other_articles_stay():
    page = ("<body><article><p>Text</p></article><section><h2>2 Comments</h2><article>remark</article><p>reply</p></section>"
            "<section><h2>More</h2><article>Second</article></section></body>")
    assert blocks(page) == (["Text", "Second"], True)


def test_odd_markup():
    assert blocks("<article><p class=it's>If <math><mi>x</mi><mo>=</mo><mn>1</mn></math>, stop.</article>") == (["If x=1, stop."], True)
    assert blocks("<div title='a > b'>one<p data-x=\"<b>\">two</p></div><a href=x>three</a>")[0] == ["one", "two", "three"]


@pytest.mark.parametrize("piece", ["<a ", "<b>", "<!", '<a b="', "<li>", "<p><b>", "<div class=x>", "<ul><li>"])
def test_broken_pages_take_time_in_proportion(piece):
    start = time.monotonic()
    blocks(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 20  # square time would take hours


def test_blocks_that_all_articles_of_a_host_repeat_go(spark):
    def page(n: int) -> str:
        return f"<article><p>Story number {n}.</p><p>Subscribe now!</p>{'<p>Shared by some.</p>' if n % 2 else ''}</article>"

    rows = [(n, f"https://A.example/{n}", page(n), "h") for n in range(20)]
    rows += [(100 + n, f"https://b.example/{n}", page(n), "h") for n in range(3)] + [(200, None, None, "h"), (201, "x", "", "h")]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] == "Story number 1.\nShared by some." and got[2] == "Story number 2."
    assert got[101] == "Story number 1.\nSubscribe now!\nShared by some." and got[200] == got[201] == ""
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0


TEXTS = [("h", False, 1, ["a b c d e f g h", "i j"]), ("h", False, 2, ["x a b c d e f g h i"]), ("h", False, 2, ["x a b c d e f g h i"]),
         ("h", False, 3, ["short"]), ("h", True, 4, ["Subscribe now!", "b a", "b a"]), ("h", True, 5, ["Subscribe now!"]), ("g", True, 6, [])]


def test_suffixes_of_all_pages_stand_in_order(spark):
    array = module.suffix_array(spark.createDataFrame([(n, *text) for n, text in enumerate(TEXTS)],
                                                      "row long, host string, sure boolean, text_key long, blocks array<string>"))
    assert [tuple(row) for row in array.select("sure", "leading", "text_key", "at").collect()] == [
        (False, "a b c d e f g h", 1, 0), (False, "a b c d e f g h", 2, 1), (False, "b c d e f g h i", 1, 1),
        (False, "b c d e f g h i", 2, 2), (False, "c d e f g h i j", 1, 2), (False, "x a b c d e f g", 2, 0),
        (True, "Subscribe now!", 4, 0), (True, "Subscribe now!", 5, 0), (True, "b a", 4, 1)]


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_neighbours_count_each_page_once_however_batches_fall(size):
    keys = [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("c", 2), ("c", 2), ("c", 3), ("c", 4), ("d", 4)]
    rows = pd.DataFrame([("h", True, leading, 0, page) for leading, page in keys], columns=module.ORDER)
    pages = defaultdict(int)
    for part in module._shared_by_neighbours(iter([rows[i:i + size] for i in range(0, len(rows), size)])):
        for leading, n in zip(part["leading"], part["n"]):
            pages[leading] += n
    assert {leading: n for leading, n in pages.items() if n > 1} == {"a": 2, "c": 3}
