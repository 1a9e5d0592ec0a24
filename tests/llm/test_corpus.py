"""Small, odd corpora against brute force or stated results; every text here is made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from logweave.llm import (
    contamination, languages, licenses, main_text, mixing, near_duplicates, ngrams, quality, repeated_spans, secrets,
    toxicity, words)
from logweave.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, rate string"


def story(seed: int, size: int = 120) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghij"), 5)) + ("." if i % 9 == 8 else "") for i in range(size)]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, repeated rows and ids, and columns named like internal ones."""
    a, b = story(1), story(2)
    near = [*a[:60], "changed", *a[61:]]
    texts = [(1, " ".join(a)), (2, " ".join(near)), (3, " ".join(b)), (3, " ".join(b)), (4, None), (5, ""), (6, "one two"),
             (None, " ".join(a)), (7, "\n".join(story(3, 30_000))), (8, "one two"), (3, "another text of this id")]
    return spark.createDataFrame([(i, t, "en", "s", 0, "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_hash_alike_wherever_they_stand():
    found = words.hash_words([b"a bb  a", b"", b" \n", "é a".encode()])
    assert found.first.tolist() == [0, 3, 3, 3, 5]
    assert found.hashes[0] == found.hashes[2] == found.hashes[4] and found.hashes[0] != found.hashes[1]


def test_statistics_match_a_plain_count():
    texts = ["a b c a b c", "x\nx\n\n \nx y", "", "é* $ z\tq", " ".join(story(4, 50) * 3)]
    got = quality.statistics([t.encode() for t in texts])
    for text, row in zip(texts, got.itertuples()):
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
    assert got["n_dup_lines"].tolist() == [0, 1, 0, 0, 0] and got["n_symbols"].tolist() == [0, 0, 0, 2, 0]


def test_quality_judges_every_row(docs, empty):
    ratio = quality.trusted_ratio(docs, docs.where("doc_id = 1"))
    assert quality.judge(docs, ratio).count() == docs.count()
    assert quality.judge(empty, quality.trusted_ratio(empty, empty)).count() == 0


def test_signatures_estimate_overlap():
    a = story(5, 600)
    b = [("new%d" % i if i % 50 == 7 else w) for i, w in enumerate(a)]
    hashes, weights, owner = near_duplicates.shingles([" ".join(t).encode() for t in (a, b)])
    one, two = (set(hashes[owner == k]) for k in (0, 1))
    signed = near_duplicates.signatures(hashes, weights, owner, 2)
    assert abs((signed[0] == signed[1]).mean() - len(one & two) / len(one | two)) < 0.15


def test_near_duplicates_share_a_class(docs, empty):
    got = [(r.doc_id, r.class_id) for r in near_duplicates.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, 1), (2, 1), (3, 3), (3, 3), (3, 3), (4, 4), (5, 5), (6, 6), (None, 1), (7, 7),
                                           (8, 6)], key=str)
    assert near_duplicates.without_duplicates(docs).count() == 7
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_lose_no_link_in_a_large_group(spark):
    """Copies with so many changes that some resemble few of the others, as a brute-force comparison finds them."""
    base, rng = story(30, 300), np.random.default_rng(31)
    texts = []
    for n in range(150):
        changed = set(rng.choice(300, int(rng.integers(2, 9)), replace=False).tolist())
        texts.append([f"new{n}x{i}" if i in changed else w.strip(".") for i, w in enumerate(base)])
    sets = [{tuple(t[i:i + 5]) for i in range(296)} for t in texts]
    group = list(range(150))
    for i in range(150):
        for j in range(i):
            if group[i] != group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert 1 < len(set(group)) < 150
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(group))


def test_near_duplicates_may_differ_in_a_long_word(spark):
    """Tables of short numbers with another 64-digit key each: 41 of 51 shingles are shared."""
    rng, rows = np.random.default_rng(32), []
    for n in range(0, 80, 2):
        table = [str(x) for x in rng.integers(10, 100, 50)]
        for i in (n, n + 1):
            table[25] = "".join(rng.choice(list("0123456789abcdef"), 64))
            rows.append((i, " ".join(table)))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(80)}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_contamination_finds_exact_windows_only(spark, docs, empty):
    a = story(1)
    items = spark.createDataFrame([(1, " ".join(a[10:40])), (2, "One TWO"), (3, None), (4, " ".join(story(9, 40)))],
                                  "item_id long, text string")
    got = {(r.doc_id, r.n_hit, tuple(r["items"])) for r in
           contamination.verdicts(contamination.contamination(docs, items)).where("n_hit > 0").collect()}
    assert got == {(1, 30, ("1",)), (2, 30, ("1",)), (None, 30, ("1",)), (6, 2, ("2",)), (8, 2, ("2",))}
    assert contamination.contamination(empty, items).count() == 0


def test_short_items_match_by_proximity(spark):
    item = [w.strip(".") for w in story(33, 13)]
    docs = spark.createDataFrame([(1, " ".join(item[::-1])), (2, " ".join(item[:2]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "alpha beta")], "item_id long, text string")
    got = {r.doc_id: (r.spans, r.near_items) for r in contamination.contamination(docs, items).collect()}
    assert got == {1: (None, ["1"]), 2: (None, None)}


def test_secrets_are_located_and_live_ones_redacted(spark, empty):
    key, live = "EXAMPLEKEY123", "q8Zk2LmNw0"
    rows = [(i, f"\U0001f600 Password: {key} end", f"owner{i}") for i in range(6)]
    rows += [(10, f"token='{live}' and token=abc", "owner1"), (11, None, None), (12, "secret: token: abcdefgh", "o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.secret_spans(docs).collect()}
    assert spans[0] == [("assign", 2, 25)] and spans[10] == [("assign", 0, 17)] and spans[11] == spans[12] == []
    texts = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    assert key in texts[0] and texts[11] is None and texts[10] == f"{secrets.REDACTED}' and token=abc"
    assert secrets.redacted(empty).count() == 0


def test_rates_meet_the_targets(spark, empty):
    rows = [(i, " ".join(story(i, 60)), "ab") for i in range(30)]
    rows += [(i, " ".join(story(i, 60)).translate(str.maketrans("abcdefghij", "qrstuvwxyz")), "yz") for i in range(30, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = mixing.document_rates(docs, docs, weights=np.array([0.5, 0.5])).groupBy("domain").sum("rate").collect()
    assert sorted(round(r[1]) for r in got) == [30, 30]
    assert mixing.mixed(empty, empty).count() == 0


def test_repeats_go_but_their_first_place_stays(spark, docs, empty):
    passage, own = " ".join(story(20, 63)), [" ".join(story(s, 45)) for s in (21, 22)]
    texts = [(1, f"{own[0]} {passage}"), (2, f"{passage} {own[1]}"), (3, None), (4, "Short. Short. Short. Short.")]
    got = {r.doc_id: r.text for r in repeated_spans.without_repeats(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: texts[0][1], 2: own[1], 3: None, 4: texts[3][1]}
    assert repeated_spans.without_repeats(docs).count() == docs.count()
    assert repeated_spans.without_repeats(empty).count() == 0


def test_a_passage_without_sentence_breaks_goes_wherever_it_starts(spark):
    passage = [w.strip(".") for w in story(23, 80)]
    for lead in (1, 5, 12, 19):
        own = [[w.strip(".") for w in story(s, 30 + lead)] for s in (24, 25)]
        texts = [(1, " ".join(own[0][:30] + passage)), (2, " ".join(own[1] + passage + own[0][30:]))]
        got = {r.doc_id: r for r in repeated_spans.without_repeats(
            spark.createDataFrame(texts, "doc_id long, text string")).collect()}
        left = got[2].text.split()
        assert got[1].text == texts[0][1] and left[:len(own[1])] == own[1] and left[-lead:] == own[0][30:]
        assert len(left) - len(own[1]) - lead == 80 - got[2].removed_words < 30


def test_a_passage_goes_however_its_lines_are_wrapped(spark):
    passage = [w.strip(".") for w in story(26, 200)]
    own = [[w.strip(".") for w in story(s, 33)] for s in (27, 28)]
    one, two = ("\n".join(" ".join(text[i:i + width]) for i in range(0, len(text), width))
                for text, width in ((own[0] + passage, 11), (own[1] + passage, 14)))
    got = {r.doc_id: r for r in repeated_spans.without_repeats(
        spark.createDataFrame([(1, one), (2, two)], "doc_id long, text string")).collect()}
    assert got[1].text == one and got[2].text.split()[:33] == own[1] and got[2].removed_words > 170


def test_a_passage_from_mid_sentence_to_mid_sentence_goes(spark):
    names = [w.strip(".") for w in story(29, 52)]
    passage = " ".join(w + "." * (i in (9, 25, 41)) for i, w in enumerate(names))
    texts = [(1, f"One starts {passage} ends one."), (2, f"Another begins here {passage} stops.")]
    got = {r.doc_id: r for r in repeated_spans.without_repeats(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[1].text == texts[0][1] and got[2].removed_words == 32


def test_toxicity_sees_through_disguise(spark, docs, empty):
    texts = [(1, "you 1d10t"), (2, "an idiot proof plan"), (3, None), (4, "a fine day")]
    got = toxicity.scored(spark.createDataFrame(texts, "doc_id long, text string"), {"idiot": 9.0}).collect()
    assert [r.toxicity >= toxicity.TOXIC for r in got] == [True, False, False, False]
    assert toxicity.learn_lexicon(empty.selectExpr("text", "1 as toxic")) == {}
    assert toxicity.scored(docs, {}).count() == docs.count()


def test_language_spans_follow_a_switch(spark, docs):
    other = str.maketrans("abcdefghij", "qrstuvwxyz")
    rows = [(" ".join(story(s, 80)), "ab") for s in range(9)] + [(" ".join(story(s, 80)).translate(other), "yz") for s in range(9)]
    model = ngrams.log_shares(ngrams.corpus_counts(spark.createDataFrame(rows, "text string, lang string"), "text", "lang"))
    mixed = " ".join(story(50, 30)) + " " + " ".join(story(51, 20)).translate(other)
    found = languages.identified(spark.createDataFrame([(mixed,), (None,), ("12 !",)], "text string"), model).collect()
    assert [[(s.lang, s.first, s.end) for s in r.language.spans] for r in found] == [[("ab", 0, 30), ("yz", 30, 50)], [], []]
    assert [r.language.lang for r in found] == ["ab", "und", "und"]
    assert languages.identified(docs, {}).count() == docs.count()


def test_licences_by_passage_and_phrase(spark, docs, empty):
    texts = [("Licensed under the Apache License, Version 2.0.",), ("CC-BY cc by; the licence under the version",), (None,)]
    small = spark.createDataFrame(texts, "text string")
    got = [r.licence for r in licenses.scanned(small, licenses.word_rarity(small)).collect()]
    assert [(r.labels, r.n_base, r.last_word) for r in got] == [("apache-2.0", 0, None), ("cc-by", 2, 2), ("", 0, None)]
    assert licenses.scanned(docs, licenses.word_rarity(empty)).count() == docs.count()


def test_licences_do_not_crowd_each_other_out():
    passages = [passage.encode().split() for _, passage, _ in licenses.TEMPLATES]
    rarity = {w: 1 + len(w) / 10 for passage in passages for w in passage}
    every = [w for passage in passages for w in [*passage, b"and", b"then"]]
    assert licenses.TemplateIndex(rarity).matches(every) == {label: 1.0 for label, _, _ in licenses.TEMPLATES}


def test_main_text_by_markup_and_by_repeats(spark):
    menu = "".join(f"<p>menu entry number {i} of this very site</p>" for i in range(4))
    page = "<html><nav>x</nav><article><h1>T &amp; U</h1><p>a\n b<br>c<div class='ad'>buy</div><script>'</p>'</script></article>y"
    rows = [(1, "http://a.org/1", page), (2, "http://a.org/2", f"<body>{menu}<p>first own text</p></body>"),
            (3, "http://a.org/3", f"<body>{menu}<p>second own text</p></body>"), (4, None, None), (5, "x", "")]
    got = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "T & U\na b c", 2: "first own text", 3: "second own text", 4: "", 5: ""}


@pytest.mark.parametrize("page, text", [
    ('<div class="site-content has-sidebar"><article><p>Text</article></div>', ["Text"]),
    ('<div class="site-content has-sidebar"><p>Text</div><div class="site-footer">x</div>', ["Text"]),
    ('<div class="sidebar"><article><p>Text<p class="ad">x</p></article>y</div>z', ["Text"]),
    ('<aside><main><p>Text</main>y</aside>', ["Text"]),
    ('<form><p>Text</p><label>Name</label><select><option>x</select></form>', ["Text"]),
    ('<p>The text<div id="comments"><article>one remark</article><article>two remarks</article></div>', ["The text"]),
    ('<article><header><h1>Title</h1></header><section id="related-work"><h2 id="search">Head</h2>Text</section></article>',
     ["Title", "Head", "Text"]),
    ('<article><pre><span class="token comment"># why</span> code</pre></article>', ["# why code"]),
    ('<article><p class="ad">Buy<p>Text<p class="ad"><b>Buy<div>More</div></article>', ["Text", "More"]),
    ('<ul><li class="ad">Buy<li>One<ul><li class="ad">Buy</ul>Two</ul>', ["One", "Two"]),
    ('<dl><dt class="ad">Buy<dd>One</dl><table><tr class="ad"><td>Buy<tr><td class="ad">Buy<td>Two</table>', ["One", "Two"]),
])
def test_markup_rules_keep_the_text_of_an_article(page, text):
    assert main_text.blocks(page)[0] == text


def test_copies_and_quoted_articles_keep_their_text(spark):
    menu = "".join(f"<p>menu entry number {i} of this very site</p>" for i in range(4))
    own = [" ".join(story(s, 40)) for s in range(60, 64)]
    teaser = " ".join(own[0].split()[:20])
    texts = [own[0], own[0], own[1], own[2], f"{own[3]} {teaser}"]
    rows = [(i, f"http://a.org/{i}", f"<body>{menu}<p>{text}</p><p>all of us at this site thank you</p></body>")
            for i, text in enumerate(texts)] + [(9, "http://b.org/1", f"<p>{own[0]}"), (10, "http://b.org/1?print", f"<p>{own[0]}")]
    got = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(texts)) | {9: own[0], 10: own[0]}
