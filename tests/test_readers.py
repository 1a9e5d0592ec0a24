"""Jobs on what users read and do over time, against plain-Python recomputations."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import itertools
import math
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from logweave.functions.xml import activation_fields
from logweave.operators.pairs import shared_groups
from logweave.operators.timelines import nearest_in_time
from logweave.plans import accounts, readers, text, weblogs
from tests.conftest import rows


@pytest.fixture(scope="module")
def requests(spark, sf001) -> list[tuple]:
    """Valid log lines: file_name, line_no, user_id, event_time, path before '?', bytes."""
    parsed = weblogs.parse_weblog(weblogs.weblog_lines(spark, sf001))
    return rows(parsed.select("file_name", "line_no", "user_id", "event_time", F.substring_index("path", "?", 1), "bytes"))


@pytest.fixture(scope="module")
def made(spark, sf001) -> list[tuple]:
    """Activations: user_id, activated_at, file_name, ordinal, model."""
    out = []
    for name, xml in rows(spark.read.parquet(f"{sf001}/activation_files.parquet").select("file_name", "xml")):
        _, models, users, times = activation_fields(xml)
        out += [(user, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(t)), name, i, model)
                for i, (model, user, t) in enumerate(zip(models, users, times), 1) if re.fullmatch("[0-9]{1,10}", t or "")]
    return out


def document(path: str) -> str | None:
    found = re.fullmatch(r"/KBDOC-([0-9]+)\.html", path)
    return found and found[1]


@pytest.mark.parametrize("later", [False, True])
def test_nearest_row_in_time(spark, later):
    left = [(i, k, t) for i, (k, t) in enumerate(itertools.product(["a", "b", "c", None], [0, 5, 700, 701, 5000, None]))]
    right = [("a", 5, 1), ("a", 5, 2), ("a", 701, 3), ("b", 4999, 4), ("b", 5001, 5), (None, 5, 6), ("c", None, 7)]
    times = "timestamp_seconds({})"
    got = nearest_in_time(
        spark.createDataFrame(left, "id int, k string, t int").withColumn("at", F.expr(times.format("t"))),
        spark.createDataFrame(right, "k string, s int, tie int").withColumn("when", F.expr(times.format("s"))),
        "k", "at", "when", "match", later=later, ties=["tie"])
    want = []
    for i, k, t in left:
        fit = [r for r in right if None not in (k, t, r[1]) and r[0] == k and (r[1] >= t if later else r[1] <= t)]
        best = max(fit, key=lambda r: (-r[1] if later else r[1], r[2]), default=None)
        want.append((i, best and best[2]))
    assert sorted(rows(got.select("id", "match.tie"))) == want


@pytest.mark.parametrize("block", [3, 1000])
def test_items_of_shared_groups(spark, block):
    held = {g: {i for i in range(1, 30) if i % g == 0 or g == 1} for g in range(1, 8)}
    table = spark.createDataFrame([(g, i) for g, items in held.items() for i in items] * 2 + [(None, 1), (1, None)],
                                  "g int, i int")
    want = collections.Counter(p for items in held.values() for p in itertools.combinations(sorted(items), 2))
    assert {(a, b): n for a, b, n in rows(shared_groups(table, "g", "i", block))} == dict(want)


def test_related_documents(spark, sf001, requests):
    read = collections.defaultdict(set)
    for _, _, user, _, path, _ in requests:
        if user is not None and document(path):
            read[user].add(document(path))
    shared = collections.Counter(p for docs in read.values() for p in itertools.permutations(docs, 2))
    ranked = collections.defaultdict(list)
    for (doc, other), n in shared.items():
        ranked[doc].append((-n, other))
    want = [(doc, rank, other, -n) for doc, found in ranked.items() for rank, (n, other) in enumerate(sorted(found)[:5], 1)]
    assert sorted(rows(readers.kb_related_docs(spark, sf001))) == sorted(want)


def test_support_demand(spark, sf001, requests, made):
    read = collections.defaultdict(list)
    for _, _, user, at, path, _ in sorted(requests, key=lambda r: r[3]):
        if document(path):
            read[user].append(at)
    want = collections.defaultdict(lambda: [0, 0])
    for user, at, _, _, model in made:
        i = bisect.bisect_left(read[user], at)
        want[model][0] += 1
        want[model][1] += i < len(read[user]) and read[user][i] < at + dt.timedelta(days=7)
    assert sorted(rows(readers.activation_support_demand(spark, sf001))) == sorted((m, *n) for m, n in want.items())


def test_active_model(spark, sf001, requests, made):
    owned = collections.defaultdict(list)
    for user, *activation in sorted(made):
        owned[user].append(tuple(activation))
    want = []
    for name, line, user, at, _, _ in requests:
        if user is not None:
            last = bisect.bisect_right(owned[user], at, key=lambda a: a[0]) - 1
            found = owned[user][last] if last >= 0 else (None,) * 4
            want.append((name, line, user, at, found[3], found[0]))
    assert sorted(rows(readers.request_active_model(spark, sf001)), key=repr) == sorted(want, key=repr)


def test_size_quantiles_within_the_stated_error(spark, sf001, requests):
    sizes = collections.defaultdict(list)
    for _, _, _, at, path, size in requests:
        if size is not None:
            sizes[path, "day", at.date()].append(size)
            sizes[path, "month", at.date().replace(day=1)].append(size)
    got = rows(readers.path_size_quantiles(spark, sf001))
    assert {r[:4] for r in got} == {(*key, len(own)) for key, own in sizes.items()}
    for path, period, start, n, *found in got:
        own = sorted(sizes[path, period, start])
        for q, value in zip((0.5, 0.95, 0.99), found):
            assert bisect.bisect_left(own, value) <= (q + 0.01) * n and bisect.bisect_right(own, value) >= (q - 0.01) * n


def test_active_users_of_every_span(spark, sf001, requests):
    active = collections.defaultdict(set)
    for _, _, user, at, _, _ in requests:
        if user is not None:
            active[at.date()].add(user)
    want = [(a, b, len(set().union(*(users for day, users in active.items() if a <= day <= b))))
            for a, b in itertools.combinations_with_replacement(sorted(active), 2)]
    assert sorted(rows(readers.active_users_any_range(spark, sf001))) == want


def test_steps_of_visits(spark, sf001, requests):
    by_user = collections.defaultdict(list)
    for _, _, user, at, path, _ in requests:
        if user is not None:
            by_user[user].append((at, path))
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for own in by_user.values():
        own.sort()
        cuts = [0, *(i for i in range(1, len(own)) if own[i][0] - own[i - 1][0] >= dt.timedelta(minutes=30)), len(own)]
        for a, b in itertools.pairwise(cuts):
            visit, done, at = own[a:b], 0, dt.datetime.min
            kinds = [lambda p: ".htm" in p and not document(p), document, lambda p: ".jpg" in p]
            while done < 3 and (later := [t for t, p in visit if t > at and kinds[done](p)]):
                done, at = done + 1, min(later)
            counts = want[visit[0][0].date()]
            for n in range(done + 1):
                counts[n] += 1
    assert sorted(rows(readers.visit_funnels(spark, sf001))) == sorted((day, *n) for day, n in want.items())


def test_search_index(spark, sf001, scratch):
    lines = rows(text.text_lines(spark, sf001).select("file_name", "value"))
    counts = collections.Counter((w, name) for name, value in lines for w in value.split(" ") if w)
    holding, files = collections.Counter(w for w, _ in counts), len({name for name, _ in lines})
    want = {(w, name, n, round(n * math.log(files / holding[w]), 9)) for (w, name), n in counts.items()}
    assert set(rows(text.text_search_index(spark, sf001, f"{scratch}/index"))) == want
    word, name = min(counts, key=lambda c: (holding[c[0]], c))
    assert text.search_files(spark, f"{scratch}/index", f"{word}  ", 1).first()["file_name"] == name


def one_edit_at_most(x: str, y: str) -> bool:
    start = next((i for i, (a, b) in enumerate(zip(x, y)) if a != b), min(len(x), len(y)))
    x, y = x[start:], y[start:]
    return x == y or x[1:] == y[1:] or x[1:] == y or x == y[1:]


def test_same_person(spark):
    """Invented people."""
    people = [("1", "Ann", "Lee", "Rome"), ("2", " ANN", "Lee ", "rome"), ("10", "Anne", "Lee", "Rome"),
              ("3", "Ann", "Leo", "Rome"), ("4", "An", "Leo", "Rome"), ("5", "Ann", "Lee", "Oslo"), ("6", "", "Lee", "Rome"),
              ("7", "José", "Paz", "Rome"), ("8", "José", "Paz", "Rome"), ("9", "Jose", "Paz", "Rome"),
              ("11", "nAn", "Lee", "Rome"), ("12", "Ann", None, "Rome")]
    got = accounts.same_person(spark.createDataFrame(people, "user_id string, first_name string, last_name string, city string"))
    assert sorted(rows(got)) == sorted([
        ("1", "2", 0), ("1", "10", 1), ("10", "2", 1), ("1", "3", 1), ("2", "3", 1), ("3", "4", 1), ("7", "8", 0),
        ("7", "9", 1), ("8", "9", 1)])


def test_same_person_equals_comparing_all(spark, sf001):
    latest = {}
    for name, line, value in sorted(rows(accounts.account_lines(spark, sf001))):
        f = value.rstrip(",").split(",")
        if len(f) >= 9:
            latest[f[0]] = tuple(unicodedata.normalize("NFC", x.lower()).strip(" ") for x in (f[3], f[4], f[6]))
    cities = collections.defaultdict(list)
    for user, (first, last, city) in latest.items():
        if first and last and city:
            cities[city].append((user, f"{first} {last}"))
    want = [(*sorted((a, b)), int(x != y)) for own in cities.values() for (a, x), (b, y) in itertools.combinations(own, 2)
            if one_edit_at_most(x, y)]
    assert sorted(rows(accounts.account_same_person(spark, sf001))) == sorted(want)
