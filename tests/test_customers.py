"""Account overview and erasure, against plain-Python recomputations."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest

from logweave.functions.xml import activation_fields, cut_activations
from logweave.plans import accounts, activations, customers, weblogs
from tests.conftest import rows


def test_account_overview(spark, sf001):
    per_user = collections.defaultdict(list)
    for user, at, path in rows(weblogs.parse_weblog(weblogs.weblog_lines(spark, sf001)).select("user_id", "event_time", "path")):
        per_user[user].append((at, re.fullmatch(r"/KBDOC-([0-9]+)\.html", path.split("?")[0])))
    devices = collections.defaultdict(list)
    for name, xml in rows(spark.read.parquet(f"{sf001}/activation_files.parquet").select("file_name", "xml")):
        _, models, names, times = activation_fields(xml)
        for i, (model, user, t) in enumerate(zip(models, names, times), 1):
            if re.fullmatch("[0-9]{1,10}", t or ""):
                devices[user].append((int(t), name, i, model))
    targets = {m: t for m, t, _ in rows(activations.resolve_lookup(activations.model_lookup(spark, sf001)))}
    want = []
    for user, first, last, *_ in rows(accounts.latest_accounts(accounts.account_lines(spark, sf001))):
        seen, made = per_user.get(user, []), devices.get(user, [])
        model = max(made)[3] if made else None
        want.append((user, first, last, len(seen), max((at for at, _ in seen), default=None),
                     len({d[1] for _, d in seen if d}), len(made), model, targets.get(model)))
    assert sorted(rows(customers.account_overview(spark, sf001)), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("xml, gone, want", [
    ("<a><activation x='>'><b/></activation> é <activation/></a>", [1], "<a> é <activation/></a>"),
    ("<a><activation x='/>'><b/></activation> é <activation/></a>", [2], "<a><activation x='/>'><b/></activation> é </a>"),
    ("<a><activation>1<activation/></activation>.</a>", [1], "<a><activation/>.</a>"),
    ("<a><activation>1<activation/></activation >.</a>", [2], "<a><activation>1</activation >.</a>"),
    ("<a><activation>1<g><activation>2</activation></g></activation></a>", [1, 2], "<a></a>"),
    ("<!--c--><activation>1<activation>2</activation></activation>", [1],
     "<!--c--><activations><activation>2</activation></activations>"),
    ("<a><activation/></a>", None, "<a><activation/></a>"),
    ("<a><activation>", [1], None), ("", [1], None), (None, None, None)])
def test_cut_activations(xml, gone, want):
    assert cut_activations(xml, gone) == want
    assert want is None or activation_fields(want)[0]


def test_account_erasure(spark, sf001, scratch):
    out, rejects = f"{scratch}/clean", f"{scratch}/rejects"
    got = sorted(rows(customers.account_erasure(spark, sf001, out, rejects)), key=repr)

    latest = {}
    lines = rows(spark.read.parquet(f"{sf001}/account_lines.parquet").select("file_name", "line_no", "value"))
    exports = [(f, n, v.rstrip(",").split(",")) for f, n, v in sorted(lines)]
    exports = [e for e in exports if len(e[2]) >= 9]
    for _, _, fields in exports:
        latest[fields[0]] = fields[2]

    def is_time(text: str) -> bool:
        try:
            return bool(re.fullmatch(r"[0-9-]{10} [0-9:]{8}", text) and dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            return False

    closed = {user for user, time in latest.items() if is_time(time)}
    want = [("account_lines", f, n, v[0]) for f, n, v in exports if v[0] not in closed]
    want += [("weblog_lines", f, n, u) for f, n, u in rows(
        weblogs.parse_weblog(weblogs.weblog_lines(spark, sf001)).select("file_name", "line_no", "user_id")) if u not in closed]
    files = rows(spark.read.parquet(f"{sf001}/activation_files.parquet").select("file_name", "xml"))
    kept = {name: [(i, u, m) for i, (m, u) in enumerate(zip(*activation_fields(xml)[1:3]), 1) if u not in closed]
            for name, xml in files if activation_fields(xml)[0]}
    want += [("activation_files", name, i, u) for name, acts in kept.items() for i, u, _ in acts]
    assert closed and got == sorted(want, key=repr)

    # The copies hold the same activations, other lines unchanged, and what is unreadable lies in the quarantine.
    clean = rows(spark.read.parquet(f"{out}/activation_files.parquet").select("file_name", "xml"))
    assert {n: list(zip(*activation_fields(x)[1:3])) for n, x in clean} == {
        n: [(m, u) for _, u, m in acts] for n, acts in kept.items()}
    for name in ("weblog_lines", "account_lines", "activation_files"):
        source, copy = (spark.read.parquet(f"{folder}/{name}.parquet") for folder in (sf001, out))
        assert copy.columns == source.columns
        if name != "activation_files":
            assert copy.exceptAll(source).isEmpty()
    assert spark.read.parquet(f"{rejects}/activation_files").count() == len(files) - len(kept)

    # Erasing again changes nothing.
    again = customers.account_erasure(spark, out, f"{scratch}/again", False)
    assert again.count() == len(got)
    for name in ("weblog_lines", "account_lines", "activation_files"):
        first, second = (spark.read.parquet(f"{folder}/{name}.parquet") for folder in (out, f"{scratch}/again"))
        assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
