"""Jobs without reference SQL, checked against plain-Python recomputations on sf0.01."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from logweave.plans import activations, audit, people, text, weblogs
from tests.conftest import rows


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def doc_of(raw: bytes | None):
    if raw is None:
        return None
    try:
        return json.loads(raw.decode("utf-8", errors="replace"))
    except ValueError:
        return None


def screen_name(d):
    if not isinstance(d, dict) or not isinstance(d.get("user"), dict):
        return None
    s = d["user"].get("screen_name")
    return s if isinstance(s, str) else None


@pytest.mark.parametrize("job,exact_job,key", [
    ("user_distinct_ips_approx", "user_distinct_ips", "distinct_ips"),
])
def test_approximate_distinct_within_five_percent(spark, sf001, job, exact_job, key):
    approx = {r[0]: r[1] for r in rows(getattr(weblogs, job)(spark, sf001))}
    exact = {r[0]: r[2] for r in rows(getattr(weblogs, exact_job)(spark, sf001))}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_words_within_five_percent(spark, sf001):
    exact = text.word_counts(spark, sf001).count()
    approx = rows(text.distinct_words_approx(spark, sf001))[0][0]
    assert abs(approx - exact) <= 0.05 * exact


def test_top_models_approx_follows_the_error_rule(spark, sf001):
    exact = dict(rows(activations.model_counts(spark, sf001)))
    got = dict(rows(activations.top_models_approx(spark, sf001)))
    fifth = sorted(exact.values(), reverse=True)[4]
    assert len(got) == 5
    assert all(m in got for m, c in exact.items() if c > 1.02 * fifth)
    assert all(exact[m] >= 0.98 * fifth and abs(got[m] - exact[m]) <= 0.02 * exact[m] for m in got)


def test_resent_files_match_python(spark, sf001):
    files = collections.defaultdict(set)
    times = {}
    for r in table(sf001, "weblog_lines"):
        files[r["file_name"]].add((r["line_no"], r["value"]))
        times[r["file_name"]] = min(times.get(r["file_name"], r["file_time"]), r["file_time"])
    first = {}
    want = set()
    for name in sorted(files, key=lambda f: (times[f], f)):
        content = frozenset(files[name])
        if content in first:
            want.add((name, first[content], len(content)))
        else:
            first[content] = name
    assert set(rows(weblogs.weblog_resent_files(spark, sf001))) == want


def test_late_lines_match_python(spark, sf001):
    parsed = rows(weblogs.parse_weblog(
        weblogs.weblog_lines(spark, sf001).select("file_name", "file_time", "line_no", "value"))
        .select("file_name", "file_time", "line_no", "event_time"))
    by_file = collections.defaultdict(list)
    file_time = {}
    for f, t, n, e in parsed:
        by_file[f].append((n, e))
        file_time[f] = min(file_time.get(f, t), t)
    want, seen_max = set(), None
    for f in sorted(by_file, key=lambda x: (file_time[x], x)):
        mark = None if seen_max is None else seen_max - dt.timedelta(minutes=10)
        for n, e in by_file[f]:
            if mark is not None and e < mark:
                want.add((f, n, e, mark))
        top = max(e for _, e in by_file[f])
        seen_max = top if seen_max is None else max(seen_max, top)
    assert set(rows(weblogs.late_log_lines(spark, sf001))) == want


def test_parse_and_quarantine_cover_every_line(spark, sf001):
    lines = weblogs.weblog_lines(spark, sf001).count()
    assert weblogs.weblog_parse(spark, sf001).count() + weblogs.weblog_quarantine(spark, sf001).count() == lines
    msgs = len(table(sf001, "audit_messages"))
    assert audit.audit_records(audit.audit_messages(spark, sf001)).count() + \
        audit.audit_quarantine(spark, sf001).count() == msgs
    docs = len(table(sf001, "person_json"))
    assert people.person_profiles(spark, sf001).count() + people.person_quarantine(spark, sf001).count() == docs


def test_replay_dedup_keeps_one_row_per_distinct_valid_value(spark, sf001):
    valid = audit.valid_rows(audit.audit_messages(spark, sf001))
    offsets = {(r[0], r[1]) for r in rows(valid.select("partition", "offset"))}
    values = collections.defaultdict(list)
    for r in table(sf001, "audit_messages"):
        if (r["partition"], r["offset"]) in offsets:
            values[r["value"]].append((r["partition"], r["offset"]))
    got = {(r[0], r[1]) for r in rows(audit.audit_replay_dedup(spark, sf001))}
    assert got == {min(v) for v in values.values()}


def test_hourly_and_daily_weblog_counts_agree_with_parse(spark, sf001):
    parsed = rows(weblogs.weblog_parse(spark, sf001).select("user_id", "event_time", "path"))
    kb = collections.Counter()
    daily = collections.defaultdict(collections.Counter)
    for user, t, path in parsed:
        p = path.split("?", 1)[0]
        if p.startswith("/KBDOC-") and p.endswith(".html") and p[7:-5].isdigit() and p[7:-5].isascii():
            kb[t.replace(minute=0, second=0, microsecond=0)] += 1
        if user is not None and ".htm" in path:
            daily[t.date()][user] += 1
    assert dict(rows(weblogs.hourly_kb_requests(spark, sf001))) == dict(kb)
    want = set()
    for day, users in daily.items():
        for rank, (u, n) in enumerate(sorted(users.items(), key=lambda x: (-x[1], x[0]))[:3], 1):
            want.add((day, rank, u, n))
    assert set(rows(weblogs.daily_top_users(spark, sf001))) == want


def test_activation_files_parse_consistently(spark, sf001):
    per_file = {r[0]: (r[1], r[2]) for r in rows(activations.activations_per_file(spark, sf001))}
    bad = {r[0] for r in rows(activations.xml_bad_files(spark, sf001))}
    assert bad == {f for f, (ok, _) in per_file.items() if not ok}
    extract = collections.Counter(r[0] for r in rows(activations.activation_models_extract(spark, sf001)))
    assert {f: n for f, (ok, n) in per_file.items() if ok and n} == dict(extract)
    targets = activations.activation_targets(spark, sf001).count()
    unknown = sum(r[1] for r in rows(activations.unknown_models(spark, sf001)))
    assert targets + unknown == sum(extract.values())
    assert sum(r[1] for r in rows(activations.target_counts(spark, sf001))) == targets


def test_per_user_estimates_hold_the_bound_at_larger_scale(spark, data_root):
    folder = str(data_root / "sf0.1")
    approx = {r[0]: r[1] for r in rows(weblogs.user_distinct_ips_approx(spark, folder))}
    exact = {r[0]: r[2] for r in rows(weblogs.user_distinct_ips(spark, folder))}
    assert approx.keys() == exact.keys()
    assert max(abs(approx[k] - v) / v for k, v in exact.items()) <= 0.05


def test_activations_by_postal_code_match_python(spark, sf001):
    import xml.etree.ElementTree as ET
    latest = {}
    for r in sorted(table(sf001, "account_lines"), key=lambda r: (r["file_name"], r["line_no"])):
        f = r["value"].rstrip(",").split(",") if r["value"].rstrip(",") else ([""] if r["value"] == "" else [])
        if len(f) >= 9:
            latest[f[0]] = f[8]
    want = collections.Counter()
    for r in table(sf001, "activation_files"):
        try:
            root = ET.fromstring(r["xml"])
        except ET.ParseError:
            continue
        for el in root.iter("activation"):
            acc = el.find("account")
            if acc is not None and "".join(acc.itertext()).strip() in latest:
                want[latest["".join(acc.itertext()).strip()]] += 1
    assert dict(rows(activations.activations_by_postal_code(spark, sf001))) == dict(want)


def signed_in(spark, folder) -> dict[str, list[dt.datetime]]:
    """Request times of every signed-in user, in order."""
    times = collections.defaultdict(list)
    for user, t in rows(weblogs.weblog_parse(spark, folder, quarantine=False).select("user_id", "event_time")):
        if user is not None:
            times[user].append(t)
    return {user: sorted(ts) for user, ts in times.items()}


def test_visits_match_python(spark, sf001):
    want = []
    for user, times in signed_in(spark, sf001).items():
        visit = []
        for t in times:
            if visit and t - visit[-1] >= dt.timedelta(minutes=30):
                want.append((user, visit[0], visit[-1], len(visit)))
                visit = []
            visit.append(t)
        want.append((user, visit[0], visit[-1], len(visit)))
    assert sorted(rows(weblogs.weblog_sessions(spark, sf001))) == sorted(want)


def test_a_visit_ends_at_a_pause_of_exactly_the_gap(spark):
    start = dt.datetime(2025, 6, 1, 23, 50)
    minutes = [0, 29, 29, 59, 88, 117, 147]
    parsed = spark.createDataFrame([("7", start + dt.timedelta(minutes=m)) for m in minutes] + [(None, start)],
                                   "user_id string, event_time timestamp")
    got = sorted(rows(weblogs.visits(parsed)))
    assert [((a - start).seconds // 60, (b - start).seconds // 60, n) for _, a, b, n in got] == [
        (0, 29, 3), (59, 117, 3), (147, 147, 1)]


def test_user_retention_matches_python(spark, sf001):
    want = collections.Counter()
    for times in signed_in(spark, sf001).values():
        first = times[0].date()
        want.update((first, (day - first).days) for day in {t.date() for t in times})
    assert {r[:2]: r[2] for r in rows(weblogs.weblog_user_retention(spark, sf001))} == dict(want)


def test_activations_of_unknown_accounts_match_python(spark, sf001):
    import xml.etree.ElementTree as ET
    known = set()
    for r in table(sf001, "account_lines"):
        fields = r["value"].rstrip(",").split(",")
        if len(fields) >= 9:
            known.add(fields[0])
    found = collections.defaultdict(list)
    for r in table(sf001, "activation_files"):
        try:
            root = ET.fromstring(r["xml"])
        except ET.ParseError:
            continue
        for el in root.iter("activation"):
            model, account = ("".join("".join(c.itertext()) for c in el.findall(tag)).replace("\r", "").replace("\n", "")
                              for tag in ("model", "account"))
            if account not in known:
                found[model].append(account)
    want = {(model, len(accounts), len(set(accounts))) for model, accounts in found.items()}
    assert want and set(rows(activations.activation_account_gaps(spark, sf001))) == want


def test_entity_history_has_no_gaps_and_ends_in_the_latest_state(spark, sf001):
    columns = ["id", "version", "valid_from", "valid_to"]
    history = audit.audit_entity_history(spark, sf001)
    spans = collections.defaultdict(list)
    for entity, version, start, end in sorted(rows(history.select(*columns)), key=lambda r: r[:2]):
        spans[entity].append((version, start, end))
    for versions in spans.values():
        assert [v[0] for v in versions] == list(range(1, len(versions) + 1))
        assert [v[2] for v in versions] == [*(v[1] for v in versions[1:]), None]
        assert [v[1] for v in versions] == sorted(v[1] for v in versions)
    last = rows(history.where("valid_to is null").select(*audit.AUDIT_COLUMNS))
    assert sorted(last, key=repr) == sorted(rows(audit.audit_entity_latest(spark, sf001)), key=repr)
    assert sum(map(len, spans.values())) == audit.audit_replay_dedup(spark, sf001).count()
