"""Linked users, automation and changed fields, against plain-Python recomputations."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from logweave.operators.graphs import connected
from logweave.plans import audit, users, weblogs
from tests.conftest import rows


def smallest_reachable(edges: list[tuple]) -> dict:
    around = collections.defaultdict(set)
    for a, b in edges:
        around[a].add(b)
        around[b].add(a)
    root = {}
    for node in sorted(around):
        todo = [node]
        while todo:
            at = todo.pop()
            if at not in root:
                root[at] = node
                todo += around[at]
    return root


def test_connected_groups(spark):
    draw = random.Random(5)
    order = draw.sample(range(40), 40)
    chain = list(zip(order, order[1:]))  # a long chain in random order
    hub = [(100, 101 + i) for i in range(50)]
    loose = [(draw.randrange(200, 260), draw.randrange(200, 260)) for _ in range(35)]
    edges = chain + hub + loose + [(300, 300), (301, 302), (302, 301), (301, 302)]
    got = connected(spark.createDataFrame(edges, "a int, b int"))
    assert sorted(rows(got)) == sorted(smallest_reachable(edges).items())


def test_connected_without_edges(spark):
    assert rows(connected(spark.createDataFrame([], "a string, b string"))) == []


def test_linked_users(spark, sf001):
    requests = rows(weblogs.parse_weblog(weblogs.weblog_lines(spark, sf001)).select("user_id", "ip"))
    root = smallest_reachable([((0, u), (1, ip)) for u, ip in requests if u is not None])
    groups = {name: group[1] for (kind, name), group in root.items() if kind == 0}
    size = collections.Counter(groups.values())
    assert sorted(rows(users.linked_users(spark, sf001))) == sorted((u, g, size[g]) for u, g in groups.items())


def test_user_ids_that_look_like_addresses(spark):
    got = users.users_by_address(spark.createDataFrame(
        [("1.1.1.1", "9.9.9.9"), ("7", "1.1.1.1"), ("007", "2.2.2.2"), ("07", "2.2.2.2"), ("07", "2.2.2.2")],
        "user_id string, ip string"))
    assert sorted(rows(got)) == [("007", "007", 2), ("07", "007", 2), ("1.1.1.1", "1.1.1.1", 1), ("7", "7", 1)]


def test_automated_users(spark, scratch):
    # Log lines made up for the test: a script, a busy person with many addresses, a person, and a named program.
    def line(user: str, ip: str, day: int, hour: int, agent: str) -> str:
        return f'{ip} - {user} [{day:02d}/Jun/2025:{hour:02d}:00:00 +0000] "GET /a.htm HTTP/1.1" 200 10 "-" "{agent}"'

    lines = [line("script", f"10.0.0.{h % 4}", d, h, "Mozilla/5.0") for d in (1, 2, 3) for h in range(24)]
    lines += [line("shared", f"10.1.{d}.{h}", d, h, "Mozilla/5.0") for d in (1, 2, 3) for h in range(24)]
    lines += [line("person", "10.2.0.1", d, h, "Mozilla/5.0") for d in range(1, 9) for h in range(9, 17)]
    lines += [line("fetcher", "10.3.0.1", d, 4, "curl/8.5.0") for d in range(1, 26)]
    lines += [line("once", "10.4.0.1", 1, 4, "curl/8.5.0"), line("-", "10.0.0.1", 1, 1, "curl/8.5.0"), "broken"]
    (spark.createDataFrame([("f", i, v) for i, v in enumerate(lines, 1)], "file_name string, line_no int, value string")
     .write.parquet(f"{scratch}/weblog_lines.parquet"))
    got = users.automated_users(spark, scratch).select("user_id", "requests", "days", "busy_days", F.round("addresses", 6), "reason")
    assert sorted(rows(got)) == [("fetcher", 25, 25, 0, 1.0, "agent names a program"),
                                 ("script", 72, 3, 3, 4.0, "round the clock from few addresses")]


def test_field_changes(spark, sf001):
    history = audit.entity_history(audit.audit_messages(spark, sf001)).checkpoint()
    versions = {(r["id"], r["version"]): r.asDict() for r in history.collect()}
    want = []
    for (entity, version), new in versions.items():
        old = versions.get((entity, version - 1))
        want += [(entity, version, f, old[f], new[f], new["valid_from"], new["userId"], new["action"])
                 for f in audit.CHANGING_FIELDS if old and old[f] != new[f]]
    got = [tuple(r) for r in audit.audit_field_changes(spark, sf001).collect()]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)


def test_applied_field_changes_give_the_latest_state(spark, sf001):
    messages = audit.audit_messages(spark, sf001)
    history = audit.entity_history(messages).checkpoint()
    state = {r["id"]: {f: r[f] for f in audit.CHANGING_FIELDS} for r in history.where("version = 1").collect()}
    for change in audit.field_changes(history).orderBy("id", "version").collect():
        assert state[change["id"]][change["field"]] == change["old_value"]
        state[change["id"]][change["field"]] = change["new_value"]
    latest = audit.audit_entity_latest(spark, sf001).collect()
    assert state == {r["id"]: {f: r[f] for f in audit.CHANGING_FIELDS} for r in latest}


def test_versions_are_sent_on_once(spark):
    """An entity made up for the test has more versions than are compared together, another one has a single version."""
    fields = [F.lit(None).cast("string").alias(c) for c in audit.CHANGING_FIELDS if c != "code1"]
    versions = spark.range(1, 2501).select(F.lit("busy").alias("id"), F.col("id").cast("int").alias("version")).union(
        spark.range(1).select(F.lit("quiet"), F.lit(1)))
    history = versions.select("*", F.current_timestamp().alias("valid_from"), F.lit("u").alias("userId"), F.lit("a").alias("action"),
                              F.floor(F.col("version") / 2).cast("string").alias("code1"), *fields)
    assert audit.in_spans(history).count() == 2501 + 2500 // audit.VERSIONS_TOGETHER
    got = rows(audit.field_changes(history).select("id", "version", "field", "old_value", "new_value"))
    assert sorted(got) == [("busy", v, "code1", str(v // 2 - 1), str(v // 2)) for v in range(2, 2501, 2)]
