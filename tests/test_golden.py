"""Small hand-made inputs with known answers, one or more per semantic rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.functions import dates, json, weblog
from logweave.functions.text import split_fields, utf16_length
from logweave.functions.xml import activation_models
from logweave.operators.messages import offset_ranges, seeded_max_sum
from logweave.operators.relational import count_matching, latest_per_key, sorted_values_by_key
from logweave.plans import accounts, activations, audit, people, text, weblogs
from logweave.plans.quarantine import BadInput, store_rejects
from tests.conftest import rows

WEBLOG = [
    "10.0.0.1 - 7 GET /KBDOC-1.html",
    "10.0.0.1 - 7 GET /cart.htm",
    "10.0.0.2 - 8 GET /logo.jpg",
    "10.0.0.3 - 8 GET /logo.jpg http://example.com/index.html",
    "10.0.0.4 - 007 GET /kbdoc-2.html",
    "10.0.0.5 - 9 GET /INDEX.HTM",
]

ACCOUNTS = [
    "7,x,x,Ada,Stone,x,x,x,9000",
    "8,x,x,Bo,,x,x,x,10000",
    "9,x,x,Cy,Reed,x,x,x,9000",
    "10,x,x",
]


def lines_df(spark, values, file_name="f1", file_time=None):
    t = file_time or dt.datetime(2025, 6, 1)
    data = [(file_name, t, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "file_name string, file_time timestamp, line_no int, value string")


# ------------------------------------------------------------------ splitting


def test_split_keeps_leading_and_inner_empties_and_drops_trailing(spark):
    df = spark.createDataFrame([("a b a",), ("a  b  ",), (" a",), ("",), ("  ",)], "value string")
    got = [r[0] for r in df.select(split_fields("value", " ")).collect()]
    assert got == [["a", "b", "a"], ["a", "", "b"], ["", "a"], [""], []]


def test_comma_split_keeps_quotes_and_empty_inner_fields(spark):
    df = spark.createDataFrame([('1,"Avel, Jr.",x,,',)], "value string")
    assert df.select(split_fields("value", ",")).first()[0] == ["1", '"Avel', ' Jr."', "x"]


def test_line_match_counts_fixture(spark):
    df = spark.createDataFrame([("a b a",), ("a  b  ",), (" a",), ("",), ("  ",)], "value string")
    r = count_matching(df, "value", {"a": "a", "b": "b"}).first()
    assert (r["a"], r["b"]) == (3, 2)


def test_line_match_counts_empty_table_is_zero(spark):
    df = spark.createDataFrame([], "value string")
    assert tuple(count_matching(df, "value", {"a": "a", "b": "b"}).first()) == (0, 0)


def test_utf16_length_counts_supplementary_characters_twice(spark):
    df = spark.createDataFrame([("ab",), ("é",), ("é",), ("\U0001F600",), ("",)], "value string")
    assert [r[0] for r in df.select(utf16_length("value")).collect()] == [2, 1, 2, 2, 0]


def test_word_counts_keep_empty_word_and_case(spark):
    df = spark.createDataFrame([("Data data data.",), ("",), ("   ",), (" x",)], "value string")
    got = dict(rows(text.count_words(df)))
    assert got == {"Data": 1, "data": 1, "data.": 1, "": 2, "x": 1}


# ------------------------------------------------------------------- web logs


def test_page_hits_are_text_ids_and_substring_matches(spark):
    got = sorted(rows(weblogs.page_hits(lines_df(spark, WEBLOG))))
    assert got == [("007", 1), ("7", 2), ("8", 1)]


def test_image_requests_take_text_before_first_space(spark):
    got = [r[2] for r in rows(weblogs.image_requests(lines_df(spark, WEBLOG + ["\t.jpg", "a.jpg"])))]
    assert got == ["10.0.0.2", "10.0.0.3", "\t.jpg", "a.jpg"]


def test_short_page_lines_are_quarantined(spark):
    df = lines_df(spark, ["x .htm", "a b .htm", ".htm  "])
    assert rows(weblogs.page_requests(df)) == [("f1", 2, "a", ".htm")]
    assert [r[1] for r in rows(weblogs.page_request_quarantine(df))] == [1, 3]


def test_account_hits_join_on_exact_text(spark):
    hits = weblogs.page_hits(lines_df(spark, WEBLOG))
    accts = accounts.parse_accounts(lines_df(spark, ACCOUNTS, "a.csv"))
    got = sorted(rows(hits.join(accts, "user_id").select("user_id", "hits", "first_name", "last_name")))
    assert got == [("7", 2, "Ada", "Stone"), ("8", 1, "Bo", "")]


def test_short_account_rows_are_quarantined(spark):
    q = rows(accounts.account_quarantine(lines_df(spark, ACCOUNTS, "a.csv")))
    assert [(r[1], r[2]) for r in q] == [(4, "10,x,x")]


def test_names_grouped_by_postal_code_sorted_with_duplicates(spark):
    recs = accounts.parse_accounts(lines_df(spark, ACCOUNTS + ["7,x,x,Ada,Stone,x,x,x,9000"], "a.csv"))
    got = sorted(rows(sorted_values_by_key(recs, "postal_code", F.struct("first_name", "last_name"), "names")))
    assert got == [("10000", (("Bo", ""),)),
                   ("9000", (("Ada", "Stone"), ("Ada", "Stone"), ("Cy", "Reed")))]


def test_latest_account_line_wins(spark):
    df = lines_df(spark, ["1,x,x,Old,N,x,x,x,111", "1,x,x,New,N,x,x,x,222"], "a.csv")
    got = rows(accounts.latest_accounts(df))
    assert got == [("1", "New", "N", "222", "a.csv", 2)]


# Made-up log lines for the test, including deliberately malformed ones.
COMBINED = [
    '10.0.0.1 - 7 [01/Jun/2025:06:42:14 +0200] "GET /KBDOC-00012.html?x=1 HTTP/1.1" 200 512 "-" "Agent One/1.0 (x)"',
    '10.0.0.2 - - [31/Jun/2025:06:42:14 +0000] "GET /a.htm HTTP/1.1" 200 5 "-" "A"',
    '10.0.0.2  - - [01/Jun/2025:06:42:14 +0000] "GET /a.htm HTTP/1.1" 200 5 "-" "A"',
    '10.0.0.3\t-\t-\t[01/Jun/2025:06:42:14 +0000] "GET /a.htm HTTP/1.1" 200 5 "-" "A"',
    '',
    '::1 - 8 [01/jun/2025:06:42:14 +0000] "GET /a.htm HTTP/1.1" 304 - "https://r.example/x.htm" "B"',
    '::1 - 8 [01/Jun/2025:06:42:14 -0130] "POST /kbdoc-1.html HTTP/1.1" 304 - "https://r.example/x.htm" "B"',
]


def test_weblog_parse_fields_and_rejects(spark):
    df = lines_df(spark, COMBINED)
    good = rows(weblogs.parse_weblog(df).drop("file_time"))
    assert [g[1] for g in good] == [1, 7]
    first = good[0]
    assert first[2:] == ("10.0.0.1", "7", dt.datetime(2025, 6, 1, 4, 42, 14), "GET",
                         "/KBDOC-00012.html?x=1", "HTTP/1.1", 200, 512, None, "Agent One/1.0 (x)")
    assert good[1][4] == dt.datetime(2025, 6, 1, 8, 12, 14)
    assert good[1][9:11] == (None, "https://r.example/x.htm")
    bad = rows(weblogs.weblog_rejects(df))
    assert [b[1] for b in bad] == [2, 3, 4, 5, 6]
    assert len(good) + len(bad) == len(COMBINED)


def test_kb_requests_need_exact_case_and_digits(spark):
    parsed = weblogs.parse_weblog(lines_df(spark, COMBINED))
    assert [r["doc_id"] for r in weblogs.kb_requests(parsed).collect()] == ["00012"]


def test_late_lines_against_watermark_of_earlier_files(spark):
    def line(t):
        return f'1.1.1.1 - 1 [{t} +0000] "GET / HTTP/1.1" 200 1 "-" "a"'
    a = lines_df(spark, [line("01/Jun/2025:10:00:00")], "a.log", dt.datetime(2025, 6, 1, 10))
    b = lines_df(spark, [line("01/Jun/2025:09:55:00"), line("01/Jun/2025:09:49:59")], "b.log",
                 dt.datetime(2025, 6, 1, 11))
    got = rows(weblogs.late_lines(weblogs.parse_weblog(a.unionByName(b))))
    assert got == [("b.log", 2, dt.datetime(2025, 6, 1, 9, 49, 59), dt.datetime(2025, 6, 1, 9, 50))]


def test_resent_files_point_to_earliest_copy(spark):
    t0 = dt.datetime(2025, 6, 1)
    a = lines_df(spark, ["x", "y"], "a.log", t0)
    b = lines_df(spark, ["x", "y"], "b.resend.log", t0 + dt.timedelta(hours=1))
    c = lines_df(spark, ["x", "z"], "c.log", t0 + dt.timedelta(hours=2))
    d = lines_df(spark, ["x", "y"], "d.log", t0 + dt.timedelta(hours=3))
    got = sorted(rows(weblogs.resent_files(a.unionByName(b).unionByName(c).unionByName(d))))
    assert got == [("b.resend.log", "a.log", 2), ("d.log", "a.log", 2)]


# ---------------------------------------------------------------- activations

XML = """<activations>
  <activation type="phone"><model>A</model></activation>
  <group><activation><model>A</model></activation></group>
  <activation><model> B </model></activation>
  <activation><model>C</model><model>D</model></activation>
  <activation><other>1</other></activation>
</activations>"""


def test_activation_models_at_any_depth():
    assert activation_models(XML) == (True, ["A", "A", " B ", "CD", ""])


def test_activation_model_text_rules():
    # Made-up documents for the test; the last one but one is cut off on purpose.
    doc = ("<r><activation><model>x&amp;<![CDATA[<y>]]><b>z</b>\n</model></activation>"
           "<activation><model>a</model><x/><model>b</model></activation></r>")
    assert activation_models(doc) == (True, ["x&<y>z", "ab"])
    assert activation_models("<r><activation><model>A</model>") == (False, [])
    assert activation_models("<r/>") == (True, [])


def test_model_counts_and_bad_files(spark):
    files = spark.createDataFrame(
        [("a.xml", dt.datetime(2025, 6, 1), XML), ("b.xml", dt.datetime(2025, 6, 2), "<activations><activation>")],
        "file_name string, file_time timestamp, xml string")
    counts = sorted(rows(activations.model_counts_of(activations.activations(files))))
    assert counts == [("", 1), (" B ", 1), ("A", 2), ("CD", 1)]
    assert [r[0] for r in rows(activations.bad_files(files))] == ["b.xml"]


def test_lookup_last_line_wins_and_short_lines_are_bad(spark):
    df = spark.createDataFrame([(1, "A old"), (2, "CD combo"), (3, "A new"), (4, "lonely"), (5, ""),
                                (6, "X\tY"), (7, "M  N")], "line_no int, value string")
    got = sorted(rows(activations.resolve_lookup(df)))
    assert got == [("A", "new", 3), ("CD", "combo", 2), ("M", "", 7)]
    assert sorted(r[0] for r in rows(activations.lookup_quarantine(df))) == [4, 5, 6]


def test_translate_and_unknown(spark):
    files = spark.createDataFrame([("a.xml", dt.datetime(2025, 6, 1), XML)],
                                  "file_name string, file_time timestamp, xml string")
    lookup = activations.checked_lookup(spark.createDataFrame([("A", "new"), ("CD", "combo")], "model string, target string"))
    acts = activations.activations(files)
    assert sorted(r[2:] for r in rows(activations.translate(acts, lookup).select("file_name", "ordinal", "model", "target"))) \
        == [("A", "new"), ("A", "new"), ("CD", "combo")]
    assert sorted(r[0] for r in rows(activations.untranslated(acts, lookup).select("model"))) == ["", " B "]


# ------------------------------------------------------------------- messages

KAFKA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def kafka_df(spark, records):
    t = dt.datetime(2025, 6, 1)
    data = [(None, None if v is None else v.encode() if isinstance(v, str) else v, topic, p, o, t, 0)
            for topic, p, o, v in records]
    return spark.createDataFrame(data, KAFKA)


def test_seeded_max_sum_over_explicit_partitions(spark):
    df = spark.createDataFrame([("a", 0, 1), ("a", 0, 1), ("a", 1, 250), ("b", 0, 1)], "k string, part int, v int")
    assert sorted(rows(seeded_max_sum(df, ["k"], "part", "v", 100, "s"))) == [("a", 350), ("b", 100)]


def test_tweet_timestamp_pattern(spark):
    df = spark.createDataFrame([("Wed Aug 27 13:08:45 +0200 2008",), ("junk",), (None,), ("2008-08-27T13:08:45Z",)],
                               "s string")
    got = [r[0] for r in df.select(dates.tweet_timestamp(F.col("s"))).collect()]
    assert got == [dt.datetime(2008, 8, 27, 11, 8, 45), None, None, None]


def test_offset_ranges_skip_gaps(spark):
    m = kafka_df(spark, [("t", 0, 3, "x"), ("t", 0, 9, "y"), ("t", 2, 0, None)])
    assert sorted(rows(offset_ranges(m))) == [("t", 0, 3, 10, 2), ("t", 2, 0, 1, 1)]


AUDIT_OK = ('{"header": {"security": {"userId": "u1", "organization": "org1"}},'
            ' "data": [{"id": "e1", "lastModified": "2025-06-11T07:45:09",'
            ' "scope": {"chainCode": "CH", "propertyCode": "H1", "brandCode": "BR"},'
            ' "properties": {"action": "update", "category": "rate", "subCategory": "plan",'
            ' "codes": ["c1", "c2", "c3", "c4"], "dates": ["2025-07-03", "2025-07-08"]}}]}')


def test_audit_flatten_sample(spark):
    second = AUDIT_OK.replace('}]}', '}, {"id": "e2"}], "extra": 1}').replace(
        "2025-06-11T07:45:09", "2025-06-11T07:45:09.123+02:00")
    m = kafka_df(spark, [("audit", 0, 0, AUDIT_OK), ("audit", 0, 1, second)])
    got = rows(audit.audit_records(m))
    want = ("e1", "CH", "H1", "BR", None, "rate", "plan", "u1", "org1", "update", "20250611", "074509",
            "c1", "c2", "c3", "2025-07-03", "2025-07-08")
    assert got == [want, want]


def test_audit_bad_rows_are_quarantined(spark):
    # Made-up payloads for the test, each broken in one way.
    bads = [
        "{not json",
        AUDIT_OK.replace('"data": [{', '"data": [], "x": [{'),
        AUDIT_OK.replace('"c1", "c2", "c3", "c4"', '"c1", "c2"'),
        AUDIT_OK.replace('"2025-07-03", "2025-07-08"', '"2025-07-03"'),
        AUDIT_OK.replace('"header"', '"heading"'),
        AUDIT_OK.replace("2025-06-11T07", "2025-06-31T07"),
        AUDIT_OK.replace('"category": "rate", ', ''),
        AUDIT_OK.replace('"id": "e1"', '"id": null'),
        None,
    ]
    m = kafka_df(spark, [("audit", 0, i, v) for i, v in enumerate([AUDIT_OK] + bads)])
    assert [r[0] for r in rows(audit.audit_records(m).select("id"))] == ["e1"]
    q = rows(audit.rejected(m))
    assert sorted(r[2] for r in q) == list(range(1, len(bads) + 1))
    assert all(r[4] for r in q)


def test_audit_backfill_is_rerunnable_and_keeps_text_dates(spark, scratch):
    m = kafka_df(spark, [("audit", 0, 0, AUDIT_OK), ("audit", 0, 1, AUDIT_OK.replace("2025-06-11", "2025-06-12"))])
    table = f"{scratch}/audit"
    first = sorted(rows(audit.backfill(spark, m, table)))
    second = sorted(rows(audit.backfill(spark, m, table)))
    assert first == second and len(first) == 2
    day = rows(audit.read_audit_table(spark, table, "20250612"))
    assert [r[10] for r in day] == ["20250612"]


def test_audit_entity_latest_by_wall_clock_then_offset(spark):
    newer = AUDIT_OK.replace("2025-06-11T07:45:09", "2025-06-12T00:00:00").replace('"update"', '"delete"')
    m = kafka_df(spark, [("audit", 0, 0, newer), ("audit", 0, 1, AUDIT_OK)])
    got = rows(audit.entity_latest(audit.valid_rows(m)))
    assert [(r[0], r[9]) for r in got] == [("e1", "delete")]


def test_audit_replay_dedup_keeps_first_copy(spark):
    m = kafka_df(spark, [("audit", 1, 4, AUDIT_OK), ("audit", 0, 9, AUDIT_OK), ("audit", 0, 3, "{bad")])
    got = rows(audit.replay_dedup(m))
    assert [(r[0], r[1]) for r in got] == [(0, 9)]


PERSON = ('{"name": "Ines", "address": {"street": "Rua Nova 4", "city": "Porto"}, "children": '
          '[{"name": "Rui", "age": 5, "birthdate": "2019-02-17T09:30:05Z"}, {"name": "Lia", "age": 3}]}')


def test_person_profile_children_and_quarantine(spark):
    # Made-up person documents for the test, most of them invalid on purpose.
    docs = lines_df(spark, [PERSON,
                            '{"name": "a", "address": {"street": "s", "city": "c"}, "children": []}',
                            '{"name": "a", "address": {"street": "s", "city": null}, "children": [{"name": "x", "age": 1}]}',
                            '{"name": "a", "address": {"street": "s", "city": "c"}, "children": [{"name": "x", "age": "1"}]}',
                            '{"name": "a", "children": [{"name": "x", "age": 1}]}',
                            '{"name": "a"'], "p.json")
    valid = people.valid_people(docs)
    assert [(r["name"], r["city"]) for r in valid.collect()] == [("Ines", "Porto")]
    q = rows(people.checked(docs).where("_reason is not null").select("line_no"))
    assert [r[0] for r in q] == [2, 3, 4, 5, 6]
    kids = (valid.select(F.posexplode("_children").alias("i", "c"))
            .select("i", F.variant_get("c", "$.name", "string"),
                    dates.iso_instant(F.variant_get("c", "$.birthdate", "string"))))
    assert rows(kids) == [(0, "Rui", dt.datetime(2019, 2, 17, 9, 30, 5)), (1, "Lia", None)]


def test_latest_per_key_with_hot_key(spark):
    df = spark.range(0, 5000).select((F.col("id") % 2).alias("k"), F.col("id").alias("o"), (F.col("id") * 10).alias("v"))
    assert sorted(rows(latest_per_key(df, "k", ["o"]))) == [(0, 4998, 49980), (1, 4999, 49990)]


def test_file_readers_number_lookup_lines(spark, scratch):
    from logweave.sources import files
    path = f"{scratch}/lookup.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("A old\nCD combo\n\nA new\n")
    lines = files.numbered_lines(spark, path)
    assert [(r[1], r[2]) for r in rows(lines)] == [(1, "A old"), (2, "CD combo"), (3, ""), (4, "A new")]
    assert sorted(rows(activations.resolve_lookup(lines.select("line_no", "value")))) == \
        [("A", "new", 4), ("CD", "combo", 2)]
    assert [r[2] for r in rows(files.text_lines(spark, path))] == ["A old", "CD combo", "", "A new"]
    assert rows(files.whole_documents(spark, path))[0][2] == "A old\nCD combo\n\nA new\n"


def test_jobs_store_their_rejected_rows(spark, sf001, scratch):
    weblogs.account_hits(spark, sf001, quarantine=f"{scratch}/hits")
    assert spark.read.parquet(f"{scratch}/hits/account_lines").count() > 0
    assert set(spark.read.parquet(f"{scratch}/hits/weblog_lines").columns) == {"file_name", "line_no", "value", "reason"}
    weblogs.weblog_parse(spark, sf001, quarantine=f"{scratch}/parse")
    assert spark.read.parquet(f"{scratch}/parse/weblog_lines").count() == weblogs.weblog_quarantine(spark, sf001).count()
    activations.activation_targets(spark, sf001, quarantine=f"{scratch}/targets")
    assert set(r.reason for r in spark.read.parquet(f"{scratch}/targets/activations").collect()) == {"unknown model"}
    people.person_profiles(spark, sf001, quarantine=f"{scratch}/people")
    assert spark.read.parquet(f"{scratch}/people/person_json").count() == people.person_quarantine(spark, sf001).count()


def test_only_whole_json_objects_count(spark):
    # Deliberately malformed payloads, made up for this test.
    texts = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1, "a": 2}', '{"a": 1} words', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}',
             '{"a": 1}}', '{"a": 1}]', "[1]", "", None, '{"a": 1}],{}', '{"a": 1}, 8],{}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i for r in df.where(json.parse(F.col("t")).isNotNull()).collect()}
    assert got == {0, 1, 2}


def test_log_line_must_end_at_its_closing_quote(spark):
    line = '1.2.3.4 - 7 [02/Jun/2025:10:00:00 +0000] "GET /a.htm HTTP/1.1" 200 5 "-" "A"'
    df = spark.createDataFrame([(line + end,) for end in ("", "\n", "\r", "\u0085", "\u2028")], "value string")
    assert [r[0] for r in df.select(F.col("value").rlike(weblog.LINE_PATTERN)).collect()] == [True] + [False] * 4


def test_jobs_can_stop_at_rejected_input(spark, scratch):
    # Account lines made up for the test; the second is cut off on purpose.
    good = "1,c,,Ann,Lee,s,t,st,123,5,u"
    for name, lines in (("good", [good]), ("bad", [good, "2,c"])):
        lines_df(spark, lines, "a.csv").write.parquet(f"{scratch}/{name}/account_lines.parquet")
    assert accounts.account_latest(spark, f"{scratch}/good", BadInput.STOP).count() == 1
    with pytest.raises(Exception, match="rejected input in account_lines: 2 fields"):
        accounts.account_latest(spark, f"{scratch}/bad", BadInput.STOP).collect()
    with pytest.raises(ValueError, match="rejected input"):
        store_rejects(spark, "lookup", BadInput.STOP, model_lookup=activations.lookup_quarantine(
            lines_df(spark, ["A B", "alone"], "lookup")))
