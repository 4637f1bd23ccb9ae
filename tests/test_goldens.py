"""Small hand-built inputs with known answers: the eight-row sensor sample,
ties and disorder, late data, sustained rises, odd strings and bad lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from streamlytics.functions import sql as sqlfn
from streamlytics.operators import alerts, routing, windows
from streamlytics.plans import batch
from streamlytics.sources import lines

SAMPLE = [
    ("sensor_1", 1547718199, 35.8),
    ("sensor_6", 1547718201, 15.4),
    ("sensor_7", 1547718202, 6.7),
    ("sensor_10", 1547718205, 38.1),
    ("sensor_1", 1547718206, 32.0),
    ("sensor_1", 1547718208, 36.2),
    ("sensor_1", 1547718210, 29.7),
    ("sensor_1", 1547718213, 30.9),
]
BASE = 1547718000


@pytest.fixture(scope="module")
def sample(spark):
    rows = [(i, sid, ts, t) for i, (sid, ts, t) in enumerate(SAMPLE)]
    return spark.createDataFrame(rows, "seq bigint, id string, ts bigint, temperature double")


def by_seq(df):
    return [tuple(r) for r in df.orderBy("seq").collect()]


def test_moving_count_mean_sample(sample):
    got = [(r[2], round(r[3], 4)) for r in by_seq(windows.moving_count_mean(sample))]
    assert got == [(1, 35.8), (1, 15.4), (1, 6.7), (1, 38.1), (2, 33.9), (3, 34.6667),
                   (3, 32.6333), (3, 32.2667)]


def test_previous_text_and_tags(sample):
    prev = [r[2] for r in by_seq(alerts.previous_value_text(sample))]
    assert prev == ["0.0", "0.0", "0.0", "0.0", "35.8", "32.0", "36.2", "29.7"]
    tags = [r.tags[0] for r in routing.split_tags(sample).orderBy("seq").collect()]
    assert tags == ["high", "low", "low", "high", "high", "high", "low", "high"]
    assert routing.above(sample, 10.0).count() == 7


def test_windows_sample(sample):
    got = {(r.id, r.window_end - BASE): (r.n, round(r.mean, 4))
           for r in windows.tumble_count_mean(sample).collect()}
    assert got == {("sensor_1", 200): (1, 35.8), ("sensor_1", 210): (2, 34.1),
                   ("sensor_1", 220): (2, 30.3), ("sensor_6", 210): (1, 15.4),
                   ("sensor_7", 210): (1, 6.7), ("sensor_10", 210): (1, 38.1)}
    red = {(r.id, r.window_end - BASE): (r.ts - BASE, r.temperature)
           for r in windows.tumble_reduce(sample).collect()}
    assert red[("sensor_1", 210)] == (208, 32.0) and red[("sensor_1", 220)] == (213, 29.7)


def test_alerts_sample(sample):
    assert alerts.jump_alerts(sample).count() == 0
    marks = alerts.jump_alerts_first_marker(sample).collect()
    assert len(marks) == 4 and {r.id for r in marks} == {alerts.FIRST_MARKER}
    fires = {(r.id, r.fire_ts - BASE) for r in alerts.rising_alerts(sample).collect()}
    assert fires == {("sensor_1", 223), ("sensor_6", 211), ("sensor_7", 212), ("sensor_10", 215)}


def test_hash_and_tokens(spark):
    # Made-up ids covering empty, separators only, CJK, emoji and NULL.
    ids = ["sensor_1", "sensor_6", "sensor_7", "sensor_10", "", "类别A", "a😀", "a__b__", "_a", "__", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "seq bigint, id string")
    df.createOrReplaceTempView("odd_ids")
    for vectorized in (True, False):
        fn = sqlfn.register_hash_function(spark, "h_test", vectorized=vectorized)
        got = {r.id: r.h for r in spark.sql(f"SELECT id, {fn}(id) AS h FROM odd_ids").collect()}
        assert got["sensor_1"] == -1036124876 and got["sensor_6"] == -1036124761
        assert got["sensor_7"] == -1036124738 and got["sensor_10"] == -2055098980
        assert got[""] == 0 and got["类别A"] == 719355751 and got["a😀"] == 42920668
        assert got[None] is None
    tok = sqlfn.register_token_function(spark, "t_test")
    rows = spark.sql(f"SELECT o.id, x.word, x.length FROM odd_ids o, LATERAL {tok}(o.id) x").collect()
    per = {}
    for r in rows:
        per.setdefault(r.id, []).append((r.word, r.length))
    assert sorted(per["a__b__"]) == sorted([("a", 1), ("", 0), ("b", 1)])
    assert sorted(per["_a"]) == [("", 0), ("a", 1)]
    assert "__" not in per and None not in per
    assert per[""] == [("", 0)] and per["a😀"] == [("a😀", 3)]


def test_sustained_rise(spark):
    rows = [("a", 100, 5.0), ("b", 100, 5.0), ("c", 100, -5.0), ("a", 104, 5.0), ("b", 105, 4.0),
            ("a", 108, 6.0), ("a", 111, 7.0), ("a", 121, 1.0)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "seq bigint, id string, ts bigint, temperature double")
    fires = sorted((r.id, r.fire_ts) for r in alerts.rising_alerts(df).collect())
    assert fires == [("a", 110), ("a", 121)]


def test_bad_lines(spark):
    # Made-up lines: each accepted or rejected form once.
    good = ["a,1,2", "a,1,2.0,extra", ",1,2.0", "a,1, 3.5 ", "a,+7,3.250E+01"]
    bad = ["a,1", "a,x,2.0", "a, 1,2.0", "", "a,1,NaN", "a,1,Infinity", "a,1.5,2", "a,1,1e999"]
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(good + bad)],
                               "seq bigint, file_name string, line string")
    checked = lines.check_reading_lines(df)
    ok = sorted(r.seq for r in lines.valid_readings(checked).collect())
    assert ok == list(range(len(good)))
    reasons = {r.line: r.reason for r in lines.quarantined_lines(checked).collect()}
    assert reasons["a,1"] == "too_few_fields" and reasons[""] == "too_few_fields"
    assert reasons["a,x,2.0"] == "bad_ts" and reasons["a, 1,2.0"] == "bad_ts"
    assert reasons["a,1,NaN"] == "bad_temperature" and reasons["a,1,1e999"] == "bad_temperature"
    with pytest.raises(Exception):
        lines.parse_reading_lines(df, on_error="fail").collect()

    ints = ["12", "-7", "+3", "007", "-0", "2147483647", "-2147483648", "٣٤", "x", "1.5",
            "2147483648", " 12", "12\r", "0x1F", "1e3", ""]
    idf = spark.createDataFrame([(i, v) for i, v in enumerate(ints)], "seq bigint, line string")
    vals = {r.seq: r.value for r in lines.parse_int_lines(idf).collect()}
    assert vals == {0: 12, 1: -7, 2: 3, 3: 7, 4: 0, 5: 2147483647, 6: -2147483648, 7: 34}

    texts = ["hello", "xmkl", "MKL", " mkl", "ｍｋｌ", "mkl", "mkl123", ""]
    tdf = spark.createDataFrame([(i, v) for i, v in enumerate(texts)], "seq bigint, line string")
    assert sorted(r.seq for r in lines.poison_guard(tdf).collect()) == [0, 1, 2, 3, 4, 7]
    with pytest.raises(Exception):
        lines.poison_guard(tdf, on_error="fail").collect()


def test_mean_function(spark, sample):
    sample.createOrReplaceTempView("sample_readings")
    sqlfn.register_mean_function(spark)
    got = {r.id: round(r.mean, 4) for r in spark.sql(
        sqlfn.mean_query("sample_readings", "id", "temperature")).collect()}
    assert got == {"sensor_1": 32.92, "sensor_6": 15.4, "sensor_7": 6.7, "sensor_10": 38.1}
    py = sqlfn.register_python_mean(spark)
    got = {r.id: round(r.m, 4) for r in spark.sql(
        f"SELECT id, {py}(temperature) AS m FROM sample_readings GROUP BY id").collect()}
    assert got["sensor_1"] == 32.92
    assert F is not None


def test_column_forms_agree_with_sql_functions(spark):
    from streamlytics.functions import text

    # Made-up ids, including empty, separators only, emoji and NULL.
    ids = ["sensor_1", "a__b__", "_a", "__", "", "a😀", "类别A", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "seq bigint, id string")
    rows = df.select("id", text.string_hash("id").alias("h"), text.java_split("id").alias("toks"),
                     text.utf16_length("id").alias("n")).collect()
    got = {r.id: r for r in rows}
    for v in ids:
        if v is None:
            assert got[None].h is None and got[None].toks is None
            continue
        assert got[v].h == sqlfn.java_string_hash(v)
        assert got[v].n == len(v.encode("utf-16-be")) // 2
    assert got["a__b__"].toks == ["a", "", "b"] and got["_a"].toks == ["", "a"]
    assert got["__"].toks == [] and got[""].toks == [""]


def test_topic_records(spark):
    from streamlytics.sources import topic

    # Made-up topic records: valid, quoted, out of range, tombstone, junk bytes.
    values = [b"7,1780000000,21.5", b'"8","1780000001","3.0"', b"9,1780000002", b"2147483648,1,1.0",
              b"x7,1,1.0", None, b"\xff\xfe,1,2.0", b"5,1,NaN", b"5,,1.0", b"6,9223372036854775807,1e2,extra"]
    rows = [("sensor-readings", 0, i, None, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                     "key binary, value binary")
    ok = {r.offset: (r.id, r.timestamp, r.tempture) for r in topic.decode_readings(df).collect()}
    assert ok == {0: (7, 1780000000, 21.5), 1: (8, 1780000001, 3.0)}
    bad = {r.offset: r.reason for r in topic.quarantined_records(df).collect()}
    assert set(bad) == set(range(2, len(values)))
    assert bad[5] == "tombstone" and bad[6] == "not_utf8" and bad[3] == "bad_id"
    encoded = {r.offset: r.value for r in topic.encode_readings(topic.decode_readings(df)).collect()}
    assert encoded == {0: "7,1780000000,21.5", 1: "8,1780000001,3.0"}


def test_text_sink_replaces_its_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = batch.readings_text_sink(spark, folder)
    rows, files = first.count(), set(first.inputFiles())
    again = batch.readings_text_sink(spark, folder)
    assert again.count() == rows > 0
    assert not files & set(again.inputFiles())
    assert {os.path.dirname(f) for f in files} == {os.path.dirname(f) for f in again.inputFiles()}
