"""Column functions on small rows built here, including odd ones."""

import pytest

from floe.functions.arithmetic import java_quot, java_rem, square64, truncated_mean
from floe.functions.formatting import format_millis, window_report
from floe.functions.parsing import decode_time_message, decode_user_profile, parse_csv_line, parse_key_millis
from floe.functions.paths import path_or_default, path_present
from floe.functions.text import split_space, split_whitespace, upper_full


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_split_space_keeps_leading_and_inner_empties(spark):
    df = one_col(spark, ["a  b  ", " a", "", "  ", None, "Who's there?"])
    got = [r[0] for r in df.select(split_space("s")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], None, ["Who's", "there?"]]


def test_split_whitespace_each_character_and_final_newline(spark):
    df = one_col(spark, ["a\tb", "a\t\tb\r", "x\n", " \t\n", "a b"])
    got = [r[0] for r in df.select(split_whitespace("s")).collect()]
    # A no-break space is not a separator.
    assert got == [["a", "b"], ["a", "", "b"], ["x"], [], ["a b"]]


def test_upper_full_unicode(spark):
    got = one_col(spark, ["straße 12 ü", "ß"]).select(upper_full("s")).collect()
    assert [r[0] for r in got] == ["STRASSE 12 Ü", "SS"]


@pytest.mark.parametrize("line,key,ms", [
    ("000001,1461756862000", "000001", 1461756862000),
    ("a", "a", -1), ("a,x", "a", -1), ("a, 12", "a", -1), ("a,1.5", "a", -1), ("a,5,z", "a", 5),
    ("a,12\r", "a", -1), (",,,", "", -1), ("", "", -1), (",7", "", 7), ("a,+7", "a", 7),
    ("a,99999999999999999999", "a", -1), ("a,n/a", "a", -1),
])
def test_parse_key_millis(spark, line, key, ms):
    row = one_col(spark, [line]).select(parse_key_millis("s").alias("p")).first()["p"]
    assert (row["key"], row["ms"]) == (key, ms)


@pytest.mark.parametrize("raw,expected", [
    (b'{"id":"a","time":5}', ("a", 5, False)),
    (b"", (None, 0, False)),
    (None, (None, 0, False)),
    (b'{"id":"a"}', (None, None, True)),
    (b"{bad", (None, None, True)),
    (b'[1,2]', (None, None, True)),
    (b'{"time":"7","id":12}', ("12", 7, False)),
    (b'{"id":"x","time":-1.9}', ("x", -1, False)),
    (b'{"id":"x","time":"1.5"}', (None, None, True)),
    (b'{"id":"x","time":null}', (None, None, True)),
    (b'{"id":null,"time":3}', (None, 3, False)),
    (b'{"id":"\xff","time":3}', ("�", 3, False)),
])
def test_decode_time_message(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v binary")
    r = df.select(decode_time_message("v").alias("d")).first()["d"]
    assert (r["id"], r["time"], r["bad"]) == expected


@pytest.mark.parametrize("raw,expected", [
    (b'{"name":"eve","age":21,"address":"x"}', ("eve", 21, "x", False)),
    (b'{"age":"21","name":5}', (None, None, None, False)),
    (b'{"age":21.0}', (None, None, None, False)),
    (b'{"age":3000000000}', (None, None, None, False)),
    (b'', (None, None, None, True)),
    (b'{"name":"e"', (None, None, None, True)),
])
def test_decode_user_profile(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v binary")
    r = df.select(decode_user_profile("v").alias("d")).first()["d"]
    assert (r["name"], r["age"], r["address"], r["bad"]) == expected


@pytest.mark.parametrize("line,expected", [
    ("1,simon,wuhan", (True, 1, "simon", "wuhan")),
    ("-3,a,b\r", (True, -3, "a", "b\r")),
    (" 1,a,b", (False, None, None, None)),
    ("1,a", (False, None, None, None)),
    ('1,"a,b",c', (False, None, None, None)),
    ("1,a,", (True, 1, "a", "")),
    ("99999999999,a,b", (False, None, None, None)),
])
def test_parse_csv_line(spark, line, expected):
    r = one_col(spark, [line]).select(parse_csv_line("s").alias("p")).first()["p"]
    assert (r["ok"], r["id"], r["name"], r["address"]) == expected


def test_integer_arithmetic_java_signs(spark):
    df = spark.createDataFrame([(-9,), (9,), (2147483647,), (None,)], "v int")
    got = df.select(square64("v"), java_rem("v", 7), java_quot("v", 7)).collect()
    assert [tuple(r) for r in got] == [(81, -2, -1), (81, 2, 1), (4611686014132420609, 1, 306783378),
                                       (None, None, None)]


def test_truncated_mean(spark):
    df = spark.createDataFrame([(3, 2), (-3, 2), (-3, 4)], "t bigint, c bigint")
    assert [r[0] for r in df.select(truncated_mean("t", "c")).collect()] == [1.0, -1.0, -0.0]


def test_report_line_matches_walkthrough(spark):
    df = spark.createDataFrame([("000001", 1, 1461756862000, 1461756862000, 1461756861000, 1461756864000)],
                               "k string, n bigint, f bigint, l bigint, s bigint, e bigint")
    got = df.select(window_report("k", "n", "f", "l", "s", "e")).first()[0]
    assert got == ("(000001)#1#2016-04-27 11:34:22.000#2016-04-27 11:34:22.000#"
                   "2016-04-27 11:34:21.000#2016-04-27 11:34:24.000#")


def test_format_millis_zone(spark):
    df = spark.createDataFrame([(0,), (None,)], "ms bigint")
    assert [r[0] for r in df.select(format_millis("ms")).collect()] == ["1970-01-01 00:00:00.000", None]
    assert df.select(format_millis("ms", "Asia/Shanghai")).first()[0] == "1970-01-01 08:00:00.000"


def test_nested_path_default(spark):
    ddl = "user struct<name:string, address:struct<country:struct<code:string>>>"
    rows = [(None,), (("a", None),), (("a", (None,)),), (("a", ((None,),)),), (("a", (("QX",),)),),
            (("a", (("",),)),)]
    df = spark.createDataFrame(rows, ddl)
    got = df.select(path_or_default("user.address.country.code", "defaultcode"),
                    path_present("user.address.country.code")).collect()
    assert [tuple(r) for r in got] == [("defaultcode", False)] * 4 + [("QX", True), ("", True)]
