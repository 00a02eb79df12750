from pyspark.sql import functions as F

from jobpulse.functions.text import int_from_text, is_exact_ts, url_host


def test_int_from_text_cases(spark):
    cases = [("12", 12), (" 7 ", 7), ("12.0", 12), ("12.00", 12), ("+5", 5), ("-3", -3), ("12.5", None),
             ("1e3", None), ("None", None), ("nan", None), ("", None), ("  ", None), (None, None),
             ("99999999999999999999", None), ("\t42\n", 42)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.v for r in df.select(int_from_text("s").alias("v")).collect()]
    assert got == [v for _, v in cases]
    big = spark.createDataFrame([("3000000000",)], "s string").select(int_from_text("s", "int").alias("v"))
    assert big.first().v is None


def test_exact_ts_and_url_host(spark):
    ts = [("2026-05-04 00:19:12", True), ("2026-02-30 10:00:00", False), ("2026-05-04T00:19:12", False),
          ("2026-05-04 24:00:00", False), ("2026-05-04 00:19", False), ("", False), (None, False)]
    df = spark.createDataFrame([(t,) for t, _ in ts], "t string")
    assert [r.ok for r in df.select(is_exact_ts("t").alias("ok")).collect()] == [ok for _, ok in ts]
    # Made-up referrer texts for the test.
    urls = [("https://News.Example.com/a?b#c", "news.example.com"), ("http://host:8080?q=1", "host:8080"),
            ("ftp://x#frag", "x"), ("no scheme here", None), (None, None), ("a://b://c/d", "b:")]
    df = spark.createDataFrame([(u,) for u, _ in urls], "u string")
    assert [r.h for r in df.select(url_host("u").alias("h")).collect()] == [h for _, h in urls]
    assert df.select(F.count("u")).first()[0] == 5
