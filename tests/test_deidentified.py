"""The copy counts like the log and tells nobody who a user is. The key is made up for the test."""

import hashlib
import hmac

from jobpulse.plans.lake import deidentified_log
from jobpulse.sources.tables import Tables
from tests.compare import rows_of
from tests.conftest import data_dir


def test_rows_are_the_logs_without_identities(spark, scratch):
    log = Tables(spark, data_dir("odd")).log()
    copy = deidentified_log(spark, data_dir("odd"), "made-up key", scratch)
    want = []
    for r in log.collect():
        new = r.asDict() | dict.fromkeys(("id", "ed", "ua", "sr", "vp"))
        if r.uid is not None:
            new["uid"] = hmac.new(b"made-up key", r.uid.encode(), hashlib.sha256).hexdigest()
        for c in ("dl", "rl"):
            if r[c] is not None:
                new[c] = r[c].partition("?")[0].partition("#")[0]
        want.append(tuple(new[c] for c in log.columns))
    assert copy.dtypes == log.dtypes and rows_of(copy.collect()) == rows_of(want)
    other = deidentified_log(spark, data_dir("odd"))
    assert other.select("uid").distinct().count() == log.select("uid").distinct().count()
    assert other.join(copy, "uid", "left_semi").count() == 0
