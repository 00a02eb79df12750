"""Jobs that share users, for suggestions on a job's page.

Two jobs share a user who clicked both, so a user with d jobs makes d * d / 2
pairs, and a few users, mostly robots, click a large part of all jobs. Most of
those pairs cannot matter: what a job shares with the jobs that most users click
is soon counted, and its suggestions share at least as many users as the tenth
best of these. A job that shares that many, `least`, shares one besides the busiest
`least` - 1. So those need no pairs: whether they clicked a job that the other users
led to is looked up.

Jobs are dealt into blocks, and each two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.operators.tracking import is_tracked
from jobpulse.session import stored

SUGGESTIONS = 10
#: Jobs whose users are counted first, one bit each.
TOP_JOBS = 64
#: Users with fewer jobs in a block than this are paired, as that takes less time than to look them up.
BUSY_JOBS = 16
MOST_LOOKUPS = 256
#: Jobs and pairs that a task handles at a time.
BLOCK_JOBS = 4096
BLOCK_PAIRS = 4_000_000
#: Clicks in a block of jobs, and blocks made of fewer clicks to keep all cores busy.
BLOCK_CLICKS = 4_000_000
SMALL_BLOCK_CLICKS, SMALL_BLOCKS = 50_000, 6


def _lists(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the lists' lengths."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)


def _with_least(batches: Iterator[pa.RecordBatch], suggestions: int) -> Iterator[pa.RecordBatch]:
    """Replace `tops`, the top jobs of each of a job's users, by the users that its last suggestion shares at least."""
    for batch in batches:
        tops, lengths = _lists(batch.column("tops"))
        least = np.ones(len(lengths), np.int64)
        if len(lengths) and suggestions < TOP_JOBS:
            starts = np.cumsum(lengths) - lengths
            shared = np.stack([np.add.reduceat((tops >> k) & 1, starts) for k in range(TOP_JOBS)])
            least = np.maximum(np.sort(shared, axis=0)[-suggestions - 1], 1)  # one more, as a top job shares all users with itself
        yield pa.RecordBatch.from_arrays([batch.column("job_id"), batch.column("users"), pa.array(least)], ["job_id", "users", "least"])


def _slices(pairs: np.ndarray, block_jobs: int) -> Iterator[tuple[int, int]]:
    """Ranges of at most `block_jobs` jobs with about BLOCK_PAIRS pairs, or of one job."""
    total, low = np.cumsum(pairs), 0
    while low < len(pairs):
        full = np.searchsorted(total, total[low] - pairs[low] + BLOCK_PAIRS, "right")
        high = int(max(low + 1, min(low + block_jobs, full)))
        yield low, high
        low = high


def _best_in_block(jobs: pa.Table, others: pa.Table, suggestions: int, busy_jobs: int, block_jobs: int) -> pa.Table:
    """For each of `jobs` the first of `others` by shared users, then fewer users, then id, if they share its `least`."""
    found = [np.empty((3, 0), np.int64)]
    if jobs.num_rows and others.num_rows:
        # Every user's jobs among the others, as sorted numbers user * n + job. Jobs with fewer users come first.
        users, sizes = _lists(others["users"])
        ids = others["job_id"].to_numpy()
        order = np.lexsort((ids, sizes))
        known, user = np.unique(users, return_inverse=True)
        n = len(ids)
        entries = np.sort(user * n + np.repeat(np.argsort(order), sizes))
        members, ends = entries % n, np.cumsum(np.bincount(user))
        ids, sizes = ids[order], sizes[order]

        # The list of each user of each job, without jobs that have too few users; short lists first.
        own, least = jobs["job_id"].to_numpy(), jobs["least"].to_numpy()
        users, lengths = _lists(jobs["users"])
        job, user = np.repeat(np.arange(len(own)), lengths), np.minimum(np.searchsorted(known, users), len(known) - 1)
        here = known[user] == users
        job, user = job[here], user[here]
        start, end = np.searchsorted(entries, user * n + np.searchsorted(sizes, least)[job]), ends[user]
        some = end > start
        some &= (np.bincount(job[some], minlength=len(own)) >= least)[job]
        job, user, start, end = (x[some] for x in (job, user, start, end))
        order = np.lexsort((end - start, job))
        job, user, start, end = (x[order] for x in (job, user, start, end))
        after = np.cumsum(np.bincount(job, minlength=len(own)))

        # Jobs up to `cut` in a list are paired, the rest is looked up. Where one shared user is enough, the last list
        # can add no other suggestions than its first.
        from_end = after[job] - 1 - np.arange(len(job))
        looked_up = (from_end < np.minimum(least - 1, MOST_LOOKUPS)[job]) & (end - start > busy_jobs)
        cut = np.where(looked_up, start, end)
        cut = np.where((least[job] == 1) & (from_end == 0), np.minimum(start + suggestions + 1, end), cut)
        lookups = np.bincount(job[cut < end], minlength=len(own))

        pairs = np.bincount(job, cut - start, len(own)).astype(np.int64)
        for low, high in _slices(pairs, block_jobs):
            part = slice(after[low - 1] if low else 0, after[high - 1])
            size = (cut - start)[part]
            at = np.repeat(start[part] - np.cumsum(size) + size, size) + np.arange(size.sum())
            pair, shared = np.unique(np.repeat(job[part], size) * n + members[at], return_counts=True)
            one, two = np.divmod(pair, n)
            left = np.arange(len(pair))
            for k in range(lookups[low:high].max()):
                more = lookups[one[left]] - k
                left = left[(more > 0) & (shared[left] + more >= least[one[left]])]
                if not len(left):
                    break
                of = after[one[left]] - 1 - k
                wanted = user[of] * n + two[left]
                at = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
                shared[left] += (entries[at] == wanted) & (at >= cut[of])
            good = (shared >= least[one]) & (own[one] != ids[two])
            one, two, shared = one[good], two[good], shared[good]
            order = np.lexsort((two, -shared, one))
            one, two, shared = one[order], two[order], shared[order]
            first = np.arange(len(one)) - np.searchsorted(one, one) < suggestions
            found.append(np.stack([own[one], ids[two], shared])[:, first])
    return pa.table(list(np.concatenate(found, axis=1)), ["job_id", "related_job_id", "shared_users"])


def related_jobs(log: DataFrame, jobs: DataFrame, suggestions: int = SUGGESTIONS, busy_jobs: int = BUSY_JOBS,
                 block_jobs: int = BLOCK_JOBS) -> DataFrame:
    """For each job the others that share most of its users, best first; ties by overlap, then by id."""
    clicks = log.where(is_tracked(actions=("click",)) & F.col("uid").isNotNull()).select("uid", "job_id").distinct()
    clicks = stored(clicks.join(jobs.select(F.col("id").cast("bigint").alias("job_id")), "job_id", "left_semi"), "clicked_jobs")
    top = [r.job_id for r in clicks.groupBy("job_id").count().orderBy(F.desc("count"), "job_id").limit(TOP_JOBS).collect()]
    place = F.array_position(F.lit(top).cast("array<bigint>"), F.col("job_id")).cast("int")
    bit = F.when(place > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), place - 1)).otherwise(F.lit(0).cast("bigint"))
    users = stored(clicks.groupBy("uid").agg(F.bit_or(bit).alias("top")).withColumn("user", F.monotonically_increasing_id()), "clicking_users")
    lists = clicks.join(users, "uid").groupBy("job_id").agg(F.collect_list("user").alias("users"), F.collect_list("top").alias("tops"))
    lists = stored(lists.mapInArrow(partial(_with_least, suggestions=suggestions), "job_id bigint, users array<bigint>, least bigint"), "clicked_job_users")

    n_clicks = clicks.count()
    blocks = max(ceil(n_clicks / BLOCK_CLICKS), min(ceil(n_clicks / SMALL_BLOCK_CLICKS), SMALL_BLOCKS), 1)
    own, every = F.pmod(F.xxhash64("job_id"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = lists.select(own.alias("block"), every.alias("other"), "job_id", "users", "least")
    right = lists.select(every.alias("block"), own.alias("other"), "job_id", "users")
    pairs = left.groupBy("block", "other").cogroup(right.groupBy("block", "other")).applyInArrow(
        lambda one, two: _best_in_block(one, two, suggestions, busy_jobs, block_jobs), "job_id bigint, related_job_id bigint, shared_users bigint")

    sizes = lists.select("job_id", F.size("users").cast("bigint").alias("users"))
    both = pairs.join(sizes, "job_id").join(sizes.select(F.col("job_id").alias("related_job_id"), F.col("users").alias("related_users")), "related_job_id")
    overlap = F.col("shared_users") / (F.col("users") + F.col("related_users") - F.col("shared_users"))
    rank = F.row_number().over(Window.partitionBy("job_id").orderBy(F.desc("shared_users"), F.desc("overlap"), "related_job_id"))
    return both.withColumn("overlap", overlap).withColumn("rank", rank).where(F.col("rank") <= suggestions).select(
        "job_id", "related_job_id", "rank", "shared_users", "overlap")
