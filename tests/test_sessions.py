"""Card holder sessions in a stream, against the rule worked out file by file. All events are made up for the tests."""

from __future__ import annotations

import datetime
import os
import random

from streamkit import land, payload
from txnscope.streaming import jobs

PAUSE, DELAY = 300, 5


def expected_sessions(files):
    """Sessions as they close: (user, start, end, count, total in cents, greatest amount).

    ``files`` hold (user, second, amount in cents). An event is dropped if its own session had ended by the
    watermark of two files before; a session closes at the watermark of the file before.
    """
    watermarks, latest, open_, closed = [], None, [], []
    for events in [*files, []]:
        late = watermarks[-2] if len(watermarks) > 1 else None
        for user, second, amount in events:
            if late is not None and second + PAUSE <= late:
                continue
            start, end, n, total, most = second, second + PAUSE, 1, amount, amount
            for own in [s for s in open_ if s[0] == user and s[1] <= end and start <= s[2]]:
                open_.remove(own)
                start, end, n, total, most = min(start, own[1]), max(end, own[2]), n + own[3], total + own[4], max(most, own[5])
            open_.append((user, start, end, n, total, most))
        if watermarks and watermarks[-1] is not None:
            closed += [s for s in open_ if s[2] <= watermarks[-1]]
            open_ = [s for s in open_ if s[2] > watermarks[-1]]
        latest = max([e[1] for e in events] + ([latest] if latest is not None else []), default=None)
        watermarks.append(None if latest is None else latest - DELAY)
    return sorted(closed, key=repr)


def run(spark, scratch, name, batches):
    """Land and process each batch of files in turn, with a restart from the checkpoint in between."""
    landing, index, offset = os.path.join(scratch, name, "landing"), 0, 0
    for files in batches:
        lines = [[(payload(s, "grocery", cents / 100, **({} if u is None else {"user_id": u})), s + 1) for u, s, cents in events] for events in files]
        offset = land(landing, lines, index, offset)
        index += len(files)
        query = jobs.start_card_sessions(spark, landing, f"{scratch}/{name}/out", f"{scratch}/{name}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
    rows = spark.read.parquet(f"{scratch}/{name}/out").collect()
    second = lambda t: t.replace(tzinfo=datetime.timezone.utc).timestamp() if t.tzinfo is None else t.timestamp()
    return sorted(((r.user_id, second(r.session_start), second(r.session_end), r.txn_count, round(100 * r.total_amount), round(100 * r.max_amount)) for r in rows), key=repr)


def test_linking_and_late_events(spark, scratch):
    files = [
        [(1, 0, 100), (1, 600, 200), (2, 0, 50), (None, 10, 5)],  # two sessions of card holder 1, ...
        [(1, 300, 1000), (2, 301, 70)],  # ... which an event at the same distance from both links; 301 s is too far for 2
        [(3, 2000, 1)],
        [(1, 1200, 9)],  # its session would have ended before the watermark of 1995 s, but that counts only from the next file on
        [(1, 1300, 9), (3, 2100, 2)],  # dropped
        [(3, 4000, 3)],
    ]
    got = run(spark, scratch, "linking", [files])
    assert got == expected_sessions(files)
    assert (1, 0.0, 900.0, 3, 1300, 1000) in got and (2, 0.0, 300.0, 1, 50, 50) in got
    assert not any(s[1] == 1300 for s in got)


def test_random_sessions_and_restart(spark, scratch):
    draw = random.Random(11)
    files = [[(draw.choice([1, 1, 1, 2, 3, None]), max(0, 250 * k - draw.choice([0, 0, 0, 400, 900]) + draw.randint(0, 249)), draw.randint(1, 9999)) for _ in range(12)] for k in range(14)]
    expected = expected_sessions(files)
    assert len(expected) > 10
    assert run(spark, scratch, "whole", [files]) == expected
    # The last session that the first run can close comes with its last watermark; a restart must not repeat any.
    restarted = run(spark, scratch, "restarted", [files[:6], files[6:]])
    assert len({s[:2] for s in restarted}) == len(restarted)
    assert restarted == expected
