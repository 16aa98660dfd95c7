"""Failed-login bursts checked against a direct, row-by-row reading of each rule."""

import os
import random

import pyarrow.parquet as pq
import pytest
from tidemark.plans import logins

SCHEMA = "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, ts_s BIGINT"


def brute_event_time(rows, key, within=2, min_count=2):
    out = []
    groups = {}
    for r in rows:
        if r[key] is None:
            continue
        groups.setdefault(r[key], []).append(r)
    for k, rs in groups.items():
        rs.sort(key=lambda r: (r["ts_s"], r["seq"]))
        i = 0
        while i < len(rs):
            if rs[i]["event_type"] != "fail":
                i += 1
                continue
            t0, j, held = rs[i]["ts_s"], i, []
            while j < len(rs) and rs[j]["ts_s"] <= t0 + within and rs[j]["event_type"] == "fail":
                held.append(rs[j])
                j += 1
            cancelled = j < len(rs) and rs[j]["ts_s"] <= t0 + within
            if not cancelled and len(held) >= min_count:
                out.append((k, held[0]["seq"], t0, max(h["ts_s"] for h in held), len(held),
                            len({h["user_id"] for h in held})))
            i = j
    return sorted(out)


def brute_arrival(rows, within=2, delay=3, min_count=2):
    out, bursts, wm = [], {}, None
    top = None

    def close(u):
        b = bursts.pop(u)
        if len(b) >= min_count:
            out.append((u, b[0]["seq"], b[0]["ts_s"], b[-1]["ts_s"], len(b)))

    for r in sorted(rows, key=lambda r: r["seq"]):
        u = r["user_id"]
        if r["event_type"] == "fail":
            bursts.setdefault(u, []).append(r)
        else:
            bursts.pop(u, None)
        top = r["ts_s"] if top is None else max(top, r["ts_s"])
        new_wm = top - delay
        if wm is None or new_wm > wm:
            wm = new_wm
            for v in [v for v, b in bursts.items() if b[0]["ts_s"] + within <= wm]:
                close(v)
    for v in list(bursts):
        close(v)
    return sorted(out)


# Made-up logins for the test: bursts, cancels, repeated rows, null address,
# upper-case 'FAIL' (not a failure) and rows out of event-time order.
ROWS = [
    (1, 1, "a", "fail", 100), (2, 1, "a", "fail", 101), (3, 1, "a", "fail", 102),
    (4, 2, "a", "fail", 100), (5, 2, "b", "success", 101), (6, 2, "b", "fail", 101),
    (7, 3, None, "fail", 105), (7, 3, None, "fail", 105), (8, 3, "c", "FAIL", 106),
    (9, 1, "a", "fail", 99), (10, 4, "d", "fail", 120), (11, 4, "d", "fail", 123),
    (12, 5, "e", "fail", 130), (13, 5, "e", "fail", 131), (14, 5, "e", "success", 140),
    (15, 6, "c", "fail", 104), (16, 7, "c", "fail", 104), (17, 6, "c", "fail", 150),
    (18, 6, "c", "fail", 151), (19, 6, "c", "fail", 152), (20, 6, "c", "fail", 153),
]


def _dicts(rows):
    return [dict(zip(["seq", "user_id", "ip", "event_type", "ts_s"], r)) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_login_jobs_on_tables(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.exists(os.path.join(folder, "logins.parquet")):
        pytest.skip("no logins table here")
    rows = pq.read_table(os.path.join(folder, "logins.parquet"),
                         columns=["seq", "user_id", "ip", "event_type", "ts_s"]).to_pylist()
    warn = logins.login_fail_warnings(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in warn) == brute_arrival(rows)
    assert all(r["warning_msg"] == f"login fail in 2s for {r['fail_count']} times." for r in warn)
    et = logins.login_fail_event_time(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in et) == [x[:5] for x in brute_event_time(rows, "user_id")]
    by_ip = logins.login_fail_warnings_by_ip(spark, folder).collect()
    assert sorted(tuple(r) for r in by_ip) == brute_event_time(rows, "ip")
