"""Sequential reference implementations, written row by row in plain Python.

They follow the job definitions literally (one loop in arrival order, a dict of
per-key state) and serve only as a yardstick for the distributed jobs on small
inputs.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd


def _isnull(x):
    return x is None or (isinstance(x, float) and np.isnan(x)) or x is pd.NA or x is pd.NaT


def in_seq_order(df: pd.DataFrame, seq: str = "seq") -> list[dict]:
    return df.sort_values(seq, kind="stable").to_dict("records")


def java_split(s: str, delim_re: str) -> list[str]:
    if s == "":
        return [""]
    parts = re.split(delim_re, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lateness(rows, delay, lateness_ms, window, time_col="event_ms"):
    """Per row (in order): (row, wm, start, end, status)."""
    out, mx = [], None
    for r in rows:
        t = int(r[time_col])
        wm = None if mx is None else mx - delay
        start = t - (t % window)
        end = start + window
        if wm is None or wm < end - 1:
            st = "on_time"
        elif wm < end - 1 + lateness_ms:
            st = "late_update"
        else:
            st = "too_late"
        out.append((r, wm, start, end, st))
        mx = t if mx is None else max(mx, t)
    return out


def readings_lateness(readings: pd.DataFrame, delay=10_000, lat=3_000, window=1_000):
    rows = [r for r in in_seq_order(readings) if not _isnull(r["key"]) and not _isnull(r["event_ms"])]
    return lateness(rows, delay, lat, window)


def late_status_counts(readings):
    res = {}
    for r, wm, s, e, st in readings_lateness(readings):
        d = res.setdefault(r["key"], {"on_time": 0, "late_update": 0, "too_late": 0})
        d[st] += 1
    return pd.DataFrame([(k, v["on_time"], v["late_update"], v["too_late"]) for k, v in res.items()],
                        columns=["key", "on_time", "late_update", "too_late"])


def too_late_rows(readings):
    out = [(int(r["seq"]), r["key"], int(r["event_ms"]), None if _isnull(r["value"]) else int(r["value"]), wm)
           for r, wm, s, e, st in readings_lateness(readings) if st == "too_late"]
    return pd.DataFrame(out, columns=["seq", "key", "event_ms", "value", "wm"])


def late_window_sums(readings, delay=10_000, lat=3_000, window=1_000):
    rows = [r for r in in_seq_order(readings) if not _isnull(r["key"]) and not _isnull(r["event_ms"])]
    import heapq
    state = {}  # (key, start) -> dict(total, n, has_on, end)
    firings = []
    due = []  # heap of (end, key, start) of windows with on-time rows not yet fired
    mx = None
    for r in rows:
        t = int(r["event_ms"])
        v = 0 if _isnull(r["value"]) else int(r["value"])
        wm = None if mx is None else mx - delay
        start = t - (t % window)
        end = start + window
        k = (r["key"], start)
        if wm is None or wm < end - 1:
            st = "on_time"
        elif wm < end - 1 + lat:
            st = "late_update"
        else:
            st = "too_late"
        w = state.setdefault(k, {"total": 0, "fired": False, "n": 0, "has_on": False, "end": end})
        if st == "on_time":
            w["total"] += v
            if not w["has_on"]:
                heapq.heappush(due, (end, r["key"], start))
            w["has_on"] = True
        elif st == "late_update":
            w["total"] += v
            w["n"] += 1
            w["fired"] = True
            firings.append((r["key"], start, end, w["n"], w["total"], int(r["seq"])))
        mx = t if mx is None else max(mx, t)
        wm_now = mx - delay
        # windows whose on-time firing is due
        while due and wm_now >= due[0][0] - 1:
            end_, key_, start_ = heapq.heappop(due)
            ww = state[(key_, start_)]
            ww["on_fired"] = True
            ww["n"] += 1
            firings.append((key_, start_, end_, ww["n"], ww["total"], int(r["seq"])))
    for kk, ww in state.items():
        if ww["has_on"] and not ww.get("on_fired"):
            ww["on_fired"] = True
            ww["n"] += 1
            firings.append((kk[0], kk[1], ww["end"], ww["n"], ww["total"], None))
    return pd.DataFrame(firings, columns=["key", "window_start_ms", "window_end_ms", "firing", "total",
                                          "trigger_seq"])


def window_passthrough(readings, window=60_000):
    rows = [r for r in in_seq_order(readings) if not _isnull(r["key"]) and not _isnull(r["event_ms"])]
    out = [(int(r["seq"]), r["key"], int(r["event_ms"]), None if _isnull(r["value"]) else int(r["value"]))
           for r, wm, s, e, st in lateness(rows, 0, 0, window) if st == "on_time"]
    return pd.DataFrame(out, columns=["seq", "key", "event_ms", "value"])


def parse_key_millis(line: str):
    fields = java_split(line, ",")
    key = fields[0] if fields else ""
    ms = -1
    if len(fields) > 1 and re.fullmatch(r"[+-]?[0-9]+", fields[1]) and "\n" not in fields[1]:
        x = int(fields[1])
        if -(1 << 63) <= x < (1 << 63):
            ms = x
    return key, ms


def watermark_window_report(key_lines, delay=10_000, window=3_000):
    rows = []
    for r in in_seq_order(key_lines):
        k, ms = parse_key_millis(r["line"])
        rows.append({"seq": r["seq"], "key": k, "ms": ms})
    agg = {}
    for r, wm, s, e, st in lateness(rows, delay, 0, window, "ms"):
        if st != "on_time":
            continue
        a = agg.setdefault((r["key"], s), [0, None, None, e])
        a[0] += 1
        a[1] = r["ms"] if a[1] is None else min(a[1], r["ms"])
        a[2] = r["ms"] if a[2] is None else max(a[2], r["ms"])
    return pd.DataFrame([(k, s, a[3], a[0], a[1], a[2]) for (k, s), a in agg.items()],
                        columns=["key", "window_start_ms", "window_end_ms", "count", "first_ms", "last_ms"])


def watermark_bounded(readings, delay=10_000):
    rows = [r for r in in_seq_order(readings) if not _isnull(r["event_ms"])]
    # rows with equal seq are copies; "this and all earlier rows" includes all copies
    out, mx = [], None
    for r in rows:
        mx = int(r["event_ms"]) if mx is None else max(mx, int(r["event_ms"]))
        out.append((int(r["seq"]), int(r["event_ms"]), mx - delay))
    return pd.DataFrame(out, columns=["seq", "event_ms", "watermark"])


def running_state(readings):
    """running max from 0, key counts and total counts in seq order."""
    rows = in_seq_order(readings)
    mx, kc, total = {}, {}, 0
    rm, counts = [], []
    for r in rows:
        if _isnull(r["key"]):
            continue
        total += 1
        kc[r["key"]] = kc.get(r["key"], 0) + 1
        counts.append((r["key"], int(r["seq"]), kc[r["key"]], total))
        if not _isnull(r["value"]):
            mx[r["key"]] = max(mx.get(r["key"], 0), int(r["value"]))
            rm.append((r["key"], int(r["seq"]), int(r["value"]), mx[r["key"]]))
    return (pd.DataFrame(rm, columns=["key", "seq", "value", "running_max"]),
            pd.DataFrame(counts, columns=["key", "seq", "key_count", "total_count"]))


def count_window_sums(readings, size=3):
    rows = [r for r in in_seq_order(readings) if not _isnull(r["key"]) and not _isnull(r["value"])]
    buf, runs, out = {}, {}, []
    for r in rows:
        b = buf.setdefault(r["key"], [])
        b.append(r)
        if len(b) == size:
            runs[r["key"]] = runs.get(r["key"], 0) + 1
            out.append((r["key"], runs[r["key"]], sum(int(x["value"]) for x in b), int(b[0]["seq"]),
                        int(b[-1]["seq"])))
            buf[r["key"]] = []
    return pd.DataFrame(out, columns=["key", "run", "total", "first_seq", "last_seq"])


def running_max_ttl(readings, ttl_us=10_000_000):
    rows = [r for r in in_seq_order(readings) if not _isnull(r["key"]) and not _isnull(r["value"])]
    st, out = {}, []
    for r in rows:
        clock = int(pd.Timestamp(r["arrived"]).value // 1000)
        s = st.get(r["key"])
        cur = s[0] if s is not None and clock < s[1] + ttl_us else 0
        v = int(r["value"])
        if v > cur:
            st[r["key"]] = (v, clock)
            out.append((r["key"], int(r["seq"]), v, v))
        else:
            out.append((r["key"], int(r["seq"]), v, cur))
    return pd.DataFrame(out, columns=["key", "seq", "value", "running_max"])


def group_concat(readings):
    rows = [r for r in in_seq_order(readings) if not _isnull(r["key"]) and not _isnull(r["value"])]
    acc = {}
    for r in rows:
        acc.setdefault(r["key"], []).append(str(int(r["value"])))
    return pd.DataFrame([(k, "#".join(v), len(v)) for k, v in acc.items()], columns=["key", "joined", "n"])


def decode_time(value):
    """(id, time, bad) of one message."""
    if value is None or len(value) == 0:
        return None, 0, False
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except Exception:
        return None, None, True
    if not isinstance(obj, dict):
        return None, None, True
    t = obj.get("time")
    time = None
    if isinstance(t, bool) or t is None:
        time = None
    elif isinstance(t, int):
        time = t if -(1 << 63) <= t < (1 << 63) else None
    elif isinstance(t, float):
        time = int(t) if abs(t) < 9.2e18 else None
    elif isinstance(t, str) and re.fullmatch(r"[+-]?[0-9]+", t):
        x = int(t)
        time = x if -(1 << 63) <= x < (1 << 63) else None
    if time is None:
        return None, None, True
    i = obj.get("id")
    if i is None:
        ident = None
    elif isinstance(i, str):
        ident = i
    else:
        ident = json.dumps(i)
    return ident, time, False


def watermark_punctuated(msgs):
    m = msgs.drop_duplicates(["topic", "partition", "offset"])
    rows = []
    for r in m.to_dict("records"):
        i, t, bad = decode_time(r["value"])
        if not bad:
            rows.append((pd.Timestamp(r["timestamp"]).value, int(r["partition"]), int(r["offset"]), t))
    rows.sort()
    out, mx = [], None
    for ts, p, o, t in rows:
        mx = t if mx is None else max(mx, t)
        out.append((p, o, t, mx))
    return pd.DataFrame(out, columns=["partition", "offset", "time", "watermark"])


def topic_to_dated(msgs, window=60_000):
    m = msgs.drop_duplicates(["topic", "partition", "offset"])
    rows = []
    for r in m.to_dict("records"):
        i, t, bad = decode_time(r["value"])
        if not bad and i is not None:
            rows.append((pd.Timestamp(r["timestamp"]).value, int(r["partition"]), int(r["offset"]), i, t))
    rows.sort()
    out, mx = [], None
    for ts, p, o, i, t in rows:
        start = t - (t % window)
        end = start + window
        if mx is None or mx < end - 1:
            day = pd.Timestamp(t, unit="ms", tz="UTC").tz_convert("Asia/Shanghai").strftime("%Y-%m-%d")
            out.append((i, t, day))
        mx = t if mx is None else max(mx, t)
    return pd.DataFrame(out, columns=["id", "time", "dt"])
