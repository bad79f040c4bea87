"""Plain-Python models of the job rules, written directly from their descriptions.

They run on small tables in a single process and serve as brute-force references.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

LOW = re.compile(r"[\x00-\x20]+")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def distinct_records(records: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in records:
        key = (r["partition_id"], r["offset_id"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def jvm_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def dictionary(dict_rows: list[dict], asof=None) -> set[str]:
    out = set()
    for r in dict_rows:
        w = jvm_trim(r["word"])
        if w and (asof is None or r["added_at"] <= asof):
            out.add(w)
    return out


def segment(text: str, words: set[str]) -> list[str]:
    longest = max((len(w) for w in words), default=1)
    tokens = []
    for piece in LOW.split(text):
        i = 0
        while i < len(piece):
            step = 1
            for n in range(min(longest, len(piece) - i), 0, -1):
                if piece[i:i + n] in words:
                    step = n
                    break
            tokens.append(piece[i:i + step])
            i += step
    return tokens


def jvm_split(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


INT = re.compile(r"-?[0-9]+")


def is_int64(s: str) -> bool:
    return bool(INT.fullmatch(s)) and -(1 << 63) <= int(s) < (1 << 63)


def behaviour_event(value):
    if not value:
        return None
    f = jvm_split(value, "\t")
    if len(f) < 3 or not is_int64(f[0]) or not is_int64(f[2]):
        return None
    return int(f[0]), f[1], int(f[2])


def review(value):
    """(game_id, review) of an accepted review message, else None."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    gid, rev = obj.get("gameId"), obj.get("review")
    if not isinstance(gid, str) or not isinstance(rev, str):
        return None
    if not re.fullmatch(r"[0-9]+", gid) or int(gid) > 2**31 - 1:
        return None
    if not any(ord(c) > 0x20 for c in rev):
        return None
    return int(gid), rev


def floor_ts(t: dt.datetime, seconds: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1, tzinfo=t.tzinfo)
    micros = (t - epoch) // dt.timedelta(microseconds=1)
    step = seconds * 1_000_000
    return epoch + dt.timedelta(microseconds=micros - micros % step)


def millis(t: dt.datetime) -> int:
    epoch = dt.datetime(1970, 1, 1, tzinfo=t.tzinfo)
    return (t - epoch) // dt.timedelta(milliseconds=1)


def current_rules(rule_rows):
    best = {}
    for r in rule_rows:
        if r["rule_id"] not in best or r["revision"] > best[r["rule_id"]]["revision"]:
            best[r["rule_id"]] = r
    return best


def active_keywords(rule_rows):
    """rule_id -> (rule row, sorted distinct keywords) for active rules with keywords."""
    out = {}
    for rid, r in current_rules(rule_rows).items():
        if r["state"] == 0 and r["threshold"] > 0 and r["words"] is not None:
            kws = sorted({w for w in r["words"].split(" ") if w})
            if kws:
                out[rid] = (r, kws)
    return out


def ngrams(tokens, max_n=4):
    return {"".join(tokens[i:i + k]) for k in range(1, max_n + 1) for i in range(0, len(tokens) - k + 1)}


def frequency_buffer(events, window_ms, cap):
    """events: (arrival_ms, ts) in arrival order -> final buffer."""
    buf = []
    for arrival, ts in events:
        cutoff = arrival - window_ms
        while buf and buf[0] < cutoff:
            buf.pop(0)
        buf.append(ts)
        buf = buf[-cap:]
    return buf


def threshold_fold(batches, keywords, rule_type, threshold):
    """batches: sorted [(batch, {kw: hits})] -> [(batch, score, words_freq)]."""
    counts = dict.fromkeys(keywords, 0)
    out = []
    for batch, hits in batches:
        for k, h in hits.items():
            counts[k] += h
        total = sum(counts.values())
        score = total / len(keywords) if rule_type == 0 else float(total)
        if score >= threshold:
            out.append((batch, score, "".join(f"{k}:{counts[k]} " for k in sorted(keywords))))
            counts = dict.fromkeys(keywords, 0)
    return out
