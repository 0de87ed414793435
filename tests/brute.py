"""Plain pandas restatements of the load rules, applied drop by drop, used as independent expectations.

They follow the rules as stated (one drop at a time, in order) rather than the library's set-based
plans, so agreement checks that the set-based replays equal sequential loading.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pandas as pd
import regex

NULL_TOKENS = {"NaN", "NA", "N/A", "null", "None", ""}
START = pd.Timestamp("1997-09-28")
# Unicode White_Space characters.
WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def tok(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return None if v in NULL_TOKENS else v


def strip(v):
    return None if v is None else v.strip(WS)


def title(v):
    if v is None:
        return None
    runs = regex.findall(r"\p{L}+|\P{L}+", strip(v))
    return "".join(r[0].upper() + r[1:].lower() if regex.match(r"\p{L}", r) else r for r in runs)


def parse_date(v):
    if v is None:
        return None
    fmt = None
    if re.fullmatch(r"\d{1,2}-[A-Za-z]{3}-\d{4}", v):
        fmt = "%d-%b-%Y"
    elif re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        fmt = "%Y-%m-%d"
    if fmt is None:
        return None
    try:
        return pd.Timestamp(datetime.strptime(v, fmt))
    except ValueError:
        return None


def _none(df):
    return df.astype(object).where(pd.notna(df), None)


def silver_movies(feed: pd.DataFrame, d) -> list[tuple]:
    rows = _none(feed[feed.drop_date == d])
    out = []
    for r in rows.itertuples(index=False):
        out.append((r.item_id, tok(r.movie_title), parse_date(tok(r.release_date)), tok(r.IMDb_URL), tok(r.primary_genre)))
    out = list(dict.fromkeys(out))
    cutoff = min(pd.Timestamp(d), START)
    keep = []
    for item, t, rd, url, g in out:
        if rd is None or rd > cutoff or item is None or t is None:
            continue
        keep.append((int(item), strip(t), rd, strip(url), title(g)))
    return keep


def silver_users(feed: pd.DataFrame, d) -> list[tuple]:
    rows = _none(feed[feed.drop_date == d])
    out = []
    for r in rows.itertuples(index=False):
        if r.user_id is None:
            continue
        out.append((int(r.user_id), None if r.age is None else int(r.age), tok(r.gender), tok(r.occupation), tok(r.zip_code)))
    out = list(dict.fromkeys(out))
    return [(u, a, None if g is None else strip(g).upper(), title(o), strip(z)) for u, a, g, o, z in out]


def gold_movies(feed: pd.DataFrame) -> dict:
    dim = {}
    for d in sorted(feed.drop_date.unique()):
        batch = silver_movies(feed, d)
        ids = [b[0] for b in batch]
        if len(ids) != len(set(ids)):
            continue
        for b in batch:
            dim[b[0]] = b
    return dim


def _tracked(o, z):
    return (o or "", z or "")


def scd2_step(history: list[list], batch: list[tuple], t) -> list[list]:
    """history rows: [user, gender, age, occ, zip, valid_from, valid_to, is_current]."""
    ids = [b[0] for b in batch]
    if len(ids) != len(set(ids)) or any(b[2] is not None and len(b[2]) > 1 for b in batch):
        return history
    current = {h[0]: h for h in history if h[7]}
    new_rows = []
    for u, a, g, o, z in batch:
        cur = current.get(u)
        if cur is None:
            new_rows.append([u, g, a, o, z, t, None, True])
        elif _tracked(cur[3], cur[4]) != _tracked(o, z):
            cur[6], cur[7] = t, False
            new_rows.append([u, g, a, o, z, t, None, True])
    return history + new_rows


def gold_users(feed: pd.DataFrame, until=None) -> list[list]:
    history: list[list] = []
    for d in sorted(feed.drop_date.unique()):
        if until is not None and d > until:
            break
        history = scd2_step(history, silver_users(feed, d), pd.Timestamp(d))
    return history


def clean_ratings(rows: pd.DataFrame) -> pd.DataFrame:
    r = rows[["user_id", "item_id", "rating", "timestamp"]].drop_duplicates()
    r = r.dropna(subset=["user_id", "item_id", "rating", "timestamp"]).copy()
    r["ts"] = pd.to_datetime(r["timestamp"].astype("int64"), unit="s")
    return r


def ratings_runs(feed: pd.DataFrame, gold: bool, last_drop) -> list[tuple]:
    """Initial run then weekly runs; returns (run_start, batch dataframe) for every loaded run."""
    drops = [d for d in sorted(feed.drop_date.unique()) if d <= last_drop]
    mark = None
    out = []
    runs = [(START - timedelta(days=7), START, True)] + [
        (pd.Timestamp(d) - timedelta(days=7), pd.Timestamp(d), False) for d in drops if pd.Timestamp(d) > START
    ]
    for lo, hi, initial in runs:
        rows = clean_ratings(feed[feed.drop_date <= hi.date()])
        rows = rows[rows.ts <= START] if initial else rows[(rows.ts >= lo) & (rows.ts < hi)]
        if mark is not None:
            rows = rows[rows.ts > mark]
        if len(rows) == 0:
            continue
        if gold and rows.duplicated(["user_id", "item_id", "ts"]).any():
            continue
        mark = rows.ts.max()
        out.append((lo.date(), rows))
    return out


def stream_ratings(feed: pd.DataFrame) -> dict:
    facts, mark = {}, None
    for d in sorted(feed.drop_date.unique()):
        rows = clean_ratings(feed[feed.drop_date == d])
        if mark is not None:
            rows = rows[rows.ts > mark]
        if len(rows) == 0 or rows.duplicated(["user_id", "item_id", "ts"]).any():
            continue
        for r in rows.itertuples(index=False):
            facts[(int(r.user_id), int(r.item_id), r.ts)] = float(r.rating)
        mark = rows.ts.max()
    return facts
