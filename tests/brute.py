"""Plain-Python statements of some jobs, written from their rules, used as expected results in tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import unicodedata

import pandas as pd

ACTIVITIES = ("cycling_road", "cycling_gravel", "cycling_mtb", "hiking", "trail_running",
              "tennis", "padel", "climbing", "kayaking", "cultural")
FIELDS = ("activity_type", "departure_origin", "activity_start", "activity_end",
          "activity_date", "start_time", "end_time", "other_characteristics")
POINTS = ("departure_origin", "activity_start", "activity_end")


def haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin(math.radians(c - a) / 2) ** 2 + \
        math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def parse_reply(reply):
    if reply is None:
        return False, {}
    s = reply.strip()
    if s.startswith("```json"):
        s = s[7:]
    elif s.startswith("```"):
        s = s[3:]
    if s.endswith("```"):
        s = s[:-3]
    s = s.strip()
    try:
        obj = json.loads(s)
    except ValueError:
        return False, {}
    if not isinstance(obj, dict):
        return False, {}
    return True, {k: (None if obj.get(k) is None else obj[k] if isinstance(obj[k], str) else json.dumps(obj[k]))
                  for k in FIELDS}


def _key(name):
    return unicodedata.normalize("NFC", name).strip().casefold()


def _clock(t, default):
    if t is None or t.strip() == "":
        t = default
    m = re.fullmatch(r"([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?", t)
    return int(m.group(1)) * 3600 + int(m.group(2)) * 60 + int(m.group(3) or 0) if m else None


def _na(v):
    return v is None or (not isinstance(v, (dict, list, str)) and pd.isna(v))


def normalize(requests: pd.DataFrame, gazetteer: pd.DataFrame) -> dict:
    best = {}
    for g in gazetteer.itertuples():
        k = _key(g.name)
        if k not in best or (-g.importance, g.entry_id) < (-best[k].importance, best[k].entry_id):
            best[k] = g

    def geocode(name):
        if name is None:
            return (0.0, 0.0, "")
        if name.strip() == "":
            return (0.0, 0.0, "")
        g = best.get(_key(name))
        return (float(g.lat), float(g.lon), name) if g is not None else (0.0, 0.0, name)

    out = {}
    for pid, grp in requests.groupby("plan_id"):
        r = grp.sort_values("submitted_at").iloc[-1]
        day = pd.Timestamp(r["submitted_at"]).tz_convert("UTC").date()
        date_bad = False
        if r["mode"] == "freetext":
            _, f = parse_reply(None if _na(r["reply"]) else r["reply"])
            raw = f.get("activity_type")
            pts = tuple(geocode(f.get(c)) for c in POINTS)
            text = f.get("activity_date")
            if text is None or text.strip() == "":
                date = day
            else:
                try:
                    date = dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text) else None
                except ValueError:
                    date = None
                date_bad = date is None
            st, en = f.get("start_time"), f.get("end_time")
        else:
            raw = None if _na(r["activity_type"]) else r["activity_type"]
            pts = tuple((0.0, 0.0, "") if _na(r[c]) else (r[c]["lat"], r[c]["lon"], r[c]["label"]) for c in POINTS)
            date = day if _na(r["activity_date"]) else pd.Timestamp(r["activity_date"]).date()
            st = None if _na(r["start_time"]) else r["start_time"]
            en = None if _na(r["end_time"]) else r["end_time"]
        s, e = _clock(st, "09:00"), _clock(en, "14:00")
        err = "activity_date" if date_bad else "start_time" if s is None else "end_time" if e is None else None
        out[pid] = dict(lang=r["lang"] if isinstance(r["lang"], str) else "en",
                        activity_type=raw if raw in ACTIVITIES else "hiking", points=pts,
                        activity_date=None if date_bad else date, start_s=s, end_s=e, error=err,
                        resolved=not any(p[0] == 0.0 and p[1] == 0.0 for p in pts))
    return out


def feature_distances(points, features: pd.DataFrame):
    """For each (key, lat, lon), every feature id with its nearest-vertex distance and first row."""
    rows = {}
    for f in features[features.lat.notna() & features.lon.notna()].itertuples():
        rows.setdefault(f.feature_id, []).append(f)
    out = {}
    for key, la, lo in points:
        out[key] = [(min(haversine(la, lo, x.lat, x.lon) for x in fr), fid, fr[0]) for fid, fr in rows.items()]
    return out


def tags(row):
    t = row.tags
    if t is None or isinstance(t, float):
        return {}
    return dict(t)
