"""Small sequential models of the greedy and ordered rules, used as brute-force
references in tests. They work on plain Python lists."""

from __future__ import annotations

import itertools


def blocks_model(points, jump=30.0, max_block=3600.0, return_tol=12.0, max_step=600.0):
    """Removed indices of (t_seconds, value) points: what lies between a jump away from a level and the
    first jump back to it. Blocks don't overlap, and the earliest one counts."""
    steps = [(b[0] - a[0], b[1] - a[1]) for a, b in zip(points, points[1:])]
    jumps = {i for i, (dt, dv) in enumerate(steps) if dt <= max_step and abs(dv) > jump}

    def closing(i):
        joined = itertools.takewhile(
            lambda j: steps[j][0] <= max_step and points[j + 1][0] - points[i + 1][0] <= max_block, range(i + 1, len(steps)))
        return next((j for j in joined if j in jumps and steps[i][1] * steps[j][1] < 0
                     and abs(points[j + 1][1] - points[i][1]) <= return_tol), None)

    removed, free = set(), 0
    for i in sorted(jumps):
        if i >= free and (j := closing(i)) is not None:
            removed |= set(range(i + 1, j + 1))
            free = j + 1
    return removed


def runs_model(points, max_gap=900.0, min_len=1800.0):
    """points: sorted list of (t_seconds, value). Returns [(start, end, peak)]."""
    runs, cur = [], []
    for t, v in points:
        if cur and t - cur[-1][0] > max_gap:
            runs.append(cur)
            cur = []
        cur.append((t, v))
    if cur:
        runs.append(cur)
    return [(r[0][0], r[-1][0], max(v for _, v in r)) for r in runs if r[-1][0] - r[0][0] >= min_len]


def resample_model(points, step=900, limit=4):
    """points: sorted (t_seconds, value). Returns {grid_t: value or None}."""
    lo = (points[0][0] // 3600) * 3600
    hi = -(-points[-1][0] // 3600) * 3600
    out = {g: None for g in range(lo, hi + 1, step)}
    for (ta, va) in points:
        if ta in out:
            out[ta] = va
    for idx, (ta, va) in enumerate(points):
        nxt = points[idx + 1] if idx + 1 < len(points) else None
        g = (ta // step + 1) * step
        for _ in range(limit):
            if nxt is None:
                if g > hi:
                    break
                out[g] = va
            else:
                tb, vb = nxt
                if g >= tb:
                    break
                out[g] = va + (vb - va) * (g - ta) / (tb - ta)
            g += step
    return out


def html_tables_model(body, n_cells):
    """Tables of an HTML page with the standard library parser: a list of
    (table_no, nested, rows) where rows are the cleaned texts of the td cells
    of tr rows having exactly ``n_cells`` of them."""
    import re
    from html.parser import HTMLParser

    class P(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.tables, self.stack, self.row, self.cell = [], [], None, None

        def handle_starttag(self, tag, attrs):
            if tag == "table":
                if self.stack:
                    self.stack[-1]["nested"] = True
                t = {"no": len(self.tables), "nested": False, "rows": []}
                self.tables.append(t)
                self.stack.append(t)
                self.row = self.cell = None
            elif tag == "tr" and self.stack:
                self._end_row()
                self.row = []
            elif tag == "td" and self.row is not None:
                self._end_cell()
                self.cell = []

        def _end_cell(self):
            if self.cell is not None and self.row is not None:
                self.row.append("".join(self.cell))
            self.cell = None

        def _end_row(self):
            self._end_cell()
            if self.row is not None and self.stack:
                self.stack[-1]["rows"].append(self.row)
            self.row = None

        def handle_endtag(self, tag):
            if tag == "td":
                self._end_cell()
            elif tag == "tr":
                self._end_row()
            elif tag == "table" and self.stack:
                self._end_row()
                self.stack.pop()

        def handle_data(self, data):
            if self.cell is not None:
                self.cell.append(data)

    p = P()
    p.feed(body)
    p.close()
    p._end_row()

    def clean(s):
        return re.sub(r"\s+", " ", s.replace("\xa0", " ")).strip()

    out = []
    for t in p.tables:
        rows = [[clean(c) for c in r] for r in t["rows"] if len(r) == n_cells]
        out.append((t["no"], t["nested"], rows))
    return out


def chosen_rows_model(body, n_cells):
    import re
    ts = re.compile(r"^\d{2}\.\d{2}\.\d{4}\s+\d{2}:\d{2}$")
    best = None
    for no, nested, rows in html_tables_model(body, n_cells):
        if nested or not rows:
            continue
        share = sum(1 for r in rows if ts.match(r[0])) / len(rows)
        if share >= 0.95 and (best is None or len(rows) > len(best)):
            best = rows
    return best or []


def chain_model(peaks, max_lag_h=30.0):
    """(river, wave, series, t_hours) of each peak in a wave, from (river, ord, series, t_hours, peak).
    A wave takes the nearest later free peak of every lower gauge that has one in time."""
    out = set()
    for river, own in itertools.groupby(sorted(peaks), key=lambda p: p[0]):
        free, waves = sorted(own, key=lambda p: (p[1], p[3])), 0
        for start in list(free):
            if start in free:
                wave = [start]
                for gauge in sorted({p[1] for p in free if p[1] > start[1]}):
                    wave += [p for p in free if p[1] == gauge and 0 <= p[3] - wave[-1][3] <= max_lag_h][:1]
                if len(wave) > 1:
                    waves += 1
                    free = [p for p in free if p not in wave]
                    out |= {(river, waves, p[2], p[3]) for p in wave}
    return out


def repair_model(snap_rows, layout, history, tol_s=480):
    """Gauge repair by the definition, in plain Python.

    snap_rows: dicts of snapshot rows; layout: (name, time_column, series, kind)
    in column order; history: dicts with station, measure, ts (naive local),
    value, fetched_at, payload_id. Returns a set of tuples (site, collected_at
    UTC naive, slot, inserted, then value/time per gauge column)."""
    import bisect
    import datetime as dt
    from fractions import Fraction
    from zoneinfo import ZoneInfo

    berlin, utc = ZoneInfo("Europe/Berlin"), dt.timezone.utc
    gcols = [c for c in layout if c[3] in ("gauge_q", "gauge_w", "lake") and c[0] in snap_rows[0]]
    times = [c[0] for c in layout if c[3] == "time" and c[0] in snap_rows[0]]
    by_series = {c[2]: c[0] for c in gcols if c[2]}
    best = {}
    for h in history:
        col = by_series.get(f"{h['station']}:{h['measure']}")
        if col is None:
            continue
        k = (col, h["ts"])
        rank = (h["fetched_at"], h["payload_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, h["value"])
    hist = {}
    for (col, ts), (_, v) in best.items():
        hist.setdefault(col, []).append((ts, v))
    for col in hist:
        hist[col].sort()

    def nearest(col, t):
        arr = hist.get(col, [])
        keys = [a[0] for a in arr]
        i = bisect.bisect_left(keys, t)
        cands = []
        for j in (i - 1, i, i + 1):
            if 0 <= j < len(arr):
                d = abs((arr[j][0] - t).total_seconds())
                if d <= tol_s:
                    cands.append((d, -arr[j][0].timestamp(), arr[j][1]))
        return min(cands)[2] if cands else None

    def parse_collected(s):
        d = dt.datetime.fromisoformat(s.strip())
        return (d if d.tzinfo else d.replace(tzinfo=utc)).astimezone(utc)

    def slot_of(row):
        votes = []
        for c in times:
            v = row[c]
            if v is None:
                continue
            try:
                votes.append(dt.datetime.fromisoformat(v.strip()).replace(second=0, microsecond=0))
            except ValueError:
                continue
        if votes:
            base = min(set(votes), key=lambda t: (-votes.count(t), t))
        else:
            base = parse_collected(row["collected_at"]).astimezone(berlin).replace(tzinfo=None)
        us = (base - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        steps = round(Fraction(us, 900_000_000))
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=steps * 900_000_000)

    def iso(t):
        return t.strftime("%Y-%m-%dT%H:%M:%S")

    def to_utc_first_valid(local):
        inst = local.replace(tzinfo=berlin).astimezone(utc)
        if inst.astimezone(berlin).replace(tzinfo=None) != local:
            inst = local.replace(minute=0, second=0, microsecond=0, tzinfo=berlin).astimezone(utc)
        return inst

    out, slots = set(), {}
    for row in snap_rows:
        slot = slot_of(row)
        slots.setdefault(row["site"], set()).add(slot)
        cells = []
        for name, tcol, _, _ in gcols:
            v, t = row[name], row[tcol] if tcol else None
            if v is None:
                m = nearest(name, slot)
                if m is not None:
                    v, t = m, iso(slot)
            cells += [v, t] if tcol else [v]
        out.add((row["site"], parse_collected(row["collected_at"]).replace(tzinfo=None), slot, False, *cells))
    all_times = {ts for arr in hist.values() for ts, _ in arr}
    for site, ss in slots.items():
        lo, hi = min(ss), max(ss)
        for t in all_times:
            if lo <= t <= hi and t not in ss:
                cells = []
                for name, tcol, _, _ in gcols:
                    m = nearest(name, t)
                    cells += [m, iso(t) if m is not None else None] if tcol else [m]
                out.add((site, to_utc_first_valid(t).replace(tzinfo=None), t, True, *cells))
    return out


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _naive(text, date_only=False):
    import datetime as dt
    if not isinstance(text, str):
        return None
    try:
        if date_only:
            return dt.datetime.combine(dt.date.fromisoformat(text), dt.time())
        d = dt.datetime.fromisoformat(text)
        return d if d.tzinfo is None else None
    except ValueError:
        return None


def weather_current_model(rows):
    """rows: (payload_id, source, body). Returns {payload_id: (point, obs_time, rain, temp)}."""
    import json
    out = {}
    for pid, source, body in rows:
        cur = None
        try:
            obj = json.loads(body) if body is not None else None
            cur = obj.get("current") if isinstance(obj, dict) else None
        except ValueError:
            pass
        cur = cur if isinstance(cur, dict) else {}
        out[pid] = (source.split("/")[-1], _naive(cur.get("time")), _num(cur.get("precipitation")),
                    _num(cur.get("temperature_2m")))
    return out


HOURLY_VARS = ["precipitation", "soil_moisture_0_to_7cm", "soil_moisture_7_to_28cm", "soil_moisture_28_to_100cm",
               "soil_moisture_100_to_255cm"]


def weather_series_model(rows):
    """rows: (payload_id, source, kind, body). Returns a set of
    (payload_id, point, variable, pos, ts, value)."""
    import json
    out = set()
    for pid, source, kind, body in rows:
        try:
            obj = json.loads(body) if body is not None else None
        except ValueError:
            continue
        locs = obj if isinstance(obj, list) else [obj] if isinstance(obj, dict) else []
        points = source.split("/")[-1].split(",")
        hourly = kind == "weather_hourly"
        for i, loc in enumerate(locs):
            if i >= len(points) or not isinstance(loc, dict):
                continue
            block = loc.get("hourly" if hourly else "daily")
            if not isinstance(block, dict) or not isinstance(block.get("time"), list):
                continue
            for var in (HOURLY_VARS if hourly else ["precipitation_sum"]):
                vals = block.get(var)
                if not isinstance(vals, list):
                    continue
                for pos in range(min(len(block["time"]), len(vals))):
                    out.add((pid, points[i], var, pos, _naive(block["time"][pos], date_only=not hourly),
                             _num(vals[pos])))
    return out


def chart_series_model(rows, tz="Europe/Berlin"):
    """rows: (payload_id, source, fetched_at UTC naive, body). Returns a set of
    (payload_id, sensor, pos, ts, percent, temp_c)."""
    import datetime as dt
    import json
    import re
    from zoneinfo import ZoneInfo

    def arr(pattern, body):
        m = re.search(pattern, body)
        if not m:
            return None
        try:
            v = json.loads(m.group(1))
        except ValueError:
            return None
        return v if isinstance(v, list) else None

    out = set()
    for pid, source, fetched, body in rows:
        if body is None:
            continue
        labels = arr(r"labels:\s*(\[.*?\]),", body)
        level = arr(r"label:\s*'Swell[^']*',\s*data:\s*(\[.*?\]),", body)
        temp = arr(r"label:\s*'Temperatur[^']*',\s*data:\s*(\[.*?\]),", body)
        if labels is None or level is None or len(level) != len(labels):
            continue
        temp_ok = temp is not None and len(temp) == len(labels)
        asof = fetched.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(tz)).replace(tzinfo=None)
        for pos, lab in enumerate(labels):
            m = re.fullmatch(r"(\d{2})\.(\d{2})\. (\d{2}):(\d{2})", lab) if isinstance(lab, str) else None
            if not m:
                continue
            d, mo, h, mi = map(int, m.groups())

            def make(y):
                try:
                    return dt.datetime(y, mo, d, h, mi)
                except ValueError:
                    return None
            t = make(asof.year)
            if t is not None and t > asof + dt.timedelta(days=1):
                t = make(asof.year - 1)
            if t is None:
                continue
            out.add((pid, source.split("/")[1], pos, t, _num(level[pos]), _num(temp[pos]) if temp_ok else None))
    return out


def any_format_model(rows, tz="Europe/Berlin"):
    """rows: (payload_id, fetched_at UTC naive, body). Tries a bare JSON array,
    the history script tag, chart arrays, then the array around the first
    "percent" key. Returns a set of (payload_id, pos, form, time, percent, reason)."""
    import json
    import re

    def points(text):
        try:
            v = json.loads(text)
        except (ValueError, TypeError):
            return None
        if not isinstance(v, list):
            return None
        out = []
        for e in v:
            if isinstance(e, dict):
                t = e.get("time")
                out.append((t if isinstance(t, str) else None, _num(e.get("percent"))))
            else:
                out.append(None)
        return out

    def balanced(text):
        i = text.find('"percent"')
        start = text.rfind("[", 0, max(i, 0))
        try:
            return json.dumps(json.JSONDecoder().raw_decode(text[start:])[0]) if start >= 0 else None
        except ValueError:
            return None

    out = set()
    for pid, fetched, body in rows:
        text = body or ""
        found = None
        if text.strip().startswith("["):
            p = points(text.strip())
            if p is not None:
                found = (1, p)
        if found is None:
            m = re.search(r"<script[^>]*id=[\"']historical-swell-data[\"'][^>]*>\s*(\[.*?\])\s*</script>", text, re.S)
            p = points(m.group(1)) if m else None
            if p is not None:
                found = (2, p)
        if found is None:
            charts = chart_series_model([(pid, "sensor/x/chart_page", fetched, text)], tz)
            lab = re.search(r"labels:\s*(\[.*?\]),", text)
            lev = re.search(r"label:\s*'Swell[^']*',\s*data:\s*(\[.*?\]),", text)
            try:
                ok = lab and lev and len(json.loads(lab.group(1))) == len(json.loads(lev.group(1)))
            except ValueError:
                ok = False
            if ok:
                found = (3, sorted((c[2], (c[3].strftime("%Y-%m-%dT%H:%M:%S"), c[4])) for c in charts))
        if found is None:
            b = balanced(text)
            p = points(b) if b else None
            if p is not None:
                found = (4, p)
        if found is None:
            out.add((pid, None, None, None, None, "no data"))
        elif found[0] == 3:
            out |= {(pid, pos, 3, t, v, None) for pos, (t, v) in found[1]}
        else:
            out |= {(pid, pos, found[0], e[0], e[1], None) for pos, e in enumerate(found[1]) if e is not None}
    return out


def assemble_model(payloads, layout):
    """payloads: (payload_id, source, kind, fetched_at UTC naive, body);
    layout: (name, time_column, series, kind). One dict per 15-minute run with
    the newest page value of each gauge, lake, station-rain and groundwater
    column (rain in tenths of a millimetre divided by 10)."""
    import datetime as dt
    import re
    num = re.compile(r"^-?[0-9]+(,[0-9]+)?$")
    ts_re = re.compile(r"^\d{2}\.\d{2}\.\d{4}\s+\d{2}:\d{2}$")

    def run_of(t):
        return t - dt.timedelta(minutes=t.minute % 15, seconds=t.second, microseconds=t.microsecond)

    def parse_t(s):
        if not ts_re.match(s):
            return None
        try:
            return dt.datetime.strptime(re.sub(r"\s+", " ", s), "%d.%m.%Y %H:%M")
        except ValueError:
            return None

    def val(s):
        return float(s.replace(",", ".")) if s is not None and num.match(s) else None

    wanted = {c[2]: c for c in layout if c[3] in ("gauge_q", "gauge_w", "lake", "station_rain", "groundwater")
              and c[2]}
    runs, best = {}, {}
    for pid, source, kind, fetched, body in payloads:
        r = run_of(fetched)
        runs[r] = min(runs.get(r, fetched), fetched)
        if kind not in ("gauge_page", "groundwater_page") or body is None:
            continue
        n = 3 if kind == "groundwater_page" else 2
        rows = chosen_rows_model(body, n)
        if not rows:
            continue
        t, v = parse_t(rows[0][0]), val(rows[0][1])
        if t is None or v is None:
            continue
        _, station, measure = source.split("/")
        if kind == "groundwater_page":
            cells = [(f"{station}:gw_level", v), (f"{station}:gw_depth", val(rows[0][2]))]
        else:
            cells = [(f"{station}:{measure}", v / 10 if measure == "rain" else v)]
        for series, value in cells:
            if series not in wanted:
                continue
            k = (r, series)
            if k not in best or (fetched, pid) > best[k][0]:
                best[k] = ((fetched, pid), value, t.strftime("%Y-%m-%dT%H:%M:%S"))
    out = []
    for r, first in runs.items():
        row = {"run": r, "collected_at": first}
        for c in layout:
            if c[2] in wanted:
                b = best.get((r, c[2]))
                row[c[0]] = b[1] if b else None
            elif c[3] == "time":
                members = [s for s, cc in wanted.items() if cc[1] == c[0]]
                if members:
                    times = [best[(r, s)][2] for s in members if (r, s) in best]
                    row[c[0]] = times[0] if times else None
        out.append(row)
    return out
