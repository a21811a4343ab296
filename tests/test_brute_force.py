"""The feed rules restated line by line in plain Python and run over
whole test feeds, as an independent check of the Spark jobs.

Every line of both feeds is classified here without Spark; rejects, parsed
rows and last-write-wins winners must equal the Spark results exactly.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from shiftbridge import schemas
from shiftbridge.plans import feed_reports, id_reports

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")
SEP_DATE = re.compile(r"([0-9]{4})[/.-]([0-9]{1,2})[/.-]([0-9]{1,2})")
COMPACT_DATE = re.compile(r"([0-9]{4})([0-9]{2})([0-9]{2})")


def clean(line: str, line_no: int) -> str:
    line = line.rstrip("\r\n")
    if line_no == 0 and line.startswith("\ufeff"):
        line = line[1:]
    return line


def number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    try:
        v = int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except InvalidOperation:
        return None
    return v if -(2**31) <= v < 2**31 else None


def date(text):
    if text is None:
        return None
    t = text.strip(" ")
    m = SEP_DATE.fullmatch(t) or COMPACT_DATE.fullmatch(t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def two(s: str) -> str:
    return s[:2] if len(s) > 2 else s.rjust(2, "0")


def clock(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    m = int(t)
    hours = m // 60
    minutes = m - 60 * int(m / 60) if abs(m) < 2**52 else (abs(m) % 60) * (1 if m >= 0 else -1)
    return f"{two(str(hours))}:{two(str(minutes))}"


def stored_id(t: str) -> str:
    if t.startswith("H"):
        return t
    p = t.rjust(6, "0")[:6]
    total = 0
    for i, ch in enumerate(p):
        d = int(ch)
        if i % 2 == 0:
            d *= 2
            if d > 9:
                d -= 9
        total += d
    return f"H{p}{(10 - total % 10) % 10}"


def classify(feed: str, line: str):
    pieces = line.split(",")
    fields = [p if p != "" else None for p in pieces]

    def f(n):
        return fields[n - 1] if n <= len(fields) else None

    need = 5 if feed == "employees" else 14
    if len(pieces) < need:
        return "short_row", None
    t = (f(1) or "").strip(" ")
    if (
        len(t.encode()) > 20
        or (t.startswith("H") and len(t.encode()) > 8)
        or (f(2) is not None and len(f(2).encode()) > 8)
    ):
        return "id_too_long", None
    if feed == "attendances" and date(f(3)) is None:
        return "bad_date", None
    numeric = [5] if feed == "employees" else range(9, 15)
    if any(f(n) is not None and number(f(n)) is None for n in numeric):
        return "bad_number", None
    if f(1) is None or f(1).strip(" ") == "":
        return "missing_id", None
    if not (t.startswith("H") or re.fullmatch(r"[0-9]+", t)):
        return "bad_id", None
    if feed == "employees":
        def name(v):
            return v.replace("\t", ",") if v is not None else None

        return None, (stored_id(t), name(f(3)), name(f(4)), number(f(5)))
    durations = tuple(0 if f(n) is None else number(f(n)) for n in range(9, 15))
    clocks = tuple(clock(f(n)) for n in range(5, 9))
    return None, (stored_id(t), date(f(3)), f(4), *clocks, *durations)


def brute(root: str):
    expected = {"employees": schemas.EMPLOYEE_HEADER, "attendances": schemas.ATTENDANCE_HEADER}
    rejects, parsed = set(), {}
    for feed, table in (("employees", "employee_feed"), ("attendances", "attendance_feed")):
        rows = pq.read_table(f"{root}/{table}.parquet").to_pylist()
        ok = {r["file_name"] for r in rows if r["line_no"] == 0 and clean(r["line"], 0) == expected[feed]}
        for r in rows:
            if r["line_no"] == 0 or r["file_name"] not in ok:
                continue
            reason, values = classify(feed, clean(r["line"], r["line_no"]))
            if reason:
                rejects.add((feed, r["file_name"], r["line_no"], reason))
            else:
                parsed[(feed, r["file_name"], r["line_no"])] = values
    return rejects, parsed


def stamp(file_name: str) -> str:
    m = re.search(r"([0-9]{12})\.csv$", file_name)
    return m.group(1) if m else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_rules_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rejects, parsed = brute(root)

    got_rejects = {(r[0], r[1], r[2], r[3]) for r in feed_reports.reject_rows(spark, root).collect()}
    assert got_rejects == rejects

    emp = {("employees", r[0], r[1]): tuple(r[2:]) for r in feed_reports.parse_employees(spark, root).collect()}
    att = {("attendances", r[0], r[1]): tuple(r[2:]) for r in feed_reports.parse_attendances(spark, root).collect()}
    assert {**emp, **att} == parsed

    winners = {}
    for (feed, file_name, line_no), v in parsed.items():
        if feed != "attendances":
            continue
        key = (v[0], v[1])
        order = (stamp(file_name), file_name, line_no)
        best = winners.get(key)
        winners[key] = (max(best[0], order), best[1] + 1) if best else (order, 1)
    want = {k: (o[1], o[2], n) for k, (o, n) in winners.items()}
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in feed_reports.last_write_wins(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd"])
def test_classified_table_serves_the_same_rows(spark, data_dir, folder):
    from shiftbridge.operators import ingest
    from shiftbridge.plans.common import FeedLines

    fl = FeedLines.from_root(spark, f"{data_dir}/{folder}")
    table = ingest.classified_table(fl.classified)
    for derived, direct in (
        (ingest.rejects_of(table), fl.rejects),
        (ingest.employees_of(table), fl.employees),
        (ingest.attendances_of(table), fl.attendances),
    ):
        assert sorted(map(repr, derived.collect())) == sorted(map(repr, direct.collect()))


def _by_key(parsed):
    """Accepted attendance lines grouped by (employee, day), in delivery order."""
    groups = {}
    for (feed, file_name, line_no), v in parsed.items():
        if feed == "attendances":
            groups.setdefault((v[0], v[1]), []).append(((stamp(file_name), file_name, line_no), v))
    for lines in groups.values():
        lines.sort(key=lambda x: x[0])
    return groups


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_derived_feed_reports_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rejects, parsed = brute(root)
    groups = _by_key(parsed)

    # duplicate_key_report: keys with 2+ lines, distinct files and versions
    want = {
        k: (len(ls), len({o[1] for o, _ in ls}), len({v[2:] for _, v in ls}))
        for k, ls in groups.items()
        if len(ls) >= 2
    }
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in feed_reports.duplicate_key_report(spark, root).collect()}
    assert got == want

    # superseded_feed_lines: every non-winning line, same type code and durations
    want = {}
    for ls in groups.values():
        (wo, wv) = ls[-1]
        for o, v in ls[:-1]:
            want[(o[1], o[2])] = (wo[1], wo[2], v[2] == wv[2] and v[7:] == wv[7:])
    got = {(r[0], r[1]): (r[4], r[5], r[6]) for r in feed_reports.superseded_feed_lines(spark, root).collect()}
    assert got == want

    # hot_key_profile: top 20 IDs by lines, ties by ID
    per_emp = {}
    for (emp, day), ls in groups.items():
        e = per_emp.setdefault(emp, [0, 0, 0])
        e[0] += len(ls)
        e[1] += 1
        e[2] = max(e[2], len(ls))
    total = sum(e[0] for e in per_emp.values())
    top = sorted(per_emp.items(), key=lambda kv: (-kv[1][0], kv[0]))[:20]
    want = [(i + 1, emp, e[0], round(e[0] / total, 9), e[1], e[2]) for i, (emp, e) in enumerate(top)]
    got = [
        (r[0], r[1], r[2], round(r[3], 9), r[4], r[5])
        for r in feed_reports.hot_key_profile(spark, root).orderBy("rank").collect()
    ]
    assert got == want

    # delivery_lag_profile: weeks between delivery day and attendance date
    want = {}
    for (feed, file_name, line_no), v in parsed.items():
        if feed != "attendances":
            continue
        s = stamp(file_name)
        lag = (dt.date(int(s[:4]), int(s[4:6]), int(s[6:8])) - v[1]).days
        k = (file_name, lag // 7)
        want[k] = want.get(k, 0) + 1
    got = {(r[0], r[1]): r[2] for r in feed_reports.delivery_lag_profile(spark, root).collect()}
    assert got == want

    # import_reconciliation: per accepted file, read = accepted + rejected
    rej_per_file = {}
    for feed, file_name, line_no, reason in rejects:
        c = rej_per_file.setdefault((feed, file_name), [0, 0])
        c[0] += 1
        c[1] += reason == "missing_id" and feed == "attendances"
    acc_per_file = {}
    for feed, file_name, line_no in parsed:
        acc_per_file[(feed, file_name)] = acc_per_file.get((feed, file_name), 0) + 1
    for r in feed_reports.import_reconciliation(spark, root).collect():
        key = (r["feed"], r["file_name"])
        if not r["header_ok"]:
            assert (r["lines_read"], r["accepted"], r["rejected"], r["keyless"]) == (0, 0, 0, 0)
            continue
        assert r["rejected"] == rej_per_file.get(key, [0, 0])[0]
        assert r["keyless"] == rej_per_file.get(key, [0, 0])[1]
        assert r["accepted"] == acc_per_file.get(key, 0)
        assert r["lines_read"] == r["accepted"] + r["rejected"]

    # employee_change_history: a version starts where the values change
    emp_lines = {}
    for (feed, file_name, line_no), v in parsed.items():
        if feed == "employees":
            emp_lines.setdefault(v[0], []).append(((stamp(file_name), file_name, line_no), v[1:]))
    want = {}
    for emp, ls in emp_lines.items():
        ls.sort(key=lambda x: x[0])
        prev, version = object(), 0
        for o, vals in ls:
            if vals != prev:
                version += 1
                want[(emp, version)] = (o[1], o[2], *vals)
            prev = vals
    got = {(r[0], r[1]): (r[2], r[3], r[4], r[5], r[6]) for r in feed_reports.employee_change_history(spark, root).collect()}
    assert got == want


def _accepted_data_lines(root: str):
    expected = {"employees": schemas.EMPLOYEE_HEADER, "attendances": schemas.ATTENDANCE_HEADER}
    for feed, table in (("employees", "employee_feed"), ("attendances", "attendance_feed")):
        rows = pq.read_table(f"{root}/{table}.parquet").to_pylist()
        ok = {r["file_name"] for r in rows if r["line_no"] == 0 and clean(r["line"], 0) == expected[feed]}
        for r in rows:
            if r["line_no"] > 0 and r["file_name"] in ok:
                yield feed, r["file_name"], r["line_no"], clean(r["line"], r["line_no"]).split(",")


def _id_error(raw: str):
    t = raw.strip(" ")
    if t == "":
        return None, "missing_id"
    if t.startswith("H"):
        return (t, None) if len(t.encode()) <= 8 else (None, "id_too_long")
    if len(t.encode()) > 20:
        return None, "id_too_long"
    if not re.fullmatch(r"[0-9]+", t):
        return None, "bad_id"
    return stored_id(t), None


@pytest.mark.parametrize("folder", ["odd"])
def test_value_dictionaries_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = list(_accepted_data_lines(root))

    want = {p[0]: _id_error(p[0]) for _, _, _, p in lines if p[0] != ""}
    got = {r[0]: (r[1], r[2]) for r in id_reports.normalize_employee_ids(spark, root).collect()}
    assert got == want

    att = [p for feed, _, _, p in lines if feed == "attendances"]
    want = {}
    for p in att:
        if len(p) >= 3 and p[2] != "":
            d = date(p[2])
            want.setdefault(p[2], [d, d.strftime("%Y/%m/%d") if d else None, 0])[2] += 1
    got = {r[0]: [r[1], r[2], r[3]] for r in feed_reports.feed_dates(spark, root).collect()}
    assert got == want

    want = {p[i]: clock(p[i]) for p in att for i in range(4, 8) if i < len(p) and p[i] != ""}
    got = {r[0]: r[1] for r in feed_reports.minutes_to_clock(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd"])
def test_feed_as_of_matches_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _, parsed = brute(root)
    known = {k: v for k, v in parsed.items() if k[0] == "attendances" and stamp(k[1]) <= "202407010000"}
    groups = _by_key(known)
    want = {k: (ls[-1][1][2], ls[-1][1][7], ls[-1][1][10], ls[-1][0][1]) for k, ls in groups.items()}
    got = {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in feed_reports.attendance_feed_as_of(spark, root).collect()}
    assert got == want


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.mark.parametrize("folder", ["odd"])
def test_upserts_match_brute_force(spark, data_dir, folder):
    from shiftbridge.plans import jobs

    root = f"{data_dir}/{folder}"
    _, parsed = brute(root)
    batch_ts = dt.datetime(2024, 10, 8, 12, 0, 0)

    winners = {k: ls[-1][1] for k, ls in _by_key(parsed).items()}
    stored = pq.read_table(f"{root}/attendances.parquet").to_pylist()
    want, matched = [], set()
    for r in stored:
        key = (r["employee_id"], r["attendance_date"])
        w = winners.get(key) if r["attendance_date"] is not None else None
        if w is None:
            want.append((*key, r["attendance_type_code"], r["working_minutes"], r["absence_minutes"],
                         r["over_time_minutes"], r["midnight_working_minutes"], r["over_60_over_time_minutes"],
                         _naive(r["creation_date"]), _naive(r["last_update_date"])))
        else:
            matched.add(key)
            want.append((*key, w[2], w[7], w[9], w[10], w[11], w[12], _naive(r["creation_date"]), batch_ts))
    for key, w in winners.items():
        if key not in matched:
            want.append((*key, w[2], w[7], w[9], w[10], w[11], w[12], batch_ts, batch_ts))
    got = [tuple(_naive(v) if isinstance(v, dt.datetime) else v for v in r) for r in
           jobs.upsert_attendances(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)

    emp_win = {}
    for (feed, file_name, line_no), v in parsed.items():
        if feed == "employees":
            order = (stamp(file_name), file_name, line_no)
            if v[0] not in emp_win or emp_win[v[0]][0] < order:
                emp_win[v[0]] = (order, v)
    want = []
    for r in pq.read_table(f"{root}/employees.parquet").to_pylist():
        w = emp_win.pop(r["employee_id"], None)
        if w is None:
            want.append((r["employee_id"], r["family_name"], r["given_name"], r["is_valid"],
                         _naive(r["creation_date"]), _naive(r["last_update_date"])))
        else:
            want.append((r["employee_id"], *w[1][1:], _naive(r["creation_date"]), batch_ts))
    for emp, (_, v) in emp_win.items():
        want.append((emp, *v[1:], batch_ts, batch_ts))
    got = [tuple(_naive(v) if isinstance(v, dt.datetime) else v for v in r) for r in
           jobs.upsert_employees(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["odd"])
def test_detail_upserts_and_diffs_match_brute_force(spark, data_dir, folder):
    from shiftbridge.plans import jobs

    root = f"{data_dir}/{folder}"
    _, parsed = brute(root)
    batch_ts = dt.datetime(2024, 10, 8, 12, 0, 0)
    groups = _by_key(parsed)

    def detail(table, cols, pick):
        win = {}
        for key, ls in groups.items():
            kept = [v for _, v in ls if v[pick[0]] is not None or v[pick[1]] is not None]
            if kept:
                win[key] = kept[-1]
        want, matched = [], set()
        for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
            key = (r["employee_id"], r["attendance_date"])
            w = win.get(key) if key[1] is not None else None
            if w is None:
                want.append((*key, *[r[c] for c in cols], _naive(r["creation_date"]), _naive(r["last_update_date"])))
            else:
                matched.add(key)
                want.append((*key, *cols_of(w, cols), _naive(r["creation_date"]), batch_ts))
        for key, w in win.items():
            if key not in matched:
                want.append((*key, *cols_of(w, cols), batch_ts, batch_ts))
        return sorted(want, key=repr)

    def cols_of(v, cols):
        index = {"scheduled_start_time": 3, "scheduled_end_time": 4, "start_time": 5, "end_time": 6, "breaking_minutes": 8}
        return [v[index[c]] for c in cols]

    def got(df):
        return sorted((tuple(_naive(x) if isinstance(x, dt.datetime) else x for x in r) for r in df.collect()), key=repr)

    ws_cols = ["scheduled_start_time", "scheduled_end_time", "breaking_minutes"]
    assert got(jobs.upsert_work_schedules(spark, root)) == detail("work_schedules", ws_cols, (3, 4))
    assert got(jobs.upsert_timecards(spark, root)) == detail("timecards", ["start_time", "end_time"], (5, 6))

    # changed_field_diff: stored rows matched by a winner, per changed value
    names = ["attendance_type_code", "working_minutes", "absence_minutes", "over_time_minutes",
             "midnight_working_minutes", "over_60_over_time_minutes"]
    positions = [2, 7, 9, 10, 11, 12]
    want = []
    for r in pq.read_table(f"{root}/attendances.parquet").to_pylist():
        key = (r["employee_id"], r["attendance_date"])
        if key[1] is None or key not in groups:
            continue
        w = groups[key][-1][1]
        for name, pos in zip(names, positions):
            old, new = r[name], w[pos]
            if old != new:
                want.append((*key, name, None if old is None else str(old), None if new is None else str(new)))
    assert got(feed_reports.changed_field_diff(spark, root)) == sorted(want, key=repr)

    # store_feed_gaps: keys of the first half-year on one side only
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    store_keys = {
        (r["employee_id"], r["attendance_date"])
        for r in pq.read_table(f"{root}/attendances.parquet").to_pylist()
        if r["attendance_date"] is not None and lo <= r["attendance_date"] <= hi
    }
    feed_keys = {k for k in groups if lo <= k[1] <= hi}
    want = [("store_only", *k) for k in store_keys - feed_keys] + [("feed_only", *k) for k in feed_keys - store_keys]
    assert got(feed_reports.store_feed_gaps(spark, root)) == sorted(want, key=repr)
