"""A step-by-step model of the grid game's rules, used to check the Spark jobs.

It walks every session tick by tick in plain Python, the way the game's main
loop does, and is only meant for the small test tables.
"""

from __future__ import annotations

import bisect
from collections import defaultdict

import pandas as pd

OPPOSITE = {"L": "R", "R": "L", "U": "D", "D": "U"}
MOVE = {"R": (1, 0), "L": (-1, 0), "D": (0, 1), "U": (0, -1)}
CAP = 256
CODES = {260: "L", 261: "R", 259: "U", 258: "D", 32: "restart", 27: "quit"}


def clean_readings(key_log: pd.DataFrame) -> pd.DataFrame:
    ordered = key_log.sort_values(["session_id", "tick", "received_at", "event_id"])
    first = ordered.drop_duplicates(["session_id", "tick"], keep="first").copy()
    first["cmd"] = first["keycode"].map(lambda k: CODES.get(int(k)) if pd.notna(k) else None)
    return first


def simulate(readings: pd.DataFrame, spawns: pd.DataFrame, k: int = 4) -> dict[str, list]:
    """Tick rows, hits, collisions and revisits of every session."""
    spawns = spawns.drop_duplicates(["session_id", "spawn_no"])
    by_session = defaultdict(list)
    for s in spawns.itertuples(index=False):
        by_session[s.session_id].append((s.tick, s.spawn_no, s.x, s.y))
    out = {"ticks": [], "hits": [], "collisions": [], "revisits": []}
    for sid, grp in readings.sort_values(["session_id", "tick"]).groupby("session_id", sort=False):
        sp = sorted(by_session.get(sid, []))
        sp_ticks = [t for t, *_ in sp]
        heading, run, x, y, rn, run_hits, history = "R", 0, 0, 0, 0, 0, []
        for tick, cmd in zip(grp["tick"], grp["cmd"]):
            rejected = False
            if cmd == "quit":
                break
            if cmd == "restart":
                run, heading, x, y, dx, dy, history, run_hits = run + 1, "R", 0, 0, 0, 0, [], 0
            else:
                if cmd in OPPOSITE:
                    if cmd == OPPOSITE[heading]:
                        rejected = True
                    else:
                        heading = cmd
                dx, dy = MOVE[heading]
                x, y = x + dx, y + dy
            rn += 1
            # Current berry: greatest spawn_no among placements before this tick.
            before = sp[:bisect.bisect_left(sp_ticks, tick)]
            berry = max(before, key=lambda s: s[1]) if before else None
            hit = berry is not None and (x, y) == (berry[2], berry[3])
            s = min(run_hits, CAP)
            body = history[len(history) - s:] if s else []
            on_body = [t for t, bx, by in body if (bx, by) == (x, y)]
            if on_body:
                out["collisions"].append((sid, tick, run, x, y, s, tick - max(on_body)))
            recent = [t for t, bx, by in (history[-k:] if k else []) if (bx, by) == (x, y)]
            if recent:
                out["revisits"].append((sid, tick, run, x, y, tick - max(recent)))
            history.append((tick, x, y))
            if hit:
                run_hits += 1
                out["hits"].append((sid, tick, run, berry[1]))
            out["ticks"].append((sid, tick, cmd, heading, rejected, dx, dy, run, x, y, run_hits))
    return out


def run_scores(ticks: list) -> list:
    runs = {}
    for sid, tick, _cmd, _h, _r, _dx, _dy, run, _x, _y, hits in ticks:
        n, lo, hi, _ = runs.get((sid, run), (0, tick, tick, 0))
        runs[(sid, run)] = (n + 1, min(lo, tick), max(hi, tick), hits)
    return [(sid, run, n, h, min(h, CAP), h > CAP, lo, hi) for (sid, run), (n, lo, hi, h) in runs.items()]


def run_lengths(ticks: list) -> list:
    """Stretches of one heading; a restart always opens a new one."""
    out, now = [], None
    for sid, tick, cmd, heading, _r, _dx, _dy, run, *_rest in ticks:
        if now != (sid, run, heading):
            now = (sid, run, heading)
            out.append([sid, tick, tick, run, heading, 0])
        out[-1][2] = tick
        out[-1][5] += 1
    return [tuple(r) for r in out]


def occupied(ticks: list, spawns: pd.DataFrame) -> list:
    held = {(sid, x, y) for sid, _t, _c, _h, _r, _dx, _dy, _run, x, y, _hits in ticks}
    return [(s.session_id, s.spawn_no, s.tick, s.x, s.y, (s.session_id, s.x, s.y) in held)
            for s in spawns.drop_duplicates(["session_id", "spawn_no"]).itertuples(index=False)]


def wall_exits(ticks: list, boards: dict) -> list:
    first = {}
    for sid, tick, *_rest in ticks:
        run, x, y = _rest[5], _rest[6], _rest[7]
        if sid not in boards:
            continue
        w, h = boards[sid]
        if not (0 <= x < w and 0 <= y < h) and ((sid, run) not in first or tick < first[(sid, run)][0]):
            first[(sid, run)] = (tick, x, y)
    return [(sid, run, *v) for (sid, run), v in first.items()]


def placement_audit(ticks: list, spawns: pd.DataFrame, boards: dict) -> list:
    rows = defaultdict(list)
    for sid, tick, _c, _h, _r, _dx, _dy, run, x, y, hits in ticks:
        rows[sid].append((tick, run, x, y, hits))
    out = []
    for s in spawns.drop_duplicates(["session_id", "spawn_no"]).itertuples(index=False):
        if s.session_id not in boards:
            continue
        w, h = boards[s.session_id]
        interior = 1 <= s.x <= w - 2 and 1 <= s.y <= h - 2
        pos = rows.get(s.session_id, [])
        i = bisect.bisect_right([p[0] for p in pos], s.tick) - 1
        if i < 0:
            occupied = {(0, 0)}
        else:
            _t, run, x, y, hits = pos[i]
            length = min(hits, CAP)
            same = [p for p in pos[max(0, i - length):i] if p[1] == run]
            occupied = {(x, y)} | {(p[2], p[3]) for p in same}
        on_body = (s.x, s.y) in occupied
        out.append((s.session_id, s.spawn_no, s.tick, s.x, s.y, interior, on_body, interior and not on_body))
    return out
