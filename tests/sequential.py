"""A plain, sequential model of the trading rule, used as a test oracle.

It walks each series bar by bar exactly as the rule is stated: signals of bar
i act at the open of bar i + 1; an exit signal first closes every open
position, then an entry signal opens one when fewer than ``max_open`` are
open; signals on the last bar never fill and positions still open at the end
are not reported.
"""

from __future__ import annotations

import math


def strength(o, h, l, c):
    if h is None or l is None or c is None:
        return 0.0
    r = h - l
    if r == 0:
        return 0.0
    return (c - l) / r


def signals(bars, entry=0.2, exit_=0.6, lookback=10):
    """bars: list of (open, high, low, close) in time order."""
    out = []
    for i, (o, h, l, c) in enumerate(bars):
        s = strength(o, h, l, c)
        frame = [b[2] for b in bars[max(0, i - lookback + 1): i + 1]]
        low_n = min(frame) if len(frame) == lookback and all(v is not None for v in frame) else None
        ent = low_n is not None and l is not None and s < entry and l <= low_n
        ext = s > exit_
        out.append((s, low_n, ent, ext))
    return out


def ledger(bars, entry=0.2, exit_=0.6, lookback=10, max_open=3, point_value=20.0):
    """Closed trades as (entry_index, entry_open, exit_index, exit_open, points, dollars, result)."""
    sig = signals(bars, entry, exit_, lookback)
    trades, open_pos = [], []
    for i in range(len(bars) - 1):
        fill_open = bars[i + 1][0]
        if sig[i][3] and open_pos:
            for (ei, eo) in open_pos:
                pts = None if eo is None or fill_open is None else fill_open - eo
                dollars = None if pts is None else pts * point_value
                res = "win" if pts is not None and pts > 0 else "loss"
                trades.append((ei, eo, i + 1, fill_open, pts, dollars, res))
            open_pos = []
        if sig[i][2] and (max_open is None or len(open_pos) < max_open):
            open_pos.append((i + 1, fill_open))
    return trades, open_pos


def cents(x):
    """Python's '%.2f' rounding as a float, None kept."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return float(f"{x:.2f}")
