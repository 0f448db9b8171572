"""Incident rules as a plain loop over one project's minutes, to check the jobs against."""

import math


def loop_walk(minutes, errors, total, width, threshold, duration, auto_close, as_of):
    need = max(1, math.ceil(duration / width))
    out, opened, last_end, run, prev = [], None, None, 0, None
    for m, e, t in sorted(zip(minutes, errors, total)):
        start, end = m * width, m * width + width
        breach = t > 0 and e / t > threshold
        run = (run + 1 if prev is not None and m == prev + 1 and run > 0 else 1) if breach else 0
        fire = breach and run >= need
        if opened is not None and auto_close is not None and start >= last_end + auto_close:
            out.append((opened, last_end + auto_close, "auto_closed"))
            opened = None
        if opened is not None:
            if not breach:
                out.append((opened, end, "recovered"))
                opened = None
        elif fire:
            opened = end
        last_end, prev = end, m
    if opened is not None:
        out.append((opened, last_end + auto_close if auto_close is not None else None, "auto_closed"))
    return [(o, c, s) if c is not None and c <= as_of else (o, None, "open") for o, c, s in out]
