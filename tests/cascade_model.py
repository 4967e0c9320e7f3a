"""A plain-Python model of the criteria-5 discount cascade, one batch at a time.

It follows the rules as written, step by step, with the same IEEE-double
rounding, and is used to check the Spark fold on whole tables.
"""

from __future__ import annotations

import math


def legacy_share(weight: int, total: int, amount: int) -> int:
    x = ((weight / total) * amount) / 1000.0
    h = x * 100.0
    if h * 10.0 - math.floor(h) * 10.0 > 4.0:
        r = math.ceil(h) / 100.0
    else:
        r = math.floor(h) * 10.0 / 1000.0
    return int(r * 1000.0)


def cascade(cells: dict, discounts: list, seed_region: str = "01"):
    """Apply ``discounts`` (sorted by step) to ``cells`` {(code, region): [orig, ps, pg]}.

    Returns (cells, trail, notes) with trail rows (discount, charge, region, amount, type)
    and notes (severity, kind, code, region, amount).
    """
    cells = {k: list(v) for k, v in cells.items()}
    trail, notes = [], []
    for d in discounts:
        code, typ, amount = d["code_id"], d["revenue_type"], d["amount"]
        is_adj, charges = d["is_adjustment"], set(d["charges"])
        ds = typ == "DS"
        if is_adj and d["target_code_id"] is not None and not any(
                k[0] == d["target_code_id"] for k in cells):
            cells[(d["target_code_id"], seed_region)] = [0, 0, 0]
        targets = [k for k in cells if k[0] in charges]
        if not targets:
            notes.append(("ERROR", "NO_DISCOUNT_TARGET", code, None, amount))
            continue

        def bal(k):
            return cells[k][1] if ds else cells[k][2]

        base = sum(bal(k) for k in targets if cells[k][1] > 0 and cells[k][2] > 0)

        def skip(k):
            return (not is_adj) and ds and (cells[k][1] < 0 or cells[k][2] < 0)

        needs = (not is_adj) and any(not skip(k) for k in targets)
        if needs and base == 0:
            notes.append(("ERROR", "ZERO_DISCOUNT_BASE", code, None, amount))
            continue
        for k in targets:
            if skip(k):
                notes.append(("WARNING", "SKIPPED_NEGATIVE", code, k[1], cells[k][1]))
                continue
            change = amount if is_adj else legacy_share(bal(k), base, amount)
            after = bal(k) + change
            if ds:
                cells[k][1] = after
                cells[k][2] = after
            else:
                cells[k][2] = after
            trail.append((code, k[0], k[1], change, typ))
            if after < 0:
                notes.append(("WARNING", "OVER_DISCOUNT", code, k[1], after))
    return cells, trail, notes
