"""A plain-Python, row-at-a-time version of the staging rules, for checking the Spark jobs.

It follows the written rules directly (standard-library JSON, regular
expressions, ``decimal``) with no Spark involved, so agreement between the
two is evidence that the Spark expressions implement the rules.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
JAVA_SPACE = " \t\n\x0b\f\r"
PUNCT = set("!\"#$%&()*+,-./:;<>?@[\\]^_{|}~")  # ASCII punctuation without ' ` =


def _reject_constant(_):
    raise ValueError("not a JSON number")


def loads(text):
    """Parse JSON strictly; return (value, ok)."""
    if text is None:
        return None, False
    try:
        return json.loads(text, parse_constant=_reject_constant), True
    except (ValueError, RecursionError):
        return None, False


def reason(text):
    if text is None:
        return "null"
    v, ok = loads(text)
    if not ok:
        return "invalid_json"
    if not isinstance(v, dict):
        return "not_object"
    return None


def leaf(v):
    """A JSON value as text: strings as they are, numbers and booleans as JSON text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def get(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def text(obj, *path):
    return leaf(get(obj, *path))


def trim(s):
    return None if s is None else s.strip(" ")


def title(s):
    if s is None:
        return None
    s = s.lower()
    out = []
    start = True
    for ch in s:
        out.append(ch.upper() if start else ch)
        start = ch in JAVA_SPACE or ch in PUNCT
    return "".join(out)


def snake(s):
    return None if s is None else s.replace(" ", "_").lower()


def phone(s):
    if s is None:
        return None
    d = re.sub(r"[^0-9]", "", s)
    return d[-10:] if len(d) > 10 else d


def _decimal(s):
    if s is None or not NUMBER.fullmatch(s):
        return None
    try:
        return Decimal(s)
    except InvalidOperation:
        return None


def amount(s):
    if s is None:
        return None
    d = _decimal(trim(s.replace("$", "").replace(",", "")))
    if d is None:
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 10 else None


def whole(s):
    d = _decimal(trim(s)) if s is not None else None
    if d is None:
        return None
    q = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return q if -(2**63) <= q < 2**63 else None


def double(s):
    d = trim(s) if s is not None else None
    if d is None or not NUMBER.fullmatch(d):
        return None
    return float(d)


def order_date(s):
    if s is None:
        return None
    try:
        if re.fullmatch(r"..\/..\/....", s, re.S):
            m = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4})", s)
            return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1))) if m else None
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", s)
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))) if m else None
    except ValueError:
        return None


def occurred(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", s)
    if not m:
        return None
    d, mo, y, h, mi, se = (int(x) for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, se)
    except ValueError:
        return None


def _order_key(row):
    data, loaded, source = row
    return (loaded is not None, loaded or dt.datetime.min, data.encode("utf-8"), (source is not None, source or ""))


def latest_copies(rows):
    """Latest valid copy per trimmed event id: {event_id: (data, loaded, source, payload)}."""
    best = {}
    for data, loaded, source in rows:
        if reason(data) is not None:
            continue
        payload, _ = loads(data)
        eid = trim(text(payload, "event_id"))
        k = _order_key((data, loaded, source))
        if eid not in best or k > best[eid][0]:
            best[eid] = (k, (data, loaded, source, payload))
    return {e: v[1] for e, v in best.items()}


def stage(rows, env="dev"):
    """Staged order lines (24 columns) of raw rows ``(data, _loaded_at, _source)``."""
    out = []
    for eid, (data, loaded, source, p) in latest_copies(rows).items():
        flag = text(p, "metadata", "is_test_event")
        flag = None if flag is None else trim(flag).lower()
        if flag is None or flag == "true":
            continue
        items = get(p, "order", "items")
        if not isinstance(items, list):
            continue
        cid = trim(text(p, "customer", "id"))
        if env == "prod":
            name = title(trim(text(p, "customer", "name")))
        else:
            name = None if cid is None else "Customer_" + cid
        email = text(p, "customer", "email")
        tier = text(p, "customer", "tier")
        method = text(p, "order", "payment", "method")
        status = text(p, "order", "payment", "status")
        head = [
            loaded, eid,
            None if text(p, "event_type") is None else trim(text(p, "event_type")).lower(),
            occurred(text(p, "occurred_at")),
            cid, name,
            None if email is None else trim(email).lower(),
            phone(text(p, "customer", "phone")),
            "Standard" if tier is None else title(tier),
            title(text(p, "customer", "address", "city")),
            None if text(p, "customer", "address", "country") is None else trim(text(p, "customer", "address", "country")).upper(),
            trim(text(p, "order", "order_id")),
            None if text(p, "order", "channel") is None else snake(trim(text(p, "order", "channel"))),
            order_date(text(p, "order", "placed_at")),
            None if text(p, "order", "currency") is None else trim(text(p, "order", "currency")).upper(),
            amount(text(p, "order", "total_amount")),
        ]
        for item in items:
            it = item if isinstance(item, dict) else {}
            q = whole(leaf(it.get("qty")))
            q = None if q == 0 else q
            price = amount(leaf(it.get("unit_price")))
            disc = double(leaf(it.get("discount_pct")))
            disc = disc if disc is not None and disc <= 60 else None
            gross = None if q is None or price is None else Decimal(q) * price
            net = None if gross is None else float(gross) * (1.0 - (disc or 0.0) / 100.0)
            out.append(tuple(head + [
                trim(leaf(it.get("product_id"))), q, price, disc,
                snake(method), None if status is None else status.lower(),
                gross, net,
            ]))
    return out


def replay(rows, run_times, env="dev"):
    """Incremental staging runs: at each run time, load what is newer than the table's mark."""
    target = []
    for t in run_times:
        visible = [r for r in rows if r[1] is None or r[1] < t]
        marks = [x[0] for x in target if x[0] is not None]
        mark = max(marks) if marks else None
        batch = visible if mark is None else [r for r in visible if r[1] is not None and r[1] > mark]
        staged = stage(batch, env)
        keys = {x[1] for x in staged}
        target = [x for x in target if x[1] not in keys] + staged
    return target


def _latest_state(rows, key_of, t_start, t_end, state):
    for data, loaded, source in rows:
        if not ((loaded is None and t_start is None) or (loaded is not None and (t_start is None or loaded >= t_start) and loaded < t_end)):
            continue
        if reason(data) is not None:
            continue
        p, _ = loads(data)
        k = key_of(p)
        order = (loaded is not None, loaded or dt.datetime.min, data.encode("utf-8"))
        if k not in state or order > state[k][0]:
            state[k] = (order, loaded, p)
    return state


def customer_history(rows, run_times):
    """Timestamp-strategy history of (tier, city) per trimmed customer id."""
    hist, state, prev = [], {}, None
    for t in run_times:
        state = _latest_state(rows, lambda p: trim(text(p, "customer", "id")), prev, t, state)
        prev = t
        for k, (_, loaded, p) in state.items():
            tier = title(trim(text(p, "customer", "tier")))
            city = title(trim(text(p, "customer", "address", "city")))
            opened = [h for h in hist if h[0] == k and h[5] is None]
            if not opened:
                hist.append([k, tier, city, loaded, loaded, None])
            elif loaded is not None and (opened[0][3] is None or loaded > opened[0][3]):
                opened[0][5] = loaded
                hist.append([k, tier, city, loaded, loaded, None])
    return [tuple(h) for h in hist]


def product_history(rows, run_times):
    """Check-strategy history of (list price, availability) per trimmed product id."""
    hist, state, prev = [], {}, None
    for t in run_times:
        state = _latest_state(rows, lambda p: trim(text(p, "product_id")), prev, t, state)
        prev = t
        for k, (_, _, p) in state.items():
            price = double(text(p, "pricing", "list_price"))
            avail_text = text(p, "is_available")
            avail = avail_text is not None and trim(avail_text).lower() in ("1", "yes", "true")
            opened = [h for h in hist if h[0] == k and h[4] is None]
            if not opened:
                hist.append([k, price, avail, t, None])
            elif (opened[0][1], opened[0][2]) != (price, avail):
                opened[0][4] = t
                hist.append([k, price, avail, t, None])
    return [tuple(h) for h in hist]


def stage_products(rows):
    """Latest cleaned record per trimmed payload product id, as 16-column tuples."""
    best = {}
    for data, loaded, _outer in rows:
        if reason(data) is not None:
            continue
        p, _ = loads(data)
        pid = trim(text(p, "product_id"))
        k = (loaded is not None, loaded or dt.datetime.min, data.encode("utf-8"))
        if pid not in best or k > best[pid][0]:
            best[pid] = (k, p)
    out = []
    for pid, (_, p) in best.items():
        avail = text(p, "is_available")
        tags = get(p, "tags")
        cost = double(text(p, "pricing", "cost_price"))
        lst = double(text(p, "pricing", "list_price"))
        qty = whole(text(p, "stock", "qty_on_hand"))
        reorder = whole(text(p, "stock", "reorder_lvl"))
        margin = None
        if lst is not None and cost is not None and lst != 0:
            margin = float(Decimal(repr((lst - cost) / lst * 100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        sub = text(p, "sub_category")
        wh = text(p, "stock", "warehouse")
        out.append((
            pid,
            trim(text(p, "name")),
            title(trim(text(p, "category"))),
            None if sub is None else trim(sub).lower(),
            title(trim(text(p, "brand"))),
            avail is not None and trim(avail).lower() in ("1", "yes", "true", "y"),
            ", ".join("" if t is None else leaf(t) for t in tags) if isinstance(tags, list) else None,
            double(text(p, "specs", "weight_kg")),
            whole(text(p, "specs", "warranty_yr")),
            cost,
            lst,
            qty,
            reorder,
            None if wh is None else trim(wh).upper(),
            margin,
            qty is not None and reorder is not None and qty <= reorder,
        ))
    return out
