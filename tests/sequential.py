"""Plain one-row-at-a-time versions of the stock jobs, used as test oracles.

They read the same Parquet tables with pyarrow and walk orders and requests
in time order, exactly as a single shop process would.
"""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq

_WS = re.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$")


def strip(s):
    return None if s is None else _WS.sub("", s)


def table(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def first_by(rows, key):
    out = {}
    for r in rows:
        out.setdefault(key(r), r)
    return out


def as_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def parse_elements(text):
    try:
        arr = json.loads(text) if text is not None else None
    except ValueError:
        return []
    if not isinstance(arr, list):
        return []
    out = []
    for i, e in enumerate(arr):
        if not isinstance(e, dict):
            continue
        size = e.get("size") if e.get("size") is not None else e.get("taille")
        color = e.get("color") if e.get("color") is not None else e.get("couleur")
        st = e.get("stock")
        if isinstance(st, bool):
            stock = None
        elif isinstance(st, int):
            stock = st
        elif isinstance(st, str) and re.fullmatch(r"[0-9]+", st):
            stock = int(st)
        else:
            stock = None
        out.append({"pos": i, "size": strip(as_text(size)), "color": strip(as_text(color)),
                    "color_label": strip(as_text(e.get("colorLabel"))), "stock": stock})
    return out


def catalog(tables_dir):
    return first_by(table(tables_dir, "products"), lambda r: (r["store"], r["id"]))


def candidates(tables_dir):
    """(store, product_id) -> list of (key, size, color, color_label, stock) sorted by key."""
    cands = {}
    for (store, pid), p in catalog(tables_dir).items():
        if store == "main":
            for e in parse_elements(p["variants"]):
                cands.setdefault((store, pid), []).append(
                    (e["pos"], e["size"], e["color"], e["color_label"], e["stock"] or 0))
    rows = first_by(table(tables_dir, "product_variants"), lambda r: r["id"]).values()
    for r in rows:
        if r["active"] is True and r["store"] in ("corner", "sneakers", "kids"):
            cands.setdefault((r["store"], r["product_id"]), []).append(
                (r["id"], r["taille"], r["couleur"], None, r["stock"] or 0))
    for v in cands.values():
        v.sort()
    return cands


def match(cands, store, pid, size, color, use_label=False):
    s = strip(size)
    c = None if color is None else color.lower()
    for key, csize, ccolor, clabel, _ in cands.get((store, pid), []):
        if s is None or c is None or strip(csize) != s:
            continue
        if (ccolor is not None and ccolor.lower() == c) or (
                use_label and clabel is not None and clabel.lower() == c):
            return key
    return None


def line_key(r):
    for col, store in (("product_id", "main"), ("corner_product_id", "corner"),
                       ("sneakers_product_id", "sneakers"), ("kids_product_id", "kids")):
        if r[col] is not None:
            return store, r[col]
    return None, None


def variant_info(text):
    try:
        v = json.loads(text) if text else None
    except ValueError:
        v = None
    if not isinstance(v, dict):
        return None, None
    size = v.get("size") if v.get("size") is not None else v.get("taille")
    color = v.get("color") if v.get("color") is not None else v.get("couleur")
    return as_text(size), as_text(color)


def allocate(tables_dir):
    """order_id -> (outcome, amount) and remaining stock, processing orders one by one."""
    cands = candidates(tables_dir)
    stock = {(s, p, k): st for (s, p), v in cands.items() for k, _, _, _, st in v}
    cat = catalog(tables_dir)
    lines = {}
    for r in first_by(table(tables_dir, "order_lines"), lambda r: r["id"]).values():
        lines.setdefault(r["order_id"], []).append(r)
    orders = sorted(table(tables_dir, "shop_orders"),
                    key=lambda o: (o["created_at"] is not None, o["created_at"], o["id"]))
    out = {}
    for o in orders:
        ls = lines.get(o["id"], [])
        if not ls:
            out[o["id"]] = ("no_lines", None)
            continue
        demand, amount, unknown = {}, 0, False
        for ln in ls:
            store, pid = line_key(ln)
            size, color = variant_info(ln["variant_info"])
            key = match(cands, store, pid, size, color) if store else None
            if key is None:
                unknown = True
                continue
            demand[(store, pid, key)] = demand.get((store, pid, key), 0) + ln["quantity"]
            price = cat.get((store, pid), {}).get("price")
            amount = None if price is None or amount is None else amount + ln["quantity"] * price
        if unknown:
            out[o["id"]] = ("unknown_variant", None)
        elif all(stock[k] >= q for k, q in demand.items()):
            for k, q in demand.items():
                stock[k] -= q
            out[o["id"]] = ("accepted", amount)
        else:
            out[o["id"]] = ("insufficient_stock", None)
    return out, stock


PRIORITY = ("corner", "sneakers", "kids", "main")


def stock_movements(tables_dir):
    """Sorted (request_id, outcome, level_before, level_after), applying requests one by one."""
    cands = candidates(tables_dir)
    level = {(s, p, k): st for (s, p), v in cands.items() for k, _, _, _, st in v}
    keys = set(catalog(tables_dir))
    cols = ("request_id", "created_at", "store", "product_id", "size", "color", "quantity", "action")
    reqs = list({tuple(r[c] for c in cols): r for r in table(tables_dir, "shop_requests")
                 if r["kind"] == "stock_update"}.values())
    reqs.sort(key=lambda r: _nulls_first(*(r[c] for c in ("created_at", "request_id", "store", "product_id", "size", "color",
                                                         "action", "quantity"))))
    out = []
    for r in reqs:
        pid, hint = r["product_id"], r["store"]
        store = None
        if pid is not None:
            if hint is not None and (hint, pid) in keys:
                store = hint
            else:
                store = next((s for s in PRIORITY if (s, pid) in keys), None)
        if store is None:
            out.append((r["request_id"], "unknown_product", None, None))
            continue
        key = match(cands, store, pid, r["size"], r["color"], use_label=True)
        if key is None:
            out.append((r["request_id"], "unknown_variant", None, None))
            continue
        k = (store, pid, key)
        before = level[k]
        q = r["quantity"]
        if q is None or q < 0 or r["action"] not in ("set", "deduct"):
            out.append((r["request_id"], "refused", before, before))
            continue
        level[k] = q if r["action"] == "set" else max(0, before - q)
        out.append((r["request_id"], "applied", before, level[k]))
    return sorted(out, key=repr), level


def requests_of(tables_dir, kind, cols):
    """Distinct request rows of one kind, in (created_at, request_id) order."""
    rows = {tuple(r[c] for c in cols): r for r in table(tables_dir, "shop_requests") if r["kind"] == kind}
    return sorted(rows.values(), key=lambda r: _nulls_first(r["created_at"], r["request_id"], *(r[c] for c in cols[2:])))


def cancel(tables_dir):
    cands = candidates(tables_dir)
    orders = {o["id"]: o for o in table(tables_dir, "shop_orders")}
    lines = {}
    for r in first_by(table(tables_dir, "order_lines"), lambda r: r["id"]).values():
        lines.setdefault(r["order_id"], []).append(r)
    gone, out = set(), []
    for r in requests_of(tables_dir, "cancel", ("request_id", "created_at", "order_id", "actor_id", "actor_is_admin")):
        o = orders.get(r["order_id"])
        if o is None or r["order_id"] in gone:
            out.append((r["request_id"], r["order_id"], "not_found", 0))
        elif r["actor_is_admin"] is not True and r["actor_id"] != o["user_id"]:
            out.append((r["request_id"], r["order_id"], "forbidden", 0))
        elif o["status"] != "pending":
            out.append((r["request_id"], r["order_id"], "not_pending", 0))
        else:
            units = 0
            for ln in lines.get(r["order_id"], []):
                store, pid = line_key(ln)
                size, color = variant_info(ln["variant_info"])
                if store and match(cands, store, pid, size, color) is not None:
                    units += ln["quantity"]
            gone.add(r["order_id"])
            out.append((r["request_id"], r["order_id"], "cancelled", units))
    return sorted(out, key=repr)


def request_returns(tables_dir):
    orders = {o["id"]: o for o in table(tables_dir, "shop_orders")}
    lines = first_by(table(tables_dir, "order_lines"), lambda r: r["id"])
    rows = requests_of(tables_dir, "return_request",
                       ("request_id", "created_at", "order_id", "line_id", "actor_id", "quantity", "reason"))
    groups = {}
    for r in rows:
        groups.setdefault(r["request_id"], []).append(r)
    ordered = sorted(groups.items(), key=lambda kv: (min(x["created_at"] for x in kv[1]), kv[0]))
    taken, out = set(), []
    for rid, rs in ordered:
        oid = next((x["order_id"] for x in rs if x["order_id"] is not None), None)
        o = orders.get(oid) if oid is not None else None
        reason = None
        checks = []
        for x in rs:
            ox = orders.get(x["order_id"])
            ln = lines.get(x["line_id"]) if x["line_id"] is not None else None
            checks.append({
                "no_order": ox is None,
                "not_owner": ox is not None and x["actor_id"] != ox["user_id"],
                "not_delivered": ox is None or ox["status"] != "delivered",
                "no_line": ln is None or ln["order_id"] != x["order_id"],
                "already_returned": (ln is not None and ln["return_status"] is not None and ln["return_status"] != "none")
                or x["line_id"] in taken,
                "bad_quantity": x["quantity"] is None or x["quantity"] < 1
                or (ln is not None and ln["quantity"] is not None and x["quantity"] > ln["quantity"]),
            })
        for name in ("no_order", "not_owner", "not_delivered", "no_line", "already_returned", "bad_quantity"):
            if any(c[name] for c in checks):
                reason = name
                break
        if reason is None:
            taken.update(x["line_id"] for x in rs)
            out.append((rid, o["id"] if o else oid, "accepted", None, len(rs)))
        else:
            out.append((rid, oid, "refused", reason, len(rs)))
    return sorted(out, key=repr)


def decide_returns(tables_dir):
    lines = first_by(table(tables_dir, "order_lines"), lambda r: r["id"])
    requested = {}
    for ln in lines.values():
        if ln["return_status"] == "requested":
            requested.setdefault(ln["order_id"], []).append(ln)
    out = []
    for r in requests_of(tables_dir, "return_decision",
                         ("request_id", "created_at", "order_id", "actor_is_admin", "action")):
        pending = requested.get(r["order_id"], [])
        if r["actor_is_admin"] is not True:
            out.append((r["request_id"], r["order_id"], "forbidden", 0, 0))
        elif not pending:
            out.append((r["request_id"], r["order_id"], "nothing_requested", 0, 0))
        elif r["action"] not in ("approved", "rejected"):
            out.append((r["request_id"], r["order_id"], "refused", 0, 0))
        else:
            units = sum(ln["return_quantity"] or 0 for ln in pending
                        if line_key(ln)[0] == "main") if r["action"] == "approved" else 0
            out.append((r["request_id"], r["order_id"], r["action"], len(pending), units))
            requested[r["order_id"]] = []
    return sorted(out, key=repr)


def status_changes(tables_dir):
    valid = ("pending", "processing", "completed", "shipped", "delivered", "cancelled")
    status = {o["id"]: o["status"] for o in table(tables_dir, "shop_orders")}
    out = []
    for r in requests_of(tables_dir, "status_update", ("request_id", "created_at", "order_id", "action",
                                                       "tracking_number", "carrier")):
        oid, new = r["order_id"], r["action"]
        if oid not in status:
            out.append((r["request_id"], oid, None, new, "unknown_order", False, False))
            continue
        old = status[oid]
        if new not in valid:
            out.append((r["request_id"], oid, old, new, "refused", False, False))
            continue
        outcome = "unchanged" if new == old else "changed"
        status[oid] = new
        tracking = new == "shipped" and bool(r["tracking_number"])
        out.append((r["request_id"], oid, old, new, outcome, outcome == "changed", tracking))
    return sorted(out, key=repr)


def audit(tables_dir):
    out = []
    for (store, pid), p in catalog(tables_dir).items():
        text = p["variants"]
        if text is None:
            continue
        try:
            v = json.loads(text)
        except ValueError:
            out.append((store, pid, "not_json", "[]"))
            continue
        if v is None:
            continue
        if not isinstance(v, list):
            out.append((store, pid, "not_array", "[]"))
            continue
        def has(e, *keys):
            return isinstance(e, dict) and all(k in e for k in keys)
        english = [e for e in v if has(e, "size", "color", "stock")]
        french = [e for e in v if has(e, "taille", "couleur", "stock")]
        if v and not english and not french:
            out.append((store, pid, "no_complete_element", "[]"))
        elif french and not english:
            fixed = re.sub(r'"couleur"(\s*):', r'"color"\1:', re.sub(r'"taille"(\s*):', r'"size"\1:', text))
            out.append((store, pid, "french_keys", fixed))
    return sorted(out, key=repr)


def _json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def distinct_events(tables_dir, types):
    best = {}
    for r in table(tables_dir, "payment_events"):
        if r["event_type"] not in types:
            continue
        k = (r["received_at"], r["event_data"])
        if r["event_id"] not in best or k < (best[r["event_id"]]["received_at"], best[r["event_id"]]["event_data"]):
            best[r["event_id"]] = r
    return list(best.values())


def payment_state(tables_dir):
    succ, fail = "payment_intent.succeeded", "payment_intent.payment_failed"
    orders = sorted(table(tables_dir, "shop_orders"), key=lambda o: o["id"])
    by_number, by_intent, stored = {}, {}, {}
    for o in orders:
        if o["order_number"] is not None:
            by_number.setdefault(o["order_number"], o)
            stored.setdefault(o["order_number"], (o["status"], o["payment_status"]))
        pi = _get(o["payment_data"], "paymentIntentId")
        if pi is not None:
            by_intent.setdefault(pi, o)
    events = []
    for e in distinct_events(tables_dir, (succ, fail)):
        doc = _json(e["event_data"])
        if doc is None and e["event_data"].strip() != "null":
            continue
        number = as_text(_get(doc, "data", "object", "metadata", "order_number")) or None
        key = None
        if number is not None and number in by_number:
            key = number
        elif e["event_type"] == succ and as_text(_get(doc, "data", "object", "id")) in by_intent:
            key = by_intent[as_text(_get(doc, "data", "object", "id"))]["order_number"] or number
        else:
            key = number
        if key is not None:
            events.append((key, e["event_type"], e["created"], e["event_id"]))
    made = {}
    for key, t, created, _ in events:
        if t == succ and key not in stored:
            made[key] = min(made.get(key, created), created)
    last = {}
    for key, t, created, eid in events:
        if t == fail and key not in stored and (key not in made or created < made[key]):
            continue
        if key not in last or (created, eid) > last[key][0]:
            last[key] = ((created, eid), t, eid)
    keys = set(stored) | set(made)
    out = []
    for k in keys:
        if k in last:
            _, t, eid = last[k]
            st, ps = ("processing", "paid") if t == succ else ("cancelled", "failed")
        else:
            (st, ps), eid = stored[k], None
        out.append((k, st, ps, eid, k not in stored))
    return sorted(out, key=repr)


def mark_refunds(tables_dir):
    orders = {o["id"] for o in table(tables_dir, "shop_orders")}
    approved = {}
    for ln in first_by(table(tables_dir, "order_lines"), lambda r: r["id"]).values():
        if ln["return_status"] == "approved":
            approved[ln["order_id"]] = approved.get(ln["order_id"], 0) + 1
    out = []
    for r in requests_of(tables_dir, "refund", ("request_id", "created_at", "order_id", "refund_id")):
        found = r["order_id"] in orders
        out.append((r["request_id"], r["order_id"], found, approved.get(r["order_id"], 0) if found else 0))
    return sorted(out, key=repr)


def _nulls_first(*values):
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


def process_requests(requests, orders, lines, back=lambda move: None):
    """Outcomes, final orders and final lines of a shop that handles one request after the other, over all orders."""
    orders = {o["id"]: dict(o) for o in orders}
    lines = {i: dict(ln) for i, ln in first_by(lines, lambda r: r["id"]).items()}
    rows = {repr(sorted(r.items())): r for r in requests if r["kind"] != "stock_update"}.values()
    todo, returns = [], {}
    for r in rows:
        if r["kind"] == "return_request":
            returns.setdefault((r["request_id"], r["order_id"]), []).append(r)
        else:
            todo.append((r, [r]))
    todo += [(min(rs, key=lambda r: r["created_at"]), rs) for rs in returns.values()]
    todo.sort(key=lambda x: _nulls_first(*(x[0][c] for c in ("created_at", "request_id", "kind", "order_id", "action",
                                                            "actor_id", "actor_is_admin"))))
    out, sent = [], []
    for r, rs in todo:
        o = orders.get(r["order_id"])
        own = [ln for ln in lines.values() if r["order_id"] is not None and ln["order_id"] == r["order_id"]]
        n = 0
        if r["kind"] == "cancel":
            if o is None:
                result = "not_found"
            elif not r["actor_is_admin"] and (r["actor_id"] is None or r["actor_id"] != o["user_id"]):
                result = "forbidden"
            elif o["status"] != "pending":
                result = "not_pending"
            else:
                result, n = "cancelled", len(own)
                back((r["created_at"], o["id"], [(ln["id"], ln["quantity"]) for ln in own]))
                del orders[o["id"]]
                for ln in own:
                    del lines[ln["id"]]
        elif r["kind"] == "return_request":
            good = o is not None and o["status"] == "delivered"
            for x in rs:
                ln = lines.get(x["line_id"])
                good = (good and x["actor_id"] is not None and x["actor_id"] == o["user_id"] and ln in own
                        and ln["return_status"] in (None, "none") and 0 < (x["quantity"] or 0) <= ln["quantity"])
            result, n = ("accepted", len({x["line_id"] for x in rs})) if good else ("refused", 0)
            for x in rs if good else ():
                lines[x["line_id"]] |= {"return_status": "requested", "return_quantity": x["quantity"]}
        elif r["kind"] == "return_decision":
            asked = [ln for ln in own if ln["return_status"] == "requested"]
            if not r["actor_is_admin"]:
                result = "forbidden"
            elif not asked:
                result = "nothing_requested"
            elif r["action"] not in ("approved", "rejected"):
                result = "refused"
            else:
                result, n = r["action"], len(asked)
                for ln in asked:
                    ln["return_status"] = r["action"]
                if result == "approved":
                    back((r["created_at"], r["order_id"], [(ln["id"], ln["return_quantity"] or 0) for ln in asked if line_key(ln)[0] == "main"]))
        elif r["kind"] == "refund":
            result = "not_found" if o is None else "refunded"
            if o is not None:
                o["payment_status"], o["refund_id"] = "refunded", r["refund_id"]
                for ln in own:
                    if ln["return_status"] == "approved":
                        ln["is_refunded"], n = True, n + 1
        elif o is None:
            result = "unknown_order"
        elif r["action"] not in ("pending", "processing", "completed", "shipped", "delivered", "cancelled"):
            result = "refused"
        else:
            result = "unchanged" if o["status"] == r["action"] else "changed"
            if result == "changed":
                sent.append((r["request_id"], r["order_id"], o["status"], r["action"]))
            o["status"] = r["action"]
            if r["action"] == "shipped" and r["tracking_number"]:
                o["tracking_number"], o["carrier"] = r["tracking_number"], r["carrier"]
        out.append((r["request_id"], r["kind"], r["order_id"], result, n))
    return out, orders, lines, sent


def stock_ledger(tables_dir):
    """Final stock per variant and accepted orders, walking through orders, stock requests and what comes back in time order."""
    cands = candidates(tables_dir)
    level = {(s, p, k): st for (s, p), v in cands.items() for k, _, _, _, st in v}
    keys = set(catalog(tables_dir))
    orders, requests, lines = table(tables_dir, "shop_orders"), table(tables_dir, "shop_requests"), table(tables_dir, "order_lines")
    by_id = first_by(lines, lambda r: r["id"])
    demand, incomplete, variant = {}, set(), {}
    for ln in by_id.values():
        store, pid = line_key(ln)
        key = match(cands, store, pid, *variant_info(ln["variant_info"])) if store else None
        if key is None:
            incomplete.add(ln["order_id"])
        else:
            variant[ln["id"]] = (store, pid, key)
            units = demand.setdefault(ln["order_id"], {})
            units[store, pid, key] = units.get((store, pid, key), 0) + ln["quantity"]
    moves = [((_nulls_first(o["created_at"]), 1, *_nulls_first(o["id"])), "order", o["id"]) for o in orders if o["id"] in demand and o["id"] not in incomplete]
    cols = ("request_id", "store", "product_id", "size", "color", "action", "quantity")
    for r in {tuple(r[c] for c in ("created_at", *cols)): r for r in requests if r["kind"] == "stock_update"}.values():
        pid = r["product_id"]
        store = r["store"] if (r["store"], pid) in keys else next((s for s in PRIORITY if (s, pid) in keys), None)
        key = match(cands, store, pid, r["size"], r["color"], use_label=True) if store else None
        if key is not None and r["quantity"] is not None and r["quantity"] >= 0 and r["action"] in ("set", "deduct"):
            moves.append(((_nulls_first(r["created_at"]), 0, *_nulls_first(*(r[c] for c in cols))), r["action"], ((store, pid, key), r["quantity"])))
    # What comes back is worked out request by request, with the lines that each one found.
    for at, order, back in came_back(requests, orders, lines):
        moves.append(((_nulls_first(at), 2, *_nulls_first(order)), "back", (order, back)))
    accepted = set()
    for _, kind, what in sorted(moves, key=lambda m: m[0]):
        if kind == "order":
            if all(level[v] >= n for v, n in demand[what].items()):
                accepted.add(what)
                for v, n in demand[what].items():
                    level[v] -= n
        elif kind == "set":
            level[what[0]] = what[1]
        elif kind == "deduct":
            level[what[0]] = max(0, level[what[0]] - what[1])
        elif what[0] in accepted:
            for line, n in what[1]:
                if line in variant:
                    level[variant[line]] = max(0, level[variant[line]] + n)
    return level, accepted


def came_back(requests, orders, lines):
    """(time, order, [(line, units)]) for every cancelled order and approved return."""
    seen = []
    process_requests(requests, orders, lines, seen.append)
    return seen
