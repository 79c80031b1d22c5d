"""Sequential, row-by-row application of the member change feed, used to check the Spark jobs."""

from __future__ import annotations

FIELDS = ["first_name", "last_name", "email", "phone", "address", "postcode", "state", "wealth_segment", "job_title"]
TRACKED = ["wealth_segment", "address", "postcode", "state"]


def replay(members, updates):
    """Return ({member_id: record}, [history rows]) from lists of dicts."""
    seen, events = set(), []
    for e in updates:
        if e["change_id"] not in seen:
            seen.add(e["change_id"])
            events.append(e)
    events.sort(key=lambda e: (e["member_id"], e["changed_at"], e["change_id"]))
    state, history, open_version = {}, [], {}
    for m in members:
        state[m["member_id"]] = dict({f: m[f] for f in FIELDS}, last_change_id=None)
        open_version[m["member_id"]] = dict({f: m[f] for f in TRACKED}, valid_from=m["created_at"])
    versions = {mid: [] for mid in state}

    def close(mid, at):
        v = open_version.pop(mid, None)
        if v is not None:
            versions.setdefault(mid, []).append(dict(v, valid_to=at))

    for e in events:
        mid, op = e["member_id"], e["op"]
        cur = state.get(mid)
        if op == "delete":
            if cur is not None:
                del state[mid]
                close(mid, e["changed_at"])
            continue
        if cur is None:
            if op == "update":
                continue
            state[mid] = dict({f: e[f] for f in FIELDS}, last_change_id=e["change_id"])
            open_version[mid] = dict({f: e[f] for f in TRACKED}, valid_from=e["changed_at"])
            continue
        changed = any(e[f] is not None and e[f] != cur[f] for f in TRACKED)
        for f in FIELDS:
            if e[f] is not None:
                cur[f] = e[f]
        cur["last_change_id"] = e["change_id"]
        if changed:
            close(mid, e["changed_at"])
            open_version[mid] = dict({f: cur[f] for f in TRACKED}, valid_from=e["changed_at"])
    for mid in list(open_version):
        close(mid, None)
    rows = []
    for mid, vs in versions.items():
        for i, v in enumerate(vs, 1):
            rows.append(dict(member_id=mid, version=i, **v))
    return state, rows
