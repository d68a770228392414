"""Plain-Python versions of the parsing jobs, written straight from their rules.

They work row by row on small tables loaded with pandas and serve as the
brute-force side of the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

ISO_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _reject_constant(name):
    raise ValueError(name)


def strict_loads(text):
    """json.loads without NaN/Infinity, keeping repeated keys as a list of pairs."""
    return json.loads(text, object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=_reject_constant)


def plain(value):
    """A parsed value with objects turned into dicts (last repeat wins)."""
    if isinstance(value, tuple) and len(value) == 2 and value[0] == "obj":
        return {k: plain(v) for k, v in value[1]}
    if isinstance(value, list):
        return [plain(v) for v in value]
    return value


def is_iso_day(v):
    if not isinstance(v, str) or not ISO_DAY.fullmatch(v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def strip_fence(reply: str) -> str:
    t = reply.strip()
    if t.startswith("```json"):
        t = t[len("```json"):].lstrip()
    if t.endswith("```"):
        t = t[:-3].rstrip()
    return t


def keyword_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, list):
        return ",".join(str(x) for x in v if x is not None)
    if isinstance(v, tuple):
        return json.dumps(plain(v))
    return str(v)


def reply_entries(reply, batch_start, batch_rows):
    if reply is None:
        return []
    t = strip_fence(reply)
    if not t or t[0] not in "[{":
        return []
    try:
        parsed = strict_loads(t)
    except ValueError:
        return []
    out = []
    if isinstance(parsed, tuple):
        for pos, (k, v) in enumerate(parsed[1]):
            if re.fullmatch(r"[0-9]+", k) and 1 <= int(k) <= batch_rows:
                out.append((pos, batch_start + int(k) - 1, keyword_text(v)))
    elif isinstance(parsed, list):
        for i, v in enumerate(parsed):
            if i < batch_rows:
                out.append((i, batch_start + i, keyword_text(v)))
    return out


def parse_model_replies(replies: pd.DataFrame):
    rows = []
    for r in replies.itertuples(index=False):
        for pos, row_ord, kw in reply_entries(r.reply, r.batch_start, r.batch_rows):
            rows.append((r.reply_id, pos, row_ord, kw))
    return rows


def chosen(replies: pd.DataFrame) -> pd.DataFrame:
    return (replies.sort_values(["attempt", "received_at", "reply_id"])
            .groupby("batch_start", as_index=False).tail(1))


def merge_reply_mappings(replies: pd.DataFrame) -> dict:
    out = {}
    for r in chosen(replies).itertuples(index=False):
        best = {}
        for pos, row_ord, kw in reply_entries(r.reply, r.batch_start, r.batch_rows):
            best[row_ord] = kw
        out.update(best)
    return out


def classify_trend_body(body: str):
    """('wide', records) | ('nested', (date, entries)) | (None, reason) for a raw trend file."""
    t = body.lstrip()
    if not t:
        return None, "empty"
    try:
        parsed = strict_loads(body)
    except ValueError:
        return None, "not_json"
    if t[0] == "[" and isinstance(parsed, list):
        if not all(isinstance(x, tuple) for x in parsed):
            return None, "shape"
        records = []
        ok = True
        for rec in parsed:
            d = dict(rec[1])
            date = d.get("date")
            fields = [(k, v) for k, v in dict(rec[1]).items() if k != "date"]
            if not is_iso_day(date) or not all(is_number(v) or v is None for _, v in fields):
                ok = False
            records.append((date if is_iso_day(date) else None, fields))
        return ("wide", records) if ok else (None, ("wide_invalid", records))
    if t[0] == "{" and isinstance(parsed, tuple):
        d = dict(parsed[1])
        ki = d.get("keywords_interest")
        if not isinstance(ki, tuple):
            return None, "shape"
        entries = list(dict(ki[1]).items())
        date = d.get("date")
        valid = is_iso_day(date) and all(is_number(v) or v is None for _, v in entries)
        payload = (date if is_iso_day(date) else None, entries)
        return ("nested", payload) if valid else (None, ("nested_invalid", payload))
    return None, "shape"


def score_of(v):
    return int(v) if is_number(v) else None


def format_trends(files: pd.DataFrame):
    chosen_files = (files.sort_values(["written_at", "file_id"]).groupby(["run_date", "geo"], as_index=False).tail(1))
    rows = []
    for f in chosen_files.itertuples(index=False):
        layout, payload = classify_trend_body(f.body)
        if layout == "wide":
            for date, fields in payload:
                for k, v in fields:
                    rows.append((f.run_date, f.geo, dt.date.fromisoformat(date), k, score_of(v)))
        elif layout == "nested":
            date, entries = payload
            for k, v in entries:
                rows.append((f.run_date, f.geo, dt.date.fromisoformat(date), k, score_of(v)))
    return rows


def raw_tokens(cell):
    if cell is None:
        return []
    return cell.lower().split(",")


def match_products(catalog: pd.DataFrame, scores: list, run_date, geo):
    by_key = {}
    for r_date, r_geo, day, kw, sc in scores:
        if r_date == run_date and r_geo == geo and sc is not None:
            by_key.setdefault(kw.lower(), []).append(sc)
    rows = []
    for p in catalog[catalog.run_date == run_date].itertuples(index=False):
        cell = None if pd.isna(p.seo_keyword) else p.seo_keyword
        for tok in raw_tokens(cell):
            for sc in by_key.get(tok, []):
                rows.append((none(p.name), none(p.category), cell.lower(), tok, sc, run_date.isoformat()))
    return rows


def none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def clean_tokens(cell):
    """(pos, term) pieces of the cleaned form: brackets/apostrophes deleted, stripped, lower-cased."""
    if cell is None:
        return []
    pieces = cell.translate({ord("["): None, ord("]"): None, ord("'"): None}).split(",")
    return [(i + 1, p.strip().lower()) for i, p in enumerate(pieces) if p.strip()]


def attempt_audit(replies: pd.DataFrame):
    out = {}
    best = chosen(replies).set_index("batch_start")
    for b, grp in replies.groupby("batch_start"):
        r = best.loc[b]
        lines = {row for _, row, _ in reply_entries(r.reply, b, r.batch_rows)}
        out[int(b)] = (int(grp.batch_rows.max()), int(grp.attempt.max()), len(grp), bool(lines), len(lines))
    return out


def retry_rounds(replies: pd.DataFrame, rounds: int = 3):
    out = {}
    for b, grp in replies.groupby("batch_start"):
        settled = (None, 0)
        for k in range(1, rounds + 1):
            tries = grp[grp.attempt == k].sort_values(["received_at", "reply_id"])
            if not len(tries):
                continue
            r = tries.iloc[-1]
            lines = {row for _, row, _ in reply_entries(r.reply, int(b), int(r.batch_rows))}
            if lines:
                settled = (k, len(lines))
                break
        out[int(b)] = settled
    return out
