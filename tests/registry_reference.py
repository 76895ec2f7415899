"""A brute-force registry builder, written independently of the Spark jobs.

It reads every registry file on the driver with PyYAML's ``BaseLoader``
(all scalars stay text as written) and builds the per-file entries, the
registry in force and the rejects with plain Python loops - fine for the
small test folders, and a second opinion on the distributed jobs.
"""

from __future__ import annotations

import math
import re

import pandas as pd
import yaml

SITES = ("M", "H", "D")
NULLS = ("~", "null", "Null", "NULL", "")
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse(body):
    """(ok, {account: entry}) where entry is a dict of site -> text or None (not a mapping)."""
    if body is None:
        return False, {}
    try:
        yaml.safe_load(body)
        doc = yaml.load(body, Loader=yaml.BaseLoader)
    except yaml.YAMLError:
        return False, {}
    if not isinstance(doc, dict) or not isinstance(doc.get("account-record"), dict):
        return False, {}
    out = {}
    for account, entry in doc["account-record"].items():
        if isinstance(entry, dict):
            out[account] = {k: (None if isinstance(v, str) and v in NULLS else v) for k, v in entry.items()}
        else:
            out[account] = None
    return True, out


def count_of(text):
    """Truncated count, or None when the text is not a finite decimal number."""
    if text is None or not isinstance(text, str):
        return None
    t = text.strip()
    if not DECIMAL.match(t):
        return None
    v = float(t)
    if not math.isfinite(v):
        return None
    return int(v)


def value_of(text):
    if text is None or not isinstance(text, str) or not DECIMAL.match(text.strip()):
        return None
    v = float(text.strip())
    return v if math.isfinite(v) else None


def docs(docs_df: pd.DataFrame) -> list[dict]:
    out = []
    for rec in docs_df.sort_values(["loaded_ts", "doc_id"]).to_dict("records"):
        ok, accounts = parse(rec["body"])
        out.append({"doc_id": rec["doc_id"], "loaded_ts": rec["loaded_ts"], "ok": ok, "accounts": accounts})
    return out


def newest_entries(parsed: list[dict]) -> dict:
    newest = {}
    for d in parsed:  # ascending (loaded_ts, doc_id): later files overwrite
        if d["ok"]:
            for account, entry in d["accounts"].items():
                newest[account] = (d["doc_id"], entry)
    return newest


def registry(docs_df: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for account, (doc_id, entry) in newest_entries(docs(docs_df)).items():
        if entry is None:
            continue
        for site in SITES:
            if site in entry:
                v = value_of(entry[site])
                c = count_of(entry[site])
                if v is not None and v >= 0 and c is not None:
                    rows.append((account, site, c, doc_id))
    return pd.DataFrame(rows, columns=["account", "site", "registered_count", "doc_id"]).astype(
        {"registered_count": "int64", "doc_id": "int64"}
    )


def wide(docs_df: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for account, (_, entry) in newest_entries(docs(docs_df)).items():
        e = entry or {}
        rows.append((account, *[e.get(s) for s in SITES]))
    return pd.DataFrame(rows, columns=["account", *SITES])


def ingest(docs_df: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for d in docs(docs_df):
        if d["ok"]:
            for account, entry in d["accounts"].items():
                rows.append((d["doc_id"], account, dict(entry or {})))
    return pd.DataFrame(rows, columns=["doc_id", "account", "sites"])


def quarantine(docs_df: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for d in docs(docs_df):
        if not d["ok"]:
            rows.append((d["doc_id"], None, None, None, "unparseable"))
            continue
        for account, entry in d["accounts"].items():
            if entry is None:
                rows.append((d["doc_id"], account, None, None, "bad_entry"))
                continue
            for site, text in entry.items():
                if site not in SITES:
                    rows.append((d["doc_id"], account, site, text, "bad_site"))
                else:
                    v = value_of(text)
                    if v is None or v < 0 or count_of(text) is None:
                        rows.append((d["doc_id"], account, site, text, "bad_count"))
    return pd.DataFrame(rows, columns=["doc_id", "account", "site", "raw_value", "reason"])


def history(docs_df: pd.DataFrame) -> pd.DataFrame:
    parsed = [d for d in docs(docs_df) if d["ok"]]
    versions: dict[str, list] = {}
    for d in parsed:
        for account, entry in d["accounts"].items():
            versions.setdefault(account, []).append((d["loaded_ts"], d["doc_id"], entry))
    rows = []
    for account, vs in versions.items():
        vs.sort(key=lambda v: (v[0], v[1]))
        for i, (ts, doc_id, entry) in enumerate(vs):
            valid_to = vs[i + 1][0] if i + 1 < len(vs) else None
            for site in SITES:
                if entry and site in entry:
                    v = value_of(entry[site])
                    c = count_of(entry[site])
                    if v is not None and v >= 0 and c is not None:
                        rows.append((account, site, doc_id, c, ts, valid_to))
    return pd.DataFrame(rows, columns=["account", "site", "doc_id", "registered_count", "valid_from", "valid_to"])


def changes(docs_df: pd.DataFrame) -> pd.DataFrame:
    h = history(docs_df)
    parsed = [d for d in docs(docs_df) if d["ok"]]
    versions: dict[str, list] = {}
    for d in parsed:
        for account in d["accounts"]:
            versions.setdefault(account, []).append((d["loaded_ts"], d["doc_id"]))
    counts = {(r.account, r.doc_id, r.site): r.registered_count for r in h.itertuples()}
    rows = []
    for account, vs in versions.items():
        vs.sort()
        prev_doc = None
        for ts, doc_id in vs:
            for site in SITES:
                cur = counts.get((account, doc_id, site))
                old = counts.get((account, prev_doc, site)) if prev_doc is not None else None
                if old is None and cur is not None:
                    rows.append((account, site, doc_id, ts, None, cur, "added"))
                elif old is not None and cur is None:
                    rows.append((account, site, doc_id, ts, old, None, "removed"))
                elif old is not None and cur != old:
                    rows.append((account, site, doc_id, ts, old, cur, "changed"))
            prev_doc = doc_id
    return pd.DataFrame(rows, columns=["account", "site", "doc_id", "loaded_ts", "previous_count",
                                       "registered_count", "change"])
