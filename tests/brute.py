"""Plain-Python versions of the text queries, written from their definitions.

They read the landing log with pyarrow and loop over files; used only to
check the Spark jobs on small tables.
"""

from __future__ import annotations

import csv
import io
import json
import re

import pyarrow.parquet as pq

SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?")
FORMATS = ("csv", "json", "xml", "pdf")


def lake_rows(tables_dir: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/lake_files.parquet").to_pylist()


def current(rows: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in rows:
        p = SCHEME.sub("", r["path"])
        key = (r["modified_at"], r["landing_id"])
        if p not in best or key > (best[p]["modified_at"], best[p]["landing_id"]):
            best[p] = dict(r, path=p)
    return best


def landing(rows: list[dict]) -> list[dict]:
    out = []
    for p, r in current(rows).items():
        folder, _, name = p.rpartition("/")
        if folder + "/" != "/Files/multiple_files/":
            continue
        fmt = name.rpartition(".")[2].lower()
        out.append(dict(r, name=name, format=fmt))
    return out


def text(r: dict):
    c = r["content"]
    return None if c is None else bytes(c).decode("utf-8", "replace")


def text_snippet(rows):
    return [(r["path"], None if text(r) is None else text(r)[:1000], None if text(r) is None else len(text(r)))
            for r in landing(rows) if r["format"] not in FORMATS]


def text_decode(rows):
    out = []
    for r in current(rows).values():
        t = text(r)
        if t is None:
            out.append((r["path"], None, None))
        else:
            raw = bytes(r["content"])
            out.append((r["path"], len(t), t.count("�") - raw.count("�".encode())))
    return out


def text_lines_page(rows, page=2, size=10):
    out = []
    for r in landing(rows):
        if r["format"] in FORMATS:
            continue
        t = text(r)
        if t is None:
            out.append((r["path"], None, None))
            continue
        lines = t.splitlines()
        out.append((r["path"], "\n".join(lines[(page - 1) * size: page * size]), len(lines)))
    return out


def csv_preview_page(rows, page=1, size=10):
    out = []
    for r in landing(rows):
        if r["format"] != "csv" or r["content"] is None:
            continue
        recs = list(csv.reader(io.StringIO(text(r), newline="")))
        for i in range((page - 1) * size, min(page * size, len(recs))):
            out.append((r["path"], i, tuple(recs[i]), len(recs)))
    return out


DECLARED = ["Title", "Genre", "ReleaseDate", "Runtime", "IMDB Score", "Language", "Views", "AddedDate"]


def csv_header_check(rows):
    out = []
    for r in landing(rows):
        if r["format"] != "csv":
            continue
        t = text(r)
        if t is not None and t.startswith("﻿"):
            t = t[1:]
        header = next(iter(csv.reader(io.StringIO(t, newline=""))), None) if t else None
        if header is None:
            status = "missing"
        elif header == DECLARED:
            status = "ok"
        elif sorted(header) == sorted(DECLARED):
            status = "reordered"
        else:
            status = "different"
        out.append((r["path"], None if header is None else tuple(header), status))
    return out


def json_preview_page(rows, page=1, size=10):
    out = []
    for r in landing(rows):
        if r["format"] != "json" or r["content"] is None:
            continue
        lines = [ln for ln in text(r).strip().split("\n") if ln.strip()]
        try:
            values = [json.loads(ln) for ln in lines]
        except ValueError:
            out.append((r["path"], None, None, None, False))
            continue
        for i in range((page - 1) * size, min(page * size, len(values))):
            out.append((r["path"], i + 1, json.dumps(values[i], sort_keys=True), len(values), True))
    return out


def _is_record_line(line: str) -> bool:
    try:
        v = json.loads(line)
    except ValueError:
        return False
    return isinstance(v, dict) or (isinstance(v, list) and all(isinstance(x, dict) for x in v))


def corrupt_record_report(rows):
    out = []
    for r in landing(rows):
        if r["format"] != "json" or r["content"] is None:
            continue
        raw = bytes(r["content"])
        lines = raw.split(b"\n")
        if raw.endswith(b"\n") or raw == b"":
            lines = lines[:-1]
        for i, raw_line in enumerate(lines):
            ln = raw_line.decode("utf-8", "replace")
            body = ln[:-1] if ln.endswith("\r") else ln
            if body.strip(" \t\r\n") == "":
                continue
            try:
                raw_line.decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
            if not valid or not _is_record_line(body.lstrip("\ufeff") if i == 0 else body):
                out.append((r["path"], i + 1, ln))
    return out


def _pages(t):
    if t is None or not t.startswith("%PDF-"):
        return None
    nl = t.find("\n")
    body = t[nl + 1:] if nl >= 0 else ""
    return body.split("\f")


def doc_pages(rows):
    out = []
    for r in landing(rows):
        if r["format"] != "pdf" or r["content"] is None:
            continue
        pages = _pages(text(r))
        if pages is None:
            out.append((r["path"], None, None))
        else:
            out.extend((r["path"], i + 1, p) for i, p in enumerate(pages))
    return out


def doc_page_range(rows, page=2, size=2):
    out = []
    for r in landing(rows):
        if r["format"] != "pdf":
            continue
        pages = _pages(text(r))
        if pages is None:
            out.append((r["path"], None, None))
        else:
            out.append((r["path"], "".join(pages[(page - 1) * size: page * size]).strip(), len(pages)))
    return out


def pdf_head(rows, n=2):
    out = []
    for r in landing(rows):
        if r["format"] != "pdf":
            continue
        pages = _pages(text(r))
        out.append((r["name"], None if pages is None else "".join(pages[:n])))
    return out


def file_inventory(rows):
    out = []
    for p, r in current(rows).items():
        m = re.match(r"^/Files/(csv|json|pdf|xml)/(processed/)?([^/]+)$", p)
        if not m:
            continue
        name = m.group(3)
        t = text(r)
        out.append((p, m.group(1), "processed" if m.group(2) else "raw", name,
                    name.rpartition(".")[2].lower(), None if t is None else t[:1000]))
    return out
