"""Whole-table results at sf0.01 and on the odd tables against plain-Python versions of the same rules.

The Python versions read the raw tables with pyarrow and apply each rule line by line, so
they share no code with the Spark jobs.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from quarry.plans import reports, tickets
from quarry.session import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(sf001):
    def load(name):
        return pq.read_table(f"{sf001}/{name}.parquet").to_pylist()
    return load


# ----------------------------------------------------------------------------- tickets

TICKET_FIELDS = tickets.TICKET_FIELDS


def py_int(text, bits):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    v = int(text.strip())
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def py_price(text, int_digits, signed=True, spaces=True):
    sp = r"\s*" if spaces else ""
    sg = "[+-]?" if signed else ""
    if text is None or not re.fullmatch(f"{sp}{sg}[0-9]+(\\.[0-9]+)?{sp}", text):
        return None
    try:
        v = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** int_digits else None


def py_coerce(rows):
    out = []
    for r in sorted(rows, key=lambda r: (r["feed_file"].encode(), r["line_no"])):
        if r["line"] == "":
            continue
        f = next(csv.reader([r["line"]]))
        f = (f + [None] * 10)[:10]
        if f[9] is None:
            out.append((r["feed_file"], r["line_no"], False, ["field_count"], None))
            continue
        vals = {
            "ticket_id": py_int(f[0], 64), "trans_date": py_date(f[1]), "event_id": py_int(f[2], 64),
            "event_name": f[3][:50], "event_date": py_date(f[4]), "event_type": f[5][:10], "event_city": f[6][:20],
            "customer_id": py_int(f[7], 64), "price": py_price(f[8], 8), "num_tickets": py_int(f[9], 32),
        }
        why = [k for k in TICKET_FIELDS if vals[k] is None]
        if not why:
            d = vals["trans_date"]
            vals["trans_date"] = d.year * 10000 + d.month * 100 + d.day
        out.append((r["feed_file"], r["line_no"], not why, why, None if why else tuple(vals[k] for k in TICKET_FIELDS)))
    return out


def py_sales(coerced):
    table = {}
    for _, _, ok, _, vals in coerced:
        if ok and vals[0] not in table:
            table[vals[0]] = vals
    return table


def test_ticket_rules(spark, sf001, raw):
    coerced = py_coerce(raw("ticket_feed"))
    got = {(r.feed_file, r.line_no): r for r in
           tickets.coerce_rows(tickets.scan_csv_positional(read_table(spark, sf001, "ticket_feed"))).collect()}
    assert len(got) == len(coerced)
    for f, n, ok, why, vals in coerced:
        r = got[(f, n)]
        assert (r.accepted, list(r.reasons)) == (ok, why), (f, n)
        if ok:
            assert tuple(r[k] for k in TICKET_FIELDS) == vals, (f, n)
    sales = py_sales(coerced)
    spark_sales = {r.ticket_id: tuple(r) for r in tickets.run_insert_ignore(spark, sf001).collect()}
    assert spark_sales == sales

    as_of = tickets.DEFAULT_AS_OF
    m, d = (as_of.month - 1, as_of.day) if as_of.month > 1 else (12, as_of.day)
    cutoff = dt.datetime(as_of.year if as_of.month > 1 else as_of.year - 1, m, d, as_of.hour, as_of.minute)
    totals = Counter()
    for v in sales.values():
        if dt.datetime.combine(v[4], dt.time()) >= cutoff:
            totals[v[3]] += v[9]
    best = max(totals.values())
    want = sorted((k, t) for k, t in totals.items() if t == best)
    assert [tuple(r) for r in tickets.run_popular_events(spark, sf001).collect()] == want

    groups = defaultdict(lambda: [None, 0])
    for v in sales.values():
        if dt.datetime.combine(v[4], dt.time()) >= cutoff:
            name = v[3].strip()
            g = groups[name.lower()]
            g[0] = name if g[0] is None or name < g[0] else g[0]
            g[1] += v[9]
    best = max(g[1] for g in groups.values())
    want = sorted((g[0], g[1]) for g in groups.values() if g[1] == best)
    assert [tuple(r) for r in tickets.run_popular_events_ci(spark, sf001).collect()] == want

    versions = defaultdict(Counter)
    for _, _, ok, _, vals in coerced:
        if ok:
            versions[vals[0]][vals] += 1
    want = sorted((k, sum(c.values()), len(c)) for k, c in versions.items() if len(c) > 1)
    assert sorted(tuple(r) for r in tickets.run_ticket_key_conflicts(spark, sf001).collect()) == want

    reasons = Counter((f, why) for f, _, ok, whys, _ in coerced if not ok for why in whys)
    got = {(r.feed_file, r.reason): r.lines for r in tickets.run_ticket_rejects_by_reason(spark, sf001).collect()}
    assert got == dict(reasons)

    audit = {r.stage: r.rows for r in tickets.run_load_audit(spark, sf001).collect()}
    rejected = sum(1 for c in coerced if not c[2])
    assert audit == {"read": len(coerced), "rejected": rejected, "written": len(sales),
                     "duplicate": len(coerced) - rejected - len(sales)}


# ----------------------------------------------------------------------------- market feed


def py_fields(texts):
    rid, ts, rtype, sym, price = texts
    out = {
        "record_id": py_int(rid, 64) if rid is not None and re.fullmatch(r"[+-]?[0-9]+", rid) else None,
        "event_time": None, "record_type": rtype, "symbol": sym if sym else None,
        "price": py_price(price, 10, signed=False, spaces=False),
    }
    if ts is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", ts):
        try:
            out["event_time"] = dt.datetime.fromisoformat(ts.ljust(26, "0") if "." in ts else ts)
        except ValueError:
            pass
    return out


def py_json_text(doc, key):
    if key not in doc:
        return None
    v = doc[key]
    if isinstance(v, str):
        return v
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    return v  # the number's literal text, kept by the parse hooks below


# ----------------------------------------------------------------------------- reports


def py_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def test_report_rules(spark, sf001, raw):
    patients, reactions, docs = {}, {}, {}
    for row in raw("report_files"):
        try:
            doc = json.loads(row["body"], parse_float=str, parse_int=str)
        except ValueError:
            docs[row["file_name"]] = "invalid"
            continue
        docs[row["file_name"]] = "ok" if isinstance(doc, dict) else "invalid"
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        for pos, rec in enumerate(doc["results"]):
            if not isinstance(rec, dict):
                continue
            p = rec.get("patient") or {}
            s = p.get("summary") or {}
            d = p.get("patientdeath") or {}
            patients[(row["file_name"], pos)] = tuple(py_text(x) for x in (
                rec.get("safetyreportid"), p.get("patientonsetage"), p.get("patientonsetageunit"),
                p.get("patientweight"), p.get("patientsex"), p.get("patientagegroup"),
                s.get("narrativeincludeclinical"), d.get("patientdeathdateformat"), d.get("patientdeathdate")))
            rx = p.get("reaction")
            rx = [rx] if isinstance(rx, dict) else (rx or [])
            for i, e in enumerate(rx):
                reactions[(row["file_name"], pos, i)] = tuple(py_text(e.get(k)) for k in reports.REACTION_COLUMNS) + (
                    py_text(rec.get("safetyreportid")),)
    assert {r.file_name: r.status for r in reports.run_scan_json_documents(spark, sf001).collect()} == docs
    got = {(r.file_name, r.record_pos): tuple(r)[2:] for r in reports.run_patient_table(spark, sf001).collect()}
    assert got == patients
    got = {(r.file_name, r.record_pos, r.reaction_pos): tuple(r)[3:] for r in reports.run_reaction_table(spark, sf001).collect()}
    assert got == reactions


# ----------------------------------------------------------------------------- report profiles


def py_records(rows):
    out = []
    for row in rows:
        try:
            doc = json.loads(row["body"])
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("results"), list):
            out.extend(((row["file_name"], pos), rec) for pos, rec in enumerate(doc["results"]) if isinstance(rec, dict))
    return out


def py_flatten(obj, prefix=""):
    for k, v in obj.items():
        path = f"{prefix}.{k}" if prefix else k
        if isinstance(v, dict):
            yield from py_flatten(v, path)
        else:
            yield path, v


def py_type(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array"


def py_verdicts(flat_rows):
    types = defaultdict(set)
    for flat in flat_rows:
        for p, v in flat.items():
            types[p]
            if py_type(v):
                types[p].add(py_type(v))
    return {p: ("all_null" if not t else "mixed" if len(t) > 1 else next(iter(t))) for p, t in types.items()}


def as_list(v):
    return [v] if isinstance(v, dict) else (v if isinstance(v, list) else [])


def test_report_profiles(spark, sf001, raw):
    recs = py_records(raw("report_files"))
    flats = [dict(py_flatten(r)) for _, r in recs]

    counts = Counter((p, py_type(v)) for f in flats for p, v in f.items() if py_type(v))
    kinds = Counter(p for p, _ in counts)
    want = {(p, t): n for (p, t), n in counts.items() if kinds[p] > 1}
    got = {(r.column_name, r.value_type): r.n for r in reports.run_mixed_type_columns(spark, sf001).collect()}
    assert got == want

    verdicts = py_verdicts(flats)
    got = {r.column_name: r.verdict for r in reports.run_column_type_report(spark, sf001).collect()}
    assert got == verdicts

    const = set()
    for p in verdicts:
        vals = [f.get(p) for f in flats]
        if any(isinstance(v, list) for v in vals):
            continue
        keys = {(py_type(v) if py_type(v) != "boolean" else "b", v) for v in vals}
        if len(keys) == 1:
            const.add(p)
    got = {r.column_name for r in reports.run_constant_columns(spark, sf001).collect()}
    assert got == const

    drugs = [(key, i, e) for key, r in recs for i, e in enumerate(as_list((r.get("patient") or {}).get("drug")))]
    reacts = [e for _, r in recs for e in as_list((r.get("patient") or {}).get("reaction"))]
    keys = sorted({k for _, _, e in drugs if isinstance(e, dict) and isinstance(e.get("openfda"), dict)
                   for k in e["openfda"]})
    want = {}
    for (f, pos), i, e in drugs:
        ofda = e.get("openfda") if isinstance(e, dict) and isinstance(e.get("openfda"), dict) else {}
        want[(f, pos, i)] = json.dumps({k: ofda.get(k) for k in keys}, separators=(",", ":"), ensure_ascii=False)
    got = {(r.file_name, r.record_pos, r.drug_pos): r.openfda for r in reports.run_pack_json(spark, sf001).collect()}
    assert got == want

    profile = {(r.level, r.column_name): (r.percent_missing, r.verdict)
               for r in reports.run_nested_profile(spark, sf001).collect()}
    want = {}
    for level, elems in [("report", [r for _, r in recs]), ("drug", [e for _, _, e in drugs]), ("reaction", reacts)]:
        flat = [dict(py_flatten(e)) if isinstance(e, dict) else {} for e in elems]
        for p, verdict in py_verdicts(flat).items():
            missing = sum(1 for f in flat if f.get(p) is None)
            want[(level, p)] = (100.0 * missing / len(flat), verdict)
    assert profile.keys() == want.keys()
    for k, (pct, verdict) in want.items():
        assert profile[k][1] == verdict and abs(profile[k][0] - pct) < 1e-9, k


# ----------------------------------------------------------------------------- acquisition and the rest


def test_acquisition_rules(spark, sf001, raw):
    import io
    import zipfile

    from quarry.plans import acquisition

    urls = set()
    for row in raw("manifest_docs"):
        try:
            doc = json.loads(row["body"])
        except ValueError:
            continue
        parts = (((doc.get("results") or {}).get("drug") or {}).get("event") or {}).get("partitions") or []
        urls |= {p["file"] for p in parts if isinstance(p, dict) and p.get("file") is not None}
    work = {u: (u.rsplit("/", 1)[-1], u.rsplit("/", 1)[-1].replace(".zip", "")) for u in urls}
    got = {r.url: (r.zip_name, r.json_name) for r in acquisition.run_manifest_worklist(spark, sf001).collect()}
    assert got == work
    done = {r["url"] for r in raw("extract_log") if r["status"] == "ok"}
    got = {r.url for r in acquisition.run_pending_partitions(spark, sf001).collect()}
    assert got == set(work) - done

    latest = {}
    for r in raw("archive_blobs"):
        cur = latest.get(r["url"])
        if cur is None or (r["fetched_at"], [-b for b in r["content"]]) > (cur["fetched_at"], [-b for b in cur["content"]]):
            latest[r["url"]] = r
    members = {}
    for url, r in latest.items():
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as zf:
                members[url] = {i.filename: zf.read(i).decode("utf-8") for i in zf.infolist() if not i.is_dir()}
        except Exception:
            members[url] = None
    got = defaultdict(dict)
    errors = set()
    for r in acquisition.run_scan_zip_members(spark, sf001).collect():
        if r.error is None:
            got[r.url][r.member_name] = r.content
        else:
            errors.add(r.url)
    assert errors == {u for u, m in members.items() if m is None}
    assert dict(got) == {u: m for u, m in members.items() if m}

    rows = acquisition.run_archive_ingest(spark, sf001).collect()
    assert len(rows) == len({r.url for r in rows}) == len(work)
    status = {r.url: (r.status, r.n_members) for r in rows}
    for u in work:
        if u in done:
            assert status[u] == ("done_before", None)
        elif members.get(u):
            assert status[u] == ("extracted", len(members[u]))
        else:
            assert status[u] == ("failed", None)


def test_tournament_load_counts(spark, sf001, raw):
    from quarry.plans import tournament

    counts = Counter()
    for r in raw("tournament_files"):
        if r["line_no"] > 1 and any(f != "" for f in next(csv.reader([r["line"]]))):
            counts[r["path"].split("/", 1)[0]] += 1
    got = {r.table_name: r.rows for r in tournament.run_tournament_load(spark, sf001).collect()}
    assert got == {k: v for k, v in counts.items()}


def test_report_keys(spark, sf001, raw):
    recs = py_records(raw("report_files"))
    ids = defaultdict(list)
    for (f, _), r in recs:
        if r.get("safetyreportid") is not None:
            ids[str(r["safetyreportid"])].append(f)
    want = {k: (len(v), len(set(v))) for k, v in ids.items() if len(v) > 1}
    got = {r.safetyreportid: (r.n_records, r.n_files) for r in reports.run_report_id_duplicates(spark, sf001).collect()}
    assert got == want
    first = sorted(k for k, _ in recs)[:5]
    assert [(r.file_name, r.record_pos) for r in reports.run_preview_records(spark, sf001).collect()] == first


def test_positional_scan_and_unwrap(spark, sf001, raw):
    want = {}
    for r in raw("ticket_feed"):
        if r["line"] == "":
            continue
        f = next(csv.reader([r["line"]]))
        want[(r["feed_file"], r["line_no"])] = tuple((f + [None] * 10)[:10])
    got = {(r.feed_file, r.line_no): tuple(r)[2:] for r in tickets.run_scan_csv_positional(spark, sf001).collect()}
    assert got == want

    want = {}
    for row in raw("report_files"):
        try:
            doc = json.loads(row["body"], parse_float=str, parse_int=str)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("results"), list):
            for pos, rec in enumerate(doc["results"]):
                rid = rec.get("safetyreportid") if isinstance(rec, dict) else None
                want[(row["file_name"], pos)] = None if rid is None else py_text(rid)
    got = {(r.file_name, r.record_pos): r.safetyreportid for r in reports.run_unwrap_results(spark, sf001).collect()}
    assert got == want
