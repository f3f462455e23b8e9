"""Plain-Python versions of the pipeline rules, used as independent brute-force checks in tests."""

import datetime as dt
import json
import os

import duckdb
import regex

from sahifa.schemas import AVRO_FIELD_TYPES

TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
PREFIXES = ["", "و", "ف", "ب", "ل", "ك", "وب", "ول", "فب", "فل"]


def rows(folder, table, columns="*"):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    res = con.execute(f"SELECT {columns} FROM read_parquet('{os.path.join(folder, table + '.parquet')}')")
    names = [d[0] for d in res.description]
    return [dict(zip(names, r)) for r in res.fetchall()]


def utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def polls(folder):
    seen = {}
    for r in rows(folder, "feed_responses"):
        seen.setdefault(r["fetch_id"], r)
    return list(seen.values())


def envelope(body):
    """(items or None, reason or None) for one body."""
    if body is None:
        return None, None
    try:
        v = json.loads(body)
    except ValueError:
        return None, "bad_json"
    if isinstance(v, list):
        return v, None
    if isinstance(v, dict) and isinstance(v.get("results"), list):
        return v["results"], None
    if isinstance(v, dict) and not v:
        return [], None
    return None, "bad_envelope"


ALIASES = [("title", ("title", "headline"), None), ("date", ("date", "pubDate"), ""),
           ("image", ("image", "imageUrl"), ""), ("content", ("content",), ""), ("url", ("url",), "")]


def item_fields(it):
    """(fields dict or None, reason or None) for one item."""
    if not isinstance(it, dict):
        return None, "not_object"
    out, present = {}, {}
    for name, keys, default in ALIASES:
        ks = [k for k in keys if k in it]
        present[name] = bool(ks)
        out[name] = it[ks[0]] if ks else default
    if not present["title"]:
        return None, "no_title"
    if any(v is None for v in out.values()):
        return None, "null_field"
    if any(not isinstance(v, str) for v in out.values()):
        return None, "bad_type"
    return out, None


def raw_rows(folder, cap=30):
    out = []
    for p in polls(folder):
        items, _ = envelope(p["body"])
        for pos, it in enumerate(items or []):
            f, reason = item_fields(it)
            if reason is None and pos < cap:
                out.append(dict(f, fetch_id=p["fetch_id"], pos=pos, source=p["source"],
                                requested_at=utc(p["requested_at"])))
    return out


def processed_messages(folder):
    out = []
    for m in rows(folder, "topic_messages"):
        v = m["value"]
        if m["topic"] != "news.articles.processed" or v is None or len(v) < 5 or v[0] != 0:
            continue
        if int.from_bytes(v[1:5], "big") != 12:
            continue
        rec = decode_record(bytes(v[5:]), 12)
        if rec is not None:
            out.append({"partition": m["partition"], "offset": m["offset"], "content": rec[3],
                        "timestamp": utc(m["timestamp"])})
    return out


def dictionary(folder, kind):
    terms = {}
    lexicon = [r for r in rows(folder, "lexicon") if r["kind"] == kind]
    for r in lexicon:
        if kind == "topic" and r["label_no"] is None:
            known = [x["label_no"] for x in lexicon if x["label"] == r["label"] is not None and x["label_no"] is not None]
            if not known:
                continue
            r = {**r, "label_no": min(known)}
        norm = r["term"].strip(" ").lower()
        toks = TOKEN.findall(norm)
        if toks:
            terms[(norm, r["label_no"])] = (toks, r["label"])
    return terms


def term_hits(text, terms):
    toks = TOKEN.findall(text[:6000].lower())
    hits = []
    for (norm, label_no), (tt, label) in terms.items():
        k = len(tt)
        for i in range(len(toks) - k + 1):
            first = toks[i]
            if any(first == p + tt[0] for p in PREFIXES) and toks[i + 1:i + k] == tt[1:]:
                hits.append((i, k, norm, label_no, label))
    return hits


def ordered_terms(hits):
    out = []
    for _, _, norm, _, _ in sorted(hits, key=lambda h: (h[0], h[1], h[2])):
        if norm not in out:
            out.append(norm)
    return out


def topic_of(hits):
    counts = {}
    labels = {}
    for _, _, _, label_no, label in hits:
        counts[label_no] = counts.get(label_no, 0) + 1
        labels[label_no] = label
    if not counts:
        return None, "", 0
    best = min(counts, key=lambda n: (-counts[n], n))
    return best, labels[best], counts[best]


class _Malformed(Exception):
    pass


def _read_long(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    result = 0
    shift = 0
    for _ in range(max_bytes):
        if pos >= len(buf):
            raise _Malformed
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return (result >> 1) ^ -(result & 1), pos
        shift += 7
    raise _Malformed


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = _read_long(buf, pos, 10)
    end = pos + n
    if n < 0 or end > len(buf):
        raise _Malformed
    try:
        return buf[pos:end].decode("utf-8"), end
    except UnicodeDecodeError:
        raise _Malformed from None


def _read_int(buf: bytes, pos: int) -> tuple[int, int]:
    v, pos = _read_long(buf, pos, 5)
    if not -(2**31) <= v < 2**31:
        raise _Malformed
    return v, pos


def _read_boolean(buf: bytes, pos: int) -> tuple[bool, int]:
    if pos >= len(buf) or buf[pos] > 1:
        raise _Malformed
    return buf[pos] == 1, pos + 1


def _read_string_array(buf: bytes, pos: int) -> tuple[list[str], int]:
    out: list[str] = []
    while True:
        count, pos = _read_long(buf, pos, 10)
        if count == 0:
            return out, pos
        if count < 0:
            count = -count
            size, pos = _read_long(buf, pos, 10)
            if size < 0:
                raise _Malformed
        for _ in range(count):
            s, pos = _read_string(buf, pos)
            out.append(s)


_READERS = {
    "string": _read_string,
    "int": _read_int,
    "boolean": _read_boolean,
    "array<string>": _read_string_array,
}


def decode_record(data: bytes, schema_id: int) -> tuple | None:
    """Decode one body under ``schema_id``; None unless it decodes exactly, no bytes left."""
    fields = AVRO_FIELD_TYPES.get(schema_id)
    if fields is None or data is None:
        return None
    pos = 0
    values = []
    try:
        for _, kind in fields:
            v, pos = _READERS[kind](data, pos)
            values.append(v)
    except _Malformed:
        return None
    if pos != len(data):
        return None
    return tuple(values)
