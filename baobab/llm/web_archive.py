"""Derive metadata and plain-text records from web archive responses.

Both records name the response they come from, and keep its headers and digests,
so that every text can be traced to the page as it was fetched.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "headers map<string,string>, block binary"
DERIVED = "record_id string, warc_type string, refers_to string, headers map<string,string>, block binary"

_VERSION = "WARC/1.0\r\n"
# Headers of a response that its derived records keep.
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID")
_UNSEEN = re.compile(r"<!--|<(script|style|head|noscript|template)\b", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|nav|header|footer|blockquote|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
_ROOT, _LANGUAGE = re.compile(r"<html\b[^>]*", re.I), re.compile(r"\blang=[\"']?([A-Za-z-]+)", re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _seen(page: str) -> str:
    """A page without comments, scripts and other hidden parts; those that are never closed stay.

    The page is read once: where one kind of part has no end, later ones have none either.
    """
    kept, at, unclosed, found = [], 0, set(), _UNSEEN.search(page)
    while found:
        kind = (found[1] or "!").lower()
        end = None
        if kind not in unclosed:
            closing = "-->" if kind == "!" else rf"</{kind}\s*>"
            end = re.compile(closing, re.I).search(page, found.end())
        if end:
            kept += [page[at : found.start()], " "]
            at = end.end()
        else:
            unclosed.add(kind)
        found = _UNSEEN.search(page, at if end else found.end())
    return "".join([*kept, page[at:]])


def _title(page: str) -> str:
    start = _TITLE.search(page[: page.rfind(">") + 1])
    end = start and _TITLE_END.search(page, start.end())
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else ""


def _language(page: str) -> str:
    return next((m[1] for root in _ROOT.finditer(page) if (m := _LANGUAGE.search(root[0]))), "")


def plain_text(page: str) -> str:
    """The text of an HTML page: one line for each block of text, without empty lines."""
    text = re.sub(r"\s+", " ", _seen(page))
    closed = text.rfind(">") + 1  # no tag ends after it
    text = _TAG.sub("", _BREAK.sub("\n", text[:closed])) + text[closed:]
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _http(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status, headers (lower-case names) and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("latin-1").split("\r\n")
    fields = dict((k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines))
    return (first.split(" ") + ["", ""])[1], fields, body


def _decoded(body: bytes, content_type: str) -> str:
    charset = _CHARSET.search(content_type) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for pairs, block in zip(batch["headers"], batch["block"]):
            source = dict(pairs or {})
            if source.get("WARC-Type") != "response":
                continue
            status, fields, body = _http(block or b"")
            refers_to = source.get("WARC-Record-ID") or ""
            content_type = fields.get("content-type", "")
            page = _decoded(body, content_type) if "html" in content_type.lower() else None
            about = {
                "fetchStatus": status,
                "contentType": content_type,
                "title": _title(page or ""),
                "language": _language(page or ""),
                "sourceContentLength": str(len(body)),
                "sourcePayloadDigest": source.get("WARC-Payload-Digest") or digest(body),
                "sourceBlockDigest": source.get("WARC-Block-Digest") or digest(block or b""),
            } | {f"http-{name}": value for name, value in fields.items()}
            made = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in about.items() if v).encode())]
            if status == "200" and page is not None:
                made.append(("conversion", "text/plain; charset=utf-8", plain_text(page).encode()))
            for kind, form, content in made:
                record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to} {about['sourceBlockDigest']}')}>"
                headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to}
                headers |= {k: source[k] for k in KEPT_HEADERS if source.get(k)}
                headers |= {"WARC-Block-Digest": digest(content), "Content-Type": form, "Content-Length": str(len(content))}
                rows.append((record_id, kind, refers_to, headers, content))
        yield pd.DataFrame(rows, columns=["record_id", "warc_type", "refers_to", "headers", "block"])


def derive_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of the responses among web archive records.

    ``records`` needs ``headers`` (of the archive record) and ``block``, the HTTP
    response as bytes.  Each response gives a metadata record with its HTTP headers,
    title, language and digests; a successful HTML response also gives a conversion
    record with its plain text.  Ids follow from the response, so a repeated run
    gives the same records, and repeated responses give repeated rows.  Missing
    headers are left out; other kinds of records are passed over.
    """
    return records.select("headers", "block").mapInPandas(_derive, DERIVED)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC 1.0 files, plain or compressed with gzip, as ``headers`` and ``block``.

    Files are split where one record ends and the next begins, so that none needs
    to fit into memory.
    """
    raw = spark.read.option("lineSep", f"\r\n\r\n{_VERSION}").text(path).select(F.col("value").cast("binary").alias("record"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for record in batch["record"]:
                head, _, block = record.removeprefix(_VERSION.encode()).partition(b"\r\n\r\n")
                headers = {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")) if k.strip()}
                length = headers.get("Content-Length", "")
                rows.append((headers, block[: int(length)] if length.isdigit() else block))
            yield pd.DataFrame(rows, columns=["headers", "block"])

    return raw.mapInPandas(parse, RECORD)


def write_archive(records: DataFrame, path: str) -> None:
    """Write records whose blocks are UTF-8 text, as derived records are, as WARC 1.0 files."""
    lines = F.array_join(F.transform(F.map_entries("headers"), lambda h: F.concat(h["key"], F.lit(": "), h["value"])), "\r\n")
    text = F.concat(F.lit(_VERSION), lines, F.lit("\r\n\r\n"), F.decode("block", "UTF-8"))
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
