"""Derive metadata and plain-text records from web archive responses.

Each response gives two records that refer to it: ``metadata`` with the page's title, links
and source headers as fields, and ``conversion`` with the page's text.  Both keep the
response's id, address, date and payload digest, and carry a digest of their own block.
"""

from __future__ import annotations

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from cabmeter.llm import textbytes

_BLANK = re.compile(r"&(?:nbsp|#0*160|#[xX]0*[aA]0);")
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([A-Za-z][A-Za-z0-9]*+(?:;|(?!=))))")
_ATTRIBUTE = re.compile(r"""[\s"'/]([^\s=>"'/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""")


@F.arrow_udf(StringType())
def _decoded(texts: pa.Array) -> pa.Array:
    """Texts with all named and numeric character references replaced; fixed blanks become plain."""
    return pa.array([x and html.unescape(_BLANK.sub(" ", x)) for x in texts.to_pylist()], pa.string())


def link_address(tag: str) -> str | None:
    """Address of an opening link tag, quoted in any way; None without ``href``.

    As browsers do, a name without a semicolon stays if a letter, digit or ``=`` follows, so
    that ``?a=1&copy=2`` keeps its parameter.  Tabs and line ends don't belong to an address.
    """
    for found in _ATTRIBUTE.finditer(tag):
        if found[1].lower() == "href":
            value = _REFERENCE.sub(lambda m: html5.get(m[1], m[0]) if m[1] else html.unescape(m[0]),
                                   found[2] or found[3] or found[4] or "")
            return re.sub(r"[\t\r\n]", "", value).strip()
    return None


@F.arrow_udf(ArrayType(StringType()))
def _addresses(tags: pa.Array) -> pa.Array:
    found = ([link_address(tag) for tag in row or ()] for row in tags.to_pylist())
    return pa.array([[x for x in row if x is not None] for row in found], pa.list_(pa.string()))


def sha1_digest(content: Column) -> Column:
    """``sha1:`` and the digest in base 32, as web archives write it."""
    code = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(code, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.concat(F.lit("sha1:"), F.translate(
        F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))


def page_text(page: Column) -> Column:
    """Visible text: no scripts, styles or comments, a line per block element.

    A script, style or comment without an end reaches to the end of the page.
    """
    text = F.regexp_replace(page, r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<!doctype[^>]*>", " ")
    text = F.regexp_replace(text, r"(?i)<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|table|article|section|nav|footer|header|title)\b[^>]*|br\s*/?)>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    return F.trim(F.regexp_replace(_decoded(text), r"[ \t\r\f]*\n\s*", "\n"), F.lit("\n "))


def _derived_id(kind: str) -> Column:
    code = F.md5(F.concat_ws("|", F.lit(kind), F.coalesce("record_id", F.lit(""))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Build the derived records of response rows.

    Takes record_id, target_uri, date, http_headers, payload (text) and payload_digest; other
    columns are ignored and rows of other record types must be left out before.  Returns two
    rows per response: record_type, record_id, refers_to, target_uri, date, content_type,
    source_headers, source_digest, block_digest, content_length and content.  A null payload
    reads as empty and a missing payload digest is computed.  Equal rows give equal records.
    """
    textbytes.bound_batches(responses.sparkSession)
    payload = F.coalesce("payload", F.lit(""))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), F.coalesce(value, F.lit("")), F.lit("\r\n"))
    tags = F.regexp_extract_all(payload, F.lit(r"""(?i)<a\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""), F.lit(0))
    links = F.array_distinct(_addresses(tags))
    headers = F.coalesce("http_headers", F.lit(""))
    metadata = F.concat(
        field("title", page_text(F.regexp_extract(payload, r"(?is)<title[^>]*>(.*?)</title>", 1))),
        field("language", F.regexp_extract(payload, r'(?i)<html[^>]*\slang="([^"]*)"', 1)),
        F.array_join(F.transform(links, lambda x: F.concat(F.lit("outlink: "), x, F.lit("\r\n"))), ""),
        F.regexp_replace(F.regexp_replace(headers, r"\r?\n", "\r\n"), r"(?m)^(?=[^\r\n])", "source-header: "))
    made = F.array(
        F.struct(F.lit("metadata").alias("record_type"), _derived_id("metadata").alias("record_id"),
                 F.lit("application/warc-fields").alias("content_type"), metadata.alias("content")),
        F.struct(F.lit("conversion").alias("record_type"), _derived_id("conversion").alias("record_id"),
                 F.lit("text/plain; charset=utf-8").alias("content_type"), page_text(payload).alias("content")))
    rows = responses.select(
        F.col("record_id").alias("refers_to"), "target_uri", "date", F.col("http_headers").alias("source_headers"),
        F.coalesce("payload_digest", sha1_digest(payload)).alias("source_digest"), F.inline(made))
    return rows.select("record_type", "record_id", "refers_to", "target_uri", "date", "content_type", "source_headers",
                       "source_digest", sha1_digest(F.col("content")).alias("block_digest"),
                       F.octet_length("content").alias("content_length"), "content")
