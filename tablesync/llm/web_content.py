"""Parse an archived HTTP response into its headers, title, links and plain text.

All regexes in this module run in linear time, even on malformed markup.
"""

import html
import io
import re
import zlib
from typing import NamedTuple

Headers = list[tuple[str, str]]

# A body that decompresses beyond this limit is treated as a decompression bomb and reported.
MAX_DECOMPRESSED_BYTES = 256 << 20

# HTML elements that start a new line in the extracted text.
_BLOCK_ELEMENTS = (
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td "
    "th tr ul"
).split()
_HTML_TYPES = ("text/html", "application/xhtml+xml")

_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)
_INSIDE_TAG = r"""(?:[^<>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+"""
_HIDDEN = re.compile(
    r"(?is)<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))"
)
_TITLE = re.compile(rf"<title\b{_INSIDE_TAG}>([^<]*+)", re.I)
_LINKING_TAG = re.compile(
    rf"<(a|area|iframe|img|link|meta)\s({_INSIDE_TAG})>([^<]*+)", re.I
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_BLOCK_TAG = re.compile(
    rf"</?(?:{'|'.join(_BLOCK_ELEMENTS)})(?![\w-]){_INSIDE_TAG}>", re.I
)
_TAG = re.compile(rf"<[a-zA-Z/!?]{_INSIDE_TAG}>")


class Response(NamedTuple):
    """A parsed response. ``text`` is None for non-text bodies; ``problem`` describes any error."""

    problem: str | None = None
    status: int | None = None
    headers: Headers | None = None
    media_type: str | None = None
    text: str | None = None
    title: str | None = None
    metas: Headers | None = None
    links: list[tuple[str, str, str | None]] | None = None


def read_headers(stream: io.BufferedIOBase) -> Headers:
    """Read ``name: value`` headers up to a blank line, unfolding indented continuation lines."""
    headers: Headers = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def read_response(message: bytes | None) -> Response:
    stream = io.BytesIO(message or b"")
    if not (status_line := _STATUS_LINE.match(stream.readline())):
        return Response("not HTTP")
    status = int(status_line[1])
    headers = read_headers(stream)
    body = stream.read()
    header_values = {name.lower(): value.lower() for name, value in headers}
    content_type = header_values.get("content-type", "")
    media_type = content_type.partition(";")[0].strip() or None
    if media_type not in _HTML_TYPES and not content_type.startswith("text/"):
        return Response(None, status, headers, media_type)

    if "chunked" in header_values.get("transfer-encoding", ""):
        body = _decode_chunked(body)
    if (body := _decompress(body, header_values.get("content-encoding", ""))) is None:
        return Response("unreadable content encoding", status, headers, media_type)
    text = _decoded(body, content_type)
    content = _parse_html(text) if media_type in _HTML_TYPES else (text,)
    return Response(None, status, headers, media_type, *content)


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header; such a body is returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def _decompress(body: bytes, encoding: str) -> bytes | None:
    if encoding in ("", "identity"):
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Try a gzip or zlib wrapper first, then fall back to raw deflate.
        for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            try:
                decompressed = zlib.decompressobj(window_bits).decompress(
                    body, MAX_DECOMPRESSED_BYTES + 1
                )
            except zlib.error:
                continue
            return decompressed if len(decompressed) <= MAX_DECOMPRESSED_BYTES else None
    return None


def _decoded(body: bytes, content_type: str) -> str:
    """Decode using the charset declared in the header or start of the body, defaulting to UTF-8."""
    if charset_match := _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    ):
        try:
            body = body.decode(charset_match[1].decode(), "replace").encode(
                errors="replace"
            )
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")


def _strip_markup(markup: str) -> str:
    """Strip tags, unescape entities and collapse whitespace."""
    text = _TAG.sub("", markup) if "<" in markup else markup
    try:
        text = html.unescape(text)
    except ValueError:
        pass
    return " ".join(text.split())


def _parse_html(
    page: str,
) -> tuple[str, str | None, Headers, list[tuple[str, str, str | None]]]:
    page = _HIDDEN.sub("", page)
    metas, links = [], []
    for tag, raw_attrs, anchor_text in _LINKING_TAG.findall(page):
        tag = tag.lower()
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag == "meta":
            if (
                name := attrs.get("name")
                or attrs.get("property")
                or attrs.get("http-equiv")
            ):
                metas.append((name, _strip_markup(attrs.get("content", ""))))
        elif url := attrs.get("href") or attrs.get("src"):
            links.append(
                (
                    tag,
                    url.replace("&amp;", "&"),
                    _strip_markup(anchor_text) if tag == "a" else None,
                )
            )
    title = _TITLE.search(page)
    lines = map(_strip_markup, _BLOCK_TAG.split(_TITLE.sub("", page)))
    return (
        "\n".join(filter(None, lines)),
        _strip_markup(title[1]) if title else None,
        metas,
        links,
    )
