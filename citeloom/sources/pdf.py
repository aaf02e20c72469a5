"""Extract text strings and their page coordinates from simple PDFs.

Supports only what the e-print server's simple files use: uncompressed objects, unfiltered or Flate content
streams, and horizontal text in `WinAnsiEncoding`. Other files require a full PDF parser.
"""

import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

_OBJECT_HEADER = re.compile(
    rb"(?s)(?<!\d)(\d+)\s+\d+\s+obj\b(.*?)(?:\b(stream)\r?\n|endobj)"
)
_STREAM_END = re.compile(rb"\s{0,2}endstream\s*endobj")
_TOKEN = re.compile(rb"%[^\r\n]*|[(\[\]]|<[0-9A-Fa-f\s]*>|/?[^\s()<>\[\]/%]+")
_STRING_PART = re.compile(rb"(?s)\\([0-7]{1,3})|\\(\r\n|.)|[()]|[^\\()]+")
_NUMBER = re.compile(rb"[+-]?(?:\d+\.?\d*|\.\d+)")

# Backslash escape sequences in PDF literal strings.
_ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}

Matrix = tuple[float, ...]
_IDENTITY_MATRIX = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)


def extract_positioned_strings(content: bytes) -> list[list[dict]] | None:
    """Return the `x`, `y` and `text` of each page's strings in drawing order, or None if there are no pages."""
    root_ids = re.findall(rb"/Root\s+(\d+)", content)
    if not (content.startswith(b"%PDF-") and b"%%EOF" in content and root_ids):
        return None
    objects = dict(_iter_objects(content))
    pages, pending, visited = [], root_ids[-1:], set()
    while pending:
        if (object_id := pending.pop()) in objects and object_id not in visited:
            visited.add(object_id)
            header = objects[object_id][0]
            pending += reversed(
                _resolve_references(objects, header, b"Kids")
                or _resolve_references(objects, header, b"Pages")
            )
            if re.search(rb"/Type\s*/Page\b", header):
                streams = (
                    _decode_stream(*objects[stream_id])
                    for stream_id in _resolve_references(objects, header, b"Contents")
                )
                pages.append(list(_iter_strings(b"\n".join(streams))))
    return pages or None


def _iter_objects(content: bytes) -> Iterator[tuple[bytes, tuple[bytes, bytes]]]:
    """Yield `(object_id, (header, stream))` for each PDF object."""
    pos = 0
    while match := _OBJECT_HEADER.search(content, pos):
        object_id, header, has_stream = match.groups()
        pos = (
            _find_stream_end(content, header, match.end())
            if has_stream
            else match.end()
        )
        yield object_id, (header, content[match.end() : pos])


def _find_stream_end(content: bytes, header: bytes, start: int) -> int:
    """Return a stream's end offset. Streams may contain any bytes, so prefer a valid `/Length` over `endstream`."""
    if length_match := re.search(rb"/Length\s+(\d{1,15})(\s+\d+\s+R)?", header):
        if length_match[2]:
            length_match = re.search(
                rb"(?<!\d)%b\s+\d+\s+obj\s+(\d{1,15})" % length_match[1], content
            )
        if length_match and _STREAM_END.match(content, start + int(length_match[1])):
            return start + int(length_match[1])
    end_match = _STREAM_END.search(content, start)
    return content.index(b"endstream", end_match.start()) if end_match else start


def _resolve_references(
    objects: dict[bytes, tuple[bytes, bytes]], header: bytes, key: bytes
) -> list[bytes]:
    """Return the IDs of existing objects that a key references directly, in an array, or in an indirect array."""

    def find_references(text: bytes) -> list[bytes]:
        return [
            object_id
            for object_id in re.findall(rb"(\d+)\s+\d+\s+R", text)
            if object_id in objects
        ]

    value_match = re.search(rb"/%b\s*(\[[^]]*|\d+\s+\d+\s+R)" % key, header)
    object_ids = find_references(value_match[1]) if value_match else []
    is_array = len(object_ids) == 1 and objects[object_ids[0]][0].lstrip().startswith(
        b"["
    )
    return find_references(objects[object_ids[0]][0]) if is_array else object_ids


def _decode_stream(header: bytes, stream: bytes) -> bytes:
    with suppress(zlib.error):
        return (
            zlib.decompressobj().decompress(stream)
            if b"/FlateDecode" in header
            else stream
        )
    return b""


def _iter_strings(stream: bytes) -> Iterator[dict]:
    line_matrix = _IDENTITY_MATRIX
    ctm = _IDENTITY_MATRIX
    state_stack = []
    leading = 0.0
    for operator, operands, text in _iter_operations(stream):
        match operator, operands:
            case b"BT", _:
                line_matrix = _IDENTITY_MATRIX
            case b"Tm", [_, _, _, _, _, _]:
                line_matrix = tuple(operands)
            case b"Td" | b"TD", [tx, ty]:
                line_matrix = _multiply_matrices((1, 0, 0, 1, tx, ty), line_matrix)
                leading = -ty if operator == b"TD" else leading
            case b"T*" | b"'" | b'"', _:
                line_matrix = _multiply_matrices((1, 0, 0, 1, 0, -leading), line_matrix)
            case b"TL", [new_leading]:
                leading = new_leading
            case b"cm", [_, _, _, _, _, _]:
                ctm = _multiply_matrices(tuple(operands), ctm)
            case b"q", _:
                state_stack.append((ctm, leading))
            case b"Q", _ if state_stack:
                ctm, leading = state_stack.pop()
        if operator in (b"Tj", b"TJ", b"'", b'"'):
            *_, x, y = _multiply_matrices(line_matrix, ctm)
            yield {"x": x, "y": y, "text": text.decode("cp1252", "replace")}


def _multiply_matrices(left: Matrix, right: Matrix) -> Matrix:
    (a, b, c, d, e, f), (g, h, i, j, k, m) = left, right
    return (
        a * g + b * i,
        a * h + b * j,
        c * g + d * i,
        c * h + d * j,
        e * g + f * i + k,
        e * h + f * j + m,
    )


def _iter_operations(stream: bytes) -> Iterator[tuple[bytes, list[float], bytes]]:
    """Yield each operator with its numeric operands and its concatenated string operands."""
    operands, text, pos = [], b"", 0
    while match := _TOKEN.search(stream, pos):
        token, pos = match[0], match.end()
        if token == b"(":
            literal, pos = _parse_literal_string(stream, pos)
            text += literal
        elif token.startswith(b"<"):
            hex_digits = b"".join(token[1:-1].split()).decode()
            text += bytes.fromhex(hex_digits + "0" * (len(hex_digits) % 2))
        elif _NUMBER.fullmatch(token):
            operands.append(float(token))
        elif token[0] not in b"%/[]":
            yield token, operands, text
            operands, text = [], b""


def _parse_literal_string(stream: bytes, start: int) -> tuple[bytes, int]:
    """Parse the literal string whose opening parenthesis precedes `start`, returning it and its end offset."""
    text, depth = b"", 1
    for part in _STRING_PART.finditer(stream, start):
        depth += {b"(": 1, b")": -1}.get(part[0], 0)
        if not depth:
            return text, part.end()
        text += (
            bytes([int(part[1], 8) % 256])
            if part[1]
            else _ESCAPES.get(part[2], part[2] or part[0])
        )
    return text, len(stream)
