"""Per-object helpers that run inside Spark tasks: unzip archives, split JSON arrays
and read headered CSV text. Each works on one uploaded object at a time and streams
its output, so an object never has to be materialized as rows in one piece.
"""

from __future__ import annotations

import codecs
import csv
import io
import json
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

CHUNK = 1 << 20
_BAD_MEMBER = (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError)
_JSON_WS = " \t\n\r"


class BrokenJson(Exception):
    """The text broke off or had a syntax error after ``complete`` elements."""

    def __init__(self, complete: int):
        super().__init__(f"JSON array broken after {complete} elements")
        self.complete = complete


def _no_constant(word: str) -> None:
    """NaN and Infinity are not JSON."""
    raise json.JSONDecodeError("Not a value", word, 0)


def json_array_elements(read, chunk_size: int = CHUNK) -> Iterator[str]:
    """Yield the text of each element of a top-level JSON array read from ``read(n)``.

    Elements are cut from the source text exactly as written. Whitespace-only input
    yields nothing; valid JSON that is not an array yields nothing. Raises
    ``BrokenJson`` when the text breaks off or has a syntax error; elements
    completed before that point have already been yielded.
    """
    decoder = json.JSONDecoder(parse_constant=_no_constant)
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    state = {"buf": "", "pos": 0, "eof": False}

    def more() -> bool:
        if state["eof"]:
            return False
        rest = state["buf"][state["pos"]:]
        data = read(max(chunk_size, len(rest)))  # doubles for a long element, so it is copied few times
        if data:
            state["buf"] = rest + utf8.decode(data)
        else:
            state["buf"] = rest + utf8.decode(b"", final=True)
            state["eof"] = True
        state["pos"] = 0
        return True

    def skip_ws() -> bool:
        while True:
            buf, pos = state["buf"], state["pos"]
            while pos < len(buf) and buf[pos] in _JSON_WS:
                pos += 1
            state["pos"] = pos
            if pos < len(buf):
                return True
            if not more():
                return False

    if not skip_ws():
        return
    if state["buf"][state["pos"]] != "[":
        while more():
            pass
        try:
            json.loads(state["buf"][state["pos"]:], parse_constant=_no_constant)
        except ValueError:
            raise BrokenJson(0) from None
        return
    state["pos"] += 1
    count = 0
    if not skip_ws():
        raise BrokenJson(0)
    if state["buf"][state["pos"]] == "]":
        return
    while True:
        while True:
            try:
                _, end = decoder.raw_decode(state["buf"], state["pos"])
            except ValueError as error:
                # Text that breaks off fails at its end or in an open string; anything else is a
                # syntax error, which more text does not mend.
                cut = error.msg.startswith(("Unterminated", "Invalid \\")) or error.pos >= len(state["buf"]) - 12
                if cut and more():
                    continue
                raise BrokenJson(count) from None
            if end == len(state["buf"]) and not state["eof"]:
                # A number at the end of the buffer may continue in the next chunk.
                if more():
                    continue
            break
        yield state["buf"][state["pos"]:end]
        count += 1
        state["pos"] = end
        if not skip_ws():
            raise BrokenJson(count)
        sep = state["buf"][state["pos"]]
        if sep == "]":
            return
        if sep != ",":
            raise BrokenJson(count)
        state["pos"] += 1
        if not skip_ws():
            raise BrokenJson(count)


def zip_members(content: bytes) -> list[zipfile.ZipInfo]:
    """Non-directory entries of an archive, in archive order. Raises zipfile.BadZipFile."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    return [info for info in archive.infolist() if not info.filename.endswith("/")]


class ZipPart(NamedTuple):
    """One member of an archive as it is stored, or the error that keeps it from being read."""

    member: str | None
    place: int
    data: bytes | None = None
    method: int = 0
    crc: int = 0
    size: int = 0
    error: str | None = None


def zip_parts(content: bytes) -> Iterator[ZipPart]:
    """The members of an archive, cut out through its directory without unpacking them.

    A corrupt archive gives one part with the error 'bad_archive'.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        infos = [info for info in archive.infolist() if not info.filename.endswith("/")]
    except (zipfile.BadZipFile, OSError, ValueError):
        yield ZipPart(None, 0, error="bad_archive")
        return
    for place, info in enumerate(infos):
        try:
            archive.open(info).close()  # checks the member's own header, method and encryption
        except _BAD_MEMBER:
            yield ZipPart(info.filename, place, error="bad_member")
            continue
        name_size, extra_size = struct.unpack_from("<HH", content, info.header_offset + 26)
        start = info.header_offset + 30 + name_size + extra_size
        yield ZipPart(info.filename, place, content[start:start + info.compress_size], info.compress_type, info.CRC, info.file_size)


def part_records(part: ZipPart) -> Iterator[tuple[str | None, int | None, str | None, str | None]]:
    """(member, record_index, record, error) for every element of a member's JSON array.

    A member that breaks off gives its complete elements and then one 'bad_json' row at the
    breaking position; one that cannot be unpacked further gives a 'bad_member' row there.
    """
    if part.error:
        yield part.member, 0 if part.member is not None else None, None, part.error
        return
    info = zipfile.ZipInfo()
    info.compress_type, info.CRC, info.compress_size, info.file_size = part.method, part.crc, len(part.data), part.size
    index = 0
    try:
        with zipfile.ZipExtFile(io.BytesIO(part.data), "r", info) as member:
            for text in json_array_elements(member.read):
                yield part.member, index, text, None
                index += 1
    except BrokenJson as broken:
        yield part.member, broken.complete, None, "bad_json"
    except _BAD_MEMBER:
        yield part.member, index, None, "bad_member"


def zip_records(content: bytes) -> Iterator[tuple[str | None, int | None, str | None, str | None]]:
    """``part_records`` of all members of an archive."""
    for part in zip_parts(content):
        yield from part_records(part)


def csv_records(content: bytes, columns: list[str]) -> Iterator[tuple[int, list[str | None]]]:
    """(record_index, values of ``columns``) for every data record of a headered CSV.

    The text is split into lines first, so line breaks inside quoted fields are
    removed; the first line names the columns (exact names; a byte-order mark stays
    part of the first name); blank lines are skipped; empty fields and absent columns
    are None; short and long rows are kept.
    """
    text = content.decode("utf-8", errors="replace")
    csv.field_size_limit(sys.maxsize)  # an unclosed quote makes one field of the rest of the file
    reader = csv.reader(text.splitlines())
    header = next(reader, None)
    if header is None:
        return
    positions: dict[str, int] = {}
    for i, name in enumerate(header):
        positions[name] = i
    wanted = [positions.get(c) for c in columns]
    index = 0
    for row in reader:
        if not row:
            continue
        values = []
        for pos in wanted:
            value = row[pos] if pos is not None and pos < len(row) else None
            values.append(value if value != "" else None)
        yield index, values
        index += 1
