"""Reading members of ZIP packages by byte range, without extracting them."""

from __future__ import annotations

import struct
from dataclasses import dataclass

END, END64, END64_AT, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
#: The end record with the longest comment it can have, and the ZIP64 locator before it.
TAIL_BYTES = 22 + 65535 + 20


@dataclass(frozen=True)
class Member:
    name: str
    header_at: int
    size: int
    stored: bool


def _directory(file, size: int) -> tuple[int, int]:
    """Offset and length of the central directory, from the ZIP64 record where there is one."""
    start = max(0, size - TAIL_BYTES)
    file.seek(start)
    tail = file.read(size - start)
    at = tail.rfind(END)
    while at >= 0 and at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail):
        at = tail.rfind(END, 0, at)
    if at < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    length, offset = struct.unpack_from("<II", tail, at + 12)
    if at >= 20 and tail[at - 20:at - 16] == END64_AT:
        file.seek(struct.unpack_from("<Q", tail, at - 12)[0])
        record = file.read(56)
        if record[:4] != END64:
            raise ValueError("damaged ZIP package: no ZIP64 end record where the locator points")
        length, offset = struct.unpack_from("<QQ", record, 40)
    return offset, length


def members(file, size: int) -> dict[str, Member]:
    """The members of a package by name, from its central directory alone."""
    offset, length = _directory(file, size)
    file.seek(offset)
    data, at, found = file.read(length), 0, {}
    while at < len(data):
        if data[at:at + 4] != ENTRY:
            raise ValueError("damaged ZIP package: broken central directory")
        method, = struct.unpack_from("<H", data, at + 10)
        packed, unpacked = struct.unpack_from("<II", data, at + 20)
        name_len, extra_len, comment_len = struct.unpack_from("<HHH", data, at + 28)
        header_at, = struct.unpack_from("<I", data, at + 42)
        name = data[at + 46:at + 46 + name_len].decode()
        extra, k = data[at + 46 + name_len:at + 46 + name_len + extra_len], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # holds only the fields that overflowed, in this order
                wide = list(struct.unpack_from(f"<{min(n // 8, 3)}Q", extra, k + 4))
                if unpacked == 0xFFFFFFFF:
                    wide.pop(0)
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header_at = wide.pop(0) if header_at == 0xFFFFFFFF else header_at
            k += 4 + n
        found[name] = Member(name, header_at, packed, method == 0)
        at += 46 + name_len + extra_len + comment_len
    return found


def data_start(file, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed in the package and can't be read by range")
    file.seek(member.header_at)
    header = file.read(30)
    if header[:4] != LOCAL:
        raise ValueError(f"damaged ZIP package: no header of {member.name}")
    return member.header_at + 30 + sum(struct.unpack_from("<HH", header, 26))
