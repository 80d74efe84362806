"""A test-side encoder (and decoder) for the test record, written from the Avro binary encoding rules.

Used only to build payloads in tests: zigzag varints for ints, a varint byte
length followed by UTF-8 bytes for strings.
"""

from __future__ import annotations


def zigzag_varint(n: int) -> bytes:
    u = ((n << 1) ^ (n >> 31)) & 0xFFFFFFFF
    out = bytearray()
    while True:
        b = u & 0x7F
        u >>= 7
        if u:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode(id_: int, random: int, data: str) -> bytes:
    raw = data.encode("utf-8")
    return zigzag_varint(id_) + zigzag_varint(random) + zigzag_varint(len(raw)) + raw


def _read_varint(buf: bytes, pos: int) -> tuple[int, int] | None:
    """Zigzag varint at ``pos``: (value, next position), or None past the end or over five bytes."""
    raw = 0
    for i in range(5):
        if pos + i >= len(buf):
            return None
        b = buf[pos + i]
        raw |= (b & 0x7F) << (7 * i)
        if b < 0x80:
            u = raw & 0xFFFFFFFF
            return (u >> 1) ^ -(u & 1), pos + i + 1
    return None


def decode(payload: bytes | None) -> tuple[int, int, bytes] | None:
    """(id, random, data bytes) of a payload, or None when it does not decode."""
    if payload is None:
        return None
    fields = []
    pos = 0
    for _ in range(3):
        r = _read_varint(payload, pos)
        if r is None:
            return None
        v, pos = r
        fields.append(v)
    n = fields[2]
    if n < 0 or len(payload) - pos < n:
        return None
    return fields[0], fields[1], payload[pos:pos + n]
