"""Distinguish private keys and signed tokens from other encoded data by parsing them.

Public keys and certificates are not secrets, so they are not detected.
"""

from __future__ import annotations

import base64
import json
import re

# Hex-encoded tags of the elements in the outer DER sequence, for each private key format:
# 02 is INTEGER, 04 is OCTET STRING, 30 is SEQUENCE, and a0, a1 and 81 are optional fields.
_DER_TAG_PATTERNS = {
    "rsa_key": re.compile("(02){9}(30)?"),
    "dsa_key": re.compile("(02){6}"),
    "ec_key": re.compile("0204(a0|a1|a0a1)"),
    "pkcs8_key": re.compile("023004(a0)?(81|a1)?"),
}
_DER_VERSIONS = (b"\x00", b"\x01")
_SEQUENCE = 0x30
_OCTETS = 0x04
_OBJECT_ID = 0x06
_CONSTRUCTED = 0x20
# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid JWT signature sizes in bytes, by algorithm.
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": range(64, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    unpadded = encoded.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(unpadded + "=" * (-len(unpadded) % 4), validate=True)
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the key format if all of ``data`` parses as a private key, otherwise None."""
    try:
        return (
            _detect_openssh_format(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_format(data)
        )
    except (ValueError, IndexError):
        return None


def is_signed_jwt(token: str) -> bool:
    """Check that ``header.payload.signature`` has a valid signature size for its declared algorithm."""
    header, _, signature = map(from_base64, token.split("."))
    try:
        return len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _detect_der_format(data: bytes) -> str | None:
    if data[0] != _SEQUENCE:
        return None
    [(_, content)] = _parse_der_elements(memoryview(data))
    elements = _parse_der_elements(content)
    stack = list(elements)
    while stack:
        tag, content = stack.pop()
        if tag & _CONSTRUCTED:
            stack += _parse_der_elements(content)

    tags = bytes(tag for tag, _ in elements)
    first_value = elements[0][1]
    if tags == bytes([_SEQUENCE, _OCTETS]):
        tag, scheme_oid = _parse_der_elements(first_value)[0]
        is_encrypted_key = tag == _OBJECT_ID and bytes(scheme_oid).startswith(
            _PBE_OID_PREFIXES
        )
        return "encrypted_key" if is_encrypted_key else None
    formats = (
        key_format
        for key_format, pattern in _DER_TAG_PATTERNS.items()
        if pattern.fullmatch(tags.hex())
    )
    return next(formats, None) if first_value in _DER_VERSIONS else None


def _parse_der_elements(data: memoryview) -> list[tuple[int, memoryview]]:
    """Parse consecutive DER elements into ``(tag, content)`` pairs, consuming all of ``data``."""
    elements = []
    while data:
        tag, size, data = data[0], data[1], data[2:]
        if size & 0x80:
            length_bytes, data = _split_at(data, size & 0x7F)
            size = int.from_bytes(length_bytes)
            if size < 0x80 or not length_bytes[0]:
                raise ValueError("a length is not in its shortest form")
        content, data = _split_at(data, size)
        elements.append((tag, content))
    return elements


def _detect_openssh_format(data: bytes) -> str | None:
    """Check the OpenSSH layout: three encryption fields, key count, public keys, private section."""
    key_count, rest = _split_at(
        _skip_fields(memoryview(data)[len(_OPENSSH_MAGIC) :], 3), 4
    )
    rest = _skip_fields(rest, int.from_bytes(key_count) + 1)
    # AEAD ciphers append a 16-byte authentication tag.
    return "openssh_key" if any(key_count) and len(rest) in (0, 16) else None


def _skip_fields(data: memoryview, count: int) -> memoryview:
    for _ in range(count):
        size, data = _split_at(data, 4)
        _, data = _split_at(data, int.from_bytes(size))
    return data


def _split_at(data: memoryview, size: int) -> tuple[memoryview, memoryview]:
    if size > len(data):
        raise ValueError("a length runs past the end of its data")
    return data[:size], data[size:]
