"""Tests for secret detection. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import json
import random
import textwrap

import pytest

from tableferry.llm.key_formats import detect_private_key_format

rng = random.Random(2)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(4).lstrip(b"\0")
    length_field = (
        bytes([len(content)])
        if len(content) < 0x80
        else bytes([0x80 | len(length_bytes)]) + length_bytes
    )
    return bytes([tag]) + length_field + content


def integers(count: int) -> list[bytes]:
    return [encode_der(2, b"\1" + rng.randbytes(64)) for _ in range(count)]


def fields(*contents: bytes) -> bytes:
    return b"".join(len(content).to_bytes(4) + content for content in contents)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_wrapped_base64(data: bytes) -> str:
    return "\n".join(textwrap.wrap(encode_base64(data), 64))


def encode_pem(data: bytes) -> str:
    return f"-----BEGIN PRIVATE KEY-----\n{encode_wrapped_base64(data)}\n-----END PRIVATE KEY-----"


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        rng.randbytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))
)
OPENSSH_KEY_HEADER = (
    b"openssh-key-v1\0" + fields(b"none", b"none", b"") + (1).to_bytes(4)
)
PRIVATE_KEYS = {
    "rsa_key": encode_der(0x30, encode_der(2, b"\0"), *integers(8)),
    "dsa_key": encode_der(0x30, encode_der(2, b"\0"), *integers(5)),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, rng.randbytes(32)),
        encode_der(0xA0, encode_der(6, bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, rng.randbytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30, PBES2_ALGORITHM_ID, encode_der(4, rng.randbytes(200))
    ),
    "openssh_key": OPENSSH_KEY_HEADER + fields(rng.randbytes(51), rng.randbytes(144)),
}
RSA_KEY = PRIVATE_KEYS["rsa_key"]


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_truncated_keys_are_not_detected(kind):
    assert not any(
        detect_private_key_format(PRIVATE_KEYS[kind][:size])
        for size in range(len(PRIVATE_KEYS[kind]))
    )
