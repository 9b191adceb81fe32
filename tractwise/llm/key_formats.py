"""Detect private keys and signed tokens by validating the structure of their decoded bytes.

Each detector returns the format name, or None. Certificates, public keys, hashes and random bytes
return None, because all nested lengths must be consistent and the fields must match a key format.
"""

import base64
import json
import re

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20

# Encoded OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_CIPHERS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_MIN_KEY_BYTES = 16

# Valid signature sizes per JSON Web Signature algorithm. RSA sizes depend on the key size.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
} | {
    f"{family}{bits}": range(128, 2049)
    for family in ("RS", "PS")
    for bits in (256, 384, 512)
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Detect a PKCS #1, PKCS #8 (plain or encrypted), SEC 1, DSA or OpenSSH private key."""
    try:
        return (
            _detect_openssh_format(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_format(data)
        )
    except ValueError:
        return None


def detect_signed_token_format(token: str) -> str | None:
    """Detect a compact JSON Web Signature whose signature length matches its declared algorithm."""
    header, payload, signature = token.split(".")
    try:
        header_fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return None
    algorithm = header_fields.get("alg") if isinstance(header_fields, dict) else None
    if not isinstance(algorithm, str) or (payload and not decode_base64(payload)):
        return None
    has_valid_length = len(decode_base64(signature)) in _SIGNATURE_BYTES.get(
        algorithm, ()
    )
    return f"jws_{algorithm.lower()}" if has_valid_length else None


def detect_basic_auth_format(data: bytes) -> str | None:
    """Detect a printable ``user:password`` pair, as used in HTTP Basic authentication."""
    return "user_password" if re.fullmatch(rb"[!-9;-~]+:[ -~]+", data) else None


def _detect_der_format(data: bytes) -> str | None:
    [(tag, body)] = _parse_der_items(data)
    items = _parse_der_items(body) if tag == _SEQUENCE else []
    tags = [tag for tag, _ in items]
    values = [value for _, value in items]
    if tags == [_SEQUENCE, _OCTETS]:
        is_encrypted = _parse_algorithm_oid(values[0]).startswith(_PASSWORD_CIPHERS)
        return (
            "pkcs8_encrypted"
            if is_encrypted and len(values[1]) >= _MIN_KEY_BYTES
            else None
        )
    if tags[:1] != [_INTEGER] or values[0] not in (b"\0", b"\1"):
        return None
    if tags[1:3] == [_SEQUENCE, _OCTETS]:
        [(_, key)] = _parse_der_items(values[2])
        return (
            "pkcs8"
            if _parse_algorithm_oid(values[1]) and len(key) >= _MIN_KEY_BYTES
            else None
        )
    if (
        tags[1:2] == [_OCTETS]
        and values[0] == b"\1"
        and len(values[1]) >= _MIN_KEY_BYTES
    ):
        optional_fields_valid = all(
            tag & _CONSTRUCTED and len(_parse_der_items(value)) == 1
            for tag, value in items[2:]
        )
        return "sec1" if optional_fields_valid else None
    integers = [int.from_bytes(value) for tag, value in items[1:] if tag == _INTEGER]
    if len(integers) == 8:
        modulus, _, _, p, q = integers[:5]
        return "pkcs1" if min(p, q) > 1 and p * q == modulus else None
    if len(integers) == 5:
        p, q = integers[:2]
        return "dsa" if p > q > 1 and p % q == 1 else None
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    (tag, object_id), *_ = _parse_der_items(identifier)
    return object_id if tag == _OBJECT_ID else b""


def _parse_der_items(data: bytes) -> list[tuple[int, bytes]]:
    """Parse consecutive DER values into (tag, content) pairs. They must fill ``data`` exactly."""
    items, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset = offset + n_length_bytes
            if length < 0x80:
                raise ValueError("length not in its shortest form")
        if offset + length > len(data):
            raise ValueError("value longer than its container")
        items.append((tag, data[offset : offset + length]))
        offset += length
    return items


def _detect_openssh_format(data: bytes) -> str | None:
    (cipher, _, _), offset = _read_ssh_strings(data, len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[offset : offset + 4])
    (*_, private_section), end = _read_ssh_strings(data, offset + 4, n_keys + 1)
    # An unencrypted private section starts with two identical check integers.
    check_ints_valid = cipher != b"none" or private_section[:4] == private_section[4:8]
    is_valid = (
        n_keys
        and end == len(data)
        and len(private_section) >= _MIN_KEY_BYTES
        and check_ints_valid
    )
    return "openssh" if is_valid else None


def _read_ssh_strings(data: bytes, offset: int, count: int) -> tuple[list[bytes], int]:
    strings = []
    for _ in range(count):
        end = offset + 4 + int.from_bytes(data[offset : offset + 4])
        if end > len(data):
            raise ValueError("string longer than its container")
        strings.append(data[offset + 4 : end])
        offset = end
    return strings, offset
