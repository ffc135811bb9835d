"""Checksum and structure validators that distinguish real secrets from false positives."""

import base64
import hashlib
import json
import re
import string
import zlib
from functools import reduce

# The alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# The generator of the Bech32 checksum (BIP 173).
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check that the secret after ``prefix_`` is followed by its CRC-32 as six base-62 digits."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def has_luhn_digit(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_base58_check(key: str) -> bool:
    """Check that the last four bytes match the first four of the payload's double SHA-256."""
    value = _decode_base_n(key, BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def has_bech32_check(key: str) -> bool:
    prefix, _, data = key.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    values = [
        *(c >> 5 for c in prefix_bytes),
        0,
        *(c & 31 for c in prefix_bytes),
        *map(BECH32.index, data),
    ]
    remainder = 1
    for value in values:
        carry = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (carry >> bit & 1)
    return remainder == 1


def has_signing_header(token: str) -> bool:
    """Check that the JWT header decodes to JSON containing ``alg``."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


def has_key_structure(block: str) -> bool:
    """Check that a PEM block holds an OpenSSH key or one DER sequence of the declared length."""
    try:
        raw = base64.b64decode(re.sub(r"\\[nr]", "", block.split("-----")[2]))
    except ValueError:
        return False
    if len(raw) < 4 or raw[0] != 0x30:
        return raw.startswith(b"openssh-key-v1\0")
    length_bytes = raw[1] - 0x80 if raw[1] > 0x80 else 0
    declared_length = (
        int.from_bytes(raw[2 : 2 + length_bytes]) if length_bytes else raw[1]
    )
    return declared_length == len(raw) - 2 - length_bytes


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
