"""Detect credentials in text.

An Aho-Corasick automaton searches for all detector keywords in one pass, so the cost of scanning
clean text does not grow with the number of detectors. A detector's regex runs only on a hit,
anchored at that position, and a match must pass any checksum or structural check for that secret.

Some secrets have no keyword and are identified by shape. A second automaton finds them in a
normalized copy of the text, with hex digits mapped to ``0`` and spaces and hyphens to a space.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm import checksums
from tablewright.llm.batches import with_computed_columns


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with a keyword or shape. Keywords must be lowercase.
    The reported span covers the full match. ``min_length`` and ``is_genuine`` validate the first
    capture group if there is one, such as the value of an assignment.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    shapes: tuple[str, ...] = ()
    min_length: int = 1
    is_genuine: Callable[[str], bool] | None = None


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        keywords=("password", "passwd", "secret", "token", "apikey", "api_key"),
        min_length=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", keywords=("akia",), min_length=16),
    Detector("hex", r"[0-9a-f]+", shapes=("0" * 32,), min_length=32),
)
VALIDATED_DETECTORS = (
    Detector(
        "service_token",
        r"\b(?:gh[pousr]|npm)_[A-Za-z0-9]{36}\b",
        keywords=("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        is_genuine=checksums.has_crc32_suffix,
    ),
    Detector(
        "wallet_key",
        rf"\b[xyzt]prv[{checksums.BASE58}]{{107}}\b",
        keywords=("xprv", "yprv", "zprv", "tprv"),
        is_genuine=checksums.has_base58_check,
    ),
    Detector(
        "age_key",
        rf"\bAGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}\b",
        keywords=("age-secret-key-1",),
        is_genuine=checksums.has_bech32_check,
    ),
    Detector(
        "web_token",
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]{16,}",
        keywords=("eyj",),
        is_genuine=checksums.has_signing_header,
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----[\w+/=\s\\]++-----END [A-Z ]{0,23}-----",
        keywords=("-----begin ",),
        is_genuine=checksums.has_key_structure,
    ),
    Detector(
        "card",
        r"(?<!\d[.-])\b(?:[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})\b",
        shapes=("0" * 15, "0000 0000 0000", "0000 000000"),
        is_genuine=checksums.has_luhn_digit,
    ),
)
DETECTORS = BASE_DETECTORS + VALIDATED_DETECTORS

_SHAPE_BY_BYTE = dict.fromkeys(b"0123456789abcdef", ord("0")) | dict.fromkeys(
    b" -", ord(" ")
)
_SHAPE_TRANSLATION_TABLE = bytes(
    _SHAPE_BY_BYTE.get(byte, ord(".")) for byte in range(256)
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class SecretScanner:
    def __init__(self, detectors: Sequence[Detector] = DETECTORS) -> None:
        self._detectors = detectors
        self._patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self._keywords = _build_automaton(detector.keywords for detector in detectors)
        self._shapes = _build_automaton(detector.shapes for detector in detectors)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        # Encode one byte per code point so offsets in the normalized copies match the original.
        ascii_text = text.encode("ascii", "replace")
        hits = [
            *_iter_matches(self._keywords, ascii_text.lower()),
            *_iter_matches(
                self._shapes, ascii_text.translate(_SHAPE_TRANSLATION_TABLE)
            ),
        ]
        matches = []
        last_match_ends = [0] * len(self._detectors)
        for position, detector_index in sorted(hits):
            if position < last_match_ends[detector_index]:
                continue
            if match := self._patterns[detector_index].match(text, position):
                last_match_ends[detector_index] = match.end()
                if _is_secret(
                    self._detectors[detector_index],
                    match[min(match.re.groups, 1)] or "",
                ):
                    matches.append((match.start(), detector_index, match.end()))
        return [
            (self._detectors[detector_index].kind, start, end)
            for start, detector_index, end in sorted(matches)
        ]


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    *,
    keep_text: bool = True,
    text: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in the text.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then detector
    order. Matches of the same kind are leftmost and non-overlapping; different kinds may overlap.
    The span of an assignment runs from its keyword to the end of its value.
    Preserves all rows and requires no shuffle. Null and empty texts produce an empty array.
    """

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        scanner = SecretScanner(detectors)
        return [
            pa.array(
                [scanner.spans(value or "") for value in texts.to_pylist()], _SPANS_TYPE
            )
        ]

    secrets_schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_computed_columns(
        docs, text, scan_batch, secrets_schema, consume=not keep_text
    )


def _is_secret(detector: Detector, value: str) -> bool:
    if len(value) < detector.min_length:
        return False
    return detector.is_genuine is None or detector.is_genuine(value)


def _build_automaton(
    literals_by_detector: Iterable[Sequence[str]],
) -> ahocorasick.Automaton:
    detectors_by_literal = defaultdict(list)
    for detector_index, literals in enumerate(literals_by_detector):
        for literal in literals:
            detectors_by_literal[literal].append(detector_index)
    automaton = ahocorasick.Automaton()
    for literal, detector_indices in detectors_by_literal.items():
        automaton.add_word(literal, (len(literal), detector_indices))
    automaton.make_automaton()
    return automaton


def _iter_matches(
    automaton: ahocorasick.Automaton, text: bytes
) -> Iterator[tuple[int, int]]:
    """Yield ``(start offset, detector index)`` for each detector of each matched literal."""
    for last_index, (length, detector_indices) in (
        automaton.iter(text.decode()) if automaton else ()
    ):
        for detector_index in detector_indices:
            yield last_index + 1 - length, detector_index
