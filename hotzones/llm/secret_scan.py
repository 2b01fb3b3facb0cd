"""Credential detection and masking.

Three regexes match well-known formats. In addition, a long string that follows a keyword such as
`bearer` or `key` is reported if it is novel: Zstandard, given a dictionary of common identifiers
and the surrounding text, needs about as many bytes for it as for a comparable random string.
A multi-part secret, such as a PEM block or a JSON Web Token, is reported as a single finding.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    lit,
    regexp_extract_all,
)

from hotzones.llm.batches import temp_column_name, with_computed_columns
from hotzones.llm.words import as_list

# Kinds of findings. The first three are pattern-based.
KINDS = ("assign", "access", "hex", "novel")

# As a fraction of the compressed size of a random string with the same alphabet and length.
MIN_NOVELTY = 0.8

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_RUN = re.compile(r"[0-9a-f]{16,}")

_SENSITIVE = re.compile(
    r"pass|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie|private",
    re.ASCII | re.IGNORECASE,
)
# A candidate cannot start at the `n` or `r` of an escaped line break.
_CANDIDATE = re.compile(r"(?!(?<=\\)[nr])[A-Za-z0-9+/_-]{16,}={0,2}")
_PREFILTER_PATTERN = f"(?i:{_SENSITIVE.pattern})|AKIA|{_HEX_RUN.pattern}"

# The first line of an ASCII-armored block is matched together with its headers.
_REST_OF_LINE = re.compile(r".*(?:(?:(?<=-----)|(?<=-----\r))(?:\n[ \t]*[\w-]+: .*)+)?")
# Separators between adjacent candidates: whitespace, punctuation, list numbers, short dotted parts.
_GAP = re.compile(
    r"""(?:(?<=\.)[\w+/-]{1,15}\.|\d{1,9}[.)]|\\[nr]|[\s.,;|"'`()[\]{}*#>+\\-])*+"""
)
_DOTS = re.compile(r"\.(?:[A-Za-z0-9+/_-]{0,15}\.)*+")
# A line wrap, including one inside a string literal or comment, and a block's short last line.
_LINE_WRAP = re.compile(r"""[ \t"'+]*+(?:\\?[\r\n]|\\[nr])(?:[\s"'+#>]|\\[nr])*+""")
_LAST_LINE = re.compile(
    rf"(?:{_LINE_WRAP.pattern}| +)(?:[A-Za-z0-9+/]{{1,15}}+={{0,2}}+|=[A-Za-z0-9+/]{{4}}|==?)"
)
_LINE_END = re.compile(r"""[ \t]*(?:[\r\n"']|\\[nr\r\n]|-----END|$)""")
_ARMOR_END = re.compile(r"""(?:[\s"'+#>]|\\[nr]?|=[A-Za-z0-9+/]{4})*+-----END""")
_MIN_WRAPPED_LENGTH = 60

# In characters: how far a keyword applies even across lines, and the context size on each side.
_MAX_KEYWORD_DISTANCE = 48
_CONTEXT_SIZE = 512
_COMPRESSION_LEVEL = 12
_BLOCK_HEADER_SIZE = 3

_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_ALPHABET_BY_CHAR = {char: alphabet for alphabet in _ALPHABETS for char in alphabet}
_GROUP = re.compile(r"[A-Za-z0-9]+")
_HEX_GROUP = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_WORD = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])")
_UNPRONOUNCEABLE = re.compile(
    r"^[^aeiouy]+$|(?>sch|[cgpst]h|ck|ng|pf|[^aeiouy]){5}", re.IGNORECASE
)
_MIN_WORD_SHARE = 0.7
_NUM_RANDOM_BASELINES = 4

_COMPOUND_NAME = r"\b(?:[A-Za-z][a-z]{1,15}+(?:[_A-Z][a-z]{2,15}+){1,6}|[A-Z]{2,16}+(?:_[A-Z]{2,16}+){1,6})\b"

# Words commonly used in identifiers in source code and configuration files.
_NAME_PARTS = """
    access account address admin algorithm application authentication authorization bearer bucket
    buffer builder cache callback certificate change client config configuration connection context
    controller cookie create credentials current database default delete description development
    directory encoded encryption endpoint environment error example exception expiration factory
    field file format generate handler header here identifier index information input instance
    interface internal invalid length local manager message method name number object options output
    parameter password path placeholder private production property provider public refresh replace
    request required resource response result secret security server service session settings
    signature storage store string system test timeout token type update user validate value
    variable version your
""".split()

_Span = tuple[int, int]


class Finding(NamedTuple):
    """A secret's kind and span, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def collect_common_identifiers(docs: DataFrame, limit: int = 2000) -> list[str]:
    """Return the top `limit` compound identifiers, such as `maxRetryCount`, by document frequency.

    To keep secrets out of the list, each must have no digits and occur in at least two documents.
    """
    identifiers = regexp_extract_all(col("text").cast("string"), lit(_COMPOUND_NAME), 0)
    counts = (
        docs.select(explode(array_distinct(identifiers)).alias("name"))
        .groupBy("name")
        .count()
    )
    most_common = counts.filter("count > 1").orderBy(desc("count"), "name").limit(limit)
    return [row.name for row in most_common.collect()]


def find_secrets(
    docs: DataFrame, identifiers: Sequence[str] = (), min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Add `secrets`, an array of `(kind, start, end)` sorted by start and then by `KINDS` order.

    `identifiers`, such as those from `collect_common_identifiers`, extend the built-in dictionary.
    `min_novelty` is a fraction of a random string's compressed size. An assignment's span includes
    its keyword. Spans of different patterns may overlap, but a novel string inside one of them is
    not reported. Each row is scanned independently and in full; null or empty text has no findings.
    """
    dictionary = _build_compression_dictionary(identifiers)

    def scan_batch(texts: pa.Array) -> list:
        return [SecretScanner(dictionary, min_novelty).scan_all(texts)]

    return with_computed_columns(
        docs, scan_batch, "secrets array<struct<kind: string, start: long, end: long>>"
    )


def mask_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each span of `text` that `find_secrets` reports with `mask`, merging overlaps.

    No rows are dropped, and null text stays null.
    """
    dictionary = _build_compression_dictionary(identifiers)

    def mask_batch(texts: pa.Array) -> list:
        findings = SecretScanner(dictionary, min_novelty).scan_all(texts)
        pairs = zip(texts, findings, strict=True)
        return [
            [
                _mask_findings(text.as_py(), spans, mask) if spans else None
                for text, spans in pairs
            ]
        ]

    masked_col = temp_column_name()
    masked_docs = with_computed_columns(docs, mask_batch, f"{masked_col} string")
    return masked_docs.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


class SecretScanner:
    """Pattern- and compression-based secret scanner, for use within a single task."""

    def __init__(self, dictionary: bytes, min_novelty: float):
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_content_size=False
        )
        self._min_novelty = min_novelty

    def scan_all(self, texts: pa.Array) -> list[list[Finding]]:
        """Scan a batch, using a single Arrow prefilter pass to skip texts that cannot match."""
        findings = [[] for _ in range(len(texts))]
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        )
        for row, text in zip(
            candidate_rows, as_list(texts.take(candidate_rows)), strict=True
        ):
            pattern_findings = list(_scan_patterns(text))
            findings[row] = [
                *pattern_findings,
                *self._novel_findings(text, pattern_findings),
            ]
            findings[row].sort(
                key=lambda finding: (finding.start, KINDS.index(finding.kind))
            )
        return findings

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return a span's compressed size given its context, relative to a random string's."""
        candidate = text[start:end]
        if not (entropy := _estimate_entropy_bytes(candidate)):
            return 0.0
        raw_context = f"{text[end : end + _CONTEXT_SIZE]}\n{text[max(start - _CONTEXT_SIZE, 0) : start]}"
        # Strip copies of the candidate and nearby keys, which would make it look compressible.
        context = _CANDIDATE.sub(
            lambda match: match[0] if _looks_like_identifier(match[0]) else "",
            raw_context.replace(candidate, ""),
        ).encode()
        if not _looks_like_identifier(candidate):
            return self._block_size(context, candidate.encode()) / entropy
        # Words benefit from the context's Huffman table, so compress both in the same block. They
        # still cost more than their entropy, so compress the random baselines the same way.
        context_size, combined_size, *baseline_sizes = (
            len(self._compressor.compress(context + suffix.encode()))
            for suffix in ("", candidate, *_generate_random_baselines(candidate))
        )
        return (combined_size - context_size) / max(
            entropy, fmean(baseline_sizes) - context_size
        )

    def _block_size(self, context: bytes, candidate: bytes) -> int:
        """Return the candidate's compressed size in its own block, so it cannot shrink the context."""
        frame = self._compressor.compressobj(size=len(context) + len(candidate))
        frame.compress(context)
        frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        return len(frame.compress(candidate) + frame.flush()) - _BLOCK_HEADER_SIZE

    def _novel_findings(
        self, text: str, pattern_findings: Sequence[Finding]
    ) -> Iterator[Finding]:
        reported = np.zeros(len(text), bool)
        for finding in pattern_findings:
            reported[finding.start : finding.end] = True
        for parts in _group_adjacent_spans(text, _find_sensitive_spans(text)):
            all_parts = [*parts, *_find_trailing_spans(text, parts)]
            if all(reported[start:end].all() for start, end in all_parts):
                continue
            if any(self.novelty(text, *part) >= self._min_novelty for part in parts):
                yield Finding("novel", all_parts[0][0], all_parts[-1][1])


def _find_sensitive_spans(text: str) -> Iterator[_Span]:
    """Yield candidates shortly after a keyword or later on its line, plus any adjacent ones."""
    keywords = _SENSITIVE.finditer(text)
    keyword = next(keywords, None)
    line_end = -1
    max_start = -1
    for match in _CANDIDATE.finditer(text):
        while keyword and keyword.end() <= match.start():
            if keyword.end() > line_end:
                line_end = _REST_OF_LINE.match(text, keyword.end()).end()
                max_start = max(max_start, _GAP.match(text, line_end).end())
            max_start = max(max_start, keyword.start() + _MAX_KEYWORD_DISTANCE)
            keyword = next(keywords, None)
        if match.start() <= max_start:
            yield match.span()
            # Dashed separators in a gap also match as candidates. Avoid rescanning it for each one.
            if match[0].strip("+-"):
                max_start = max(max_start, _GAP.match(text, match.end()).end())


def _group_adjacent_spans(text: str, spans: Iterable[_Span]) -> Iterator[list[_Span]]:
    """Group the spans that belong to the same dot-separated or line-wrapped string."""
    parts = []
    for start, end in spans:
        if parts:
            last_start, last_end = parts[-1]
            is_wrapped = (
                last_end - last_start >= _MIN_WRAPPED_LENGTH
                and _LINE_WRAP.fullmatch(text, last_end, start)
                and _LINE_END.match(text, end)
            )
            if not is_wrapped and not _DOTS.fullmatch(text, last_end, start):
                yield parts
                parts = []
        parts.append((start, end))
    if parts:
        yield parts


def _find_trailing_spans(text: str, parts: Sequence[_Span]) -> Iterator[_Span]:
    """Yield a wrapped string's last line and checksum, which are too short to be candidates."""
    start, end = parts[-1]
    is_full_line = end - start >= _MIN_WRAPPED_LENGTH
    is_wrapped = "\n" in text[parts[0][0] : start]
    while (line := _LAST_LINE.match(text, end)) and _LINE_END.match(text, line.end()):
        is_continuation = is_full_line and (is_wrapped or line[0].endswith("="))
        if not is_continuation and not _ARMOR_END.match(text, line.end()):
            return
        yield line.span()
        is_full_line, end = False, line.end()


def _build_compression_dictionary(identifiers: Sequence[str]) -> bytes:
    """Concatenate the identifiers with the most common last, where back-references are cheapest."""
    snake = "_".join(_NAME_PARTS)
    camel = "".join(part.title() for part in _NAME_PARTS)
    return " ".join([*reversed(identifiers), snake.upper(), camel, snake]).encode()


def _estimate_entropy_bytes(candidate: str) -> float:
    """Estimate the entropy in bytes from the alphabet and length of each alphanumeric group."""
    bits = 0.0
    for group in _GROUP.findall(candidate):
        alphabet_size = sum(map(len, {_ALPHABET_BY_CHAR[char] for char in set(group)}))
        bits += len(group) * math.log2(
            min(alphabet_size, 16) if _HEX_GROUP.fullmatch(group) else alphabet_size
        )
    return bits / 8


def _looks_like_identifier(candidate: str) -> bool:
    """Return whether a string consists mostly of pronounceable words."""
    word_chars = sum(
        len(word)
        for word in _WORD.findall(candidate)
        if not _UNPRONOUNCEABLE.search(word)
    )
    return word_chars >= _MIN_WORD_SHARE * sum(map(str.isalnum, candidate))


def _generate_random_baselines(candidate: str) -> Iterator[str]:
    """Yield copies with every letter and digit resampled, seeded by the candidate for determinism."""
    rng = random.Random(candidate)
    for _ in range(_NUM_RANDOM_BASELINES):
        yield "".join(
            rng.choice(_ALPHABET_BY_CHAR.get(char, char)) for char in candidate
        )


def _scan_patterns(text: str) -> Iterator[Finding]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield Finding("assign", *match.span())
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX_RUN)):
        yield from (Finding(kind, *match.span()) for match in pattern.finditer(text))


def _mask_findings(text: str, findings: Sequence[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in findings:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
