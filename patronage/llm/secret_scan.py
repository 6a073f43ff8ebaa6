"""Secret detection based on tokenization efficiency.

A byte-pair encoding (BPE) vocabulary averages three to five characters per token on human-written text, but only one
or two on random strings. This detects keys in formats that no pattern covers. Digests and identifiers are excluded
first, since they also tokenize inefficiently but are harmless.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from patronage.llm.columns import coalesce_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Size limit for the broadcast vocabulary. Public vocabularies are a few megabytes.
MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The kinds detected by fixed patterns. The order breaks ties between spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
ANY_PATTERN = f"(?i:{ASSIGNMENT.pattern})|{ACCESS_KEY.pattern}|{HEX_RUN.pattern}"

# Numbers, hexadecimal digests, UUIDs, integrity hashes, ULIDs and content addresses.
DIGEST = re.compile(
    r"[0-9_/+-]+|(?:0x)?(?:[0-9a-f]+|[0-9A-F]+)|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(?:md5|sha1|sha256|sha384|sha512)-.+|[0-7][0-9A-HJKMNP-TV-Z]{25}|Qm[1-9A-HJ-NP-Za-km-z]{44}"
)
# One segment of an identifier or path: a digest, a single-case word or camel-case words, with optional digits.
NAME_PART = re.compile(
    r"[0-9a-f]*|(?:[A-Z]++|[a-z]*+(?:[0-9]{0,3}[A-Z]{1,5}[a-z]{2,}+)*+)[0-9]*"
)
NAME_SEPARATOR = re.compile(r"[_/+-]")

Span = tuple[str, int, int]


def find_pattern_spans(text: str) -> list[Span]:
    """Return the spans of assignments to secret-like names, access keys and long hexadecimal strings."""
    assignments = (
        match
        for match in ASSIGNMENT.finditer(text)
        if len(match[1]) >= MIN_ASSIGNED_CHARS
    )
    matches_by_kind = zip(
        PATTERN_KINDS, (assignments, ACCESS_KEY.finditer(text), HEX_RUN.finditer(text))
    )
    return [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]


def is_digest_or_identifier(candidate: str) -> bool:
    """Return whether a string matches a known digest or identifier format."""
    return bool(DIGEST.fullmatch(candidate)) or all(
        map(NAME_PART.fullmatch, NAME_SEPARATOR.split(candidate))
    )


def _build_token_counter(vocabulary: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding = tiktoken.Encoding(
        "secret-scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # BPE merging is quadratic in the length of an unbroken string, so tokenize long strings in chunks.
    chunk_size = 4096
    return lambda text: sum(
        len(encoding.encode_ordinary(text[i : i + chunk_size]))
        for i in range(0, len(text), chunk_size)
    )


def find_secrets(
    docs_df: DataFrame,
    vocabulary_path: str | None = None,
    min_chars: int = 16,
    max_chars_per_token: float = 1.9,
) -> DataFrame:
    """Add ``spans``: the (kind, start, end) of each secret in ``text``, in code points, sorted by start and then kind.

    Args:
        docs_df: Rows with a ``text`` column. Existing output columns are replaced; others pass through and may be null.
        vocabulary_path: Path to a tiktoken rank file on the driver. Defaults to the one in ``TOKENIZER_DIR``.
        min_chars: Minimum length of a key-like string to test.
        max_chars_per_token: Candidates with at most this many characters per token are reported as ``random``.

    Fixed-pattern matches are always reported, and are also listed separately in ``base_spans``. Spans of different
    kinds may overlap. Each row is scanned independently and in full, without a shuffle, so duplicate rows get identical
    spans. Null and empty texts have no spans, and empty input produces empty output.
    """
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    vocabulary = docs_df.sparkSession.sparkContext.broadcast(path.read_bytes())
    candidate_pattern = re.compile(
        rf"([A-Za-z0-9+/_-]{{{min_chars},}})(?:={{1,2}}(?![\w\"']))?"
    )

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = _build_token_counter(vocabulary.value)
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        )

        def is_random(candidate: str) -> bool:
            return not is_digest_or_identifier(candidate) and len(
                candidate
            ) <= max_chars_per_token * count_tokens(candidate)

        def find_spans(text: str, has_pattern_match: bool) -> list[Span]:
            spans = find_pattern_spans(text) if has_pattern_match else []
            spans += [
                ("random", *match.span())
                for match in candidate_pattern.finditer(text)
                if is_random(match[1])
            ]
            return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))

        for texts in batches:
            # Prefilter with Arrow's regex engine, which detects a match much faster than Python can locate it.
            match_flags = pc.match_substring_regex(texts, ANY_PATTERN).to_pylist()
            yield pa.array(
                [
                    find_spans(text.as_py(), has_match)
                    for text, has_match in zip(texts, match_flags)
                ],
                pa.list_(span_type),
            )

    pattern_spans = F.filter("spans", lambda span: span.kind.isin(*PATTERN_KINDS))
    return docs_df.withColumn("spans", scan(coalesce_empty("text"))).withColumn(
        "base_spans", pattern_spans
    )
