"""Detect secrets using regex patterns and compression-based novelty scoring.

Keys and passwords cannot be predicted from their context. Each candidate that follows a sensitive
keyword is therefore scored by the bytes it adds to a Zstandard frame that contains the surrounding
text and is primed with identifier dictionaries. Identifiers, paths and placeholders compress well,
whereas a key adds about as many bytes as a random string over the same alphabet.
"""

import math
import random
import re
import string
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
)

from prizeledger.llm.batches import Batches, Columns, map_arrow_batches, map_text_column
from prizeledger.llm.corpus import staged, select_id_and_text

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
NOVEL_KIND = "novel"
SECRET_KINDS = (*SECRET_PATTERNS, NOVEL_KIND)
_SPANS_TYPE = "array<struct<kind:string,start:long,end:long,novelty:double>>"

# Matches a sensitive keyword, or the "://user:" prefix that precedes a password in a URL.
_KEYWORD_PATTERN = (
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|credential|bearer|authorization|signature"
    r"|cookie|key(?:\b|_))|://[\w.-]{1,64}:"
)
_CONTEXT_CHARS = 512

# Alphanumeric alphabets commonly used for keys, smallest first.
_ALPHABETS = (
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.ascii_letters,
    string.digits + string.ascii_letters,
)
_NUM_RANDOM_SAMPLES = 3

# Words commonly found in identifiers. They are prepended to every frame so that its entropy coding
# suits identifiers even when a candidate has little context.
_COMMON_WORDS = """
access account admin application argument authentication authorization bearer bucket buffer cache
certificate change client cluster config configuration connection content context cookie create
credentials current database default delete development directory dummy encryption endpoint
environment example expiration factory field file format from generate handler header here host
identifier index input insert instance length local location login manager message method module
name number object option output parameter password path placeholder please private production
profile project property provider public redacted refresh replace request required resource
response result sample secret server service session settings signature storage store string
system template temporary test token update user username validate value variable version your
"""

_SECRET_REGEXES = {
    kind: re.compile(pattern, re.ASCII)
    for kind, (pattern, _, _) in SECRET_PATTERNS.items()
}
# Three-letter keywords occur by chance inside encoded data and should be ignored there.
_INCIDENTAL_KEYWORD_PATTERN = (
    "(?<=[A-Za-z0-9+/]{16}(?i:pwd|key))[A-Za-z0-9+][A-Za-z0-9+/]{15}"
)
# A keyword, including any separator that joins it to the rest of a contiguous string.
_KEYWORD_RE = re.compile(
    f"(?:{_KEYWORD_PATTERN})(?!{_INCIDENTAL_KEYWORD_PATTERN})(?:(?<=[A-Za-z])s?[/_.-])?",
    re.ASCII,
)
_CANDIDATE_RE = re.compile(r"[A-Za-z0-9+/_.~!#$%^&*?-]{16,}={0,2}")
_IDENTIFIER_PATTERN = "[a-z]{2,20}+(?:_[a-z]{2,20}+|[A-Z][a-z]{2,20}+){1,5}"
_MAX_IDENTIFIER_LENGTH = 20 + 5 * 21
# An identifier embedded in a longer string, including any adjacent separators.
_IDENTIFIER_RE = re.compile(
    f"[/_.-]?(?<![A-Za-z0-9])({_IDENTIFIER_PATTERN})(?![A-Za-z])[/_.-]?"
)
_URL_SEGMENT_RE = re.compile(r"[^/?&#]{16,}")
_JOINED_WORDS_RE = re.compile(r"[A-Za-z-]*+[/_.][A-Za-z/_.-]*+=?")
_PREFILTER_PATTERN = "|".join(
    [_KEYWORD_PATTERN, *(pattern for pattern, _, _ in SECRET_PATTERNS.values())]
)

_LINE_RE = re.compile(r"^([^\S\n]*+)(\S.*)", re.MULTILINE)
_STATEMENT_RE = re.compile(
    "(?:async|def|class|if|elif|while|for|with|except|match|case) "
)
_BARE_VALUE_RE = re.compile(
    r"""(?:[-+] ++)?(?:[a-z]?["'`][^\s"'`]*+["'`]|[\w+/.-]++=*+)[\s,;+\\)]*"""
)
# Line endings that continue an assignment on the next line, optionally followed by a comment.
_LINE_CONTINUATION_RE = re.compile(
    r"""(?: (?: : | (?<![A-Za-z0-9+/=]{16})= ) \s*+        # a sign that is no base64 padding
            (?: [a-z]{0,2}(?:"{3}|'{3}|["'`])              # an opening quote
              | (?:![!\w]*+\s++)?[>|][-+\d]{0,2}           # a YAML block
              | <<[-~]?["']?\w++["']? )?                   # a here-document
          | \s\+ | \\                                      # a continued line
        ) (?:\s++(?:\#|//).*|\s*+)$""",
    re.VERBOSE,
)
_KEY_BLOCK_MARKER_RE = re.compile(
    r"----[- ](?:(BEGIN) (?![\w ]*PUBLIC)[\w ]*(?i:key)\b|END )"
)
_LINE_SEPARATOR_PATTERN = r"""(?:\\[rn]|[\s"',]|\+\s)++"""
_SHORT_LAST_LINE_RE = re.compile(
    rf"{_LINE_SEPARATOR_PATTERN}([A-Za-z0-9+/]{{1,15}}=*+){_LINE_SEPARATOR_PATTERN}(?:=\S{{4}}{_LINE_SEPARATOR_PATTERN})?----[- ]END "
)


def scan_secrets(
    docs: DataFrame, identifiers: Sequence[str] = (), min_novelty: float = 0.8
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (``kind``, ``start``, ``end``, ``novelty``) for each row.

    Spans are half-open code point ranges, sorted by start and then in ``SECRET_KINDS`` order.
    ``SECRET_PATTERNS`` matches are reported in full. A ``novel`` span is a candidate that adds at
    least ``min_novelty`` times as many compressed bytes as a random string of the same alphabet
    and length at the same position. Candidates are contiguous strings of 16 or more characters
    that follow a sensitive keyword on the same line, appear in a value assigned to it on later
    lines, or are inside a private key block. No shuffle is required.

    Every row produces a result, including duplicates and rows with a null id. Null or empty texts
    have no secrets, long texts are not truncated, and other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    dictionary = " ".join(identifiers).encode()

    def scan_batch(texts: pa.Array) -> Columns:
        return [_scan_texts(texts, NoveltyScorer(dictionary), min_novelty)]

    return map_text_column(
        select_id_and_text(docs), scan_batch, f"secrets {_SPANS_TYPE}"
    )


def scan_corpus(
    docs: DataFrame, min_novelty: float = 0.8, limit: int = 2_000, min_docs: int = 3
) -> DataFrame:
    """Scan like ``scan_secrets``, using all identifiers found in at least ``min_docs`` documents.

    The first pass uses the ``limit`` most frequent identifiers as the compression dictionary.
    Identifiers in the remaining novel spans are looked up in the full frequency table, and texts
    with a match are rescanned with those identifiers added to the dictionary. Only texts with an
    identifier in a novel span are materialized and shuffled.
    """
    identifier_counts = staged(_count_identifiers(docs, min_docs))
    dictionary = " ".join(_get_top_identifiers(identifier_counts, limit)).encode()

    def scan_batch(texts: pa.Array) -> Columns:
        spans_by_row = _scan_texts(texts, NoveltyScorer(dictionary), min_novelty)
        identifiers = [
            _find_identifiers_in_novel_spans(texts[row].as_py(), spans) if spans else []
            for row, spans in enumerate(spans_by_row)
        ]
        return [
            spans_by_row,
            identifiers,
            pc.if_else(pa.array(map(bool, identifiers), pa.bool_()), texts, ""),
        ]

    def rescan_text(
        text: str, known_identifiers: list[str] | None
    ) -> list[tuple] | None:
        if not known_identifiers:
            return None
        scorer = NoveltyScorer(
            b" ".join([dictionary, *map(str.encode, known_identifiers)])
        )
        return _scan_text(text, scorer, min_novelty)

    def rescan_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            revised_spans = map(
                rescan_text, batch["text"].to_pylist(), batch["known"].to_pylist()
            )
            yield [batch["doc_id"], batch["secrets"], list(revised_spans)]

    scanned_df = map_text_column(
        select_id_and_text(docs),
        scan_batch,
        f"secrets {_SPANS_TYPE}, names array<string>, text string",
    )
    # doc_id may be duplicated or null, so add a surrogate join key.
    scanned_df = staged(scanned_df.withColumn("row", monotonically_increasing_id()))
    has_identifiers = size("names") > 0
    matched_df = scanned_df.select("row", explode("names").alias("name")).join(
        identifier_counts, "name", "semi"
    )
    known_df = matched_df.groupBy("row").agg(
        sort_array(collect_list("name")).alias("known")
    )
    rescanned_df = map_arrow_batches(
        scanned_df.filter(has_identifiers)
        .join(known_df, "row", "left")
        .drop("row", "names"),
        rescan_batches,
        f"doc_id long, secrets {_SPANS_TYPE}, revised {_SPANS_TYPE}",
    )
    unchanged_df = scanned_df.filter(~has_identifiers).select("doc_id", "secrets")
    return unchanged_df.union(
        rescanned_df.select("doc_id", coalesce("revised", "secrets"))
    )


def find_frequent_identifiers(
    docs: DataFrame, limit: int = 2_000, min_docs: int = 3
) -> list[str]:
    """Return the top snake_case and camelCase identifiers by document frequency.

    The result serves as the dictionary for ``scan_secrets``. Identifiers containing digits are
    excluded so that a frequently leaked key does not end up in the dictionary.
    """
    return _get_top_identifiers(_count_identifiers(docs, min_docs), limit)


class NoveltyScorer:
    """Scores a substring by the number of compressed bytes it adds to its context."""

    def __init__(self, dictionary: bytes = b"") -> None:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(level=19, dict_data=zstd_dict)

    def novelty(self, candidate: str, context: str, position: int) -> float:
        """Return the bytes ``candidate`` adds at ``position``, relative to a random baseline.

        Other occurrences of the candidate are removed from the context. The baseline is capped at
        the candidate's length, which is the uncompressed size of the random string.
        """
        margin = _CONTEXT_CHARS + len(candidate)
        before = context[max(position - margin, 0) : position].replace(candidate, "")[
            -_CONTEXT_CHARS:
        ]
        after = context[position : position + margin].replace(candidate, "")[
            :_CONTEXT_CHARS
        ]
        context_size = self._size(before + after)
        baseline = (
            fmean(
                self._size(before + sample + after)
                for sample in _generate_random_baselines(candidate)
            )
            - context_size
        )
        return (self._size(before + candidate + after) - context_size) / min(
            max(baseline, 1), len(candidate)
        )

    def _size(self, text: str) -> int:
        return len(self._compressor.compress((_COMMON_WORDS + text).encode()))


def _count_identifiers(docs: DataFrame, min_docs: int) -> DataFrame:
    identifiers = array_distinct(
        regexp_extract_all("text", lit(rf"\b{_IDENTIFIER_PATTERN}\b"), 0)
    )
    identifier_counts = (
        select_id_and_text(docs)
        .select(explode(identifiers).alias("name"))
        .groupBy("name")
        .count()
    )
    return identifier_counts.filter(col("count") >= min_docs)


def _get_top_identifiers(identifier_counts: DataFrame, limit: int) -> list[str]:
    # Put the most frequent last, since matches near the end of a dictionary compress best.
    return [
        row["name"]
        for row in reversed(
            identifier_counts.orderBy(desc("count"), "name").take(limit)
        )
    ]


def _scan_texts(
    texts: pa.Array, scorer: NoveltyScorer, min_novelty: float
) -> list[list[tuple]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        spans_by_row[row] = _scan_text(texts[row].as_py(), scorer, min_novelty)
    return spans_by_row


def _scan_text(text: str, scorer: NoveltyScorer, min_novelty: float) -> list[tuple]:
    spans = chain(
        _find_pattern_matches(text), _find_novel_spans(text, scorer, min_novelty)
    )
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def _find_identifiers_in_novel_spans(text: str, spans: list[tuple]) -> list[str]:
    """Return identifiers overlapping a novel span, which may start mid-identifier after a keyword."""
    identifiers = {
        match[1]
        for kind, start, end, _ in spans
        if kind == NOVEL_KIND
        for match in _IDENTIFIER_RE.finditer(
            text, max(start - _MAX_IDENTIFIER_LENGTH, 0), end
        )
        if match.end(1) > start
    }
    return sorted(identifiers)


def _generate_random_baselines(candidate: str) -> list[str]:
    """Generate deterministically seeded random strings with the candidate's length and alphabet."""
    symbols = {char for char in candidate if not char.isalnum()}
    alnum_chars = set(candidate) - symbols
    # Use the widest alphabet for identifier- or path-like strings, since no key is generated that way.
    alphabets = _ALPHABETS[-1:] if _JOINED_WORDS_RE.fullmatch(candidate) else _ALPHABETS
    alphabet = [*next(filter(alnum_chars.issubset, alphabets)), *sorted(symbols)]
    rng = random.Random(candidate)
    return [
        "".join(rng.choices(alphabet, k=len(candidate)))
        for _ in range(_NUM_RANDOM_SAMPLES)
    ]


def _find_novel_spans(
    text: str, scorer: NoveltyScorer, min_novelty: float
) -> Iterator[tuple]:
    """Yield novel spans, scored with other candidates removed so keys don't mask each other."""
    spans = list(_find_candidate_spans(text))
    boundaries = [0, *chain.from_iterable(spans), len(text)]
    context = "".join(text[start:end] for start, end in batched(boundaries, 2))
    removed_chars = last_reported_end = 0
    for candidate_start, candidate_end in spans:
        for start, end in _expand_candidate_spans(text, candidate_start, candidate_end):
            if start < last_reported_end:
                continue
            if (
                novelty := scorer.novelty(
                    text[start:end], context, candidate_start - removed_chars
                )
            ) >= min_novelty:
                yield NOVEL_KIND, start, end, novelty
                last_reported_end = end
                # A key block's last line may be too short to score, so reuse the previous line's score.
                if last_line := _SHORT_LAST_LINE_RE.match(text, end):
                    yield NOVEL_KIND, *last_line.span(1), novelty
                    last_reported_end = last_line.end(1)
        removed_chars += candidate_end - candidate_start


def _find_pattern_matches(text: str) -> Iterator[tuple]:
    for kind, (_, group, min_length) in SECRET_PATTERNS.items():
        for match in _SECRET_REGEXES[kind].finditer(text):
            if len(match[group]) >= min_length:
                yield kind, *match.span(), None


def _expand_candidate_spans(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Return a candidate's span and sub-spans, with enclosing spans first.

    Sub-spans are URL segments and the gaps between keywords or identifiers. They catch keys that
    would otherwise be masked by adjacent compressible text.
    """

    def find_gaps(
        regex: re.Pattern, span_start: int, span_end: int
    ) -> list[tuple[int, int]]:
        boundaries = chain.from_iterable(
            match.span() for match in regex.finditer(text, span_start, span_end)
        )
        return list(batched([span_start, *boundaries, span_end], 2))

    keyword_gaps = find_gaps(_KEYWORD_RE, start, end)
    spans = {
        (start, end),
        *keyword_gaps,
        *(gap for span in keyword_gaps for gap in find_gaps(_IDENTIFIER_RE, *span)),
    }
    full_matches = {span for span in spans if _CANDIDATE_RE.fullmatch(text, *span)}
    url_segments = {
        segment.span()
        for span in spans
        for segment in _URL_SEGMENT_RE.finditer(text, *span)
    }
    return sorted(full_matches | url_segments, key=lambda span: (span[0], -span[1]))


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of long contiguous strings in sensitive regions, in order."""
    for start, end in _find_sensitive_regions(text):
        for candidate in _CANDIDATE_RE.finditer(text, start, end):
            yield candidate.span()


def _find_sensitive_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield the rest of each line after a keyword, its continuation lines, and key block lines.

    An incomplete assignment includes the next line and continues while lines are indented further
    or contain a single string. An unterminated key block extends to the end of the text.
    """
    assignment_indent = None
    expects_value = False
    in_key_block = False
    for line in _LINE_RE.finditer(text):
        indent, content = len(line[1]), line[2]
        if assignment_indent is not None and not (
            expects_value
            or indent > assignment_indent
            or _BARE_VALUE_RE.fullmatch(content)
        ):
            assignment_indent = None
        keyword_match = _KEYWORD_RE.search(text, *line.span())
        if in_key_block or assignment_indent is not None:
            yield line.span()
        elif keyword_match:
            yield keyword_match.end(), line.end()
        expects_value = keyword_match is not None and _is_incomplete_assignment(
            text[keyword_match.end() : line.end()]
        )
        if expects_value:
            # Lines indented under a compound statement are its body, not an assigned value.
            new_indent = math.inf if _STATEMENT_RE.match(content) else indent
            assignment_indent = (
                new_indent
                if assignment_indent is None
                else min(assignment_indent, new_indent)
            )
        for marker in _KEY_BLOCK_MARKER_RE.finditer(content):
            in_key_block = marker[1] is not None


def _is_incomplete_assignment(line_suffix: str) -> bool:
    """Return whether the text after a keyword starts an assignment that continues past the line."""
    has_unclosed_bracket = sum(map(line_suffix.count, "([{")) > sum(
        map(line_suffix.count, ")]}")
    )
    return (":" in line_suffix or "=" in line_suffix) and (
        has_unclosed_bracket or _LINE_CONTINUATION_RE.search(line_suffix) is not None
    )
