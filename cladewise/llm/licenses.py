"""Detect license texts and notices in documents using patience alignment against templates."""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from cladewise.errors import require
from cladewise.llm.license_templates import TEMPLATES, Template
from cladewise.llm.patience import align

# Alternative spellings mapped to their canonical form.
SPELLING_VARIANTS = {"licence": "license", "v": "version", "noderivs": "noderivatives"}
# Padding on each side of the search window, as a fraction of the template's word count.
LENGTH_TOLERANCE = 1 / 3
# Consecutive added or missing words that count as a modification. Shorter gaps may just be a
# different copyright holder's name.
MIN_MODIFICATION_WORDS = 5
# Size limit for a template folder, since templates are shipped to every task.
MAX_TEMPLATE_BYTES = 16 << 20
# A full license text gets one keyword per segment, so a single edit cannot prevent a match.
N_KEYWORD_SEGMENTS = 3

MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
        | {"n_unaligned": pa.int64(), "modified": pa.bool_()}
    )
)
# Matches letter sequences and numbers. The "v" in "GPLv3" is a separate token.
_WORD = re.compile(r"[^\W\d_]+(?!(?<=[vV])\d)|[vV]|\d+(?:\.\d+)?")
# Match an SPDX tag with its expression, e.g. "(Apache-2.0 OR MIT) AND ISC", and its identifiers.
_SPDX_TAG = re.compile(
    r"SPDX-License-Identifier:([ \t(]*[\w.+-]+(?:[ )]+(?:OR|AND|WITH)[ (]+[\w.+-]+)*)",
    re.IGNORECASE,
)
_IDENTIFIER = re.compile(r"[^\W_](?:[\w.-]*[^\W_])?\+?")
_OPERATORS = ("OR", "AND", "WITH")
# Matches a period, except in "v. 2". Avoids reading the number in "the GPL. 2. Terms" as a version.
_SENTENCE_END = re.compile(r"(?<!\b[vV])\.\s")


class _CompiledTemplate(NamedTuple):
    license: str | None
    marks: list[str]
    words: list[str]
    is_exact: bool
    is_rider: bool


class _Match(NamedTuple):
    """An alignment spanning word positions ``first`` to ``last``, inclusive.

    ``merit`` is the alignment score: aligned words minus added and missing words.
    """

    merit: float
    license: str | None
    coverage: float | None
    first: int
    last: int
    n_unaligned: int = 0
    is_edited: bool = False
    is_rider: bool = False
    is_exact: bool = False


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return ``doc_id`` and the license ``matches`` for each row, without a shuffle.

    Each match has a ``license``, its ``coverage`` (the fraction of template words aligned) and
    zero-based character offsets ``start`` (inclusive) and ``end`` (exclusive). ``n_unaligned``
    counts the words in that span that do not align with the template. ``modified`` is true if at
    least MIN_MODIFICATION_WORDS consecutive words are added or missing, or if the text contains a
    rider such as a ban on commercial use. SPDX identifiers are treated as declarations: they are
    reported verbatim, even if unrecognized, and have null coverage.

    SPDX matches come first, followed by the rest in descending score order, with ties broken by
    identifier and position. Only a rider may overlap a higher-scoring match. Matching ignores case,
    punctuation and line breaks. Null or empty text has no matches.
    """
    compiled_templates = [
        _CompiledTemplate(
            t.license, _words(t.marks), _words(t.text), t.is_exact, t.is_rider
        )
        for t in templates
    ]
    has_valid_keywords = all(
        t.marks and set(t.marks) <= set(t.words) for t in compiled_templates
    )
    require(
        bool(compiled_templates) and has_valid_keywords,
        "each template needs marks that are among its words",
    )
    seeds = {"spdx", *(template.marks[0] for template in compiled_templates)}
    seeds |= {
        variant
        for variant, canonical in SPELLING_VARIANTS.items()
        if canonical in seeds
    }
    seed_pattern = "|".join(map(re.escape, sorted(seeds)))

    def scan_batch(texts: pa.Array) -> pa.Array:
        seed_mask = pc.match_substring_regex(
            texts, seed_pattern, ignore_case=True
        ).to_pylist()
        matches = [
            (
                _scan_text(text.as_py(), compiled_templates, min_coverage)
                if has_seed
                else []
            )
            for text, has_seed in zip(texts, seed_mask)
        ]
        return pa.array(matches, MATCHES_TYPE)

    matches = arrow_udf(scan_batch, from_arrow_type(MATCHES_TYPE))(
        make_valid_utf8("text")
    )
    return docs.select("doc_id", matches.alias("matches"))


def read_templates(spark: SparkSession, folder: str) -> list[Template]:
    """Load templates from a folder of full license texts, one per file (e.g. ``GPL-3.0.txt``).

    The built-in TEMPLATES match long licenses only by title and notice. Scan with both sets to flag
    clauses added or removed anywhere in such a license. Each text's keywords are its words with the
    lowest document frequency across the folder. Files with no words are skipped.
    """
    files_df = spark.read.format("binaryFile").load(folder)
    n_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    require(
        n_bytes <= MAX_TEMPLATE_BYTES, f"{folder} holds too much to send to every task"
    )
    texts = dict(files_df.select("_metadata.file_name", "content").collect())
    texts = {
        name: content.decode(errors="replace")
        for name, content in sorted(texts.items())
    }
    doc_freq = Counter(word for text in texts.values() for word in set(_words(text)))
    return [
        Template(name.removesuffix(".txt"), keyword, text)
        for name, text in texts.items()
        for keyword in _find_rarest_words(text, doc_freq)
    ]


def _find_rarest_words(text: str, doc_freq: Counter) -> list[str]:
    words = [word for word in _words(text) if _words(word) == [word]]
    term_freq = Counter(words)
    segment_size = math.ceil(len(words) / N_KEYWORD_SEGMENTS) or 1
    segments = (
        words[start : start + segment_size]
        for start in range(0, len(words), segment_size)
    )
    return [
        min(segment, key=lambda w: (doc_freq[w], term_freq[w], -len(w)))
        for segment in segments
    ]


def _words(text: str) -> list[str]:
    lowered = (word.lower().removesuffix(".0") for word in _WORD.findall(text))
    return [SPELLING_VARIANTS.get(word, word) for word in lowered]


def _scan_text(
    text: str, templates: list[_CompiledTemplate], min_coverage: float
) -> list[tuple]:
    words, positions = _words(text), defaultdict(list)
    for pos, word in enumerate(words):
        positions[word].append(pos)
    matches = [
        match
        for template in templates
        if all(keyword in positions for keyword in template.marks)
        for match in _find_template_matches(
            words, positions[template.marks[0]], template, min_coverage
        )
    ]
    spans = (
        [word.span() for word in _WORD.finditer(text)]
        if matches or "spdx" in positions
        else []
    )
    if "spdx" in positions:
        matches += _find_spdx_matches(text, spans)
    selected, covered_positions = [], set()
    for match in sorted(matches, key=lambda m: (-m.merit, m.license or "", m.first)):
        match_positions = {
            (pos, match.is_rider) for pos in range(match.first, match.last + 1)
        }
        crosses_sentence = match.is_exact and _SENTENCE_END.search(
            text, *_char_span(match, spans)
        )
        if covered_positions.isdisjoint(match_positions) and not crosses_sentence:
            covered_positions |= match_positions
            selected.append(match)
    has_rider = any(match.is_rider for match in selected)

    def to_record(match: _Match) -> tuple:
        modified = not match.is_rider and (match.is_edited or has_rider)
        return (
            match.license,
            match.coverage,
            *_char_span(match, spans),
            match.n_unaligned,
            modified,
        )

    return [to_record(match) for match in selected if match.license]


def _char_span(match: _Match, spans: list[tuple]) -> tuple[int, int]:
    return spans[match.first][0], spans[match.last][1]


def _find_spdx_matches(text: str, spans: list[tuple]) -> Iterator[_Match]:
    """Yield a match for each license and exception listed in an SPDX tag."""
    for tag in _SPDX_TAG.finditer(text):
        for identifier in _IDENTIFIER.finditer(text, *tag.span(1)):
            if identifier[0].upper() not in _OPERATORS:
                first, end = (
                    bisect_left(spans, (offset,)) for offset in identifier.span()
                )
                yield _Match(math.inf, identifier[0], None, first, end - 1)


def _find_template_matches(
    words: list[str],
    seed_positions: list[int],
    template: _CompiledTemplate,
    min_coverage: float,
) -> Iterator[_Match]:
    """Align the template against a window around each occurrence of its first keyword.

    Windowing keeps the template's words unique even if the text repeats the license, and prevents
    words that are far apart from matching as a notice.
    """
    template_len = len(template.words)
    last_matched = -1
    seed_offset = template.words.index(template.marks[0])
    padding = 0 if template.is_exact else round(LENGTH_TOLERANCE * template_len)
    for seed_pos in seed_positions:
        start = max(seed_pos - seed_offset - padding, 0)
        window = words[start : seed_pos - seed_offset + template_len + padding]
        if seed_pos <= last_matched or not set(window).issuperset(template.marks):
            continue
        pairs = align(window, template.words)
        aligned = [pos for pos, _ in pairs]
        has_all_keywords = {window[pos] for pos in aligned}.issuperset(template.marks)
        if has_all_keywords and len(aligned) >= min_coverage * template_len:
            first = start + aligned[0]
            last_matched = start + aligned[-1]
            n_unaligned = last_matched - first + 1 - len(aligned)
            n_missing = template_len - len(aligned)
            sides = (aligned, [-1, *(pos for _, pos in pairs), template_len])
            longest_gap = max(
                right - left - 1 for side in sides for left, right in pairwise(side)
            )
            yield _Match(
                merit=len(aligned) - n_unaligned - n_missing,
                license=template.license,
                coverage=len(aligned) / template_len,
                first=first,
                last=last_matched,
                n_unaligned=n_unaligned,
                is_edited=longest_gap >= MIN_MODIFICATION_WORDS,
                is_rider=template.is_rider,
                is_exact=template.is_exact,
            )
