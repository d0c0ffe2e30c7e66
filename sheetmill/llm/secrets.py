"""Credential detection and redaction, using only built-in functions and without shuffling any text.

Three regexes match known secret formats. In addition, every long token is tested for randomness, with thresholds
computed over the whole corpus to control the false discovery rate (FDR).
"""

from __future__ import annotations

import operator
from codecs import BOM_UTF32_BE
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    explode_outer,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from sheetmill.llm.arrays import let, running
from sheetmill.llm.randomness import infer_encoding, structure_deviate

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
LONG_HEX_PATTERN = "[0-9a-f]{24,}"

# Tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Z-scores are rounded up into bins of width STEP and clipped, which bounds the size of the corpus-wide histogram.
STEP, STEPS = 0.05, 160

_MATCHES_TYPE = "array<struct<start: int, end: int, match: string>>"


@dataclass(frozen=True)
class RandomnessRule:
    """Criteria for flagging a token as random. `structure` is the minimum effect size for `structure_deviate`."""

    min_length: int = 20
    false_discovery_rate: float = 0.05
    structure: float = 1.0

    @property
    def pattern(self) -> str:
        """Regex for character runs long enough to contain a key."""
        return self._runs_with("+/_-")

    def _runs_with(self, special_chars: str, lookahead: str = "") -> str:
        return f"(?<![A-Za-z0-9{special_chars}]){lookahead}[A-Za-z0-9{special_chars}]{{{max(self.min_length, 2)},}}"

    def tokens(self, text: Column) -> Column:
        """Extract candidate tokens with offsets: runs that match an encoding, plus the long substrings of mixed runs.

        A mixed run has special characters from both base64 alphabets (`+/` and `_-`). Either pair could be part of a
        key or a delimiter, so the run is split on each pair separately and on both. The substrings may overlap.
        """
        # To avoid duplicates, purely alphanumeric substrings are only matched by the split on both pairs.
        patterns = [
            *(
                self._runs_with(pair, f"(?=[A-Za-z0-9]*+[{pair}])")
                for pair in ("+/", "_-")
            ),
            self._runs_with(""),
        ]

        def is_mixed(run: Column) -> Column:
            return infer_encoding(run).isNull()

        def mask_unless_mixed(gap: Column, run: Column) -> Column:
            return concat_ws(
                "",
                gap,
                when(is_mixed(run), run).otherwise(repeat(lit(" "), length(run))),
            )

        # Replace all other runs with spaces so the substrings keep their original offsets.
        runs = regexp_extract_all(text, lit(self.pattern), 0)
        gaps = split(text, self.pattern)
        only_mixed = when(
            exists(runs, is_mixed),
            array_join(zip_with(gaps, runs, mask_unless_mixed), ""),
        )
        subtokens = let(
            only_mixed,
            lambda masked: concat(
                *(_find_matches(masked, pattern) for pattern in patterns)
            ),
        )
        return concat(
            F.filter(
                _find_matches(text, self.pattern), lambda run: ~is_mixed(run.match)
            ),
            subtokens,
        )

    def rate(self, token: Column) -> Column:
        """Return a token's `stratum` (encoding and length bucket) and binned z-score (`steps`).

        Both are null if no encoding matches.
        """

        def score_token(encoding: Column) -> Column:
            stratum = concat(
                encoding, lit(" "), floor(2 * log2(length(token))).cast("string")
            )
            z_bin = ceil(structure_deviate(token, encoding, self.structure) / STEP)
            clipped = when(
                encoding.isNotNull(), greatest(lit(-STEPS), least(z_bin, lit(STEPS)))
            )
            return struct(stratum.alias("stratum"), clipped.alias("steps"))

        return let(infer_encoding(token), score_token)


def compute_fdr_thresholds(
    docs: DataFrame, rule: RandomnessRule = RandomnessRule()
) -> dict[str, int]:
    """Return the Benjamini-Hochberg threshold (highest significant `steps`) for each stratum with a discovery.

    Every candidate token in the corpus is counted. The FDR is controlled per stratum, so the many short words do not
    tighten the threshold for long keys, and long keys do not loosen it for words.
    """
    tokens = docs.select(explode_outer(rule.tokens(col("text")).match).alias("token"))
    scored = tokens.filter("token IS NOT NULL").select(
        inline_outer(array(rule.rate(col("token"))))
    )
    histograms = defaultdict(dict)
    for stratum, z_bin, count in (
        scored.filter("stratum IS NOT NULL")
        .groupBy("stratum", "steps")
        .count()
        .collect()
    ):
        histograms[stratum][z_bin] = count
    thresholds = {}
    for stratum, counts in histograms.items():
        for z_bin, rank in zip(
            sorted(counts), accumulate(counts[z_bin] for z_bin in sorted(counts))
        ):
            if NormalDist().cdf(z_bin * STEP) <= rule.false_discovery_rate * rank / sum(
                counts.values()
            ):
                thresholds[stratum] = z_bin
    return thresholds


def _find_matches(text: Column, pattern: Column | str) -> Column:
    """Return the leftmost non-overlapping matches, with offsets computed from cumulative match and gap lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        return zip_with(
            matches, ends, lambda match, end: struct(end - length(match), end, match)
        ).cast(_MATCHES_TYPE)

    all_matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        all_matches,
        lambda matches: when(size(matches) > 0, add_offsets(matches)).otherwise(
            array().cast(_MATCHES_TYPE)
        ),
    )


def _merge_overlapping_spans(matches: Column) -> Column:
    """Merge overlapping matches into disjoint (`start`, `end`) spans."""

    def merge_intervals(bounds: Column) -> Column:
        # With starts and ends sorted independently, a merged span ends wherever the next start is at or after an end.
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: start >= coalesce(get(ends, i - 1), start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: end <= coalesce(get(starts, i + 1), end)
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        matches,
        lambda spans: let(
            array(sort_array(spans.start), sort_array(spans.end)), merge_intervals
        ),
    )


def secret_spans(
    text: Column, thresholds: Mapping[str, int], rule: RandomnessRule = RandomnessRule()
) -> Column:
    """Return the secrets in `text` as (`kind`, `start`, `end`) structs, sorted by start, then `SECRET_KINDS` order.

    Offsets are zero-based code points and `end` is exclusive. An assignment's span includes the variable name.
    Overlapping random tokens are merged into one span.
    """
    threshold_map = map_from_arrays(
        lit(["", *thresholds]), lit([-STEPS - 1, *thresholds.values()])
    )

    def has_value(match: Column) -> Column:
        return length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_VALUE_LENGTH

    def is_random(match: Column) -> Column:
        return let(
            rule.rate(match),
            lambda score: score.steps <= try_element_at(threshold_map, score.stratum),
        )

    def tag_spans(kind: str, spans: Column) -> Column:
        order = lit(SECRET_KINDS.index(kind)).alias("order")
        return transform(
            spans,
            lambda span: struct(
                span.start.alias("start"), order, span.end.alias("end")
            ),
        )

    def resolve_kind(span: Column) -> Column:
        return struct(
            lit(list(SECRET_KINDS))[span.order].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    all_spans = concat(
        tag_spans(
            "assign",
            F.filter(
                _find_matches(text, ASSIGNMENT_PATTERN),
                lambda span: has_value(span.match),
            ),
        ),
        tag_spans("access", _find_matches(text, ACCESS_KEY_PATTERN)),
        tag_spans("hex", _find_matches(text, LONG_HEX_PATTERN)),
        tag_spans(
            "random",
            _merge_overlapping_spans(
                F.filter(rule.tokens(text), lambda span: is_random(span.match))
            ),
        ),
    )
    return transform(sort_array(all_spans), resolve_kind)


def find_secrets(docs: DataFrame, rule: RandomnessRule = RandomnessRule()) -> DataFrame:
    """Add or overwrite a `secrets` column holding the `secret_spans` of each full `text`.

    Null and empty texts have no secrets. Duplicate rows get the same spans, and each counts towards the thresholds.
    Other columns are preserved regardless of their contents, and empty input returns no rows.
    """
    return docs.withColumn(
        "secrets", secret_spans(col("text"), compute_fdr_thresholds(docs, rule), rule)
    )


def redact_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous region covered by `spans` with one `mask`. Spans must be sorted and may overlap."""

    def apply_mask(sorted_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substr(utf32, 4 * start + 1, 4 * (end - start))
            # The decoder strips a leading byte order mark, so prepend one to preserve any that is part of the text.
            return decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            return when(
                (i == 0) | (span.start > max_ends[i]),
                concat(slice_text(max_ends[i], span.start), lit(mask)),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(
            array_join(transform(sorted_spans, render_gap_and_mask), ""), suffix
        )

    def redact(sorted_spans: Column) -> Column:
        max_ends = array_prepend(
            running(transform(sorted_spans, lambda span: span.end), greatest), 0
        )
        # UTF-32 uses four bytes per code point, so seeking to an offset needs no scan from the start of the text.
        return let(
            encode(text, "UTF-32"),
            lambda utf32: let(
                max_ends, lambda ends: apply_mask(sorted_spans, utf32, ends)
            ),
        )

    return let(
        spans,
        lambda sorted_spans: when(
            size(sorted_spans) > 0, redact(sorted_spans)
        ).otherwise(text),
    )


def redact_secrets(
    docs: DataFrame, rule: RandomnessRule = RandomnessRule(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the secrets detected by `find_secrets` with `mask`, in texts of any length.

    Null texts, texts without secrets and other columns are unchanged. Duplicate rows are preserved and redacted
    identically, and empty input returns no rows.
    """
    text = col("text")
    return docs.withColumn(
        "text",
        redact_spans(
            text, secret_spans(text, compute_fdr_thresholds(docs, rule), rule), mask
        ),
    )
