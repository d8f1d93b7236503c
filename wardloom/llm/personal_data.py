"""Detect and replace spans of personal data (PII) using native column expressions.

A span has `kind`, `start`, `end` (in code points, end exclusive) and `value`. Runtime is roughly linear
in the text length, even for long texts with many spans.
"""

import re
from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    forall,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wardloom.llm.columns import bind, find_all, prefix_scan

_BLOCK_CHARS = 256


class PiiKind(NamedTuple):
    """A kind of PII. The pattern is only applied to texts that pass the cheap `may_occur` prefilter."""

    name: str
    pattern: str
    may_occur: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        weighted = (F.ascii(F.substring(digits, -position, 1)) - ord("0")) * (
            2 - position % 2
        )
        return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_sum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
    return when(length(digits).between(16, 19), luhn_sum % 10 == 0).otherwise(False)


# The possessive quantifiers and lookbehinds do not change what matches. They prevent Java's regex engine from
# overflowing the stack on long runs of digits and from retrying at every position in long runs of letters.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda match: lit(True),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(r"[0-9]\.[0-9]"),
        _is_ipv4_address,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda text: text.rlike("[0-9]"),
        lambda match: bind(_extract_digits(match), _is_card_number),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda match: length(_extract_digits(match)).between(8, 15),
    ),
)


def make_phrase_kind(name: str, phrases: Sequence[str]) -> PiiKind:
    """Build a `PiiKind` that matches the phrases as whole words, ignoring case and preferring the longest."""
    alternation = "|".join(
        re.escape(phrase) for phrase in sorted(phrases, key=len, reverse=True)
    )
    pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    return PiiKind(
        name, pattern, lambda text: text.rlike(pattern), lambda match: lit(True)
    )


def find_pii_spans(text: Column, kinds: Sequence[PiiKind] = PII_KINDS) -> Column:
    """Return spans for all `kinds`, ordered by kind and then start. Invalid matches are dropped, not retried."""

    def find_kind_spans(bound_text: Column, kind: PiiKind) -> Column:
        valid = F.filter(
            find_match_spans(bound_text, kind.pattern, kind.name),
            lambda span: kind.is_valid(span["value"]),
        )
        return when(kind.may_occur(bound_text), valid).otherwise(array())

    return bind(
        text,
        lambda bound_text: concat(
            *(find_kind_spans(bound_text, kind) for kind in kinds)
        ),
    )


def entity_of(span: Column) -> Column:
    """Return a normalized entity key shared by all formatting variants of an address or number."""
    is_number = span["kind"].isin("card", "phone")
    return concat_ws(
        ":",
        span["kind"],
        when(is_number, _extract_digits(span["value"])).otherwise(lower(span["value"])),
    )


def find_match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return a span for each regex match. Offsets are cumulative lengths of the matches and the gaps between them."""

    def to_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        return struct(
            lit(kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            match.alias("value"),
        )

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches, F.slice(prefix_scan(offset_deltas, add), 2, size(matches)), to_span
        )

    return bind(find_all(text, pattern), build_spans)


def with_substring_index(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return `body(substring)`, where `substring(start, end)` slices the text without scanning from its beginning."""

    def substring(blocks: Column, start: Column, end: Column) -> Column:
        first_block, last_block = (
            (position / _BLOCK_CHARS).cast("int") for position in (start, end)
        )
        block_text = array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)

    blocks = find_all(text, f"(?s).{{1,{_BLOCK_CHARS}}}+")
    return bind(
        blocks,
        lambda bound_blocks: body(
            lambda start, end: substring(bound_blocks, start, end)
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`. Overlaps are resolved by earliest start, then longest span."""

    def sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("shortness"),
            span.alias("span"),
        )

    def rewrite(
        substring: Callable[[Column, Column], Column], ordered: Column
    ) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            segment = concat(substring(prev_end, span["start"]), span["replacement"])
            return when(span.isNull(), substring(prev_end, length(text))).when(
                span["start"] >= prev_end, segment
            )

        return array_join(
            zip_with(ordered, prefix_scan(ordered["end"], greatest), build_segment), ""
        )

    def apply_replacements(ordered: Column) -> Column:
        return when(
            size(ordered) > 0,
            with_substring_index(text, lambda substring: rewrite(substring, ordered)),
        ).otherwise(text)

    return bind(sort_array(transform(spans, sort_key))["span"], apply_replacements)
