"""Per-document text statistics, computed row by row with built-in DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wardloom.llm.columns import WORD_PATTERN, bind, find_all, to_valid_utf8

PHRASE_WORDS = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "with", "for"),
    *("der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "auf"),
    *("de", "la", "le", "et", "les", "des", "en", "un", "du", "une"),
    *("que", "el", "y", "los", "del", "se", "las", "por", "con", "para"),
)

_POSITION_BITS = 31


def text_statistics(
    documents_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the id and text statistics of each row. Words are split on ASCII whitespace; null text has no words.

    `word_chars` counts the code points in words, and `n_symbols` the characters `#*$%&|<>`. Lines without
    words are ignored. `n_dup_lines` counts duplicates of an earlier line, and `n_finished_lines` counts lines
    with terminal punctuation. `n_repeat_words` counts words covered by a trigram that occurs more than once.
    `n_stop_words` counts distinct stop words.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    text_df = documents_df.select(
        col(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    words_df = text_df.withColumns(
        {"words": find_all(text, WORD_PATTERN), "lines": non_blank_lines}
    )
    words_df = words_df.withColumns(
        {"vocabulary": array_distinct(words), "codes": sort_array(_phrase_codes(words))}
    )
    suffixes = transform(lines, lambda line: substring(rtrim(line), -3, 3))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, col("codes")),
        "n_lines": size(lines),
        "n_finished_lines": size(
            F.filter(suffixes, lambda suffix: suffix.rlike("[.!?。][\"'”»)]?$"))
        ),
        "n_distinct_words": size("vocabulary"),
        "n_stop_words": size(array_intersect("vocabulary", lit(list(STOP_WORDS)))),
        "n_non_letters": regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(r"\s[^a-z\s\p{L}]++(?!\S)")
        ),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
    }
    return words_df.select(
        col("id").alias(id_column),
        *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _phrase_codes(words: Column) -> Column:
    """Pack each phrase into a long, with a truncated hash in the high bits and its position in the low bits."""
    last_start = size(words) - PHRASE_WORDS

    def encode_phrase(start: Column) -> Column:
        return shiftleft(xxhash64(*_phrase(words, start)), _POSITION_BITS).bitwiseOR(
            start
        )

    return when(
        last_start >= 0, transform(sequence(lit(0), last_start), encode_phrase)
    ).otherwise(array())


def _count_repeated_words(words: Column, sorted_codes: Column) -> Column:
    """Count words in repeated phrases. Candidates are found by hash, then compared as text to rule out collisions."""

    def decode_phrase(code: Column) -> Column:
        start = code.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *_phrase(words, start)).alias("phrase"), start.alias("start")
        )

    candidate_codes = _keep_adjacent_duplicates(
        sorted_codes, lambda code: shiftright(code, _POSITION_BITS)
    )
    sorted_phrases = sort_array(transform(candidate_codes, decode_phrase))
    repeated = bind(
        sorted_phrases,
        lambda phrases: _keep_adjacent_duplicates(phrases, lambda item: item["phrase"]),
    )
    word_positions = transform(
        repeated["start"],
        lambda start: array(*(start + i for i in range(PHRASE_WORDS))),
    )
    return size(array_distinct(flatten(word_positions)))


def _keep_adjacent_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    def has_adjacent_duplicate(item: Column, index: Column) -> Column:
        return key(item).isin(key(get(items, index - 1)), key(get(items, index + 1)))

    return F.filter(items, has_adjacent_duplicate)


def _phrase(words: Column, start: Column) -> list[Column]:
    return [words[start], *(words[start + offset] for offset in range(1, PHRASE_WORDS))]
