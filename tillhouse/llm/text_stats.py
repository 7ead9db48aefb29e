"""Per-document statistics for quality filtering, using native Spark expressions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.documents import WHITE_SPACE, text_or_empty, unpack_row, split_words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)


def add_text_stats(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS` as bigint columns. All are 0 for a text with no words.

    `word_chars` counts the code points in words. Of those, `n_symbols` counts the ones in
    `#*$%&|<>`, `n_capitals` the uppercase letters, and `n_non_letters` the ones that are neither
    letters nor combining marks. `n_lines` counts non-blank lines, and `n_dup_lines` those that
    duplicate an earlier line. `n_repeat_words` counts the words covered by repeated word trigrams.
    """
    text = text_or_empty()
    # Prose is mostly lowercase letters, so strip them before counting the rarer character classes.
    non_lowercase_runs = regexp_extract_all(text, lit(f"[^a-z{WHITE_SPACE}]+"), 0)
    parsed_df = docs.select(
        struct("*").alias("row"),
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")).alias(
            "lines"
        ),
        array_join(non_lowercase_runs, "").alias("rest"),
    )
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_characters("rest", "[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(),
        "n_lines": size("lines"),
        "n_capitals": _count_characters("rest", r"\p{Lu}"),
        "n_non_letters": _count_characters("rest", r"[^\p{L}\p{M}]"),
    }
    stats_df = parsed_df.withColumn("windows", _sorted_windows()).select(
        "row", *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
    )
    return unpack_row(stats_df, *COUNT_COLUMNS)


def ratio_or_zero(numerator_col: str, denominator_col: str) -> Column:
    """Divide two count columns, clamping the denominator to at least 1 so that 0/0 returns 0."""
    return col(numerator_col) / greatest(denominator_col, lit(1))


def _count_characters(text_col: str, char_class: str) -> Column:
    return length(text_col) - length(regexp_replace(text_col, f"{char_class}+", ""))


def _sorted_windows() -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = size("words") - 2
    shifted_words = (
        F.slice("words", start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    )
    positions = sequence(lit(1), n_trigrams).alias("place")
    return when(n_trigrams > 0, sort_array(arrays_zip(*shifted_words, positions)))


def _count_repeated_words() -> Column:
    def matches_at(trigram: Column, index: Column) -> Column:
        other = get("windows", index)
        return (trigram.c == other.c) & (trigram.b == other.b) & (trigram.a == other.a)

    repeated_trigrams = F.filter(
        "windows",
        lambda trigram, i: matches_at(trigram, i - 1) | matches_at(trigram, i + 1),
    )
    word_positions = flatten(
        transform(repeated_trigrams["place"], lambda pos: array(pos, pos + 1, pos + 2))
    )
    return coalesce(array_size(array_distinct(word_positions)), lit(0))
