"""Rule-based quality filtering: a table of thresholds, compiled into one Spark expression.

The metrics follow Rae et al., "Scaling language models" (2021). They are computed per row with
built-in functions, so the job is a single scan with no shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.llm.corpus import WORD_PATTERN, read_table
from welltally.llm.expressions import let, index_array

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8
# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for with as was be are on by this have from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec",
    "es": "de la que el en y a los del se las por un para con no una su al lo es",
}
# Maps each ratio to its (numerator, denominator) count fields.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "doubled_word_ratio": ("n_doubled_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class Rule(NamedTuple):
    """Inclusive bounds on a count or ratio; ``None`` leaves that side unbounded."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repeated_passages", "repeat_word_ratio", at_most=0.3),
)
RULES = (
    Rule("odd_word_length", "mean_word_length", at_least=3, at_most=10),
    Rule("many_symbols", "symbol_ratio", at_most=0.1),
    Rule("shouting", "exclamation_ratio", at_most=0.3),
    Rule("few_stop_words", "stop_word_ratio", at_least=0.04),
    Rule("stuttering", "doubled_word_ratio", at_most=0.3),
    Rule("repeated_lines", "dup_line_ratio", at_most=0.4),
    Rule("mostly_bullets", "bullet_line_ratio", at_most=0.9),
    Rule("unfinished_lines", "ellipsis_line_ratio", at_most=0.3),
)


def quality_report(
    text: Column, rules: Sequence[Rule] = RULES, stop_words: Iterable[str] | None = None
) -> Column:
    """Return a struct of text counts, ``base_failed``, ``kept`` and the ``failed_rules`` names.

    ``BASE_RULES`` always apply, in addition to ``rules``. Null text is treated as empty and fails
    as too short. A ratio with a zero denominator never violates a rule. Only lines that contain a
    word are counted.
    """
    if stop_words is None:
        stop_words = " ".join(STOP_WORDS.values()).split()
    case_variants = sorted(
        {form for w in stop_words for form in (w, w.capitalize(), w.upper())}
    )
    text = F.coalesce(text, F.lit(""))
    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = let(
        tokenized, lambda t: _text_counts(text, t["words"], t["lines"], case_variants)
    )
    return let(counts, lambda c: _with_rule_results(c, rules))


def with_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the :func:`quality_report` fields as columns, replacing any with the same name."""
    fields = F.inline(F.array(quality_report(F.col("text"), rules)))
    return docs.drop(*docs.select(fields).columns).select("*", fields)


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the default rules."""
    quality_df = with_quality(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def _text_counts(
    text: Column, words: Column, lines: Column, stop_words: list[str]
) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""
    starts = index_array(F.size(words) - REPEAT_WINDOW_WORDS + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW_WORDS)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(REPEAT_WINDOW_WORDS)
            )

        return F.aggregate(
            F.transform(duplicate_starts, count_new_words),
            F.lit(0),
            lambda acc, n: acc + n,
        )

    # Most texts have no duplicate n-grams, so check the hashes first to skip the sort.
    distinct_hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(ngram_at(start)))
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.array_join(ngram_at(start), " ").alias("text"), start.alias("start")
        ),
    )
    exact_count = let(
        let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(distinct_hashes) <= F.size(words) - REPEAT_WINDOW_WORDS, exact_count
    ).otherwise(0)


def _with_rule_results(counts: Column, rules: Sequence[Rule]) -> Column:
    def get_failed_rules(rule_set: Sequence[Rule]) -> Column:
        names = (F.when(_violates_rule(counts, rule), rule.name) for rule in rule_set)
        return F.array_compact(F.array(*names))

    failed_rules = get_failed_rules([*BASE_RULES, *rules])
    return (
        counts.withField("base_failed", F.size(get_failed_rules(BASE_RULES)) > 0)
        .withField("kept", F.size(failed_rules) == 0)
        .withField("failed_rules", failed_rules)
    )


def _violates_rule(counts: Column, rule: Rule) -> Column:
    if rule.measure in RATIOS:
        value = F.try_divide(*(counts[name] for name in RATIOS[rule.measure]))
    else:
        value = counts[rule.measure]
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))
