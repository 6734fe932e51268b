"""Line-level cleaning and document-level quality checks using only SQL expressions.

Each row is processed independently, in roughly linear time in the text length, with no shuffle.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import bind, has_word, text_or_empty, with_struct_fields, words

# Lines that consist of one of these labels are treated as site navigation links.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases from legal, consent and placeholder notices in English, French, German and Spanish.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "politique de confidentialité",
    "tous droits réservés",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "política de privacidad",
    "todos los derechos reservados",
    "©",
)

_UP_TO_LAST_SENTENCE_END = (
    r"(?s)^.*(?:[。！？]|[.!?…؟।][\p{Pe}\p{Pf}\p{Pi}\"']*+(?!\S))"
)
_PUNCTUATION_RUN = r"[!?#*$%&^~=<>@]{2,}"
# The last four characters count as separators only when surrounded by spaces.
_MENU_SEPARATORS = r"[|•·▸►→>»›/](?<=[^>»›/]| .(?= ))"
_SYMBOLS = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks."""

    # A line fails the punctuation rule if complete sentences make up less than this fraction of it,
    min_sentence_share: float = 0.5
    # or if it exceeds this many punctuation runs (such as "!!" or "###") per word.
    max_piled_marks: float = 0.2
    # A line is navigation if it has three or more delimited items averaging at most this many words.
    max_menu_item_words: int = 4
    menu_labels: tuple[str, ...] = MENU_LABELS
    # A line is boilerplate if it contains a notice and is too short to be prose that mentions one.
    max_notice_words: int = 40
    notices: tuple[str, ...] = BOILERPLATE_PHRASES
    # A document is rejected if cleaning removes more than this fraction of non-newline characters.
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_and_assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines that fail a rule, then assess the quality of each document.

    Adds to every row:

    - ``cleaned_text``, ``lost_share`` (fraction of characters removed) and removed line counts per
      rule: ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``;
    - metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
      (duplicates of an earlier line) and ``n_repeat_words`` (words in a repeated trigram);
    - ``base_failed`` if the text is too short or too repetitive, and ``kept`` if it is neither and
      ``lost_share`` is within the threshold.

    Lines with no words are always kept. Null text is treated as empty: all its metrics are 0 and
    ``kept`` is false. Each row is evaluated on its own text only, regardless of its id.
    """
    text = text_or_empty()
    with_metrics = with_struct_fields(
        with_struct_fields(docs, _clean_lines(text, rules)), _compute_text_metrics(text)
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    passed = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": passed})


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first failed rule (``navigation``, ``boilerplate``, ``punctuation``), or null."""
    # Short-circuiting means words are counted only for the few lines that match a cheaper check.
    n_words = F.size(words(line))
    is_menu = bind(
        F.regexp_count(line, F.lit(_MENU_SEPARATORS)),
        lambda n_seps: (n_seps >= 2)
        & (n_words - n_seps <= rules.max_menu_item_words * (n_seps + 1)),
    )
    is_label = line.rlike(rf"(?iu)^\W*+{_alternation_pattern(rules.menu_labels)}\W*+$")
    is_short = line.rlike(rf"^\s*+(?:\S++\s*+){{0,{rules.max_notice_words}}}+\z")
    notices = F.lit([notice.lower() for notice in rules.notices])
    has_notice = bind(
        F.lower(line), lambda lowered: F.exists(notices, lambda n: lowered.contains(n))
    )
    sentence_chars = F.length(F.regexp_extract(line, _UP_TO_LAST_SENTENCE_END, 0))
    is_incomplete = sentence_chars < rules.min_sentence_share * F.length(F.rtrim(line))
    is_noisy = bind(
        F.regexp_count(line, F.lit(_PUNCTUATION_RUN)),
        lambda n_runs: (n_runs > 0) & (n_runs > rules.max_piled_marks * n_words),
    )
    return (
        F.when(~has_word(line), None)
        .when(is_menu | is_label, "navigation")
        .when(is_short & has_notice, "boilerplate")
        .when(is_incomplete | is_noisy, "punctuation")
    )


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def count_chars(lines: Column) -> Column:
        return F.length(F.array_join(lines.line, ""))

    def summarize(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda line: line.broken.isNull())
        lost_share = 1 - F.try_divide(count_chars(valid_lines), count_chars(lines))

        def count_failures(rule: str) -> Column:
            failures = F.filter(lines.broken, lambda failed_rule: failed_rule == rule)
            return F.size(failures).cast("long").alias(f"n_{rule}_lines")

        return F.struct(
            F.array_join(valid_lines.line, "\n").alias("cleaned_text"),
            F.coalesce(lost_share, F.lit(0.0)).alias("lost_share"),
            *map(count_failures, ("navigation", "boilerplate", "punctuation")),
        )

    def evaluate_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"), first_failed_rule(line, rules).alias("broken")
        )

    return bind(F.transform(F.split(text, "\n"), evaluate_line), summarize)


def _compute_text_metrics(text: Column) -> Column:
    def summarize(tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), has_word)
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)),
            "n_dup_lines": bind(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return bind(words(text), summarize)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent. Hashes are much faster to sort, so they are sorted
    first, and only n-grams with a duplicate hash are then compared word for word.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_REPEAT_WINDOW)]

    def hash_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    last_start = F.size(tokens) - _REPEAT_WINDOW
    entries = F.transform(F.sequence(F.lit(0), last_start), hash_ngram)
    candidates = _find_duplicate_entries(entries, lambda entry: F.shiftright(entry, 32))
    starts = _find_duplicate_entries(
        F.transform(candidates, resolve_ngram), lambda entry: entry.words
    ).start
    spans = F.transform(
        starts, lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return F.when(last_start > 0, F.size(F.array_distinct(F.flatten(spans)))).otherwise(
        0
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate `key`. Entries must sort primarily by that key."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_entries, i - 1)
            next_entry = F.get(sorted_entries, i + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, is_duplicate)

    return bind(F.sort_array(entries), select_duplicates)
