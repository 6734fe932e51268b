"""Deduplicate runs of consecutive lines across a corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) indexes only the minimum line hash in each window.
Identical runs that meet the length threshold contain the same window, so they share a fingerprint.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import bind, columns_except, row_key, text_or_empty, words
from almoner.operators.joins import lookup
from almoner.scratch import materialize


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size of a duplicate run to remove. Reaching either `lines` or `words` is enough."""

    lines: int = 3
    words: int = 50

    def __post_init__(self):
        if min(self.lines, self.words) < 1:
            raise ValueError("a run has at least one line and one word")

    def sizes_from(self, start: Column) -> Column:
        """Return the sizes, ascending up to `lines`, of runs from `start` that meet the threshold."""
        counts = F.col("word_counts")

        def meets_threshold(size: Column) -> Column:
            total = F.aggregate(
                _run_positions(start, size), F.lit(0), lambda acc, i: acc + counts[i]
            )
            in_bounds = start + size <= F.size(counts)
            return in_bounds & ((size == self.lines) | (total >= self.words))

        return F.filter(F.sequence(F.lit(1), F.lit(self.lines)), meets_threshold)


def remove_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove runs of lines that meet `threshold` and duplicate a run that starts earlier.

    Runs are ordered by ``doc_id`` (nulls last), then by position in the document, so the first
    occurrence of every line is kept. Lines are compared by their words. Lines with no words neither
    count toward a run nor break it, and are removed only from inside a duplicate run of up to
    `threshold.lines` lines.

    Returns every row with the deduplicated ``text``, the original ``n_lines``, ``n_removed_lines``
    and ``removed_runs`` (zero-based first and last line numbers). Null text stays null and has no
    lines. Rows with the same id and text are treated as one document and get the same result.
    """
    line_hashes = materialize(_hash_lines(docs))
    seeds = _find_shared_seeds(
        materialize(_winnow_fingerprints(line_hashes, threshold))
    )
    runs = materialize(_extend_seeds(line_hashes.join(seeds, "row_key"), threshold))
    return _remove_lines(docs, materialize(_find_repeated_lines(runs)))


def _run_positions(start: Column, size: Column) -> Column:
    """Return a run's line indices. Slicing instead would copy all the lines for every run."""
    return F.sequence(start, start + size - 1)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Compute the line number, 128-bit hash and word count of each line that contains a word."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return bind(
            words(line),
            lambda tokens: F.struct(
                line_number.alias("number"),
                F.unhex(F.md5(F.array_join(tokens, " "))).alias("hash"),
                F.size(tokens).alias("words"),
            ),
        )

    lines = F.transform(F.split(text_or_empty(), "\n"), hash_line)
    lines_with_words = F.filter(lines, lambda line: line.words > 0).alias("lines")
    return docs.select("doc_id", row_key("text"), lines_with_words).selectExpr(
        "doc_id",
        "row_key",
        "lines.number AS numbers",
        "lines.hash AS hashes",
        "lines.words AS word_counts",
    )


def _winnow_fingerprints(line_hashes: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Select the minimum line hash in each window as a fingerprint.

    A window is the shortest run that starts at a given line and meets `threshold`.
    """
    hashes = F.col("hashes")

    def window_argmin(_: Column, start: Column) -> Column:
        window = _run_positions(start, F.get(threshold.sizes_from(start), 0))
        indexed = F.transform(
            window, lambda i: F.struct(hashes[i].alias("hash"), i.alias("at"))
        )
        return F.array_min(indexed).at

    positions = F.array_distinct(F.array_compact(F.transform(hashes, window_argmin)))
    fingerprints = F.transform(
        positions,
        lambda i: F.struct(i.alias("at"), F.xxhash64(hashes[i]).alias("fingerprint")),
    )
    return line_hashes.select("row_key", F.inline(fingerprints))


def _find_shared_seeds(fingerprints: DataFrame) -> DataFrame:
    """Return each document's ``seeds``: positions whose fingerprint occurs more than once."""
    repeated = (
        fingerprints.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    matched = lookup(
        fingerprints, materialize(repeated), "fingerprint", "semi", spread_by="row_key"
    )
    return matched.groupBy("row_key").agg(F.collect_set("at").alias("seeds"))


def _extend_seeds(seeded_docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Extend each seed in both directions into all candidate runs that meet `threshold`.

    Identical runs get the same ``run`` hash, which avoids a quadratic pairwise comparison.
    Longer matches are covered by a chain of these runs.
    """

    def get_candidate_starts(seed: Column) -> Column:
        return F.sequence(F.greatest(seed - threshold.lines + 1, F.lit(0)), seed)

    def build_runs_from(start: Column) -> Column:
        def build_run(size: Column) -> Column:
            hashes = F.transform(
                _run_positions(start, size), lambda i: F.get("hashes", i)
            )
            concatenated = F.aggregate(
                hashes, F.lit(b""), lambda acc, x: F.concat(acc, x)
            )
            return F.struct(
                F.unhex(F.md5(concatenated)).alias("run"),
                F.get("numbers", start).alias("first"),
                F.get("numbers", start + size - 1).alias("last"),
            )

        return F.transform(threshold.sizes_from(start), build_run)

    starts = F.array_distinct(F.flatten(F.transform("seeds", get_candidate_starts)))
    return seeded_docs.select(
        "doc_id", "row_key", F.inline(F.flatten(F.transform(starts, build_runs_from)))
    )


def _find_repeated_lines(runs: DataFrame) -> DataFrame:
    """Return each document's sorted line numbers in duplicate runs, excluding first occurrences."""
    sort_key = F.struct(
        F.isnull("doc_id").alias("nameless"), "doc_id", "row_key", "first"
    )
    first_occurrences = (
        runs.groupBy("run")
        .agg(F.min(sort_key).alias("earliest"), F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )
    return (
        lookup(
            runs, materialize(first_occurrences), "run", "inner", spread_by="row_key"
        )
        .where(sort_key > F.col("earliest"))
        .select("row_key", F.explode(F.sequence("first", "last")).alias("number"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("number")).alias("repeated"))
    )


def _remove_lines(docs: DataFrame, repeated_lines: DataFrame) -> DataFrame:
    output_cols = ["text", "n_lines", "n_removed_lines", "removed_runs"]
    passthrough = F.struct(*columns_except(docs, output_cols)).alias("others")
    # Never broadcast the line number arrays: they grow with the corpus and are far larger than
    # their file size suggests. A shuffle hash join also avoids sorting the texts.
    removals = repeated_lines.hint("shuffle_hash")
    joined = docs.select(row_key("text"), "text", passthrough).join(
        removals, "row_key", "left"
    )
    joined = joined.withColumns(
        {
            "lines": F.split("text", "\n"),
            "repeated": F.coalesce("repeated", F.array().cast("array<int>")),
        }
    )
    lines, removed = F.col("lines"), F.col("repeated")
    retained = F.array_except(F.transform(lines, lambda _, number: number), removed)
    starts = F.filter(
        removed, lambda number, i: ~F.get(removed, i - 1).eqNullSafe(number - 1)
    )
    ends = F.filter(
        removed, lambda number, i: ~F.get(removed, i + 1).eqNullSafe(number + 1)
    )
    runs = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last"))
    )
    cleaned = joined.select(
        "others",
        F.array_join(F.transform(retained, lambda number: lines[number]), "\n").alias(
            "text"
        ),
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.size(removed).cast("long").alias("n_removed_lines"),
        runs.alias("removed_runs"),
    )
    return cleaned.select("others.*", *output_cols)
