"""Delete runs of lines that already occur earlier in the corpus, with built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every few consecutive lines, and keeps the
least hash of each window as a fingerprint. Equal runs that fill a window have the same least hash,
so only places whose fingerprint occurs twice have to be compared. A long line takes several places
in a window, so that a repeated paragraph is found whether or not it is wrapped into lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveworks.errors import InvalidInputError
from groveworks.llm.frames import (
    document_key,
    join_on_document_key,
    unpack_row,
    text_or_empty,
    with_group_totals,
)
from groveworks.session import checkpoint


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, gram_lines: int = 2, line_words: int = 25
) -> DataFrame:
    """Every row with its repeats deleted from `text`, and the number `n_removed_lines`.

    A line goes if it lies in a run of `min_lines` lines that also starts earlier: in a document
    with a lower id, or higher up in the same one. A line counts once more for every `line_words`
    words in it, so by default any run with 50 words is long enough, even a single line.

    Lines end at a line feed and are compared exactly, by 64-bit hash. Blank lines do not count or
    interrupt a run, and go only from inside one. Null and empty texts stay as they are; a text that
    is all repeats becomes empty. Rows that are equal in id and text are one document and get the
    same result.

    `gram_lines` lines make a fingerprint. It changes the amount of work, never the result.
    """
    removed = repeated_lines(docs, min_lines, gram_lines, line_words)
    lines = F.split("row.text", "\n")
    numbers = F.col("line_numbers")
    joined = _with_materialized_column(
        join_on_document_key(docs, removed), "lines", F.when(numbers.isNotNull(), lines)
    )
    remaining = F.array_except(_index_sequence(F.size("lines")), numbers)
    rebuilt = F.array_join(F.transform(remaining, lambda at: F.get("lines", at)), "\n")
    return unpack_row(
        joined,
        text=F.when(numbers.isNull(), F.col("row.text")).otherwise(rebuilt),
        n_removed_lines=F.coalesce(F.array_size(numbers), F.lit(0)).cast("long"),
    )


def repeated_lines(
    docs: DataFrame, min_lines: int = 3, gram_lines: int = 2, line_words: int = 25
) -> DataFrame:
    """For each `doc` that repeats earlier runs, their `line_numbers`, counted from 0."""
    if not 1 <= gram_lines <= min_lines or line_words < 1:
        raise InvalidInputError(
            "gram_lines must be between 1 and min_lines, line_words positive"
        )
    lines = _hash_lines(docs, min_lines, line_words)
    fingerprints = checkpoint(_winnow(lines, min_lines, gram_lines))
    counted = with_group_totals(
        fingerprints, ["fingerprint"], ["doc"], places=(F.sum, F.lit(1))
    )
    runs = _extend_matches(counted.filter(F.col("places") > 1), min_lines)

    place = F.struct("doc", "first_line")
    dated = with_group_totals(
        runs, ["fingerprint", "run"], ["doc"], origin=(F.min, place)
    )
    numbers = F.flatten(F.collect_set(F.sequence("first_line", "last_line")))
    later = dated.filter(place > F.col("origin"))
    return later.groupBy("doc").agg(
        F.sort_array(F.array_distinct(numbers)).alias("line_numbers")
    )


def _hash_lines(docs: DataFrame, min_lines: int, line_words: int) -> DataFrame:
    """Each `doc` that can hold a run, with its non-blank `lines`, each as often as it counts."""

    def places(line: Column, number: Column) -> Column:
        weight = F.least(
            1 + F.regexp_count(line, F.lit(r"\S+")) / line_words, F.lit(min_lines)
        )
        count = F.when(line.rlike(r"\S"), weight.cast("int")).otherwise(0)
        return F.transform(
            F.array_repeat(F.xxhash64(line), count),
            lambda same, nth: F.struct(
                F.xxhash64(same, nth).alias("hash"), number.alias("number")
            ),
        )

    hashed = F.flatten(F.transform(F.split(text_or_empty(), "\n"), places))
    rows = docs.select(document_key(), F.explode(F.array(hashed)).alias("lines"))
    return rows.filter(F.size("lines") >= min_lines)


def _winnow(rows: DataFrame, min_lines: int, gram_lines: int) -> DataFrame:
    """One row per selected `fingerprint`, with the hashed lines `around` it on both sides."""
    window = min_lines - gram_lines + 1
    grams = F.transform(
        _index_sequence(F.size("lines") - gram_lines + 1),
        lambda at: F.struct(
            F.xxhash64(F.slice("lines", at + 1, gram_lines)["hash"]).alias(
                "fingerprint"
            ),
            at.alias("at"),
        ),
    )
    minima = F.transform(
        _index_sequence(F.size("grams") - window + 1),
        lambda at: F.array_min(F.slice("grams", at + 1, window))["at"],
    )

    def selected(at: Column) -> Column:
        first = F.greatest(at - window + 1, F.lit(0))
        return F.struct(
            F.get("grams", at)["fingerprint"].alias("fingerprint"),
            F.slice("lines", first + 1, at + min_lines - first).alias("around"),
        )

    rows = _with_materialized_column(rows, "grams", grams)
    return rows.select("doc", F.inline(F.transform(F.array_distinct(minima), selected)))


def _extend_matches(matches: DataFrame, min_lines: int) -> DataFrame:
    """Extend each match upwards and downwards in every way that makes `min_lines` lines.

    Equal extensions have the same `run`, so places are grouped and never paired. A longer repeat is
    a chain of overlapping extensions, because each of its windows has a fingerprint.
    """
    runs = F.transform(
        _index_sequence(F.size("around") - min_lines + 1),
        lambda at: F.struct(
            F.xxhash64(F.slice("around", at + 1, min_lines)["hash"]).alias("run"),
            F.get("around", at)["number"].alias("first_line"),
            F.get("around", at + min_lines - 1)["number"].alias("last_line"),
        ),
    )
    return matches.select("doc", "fingerprint", F.inline(runs))


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _with_materialized_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, so that it is not recomputed inside array lambdas."""
    return rows.withColumn(name, F.explode(F.array(value)))
