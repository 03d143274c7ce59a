"""Rule-based quality filter: a table of thresholds over text ratios,
compiled into one projection of built-in expressions.

Every rule names a ratio and the range a readable text keeps it in. A
document is kept when it passes the base checks (at least `MIN_WORDS` words
and at most half of them inside repeated three-word windows) and every rule.
NULL and empty texts have no words, fail the base checks and are rejected.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.text import WORD_CHARACTER, bound, words_of

MIN_WORDS = 50


class Rule(NamedTuple):
    """A ratio, named as in `ratios`, and the closed range it must lie in."""

    ratio: str
    low: float
    high: float


RULES = [
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", 0.0, 0.1),
    Rule("stop_words_per_word", 0.01, 1.0),
    Rule("repeated_lines_per_line", 0.0, 0.5),
]

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was with as be on this are or by from "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les des en un du une que est pour qui dans par sur pas "
    "el los las se del por con para al lo como su"
).split()


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts the rules rest on to documents with a `text`:

    `n_words`, `word_chars` (code points inside words), `n_symbols`
    (characters of `#*$%&|<>`), `n_lines` (lines holding a word),
    `n_dup_lines` (of those, lines equal to an earlier one), `n_stop_words`
    and `n_repeat_words` (words inside three-word windows that occur twice
    or more in the text).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    stop_words = sorted(set(STOP_WORDS))
    lines = bound(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)), lambda x: F.struct(
        F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated")
    ))

    def windows(words: Column) -> Column:
        last = F.size(words) - 3
        at = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), at)).otherwise(F.array().cast("array<bigint>"))

    def repeated(hashes: Column) -> Column:
        return F.when(F.size(hashes) > F.size(F.array_distinct(hashes)), _words_in_repeats(hashes)).otherwise(F.lit(0))

    counts = bound(words_of(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines["n"].alias("n_lines"),
        lines["repeated"].alias("n_dup_lines"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(stop_words))).cast("long").alias("n_stop_words"),
        bound(windows(words), repeated).cast("long").alias("n_repeat_words"),
    ))
    # A generated row is computed once, also where a filter on it follows.
    return docs.select(*docs.columns, F.inline(F.array(counts)))


def _words_in_repeats(windows: Column) -> Column:
    """Words covered by three-word windows whose hash occurs twice or more."""
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(pairs, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    covered = lambda p: F.aggregate(
        p,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    return covered(bound(by_hash, starts))


def ratios() -> dict[str, Column]:
    """The ratios rules may name, over the columns of `with_text_counts`."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "mean_word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_words_per_word": per("n_stop_words", "n_words"),
        "repeated_lines_per_line": per("n_dup_lines", "n_lines"),
    }


def judge(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The documents with their counts, `base_failed` and `kept`.

    `docs` needs `text`; other columns pass through, and a column that is
    named like one of the results is replaced by it.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words", "base_failed", "kept"]
    counted = with_text_counts(docs.drop(*made))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    by_name = ratios()
    passed = F.lit(True)
    for rule in rules:
        passed = passed & by_name[rule.ratio].between(rule.low, rule.high)
    return counted.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & passed)
