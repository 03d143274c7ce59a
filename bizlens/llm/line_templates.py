"""Removal of template lines that recur across documents.

Lines are sorted into a tree of fixed depth: by their number of tokens, then
by their first three tokens, where tokens holding a digit count as variable.
The rest of a line is cut into at most eight fields (single tokens in lines
of up to eleven). Within a leaf of the tree, fields common to several
distinct lines or contexts are kept and the others generalised to variables,
which gives the line's template. Everything runs on hashes of lines.

A template is dropped where it recurs in different documents: the fewer
words it has, the more texts must hold it (`REPEATED_WORDS`). Equal texts
count as one, and only texts with lines of their own besides the recurring
ones count, so copies of a whole document, edited or not, keep their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.text import WORD_CHARACTER, bound, join_found, stored, words_of

LEADING_TOKENS = 3
FIELDS = 8
# Fixed words times texts from which on a repeat is no chance: two texts for
# 20 words, eight for 5.
REPEATED_WORDS = 40
MIN_CONSTANT_SHARE = 0.6
# Texts that share four fifths of their words are versions of one document.
MIN_OWN_SHARE = 0.2
END_TOKENS = 8

# A word with a digit in it: a number, date, address, key or count.
_VARIABLE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*"


def parse_lines(docs: DataFrame) -> DataFrame:
    """One row per line that holds a word: the document's key, the line's
    position and number of words, its leaf in the tree, the texts its template
    needs, its fields, and its opening and ending, all texts as hashes."""
    text, line = F.col("text"), F.col("_line")
    lines = docs.where(text.isNotNull()).select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("pos", "_line"))
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, _VARIABLE, "<*>")).otherwise(line)
    rows = lines.where(line.rlike(WORD_CHARACTER)).select("doc_id", "text_hash", "pos", words_of(masked).alias("_tokens"))
    rows = rows.withColumn("_fixed", F.size(F.array_remove("_tokens", "<*>")))
    size = F.size("_tokens")
    rest = size - LEADING_TOKENS
    n = F.greatest(F.least(rest, F.lit(FIELDS)), F.lit(0))
    begin = lambda i: F.floor(i * rest / n).cast("int")
    # Parts that hold only variables are 0: sharing them says nothing.
    worded = lambda tokens: (F.col("_fixed") == size) | (F.size(F.array_remove(tokens, "<*>")) > 0)
    part = lambda tokens, hashed: F.when(worded(tokens), hashed(tokens)).otherwise(0)
    fields = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: part(
        F.slice("_tokens", begin(i) + LEADING_TOKENS + 1, begin(i + 1) - begin(i)), lambda tokens: F.hash(i, tokens)
    ))).otherwise(F.array().cast("array<int>"))
    needed = F.greatest(F.ceil(REPEATED_WORDS / F.greatest("_fixed", F.lit(1))), F.lit(2)).cast("int")
    return rows.select(
        "doc_id", "text_hash", "pos", size.alias("n_words"), needed.alias("needed"),
        F.xxhash64(size, needed, F.slice("_tokens", 1, LEADING_TOKENS)).alias("leaf"),
        fields.alias("fields"),
        part(F.slice("_tokens", 1, END_TOKENS), F.xxhash64).alias("opening"),
        part(F.slice("_tokens", F.greatest(size - END_TOKENS + 1, F.lit(1)), END_TOKENS), F.xxhash64).alias("ending"),
    )


def independent_texts(lines: DataFrame) -> DataFrame:
    """The texts (`text_hash`) with enough words in lines of their own: lines
    that share neither opening nor ending with a line of another text."""
    ends = F.array_distinct(F.filter(F.array("opening", "ending"), lambda x: x != 0))
    keyed = lines.select("text_hash", "pos", "n_words", F.explode(ends).alias("part"))
    shared = stored(keyed.groupBy("part").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).where("a < b").select("part"), "shared-parts")
    # Copies of a text count once, as do the two ends of a line.
    words = lambda rows, name: rows.groupBy("text_hash", "pos").agg(F.first("n_words").alias("n")).groupBy("text_hash").agg(F.sum("n").alias(name))
    known = words(join_found(keyed, shared, ["part"], "left_semi"), "n_known")
    whole = words(lines, "n")
    return whole.join(known, "text_hash", "left").where(F.col("n") - F.coalesce("n_known", F.lit(0)) >= MIN_OWN_SHARE * F.col("n")).select("text_hash")


def recurring_lines(lines: DataFrame) -> DataFrame:
    """The distinct lines (`leaf`, `line`) whose template recurs across
    documents. Rows are combined before every shuffle, so a line that a third
    of all documents share is one row per task."""
    key = ["leaf", "line"]
    wide = lines.groupBy("leaf").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).where("a < b").select("leaf")
    held = join_found(lines, stored(wide, "shared-leaves"), ["leaf"], "left_semi")
    held = held.select("leaf", F.xxhash64("fields").alias("line"), "fields", "needed", "text_hash").dropDuplicates([*key, "text_hash"])
    # Texts that don't count as different documents are NULL from here on.
    counted = independent_texts(lines).withColumn("text", F.col("text_hash"))
    shared = stored(held.join(counted, "text_hash", "left").drop("text_hash"), "shared-lines")
    fields = shared.select(*key, "needed", "text", F.posexplode("fields").alias("slot", "field"))
    common = fields.groupBy("leaf", "slot", "field", "needed").agg(F.count_distinct("text").alias("n")).where("n >= needed").select("leaf", "slot", "field")
    constant = fields.select(*key, "slot", "field").distinct().join(common, ["leaf", "slot", "field"], "left_semi").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_constant"), F.sum(F.xxhash64("slot", "field").cast("decimal(20,0)")).alias("constants")
    )
    # Words with a digit are equal by now, so a field that differs is wording.
    # The fewer texts a line needs, the less may differ: two long lines that
    # do may be versions of one paragraph.
    least = F.greatest(1 - 0.05 * F.col("needed"), F.lit(MIN_CONSTANT_SHARE))
    templates = shared.join(constant, key, "left").where(F.coalesce("n_constant", F.lit(0)) >= least * F.size("fields")).select(
        *key, "needed", "text", F.coalesce("constants", F.lit(0)).alias("constants")
    )
    recurring = templates.groupBy("leaf", "constants", "needed").agg(F.count_distinct("text").alias("n")).where("n >= needed")
    return templates.join(recurring, ["leaf", "constants"], "left_semi").select(*key).distinct()


def drop_template_lines(docs: DataFrame) -> DataFrame:
    """Documents without their recurring template lines.

    `docs` needs `doc_id` and `text`; other columns pass through. Adds
    `n_lines_dropped`. A text may become empty; NULL stays NULL. Documents
    with equal ids are told apart by their texts.
    """
    lines = stored(parse_lines(docs), "lines")
    found = stored(recurring_lines(lines), "recurring-lines")
    hits = lines.withColumn("line", F.xxhash64("fields")).join(found, ["leaf", "line"], "left_semi")
    # The positions of one document's lines: no more than its own text.
    dropped = hits.groupBy("doc_id", F.col("text_hash").alias("_text_hash")).agg(F.collect_set("pos").alias("_dropped"))
    keyed = docs.drop("n_lines_dropped").withColumn("_text_hash", F.xxhash64("text"))
    joined = keyed.join(dropped, ["doc_id", "_text_hash"], "left")
    left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped"))
    rest = F.array_join(bound(F.split("text", "\n"), lambda lines: F.transform(left(lines), lambda i: F.get(lines, i))), "\n")
    return joined.select(
        *[F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_lines_dropped"],
        F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_lines_dropped"),
    )
