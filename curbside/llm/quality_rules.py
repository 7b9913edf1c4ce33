"""Quality rules over whole texts as one chain of built-in projections.

``measure`` counts words, symbols, stop words, repeated lines and repeated word
sequences per text; ``RULES`` is the threshold table, compiled into one boolean
column. No user function and no shuffle is involved, so the rules run inside the scan.

Words are runs of anything but ASCII white space. Defined cases: a null or empty text
has no words and all counts 0; repeated rows are measured alike; rows are never
dropped, the verdict is a column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3  # words in a repeated sequence

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for with on as be by this are from at an "
    "de la le les des et un une du que qui dans pour est par sur pas "
    "der die das und ist von zu mit den ein eine nicht im auf sich für "
    "el los las en y se del una por con su para al lo"
).split()

# Ratio, least and greatest accepted value (None: no bound).
RULES = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("stop_words", 2, None),
    ("repeated_line_share", None, 0.5),
    ("capital_share", None, 0.6),
)


def measure(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts per row: ``id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and the
    ratios that ``RULES`` names.

    ``n_repeat_words`` counts the words covered by three-word sequences that occur at least twice
    in the text, by their 64-bit hashes.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    split = documents.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", "text",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counted = split.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))).alias("stop_words"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", "[A-Z]+", ""))).alias("n_capitals"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.pow(F.lit(2.0), F.ceil(F.log2(F.size("words") + F.lit(2)))).cast("long").alias("span"),
    )
    kept = ["id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "stop_words", "n_capitals", "span"]
    low, high = F.col("span") - 1, -F.col("span")
    count = F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))
    pairs = counted.select(
        *kept, "hashes",
        F.slice(F.zip_with("hashes", F.slice("hashes", 2, F.size("hashes")), lambda a, b: F.xxhash64(a, b)), 1, count).alias("pairs"),
    )
    sequences = pairs.select(*kept, F.transform("pairs", lambda p, i: F.xxhash64(p, F.get("hashes", i + 2))).alias("sequences"))
    # The high bits of a sequence's hash, and its position in as many low bits as the text needs: sorted, equal
    # sequences are neighbours. In very long texts another one with the same high bits may come between.
    ordered = sequences.select(
        *kept, "sequences", F.sort_array(F.transform("sequences", lambda s, i: s.bitwiseAND(high).bitwiseOR(i.cast("long")))).alias("ordered")
    )
    none = F.lit(-1).cast("long")

    def twins_at(distance: int) -> Column:
        """Places of equal sequences that lie ``distance`` apart, two in a number."""
        def both(a: Column, b: Column) -> Column:
            one, other = a.bitwiseAND(low), b.bitwiseAND(low)
            same = (a.bitwiseXOR(b).bitwiseAND(high) == 0) & (F.get("sequences", one.cast("int")) == F.get("sequences", other.cast("int")))
            return F.when(same, F.shiftleft(one, 31).bitwiseOR(other)).otherwise(none)

        left = F.slice("ordered", 1, F.greatest(F.size("ordered") - distance, F.lit(0)))
        return F.array_remove(F.zip_with(left, F.slice("ordered", 1 + distance, F.size("ordered")), both), none)

    twins = ordered.select(*kept, F.concat(twins_at(1), twins_at(2)).alias("twins"))
    starts = twins.select(
        *kept,
        F.sort_array(
            F.array_distinct(
                F.concat(
                    F.transform("twins", lambda x: F.shiftright(x, 31)),
                    F.transform("twins", lambda x: x.bitwiseAND(F.lit((1 << 31) - 1))),
                )
            )
        ).alias("starts"),
    )
    window = F.lit(WINDOW).cast("long")
    covered = F.transform("starts", lambda p, i: F.least(window, F.coalesce(F.get("starts", i + 1) - p, window)))
    words = F.greatest(F.col("n_words"), F.lit(1))
    return starts.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
        (F.col("word_chars") / words).alias("mean_word_length"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        "stop_words",
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("repeated_line_share"),
        (F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))).alias("capital_share"),
    )


def passes(rules=RULES) -> Column:
    """The threshold table as one boolean column over the output of ``measure``."""
    bounds = [F.col(name) >= least for name, least, _ in rules if least is not None]
    bounds += [F.col(name) <= most for name, _, most in rules if most is not None]
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def apply_rules(documents: DataFrame, *, min_words: int = 50, max_repeat_percent: int = 50, rules=RULES,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's measures with ``base_failed`` (too short or too repetitive) and ``kept``."""
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        measure(documents, id_column=id_column, text_column=text_column)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & passes(rules))
    )
