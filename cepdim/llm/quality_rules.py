"""Quality rules: counts per document, then distance from how its language is written.

Ordinary text of a language has stable shares of letter cases, digits, spaces,
punctuation and common words. A document whose shares lie far from its
language's, by Jensen-Shannon distance, is a list, a table, shouting or noise.
Everything is expressed in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepdim.llm.expressions import let
from cepdim.llm.storage import stored

SPACE = r"\x20\x09-\x0D"
WINDOW = 8

# Frequent function words of the languages that have a reference.
COMMON_WORDS = {
    "en": "the of and to a in is it that for was on are as with be by at from this".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au plus".split(),
    "es": "de la que el en y a los del se las por un para con no una su al es".split(),
}

# Character classes, by the pattern of the characters outside each. White space,
# symbols and the remaining characters, mostly small letters, are classes too.
CLASSES = {"capital": r"\P{Lu}+", "digit": r"[^0-9]+", "stop": r"[^.,;:!?'\"()-]+"}
SYMBOLS = r"[^#*$%&|<>]+"


def repeated_words(words: Column) -> Column:
    """Words lying in runs of eight words that occur twice or more, the first included."""

    def covered(windows: Column) -> Column:
        def of_sorted(pairs: Column) -> Column:
            again = F.filter(
                pairs,
                lambda p, i: (p["h"] == F.get(pairs, i - 1)["h"])
                | (p["h"] == F.get(pairs, i + 1)["h"]),
            )
            return F.aggregate(
                F.sort_array(F.transform(again, lambda p: p["at"])),
                F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                lambda seen, at: F.struct(
                    (at + WINDOW).alias("end"),
                    (seen["n"] + at + WINDOW - F.greatest(seen["end"], at)).alias("n"),
                ),
            )["n"]

        pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(F.sort_array(pairs), of_sorted)
        )

    def longer(runs: Column, by: int) -> Column:
        """Hashes of runs twice as long, from runs of ``by`` words."""
        return F.transform(runs, lambda h, i: F.xxhash64(h, F.get(runs, i + by)))

    one = F.transform(words, lambda w: F.xxhash64(w))
    eight = let(one, lambda h: let(longer(h, 1), lambda h: let(longer(h, 2), lambda h: longer(h, 4))))
    windows = F.slice(eight, F.lit(1), F.size(words) - (WINDOW - 1))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, covered))


def _common_counts(words: Column, lang: Column) -> Column:
    """Occurrences of each common word of ``lang``, then other words; null without a list."""

    def of(common: list[str]) -> Column:
        def counted(hits: Column) -> Column:
            each = [F.size(hits) - F.size(F.array_remove(hits, w)) for w in common]
            return F.array(*each, F.size(words) - F.size(hits))

        return let(F.filter(words, lambda w: w.isin(common)), counted)

    out = F.lit(None).cast("array<int>")
    for name, common in COMMON_WORDS.items():
        out = F.when(lang == name, of(common)).otherwise(out)
    return out


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang`` and the counts of every whole text; null texts have no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit("\t\n\x0b\x0c\r "))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, rf"[{SPACE}]+")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(rf"[^{SPACE}]"))
    of_words = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            _common_counts(w, F.col("lang")).alias("common"),
        ),
    )
    return docs.select(
        "doc_id",
        "lang",
        of_words.alias("words"),
        F.length(text).cast("long").alias("n_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long")
        .alias("n_dup_lines"),
        F.array(
            *[F.length(F.regexp_replace(text, p, "")).cast("long") for p in CLASSES.values()]
        ).alias("classes"),
    )


def with_histograms(counts: DataFrame) -> DataFrame:
    """Flat counts, with white space, symbols and other characters added to the classes."""
    spaces = F.col("n_chars") - F.col("words.word_chars")
    named = F.aggregate("classes", F.lit(0).cast("long"), lambda a, x: a + x)
    rest = F.greatest(F.col("words.word_chars") - F.col("n_symbols") - named, F.lit(0))
    return counts.select(
        "doc_id",
        "lang",
        "words.*",
        "n_symbols",
        "n_dup_lines",
        F.concat("classes", F.array(spaces, "n_symbols", rest)).alias("classes"),
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)  # at least 1, for empty texts
    return let(total, lambda t: F.transform(counts, lambda x: x / F.greatest(t, F.lit(1.0))))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1."""

    def half(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: (half(a, b) + half(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def language_references(counts: DataFrame, min_words: int, min_documents: int) -> DataFrame:
    """Typical shares of each language: the median over all its long enough documents.

    The row without a language is over all documents; languages with fewer than
    ``min_documents`` have none of their own.
    """

    def medians(histogram: str, size: int) -> Column:
        return F.array(
            *[F.percentile_approx(_shares(F.col(histogram))[i], 0.5, 1000) for i in range(size)]
        )

    long_enough = counts.where(F.col("n_words") >= min_words)
    usual = [
        medians("classes", len(CLASSES) + 3).alias("usual_classes"),
        medians("common", len(COMMON_WORDS["en"]) + 1).alias("usual_common"),
    ]
    each = long_enough.where("lang IS NOT NULL").groupBy("lang")
    every = long_enough.agg(*usual).select(F.lit(None).cast("string").alias("lang"), "*")
    enough = each.agg(*usual, F.count("*").alias("n")).where(F.col("n") >= min_documents)
    return enough.drop("n").unionByName(every)


def judge_documents(
    docs: DataFrame,
    max_class_distance: float = 0.2,
    max_word_distance: float = 0.5,
    min_words: int = 50,
    min_documents: int = 100,
) -> DataFrame:
    """One row per document: its counts, distances, ``base_failed`` and ``kept``.

    ``base_failed`` marks fewer than 20 words, or more than 30 % of words in
    repeated runs. The distances judge documents of at least ``min_words``
    words; others are kept unless the base rules fail. Documents without a language,
    or in one with fewer than ``min_documents`` of that length, are compared with all
    documents. Common words count only in languages that have a list of them. Null texts count as empty; repeated rows are judged alike; columns
    other than ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    counts = with_histograms(stored(document_counts(docs), "quality-counts"))
    usual = stored(language_references(counts, min_words, min_documents), "language-references")
    own = usual.where("lang IS NOT NULL")
    every = usual.where("lang IS NULL").select(F.col("usual_classes").alias("all_classes"))
    judged = counts.join(own, "lang", "left").crossJoin(every).withColumns(
        {
            "base_failed": (F.col("n_words") < 20)
            | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
            "class_distance": distance(
                _shares(F.col("classes")), F.coalesce("usual_classes", "all_classes")
            ),
            "word_distance": distance(_shares(F.col("common")), F.col("usual_common")),
        }
    )
    far = (F.col("class_distance") > max_class_distance) | (
        F.col("word_distance") > max_word_distance
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (
            ~F.col("base_failed")
            & ~((F.col("n_words") >= min_words) & F.coalesce(far, F.lit(False)))
        ).alias("kept"),
        "class_distance",
        "word_distance",
    )
