"""Quality rules: counts with fixed limits, and divergence from what a language looks like.

A document's histogram of character classes and of its language's most common words is compared
with those of the whole corpus's documents in each language, by Jensen-Shannon distance. The
closest language counts, so a missing or wrong language label does no harm. Short documents have
noisy histograms and are not judged by them, nor are documents in a language of which the corpus
holds too few words to tell what it looks like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.text import SPACES, let, text_of, words_of
from storelens.session import Scratch

SYMBOLS = r"[^#*$%&|<>]+"  # everything but the symbols that are counted
WINDOW = 5  # words in a window
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# What is left once everything else is deleted: the classes of the character histogram.
CLASSES = {
    "upper": r"[^\p{Lu}]+",
    "lower": r"[^\p{Ll}]+",
    "digits": r"[^\p{Nd}]+",
    "stops": r"[^.,;:?'\"()-]+",
}
COMMON_WORDS = 12  # words in a language's reference
MIN_REFERENCE_WORDS = 1000  # in a language's documents, for it to have a reference

# Documents under these lengths are not compared; distances lie between 0 and 1.
MIN_CHARACTERS, MAX_CHARACTER_DISTANCE = 200, 0.28
MIN_COMPARED_WORDS, MAX_WORD_DISTANCE = 100, 0.29


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words which the text holds twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts_of_repeats(s: Column) -> Column:
            same = lambda x, k, at: (at >= 0) & (at < F.size(s)) & (F.get(s, at)["h"] == x["h"])
            repeats = F.filter(s, lambda x, k: F.coalesce(same(x, k, k - 1), F.lit(False))
                               | F.coalesce(same(x, k, k + 1), F.lit(False)))
            return F.sort_array(F.transform(repeats, lambda x: x["i"]))

        def length(r: Column) -> Column:
            steps = F.transform(r, lambda x, k: F.least(F.coalesce(F.get(r, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

        repeated = let(ordered, lambda s: let(starts_of_repeats(s), length))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(repeated)

    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) < WINDOW, 0).otherwise(let(hashes, covered))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, SPACES, "")) > 0)
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def common_words(docs: DataFrame, text_column: str, lang_column: str, k: int = COMMON_WORDS) -> dict[str, dict[str, float]]:
    """The k most frequent words of each language and their shares, over all documents with a language.

    Languages are few and k is fixed, so the answer is small. How rare a language is among the
    documents doesn't matter, only that it has MIN_REFERENCE_WORDS."""
    labelled = docs.where(F.col(lang_column).isNotNull()).select(F.col(lang_column).cast("string").alias("lang"), text_column)
    counts = labelled.select("lang", F.explode(words_of(text_column)).alias("word")).groupBy("lang", "word").count()
    totals = counts.groupBy("lang").agg(F.sum("count").alias("all")).where(F.col("all") >= MIN_REFERENCE_WORDS)
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= k).join(totals, "lang")
    found: dict[str, dict[str, float]] = {}
    for row in top.orderBy("lang", "rank").collect():
        found.setdefault(row["lang"], {})[row["word"]] = row["count"] / row["all"]
    return found


def _with_rest(shares: list[float]) -> Column:
    """The shares and what they leave of 1, as an array."""
    return F.array(*map(F.lit, [*shares, max(1 - sum(shares), 0.0)]))


def _distance(counts: Column, total: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2) of a row's histogram from a reference.

    The histogram's last class is what the counts leave of the total."""
    part = lambda x, middle: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
    term = lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2)
    add = lambda total, x: total + x
    shares = F.transform(counts, lambda c: c / total)
    rest = lambda p: F.greatest(1 - F.aggregate(p, F.lit(0.0), add), F.lit(0.0))
    histogram = let(shares, lambda p: F.concat(p, F.array(rest(p))))
    return F.sqrt(F.greatest(F.aggregate(F.zip_with(histogram, reference, term), F.lit(0.0), add) / 2, F.lit(0.0)))


def _word_distance(words: Column, common: dict[str, dict[str, float]]) -> Column:
    """Distance of a text's common words from those of the closest language."""
    if not common:
        return F.lit(None).cast("double")
    references = F.array(*(F.struct(F.array(*map(F.lit, of)).alias("words"), _with_rest([*of.values()]).alias("shares"))
                           for of in common.values()))
    kept = F.filter(words, lambda w: w.isin(sorted({w for of in common.values() for w in of})))
    count = lambda found: lambda word: F.struct(word.alias("word"), F.size(F.filter(found, lambda x: x == word)).alias("n"))
    counted = let(kept, lambda found: F.transform(F.array_distinct(found), count(found)))

    def closest(counts: Column) -> Column:
        count_of = lambda word: F.coalesce(F.get(F.filter(counts, lambda x: x["word"] == word), F.lit(0))["n"], F.lit(0))
        return F.array_min(F.transform(references, lambda of: _distance(F.transform(of["words"], count_of), F.size(words), of["shares"])))

    return let(counted, closest)


def _features(docs: DataFrame, id_column: str, text_column: str, lang_column: str, common: dict[str, dict[str, float]]) -> DataFrame:
    """Counts of each document, its character classes, and how far its common words are from the languages'."""
    text = docs.select(F.col(id_column).alias("id"), F.col(lang_column).cast("string").alias("lang"),
                       text_of(text_column).alias("text"), words_of(text_column).alias("words"))
    left = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    # A language without a reference can't be told from the others' references.
    comparable = F.col("lang").isNull() | F.col("lang").isin([*common])
    return text.select(
        "id", "lang", comparable.alias("comparable"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        left(SYMBOLS).alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array(*(left(pattern) for pattern in CLASSES.values())).alias("classes"),
        F.when(comparable & (F.size("words") >= MIN_COMPARED_WORDS), _word_distance(F.col("words"), common)).alias("word_distance"),
    )


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     lang_column: str = "lang") -> DataFrame:
    """One row for each document: id, the counts, base_failed, both distances, kept.

    A document fails if it has under MIN_WORDS words or over MAX_REPEATED_PERCENT of them in
    repeated windows, or if it is long enough to compare and its characters or common words are
    too far from every language. A distance is null where it isn't compared: in short documents,
    and in those whose language has no reference."""
    scratch = Scratch(docs.sparkSession, "quality-rules")
    common = common_words(docs, text_column, lang_column)
    rows = scratch.store(_features(docs, id_column, text_column, lang_column, common), "features")

    sums = [F.sum("word_chars").alias("word_chars"), *(F.sum(F.col("classes")[i]).alias(f"class_{i}") for i in range(len(CLASSES)))]
    languages = rows.where(F.col("lang").isin([*common])).groupBy("lang").agg(*sums).collect()
    references = F.array(*(_with_rest([of[f"class_{i}"] / max(of["word_chars"], 1) for i in range(len(CLASSES))]) for of in languages))
    closest = F.array_min(F.transform(references, lambda of: _distance(F.col("classes"), F.col("word_chars"), of)))
    character_distance = closest if languages else F.lit(None).cast("double")

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    far = (F.coalesce(F.col("character_distance") > MAX_CHARACTER_DISTANCE, F.lit(False))
           | F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False)))
    return (
        rows.withColumn("base_failed", failed)
        .withColumn("character_distance", F.when(F.col("comparable") & (F.col("word_chars") >= MIN_CHARACTERS), character_distance))
        .select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "character_distance", "word_distance", (~F.col("base_failed") & ~far).alias("kept"))
    )
