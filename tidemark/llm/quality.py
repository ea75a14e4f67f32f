"""Quality rules for documents: fixed limits, and robust outliers among similar documents.

Documents of one language and source are described by three statistics. Their centre and
covariance are estimated by the minimum covariance determinant: from the three quarters of
the documents that lie closest together, found by concentration steps, so that junk
does not widen what counts as usual. A document is rejected if its Mahalanobis distance
from the centre is beyond what such documents reach by chance.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window whose repetition counts.
WINDOW = 5

#: The statistics compared, as rates over words. Short texts are drawn towards the usual
#: word length by this many words, since a few words say little.
BORROWED_WORDS, USUAL_WORD_LENGTH = 20, 5.0
#: The least spread that each statistic is taken to have in any group.
VECTOR = {"word_length": 0.15, "symbol_rate": 0.05, "repeat_rate": 0.05}
#: Share of a group that the estimates rest on, and steps to find it.
CORE_SHARE, CONCENTRATION_STEPS = 0.75, 3
#: Makes the core's covariance that of the whole group if it is normal: the share over the
#: chi-square probability, with two more degrees of freedom, of the share's quantile.
CORE_SCALE = 1.61
#: Squared distance that one in a million normal documents exceeds (chi-square, 3 degrees).
FARTHEST = 30.66
PAIRS = list(combinations_with_replacement(VECTOR, 2))
GROUP = ["lang", "source"]
#: Parts that the documents of a group are dealt into when they meet its estimates, so that a
#: group with a large share of all documents is not one task.
PARTS = 32


def text_statistics(docs: DataFrame) -> DataFrame:
    """Count what the rules look at in ``docs`` (doc_id, text, lang, source), row by row.

    Returns doc_id, lang, source, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line) and n_repeat_words (words
    inside windows of five that occur at least twice in the text). A null text has none of them.
    """
    hashed = ", ".join(f"words[i + {k}]" for k in range(WINDOW))
    return (
        docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
        .withColumn("windows", F.expr(
            f"if(size(words) < {WINDOW}, array(), transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64({hashed})))"))
        # equal windows stand side by side once sorted; texts without any skip all of this
        .withColumn("sorted", F.expr(
            "if(size(array_distinct(windows)) = size(windows), array(), "
            "sort_array(transform(windows, (h, i) -> struct(h, i))))"))
        .withColumn("starts", F.expr(
            "sort_array(transform(filter(sorted, (w, i) -> w.h <=> get(sorted, i - 1).h or w.h <=> get(sorted, i + 1).h),"
            " w -> w.i))"))
        .select(
            "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(f"aggregate(transform(starts, (s, i) -> least({WINDOW}, coalesce(get(starts, i + 1) - s, {WINDOW}))),"
                   " 0L, (a, n) -> a + n)").alias("n_repeat_words")))


def statistic_vector(stats: DataFrame) -> DataFrame:
    words = F.col("n_words") + BORROWED_WORDS
    return stats.withColumns({
        "word_length": (F.col("word_chars") + BORROWED_WORDS * USUAL_WORD_LENGTH) / words,
        "symbol_rate": F.col("n_symbols") / words,
        "repeat_rate": F.col("n_repeat_words") / words,
        "part": F.pmod(F.xxhash64("doc_id", "word_chars"), F.lit(PARTS)).cast("int"),
        **{name: F.coalesce(name, F.lit("")) for name in GROUP}})


def squared_distance() -> Column:
    """Mahalanobis distance of the vector from ``mean_*`` under ``cov_*``, by the inverse of a 3 x 3 matrix."""
    a, b, c = VECTOR
    m = {pair: F.col(f"cov_{pair[0]}_{pair[1]}") for pair in PAIRS}
    m |= {(y, x): v for (x, y), v in m.items()}
    d = {x: F.col(x) - F.col(f"mean_{x}") for x in VECTOR}

    def cofactor(x: str, y: str) -> Column:
        after = {a: (b, c), b: (c, a), c: (a, b)}
        (r1, r2), (c1, c2) = after[x], after[y]
        return m[r1, c1] * m[r2, c2] - m[r1, c2] * m[r2, c1]

    determinant = reduce(lambda s, t: s + t, (m[a, y] * cofactor(a, y) for y in VECTOR))
    return reduce(lambda s, t: s + t, (d[x] * d[y] * cofactor(x, y) for x in VECTOR for y in VECTOR)) / determinant


def for_every_part(groups: DataFrame) -> DataFrame:
    """Repeat a table of one row per group for each part of the group."""
    return groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def group_estimates(vectors: DataFrame) -> DataFrame:
    """The robust centre and covariance of each language and source: one row per group."""
    quartiles = {x: F.percentile_approx(x, [0.25, 0.5, 0.75], 1000) for x in VECTOR}
    estimates = vectors.groupBy(GROUP).agg(*(q.alias(f"q_{x}") for x, q in quartiles.items())).select(
        *GROUP, *(F.col(f"q_{x}")[1].alias(f"mean_{x}") for x in VECTOR),
        *((F.pow((F.col(f"q_{x}")[2] - F.col(f"q_{x}")[0]) / 1.349, 2) + VECTOR[x] ** 2 if x == y else F.lit(0.0))
          .alias(f"cov_{x}_{y}") for x, y in PAIRS))
    for _ in range(CONCENTRATION_STEPS):
        apart = vectors.join(for_every_part(estimates), [*GROUP, "part"]).select(
            *GROUP, "part", *VECTOR, squared_distance().alias("d2"))
        reach = apart.groupBy(GROUP).agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("reach"))
        estimates = apart.join(for_every_part(reach), [*GROUP, "part"]).where("d2 <= reach").groupBy(GROUP).agg(
            *(F.avg(x).alias(f"mean_{x}") for x in VECTOR),
            *((CORE_SCALE * F.covar_pop(x, y) + (VECTOR[x] ** 2 if x == y else 0.0)).alias(f"cov_{x}_{y}")
              for x, y in PAIRS))
    return estimates


def judge_documents(docs: DataFrame, path: str) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang, source).

    Returns the statistics, base_failed (fewer than ten words, or over a fifth of them in
    repeated windows), distance and kept. A null language or source is a group like any other;
    base failures do not enter the estimates and have no distance. The statistics are kept
    under ``path``, a new folder in storage that all executors share.
    """
    text_statistics(docs).write.parquet(path)
    stats = docs.sparkSession.read.parquet(path).withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    vectors = statistic_vector(stats)
    estimates = group_estimates(vectors.where("not base_failed").select(*GROUP, "part", *VECTOR))
    distance = F.when(~F.col("base_failed"), F.sqrt(squared_distance()))
    return vectors.join(for_every_part(estimates), [*GROUP, "part"], "left").withColumn("distance", distance).select(
        *stats.columns, "distance", F.coalesce(F.col("distance") <= FARTHEST ** 0.5, F.lit(False)).alias("kept"))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_documents(docs, new_run_dir(spark, "text-statistics")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
