"""Quality rules for documents: plain limits, then robust multivariate outliers.

Each document's statistics become a vector. Per language and source, the minimum covariance
determinant finds the centre and spread of the most compact part of the vectors, which junk cannot
shift; documents far from it by Mahalanobis distance are rejected. Everything is Spark expressions
and aggregations; the estimates are one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualcube.llm.tables import written

SPACE = r"[\x20\x09-\x0D]+"
FEATURES = ("x0", "x1", "x2", "x3")
SUBSET = 0.75  # of a group's vectors form its compact part
LEAST_SPREAD = (0.3, 0.05, 0.05, 0.15)  # standard deviations below which a feature isn't judged
CUTOFF = 32.0  # squared distance; all but 2 in a million vectors of a normal distribution lie below


def _held(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read as values, however often they use them."""
    for name, column in columns.items():
        df = df.withColumn(name, F.explode(F.array(column)))
    return df


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, and its ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in runs of three that occur again)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = _held(docs, _words=F.array_remove(F.split(text, SPACE), ""), _lines=lines)
    n = F.size("_words")
    # Each word is hashed with the next one, then with the one after; the last two start no run.
    pairs = F.zip_with("_words", F.slice("_words", 2, F.greatest(n, F.lit(1))), lambda a, b: F.xxhash64(a, b))
    runs = F.zip_with(pairs, F.slice("_words", 3, F.greatest(n, F.lit(1))), lambda a, b: F.xxhash64(a, b))
    df = df.select(
        *(c for c in docs.columns if c != "text"), n.cast("bigint").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.explode(F.array(F.slice(runs, 1, F.greatest(n - 2, F.lit(0))))).alias("_runs"))
    some = F.size(F.array_distinct("_runs")) < F.size("_runs")
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = _held(df, _placed=F.when(some, placed).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))).drop("_runs")
    none = F.array().cast("array<int>")
    equal = F.zip_with("_placed", F.slice("_placed", 2, F.greatest(F.size("_placed"), F.lit(1))),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(none))
    df = _held(df, _again=F.sort_array(F.array_distinct(F.flatten(equal)))).drop("_placed")
    fresh = F.zip_with("_again", F.slice("_again", 2, F.greatest(F.size("_again"), F.lit(1))), lambda a, b: F.least(F.lit(3), b - a))
    return df.withColumn("n_repeat_words", F.aggregate(fresh, F.lit(0), lambda total, x: total + x).cast("bigint")).drop("_again")


def _group_estimates(subset: DataFrame, keys: list[str]) -> DataFrame:
    """Mean, Cholesky factor of the covariance, and its log-determinant, per group."""
    p = range(len(FEATURES))
    means = [F.avg(x).alias(f"m{i}") for i, x in enumerate(FEATURES)]
    spreads = [F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i in p for j in p if j <= i]
    df = subset.groupBy(*keys).agg(*means, *spreads)
    for i in p:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            df = df.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return df.withColumn("log_det", sum((F.log(f"l{i}{i}") for i in p), F.lit(0.0))).drop(*(f"c{i}{j}" for i in p for j in p))


def _distance() -> Column:
    """Squared Mahalanobis distance of a vector from its group's estimates."""
    z: list[Column] = []
    for i, x in enumerate(FEATURES):
        rest = F.col(x) - F.col(f"m{i}")
        for k, zk in enumerate(z):
            rest = rest - F.col(f"l{i}{k}") * zk
        z.append(rest / F.col(f"l{i}{i}"))
    return sum((v * v for v in z), F.lit(0.0))


def _compact(measured: DataFrame, keys: list[str]) -> DataFrame:
    """The share ``SUBSET`` of each group with the smallest ``d``."""
    bound = written(measured.groupBy(*keys).agg(F.percentile_approx("d", F.lit(SUBSET), F.lit(10_000)).alias("bound")), "bounds")
    return measured.join(bound, keys).where(F.col("d") <= F.col("bound"))


def compact_estimates(vectors: DataFrame) -> DataFrame:
    """The estimates with the smallest covariance determinant per ``part``, ``scale``, which makes the median
    distance that of a normal distribution, and ``n``, the number of vectors.

    The search starts from several subsets: the middle by all features, and by each one alone. Two
    steps tell which start leads to the smallest determinant, and further steps refine that one until
    the determinants shrink no more."""
    quartiles = vectors.groupBy("part").agg(*(F.percentile_approx(x, F.lit([0.25, 0.5, 0.75]), F.lit(10_000)).alias(f"q_{x}") for x in FEATURES))
    away = [F.pow((F.col(x) - F.col(f"q_{x}")[1]) / (F.col(f"q_{x}")[2] - F.col(f"q_{x}")[0] + s), 2) for x, s in zip(FEATURES, LEAST_SPREAD)]
    starts = F.posexplode(F.array(sum(away, F.lit(0.0)), *away)).alias("start", "d")
    keys = ["part", "start"]
    subset = _compact(vectors.join(quartiles, "part").select("part", *FEATURES, starts), keys)
    found = written(_group_estimates(subset, keys), "estimates")
    found = written(_group_estimates(_compact(vectors.join(found, "part").select(*keys, *FEATURES, _distance().alias("d")), keys), keys), "estimates")
    best = F.row_number().over(Window.partitionBy("part").orderBy("log_det", "start"))
    found = found.withColumn("best", best).where("best = 1").drop("best", "start")
    last = None
    while True:
        measured = vectors.join(found, "part").select("part", *FEATURES, _distance().alias("d"))
        found = written(_group_estimates(_compact(measured, ["part"]), ["part"]), "estimates")
        total = found.agg(F.sum("log_det")).first()[0]
        if total is None or last is not None and not total < last - 1e-6 * abs(last):
            break
        last = total
    median = vectors.join(found, "part").groupBy("part").agg(F.percentile_approx(_distance(), F.lit(0.5), F.lit(10_000)).alias("median"), F.count("*").alias("n"))
    return written(found.join(median, "part").withColumn("scale", F.greatest(F.col("median") / 3.357, F.lit(1.0))), "estimates")


def quality_verdicts(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Statistics of every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``), ``base_failed``, ``distance`` and ``kept``.

    A text fails plainly with under 50 words or with over half of them in repeated runs; others are
    judged within their language and source. Estimates from few documents are uncertain, so a distance counts as
    in a t distribution with as many degrees of freedom as the group has documents: what is far off in a large
    group may pass in a small one, and a single document always does. A null text has no words; null languages
    and sources are groups of their own."""
    stats = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    words = F.greatest("n_words", F.lit(1))
    stats = written(stats.withColumns({
        "base_failed": failed, "x0": F.log1p("n_words"), "x1": F.log(F.greatest("word_chars", F.lit(1)) / words),
        "x2": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))), "x3": F.sqrt(F.col("n_repeat_words") / words),
    }), "text_statistics")
    placed = stats.withColumn("part", F.xxhash64("lang", F.lit(1), "source"))
    estimates = compact_estimates(written(placed.where(~F.col("base_failed")).select("part", *FEATURES), "vectors"))
    judged = placed.join(estimates, "part", "left").withColumn("distance", F.col("n") * F.log1p(_distance() / F.col("scale") / F.col("n")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
                         (~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))).alias("kept"))
