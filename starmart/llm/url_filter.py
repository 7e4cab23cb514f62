"""URL filter: host and path rules, and a character language-model ratio for all other URLs.

URLs that a rule accepts or rejects train two smoothed variable-order Markov models of characters.
The rules see host and path, the models everything after ://, with the query string and fragment.
A URL without a rule is judged by the difference of its log-likelihoods under both, divided by its
length, against a threshold calibrated on rule-covered URLs that the models have not seen.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

#: Longest run of characters that the models count, the last being the predicted one.
ORDER = 3
#: Weight of the next shorter context, in characters.
PRIOR = 8.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters, digits, eleven marks, the end and everything else: the models' alphabet.
_SYMBOLS = 49


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lowered, and path of a URL; both empty without ://."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule (verdict, host/path) that fits a host or its parent domain and a path's start, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _runs(urls: DataFrame, length: int) -> DataFrame:
    """urls with one row for each character, run being it and the length - 1 before it."""
    padded = F.concat(F.lit("^" * (ORDER - 1)), F.col("shape"), F.lit("$"))
    places = F.explode(F.sequence(F.lit(1), F.length("shape") + 1))
    return urls.withColumn("place", places).withColumn("run", F.substring(padded, F.col("place") + ORDER - length, F.lit(length)))


def train(urls: DataFrame) -> DataFrame:
    """run and ratio: for every run seen, log10 of how much likelier accepted URLs end it so.

    urls has shape (the URL's characters as the models see them), accepted and n (copies). The
    result has at most 50 + 50 ** 2 + 50 ** 3 rows, whatever the number of URLs.
    """
    count = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0)).cast("double")
    shorter = None
    model = None
    for length in range(1, ORDER + 1):
        counted = _runs(urls, length).groupBy("run").agg(count(F.col("accepted")).alias("good"), count(~F.col("accepted")).alias("bad"))
        context = Window.partitionBy(F.expr(f"left(run, {length - 1})"))
        total = counted.withColumn("all_good", F.sum("good").over(context)).withColumn("all_bad", F.sum("bad").over(context))
        if shorter is None:
            known = total.withColumns({"less_good": F.lit(1 / _SYMBOLS), "less_bad": F.lit(1 / _SYMBOLS)})
        else:
            known = total.withColumn("end", F.expr("substring(run, 2)")).join(shorter, "end")
        smoothed = lambda kind: (F.col(kind) + PRIOR * F.col(f"less_{kind}")) / (F.col(f"all_{kind}") + PRIOR)
        level = known.select("run", smoothed("good").alias("p_good"), smoothed("bad").alias("p_bad"))
        shorter = level.toDF("end", "less_good", "less_bad")
        ratio = level.select("run", (F.log10("p_good") - F.log10("p_bad")).alias("ratio"))
        model = ratio if model is None else model.unionByName(ratio)
    return model


def _scored(urls: DataFrame, model: DataFrame) -> DataFrame:
    """shape and score: the mean ratio of its characters, each after the longest context the model knows."""
    rows = _runs(urls.select("shape").distinct(), ORDER)
    ratio = F.lit(0.0)
    for length in range(1, ORDER + 1):
        # The model's size is bounded by its alphabet, so every task can hold it.
        known = F.broadcast(model.where(F.length("run") == length).toDF(f"run_{length}", f"ratio_{length}"))
        rows = rows.join(known, F.expr(f"right(run, {length})") == F.col(f"run_{length}"), "left")
        ratio = F.coalesce(F.col(f"ratio_{length}"), ratio)
    return rows.groupBy("shape").agg(F.avg(ratio).alias("score"))


def _threshold(scores: DataFrame) -> DataFrame:
    """One row, threshold: where the shares of rightly accepted and rightly rejected URLs have the largest sum.

    scores has score, accepted and n. Scores are taken in steps of 0.01. Without URLs of both kinds it is 0.
    """
    bins = scores.groupBy(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.round("score", 2))).alias("bin")).agg(
        F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(~F.col("accepted"), F.col("n")).otherwise(0)).alias("bad")
    )
    # At most 2001 bins: one task orders them.
    upto, every = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    gain = F.coalesce(F.sum("bad").over(upto), F.lit(0)) / F.sum("bad").over(every) - F.coalesce(F.sum("good").over(upto), F.lit(0)) / F.sum("good").over(every)
    return bins.select("bin", gain.alias("gain")).agg(F.coalesce(F.max_by("bin", "gain"), F.lit(0.0)).alias("threshold"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """One row per page (page_id, url): page_id, host, path, rule, verdict, score.

    rules holds (allow or block, host/path). verdict is that of the longest rule that fits, else
    the models': allow where score, the length-normalised log-likelihood difference, reaches the
    calibrated threshold. A null URL or one without :// has an empty host and path, which no rule
    fits. If no URL fits a rule, there is nothing to learn from and the rest is allowed.
    """
    checkpoint_root(pages.sparkSession)
    host, path = split_url(F.col("url"))
    rest = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit(""))
    shape = F.regexp_replace(F.translate(rest, _UPPER, _LOWER), r"[^a-z0-9/.\-_%=?&#+:]", "~")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), shape.alias("shape"))
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parts.select("*", rule.alias("rule"), decision.alias("decision"))
    known = judged.where("decision is not null").groupBy("shape", (F.col("decision") == "allow").alias("accepted")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    held_out = F.pmod(F.xxhash64("shape"), F.lit(5)) == 0
    model = train(known.where(~held_out)).checkpoint()
    scores = _scored(judged, model).checkpoint()
    threshold = _threshold(known.where(held_out).join(scores, "shape"))
    found = judged.join(scores, "shape", "left").crossJoin(F.broadcast(threshold))
    by_model = F.when(F.col("score") >= F.col("threshold"), "allow").otherwise("block")
    return found.select("page_id", "host", "path", "rule", F.coalesce("decision", by_model).alias("verdict"), "score")
