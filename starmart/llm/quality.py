"""Document quality by a text classifier and hierarchical empirical Bayes over sites.

A logistic model learned from labelled documents gives each text the chances that it is junk and
that it is toxic. Averaged per host and per section of a host, this evidence forms site
posteriors: a section is shrunk toward its host and a host toward all documents, the more the
fewer documents it has. The prior's strength is estimated from how much hosts differ beyond
chance. A document's score joins its own evidence with its section's posterior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import ALPHANUMERIC, blocks, hash_spans, text_buffer, word_places
from starmart.session import checkpoint_root, scratch_dir

#: Labelled documents that the classifier learns from at most, taken by a hash of their ids.
SAMPLE = 8_000
#: Sites sent to every task at most; more are joined by a shuffle.
SENT_SITES = 50_000
_BITS = 18
_UPPER, _DIGIT, _SPACE, _PRINT = (np.isin(np.arange(256), list(x)) for x in (range(65, 91), range(48, 58), (9, 10, 13, 32), range(33, 127)))
_MARKS = _PRINT & ~ALPHANUMERIC


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and number of each distinct word feature, and the measures of each text's shape."""
    data, bounds = text_buffer(texts)
    begins, ends = word_places(data, bounds, ALPHANUMERIC)
    words = (hash_spans(data, begins, ends) >> np.uint64(64 - _BITS)).astype(np.int64)
    first = np.searchsorted(begins, bounds)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    distinct = np.unique(text_of << _BITS | words)
    owner, feature = distinct >> _BITS, distinct & (1 << _BITS) - 1
    size, n_words = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(first), 1)
    share = lambda marked, ends, n: np.diff(np.concatenate([[0], np.cumsum(marked)])[ends]) / n
    marks = _MARKS[data]
    again = [np.concatenate([np.zeros(min(k, len(words)), bool), words[k:] == words[:-k]]) for k in (1, 2, 3)]
    shares = [share(kind[data], bounds, size) for kind in (_UPPER, _DIGIT, _SPACE)]
    shares += [share(marks, bounds, size), share(marks & np.concatenate([marks[1:], [False]])[: len(marks)], bounds, size)]
    shares += [share(same, first, n_words) for same in again]
    variety = np.bincount(owner, minlength=len(texts)) / n_words**0.8
    logs = [np.log(x + 0.01) for x in (*shares, variety)]
    return owner, feature, np.column_stack([*shares, *logs, variety, np.log(n_words), np.ones(len(texts))])


def fit(owner: np.ndarray, feature: np.ndarray, shape: np.ndarray, bad: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights of word features and of shape measures (see features) in a logistic model of bad, fitted with Adam.

    Only words whose share of bad texts differs from that of all texts by more than chance explains
    (five standard deviations) have a weight, so that rare words are not learned by heart.
    """
    n, n_bad = np.bincount(feature, minlength=1 << _BITS), np.bincount(feature, bad[owner], 1 << _BITS)
    told = (n >= 5) & (np.abs(n_bad - n * bad.mean()) > 5 * np.sqrt(n * bad.mean() * (1 - bad.mean())))
    owner, feature = owner[told[feature]], feature[told[feature]]
    parts = [np.zeros(1 << _BITS), np.zeros(shape.shape[1])]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parts]
    for step in range(1, rounds + 1):
        z = np.bincount(owner, parts[0][feature], len(bad)) + shape @ parts[1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - bad) / len(bad)
        slopes = [np.bincount(feature, error[owner], 1 << _BITS) + 1e-5 * parts[0], shape.T @ error + 1e-5 * parts[1]]
        for part, slope, (mean, square) in zip(parts, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            part -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return parts[0], parts[1]


def probability(texts: pa.Array, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    owner, feature, shape = features(texts)
    z = np.bincount(owner, model[0][feature], len(texts)) + shape @ model[1]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of labelled texts in place of the texts."""
    for block in blocks(batches):
        owner, feature, shape = features(block.column("text"))
        ends = np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32)
        words = pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32)))
        shapes = pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * shape.shape[1], pa.array(shape.ravel()))
        yield pa.RecordBatch.from_arrays([words, shapes, block.column("junk"), block.column("toxic")], ["words", "shape", "junk", "toxic"])


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[tuple[np.ndarray, np.ndarray]]:
    """Models of junk and of toxic texts from at most sample labelled documents; none without labels."""
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    # The sample's size is bounded, so that every task can hold it.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", (F.coalesce("quality", F.lit(1)) != 1).alias("junk"), (F.coalesce("toxic", F.lit(0)) != 0).alias("toxic")
    )
    # Texts stay where they are: a text of any length comes to the driver as one number per distinct word, 2**_BITS at most.
    rows = texts.limit(2 * sample).mapInArrow(_measured, "words array<int>, shape array<double>, junk boolean, toxic boolean").toArrow()
    if not rows.num_rows:
        return []
    words = rows.column("words").combine_chunks()
    owner = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(words.offsets.to_numpy()))
    shape = rows.column("shape").combine_chunks().flatten().to_numpy().reshape(len(words), -1)
    labelled = [rows.column(c).to_numpy() for c in ("junk", "toxic")]
    return [fit(owner, words.flatten().to_numpy(), shape, bad.astype(float)) for bad in labelled if bad.any() and not bad.all()]


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _posteriors(evidence: DataFrame, host: str, path: str) -> DataFrame:
    """_host, _path, host_good, path_good and all_good: shrunk shares of good documents."""
    paths = evidence.groupBy(F.col(host).alias("_host"), F.col(path).alias("_path")).agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"))
    paths = paths.checkpoint()
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_sum"))
    mean = paths.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(0.5)).alias("m")).withColumn("all_good", F.greatest(F.lit(0.01), F.least(F.lit(0.99), F.col("m")))).drop("m")
    share, chance = F.col("host_sum") / F.col("host_n"), F.col("all_good") * (1 - F.col("all_good"))
    # Variance between hosts beyond that of drawing host_n documents gives the prior's strength.
    between = F.avg((share - F.col("all_good")) ** 2 - chance / F.col("host_n"))
    strength = hosts.crossJoin(mean).agg(F.first("all_good").alias("all_good"), (F.first(chance) / F.greatest(between, F.lit(1e-4))).alias("k"))
    one = F.broadcast(strength.select(F.coalesce("all_good", F.lit(0.5)).alias("all_good"), F.greatest(F.lit(2.0), F.coalesce("k", F.lit(2.0))).alias("k")))
    shrunk = hosts.crossJoin(one).withColumn("host_good", (F.col("host_sum") + F.col("k") * F.col("all_good")) / (F.col("host_n") + F.col("k")))
    joined = paths.join(shrunk.withColumnRenamed("_host", "_of"), F.col("_host").eqNullSafe(F.col("_of")))
    return joined.select("_host", "_path", "host_good", ((F.col("good") + F.col("k") * F.col("host_good")) / (F.col("n") + F.col("k"))).alias("path_good"), "all_good")


def score_quality(documents: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """documents with the columns evidence, host_good, path_good, score and good.

    documents has doc_id, text and the columns that name a document's host and the section (path)
    of the host; labels has doc_id, quality (0 junk, 1 good) and toxic (0 or 1). evidence is the
    text's own chance to be neither junk nor toxic, host_good and path_good are the site's
    posteriors, score is their combination, and good tells whether score reaches 0.5. Columns of
    these names are replaced, all rows and other columns are kept. Null hosts and sections are
    sites of their own. Null and empty texts are judged by their shape. Without usable labels
    every document has the evidence 0.5 and is good.
    """
    checkpoint_root(documents.sparkSession)
    own = documents.drop("evidence", "host_good", "path_good", "score", "good")
    sent = own.sparkSession.sparkContext.broadcast(learn(own, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = sent.value
        for block in blocks(batches):
            good = np.full(len(block), 1.0 if models else 0.5)
            for model in models:
                good *= 1 - probability(block.column("text"), model)
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(good)], [*block.schema.names, "evidence"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema)
    path_of_judged = scratch_dir(own.sparkSession, "quality")
    # Every text is judged once; the sites then read only the column of evidence.
    own.mapInArrow(run, f"{fields}, evidence double").write.option("compression", "zstd").parquet(path_of_judged)
    judged = own.sparkSession.read.parquet(path_of_judged)
    sites = _posteriors(judged.select(host, path, F.col("evidence").alias("good")), host, path).checkpoint()
    if sites.count() <= SENT_SITES:
        sites = F.broadcast(sites)
    same_site = F.col(f"doc.{host}").eqNullSafe(F.col("site._host")) & F.col(f"doc.{path}").eqNullSafe(F.col("site._path"))
    found = judged.alias("doc").join(sites.alias("site"), same_site, "left")
    sure = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("doc.evidence")))
    score = 1 / (1 + F.exp(-(_logit(sure) + _logit(F.col("site.path_good")) - _logit(F.col("site.all_good")))))
    return found.select("doc.*", "site.host_good", "site.path_good", score.alias("score"), (score >= 0.5 - 1e-9).alias("good"))
