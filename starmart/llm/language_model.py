"""Log-probabilities of texts under a language model with causal self-attention.

Every word of a text is spelled in subword ids. The probability of each id comes from a causal
self-attention layer over the ids before it, which shifts the shares that the id's neighbour counts
give. Ids stand in groups, so that a probability is a choice of the group and one within it, not a
sum over all ids. The groups tell whether a new word begins; that part belongs to the word that ends
there, so spelled words have probabilities that sum to one and are mixed with the words' shares.

All counts and the layer's weights come from the whole training part of the corpus: in each round
all partitions fit the weights to texts not used before, and the mean goes to the next round.
To score a text its ids are cut into overlapping windows: the first half of a window is context,
and each id in the second half is scored, once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import PATTERN
from starmart.llm.words import NOT_SPACE, blocks, hash_spans, text_buffer, word_places
from starmart.session import checkpoint_root

#: Least share of all tokens for a word whose count is sent to all tasks, 1 / FREQUENT words at most; the others' are joined.
FREQUENT = 3e-7
#: Subword ids in use, scored ids of a window, and width of the layer.
SUBWORDS, STEP, WIDTH = 2048, 16, 16
#: Ids of a group; near the root of their number, so that both choices are among few.
GROUP = 48
#: Sixteenths of the training texts up to which each round goes; early means are taken often, while weights differ most.
#: The last sixteenth tells, before its own round, how much the spelled words count in the mixture.
ROUNDS = (1, 4, 15, 16)
#: Parts of the spelled words in the mixture that are tried.
PARTS = np.arange(1, 20) / 20
_SCALE = np.float32(WIDTH**-0.5)
_STOP, _BEGIN, _PAD = SUBWORDS, SUBWORDS + 1, SUBWORDS + 2
_END = np.uint64(0)  # stands for the end of a text among the words' hashes
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Speller:
    """Splits texts into words and spells every word in subword ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        few = {token: rank for token, rank in ranks.items() if rank < SUBWORDS}
        self.encode = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=few, special_tokens={}).encode_ordinary

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each word, where texts' words begin, subword ids, and where words' ids begin. Each text's last word is its end."""
        data, bounds = text_buffer(texts)
        begins, ends = word_places(data, bounds, NOT_SPACE)
        words, first = hash_spans(data, begins, ends), np.searchsorted(begins, bounds)
        _, one, kind = np.unique(words, return_index=True, return_inverse=True)
        lowered = _LOWER[data].tobytes()
        spelled = [self.encode(" " + lowered[a:b].decode()) for a, b in zip(begins[one].tolist(), ends[one].tolist(), strict=True)]
        spelled.append([_STOP])
        kind, words = np.insert(kind, first[1:], len(one)), np.insert(words, first[1:], _END)
        size = np.array([len(s) for s in spelled])
        source = (np.cumsum(size) - size)[kind]
        at = np.concatenate([[0], np.cumsum(size[kind])])
        ids = np.concatenate([np.array(s, np.int32) for s in spelled])[np.arange(at[-1]) + np.repeat(source - at[:-1], size[kind])]
        return words, first + np.arange(len(first)), ids, at


class Groups:
    """Ids in groups of equal size, so that a probability takes a choice of the group and one within it.

    No group holds both ids that begin words and ids that go on with one.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        new = np.zeros(SUBWORDS + 1, bool)
        new[[rank for token, rank in ranks.items() if rank < SUBWORDS and token[:1] == b" "] + [_STOP]] = True
        going = -(-int((~new).sum()) // GROUP)
        slot = np.where(new, np.cumsum(new) - 1 + going * GROUP, np.cumsum(~new) - 1)
        self.slot, self.going, self.size = slot, going, int(slot.max()) // GROUP + 1

    def shares(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log shares of the groups after each id, and of the ids in each group after it, from the counts of neighbours (before, after)."""
        alone = pairs.sum(axis=0) + 0.5
        found = np.zeros((len(pairs), self.size * GROUP), np.float32)
        found[:, self.slot] = (pairs + 5 * alone / alone.sum()) / (pairs.sum(axis=1, keepdims=True) + 5)
        found = found.reshape(len(pairs), self.size, GROUP)
        groups = found.sum(axis=2)
        found /= groups[:, :, None]
        return np.log(groups), np.log(np.maximum(found, np.float32(1e-30)), out=found).transpose(1, 0, 2).copy()


def windows(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids seen in each window of texts that begin at bounds, and places of the ids wanted after those of its second half (-1: none)."""
    n = np.diff(bounds)
    parts = -(-n // STEP)
    owner = np.repeat(np.arange(len(n)), parts)
    start = ((np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * STEP)[:, None]
    place = start + np.arange(-STEP, STEP) - 1  # the id before the one that is asked for
    base = bounds[owner][:, None]
    seen = np.where(place >= 0, ids[np.clip(base + place, 0, len(ids) - 1)], np.where(place == -1, _BEGIN, _PAD))
    after = start + np.arange(STEP)
    return seen, np.where(after < n[owner][:, None], base + after, -1)


class Attention:
    """One layer of causal self-attention over subword ids, on top of the ids' neighbour counts."""

    def __init__(self, groups: Groups, pairs: np.ndarray) -> None:
        draw = np.random.default_rng(5)
        normal = lambda *shape: (draw.standard_normal(shape) * WIDTH**-0.5).astype(np.float32)
        self.groups, (self.group_shares, self.id_shares) = groups, groups.shares(pairs)
        self.weights = [normal(SUBWORDS + 3, WIDTH), normal(2 * STEP, WIDTH) * np.float32(0.3), *(normal(WIDTH, WIDTH) for _ in range(3))]
        self.weights += [np.zeros((groups.size, WIDTH), np.float32), np.zeros((groups.size, GROUP, WIDTH), np.float32)]
        # The second half of a window asks; it sees the first half and itself, up to the id asked for.
        self.hidden = np.where(np.arange(2 * STEP) > np.arange(STEP)[:, None] + STEP, -1e9, 0).astype(np.float32)

    def forward(self, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        """What attention finds for each id in the second half of the windows, and what led there."""
        ids, places, query, key, value, *_ = self.weights
        x = ids[seen] + places
        flat = x.reshape(-1, WIDTH)
        q, k, v = (x[:, STEP:].reshape(-1, WIDTH) @ (query * _SCALE)).reshape(-1, STEP, WIDTH), (flat @ key).reshape(x.shape), (flat @ value).reshape(x.shape)
        score = q @ k.transpose(0, 2, 1)
        score += self.hidden
        score += np.where(seen == _PAD, np.float32(-1e9), np.float32(0))[:, None, :]
        weight = _exp(score)
        weight /= weight.sum(axis=2, keepdims=True)
        return weight @ v, weight, v, k, q, x

    def choose(self, mixed: np.ndarray, before: np.ndarray, wanted: np.ndarray, slopes: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log probability that a word begins or goes on, as it does at each wanted id, and of the id given that.

        With slopes (of mixed, the groups' weights and the ids'), adds those of the negative log probability of all ids.
        """
        group, place = np.divmod(self.groups.slot[wanted], GROUP)
        order = np.argsort(group.astype(np.uint16), kind="stable")
        mixed, before, group, place = mixed[order], before[order], group[order], place[order]
        rows, going = np.arange(len(order)), self.groups.going
        chance = _exp(mixed @ self.weights[-2].T + self.group_shares[before])
        goes, begins = chance[:, :going].sum(axis=1), chance[:, going:].sum(axis=1)
        side, every = np.where(group < going, goes, begins), goes + begins
        turn, rest = np.log(side / every), np.log(chance[rows, group] / side)
        if slopes:
            chance /= every[:, None]
            chance[rows, group] -= 1
            slopes[1] += chance.T @ mixed
            sorted_slope = chance @ self.weights[-2]
        ends = np.searchsorted(group, np.arange(self.groups.size + 1))
        for g in np.flatnonzero(np.diff(ends)).tolist():
            part = slice(ends[g], ends[g + 1])
            weights, asked = self.weights[-1][g], place[part]
            chance = _exp(mixed[part] @ weights.T + self.id_shares[g][before[part]])
            every, row = chance.sum(axis=1), rows[: len(asked)]
            rest[part] += np.log(chance[row, asked] / every)
            if slopes:
                chance /= every[:, None]
                chance[row, asked] -= 1
                slopes[2][g] += chance.T @ mixed[part]
                sorted_slope[part] += chance @ weights
        if slopes:
            slopes[0][order] = sorted_slope
        back = np.empty_like(order)
        back[order] = rows
        return turn[back], rest[back]

    def train(self, ids: np.ndarray, bounds: np.ndarray, moments: list[tuple[np.ndarray, np.ndarray]], step: int, rate: float, size: int = 256) -> int:
        """Fits the weights with Adam to each id of the texts, once; returns the number of steps up to now."""
        seen, place = windows(ids, bounds)
        order = np.random.default_rng(step).permutation(len(seen))
        for i in range(0, len(seen), size):
            step += 1
            now, asked = seen[order[i : i + size]], place[order[i : i + size]]
            mixed, weight, v, k, q, x = self.forward(now)
            inside = asked >= 0
            wanted = ids[asked[inside]]
            found = [np.empty((len(wanted), WIDTH), np.float32), np.zeros_like(self.weights[-2]), np.zeros_like(self.weights[-1])]
            self.choose(mixed[inside], now[:, STEP:][inside], wanted, found)
            d_found, d_groups, d_ids = (slope / np.float32(len(wanted)) for slope in found)
            d_mixed = np.zeros_like(mixed)
            d_mixed[inside] = d_found
            d_score = d_mixed @ v.transpose(0, 2, 1)
            d_score -= (d_mixed * mixed).sum(axis=2, keepdims=True)
            d_score *= weight
            d_v, d_k, d_q = weight.transpose(0, 2, 1) @ d_mixed, d_score.transpose(0, 2, 1) @ q, d_score @ k * _SCALE
            _, _, query, key, value, *_ = self.weights
            d_x = d_v @ value.T + d_k @ key.T
            d_x[:, STEP:] += d_q @ query.T
            flat = lambda a: a.reshape(-1, WIDTH)
            slopes = [_gathered(now, d_x, SUBWORDS + 3), d_x.sum(axis=0), flat(x[:, STEP:]).T @ flat(d_q), flat(x).T @ flat(d_k), flat(x).T @ flat(d_v), d_groups, d_ids]
            for part, slope, (mean, square) in zip(self.weights, slopes, moments, strict=True):
                mean += np.float32(0.1) * (slope - mean)
                square += np.float32(0.01) * (slope * slope - square)
                part -= np.float32(rate / (1 - 0.9**step)) * mean / (np.sqrt(square * np.float32(1 / (1 - 0.99**step))) + np.float32(1e-8))
        return step

    def logs(self, ids: np.ndarray, bounds: np.ndarray, size: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Log probability that a word begins or goes on at each id, as it does, and of the id given that."""
        seen, place = windows(ids, bounds)
        turn, rest = np.empty(len(ids), np.float32), np.empty(len(ids), np.float32)
        done = 0
        for i in range(0, len(seen), size):
            now, asked = seen[i : i + size], place[i : i + size]
            inside = asked >= 0
            wanted = ids[asked[inside]]
            part = slice(done, done + len(wanted))
            turn[part], rest[part] = self.choose(self.forward(now)[0][inside], now[:, STEP:][inside], wanted)
            done += len(wanted)
        return turn, rest


def _exp(logs: np.ndarray) -> np.ndarray:
    """Exponentials, in place, of logs held within what a 32-bit number can show."""
    np.clip(logs, np.float32(-80), np.float32(80), out=logs)
    return np.exp(logs, out=logs)


def _gathered(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the values (vectors of the layer's width) of each of n rows."""
    places = (rows.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(places, values.ravel(), n * WIDTH).reshape(n, WIDTH).astype(np.float32)


def word_logs(model: Attention, ids: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log probability of each word as it is spelled, after all that stands before it."""
    turn, rest = model.logs(ids, at[first])
    # A word ends where the next begins; nothing follows a text's end, and its first word always begins.
    ends = np.append(turn[at[1:-1]], np.float32(0))
    ends[first[1:] - 1] = 0
    turn[at[:-1]] = 0
    return np.add.reduceat(turn + rest, at[:-1]) + ends


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Words and summed counts of several such lists."""
    words, counts = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(words)
    words, counts = words[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
    return words[new], np.add.reduceat(counts, new)


@dataclass
class Tally:
    """Counts over all training texts, and those without the last sixteenth of them (early)."""

    words: np.ndarray  # ascending hashes of frequent words, then one that no word has
    counts: np.ndarray
    early: np.ndarray
    pairs: np.ndarray  # numbers of neighbouring ids, as count_training gives them
    pair_counts: np.ndarray
    early_pairs: np.ndarray

    def find(self, words: np.ndarray, early: bool = False) -> np.ndarray:
        """Count of each word; 0 for those that are not frequent."""
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, (self.early if early else self.counts)[place], 0)

    def layer(self, ranks: dict[bytes, int], early: bool = False) -> Attention:
        """A layer over the neighbour counts, with weights to start from."""
        table = np.zeros((SUBWORDS + 3) * (SUBWORDS + 1), np.float32)
        table[self.pairs] = self.early_pairs if early else self.pair_counts
        return Attention(Groups(ranks), table.reshape(SUBWORDS + 3, SUBWORDS + 1))


def sixteenth() -> Column:
    """Which sixteenth of the texts (doc_id, text) a row belongs to, by its content."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS[-1]))


def count_training(texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """pair, word, n and early: how often each word (its hash) and, where pair is true, each two neighbouring ids occur in all texts.

    A pair's word is the first id times SUBWORDS + 1, plus the second. early leaves out the last sixteenth of the texts.
    """
    sent = texts.sparkSession.sparkContext.broadcast(ranks)

    def batch(pair: bool, late: bool, words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.full(len(words), pair)), pa.array(np.full(len(words), late)), pa.array(words.view(np.int64)), pa.array(counts)]
        return pa.RecordBatch.from_arrays(columns, ["pair", "late", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(sent.value)
        held: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {False: [], True: []}
        pairs = np.zeros((2, (SUBWORDS + 3) * (SUBWORDS + 1)), np.int64)
        for block in blocks(batches):
            for late, lists in held.items():
                part = block.filter(pc.equal(block.column("late"), late))
                if not part.num_rows:
                    continue
                words, first, ids, at = speller.split(part.column("text"))
                lists.append(np.unique(words, return_counts=True))
                before = np.concatenate([[_BEGIN], ids[:-1]])
                before[at[first[:-1]]] = _BEGIN
                found, counts = np.unique(before * (SUBWORDS + 1) + ids, return_counts=True)
                pairs[int(late), found] += counts
                if sum(len(w) for w, _ in lists) > 2_000_000:
                    lists[:] = [_merged(lists)]
                    if len(lists[0][0]) > 1_000_000:
                        yield batch(False, late, *lists.pop())
        for late, lists in held.items():
            if lists:
                yield batch(False, late, *_merged(lists))
            found = np.flatnonzero(pairs[int(late)])
            yield batch(True, late, found, pairs[int(late), found])

    split = texts.select("text", (sixteenth() >= ROUNDS[-2]).alias("late"))
    counted = split.mapInArrow(run, "pair boolean, late boolean, word bigint, n bigint")
    return counted.groupBy("pair", "word").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("late"), 0).otherwise(F.col("n"))).alias("early"))


def gather(tally: DataFrame, least: float) -> Tally:
    """All pairs of count_training's result, at most SUBWORDS + 3 squared, and the words that occur at least that often."""
    frequent = tally.where(~F.col("pair") & (F.col("n") >= least)).toArrow()
    hashes = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    counts = (np.append(frequent.column(name).to_numpy()[order], 0) for name in ("n", "early"))
    found = tally.where("pair").toArrow()
    pairs = (found.column(name).to_numpy() for name in ("word", "n", "early"))
    return Tally(np.append(hashes[order], ~_END), *counts, *(values.astype(kind) for values, kind in zip(pairs, (np.int32, np.float32, np.float32), strict=True)))


def fit(texts: DataFrame, sent: Broadcast) -> tuple[list[np.ndarray], float, int]:
    """The layer's weights fitted to all texts (doc_id, text), each taken once, the part of spelled words, and the number of ids fitted to.

    sent holds the ranks and the Tally of the texts.
    """
    context = texts.sparkSession.sparkContext
    ranks, tally = sent.value
    weights, part, fitted, done = tally.layer(ranks).weights, 0.5, 0, 0
    for upto in ROUNDS:
        rows = texts.where((sixteenth() >= done) & (sixteenth() < upto)).select("text").coalesce(context.defaultParallelism)
        now, last = context.broadcast(weights), upto == ROUNDS[-1]
        if last:
            part = _spelled_part(rows, sent, now)
        found = _trained(rows, sent, now, 0.005 * (1 - 0.8 * done / ROUNDS[-1]), not last).collect()
        if found:
            mean = np.average([np.frombuffer(row.weights, np.float32) for row in found], axis=0, weights=[row.n for row in found]).astype(np.float32)
            cuts = np.cumsum([old.size for old in weights])[:-1]
            weights = [new.reshape(old.shape) for new, old in zip(np.split(mean, cuts), weights, strict=True)]
        now.unpersist()
        fitted, done = fitted + sum(row.n for row in found), upto
    return weights, part, fitted


def _trained(texts: DataFrame, sent: Broadcast, weights: Broadcast, rate: float, early: bool) -> DataFrame:
    """Each partition's weights after its texts, and the number of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, tally = sent.value
        speller, model, step, n = Speller(ranks), tally.layer(ranks, early), 0, 0
        model.weights = [part.copy() for part in weights.value]
        moments = [(np.zeros_like(part), np.zeros_like(part)) for part in model.weights]
        for block in blocks(batches, limit=1 << 20):
            _, first, ids, at = speller.split(block.column("text"))
            step, n = model.train(ids, at[first], moments, step, rate), n + len(ids)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([np.concatenate([part.ravel() for part in model.weights]).tobytes()])], ["n", "weights"])

    return texts.mapInArrow(run, "n bigint, weights binary")


def _spelled_part(texts: DataFrame, sent: Broadcast, weights: Broadcast) -> float:
    """The one of PARTS that makes texts most probable which neither the layer nor the early counts have seen; 0.5 without texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, tally = sent.value
        speller, model, every = Speller(ranks), tally.layer(ranks, early=True), max(1, tally.early.sum())
        model.weights = weights.value
        for block in blocks(batches, limit=1 << 20):
            words, first, ids, at = speller.split(block.column("text"))
            spelled, shares = word_logs(model, ids, at, first), tally.find(words, early=True) / every
            sums = [mixture(part, spelled, shares).sum() for part in PARTS]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(PARTS))), pa.array(sums)], ["part", "score"])

    best = texts.mapInArrow(run, "part bigint, score double").groupBy("part").agg(F.sum("score").alias("score")).orderBy(F.desc("score"), "part").first()
    return float(PARTS[best.part]) if best else 0.5


def mixture(part: float, spelled: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Log probability of each word from the log probability of its spelling and its share of all words."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(part) + spelled, np.log((1 - part) * shares))


def score_texts(documents: DataFrame, training: Column, ranks: dict[bytes, int]) -> DataFrame:
    """One row per document: doc_id, training, n_tokens, n_known, train_tokens, base_score, score.

    documents has doc_id and text; training, an expression over them, tells which rows the model
    learns from. ranks is a byte-level BPE table, of which the first SUBWORDS are in use. Tokens
    are the words split at white space, A-Z lowered, and the end of the text. n_known counts those that
    occur in training, train_tokens all training tokens. base_score sums the log10 shares of the
    tokens' counts, smoothed by 0.1; score is the model's log10 probability. A null text is empty
    and has only its end. Repeated rows are each scored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    ranks = {token: rank for token, rank in ranks.items() if rank < SUBWORDS}
    rows = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    learned = rows.where("training")
    tally = count_training(learned, ranks).checkpoint()
    counts = tally.where("not pair").select("word", "n")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    sent = spark.sparkContext.broadcast((ranks, gather(tally, max(2.0, FREQUENT * total))))
    weights, part, _ = fit(learned, sent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, frequent = sent.value
        speller, model = Speller(ranks), frequent.layer(ranks)
        model.weights = weights
        row = TaskContext.get().partitionId() << 33
        for block in blocks(batches, limit=1 << 20):
            words, first, ids, at = speller.split(block.column("text"))
            counts, spelled = frequent.find(words), word_logs(model, ids, at, first).astype(np.float64)
            known = counts > 0
            score = np.where(known, mixture(part, spelled, counts / max(1, total)), 0) / np.log(10)
            base = np.where(known, np.log10(counts + 0.1), 0)
            sums = lambda values: np.add.reduceat(values, first[:-1])
            cold = np.flatnonzero(~known)
            listed = lambda values: pa.ListArray.from_arrays(np.searchsorted(cold, first).astype(np.int32), pa.array(values[cold]))
            columns = [pa.array(row + np.arange(len(block))), block.column("doc_id"), block.column("training"), pa.array(np.diff(first))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sums(known.astype(np.int64))), pa.array(sums(base)), pa.array(sums(score)), listed(words.view(np.int64)), listed(spelled)],
                ["row", "doc_id", "training", "n_tokens", "n_frequent", "base", "score", "others", "spelled"],
            )
            row += len(block)

    schema = "row bigint, doc_id bigint, training boolean, n_tokens bigint, n_frequent bigint, base double, score double, others array<bigint>, spelled array<double>"
    scored = rows.mapInArrow(run, schema).checkpoint()
    # Words that are not frequent get their counts from a join, and the same two sums.
    spelled, share = F.col("spelled") + F.lit(float(np.log(part))), F.log(F.col("n") * F.lit((1 - part) / max(1, total)))
    mixed = F.when(F.col("n").isNull(), spelled).otherwise(F.greatest(spelled, share) + F.log1p(F.exp(-F.abs(spelled - share))))
    others = scored.select("row", F.explode(F.arrays_zip(F.col("others").alias("word"), F.col("spelled").alias("spelled"))).alias("other")).select("row", "other.*")
    found = others.join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_base"), F.sum(mixed / F.lit(float(np.log(10)))).alias("rare_score")
    )
    zero = F.lit(0)
    base = F.col("base") + F.coalesce("rare_base", zero) - F.col("n_tokens") * F.log10(F.lit(total + 0.1 * (distinct + 1)))
    return scored.join(found, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", zero)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"), (F.col("score") + F.coalesce("rare_score", zero)).alias("score"),
    )
