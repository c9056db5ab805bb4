"""Document log-likelihoods by a gated recurrent language model.

Word counts cover all training documents. The most frequent words are dealt
into classes; the network gives the next word's class and, in the class, the
word. All other words form the last class, in which a word's share is its
share of the counts. The state is carried through a whole document.

All training documents teach the network. In each of a few rounds every task
learns from its own documents, and the mean of what the tasks have learnt, by
their words, starts the next round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.gru import Adam, backward, forward, start_weights, step
from tillroll.llm.tables import id_and_text, record_batch, saved, spark_schema
from tillroll.llm.toxicity import fold

#: Words that the network tells apart, in CLASSES classes of one size.
CLASSES, CLASS_WORDS = 32, 32
NETWORK_WORDS = CLASSES * CLASS_WORDS
#: Most frequent words whose counts every task holds; others are joined.
HELD_WORDS = 1 << 17
#: Rounds of learning. Each takes one of so many parts of the documents in turn, so
#: that every document teaches in two rounds.
ROUNDS, PARTS = 4, 2
#: Streams of text that are learnt side by side at most, and words of each that
#: make one update.
STREAMS, UNROLLED = 256, 24
#: Words learnt for each set of weights that reaches the driver at first; it
#: grows with the square root of the input.
MERGED_WORDS = 100_000_000
WIDTH = 16
#: Text scored at a time; long documents then have others to run beside.
SLICE = 8 << 20

#: A word that no text can hold stands for the end of a document.
END = np.uint64(0)

COUNTS = pa.schema({"word": pa.int64(), "count": pa.int64()})
LEARNT = pa.schema({"words": pa.int64(), "weights": pa.binary()})
SCORED = pa.schema(
    {
        "row": pa.int64(),
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "counts_log10": pa.float64(),
        "network_log10": pa.float64(),
        "rare": pa.list_(pa.int64()),
    }
)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by END, and where texts start."""
    hashes, at = W.word_hashes(texts, W.SPACED)
    return np.insert(hashes, at[1:], END), at + np.arange(len(at))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) of all documents; a word is its 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, size=SLICE):
            word, number = np.unique(_tokens(W.texts_as_bytes(batch["text"]))[0], return_counts=True)
            yield record_batch(COUNTS, [word.astype(np.int64), number])

    counted = id_and_text(docs).select("text").mapInArrow(count, spark_schema(COUNTS))
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


class Vocabulary:
    """Counts of the most frequent words, the network's words first."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order = np.argsort(words)
        self.words, self.counts, self.rank = words[order], counts[order], order
        self.total, self.distinct = total, distinct
        top = np.sort(counts)[::-1][:NETWORK_WORDS]
        self.log_all = np.log10(total + 0.5 * (distinct + 1))
        self.log_rest = np.log10(max(0.5, total + 0.5 * (distinct + 1) - (top + 0.5).sum()))

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's index in the network, NETWORK_WORDS if it has none, and
        its count, 0 if it is not held here."""
        if not len(self.words):
            return np.full(len(tokens), NETWORK_WORDS), np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        held = self.words[at] == tokens
        return np.where(held, np.minimum(self.rank[at], NETWORK_WORDS), NETWORK_WORDS), np.where(held, self.counts[at], 0)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    """Of each column."""
    x = x - x.max(0)
    return x - np.log(np.exp(x).sum(0))


class LanguageModel:
    """Next-word probabilities: P(class | before) * P(word | class, before)."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.weights = start_weights(
            np.random.default_rng(5),
            into=(NETWORK_WORDS + 1, 3 * WIDTH),
            state=(WIDTH, 3 * WIDTH),
            classes=(WIDTH + 1, CLASSES + 1),
            words=(WIDTH + 1, CLASSES, CLASS_WORDS),
        )
        self.weights["into"] *= 8

    def packed(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def unpack(self, row: np.ndarray) -> None:
        ends = np.cumsum([w.size for w in self.weights.values()])
        for w, part in zip(self.weights.values(), np.split(row, ends[:-1])):
            w[...] = part.reshape(w.shape)

    def learn(self, words: np.ndarray, adam: Adam) -> None:
        """Truncated backpropagation over whole texts, each closed by an end:
        streams of text side by side, the state carried from one run of steps
        to the next. Streams have one length and together hold every word; a
        few words are in two."""
        count = min(STREAMS, max(1, len(words) // (8 * UNROLLED)))
        length = -(-len(words) // count)
        place = np.linspace(0, len(words) - length, count).astype(np.int64) + np.arange(length)[:, None]
        end = self.vocabulary.look_up(np.array([END]))[0]
        before, following = np.append(end, words[:-1])[place], words[place]
        w, state = self.weights, np.zeros((count, WIDTH), np.float32)
        for at in range(0, length, UNROLLED):
            now = before[at : at + UNROLLED]
            states, kept = forward(w["into"][now], state, w["state"])
            state = states[-1]
            gradients, to_states = self._output_gradients(states.reshape(-1, WIDTH), following[at : at + UNROLLED].ravel())
            to_inputs, gradients["state"] = backward(to_states.reshape(states.shape), kept, w["state"])
            order = np.argsort(now.ravel(), kind="stable")
            own, first = np.unique(now.ravel()[order], return_index=True)
            gradients["into"] = np.zeros_like(w["into"])
            gradients["into"][own] = np.add.reduceat(to_inputs.reshape(-1, 3 * WIDTH)[order], first)
            adam.update(gradients)

    def _by_class(self, words: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Where the words of each class, but the last, are in sorted words."""
        bounds = np.searchsorted(words, np.arange(CLASSES + 1) * CLASS_WORDS)
        for number in np.flatnonzero(np.diff(bounds)):
            yield int(number), slice(bounds[number], bounds[number + 1])

    def _sorted(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order by words, and in it the words and states, with a constant."""
        order = np.argsort(words, kind="stable")
        return order, words[order], np.append(states[order], np.ones((len(states), 1), np.float32), 1)

    def _output_gradients(self, states: np.ndarray, words: np.ndarray) -> tuple[dict, np.ndarray]:
        w, share = self.weights, np.float32(1 / len(words))
        order, words, states = self._sorted(states, words)
        error = np.exp(_log_softmax(w["classes"].T @ states.T))
        error[words // CLASS_WORDS, np.arange(len(words))] -= 1
        error *= share
        gradients = {"classes": (error @ states).T, "words": np.zeros_like(w["words"])}
        to_sorted = error.T @ w["classes"].T
        for number, own in self._by_class(words):
            inner = w["words"][:, number]
            error = np.exp(_log_softmax(inner.T @ states[own].T))
            error[words[own] % CLASS_WORDS, np.arange(error.shape[1])] -= 1
            error *= share
            gradients["words"][:, number] = (error @ states[own]).T
            to_sorted[own] += error.T @ inner.T
        to_states = np.empty((len(words), WIDTH), np.float32)
        to_states[order] = to_sorted[:, :-1]
        return gradients, to_states

    def _log10(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """log10 probability of each word, or of the last class."""
        order, words, states = self._sorted(states, words)
        logs = _log_softmax(self.weights["classes"].T @ states.T)[words // CLASS_WORDS, np.arange(len(words))]
        for number, own in self._by_class(words):
            inner = _log_softmax(self.weights["words"][:, number].T @ states[own].T)
            logs[own] += inner[words[own] % CLASS_WORDS, np.arange(inner.shape[1])]
        found = np.empty_like(logs)
        found[order] = logs
        return found / np.log(10)

    def score(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Summed log10 of each text, read as if it followed an end. Texts run
        side by side, longest first, so that those still going are the first."""
        sizes = np.diff(at)
        order = np.argsort(-sizes, kind="stable")
        sizes, starts = sizes[order], at[:-1][order]
        going = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        total = np.zeros(len(order))
        end = int(self.vocabulary.look_up(np.array([END]))[0][0])
        state = np.zeros((len(order), WIDTH), np.float32)
        before = np.full(len(order), end)
        states, targets, texts, waiting = [], [], [], 0
        for t, n in enumerate(going):
            state = step(self.weights["into"][before[:n]], state[:n], self.weights["state"])[0]
            before = words[starts[:n] + t]
            states.append(state)
            targets.append(before)
            texts.append(np.arange(n))
            waiting += n
            if waiting >= 1 << 15 or t == len(going) - 1:
                scored = self._log10(np.concatenate(states), np.concatenate(targets))
                total += np.bincount(np.concatenate(texts), scored, len(order))
                states, targets, texts, waiting = [], [], [], 0
        out = np.empty_like(total)
        out[order] = total
        return out


def _most_frequent(counts: DataFrame) -> pd.DataFrame:
    """All words above the count that at most HELD_WORDS words exceed. There are
    few distinct counts, so only they and these words reach the driver."""
    sizes = counts.groupBy("count").agg(F.count("*").alias("words")).toPandas().sort_values("count", ascending=False)
    held = sizes["count"][sizes["words"].cumsum() <= HELD_WORDS]
    least = int(held.min()) if len(held) else 2**62
    return counts.where(F.col("count") >= least).toPandas().sort_values(["count", "word"], ascending=[False, True])


def _mean(parts: Iterator[tuple[int, bytes]]) -> tuple[int, np.ndarray | None]:
    """Words learnt in all, and the mean of the weights by them."""
    total, mean = 0, None
    for words, weights in parts:
        total += words
        row = np.frombuffer(weights, np.float32).astype(np.float64)
        mean = row if mean is None else mean + (row - mean) * (words / total)
    return total, mean


def train(training: DataFrame, vocabulary: Vocabulary) -> LanguageModel:
    """A network that has learnt from every word of the documents."""
    model = LanguageModel(vocabulary)
    for number in range(ROUNDS if vocabulary.total else 0):
        shared = training.sparkSession.sparkContext.broadcast(model)
        rate = 0.02 * (1 - number / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            own, learnt = LanguageModel(shared.value.vocabulary), 0
            own.unpack(shared.value.packed())
            adam = Adam(own.weights, rate)
            for batch in W.slices(batches, size=SLICE):
                words = own.vocabulary.look_up(_tokens(W.texts_as_bytes(batch["text"]))[0])[0]
                own.learn(words, adam)
                learnt += len(words)
            if learnt:
                yield record_batch(LEARNT, [[learnt], [own.packed().tobytes()]])

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, mean = _mean((r["words"], r["weights"]) for batch in batches for r in batch.to_pylist())
            if words:
                yield record_batch(LEARNT, [[words], [mean.astype(np.float32).tobytes()]])

        turn = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) == number % PARTS).select("text")
        learnt = turn.mapInArrow(learn, spark_schema(LEARNT))
        merged = learnt.repartition(1 + math.isqrt(vocabulary.total // MERGED_WORDS)).mapInArrow(merge, spark_schema(LEARNT))
        words, mean = _mean((r["words"], r["weights"]) for r in merged.toLocalIterator())
        if words:
            model.unpack(mean)
        shared.unpersist()
    return model


def score_documents(docs: DataFrame, held_out: int = 1, folds: int = 5) -> DataFrame:
    """Log10 probabilities of every whole document, one row for each input row.

    Counts and network learn from the documents outside the fold ``held_out``.
    Tokens are the words and one end, so a null or empty text has one token.
    ``base_score`` uses counts alone, ``score`` the network; ``n_known`` tokens
    occur in the training documents, which have ``train_tokens``.
    """
    training = id_and_text(docs).where(fold(folds) != held_out)
    counts = saved(count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(counts)
    vocabulary = Vocabulary(top["word"].to_numpy(np.int64).astype(np.uint64), top["count"].to_numpy(np.int64), total, distinct)

    shared = docs.sparkSession.sparkContext.broadcast(train(training, vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in W.slices(batches, size=SLICE):
            tokens, at = _tokens(W.texts_as_bytes(batch["text"]))
            words, count = model.vocabulary.look_up(tokens)
            held = count > 0
            logs = np.where(held, np.log10(count + 0.5), 0)
            in_rest = np.where(words == NETWORK_WORDS, logs, 0)
            sums = [np.add.reduceat(x, at[:-1]) for x in (held.astype(np.int64), logs, in_rest)]
            rest = np.add.reduceat((words == NETWORK_WORDS).astype(np.int64), at[:-1])
            network = model.score(words, at) + sums[2] - rest * model.vocabulary.log_rest
            ends = np.cumsum(~held)[at[1:] - 1]
            rare = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), tokens[~held].astype(np.int64))
            yield record_batch(SCORED, [batch["row"], batch["doc_id"], np.diff(at), sums[0], sums[1], network, rare])

    rows = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    scored = saved(rows.mapInArrow(score, spark_schema(SCORED)), "scored")
    return _with_rare_words(scored, counts, vocabulary, held_out, folds)


def _with_rare_words(
    scored: DataFrame, counts: DataFrame, vocabulary: Vocabulary, held_out: int, folds: int
) -> DataFrame:
    """Adds the counts of words that tasks did not hold; unseen words count 0."""
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(
        F.count("count").alias("more_known"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("more_log10"),
    )
    more = F.coalesce("more_log10", F.lit(0.0))
    return (
        scored.drop("rare")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            (fold(folds) == held_out).alias("held_out"),
            "n_tokens",
            (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            F.lit(vocabulary.total).cast("long").alias("train_tokens"),
            (F.col("counts_log10") + more - F.col("n_tokens") * float(vocabulary.log_all)).alias("base_score"),
            (F.col("network_log10") + more).alias("score"),
        )
    )
