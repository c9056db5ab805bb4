"""Toxicity scores by a bidirectional gated recurrent network.

A word enters as two kinds of evidence learnt from labelled documents: how much
likelier it, and its character n-grams, are in toxic ones. The network reads
every window of a text in both directions, pools its states by attention and
gives the window a score; a document scores as its most toxic windows do.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.gru import Adam, backward, forward, start_weights
from tillroll.llm.tables import id_and_text, record_batch, spark_schema

#: Labelled documents that the network learns from at most, half of each label.
SAMPLE = 2_000
#: Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 16
#: Characters in an n-gram; hash buckets for the evidence of words and n-grams.
GRAM, BUCKETS = 4, 1 << 18
WIDTH = 8
FEATURES = 4
#: Updates of the network, by so many windows each.
UPDATES, BATCH = 400, 128

RESULT = pa.schema({"doc_id": pa.int64(), "score": pa.float64(), "n_windows": pa.int64()})
FITTED = pa.schema({"model": pa.binary()})


class Words:
    """The distinct words of some texts, with their n-grams."""

    def __init__(self, texts: list[bytes]):
        listed = [W.words(t, W.ALNUM) for t in texts]
        self.at = np.cumsum([0] + [len(ws) for ws in listed])
        number: dict[bytes, int] = {}
        self.word = np.array([number.setdefault(w, len(number)) for ws in listed for w in ws], np.int64)
        hashes, _ = W.word_hashes(list(number), W.ALNUM)
        self.bucket = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        joined = np.frombuffer(b"".join(b"^" + w + b"$" for w in number), np.uint8)
        sizes = np.array([len(w) + 2 for w in number], np.int64)
        first = np.cumsum(sizes) - sizes
        gram = np.zeros(max(0, len(joined) - GRAM + 1), np.uint64)
        for i in range(GRAM):
            gram = (gram << np.uint64(8)) | joined[i : i + len(gram)]
        self.gram = np.append((W.mix(gram) % np.uint64(BUCKETS)).astype(np.int64), np.zeros(GRAM, np.int64))
        # Words shorter than an n-gram have the one that starts with them.
        self.gram_at, self.gram_count = first, np.maximum(1, sizes - GRAM + 1)

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """(word, n-gram bucket) of all n-grams of the distinct words."""
        word = np.repeat(np.arange(len(self.gram_count)), self.gram_count)
        within = np.arange(len(word)) - np.repeat(np.cumsum(self.gram_count) - self.gram_count, self.gram_count)
        return word, self.gram[self.gram_at[word] + within]


class Evidence:
    """Log-odds of toxic documents by word and by n-gram."""

    def __init__(self, words: Words, toxic: np.ndarray):
        text = np.repeat(np.arange(len(toxic)), np.diff(words.at))
        pairs = np.unique(text * (len(words.bucket) + 1) + words.word)
        text, word = pairs // (len(words.bucket) + 1), pairs % (len(words.bucket) + 1)
        self.by_word = self._odds(text, words.bucket[word], toxic)
        own, gram = words.grams()
        count = words.gram_count[word]
        start = (np.cumsum(words.gram_count) - words.gram_count)[word]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        pairs = np.unique(np.repeat(text, count) * BUCKETS + gram[np.repeat(start, count) + within])
        self.by_gram = self._odds(pairs // BUCKETS, pairs % BUCKETS, toxic)

    @staticmethod
    def _odds(text: np.ndarray, bucket: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        bad = np.bincount(bucket, toxic[text], BUCKETS)
        good = np.bincount(bucket, 1.0 - toxic[text], BUCKETS)
        odds = np.log((bad + 1) / (toxic.sum() + 2)) - np.log((good + 1) / ((1 - toxic).sum() + 2))
        seen = bad + good
        return (odds * seen / (seen + 3)).astype(np.float32)

    def features(self, words: Words) -> np.ndarray:
        """For each distinct word: its own evidence, its n-grams' mean and
        largest, and a constant that padding lacks."""
        out = np.zeros((len(words.bucket) + 1, FEATURES), np.float32)
        if len(words.bucket):
            word, gram = words.grams()
            odds = self.by_gram[gram]
            first = np.cumsum(words.gram_count) - words.gram_count
            out[:-1, 0] = self.by_word[words.bucket]
            out[:-1, 1] = np.add.reduceat(odds, first) / words.gram_count
            out[:-1, 2] = np.maximum.reduceat(odds, first)
            out[:-1, 3] = 1
        return out


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word at each place of each window, -1 past the text's end,
    and the window's text. A text without words has one empty window."""
    sizes = np.diff(words.at)
    count = np.maximum(1, -(-(sizes - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    place = (words.at[text] + number * STRIDE)[:, None] + np.arange(WINDOW)
    padded = np.append(words.word, -1)
    return np.where(place < words.at[text + 1][:, None], padded[np.minimum(place, len(words.word))], -1), text


class Network:
    def __init__(self):
        shapes = {f"{way}_{k}": s for way in ("on", "back") for k, s in (("in", (FEATURES, 3 * WIDTH)), ("state", (WIDTH, 3 * WIDTH)))}
        self.weights = start_weights(np.random.default_rng(7), **shapes, attend=(2 * WIDTH,), out=(2 * WIDTH + 1,))

    def read(self, inputs: np.ndarray) -> tuple:
        """Logits of windows (steps, windows, features), and the layers' values."""
        w, none = self.weights, np.zeros((inputs.shape[1], WIDTH), np.float32)
        on, kept_on = forward(inputs @ w["on_in"], none, w["on_state"])
        back, kept_back = forward(inputs[::-1] @ w["back_in"], none, w["back_state"])
        states = np.concatenate([on, back[::-1]], 2)
        attention = np.exp(np.clip(states @ w["attend"], -30, 30)) * inputs[:, :, 3] + 1e-9
        attention /= attention.sum(0)
        pooled = (states * attention[:, :, None]).sum(0)
        return pooled @ w["out"][:-1] + w["out"][-1], states, attention, pooled, kept_on, kept_back

    def gradients(self, inputs: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        logits, states, attention, pooled, kept_on, kept_back = self.read(inputs)
        error = (1 / (1 + np.exp(-logits)) - toxic).astype(np.float32) / len(toxic)
        to_pooled = error[:, None] * w["out"][:-1]
        to_score = attention * ((states - pooled) * to_pooled).sum(2)
        to_states = attention[:, :, None] * to_pooled + to_score[:, :, None] * w["attend"]
        to_on, on_state = backward(to_states[:, :, :WIDTH], kept_on, w["on_state"])
        to_back, back_state = backward(to_states[::-1, :, WIDTH:], kept_back, w["back_state"])
        return {
            "on_in": np.tensordot(inputs, to_on, ([0, 1], [0, 1])),
            "on_state": on_state,
            "back_in": np.tensordot(inputs[::-1], to_back, ([0, 1], [0, 1])),
            "back_state": back_state,
            "attend": (states * to_score[:, :, None]).sum((0, 1)),
            "out": np.append(error @ pooled, error.sum()),
        }


class ToxicityModel:
    """Evidence and network, fitted to labelled texts. Texts of one label, or
    none, teach nothing: then every text scores 0."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray):
        toxic = toxic.astype(np.float32)
        self.network = None
        if len(np.unique(toxic)) < 2:
            return
        # Evidence for a text's own training comes from the other half, as it
        # will for texts that the model has not seen.
        half = np.arange(len(texts)) % 2
        parts = []
        for side in (0, 1):
            own, other = np.flatnonzero(half == side), np.flatnonzero(half != side)
            evidence = Evidence(Words([texts[i] for i in other]), toxic[other])
            words = Words([texts[i] for i in own])
            features = evidence.features(words)
            windows, text = _windows(words)
            parts.append((features[windows], own[text]))
        inputs, text = (np.concatenate(p) for p in zip(*parts))
        self.network = Network()
        self._train(inputs, text, toxic)
        self.evidence = Evidence(Words(texts), toxic)

    def _train(self, inputs: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> None:
        """Which windows of a toxic text are toxic is not known: it teaches by
        the one that seems most so, by evidence at first. Clean texts teach by
        their worst window and another."""
        random, adam = np.random.default_rng(11), Adam(self.network.weights, 0.01)
        seeming = np.sort(inputs[:, :, 0] + inputs[:, :, 1], 1)[:, -3:].sum(1)
        epochs = max(2, UPDATES // -(-2 * len(toxic) // BATCH))
        for epoch in range(epochs):
            worst = _worst(seeming, text)
            clean = np.flatnonzero(toxic[text] == 0)
            chosen = np.concatenate([worst, random.choice(clean, min(len(clean), len(worst)), replace=False)])
            random.shuffle(chosen)
            for at in range(0, len(chosen), BATCH):
                own = chosen[at : at + BATCH]
                adam.update(self.network.gradients(inputs[own].transpose(1, 0, 2), toxic[text[own]]))
            if epoch == epochs // 2:
                seeming = self._logits(inputs)

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        parts = [self.network.read(inputs[a : a + 1024].transpose(1, 0, 2))[0] for a in range(0, len(inputs), 1024)]
        return np.concatenate(parts)

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Score from 0 to 1 and number of windows of each text."""
        words = Words(texts)
        windows, text = _windows(words)
        if self.network is None:
            return np.zeros(len(texts)), np.bincount(text)
        features = self.evidence.features(words)
        logits = np.concatenate(
            [self._logits(features[windows[a : a + 1024]]) for a in range(0, len(windows), 1024)]
        )
        return 1 / (1 + np.exp(-logits[_worst(logits, text)].astype(np.float64))), np.bincount(text)


def _worst(score: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each text's window with the largest score, in order of the texts."""
    order = np.lexsort((score, text))
    return order[np.append(np.flatnonzero(np.diff(text[order])), len(order) - 1)]


def fold(folds: int = 5) -> Column:
    """A document's fold: crc32 of its doc_id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out: int = 0, sample: int = SAMPLE) -> ToxicityModel:
    """A model of ``labels`` (doc_id, toxic), by at most ``sample`` documents
    outside the fold ``held_out``, up to half of each label, chosen by a hash of
    doc_id. Null labels and documents without text teach nothing."""
    judged = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).distinct()
    judged = judged.where((fold() != held_out) & F.col("doc_id").isNotNull())
    halves = [
        judged.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
        for label in (0, 1)
    ]
    chosen = F.broadcast(halves[0].unionAll(halves[1]))  # at most ``sample`` rows of two numbers
    taught = id_and_text(docs).where("text is not null").join(chosen, "doc_id").select("toxic", "doc_id", "text")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(r for b in batches for r in zip(b["toxic"].to_pylist(), b["doc_id"].to_pylist(), b["text"].to_pylist()))
        model = ToxicityModel([text.encode() for _, _, text in rows], np.array([toxic for toxic, *_ in rows]))
        yield record_batch(FITTED, [[pickle.dumps(model)]])

    # One task learns from the sample; only the model comes to the driver.
    fitted = taught.repartition(1).mapInArrow(fit, spark_schema(FITTED)).first()
    return pickle.loads(fitted["model"]) if fitted else ToxicityModel([], np.array([]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, n_windows) of every document, one row for each input row.
    A null or empty text has one window without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            yield record_batch(RESULT, [batch["doc_id"], *shared.value.score(W.texts_as_bytes(batch["text"]))])

    return id_and_text(docs).mapInArrow(score, spark_schema(RESULT))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            yield batch.filter(pa.array(shared.value.score(W.texts_as_bytes(batch["text"]))[0] < threshold))

    return docs.mapInArrow(keep, docs.schema)
