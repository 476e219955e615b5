"""Language identification with a convolutional network over bytes.

The network reads UTF-8 text in windows of fixed length.  Each byte is a small
learned vector; filters of several widths slide over them; each filter keeps its
strongest response in the window; a softmax over these gives the languages.
It is trained here, in numpy, on labelled text, and applied to every window of a
document.  A document's probabilities are those of the mean log-probability of
its windows.

Training uses a bounded sample: at most ``TRAIN_TEXTS`` texts per language, and
``TRAIN_WINDOWS`` windows of each, drawn by hash.  Everything else covers all
texts whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

WINDOW = 256  # bytes
EMBEDDING = 8
WIDTHS = (2, 3, 4)
FILTERS = 12  # per width
TRAIN_TEXTS = 400
TRAIN_WINDOWS = 4
EPOCHS = 12
BATCH = 64
SEED = 7

UNDETERMINED = "und"
LETTER = r"\p{L}"
SURELY_NOISE = 0.9  # probability from which a text counts as noise
WINDOWS_AT_ONCE = 128


@dataclass
class ByteNetwork:
    """Parameters: byte vectors, one filter bank as wide as the widest filter, and the softmax."""
    languages: list[str]
    embedding: np.ndarray  # 257 x EMBEDDING; row 256 is padding and stays 0
    filters: np.ndarray  # (widest * EMBEDDING) x (FILTERS * len(WIDTHS))
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs of all filter positions, and all filters' responses, for windows x WINDOW byte codes."""
        n, length = windows.shape
        widest = max(WIDTHS)
        padded = np.full((n, length + widest - 1), 256, dtype=np.int16)
        padded[:, :length] = windows
        vectors = self.embedding[padded]
        places = np.lib.stride_tricks.sliding_window_view(vectors, widest, axis=1)  # n, length, EMBEDDING, widest
        places = places.transpose(0, 1, 3, 2).reshape(n * length, widest * EMBEDDING)
        return places, (places @ self.filters).reshape(n, length, -1)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        _, found = self.responses(windows)
        pooled = np.maximum(found.max(axis=1) + self.bias, 0)
        return _log_softmax(pooled @ self.weights + self.offset)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def text_windows(data: bytes) -> np.ndarray:
    """All of ``data`` as rows of WINDOW byte codes; the last row is padded with 256."""
    n = max(1, -(-len(data) // WINDOW))
    out = np.full(n * WINDOW, 256, dtype=np.int16)
    out[:len(data)] = np.frombuffer(data, dtype=np.uint8)
    return out.reshape(n, WINDOW)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str]) -> ByteNetwork:
    """Fit the network by Adam on cross-entropy; the same input gives the same network."""
    rng = np.random.default_rng(SEED)
    widest, count = max(WIDTHS), FILTERS * len(WIDTHS)
    # A filter of width w sees the first w bytes of the widest place.
    seen = np.repeat(np.concatenate([np.repeat(np.arange(widest)[:, None] < w, FILTERS, axis=1) for w in WIDTHS], axis=1),
                     EMBEDDING, axis=0).astype(np.float32)
    net = ByteNetwork(
        languages,
        rng.normal(0, 0.5, (257, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 0.2, (widest * EMBEDDING, count)) * seen).astype(np.float32),
        np.zeros(count, np.float32),
        rng.normal(0, 0.1, (count, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32))
    net.embedding[256] = 0
    params = [net.embedding, net.filters, net.bias, net.weights, net.offset]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // BATCH)):
            x, y = windows[rows], labels[rows]
            n, length = x.shape
            places, found = net.responses(x)
            best = found.argmax(axis=1)  # n x count
            pooled = np.take_along_axis(found, best[:, None, :], axis=1)[:, 0] + net.bias
            active = np.maximum(pooled, 0)
            slope = np.exp(_log_softmax(active @ net.weights + net.offset))
            slope[np.arange(n), y] -= 1
            slope /= n
            back = (slope @ net.weights.T) * (pooled > 0)
            at = (np.arange(n)[:, None] * length + best).ravel()  # the place each filter chose
            strongest = places[at].reshape(n, count, -1)
            g_filters = np.einsum("nc,ncd->dc", back, strongest) * seen
            g_places = (back[:, :, None] * net.filters.T[None]).reshape(n * count, widest, EMBEDDING)
            codes = np.full((n, length + widest - 1), 256, dtype=np.int64)
            codes[:, :length] = x
            columns = best[:, :, None] + np.arange(widest)
            chosen = codes[np.arange(n)[:, None, None], columns].ravel()
            g_embedding = np.zeros_like(net.embedding)
            np.add.at(g_embedding, chosen, g_places.reshape(-1, EMBEDDING))
            g_embedding[256] = 0
            step += 1
            grads = [g_embedding, g_filters, back.sum(axis=0), active.T @ slope, slope.sum(axis=0)]
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def scrambled(piece: str) -> str:
    """The characters of ``piece`` in random order, the same for the same piece."""
    return "".join(np.random.default_rng(crc32(piece.encode("utf-8", "replace"))).permutation(list(piece)))


def train_on(labelled: DataFrame, with_noise: bool = False) -> ByteNetwork | None:
    """Fit a network on (text, lang) rows, or None if no row has a label and a letter.

    At most TRAIN_TEXTS texts per language reach the driver, as pieces of
    TRAIN_WINDOWS windows each, spread over the text.  With ``with_noise`` the
    network also learns each piece with its characters scrambled, as the
    undetermined language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("text", "lang")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    # Twice the share needed, so that the limit below is reached; it reads no more than it keeps.
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, 2 * TRAIN_TEXTS / n)))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    length = F.length("text")
    pieces = F.array(*[F.substring("text", (length * k / TRAIN_WINDOWS).cast("int") + 1, F.lit(WINDOW)) for k in range(TRAIN_WINDOWS)])
    sample = None
    for lang in sorted(counts):
        part = usable.where(drawn & (F.col("lang") == lang)).select("lang", F.xxhash64("text").alias("order"), pieces.alias("pieces"))
        part = part.orderBy("order", "pieces").limit(TRAIN_TEXTS)
        sample = part if sample is None else sample.unionByName(part)
    languages = sorted(counts)
    windows, labels = [], []
    if with_noise:
        languages.append(UNDETERMINED)
    for row in sample.collect():
        for piece in set(row["pieces"]) - {""}:
            given = [(piece, row["lang"])] + ([(scrambled(piece), UNDETERMINED)] if with_noise else [])
            for text, lang in given:
                windows.append(text_windows(text.encode("utf-8", "replace")[:WINDOW])[0])
                labels.append((languages.index(lang), text))
    order = sorted(range(len(windows)), key=lambda i: labels[i])
    return train(np.array([windows[i] for i in order]), np.array([labels[i][0] for i in order]), languages)


def predictor(network: ByteNetwork) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function that replaces ``text`` by ``lang_pred`` and ``score``."""
    def identify(text: str | None) -> tuple[str, float]:
        if not text or not any(c.isalpha() for c in text):
            return UNDETERMINED, 0.0
        total, count = np.zeros(len(network.languages)), 0
        windows = text_windows(text.encode("utf-8", "replace"))
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            part = network.log_probabilities(windows[at:at + WINDOWS_AT_ONCE])
            total, count = total + part.sum(axis=0), count + len(part)
        chance = np.exp(_log_softmax((total / count)[None])[0])
        return network.languages[int(chance.argmax())], float(chance.max())

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = [identify(t) for t in rows.pop("text")]
            rows["lang_pred"] = [m[0] for m in made]
            rows["score"] = [m[1] for m in made]
            yield rows

    return apply


def identify_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every document from its whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything without a network.  Repeated rows repeat their result; an empty
    table gives an empty result.  Columns other than doc_id and text are ignored.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    if network is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(predictor(network), f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id="doc_id"):
    """A quarter of all documents, by hash of their id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def known_language(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The rows of ``documents`` whose language is clear, with the same columns.

    Rejected are texts without a letter, and those that a network trained with noise
    takes for noise, surely and over at least one window.  Short texts are kept, even
    if their language is doubtful.
    """
    if network is None:
        return documents.where(F.lit(False))
    judge = predictor(network)

    @F.pandas_udf("boolean")
    def accepted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in texts:
            found = next(judge(iter([pd.DataFrame({"text": text})])))
            doubtful = (found["score"] < SURELY_NOISE) | (text.str.len() < WINDOW)
            yield (found["lang_pred"] != UNDETERMINED) | ((found["score"] > 0) & doubtful)

    return documents.where(accepted(F.col("text").cast("string")))


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, source_dir, "documents")
    found = identify_languages(documents, train_on(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
