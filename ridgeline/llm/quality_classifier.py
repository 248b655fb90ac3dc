"""A text quality classifier on learned subword embeddings.

Words and their character n-grams are hashed into buckets, each with a learned vector.
A document is the average of its vectors; a linear layer with softmax turns it into a
score. Vectors and layer are trained together by stochastic gradient descent on a
bounded sample of labelled documents, in one task. As everything after the average is
linear, the trained model shrinks to one number per bucket, which scoring tasks carry.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.hashing import bounded, hash_distinct, list_column, split_words, window_hashes
from ridgeline.session import read_table

BUCKETS = 1 << 16
SAME_AGAIN = BUCKETS - 1  # the bucket of a feature that no single word shows: the word before, once more
DIMENSIONS = 16
NGRAMS = (3, 4)
EPOCHS = 5
LEARNING_RATE = 0.5
SAMPLE_DOCUMENTS = 3_000  # labelled documents to train on, at most


class QualityModel(NamedTuple):
    """Difference of the two classes' logits: one addend per bucket, and a constant."""
    weights: np.ndarray
    bias: float


class _Features(NamedTuple):
    """What a batch of texts consists of. Word i of all words stands in text ``text[i]`` and is the
    distinct word ``word[i]``; bucket ``buckets[j]`` belongs to the distinct word ``owner[j]``."""
    text: np.ndarray
    word: np.ndarray
    owner: np.ndarray
    buckets: np.ndarray
    repeats: np.ndarray  # by text: words that repeat the one before them, whichever word it is


def _features(texts: pa.Array) -> _Features:
    words, bounds = split_words(texts)
    coded = words.dictionary_encode()
    distinct, word = coded.dictionary, coded.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    again = (word[1:] == word[:-1]) & (text[1:] == text[:-1])

    characters = np.frombuffer("".join(f"<{w}>" for w in distinct.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    of_character = np.repeat(np.arange(len(distinct)), pc.utf8_length(distinct).to_numpy() + 2)
    owners, hashes = [np.arange(len(distinct))], [hash_distinct(distinct)]
    for n in NGRAMS:
        ngrams = window_hashes(characters, n)
        inside = of_character[:len(ngrams)] == of_character[n - 1:]
        owners.append(of_character[:len(ngrams)][inside])
        hashes.append(ngrams[inside])
    return _Features(text, word, np.concatenate(owners), (np.concatenate(hashes) % np.uint64(SAME_AGAIN)).astype(np.int32),
                     np.bincount(text[1:][again], minlength=len(texts)))


def _averages(labelled: DataFrame) -> DataFrame:
    """(label, buckets, shares): how much of each document's average every bucket makes up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = _features(batch.column("text"))
            by_owner = found.buckets[np.argsort(found.owner, kind="stable")]
            buckets_of = np.split(by_owner, np.cumsum(np.bincount(found.owner))[:-1])
            ids, shares = [], []
            for text, repeats in enumerate(found.repeats):
                own = found.word[slice(*np.searchsorted(found.text, [text, text + 1]))]
                bucket, times = np.unique(np.concatenate([np.full(repeats, SAME_AGAIN, np.int32), *(buckets_of[w] for w in own)]),
                                          return_counts=True)
                ids.append(bucket)
                shares.append((times / max(1, times.sum())).astype(np.float32))
            yield pa.record_batch([batch.column("label"), list_column(ids, pa.int32()), list_column(shares, pa.float32())],
                                  ["label", "buckets", "shares"])

    return labelled.select("label", "text").mapInArrow(run, "label int, buckets array<int>, shares array<float>")


def _descend(labels: np.ndarray, buckets: list[np.ndarray], shares: list[np.ndarray]) -> QualityModel:
    random = np.random.default_rng(0)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(labels), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(labels)):
            rate, step = LEARNING_RATE * (1 - step / steps), step + 1
            mean = shares[i] @ vectors[buckets[i]]
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            to_vectors = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= rate * error
            # As every vector of the document gets the same pull, rare features learn as fast as common ones.
            vectors[buckets[i]] -= rate * to_vectors * np.minimum(1, shares[i] * len(shares[i]))[:, None]
    difference = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ difference).astype(np.float32), float(bias[1] - bias[0]))


def train_quality_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit on (id, text, label), with labels 0 and 1; rows with another or a null label are ignored.

    At most ``sample_documents`` rows are used, those whose ids have the least hashes.
    Whole texts are read. Without any rows, every score is 0.5.
    """
    usable = labelled.where("label in (0, 1)").select("id", "text", F.col("label").cast("int").alias("label"))
    chosen = usable.select("id").orderBy(F.xxhash64("id"), "id").limit(sample_documents)
    sample = _averages(usable.join(chosen.distinct(), "id", "left_semi"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, buckets, shares = [], [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            buckets += [np.array(x.values) for x in batch.column("buckets")]
            shares += [np.array(x.values) for x in batch.column("shares")]
        order = sorted(range(len(labels)), key=lambda i: (labels[i], buckets[i].tobytes(), shares[i].tobytes()))
        model = _descend(np.array([labels[i] for i in order], int), [buckets[i] for i in order], [shares[i] for i in order])
        yield pa.record_batch([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], ["weights", "bias"])

    row = sample.repartition(1).mapInArrow(fit, "weights binary, bias double").first()
    return QualityModel(np.frombuffer(bytes(row["weights"]), np.float32), row["bias"])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``: 0 to 1, higher where label 1 is likelier.

    Whole texts are scored. A text without words, or a null, gets what the bias alone says.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found, n = _features(batch.column("text")), batch.num_rows
            weight_of, size_of = np.bincount(found.owner, model.weights[found.buckets]), np.bincount(found.owner)
            total = np.bincount(found.text, weight_of[found.word], n) + found.repeats * float(model.weights[SAME_AGAIN])
            size = np.bincount(found.text, size_of[found.word], n) + found.repeats
            scores = 1 / (1 + np.exp(-(total / np.maximum(1, size) + model.bias)))
            yield pa.record_batch([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col))


def _held_out(doc_id: Column) -> Column:
    """A third of the ids, set apart from training by a checksum."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, data, "documents")
    labels = read_table(spark, data, "labels").where(~_held_out(F.col("doc_id")))
    labelled = docs.join(labels, "doc_id").select(F.col("doc_id").alias("id"), "text", F.col("quality").alias("label"))
    scored = score_quality(docs, train_quality_model(labelled))
    return scored.select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
