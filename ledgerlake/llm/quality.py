"""Document quality from a line-labelling random field.

A linear-chain conditional random field labels each line good or bad from the
line's own features and those of its neighbours. Forward-backward gives every
line's probability of being good; their mean, weighted by line length, is the
document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import crf
from .columns import add_columns
from .lines import FEATURES, line_table, with_neighbours
from .textarrays import text_blocks

# Labelled documents a model is fitted on at most. Of a text with more lines than
# TRAINING_LINES, a run of that many is used, or it would outweigh the others.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 100

THRESHOLD = 0.3


def held_out(doc_id: str | Column) -> Column:
    """Whether a document belongs to the fifth that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 5 == 0, F.lit(False))


def _line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, lengths and text bounds of all lines with words."""
    features, chars, bounds = [], [], [np.zeros(1, np.int64)]
    for block in text_blocks(texts):
        table = line_table(block)
        features.append(with_neighbours(table.features, table.bounds))
        chars.append(table.chars)
        bounds.append(table.bounds[1:] + bounds[-1][-1])
    return np.concatenate(features), np.concatenate(chars), np.concatenate(bounds)


def _training_lines(texts: pa.Array) -> list[bytes]:
    """Features of each text's lines, without those of their neighbours."""
    out = []
    for block in text_blocks(texts):
        table = line_table(block)
        for first, last in zip(table.bounds[:-1].tolist(), table.bounds[1:].tolist()):
            surplus = max(last - first - TRAINING_LINES, 0)
            # A place that varies from text to text, so that all parts of texts occur.
            first += (last - first) * 7919 % (surplus + 1)
            out.append(table.features[first : min(last, first + TRAINING_LINES)].tobytes())
    return out


def insert_runs(tables: list[np.ndarray], labels: np.ndarray, longest: int = 4) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Texts as lines and their labels, where every second text gets a run of lines of the other label.

    The run has up to ``longest`` lines, from any text of that label, and lies anywhere.
    """
    random = np.random.default_rng(0)
    texts, marks = [], [np.full(len(t), label) for t, label in zip(tables, labels)]
    filled = np.array([len(t) > 0 for t in tables], bool)
    sources = [np.flatnonzero(filled & (labels != label)) for label in (0, 1)]
    for k, (table, label) in enumerate(zip(tables, labels)):
        if k % 2 and filled[k] and len(sources[label]):
            run = tables[random.choice(sources[label])]
            first = random.integers(len(run))
            run, at = run[first : first + random.integers(1, longest + 1)], random.integers(len(table) + 1)
            table = np.concatenate([table[:at], run, table[at:]])
            marks[k] = np.insert(marks[k], at, np.full(len(run), 1 - label))
        texts.append(table)
    return texts, marks


def fit_line_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, mixed: bool = False) -> crf.LineModel:
    """Fit the line labeller on at most ``documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); every line takes its
    document's label. So the model learns that all lines of a text are alike, unless
    ``mixed`` puts lines of the other label into half of the texts. The sample is the
    same whatever the partitioning: ids in the order of their hash. With no labelled
    text, all weights are zero and every line is as likely good as bad.
    """
    chosen = (
        labels.where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id")
        .limit(documents)
    )
    # At most `documents` ids and labels are sent to the executors.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    rows = add_columns(sample, "text", lambda texts: (_training_lines(texts),), "lines binary", keep=["doc_id", "label"]).toPandas()
    rows = rows.sort_values(["doc_id", "lines"], kind="stable").head(documents)
    tables = [np.frombuffer(x, np.float32).reshape(-1, len(FEATURES)) for x in rows["lines"]]
    if not sum(map(len, tables)):
        return crf.LineModel(np.zeros(3 * len(FEATURES)), np.zeros((2, 2)))
    marks = [np.full(len(table), label) for table, label in zip(tables, rows["label"])]
    if mixed:
        tables, marks = insert_runs(tables, rows["label"].to_numpy())
    bounds = np.concatenate([[0], np.cumsum([len(table) for table in tables])])
    return crf.fit(with_neighbours(np.concatenate(tables), bounds), np.concatenate(marks), bounds)


def score_quality(docs: DataFrame, model: crf.LineModel, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with a ``score`` from 0 (all lines bad) to 1 (all lines good).

    Every row gets a score. Texts that are NULL or hold no words get 0, as they
    have no good line.
    """

    def score(texts: pa.Array):
        features, chars, bounds = _line_features(texts) if len(texts) else (None, None, None)
        if features is None:
            return (np.zeros(0),)
        good = crf.marginals(model.scores(features), bounds, model.pairs)[0][:, 1]
        total = np.concatenate([[0.0], np.cumsum(good * chars)])
        weight = np.concatenate([[0.0], np.cumsum(chars)])
        weight = weight[bounds[1:]] - weight[bounds[:-1]]
        return (np.clip((total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(weight, 1), 0, 1),)

    return add_columns(docs, text, score, "score double", keep)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model of four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    model = fit_line_model(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
