"""Keep or reject documents by their share of content lines.

Documents with too few words or too many repeated word windows are rejected
outright. For the others, Viterbi decoding of a linear-chain conditional random
field marks each line as content or boilerplate, and the share of characters in
content lines decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import crf
from .columns import add_columns
from .lines import line_table, with_neighbours
from .quality import fit_line_model
from .textarrays import text_blocks

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_CONTENT_SHARE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def apply_line_rules(docs: DataFrame, model: crf.LineModel, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with word and line counts, ``content_share``, ``base_failed`` and ``kept``.

    NULL and empty texts have zero counts and fail for their length. Repeated
    rows are judged alike. Columns of the same names are replaced.
    """

    def judge(texts: pa.Array):
        columns = {name: [np.zeros(0, np.int64)] for name in COUNTS}
        shares = [np.zeros(0)]
        for block in text_blocks(texts):
            table = line_table(block)
            scores = model.scores(with_neighbours(table.features, table.bounds))
            content = crf.best_labels(scores, table.bounds, model.pairs)
            sums = np.zeros((2, len(content) + 1))
            np.cumsum([table.chars * content, table.chars], axis=1, out=sums[:, 1:])
            inside, total = sums[:, table.bounds[1:]] - sums[:, table.bounds[:-1]]
            shares.append(inside / np.maximum(total, 1))
            for name in COUNTS:
                columns[name].append(table.counts[name].astype(np.int64))
        return *(np.concatenate(columns[name]) for name in COUNTS), np.concatenate(shares)

    fields = ", ".join(f"{name} bigint" for name in COUNTS) + ", content_share double"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        add_columns(docs, text, judge, fields, keep)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT_SHARE))
    )


def fit_content_model(spark: SparkSession, tables_dir: str) -> crf.LineModel:
    """Line labeller fitted on the documents whose quality is labelled, with content and boilerplate mixed."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return fit_line_model(read_table(spark, tables_dir, "documents"), labels, mixed=True)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    docs = read_table(spark, tables_dir, "documents")
    judged = apply_line_rules(docs, fit_content_model(spark, tables_dir), keep=["doc_id"])
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "content_share")
