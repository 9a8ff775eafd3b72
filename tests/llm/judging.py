"""Helpers for evaluating a classifier on held-out labels."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.brute_force import is_held_out


def held_out_confusion_counts(predictions, data_dir, label_col):
    """Count each (label, prediction) pair among the held-out documents."""
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in predictions
    )
    rows = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    labels = {row["doc_id"]: row[label_col] for row in rows}
    held_out_rows = (
        row for row in predictions if row.held_out and row.doc_id in labels
    )
    return Counter((labels[row.doc_id], row.predicted) for row in held_out_rows)


def flip_held_out_labels(data_dir, output_dir, label_col):
    """Copy the documents and labels to ``output_dir`` with held-out labels inverted, and return its path."""
    shutil.copyfile(f"{data_dir}/documents.parquet", output_dir / "documents.parquet")
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    rows = [
        row | {label_col: row[label_col] ^ is_held_out(row["doc_id"])}
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, labels.schema), output_dir / "labels.parquet"
    )
    return str(output_dir)
