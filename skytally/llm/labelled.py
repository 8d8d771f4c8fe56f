"""Bounded, deterministic sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.tables import select_id_and_text


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id``, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_documents`` ids, sampled by a hash of the id.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, and an id with both is
    labelled 1. Null text becomes an empty string. ``digest`` is a hash of the text, for deduplication during training.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    # Downsample first so that the exact limit does not collect ``max_documents`` rows from every partition.
    fraction = 2 * max_documents / max(1, valid_labels.count())
    candidates = valid_labels.withColumn(
        "draw", F.xxhash64("doc_id") / 2.0**64 + 0.5
    ).filter(F.col("draw") <= fraction)
    sampled_labels = (
        candidates.orderBy("draw", "doc_id")
        .limit(max_documents)
        .select("doc_id", "label")
    )
    sampled_docs = (
        select_id_and_text(docs)
        .fillna("", ["text"])
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return sampled_docs.select("text", "label", F.xxhash64("text").alias("digest"))
