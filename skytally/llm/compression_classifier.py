"""Score text quality by comparing compressed sizes under dictionaries trained on good and on bad text."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.llm.arrays import MEGABYTE, iter_text_blocks
from skytally.llm.factorization_machine import logistic
from skytally.llm.labelled import sample_labelled_documents
from skytally.llm.tables import select_id_and_text
from skytally.sources.locations import Location
from skytally.sources.workspace import scratch_tables

MAX_EXAMPLES = 10_000
MAX_CHUNKS_PER_LABEL = 4096
DICTIONARY_BYTES = 128 * 1024
THRESHOLD = 0.7

# Compress texts in chunks. Otherwise, back-references within a long text would outweigh the dictionary matches.
CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_FOLDS = 4
# Smooth each margin with this many bytes of average text, so that one chance match cannot dominate a short text.
_PRIOR_BYTES = 128
# Scale of the arcsinh transform, which dampens larger margins so that a few outliers cannot flatten the calibration.
_MARGIN_UNIT = 0.01


@dataclass(frozen=True)
class Dictionaries:
    """One zstandard dictionary per label."""

    bad: bytes
    good: bytes

    @classmethod
    def train(
        cls, bad: list[bytes], good: list[bytes], max_bytes: int
    ) -> "Dictionaries":
        """Train equal-sized dictionaries to avoid majority-class bias. Use the raw chunks if too few to train on."""
        size = min(max_bytes, *(sum(map(len, chunks)) // 2 for chunks in (bad, good)))

        def train_dictionary(chunks: list[bytes]) -> bytes:
            try:
                return zstandard.train_dictionary(
                    size, chunks, k=200, d=6, level=_COMPRESSION_LEVEL, split_point=1.0
                ).as_bytes()
            except zstandard.ZstdError:
                return b"".join(chunks)[:size]

        return (
            cls(train_dictionary(bad), train_dictionary(good))
            if size
            else cls(b"", b"")
        )

    def savings(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's compressed size difference (bad dictionary minus good) and uncompressed size, in bytes."""
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.bad, self.good)
        )

        def compute_saving(data: bytes) -> int:
            chunks = (
                data[start : start + CHUNK_BYTES]
                for start in range(0, len(data), CHUNK_BYTES)
            )
            return sum(
                len(compress_bad(chunk)) - len(compress_good(chunk)) for chunk in chunks
            )

        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return np.fromiter(map(compute_saving, contents), np.int64), np.fromiter(
            map(len, contents), np.int64
        )


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration that converts bytes saved to a smoothed per-byte margin, then to a probability."""

    typical_margin: float
    intercept: float = 0.0
    slope: float = 0.0

    def margins(self, savings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (savings + _PRIOR_BYTES * self.typical_margin) / (sizes + _PRIOR_BYTES)

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return logistic(
            self.intercept + self.slope * np.arcsinh(margins / _MARGIN_UNIT)
        )

    @classmethod
    def fit(
        cls, savings: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        """Minimise log loss with a small L2 penalty using Newton's method."""
        mean_margin = float(savings.sum() / max(1, sizes.sum()))
        design = np.stack(
            [
                np.ones(len(labels)),
                np.arcsinh(cls(mean_margin).margins(savings, sizes) / _MARGIN_UNIT),
            ]
        )
        weights, l2_penalty = np.zeros(2), 0.5
        for _ in range(50):
            scores = logistic(weights @ design)
            hessian = (design * scores * (1 - scores)) @ design.T + l2_penalty * np.eye(
                2
            )
            weights -= np.linalg.solve(
                hessian, design @ (scores - labels) + l2_penalty * weights
            )
        return cls(mean_margin, *weights.tolist())


def _sample_chunks(examples: DataFrame, max_chunks: int) -> list:
    """Sample up to ``max_chunks`` distinct chunks per label by hash, from any position in the texts."""
    starts_expr = f"sequence(1, greatest(1, length(data)), {CHUNK_BYTES})"
    chunks_expr = f"explode(transform({starts_expr}, start -> substring(data, start, {CHUNK_BYTES}))) AS piece"
    chunks = examples.selectExpr("label", "fold", "binary(text) AS data").selectExpr(
        "label", "fold", chunks_expr
    )
    hash_rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("piece"), "fold")
    )
    sampled = (
        chunks.filter("length(piece) > 0")
        .distinct()
        .withColumn("place", hash_rank)
        .filter(f"place <= {max_chunks}")
    )
    return sorted(sampled.collect(), key=lambda row: row["place"])


@dataclass(frozen=True)
class CompressionClassifier:
    """A quality classifier made of two dictionaries and a calibration. ``dictionary_bytes`` bounds the model size."""

    dictionaries: Dictionaries
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_chunks: int = MAX_CHUNKS_PER_LABEL,
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> "CompressionClassifier":
        """Train on up to ``max_examples`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

        Each dictionary is trained on up to ``max_chunks`` chunks. The calibration is fitted on out-of-fold margins,
        since a dictionary overfits its own training texts. Duplicate texts count once. If either label is missing,
        every text gets the same score; with no examples, that score is 0.5.
        """
        sample = sample_labelled_documents(docs, labels, max_examples).distinct()
        with scratch_tables(docs.sparkSession) as materialize:
            examples = materialize(
                sample.select("text", "label", F.pmod("digest", _FOLDS).alias("fold"))
            )
            chunks = _sample_chunks(examples, max_chunks)

            def train_excluding_fold(fold: int | None) -> Dictionaries:
                bad, good = (
                    [chunk for y, f, chunk, _ in chunks if y == label and f != fold]
                    for label in (0, 1)
                )
                return Dictionaries.train(bad, good, dictionary_bytes)

            out_of_fold = [train_excluding_fold(fold) for fold in range(_FOLDS)]

            def compute_savings(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for block in iter_text_blocks(batches, 4 * MEGABYTE):
                    for fold, dictionaries in enumerate(out_of_fold):
                        holdout = block.filter(block["fold"].to_numpy() == fold)
                        savings, sizes = dictionaries.savings(holdout["text"])
                        yield from pa.table(
                            {
                                "saving": savings,
                                "size": sizes,
                                "label": holdout["label"],
                            }
                        ).to_batches()

            metrics = examples.mapInArrow(
                compute_savings, "saving long, size long, label int"
            ).toArrow()
        return cls(
            train_excluding_fold(None),
            Calibration.fit(*(column.to_numpy() for column in metrics.columns)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        contents = {
            name: base64.b64encode(content).decode()
            for name, content in vars(self.dictionaries).items()
        }
        Location(spark, path).write_json(
            {"dictionaries": contents, "calibration": vars(self.calibration)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CompressionClassifier":
        saved = Location(spark, path).read_json()
        contents = {
            name: base64.b64decode(text) for name, text in saved["dictionaries"].items()
        }
        return cls(Dictionaries(**contents), Calibration(**saved["calibration"]))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability that the full text is good), ``predicted`` and ``margin``.

        Null and empty texts provide no evidence, so they get the mean margin and its score. Duplicate rows and rows
        with a null id are scored like any other. Empty input returns no rows.
        """
        dictionaries = self.dictionaries
        calibration = self.calibration

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, 4 * MEGABYTE):
                margins = calibration.margins(*dictionaries.savings(block["text"]))
                scores = calibration.scores(margins)
                yield from pa.table(
                    {"doc_id": block["doc_id"], "score": scores, "margin": margins}
                ).to_batches()

        scored = select_id_and_text(docs).mapInArrow(
            score_blocks, "doc_id long, score double, margin double"
        )
        return scored.select(
            "doc_id",
            "score",
            (F.col("score") >= threshold).cast("int").alias("predicted"),
            "margin",
        )
