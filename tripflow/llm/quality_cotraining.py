"""Document quality from two views that teach each other.

One classifier sees the text, the other the metadata.  In every round each
labels the unlabelled documents that it is sure of for the other one.  In the
end both are calibrated together on labelled documents that neither has seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.features import METADATA, METADATA_FEATURES, TEXT_FEATURES, metadata_features, text_features
from tripflow.llm.logistic import FeatureRows, calibrate, fit, probability
from tripflow.llm.storage import join_side, read_table, stored
from tripflow.llm.textscan import text_slices

#: About as many documents with and without a label, at most, teach the classifiers.
LABELLED_DOCUMENTS, UNLABELLED_DOCUMENTS = 10_000, 15_000
#: Good and bad documents each have at least about as many in the sample, or all that there are.
LEAST_OF_KIND = 1_000
#: One in so many labelled documents of each kind is kept for the calibration.
CALIBRATION_STEP = 5
ROUNDS = 2
#: A view passes on a label if its calibrated probability is at least this.
CONFIDENCE = 0.98
ACCEPTED = 0.5
_COLUMNS = ["text", *METADATA, "n_chars"]
_VIEWS = {"text": TEXT_FEATURES, "metadata": METADATA_FEATURES}


@dataclass
class QualityModel:
    """Weights of both views and of their combination."""

    text: np.ndarray
    metadata: np.ndarray
    views: np.ndarray  # weight of the text view, of the metadata view, and constant

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Probability that each document is good, and both views' log odds before it."""
        text = np.full(len(batch), self.text[-1])
        for part in text_slices(batch["text"], lower=True):
            rows, features, _ = text_features(part)
            n = len(part.bounds) - 1
            text[part.first_row : part.first_row + n] += np.bincount(rows, weights=self.text[features], minlength=n)
        metadata = self.metadata[metadata_features(batch)].sum(axis=1) + self.metadata[-1]
        odds = self.views[0] * text + self.views[1] * metadata + self.views[2]
        return np.stack((probability(odds), text, metadata))


def _sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Features and label (null if there is none) of bounded samples of labelled and of other documents.

    The samples are drawn apart, so labels count fully however few documents have one.
    ``place`` is a hash of the document's id.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = metadata_features(batch).tolist()
            for part in text_slices(batch["text"], lower=True):
                rows, features, _ = text_features(part)
                n = len(part.bounds) - 1
                text = np.split(features, np.searchsorted(rows, np.arange(1, n)))
                own = slice(part.first_row, part.first_row + n)
                columns = [pa.array([t.tolist() for t in text], pa.list_(pa.int32())), pa.array(metadata[own], pa.list_(pa.int32()))]
                columns += [batch[name].slice(part.first_row, n) for name in ("label", "place")]
                yield pa.RecordBatch.from_arrays(columns, names=["text", "metadata", "label", "place"])

    def drawn(share: float) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(min(1.0, share) * (1 << 40))

    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    labels = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(good).alias("label"))
    documents = documents.select(F.col("doc_id").cast("long"), *_COLUMNS).where("doc_id is not null")
    labels = stored(labels, "quality-labels")
    # Only labels of documents that exist count towards the bound, so absent ones can't crowd them out.
    known = documents.select("doc_id").join(join_side(labels), "doc_id", "left")
    total, labelled, good_ones = known.agg(F.count("*"), F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = LABELLED_DOCUMENTS / max(1, labelled)
    of_kind = [drawn(max(share, LEAST_OF_KIND / max(1, count))) for count in (good_ones, labelled - good_ones)]
    taken = join_side(labels.where(F.when(F.col("label") == 1, of_kind[0]).otherwise(of_kind[1])))
    others = documents.where(drawn(UNLABELLED_DOCUMENTS / max(1, total - labelled))).join(join_side(labels), "doc_id", "left_anti")
    rows = documents.join(taken, "doc_id").unionByName(others.withColumn("label", F.lit(None).cast("double")))
    place = F.xxhash64("doc_id", F.lit("calibration")).alias("place")
    return rows.select("doc_id", *_COLUMNS, "label", place).mapInArrow(scan, "text array<int>, metadata array<int>, label double, place long")


def _kept_for_calibration(label: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Every CALIBRATION_STEP-th document of each label in the order of ``place``, so no kind is left out."""
    kept = np.zeros(len(label), dtype=bool)
    for value in (0.0, 1.0):
        own = np.flatnonzero(label == value)
        kept[own] = np.unique(place[own], return_inverse=True)[1] % CALIBRATION_STEP == 0
    return kept


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on bounded samples of labelled and of other documents.

    A document is good if its quality is 1 and it isn't toxic.  Without any
    labelled document there is no model.  Labels that leave fewer than two good
    or two bad documents are an error, as a model would accept or reject everything.
    """
    sample = _sample(documents, labels).toArrow()
    label = sample["label"].to_numpy().astype(np.float64)
    labelled, held = ~np.isnan(label), _kept_for_calibration(label, sample["place"].to_numpy())
    taught = labelled & ~held
    if not labelled.any():
        return None
    if any(len(np.unique(label[part])) < 2 for part in (taught, held)):
        raise ValueError("the labels need at least two good and two bad documents")
    rows = {view: FeatureRows.of(sample[view]) for view in _VIEWS}
    known = {view: np.where(taught, label, np.nan) for view in _VIEWS}
    weights, stale = {}, set(_VIEWS)
    for _ in range(ROUNDS + 1):
        for view in stale:
            own = ~np.isnan(known[view])
            weights[view] = fit(rows[view].take(own), known[view][own], _VIEWS[view])
        stale = set()
        for view, other in (("text", "metadata"), ("metadata", "text")):
            odds = rows[view].odds(weights[view])
            level = calibrate(odds[held][:, None], label[held])
            p = probability(level[0] * odds + level[1])
            sure = ~labelled & np.isnan(known[other]) & (np.maximum(p, 1 - p) >= CONFIDENCE)
            if sure.any():
                known[other] = np.where(sure, p > 0.5, known[other])
                stale.add(other)
    odds = np.column_stack([rows[view].odds(weights[view])[held] for view in _VIEWS])
    return QualityModel(weights["text"], weights["metadata"], calibrate(odds, label[held]))


def _with_model(documents: DataFrame, labels: DataFrame) -> Callable[[pa.RecordBatch], np.ndarray]:
    """A function that scores batches with the broadcast model; without one all documents are good."""
    model = documents.sparkSession.sparkContext.broadcast(train_quality_model(documents, labels))
    return lambda batch: model.value.scores(batch) if model.value else np.ones((3, len(batch)))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, quality_score (0 to 1), accepted, and each view's log odds, for every row.

    Reads text, source, lang and n_chars; nulls count as empty or 0.
    """
    scores_of = _with_model(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality, text, metadata = scores_of(batch)
            columns = [batch["doc_id"], *map(pa.array, (quality, quality >= ACCEPTED, text, metadata))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "quality_score", "accepted", "text_odds", "metadata_odds"])

    rows = documents.select(F.col("doc_id").cast("long"), *_COLUMNS)
    return rows.mapInArrow(score, "doc_id long, quality_score double, accepted boolean, text_odds double, metadata_odds double")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model accepts, with all their columns."""
    scores_of = _with_model(documents, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores_of(batch)[0] >= ACCEPTED))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
