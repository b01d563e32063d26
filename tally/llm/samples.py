"""Bounded samples of labelled texts, from which models are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tally.llm.storage import saved

FOLDS = 4
HELD_OUT_FOLD = 2
MOST_BYTES = 64 << 20  # of the texts of one label


def held_out(doc_id: str, folds: int = FOLDS, fold: int = HELD_OUT_FOLD):
    """Whether a row is kept from learning: CRC-32 of its id as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(
        F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(True)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, per_label: int,
    longest: int = 1 << 20, folds: int = FOLDS, fold: int = HELD_OUT_FOLD, most_bytes: int = MOST_BYTES,
) -> tuple[list[str], list]:
    """Texts and labels of at most ``per_label`` rows of each label, none of them held out.

    Rows are chosen by the hash of their id, so the choice is the same in every run. Texts of more
    than ``longest`` bytes are left out, and so are the last of a label's texts once they exceed
    ``most_bytes`` together. The result is small and comes to the driver.
    """
    known = (
        labels.select(F.col(doc_id).alias("key"), F.col(label).alias("label"))
        .filter(F.col("label").isNotNull() & ~held_out("key", folds, fold))
        .distinct()
        .withColumn("draw", F.xxhash64("key"))
    )
    # The hashes are spread evenly, so a common label's lowest ones lie below a known limit. Only those
    # meet in one task.
    share = (1.3 * per_label + 100) / F.count("*")
    limits = known.groupBy(F.col("label").alias("own")).agg((F.least(share, F.lit(1.0)) * 2.0**64 - 2.0**63).alias("limit"))
    rank = Window.partitionBy("label").orderBy("draw", "key")
    chosen = (
        known.join(limits, F.col("label") == F.col("own")).filter("draw <= limit")
        .withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= per_label)
        .select("key", "label", "rank")
    )
    texts = docs.select(F.col(doc_id).alias("key"), F.col(text).alias("text"))
    texts = saved(texts.filter(F.octet_length("text") <= longest).join(F.broadcast(chosen), "key"), "labelled-texts")
    so_far = F.sum(F.octet_length("text")).over(Window.partitionBy("label").orderBy("rank"))
    fitting = texts.select("label", "rank", so_far.alias("bytes")).filter(F.col("bytes") <= most_bytes).distinct()
    rows = texts.join(fitting, ["label", "rank"], "left_semi").collect()
    rows.sort(key=lambda r: (r["key"], str(r["label"]), r["text"]))
    return [r["text"] for r in rows], [r["label"] for r in rows]
