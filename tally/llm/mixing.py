"""Mix documents of several sources to target weights.

Every source gets a budget of words. Whole epochs of the source come first; what is left of the budget is
filled by Efraimidis-Spirakis sampling: each document draws an exponential key divided by its quality weight,
and the documents with the smallest keys are taken until the budget is reached. The last one gives only the
words still missing. Everything runs on DataFrame functions; no sort or running sum spans a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tally.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
DECORATION = "#$%&*+/<=>@\\^_`{|}~0123456789"
WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
DOCUMENTS_PER_RANGE = 5000
PARTS_PER_RANGE = 1000
SOURCES_TO_BROADCAST = 100_000


def word_number(text: str) -> Column:
    """Number of words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: str) -> Column:
    """From 0.1 to 1: the share of characters that are neither digits nor decoration, squared."""
    plain = F.length(F.translate(F.col(text), DECORATION, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), F.coalesce(plain * plain, F.lit(0.1)))


def with_draws(
    docs: DataFrame, doc_id: str, text: str, source: str, seed: int = 0, quality: Column | None = None
) -> DataFrame:
    """Add ``mix_source``, ``mix_size`` and the sampling order ``mix_key, mix_tie`` to documents.

    Documents of twice the ``quality`` are twice as likely to be drawn next; without it, :func:`quality_weight`
    judges the text. Qualities that are null or below 0.001 count as 0.001. The draw depends on the id, the
    quality and the seed only, so another run selects the same documents.
    """
    weight = quality_weight(text) if quality is None else F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(1e-3))
    bits = F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 11)
    uniform = (bits + F.lit(0.5)) * F.lit(2.0**-53)
    return docs.withColumns(
        {
            "mix_source": F.col(source),
            "mix_size": word_number(text),
            "mix_key": -F.log(uniform) / weight,
            "mix_tie": F.xxhash64(doc_id, text),
        }
    )


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join a table with one row for each source, null being a source too.

    The rows stay where they are, so a source that holds many of them is no burden. Only with more sources
    than ``SOURCES_TO_BROADCAST`` do they move, and Spark then splits what is too large for one task.
    """
    if per_source.count() <= SOURCES_TO_BROADCAST:
        per_source = F.broadcast(per_source)
    other = per_source.withColumnRenamed("mix_source", "own_source")
    return rows.join(other, rows["mix_source"].eqNullSafe(other["own_source"])).drop("own_source")


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``mix_source, source_size``, one row for each source.

    Sources in code-point order, null last, take the weights in turn and share the size of all. No target
    exceeds ``most_epochs`` times its source; the excess goes to the others by weight.
    """
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("mix_source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))))
    most = F.col("source_size") * F.lit(float(most_epochs))
    # From the source that fills up first: a source is full if its share of what the earlier ones leave
    # exceeds its most. The others share the rest at one rate, the highest among them.
    order = Window.orderBy("fills_at", F.asc_nulls_last("mix_source"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    return (
        sizes.withColumns({"weight": weight, "most": most})
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("rate", left / F.sum("weight").over(later))
        .withColumn("full", F.col("fills_at") <= F.col("rate"))
        .withColumn("rate", F.max(F.when(~F.col("full"), F.col("rate"))).over(every))
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("rate") * F.col("weight")))
        .select(*sizes.columns, "target")
    )


def _in_ranges(draws: DataFrame, ranges: DataFrame) -> DataFrame:
    """The draws whose key lies in their source's range, with the range's columns."""
    order = draws.select("mix_source", "mix_size", "mix_key", "mix_tie")
    return _with_source(order, ranges).filter("mix_key between low and high")


def _cut_ranges(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source that is not taken whole, a short range of keys in which its selection ends.

    ``before`` counts the words of smaller keys. A range is cut into parts, and the part where the selection ends
    is cut again, until few documents are left. So no task sorts a source, however its keys are spread.
    """
    found = targets.filter("rest > 0").select(
        "mix_source", "rest", F.lit(0).cast("long").alias("before"), "low", "high", "documents"
    )
    by_part = Window.partitionBy("mix_source").orderBy("part")
    place = (F.col("mix_key") - F.col("low")) / F.nullif(F.col("high") - F.col("low"), F.lit(0.0))
    part = F.coalesce(F.floor(place * PARTS_PER_RANGE), F.lit(0))
    while not found.filter((F.col("documents") > DOCUMENTS_PER_RANGE) & (F.col("low") < F.col("high"))).isEmpty():
        parts = (
            _in_ranges(draws, found).groupBy("mix_source", "rest", "before", part.alias("part"))
            .agg(F.sum("mix_size").alias("words"), F.min("mix_key").alias("low"), F.max("mix_key").alias("high"),
                 F.count("*").alias("documents"))
            .withColumn("before", F.col("before") + F.sum("words").over(by_part) - F.col("words"))
            .filter("before < rest and rest <= before + words")
        )
        found = saved(parts.select(*found.columns), "mix_ranges")
    return found


def source_cuts(draws: DataFrame, weights=WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """For each source: size, target, whole epochs, and where in the sampling order its selection ends.

    ``draws`` has the columns that :func:`with_draws` adds. Documents before ``cut`` are taken once more;
    those at the cut, more than one only if rows repeat, give ``cut_words`` words each.
    """
    sizes = draws.groupBy("mix_source").agg(
        F.sum("mix_size").alias("source_size"), F.count("*").alias("documents"),
        F.min("mix_key").alias("low"), F.max("mix_key").alias("high"),
    )
    targets = source_targets(sizes, weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12))
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    targets = targets.withColumn("epochs", F.coalesce(epochs, F.lit(0))).withColumn("rest", rest)
    targets = saved(targets, "mix_targets")

    by_key = Window.partitionBy("mix_source").orderBy("mix_key", "mix_tie")
    cuts = (
        _in_ranges(draws, _cut_ranges(draws, targets))
        .groupBy("mix_source", "mix_key", "mix_tie", "rest", "before")
        .agg(F.sum("mix_size").alias("words"), F.count("*").alias("rows"))
        .withColumn("before", F.col("before") + F.sum("words").over(by_key) - F.col("words"))
        .filter("before < rest and rest <= before + words")
        .select(
            F.col("mix_source").alias("cut_source"),
            F.struct("mix_key", "mix_tie").alias("cut"),
            F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words"),
        )
    )
    same = F.col("mix_source").eqNullSafe(F.col("cut_source"))
    found = targets.join(cuts, same, "left").select(
        "mix_source", "source_size", "target", "epochs", "cut", "cut_words"
    )
    return saved(found, "mix_cuts")


def with_taken(draws: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``epochs`` and ``taken`` (words of the mix, repeats counted)."""
    own = F.struct("mix_key", "mix_tie")
    more = F.when(own < F.col("cut"), F.col("mix_size")).when(own == F.col("cut"), F.col("cut_words"))
    return _with_source(draws, cuts).select(
        *draws.columns,
        "source_size",
        "target",
        "epochs",
        (F.col("epochs") * F.col("mix_size") + F.coalesce(more, F.lit(0))).cast("long").alias("taken"),
    )


def mixed_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights=WEIGHTS, most_epochs: int = MOST_EPOCHS, quality: str | None = None,
) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last one of a source cut short.

    ``quality`` names a column by which documents are preferred (see :func:`with_draws`). Returns the columns of
    ``docs``. Documents without words are in no mix, and no documents give none.
    """
    # The document travels as one column, so that no name in it clashes with those of the mix.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("mix_row"))
    field = {name: f"mix_row.`{name}`" for name in (doc_id, text, source)}
    preferred = F.col(f"mix_row.`{quality}`") if quality else None
    draws = with_draws(whole, field[doc_id], field[text], field[source], quality=preferred)
    order = draws.select("mix_source", "mix_size", "mix_key", "mix_tie")
    cuts = source_cuts(saved(order, "mix_draws"), weights, most_epochs)
    taken = with_taken(draws, cuts).filter("taken > 0")
    copies = F.ceil(F.col("taken") / F.col("mix_size"))
    words = F.least(F.col("mix_size"), F.col("taken") - F.col("mix_copy") * F.col("mix_size"))
    # Splitting off the first words leaves the rest, with its spaces, as the last part.
    trimmed = F.ltrim(F.col(field[text]), F.lit(" \t\n\x0b\f\r"))
    rest = F.element_at(F.split(trimmed, BETWEEN_WORDS, (words + 1).cast("int")), -1)
    short = F.left(trimmed, F.length(trimmed) - F.length(rest))
    own = F.when(words < F.col("mix_size"), short).otherwise(F.col(field[text]))
    return (
        taken.withColumn("mix_copy", F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))))
        .select(*[own.alias(c) if c == text else F.col(f"mix_row.`{c}`") for c in docs.columns])
    )
