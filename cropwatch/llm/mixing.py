"""Mix sources to target weights by entropy balancing.

Every source has a target number of words.  Documents start from a base rate of copies, and
the rates closest to it in relative entropy (weighted by words) that meet the targets are
exponential tilts of the base rate, held below ``max_copies``.  The tilt of each source
maximises a convex dual; Newton steps find it, each from sums that Spark gathers in one
aggregate.  The rates are then rounded to whole copies so that each source still takes its
target.

``fit_mix`` returns the plan, one row per source; ``apply_mix`` gives every document its
number of copies from that plan alone, so documents are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwatch.llm.common import stored

WEIGHTS = (5.0, 2.0, 1.0)
BINS = 4096            # steps of the cut that turns rates into copies
SWAPS = 3              # single documents added after the cut, per source
NEWTON_STEPS = 25
TOLERANCE = 1e-9


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters tab to return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_copies: int) -> DataFrame:
    """Word targets by source: ``share`` of all words split by weight, each within its cap.

    Sources in code-point order, null last, take the weights in turn.  A source's cap is
    ``max_copies`` times its size; what is above a cap goes to the others by weight until no
    source is above.  In order of cap per weight, the capped sources come first, so running
    sums find the common level.  The windows see one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    level, everything = Window.orderBy("_full"), Window.partitionBy()
    t = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
         .withColumn("_weight", weight)
         .withColumn("_cap", F.col("source_size") * float(max_copies))
         .withColumn("_full", F.col("_cap") / F.col("_weight"))
         .withColumn("_total", F.sum("source_size").over(everything) * float(share))
         .withColumn("_level", F.sum("_cap").over(level) + F.col("_full")
                     * (F.sum("_weight").over(everything) - F.sum("_weight").over(level)))
         .withColumn("_capped", F.col("_level") <= F.col("_total")))
    left = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_capped"), F.col("_cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_capped"), F.col("_weight"))).over(everything)
    target = F.when(F.col("_capped"), F.col("_cap")).otherwise(left * F.col("_weight") / open_weight)
    return t.withColumn("target", target).select("source", "source_size", "target")


def tilted_rate(base: Column, tilt: Column, max_copies: int) -> Column:
    """Copies of a document: the odds of its base rate within the cap, times e**tilt."""
    odds = base / (float(max_copies) - base) * F.exp(tilt)
    return max_copies * odds / (1 + odds)


def by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add the columns of a table with one row per source; null is a source too."""
    return (left.join(right.withColumnRenamed("source", "_of"), F.col("_of").eqNullSafe(F.col("source")), "left")
            .drop("_of"))


def solve_tilts(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """The tilt of every source whose target lies between nothing and its cap.

    Documents are summed by source and base rate first, so a step reads one row for each
    pair.  Steps are cut to 4 either way, which keeps Newton's method from overshooting.
    """
    mass = stored(sizes.groupBy("source", "base_rate").agg(F.sum("size").alias("_mass")), "mix-mass")
    between = (F.col("target") > 0) & (F.col("target") < F.col("source_size") * max_copies)
    tilts = stored(targets.where(between).select("source", "target", F.lit(0.0).alias("tilt")), "mix-tilts")
    for _ in range(NEWTON_STEPS):
        r = tilted_rate(F.col("base_rate"), F.col("tilt"), max_copies)
        sums = (by_source(mass, tilts).where(F.col("tilt").isNotNull()).groupBy("source", "target", "tilt")
                .agg(F.sum(F.col("_mass") * r).alias("_taken"),
                     F.sum(F.col("_mass") * r * (1 - r / max_copies)).alias("_slope")))
        step = F.greatest(F.lit(-4.0), F.least(F.lit(4.0), (F.col("target") - F.col("_taken")) / F.col("_slope")))
        tilts = stored(sums.select("source", "target", (F.col("tilt") + step).alias("tilt"),
                                   F.abs(F.col("_taken") / F.col("target") - 1).alias("_off")), "mix-tilts")
        if (tilts.agg(F.max("_off")).first()[0] or 0.0) < TOLERANCE:
            break
    return tilts.select("source", "tilt")


def with_copies(docs: DataFrame, max_copies: int) -> DataFrame:
    """Round rates to copies, given each source's tilt, cut and added documents.

    A document gets the whole part of its rate, and one copy more if its place in a fixed
    random order, less the rest of its rate, falls below its source's cut.
    """
    full = F.when(F.col("target") > 0, F.lit(float(max_copies))).otherwise(0.0)
    rate = F.round(F.coalesce(tilted_rate(F.col("base_rate"), F.col("tilt"), max_copies), full), 9)
    place = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 30)) / float(1 << 30) - (F.col("_rate") - F.floor("_rate"))
    more = [F.coalesce(x, F.lit(False)).cast("long")
            for x in (F.col("_bin") <= F.col("cut"), F.array_contains("added", F.col("doc_id")))]
    return (docs.withColumn("_rate", rate)
            .withColumn("_bin", F.floor((place + 1) * (BINS / 2)))
            .withColumn("copies", F.least(F.lit(max_copies).cast("long"), F.floor("_rate") + more[0] + more[1])))


def fit_mix(docs: DataFrame, base_rate: Column | None = None, weights: tuple[float, ...] = WEIGHTS,
            share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """The mix plan: source, source_size, target, tilt, cut and added documents.

    The cut is where running sums over ``BINS`` bins of the random order reach the target.
    What is then missing is filled with single documents of about the missing size, so short
    tables come near their targets too.  Reruns give the same plan.
    """
    base = F.lit(1.0) if base_rate is None else base_rate
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               base.cast("double").alias("base_rate")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, max_copies), "mix-targets")
    nothing = F.array().cast(f"array<{dict(sizes.dtypes)['doc_id']}>")
    plan = stored(by_source(targets, solve_tilts(sizes, targets, max_copies))
                  .select("*", F.lit(-1).cast("long").alias("cut"), nothing.alias("added")), "mix-plan")

    whole = F.sum(F.col("copies") * F.col("size"))
    bins = (with_copies(by_source(sizes, plan), max_copies).groupBy("source", "target", "_bin")
            .agg(whole.alias("_whole"), F.sum(F.when(F.col("copies") < max_copies, F.col("size"))).alias("_more")))
    running = Window.partitionBy("source").orderBy("_bin")
    cuts = (bins.withColumn("_sum", F.sum("_whole").over(Window.partitionBy("source"))
                            + F.coalesce(F.sum("_more").over(running), F.lit(0)))
            .where(F.col("_sum") <= F.col("target"))
            .groupBy("source").agg(F.max("_bin").alias("_cut")))
    plan = stored(by_source(plan, cuts).withColumn("cut", F.coalesce("_cut", "cut")).drop("_cut"), "mix-plan")

    for _ in range(SWAPS):
        mixed = with_copies(by_source(sizes, plan), max_copies)
        short = mixed.groupBy("source", "target").agg(whole.alias("_taken"))
        missing = short.select("source", (F.col("target") - F.col("_taken")).alias("_missing"))
        off = F.abs(F.col("size") - F.col("_missing"))
        fits = (F.col("copies") < max_copies) & (off < F.col("_missing")) & F.col("doc_id").isNotNull()
        picks = (by_source(mixed, missing).where(fits).groupBy("source")
                 .agg(F.min(F.struct(off.alias("off"), "doc_id")).alias("_pick")))
        plan = stored(by_source(plan, picks)
                      .withColumn("added", F.when(F.col("_pick").isNull(), F.col("added"))
                                  .otherwise(F.array_append("added", F.col("_pick.doc_id")))).drop("_pick"),
                      "mix-plan")
    return plan


def apply_mix(docs: DataFrame, plan: DataFrame, base_rate: Column | None = None, max_copies: int = 2) -> DataFrame:
    """Each document's size in words, its source's target and size, and its copies in the mix.

    Null texts have size 0; documents with null sources form one source of their own.
    Rows with equal ids are added together.  Other columns are dropped.
    """
    base = F.lit(1.0) if base_rate is None else base_rate
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        base.cast("double").alias("base_rate"))
    return (with_copies(by_source(sizes, plan), max_copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as the plan takes it, with its own columns."""
    plan = fit_mix(docs)
    inner = docs.select(F.struct(*docs.columns).alias("_doc"), "doc_id", "source",
                        word_count(F.col("text")).alias("size"), F.lit(1.0).alias("base_rate"))
    return (with_copies(by_source(inner, plan), 2).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("_doc.*"))


def mix_report(docs: DataFrame) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken from it."""
    mixed = apply_mix(docs, fit_mix(docs))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
