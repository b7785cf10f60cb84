"""Mix sources to target weights with Sainte-Laguë apportionment.

Sources in code-point order (null last) get the weights in turn. Their targets share the
words of the whole input by weight, but no target passes ``max_repeats`` times what its
source holds; the excess goes to the others by weight.

Targets become whole blocks of words: each block goes to the source, and within a source
to the shard, with the highest quotient target / (2 * seats + 1). A shard is a seeded
share of a source's documents of bounded size, laid end to end in seeded order. It yields
every document as often as its quota covers the whole shard, plus one run of blocks that
starts at a seeded place, so at most two documents of a shard are cut.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.columns import SPACE_CHARS, saved, text_of, words_of


@dataclass(frozen=True)
class Mix:
    """``weights`` repeat over the sources; ``block_words`` is the unit of the quotas and
    ``shard_words`` the size up to which documents of one source are ordered together."""

    weights: tuple[float, ...] = (5, 2, 1)
    max_repeats: int = 3
    block_words: int = 16
    shard_words: int = 2_000_000
    seed: int = 42


def source_targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    With the sources in ascending order of cap / weight, the capped ones come first. The
    level is what a unit of weight gets at the first source that stays below its cap.
    """
    everything = W.partitionBy()
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in mix.weights]), rank % len(mix.weights))
    out = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(mix.max_repeats))
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    out = out.withColumn("rank", F.row_number().over(by_cap)).withColumn("level", left / weights_left)
    open_at = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.struct("rank", "level"))
    level = F.min(open_at).over(everything)["level"]
    target = F.least(F.col("cap"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return out.withColumn("target", target).drop("weight", "cap", "rank", "level")


def apportion(claims: DataFrame, weight: str, seats: str, by: list[str], key: str, name: str) -> DataFrame:
    """Splits ``seats`` (one value per group ``by``) among the group's rows by Sainte-Laguë; adds column ``name``.

    With n rows in a group, rounding with a divisor for n/2 fewer or n/2 more seats bounds
    each row's seats from both sides, so only about n open seats are ranked by quotient.
    """
    group = W.partitionBy(*by)
    total, n = F.sum(weight).over(group), F.count(F.lit(1)).over(group)

    def rounded(shift: Column) -> Column:
        seats_for = F.greatest(F.col(seats) + shift, F.lit(0.0))
        return F.when(total > 0, F.floor(F.col(weight) * seats_for / total + 0.5)).otherwise(0).cast("long")

    bounds = claims.withColumns({"__low": rounded(-n / 2), "__high": rounded(n / 2)})
    bounds = bounds.withColumn("__open", F.col(seats) - F.sum("__low").over(group))
    tries = bounds.withColumn("__seat", F.explode(F.sequence(F.col("__low"), F.greatest("__low", "__high"))))
    # The seat at the lower bound is held already; its row keeps claims without an open seat.
    quotient = F.when(F.col("__seat") > F.col("__low"), F.col(weight) / (2 * F.col("__seat") - 1))
    place = F.row_number().over(group.orderBy(quotient.desc_nulls_last(), F.col(key).asc_nulls_last()))
    won = tries.withColumn("__won", (quotient.isNotNull() & (place <= F.col("__open"))).cast("long"))
    return (won.groupBy(*claims.columns).agg((F.first("__low") + F.sum("__won")).alias(name)))


def mix_sources(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """How many words the mix takes from each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (its source's), ``taken`` (words, repeats counted), ``copies`` (whole copies),
    ``part_from`` and ``part_words`` (a further run of words, of length 0 in most rows).

    Null texts have size 0 and nothing is taken from them; null sources form one source that
    comes last; rows that share a ``doc_id`` are taken from independently. An empty table gives an
    empty table. Other columns are ignored. The result depends only on the rows and the seed.
    """
    sizes = saved(docs.select("doc_id", "source", F.size(words_of(text_of())).cast("long").alias("size")), "mix_sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, mix).withColumn(
        "blocks", F.round(F.sum("source_size").over(W.partitionBy()) / mix.block_words).cast("long"))
    quotas = saved(apportion(targets, "target", "blocks", [], "source", "quota"), "mix_quotas")

    order = F.xxhash64(F.lit(mix.seed), "doc_id")
    shards = F.greatest(F.ceil(F.col("source_size") / mix.shard_words), F.lit(1))
    placed = (sizes.join(quotas.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
              .drop("__source", "blocks").withColumn("order", order)
              .withColumn("shard", F.pmod(F.xxhash64("order"), shards)))
    held = placed.groupBy("source", "quota", "shard").agg(F.sum("size").alias("shard_size"))
    shares = saved(apportion(held, "shard_size", "quota", ["source", "quota"], "shard", "shard_quota"), "mix_shards")

    words = F.least(F.col("shard_quota") * mix.block_words, F.col("shard_size") * mix.max_repeats)
    size, start = F.greatest("shard_size", F.lit(1)), F.col("start")
    run = (F.col("words") % size).alias("run")
    starts = F.floor((size - F.col("run")) / mix.block_words).cast("long") + 1
    plan = (shares.withColumn("words", words).withColumn("run", run)
            .withColumn("copies", F.floor(F.col("words") / size).cast("long"))
            .withColumn("run_from", F.pmod(F.xxhash64(F.lit(mix.seed), "source", "shard"), starts) * mix.block_words)
            .select(F.col("source").alias("__source"), F.col("shard").alias("__shard"), "copies", "run", "run_from"))
    placed = placed.join(plan, F.col("source").eqNullSafe(F.col("__source")) & (F.col("shard") == F.col("__shard")))
    line = W.partitionBy("source", "shard").orderBy("order", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    placed = placed.withColumn("start", F.sum("size").over(line) - F.col("size"))
    first = F.greatest(start, F.col("run_from"))
    last = F.least(start + F.col("size"), F.col("run_from") + F.col("run"))
    part = F.greatest(last - first, F.lit(0))
    whole = part == F.col("size")
    return placed.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + part).alias("taken"),
        F.when(F.col("size") == 0, 0).otherwise(F.col("copies") + whole.cast("long")).alias("copies"),
        F.when(whole | (part == 0), 0).otherwise(first - start).alias("part_from"),
        F.when(whole, 0).otherwise(part).alias("part_words"),
    )


def mixed_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix itself: a row per copy of a document, with the columns of ``docs``.

    Cut documents keep their white space between the words they keep; ``n_chars`` is counted
    anew where ``docs`` has it. Documents with nothing taken from them are left out.
    """
    # Rows that share an id are told apart by size, and equal sizes are interchangeable.
    nth = F.row_number().over(W.partitionBy("id", "size").orderBy("tie")).alias("nth")
    same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"taken.{c}")) for c in ("id", "size", "nth")]
    taken = mix_sources(docs, mix).filter("taken > 0").select(
        F.col("doc_id").alias("id"), "size", "copies", "part_from", "part_words", F.struct("copies", "part_from").alias("tie"))
    rows = docs.select(F.col("doc_id").alias("id"), F.size(words_of(text_of())).cast("long").alias("size"),
                       F.xxhash64("text").alias("tie"), F.struct("*").alias("row"))
    joined = (rows.select("id", "size", "row", nth).alias("rows")
              .join(taken.select("id", "size", "copies", "part_from", "part_words", nth).alias("taken"), same)
              .select("row", "copies", "part_from", "part_words"))
    pieces = F.split(F.btrim("row.text", F.lit(SPACE_CHARS)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    part = F.btrim(F.array_join(F.slice(pieces, F.col("part_from").cast("int") + 1, F.col("part_words").cast("int")), ""), F.lit(SPACE_CHARS))
    texts = F.concat(F.array_repeat(F.col("row.text"), F.col("copies").cast("int")),
                     F.when(F.col("part_words") > 0, F.array(part)).otherwise(F.array().cast("array<string>")))
    out = joined.select("row", F.explode(texts).alias("new_text"))
    new = {"text": F.col("new_text"), "n_chars": F.char_length("new_text").cast("long")}
    return out.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
