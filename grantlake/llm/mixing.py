"""Mix sources to target weights by Sainte-Laguë apportionment.

The mix is as large as the corpus. Each source has a target in words; the mix
is cut into blocks of equal length, and blocks go to the sources with the
highest quotients ``target / (2 * blocks + 1)``. Each source's blocks are
apportioned in the same way to its shards, so every shard knows its integer
quota and works alone. A shard lays its documents end to end in a seeded order
and takes its quota as a run of blocks from a seeded start, going round as
often as needed: a quota above the shard's length repeats whole documents.

Only built-in DataFrame functions are used. Tables with one row per source or
per shard pass through ordered windows; documents only meet others of their
own shard, whose length is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources in code-point order (null last) weigh ``weights``, repeating. They
    share the sum of all sizes by weight. No target exceeds ``max_repeats``
    times its source's size; what a source cannot take is shared again by
    weight among the others, until none exceeds its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.select(
        "source", "source_size",
        table[(F.row_number().over(by_name) - 1) % len(weights)].alias("weight"),
        (F.lit(max_repeats) * F.col("source_size")).cast("double").alias("most"))
    # In order of most / weight, the sources before some point are full and all others share one level.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = ranked.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return (levels.withColumn("shared", F.max(fits).over(everything))
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("shared") * F.col("weight"), F.col("most"))).alias("target")))


def apportion(parties: DataFrame, group: list[str], key: str, votes: str, seats: str, out: str) -> DataFrame:
    """Give each group's ``seats`` to its parties by the highest quotients ``votes / (2 * s + 1)``.

    Equal quotients go to the smaller ``key``. Seats that any outcome gives a
    party are computed at once; only the last few, about as many as there are
    parties, are ranked.
    """
    whole = Window.partitionBy(*group)
    share = F.when(F.col("_all") > 0, F.col(votes) / F.col("_all")).otherwise(0.0)
    sure = F.greatest(F.lit(0), F.floor(F.col("_share") * (F.col(seats) - F.col("_n") / 2) + 0.5)).cast("long")
    known = (parties.withColumn("_all", F.sum(votes).over(whole)).withColumn("_n", F.count(F.lit(1)).over(whole))
             .withColumn("_share", share).withColumn("_sure", sure)
             .withColumn("_left", F.col(seats) - F.sum("_sure").over(whole)))
    more = F.sequence(F.lit(0), F.ceil(F.col("_share") * F.col("_n")).cast("int") + 2)
    quotient = F.col(votes) / (2 * (F.col("_sure") + F.col("_next")) + 1)
    ranked = (known.withColumn("_next", F.explode(more)).withColumn("_quotient", quotient)
              .withColumn("_rank", F.row_number().over(whole.orderBy(F.desc("_quotient"), key, "_next"))))
    won = F.sum(((F.col("_rank") <= F.col("_left")) & (F.col("_quotient") > 0)).cast("long"))
    return ranked.groupBy(*parties.columns, "_sure").agg(won.alias("_won")).select(
        *parties.columns, (F.col("_sure") + F.col("_won")).alias(out))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
             block_words: int = 16, shard_bytes: int = 8_000_000, seed: int = 20) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) with what the mix takes of each row.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted from the
    source), ``taken`` (words the mix takes, repeats counted), ``copies``
    (whole copies taken) and ``cuts``: up to two runs ``(from, to)`` of words
    taken besides. Other columns stay; names that begin with an underscore are
    reserved. A null text has no words; null is a source of its own. Equal
    input gives an equal mix, whatever the partitioning; rows equal in
    ``doc_id`` and ``text`` may exchange their places. An empty table gives an
    empty mix.
    """
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()["bytes"]
    shards = max(1, -(-total // shard_bytes))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    placed = docs.withColumns({
        "size": word_count(F.col("text")), "_order": order,
        "_source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))})
    placed = placed.withColumn("_shard", F.pmod(F.xxhash64("_order"), F.lit(shards)))

    cells = placed.groupBy("source", "_source", "_shard").agg(F.sum("size").alias("_length"))
    sizes = cells.groupBy("source").agg(F.sum("_length").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumn(
        "_blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    targets = targets.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")))
    quotas = apportion(targets, [], "_source", "target", "_blocks", "_seats").drop("source", "_blocks")
    quotas = apportion(cells.drop("source").join(quotas, "_source"), ["_source"], "_shard", "_length", "_seats", "_quota")
    take = F.least(F.col("_quota") * block_words, F.col("_length") * max_repeats)
    blocks = F.greatest(F.ceil(F.col("_length") / block_words), F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), blocks) * block_words
    quotas = quotas.select("_source", "_shard", "source_size", "target", "_length", take.alias("_take"),
                           start.alias("_start"))

    line = Window.partitionBy("_source", "_shard").orderBy("_order", "doc_id")
    laid = placed.withColumn(
        "_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))).join(quotas, ["_source", "_shard"])
    laid = laid.withColumns({
        "copies": F.when(F.col("_length") > 0, F.floor(F.col("_take") / F.col("_length"))).otherwise(0).cast("int"),
        "_begin": F.col("_end") - F.col("size")})
    laid = laid.withColumn("_stop", F.col("_start") + F.col("_take") - F.col("copies") * F.col("_length"))

    def run(first: Column, last: Column) -> Column:
        return F.struct((F.greatest(first, F.col("_begin")) - F.col("_begin")).alias("from"),
                        (F.least(last, F.col("_end")) - F.col("_begin")).alias("to"))

    cuts = F.filter(F.array(run(F.col("_start"), F.col("_stop")), run(F.lit(0), F.col("_stop") - F.col("_length"))),
                    lambda x: x["to"] > x["from"])
    laid = laid.withColumn("cuts", cuts)
    taken = F.col("copies") * F.col("size") + F.aggregate("cuts", F.lit(0).cast("long"),
                                                          lambda n, x: n + x["to"] - x["from"])
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken", "copies", "cuts")]
    return laid.select(*own, "size", "source_size", "target", taken.alias("taken"), "copies", "cuts")


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document taken several times gives several rows. A run of words cut from
    a document keeps the white space between them; ``n_chars``, where there is
    one, is the new text's length. ``settings`` are those of :func:`plan_mix`.
    """
    plan = plan_mix(docs, **settings).filter(F.col("taken") > 0)
    whole = F.array_repeat(F.struct(F.lit(0).cast("long").alias("from"), F.col("size").alias("to")), F.col("copies"))
    rows = plan.withColumn("_run", F.explode(F.concat(whole, "cuts")))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(words, F.col("_run.from") + 1, F.col("_run.to") - F.col("_run.from")), "")
    text = F.when(F.col("_run.to") - F.col("_run.from") == F.col("size"), F.col("text")).otherwise(part)
    rows = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document in ``folder``."""
    plan = plan_mix(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
