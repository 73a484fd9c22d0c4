"""What searches returned at the moment they were asked, although the catalog has changed since.

Landings split time into stretches in which the catalog stays the same. A row
of the catalog is there for a run of stretches, so it adds one to the hits of
its searches where the run begins and takes one away where it ends; a search
reads the running total of its own stretch. No catalog is rebuilt.

Runs of stretches and of years are put together from blocks: runs whose length
is a power of two and whose start is a multiple of it. Any run consists of a few
blocks, and any number lies in one block of each length, so questions about
runs become joins on equal blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.credits import EXACT
from marquee.operators.search import MIN_YEAR, genre_matches, name_matches, validate_requests
from marquee.plans.history import catalog_versions, running_sums
from marquee.plans.listing import with_landing


def blocks_with(number: Column, levels: int) -> Column:
    """The blocks that hold a number from 0 to ``2 ** levels - 1``, one of each length."""
    return F.array(*[F.lit(1 << (levels - k)) + F.shiftright(number, k) for k in range(levels + 1)])


def blocks_of_run(start: Column, end: Column, levels: int) -> Column:
    """The fewest blocks that make up the numbers from ``start`` to ``end - 1``."""
    blocks = []
    for k in range(levels + 1):
        first, last = F.shiftright(start + ((1 << k) - 1), k), F.shiftright(end, k)
        offset = F.lit(1 << (levels - k))
        blocks.append(F.when((first < last) & (first % 2 == 1), offset + first))
        blocks.append(F.when((first < last) & (last % 2 == 1), offset + last - 1))
    return F.filter(F.array(*blocks), lambda block: block.isNotNull())


def _kept(table: DataFrame) -> DataFrame:
    """Computed once, if the session has a checkpoint folder."""
    return table.checkpoint() if table.sparkSession.sparkContext.getCheckpointDir() else table


def _numbered_stretches(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """``at``, ``landed`` and ``stretch``: landings start the stretch of their number, requests fall into one.

    A request at the very instant of a landing belongs to the stretch before it.
    """
    landings = versions.select(F.col("valid_from").alias("at")).where("at is not null").distinct()
    moments = landings.withColumn("landed", F.lit(1)).unionByName(requests.select(F.col("asked_at").alias("at")).distinct().withColumn("landed", F.lit(0)))
    return running_sums(moments, ("at", "landed"), {"stretch": F.col("landed")})


def _changes(runs: DataFrame, *columns: Column | str) -> DataFrame:
    """Two rows per run: ``n`` is 1 in the stretch where it begins and -1 in the one after its last."""
    begin = F.struct(F.col("begin").alias("stretch"), F.lit(1).alias("n"))
    end = F.struct(F.col("end").alias("stretch"), F.lit(-1).alias("n"))
    return runs.select(*columns, F.inline(F.array(begin, end))).where("stretch is not null")


def _totals(asked: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``hits`` for each asked key and stretch: the sum of ``n`` up to that stretch.

    Changes are summed per stretch first, so a key has at most two rows per landing.
    """
    summed = changes.groupBy(*keys, "stretch").agg(F.sum("n").alias("n")).withColumn("asked", F.lit(False))
    points = asked.select(*keys, "stretch").distinct().withColumns({"n": F.lit(0).cast("long"), "asked": F.lit(True)})
    upto = Window.partitionBy(*keys).orderBy("stretch").rangeBetween(Window.unboundedPreceding, 0)
    return summed.unionByName(points).withColumn("hits", F.sum("n").over(upto)).where("asked").select(*keys, "stretch", "hits")


def _term_hits(asked: DataFrame, runs: DataFrame) -> DataFrame:
    """``route``, ``term``, ``stretch`` and ``hits`` of genre and director searches."""
    found = []
    for route, key, matches in (("genre", "g", genre_matches), ("director", "items", name_matches)):
        searches = asked.where(F.col("route") == route).select(F.col("term").alias("t"), "stretch")
        changes = _changes(runs.where(F.col(key).isNotNull()), key).groupBy(key, "stretch").agg(F.sum("n").alias("n"))
        pairs = matches(searches.select("t").distinct(), changes.select(key).distinct())
        found.append(_totals(searches, pairs.join(changes, key), ["t"]).select(F.lit(route).alias("route"), F.col("t").alias("term"), "stretch", "hits"))
    return found[0].unionByName(found[1])


def _year_hits(asked: DataFrame, runs: DataFrame, last_year: int) -> DataFrame:
    """``start``, ``end``, ``stretch`` and ``hits`` of searches for rows whose years lie from start to end."""
    levels = (last_year - MIN_YEAR + 1).bit_length()
    spans = asked.where(F.col("route") == "years").select("start", "end", "stretch").distinct()
    from_end = lambda year: F.lit(last_year) - year
    wanted = spans.withColumn("a", F.explode(blocks_of_run(F.lit(0), from_end(F.col("start")) + 1, levels))) \
        .withColumn("b", F.explode(blocks_of_run(F.lit(0), F.col("end") - MIN_YEAR + 1, levels)))
    dated = _changes(runs.where((F.col("year_from") >= MIN_YEAR) & (F.col("year_to") <= last_year)),
                     from_end(F.least("year_from", F.lit(last_year))).alias("x"), (F.greatest("year_to", F.lit(MIN_YEAR)) - MIN_YEAR).alias("y"))
    cells = dated.groupBy("x", "y", "stretch").agg(F.sum("n").alias("n"))
    changes = cells.withColumn("a", F.explode(blocks_with(F.col("x"), levels))).withColumn("b", F.explode(blocks_with(F.col("y"), levels)))
    return wanted.join(_totals(wanted, changes, ["a", "b"]), ["a", "b", "stretch"]).groupBy("start", "end", "stretch").agg(F.sum("hits").alias("hits"))


def _best_directors(asked: DataFrame, runs: DataFrame, last_stretch: int) -> DataFrame:
    """``stretch``, ``best_director`` and ``avg_rating`` of every stretch in which somebody asked for them."""
    levels = (last_stretch + 1).bit_length()
    credits = runs.where("rating is not null").select(F.explode_outer("directors").alias("name"), F.round("rating", 6).cast(EXACT).alias("rating"), "begin", "end")
    changes = _changes(credits.where("name is not null"), "name", "rating").groupBy("name", "stretch").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("n") > 0, F.col("rating")).otherwise(-F.col("rating"))).alias("rating"))
    in_time = Window.partitionBy("name").orderBy("stretch")
    upto = in_time.rowsBetween(Window.unboundedPreceding, 0)
    means = changes.select("name", "stretch", F.lead("stretch").over(in_time).alias("next"), F.sum("n").over(upto).alias("titles"), F.sum("rating").over(upto).alias("total"))
    until = F.least(F.coalesce("next", F.lit(last_stretch + 1)), F.lit(last_stretch + 1))
    held = means.where(F.col("titles") > 0).select(
        "name", (F.col("total").cast("double") / F.col("titles")).alias("mean"), F.explode(blocks_of_run(F.col("stretch"), until, levels)).alias("block"))
    best = F.min_by(F.struct("name", "mean"), F.struct(-F.col("mean"), "name")).alias("best")
    per_block = held.groupBy("block").agg(best).select("block", "best.*")
    stretches = asked.where(F.col("route") == "best_director").select("stretch").distinct()
    answers = stretches.withColumn("block", F.explode(blocks_with(F.col("stretch"), levels))).join(per_block, "block").groupBy("stretch").agg(best)
    return answers.select("stretch", F.col("best.name").alias("best_director"), F.col("best.mean").alias("avg_rating"))


def answers_when_asked(requests: DataFrame, rows: DataFrame, drops: DataFrame, stored: DataFrame) -> DataFrame:
    """The answer to every logged request from the catalog as it stood when it was asked.

    ``status`` is 400 for a rejected request, else 200. ``hits`` counts the
    catalog's matching rows for searches by years, genre and director;
    ``best_director`` and ``avg_rating`` answer the search for the best one, with
    ratings rounded to six decimals. Files that land at the very instant of a
    request don't count yet.
    """
    versions = _kept(catalog_versions(stored, with_landing(rows, drops)).select(
        "valid_from", "valid_to", "year_from", "year_to", F.lower("genre").alias("g"), "directors", "rating"))
    stretches = _kept(_numbered_stretches(versions, requests))
    landed = stretches.where("landed = 1")
    names = F.array_distinct(F.transform(F.filter("directors", lambda x: x.isNotNull()), lambda x: F.lower(x)))
    runs = _kept(
        versions.join(landed.select(F.col("at").alias("valid_from"), F.col("stretch").alias("begin")), "valid_from", "left")
        .join(landed.select(F.col("at").alias("valid_to"), F.col("stretch").alias("end")), "valid_to", "left")
        .withColumns({"begin": F.coalesce("begin", F.lit(0)), "items": F.when(F.size(names) > 0, names)}))

    checked = validate_requests(requests, keep=("asked_at",)).withColumn("term", F.lower(F.coalesce("genre", "director")))
    checked = _kept(checked.join(stretches.where("landed = 0").select(F.col("at").alias("asked_at"), "stretch"), "asked_at"))
    asked = checked.where("valid")
    last = asked.agg(F.coalesce(F.max("end"), F.lit(MIN_YEAR)), F.coalesce(F.max("stretch"), F.lit(0))).first()
    by_term = _term_hits(asked, runs)
    by_years = _year_hits(asked, runs, last[0]).withColumnRenamed("hits", "dated_hits")
    answered = checked.join(by_term, ["route", "term", "stretch"], "left").join(by_years, ["start", "end", "stretch"], "left") \
        .join(_best_directors(asked, runs, last[1]), "stretch", "left")
    for_best = F.col("valid") & (F.col("route") == "best_director")
    return answered.select(
        "request_id", F.when(F.col("valid"), 200).otherwise(400).alias("status"),
        F.when(F.col("valid") & ~for_best, F.coalesce("hits", "dated_hits", F.lit(0))).cast("long").alias("hits"),
        F.when(for_best, F.col("best_director")).alias("best_director"), F.when(for_best, F.col("avg_rating")).alias("avg_rating"))
