"""Suppliers that were probably entered twice under misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits by which two names may differ; the keys below are made for two.
EDITS = 2
#: Names longer than this are compared by pieces, as they have too many spellings with letters left out.
SHORT = 60
_PIECE = 20


def _plain(column: str) -> Column:
    return F.trim(F.regexp_replace(F.lower(column), " +", " "))


def _with_one_letter_less(names: Column) -> Column:
    """All strings that come from deleting one character of one of ``names``."""

    def each(name: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
        return F.transform(places, lambda k: F.concat(F.left(name, k - 1), F.substr(name, k + 1)))

    return F.flatten(F.transform(names, each))


def _common_keys(name: Column) -> Column:
    """Keys of which two names share at least one if they are at most two edits apart.

    Short names: the name without any zero, one or two characters; where edits
    separate two names, leaving the edited characters out makes them equal. Long
    names: the first and last twenty characters and the twenty after the first,
    where one edit before them may have moved them by one place; two edits can't
    touch all three. Names around the limit get both kinds.
    """
    one = F.array_distinct(_with_one_letter_less(F.array(name)))
    short = F.array_distinct(F.concat(F.array(name), one, _with_one_letter_less(one)))
    pieces = [("<", F.left(name, F.lit(_PIECE))), (">", F.right(name, F.lit(_PIECE)))]
    pieces += [("=", F.substr(name, F.lit(_PIECE + k), F.lit(_PIECE))) for k in (1, 2, 3)]
    long = F.array(*[F.concat(F.lit(mark * 3), piece) for mark, piece in pieces])
    none = F.array().cast("array<string>")
    length = F.length(name)
    return F.concat(F.when(length <= SHORT + EDITS, short).otherwise(none), F.when(length > SHORT, long).otherwise(none))


def duplicate_supplier_candidates(sup: DataFrame) -> DataFrame:
    """Suppliers of one category and country whose names differ by at most two edits.

    Case, spaces at the ends and repeated spaces don't count. Returns each
    supplier that has a similar one, with the most similar (fewest edits, then
    smallest id) and their number. Only names that share a key are compared, so
    the work grows with the similar names, not with all pairs; equal names are
    counted once and never paired.
    """
    place = ["_category", "_country"]
    group = [*place, "_name"]
    rows = sup.select("supplier_id", "name", _plain("category").alias("_category"), _plain("country").alias("_country"), _plain("name").alias("_name"))
    rows = rows.where(" and ".join(f"{c} is not null" for c in ["supplier_id", *group])).distinct()
    names = rows.groupBy(*group).agg(F.count_distinct("supplier_id").alias("_n"), F.min("supplier_id").alias("_first"))

    # A name has hundreds of keys, which Spark doesn't expect: it would make them in one task, and send all of them to every executor.
    spark = sup.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = names.select(*group).repartition(tasks, "_name").select(*group, F.explode(_common_keys(F.col("_name"))).alias("_key"))
    keys = keys.withColumn("_key", F.xxhash64("_key")).hint("merge")
    same_key = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in [*place, "_key"]]
    pairs = keys.alias("x").join(keys.alias("y"), same_key).where("x._name < y._name")
    pairs = pairs.select(*[f"x.{c}" for c in group], F.col("y._name").alias("_other")).distinct()
    pairs = pairs.withColumn("_edits", F.levenshtein("_name", "_other", EDITS)).where("_edits >= 0")
    mirrored = pairs.select(*place, F.col("_other").alias("_name"), F.col("_name").alias("_other"), "_edits")
    others = names.select(*place, F.col("_name").alias("_other"), F.col("_n").alias("_others"), F.col("_first").alias("_id"))
    near = pairs.unionByName(mirrored).join(others, [*place, "_other"]).groupBy(*group).agg(
        F.sum("_others").alias("_near"), F.min(F.struct(F.col("_edits").alias("edits"), F.col("_id").alias("id"))).alias("_best")
    )

    known = rows.join(names, group)
    second = known.where("supplier_id != _first").groupBy(*group).agg(F.min("supplier_id").alias("_second"))
    same = F.when(F.col("supplier_id") == F.col("_first"), F.col("_second")).otherwise(F.col("_first"))
    found = known.join(second, group, "left").join(near, group, "left").where("_n > 1 or _near is not null")
    found = found.select(
        "supplier_id",
        "name",
        F.when(F.col("_n") > 1, same).otherwise(F.col("_best.id")).alias("match_id"),
        F.when(F.col("_n") > 1, 0).otherwise(F.col("_best.edits")).cast("int").alias("edits"),
        (F.col("_n") - 1 + F.coalesce("_near", F.lit(0))).cast("long").alias("n_similar"),
    )
    stored = rows.groupBy(F.col("supplier_id").alias("match_id")).agg(F.min("name").alias("match_name"))
    return found.join(stored, "match_id").select("supplier_id", "name", "match_id", "match_name", "edits", "n_similar")
