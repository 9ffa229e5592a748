"""Social-graph operators over ``owner:friend,friend,...`` adjacency lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import salted_join
from tessera.operators.ranking import top_n_per_group

# Friends listed by more owners than this are split into several join groups.
HOT_FRIEND_DEGREE = 2_000


def parse_adjacency(df: DataFrame, line: str = "line") -> DataFrame:
    """Distinct (owner, friend) edges: owner is the trimmed text before the first ``:``,
    friends the trimmed, non-empty comma-separated entries after it.  Lines without ``:`` or
    with an empty owner are ignored; several lines of one owner merge."""
    ln = F.col(line)
    colon = F.locate(":", ln)
    owner = F.trim(F.substring(ln, F.lit(1), colon - 1))
    rest = F.substring(ln, colon + 1, F.lit(1 << 30))
    edges = (df.where(colon > 0)
               .select(owner.alias("owner"), F.explode(F.split(rest, ",", -1)).alias("_f"))
               .select("owner", F.trim("_f").alias("friend"))
               .where((F.col("owner") != "") & (F.col("friend") != "")))
    return edges.distinct()


def common_friends(edges: DataFrame, hot_degree: int = HOT_FRIEND_DEGREE) -> DataFrame:
    """One row (a, b, friend) for every friend listed by both owners a < b.

    The pairs of one friend are formed in a self-join on the friend.  A friend listed by many
    owners (a celebrity) would put all its pairs in one task, so such friends are split: the
    left side of the join is salted into ``ceil(degree / hot_degree)`` groups by owner and the
    right side is copied to every group, which spreads the pairs evenly over tasks."""
    degree = edges.groupBy("friend").agg(F.count(F.lit(1)).alias("_deg"))
    salted = edges.join(degree, "friend").withColumn(
        "_groups", F.greatest(F.lit(1), F.ceil(F.col("_deg") / F.lit(hot_degree))).cast("int"))
    left = salted.select(F.col("owner").alias("a"), "friend",
                         F.pmod(F.xxhash64("owner"), F.col("_groups")).cast("int").alias("_salt"))
    right = salted.select(F.col("owner").alias("b"), "friend",
                          F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)).alias("_salt"))
    pairs = left.join(right, ["friend", "_salt"]).where(F.col("a") < F.col("b"))
    return pairs.select("a", "b", "friend")


def common_friend_lists(triples: DataFrame) -> DataFrame:
    """Per pair with at least one common friend: the sorted distinct friends and their number."""
    grouped = triples.groupBy("a", "b").agg(F.array_sort(F.collect_set("friend")).alias("friends"))
    return grouped.withColumn("n", F.size("friends").cast("bigint"))


def friend_suggestions(edges: DataFrame, top: int = 10, hot_degree: int = HOT_FRIEND_DEGREE) -> DataFrame:
    """(owner, rank, suggestion, common): names that an owner doesn't list, by how many of the owner's friends do.

    ``edges`` are distinct (owner, friend) rows.  A path owner - friend - suggestion is a join of the edges with
    themselves; the owners who list a popular friend are dealt to several tasks.  Ties go by name."""
    mine = edges.select("owner", F.col("friend").alias("via"))
    theirs = edges.select(F.col("owner").alias("via"), F.col("friend").alias("suggestion"))
    paths = salted_join(mine, theirs, ["via"], hot_degree).where(F.col("suggestion") != F.col("owner"))
    counted = paths.groupBy("owner", "suggestion").agg(F.count(F.lit(1)).alias("common"))
    new = counted.join(edges.withColumnRenamed("friend", "suggestion"), ["owner", "suggestion"], "left_anti")
    return top_n_per_group(new, ["owner"], [F.col("common").desc(), F.col("suggestion").asc()], top) \
        .select("owner", "rank", "suggestion", "common")


def related_items(interests: DataFrame, top: int = 5, hot_degree: int = HOT_FRIEND_DEGREE) -> DataFrame:
    """(item, rank, related, users): for each item the others that share the most users with it.

    ``interests`` are distinct (item, user) rows.  The pairs of a very active user are formed in several tasks
    (see :func:`common_friends`) and counted there before they are shuffled.  Ties go by name."""
    pairs = common_friends(interests.select(F.col("item").alias("owner"), F.col("user").alias("friend")), hot_degree)
    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("users"))
    both = shared.select(F.inline(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("related"), "users"),
                                          F.struct(F.col("b").alias("item"), F.col("a").alias("related"), "users"))))
    return top_n_per_group(both, ["item"], [F.col("users").desc(), F.col("related").asc()], top) \
        .select("item", "rank", "related", "users")
