"""Common-friend jobs over the social graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.sources.files import read_lines, write_tsv
from tessera.sources.tables import read_table


def common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (a, b, friend) with a < b where both owners list the friend."""
    edges = graph.parse_adjacency(read_table(spark, data_dir, "friend_lists", "line"))
    return graph.common_friends(edges)


EDGES_SQL = r"""
SELECT DISTINCT trim(substr(line, 1, strpos(line, ':') - 1)) AS owner, trim(f) AS friend
FROM (SELECT line, unnest(string_split(substr(line, strpos(line, ':') + 1), ',')) AS f FROM friend_lists WHERE strpos(line, ':') > 0)
WHERE trim(substr(line, 1, strpos(line, ':') - 1)) <> '' AND trim(f) <> ''
"""

COMMON_FRIENDS_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT x.owner AS a, y.owner AS b, x.friend FROM e x JOIN e y ON x.friend = y.friend AND x.owner < y.owner
"""


def run_common_friends(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write ``a-b<TAB>friend`` lines for every common friend of every pair."""
    edges = graph.parse_adjacency(read_lines(spark, input_dir).withColumnRenamed("value", "line"))
    triples = graph.common_friends(edges)
    write_tsv(triples.select(F.concat_ws("-", "a", "b").alias("pair"), "friend"), output_dir)


def common_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair with a common friend: the sorted list of common friends and its size."""
    return graph.common_friend_lists(common_friends(spark, data_dir))


COMMON_FRIEND_LISTS_SQL = f"""
SELECT a, b, list_sort(list(DISTINCT friend)) AS friends, count(DISTINCT friend) AS n FROM ({COMMON_FRIENDS_SQL}) GROUP BY a, b
"""
