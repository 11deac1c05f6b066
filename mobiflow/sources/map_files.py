"""Map extracts in XML, as nodes, ways and relations.

An extract has the root ``osm`` and in it ``node``, ``way`` and ``relation`` elements, all of which may have tags.
Spark reads each file in one task, so a large map should come in several files, in any division. They may
be compressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TAGS = "tag array<struct<_k:string,_v:string>>"
_NODE = f"_id long, _version int, _lon double, _lat double, {_TAGS}"
_WAY = f"_id long, _version int, nd array<struct<_ref:long>>, {_TAGS}"
_RELATION = f"_id long, _version int, member array<struct<_type:string,_ref:long,_role:string>>, {_TAGS}"


def _tags() -> Column:
    """Tags as a map. Of several with one key the first counts, and those without a key don't."""
    names = F.transform("tag", lambda t: t["_k"])
    first = F.filter("tag", lambda t, i: F.array_position(names, t["_k"]) == i + 1)
    pairs = F.transform(first, lambda t: F.struct(t["_k"].alias("key"), t["_v"].alias("value")))
    return F.coalesce(F.map_from_entries(pairs), F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))).alias("tags")


def read_map_files(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(nodes, ways, relations) of the map files in ``paths``, which are files, folders or patterns.

    There is a row for each element, also for repeated ones and older versions. Text is kept to the character, blanks
    included. Missing attributes are NULL. A file that isn't well-formed stops the job.
    """
    def elements(name: str, schema: str) -> DataFrame:
        return (spark.read.format("xml").schema(schema).option("rowTag", name).option("mode", "FAILFAST")
                .option("ignoreSurroundingSpaces", False).load(paths))

    key = [F.col("_id").alias("id"), F.col("_version").alias("version")]
    refs = F.coalesce(F.transform("nd", lambda n: n["_ref"]), F.array().cast("array<long>"))
    members = F.coalesce(F.transform("member", lambda m: F.struct(m["_type"].alias("type"), m["_ref"].alias("ref"), m["_role"].alias("role"))),
                         F.array().cast("array<struct<type:string,ref:long,role:string>>"))
    return (elements("node", _NODE).select(*key, F.col("_lon").alias("lon"), F.col("_lat").alias("lat"), _tags()),
            elements("way", _WAY).select(*key, refs.alias("refs"), _tags()),
            elements("relation", _RELATION).select(*key, members.alias("members"), _tags()))


def map_elements(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """All elements in one table, with their ``element_type``; columns that a type doesn't have are NULL."""
    columns = {"id": "long", "version": "int", "lon": "double", "lat": "double", "refs": "array<long>",
               "members": "array<struct<type:string,ref:long,role:string>>", "tags": "map<string,string>"}
    found = [rows.select(F.lit(kind).alias("element_type"),
                         *[(F.col(c) if c in rows.columns else F.lit(None).cast(t)).alias(c) for c, t in columns.items()])
             for kind, rows in (("node", nodes), ("way", ways), ("relation", relations))]
    return found[0].unionByName(found[1]).unionByName(found[2])
