"""Finding nearly equal texts without comparing each with every other: the standard value that a
mistyped one stands for, and e-mail addresses that differ in one character.

Two texts that are a few edits apart agree once the right few characters are deleted from both.
Joining texts by what is left after deletions therefore finds all close pairs.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermend.execution import materialize
from ordermend.functions import columns as C
from ordermend.functions import rules
from ordermend.operators.components import connected_components
from ordermend.operators.diagnostics import unknown_skus, unmapped_values
from ordermend.operators.few_matches import with_marks
from ordermend.sources.master import ProductMaster, as_master

# Standard values up to this length are found by deletions; longer ones have too many.
INDEXED_CHARS = 24
# Standard values that are compared with a far value at once.
BLOCK_VALUES = 1000


def _less_one(text: Column) -> Column:
    """``text`` with each of its characters deleted in turn."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _less_two(text: Column) -> Column:
    """``text`` without up to two of its characters."""
    once = _less_one(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _less_one))))


def nearest_values(values: DataFrame, standards: DataFrame, blocks: int = 1) -> DataFrame:
    """``values`` (``column_name``, ``raw_value``) with the nearest of ``standards`` (``column_name``, ``standard``).

    Upper and lower case and surrounding spaces do not count. ``distance`` is the number of characters
    to insert, delete or replace, ``candidates`` how many standard values are that near, and
    ``suggestion`` the first of them. Values within two edits are found by deletions. The others are
    compared with all standard values of their column, in ``blocks`` pieces for different tasks.
    """
    key = lambda c: F.lower(F.trim(F.col(c)))
    values = values.select("column_name", "raw_value", key("raw_value").alias("_value"))
    known = standards.select("column_name", "standard", key("standard").alias("_key")).distinct()
    best = lambda found: found.groupBy("column_name", "raw_value", "distance").agg(
        F.min("suggestion").alias("suggestion"), F.sum("candidates").alias("candidates")
    ).groupBy("column_name", "raw_value").agg(F.min(F.struct("distance", "suggestion", "candidates")).alias("_best")).select("column_name", "raw_value", "_best.*")

    short = values.where(F.length("_value") <= INDEXED_CHARS - 2).withColumn("_left", F.explode(_less_two(F.col("_value"))))
    index = known.where(F.length("_key") <= INDEXED_CHARS).withColumn("_left", F.explode(_less_two(F.col("_key"))))
    pairs = short.join(index, ["column_name", "_left"]).select("column_name", "raw_value", "_value", "standard", "_key").distinct()
    near = materialize(best(pairs.select("column_name", "raw_value", F.levenshtein("_value", "_key").alias("distance"), F.col("standard").alias("suggestion"),
                                         F.lit(1).cast("bigint").alias("candidates")).where("distance <= 2")))

    grouped = known.groupBy("column_name", F.pmod(F.xxhash64("standard"), F.lit(blocks)).alias("_block")).agg(
        F.collect_list(F.struct("_key", "standard")).alias("_standards"))
    far = values.join(near, ["column_name", "raw_value"], "left_anti").withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    measured = far.join(grouped, ["column_name", "_block"]).withColumn("_all", F.transform(
        "_standards", lambda s: F.struct(F.levenshtein("_value", s["_key"]).alias("distance"), s["standard"].alias("suggestion"))))
    first = F.array_min("_all")
    compared = measured.select("column_name", "raw_value", first["distance"].alias("distance"), first["suggestion"].alias("suggestion"),
                               F.size(F.filter("_all", lambda s: s["distance"] == first["distance"])).cast("bigint").alias("candidates"))
    return near.unionByName(best(compared))


def suggest_mappings(raw: DataFrame, master: ProductMaster | DataFrame) -> DataFrame:
    """The nearest standard value for every status, country and product code that has none."""
    master = as_master(master)
    unknown = materialize(unmapped_values(raw, rules.STATUSES).unionByName(
        unknown_skus(raw, master).select(F.lit("sku").alias("column_name"), F.col("sku").alias("raw_value"), "rows")
    ).where(~C.is_blank("raw_value")))
    fixed = [("status", s) for s in rules.STATUSES] + [("country", c) for c in rules.COUNTRIES]
    standards = raw.sparkSession.createDataFrame(fixed, "column_name string, standard string").union(
        master.df.select(F.lit("sku"), "sku"))
    nearest = nearest_values(unknown, standards, 1 + master.rows // BLOCK_VALUES)
    return unknown.join(nearest, ["column_name", "raw_value"]).select("column_name", "raw_value", "rows", "suggestion", "distance", "candidates")


def composed(text: Column) -> Column:
    """Text in canonical composition (NFC), for which Spark has no function."""
    @F.arrow_udf("string")
    def nfc(texts: pa.Array) -> pa.Array:
        return pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())

    return nfc(text)


def _gaps(text: Column) -> Column:
    """For each place in ``text``: what lies before and after it, and before and after the character that
    stands there. Texts share one of these, in hashes, just when one edit at most lies between them."""
    def around(i: Column, skipped: int) -> Column:
        before, after = F.substring(text, F.lit(1), i - 1), F.substring(text, i + skipped, F.length(text))
        return F.struct(i.alias("at"), F.xxhash64(before, F.length(after), after).alias("a"), F.xxhash64(after, F.length(before), before).alias("b"))

    cuts = F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: around(i, 0))
    return F.concat(cuts, F.transform(F.slice(F.sequence(F.lit(1), F.length(text) + 1), F.lit(1), F.length(text)), lambda i: around(i, 1)))


def _with_neighbours(spelled: DataFrame) -> DataFrame:
    """Those of ``spelled`` (``customer_email``, ``name``) that equal another one of their name after one
    character at most is deleted from each. All within one edit are among them, and few others.

    Two numbers for each deletion move, and no text."""
    email = F.col("customer_email")
    left = spelled.withColumn("_left", F.explode(F.transform(F.array_append(_less_one(email), email), lambda t: F.xxhash64("name", t))))
    own = F.xxhash64(email)
    shared = materialize(left.groupBy("_left").agg(F.min(own).alias("_lo"), F.max(own).alias("_hi")).where("_lo <> _hi").select("_left"))
    near = with_marks(left, F.col("_left"), shared, F.col("_left")).where("_marked")
    return near.join(shared, "_left", "left_semi").select("customer_email", "name").distinct()


def linked_customers(valid: DataFrame) -> DataFrame:
    """Each e-mail with the person behind it: all e-mails that one-character differences link, where both
    also occur with the same name. ``person_email`` is the one with the most orders."""
    emails = materialize(valid.groupBy("customer_email").agg(F.count_distinct("order_id").alias("_orders")))
    names = valid.where(F.col("customer_name") != "").select("customer_email", "customer_name").distinct()
    spelled = materialize(names.select("customer_email", F.lower(composed(F.col("customer_name"))).alias("name")).distinct())
    gaps = _with_neighbours(spelled).select("customer_email", "name", F.explode(_gaps(F.col("customer_email"))).alias("gap"))
    # Those who share a gap differ in the character there, so a group has as many members as letters at most.
    groups = gaps.groupBy("name", "gap").agg(F.collect_set("customer_email").alias("_same")).where(F.size("_same") > 1)
    links = materialize(groups.select(F.array_min("_same").alias("a"), F.explode("_same").alias("b")).where("a <> b").distinct())
    people = connected_components(links).select(F.col("node").alias("customer_email"), "component")
    person = materialize(emails.join(people, "customer_email", "left").withColumn("_person", F.coalesce("component", "customer_email")))
    chosen = person.groupBy("_person").agg(F.min(F.struct((-F.col("_orders")).alias("n"), "customer_email"))["customer_email"].alias("person_email"), F.count("*").alias("emails"))
    return person.join(chosen, "_person").select("customer_email", "person_email", "emails")
