"""Customers who are stored under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsales.functions.components import connected
from starsales.functions.joins import computed_once

#: Names of at least this many letters may differ in one of them; in shorter ones a letter tells people apart.
LEAST_LETTERS = 8


def name_key(name: Column) -> Column:
    """A name's words in lower case and alphabetical order, without punctuation; null if it has none."""
    words = F.split(F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{N}]+", " ")), " ")
    return F.nullif(F.array_join(F.array_sort(words), " "), F.lit(""))


def _with_a_letter_less(name: Column) -> Column:
    """The name itself and, if it is long enough, the name without each of its letters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda at: F.concat(
        F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name))))
    return F.when(F.length(name) >= LEAST_LETTERS, F.array_distinct(F.array_append(shorter, name))).otherwise(F.array(name))


def _alike(first: DataFrame) -> DataFrame:
    """Pairs of ``first_id`` whose long names differ in one letter at one place."""
    # Forms meet by a hash of place and form; the names themselves are compared afterwards.  Both sides are the same
    # rows in the same order, so they are dealt out once.
    forms = (first.where(F.length("name") >= LEAST_LETTERS)
             .withColumn("form", F.explode(_with_a_letter_less(F.col("name"))))
             .select(F.xxhash64("place", "form").alias("form"), "place", "name", "first_id"))
    return (forms.alias("one").join(forms.alias("other"), F.expr("one.form = other.form"))
            .where("one.place = other.place and one.name < other.name and one.first_id != other.first_id")
            .where("levenshtein(one.name, other.name) <= 1")
            .select("one.first_id", F.col("other.first_id").alias("other_id")))


def customer_identity_matches(addresses: DataFrame) -> DataFrame:
    """Customers who are one person: ``customer_id``, ``identity_id`` and the identity's ``id_count``.

    ``addresses`` has ``customer_id``, ``customer_name`` and ``postal_code``, with a row for every name and
    address that a customer ever had.  Two ids belong together if their names agree at one postal code, but
    for case, punctuation, the order of words and one letter (added, missing or changed) in longer names.
    That carries on: who matches either of two ids belongs to both.  ``identity_id`` is the smallest id.
    Customers with one id only, and rows that lack a value, don't appear.

    Names within one letter share a form with a letter less, so only names with a common form are compared,
    once for all customers who bear them.
    """
    people = computed_once(
        addresses.select("customer_id", name_key(F.col("customer_name")).alias("name"),
                         F.nullif(F.upper(F.regexp_replace("postal_code", r"[^\p{L}\p{N}]+", "")), F.lit("")).alias("place"))
        .where("customer_id is not null and name is not null and place is not null").distinct())
    first = people.groupBy("place", "name").agg(F.min("customer_id").alias("first_id"))
    same = people.join(first, ["place", "name"]).where("customer_id != first_id").select("customer_id", "first_id")
    found = connected(same.union(_alike(first)))
    counts = found.groupBy("component").agg(F.count("*").alias("id_count"))
    return found.join(counts, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("identity_id"), "id_count")


def known_addresses(customers: DataFrame, raw: DataFrame) -> DataFrame:
    """Every name and postal code under which customers are stored or were delivered."""
    columns = ["customer_id", "customer_name", "postal_code"]
    return customers.select(*columns).union(raw.select(*columns)).distinct()
