"""Patient identity resolution: one person identifier per group of records.

Two records match when dob and zip are equal (both present) and their
normalised first names or normalised last names are equal; matching is
transitive. Candidate pairs are never enumerated: every record is linked to
the smallest id of each blocking group it belongs to (a star per group), and
the connected components of those links are the persons. Chains of matches may
have any length.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from claimlake.operators.components import connected_components
from claimlake.operators.joins import shuffled
from claimlake.session import shared_root


@pandas_udf(StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, outer white space removed, full case folding ('ß' -> 'ss')."""
    def one(s):
        if s is None:
            return None
        return unicodedata.normalize("NFC", s).strip().casefold()
    return names.map(one)


def _star_edges(records: DataFrame, block: list[str]) -> DataFrame:
    """Edges from each record to the smallest id sharing its block values."""
    keyed = records.where(F.col(block[-1]).isNotNull())
    leaders = keyed.groupBy(*block).agg(F.min("patient_id").alias("dst"))
    return keyed.join(shuffled(leaders), block).select(F.col("patient_id").alias("src"), "dst")


def patient_identity_resolution(patients: DataFrame) -> DataFrame:
    spark = patients.sparkSession
    shared_root(spark)  # make sure checkpoints go to the shared folder
    # Normalised once and stored: the records feed both blocking passes and the labels.
    records = (patients.where(F.col("patient_id").isNotNull())
               .select("patient_id", "dob", "zip",
                       normalize_name("first_name").alias("_first"),
                       normalize_name("last_name").alias("_last"))
               .checkpoint())
    blocked = records.where(F.col("dob").isNotNull() & F.col("zip").isNotNull())
    links = _star_edges(blocked, ["dob", "zip", "_first"]).unionByName(_star_edges(blocked, ["dob", "zip", "_last"]))
    found = connected_components(links, "identity")
    people = records.select("patient_id").distinct().join(shuffled(found), F.col("patient_id") == F.col("node"), "left").select(
        "patient_id", F.coalesce("component", "patient_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return people.join(shuffled(sizes), "person_id").select("patient_id", "person_id", "group_size")
