"""Facts without identifiers, linkable by pseudonymous keys.

A key is the HMAC-SHA256 of an ID under a secret. IDs are short and follow a
pattern, so a plain hash could be reversed by hashing them all; without the
secret that is not possible. The two padded keys of the HMAC reach the plan as
scalar subqueries over a one-row table, so neither ``explain`` nor event logs
show them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Per fact: the kind of ID behind each key, and the columns that are safe to hand out.
EXPORTS: dict[str, tuple[dict[str, str], tuple[str, ...]]] = {
    "fact_claims": ({"billing": "billing_id", "patient": "patient_id", "encounter": "encounter_id", "claim": "claim_id"}, (
        "insurance_provider", "payment_method", "billed_amount", "paid_amount", "claim_status", "age_group", "gender", "ethnicity", "state",
        "claim_year")),
    "fact_encounters": ({"encounter": "encounter_id", "patient": "patient_id", "provider": "provider_id"}, (
        "visit_type", "department", "admission_type", "length_of_stay", "status", "readmitted_flag", "diagnosis_code", "age_group", "gender",
        "ethnicity", "insurance_type", "state", "visit_year")),
    "fact_denials": ({"denial": "denial_id", "claim": "claim_id", "patient": "patient_id"}, (
        "denial_reason_code", "denied_amount", "appeal_filed", "appeal_status", "final_outcome", "insurance_provider", "billed_amount",
        "paid_amount", "age_group", "gender", "ethnicity", "state", "denial_year")),
}
_BLOCK = 64  # bytes that SHA-256 takes in at a time


class Pseudonyms:
    """Keys for IDs: equal for equal IDs of a kind and the same secret, and telling nothing without it."""

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("a secret is needed; keys without one could be reversed")
        key = secret.encode()
        key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
        pads = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
        self.pads = spark.createDataFrame(pads, "inner_pad binary, outer_pad binary")

    def key(self, kind: str, value: Column | str) -> Column:
        message = F.concat(F.lit(f"{kind}:"), value).cast("binary")
        inner = F.unhex(F.sha2(F.concat(self.pads.select("inner_pad").scalar(), message), 256))
        return F.sha2(F.concat(self.pads.select("outer_pad").scalar(), inner), 256)


def deidentified(fact: DataFrame, name: str, pseudonyms: Pseudonyms) -> DataFrame:
    """The fact row for row, with keys in place of IDs and without names, places below the state, free text and dates below the year."""
    ids, safe = EXPORTS[name]
    return fact.select(*[pseudonyms.key(kind, F.col(column)).alias(f"{kind}_key") for kind, column in ids.items()], *safe)
