"""claimlake: a hospital claims warehouse on Apache Spark.

Raw clinical and billing extracts land in a bronze layer, are cleaned and
deduplicated into silver, and are modelled as patient, provider and date
dimensions with encounter, claim and denial facts in gold. Billing, denial,
appeal and demographic measures, clinical analytics and data-quality reports
run over those layers as DataFrame plans.
"""

__version__ = "0.1.0"
