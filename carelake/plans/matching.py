"""Cross-hospital patient matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import EMPTY_SHA256, fold_text
from carelake.operators.components import min_label_components
from carelake.plans import silver

KEY = "_source_system"


def build_cross_hospital_patient_match(patients: DataFrame) -> DataFrame:
    """Link current patient versions of both hospitals that share an SSN
    digest (other than the digest of the empty string) or the same birth date
    and trimmed, upper-cased first and last name; components are transitive.
    ``person_id`` is the smallest patient id of the component.
    """
    current = patients.where(F.col("is_current")).select(
        "patient_id", KEY, "ssn_hash", "date_of_birth",
        fold_text("first_name").alias("_first"), fold_text("last_name").alias("_last"),
    )
    node = F.concat_ws("|", F.col(KEY), F.col("patient_id"))
    nodes = current.select(node.alias("node"), F.col("patient_id").alias("label"))
    by_ssn = current.where(F.col("ssn_hash").isNotNull() & (F.col("ssn_hash") != EMPTY_SHA256)).select(
        node.alias("node"), F.concat(F.lit("ssn|"), F.col("ssn_hash")).alias("link_key")
    )
    demo_ok = F.col("date_of_birth").isNotNull() & F.col("_first").isNotNull() & F.col("_last").isNotNull()
    by_demo = current.where(demo_ok).select(
        node.alias("node"),
        F.concat_ws("|", F.lit("demo"), F.col("date_of_birth").cast("string"), F.col("_first"), F.col("_last"))
        .alias("link_key"),
    )
    labels = min_label_components(nodes, by_ssn.unionByName(by_demo))
    tagged = current.select(node.alias("node"), "patient_id", KEY).join(labels, "node")
    stats = tagged.groupBy("label").agg(
        F.count(F.lit(1)).alias("component_size"), F.count_distinct(KEY).cast("int").alias("hospitals")
    )
    return tagged.join(stats, "label").select(
        "patient_id", KEY, F.col("label").alias("person_id"), "component_size", "hospitals"
    )


def cross_hospital_patient_match(spark: SparkSession, root: str) -> DataFrame:
    return build_cross_hospital_patient_match(silver.silver_patients(spark, root))
