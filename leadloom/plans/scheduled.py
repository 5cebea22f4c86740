"""The whole scheduled run: ingest an export, then send the new leads to the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.delta import new_rows
from leadloom.plans import sync
from leadloom.plans.ingest import run_ingest
from leadloom.sources import crm
from leadloom.sources.schemas import DELIVERY_LOG
from leadloom.sources.tables import ensure_checkpoint_dir
from leadloom.sources.warehouse import Warehouse


def run_scheduled(
    reactions: DataFrame,
    links: DataFrame,
    crm_pages: DataFrame,
    push_log: DataFrame,
    warehouse: Warehouse,
    load_id: int,
    sender: sync.Sender,
    log_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Append the export to ``warehouse`` as load ``load_id``, then send the leads that the CRM lacks.

    Returns ``(sent, counts)``. ``sent`` has ``(profileLink, body, new_contact,
    status)`` for every lead of this run; ``new_contact`` tells whether this
    load appended the contact. ``counts`` has ``(metric, value)``: rows loaded
    per table, CRM members retrieved and leads to push. A run that is repeated
    rewrites its own load, and leads that ``push_log`` or the log at
    ``log_path`` shows as created are not sent again.
    """
    spark = reactions.sparkSession
    ensure_checkpoint_dir(spark)
    loaded = run_ingest(reactions, links, warehouse, load_id)
    members = crm.read_members(crm_pages)[1]
    leads = sync.dedupe_leads(sync.lead_post_names_of(warehouse.read("contacts"), warehouse.read("posts")))
    spark.createDataFrame([], DELIVERY_LOG).write.mode("append").parquet(log_path)
    created = spark.read.schema(DELIVERY_LOG).parquet(log_path).where("ok").select("profileLink")
    plan = sync.delivery_plan_of(sync.outbox_of(leads, members), push_log)
    plan = new_rows(plan, created, ["profileLink"]).select("profileLink", "body").checkpoint()

    log = sync.run_delivery(plan, sender, log_path)
    last = log.groupBy(F.col("profileLink").alias("link")).agg(F.max(F.struct("attempted_at", "status")).alias("last"))
    appended = warehouse.read_load("contacts", load_id).select(F.col("profileLink").alias("new_link")).distinct()
    appended = appended.withColumn("new_contact", F.lit(True))
    sent = (
        plan.join(last, F.col("profileLink").eqNullSafe(F.col("link")))
        .join(appended, F.col("profileLink").eqNullSafe(F.col("new_link")), "left")
        .select("profileLink", "body", F.coalesce("new_contact", F.lit(False)).alias("new_contact"), "last.status")
    )
    counts = loaded.select(F.concat(F.col("table_name"), F.lit("_loaded")).alias("metric"), F.col("rows_loaded").alias("value"))
    for metric, rows in (("contacts_retrieved", members), ("leads_to_push", plan)):
        counts = counts.unionByName(rows.agg(F.count(F.lit(1)).alias("value")).select(F.lit(metric).alias("metric"), "value"))
    return sent, counts
