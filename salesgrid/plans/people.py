"""One id and one marketing profile per person across contacts and leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.operators.components import connected_components
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer


def clean_email() -> Column:
    """The email in lower case without blanks around it; NULL where nothing is left."""
    return F.nullif(F.lower(F.trim("email")), F.lit(""))


def unified_person_ids(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Contacts and leads that share an email, or of which one was converted into the other, directly or through others.

    Each record is linked to the first one with its email, so an email on very many records adds one link for each.
    Records that link to nobody skip the search."""
    email = clean_email()

    def records(rows: DataFrame, kind: str) -> DataFrame:
        return rows.select(F.struct(F.col("id").alias("id"), F.lit(kind).alias("kind")).alias("record"), email.alias("email"))

    people = records(contacts, "Contact").union(records(leads, "Lead"))
    first = (people.where("email is not null").groupBy("email").agg(F.min("record").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("email", "first"))
    by_email = people.join(first, "email").select(F.col("record").alias("a"), F.col("first").alias("b"))
    known = contacts.select(F.col("id").alias("converted_contact_id"))
    converted = (leads.select("id", "converted_contact_id").join(known, "converted_contact_id")
                 .select(F.struct("id", F.lit("Lead").alias("kind")).alias("a"),
                         F.struct(F.col("converted_contact_id").alias("id"), F.lit("Contact").alias("kind")).alias("b")))
    roots = connected_components(by_email.union(converted))
    sizes = roots.groupBy("root").agg(F.count("*").alias("person_records"))
    return (people.select("record").join(roots, F.col("record") == F.col("node"), "left").join(sizes, "root", "left")
            .select(F.col("record.kind").alias("record_type"), F.col("record.id").alias("record_id"),
                    F.coalesce("root.id", "record.id").alias("person_id"),
                    F.coalesce("person_records", F.lit(1)).cast("long").alias("person_records")))


def person_engagement_profiles(persons: DataFrame, contacts: DataFrame, leads: DataFrame, members: DataFrame,
                               tasks: DataFrame, opportunities: DataFrame) -> DataFrame:
    """One row per person of ``unified_person_ids``: newest email, campaigns, finished activities and whether it is a customer.

    Memberships that repeat under another id or another record of the person count once."""
    ids = persons.select("record_type", "record_id", "person_id").distinct()
    people = {kind: ids.where(F.col("record_type") == kind).select("record_id", "person_id") for kind in ("Contact", "Lead")}

    def of(kind: str, rows: DataFrame, column: str) -> DataFrame:
        return rows.join(people[kind], F.col(column) == F.col("record_id"))

    # The greatest date wins, then the smallest id.
    newest = F.struct(F.when(F.col("created_date").isNull(), 1).otherwise(0).alias("undated"),
                      (-F.unix_micros(F.col("created_date").cast("timestamp"))).alias("age"), "id", "email")
    emails = (of("Contact", contacts, "id").select("person_id", "id", "created_date", clean_email().alias("email"))
              .union(of("Lead", leads, "id").select("person_id", "id", "created_date", clean_email().alias("email")))
              .where("email is not null").groupBy("person_id").agg(F.min(newest)["email"].alias("email")))
    campaigns = (of("Contact", members, "contact_id").union(of("Lead", members, "lead_id")).where("campaign_id is not null")
                 .groupBy("person_id", "campaign_id").agg(F.max(F.coalesce("has_responded", F.lit(False))).alias("responded"))
                 .groupBy("person_id").agg(F.count("*").alias("campaigns"), F.count_if("responded").alias("responded_campaigns")))
    activities = (tasks.where("status = 'Completed' and who_id is not null").groupBy("who_id")
                  .agg(F.count("*").alias("n"), F.max("activity_date").alias("last"))
                  .join(ids.select("record_id", "person_id").distinct(), F.col("who_id") == F.col("record_id"))
                  .groupBy("person_id").agg(F.sum("n").alias("completed_activities"), F.max("last").alias("last_activity_date")))
    won = opportunities.where("is_won and account_id is not null").select("account_id").distinct()
    customers = of("Contact", contacts.join(won, "account_id", "left_semi"), "id").select("person_id", F.lit(True).alias("is_customer")).distinct()
    profiles = ids.select("person_id").distinct()
    for part in (emails, campaigns, activities, customers):
        profiles = profiles.join(part, "person_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("campaigns", "responded_campaigns", "completed_activities")]
    return profiles.select("person_id", "email", *counts, "last_activity_date",
                           F.coalesce("is_customer", F.lit(False)).alias("is_customer"))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def unified_person_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return unified_person_ids(raw.contacts, raw.leads)


def person_engagement_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, store = RawLayer(spark, data_dir), TableStore.for_source(spark, data_dir, "marts")
    persons = store.publish("person_ids", unified_person_ids(raw.contacts, raw.leads))
    return store.publish("person_engagement_profiles", person_engagement_profiles(
        persons, raw.contacts, raw.leads, raw.campaign_members, raw.tasks, raw.opportunities))
