"""What was known about a deal when it was created, and a model of deals' chances learnt from that."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.session import new_run_dir
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer

LEARN_BEFORE = dt.date(2025, 1, 1)
ACTIVITY_DAYS = 90
CATEGORIES = ["opportunity_type", "lead_source"]
ACCOUNT_COUNTS = ["account_won_deals", "account_lost_deals", "account_activities_90d", "account_responses"]
OWNER_COUNTS = ["owner_won_deals", "owner_lost_deals"]


def _changes(rows: DataFrame, key: str, from_day: Column, **counts: Column | int) -> DataFrame:
    """Changes (key, day, counts) of running totals, in force from the given day on."""
    return rows.where(F.col(key).isNotNull()).select(
        key, from_day.alias("day"), *[F.lit(n).cast("long").alias(name) for name, n in counts.items()]).where("day is not null")


def _totals_on(days: DataFrame, key: str, counts: list[str], changes: list[DataFrame]) -> DataFrame:
    """Running totals per key on the given days (key, day).

    Changes are added up per key and day before they are sorted, so a key account or an integration user takes one
    row a day, however many deals or tasks it has."""
    wanted = _changes(days, key, F.col("day"), wanted=1)
    all_changes = wanted
    for change in changes:
        all_changes = all_changes.unionByName(change, allowMissingColumns=True)
    per_day = all_changes.groupBy(key, "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*counts, "wanted"]])
    until = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_day.select(key, "day", "wanted", *[F.sum(c).over(until).alias(c) for c in counts])
            .where("wanted > 0").drop("wanted"))


def deal_features_at_creation(opportunities: DataFrame, contacts: DataFrame, members: DataFrame, tasks: DataFrame,
                              also: tuple[str, ...] = ()) -> DataFrame:
    """One row per deal with a creation date: what its account's and its owner's earlier deals, activities and campaign
    responses were before that day, and its outcome. ``also`` names further deal columns to keep.

    Nothing dated on or after the creation day counts, so a model can learn from these rows without seeing the future."""
    deals = opportunities.where("created_date is not null").withColumn("day", F.to_date("created_date"))
    closed = opportunities.where("is_closed")
    won, lost = F.when(F.col("is_won"), 1).otherwise(0), F.when(~F.col("is_won"), 1).otherwise(0)
    after_close = F.date_add("close_date", 1)

    accounts = opportunities.where("account_id is not null")
    subjects = (accounts.select(F.col("id").alias("what_id"), "account_id")
                .union(accounts.select(F.col("account_id").alias("what_id"), "account_id")).distinct())
    # A task counts from the day after it was both done and recorded until it is too old.
    counted_from = F.date_add(F.greatest("activity_date", F.to_date("created_date")), 1)
    too_old = F.date_add("activity_date", ACTIVITY_DAYS + 1)
    done = (tasks.where("what_id is not null and activity_date is not null and created_date is not null")
            .where(counted_from < too_old)
            .groupBy("what_id", counted_from.alias("starts"), too_old.alias("ends")).count().join(subjects, "what_id"))
    people = contacts.where("account_id is not null").select(F.col("id").alias("contact_id"), "account_id").distinct()
    responses = members.where("has_responded and created_date is not null").join(people, "contact_id")

    of_account = _totals_on(deals.select("account_id", "day"), "account_id", ACCOUNT_COUNTS, [
        _changes(closed, "account_id", after_close, account_won_deals=won, account_lost_deals=lost),
        _changes(done, "account_id", F.col("starts"), account_activities_90d=F.col("count")),
        _changes(done, "account_id", F.col("ends"), account_activities_90d=-F.col("count")),
        _changes(responses, "account_id", F.date_add(F.to_date("created_date"), 1), account_responses=1)])
    of_owner = _totals_on(deals.select("owner_id", "day"), "owner_id", OWNER_COUNTS, [
        _changes(closed, "owner_id", after_close, owner_won_deals=won, owner_lost_deals=lost)])

    # A deal that closed before it was created is among the earlier ones, but isn't another deal.
    itself = F.coalesce(F.col("is_closed") & (F.col("close_date") < F.col("day")), F.lit(False))
    own = {"won": F.when(itself & F.col("is_won"), 1).otherwise(0), "lost": F.when(itself & ~F.col("is_won"), 1).otherwise(0)}

    def count(name: str) -> Column:
        party, kind = name.split("_")[:2]
        found = F.col(name) - own[kind] if kind in own else F.col(name)
        return F.coalesce(found, F.lit(0)).cast("long").alias(name)

    return deals.join(of_account, ["account_id", "day"], "left").join(of_owner, ["owner_id", "day"], "left").select(
        F.col("id").alias("opportunity_id"), F.col("day").alias("feature_date"), F.col("type").alias("opportunity_type"),
        "lead_source", *map(count, [*ACCOUNT_COUNTS[:2], *OWNER_COUNTS, *ACCOUNT_COUNTS[2:]]), "is_won", *also)


def win_model() -> Pipeline:
    """A logistic regression on the categories, the counts (as logarithms) and the shares of earlier deals that were won.

    Missing and new categories have a place of their own. Shares are drawn to one half where there are few deals."""
    counts = [*ACCOUNT_COUNTS, *OWNER_COUNTS]
    shares = [f"({p}_won_deals + 2) / ({p}_won_deals + {p}_lost_deals + 4) AS {p}_share" for p in ("account", "owner")]
    numbers = SQLTransformer(statement=f"SELECT *, {', '.join([f'log1p({c}) AS log_{c}' for c in counts] + shares)} FROM __THIS__")
    index = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_index" for c in CATEGORIES], handleInvalid="keep")
    flags = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"{c}_flags" for c in CATEGORIES], dropLast=False)
    inputs = VectorAssembler(inputCols=[*flags.getOutputCols(), *[f"log_{c}" for c in counts], "account_share", "owner_share"],
                             outputCol="inputs")
    return Pipeline(stages=[numbers, index, flags, inputs, LogisticRegression(
        featuresCol="inputs", labelCol="label", regParam=0.002, maxIter=60)])


def deal_win_scores(features: DataFrame, model_path: str, learn_before: dt.date = LEARN_BEFORE) -> DataFrame:
    """The chance of winning for closed deals from ``learn_before`` on (split 'test') and for open deals ('open').

    ``features`` has ``is_closed`` and ``close_date`` as well, which only choose the rows. The model learns from deals that
    were created and closed before that day and is stored at ``model_path``. Without such deals every score is one half."""
    labelled = F.col("is_closed") & F.col("is_won").isNotNull() & F.col("close_date").isNotNull()
    learn = features.where(labelled & (F.greatest("close_date", "feature_date") < F.lit(learn_before)))
    split = F.when(labelled & (F.col("close_date") >= F.lit(learn_before)), "test").when(~F.col("is_closed"), "open")
    scored = features.withColumn("split", split).where("split is not null")
    if learn.isEmpty():
        return scored.select("opportunity_id", "split", F.lit(0.5).alias("win_probability"), "is_won")
    win_model().fit(learn.withColumn("label", F.col("is_won").cast("double"))).write().save(model_path)
    # With losses only, the model knows a single class.
    chances = vector_to_array("probability")
    return PipelineModel.load(model_path).transform(scored).select(
        "opportunity_id", "split", F.coalesce(F.get(chances, F.lit(1)), F.lit(0.0)).alias("win_probability"), "is_won")


def log_loss(scores: DataFrame) -> DataFrame:
    """(test_deals, log_loss) of the scored test deals."""
    given = F.when(F.col("is_won"), F.col("win_probability")).otherwise(1 - F.col("win_probability"))
    return scores.where("split = 'test'").agg(F.count("*").alias("test_deals"),
                                              F.avg(-F.log(F.greatest(given, F.lit(1e-15)))).alias("log_loss"))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def deal_features_at_creation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    features = deal_features_at_creation(raw.opportunities, raw.contacts, raw.campaign_members, raw.tasks)
    return TableStore.for_source(spark, data_dir, "marts").publish("deal_features_at_creation", features)


def deal_win_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores, published with the model's log loss on the test deals (table deal_win_model_report)."""
    raw, store = RawLayer(spark, data_dir), TableStore.for_source(spark, data_dir, "marts")
    features = store.publish("deal_win_inputs", deal_features_at_creation(
        raw.opportunities, raw.contacts, raw.campaign_members, raw.tasks, also=("is_closed", "close_date")))
    model_path = new_run_dir(spark, "deal_win_model")
    scores = store.publish("deal_win_scores", deal_win_scores(features, model_path))
    store.publish("deal_win_model_report", log_loss(scores).withColumn("model_path", F.lit(model_path)))
    return scores.drop("is_won")
