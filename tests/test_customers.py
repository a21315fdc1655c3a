"""Deal features and scores, the deal history in two times, recommendations, pipeline movement, profiles and erasure."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from salesgrid.plans import bitemporal, cross_sell, customers_sql, deal_features, erasure, movement, people
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer

JOBS = {
    "features": (deal_features.deal_features_at_creation_job, customers_sql.DEAL_FEATURES_AT_CREATION_SQL),
    "bitemporal": (bitemporal.bitemporal_deal_history_job, customers_sql.BITEMPORAL_DEAL_HISTORY_SQL),
    "cross_sell": (cross_sell.cross_sell_recommendations_job, customers_sql.CROSS_SELL_RECOMMENDATIONS_SQL),
    "movement": (movement.pipeline_movement_by_owner_job, customers_sql.PIPELINE_MOVEMENT_BY_OWNER_SQL),
    "erasure": (erasure.erase_deleted_leads_job, customers_sql.ERASE_DELETED_LEADS_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_rows_equal_reference_sql(spark, sf001, name):
    job, sql = JOBS[name]
    assert assert_same_rows(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("name", ["cross_sell", "erasure"])
def test_odd_rows_equal_reference_sql(spark, odd_dir, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_a_late_record_changes_only_what_is_known_since(spark):
    files = spark.createDataFrame(
        [(f"f{day}", "Opportunity", f"2025-06-0{day} 00:00:00", 1, json.dumps({"records": [
            {"Id": "d", "StageName": stage, "LastModifiedDate": f"2025-05-{changed}T00:00:00"}]}))
         for day, changed, stage in ((1, 10, "first"), (2, 20, "third"), (3, 15, "second"), (4, 20, "third"))],
        "file_name string, object_name string, extracted_at string, page int, body string")
    files = files.withColumn("extracted_at", F.col("extracted_at").cast("timestamp_ntz"))
    deals = spark.createDataFrame([], "id string, last_modified_date timestamp_ntz, account_id string, stage_name string, amount decimal(15,2),"
                                      "probability int, close_date date, owner_id string, is_closed boolean, is_won boolean")
    rows = bitemporal.bitemporal_deal_history(deals, files.union(files)).collect()
    assert {(r.stage_name, r.valid_to.day, r.known_from.day, r.known_to.day) for r in rows} == {
        ("first", 31, 1, 2), ("first", 20, 2, 3), ("first", 15, 3, 31), ("second", 20, 3, 31), ("third", 31, 2, 31)}
    assert len(rows) == 5


def test_scores_learn_what_decides_a_deal(spark, sf001, tmp_path):
    raw = RawLayer(spark, sf001)
    features = deal_features.deal_features_at_creation(raw.opportunities, raw.contacts, raw.campaign_members, raw.tasks,
                                                       also=("is_closed", "close_date"))
    source = features.where("lead_source is not null").groupBy("lead_source").count().orderBy(F.desc("count")).first()[0]
    decided = features.withColumn("is_won", F.when(F.col("is_won").isNotNull(), F.col("lead_source").eqNullSafe(source)))
    scores = deal_features.deal_win_scores(decided, str(tmp_path / "model")).where("split = 'test'").groupBy("is_won")
    mean = {r.is_won: r.p for r in scores.agg(F.avg("win_probability").alias("p")).collect()}
    assert mean[True] - mean[False] >= 0.5


def test_scores_are_no_worse_than_the_share_of_wins(spark, sf001):
    scores = deal_features.deal_win_scores_job(spark, sf001)
    assert scores.where("win_probability is null or win_probability not between 0 and 1").isEmpty()
    report = TableStore.for_source(spark, sf001, "marts").read("deal_win_model_report").first()
    deals = RawLayer(spark, sf001).opportunities.where("is_closed and is_won is not null and close_date is not null")
    early = F.greatest("close_date", F.to_date("created_date")) < F.lit(deal_features.LEARN_BEFORE)
    share = deals.where(early).agg(F.avg(F.col("is_won").cast("double"))).first()[0]
    tested = (deals.where("created_date is not null").where(F.col("close_date") >= F.lit(deal_features.LEARN_BEFORE))
              .select(F.lit("test").alias("split"), "is_won", F.lit(share).alias("win_probability")))
    plain = deal_features.log_loss(tested).first()
    assert report.test_deals == plain.test_deals
    assert report.log_loss <= 1.05 * plain.log_loss


def test_scores_without_deals_to_learn_from(spark, tmp_path):
    rows = spark.createDataFrame([("d1", None, None, None, False, None)],
                                 "opportunity_id string, feature_date date, opportunity_type string, is_won boolean, is_closed boolean, close_date date")
    assert [r[:3] for r in deal_features.deal_win_scores(rows, str(tmp_path / "none")).collect()] == [("d1", "open", 0.5)]


def test_movement_explains_the_difference(spark, sf0001):
    moved = movement.pipeline_movement_by_owner_job(spark, sf0001)
    explained = F.expr("opening_amount + new_amount + reopened_amount + transferred_in + revalued_amount"
                       " - won_amount - lost_amount - transferred_out")
    assert moved.count() > 0 and moved.where(explained != F.col("closing_amount")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_profiles_equal_a_plain_count(spark, request, folder):
    raw = RawLayer(spark, request.getfixturevalue(folder))
    persons = defaultdict(set)
    for r in people.unified_person_ids(raw.contacts, raw.leads).collect():
        persons[r.person_id].add((r.record_type, r.record_id))
    contacts, leads = raw.contacts.collect(), raw.leads.collect()
    won = {r.account_id for r in raw.opportunities.where("is_won").collect()} - {None}
    campaigns, responded, tasks = defaultdict(set), defaultdict(set), defaultdict(list)
    for m in raw.campaign_members.where("campaign_id is not null").collect():
        for record in (("Contact", m.contact_id), ("Lead", m.lead_id)):
            campaigns[record].add(m.campaign_id)
            responded[record] |= {m.campaign_id} if m.has_responded else set()
    for t in raw.tasks.where("status = 'Completed'").collect():
        tasks[t.who_id].append(t.activity_date)
    mails, accounts = defaultdict(list), defaultdict(set)
    for kind, rows in (("Contact", contacts), ("Lead", leads)):
        for r in rows:
            if r.email and r.email.strip(" "):
                age = -r.created_date.timestamp() if r.created_date else 0
                mails[kind, r.id].append((r.created_date is None, age, r.id, r.email.strip(" ").lower()))
    for c in contacts:
        accounts["Contact", c.id].add(c.account_id)
    expected = set()
    for person, records in persons.items():
        done = [d for i in {i for _, i in records} for d in tasks[i]]
        best = min((m for r in records for m in mails[r]), default=(None,))[-1]
        expected.add((person, best, len(set().union(*[campaigns[r] for r in records])),
                      len(set().union(*[responded[r] for r in records])), len(done), max(filter(None, done), default=None),
                      any(accounts[r] & won for r in records)))
    got = people.person_engagement_profiles_job(spark, request.getfixturevalue(folder)).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_erasure_finishes_after_a_stop_and_keeps_all_else(spark, sf001, tmp_path, monkeypatch):
    raw, store = RawLayer(spark, sf001), TableStore(spark, str(tmp_path / "erasure"))
    publish = TableStore.publish

    def stopping(self, name, rows, *args):
        if name == "campaign_members":
            raise KeyboardInterrupt
        return publish(self, name, rows, *args)

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "publish", stopping)
        with pytest.raises(KeyboardInterrupt):
            erasure.erase_deleted_leads(raw, store)
    first = store.current_path("tasks")
    report = erasure.erase_deleted_leads(raw, store)
    assert store.current_path("tasks") == first
    assert_same_rows(report, sf001, customers_sql.ERASE_DELETED_LEADS_SQL)

    gone = {r.id for r in raw.leads.where("is_deleted").collect()}
    cleaned = RawLayer(spark, sf001, {t: store.read(t) for t in ("leads", "campaign_members", "tasks", "extract_files")})
    assert gone and cleaned.leads.count() == raw.leads.where("not coalesce(is_deleted, false)").count()
    before, after = ({r.id: r for r in x.tasks.collect()} for x in (raw, cleaned))
    for i, task in before.items():
        lost = {"who_id": None, "subject": None, "description": None} if task.who_id in gone else {}
        assert after[i].asDict() == task.asDict() | lost
    files = {r.file_name: r.body for r in cleaned.extract_files.collect()}
    for r in raw.extract_files.collect():
        body = json.loads(r.body)
        if r.object_name == "CampaignMember":
            body["records"] = [x for x in body["records"] if x.get("LeadId") not in gone]
        assert json.loads(files[r.file_name]) == body
    again = erasure.erase_deleted_leads(cleaned, TableStore(spark, str(tmp_path / "again")))
    assert again.isEmpty()
