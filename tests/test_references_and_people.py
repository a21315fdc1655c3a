"""References, persons and versioned account keys over the smallest tables, against plain Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesgrid.operators.components import connected_components
from salesgrid.plans import people, references
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer


def grouped(nodes, links):
    """{node: smallest node it is connected to}"""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    root = {}
    for start in sorted(nodes):
        todo = [start] if start not in root else []
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += near[node]
    return root


def test_components_of_chains_rings_and_a_hot_node(spark):
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(90)] + [("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("x", "x"), ("x", None)]
    links += [("hot", f"h{i:04}") for i in range(2000)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a string, b string").repartition(5)).collect()}
    ends = [x for x in links if None not in x and x[0] != x[1]]
    assert found == grouped({n for x in ends for n in x}, ends)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_persons_equal_a_plain_search(spark, request, folder):
    raw = RawLayer(spark, request.getfixturevalue(folder))
    contacts, leads = raw.contacts.select("id", "email").collect(), raw.leads.select("id", "email", "converted_contact_id").collect()
    known = {c.id for c in contacts}
    by_email, links = defaultdict(list), []
    for kind, rows in (("Contact", contacts), ("Lead", leads)):
        for r in rows:
            if r.email and r.email.strip(" "):
                by_email[r.email.strip(" ").lower()].append((r.id, kind))
    links += [(same[0], other) for same in by_email.values() for other in same[1:]]
    links += [((r.id, "Lead"), (r.converted_contact_id, "Contact")) for r in leads if r.converted_contact_id in known]
    records = [(r.id, "Contact") for r in contacts] + [(r.id, "Lead") for r in leads]
    root = grouped(records, links)
    sizes = Counter(root[r] for r in set(records))
    found = people.unified_person_ids(raw.contacts, raw.leads).collect()
    assert Counter(map(tuple, found)) == Counter((kind, i, root[i, kind][0], sizes[root[i, kind]]) for i, kind in records)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_reference_verdicts_equal_set_lookups(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = RawLayer(spark, data_dir)
    ids = {t: {r.id for r in raw.table(t).select("id").collect()} for t in {x for group in references.REFERENCES.values() for x in group}}
    expected, orphans = {}, 0
    for (table, column), targets in references.REFERENCES.items():
        values = [r[0] for r in raw.table(table).where(F.col(column).isNotNull()).select(column).collect()]
        missing = [v for v in values if not any(v in ids[t] for t in targets)]
        orphans += len(missing)
        expected[table, column] = (len(values), len(missing), len(set(missing)), len(set(missing)) > 0, len(set(missing)) > 100)
    found = references.reference_audit_job(spark, data_dir).collect()
    assert len(found) == 21 and {(r.table_name, r.column_name): tuple(r)[2:] for r in found} == expected
    stored = TableStore.for_source(spark, data_dir, "quality").read("failures/reference_audit")
    assert stored.count() == orphans
