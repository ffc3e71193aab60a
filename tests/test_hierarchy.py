"""Nodes below others, in chains, circles and graphs, against a plain search."""

from random import Random

from tableshift import session
from tableshift.operators.actions import apply_delete
from tableshift.operators.hierarchy import descendants
from tableshift.spec import ColumnSpec, ForeignKey, TableSpec


def below(links, roots):
    found = new = set(roots)
    while new:
        new = {n for n, p in links if p in new} - found
        found = found | new
    return found


def test_random_graphs_match_a_plain_search(spark):
    random = Random(3)
    links = [(n, random.choice([None, n - 1, random.randrange(300)])) for n in range(300) for _ in range(random.choice([1, 1, 1, 2]))]
    links += [(400, 401), (401, 402), (402, 400), (403, 402), (500, 500), (501, 500)]
    for roots in ([7, 150, 401], [999], []):
        found = descendants(spark.createDataFrame(links, "node int, parent int"), spark.createDataFrame([(r,) for r in roots], "node int"))
        assert sorted(r.node for r in found.collect()) == sorted(below(links, roots))


def test_a_long_chain_is_deleted_in_few_rounds(spark, monkeypatch):
    rounds, stored = [], session.stored
    monkeypatch.setattr(session, "stored", lambda df, label: rounds.append(label) or stored(df, label))
    staff = TableSpec("staff", (ColumnSpec("id", "bigint"), ColumnSpec("boss", "integer")), primary_key=("id",),
                      foreign_keys=(ForeignKey("boss", "staff", ("boss",), "staff", ("id",), on_delete="CASCADE"),))
    rows = [(i, i - 1) for i in range(2_000)] + [(5_000, None), (5_001, 5_000)]
    result = apply_delete({"staff": spark.createDataFrame(rows, "id long, boss int")}, {"staff": staff}, "staff",
                          spark.createDataFrame([(3,)], "id long"))
    assert sorted(r.id for r in result.tables["staff"].collect()) == [0, 1, 2, 5_000, 5_001]
    assert rounds.count("ancestors") <= 15
