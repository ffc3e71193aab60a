"""Differences between two tables, against plain counting."""

from collections import Counter
from decimal import Decimal
from random import Random

from tableshift.operators.compare import differences


def counted(source, target, names, at=0):
    """Differences per value of the column at ``at``."""
    out = set()
    for key in {r[at] for r in source + target}:
        a, b = (Counter(r for r in rows if r[at] == key) for rows in (source, target))
        if a != b:
            columns = tuple(c for i, c in enumerate(names) if Counter(r[i] for r in (a - b).elements()) != Counter(r[i] for r in (b - a).elements()))
            out.add((key, (a - b).total(), (b - a).total(), columns))
    return out


def found(df):
    return {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()}


def test_random_tables_match_plain_counting(spark):
    random = Random(1)

    def row():
        return random.choice([None, *range(40)]), random.choice([None, "a", "A", "a ", "é", "é"]), random.choice([None, "a", ""]), random.randrange(2)

    source = [row() for _ in range(150)]
    target = source[:90] + source[:30] + [row() for _ in range(40)]
    schema = "id long, `a b` string, c string, n int"
    a, b = spark.createDataFrame(source, schema), spark.createDataFrame(target, schema)
    assert found(differences(a, b, ["id"])) == counted(source, target, a.columns)
    assert differences(a, a.repartition(3), ["id"]).isEmpty()
    assert found(differences(a, b.limit(0), ["id"])) == counted(source, [], a.columns)


def test_swapped_values_and_swapped_columns_are_found(spark):
    a = spark.createDataFrame([(1, "x", None), (1, "y", "z"), (2, "x", None)], "id int, a string, b string")
    b = spark.createDataFrame([(1, "y", None), (1, "x", "z"), (2, None, "x")], "id int, a string, b string")
    assert found(differences(a, b, ["id"])) == {(1, 2, 2, ()), (2, 1, 1, ("a", "b"))}


def test_numbers_compare_by_value_and_columns_by_name(spark):
    a = spark.createDataFrame([(1, Decimal("1.50"), 7, 0.0), (2, Decimal("1.50"), 7, 1.5)], "id int, d decimal(12,2), n int, f double")
    b = spark.createDataFrame([(-0.0, 7, Decimal("1.5"), 1), (1.5, 8, Decimal("1.6"), 2)], "f double, n long, d decimal(5,1), id long")
    assert found(differences(a, b, ["id"])) == {(2, 1, 1, ("d", "n"))}
