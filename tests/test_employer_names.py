"""Similar names found over shared pieces are those that a comparison of all pairs finds."""

import random

import pytest

from staywise.operators.employer_names import match_employer_names, near_pairs


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(draw: random.Random, text: str) -> str:
    letters = list(text)
    for _ in range(draw.randint(1, 1 + len(text) // 9)):
        at = draw.randrange(len(letters))
        letters[at : at + 1] = draw.choice([[], [draw.choice("abé")], [letters[at], draw.choice("ab")]])
    return "".join(letters)


@pytest.mark.parametrize("block_names", [1000, 3])
def test_no_near_pair_is_lost(spark, block_names):
    draw = random.Random(11)
    names = {"".join(draw.choice("abcé ") for _ in range(draw.randint(5, 45))) for _ in range(60)} | {"x" * 110, "short"}
    names |= {f"{draw.choice('abc')}{i} shared group" for i in range(12)}
    typed = {changed(draw, n) for n in sorted(names) for _ in range(4)} - names
    found = near_pairs(spark.createDataFrame([(t,) for t in sorted(typed)], "employer string"), spark.createDataFrame([(n,) for n in sorted(names)], "name string"), block_names)
    want = {(t, n, d) for t in typed for n in names if 10 * (d := distance(t, n)) <= max(len(t), len(n))}
    assert {tuple(r) for r in found.select("employer", "name", "distance").collect()} == want and len(want) > 100


def test_ties_empty_and_very_long_names(spark):
    jobs = [("Lortal · Full-time", None), ("lortal", None), ("Twin Brothers", None), ("· Full-time", None), (None, None), ("y" * 50_000, None), ("Lortal", 1)]
    people = spark.createDataFrame([("a", jobs), ("b", None)], "id string, jobs array<struct<subtitle: string, company_id: long>>")
    companies = spark.createDataFrame([(1, " LORTAL"), (2, "Twin Brother"), (3, "Twin Brotherz"), (4, ""), (5, None)], "company_id long, name string")
    found = {r.subtitle: tuple(r)[1:] for r in match_employer_names(people, companies).collect()}
    assert found == {
        "Lortal · Full-time": (1, 1, 0, 1), "lortal": (1, 1, 0, 1), "Twin Brothers": (1, None, 1, 2), "· Full-time": (1, None, None, 0), "y" * 50_000: (1, None, None, 0)
    }
    assert match_employer_names(people, companies.limit(0)).where("candidates > 0").count() == 0
