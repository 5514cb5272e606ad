"""Master records of people against a plain union of records that share an id or a name with an affiliation."""

from starloom.plans import people_merge
from starloom.sources.layers import Layer

PEOPLE = "object_id string, people_id string, first_name string, last_name string, birthplace string, affiliation_name string"
ROLES = "relationship_id long, person_object_id string, relationship_object_id string"


def test_chains_roles_and_second_run(spark, workdir):
    people = spark.createDataFrame([
        ("p:3", "1", "Anna", "Berg", None, "Acme"), ("p:2", "2", "anna ", "BERG", "Oslo", " acme"),  # the same name and affiliation
        ("p:2", "3", "Anna", "Holm", None, "Initech"), ("p:1", "4", "Anna", "Holm", None, "Initech"),  # the same id, then again a name
        ("p:4", "5", "Anna", "Berg", None, "Unaffiliated"), ("p:5", "6", None, None, None, None), ("p:5", "6", None, None, None, None),
    ], PEOPLE)
    roles = spark.createDataFrame([
        (1, "p:3", "c:1"), (1, "p:3", "c:1"), (2, "p:2", "c:1"), (3, "p:1", None), (4, "p:1", "c:2"), (5, "p:9", "c:2"), (6, None, "c:2"), (7, "p:4", "c:1"),
    ], ROLES)
    layer = Layer(spark, workdir)
    got = {r["master_id"]: tuple(r)[1:] for r in people_merge.merge_people(people, roles, layer).collect()}
    assert {m: (r[0], *r[2:]) for m, r in got.items()} == {"p:1": (3, "Oslo", 4, 2), "p:4": (1, None, 1, 1), "p:5": (1, None, 0, 0)}
    assert got["p:1"][1] is not None and got["p:5"][1] is None
    stored = {(r["relationship_id"], r["person_object_id"]) for r in layer.read("relationships").collect()}
    assert stored == {(1, "p:1"), (2, "p:1"), (3, "p:1"), (4, "p:1"), (5, "p:9"), (6, None), (7, "p:4")}
    first = set(layer.read("person_masters").collect())
    people_merge.merge_people(people.orderBy("people_id", ascending=False), roles, layer)
    assert set(layer.read("person_masters").collect()) == first and len(first) == 5
