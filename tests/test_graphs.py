import itertools

from pyspark.sql import functions as F

from procura.operators import graphs


def _one_edit(a, b):
    if a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if abs(len(a) - len(b)) != 1:
        return False
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1 :] == s for i in range(len(t)))


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g if len(g) > 1}


def test_one_edit_clusters_match_brute_force(spark):
    keys = ["acmetools", "acmetool", "acmetoolz", "acmetoolzz", "bcmetools", "zzzzzzzzz", "zzzzzzzzy",
            "abcdefgh", "bacdefgh", "short", "shorts"]
    rows = [(k,) for k in keys for _ in range(2)] + [("",), (None,)]
    df = spark.createDataFrame(rows, "normalized_Contractors string")
    got = {r["name_key"]: (r["cluster_id"], r["size"], r["rows"]) for r in graphs.name_variant_clusters(df).collect()}
    expected = _components([k for k in keys if len(k) >= 8], _one_edit)
    assert {k: v[:2] for k, v in got.items()} == expected
    assert all(v[2] == 2 for v in got.values())


def test_keys_far_from_all_others_add_no_edges(spark):
    keys = spark.createDataFrame([("abcdefgh",), ("abcdefgx",), ("aabbccddee",), ("qrstuvwxyz",)], "key string")
    assert {r.src for r in graphs.one_edit_edges(keys).collect()} == {"abcdefgh", "abcdefgx"}


def test_co_contractor_components(spark):
    rows = [
        (1, "A Corp; B Inc"),
        (1, "C LLC"),
        (2, "D"),
        (None, "E; F"),
        (None, "G"),
        (3, "B Inc; H"),
    ]
    df = spark.createDataFrame(rows, "ContractId bigint, Contractors string")
    got = {r["name_key"]: (r["component_id"], r["size"], r["contracts"]) for r in graphs.co_contractor_components(df).collect()}
    assert got == {
        "acorp": ("acorp", 4, 1),
        "binc": ("acorp", 4, 2),
        "cllc": ("acorp", 4, 1),
        "h": ("acorp", 4, 1),
        "e": ("e", 2, 0),
        "f": ("e", 2, 0),
    }


def test_long_chain_is_one_component(spark):
    import random

    nodes = list(range(5000))
    random.Random(0).shuffle(nodes)
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (9001, 9000), (9000, 9000)], "src bigint, dst bigint")
    found = {r.node: r.label for r in graphs.connected_components(edges).collect()}
    assert found == {**dict.fromkeys(nodes, 0), 9000: 9000, 9001: 9000}


def test_components_of_no_edges(spark):
    assert graphs.connected_components(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0


def test_contracts_of_one_contractor_are_no_edges(spark, monkeypatch):
    seen, components = [], graphs.connected_components
    monkeypatch.setattr(graphs, "connected_components", lambda edges: seen.append(edges) or components(edges))
    rows = [(1, "Ann; Bob"), (2, "Ann"), (2, "ann"), (3, "Cid"), (None, "Bob; Cid"), (None, "Dan"), (4, "Eve"), (4, "Fay")]
    found = graphs.co_contractor_components(spark.createDataFrame(rows, "ContractId long, Contractors string"))
    assert {(r.name_key, r.component_id, r.size, r.contracts) for r in found.collect()} == {
        ("ann", "ann", 3, 2), ("bob", "ann", 3, 1), ("cid", "ann", 3, 1), ("eve", "eve", 2, 1), ("fay", "eve", 2, 1),
    }
    assert seen[0].count() == 6
