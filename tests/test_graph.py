"""Chain following and connected components against brute-force answers on built graphs."""

from repotrace.operators.graph import connected_components, follow_chains


def _walk(parents, values, start):
    """Brute force: follow parents from start until none, unknown, or a repeat."""
    path, found, hops = [start], values.get(start), 0 if values.get(start) is not None else None
    cur = start
    while True:
        nxt = parents.get(cur)
        if nxt is None or nxt not in parents or nxt in path:
            return found, hops, cur
        path.append(nxt)
        if found is None and values.get(nxt) is not None:
            found, hops = values[nxt], len(path) - 1
        cur = nxt


def test_follow_chains_matches_brute_force(spark):
    rows = [(i, i - 1 if i > 1 else None, "P" if i == 1 else None) for i in range(1, 13)]
    rows += [(20, 21, None), (21, 22, "Q"), (22, 20, None)]     # a cycle with one value
    rows += [(30, 30, None)]                                   # a grant that is its own parent
    rows += [(40, 99, None)]                                   # parent not in the table
    rows += [(50, 51, "R"), (51, None, "S")]                   # own value wins over parent's
    nodes = spark.createDataFrame(rows, "id long, parent long, panel string")
    got = {(r.id, r.panel, r.hops, r.root)
           for r in follow_chains(nodes, "id", "parent", "panel").collect()}
    parents = {i: p for i, p, _ in rows}
    values = {i: v for i, _, v in rows}
    want = {(i, *_walk(parents, values, i)) for i, _, _ in rows}
    assert got == want
    assert (12, "P", 11, 1) in got


def _components(pairs):
    """Brute force: union-find over items sharing a group; label = smallest item."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    first = {}
    for item, group in pairs:
        find(item)
        if group in first:
            a, b = find(item), find(first[group])
            parent[max(a, b)] = min(a, b)
        else:
            first[group] = item
    return {(item, find(item)) for item, _ in pairs}


def test_connected_components_match_brute_force(spark):
    pairs = [(f"w{i:02d}", f"g{i}") for i in range(20)]
    pairs += [(f"w{i + 1:02d}", f"g{i}") for i in range(19)]   # a path w00 - w01 - ... - w19
    pairs += [(f"x{i:02d}", "hot") for i in range(30)]         # one group shared by many
    pairs += [("y1", "lonely"), ("y2", "other"), ("y2", "other")]
    memberships = spark.createDataFrame(pairs, "item string, grp string")
    got = {tuple(r) for r in connected_components(memberships, "item", "grp").collect()}
    assert got == _components(pairs)
    assert {c for i, c in got if i.startswith("w")} == {"w00"}


def test_a_long_chain_settles_in_few_rounds(spark, monkeypatch):
    from repotrace.operators import graph
    written = []
    original = graph._Rounds.write

    def counting(self, df, name):
        written.append(name)
        return original(self, df, name)

    monkeypatch.setattr(graph._Rounds, "write", counting)
    n = 40
    pairs = [(f"w{i:02d}", f"g{i}") for i in range(n)] + \
            [(f"w{i + 1:02d}", f"g{i}") for i in range(n - 1)]
    memberships = spark.createDataFrame(pairs[::-1], "item string, grp string")
    got = {tuple(r) for r in connected_components(memberships, "item", "grp").collect()}
    assert got == _components(pairs)
    label_rounds = sum(name.startswith("labels-") for name in written) - 1
    assert label_rounds <= 10 < n


def test_rounds_do_not_shuffle_a_small_table_of_labels(spark, monkeypatch):
    from repotrace.operators import graph
    pairs = [(f"w{i // 2}", f"g{(i + 1) // 2}") for i in range(30)]
    memberships = spark.createDataFrame(pairs, "item string, grp string")
    plans, original = {}, graph._Rounds.write

    def seen(self, df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original(self, df, name)

    monkeypatch.setattr(graph._Rounds, "write", seen)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for few, joins in ((100, 2), (1, 0)):
            monkeypatch.setattr(graph, "FEW_ITEMS", few)
            got = {tuple(r) for r in connected_components(memberships, "item", "grp").collect()}
            assert got == _components(pairs)
            assert plans["labels-1"].count("BroadcastHashJoin") == joins
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_random_links_with_cycles_match_brute_force(spark):
    import random
    chance = random.Random(5)
    rows = [(i, chance.choice([None, 999, *range(60)]), chance.choice([None, None, f"v{i}"]))
            for i in range(60)]
    rows += [(100 + i, 100 + (i + 1) % 7, "far" if i == 6 else None) for i in range(7)]
    rows += [(200 + i, 201 + i if i < 9 else 103, None) for i in range(10)]
    nodes = spark.createDataFrame(rows, "id long, parent long, panel string")
    got = {tuple(r) for r in follow_chains(nodes, "id", "parent", "panel").select(
        "id", "panel", "hops", "root").collect()}
    parents, values = {i: p for i, p, _ in rows}, {i: v for i, _, v in rows}
    assert got == {(i, *_walk(parents, values, i)) for i in parents}


def test_a_chain_of_a_thousand_nodes_settles_in_about_ten_rounds(spark, monkeypatch):
    from repotrace.operators import graph
    rounds = []
    original = graph._Rounds.write_split
    monkeypatch.setattr(graph._Rounds, "write_split", lambda self, df, name, flag: (
        rounds.append(name), original(self, df, name, flag))[1])
    nodes = spark.createDataFrame([(i, i - 1 if i else None, None if i else "P")
                                   for i in range(1000)], "id long, parent long, panel string")
    got = follow_chains(nodes, "id", "parent", "panel")
    assert {tuple(r) for r in got.select("id", "panel", "hops", "root").collect()} == {
        (i, "P", i, 0) for i in range(1000)}
    assert len(rounds) <= 12


def test_repeated_and_missing_ids_keep_their_rows(spark):
    nodes = spark.createDataFrame([(1, None, None), (1, 2, None), (2, None, "P"), (None, 2, None)],
                                  "id long, parent long, panel string")
    got = sorted(map(str, (tuple(r) for r in follow_chains(nodes, "id", "parent", "panel").select(
        "id", "panel", "hops", "root").collect())))
    assert got == sorted(map(str, [(1, "P", 1, 2), (1, "P", 1, 2), (2, "P", 0, 2),
                                   (None, "P", 1, 2)]))
