import random
from collections import defaultdict
from datetime import datetime

from tests.compare import assert_rows
from tests.test_scale import shuffled_columns
from wardset.clinical.recording import with_known_time
from wardset.operators.annotations import TableKeys, annotate_table
from wardset.operators.subgraphs import TemporalGraph, index_nodes


def day(number: int | None) -> datetime | None:
    return number and datetime(2150, 1, number)


def test_index_nodes_without_primary_key_orders_by_time_and_keys_and_keeps_duplicates(
    table, large_scale
):
    rows = [(1, day(1)), *[(1, day(2))] * 200, (2, day(2)), (None, day(2)), (0, None)]
    events = table("code long, at timestamp_ntz", *reversed(rows))
    nodes = index_nodes(
        annotate_table(events, TableKeys(None, {"code": "codes"}, "at"))
    )
    assert_rows(nodes, [(*row, index) for index, row in enumerate(rows)])


def test_three_hop_sample_through_shared_node_matches_brute_force(table):
    rng, days = random.Random(0), [None, *range(1, 9)]
    visits = [(n, rng.randrange(4), day(rng.choice(days))) for n in range(12)]
    events = [
        (
            n,
            rng.randrange(5),
            rng.randrange(13),
            rng.choice([0, 0, 1, None]),
            day(rng.choice(days)),
        )
        for n in range(150)
    ]
    parent_tables = {"person": "people", "visit": "visits", "code": "codes"}
    # Primary keys are sequential from 0, so they also serve as node indices.
    definitions = {
        "people": ("person long", [(n,) for n in range(4)]),
        "codes": ("code long", [(0,), (1,)]),
        "visits": ("visit long, person long, at timestamp_ntz", visits),
        "events": (
            "event long, person long, visit long, code long, at timestamp_ntz",
            events,
        ),
    }
    nodes, times, adjacency = {}, {}, defaultdict(set)
    for name, (schema, rows) in definitions.items():
        key, *other_cols = table(schema).columns
        foreign_keys = {column: parent_tables[column] for column in other_cols[:-1]}
        indexed = table(schema, *rows).selectExpr("*", f"{key} AS node_index")
        nodes[name] = annotate_table(
            indexed, TableKeys(key, foreign_keys, "at" if other_cols else None)
        )
        for index, *values in rows:
            times[name, index] = values[-1] if values else datetime.min
            for parent in zip(foreign_keys.values(), values):
                adjacency[name, index].add(parent)
                adjacency[parent].add((name, index))

    seeds = [(n, day(1 + n % 8), n % 3) for n in range(24)]
    expected = defaultdict(list)
    for seed, seed_time, person in seeds:
        frontier = {("people", person)}
        for hop in (1, 2, 3):
            sampled_edges = []
            for node in frontier:
                candidates = sorted(
                    (times[n], n) for n in adjacency[node] if times.get(n)
                )
                for name in nodes:
                    latest = [
                        n
                        for time, n in candidates
                        if time <= seed_time and n[0] == name
                    ][-3:]
                    sampled_edges += [(node, neighbour) for neighbour in latest]
            for src, dst in sampled_edges:
                expected[seed, hop, src[0], dst[0]].append((src[1], dst[1]))
            frontier = {dst for _, dst in sampled_edges}

    seeds_df = table("id long, at timestamp_ntz, person long", *seeds, (99, None, 0))
    actual = TemporalGraph.of(nodes).sample(seeds_df, "people", hops=3, neighbours=3)
    assert_rows(
        actual,
        [(*key, *map(list, zip(*sorted(edges)))) for key, edges in expected.items()],
    )


def test_node_parents_are_shuffled_as_one_row(table):
    events = table("node_index long, person long, code long", (0, 5, 7), (1, 5, None))
    nodes = {
        "people": annotate_table(
            table("node_index long, id long", (2, 5)), TableKeys("id")
        ),
        "codes": annotate_table(
            table("node_index long, id long", (3, 7)), TableKeys("id")
        ),
        "events": annotate_table(
            events, TableKeys(None, {"person": "people", "code": "codes"})
        ),
    }
    seeds_df = table(
        "id long, at timestamp_ntz, event long", (8, day(1), 0), (9, day(1), 1)
    )
    actual = TemporalGraph.of(nodes).sample(seeds_df, "events", hops=1, neighbours=3)
    expected = [
        (8, "people", [0], [2]),
        (8, "codes", [0], [3]),
        (9, "people", [1], [2]),
    ]
    assert_rows(actual.drop("hop", "src_table"), expected)
    assert {"seed", "src_index", "parent_0", "parent_1"} in shuffled_columns(actual)


def test_deduplicates_edges_from_two_self_referencing_foreign_keys(table):
    rows = [(0, 0, None, None), (1, 1, 0, 0), (2, 2, 1, 0), (3, 3, 2, 9)]
    people = table("node_index long, id long, first long, second long", *rows)
    keys = TableKeys("id", {"first": "people", "second": "people"})
    seeds_df = table(
        "id long, at timestamp_ntz, person long", *[(n, day(1), n) for n in range(4)]
    )
    graph = TemporalGraph.of({"people": annotate_table(people, keys)})
    actual = graph.sample(seeds_df, "people", hops=1, neighbours=3).select(
        "seed", "dst_indices"
    )
    assert_rows(actual, [(0, [1, 2]), (1, [0, 2]), (2, [0, 1, 3]), (3, [2])])


def test_late_arriving_rows_are_sampled_from_one_page_regardless_of_boundaries(
    table, large_scale
):
    rows = [(n, 0, day(1), day(30 - n)) for n in range(29)]
    schema = (
        "node_index long, person long, charttime timestamp_ntz, storetime timestamp_ntz"
    )
    keys = TableKeys(None, {"person": "people"}, "charttime")
    events = {"chartevents": annotate_table(table(schema, *rows), keys)}
    nodes = {
        "people": annotate_table(
            table("node_index long, id long", (0, 0)), TableKeys("id")
        ),
        "events": with_known_time(events, "chartevents"),
    }
    seeds_df = table(
        "id long, at timestamp_ntz, node long", *[(n, day(n), 0) for n in range(1, 32)]
    )
    actual = TemporalGraph.of(nodes).sample(seeds_df, "people", hops=1, neighbours=3)
    expected = [
        (n, [row[0] for row in rows if row[3] <= day(n)][:3]) for n in range(2, 32)
    ]
    assert_rows(actual.select("seed", "dst_indices"), expected)
    assert sum({"seed", "page"} <= columns for columns in shuffled_columns(actual)) == 1


def test_unsampled_children_are_not_rewritten(spark, table, large_scale, monkeypatch):
    events = spark.range(5_000).selectExpr("id AS node_index", "0L AS person")
    nodes = {
        "people": annotate_table(
            table("node_index long, id long", (0, 0)), TableKeys("id")
        ),
        "events": annotate_table(events, TableKeys(None, {"person": "people"})),
    }
    graph = TemporalGraph.of(nodes)
    written_row_counts = []
    original_write = type(events).write.fget

    def record_write(df):
        written_row_counts.append(df.count())
        return original_write(df)

    monkeypatch.setattr(type(events), "write", property(record_write))
    seeds_df = table("id long, at timestamp_ntz, node long", (7, day(1), 0))
    actual = graph.sample(seeds_df, "people", hops=1, neighbours=3)
    assert_rows(actual.select("seed", "dst_indices"), [(7, [4_997, 4_998, 4_999])])
    assert sum(written_row_counts) < 50
