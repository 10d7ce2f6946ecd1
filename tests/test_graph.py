import random

from picturemill.operators import catalog
from picturemill.operators.graph import connected_components
from picturemill.plans.inputs import Inputs
from tests.support.tables import collect_rows, write_tables


def make_graph_inputs(spark, data_dir, edges, **tables):
    triples = [(*edge, None)[:4] for edge in edges]
    return Inputs(spark, write_tables(data_dir, graph_triples=triples, **tables))


def test_instance_edges_must_come_before_subclass_edges(spark, tmp_path):
    edges = [
        ("class", "P279", "root"),
        ("root", "P279", "class"),
        ("kind", "P31", "class"),
        ("thing", "P31", "kind"),
        ("subclass of an instance", "P279", "kind"),
        ("deep", "P279", "class"),
        ("deep", "P31", "root"),
        ("deeper", "P279", "deep"),
        ("near", "P31", "deep"),
    ]
    assert sorted(
        collect_rows(
            catalog.class_closure(
                make_graph_inputs(spark, tmp_path, edges).table("graph_triples"), "root"
            )
        )
    ) == [
        ("class", 1, True),
        ("deep", 1, True),
        ("deeper", 3, True),
        ("kind", 2, False),
        ("near", 2, False),
        ("root", 0, True),
        ("thing", 3, False),
    ]


def test_class_closure_has_no_depth_limit(spark, tmp_path):
    cycle_edges = [(str((depth + 1) % 70), "P279", str(depth)) for depth in range(70)]
    closure = catalog.class_closure(
        make_graph_inputs(spark, tmp_path, cycle_edges).table("graph_triples"), "0"
    )
    assert set(collect_rows(closure)) == {
        (str(depth), depth, True) for depth in range(70)
    }


def test_catalog_root_and_language_are_configurable(spark, tmp_path):
    edges = [("i", "P31", "pie"), ("i", "P18", "u"), ("i", "P495", "c")]
    edges += [("i", "label", "tarte", "fr"), ("i", "label", "tart", "en")]
    inputs = make_graph_inputs(
        spark,
        tmp_path,
        edges,
        country_labels=[("c", "fr", "Suisse"), ("c", "en", "Switzerland")],
    )
    catalog_df = catalog.build_catalog(
        inputs.table("graph_triples"), inputs.table("country_labels"), "pie", "fr"
    )
    assert collect_rows(catalog_df) == [("i", "u", "c", "tarte", "Suisse")]


def test_connected_components_span_long_chains(spark):
    nodes = random.Random(0).sample(range(600), 600)
    chains = [nodes[:400], nodes[400:598], nodes[598:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (nodes[0], nodes[0]),
        (nodes[1], nodes[0]),
    ]
    components = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert sorted(collect_rows(components)) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
