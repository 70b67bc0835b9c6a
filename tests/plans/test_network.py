from collections import defaultdict

import pytest

from swipewatch.operators import graph as algorithms
from swipewatch.plans import network
from swipewatch.sources.folders import materialize
from tests.support import made_up, model
from tests.support.data import Tables, assert_same_rows, collect_rows


def build_graph(tables, entity_column):
    """Return adjacency sets for the ("card", key) and (entity_column, id) nodes, plus the set of fraud card nodes."""
    neighbours, fraud_nodes = defaultdict(set), set()
    for payment in model.label_payments(tables.card_payments, tables.payment_verdicts):
        card = ("card", payment.card_key)
        entity = (entity_column, getattr(payment, entity_column))
        neighbours[card].add(entity)
        neighbours[entity].add(card)
        if payment.label:
            fraud_nodes.add(card)
    return neighbours, fraud_nodes


def shortest_distances(neighbours, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def expected_groups(tables):
    neighbours, _ = build_graph(tables, "customer_id")
    for node_type, card in neighbours:
        if node_type == "card":
            component = shortest_distances(neighbours, (node_type, card))
            cards = [
                member_id
                for member_type, member_id in component
                if member_type == "card"
            ]
            yield card, min(cards), len(cards), len(component) - len(cards)


def expected_hops(tables):
    neighbours, fraud_nodes = build_graph(tables, "customer_id")
    for node_type, card in neighbours:
        if node_type == "card":
            distances = shortest_distances(neighbours, (node_type, card))
            reachable = [
                (distances[node] // 2, node[1])
                for node in fraud_nodes & distances.keys()
            ]
            yield card, *min(reachable, default=(None, None))


def make_card_chain(path, num_cards):
    """Write synthetic tables that link cards in a single chain, with a fraud card at each end."""
    payments = [
        made_up.payment(
            i, card_key=f"c{i // 2 * 37 % num_cards}", customer_id=f"u{(i + 1) // 2}"
        )
        for i in range(2 * num_cards)
    ]
    verdicts = [
        {
            "verdict_id": i,
            "event_id": payment["event_id"],
            "decided_at": made_up.START,
            "is_fraud": True,
        }
        for i, payment in enumerate([payments[0], payments[-1]])
    ]
    return Tables.write(path, card_payments=payments, payment_verdicts=verdicts)


def test_connected_components(spark, tables):
    assert_same_rows(
        network.linked_card_groups(spark, tables.path), expected_groups(tables)
    )


def test_components_spanning_multiple_arrow_batches(spark, skewed, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    assert_same_rows(
        network.linked_card_groups(spark, skewed.path), expected_groups(skewed)
    )


def test_long_chain_forms_single_component(spark, tmp_path, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    tables = make_card_chain(tmp_path, 300)
    assert_same_rows(
        network.linked_card_groups(spark, tables.path),
        [(f"c{n}", "c0", 300, 301) for n in range(300)],
    )


def test_hops_to_fraud_card(spark, tables):
    assert_same_rows(
        network.hops_to_fraud_card(spark, tables.path), expected_hops(tables)
    )


def test_hops_with_fraud_at_both_ends_of_chain(spark, tmp_path):
    tables = make_card_chain(tmp_path, 21)
    assert_same_rows(
        network.hops_to_fraud_card(spark, tables.path), expected_hops(tables)
    )


def assert_risk_scores(spark, tables, iterations):
    neighbours, fraud_nodes = build_graph(tables, "merchant_id")
    scores = base = {
        node: (node in fraud_nodes) / max(len(fraud_nodes), 1) for node in neighbours
    }
    for _ in range(iterations):
        contribs = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 * base[node] + 0.85 * sum(map(contribs.get, neighbours[node]))
            for node in neighbours
        }
    merchants = [node for node in neighbours if node[0] == "merchant_id"]
    rows = collect_rows(network.merchant_risk_spread(spark, tables.path, iterations))
    assert_same_rows(
        [row[:2] for row in rows],
        [(node[1], len(neighbours[node])) for node in merchants],
    )
    assert {name: risk for name, _, risk in rows} == pytest.approx(
        {node[1]: scores[node] for node in merchants}
    )


def test_risk_propagation(spark, tables):
    assert_risk_scores(spark, tables, 10)


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_risk_propagation_with_few_iterations(spark, odd, steps):
    assert_risk_scores(spark, odd, steps)


def test_each_hop_joins_fewer_edges(spark, tmp_path, monkeypatch):
    materialized = defaultdict(list)

    def materialize_spy(df, label):
        materialized[label].append(materialize(df, label))
        return materialized[label][-1]

    monkeypatch.setattr(algorithms, "materialize", materialize_spy)
    network.hops_to_fraud_card(spark, make_card_chain(tmp_path, 6).path)
    assert [edges_df.count() for edges_df in materialized["links"]] == [10, 6, 2]
