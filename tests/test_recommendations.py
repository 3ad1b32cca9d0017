"""Test product recommendations against brute-force references and held-out store-product pairs."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from shelfledger.assortment.recommendations import top_unstocked_products
from shelfledger.assortment.tastes import _learn_tastes, recommend_products
from tests.support import frame, rows

SUBTOTAL_SCHEMA = (
    "store int, brand int, description string, units int, profit_cents bigint"
)
STOCK_SCHEMA = "store int, brand int, description string, on_hand int"


def test_candidates_are_top_unstocked_products_by_peer_profit(spark):
    rng = random.Random(1)
    coverage = {1: 1.0, 2: 0.98, 3: 0.9, 4: 0.5, 5: 0.0, 6: 0.6, 7: 0.6, 8: 0.2}
    members = [(store, 1 if store < 7 else 2) for store in coverage] + [(1, 3), (8, 3)]
    store_brand_pairs = [(store, brand) for store in coverage for brand in range(400)]
    sales = {
        pair: rng.randint(-20, 50)
        for pair in store_brand_pairs
        if rng.random() < coverage[pair[0]]
    }
    stock = {
        pair: rng.choice([0, 3, None]) for pair in rng.sample(store_brand_pairs, 300)
    }

    expected = []
    for store, segment in sorted(members):
        peers = [peer for peer, peer_segment in members if peer_segment == segment]
        unstocked = [
            brand
            for brand in range(400)
            if (store, brand) not in sales and not stock.get((store, brand))
        ]
        profits = {
            brand: sum(sales.get((peer, brand), 0) for peer in peers)
            for brand in unstocked
        }
        ranked = sorted(
            (-cents, brand) for brand, cents in profits.items() if cents > 0
        )
        expected += [
            (store, segment, rank, brand, -cents)
            for rank, (cents, brand) in enumerate(ranked[:10], 1)
        ]

    subtotals = [(*pair, "Gin", 1, cents) for pair, cents in sales.items()] + [
        (1, 0, None, 1, 9),
        (2, 0, None, 1, 9),
    ]
    candidates = top_unstocked_products(
        frame(spark, SUBTOTAL_SCHEMA, subtotals),
        frame(
            spark,
            STOCK_SCHEMA,
            [(*pair, "Gin", on_hand) for pair, on_hand in stock.items()],
        ),
        frame(spark, "store int, segment int", members),
        count=10,
    )
    assert (
        rows(candidates, "store", "segment", "rank_in_group", "brand", "profit")
        == expected
    )


def test_holdout_recall_beats_top_profit_baseline(spark):
    # Each store cluster mostly sells its own 100 products. The last cluster has only two stores; store 99 has no sales.
    rng = random.Random(2)
    clusters = [0] * 14 + [1] * 12 + [2] * 10 + [3] * 2
    sales = {
        (store, brand): rng.randint(100, 200)
        for store, cluster in enumerate(clusters)
        for brand in range(400)
        if rng.random() < (0.8 if brand // 100 == cluster else 0.03)
    }
    holdout = set(rng.sample(sorted(sales), len(sales) // 5))
    train = {pair: cents for pair, cents in sales.items() if pair not in holdout}
    subtotals = frame(
        spark,
        SUBTOTAL_SCHEMA,
        [(*pair, "Gin", 5, cents) for pair, cents in train.items()],
    )
    recs = set(
        rows(
            recommend_products(
                subtotals, frame(spark, STOCK_SCHEMA, [(99, 0, "Gin", 1)])
            ),
            "store",
            "brand",
        )
    )

    brand_profits = sum(
        (Counter({brand: cents}) for (_, brand), cents in train.items()), Counter()
    )
    ranked_candidates = (
        [
            (store, brand)
            for brand, _ in brand_profits.most_common()
            if (store, brand) not in train
        ]
        for store in range(38)
    )
    baseline_recs = {pair for pairs in ranked_candidates for pair in pairs[:10]}
    assert len(recs & holdout) > 2 * len(baseline_recs & holdout)
    assert not recs & {*train, (99, 0)}
    assert Counter(store for store, _ in recs) == dict.fromkeys([*range(38), 99], 10)


def test_store_in_multiple_segments_gets_candidates_per_segment(spark):
    subtotals = frame(
        spark, SUBTOTAL_SCHEMA, [(1, 1, "Gin", 1, 50), (2, 2, "Gin", 1, 50)]
    )
    members = frame(spark, "store int, segment int", [(1, 1), (2, 2), (3, 1), (3, 2)])
    candidates = top_unstocked_products(
        subtotals, frame(spark, STOCK_SCHEMA, [(3, 9, "Gin", 1)]), members, count=1
    )
    assert rows(candidates, "store", "segment", "brand") == [(3, 1, 1), (3, 2, 2)]


def test_recommendations_match_exhaustive_scoring(spark, monkeypatch):
    # Products 200 and up have a high profit but sell in only one store, so their total profit is lower than the rest.
    rng, factors = random.Random(3), []
    store_brand_pairs = [
        (store, brand)
        for store in range(20)
        for brand in range(200)
        if rng.random() < 0.5
    ]
    sales = {pair: rng.randint(300, 400) for pair in store_brand_pairs}
    sales |= {
        (rng.randrange(20), brand): rng.randint(900, 1400) for brand in range(200, 1200)
    }

    def fit_and_capture_factors(interactions, stores, products):
        store_factors, product_factors = _learn_tastes(interactions, stores, products)
        factors.append(
            dict(
                stores.join(store_factors, "store_no")
                .select("store", "store_taste")
                .collect()
            )
        )
        factors.append(
            dict(
                products.join(product_factors, "product_no")
                .select("brand", "product_taste")
                .collect()
            )
        )
        return store_factors, product_factors

    def round_half_up(value: float, unit: str) -> float:
        return float(Decimal(repr(value)).quantize(Decimal(unit), ROUND_HALF_UP))

    monkeypatch.setattr(
        "shelfledger.assortment.tastes._learn_tastes", fit_and_capture_factors
    )
    subtotals = frame(
        spark,
        SUBTOTAL_SCHEMA,
        [(*pair, "Gin", 5, cents) for pair, cents in sales.items()],
    )
    recs = recommend_products(
        subtotals, frame(spark, STOCK_SCHEMA, [(99, 200, "Gin", 1)])
    )

    expected, (store_vectors, product_vectors) = [], factors
    for store in [*range(20), 99]:
        scores = []
        for brand, product_vector in product_vectors.items():
            if (store, brand) not in sales and (store, brand) != (99, 200):
                dot_product = sum(
                    (
                        np.float32(store_vectors.get(store, 0))
                        * np.float32(product_vector)
                    ).tolist()
                )
                profits = [
                    sales[peer, brand] for peer in range(20) if (peer, brand) in sales
                ]
                affinity = round_half_up(min(max(dot_product, 0.01), 1.0), "0.0001")
                scores.append(
                    (-round_half_up(affinity * sum(profits) / len(profits), "1"), brand)
                )
        expected += [
            (store, rank, brand, -cents / 100)
            for rank, (cents, brand) in enumerate(sorted(scores)[:10], 1)
        ]
    assert rows(recs, "store", "rank_in_store", "brand", "expected_profit") == expected
