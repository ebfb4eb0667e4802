"""Check that approximate results are within their error bounds of the exact values."""

from __future__ import annotations

from collections import Counter

from martflow.plans import analytics, lineage, shop_sql
from tests.brute_force.common import column_adjacency, shortest_distances, group_by_key
from tests.helpers import read_table, run_sql


def _assert_close(pairs, always: tuple, mostly: tuple) -> None:
    """Assert that all (estimate, exact) pairs meet ``always`` and at least 95% meet ``mostly``.

    Each bound is a (relative, absolute) tolerance pair; the larger allowance applies.
    An estimate must be zero if and only if the exact value is zero.
    """

    def check_tolerance(rel_tol: float, abs_tol: int) -> list:
        return [
            abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
            for estimate, exact in pairs
        ]

    assert all(check_tolerance(*always))
    assert sum(check_tolerance(*mostly)) >= 0.95 * len(pairs)
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)


def test_approx_distinct_customers_within_error_bounds(spark, data_dir):
    dated_orders = [
        order for order in read_table(data_dir, "raw_orders") if order.order_date
    ]
    orders_by_period = {
        **group_by_key(dated_orders, lambda order: ("day", order.order_date)),
        **group_by_key(
            dated_orders, lambda order: ("month", order.order_date.replace(day=1))
        ),
        ("all", None): dated_orders,
    }
    rows = analytics.approx_distinct_customers(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(orders_by_period.keys())
    pairs = []
    for row in rows:
        assert row.orders_count == sum(
            order.id is not None for order in orders_by_period[row[:2]]
        )
        pairs.append(
            (
                row.customers_estimate,
                len({o.user_id for o in orders_by_period[row[:2]]} - {None}),
            )
        )
    _assert_close(pairs, always=(0.15, 2), mostly=(0.05, 1))


def test_approx_order_value_quantiles_within_error_bounds(spark, data_dir):
    orders = run_sql(data_dir, shop_sql.PUBLIC_ORDERS)[1]
    orders_by_month = group_by_key(
        orders, lambda order: order[2] and order[2].replace(day=1)
    )
    rows = analytics.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == len(orders_by_month)
    for month, order_count, *estimates in rows:
        amounts = [order[4] for order in orders_by_month[month]]
        assert order_count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.002) * order_count
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.002) * order_count
            )


def test_approx_hot_keys_within_error_bounds(spark, data_dir):
    hot_keys_by_column = group_by_key(
        analytics.approx_hot_keys(spark, data_dir).collect(), lambda row: row[0]
    )
    for name in ("raw_payments.orderid", "raw_orders.user_id"):
        table, column = name.split(".")
        counts = Counter(getattr(row, column) for row in read_table(data_dir, table))
        del counts[None]
        total, keys = counts.total(), [
            row.key_value for row in hot_keys_by_column[name]
        ]
        assert len(set(keys)) == len(keys)
        assert set(keys) >= {
            key for key, count in counts.items() if count >= 0.002 * total
        }
        for _, key, total_rows, estimate in hot_keys_by_column[name]:
            assert total_rows == total and counts[key] >= 0.001 * total
            assert abs(estimate - counts[key]) <= 0.001 * total


def test_approx_blast_radius_within_error_bounds(spark, data_dir):
    graph = column_adjacency(data_dir)
    rows = lineage.approx_blast_radius(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(set(graph).union(*graph.values()))
    assert all(row.direct_readers == len(graph[row[:2]] - {row[:2]}) for row in rows)
    assert all(row.reach_estimate == 0 for row in rows if not row.direct_readers)
    pairs = [
        (row[3], len(shortest_distances(graph, row[:2])))
        for row in rows
        if row.direct_readers
    ]
    _assert_close(pairs, always=(0.3, 3), mostly=(0.1, 1))
