"""Test reports on a small synthetic dataset against hand-calculated results."""

from datetime import date

import pytest

from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    make_sale,
    stored,
    write_tables,
)
from tillsight.plans.customers import feature_drift, net_customer_spend
from tillsight.plans.retention import (
    churn_limit_outcomes,
    cohort_retention,
    spend_at_risk,
)
from tillsight.plans.sales import net_weekly_revenue


def make_purchase(customer_id, month_day, quantity, price=10.0, **overrides):
    return make_sale(
        customer_id,
        f"2024-{month_day} 10:00:00",
        quantity=quantity,
        unit_price=price,
        **overrides,
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write sample tables where recency on 1 May is 21 days for ann, 102 for bob and 76 for cy.

    The single-tree churn model predicts a risk of 1/4 for recency up to 60 days and 3/4 otherwise.
    """
    saved_at = parse_timestamp("2024-01-01")
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        transactions_raw=[
            make_purchase("ann", "01-10", 100),
            make_purchase("ann", "04-10", 20),
            make_purchase("ann", "04-11", -30),
            make_purchase("bob", "01-20", 4),
            make_purchase("cy", "02-15", 2),
            make_purchase("dee", "02-15", -1),
        ],
        cluster_models=[
            (1, saved_at, [1.0, 1.0, 1.0], [[0.0, 0.0, 0.0], [0.0, 0.0, 1000.0]])
        ],
        tree_models=[(1, "churn", saved_at, ["0", "1"])],
        tree_nodes=[
            (1, 0, 0, 0, 60.0, 1, 2, [4, 4]),
            (1, 0, 1, -1, 0.0, -1, -1, [3, 1]),
            (1, 0, 2, -1, 0.0, -1, -1, [1, 3]),
        ],
    )


def test_cohort_retention(spark, shop):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert_same_rows(
        cohort_retention(spark, shop),
        [
            (january, 0, 2, 1040.0, 2, 1.0),
            (january, 3, 1, 200.0, 2, 0.5),
            (february, 0, 1, 20.0, 1, 1.0),
        ],
    )


def test_churn_limit_outcomes(spark, shop):
    # Only ann made a repeat purchase, after 91 days.
    outcomes_df = churn_limit_outcomes(spark, shop).filter(
        "churn_days IN (60, 90, 180)"
    )
    assert_same_rows(
        outcomes_df, [(60, 1, 2, 1 / 3), (90, 1, 1, 0.5), (180, 0, 0, None)]
    )


def test_spend_at_risk(spark, shop):
    assert_same_rows(
        spend_at_risk(spark, shop),
        [
            (1, "Standard", 1, 0.25, 1200.0, 300.0),
            (0, "At-Risk/Churned", 1, 0.75, 40.0, 30.0),
            (0, "Standard", 1, 0.75, 20.0, 15.0),
        ],
    )


def test_feature_drift(spark, shop):
    # Spend bins have upper bounds 31, 63, 1023 and 2047; ann moves from the third to the fourth.
    assert_same_rows(
        feature_drift(spark, shop).filter("feature = 'monetary'").drop("feature"),
        [
            (date(2024, 2, 1), 2, 520.0, 2 / 3),
            (date(2024, 3, 1), 3, 1060 / 3, 1 / 3),
            (date(2024, 4, 1), 3, 1060 / 3, 1 / 3),
            (date(2024, 5, 1), 3, 420.0, 0.0),
        ],
    )


def test_net_customer_spend(spark, shop):
    assert_same_rows(
        net_customer_spend(spark, shop),
        [
            ("ann", 1200.0, 1, 900.0, "Standard", "New Customer"),
            ("bob", 40.0, 0, 40.0, "At-Risk/Churned", "At-Risk/Churned"),
            ("cy", 20.0, 0, 20.0, "Standard", "Standard"),
        ],
    )


def test_returns_are_matched_to_sales_in_lifo_order(spark, tmp_path, out_dir):
    transactions = [
        make_purchase("ann", "01-01", -1, invoice_no="too early"),
        make_purchase("ann", "01-02", 5, invoice_no="first"),
        make_purchase("ann", "01-08", 3, invoice_no="second"),
        make_purchase("ann.0", "01-08", -1, invoice_no="at once"),
        make_purchase("ann", "01-15", -4, invoice_no="across"),
        make_purchase("ann", "01-15", -4, invoice_no="across"),
        make_purchase("ann", "01-16", -2, price=9.0, invoice_no="other price"),
        make_purchase("ann", "01-17", -4, invoice_no="too many"),
        make_purchase("bob", "01-02", 2, price=None),
        make_purchase("bob", "01-03", -2, price=None),
    ]
    weekly_df = net_weekly_revenue(
        spark, write_tables(tmp_path, transactions_raw=transactions), out_dir
    )
    assert_same_rows(
        weekly_df,
        [
            (date(2024, 1, 1), 50.0, 5, 50.0, 0.0, 3, 10.0),
            (date(2024, 1, 8), 30.0, 3, 30.0, 0.0, 0, 0.0),
            (date(2024, 1, 15), 0.0, 0, 0.0, 0.0, 3, 28.0),
        ],
    )
    assert_same_rows(
        stored(spark, out_dir, "return_matches").select(
            "return_invoice", "sale_invoice", "units"
        ),
        [
            ("at once", "second", 1),
            ("across", "second", 2),
            ("across", "first", 2),
            ("too many", "first", 3),
        ],
    )
