"""Synthetic test data covering boundary conditions and deliberately malformed records."""

from datetime import date

from tests.helpers import EXPORT_HEADER, parse_timestamp, make_sale

NAN, INF = float("nan"), float("inf")
BOM = "\ufeff"
LONG_TEXT = 'LONG, "QUOTED" ' * 3000
LATE_LOAD_TIME = "2024-06-20 09:00:00"

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " BLUE MUG ",
    "blue mug",
    'MUG 9"',
    '"',
    '""',
    '"A", B',
    "A\\B\\",
    'A\\"B',
    "CRÈME",
    "CRE\u0300ME",
    "\U0001f375 小",
    "\uff5e",
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\ttab",
    "#hash",
    "null",
    "\\N",
    BOM + "marked",
    LONG_TEXT,
)
INVALID_DATES = (
    None,
    "",
    "########",
    "04/03/2024 10:00",
    "2023-02-29 10:00:00",
    "2024-03-04",
    "2024-3-4 10:00:00",
    "2024-03-04T10:00:00",
    "2024-03-04 24:00:00",
    "2024-03-04 10:00:60",
    "2024-03-04 10:00:00.5",
    " 2024-03-04 10:00:00",
    "2024-03-04 10:00:00\n",
    "0000-03-04 10:00:00",
)


def _make_customer_sales(customer, last_purchase_date, line_count, total_spend):
    """Build sales rows for one customer with the exact line count and total spend given."""
    return [
        make_sale(
            customer,
            f"{last_purchase_date} 12:00:00",
            invoice_no=f"{customer}-{i}",
            unit_price=price,
        )
        for i, price in enumerate([total_spend] + [0.0] * (line_count - 1))
    ]


def _make_transactions():
    # The latest sale is in June 2024, so the report date is 2024-07-01.
    dates_by_recency = {
        29: "06-02",
        30: "06-01",
        60: "05-02",
        61: "05-01",
        89: "04-03",
        90: "04-02",
    }
    rfm_boundary_rows = [
        row
        for recency, day in dates_by_recency.items()
        for frequency in (4, 5, 29, 30)
        for spend in (999.999, 1000.0, 7999.999, 8000.0)
        for row in _make_customer_sales(
            f"r{recency}f{frequency}m{spend}x", f"2024-{day}", frequency, spend
        )
    ]
    return [
        *rfm_boundary_rows,
        # Duplicates: exact, late-arriving, and with the alternate customer ID format.
        *(make_sale(), make_sale(), make_sale(loaded=LATE_LOAD_TIME), make_sale("1")),
        *(
            make_sale(customer)
            for customer in (None, "", ".0", " ", "1.0.0", "1.00", "1.0\n", "é.0")
        ),
        *(make_sale("2", description=text) for text in EDGE_CASE_TEXTS),
        *(
            make_sale("2", invoice_no=text, country=text, stock_code=text)
            for text in EDGE_CASE_TEXTS[:-1]
        ),
        *(
            make_sale("3", invoice_date, loaded=LATE_LOAD_TIME)
            for invoice_date in INVALID_DATES
        ),
        *(
            make_sale("4", quantity=quantity)
            for quantity in (None, 0, -3, 2_147_483_647, 2_147_483_646)
        ),
        *(make_sale("5", unit_price=price) for price in (None, NAN, INF, -INF)),
        *(make_sale("6", unit_price=price) for price in (0.0, -0.0, -12.5, 1e-7)),
        # Totals that are exact ties when rounded to three decimal places.
        *(make_sale("7", unit_price=price) for price in (0.1, 0.2, 0.7005)),
        make_sale("8", unit_price=-1.0005),
        *(
            make_sale(
                "9", invoice_no=None, stock_code=None, description=None, country=None
            ),
        )
        * 2,
        make_sale(None, None, loaded=LATE_LOAD_TIME, quantity=None, unit_price=None),
        # Week, month and year boundaries, a leap day, and a time in some zones' DST gap.
        *(
            make_sale("10", invoice_date, invoice_no=invoice_date)
            for invoice_date in (
                "2023-12-31 23:59:59",
                "2024-01-01 00:00:00",
                "2024-02-29 23:59:59",
                "2024-03-01 00:00:00",
                "2024-03-10 02:30:00",
            )
        ),
        make_sale("11", "2024-06-30 23:59:59", country=None, stock_code=None),
        # Purchase gaps of 60 and 61 days, and a longer gap split by a late-arriving row.
        *(
            make_sale("12", f"{day} 08:00:00")
            for day in ("2023-09-01", "2023-10-31", "2023-12-31")
        ),
        *(make_sale("13", f"{day} 08:00:00") for day in ("2023-08-01", "2024-02-01")),
        make_sale("13", "2023-09-15 08:00:00", loaded=LATE_LOAD_TIME),
        # Load times at and just past the late-arrival thresholds.
        make_sale("14", "2024-01-08 00:00:00", loaded="2024-01-09 00:00:00"),
        make_sale(
            "14", "2024-01-08 00:00:00", loaded="2024-01-09 00:00:00.000001", quantity=2
        ),
        make_sale("14", "2024-01-09 00:00:00", loaded="2024-01-21 23:59:59"),
        make_sale("14", "2024-01-10 00:00:00", loaded="2024-01-22 00:00:00"),
        make_sale(
            "15", "2024-01-16 00:00:00", loaded="2024-04-01 23:59:59", unit_price=None
        ),
        make_sale("16", "2024-01-23 00:00:00", loaded="2024-04-02 00:00:00"),
        # The latest row has a null country, and the other two tie on timestamp.
        *(make_sale("17", country=country) for country in ("Zed", "arland")),
        make_sale("17", "2024-03-05 10:00:00", country=None),
        make_sale("18", "2024-03-09 10:00:00", stock_code="SATURDAY", description=None),
    ]


def _make_export_files():
    def make_line(
        quantity="2",
        price="1.5",
        description="RED CUP",
        invoice_date="2024-05-06 07:08:09",
    ):
        return f"200,CUP,{description},{quantity},{invoice_date},{price},21.0,Arland"

    int32_boundaries = ("2147483647", "2147483648")
    quantities = (
        "",
        '"3"',
        "+3",
        "-3",
        "007",
        " 3",
        "1.0",
        "two",
        *int32_boundaries,
        "\u0663",
    )
    prices = (
        "",
        '""',
        ".5",
        "5.",
        "1e2",
        "1e999",
        "NaN",
        "inf",
        "1.5d",
        "0x1",
        " 1.5",
        "¤4.20",
    )
    descriptions = (
        '"A, ""B"""',
        'CUP 9"',
        '"back\\"',
        ' "spaced"',
        '""',
        "a\rb",
        '"open',
        '"a"b',
        "\x00",
    )
    quoted_long_text = '"' + LONG_TEXT.replace('"', '""') + '"'
    mixed_csv = "\n".join(
        [
            BOM + EXPORT_HEADER,
            make_line(),
            "",
            *(make_line(quantity=quantity) for quantity in quantities),
            EXPORT_HEADER,
            *(make_line(price=price) for price in prices),
            *(
                make_line(description=text)
                for text in (*descriptions, quoted_long_text)
            ),
            *(
                make_line("x", "x"),
                make_line() + ",extra",
                "200,CUP",
                " ",
                ",,,,,,,",
                "#" + make_line(),
            ),
            *(
                BOM + make_line(),
                make_line(invoice_date="06/05/2024 07:08"),
                make_line(),
            ),
            "100,MUG,BLUE MUG,1,2024-03-04 10:00:00,2.5,1.0,Arland",
            ",,,1,2024-03-04 10:00:00,2.5,9,",
        ]
    )
    valid_csv = f"{EXPORT_HEADER}\n{make_line()}\n{make_line('9')}\n"
    return [
        ("mixed file.csv", parse_timestamp("2024-05-07"), mixed_csv),
        ("b.csv", parse_timestamp("2024-05-08"), valid_csv),
        ("a+again.csv", parse_timestamp("2024-06-08"), valid_csv),
        ("c.csv", parse_timestamp("2024-05-08"), valid_csv),
        ("windows.csv", parse_timestamp("2024-05-09"), valid_csv.replace("\n", "\r\n")),
        ("header only.csv", parse_timestamp("2024-05-10"), EXPORT_HEADER),
        ("empty.csv", parse_timestamp("2024-05-11"), ""),
        ("empty too.csv", parse_timestamp("2024-05-12"), ""),
    ]


def _make_forecast_files():
    header = "ds,yhat,yhat_lower,yhat_upper"
    lines = (
        header,
        "2024-02-26,1,0,2",
        "2024-03-04,5,1,9",
        "2024-03-04,6,,9",
        "2024-03-04,n/a,1,9",
        "2024-03-05,7,n/a,NaN",
        "2024-03-11,-2.5,0,0",
        "2024-03-18,1e1,1,",
        "2024-06-24,3,1,9",
        "2024-07-01,3,1,9",
        *("2024-02-30,1,1,1", "2024-3-25,1,1,1", "NaT,1,1,1", "2024-04-01,1,1", ""),
        *("2024-04-08,1,1,1,1", "2024-04-15,inf,1,1", '2024-04-22,"1",1,1'),
    )
    return [
        ("mug-1.csv", "MUG", date(2024, 2, 26), "\n".join(lines)),
        ("mug-2.csv", "MUG", date(2024, 2, 26), "\r\n".join(lines[:4]) + "\r\n"),
        ("mug-3.csv", "MUG", date(2024, 3, 1), header),
        ("lower.csv", "mug", date(2024, 1, 1), "2024-03-04,5,,"),
        ("empty.csv", "CUP", date(2024, 1, 1), ""),
    ]


def _make_tracking_files():
    def make_meta_yaml(name="RandomForest", status=3, end="1704067260500", extra=""):
        return (
            f"end_time: {end}\nlifecycle_stage: active\nrun_name: {name}\n"
            f"start_time: 1704067200000\nstatus: {status}\ntags: []\nuser_id: ''\n{extra}"
        )

    metric_lines = (
        "1 0.5 2",
        "1 0.5 2",
        "1 0.50 2",
        "2 nan 3",
        "2 nan 3",
        "3 inf",
        "4 -inf -1",
        "",
    )
    malformed_lines = (
        "5",
        "5 None 1",
        "5  1 1",
        "5 1 1 1",
        "5 1 1.5",
        "x 1 1",
        "5 NaN 1",
        "5 1 ",
    )
    return [
        ("0/r1/meta.yaml", make_meta_yaml()),
        ("0/r2/meta.yaml", make_meta_yaml("'Tree: try ''2'''", status=4)),
        ("0/new/meta.yaml", make_meta_yaml("''", status=9, end="null")),
        (
            "0/twice/meta.yaml",
            make_meta_yaml(
                end="soon", extra="run_name: Other\nstatus: 3\n run_name: x"
            ),
        ),
        ("10/moved/meta.yaml", make_meta_yaml(status="'2'")),
        ("9/moved/meta.yaml", make_meta_yaml(status="'2'")),
        ("0/cut/meta.yaml", "run_name: Cut\nold_status: 3\nstatus:"),
        ("0/cut/params/depth", "5"),
        ("0/lost/metrics/auc", "1 0.5 0"),
        (
            "0/r1/metrics/cv/accuracy",
            "\n".join((*metric_lines, *malformed_lines, "9" * 18 + " 1 1")),
        ),
        ("0/r1/params/data/country", " two\nlines\n"),
        ("0/r1/params/empty", ""),
        ("0/r1/tags/meta.yaml", "status: 1"),
        ("0/r1/artifacts/metrics/summary.txt", "1 1 1"),
        ("0/r1/artifacts/config.json", '{"Tree": {"depth": [2, 1]}}'),
        ("0/meta.yaml", "status: 3"),
    ]


def _make_run_tables():
    start = parse_timestamp("2024-01-01")
    end = parse_timestamp("2024-01-01 00:01:00.5")
    next_day = parse_timestamp("2024-01-02")

    def make_run(
        run_id,
        name,
        experiment="0",
        status="FINISHED",
        stage="active",
        times=(start, end),
    ):
        return (run_id, experiment, name, status, stage, None, *times)

    def make_metric_series(run_id, metric, *values):
        steps = enumerate(values, start=2)
        return [
            (run_id, metric, value, k, start) for k, value in steps if value is not None
        ]

    return {
        "experiments": [
            ("0", "Main", "active"),
            ("1", "Old", "deleted"),
            ("2", "New", "active"),
        ],
        "tracked_runs": [
            make_run("r1", "RandomForest"),
            make_run("r2", "decisionTREE", status="RUNNING", times=(start, None)),
            make_run("r3", "randomforest"),
            make_run("r4", "RandomForest "),
            make_run("r5", None),
            make_run("r6", ""),
            make_run("r7", "DECİSIONTREE", experiment="7"),
            make_run("r8", "RandomForest", stage="deleted"),
            make_run("s1", "Customer_Clustering", times=(next_day, None)),
            make_run("s2", "Customer_Clustering", times=(next_day, None)),
            make_run("s3", "Customer_Clustering", experiment="1"),
            make_run(
                "s4", "Customer_Clustering", experiment="1", times=(next_day, None)
            ),
        ],
        "run_metrics": [
            *((f"r{i}", "accuracy", 0.9, 0, start) for i in range(1, 9)),
            ("r1", "accuracy", 0.9, 0, start),
            ("r2", "accuracy", 0.1, 0, next_day),
            ("r2", "accuracy", 0.2, 0, next_day),
            ("r4", "accuracy", 0.99, -1, next_day),
            ("r1", "Accuracy", 0.3, 5, start),
            *(("r5", "auc", value, 1, start) for value in (NAN, NAN, INF, 0.5)),
            ("r5", "auc", 0.7, 0, next_day),
            ("r6", "auc", -0.0, 0, start),
            ("r1", "auc", 0.0, 0, start),
            ("unknown", "auc", 1.0, 0, start),
            *make_metric_series("s1", "WCSS", 100.0, 40.0, NAN, None, 30.0, 45.0),
            *make_metric_series("s1", "silhouette_score", None, 0.7, 0.7, 0.5, INF),
            *make_metric_series("s2", "WCSS", 5.0, 5.0, 5.0),
            *make_metric_series("s3", "WCSS", 9.0, 3.0, -INF),
            *make_metric_series("s4", "silhouette_score", 0.1, 0.2, 0.3),
            *make_metric_series("above", "WCSS", 10.0, 9.5, 9.0, 1.0),
        ],
        "run_params": [
            ("r1", "max_depth", "5"),
            ("r3", "max_depth", "5"),
            ("r4", "max_depth", "5.0"),
            ("r2", "max_depth", "5"),
            ("r5", "model_type", ""),
            ("s1", "optimal_k", "3"),
            ("unknown", "optimal_k", "4"),
        ],
        "run_tags": [
            ("r1", "a", None),
            ("r1", "a.b", "two\nlines"),
            ("r1", "A", ""),
            ("r1", "odd `name`, (too)", "x"),
            ("r2", "tracker.log-model.history", "[]"),
        ],
    }


def _make_model_tables():
    earlier_ts = parse_timestamp("2023-01-01")
    later_ts = parse_timestamp("2023-02-01")
    divisors = [30.0, 10.0, 4000.0]
    labels = ["Standard", "Champion", "Unheard of"]

    def make_leaf(model_id, tree_id, node_id, *class_counts):
        return (model_id, tree_id, node_id, -1, 0.0, -1, -1, list(class_counts))

    return {
        "cluster_models": [
            (1, later_ts, divisors, [[1.0, 1.0, 1.0], [1.0, 1.0, 1.0]]),
            (
                2,
                later_ts,
                divisors,
                [[1, 0.5, 2], [3, 0, 0], [1, 0.5, 2], [1, 3, 2], [-99, -99, -99]],
            ),
            (3, earlier_ts, [1.0, 1.0, 1.0], [[0.0, 0.0, 0.0], [0.0, 0.0, 2000.0]]),
        ],
        "tree_models": [
            (1, "segment", later_ts, labels),
            (2, "segment", later_ts, labels),
            (3, "churn", later_ts, ["1", "0"]),
            (4, "churn", earlier_ts, ["0", "1"]),
        ],
        "tree_nodes": [
            make_leaf(1, 0, 0, 1, 1, 1),
            (2, 0, 0, 2, 7999.999, 7, 4, [1, 1, 1]),
            make_leaf(2, 0, 7, 2, 0, 1),
            make_leaf(2, 0, 4, 0, 5, 0),
            (2, 5, 0, 0, 29.0, 2, 1, [1, 1, 1]),
            make_leaf(2, 5, 1, 1, 0, 0),
            make_leaf(2, 5, 2, 0, 0, 7),
            (3, 0, 0, 1, 4.0, 1, 2, [1, 1]),
            make_leaf(3, 0, 1, 1, 1023),
            make_leaf(3, 0, 2, 2, 1),
            make_leaf(4, 0, 0, 3, 4),
        ],
    }


def _make_order_tables():
    quantities = (2.0, 2.0, 2.9, -2.9, 0.0, None, NAN, INF, 2147483647.5, 2147483648.0)
    purchase_ts = parse_timestamp("2024-01-31 23:59:59")
    return {
        "lineitem": [
            *((1, 1, quantity, 10.0) for quantity in quantities),
            *((2, 99, 1.0, price) for price in (None, NAN, INF)),
            *((order_key, None, 1.0, 1.0) for order_key in (3, 4, 5)),
        ],
        "orders": [
            (1, 1, purchase_ts),
            (2, 2, None),
            (3, None, purchase_ts),
            (4, 99, purchase_ts),
        ],
        "customer": [(1, 0), (2, 99)],
        "nation": [(0, "ARLAND")],
        "part": [(1, " odd part ")],
        "events": [
            *(
                (1, purchase_ts, 1, "purchase", 2.5, props)
                for props in (None, None, "{}")
            ),
            *(
                (2, parse_timestamp("2023-12-03"), 2, "purchase", value, None)
                for value in (None, NAN, NAN, INF)
            ),
            (3, parse_timestamp("2023-12-02"), 3, "purchase", -1.0, None),
            (4, parse_timestamp("2024-05-01"), None, "purchase", 1.0, None),
            (5, None, 4, "purchase", 1.0, None),
            (6, parse_timestamp("2024-05-01"), 5, "Purchase", 1.0, None),
        ],
    }


def make_edge_case_tables():
    """Return edge-case rows for every input table, keyed by table name."""
    return {
        "transactions_raw": _make_transactions(),
        "export_files": _make_export_files(),
        "forecast_files": _make_forecast_files(),
        "tracking_files": _make_tracking_files(),
        **_make_run_tables(),
        **_make_model_tables(),
        **_make_order_tables(),
    }
